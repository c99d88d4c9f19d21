"""DuckDB reference queries for the jobs in ``recommendations``."""

from semblance.plans.common_sql import (
    CORPUS,
    LATEST_FIRST,
    REQUESTS,
    VECTOR_HISTORY,
    TRAIN_IMAGES,
    after_changes,
    is_finite_vector,
    lists,
    recommendations,
    is_valid_vector,
)

_RECOMMENDED = f"recommended AS {recommendations('corpus')}"

ITEMS_LIKE_ONE_ITEM = f"""
    WITH usable AS (
        SELECT vec_id AS image_id, embedding FROM embeddings WHERE len(embedding) > 0 AND {is_finite_vector("embedding")}),
    alike AS MATERIALIZED (
        SELECT * FROM usable WHERE len(embedding) = (SELECT len(embedding) FROM usable WHERE image_id = 42))
    SELECT * FROM {recommendations("alike")} WHERE image_id = 42"""

ALL_RECOMMENDATIONS = f"WITH {CORPUS}, {_RECOMMENDED} SELECT * FROM recommended"

REQUESTED_RECOMMENDATIONS = f"""
    WITH {CORPUS}, {_RECOMMENDED}, {REQUESTS} SELECT * FROM recommended SEMI JOIN asked USING (image_id)"""

SAME_CLASS_RECOMMENDATIONS = f"""
    WITH {CORPUS},
    labelled AS (
        SELECT image_id, embedding, label::INT AS label FROM corpus JOIN train_pixels USING (image_id) WHERE label <= 9)
    SELECT * FROM {recommendations("labelled", agree_on="label")}"""

RECOMMENDED_IMAGES = f"""
    SELECT r.image_id, rank, recommended_image_id, label, pixels
    FROM ({REQUESTED_RECOMMENDATIONS}) r LEFT JOIN {TRAIN_IMAGES} i ON i.image_id = recommended_image_id"""

RECOMMENDATION_CARDS = f"""
    WITH {CORPUS}, {_RECOMMENDED}
    SELECT image_id, rank, recommended_image_id, path,
           'Rec #' || rank || chr(10) || 'id=' || recommended_image_id AS caption, content AS png
    FROM (SELECT *, 'images/train/' || recommended_image_id || '.png' AS path FROM recommended)
    LEFT JOIN png_files USING (path)"""

REFRESHED_LISTS = f"""
    WITH {CORPUS}, changed AS MATERIALIZED (SELECT * FROM {after_changes()} WHERE {is_valid_vector("embedding")})
    SELECT image_id,
           CASE WHEN n.image_id IS NULL THEN 'removed' WHEN o.image_id IS NULL THEN 'added'
                WHEN o.recommended_image_ids = n.recommended_image_ids THEN 'same' ELSE 'changed' END AS status,
           n.recommended_image_ids
    FROM {lists("corpus")} o FULL JOIN {lists("changed")} n USING (image_id)"""

ALTERED_LISTS = f"SELECT * FROM ({REFRESHED_LISTS}) WHERE status <> 'same'"

DAILY_RECOMMENDATIONS = f"""
    WITH {REQUESTS},
    wanted AS (SELECT DISTINCT received_at::DATE AS request_day, image_id FROM asked),
    daily AS MATERIALIZED (
        SELECT request_day, image_id, embedding
        FROM (SELECT DISTINCT request_day FROM wanted) JOIN {VECTOR_HISTORY} ON coalesce(committed_at < request_day, true)
        QUALIFY row_number() OVER (PARTITION BY request_day, image_id ORDER BY {LATEST_FIRST}) = 1
            AND change_type <> 'delete' AND {is_valid_vector("embedding")})
    SELECT request_day, image_id, rank, recommended_image_id, distance
    FROM {recommendations("daily", agree_on="request_day")} SEMI JOIN wanted USING (request_day, image_id)"""

LABEL_MIX = f"""
    WITH {CORPUS}, {_RECOMMENDED},
    mix AS (
        SELECT coalesce(a.label, -1)::INT AS label, coalesce(b.label, -1)::INT AS recommended_label,
               count(*) AS pairs, avg(distance) AS mean_distance
        FROM recommended r
        LEFT JOIN train_pixels a ON a.image_id = r.image_id
        LEFT JOIN train_pixels b ON b.image_id = recommended_image_id
        GROUP BY ALL)
    SELECT label, recommended_label, pairs, pairs / sum(pairs) OVER (PARTITION BY label) AS share, mean_distance
    FROM mix"""

IMAGE_EXPOSURE = f"""
    WITH {CORPUS}, {_RECOMMENDED}, {REQUESTS}
    SELECT c.image_id, count(DISTINCT r.image_id) AS lists, count(request_id) AS impressions,
           count(DISTINCT caller_id) AS callers
    FROM corpus c LEFT JOIN recommended r ON recommended_image_id = c.image_id
    LEFT JOIN asked a ON a.image_id = r.image_id
    GROUP BY ALL"""
