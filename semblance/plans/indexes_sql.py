"""DuckDB reference queries for the jobs in ``indexes``."""

from semblance.plans.common_sql import (
    CORPUS,
    REQUESTS,
    after_changes,
    euclidean,
    is_valid_vector,
)

ROWS_PER_SETUP_PHASE = f"""
    WITH {CORPUS}
    SELECT unnest(['created', 'loaded', 'synced', 'rerun']) AS phase,
           unnest([0, n, n, n]) AS table_rows, unnest([0, 0, n, n]) AS index_rows
    FROM (SELECT count(*) AS n FROM corpus)"""

INDEX_BEFORE_AND_AFTER_SYNC = f"""
    WITH {CORPUS}, synced AS (SELECT * FROM {after_changes()} WHERE {is_valid_vector("embedding")})
    SELECT image_id,
           CASE WHEN synced.embedding IS NULL THEN 'removed' WHEN corpus.embedding IS NULL THEN 'added'
                WHEN corpus.embedding = synced.embedding THEN 'same' ELSE 'changed' END AS status,
           synced.embedding
    FROM corpus FULL JOIN synced USING (image_id)"""

NEAREST_OF_OTHER_CLASSES = f"""
    WITH {CORPUS}, {REQUESTS},
    labelled AS MATERIALIZED (
        SELECT image_id, embedding, label::INT AS label FROM corpus LEFT JOIN train_pixels USING (image_id))
    SELECT a.image_id, b.label, 1 AS rank, b.image_id AS recommended_image_id,
           {euclidean("a.embedding", "b.embedding")} AS distance
    FROM (FROM labelled SEMI JOIN asked USING (image_id)) a
    JOIN labelled b ON b.label <= 9 AND b.label IS DISTINCT FROM a.label
    QUALIFY row_number() OVER (PARTITION BY a.image_id, b.label ORDER BY distance, b.image_id) = 1"""

LABEL_COUNTS_AROUND_SYNC = f"""
    WITH {CORPUS},
    indexed AS (
        SELECT image_id, true AS is_before FROM corpus
        UNION ALL SELECT image_id, false FROM {after_changes()} WHERE {is_valid_vector("embedding")})
    SELECT label::INT AS label, count(*) FILTER (is_before) AS vectors_before,
           count(*) FILTER (NOT is_before) AS vectors_after
    FROM indexed LEFT JOIN train_pixels USING (image_id) GROUP BY 1"""
