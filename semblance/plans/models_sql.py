"""DuckDB reference queries for the jobs in ``models``."""

from semblance.plans.common_sql import CORPUS

LATEST_VERSIONS = """
    SELECT model_name, version, run_id FROM model_versions
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version::INT DESC) = 1"""

BATCH_LOSSES = f"""
    WITH {CORPUS},
    members AS (
        SELECT image_id, label, embedding::DOUBLE[] AS vector,
               (row_number() OVER (PARTITION BY label ORDER BY image_id) - 1) // 20 AS batch
        FROM corpus JOIN train_pixels USING (image_id)
        WHERE label <= 9 AND (list_min(embedding) <> 0 OR list_max(embedding) <> 0)),
    pairs AS (
        SELECT a.batch, a.image_id, a.label = b.label AND a.image_id <> b.image_id AS same, a.label <> b.label AS other,
               list_cosine_similarity(a.vector, b.vector) AS s
        FROM members a JOIN members b USING (batch)),
    mined AS (
        SELECT *, same AND s < max(s) FILTER (other) OVER anchor + 0.1 AS positive,
                  other AND s > min(s) FILTER (same) OVER anchor - 0.1 AS negative
        FROM pairs WINDOW anchor AS (PARTITION BY image_id)),
    anchors AS (
        SELECT batch, count(*) FILTER (positive) AS positives, count(*) FILTER (negative) AS negatives,
               ln(1 + coalesce(sum(exp(-2 * (s - 0.5))) FILTER (positive), 0)) / 2
               + ln(1 + coalesce(sum(exp(50 * (s - 0.5))) FILTER (negative), 0)) / 50 AS loss
        FROM mined GROUP BY batch, image_id)
    SELECT batch, count(*)::INT AS images, sum(positives)::BIGINT AS positives, sum(negatives)::BIGINT AS negatives,
           avg(loss) AS loss
    FROM anchors GROUP BY batch"""
