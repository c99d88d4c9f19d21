"""DuckDB reference queries for the jobs in ``vectors``."""

from semblance.plans.common_sql import (
    CORPUS,
    after_changes,
    cosine,
    euclidean,
    is_valid_vector,
)

_ACCEPTED = f"""accepted AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT * FROM staged_embeddings WHERE image_id IS NOT NULL AND {is_valid_vector("embedding")})
    QUALIFY count(*) OVER (PARTITION BY image_id) = 1)"""

RULE_VIOLATIONS = """
    SELECT rule, image_id, count(*) AS bad_rows FROM (
        SELECT image_id, unnest([
            CASE WHEN image_id IS NULL THEN 'null_id' END,
            CASE WHEN rows_of_id > 1 THEN 'repeated_id' END,
            CASE WHEN embedding IS NULL THEN 'null_vector' END,
            CASE WHEN len(embedding) <> 256 THEN 'wrong_length' END,
            CASE WHEN len(list_filter(embedding, lambda x: x IS NULL)) > 0 THEN 'null_element' END,
            CASE WHEN len(list_filter(embedding, lambda x: NOT isfinite(x))) > 0 THEN 'not_finite' END]) AS rule
        FROM (SELECT *, count(image_id) OVER (PARTITION BY image_id) AS rows_of_id FROM staged_embeddings))
    WHERE rule IS NOT NULL GROUP BY ALL"""

ACCEPTED_VECTORS = f"WITH {_ACCEPTED} SELECT image_id, embedding FROM accepted"

UPSERTED_VECTORS = f"""
    WITH {_ACCEPTED}
    SELECT image_id, coalesce(a.embedding, s.embedding) AS embedding,
           CASE WHEN a.embedding IS NULL THEN 'untouched' WHEN s.embedding IS NULL THEN 'inserted'
                WHEN a.embedding = s.embedding THEN 'unchanged' ELSE 'updated' END AS action
    FROM image_embeddings s FULL JOIN accepted a USING (image_id)"""

MERGED_VECTORS = f"SELECT * FROM {after_changes()}"

RESTORED_VECTORS = f"""
    SELECT image_id, embedding,
           image_id IN (SELECT image_id FROM embedding_changes WHERE committed_at >= '2025-03-10') AS changed_later
    FROM {after_changes("committed_at < '2025-03-10'")}"""

SNAPSHOT_CHANGES = f"""
    WITH {CORPUS}, {_ACCEPTED},
    moved AS (
        SELECT image_id, c.embedding AS was, a.embedding AS becomes
        FROM corpus c JOIN accepted a USING (image_id) WHERE was <> becomes)
    SELECT image_id, 'insert' AS change_type, embedding FROM accepted ANTI JOIN corpus USING (image_id)
    UNION ALL SELECT image_id, 'delete', embedding FROM corpus ANTI JOIN accepted USING (image_id)
    UNION ALL SELECT image_id, 'update_preimage', was FROM moved
    UNION ALL SELECT image_id, 'update_postimage', becomes FROM moved"""

VECTOR_DRIFT = f"""
    WITH {CORPUS}, {_ACCEPTED}
    SELECT image_id, {euclidean("c.embedding", "a.embedding")} AS euclidean_distance,
           {cosine("c.embedding", "a.embedding")} AS cosine_distance
    FROM corpus c JOIN accepted a USING (image_id)"""

UNIT_VECTORS = f"""
    SELECT image_id, norm,
           CASE WHEN norm > 0 THEN list_transform(embedding, lambda x: (x / norm)::FLOAT) END AS unit_embedding
    FROM (SELECT *, CASE WHEN {is_valid_vector("embedding")}
                         THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) END AS norm
          FROM image_embeddings)"""
