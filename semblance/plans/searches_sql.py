"""DuckDB reference queries for the jobs in ``searches``."""

from semblance.plans.common_sql import (
    CORPUS,
    REQUESTS,
    SEARCH_RESULTS,
    cosine,
    is_valid_vector,
)

PARSED_REQUESTS = f"WITH {REQUESTS} SELECT * EXCLUDE (received_at) FROM requests"

REQUESTED_VECTORS = f"""
    WITH {CORPUS}, {REQUESTS}
    SELECT image_id, counted.requests, embedding
    FROM (SELECT image_id, count(*) AS requests FROM asked GROUP BY ALL) counted LEFT JOIN corpus USING (image_id)"""

COSINE_NEIGHBORS = f"""
    WITH {CORPUS},
    searches AS MATERIALIZED (SELECT * FROM search_requests WHERE {is_valid_vector("query_vector")}),
    pairs AS (SELECT search_id, image_id, {cosine("query_vector", "embedding")} AS distance FROM searches, corpus)
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY distance, image_id)::INT AS rank,
           image_id AS neighbor_id, label::INT AS neighbor_label, distance
    FROM pairs LEFT JOIN train_pixels USING (image_id) WHERE distance IS NOT NULL QUALIFY rank <= 5"""

FILTERED_SEARCH_RESULTS = f"""
    WITH {CORPUS}, {SEARCH_RESULTS}
    SELECT search_id, rank, image_id, distance,
           CASE WHEN list_contains(result_columns, 'embedding') THEN embedding END AS embedding
    FROM results"""
