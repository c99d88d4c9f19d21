"""Shared SQL fragments for the ``*_sql`` modules.

Those modules are brute-force DuckDB reference implementations of the corresponding Spark jobs. The
tests run both and compare the results. Nothing here is executed by Spark.
"""

from semblance.layout import EMBEDDING_DIM, NUM_RECOMMENDATIONS, PIXELS_PER_IMAGE


def is_finite_vector(vector: str) -> str:
    return f"coalesce(len(list_filter({vector}, lambda x: isfinite(x))) = len({vector}), false)"


def is_valid_vector(vector: str) -> str:
    return f"({is_finite_vector(vector)} AND len({vector}) = {EMBEDDING_DIM})"


def euclidean(left: str, right: str) -> str:
    return f"list_distance({left}::DOUBLE[], {right}::DOUBLE[])"


def cosine(left: str, right: str) -> str:
    def dot(a: str, b: str) -> str:
        return f"list_dot_product({a}::DOUBLE[], {b}::DOUBLE[])"

    distance = f"1 - {dot(left, right)} / nullif(sqrt({dot(left, left)} * {dot(right, right)}), 0)"
    return f"CASE WHEN {distance} < 1e-12 THEN 0 ELSE {distance} END"


def recommendations(corpus: str, agree_on: str | None = None) -> str:
    """Build a subquery for each row's nearest neighbours, excluding itself. ``agree_on`` is an optional join key."""
    key = "a.image_id" + (f", a.{agree_on}" if agree_on else "")
    join_condition = f"AND a.{agree_on} = b.{agree_on}" if agree_on else ""
    distance = euclidean("a.embedding", "b.embedding")
    return f"""(
        SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY {distance}, b.image_id)::INT AS rank,
               b.image_id AS recommended_image_id, {distance} AS distance
        FROM {corpus} a JOIN {corpus} b ON a.image_id <> b.image_id {join_condition}
        QUALIFY rank <= {NUM_RECOMMENDATIONS})"""


def lists(corpus: str) -> str:
    """Build a subquery that aggregates ``recommendations`` into one list per id."""
    return f"""(
        SELECT image_id,
               coalesce(list(recommended_image_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS recommended_image_ids
        FROM {corpus} LEFT JOIN {recommendations(corpus)} USING (image_id)
        GROUP BY image_id)"""


def after_changes(condition: str = "true") -> str:
    """Build a subquery for the vector table after applying the change feed rows that match ``condition``."""
    return f"""(
        SELECT image_id, embedding, commit_version AS last_version FROM {VECTOR_HISTORY}
        WHERE commit_version IS NULL OR {condition}
        QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY {LATEST_FIRST}) = 1 AND change_type <> 'delete')"""


VECTOR_HISTORY = """(
    SELECT *, 'insert' AS change_type FROM image_embeddings
    UNION ALL BY NAME SELECT * FROM embedding_changes WHERE change_type <> 'update_preimage')"""

# The change types happen to sort in the order in which they apply within a commit.
LATEST_FIRST = "commit_version DESC NULLS LAST, change_type DESC"

_PIXEL_LIST = (
    "["
    + ", ".join(f"pixel_{index}" for index in range(PIXELS_PER_IMAGE))
    + "]::SMALLINT[]"
)
TRAIN_IMAGES = (
    f"(SELECT image_id, label::INT AS label, {_PIXEL_LIST} AS pixels FROM train_pixels)"
)
TEST_IMAGES = (
    f"(SELECT image_id, label::INT AS label, {_PIXEL_LIST} AS pixels FROM test_pixels)"
)

CORPUS = f"corpus AS MATERIALIZED (SELECT * FROM image_embeddings WHERE {is_valid_vector('embedding')})"

# DuckDB's JSON parser is more lenient than the jobs about trailing commas and NaN, and keeps the first duplicate key.
REQUESTS = """
    bodies AS MATERIALIZED (
        SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.dataframe_records') AS listed
        FROM (SELECT DISTINCT request_id, caller_id, received_at, body FROM recommend_requests)),
    requests AS (
        SELECT request_id, caller_id, received_at, coalesce(json_type(listed) = 'ARRAY', false) AS well_formed,
               CASE WHEN well_formed THEN json_array_length(listed)::INT END AS records,
               CASE WHEN well_formed THEN json_extract(listed, '$[*].image_id')
                   .list_filter(lambda id: json_type(id) IN ('BIGINT', 'UBIGINT'))
                   .list_transform(lambda id: TRY_CAST(id::VARCHAR AS BIGINT))
                   .list_filter(lambda id: id IS NOT NULL) END AS image_ids
        FROM bodies),
    asked AS (
        SELECT DISTINCT *
        FROM (SELECT request_id, caller_id, received_at, unnest(image_ids) AS image_id FROM requests))"""

SEARCH_RESULTS = f"""
    searches AS MATERIALIZED (SELECT * FROM search_requests WHERE {is_valid_vector("query_vector")}),
    results AS (
        SELECT search_id, c.image_id, c.embedding, result_columns,
               {euclidean("query_vector", "c.embedding")} AS distance,
               row_number() OVER (PARTITION BY search_id ORDER BY distance, c.image_id)::INT AS rank
        FROM searches JOIN (SELECT corpus.*, label FROM corpus LEFT JOIN train_pixels USING (image_id)) c
          ON (filter_image_id IS NULL OR filter_image_id = c.image_id)
         AND (filter_label IS NULL OR filter_label = label)
        QUALIFY rank <= coalesce(num_results, {NUM_RECOMMENDATIONS}))"""
