"""DuckDB reference queries for the jobs in ``images``."""

from semblance.plans.common_sql import TEST_IMAGES, TRAIN_IMAGES, is_valid_vector

COMPACT_TRAIN_IMAGES = f"SELECT * FROM {TRAIN_IMAGES}"

PACKED_IMAGES = f"SELECT 'train' AS split, * FROM {TRAIN_IMAGES} UNION ALL SELECT 'test', * FROM {TEST_IMAGES}"

MODEL_INPUTS = f"""
    SELECT split, CASE WHEN split = 'train' THEN image_id END AS image_id, label,
           list_transform(range(28), lambda r: list_transform(pixels[28 * r + 1 : 28 * r + 28],
                                                              lambda grey: (grey / 255)::FLOAT)) AS image
    FROM ({PACKED_IMAGES})"""

DATASET_COUNTS = """
    SELECT 'train' AS dataset, (SELECT count(*) FROM train_pixels) AS row_count,
           (SELECT count(*) FROM png_files WHERE starts_with(path, 'images/train/')) AS file_count,
           NULL::INT AS min_length, NULL::INT AS max_length
    UNION ALL
    SELECT 'test', (SELECT count(*) FROM test_pixels),
           (SELECT count(*) FROM png_files WHERE starts_with(path, 'images/test/')), NULL, NULL
    UNION ALL
    SELECT 'vectors', count(*), NULL, min(len(embedding))::INT, max(len(embedding))::INT FROM image_embeddings"""

COVERAGE_PROBLEMS = f"""
    WITH images AS (
        SELECT 'train' AS split, image_id FROM train_pixels UNION ALL SELECT 'test', image_id FROM test_pixels),
    files AS MATERIALIZED (
        SELECT split_part(path, '/', 2) AS split, regexp_extract(path, '[0-9]+')::BIGINT AS image_id
        FROM png_files WHERE regexp_full_match(path, 'images/(train|test)/(0|[1-9][0-9]{{0,17}})[.]png')),
    vectors AS (SELECT 'train' AS split, image_id, {is_valid_vector("embedding")} AS is_sound FROM image_embeddings)
    SELECT split, image_id, 'no_file' AS problem FROM images ANTI JOIN files USING (split, image_id)
    UNION ALL
    SELECT split, image_id, 'no_vector' FROM images ANTI JOIN vectors USING (split, image_id) WHERE split = 'train'
    UNION ALL
    SELECT split, image_id, 'unsound_vector' FROM images JOIN vectors USING (split, image_id) WHERE NOT is_sound
    UNION ALL
    SELECT split, image_id, 'orphan_file' FROM files ANTI JOIN images USING (split, image_id)
    UNION ALL
    SELECT split, image_id, 'orphan_vector' FROM vectors ANTI JOIN images USING (split, image_id)"""
