"""DuckDB reference queries for the jobs in ``sampling``."""

from semblance.plans.common_sql import TRAIN_IMAGES

TRAINING_CLASS_IMAGES = (
    f"SELECT * FROM {TRAIN_IMAGES} WHERE label IN (2, 3, 1, 7, 9, 6, 8)"
)

FIRST_IMAGES_PER_CLASS = f"""
    WITH chosen AS (
        SELECT *, list_position([2, 3, 1, 7, 9, 6, 8, 5, 0, 4], label) AS place,
               row_number() OVER (PARTITION BY label ORDER BY image_id)::INT AS class_rank
        FROM {TRAIN_IMAGES} WHERE label BETWEEN 0 AND 9 QUALIFY class_rank <= 20)
    SELECT image_id, label, class_rank, row_number() OVER (ORDER BY place, class_rank)::INT - 1 AS list_position, pixels
    FROM chosen"""
