"""End-to-end job tests on a small synthetic dataset with hand-computed expected results."""

import json
from datetime import datetime

import pytest

from semblance.layout import EMBEDDING_DIM
from semblance.plans import vectors
from semblance.sources.dataset import SCHEMAS
from tests.helpers import collect_by_key, rows


def make_vector_at(position: float) -> list[float]:
    """Return a vector at the given position on the first axis, so that all such vectors are collinear."""
    return [float(position)] + [0.0] * (EMBEDDING_DIM - 1)


def make_request(
    request_id: int, day: int, caller_id: int | None, *image_ids: int
) -> tuple:
    ts = datetime(2025, 3, day, 12)
    body = json.dumps(
        {"dataframe_records": [{"image_id": image_id} for image_id in image_ids]}
    )
    return request_id, ts, ts, caller_id, body


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    tables = {
        "image_embeddings": [
            (1, make_vector_at(0)),
            (2, make_vector_at(1)),
            (3, make_vector_at(5)),
            (4, [1.0]),
        ],
        "embedding_changes": [
            (2, make_vector_at(1), "update_preimage", 1, datetime(2025, 3, 9, 8)),
            (2, make_vector_at(7), "update_postimage", 1, datetime(2025, 3, 9, 8)),
            (3, make_vector_at(5), "delete", 2, datetime(2025, 3, 10)),
            (5, make_vector_at(2), "insert", 3, datetime(2025, 3, 10, 9)),
        ],
        "recommend_requests": [
            make_request(1, 9, 70, 1),
            make_request(1, 9, 70, 1),
            make_request(2, 10, 71, 1, 1, 5),
            make_request(3, 11, None, 1, 3, 4),
        ],
    }
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, records in tables.items():
        spark.createDataFrame(records, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_restore_excludes_changes_at_cutoff_timestamp(spark, folder):
    restored = collect_by_key(
        vectors.restore_vectors_as_of(spark, folder, datetime(2025, 3, 10))
    )
    assert restored == {
        1: (make_vector_at(0), False),
        2: (make_vector_at(7), False),
        3: (make_vector_at(5), True),
        4: ([1.0], False),
    }
