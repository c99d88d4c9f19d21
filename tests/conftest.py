import os
from pathlib import Path

import pytest

from semblance.neighbors import join
from semblance.operators import joins
from semblance.session import build_session, temporary_settings
from semblance.store.workspace import Workspace
from tests.awkward import write_edge_case_dataset
from tests.brute_force import Catalogue


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that the jobs are tested on",
    )
    parser.addoption(
        "--awkward-seed",
        type=int,
        default=7,
        help="the seed that the awkward dataset is drawn from",
    )
    parser.addoption(
        "--large-plans",
        action="store_true",
        help="run every test with the plans for large tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def catalogue(data_dir) -> Catalogue:
    return Catalogue(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(request, tmp_path_factory) -> str:
    return write_edge_case_dataset(
        tmp_path_factory.mktemp("awkward"), request.config.getoption("--awkward-seed")
    )


@pytest.fixture(scope="session")
def awkward(awkward_dir) -> Catalogue:
    return Catalogue(awkward_dir)


@pytest.fixture(params=["catalogue", "awkward"])
def either(request) -> Catalogue:
    """Parametrize a test over the stored dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_plans(spark, monkeypatch):
    """Force large-table query plans by disabling broadcasts that scale with the input size."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        join, "DEFAULT_LIMITS", join.Limits(0, 0, block_bytes=20_000, cell_rows=10)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(autouse=True)
def chosen_plans(request):
    if request.config.getoption("--large-plans"):
        request.getfixturevalue("large_plans")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work space"))
