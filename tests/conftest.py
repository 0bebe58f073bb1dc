import os
from pathlib import Path

import pytest

from tarnhouse.plans.lake import Lake
from tarnhouse.runtime.session import build_session
from tarnhouse.schemas import RAW_TABLE_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    make_crossing,
    deliver,
    make_feed_record,
    make_api_page,
    run,
    write_file,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session with a non-UTC time zone, to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables, at a scale factor large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of edge-case tables, each split across three files."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        for part in range(3):
            deliver(tables_dir, name, rows[part::3])
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in RAW_TABLE_SCHEMAS:
        deliver(tables_dir, name, [])
    return str(tables_dir)


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir) -> list[str]:
    return [sample_dir, awkward_dir, empty_dir]


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Data directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """A lake whose raw zone is seeded with a few rows of each input type."""
    raw_dir = tmp_path / "raw"
    deliver(
        raw_dir, "crossings_raw", [make_crossing(), make_crossing(date_text="unknown")]
    )
    write_file(
        raw_dir / "crossings" / "upload.csv", "Date,Port Name,Value", "04/2020,Birch,5"
    )
    deliver(raw_dir, "works_raw", [make_feed_record(), make_feed_record(title=None)])
    deliver(raw_dir, "ingest_runs", [run(1)])
    deliver(raw_dir, "api_pages", [make_api_page(1, 1, 3)])
    return Lake(spark, str(tmp_path))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query against raw tables containing only the given rows."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            deliver(tmp_path / query.__name__, name, rows)
        return query(spark, str(tmp_path / query.__name__))

    return run_query
