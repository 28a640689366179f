"""Shared fixtures: a local Spark session, data directories, and a small trained model."""

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.support import (
    SMALL_MODEL,
    append_parquet_file,
    get_sample_data_dir,
    settings_changed,
)
from tillcast.operators import ranking
from tillcast.plans.training import publish_production_model
from tillcast.session import session_builder
from tillcast.sources.inputs import INPUT_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tillcast tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a non-UTC zone where DST skips midnight to verify results are time zone independent.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        append_parquet_file(path, table, [])
    return str(path)


@pytest.fixture(scope="session")
def model_dir(spark, sample, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    publish_production_model(spark, sample, path, settings=SMALL_MODEL)
    return path


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the code paths for tables too large to broadcast or sort in a single pass."""
    monkeypatch.setattr(ranking, "ROWS_PER_SORT", 7)
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
