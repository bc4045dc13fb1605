"""Shared fixtures for the Spark session and input table directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from indexloom.runtime import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # The same plans run on several datasets, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "10000",
        # Use a time zone with DST to expose implicit date or timestamp conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(table_dir)
    return str(table_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write(table_dir, with_rows=False)
    return str(table_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame the test checkpoints or writes as Parquet."""
    plans = []

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return method(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(df_class.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda w: w._df),
    )
    return plans
