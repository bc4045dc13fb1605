"""Tests for JDBC export. The database is mocked with Parquet folders, so no server is needed."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from indexloom.sources.database import Database


@pytest.fixture
def reads(spark, tmp_path, monkeypatch):
    """Redirect JDBC calls to Parquet and record the options passed to each read."""
    read_options = []

    def fake_jdbc_write(writer, url, table, mode, properties):
        writer.mode(mode).parquet(f"{tmp_path}/database/{table}")
        spark.read.parquet(f"{tmp_path}/database/{table}").createOrReplaceTempView(
            table
        )

    def fake_jdbc_read(reader, url, table, **options):
        read_options.append(options)
        return spark.sql(f"SELECT * FROM {table}".replace('"', "`"))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    return read_options


def test_repr_omits_credentials(spark):
    # The JDBC URL and password are dummy values.
    database = Database(
        spark, "jdbc:example:market?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)
