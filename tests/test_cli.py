"""End-to-end CLI tests, from argument parsing to stored results."""

import pytest

from indexloom.cli import main
from indexloom.queries import audits_sql, maintenance_sql, streams_sql
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda *args: main([*args, "--inputs", awkward_dir, "--root", str(tmp_path)])


def test_merge_preserves_warehouse_partition_grain(run, spark, awkward_dir, tmp_path):
    run("adopt", "--grain", "month", "--buckets", "2")
    with pytest.raises(ValueError, match="has grain month"):
        run("merge", "--grain", "year")
    run("merge")
    expected = run_sql(maintenance_sql.UPSERT_RESTATED_BARS, awkward_dir).drop("action")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/warehouse/daily_ohlcv").drop("period"), expected
    )
    run("audit")
    assert spark.read.parquet(f"{tmp_path}/audit/stored_indicators").isEmpty()


def test_builtin_query_writes_results_under_query_name(
    run, spark, awkward_dir, tmp_path
):
    run("query", "audits.stale_price_runs")
    result_df = spark.read.parquet(f"{tmp_path}/results/stale_price_runs")
    assert_same_rows(result_df, run_sql(audits_sql.STALE_PRICE_RUNS, awkward_dir))


@pytest.mark.parametrize("name", ["audits", "audits.nothing", "nothing.at_all"])
def test_unknown_query_exits_with_usage_error(run, capsys, name):
    with pytest.raises(SystemExit):
        run("query", name)
    assert "no query" in capsys.readouterr().err


def test_stream_processes_available_input_files(run, spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/daily_ohlcv.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    run("stream", "rsi-alerts", "--inbox", f"{tmp_path}/inbox")
    alerts_df = spark.read.parquet(f"{tmp_path}/streams/rsi-alerts/alerts").drop(
        "batch"
    )
    assert_same_rows(alerts_df, run_sql(streams_sql.RSI_ALERTS, awkward_dir))
