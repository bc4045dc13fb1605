"""Tests for scratch paths, caching, temporary settings and concurrent actions."""

from unittest.mock import Mock

import pytest

from indexloom import runtime


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_use_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    first_path, second_path = (
        runtime.make_scratch_path(spark, "job") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_session(master, None))


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    with pytest.raises(ZeroDivisionError), runtime.cached(spark.range(3)) as df:
        runtime.run_concurrently(spark, df.count, lambda: 1 / 0)
    assert not df.is_cached


def test_small_cached_dataframe_is_coalesced(spark):
    with runtime.cached(spark.range(100).repartition("id")) as df:
        assert df.selectExpr("spark_partition_id()").distinct().count() == 1


def test_default_setting_is_temporary_and_does_not_override_session_config(
    spark, configure
):
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with runtime.default_setting(spark, config_key, 3):
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key, None) is None

    configure(config_key, 5)
    with runtime.default_setting(spark, config_key, 3):
        assert spark.conf.get(config_key) == "5"


def test_concurrent_actions_return_results_in_submission_order(spark):
    assert runtime.run_concurrently(
        spark, spark.range(5).count, spark.range(2).count
    ) == [5, 2]
