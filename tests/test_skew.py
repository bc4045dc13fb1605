"""Tests that skew-handling operators split hot keys without changing the results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from indexloom.operators import ordering, skew
from tests.support import assert_same_rows, date_at_offset, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key and half share one value."""
    rng = np.random.default_rng(0)
    keys = [
        0 if n % 3 == 0 else None if n % 50 == 1 else n % 40 + 1 for n in range(3000)
    ]
    rows = [
        (n, key, 0.0 if n % 2 else round(rng.normal(), 1)) for n, key in enumerate(keys)
    ]
    return make_df(spark, "id bigint, key bigint, value double", rows)


def test_find_hot_keys_returns_salt_bucket_counts(skewed):
    assert collect_tuples(skew.find_hot_keys(skewed, ["key"], 300).table) == [(0, 4)]
    assert skew.find_hot_keys(skewed, ["key"], 1000) is None


@pytest.mark.parametrize("broadcast_keys", [1, 10_000])
def test_all_hot_keys_are_salted_regardless_of_broadcast_threshold(
    skewed, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    non_null_df = skewed.where("key IS NOT NULL")
    salted_df = skew.with_salt(
        non_null_df, ["key"], F.count("*") / 10, spread_by=["id"]
    )
    assert_same_rows(salted_df.select(non_null_df.columns), non_null_df)
    assert salted_df.groupBy("key", "part").count().agg(F.max("count")).first()[0] < 25


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_keys", [1, 10_000])
@pytest.mark.parametrize("fan_out", [1, 2])
def test_salted_join_matches_unsalted_join(
    spark, skewed, monkeypatch, how, broadcast_keys, fan_out
):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", 20 * fan_out)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    right_df = make_df(
        spark, "key bigint, tag string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    joined_df = skew.salted_join(
        skewed, right_df, "key", spread_by=["id"], how=how, fan_out=fan_out
    )
    assert_same_rows(joined_df, skewed.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    right_df = make_df(spark, "key bigint", [(0,)])
    joined_df = skew.salted_join(
        skewed, right_df, "key", spread_by=["id"], fan_out=2000
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 3


@pytest.mark.parametrize("within", [[], ["key"]])
@pytest.mark.parametrize("descending", [True, False])
def test_with_rank_matches_window_rank(skewed, within, descending):
    window = Window.partitionBy(*within).orderBy(
        F.desc("value") if descending else "value"
    )
    ranked_df = ordering.with_rank(
        skewed, "rank", "value", spread_by="id", within=within, descending=descending
    )
    assert_same_rows(
        ranked_df, skewed.withColumn("rank", F.rank().over(window).cast("bigint"))
    )


def test_skewed_value_is_split_across_range_slices(skewed):
    sliced_df = ordering.with_range_slices(skewed, "value", "id")
    assert sliced_df.where("value = 0").select("slice").distinct().count() >= 4


@pytest.mark.parametrize("accuracy", [1, 20, 10_000])
def test_daily_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(accuracy)
    groups = [rng.standard_cauchy(size) for size in (1, 2, 3, 4, 5000, 5001)]
    groups += [np.repeat([1.0, 2.0], 500), np.repeat([-1.0, 0.0, 7.0], 400)]
    rows = [
        (date_at_offset(n), float(value))
        for n, group in enumerate(groups)
        for value in group
    ]
    df = make_df(
        spark,
        "date date, x double",
        [*rows, (date_at_offset(0), None), (date_at_offset(99), None)],
    )
    medians_df = ordering.compute_daily_median(
        df.repartition(7), "x", "median", accuracy
    )
    assert sorted(collect_tuples(medians_df)) == [
        (date_at_offset(n), np.median(g)) for n, g in enumerate(groups)
    ]
