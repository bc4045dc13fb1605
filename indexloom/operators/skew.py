"""Hot key detection and salting for skewed data.

Each function first counts the rows per key. The count reads only the key columns and is partially
aggregated before the shuffle, and it lets data without hot keys use the cheaper, unsalted plan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.runtime import materialize_as_parquet, get_parallelism

# Maximum number of hot keys to broadcast; larger tables use a shuffle join.
BROADCAST_KEYS = 100_000
# Row count above which a key is hot: more than a century of daily bars.
ROWS_PER_KEY = 40_000
# Typical history length: five years of trading days.
HISTORY_ROWS = 1_250


@dataclass(frozen=True)
class HotKeys:
    """Materialized table of keys too large for one task, with salt bucket counts in ``parts``."""

    table: DataFrame
    count: int

    @classmethod
    def of(cls, sizes: DataFrame) -> "HotKeys | None":
        """Return the keys in ``sizes`` with ``parts`` above 1, or None if there are none."""
        table = materialize_as_parquet(sizes.where(F.col("parts") > 1))
        count = table.count()
        return cls(table, count) if count else None

    def mark(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add each key's salt bucket count as ``parts``, defaulting to 1 for non-hot keys.

        If the hot key table is too large to broadcast, it is replicated per salt value and ``rows``
        is salted by a hash of ``spread_by``, so that the lookup join is not itself skewed.
        """
        keys = [column for column in self.table.columns if column != "parts"]
        if self.count <= BROADCAST_KEYS:
            joined = rows.join(F.broadcast(self.table), keys, "left")
        else:
            num_salts = get_parallelism(rows.sparkSession)
            replicated = self.table.withColumn(
                "_lane", F.explode(F.sequence(F.lit(1), F.lit(num_salts)))
            )
            salted = rows.withColumn(
                "_lane", F.pmod(F.hash(*spread_by), F.lit(num_salts)) + 1
            )
            joined = salted.join(replicated, [*keys, "_lane"], "left")
        return joined.select(
            *rows.columns, F.coalesce("parts", F.lit(1)).alias("parts")
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_bucket: int = ROWS_PER_KEY
) -> HotKeys | None:
    """Return the keys with more than ``rows_per_bucket`` rows, or None if there are none."""
    return HotKeys.of(_count_salt_buckets(rows, keys, F.count("*") / rows_per_bucket))


def has_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_bucket: int = ROWS_PER_KEY
) -> bool:
    """Return whether any key has more than ``rows_per_bucket`` rows."""
    bucket_counts = _count_salt_buckets(rows, keys, F.count("*") / rows_per_bucket)
    return not bucket_counts.where(F.col("parts") > 1).isEmpty()


def with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    load_factor: Column,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``parts``, the key's salt bucket count, and ``part``, the row's zero-based bucket.

    ``load_factor`` is a per-key aggregate that equals 1 when the rows exactly fill one bucket.
    """
    hot_keys = HotKeys.of(_count_salt_buckets(rows, keys, load_factor))
    annotated = (
        hot_keys.mark(rows, spread_by)
        if hot_keys
        else rows.withColumn("parts", F.lit(1).cast("bigint"))
    )
    return annotated.withColumn("part", F.pmod(F.xxhash64(*spread_by), F.col("parts")))


def repartition_unless_skewed(
    rows: DataFrame, key: str, is_skewed: bool | None = None
) -> DataFrame:
    """Repartition by ``key``, unless duplicates or corrections have made any series a hot key.

    Repartitioned rows can be deduplicated by date and windowed with no further shuffle. Skewed
    input is returned unchanged: it needs a second shuffle, but is partially aggregated to one row
    per date before the first. Pass ``is_skewed`` to skip hot key detection.
    """
    is_skewed = has_hot_keys(rows, [key]) if is_skewed is None else is_skewed
    return rows if is_skewed else rows.repartition(key)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
    counted_in: str | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting any hot keys on the left side.

    Left rows with a hot key are salted by a hash of ``spread_by``, and the matching ``right`` rows
    are replicated to each salt bucket. Other keys are not replicated. ``fan_out`` estimates the
    output rows per left row; higher values lower the hot key threshold. If ``right`` has one row
    per key and a column with its left row count, name that column in ``counted_in`` to skip counting.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    rows_per_bucket = math.ceil(ROWS_PER_KEY / fan_out)
    if counted_in:
        hot_keys = HotKeys.of(
            right.select(
                join_key, F.ceil(F.col(counted_in) / rows_per_bucket).alias("parts")
            )
        )
    else:
        hot_keys = find_hot_keys(left, [join_key], rows_per_bucket)
    if hot_keys is None:
        return left.join(right, join_key, how)

    parallelism = get_parallelism(left.sparkSession)
    max_buckets = F.lit(8 * parallelism)
    num_buckets = F.least("parts", max_buckets)
    # Null keys never match, so they can be spread across all buckets.
    salt = F.pmod(
        F.xxhash64(*spread_by),
        F.when(F.isnull(join_key), max_buckets).otherwise(num_buckets),
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted = hot_keys.mark(left, spread_by).select(*left.columns, salt.alias("_salt"))
    replicated = hot_keys.mark(right, [join_key]).select(
        *right.columns, all_salts.alias("_salt")
    )
    if fan_out > 1:
        # Force a sort-merge join: a broadcast would leave the costly fan-out in the input tasks.
        replicated = replicated.repartition(parallelism, join_key, "_salt").hint(
            "merge"
        )
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def _count_salt_buckets(
    rows: DataFrame, keys: Sequence[str], load_factor: Column
) -> DataFrame:
    return rows.groupBy(*keys).agg(F.ceil(load_factor).alias("parts"))
