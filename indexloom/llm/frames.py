"""DataFrame and column helpers shared by the corpus operators. None of them runs Python tasks."""

import pickle
import uuid
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.runtime import default_setting, materialize_as_parquet

# Word delimiters, for use inside a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"
FOLDS = 5
# Maximum number of ids to broadcast; larger tables use a shuffle join.
BROADCAST_IDS = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and read them back.

    This truncates the lineage, so losing an executor recomputes at most the current step. Upstream
    shuffle files are no longer needed, so Spark is configured to clean them up immediately.
    """
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize_as_parquet(rows)


def filter_by_ids(docs: DataFrame, ids: DataFrame, *, listed: bool) -> DataFrame:
    """Semi-join (if ``listed``) or anti-join ``docs`` with a materialized table on ``doc_id``.

    Null ids never match. Ids are far smaller than texts, so they are broadcast when they fit.
    """
    join_key = temp_column_name()
    ids = ids.select(F.col("doc_id").alias(join_key))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.join(
        ids, F.col("doc_id") == F.col(join_key), "left_semi" if listed else "left_anti"
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model, pickled by value so executors need not install its classes."""

    class ByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(ByValue())


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, or null if its id is null."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def null_to_empty(column_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column_name), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    df = rows.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how ``body`` uses it.

    Spark does not eliminate common subexpressions in the lambdas of higher-order functions, so an
    expression used inside one is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array; ``combine`` must be associative.

    The stride doubles on each pass, so the cost is O(n log n); appending to a growing array would
    be O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values, scan)


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
