"""Index dimension operators: attribute lookups, series registration and surrogate key assignment.

The dimension grows with the data, so no join here forces a broadcast. Spark broadcasts it while
its size allows and otherwise joins on the key that the facts are already partitioned by.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.names import name_of_key
from indexloom.operators.ordering import with_rank


def with_names(facts: DataFrame, indexes: DataFrame, *attributes: str) -> DataFrame:
    """Add ``index_name`` and the given attributes, dropping rows with unregistered ids."""
    return facts.join(indexes.select("index_id", "index_name", *attributes), "index_id")


def with_country(facts: DataFrame, indexes: DataFrame) -> DataFrame:
    """Add ``country``, dropping rows whose index has no country."""
    countries = indexes.where(F.isnotnull("country")).select("index_id", "country")
    return facts.join(countries, "index_id")


def with_ids(df: DataFrame, indexes: DataFrame) -> DataFrame:
    """Add ``index_id``, dropping rows with unregistered names."""
    return df.join(indexes.select("index_name", "index_id"), "index_name")


def accepted_series(metadata: DataFrame) -> DataFrame:
    """Deduplicate metadata by index name, keeping the row with the smallest ``file_key``."""
    return (
        metadata.groupBy(name_of_key("file_key").alias("index_name"))
        .agg(F.min(F.struct("file_key", "country", "category")).alias("first"))
        .select("index_name", "first.*")
    )


def build_new_index_rows(
    series: DataFrame, indexes: DataFrame, max_id: int
) -> DataFrame:
    """Build dimension rows for unregistered series, assigning ids in name order."""
    new_series = series.join(indexes, "index_name", "left_anti")
    ranked_series = with_rank(
        new_series, "position", "index_name", spread_by="file_key", descending=False
    )
    index_id = (F.col("position") + max_id).alias("index_id")
    return ranked_series.select(index_id, "index_name", "country", "category")


def with_is_new(indexes: DataFrame, previous_indexes: DataFrame) -> DataFrame:
    """Add ``is_new``: whether the index is absent from an earlier snapshot of the dimension."""
    existing_ids = previous_indexes.select("index_id", F.lit(False).alias("is_new"))
    return indexes.join(existing_ids, "index_id", "left").fillna(True, ["is_new"])
