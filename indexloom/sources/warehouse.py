"""The star schema: the index dimension and the price and indicator fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom import schemas
from indexloom.runtime import run_concurrently
from indexloom.sources import files
from indexloom.sources.outputs import OutputFolder
from indexloom.sources.partitioning import (
    Partitioning,
    partition_by_hash,
    partition_by_period,
)
from indexloom.sources.tables import KeyedTable, read_parquet


class Warehouse:
    """Three Parquet tables in one folder, plus the side tables used to maintain them.

    Fact tables are partitioned by date ``grain`` and into ``buckets`` by index. Both are fixed on
    the first write and derived from the data size by default. Requesting other values later fails.

    Attributes:
        warm_up: closes used to initialize an index's indicators but not loaded as prices.
        state: the tail of each index's history, used to compute indicators incrementally on append.
        summary: monthly aggregates of the indicator fact table.
        adjustments: vendor adjustments already applied to the fact tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grain: str | None = None,
        buckets: int | None = None,
    ) -> None:
        def make_table(
            name: str, schema: str, layout: Partitioning, date_col: str = "date"
        ) -> KeyedTable:
            return KeyedTable(
                spark, f"{folder}/{name}", schema, ("index_id", date_col), layout
            )

        fact_layout = partition_by_period("date", grain, "index_id", buckets)
        index_layout = partition_by_hash("index_id")
        summary_layout = partition_by_period("month", "year", "index_id", buckets=1)
        self.spark = spark
        self.prices = make_table("daily_ohlcv", schemas.DAILY_OHLCV, fact_layout)
        self.indicators = make_table(
            "technical_indicators", schemas.TECHNICAL_INDICATORS, fact_layout
        )
        self.warm_up = make_table("warm_up_closes", schemas.CLOSES, index_layout)
        self.state = make_table(
            "indicator_state", schemas.INDICATOR_STATE, index_layout
        )
        self.summary = make_table(
            "monthly_summary", schemas.MONTHLY_SUMMARY, summary_layout, "month"
        )
        self.adjustments = make_table(
            "applied_adjustments", schemas.ADJUSTMENTS, index_layout
        )
        self._dimension_path = f"{folder}/index_dim"
        self._journal = OutputFolder(spark, f"{folder}/journal")
        self._journal_note = f"{folder}/journal/pending"

    def indexes(self) -> DataFrame:
        """Read the current index dimension."""
        return read_parquet(self.spark, self._dimension_path, schemas.INDEX_DIM)

    def facts(self) -> dict[str, KeyedTable]:
        """Return the two fact tables, keyed by table name."""
        return {"daily_ohlcv": self.prices, "technical_indicators": self.indicators}

    def closes(self) -> DataFrame:
        """Return all closes used by indicators. A date may appear twice, once as ``is_warm_up``."""
        price_closes_df = self.prices.read().select(
            "index_id", "date", "close", F.lit(False)
        )
        return (
            self.warm_up.read()
            .withColumn("is_warm_up", F.lit(True))
            .union(price_closes_df)
        )

    def add_indexes(self, df: DataFrame) -> None:
        """Append rows to the index dimension. Existing rows are never modified."""
        columns = schemas.column_names(schemas.INDEX_DIM)
        df.select(*columns).write.mode("append").parquet(self._dimension_path)

    def highest_id(self) -> int:
        """Return the maximum ID in the dimension and fact tables, so orphaned IDs are not reused."""
        ids_df = self.indexes().select("index_id")
        for fact in self.facts().values():
            ids_df = ids_df.union(fact.read().select("index_id"))
        return ids_df.agg(F.max("index_id")).first()[0] or 0

    def forget_state(self, df: DataFrame) -> None:
        """Delete indicator state for the indexes in ``df``. Call before changing their past closes."""
        if self.state.has_partitions():
            self.state.replace(df.select("index_id").distinct())

    def upsert_together(self, **updates_by_table: DataFrame) -> None:
        """Upsert into multiple tables, keyed by attribute name, as an all-or-nothing operation.

        Updates are written to a write-ahead journal and applied only from there. They can therefore
        depend on the values they replace, and ``recover`` can complete an interrupted upsert.
        """
        self._journal.write_all(
            {name: lambda df=df: df for name, df in updates_by_table.items()}
        )
        files.write_text(self.spark, self._journal_note, " ".join(updates_by_table))
        self.recover()

    def is_merging(self) -> bool:
        """Return whether a write is only partially committed across fact tables or partitions."""
        has_pending_journal = bool(files.read_text(self.spark, self._journal_note))
        return has_pending_journal or any(
            fact.is_merging() for fact in self.facts().values()
        )

    def recover(self) -> None:
        """Complete interrupted merges and replay any pending journal entries."""
        side_tables = (self.warm_up, self.state, self.summary, self.adjustments)
        for table in (*self.facts().values(), *side_tables):
            table.recover()
        if pending_tables := files.read_text(self.spark, self._journal_note).split():
            run_concurrently(
                self.spark,
                *[lambda name=name: self._replay(name) for name in pending_tables],
            )
            files.write_text(self.spark, self._journal_note, "")

    def create_views(self) -> None:
        """Register the ``indexes``, ``daily_ohlcv`` and ``technical_indicators`` temp views."""
        self.indexes().createOrReplaceTempView("indexes")
        for name, fact in self.facts().items():
            fact.read().createOrReplaceTempView(name)

    def _replay(self, name: str) -> None:
        table = getattr(self, name)
        table.upsert(
            read_parquet(self.spark, f"{self._journal.path}/{name}", table.schema)
        )
