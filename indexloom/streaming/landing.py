"""Parse raw CSV lines into typed rows as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from indexloom import schemas
from indexloom.functions.names import key_of_file
from indexloom.runtime import cached
from indexloom.sources.raw_lines import bad_lines, good_bars, parse_lines
from indexloom.sources.tables import read_parquet
from indexloom.streaming.job import StreamJob, write_batch

_TYPED_BARS_SCHEMA = (
    "file_key string, line_no bigint, date date, open double, high double, low double, "
    "close double, volume double"
)
_BAD_LINES_SCHEMA = f"{schemas.CSV_LINES}, reason string"


class LandedLines(StreamJob):
    """Appends valid lines to a table of typed raw bars and invalid lines to a quarantine table.

    Each line of a file is expected to arrive once. Redelivered lines are not deduplicated.
    """

    input_schema = schemas.CSV_LINES

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return parse_lines(stream_df).writeStream.foreachBatch(self.process)

    def process(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of parsed lines."""
        with cached(parsed_df):
            write_batch(good_bars(parsed_df), f"{self.folder}/raw_bars", batch_id)
            write_batch(bad_lines(parsed_df), f"{self.folder}/quarantine", batch_id)

    def bars(self) -> DataFrame:
        """Read the typed bars, including duplicate dates, as input for ``clean_bars``."""
        return read_parquet(self.spark, f"{self.folder}/raw_bars", _TYPED_BARS_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Read the quarantined lines with their rejection reasons."""
        return read_parquet(self.spark, f"{self.folder}/quarantine", _BAD_LINES_SCHEMA)

    def result(self) -> DataFrame:
        """Summarize each series: valid and invalid line counts, date range and maximum close."""
        invalid_df = self.quarantined().select(
            key_of_file("file_name").alias("file_key"), "reason"
        )
        return (
            self.bars()
            .unionByName(invalid_df, allowMissingColumns=True)
            .groupBy("file_key")
            .agg(
                F.count("date").alias("good_lines"),
                F.count("reason").alias("bad_lines"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.max("close").alias("max_close"),
            )
        )
