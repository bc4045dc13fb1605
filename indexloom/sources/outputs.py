"""Write named result tables, such as reports, analyses or job audit trails, to a directory."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from indexloom.runtime import run_concurrently
from indexloom.sources.series_folder import CSV_DIALECT

logger = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, "header": "true", "multiLine": "true"},
}


@dataclass(frozen=True)
class OutputFolder:
    """Writes each table to its own subdirectory as 'parquet' or, for spreadsheets, 'csv'."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table in overwrite mode and return a DataFrame that reads it back."""
        path = f"{self.path}/{name}"
        options = FORMAT_OPTIONS[self.file_format]
        rows.write.save(path, self.file_format, "overwrite", **options)
        logger.info("Wrote %s", path)
        return self.spark.read.load(path, self.file_format, rows.schema, **options)

    def write_all(
        self, tables: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write multiple tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, tables[name]())

        results = run_concurrently(
            self.spark, *[partial(build_and_write, name) for name in tables]
        )
        return dict(zip(tables, results))
