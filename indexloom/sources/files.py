"""File utilities that use the Hadoop FileSystem API to work on any storage Spark supports."""

from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from indexloom.runtime import default_setting, get_parallelism

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a path's modification time in epoch milliseconds, or 0 if it is not tracked."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getModificationTime()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    return len(_glob(spark, pattern))


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match a glob pattern."""
    return [status.getPath().getName() for status in _glob(spark, pattern)]


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def load(spark: SparkSession, reader: DataFrameReader, path: str) -> DataFrame:
    """Load a directory, capping file listing parallelism to avoid one task per subdirectory."""
    with default_setting(spark, _LISTING_PARALLELISM_KEY, get_parallelism(spark)):
        return reader.load(path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    jpath = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        jpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jpath,
    )


def _glob(spark: SparkSession, pattern: str) -> Any:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or []
