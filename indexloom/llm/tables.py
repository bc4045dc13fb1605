"""Load the corpus tables (``<name>.parquet``) and the tokenizer from an input directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.llm.tokenization import Tokenizer

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table's columns as listed in ``SCHEMAS``. Numeric columns keep their stored types."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    columns = (
        F.col(column).cast(dtype) if dtype == "string" else column
        for column, dtype in fields
    )
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet").select(*columns)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the standard tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_standard_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load and compile the tokenizer at ``tokenizer_path``."""
    return Tokenizer.from_file(tokenizer_path(tokenizer_dir))
