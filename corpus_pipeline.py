"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. Its
result is materialized as Parquet in shared storage, so losing an executor recomputes at most the
current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.llm import (
    jaccard_join,
    language_id,
    personal_data,
    quality_classifier,
    tables,
)
from indexloom.llm.frames import save
from indexloom.llm.queries import packing_plan
from indexloom.schemas import column_names

COLUMNS = column_names(tables.SCHEMAS["documents"])


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have a low-confidence language prediction."""
    identified = language_id.with_language(docs, language_id.fit(docs))
    return identified.where(~F.col("rejected")).select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels table and drop the documents it rejects."""
    model = quality_classifier.fit(docs, tables.read(spark, sf_dir, "labels"))
    scored = quality_classifier.with_quality(docs, model)
    return scored.where(F.col("predicted") == 1).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    components = save(jaccard_join.find_similar_documents(docs))
    return jaccard_join.drop_near_duplicates(docs.select(*COLUMNS), components)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and secrets with their entity type and recompute ``n_chars``."""
    model = personal_data.bootstrap(docs, personal_data.extract_secret_seeds(docs))
    redacted = personal_data.redact(docs.select(*COLUMNS), model)
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_plan(docs)


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing plan.

    See each stage's operator for how null, empty and duplicate values are handled. Columns outside
    the documents schema are dropped, and empty input produces an empty plan.
    """
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
