"""Queries that run each corpus operator with default settings on a full input table.

Large outputs, such as token ids, are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.llm import (
    embedding_dedup,
    jaccard_join,
    language_id,
    main_text,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    spans,
    tables,
    tokenization,
    warc,
)
from indexloom.llm.frames import is_held_out
from indexloom.runtime import make_scratch_path


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the fixed rules and outlier test."""
    return quality_rules.evaluate_quality(tables.read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and a low-confidence flag."""
    docs = tables.read(spark, data_dir, "documents")
    predictions = language_id.with_language(
        docs.select("doc_id", "text"), language_id.fit(docs)
    )
    return predictions.select(
        "doc_id", _held_out_column(), "lang_pred", "score", "rejected"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return jaccard_join.find_similar_documents(
        tables.read(spark, data_dir, "documents")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, normalise the archives and read each record back by offset."""
    archive_dir = make_scratch_path(spark, "archives")
    archives = warc.write_pages(
        tables.read(spark, data_dir, "pages"), f"{archive_dir}/whole"
    )
    if (
        error_row := warc.normalise(archives, f"{archive_dir}/members")
        .dropna(subset="error")
        .first()
    ):
        raise OSError(f"{error_row.source} is damaged: {error_row.error}")
    records = warc.read_records(
        warc.read_index(spark, f"{archive_dir}/members"), with_payload=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = tables.read(spark, data_dir, "pages")
    return main_text.with_main_text(pages).select("page_id", "url", "text", "n_chars")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's format span counts and digest, plus all its PII spans as a string."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("format_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    bootstrap_result = personal_data.bootstrap(
        docs, personal_data.extract_secret_seeds(docs)
    )
    return personal_data.with_spans(docs, bootstrap_result).select(
        "doc_id",
        *map(count_spans, spans.FORMATS),
        F.sha2(spans.serialize_spans(F.col("format_spans")), 256).alias("base_sha256"),
        spans.serialize_spans(F.col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return tokenization.round_trip(docs, tables.load_standard_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return each document's score and predicted label."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit(docs, tables.read(spark, data_dir, "labels"))
    scored_docs = quality_classifier.with_quality(docs, model)
    return scored_docs.select("doc_id", _held_out_column(), "score", "predicted")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count and the smallest id in its cluster."""
    return embedding_dedup.find_similar_vectors(
        tables.read(spark, data_dir, "embeddings")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(tables.read(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    pieces = packing.split_into_pieces(docs, tables.load_standard_tokenizer())
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _held_out_column() -> Column:
    return is_held_out(F.col("doc_id")).alias("held_out")
