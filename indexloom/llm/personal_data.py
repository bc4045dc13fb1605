"""Detect personal data (PII) using known formats and bootstrapped context patterns.

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. Their adjacent
words become context patterns, such as ``call me _``. Patterns and candidate identifiers form a
bipartite graph that is scored iteratively: a pattern's confidence comes from the values it matches,
and a value takes the confidence of its best pattern. Trusted patterns can therefore find
identifiers with no known format, such as local phone numbers or obfuscated email addresses, which
in turn provide evidence for more patterns.

Uses only DataFrame expressions; no Python runs on the executors.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.llm import spans
from indexloom.llm.frames import (
    null_to_empty,
    save,
    temp_column_name,
    with_struct_fields,
)
from indexloom.operators.skew import salted_join

MIN_CONFIDENCE = 0.5
MIN_SUPPORT = 3
# Maximum number of phrase hashes (8 bytes each) to broadcast.
BROADCAST_PHRASES = 1_000_000

_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CODE_PATTERN = r"(?<![\w-])(?=[0-9_-]*+[A-Za-z])(?=(?:[A-Za-z_-]*+[0-9]){3})[\w-]{6,}+"
# Candidate identifiers: an email address or handle, an international phone number, an alphanumeric
# code with at least three digits, or a number with at least six digits. Ordinary words never match.
_IDENTIFIER_PATTERN = "|".join(
    [
        rf"(?<!{spans.EMAIL_LOCAL_CHARS}){spans.EMAIL_LOCAL_CHARS}*+{_AT}[\w-]++(?:{_DOT}[\w-]++)*+",
        spans.FORMATS["phone"].pattern,
        _CODE_PATTERN,
        r"\(?[0-9](?:[ ()./-]{0,2}+[0-9]){5,}+",
    ]
)
_IDENTIFIER_PREFILTER = r"[0-9@\[(]"
_SECRET_PATTERN = rf"""(?i:token|secret|password|api[ _-]?key)["']?\s*+[:=]\s*+["']?({_CODE_PATTERN})"""


class BootstrapResult(NamedTuple):
    """The patterns, identifiers and mentions extracted from a corpus."""

    # ``pattern``, ``kind``, ``confidence`` and ``support`` (number of distinct known values).
    patterns: DataFrame
    # ``value``, ``kind`` and ``confidence`` (1 for seeds).
    identifiers: DataFrame
    # ``text_key``, ``value``, ``start``, ``end`` and ``patterns`` for each candidate occurrence.
    mentions: DataFrame


def extract_secret_seeds(docs: DataFrame) -> DataFrame:
    """Extract codes assigned to a token, secret, password or API key as ``secret`` seeds.

    Secrets have no fixed format and share no context with the kinds that do, so ``bootstrap``
    cannot find them without these seeds.
    """
    text = F.col("text")
    secret_value = F.explode(F.regexp_extract_all(text, F.lit(_SECRET_PATTERN), 1))
    return (
        docs.where(text.contains("=") | text.contains(":"))
        .select(secret_value.alias("value"), F.lit("secret").alias("kind"))
        .distinct()
    )


def bootstrap(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    min_confidence: float = MIN_CONFIDENCE,
    min_support: int = MIN_SUPPORT,
) -> BootstrapResult:
    """Learn patterns and identifiers from all of ``docs.text``, iterating until convergence.

    A pattern's confidence for a kind is the total confidence of its known values divided by
    (distinct values + occurrences of its words without an identifier + 1), so a common word is
    never trusted. Duplicate texts count once in both the numerator and the denominator. A pattern
    is trusted if it reaches ``min_confidence`` and has at least ``min_support`` known values.

    ``seeds`` optionally supplies known identifiers as ``value`` and ``kind``, including kinds with
    no format. If several kinds tie for a value, the one whose name sorts last is used.
    """
    mentions = save(_extract_mentions(docs))
    edges = save(mentions.select("value", F.inline("patterns")).distinct())
    slot_counts = save(_count_pattern_slots(docs, mentions, min_support))

    values = mentions.select("value").distinct()
    identifiers = values.withColumn("kind", spans.detect_format(F.col("value")))
    identifiers = (
        identifiers
        if seeds is None
        else identifiers.unionByName(seeds.select("value", "kind"))
    )
    identifiers = identifiers.groupBy("value").agg(F.max("kind").alias("kind")).dropna()
    identifiers = save(identifiers.withColumn("confidence", F.lit(1.0)))
    while True:
        trusted_patterns = save(
            salted_join(edges, identifiers, "value", spread_by=["pattern"])
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("evidence"), F.count("*").alias("support"))
            .join(slot_counts, "pattern")
            .withColumn("confidence", F.col("evidence") / (F.col("slots") + 1))
            .where(
                (F.col("confidence") >= min_confidence)
                & (F.col("support") >= min_support)
            )
            .select("pattern", "kind", "confidence", "support")
        )
        if not trusted_patterns.count():
            break
        new_identifiers = save(
            salted_join(edges, trusted_patterns, "pattern", spread_by=["value"])
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .join(identifiers, "value", "left_anti")
            .select("value", "best.*")
        )
        if not new_identifiers.count():
            break
        identifiers = identifiers.unionByName(new_identifiers)
    return BootstrapResult(trusted_patterns, identifiers, mentions)


def with_spans(docs: DataFrame, bootstrap_result: BootstrapResult) -> DataFrame:
    """Add ``format_spans`` (format matches) and ``spans`` (plus identifiers learned from ``docs``).

    Every occurrence of a learned identifier is included unless a format span contains it. Both
    arrays are sorted by ``spans.sort_spans`` and are empty for null or empty text. Spans depend
    only on the text, so ids may be null or duplicated. Empty input gives empty output. Existing
    columns are preserved unless they share a name with an added column.
    """
    struct_col = temp_column_name()
    return with_struct_fields(
        _with_span_struct(docs, bootstrap_result, struct_col), F.col(struct_col)
    ).drop(struct_col)


def redact(docs: DataFrame, bootstrap_result: BootstrapResult) -> DataFrame:
    """Replace each span in ``text`` with ``<KIND>``, preserving rows, columns and null texts."""
    struct_col = temp_column_name()
    redacted_text = spans.redact_spans(F.col("text"), F.col(struct_col)["spans"])
    return (
        _with_span_struct(docs, bootstrap_result, struct_col)
        .withColumn("text", redacted_text)
        .drop(struct_col)
    )


def _with_span_struct(
    docs: DataFrame, bootstrap_result: BootstrapResult, output_col: str
) -> DataFrame:
    """Add ``output_col``, a struct of ``format_spans`` and ``spans``."""
    key_col = temp_column_name()
    learned_col = temp_column_name()
    format_col = temp_column_name()
    learned_identifiers = save(
        bootstrap_result.identifiers.where(
            F.isnull(spans.detect_format(F.col("value")))
        )
    )
    span = spans.span(F.col("kind"), F.col("start"), F.col("end"))
    learned_spans = save(
        salted_join(
            bootstrap_result.mentions,
            learned_identifiers,
            "value",
            spread_by=["text_key", "start"],
        )
        .groupBy(F.col("text_key").alias(key_col))
        .agg(F.collect_set(span).alias(learned_col))
    )
    text = null_to_empty("text")
    keyed_docs = docs.withColumns(
        {key_col: _text_key(text), format_col: spans.format_spans(text)}
    )

    def is_new_span(candidate: Column) -> Column:
        return ~F.exists(
            format_col,
            lambda existing: (existing["start"] <= candidate["start"])
            & (candidate["end"] <= existing["end"]),
        )

    new_spans = F.filter(F.coalesce(learned_col, spans.empty_spans()), is_new_span)
    span_struct = F.struct(
        F.col(format_col).alias("format_spans"),
        spans.sort_spans(F.concat(format_col, new_spans)).alias("spans"),
    )
    return (
        keyed_docs.join(learned_spans, key_col, "left")
        .withColumn(output_col, span_struct)
        .drop(key_col, learned_col, format_col)
    )


def _text_key(text: Column) -> Column:
    """Build a join key: the id separates duplicate texts, and the text hash duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text).alias("text_hash"))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract candidate identifiers with their contexts: one and two words before, two after."""

    def build_pattern(side: str, positions: tuple[int, ...], template: str) -> Column:
        words = [F.try_element_at(side, F.lit(position)) for position in positions]
        pattern_struct = F.struct(
            F.format_string(template, *words).alias("pattern"),
            F.xxhash64(*words).alias("phrase"),
        )
        return F.when(F.size(side) >= len(positions), pattern_struct)

    patterns = F.array(
        build_pattern("before", (-1,), "%s _"),
        build_pattern("before", (-2, -1), "%s %s _"),
        build_pattern("after", (1, 2), "_ %s %s"),
    )
    text = F.col("text")
    return (
        docs.where(text.rlike(_IDENTIFIER_PREFILTER))
        .select(_text_key(text).alias("text_key"), "text")
        .select("text_key", F.inline(spans.find_matches(text, _IDENTIFIER_PATTERN)))
        .withColumns(
            {side: _extract_words(F.col(side)) for side in ("before", "after")}
        )
        .select(
            "text_key",
            "value",
            "start",
            "end",
            F.array_compact(patterns).alias("patterns"),
        )
    )


def _count_pattern_slots(
    docs: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Count each pattern's distinct values plus the occurrences of its words without a value.

    Patterns with fewer than ``min_support`` values are dropped. Occurrences count once per distinct
    text: dividing by the number of copies avoids shuffling the texts to deduplicate them.
    """
    candidates = save(
        mentions.select("text_key.text_hash", "start", "value", F.inline("patterns"))
        .groupBy("pattern", "phrase")
        .agg(
            F.count_distinct("value").alias("values"),
            F.count_distinct("text_hash", "start").alias("filled"),
        )
        .where(F.col("values") >= min_support)
    )
    texts = docs.dropna(subset="text").select(
        "doc_id", "text", F.xxhash64("text").alias("key")
    )
    duplicate_counts = save(
        texts.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    )
    next_words = F.slice("words", 2, F.size("words")).alias("following")
    # Pad the last bigram with an empty string so it does not hash the same as the last word alone.
    bigram_hash = F.xxhash64("words", F.coalesce("following", F.lit("")))
    phrases = (
        salted_join(
            texts,
            duplicate_counts,
            "key",
            spread_by=["doc_id"],
            how="left",
            counted_in="copies",
        )
        .fillna({"copies": 1})
        .select("copies", _extract_words(F.col("text")).alias("words"))
        .select("copies", F.inline(F.arrays_zip("words", next_words)))
        .select(
            "copies",
            F.explode(F.array(F.xxhash64("words"), bigram_hash)).alias("phrase"),
        )
    )
    if candidates.count() <= BROADCAST_PHRASES:
        phrases = phrases.join(
            F.broadcast(candidates.select("phrase")), "phrase", "left_semi"
        )
    phrase_counts = (
        phrases.groupBy("phrase", "copies")
        .agg(F.expr("count(*) DIV copies").alias("places"))
        .groupBy("phrase")
        .agg(F.sum("places").alias("places"))
    )
    unfilled_count = F.greatest(F.col("places") - F.col("filled"), F.lit(0))
    return candidates.join(phrase_counts, "phrase", "left").select(
        "pattern", (F.col("values") + unfilled_count).alias("slots")
    )
