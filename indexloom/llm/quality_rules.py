"""Unsupervised quality filtering: two fixed rules, then robust outlier detection.

Outliers are detected per language and source. Uses only DataFrame expressions; no Python runs on
the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.llm import robust_covariance
from indexloom.llm.frames import ASCII_WHITESPACE, let, null_to_empty, save, total
from indexloom.operators.skew import salted_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_GROUP_DOCS = 60
FALSE_REJECTION_RATE = 1e-9
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Outlier detection features, mapped to their minimum standard deviations. The log and arcsine
# square root transforms make ratios and proportions roughly normal and stabilise their variance.
STATISTICS = {
    "ln(word_chars / n_words)": 0.10,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_marks / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}
_GLOBAL_GROUP = "*"


def evaluate_quality(
    docs: DataFrame,
    *,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    min_group_docs: int = MIN_GROUP_DOCS,
    support: float = robust_covariance.SUPPORT_FRACTION,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` per row.

    Each document that passes the fixed rules in ``compute_text_counts`` is compared with the
    minimum covariance determinant estimate of the passing documents for its ``lang`` and
    ``source``. Groups with fewer than ``min_group_docs`` of these use the corpus-wide estimate. A
    document is rejected if its Mahalanobis ``distance`` exceeds the threshold that would reject a
    fraction ``false_rejection_rate`` of normally distributed data.

    Null or empty text fails the fixed rules, and documents that fail them have a null distance. A
    null language or source is treated as a regular grouping value. Rows with null ids and duplicate
    rows are evaluated and counted individually, and all points tied at the boundary of an
    estimate's support are included in it. Empty input gives empty output. Other columns are
    ignored.
    """
    point = F.when(~F.col("base_failed"), F.expr(f"array({', '.join(STATISTICS)})"))
    doc_stats = save(
        compute_text_counts(docs).withColumn(
            "group", F.to_json(F.struct("lang", "source"))
        )
    ).withColumn("point", point)
    group_keys = F.explode(F.array("group", F.lit(_GLOBAL_GROUP))).alias("group")
    estimates = robust_covariance.estimate(
        doc_stats.where(~F.col("base_failed")).select("doc_id", "point", group_keys),
        list(STATISTICS.values()),
        support=support,
    ).select("group", "size", F.struct("centre", "precision").alias("estimate"))

    global_estimate = (
        estimates.where(F.col("group") == _GLOBAL_GROUP).select("estimate").scalar()
    )
    group_estimates = estimates.where(F.col("size") >= min_group_docs)
    critical_value = robust_covariance.chi_square_critical_value(
        false_rejection_rate, len(STATISTICS)
    )
    return (
        salted_join(
            doc_stats, group_estimates, "group", spread_by=["doc_id"], how="left"
        )
        .withColumn("estimate", F.coalesce("estimate", global_estimate))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "point", "estimate.*")
        .withColumn(
            "distance",
            F.sqrt(
                F.abs(robust_covariance.squared_mahalanobis_distance(len(STATISTICS)))
            ),
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("distance") <= critical_value**0.5)
        )
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text and flag texts that are too short or too repetitive.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a 5-gram that occurs more than
    once.
    """
    text = F.col("text")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
    )
    words = F.regexp_extract_all(text, F.lit(f"[^{ASCII_WHITESPACE}]+"), 0)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(text, F.lit(r"\p{P}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    keys = ["doc_id", "lang", "source"]
    return (
        docs.select(*keys, null_to_empty("text").alias("text"))
        .withColumns({"words": words, "lines": lines})
        .select(
            *keys, *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Most texts have none, so n-grams are only sorted when their hashes contain a duplicate.
    """
    num_ngrams = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    shifted_words = [
        F.slice(words, shift, num_ngrams) for shift in range(1, REPEAT_WINDOW + 1)
    ]
    hashes = F.transform(F.arrays_zip(*shifted_words), lambda ngram: F.xxhash64(ngram))

    def build_ngram(_: Column, start: Column) -> Column:
        ngram = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(ngram.alias("window"), start.alias("at"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, non_overlapping_length))

    starts = let(
        F.sort_array(F.transform(shifted_words[0], build_ngram)), find_duplicate_starts
    )
    return F.when(F.size(F.array_distinct(hashes)) == num_ngrams, 0).otherwise(
        let(starts, count_covered_words)
    )
