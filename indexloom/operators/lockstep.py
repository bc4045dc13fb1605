"""Find highly correlated index pairs with locality-sensitive hashing (LSH).

Highly correlated centred return series have a high cosine similarity, so they fall on the same side
of most random hyperplanes (Charikar, 2002). Series that agree on a whole band of hyperplanes hash
to the same bucket, a longer fingerprint filters out chance collisions, and the remaining candidates
are verified with their exact correlation. False negatives are possible; false positives are not.

Days on which only one series traded lower the cosine similarity, which is roughly the correlation
times the overlap (shared days divided by the geometric mean of the two day counts). Series are
therefore tiered by their minimum possible overlap, each tier uses as many bands as that overlap
requires, and the fingerprint filter uses each pair's actual overlap.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.operators.comovement import STRONG_CORRELATION_THRESHOLD, YEAR_DAYS
from indexloom.operators.correlation import BLOCK_SERIES, row_correlations
from indexloom.operators.packing import Points, map_packed
from indexloom.operators.skew import salted_join
from indexloom.runtime import materialize, materialize_as_parquet, get_parallelism

# Minimum overlap of each LSH tier. Below the last threshold, hashing would cost more than it
# saves, so those few series are compared with all others by brute force.
_LSH_OVERLAP_THRESHOLDS = (0.9, 0.6)
_FINGERPRINT_WORDS = 4
_FINGERPRINT_BITS = 64 * _FINGERPRINT_WORDS
_CALENDAR_WORDS = math.ceil(YEAR_DAYS / 64)
_SIGNATURE_WORD_COUNTS = {
    "calendar": _CALENDAR_WORDS,
    "tamed": _FINGERPRINT_WORDS,
    "raw": _FINGERPRINT_WORDS,
}
_HOT_BUCKET_THRESHOLD = 200
_PAIRS_PER_CALL = 64
_SERIES_PER_TASK = 16_000
# Every other band hashes returns clipped to this multiple of the median absolute non-zero return,
# so that one crash or bad tick on a day missing from the other series cannot hide a pair.
_RETURN_CLIP_FACTOR = 4.0


def lockstep_pairs(
    year: DataFrame,
    threshold: float = STRONG_CORRELATION_THRESHOLD,
    recall: float = 0.99,
    seed: int = 1,
) -> DataFrame:
    """Find nearly all index pairs with a correlation of at least ``threshold``.

    ``year`` is the output of ``trailing_year_returns``. ``recall`` is the probability of finding a
    pair exactly at the threshold with its tier's minimum overlap; other pairs have higher recall.
    The reported ``shared_days`` and ``correlation`` are exact.
    """
    tiered = _with_overlap_tier(year)
    tier_stats = (
        tiered.groupBy("tier").agg(F.count("*"), F.min("least_overlap")).collect()
    )
    candidate_dfs = [
        year.select("index_id", "index_id").limit(0).toDF("index_id_a", "index_id_b")
    ]
    for tier, size, min_overlap in tier_stats:
        series = tiered.where(F.col("tier") <= tier)
        if tier == len(_LSH_OVERLAP_THRESHOLDS):
            single_bucket = series.withColumn("buckets", F.array(F.lit(0)))
            candidate_dfs.append(
                _find_candidate_pairs(materialize(single_bucket), tier, F.lit(True))
            )
            continue
        # Larger tiers use longer bands to keep buckets small, and more bands to maintain recall.
        band_bits = size.bit_length() + 1
        bit_match_prob = 1 - math.acos(threshold * min_overlap) / math.pi
        num_bands = max(2, math.ceil(-math.log1p(-recall) / bit_match_prob**band_bits))
        signatures = _compute_signatures(series, num_bands, band_bits, seed)
        candidate_dfs.append(
            _find_candidate_pairs(signatures, tier, _is_within_hamming_bound(threshold))
        )
    candidates = reduce(DataFrame.union, candidate_dfs).distinct()
    return _verify_candidates(
        candidates, year, sum(size for _, size, _ in tier_stats), threshold
    )


def _verify_candidates(
    candidates: DataFrame, year: DataFrame, num_series: int, threshold: float
) -> DataFrame:
    """Return the candidate pairs whose exact correlation is at least ``threshold``.

    Series are hashed into blocks, and all candidates for a pair of blocks are verified together.
    Each history is then shuffled once per block it has candidates in, rather than once per pair.
    """
    num_tasks = get_parallelism(year.sparkSession)
    num_blocks = F.lit(
        max(math.isqrt(4 * num_tasks), math.ceil(num_series / BLOCK_SERIES))
    )
    block_a, block_b = (
        F.pmod(F.xxhash64(id_col), num_blocks) for id_col in candidates.columns
    )
    tile_members = materialize_as_parquet(
        candidates.select(
            (
                F.least(block_a, block_b) * num_blocks + F.greatest(block_a, block_b)
            ).alias("tile"),
            F.explode(F.array(*candidates.columns)).alias("index_id"),
            "index_id_b",
        )
        .repartition("tile", "index_id")
        .groupBy("tile", "index_id")
        .agg(F.collect_list(F.nullif("index_id_b", "index_id")).alias("partners"))
    )

    def verify_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("index_id")
        ids = tile["index_id"].to_numpy()
        returns = Points.unpack(tile).on_calendar(YEAR_DAYS)
        partners = tile["partners"].combine_chunks()
        left = partners.value_parent_indices().to_numpy()
        right = ids.searchsorted(partners.flatten().to_numpy())
        shared_days = np.empty(len(left), np.int64)
        correlation = np.empty(len(left))
        for start in range(0, len(left), _PAIRS_PER_CALL):
            chunk = slice(start, start + _PAIRS_PER_CALL)
            shared_days[chunk], correlation[chunk] = row_correlations(
                returns[left[chunk]], returns[right[chunk]]
            )
        meets_threshold = correlation >= threshold
        yield pa.record_batch(
            {
                "index_id_a": ids[left[meets_threshold]],
                "index_id_b": ids[right[meets_threshold]],
                "shared_days": shared_days[meets_threshold],
                "correlation": correlation[meets_threshold],
            }
        )

    num_tasks = max(num_tasks, math.ceil(tile_members.count() / _SERIES_PER_TASK))
    tiles = (
        tile_members.join(year, "index_id")
        .repartition(num_tasks, "tile")
        .groupBy("tile")
    )
    schema = (
        "index_id_a bigint, index_id_b bigint, shared_days bigint, correlation double"
    )
    return tiles.applyInArrow(verify_tile, schema)


def _with_overlap_tier(year: DataFrame) -> DataFrame:
    """Add the overlap lower bound ``least_overlap`` and its ``tier``.

    A pair's overlap is at least the smaller of its two bounds: two series that cover j and k of the
    n common trading days share at least j + k - n of them.
    """
    day_counts = year.select(F.explode("days").alias("day")).groupBy("day").count()
    common_days = (
        day_counts.where(2 * F.col("count") >= year.count())
        .agg(F.collect_list("day"))
        .first()[0]
    )
    covered_day_count = F.size(
        F.array_intersect("days", F.lit(np.array(common_days, np.int32)))
    )
    min_overlap = (2 * covered_day_count - len(common_days)) / F.size("days")
    tier = sum(
        (min_overlap < threshold).cast("int") for threshold in _LSH_OVERLAP_THRESHOLDS
    )
    return year.withColumns({"least_overlap": min_overlap, "tier": tier})


def _compute_signatures(
    packed: DataFrame, num_bands: int, band_bits: int, seed: int
) -> DataFrame:
    """Compute the calendar bitmap, fingerprints and LSH buckets of each non-constant series."""

    def pack_bits(bits: np.ndarray) -> pa.Array:
        padded_bits = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)])
        return pa.array(
            list(np.packbits(padded_bits, axis=1).view(np.int64)), pa.list_(pa.int64())
        )

    def hash_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        returns = Points.unpack(batch).on_calendar(YEAR_DAYS)
        is_non_constant = np.nanmin(returns, axis=1) < np.nanmax(returns, axis=1)
        returns = returns[is_non_constant]
        abs_returns = np.abs(np.where(returns == 0, np.nan, returns))
        clip_limit = _RETURN_CLIP_FACTOR * np.nanmedian(abs_returns, axis=1)[:, None]

        rng = np.random.default_rng(seed)
        fingerprints = []
        buckets = np.tile(np.arange(num_bands) << band_bits, (len(returns), 1))
        for first_band, variant in enumerate(
            [np.clip(returns, -clip_limit, clip_limit), returns]
        ):
            centred = np.nan_to_num(
                variant - np.nanmean(variant, axis=1, keepdims=True)
            )
            variant_buckets = buckets[:, first_band::2]
            hyperplanes = rng.standard_normal(
                (YEAR_DAYS, _FINGERPRINT_BITS + variant_buckets.shape[1] * band_bits)
            )
            sign_bits = centred @ hyperplanes > 0
            fingerprints.append(pack_bits(sign_bits[:, :_FINGERPRINT_BITS]))
            banded = sign_bits[:, _FINGERPRINT_BITS:].reshape(
                *variant_buckets.shape, band_bits
            )
            variant_buckets += banded @ (1 << np.arange(band_bits))
        return {
            **{
                name: batch[name].filter(is_non_constant)
                for name in ("index_id", "tier")
            },
            "calendar": pack_bits(~np.isnan(returns)),
            **dict(zip(["tamed", "raw"], fingerprints)),
            "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
        }

    array_fields = (
        f"{name} array<bigint>" for name in ("calendar", "tamed", "raw", "buckets")
    )
    hashed = map_packed(
        packed, hash_batch, f"index_id bigint, tier int, {', '.join(array_fields)}"
    )
    # Every pair comparison reads these words, and non-nullable scalar columns are by far the cheapest.
    word_cols = {
        f"{name}{i}": F.coalesce(F.get(name, i), F.lit(0))
        for name, word_count in _SIGNATURE_WORD_COUNTS.items()
        for i in range(word_count)
    }
    day_count = _count_bits("calendar{0}", _CALENDAR_WORDS)
    return materialize(
        hashed.withColumns(word_cols)
        .withColumn("day_count", day_count)
        .drop(*_SIGNATURE_WORD_COUNTS)
    )


def _count_bits(sql_template: str, words: int) -> Column:
    return F.expr(
        " + ".join(f"bit_count({sql_template.format(i)})" for i in range(words))
    )


def _is_within_hamming_bound(threshold: float) -> Column:
    """Check whether either fingerprint's Hamming distance is plausible for a true pair at this overlap."""
    shared_days = _count_bits("calendar{0}_a & calendar{0}_b", _CALENDAR_WORDS)
    day_count_product = F.col("day_count_a") * F.col("day_count_b")
    bit_mismatch_prob = (
        F.acos(threshold * shared_days / F.sqrt(day_count_product)) / math.pi
    )
    expected_distance = _FINGERPRINT_BITS * bit_mismatch_prob
    distance = F.least(
        _count_bits("tamed{0}_a ^ tamed{0}_b", _FINGERPRINT_WORDS),
        _count_bits("raw{0}_a ^ raw{0}_b", _FINGERPRINT_WORDS),
    )
    return distance <= expected_distance + 4 * F.sqrt(
        expected_distance * (1 - bit_mismatch_prob)
    )


def _find_candidate_pairs(
    signatures: DataFrame, tier: int, is_similar: Column
) -> DataFrame:
    """Find similar pairs that share a bucket and have a series in ``tier``. May return duplicates."""
    entries = signatures.drop("days", "values").withColumn(
        "bucket", F.explode("buckets")
    )
    entries = entries.drop("buckets")
    left, right = (
        entries.toDF(
            *[name if name == "bucket" else name + suffix for name in entries.columns]
        )
        for suffix in ("_a", "_b")
    )
    right = right.where(F.col("tier_b") == tier)
    collisions = salted_join(
        left, right, "bucket", spread_by=["index_id_a"], fan_out=_HOT_BUCKET_THRESHOLD
    )
    ids = F.col("index_id_a"), F.col("index_id_b")
    is_canonical_order = (F.col("tier_a") < tier) | (ids[0] < ids[1])
    return collisions.where(is_canonical_order & is_similar).select(
        F.least(*ids), F.greatest(*ids)
    )
