"""Build and prune the shingle sets of a corpus ahead of a similarity join.

Identical sets are deduplicated. Shingles that occur in only one set are dropped because they cannot
contribute to an overlap, as are sets that share too few shingles with the rest of the corpus to
reach the similarity threshold. Neither step introduces false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from indexloom.llm.arrays import (
    Ragged,
    chunked_udf,
    chunks,
    hash_words,
    row_sizes,
    run_start_mask,
    hash_shingles,
    spool_batches,
    make_struct_array,
)
from indexloom.llm.frames import filter_by_ids, save
from indexloom.runtime import get_parallelism

SHINGLES_PER_BUCKET = 3_000_000
TOKENS_PER_BLOCK = 750_000
_SET_SCHEMA = "doc_id bigint, size bigint, copies bigint"
# Sentinels: the key of a shingle already known to be shared, and the tag representing multiple sets.
_SHARED = _SEVERAL = 0


def profile_shingle_sets(texts_df: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ``text_hash`` and shingle set ``size``, ``digest`` and ``tag`` per ``doc_id``.

    ``tag`` is a shortened digest. ``witnesses`` counts the shingles sampled by ``_select_witnesses``.
    """

    def profile_chunk(chunk: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(chunk, width)
        digests = _compute_digests(sets)
        return make_struct_array(
            size=sets.lengths,
            witnesses=_select_witnesses(sets, percent).lengths,
            digest=pa.array(digests, pa.binary()),
            tag=_digests_to_tags(digests),
        )

    schema = "size bigint, witnesses bigint, digest binary, tag bigint"
    profile_col = chunked_udf(profile_chunk, schema)(F.col("text"))
    return (
        texts_df.select("doc_id", "text_hash", profile_col.alias("set"))
        .groupBy("doc_id")
        .agg(F.min(F.struct("text_hash", "set.*")).alias("first"))
        .select("doc_id", "first.*")
    )


def deduplicate_sets(profiles_df: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its ``copies`` count and lowest ``doc_id``."""
    first_doc = F.min(F.struct("doc_id", "text_hash")).alias("first")
    return (
        profiles_df.where(F.col("size") > 0)
        .groupBy("digest", "tag", "size", "witnesses")
        .agg(first_doc, F.count("*").alias("copies"))
        .select("digest", "tag", "size", "witnesses", "copies", "first.*")
    )


def find_shared_shingles(
    texts_df: DataFrame, sets_df: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the sets that share at least ``percent`` percent of their shingles.

    The ``shared`` column lists those shingles as structs of ``holders`` (document frequency among
    the candidate sets) and ``token`` (shingle hash). They are sorted ascending, so all sets use the
    same global ordering.
    """
    join_keys = ["doc_id", "text_hash"]
    min_unique_count = F.col("witnesses") - F.coalesce("shared", F.lit(0))
    candidates_df = save(
        sets_df.join(
            _count_shared_witnesses(texts_df, sets_df, width, percent), "tag", "left"
        )
        .where(100 * (F.col("size") - min_unique_count) >= percent * F.col("size"))
        .select(*join_keys, "size", "copies")
    )
    total_tokens = candidates_df.agg(F.sum("size")).first()[0] or 0

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return spool_batches(
            chunk.drop_columns("text").append_column(
                "tokens", _build_shingle_sets(chunk["text"], width).to_binary()
            )
            for chunk in _iter_chunks(batches)
        )

    packed_df = save(
        filter_by_ids(texts_df, candidates_df, listed=True)
        .join(candidates_df, join_keys)
        .dropDuplicates(join_keys)
        .select("doc_id", "size", "copies", "text")
        .mapInArrow(pack_shingles, f"{_SET_SCHEMA}, tokens binary")
    )
    return _with_document_frequencies(packed_df, total_tokens).where(
        100 * F.size("shared").cast("bigint") >= percent * F.col("size")
    )


def _with_document_frequencies(packed_df: DataFrame, total_tokens: int) -> DataFrame:
    """Replace each materialized set's packed ``tokens`` with its ``shared`` tokens and frequencies.

    Each block of sets pre-aggregates its token counts and shuffles them to buckets, which sum the
    counts across blocks and return them in the order received. This avoids exploding tokens into
    rows and limits skew: even a token present in every set reaches its bucket only once per block.
    """
    parallelism = packed_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_tokens / TOKENS_PER_BLOCK))

    def count_block_tokens(block: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            _unpack_numbers(block["tokens"], np.int64), return_counts=True
        )
        # Range-partition by hash so that the bucket results align with the sorted tokens.
        bucket_ids, sizes = np.unique(
            ((tokens >> 32) + 2**31) * num_partitions >> 32, return_counts=True
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bucket_ids)),
                "bucket": bucket_ids.astype(np.int32),
                "tokens": Ragged(tokens, sizes).to_binary(),
                "counts": Ragged(counts.astype(np.int32), sizes).to_binary(),
            }
        )

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(num_partitions, key).groupBy(key)

    blocks = repartition_and_group(
        packed_df.withColumn("block", F.pmod(F.hash("doc_id"), F.lit(num_partitions))),
        "block",
    )
    partial_counts_df = blocks.applyInArrow(
        count_block_tokens, "block int, bucket int, tokens binary, counts binary"
    )
    frequencies_df = repartition_and_group(partial_counts_df, "bucket").applyInArrow(
        _sum_token_counts, "block int, bucket int, holders binary"
    )
    return blocks.cogroup(repartition_and_group(frequencies_df, "block")).applyInArrow(
        _sort_tokens_by_frequency,
        f"{_SET_SCHEMA}, shared array<struct<holders: bigint, token: bigint>>",
    )


def _sum_token_counts(bucket: pa.Table) -> pa.Table:
    """Sum token counts across blocks and return the totals for each block's tokens as ``holders``."""
    _, inverse = np.unique(
        _unpack_numbers(bucket["tokens"], np.int64), return_inverse=True
    )
    frequencies = np.bincount(
        inverse, _unpack_numbers(bucket["counts"], np.int32)
    ).astype(np.int64)
    frequencies_by_block = Ragged(
        frequencies[inverse], row_sizes(bucket["tokens"]) // 8
    )
    return bucket.select(["block", "bucket"]).append_column(
        "holders", frequencies_by_block.to_binary()
    )


def _sort_tokens_by_frequency(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Return each set in a block with its shared tokens, sorted by ascending document frequency."""
    sets = Ragged(_unpack_numbers(block["tokens"], np.int64), block["size"].to_numpy())
    frequencies = _unpack_numbers(answers.sort_by("bucket")["holders"], np.int64)
    frequencies = frequencies[np.unique(sets.values, return_inverse=True)[1]]
    sets = sets.where(frequencies > 1)
    frequencies = frequencies[frequencies > 1]
    # Each set's tokens are already sorted, so the stable sort breaks ties by token.
    order = np.lexsort([frequencies, sets.owners])
    shared = sets.with_values(
        make_struct_array(holders=frequencies[order], token=sets.values[order])
    )
    return block.select(["doc_id", "size", "copies"]).append_column(
        "shared", shared.to_lists()
    )


def _count_shared_witnesses(
    texts_df: DataFrame, sets_df: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``shared`` per ``tag``: an upper bound on how many of its witnesses occur in other sets.

    This is the only step that shuffles shingles from every set, so they are packed into arrays of
    32-bit keys within each bucket. Key collisions can only increase the count.
    """
    total_witnesses = sets_df.agg(F.sum("witnesses")).first()[0] or 0
    num_buckets = max(
        get_parallelism(texts_df.sparkSession),
        math.ceil(total_witnesses / SHINGLES_PER_BUCKET),
    )

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return spool_batches(
            _bucket_witnesses(
                _build_shingle_sets(chunk["text"], width), num_buckets, percent
            )
            for chunk in _iter_chunks(batches)
        )

    return (
        texts_df.select("text")
        .mapInArrow(bucket_batches, "bucket bigint, keys binary, tags binary")
        .groupBy("bucket")
        .applyInArrow(_find_tags_with_shared_keys, "tag bigint")
        .groupBy("tag")
        .agg(F.count("*").alias("shared"))
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in chunks(batch["text"]))


def _select_witnesses(sets: Ragged, percent: int) -> Ragged:
    """Sample the witnesses: the shingles used to prove that a set is not similar to any other.

    A set can be pruned if over ``100 - percent`` percent of its shingles are unique to it. Sampling
    a hash range twice that wide is enough to show this for most texts. All sets use the same range,
    and shingles outside it are assumed to be shared, so pruning produces no false negatives.
    """
    return sets.where(
        sets.values.view(np.uint64) <= (2**64 - 1) * min(100 - percent, 50) // 50
    )


def _bucket_witnesses(sets: Ragged, buckets: int, percent: int = 0) -> pa.RecordBatch:
    """Hash-partition a chunk's witnesses and their set tags into buckets.

    A shingle shared within the chunk is sent to its bucket once, and each set containing it is
    counted in a bucket chosen by the set's tag. This prevents skew from very common passages.
    """
    tags, first_indices = np.unique(
        _digests_to_tags(_compute_digests(sets)), return_index=True
    )
    sets = _select_witnesses(sets, percent).take(first_indices)
    shared_shingles, is_shared = _find_duplicates(sets.values)

    tags = np.repeat(tags, sets.lengths)
    partition_keys = np.concatenate(
        [np.where(is_shared, tags, sets.values), shared_shingles]
    )
    keys = np.concatenate(
        [np.where(is_shared, _SHARED, sets.values), shared_shingles]
    ).astype(np.uint32)
    tags = np.concatenate([tags, np.full(len(shared_shingles), _SEVERAL)])
    bucket_ids = ((partition_keys >> 32) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    sizes = np.diff(starts, append=len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "keys": Ragged(keys[order], sizes).to_binary(),
            "tags": Ragged(tags[order], sizes).to_binary(),
        }
    )


def _find_tags_with_shared_keys(bucket: pa.Table) -> pa.Table:
    """Emit a set's tag for each of its keys that occurs with another tag or is ``_SHARED``."""
    keys = _unpack_numbers(bucket["keys"], np.uint32)
    candidate_indices = np.flatnonzero(_find_duplicates(keys)[1] | (keys == _SHARED))
    order = candidate_indices[np.argsort(keys[candidate_indices])]
    keys = keys[order]
    tags = _unpack_numbers(bucket["tags"], np.int64)[order]
    is_new_key = run_start_mask(keys)
    run_ids = np.cumsum(is_new_key, dtype=np.int32)
    has_multiple_tags = np.zeros(len(keys) + 1, bool)
    has_multiple_tags[run_ids[run_start_mask(tags) & ~is_new_key]] = True
    return pa.table(
        {
            "tag": tags[
                (has_multiple_tags[run_ids] | (keys == _SHARED)) & (tags != _SEVERAL)
            ]
        }
    )


def _unpack_numbers(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat array of ``dtype``."""
    return np.concatenate([Ragged.of(chunk).values for chunk in column.chunks]).view(
        dtype
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values that occur more than once and a mask of all their occurrences."""
    sorted_values = np.sort(values)
    duplicates = np.unique(sorted_values[~run_start_mask(sorted_values)])
    return duplicates, pc.is_in(values, pa.array(duplicates)).to_numpy(
        zero_copy_only=False
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    return hash_shingles(hash_words(texts), width).distinct()


def _compute_digests(sets: Ragged) -> list[bytes]:
    return list(
        map(xxhash.xxh3_128_digest, sets.to_binary().to_numpy(zero_copy_only=False))
    )


def _digests_to_tags(digests: list[bytes]) -> np.ndarray:
    """Truncate each digest to 64 bits, setting the low bit so it never equals ``_SEVERAL``."""
    return np.frombuffer(b"".join(digests), np.int64)[::2] | 1
