"""Pack documents into training sequences using best-fit decreasing, with optimality bounds.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. A
lower bound from dual feasible functions then checks whether its sequence count is optimal. In
partitions with an optimality gap, the partially filled sequences are reshuffled and repacked, so
that documents from different partitions can be combined.
"""

import itertools
import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.llm.arrays import Ragged, chunked_udf
from indexloom.llm.frames import (
    let,
    save,
    broadcast_model,
    temp_column_name,
    with_struct_fields,
)
from indexloom.llm.tokenization import Tokenizer

CAPACITY = 2048
PIECES_PER_PARTITION = 50_000
# Maximum number of steps to try for the Fekete-Schepers step functions.
_MAX_STEPS = 20
_ID_BYTES = 4
_PACKED_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, bound_gap bigint, "
    "is_open boolean"
)


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY, separator: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` for each piece.

    ``separator`` is appended to each document's tokens, so a null or empty text is one token long.
    Only documents longer than ``capacity`` are split, and all pieces except the first are full.
    ``ids`` holds little-endian unsigned 32-bit integers. Every row is treated as a document, even
    with a null or duplicate id. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokenizer_broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def encode_with_separator(texts: pa.Array) -> pa.Array:
        ids = tokenizer_broadcast.value.encode(texts)
        values = np.insert(ids.values, ids.bounds[1:], separator).astype("<u4")
        return Ragged(values, ids.lengths + 1).to_binary()

    def split_ids(ids: Column) -> Column:
        n_tokens = (F.length(ids) / _ID_BYTES).cast("int")

        def build_piece(end: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            return F.struct(
                start.cast("bigint").alias("start"),
                (end - start).cast("bigint").alias("length"),
                F.substring(
                    ids, start * _ID_BYTES + 1, (end - start) * _ID_BYTES
                ).alias("ids"),
            )

        ends = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity))
        return F.transform(ends, build_piece)

    ids = chunked_udf(encode_with_separator, "binary")(F.make_valid_utf8("text"))
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select(
            "doc_id", F.posexplode(let(F.col("ids"), split_ids)).alias("piece", "cut")
        )
        .select("doc_id", "piece", "cut.*")
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    min_gain: float = 1e-4,
) -> DataFrame:
    """Pack rows into sequences; raise ValueError unless every ``length`` is in [1, ``capacity``].

    Adds ``sequence_id``, ``offset`` (contiguous from 0) and ``bound_gap``, an upper bound on the
    sequences that the row's final partition could still save; 0 means it is optimal. Repacking
    stops when no gap remains or an iteration saves at most a fraction ``min_gain`` of its input
    sequences.

    Duplicate rows are packed individually, and empty input gives an empty result. Existing columns
    are kept unless an output column has the same name; only lengths go through the packing step.
    """
    item_column = temp_column_name()
    indexed_pieces = save(
        pieces.withColumn(item_column, F.monotonically_increasing_id())
    )
    is_valid_length = F.col("length").between(1, capacity)
    n_open_pieces, n_valid = indexed_pieces.agg(
        F.count("*"), F.count_if(is_valid_length)
    ).first()
    if n_valid < n_open_pieces:
        raise ValueError(f"Every length must be between 1 and {capacity}.")

    # A sequence takes the id of its first piece. Initially, each piece is in its own sequence.
    pending = indexed_pieces.select(
        F.col(item_column).alias("item"),
        F.col("length").cast("bigint"),
        F.col(item_column).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    n_open_sequences, completed = n_open_pieces, []
    for iteration in itertools.count():
        n_partitions = max(1, math.ceil(n_open_pieces / pieces_per_partition))
        partition_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(iteration)), F.lit(n_partitions)
        )
        packed = save(
            pending.withColumn("partition", partition_id)
            .groupBy("partition")
            .applyInArrow(lambda table: _repack(table, capacity), _PACKED_SCHEMA)
        )
        is_first = F.col("offset") == 0
        is_open = F.col("is_open")
        n_sequences, n_still_open, n_open_pieces = packed.agg(
            F.count_if(is_first), F.count_if(is_first & is_open), F.count_if(is_open)
        ).first()
        if (
            n_partitions == 1
            or not n_still_open
            or n_sequences >= (1 - min_gain) * n_open_sequences
        ):
            break
        completed.append(packed.where(~is_open))
        pending = packed.where(is_open)
        n_open_sequences = n_still_open

    assignment_column = temp_column_name()
    assignments = reduce(DataFrame.unionByName, completed, packed).select(
        F.col("item").alias(item_column),
        F.struct("sequence_id", "offset", "bound_gap").alias(assignment_column),
    )
    return with_struct_fields(
        indexed_pieces.join(assignments, item_column), F.col(assignment_column)
    ).drop(item_column, assignment_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed ``split_into_pieces`` rows into per-sequence ``ids`` and piece ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    # Bit r of ``free_space_mask`` is set if some bin has exactly r free slots.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = index, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[index], offsets[index] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual feasible function maps lengths that fit in one bin to weights that sum to at most 1, so
    the total weight is a lower bound on the bin count. This takes the best bound from the
    Fekete-Schepers family: lengths below a threshold count as zero, those that leave less free
    space than the threshold count as a full bin, and the rest are either unchanged or rounded by
    a step function.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    dual_functions = [(sizes, capacity)]
    for steps in range(1, _MAX_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        dual_functions.append(
            (
                np.where(remainder == 0, sizes * steps, quotient * capacity),
                steps * capacity,
            )
        )

    def compute_bound(weights: np.ndarray, scaled_capacity: int) -> int:
        cumulative_weights = np.cumsum(weights * counts)
        medium_weights = (
            cumulative_weights[capacity - thresholds]
            - cumulative_weights[thresholds - 1]
        )
        return int(
            np.max(
                n_large_items
                + (medium_weights + scaled_capacity - 1) // scaled_capacity
            )
        )

    return max(itertools.starmap(compute_bound, dual_functions))


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, keeping the result only if it uses fewer sequences."""
    partition = partition.sort_by("item")
    items, lengths, sequence_ids, offsets = (
        partition[column].to_numpy()
        for column in ("item", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if (new_offsets == 0).sum() < (offsets == 0).sum():
        sequence_ids = items[bin_ids]
        offsets = new_offsets
    _, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    sequence_lengths = np.bincount(sequence_indices, lengths)
    gap = len(sequence_lengths) - bin_count_lower_bound(lengths, capacity)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "bound_gap": np.full(len(items), gap, np.int64),
            "is_open": (sequence_lengths < capacity)[sequence_indices] & (gap > 0),
        }
    )
