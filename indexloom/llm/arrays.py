"""Executor-side array helpers for chunking, ragged arrays, tokenization and shingling."""

import tempfile
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes or elements per chunk, limited because kernels need up to 40x their input size in memory.
CHUNK_SIZE = 1_000_000
# Odd hash multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Variable-length rows stored as a flat array of values and an array of row lengths."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a list column's elements or a string column's bytes; null rows are empty."""
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if pa.types.is_nested(array.type):
            return cls(array.flatten().to_numpy(zero_copy_only=False), row_sizes(array))
        array = array.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset :][
            : len(array) + 1
        ]
        data = np.frombuffer(array.buffers()[2], np.uint8)
        return cls(data[offsets[0] : offsets[-1]], np.diff(offsets))

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each row, followed by the end offset of the last row."""
        return np.concatenate([[0], np.cumsum(self.lengths, dtype=np.int64)])

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row."""
        result = np.zeros(len(self.lengths), dtype)
        non_empty = self.lengths > 0
        result[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row lengths and the given values."""
        return Ragged(values, self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        return Ragged(self.values[mask], self.with_values(mask).sums())

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at the given indices."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], lengths)], lengths
        )

    def joined(self, group_sizes: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive rows into a single row."""
        return Ragged(self.values, Ragged(self.lengths, group_sizes).sums())

    def split(self, group_sizes: np.ndarray) -> Iterator["Ragged"]:
        """Split into one ragged array per group of consecutive rows."""
        values = np.split(self.values, self.joined(group_sizes).bounds[1:-1])
        return map(Ragged, values, np.split(self.lengths, np.cumsum(group_sizes)[:-1]))

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values, offsets = self.values.copy(), self.bounds
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values)
        is_first[offsets[:-1][self.lengths > 0]] = True
        return self.with_values(values).where(is_first)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's raw bytes."""
        buffers = [
            None,
            *map(pa.py_buffer, [self.bounds * self.values.itemsize, self.values]),
        ]
        array = pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)
        return array.cast(pa.binary())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    positions = np.repeat(
        starts - (np.cumsum(lengths, dtype=np.int64) - lengths), lengths
    )
    positions += np.arange(len(positions))
    return positions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def row_sizes(rows: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    sizes = (
        pc.list_value_length(rows)
        if pa.types.is_nested(rows.type)
        else pc.binary_length(rows)
    )
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def chunks(rows: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return slices of consecutive whole rows, each of about ``chunk_size`` bytes or elements."""
    sizes = row_sizes(rows)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // chunk_size)
    ).tolist() or [0]
    return map(slice, starts, [*starts[1:], len(rows)])


def chunked_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to bounded chunks of whole rows.

    The UDF is marked non-deterministic only so a filter on its result does not evaluate it twice.
    """

    def apply(rows: pa.Array) -> pa.Array:
        # Workers are reused, and Arrow's pool would otherwise retain an earlier step's peak memory.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([kernel(rows[chunk]) for chunk in chunks(rows)])

    return F.arrow_udf(apply, return_type).asNondeterministic()


def spool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spool all of a task's output batches to a temporary file, then yield them.

    Spark sends a worker's input and reads its output over one socket, which can deadlock when both
    buffers are full. Spooling defers large output until the task has consumed all of its input.
    """
    with tempfile.TemporaryFile() as spool:
        batch_metadata = [
            (batch.schema, spool.write(batch.serialize())) for batch in batches
        ]
        spool.seek(0)
        for schema, size in batch_metadata:
            yield pa.ipc.read_record_batch(pa.py_buffer(spool.read(size)), schema)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words and vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = Ragged(encoded.indices.to_numpy(), row_sizes(tokens))
    # Leading or trailing whitespace produces an empty token.
    empty_id = pc.index(encoded.dictionary, "").as_py()
    return (
        words if empty_id < 0 else words.where(words.values != empty_id)
    ), encoded.dictionary


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word in each text, after ASCII lowercasing."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    return words.with_values(hashes[words.values])


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> None:
    """Update each sequence hash in place with the corresponding next element from ``items``."""
    hashes ^= items
    hashes *= _GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` word hashes; a shorter non-empty row yields one shingle."""
    starts = words.bounds[:-1] + width * np.arange(len(words.lengths))
    num_positions = len(words.values) + width * len(words.lengths)
    padded = np.zeros(num_positions + width, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    hashes = np.zeros(num_positions, np.uint64)
    for shift in range(width):
        extend_hashes(hashes, padded[shift : shift + num_positions])
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    return Ragged(hashes[concat_ranges(starts, counts)].view(np.int64), counts)
