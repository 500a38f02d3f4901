"""NumPy helpers and distributed array summation."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BLOCK_SIZE = 8192
_BLOCKS_PER_BATCH = 64
_BLOCK_SCHEMA = "first long, values binary"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with SplitMix64. Distinct integers never collide."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    hashes = (hashes ^ (hashes >> 30)) * _MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty segments."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning codes and distinct values in order of appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap consecutive segments of a byte array as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1.0 + np.tanh(0.5 * logits))


def sum_over_shards(
    df: DataFrame, compute: Callable[[pa.Table], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``compute`` to each ``shard`` group and sum the resulting arrays.

    Executors sum the arrays block by block, so the driver collects only one array of ``shape``.
    """

    def compute_blocks(shard: pa.Table) -> pa.Table:
        return _split_into_blocks(compute(shard))

    return _sum_blocks(
        df.groupBy("shard").applyInArrow(compute_blocks, _BLOCK_SCHEMA), shape
    )


def sum_over_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Like ``sum_over_shards``, but stream each partition to ``compute`` without shuffling rows."""

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _split_into_blocks(compute(batches)).to_batches(_BLOCKS_PER_BATCH)
        pa.default_memory_pool().release_unused()

    return _sum_blocks(df.mapInArrow(compute_blocks, _BLOCK_SCHEMA), shape)


def _split_into_blocks(array: np.ndarray) -> pa.Table:
    values = array.astype(np.float32, copy=False).ravel()
    offsets = np.arange(0, len(values), _BLOCK_SIZE)
    sizes = np.diff(offsets, append=len(values)) * values.itemsize
    return pa.table(
        {"first": offsets, "values": to_binary_array(values.view(np.uint8), sizes)}
    )


def _sum_blocks(blocks_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    def sum_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(values, np.float32).astype(np.float64)
            for batch in batches
            for values in batch["values"].to_pylist()
        )
        yield pa.record_batch(
            {"first": [key[0]], "values": [total.astype(np.float32).tobytes()]}
        )

    result = np.zeros(shape, np.float32)
    for offset, values in (
        blocks_df.groupBy("first").applyInArrow(sum_partials, _BLOCK_SCHEMA).collect()
    ):
        result.ravel()[offset : offset + _BLOCK_SIZE] = np.frombuffer(
            values, np.float32
        )
    return result
