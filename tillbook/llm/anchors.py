"""Minimizer keys (anchors) that co-locate identical text windows without shuffling every window.

A window's anchor is the minimum hash of its k-grams, where k is about half the window length
(Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). It
depends only on the window's bytes, so identical windows have the same anchor, and about a dozen
adjacent windows usually share one. Matching anchors only identify candidates; a collision just
adds work downstream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from tillbook.llm.batches import iter_text_slices

# A run of consecutive windows with the same anchor. The anchor's lowest bit is set once it is
# known to occur in multiple documents.
_RUN_DTYPE = np.dtype(
    [("anchor", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4")]
)
_BUCKET_TEXT_BYTES = 4 * 1024 * 1024
_RUN_BATCH_SIZE = 250_000
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Passages:
    """Document passages concatenated in ``text``, each followed by a zero byte."""

    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray

    @classmethod
    def of(
        cls, doc_ids: np.ndarray, starts: np.ndarray, texts: list[bytes]
    ) -> "Passages":
        """Build from each passage's document ID, byte offset in that document, and content."""
        text = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        return cls(
            doc_ids, starts, np.fromiter(map(len, texts), np.int64, len(texts)), text
        )

    def window_starts(self, window: int) -> np.ndarray:
        """Return a mask of positions in ``text`` where a full window fits within one passage."""
        window_counts = np.maximum(self.lengths - window + 1, 0)
        repeats = np.column_stack(
            [window_counts, self.lengths + 1 - window_counts]
        ).ravel()
        return np.repeat(np.tile([True, False], len(window_counts)), repeats)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in ``text`` to passage indices and document byte offsets."""
        offsets = lengths_to_offsets(self.lengths + 1)
        indices = np.searchsorted(offsets, positions, side="right") - 1
        return indices, (self.starts[indices] + positions - offsets[indices]).astype(
            np.int32
        )

    def cut(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract byte ranges from ``text`` as an Arrow binary array."""
        return to_binary_array(
            self.text.take(concat_ranges(positions, lengths)), lengths
        )


def window_anchors(text: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of the window at each position, zero-padding the end of the text."""
    kgram_size = max(window // 16, 1) * 8
    padded = np.append(text, np.zeros(window, np.uint8))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    anchors = np.empty(len(text), np.uint64)
    for start in range(0, len(text), _HASH_BATCH_SIZE):
        batch_size = min(_HASH_BATCH_SIZE, len(text) - start)
        word_hashes = words[start : start + batch_size + window - 8] * GOLDEN_GAMMA
        word_hashes ^= word_hashes >> 32
        min_hashes = np.zeros(batch_size + window - kgram_size, np.uint64)
        for offset in range(0, kgram_size, 8):
            min_hashes += word_hashes[offset : offset + len(min_hashes)]
            min_hashes *= GOLDEN_GAMMA
        span = 1
        while step := min(span, len(min_hashes) - batch_size):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        anchors[start : start + batch_size] = min_hashes
    return anchors


def anchor_runs(
    text: np.ndarray, window_mask: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode the selected windows by anchor, returning starts, lengths and anchors."""
    anchors = window_anchors(text, window)
    starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(window_mask))
    lengths = np.diff(starts, append=len(text))
    starts, lengths = starts[window_mask[starts]], lengths[window_mask[starts]]
    return starts, lengths, mix64(anchors[starts])


def find_shared_ranges(docs_df: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` of windows whose anchor is in multiple documents.

    The ranges include every window shared by two documents. Runs are packed many to a row for
    the shuffle. To avoid skew, an anchor repeated within a task is sent to its bucket only once.
    Documents are sorted within partitions so a retried task partitions its runs identically.
    """
    (total_bytes,) = docs_df.agg(F.sum(length("text"))).first()
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = num_partitions * (
        1 + (total_bytes or 0) // (num_partitions * _BUCKET_TEXT_BYTES)
    )
    packed_df = docs_df.sortWithinPartitions("doc_id").mapInArrow(
        partial(_pack_runs, window=window, buckets=buckets), "bucket int, runs binary"
    )
    repartitioned_df = packed_df.repartitionById(num_partitions, "bucket")
    return repartitioned_df.groupBy("bucket").applyInArrow(
        _find_shared_in_bucket, "doc_id long, start int, stop int"
    )


def _pack_runs(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    run_buffer = []
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for row_slice, texts in iter_text_slices(batch["text"]):
            passages = Passages.of(
                doc_ids[row_slice], np.zeros(len(texts), np.int64), texts
            )
            run_starts, run_lengths, anchors = anchor_runs(
                passages.text, passages.window_starts(window), window
            )
            passage_indices, doc_offsets = passages.locate(run_starts)
            fields = [
                anchors << 1,
                passages.doc_ids[passage_indices],
                doc_offsets,
                run_lengths,
            ]
            run_buffer.append(np.asarray(np.rec.fromarrays(fields, dtype=_RUN_DTYPE)))
            if sum(map(len, run_buffer)) >= _RUN_BATCH_SIZE:
                yield _partition_runs(np.concatenate(run_buffer), buckets)
                run_buffer = []
    if run_buffer:
        yield _partition_runs(np.concatenate(run_buffer), buckets)


def _partition_runs(runs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Hash-partition runs by anchor into one packed row per bucket.

    For anchors already known to be shared, runs after the first are partitioned by document ID.
    """
    order, is_group_start, is_shared = _group_by_anchor(runs)
    runs["anchor"][order[is_shared]] |= 1
    partition_keys = runs["anchor"] >> 1
    rekey_indices = order[is_shared & ~is_group_start]
    partition_keys[rekey_indices] = mix64(runs["doc_id"][rekey_indices])
    bucket = (partition_keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket[order]))
    # Transpose the bytes to improve compression: consecutive runs have similar IDs and positions.
    records = runs.take(order).view(np.uint8).reshape(-1, _RUN_DTYPE.itemsize)
    blobs = [part.T.tobytes() for part in np.split(records, bucket_starts)[1:]]
    bucket_ids = bucket[order[bucket_starts]].astype(np.int32)
    return pa.record_batch({"bucket": bucket_ids, "runs": pa.array(blobs, pa.binary())})


def _find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    blobs = (np.frombuffer(blob, np.uint8) for blob in bucket["runs"].to_pylist())
    records = np.hstack([blob.reshape(_RUN_DTYPE.itemsize, -1) for blob in blobs])
    runs = np.ascontiguousarray(records.T).view(_RUN_DTYPE).ravel()
    order, _, is_shared = _group_by_anchor(runs)
    runs["anchor"][order[is_shared]] |= 1
    runs = runs.compress((runs["anchor"] & 1).astype(bool))
    stops = runs["start"] + runs["windows"]
    is_range_start = run_start_mask(runs["doc_id"]) | (
        runs["start"] != np.roll(stops, 1)
    )
    return pa.table(
        {
            "doc_id": runs["doc_id"][is_range_start],
            "start": runs["start"][is_range_start],
            "stop": stops[np.roll(is_range_start, -1)],
        }
    )


def _group_by_anchor(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort runs by anchor, and two masks in that order.

    The masks mark each anchor's first run and the runs whose anchor is in multiple documents.
    """
    anchors = runs["anchor"] >> 1
    order = np.argsort(anchors)
    is_group_start = run_start_mask(anchors.take(order))
    group_ids = np.cumsum(is_group_start) - 1
    is_shared_group = np.zeros(len(runs), bool)
    is_shared_group[
        group_ids[run_start_mask(runs["doc_id"][order]) & ~is_group_start]
    ] = True
    return order, is_group_start, is_shared_group[group_ids]
