"""Exact substring deduplication across documents using run-length compressed indexes.

A large corpus does not fit in one index, so Spark partitions the text to co-locate identical byte
windows in small indexes. Each index streams matching statistics and marks long matches with an
earlier document as duplicates.

1. Use anchors to filter out text that cannot occur in another document, usually most of the corpus.
2. Sort the remaining text to cluster similar passages, and index it in batches. These batches are
   highly repetitive, and only one copy per batch stays unmarked, however many there are.
3. Group the unmarked windows by anchor and index them again to find all remaining matches.
   Windows with a skewed anchor are keyed by their own bytes instead and salted across all tasks,
   with the earliest occurrence replicated to each salt.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    xxhash64,
)

from tillbook.llm.anchors import (
    Passages,
    anchor_runs,
    find_shared_ranges,
    window_anchors,
)
from tillbook.llm.arrays import run_start_mask, lengths_to_offsets, find_true_runs
from tillbook.llm.batches import (
    iter_row_slices,
    text_bytes,
    iter_text_slices,
    unique_column_name,
    with_struct_fields,
)
from tillbook.llm.run_length_index import RunLengthIndex
from tillbook.operators.sizing import checkpoint_and_measure
from tillbook.session import (
    reliable_checkpoint,
    get_shared_folder,
    eager_shuffle_cleanup,
)
from tillbook.sources.files import staging_folder

WINDOWS_PER_CHUNK = 256
INDEX_BYTES = 1024 * 1024

_SPAN_SCHEMA = "doc_id long, start int, stop int, key long, text binary"
_OUTPUT_COLUMN_TYPES = {
    "kept_text": "string",
    "kept_bytes": "binary",
    "removed_spans": "array<struct<start: int, stop: int>>",
}


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, anchor_limit: int = 4096
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Adds ``removed_spans`` (the maximal UTF-8 byte ranges removed), ``kept_bytes`` (the remaining
    bytes) and ``kept_text`` (the remaining bytes decoded, with partial characters dropped).

    Matches are computed on the original input, may overlap, and never cross document boundaries.
    Repeats within a document are retained. Null and empty texts produce empty results. Rows with
    the same id are treated as copies of one document and get the same spans. Rows with a null id
    are excluded from matching. Existing output columns are overwritten, and other columns pass
    through. Empty input returns an empty DataFrame. ``anchor_limit`` bounds per-task memory and
    does not affect the result.
    """
    ranges_col = unique_column_name(docs, "marks")
    duplicates = _find_repeated_windows(docs, window, anchor_limit).withColumnRenamed(
        "ranges", ranges_col
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_COLUMN_TYPES.items()
    )

    @arrow_udf(schema)
    def remove_windows_udf(texts: pa.Array, window_ranges: pa.Array) -> pa.Array:
        return _remove_windows(texts, window_ranges, window)

    result_struct = remove_windows_udf.asNondeterministic()(text_bytes(), ranges_col)
    marked = docs.join(duplicates, "doc_id", "left").select(docs["*"], ranges_col)
    return with_struct_fields(marked, result_struct, list(_OUTPUT_COLUMN_TYPES)).drop(
        ranges_col
    )


def _find_repeated_windows(
    docs: DataFrame, window: int, anchor_limit: int
) -> DataFrame:
    """Return the ``ranges`` of duplicate window start positions for each affected document."""
    if not 8 <= window <= 2048:
        raise ValueError("window must be from 8 to 2048 bytes")
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_bytes()).where(
        "doc_id IS NOT NULL"
    )
    # An anchor's carry-over windows must fit in one index together with the next batch.
    anchor_limit = min(anchor_limit, INDEX_BYTES // (4 * window))

    with staging_folder(
        spark, get_shared_folder(spark)
    ) as folder, eager_shuffle_cleanup(spark):
        candidates = _materialise(
            _collect_ranges(find_shared_ranges(texts, window)), f"{folder}/suspects"
        )
        chunks = texts.join(candidates, "doc_id").mapInArrow(
            partial(_extract_candidate_chunks, window), _SPAN_SCHEMA
        )
        first_pass = _materialise(
            _materialise(chunks, f"{folder}/pieces")
            .repartitionByRange("key", "doc_id", "start")
            .sortWithinPartitions("key", "doc_id")
            .mapInArrow(partial(_mark_within_similar_chunks, window), _SPAN_SCHEMA),
            f"{folder}/alike",
        )
        second_pass = (
            _split_skewed_keys(
                first_pass.where("key IS NOT NULL"), window, anchor_limit
            )
            .repartition("key")
            .sortWithinPartitions("key", "doc_id")
            .mapInArrow(partial(_mark_within_keys, window), _SPAN_SCHEMA)
        )
        return reliable_checkpoint(
            _collect_ranges(first_pass.where("key IS NULL").unionByName(second_pass))
        )


def _materialise(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _collect_ranges(window_ranges: DataFrame) -> DataFrame:
    """Collect each document's distinct ranges into an array bounded by the document's length."""
    # Pack start and length. A long's hash XORs its halves, so packing start and stop would collide.
    packed = shiftleft(col("start").cast("long"), 32) + (col("stop") - col("start"))
    return window_ranges.groupBy("doc_id").agg(collect_set(packed).alias("ranges"))


def _merge_ranges(packed_ranges: Iterable[int], widen: int = 0) -> list[list[int]]:
    """Extend each packed range by ``widen``, then merge overlapping and adjacent ranges."""
    merged: list[list[int]] = []
    for packed in sorted(packed_ranges):
        start, length = divmod(packed, 1 << 32)
        stop = start + length + widen
        if not merged or start > merged[-1][1]:
            merged.append([start, stop])
        elif stop > merged[-1][1]:
            merged[-1][1] = stop
    return merged


def _extract_candidate_chunks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract candidate windows in short chunks, each keyed by its minimum anchor."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], INDEX_BYTES):
            chunks = [
                (
                    doc_id,
                    offset,
                    text[offset : min(offset + WINDOWS_PER_CHUNK, stop) + window - 1],
                )
                for doc_id, text, candidate_ranges in zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    texts,
                    batch["ranges"][row_slice].to_numpy(zero_copy_only=False),
                )
                for start, stop in _merge_ranges(candidate_ranges.tolist())
                for offset in range(start, stop, WINDOWS_PER_CHUNK)
            ]
            doc_ids, starts, chunk_texts = zip(*chunks)
            passages = Passages.of(
                np.array(doc_ids), np.array(starts), list(chunk_texts)
            )
            anchors = window_anchors(passages.text, window)
            anchors[~passages.window_starts(window)] = np.iinfo(np.uint64).max
            offsets = lengths_to_offsets(passages.lengths + 1)[:-1]
            keys = np.minimum.reduceat(anchors, offsets)
            yield _build_span_batch(
                passages, offsets, passages.lengths - window + 1, window, keys
            )


def _mark_within_similar_chunks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans with null key and text, and the remaining spans keyed by anchor."""
    for passages in map(_to_passages, _iter_index_batches(batches)):
        is_duplicate = _has_earlier_occurrence(
            passages, _window_classes(passages, window)
        )
        yield _build_marked_batch(passages, is_duplicate)
        unmarked = passages.window_starts(window) & ~is_duplicate
        offsets, counts, anchors = anchor_runs(passages.text, unmarked, window)
        yield _build_span_batch(passages, offsets, counts, window, anchors)


def _mark_within_keys(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Mark duplicate windows in spans sorted by key and document.

    A key can cross a batch boundary, so the last key's distinct windows carry over to the next index.
    """
    carryover = None
    for rows in _iter_index_batches(map(_drop_singleton_keys, batches)):
        if carryover:
            rows = pa.concat_batches(
                [carryover.select(rows.schema.names).cast(rows.schema), rows]
            )
        passages = _to_passages(rows)
        keys = rows["key"].to_numpy()
        classes = _window_classes(passages, window)
        is_duplicate = _has_earlier_occurrence(passages, classes)
        yield _build_marked_batch(passages, is_duplicate)
        is_last_key = np.repeat(keys == keys[-1], passages.lengths + 1)
        unmarked = np.flatnonzero(
            passages.window_starts(window) & ~is_duplicate & is_last_key
        )
        carryover_mask = np.zeros(len(is_duplicate), bool)
        carryover_mask[unmarked[np.unique(classes[unmarked], return_index=True)[1]]] = (
            True
        )
        offsets, stops = find_true_runs(carryover_mask)
        carryover_keys = np.full(len(offsets), keys[-1])
        carryover = _build_span_batch(
            passages, offsets, stops - offsets, window, carryover_keys
        )


def _drop_singleton_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop spans whose key is known to occur only once, since they cannot have a match."""
    is_key_start = run_start_mask(batch["key"].to_numpy())
    is_singleton = np.zeros(len(batch), bool)
    is_singleton[1:-1] = is_key_start[1:-1] & is_key_start[2:]
    return batch.filter(~is_singleton)


def _iter_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each fit in one index."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"], INDEX_BYTES)
    )


def _to_passages(rows: pa.RecordBatch) -> Passages:
    doc_ids = rows["doc_id"].to_numpy()
    starts = rows["start"].to_numpy()
    return Passages.of(doc_ids, starts, rows["text"].to_pylist())


def _window_classes(passages: Passages, window: int) -> np.ndarray:
    """Map each window position to a representative position shared by all identical windows."""
    sources, lengths = RunLengthIndex.build(
        passages.text, passages.lengths
    ).matching_statistics()
    # Long matches chain all occurrences of a window to the one that sorts first.
    matched = np.flatnonzero(lengths >= window)
    parents = np.arange(len(sources), dtype=np.int32)
    parents[matched] = sources[matched]
    pending = matched
    while len(pending := pending[parents[parents[pending]] != parents[pending]]):
        parents[pending] = parents[parents[pending]]
    return parents


def _has_earlier_occurrence(passages: Passages, classes: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that also occur in ``passages`` with a smaller document id."""
    doc_ids = np.repeat(passages.doc_ids, passages.lengths + 1)
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, classes, doc_ids)
    return min_doc_ids.take(classes) < doc_ids


def _build_marked_batch(passages: Passages, is_duplicate: np.ndarray) -> pa.RecordBatch:
    offsets, stops = find_true_runs(is_duplicate)
    null_columns = {
        "key": pa.nulls(len(offsets), pa.int64()),
        "text": pa.nulls(len(offsets), pa.binary()),
    }
    return pa.record_batch(_places(passages, offsets, stops - offsets) | null_columns)


def _build_span_batch(
    passages: Passages,
    offsets: np.ndarray,
    counts: np.ndarray,
    window: int,
    keys: np.ndarray,
) -> pa.RecordBatch:
    content = {
        "key": keys.view(np.int64),
        "text": passages.cut(offsets, counts + window - 1),
    }
    return pa.record_batch(_places(passages, offsets, counts) | content)


def _places(
    passages: Passages, offsets: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    rows, starts = passages.locate(offsets)
    stops = starts + counts.astype(np.int32)
    return {"doc_id": passages.doc_ids[rows], "start": starts, "stop": stops}


def _split_skewed_keys(spans: DataFrame, window: int, limit: int) -> DataFrame:
    """Explode anchors with over ``2 * window * limit`` bytes into individual salted windows."""
    size = F.sum(col("stop") - col("start") + window)
    skewed_keys = checkpoint_and_measure(
        spans.select("key", "start", "stop")
        .groupBy("key")
        .agg(size.alias("size"))
        .where(col("size") > 2 * window * limit)
        .select("key")
    ).for_join()
    position = explode(sequence("start", col("stop") - 1)).alias("position")
    text = substring("text", col("position") - col("start") + 1, window)
    windows = (
        spans.join(skewed_keys, "key", "left_semi")
        .distinct()
        .select("*", position)
        .select("doc_id", col("position").alias("start"), text.alias("text"))
    )
    unskewed_spans = spans.join(skewed_keys, "key", "left_anti").drop("stop")
    return unskewed_spans.unionByName(_salt_keys_with_earliest(windows))


def _salt_keys_with_earliest(windows: DataFrame) -> DataFrame:
    """Salt each window's ``key`` across tasks and replicate its earliest occurrence to each salt.

    Comparing against the earliest occurrence is enough to detect a duplicate, so no match is lost.
    """
    n_salts = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("doc_id", "start"), lit(n_salts))
    salted = windows.withColumn("salt", salt)
    earliest = (
        salted.groupBy("text", "salt")
        .agg(F.min(struct("doc_id", "start")).alias("first"))
        .groupBy("text")
        .agg(F.min("first").alias("first"), collect_list("salt").alias("salts"))
        .select("first.*", "text", explode("salts").alias("salt"))
        .where(col("salt") != salt)
    )
    return (
        salted.unionByName(earliest)
        .withColumn("key", xxhash64("text", "salt"))
        .drop("salt")
    )


def _remove_windows(texts: pa.Array, window_ranges: pa.Array, window: int) -> pa.Array:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    result_type = pa.struct(
        zip(_OUTPUT_COLUMN_TYPES, (pa.string(), pa.binary(), spans_type))
    )
    results = [pa.array([], result_type)]
    for row_slice, text_batch in iter_text_slices(texts):
        rows = []
        for text, packed_ranges in zip(
            text_batch, window_ranges[row_slice].to_numpy(zero_copy_only=False)
        ):
            spans = (
                []
                if packed_ranges is None
                else _merge_ranges(packed_ranges.tolist(), widen=window - 1)
            )
            boundaries = [
                0,
                *(boundary for span in spans for boundary in span),
                len(text),
            ]
            kept_parts = [
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            ]
            kept_text = "".join(part.decode(errors="ignore") for part in kept_parts)
            rows.append((kept_text, b"".join(kept_parts), list(map(tuple, spans))))
        results.append(pa.array(rows, result_type))
    return pa.concat_arrays(results)
