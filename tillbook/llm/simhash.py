"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance ``r``, their distances
to any reference fingerprint (a pivot) differ by at most ``r``. A table of distances to many pivots
therefore prunes most pairs by their largest difference, leaving few candidates to verify.

A single table over the whole corpus would still have to consider every pair, so Spark first assigns
the distinct fingerprints to buckets. The bits that vary within a bucket are split into ``r + 1``
bands. Near-duplicates agree on at least one band, so they share the sub-bucket keyed on that band.
Oversized buckets are split until none remain, which bounds per-task work without losing any edge.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
)

from tillbook.llm.arrays import run_start_mask, mix64
from tillbook.llm.batches import unique_column_name, with_text_columns
from tillbook.operators.components import find_component_roots
from tillbook.operators.sizing import broadcast_if_small, checkpoint_and_measure
from tillbook.session import reliable_checkpoint

SEED = 42
PIVOTS = mix64(np.arange(32))

_BIT_MASKS = (1 << np.arange(64)).tolist()
_NUM_SALTS = 1024
_SHINGLE_BATCH_SIZE = 50_000
_BUCKET_KEYS = ["free_bits", "fixed_value"]


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the text's 64-bit SimHash as a signed integer."""

    def fingerprint_batch(texts: list[bytes]) -> dict[str, list[int]]:
        return {
            "fingerprint": [compute_fingerprint(text, shingle_words) for text in texts]
        }

    return with_text_columns(docs, fingerprint_batch, "fingerprint long")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a bitwise majority vote over the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    forms a single shingle, and a text with no words has fingerprint zero. Tied bits are set to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Null, empty and blank texts have fingerprint zero and are
    matched normally. Long texts are not truncated, and duplicate rows are preserved. Rows with a
    null id still form edges, and a component with only such rows has a null ``component_id``. Other
    columns are ignored. Empty input returns an empty DataFrame. ``max_bucket_size`` does not affect
    the result.
    """
    fingerprints = reliable_checkpoint(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).select(
            "doc_id",
            "fingerprint",
            pmod(F.hash("doc_id"), lit(_NUM_SALTS)).alias("salt"),
        )
    )
    # Pre-aggregate by salt to bound the rows per fingerprint, however many duplicates share it.
    salted = reliable_checkpoint(
        fingerprints.groupBy("fingerprint", "salt").agg(F.min("doc_id").alias("first"))
    )
    roots = find_fingerprint_roots(salted, max_distance, max_bucket_size)
    with_roots = reliable_checkpoint(
        salted.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    min_ids_per_salt = with_roots.groupBy("root", "salt").agg(
        F.min("first").alias("first")
    )
    component_ids = min_ids_per_salt.groupBy("root").agg(
        F.min("first").alias("component_id"), collect_list("salt").alias("salts")
    )
    component_lookup = with_roots.join(
        component_ids.withColumn("salt", explode("salts")), ["root", "salt"]
    )
    return fingerprints.join(component_lookup, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicate_groups`` group, unchanged.

    If that row has duplicates, one copy is kept. Rows with a null id are dropped because downstream
    stages cannot distinguish them.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    doc_stats = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("leads"),
        count("*").alias("n_rows"),
    )
    is_canonical_col = unique_column_name(docs, "leads")
    duplicate_ids = checkpoint_and_measure(
        doc_stats.where(~col("leads") | (col("n_rows") > 1)).select(
            "doc_id", col("leads").alias(is_canonical_col)
        )
    )
    valid_docs = docs.where(col("doc_id").isNotNull())
    unique_docs = valid_docs.join(duplicate_ids.for_join(), "doc_id", "left_anti")
    canonical_copies = valid_docs.join(
        broadcast_if_small(duplicate_ids.rows.where(is_canonical_col)),
        "doc_id",
        "left_semi",
    )
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id"])).select(
        docs["*"]
    )


def find_fingerprint_roots(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 2048
) -> DataFrame:
    """Map each non-root ``fingerprint`` to ``root``, the minimum in its connected component."""
    edges = find_spanning_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, max_bucket_size
    )
    return find_component_roots(edges).withColumnRenamed("node", "fingerprint")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that span each near-duplicate component.

    A bucket emits fewer edges than it has members, however many of them are near-duplicates.
    Members are fully sorted, so a retried task produces identical edges.
    """
    if max_bucket_size < 2**max_distance:
        raise ValueError("cell_limit must be at least 2 ** max_distance")
    return (
        _assign_bounded_buckets(fingerprints, max_distance + 1, max_bucket_size)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS, "fingerprint")
        .mapInArrow(
            partial(_generate_bucket_edges, max_distance=max_distance),
            "node long, root long",
        )
    )


def _assign_bounded_buckets(
    fingerprints: DataFrame, n_bands: int, max_bucket_size: int
) -> DataFrame:
    """Return one row per fingerprint and bucket. A bucket's members differ only in its free bits."""
    masks = _long_array([~sum(_BIT_MASKS[band::n_bands]) for band in range(n_bands)])
    members = reliable_checkpoint(
        _expand_to_buckets(fingerprints.withColumn("masks", masks))
    )
    bounded_buckets = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized = checkpoint_and_measure(
            members.groupBy(*_BUCKET_KEYS)
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .where(col("size") > max_bucket_size)
            .select(
                *_BUCKET_KEYS, _split_bit_masks(col("varying"), n_bands).alias("masks")
            )
        )
        if oversized.rows.isEmpty():
            return reduce(DataFrame.unionByName, bounded_buckets, members)
        bounded_buckets.append(
            members.join(oversized.for_join(), _BUCKET_KEYS, "left_anti")
        )
        members = reliable_checkpoint(
            _expand_to_buckets(
                members.join(oversized.for_join(), _BUCKET_KEYS)
            ).distinct()
        )


def _split_bit_masks(varying_bits: Column, n_bands: int) -> Column:
    """Split the varying bits into bands and return, per band, a mask of the remaining free bits."""
    free_bits = F.filter(
        _long_array(_BIT_MASKS), lambda bit: bit.bitwiseAND(varying_bits) != 0
    )

    def exclude_band(band: Column) -> Column:
        other_bits = F.filter(free_bits, lambda _, index: index % n_bands != band)
        return aggregate(
            other_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_bands - 1)), exclude_band)


def _long_array(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _expand_to_buckets(df: DataFrame) -> DataFrame:
    exploded = df.select("fingerprint", explode("masks").alias("free_bits"))
    return exploded.withColumn("fixed_value", expr("fingerprint & ~free_bits"))


def _generate_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints, bucket_ids in _iter_complete_buckets(batches):
        nodes, roots = _build_spanning_forest(
            fingerprints.view(np.uint64), bucket_ids, max_distance
        )
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "root": roots.view(np.int64)}
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket ids from sorted batches, buffering so no bucket is split."""
    buffered = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_KEYS)],
            ]
        )
        bucket_ids = np.cumsum(run_start_mask(rows[1]) | run_start_mask(rows[2]))
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield rows[0, :last_bucket_start], bucket_ids[:last_bucket_start]
        buffered = rows[:, last_bucket_start:]
    yield buffered[0], np.zeros(buffered.shape[1], np.int64)


def _build_spanning_forest(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search each bucket with pivot filtering and link each fingerprint to its component's root."""
    pivot_table = np.bitwise_count(fingerprints ^ PIVOTS[:, None]).astype(np.int8)
    # Sort by bucket and distance to the first pivot so that candidate matches are contiguous.
    sort_keys = bucket_ids * 256 + pivot_table[0]
    order = np.argsort(sort_keys, kind="stable")
    fingerprints = fingerprints[order]
    sort_keys = sort_keys[order]
    pivot_table = pivot_table.take(order, axis=1)
    upper_bounds = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

    roots = np.arange(len(fingerprints))
    left, step = np.arange(len(fingerprints)), 1
    while len(left := left[left + step < upper_bounds[left]]):
        unmerged = left[roots[left] != roots[left + step]]
        min_distances = np.abs(
            pivot_table.take(unmerged, axis=1)
            - pivot_table.take(unmerged + step, axis=1)
        ).max(axis=0)
        candidates = unmerged[min_distances <= max_distance]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + step]
        )
        matches = candidates[distances <= max_distance]
        roots = _union_components(roots, matches, matches + step)
        step += 1
    non_roots = np.flatnonzero(fingerprints[roots] != fingerprints)
    return fingerprints[non_roots], fingerprints[roots[non_roots]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs' components and map each node to its component's minimum index."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
