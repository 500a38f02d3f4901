"""Best-fit-decreasing bin packing of documents into training sequences, with conflict constraints.

Packing follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents
longer than a sequence are split. Conflict constraints keep sequences diverse. A sequence has a
limited number of documents per source, and at most one per duplicate cluster so that the model
does not learn to copy.

Pieces are hash-partitioned into shards of a few thousand, which are packed independently. Each
shard is a representative sample of the corpus, so a skewed source, cluster or ID is spread across
all shards.
"""

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook.llm.batches import with_text_columns
from tillbook.llm.simhash import compute_fingerprint, find_fingerprint_roots
from tillbook.llm.token_counts import COUNT_BATCH_SIZE, count_tokens_per_text
from tillbook.llm.transducer import MergeRules
from tillbook.operators.sizing import broadcast_if_small
from tillbook.session import reliable_checkpoint

_PLACEMENT_SCHEMA = "bin_id long, bin_offset long, doc_id long, piece long, doc_offset long, n_tokens long"
_BIN_BITS = 32


@dataclass(slots=True)
class _Bin:
    """An open sequence, with bitmasks of the sources and clusters it can no longer accept."""

    sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    max_distance: int = 3,
) -> DataFrame:
    """Count the tokens in ``text``, cluster near-duplicates and run ``pack_documents``.

    A cluster is a connected component of texts whose SimHash fingerprints are within Hamming
    distance ``max_distance``. Pass 0 to skip that search if near-duplicates were already removed.
    Texts are not truncated, and null or empty texts have no tokens. Token counts and fingerprints
    are computed in one call so that each task needs only one Python worker.
    """
    broadcast_rules = docs.sparkSession.sparkContext.broadcast(
        MergeRules.from_file(tokenizer_file)
    )

    def compute_stats(texts: list[bytes]) -> dict[str, np.ndarray | list[int]]:
        fingerprints = [compute_fingerprint(text, shingle_words=3) for text in texts]
        return {
            "n_tokens": count_tokens_per_text(texts, broadcast_rules.value),
            "fingerprint": fingerprints,
        }

    stats_df = with_text_columns(
        docs, compute_stats, "n_tokens long, fingerprint long", COUNT_BATCH_SIZE
    )
    stats_df = stats_df.select("doc_id", "n_tokens", "source", "fingerprint")
    return pack_documents(_assign_clusters(stats_df, max_distance), capacity)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 1,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack all document tokens into bins of ``capacity`` tokens.

    ``docs`` must have ``doc_id``, ``n_tokens``, ``source`` and ``cluster``; other columns are
    ignored. The result has one row per document ``piece``, numbered from 0: the ``n_tokens`` tokens
    starting at ``doc_offset`` are placed at ``bin_offset`` in bin ``bin_id``. A long document fills
    whole bins and its remainder is packed like a short document. The result is independent of
    partitioning, unless so many rows share an ID that a shard would exceed twice ``shard_pieces``.

    A document with a null, zero or negative count gets one row with 0 tokens and a null bin. A null
    source or cluster never conflicts, and a null ID is packed like any other. Duplicate rows are
    each packed. Equal-sized pieces are ordered by ID, and ties between bins go to the oldest bin.
    Empty input returns an empty DataFrame.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be positive")
    token_count = greatest(col("n_tokens").cast("long"), lit(0))
    last_piece = greatest(ceil(col("tokens") / capacity) - 1, lit(0))
    pieces = reliable_checkpoint(
        docs.select(
            col("doc_id").cast("long"),
            token_count.alias("tokens"),
            _hash_key("source"),
            _hash_key("cluster"),
        )
        .withColumn("piece", explode(sequence(lit(0).cast("long"), last_piece)))
        .withColumn("doc_offset", col("piece") * capacity)
        .withColumn("n_tokens", least(col("tokens") - col("doc_offset"), lit(capacity)))
        .withColumn("place", monotonically_increasing_id())
        .drop("tokens")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        sizes = shard["n_tokens"].to_numpy()
        bin_ids, offsets = pack_best_fit(
            sizes.tolist(),
            _bits(shard["source"]),
            _bits(shard["cluster"]),
            capacity,
            max_per_source,
        )
        placements = {
            "bin_id": pa.array(
                (shard["shard"].to_numpy() << _BIN_BITS) + bin_ids, mask=sizes == 0
            ),
            "bin_offset": pa.array(offsets, mask=sizes == 0),
        }
        passthrough_cols = ("doc_id", "piece", "doc_offset", "n_tokens")
        return pa.table(placements | {name: shard[name] for name in passthrough_cols})

    return (
        _assign_shards(pieces, shard_pieces)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )


def pack_best_fit(
    sizes: list[int],
    sources: list[int],
    clusters: list[int],
    capacity: int,
    max_per_source: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin ID and bin offset of each piece.

    Sources and clusters are single-bit masks, or 0 for none. Open bins are sorted by free space.
    The search starts at the fullest bin that fits the piece and moves on to emptier bins until
    the bitmasks show no conflict.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    for piece_idx, (size, source, cluster) in enumerate(zip(sizes, sources, clusters)):
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            target_bin = bins[open_bins[i][1]]
            if not (target_bin.sources & source or target_bin.clusters & cluster):
                free_space, bin_id = open_bins.pop(i)
                break
        else:
            free_space = capacity
            bin_id = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.clusters |= cluster
        target_bin.per_source[source] += 1
        if target_bin.per_source[source] >= max_per_source:
            target_bin.sources |= source
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - free_space
    return bin_ids, offsets


def _assign_clusters(docs: DataFrame, max_distance: int) -> DataFrame:
    """Add ``cluster``, the minimum fingerprint in each row's near-duplicate group."""
    if max_distance == 0:
        return docs.withColumn("cluster", col("fingerprint"))
    checkpointed_df = reliable_checkpoint(docs)
    roots = broadcast_if_small(find_fingerprint_roots(checkpointed_df, max_distance))
    cluster = coalesce("root", "fingerprint")
    return checkpointed_df.join(roots, "fingerprint", "left").withColumn(
        "cluster", cluster
    )


def _assign_shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Shard by hash of ``doc_id`` and ``piece``, rehashing skewed shards by row ID (``place``)."""
    n_shards = lit(1 + pieces.count() // shard_pieces)
    sharded_df = pieces.withColumn("shard", pmod(xxhash64("doc_id", "piece"), n_shards))
    skewed_shards = broadcast_if_small(
        sharded_df.groupBy("shard").count().where(col("count") > 2 * shard_pieces)
    )
    fallback_shard = pmod(xxhash64("place"), n_shards)
    shard = when(col("count").isNull(), col("shard")).otherwise(fallback_shard)
    return (
        sharded_df.join(skewed_shards, "shard", "left")
        .withColumn("shard", shard)
        .drop("count", "place")
    )


def _hash_key(col_name: str) -> Column:
    """Hash a column of any type, preserving nulls. A collision can only add a conflict."""
    return when(col(col_name).isNotNull(), xxhash64(col_name)).alias(col_name)


def _bits(keys: pa.ChunkedArray) -> list[int]:
    indices = keys.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if index is None else 1 << index for index in indices]
