"""Benchmark decontamination by latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
space. A window around each similar passage is then verified against the item by longest common
subsequence (LCS), which tolerates word insertions, deletions and substitutions. A looser
paraphrase still matches if it contains the item's answer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges, mix64, segment_sums
from tillbook.llm.batches import text_bytes
from tillbook.llm.characters import Sequences, hash_normalised_words
from tillbook.llm.latent_space import (
    BLOCK_WORDS,
    PassageGrid,
    fit_term_vectors,
    iter_word_slices,
)
from tillbook.operators.sizing import broadcast_if_small

# An item with no explicit answer is assumed to end with it, as cloze and completion items do.
ANSWER_WORDS = 6

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)
_MAX_TABLE_BITS = 22
_QUERY_BATCH_SIZE = 2048
_POSITION_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching a document to a benchmark item.

    A passage is a candidate if its similarity is at least ``cosine``. The window around it must
    then contain ``lcs_share`` of the item's words in order, or ``lcs_share_with_answer`` plus the
    verbatim answer. A match needs at least ``words`` common words, so shorter items never match.
    """

    cosine: float = 0.45
    lcs_share: float = 0.75
    lcs_share_with_answer: float = 0.5
    words: int = 8

    def needed_words(
        self, n_words: np.ndarray | int, has_answer: np.ndarray | bool
    ) -> np.ndarray:
        """Return the minimum LCS length required to match an item of ``n_words`` words."""
        share = np.where(
            has_answer, min(self.lcs_share_with_answer, self.lcs_share), self.lcs_share
        )
        return np.maximum(share * n_words, self.words)


class _BenchmarkBlock:
    """A search index over one block of benchmark items."""

    def __init__(self, table: pa.Table, term_vectors: np.ndarray):
        self.ids = table["item_id"].to_pylist()
        self.words = words = hash_normalised_words(table["text"].to_pylist())
        self.answers = hash_normalised_words(table["answer"].to_pylist())
        self.grid = PassageGrid.of(words)
        vector_batches = (vectors for _, vectors in self.grid.directions(term_vectors))
        self.directions = np.vstack([term_vectors[:0], *vector_batches])

        # Hash table from (item, word) to a bitmask of positions from the item's end, modulo 64.
        self._bits = min(len(words.values).bit_length() + 4, _MAX_TABLE_BITS)
        self._salts = self._slots(mix64(np.arange(len(words))))
        self._places = np.zeros(1 << self._bits, np.uint64)
        from_end = words.offsets[words.rows + 1] - 1 - np.arange(len(words.values))
        slots = self._slots(words.values) ^ self._salts[words.rows]
        np.bitwise_or.at(self._places, slots, 1 << (from_end % 64).astype(np.uint64))

    def answer(self, item: int) -> np.ndarray:
        """Return the word hashes of an item's answer, falling back to the item's last words."""
        return (
            self.answers[item]
            if len(self.answers[item])
            else self.words[item][-ANSWER_WORDS:]
        )

    def upper_bounds(
        self,
        items: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's upper bound on LCS length and whether it may contain the answer."""
        lengths = stops - starts
        slots = self._slots(words).take(concat_ranges(starts, lengths))
        position_masks = self._places.take(
            slots ^ np.repeat(self._salts[items], lengths)
        )
        seen = np.bitwise_or.reduceat(position_masks, lengths_to_offsets(lengths)[:-1])
        item_bound = np.bitwise_count(seen) * -(-self.words.lengths[items] // 64)
        window_bound = segment_sums(position_masks != 0, lengths_to_offsets(lengths))
        suffix_mask = (1 << ANSWER_WORDS) - 1
        may_have_answer = (self.answers.lengths[items] > 0) | (
            seen & suffix_mask == suffix_mask
        )
        return np.minimum(item_bound, window_bound), may_have_answer

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._bits).view(np.int64)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``cosine``, ``lcs_share`` and ``answer_found`` per match.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and
    punctuation. The benchmark is sized and broadcast in blocks of about ``block_bytes``, with one
    document scan per block; documents are never shuffled. The latent space is fitted on every
    passage of both tables, and every passage is searched.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        text_bytes(),
        coalesce(answer.cast("string"), lit("")).cast("binary").alias("answer"),
    ).distinct()
    (total_bytes,) = items.agg(F.sum(length("text") + length("answer") + 64)).first()
    n_blocks = 1 + (total_bytes or 0) // block_bytes
    block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))

    term_vectors = fit_term_vectors(docs, benchmark)
    term_vectors_bc = docs.sparkSession.sparkContext.broadcast(term_vectors)
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    block_matches = (
        _search_block(
            texts, items.where(block_col == block_id), term_vectors_bc, thresholds
        )
        for block_id in range(n_blocks)
    )
    return reduce(DataFrame.union, block_matches)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and match evidence for every row.

    ``item_ids`` lists all matched items, including ties. ``cosine`` and ``lcs_share`` are the
    maximum over those matches, or null for a clean document. ``answer_found`` is true if any match
    contains its answer.

    Texts are searched in full. Null and empty texts on either side never match, and an empty
    benchmark flags nothing. An item with a null id sets the flag but is not listed. Rows with the
    same ``doc_id``, including null, get the same result. Other columns are ignored, and empty input
    gives an empty result.
    """
    evidence = broadcast_if_small(
        find_benchmark_matches(docs, benchmark, thresholds)
        .groupBy(col("doc_id").alias("leaky_id"))
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            *(
                F.max(name).alias(name)
                for name in ("cosine", "lcs_share", "answer_found")
            ),
        )
    )
    joined = docs.select("doc_id").join(evidence, expr("doc_id <=> leaky_id"), "left")
    return joined.select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        "cosine",
        "lcs_share",
        coalesce("answer_found", lit(False)).alias("answer_found"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    matched_ids = broadcast_if_small(
        find_benchmark_matches(docs, benchmark, thresholds).select("doc_id").distinct()
    )
    return docs.join(
        matched_ids, docs["doc_id"].eqNullSafe(matched_ids["doc_id"]), "left_anti"
    )


def common_subsequence_length(item: list[int], window: list[int]) -> int:
    """Compute the LCS length using the bit-vector algorithm of Hyyrö (2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for mask in filter(None, map(position_masks.get, window)):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item) - unmatched.bit_count()


def _search_block(
    texts: DataFrame,
    block: DataFrame,
    term_vectors_bc: Broadcast,
    thresholds: MatchThresholds,
) -> DataFrame:
    block_bc = texts.sparkSession.sparkContext.broadcast(block.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _BenchmarkBlock(block_bc.value, term_vectors_bc.value)
        for batch in batches:
            doc_ids, matches = batch["doc_id"].to_pylist(), []
            for row_slice, words in iter_word_slices(batch["text"]):
                slice_matches = _find_leaks(
                    words, items, term_vectors_bc.value, thresholds
                )
                for (row, item), (
                    lcs_share,
                    has_answer,
                    cosine,
                ) in slice_matches.items():
                    pair = (doc_ids[row_slice.start + row], items.ids[item])
                    matches.append((*pair, cosine, lcs_share, has_answer))
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches, pa.struct(_MATCH_SCHEMA))
            )

    return texts.mapInArrow(search_partition, from_arrow_schema(_MATCH_SCHEMA))


def _find_leaks(
    words: Sequences,
    items: _BenchmarkBlock,
    term_vectors: np.ndarray,
    thresholds: MatchThresholds,
) -> dict[tuple[int, int], tuple[float, bool, float]]:
    """Return the best match for each (text, item) pair that meets the thresholds."""
    best_matches = {}
    for row, item, cosine, start, stop in _find_candidates(
        words, items, term_vectors, thresholds
    ):
        item_words = items.words[item]
        window = words.values[start:stop]
        lcs_length = common_subsequence_length(item_words.tolist(), window.tolist())
        has_answer = items.answer(item).tobytes() in window.tobytes()
        if lcs_length >= thresholds.needed_words(len(item_words), has_answer):
            evidence = (
                lcs_length / len(item_words),
                has_answer,
                round(min(cosine, 1.0), 4),
            )
            best_matches[row, item] = max(
                evidence, best_matches.get((row, item), evidence)
            )
    return best_matches


def _find_candidates(
    words: Sequences,
    items: _BenchmarkBlock,
    term_vectors: np.ndarray,
    thresholds: MatchThresholds,
) -> Iterator[tuple[int, int, float, int, int]]:
    """Yield ``(row, item, cosine, start, stop)`` for the word window around each similar passage.

    Windows with too few of the item's words, regardless of order, cannot match and are pruned.
    """
    grid = PassageGrid.of(words)
    for passages, queries, cosines in _find_similar_passages(
        grid, items, term_vectors, thresholds.cosine
    ):
        rows, item_rows = grid.rows[passages], items.grid.rows[queries]
        item_lengths = items.words.lengths[item_rows]
        aligned = (
            words.offsets[rows]
            + grid.first_words[passages]
            - items.grid.first_words[queries]
        )
        padding = BLOCK_WORDS + item_lengths // 4
        span = (
            np.maximum(item_lengths, 2 * BLOCK_WORDS) + items.answers.lengths[item_rows]
        )
        starts = np.maximum(aligned - padding, words.offsets[rows])
        stops = np.minimum(aligned + span + padding, words.offsets[rows + 1])
        max_lcs, may_have_answer = items.upper_bounds(
            item_rows, words.values, starts, stops
        )
        mask = max_lcs >= thresholds.needed_words(item_lengths, may_have_answer)
        yield from zip(
            *(arr[mask].tolist() for arr in (rows, item_rows, cosines, starts, stops))
        )


def _find_similar_passages(
    grid: PassageGrid,
    items: _BenchmarkBlock,
    term_vectors: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for passage_offset, vectors in grid.directions(term_vectors):
        for query_offset in range(0, len(items.directions), _QUERY_BATCH_SIZE):
            cosines = (
                vectors
                @ items.directions[query_offset : query_offset + _QUERY_BATCH_SIZE].T
            )
            hits = np.flatnonzero(cosines >= min_cosine)
            for chunk in np.split(
                hits, range(_POSITION_BATCH_SIZE, len(hits), _POSITION_BATCH_SIZE)
            ):
                passages, queries = np.divmod(chunk, cosines.shape[1])
                yield passage_offset + passages, query_offset + queries, cosines.ravel()[
                    chunk
                ]
