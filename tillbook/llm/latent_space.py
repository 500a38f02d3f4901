"""Latent semantic analysis of TF-IDF passage vectors using distributed randomised SVD.

Words are hashed to a fixed number of terms, so the model size does not depend on the corpus. A
passage is two adjacent blocks of words, and consecutive passages overlap by one block.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). The
passage-term matrix stays on the executors; only its products with thin matrices are collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    sum_over_partitions,
)
from tillbook.llm.batches import iter_row_slices, text_bytes, iter_text_slices
from tillbook.llm.characters import Sequences, hash_normalised_words
from tillbook.session import get_shared_folder, eager_shuffle_cleanup
from tillbook.sources.files import staging_folder

BLOCK_WORDS = 16
N_TERMS = 1 << 15

_PADDING_TERM = 0
_PASSAGE_BATCH_SIZE = 1024
_VECTOR_BATCH_SIZE = 512
_CHUNK_BYTES = 64 * 1024
_OVERSAMPLING = 8
_POWER_ITERATIONS = 2

_SLICE_SCHEMA = "side long, blocks binary, firsts binary"
_SLICE_BYTES = 2 * 1024 * 1024
_SLICE_PASSAGES = 12_000

# Bucket widths to which each term's list of occurrences in a slice is padded.
_WIDTHS = np.unique(np.floor(1.4 ** np.arange(40)).astype(np.intp))

# Hashed terms compress poorly, and readers buffer a whole row group of these large rows.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 * 1024 * 1024,
}

# Minimum and maximum passages per task, since every task emits a full-size partial product.
_PASSAGES_PER_TASK = (1 << 16, 1 << 21)


@dataclass(frozen=True)
class PassageGrid:
    """A batch of texts split into fixed-size blocks of terms and overlapping passages."""

    blocks: np.ndarray
    first_blocks: np.ndarray
    rows: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, words: Sequences) -> "PassageGrid":
        """Build a grid over all words. Short texts get one padded passage; empty ones get none."""
        n_blocks = np.maximum(-(-words.lengths // BLOCK_WORDS), 2) * (words.lengths > 0)
        starts = lengths_to_offsets(n_blocks)
        blocks = np.full(starts[-1] * BLOCK_WORDS, _PADDING_TERM, np.uint16)
        blocks[concat_ranges(starts[:-1] * BLOCK_WORDS, words.lengths)] = (
            1 + words.values % (N_TERMS - 1)
        )
        n_passages = np.maximum(n_blocks - 1, 0)
        first_blocks = concat_ranges(starts[:-1], n_passages)
        rows = np.repeat(np.arange(len(words)), n_passages)
        first_words = (first_blocks - starts[rows]) * BLOCK_WORDS
        return cls(blocks.reshape(-1, BLOCK_WORDS), first_blocks, rows, first_words)

    def parts(self, batch_size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (passage offset, blocks, first block indices) for each batch of passages."""
        for offset in range(0, len(self.rows), batch_size):
            starts = self.first_blocks[offset : offset + batch_size]
            yield offset, self.blocks[starts[0] : starts[-1] + 2], starts - starts[0]

    def directions(self, term_vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (passage offset, L2-normalised latent vectors) for each batch of passages."""
        for offset, blocks, first_blocks in self.parts(_PASSAGE_BATCH_SIZE):
            sums = _sum_vectors(blocks, term_vectors)
            vectors = (sums[:-1] + sums[1:])[first_blocks]
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-9)
            yield offset, vectors / norms[:, None]


def iter_word_slices(texts: pa.Array) -> Iterator[tuple[slice, Sequences]]:
    """Yield large row slices and their word hashes, tokenising in chunks that fit the CPU cache."""
    for rows in iter_row_slices(texts, _SLICE_BYTES):
        parts = [
            hash_normalised_words(chunk)
            for _, chunk in iter_text_slices(texts[rows], _CHUNK_BYTES)
        ]
        lengths = np.concatenate([part.lengths for part in parts])
        yield rows, Sequences(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )


def fit_term_vectors(
    docs: DataFrame, queries: DataFrame, rank: int = 128
) -> np.ndarray:
    """Fit IDF-weighted latent term vectors, which sum to give a passage's embedding.

    IDF and the SVD both cover every passage of both tables. The tables are weighted equally in the
    SVD; otherwise the components that distinguish the few queries would be truncated first.
    """
    spark = docs.sparkSession
    with staging_folder(
        spark, get_shared_folder(spark)
    ) as folder, eager_shuffle_cleanup(spark):
        slices = _pack_slices(docs, table=0).union(_pack_slices(queries, table=1))
        slices.write.options(**_UNCOMPRESSED_PARQUET_OPTIONS).parquet(folder)
        matrix = spark.read.schema(_SLICE_SCHEMA).parquet(folder)
        table_frequencies = _passage_frequencies(matrix)
        frequencies = table_frequencies.sum(axis=0)
        n_passages = table_frequencies[:, _PADDING_TERM]
        idf = np.log((2 + frequencies[_PADDING_TERM]) / (1 + frequencies)).astype(
            np.float32
        )
        idf[_PADDING_TERM] = 0

        max_tasks, min_tasks = (
            1 + int(n_passages.sum()) // limit for limit in _PASSAGES_PER_TASK
        )
        n_tasks = min(max(spark.sparkContext.defaultParallelism, min_tasks), max_tasks)
        weights = 1 / n_passages.clip(min=1)
        return (
            _right_singular_vectors(matrix.coalesce(n_tasks), weights, idf, rank)
            * idf[:, None]
        )


def _pack_slices(texts: DataFrame, table: int) -> DataFrame:
    """Serialise all passages, many per row, so that texts are tokenised only once for the fit."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in iter_word_slices(batch["text"]):
                for _, blocks, first_blocks in PassageGrid.of(words).parts(
                    _SLICE_PASSAGES
                ):
                    packed = [blocks.tobytes()], [
                        first_blocks.astype(np.uint16).tobytes()
                    ]
                    yield pa.record_batch(
                        [[table], *packed], ["side", "blocks", "firsts"]
                    )

    return texts.select(text_bytes()).mapInArrow(pack_partition, _SLICE_SCHEMA)


def _unpack_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each slice's table index, term blocks and the first block index of each passage."""
    for batch in batches:
        for table, blocks, first_blocks in zip(*batch.columns):
            terms = np.frombuffer(blocks.as_py(), np.uint16).reshape(-1, BLOCK_WORDS)
            yield table.as_py(), terms, np.frombuffer(
                first_blocks.as_py(), np.uint16
            ).astype(np.intp)
    pa.default_memory_pool().release_unused()


def _find_repeated_terms(
    blocks: np.ndarray, first_blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, term and prior occurrence count for each repeat in a passage."""
    # CPUs sort 32-bit integers several times faster than narrower ones.
    terms = (
        np.hstack([blocks[:-1], blocks[1:]]).take(first_blocks, axis=0).astype(np.int32)
    )
    terms.sort(axis=1)
    is_first = run_start_mask(terms.ravel())
    is_first[:: terms.shape[1]] = True
    positions = np.flatnonzero(~is_first)
    prior_counts = positions - np.maximum.accumulate(
        (positions - 1) * is_first[positions - 1]
    )
    return positions // terms.shape[1], terms.ravel()[positions], prior_counts


def _passage_frequencies(matrix: DataFrame) -> np.ndarray:
    """Count the passages containing each term, per table. The padding term stores the total."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_TERMS), np.int64)
        for table, blocks, first_blocks in _unpack_slices(batches):
            terms = blocks.take(
                np.concatenate([first_blocks, first_blocks + 1]), axis=0
            )
            slice_counts = np.bincount(terms.ravel(), minlength=N_TERMS)
            slice_counts -= np.bincount(
                _find_repeated_terms(blocks, first_blocks)[1], minlength=N_TERMS
            )
            slice_counts[_PADDING_TERM] = len(first_blocks)
            counts[table] += slice_counts
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero, "passages": counts.ravel()[nonzero]})

    partial_counts = matrix.mapInArrow(count_partition, "cell long, passages long")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    frequencies = np.zeros((2, N_TERMS), np.int64)
    frequencies.ravel()[totals["cell"].to_numpy()] = totals["passages"].to_numpy()
    return frequencies


def _right_singular_vectors(
    matrix: DataFrame, weights: np.ndarray, idf: np.ndarray, rank: int
) -> np.ndarray:
    """Approximate the top ``rank`` right singular vectors by randomised power iteration.

    The projected problem is solved with the Nyström method, which needs only the last iteration's
    basis and product.
    """
    product = np.random.default_rng(0).standard_normal(
        (N_TERMS, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = _orthonormalise(product)
        product = _gram_product(matrix, weights, idf, basis)
    factor = product @ _inverse_sqrt(_inner_products(basis, product), tolerance=1e-6)
    return np.ascontiguousarray(_orthonormalise(factor)[:, ::-1][:, :rank])


def _gram_product(
    matrix: DataFrame, weights: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the table-weighted Gram matrix of the normalised passage vectors by ``basis``."""
    shape = basis.shape
    basis_bc = matrix.sparkSession.sparkContext.broadcast(basis * idf[:, None])

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape, np.float32)
        for table, blocks, first_blocks in _unpack_slices(batches):
            scales = np.zeros((len(blocks) - 1, 1), np.float32)
            scales[first_blocks, 0] = weights[table] / _squared_norms(
                blocks, first_blocks, idf
            )
            # Each block is summed once for both of its passages and receives both projections.
            sums = _sum_vectors(blocks, basis_bc.value)
            projected = sums[:-1] + sums[1:]
            projected *= scales
            block_vectors = np.empty((len(blocks) + 1, shape[1]), np.float32)
            np.add(projected[:-1], projected[1:], out=block_vectors[1:-2])
            block_vectors[0], block_vectors[-2], block_vectors[-1] = (
                projected[0],
                projected[-1],
                0,
            )
            _accumulate_term_vectors(total, blocks, block_vectors)
        return total

    product = sum_over_partitions(matrix, multiply_partition, shape)
    basis_bc.destroy()
    product *= idf[:, None]
    return product


def _squared_norms(
    blocks: np.ndarray, first_blocks: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF vector."""
    block_sums = np.einsum("ij,ij->i", *[idf.take(blocks)] * 2)
    passages, terms, prior_counts = _find_repeated_terms(blocks, first_blocks)
    cross_terms = np.bincount(
        passages, 2 * prior_counts * idf.take(terms) ** 2, len(first_blocks)
    )
    return block_sums[first_blocks] + block_sums[first_blocks + 1] + cross_terms


def _accumulate_term_vectors(
    total: np.ndarray, blocks: np.ndarray, block_vectors: np.ndarray
) -> None:
    """Add each block's vector to the rows of ``total`` for all its terms, in place.

    ``block_vectors`` must end with an extra row of zeros. Terms of similar frequency are bucketed
    and summed together, using that row as padding.
    """
    order = np.argsort(blocks, axis=None, kind="stable")[
        np.count_nonzero(blocks == _PADDING_TERM) :
    ]
    terms = blocks.take(order)
    block_ids = np.append(order // BLOCK_WORDS, len(blocks))
    starts = np.flatnonzero(run_start_mask(terms))
    counts = np.diff(starts, append=len(terms))
    widths = _WIDTHS.take(np.searchsorted(_WIDTHS, counts))
    for width in np.flatnonzero(np.bincount(widths)):
        bucket = np.flatnonzero(widths == width)
        offsets = np.arange(width)
        indices = np.where(
            offsets < counts[bucket, None], starts[bucket, None] + offsets, len(terms)
        )
        rows = terms[starts[bucket]]
        sums = _sum_vectors(block_ids.take(indices), block_vectors)
        sums += total.take(rows, axis=0)
        total[rows] = sums


def _orthonormalise(vectors: np.ndarray) -> np.ndarray:
    """Return the left singular vectors in ascending order, with zero columns if rank-deficient."""
    return vectors @ _inverse_sqrt(_inner_products(vectors, vectors), tolerance=1e-10)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    chunks = zip(np.array_split(left, 16), np.array_split(right, 16))
    return sum(a.T.astype(np.float64) @ b.astype(np.float64) for a, b in chunks)


def _inverse_sqrt(gram: np.ndarray, tolerance: float) -> np.ndarray:
    eigvals, eigvecs = np.linalg.eigh(gram)
    above_cutoff = eigvals > tolerance * eigvals[-1]
    return (
        eigvecs * above_cutoff / np.sqrt(np.where(above_cutoff, eigvals, 1))
    ).astype(np.float32)


def _sum_vectors(indices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``, in batches that fit the CPU cache."""
    if indices.shape[1] == 1:
        return vectors.take(indices[:, 0], axis=0)
    sums = np.empty((len(indices), vectors.shape[1]), np.float32)
    ones = np.ones(indices.shape[1], np.float32)
    step = max(_VECTOR_BATCH_SIZE // indices.shape[1], 1)
    for start in range(0, len(indices), step):
        gathered = vectors.take(indices[start : start + step].T, axis=0)
        np.dot(
            ones,
            gathered.reshape(len(ones), -1),
            out=sums[start : start + step].ravel(),
        )
    return sums
