"""Calibrated logistic regression over hashed sparse features.

The labelled sample is hash-partitioned into shards of a few megabytes. Each shard is fitted in its
own task by dual coordinate descent and the weights are averaged (Mann et al., "Efficient
Large-Scale Distributed Training of Conditional Maximum Entropy Models", 2009). A fifth of the
sample is held out to calibrate margins into probabilities with Platt scaling.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, pmod, xxhash64

from tillbook.llm.arrays import run_start_mask, segment_sums, sigmoid, sum_over_shards
from tillbook.llm.batches import iter_text_slices, with_text_columns
from tillbook.session import reliable_checkpoint

SHARD_BYTES = 3 * 1024 * 1024
EPOCHS = 6

_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with one row per text."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls,
        n_rows: int,
        ngrams: Iterable[tuple[np.ndarray, np.ndarray]],
        hash_bits: int,
    ) -> "SparseRows":
        """Count each row's n-grams in ``2 ** hash_bits`` hash buckets, one per column."""
        dtype = np.uint32 if n_rows << hash_bits < 1 << 32 else np.uint64
        coords = (
            (rows, (hashes >> 64 - hash_bits).astype(dtype)) for rows, hashes in ngrams
        )
        keys = np.concatenate(
            [(rows.astype(dtype) << hash_bits) | columns for rows, columns in coords]
        )
        keys.sort()
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        keys = keys[run_starts]
        offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=dtype) << hash_bits)
        return cls(offsets, (keys & (1 << hash_bits) - 1).astype(np.int32), counts)

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and the given values."""
        return replace(self, values=values.astype(np.float32, copy=False))

    def without_zeros(self) -> "SparseRows":
        """Return a copy with explicitly stored zeros removed."""
        nonzero = np.flatnonzero(self.values)
        offsets = np.searchsorted(nonzero, self.offsets)
        return SparseRows(offsets, self.columns[nonzero], self.values[nonzero])

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return segment_sums(weights.take(self.columns) * self.values, self.offsets)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        split_points = self.offsets[1:-1]
        return zip(
            np.split(self.columns, split_points), np.split(self.values, split_points)
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear text classifier with Platt scaling parameters that map margins to log-odds."""

    features: Callable[[list[bytes]], SparseRows]
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return the uncalibrated margin of each text."""
        return self.features(texts).dot(self.weights) + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the calibrated probability of label 1 for each text."""
        return sigmoid(self.slope * self.margins(texts) + self.intercept)


@dataclass(frozen=True)
class TrainingSet:
    """A labelled sample split into training shards and a calibration set."""

    shards: DataFrame
    calibration: DataFrame
    class_sizes: tuple[int, int]

    @classmethod
    def of(cls, sample: DataFrame) -> "TrainingSet":
        """Deduplicate ``sample_labelled_documents`` output by text, checkpoint and split by hash."""
        min_doc_id = F.min("doc_id").alias("doc_id")
        max_label = F.max("label").alias("label")
        deduped_df = reliable_checkpoint(
            sample.groupBy("text").agg(min_doc_id, max_label)
        )
        is_calibration = pmod(F.hash("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
        train_df = deduped_df.where(~is_calibration)
        n_rows, n_positive, total_length = train_df.agg(
            count("*"), count_if(col("label") == 1), F.sum(length("text"))
        ).first()
        shard = pmod(xxhash64("doc_id"), lit(1 + (total_length or 0) // SHARD_BYTES))
        class_sizes = (n_rows - n_positive, n_positive)
        return cls(
            train_df.withColumn("shard", shard),
            deduped_df.where(is_calibration),
            class_sizes,
        )

    def fit(
        self,
        features: Callable[[list[bytes], np.ndarray], SparseRows],
        n_features: int,
        cost: float,
    ) -> tuple[np.ndarray, float]:
        """Fit and return the weights and bias. ``cost`` is the inverse regularisation strength."""
        total_rows = sum(self.class_sizes)

        def fit_shard(shard: pa.Table) -> np.ndarray:
            shard = shard.sort_by("doc_id")
            labels = shard["label"].to_numpy()
            rows = [
                row
                for batch_slice, texts in iter_text_slices(shard["text"])
                for row in features(texts, labels[batch_slice])
            ]
            return _dual_coordinate_descent(rows, labels, n_features, cost) * (
                len(rows) / total_rows
            )

        coefficients = sum_over_shards(self.shards, fit_shard, (n_features + 1,))
        return coefficients[:-1], float(coefficients[-1])

    def calibrated(self, model: LinearModel) -> LinearModel:
        """Return a copy of the model with Platt scaling fitted on the calibration set."""
        broadcast_model = self.calibration.sparkSession.sparkContext.broadcast(model)
        scored_df = with_text_columns(
            self.calibration,
            lambda texts: {"margin": broadcast_model.value.margins(texts)},
            "margin double",
        )
        pairs = np.array(sorted(scored_df.select("margin", "label").collect())).reshape(
            -1, 2
        )
        broadcast_model.unpersist()
        slope, intercept = fit_platt_scaling(pairs[:, 0], pairs[:, 1])
        return replace(model, slope=slope, intercept=intercept)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of the labels on the margins and return its slope and intercept.

    Weak L2 regularisation towards slope 1 and intercept 0 keeps the fit well defined for
    separable labels, a single class and empty input.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    prior, l2_strength = np.array([1.0, 0.0]), 0.1

    def loss(params: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (design @ params))
        return log_losses.sum() + l2_strength * np.square(params - prior).sum() / 2

    params = prior
    for _ in range(50):
        predicted = sigmoid(design @ params)
        gradient = design.T @ (predicted - labels) + l2_strength * (params - prior)
        hessian = (
            design.T * predicted * (1 - predicted)
        ) @ design + l2_strength * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = min((params - step / 2**halvings for halvings in range(12)), key=loss)
    return float(params[0]), float(params[1])


def _dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
) -> np.ndarray:
    """Fit L2-regularised logistic regression in the dual. The last returned weight is the bias."""
    weights = np.zeros(n_features + 1, np.float32)
    duals = [0.0] * len(rows)
    sq_norms = [float(values @ values) + 1.0 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            (columns, values), sign = rows[i], 2.0 * int(labels[i]) - 1.0
            active_weights = weights.take(columns)
            margin = sign * float(active_weights @ values + weights[-1])
            dual = _solve_dual(margin - duals[i] * sq_norms[i], sq_norms[i], cost)
            step, duals[i] = sign * (dual - duals[i]), dual
            weights.put(columns, active_weights + step * values)
            weights[-1] += step
    return weights


def _solve_dual(base_margin: float, sq_norm: float, cost: float) -> float:
    """Solve ``dual = cost * sigmoid(-(base_margin + dual * sq_norm))`` by bisecting the margin."""
    low, high = -30.0, 30.0
    for _ in range(20):
        margin = (low + high) / 2
        dual = cost / (1.0 + math.exp(margin))
        low, high = (
            (margin, high) if base_margin + dual * sq_norm > margin else (low, margin)
        )
    return dual
