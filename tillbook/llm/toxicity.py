"""Linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is a binary n-gram indicator
multiplied by its toxic-to-clean log-count ratio. Using presence rather than frequency keeps a
single insult significant in a long text, and character n-grams are robust to inflection and
attached symbols.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.arrays import sum_over_shards
from tillbook.llm.batches import iter_text_slices, with_text_columns
from tillbook.llm.characters import (
    CharKind,
    collapse_to_spaces,
    decode_code_points,
    classify_characters,
    to_lowercase,
)
from tillbook.llm.labels import sample_labelled_documents
from tillbook.llm.linear import LinearModel, SparseRows, TrainingSet

NGRAM_ORDERS = (4, 5, 6, 7)
HASH_BITS = 21

# Additive smoothing for each n-gram's document count, split in proportion to the class sizes.
_SMOOTHING_PSEUDOCOUNT = 3
_MIN_G_STATISTIC = 6.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, cost: float = 0.1
) -> LinearModel:
    """Train a classifier on at most ``max_rows`` documents, where ``labels.label`` is 1 if toxic.

    See ``sample_labelled_documents`` for how invalid and duplicate labels are handled. With no
    labels, the model scores every text 0.5.
    """
    training = TrainingSet.of(sample_labelled_documents(docs, labels, max_rows))
    class_sizes = training.class_sizes
    clean_counts, toxic_counts = sum_over_shards(
        training.shards, _count_by_class, (2, 1 << HASH_BITS)
    )
    # Use leave-one-out ratios to prevent label leakage through a text's rare n-grams.
    clean_loo_ratios = log_count_ratios(
        (clean_counts - 1).clip(min=0), toxic_counts, class_sizes
    )
    toxic_loo_ratios = log_count_ratios(
        clean_counts, (toxic_counts - 1).clip(min=0), class_sizes
    )
    ratios = np.append(clean_loo_ratios, toxic_loo_ratios)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)

    def build_scaled_features(texts: list[bytes], is_toxic: np.ndarray) -> SparseRows:
        features = _binary_ngram_features(texts)
        return features.with_values(
            broadcast_ratios.value.take(_class_feature_indices(features, is_toxic))
        ).without_zeros()

    weights, bias = training.fit(build_scaled_features, 1 << HASH_BITS, cost)
    broadcast_ratios.destroy()
    weights *= log_count_ratios(clean_counts, toxic_counts, class_sizes)
    return training.calibrated(LinearModel(_binary_ngram_features, weights, bias))


def score_toxicity(
    docs: DataFrame, model: LinearModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the untruncated text, so duplicate rows get equal scores and nulls in
    other columns have no effect. Null and empty texts are scored as having no n-grams. Existing
    output columns are overwritten, empty input returns an empty DataFrame, and no shuffle is
    required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_text_columns(
        docs,
        lambda texts: {"score": broadcast_model.value.probabilities(texts)},
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def log_count_ratios(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, class_sizes: tuple[int, int]
) -> np.ndarray:
    """Return each n-gram's log ratio of relative document frequency in toxic versus clean texts.

    Less significant ratios are shrunk more, reaching zero when the G statistic is below
    ``_MIN_G_STATISTIC``. Otherwise, noise from the thousands of neutral n-grams in a long text
    would outweigh a single insult.
    """
    n_clean, n_toxic = (max(size, 1) for size in class_sizes)
    prior = _SMOOTHING_PSEUDOCOUNT / (n_clean + n_toxic)
    ratios = np.log((toxic_counts / n_toxic + prior) / (clean_counts / n_clean + prior))
    pooled_frequency = (clean_counts + toxic_counts).clip(min=1) / (n_clean + n_toxic)
    g_statistic = sum(
        2 * count * np.log(count.clip(min=1) / (size * pooled_frequency))
        for count, size in ((clean_counts, n_clean), (toxic_counts, n_toxic))
    )
    return ratios * (1 - _MIN_G_STATISTIC / g_statistic.clip(min=_MIN_G_STATISTIC))


def _binary_ngram_features(texts: list[bytes]) -> SparseRows:
    characters = decode_code_points(texts)
    normalised = collapse_to_spaces(
        to_lowercase(characters),
        classify_characters(characters) <= CharKind.DIGIT.value,
    )
    counts = SparseRows.counted(len(texts), normalised.ngrams(NGRAM_ORDERS), HASH_BITS)
    return counts.with_values(np.ones_like(counts.values))


def _count_by_class(shard: pa.Table) -> np.ndarray:
    counts = np.zeros((2, 1 << HASH_BITS), np.float32)
    labels = shard["label"].to_numpy()
    for row_slice, texts in iter_text_slices(shard["text"]):
        features = _binary_ngram_features(texts)
        np.add.at(
            counts.ravel(),
            _class_feature_indices(features, labels[row_slice]),
            features.values,
        )
    return counts


def _class_feature_indices(features: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Return each sparse entry's index in a flattened class-by-feature table (clean, then toxic)."""
    return (features.spread(labels) << HASH_BITS) | features.columns
