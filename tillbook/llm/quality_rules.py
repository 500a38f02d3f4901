"""Quality filtering with count-based heuristics followed by a calibrated n-gram classifier.

The classifier is logistic regression on hashed word and character n-grams. Case and punctuation
are preserved so that it can detect all-caps text, navigation menus and runs of symbols.
"""

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.arrays import (
    to_binary_array,
    factorize,
    lengths_to_offsets,
    segment_sums,
    find_true_runs,
)
from tillbook.llm.batches import with_text_columns
from tillbook.llm.characters import (
    CharKind,
    decode_code_points,
    classify_characters,
    hash_words,
)
from tillbook.llm.labels import sample_labelled_documents
from tillbook.llm.linear import LinearModel, SparseRows, TrainingSet

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (3, 5)
HASH_BITS = 20
SYMBOLS = b"#*$%&|<>"

_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "quality_probability double"
)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, cost: float = 100.0
) -> LinearModel:
    """Train on at most ``max_rows`` documents, where ``labels.label`` is 1 for good quality.

    See ``sample_labelled_documents`` for how invalid and duplicate labels are handled. With no
    labels, the model scores every text 0.5, so only the count-based rules take effect.
    """
    training_set = TrainingSet.of(sample_labelled_documents(docs, labels, max_rows))
    weights, bias = training_set.fit(
        lambda texts, _: _ngram_features(texts), 1 << HASH_BITS, cost
    )
    return training_set.calibrated(LinearModel(_ngram_features, weights, bias))


def apply_quality_rules(
    docs: DataFrame,
    model: LinearModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the ``base_counts`` columns, ``quality_probability``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has too few words or too many words in repeated trigrams. It
    is kept if it passes them and its probability is at least ``min_probability``. Values exactly
    at a threshold pass. Null and empty texts have all-zero counts and fail.

    Only ``text`` is read, without truncation, so duplicate rows get the same result and nulls in
    other columns have no effect. Existing columns with the output names are overwritten. Empty
    input returns an empty DataFrame. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
        return base_counts(texts) | {
            "quality_probability": broadcast_model.value.probabilities(texts)
        }

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_classifier = col("quality_probability") >= min_probability
    scored_df = with_text_columns(docs, score_batch, _OUTPUT_SCHEMA)
    return scored_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & passes_classifier}
    )


def base_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute exact counts for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by word trigrams that occur more than once in the text.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = find_true_runs(in_word)
    word_offsets = np.searchsorted(starts, offsets)
    word_ids, _ = factorize(to_binary_array(data[in_word], ends - starts))
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": segment_sums(
            _in_repeated_window(word_ids, word_offsets), word_offsets
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _in_repeated_window(
    word_ids: np.ndarray, offsets: np.ndarray, window_size: int = 3
) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(
        doc_indices[window_size - 1 :] == doc_indices[: 1 - window_size]
    )
    window_ids = doc_indices[starts]
    for i in range(window_size):
        window_ids, _ = factorize(window_ids * len(word_ids) + word_ids[starts + i])
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(window_size)] = True
    return is_covered


def _ngram_features(texts: list[bytes]) -> SparseRows:
    """Return log-scaled, L2-normalised counts of hashed n-grams."""
    characters = decode_code_points(texts)
    words = hash_words(
        characters, classify_characters(characters) != CharKind.SPACE.value
    )
    ngrams = chain(words.ngrams(WORD_ORDERS), characters.ngrams(CHARACTER_ORDERS))
    counts = SparseRows.counted(len(texts), ngrams, HASH_BITS)
    log_counts = 1 + np.log(counts.values)
    norms = np.sqrt(
        segment_sums(log_counts * log_counts, counts.offsets), dtype=np.float32
    )
    return counts.with_values(log_counts / counts.spread(norms))
