"""Document quality scoring with histogram gradient-boosted trees over document-level statistics.

The statistics use no word lists, so they are language-independent.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.llm.arrays import lengths_to_offsets, segment_sums, find_true_runs
from tillbook.llm.batches import with_text_columns
from tillbook.llm.boosted_trees import BoostingParams, Forest
from tillbook.llm.characters import (
    CharKind,
    Sequences,
    decode_code_points,
    classify_characters,
    to_lowercase,
    hash_words,
)
from tillbook.llm.labels import sample_labelled_documents
from tillbook.llm.linear import SparseRows

_NGRAM_BITS = 31


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on at most ``max_rows`` documents, where ``labels.label`` is 1 for good quality.

    Features are computed on the executors, so only about 200 bytes per document are collected to
    the driver. Duplicate documents count once; see ``sample_labelled_documents`` for label
    handling. With no labels, the forest scores every text 0.5.
    """
    feature_names = list(document_statistics([b""]))
    schema = ", ".join(f"{name} double" for name in feature_names)
    sample = (
        with_text_columns(
            sample_labelled_documents(docs, labels, max_rows),
            document_statistics,
            schema,
        )
        .groupBy("doc_id", "label")
        .agg(*(F.max(name).alias(name) for name in feature_names))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.column_stack([sample[name].to_numpy() for name in feature_names])
    return boosting_params.fit(features, sample["label"].to_numpy())


def score_quality(docs: DataFrame, forest: Forest, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Only ``text`` is read, without truncation, so duplicate rows get the same score and nulls in
    other columns have no effect. Null and empty texts are scored with all-zero features. Existing
    columns with the output names are overwritten. Empty input returns an empty DataFrame. No
    shuffle is required.
    """

    def score_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
        features = np.column_stack(list(document_statistics(texts).values()))
        return {"score": forest.probabilities(features)}

    scored_df = with_text_columns(docs, score_batch, "score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def document_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute length, character-class and repetition features for each text, keyed by name."""
    characters = decode_code_points(texts)
    char_kinds = classify_characters(characters)
    in_word = char_kinds <= CharKind.DIGIT.value
    words = hash_words(to_lowercase(characters), in_word)
    starts, ends = find_true_runs(in_word)
    word_lengths = ends - starts
    n_words = words.lengths
    n_chars = characters.lengths - 2

    statistics = {"n_chars": n_chars, "n_words": n_words}
    for kind in sorted(set(CharKind) - {CharKind.SPACE}):
        count = segment_sums(char_kinds == kind.value, characters.offsets)
        statistics[f"{kind.name.lower()}_share"] = _ratio(count, n_chars)
    for name, punctuation in (("stops", b"."), ("commas", b",;:"), ("cries", b"!?")):
        count = np.array(
            [len(text) - len(text.translate(None, punctuation)) for text in texts]
        )
        statistics[f"{name}_per_word"] = _ratio(count, n_words)
    for name, values in (
        ("mean_word_length", word_lengths),
        ("short_word_share", word_lengths <= 3),
        ("long_word_share", word_lengths >= 15),
        ("capitalised_word_share", char_kinds[starts] == CharKind.UPPER.value),
    ):
        statistics[name] = _ratio(segment_sums(values, words.offsets), n_words)
    statistics |= _repetition_statistics(words) | _line_statistics(texts)
    return {name: values.astype(np.float64) for name, values in statistics.items()}


def _repetition_statistics(words: Sequences) -> dict[str, np.ndarray]:
    statistics, orders = {}, (1, 2, 4)
    for order, ngrams in zip(orders, words.ngrams(orders)):
        counts = SparseRows.counted(len(words), [ngrams], _NGRAM_BITS)
        total = segment_sums(counts.values, counts.offsets)
        matching_pairs = segment_sums(
            counts.values * (counts.values - 1.0), counts.offsets
        )
        statistics[f"repeated_{order}gram_share"] = _ratio(
            total - np.diff(counts.offsets), total
        )
        statistics[f"equal_{order}gram_chance"] = _ratio(
            matching_pairs, total * (total - 1)
        )
    return statistics


def _line_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    lines_per_doc = [
        list(filter(None, map(bytes.strip, text.split(b"\n")))) for text in texts
    ]
    offsets = lengths_to_offsets([len(lines) for lines in lines_per_doc])
    n_lines = np.diff(offsets)
    line_lengths = np.array(
        [len(line) for lines in lines_per_doc for line in lines], np.int64
    )
    has_terminal_punct = np.array(
        [line[-1] in b'.!?"' for lines in lines_per_doc for line in lines], bool
    )
    return {
        "n_lines": n_lines,
        "mean_line_bytes": _ratio(segment_sums(line_lengths, offsets), n_lines),
        "short_line_share": _ratio(segment_sums(line_lengths < 30, offsets), n_lines),
        "finished_line_share": _ratio(
            segment_sums(has_terminal_punct, offsets), n_lines
        ),
        "repeated_line_share": _ratio(
            n_lines - [len(set(lines)) for lines in lines_per_doc], n_lines
        ),
    }


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
