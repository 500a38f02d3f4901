"""Language identification with hyperdimensional profiles.

Follows Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a fixed random vector of +1 and -1. An n-gram's vector is the element-wise product of its letter
vectors, each rotated by its position (binding). A text's profile is the sum of its n-gram vectors
(bundling), and a language's prototype is the sum of its text profiles. The predicted language is
the one whose prototype has the highest cosine similarity.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tillbook.llm.arrays import run_start_mask, factorize, mix64, segment_sums
from tillbook.llm.batches import text_bytes, iter_text_slices, with_text_columns
from tillbook.llm.characters import (
    CharKind,
    Sequences,
    collapse_to_spaces,
    decode_code_points,
    classify_characters,
    to_lowercase,
)

UNDETERMINED = "und"
NGRAM_ORDER = 3
MAX_LANGUAGES = 2_000

_CODE_BITS = 21
_NGRAM_BATCH_SIZE = 512
_SLICE_BYTES = 512 * 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted languages in alphabetical order, with a prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        letters, has_letter = extract_letters(texts)
        profiles = bundle_ngrams(
            letters, np.arange(len(texts)), self.prototypes.shape[1]
        )
        cosines = _l2_normalise(profiles) @ _l2_normalise(self.prototypes).T
        predictions = np.array(self.languages)[cosines.argmax(axis=1)]
        scores = cosines.max(axis=1).clip(0, 1).round(12)
        return np.where(has_letter, predictions, UNDETERMINED), scores * has_letter


def fit_languages(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype per language from all documents with a non-null ``lang``.

    Each task pre-aggregates its own texts, so a dominant language does not skew the shuffle. The
    sums are integers and do not depend on partitioning. Rows are not deduplicated.
    """
    if dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                groups, languages = factorize(batch["lang"][row_slice])
                profiles = bundle_ngrams(extract_letters(texts)[0], groups, dimensions)
                for lang, profile in zip(languages.to_pylist(), profiles):
                    sums[lang] += profile.astype(np.int64)
        for lang, total in sums.items():
            columns = {
                "lang": [lang] * dimensions,
                "place": np.arange(dimensions),
                "value": total,
            }
            yield pa.record_batch(columns)

    fitted = (
        docs.where(col("lang").isNotNull())
        .select(col("lang").cast("string"), text_bytes())
        .mapInArrow(aggregate_partition, "lang string, place long, value long")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias(
                "prototype"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(fitted) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a language column?"
        )
    prototypes = fitted["prototype"].combine_chunks().flatten().to_numpy()
    return LanguageProfiles(
        tuple(fitted["lang"].to_pylist()), prototypes.reshape(-1, dimensions)
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the nearest language, and ``score``, its cosine similarity in [0, 1].

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if no
    language was fitted. Ties are broken alphabetically. Predictions use the full text and no other
    column, so duplicate rows get the same result and nulls elsewhere have no effect. Existing
    output columns are overwritten, empty input gives an empty result, and there is no shuffle.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(texts: list[bytes]) -> dict[str, np.ndarray]:
        languages, scores = profiles_bc.value.nearest(texts)
        return {"lang_pred": languages, "score": scores}

    return with_text_columns(
        docs, predict, "lang_pred string, score double", _SLICE_BYTES
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Return the rows whose text is in one of ``languages`` (default: all fitted), unchanged.

    Unrelated 2,048-dimensional profiles have a cosine similarity of about 0 +/- 0.02, so the
    default ``min_score`` rejects unknown scripts and noise but not short or unusual prose.
    """
    allowed = sorted(
        set(profiles.languages if languages is None else languages) - {UNDETERMINED}
    )
    identified = identify_language(
        docs.select(struct("*").alias("row"), "text"), profiles
    )
    is_accepted = col("lang_pred").isin(allowed) & (col("score") >= min_score)
    return identified.where(is_accepted).select("row.*")


def extract_letters(texts: list[bytes]) -> tuple[Sequences, np.ndarray]:
    """Return lowercase letters with single spaces around words, and a mask of texts with letters."""
    characters = decode_code_points(texts)
    kinds = classify_characters(characters)
    has_letter = segment_sums(kinds <= CharKind.UPPER.value, characters.offsets) > 0
    return (
        collapse_to_spaces(to_lowercase(characters), kinds <= CharKind.MARK.value),
        has_letter,
    )


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's random vector, bit-packed into 64-bit words; a set bit means -1."""
    return mix64((codes.astype(np.int64)[:, None] << 32) + np.arange(dimensions // 64))


def bundle_ngrams(
    letters: Sequences, groups: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute the weighted sum of n-gram vectors for each group of texts.

    An n-gram is weighted by the bit length of its count in a text, so that one highly repetitive
    text cannot dominate a prototype. Each distinct n-gram is encoded once, and the sum is computed
    as a matrix product with the weights.
    """
    n_groups = int(groups.max()) + 1
    packed = np.zeros(len(letters.values) + 1, np.int64)
    for position in range(NGRAM_ORDER):
        packed = (packed[:-1] << _CODE_BITS) | letters.values[position:]
    rows = letters.rows[NGRAM_ORDER - 1 :]
    same_row = rows == letters.rows[: len(rows)]
    ngram_ids, distinct = factorize(packed[same_row])
    ngrams = distinct.to_numpy()

    keys = np.sort((ngram_ids << 32) | rows[same_row])
    run_starts = np.flatnonzero(run_start_mask(keys))
    _, log_tf = np.frexp(np.diff(run_starts, append=len(keys)))
    ngram_ids = keys[run_starts] >> 32
    group_ids = groups.take(keys[run_starts].astype(np.int32))

    exact_dtype = np.float32 if len(keys) < 1 << 24 else np.float64
    negatives = np.zeros((n_groups, dimensions), exact_dtype)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        vectors = _bind_ngrams(
            ngrams[start : start + _NGRAM_BATCH_SIZE], dimensions
        ).astype(exact_dtype)
        batch = slice(*np.searchsorted(ngram_ids, [start, start + _NGRAM_BATCH_SIZE]))
        group_idx, batch_groups = factorize(group_ids[batch])
        shape = (len(batch_groups), len(vectors))
        weights = np.bincount(
            group_idx * shape[1] + ngram_ids[batch] - start,
            log_tf[batch],
            math.prod(shape),
        )
        negatives[batch_groups.to_numpy()] += (
            weights.reshape(shape).astype(exact_dtype) @ vectors
        )
    return np.bincount(group_ids, log_tf, n_groups)[:, None] - 2.0 * negatives


def _bind_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode n-grams as bit vectors, using XOR to multiply signs."""
    bound = np.zeros((len(ngrams), dimensions // 64), np.uint64)
    for position in range(NGRAM_ORDER):
        codes = (ngrams >> (_CODE_BITS * position)) & ((1 << _CODE_BITS) - 1)
        bound ^= np.roll(letter_vectors(codes, dimensions), position, axis=1)
    return np.unpackbits(bound.view(np.uint8), axis=1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1.0)
