"""Tests for word hashing, character n-grams and text slicing."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.batches import iter_text_slices
from tillbook.llm.characters import decode_code_points, hash_normalised_words

TEXTS = st.lists(st.text("abAÉé1 ,\n漢", max_size=30), min_size=1)


def assert_hashes_one_to_one(pairs):
    assert (
        len(set(pairs))
        == len(dict(pairs))
        == len({hash_value for _, hash_value in pairs})
    )


@settings(max_examples=100)
@given(TEXTS)
def test_word_hashes_are_case_insensitive_and_do_not_collide(texts):
    texts = [*texts, "a" * 300, "a" * 301]
    word_hashes = hash_normalised_words([text.encode() for text in texts])
    pairs = []
    for row, text in enumerate(texts):
        pairs += zip(re.findall(r"\w+", text.lower()), word_hashes[row], strict=True)
    assert_hashes_one_to_one(pairs)


@settings(max_examples=100)
@given(TEXTS)
def test_ngrams_do_not_cross_text_boundaries(texts):
    ((row_indices, hashes),) = decode_code_points(
        [text.encode() for text in texts]
    ).ngrams([4])
    positions = [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 1)
    ]
    assert row_indices.tolist() == [row for row, _ in positions]
    ngrams = [f" {texts[row]} "[offset : offset + 4] for row, offset in positions]
    assert_hashes_one_to_one(list(zip(ngrams, hashes)))


def test_invalid_utf8_bytes_act_as_word_separators():
    # Synthetic input with a deliberately invalid UTF-8 byte.
    assert (
        hash_normalised_words([b"one\xfftwo"]).values.tolist()
        == hash_normalised_words([b"one two"]).values.tolist()
    )


def test_slices_never_split_texts_and_stay_bounded_for_empty_texts():
    texts = [b""] * 100 + [b"x" * 5000, b"y"]
    slices = [
        text_slice
        for _, text_slice in iter_text_slices(pa.array(texts), slice_bytes=1024)
    ]
    assert (
        sum(slices, []) == texts and max(map(len, slices)) == 4 and slices[-1] == [b"y"]
    )
