"""Vectorised tokenisation and n-gram hashing over texts stored as a flat array of code points."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np

from tillbook.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, find_true_runs

SPACE_CODE_POINT = ord(" ")

_POSITION_MULTIPLIERS = mix64(np.arange(256))


class CharKind(IntEnum):
    """Character classes. Values up to and including ``DIGIT`` are word characters."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    DIGIT = 3
    PUNCTUATION = 4
    SYMBOL = 5
    OTHER = 6
    SPACE = 7


# Keyed by Unicode general category or its first letter. Caseless letters count as lowercase.
_CATEGORY_KINDS = {
    "Lu": CharKind.UPPER,
    "L": CharKind.LOWER,
    "M": CharKind.MARK,
    "N": CharKind.DIGIT,
    "P": CharKind.PUNCTUATION,
    "S": CharKind.SYMBOL,
    "C": CharKind.OTHER,
    "Z": CharKind.SPACE,
}


@dataclass(frozen=True)
class Sequences:
    """A ragged array of unsigned integers (code points or word hashes), with one row per text."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def where(self, mask: np.ndarray) -> "Sequences":
        """Filter the sequences to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return Sequences(self.values[indices], np.searchsorted(indices, self.offsets))

    def ngrams(self, orders: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram row indices and hashes per order. Callers should use the high hash bits."""
        hashes = np.ones(len(self.values) + 1, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = (hashes[:-1] + self.values[order - 1 :]) * GOLDEN_GAMMA
            if order in orders:
                rows = self.rows[order - 1 :]
                same_row = rows == self.rows[: len(rows)]
                yield rows[same_row], hashes[same_row]


def decode_code_points(texts: list[bytes]) -> Sequences:
    """Decode texts to code points, with a space added at each end. Invalid UTF-8 becomes U+FFFD."""
    decoded = [f" {text.decode(errors='replace')} " for text in texts]
    values = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return Sequences(values, lengths_to_offsets([len(text) for text in decoded]))


def classify_characters(characters: Sequences) -> np.ndarray:
    """Return the ``CharKind`` of each character."""
    return _get_lookup_tables(characters)[0].take(characters.values)


def to_lowercase(characters: Sequences) -> Sequences:
    """Convert the characters to lowercase."""
    return Sequences(
        _get_lookup_tables(characters)[1].take(characters.values), characters.offsets
    )


def collapse_to_spaces(characters: Sequences, keep: np.ndarray) -> Sequences:
    """Replace each run of characters where ``keep`` is false with a single space."""
    mask = keep | np.roll(keep, 1)
    mask[characters.offsets[:-1]] = True
    return Sequences(
        np.where(keep, characters.values, SPACE_CODE_POINT), characters.offsets
    ).where(mask)


def hash_words(characters: Sequences, in_word: np.ndarray) -> Sequences:
    """Compute a 64-bit hash of each maximal run of characters where ``in_word`` is true."""
    starts, _ = find_true_runs(in_word)
    # A character's position in its word, modulo 256, selects its random multiplier.
    positions = np.arange(len(in_word), dtype=np.uint32).astype(np.uint8)
    boundaries = np.concatenate([[0], starts, [len(in_word)]])
    positions -= np.repeat(boundaries[:-1].astype(np.uint8), np.diff(boundaries))
    terms = _POSITION_MULTIPLIERS.take(positions)
    terms *= characters.values * in_word
    hashes = np.add.reduceat(terms, starts)
    return Sequences(mix64(hashes), np.searchsorted(starts, characters.offsets))


def hash_normalised_words(texts: list[bytes]) -> Sequences:
    """Hash each alphanumeric token, ignoring case and punctuation."""
    characters = decode_code_points(texts)
    return hash_words(
        to_lowercase(characters),
        classify_characters(characters) <= CharKind.DIGIT.value,
    )


def _get_lookup_tables(characters: Sequences) -> tuple[np.ndarray, np.ndarray]:
    return _build_lookup_tables(int(characters.values.max(initial=0)).bit_length())


@cache
def _build_lookup_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the ``CharKind`` and lowercase lookup tables for code points of up to ``bits`` bits."""
    codes = range(min(1 << bits, sys.maxunicode + 1))
    return (
        np.fromiter((_classify_character(chr(code)) for code in codes), np.uint8),
        np.fromiter((ord(chr(code).lower()[0]) for code in codes), np.uint32),
    )


def _classify_character(character: str) -> CharKind:
    if character.isspace():
        return CharKind.SPACE
    category = unicodedata.category(character)
    return _CATEGORY_KINDS.get(category, _CATEGORY_KINDS[category[0]])
