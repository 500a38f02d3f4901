"""Run-length compressed Burrows-Wheeler transform (BWT) index over one task's byte strings.

Like the r-index of Gagie, Navarro and Prezza (2020), it stores one entry per BWT run and samples
the suffix array only at run ends, so more repetitive input produces a smaller index.
"""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import run_start_mask, lengths_to_offsets

_POSITION_BITS = 21
MAX_SYMBOLS = 1 << _POSITION_BITS

_INITIAL_PREFIX_LENGTH = 5
_TERMINATOR = 256


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, flags: np.ndarray):
        packed = np.packbits(flags, bitorder="little")
        self._words = np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words)) - 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of the last set bit at or before each position."""
        word_indices = positions >> 6
        prefix_bits = self._words.take(word_indices) << (~positions & 63).view(
            np.uint64
        )
        return self._before.take(word_indices) + np.bitwise_count(prefix_bits)


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT whose rows are the suffixes in sorted order.

    ``runs`` stores four values per run. The first two are its start row and that row's target under
    the last-to-first (LF) mapping. The end of the previous run of the same byte maps to the row
    before the target, so the other two are that row's suffix array sample and the length of the two
    rows' longest common prefix (LCP).
    """

    run_starts: RankBitVector
    runs: np.ndarray
    string_ends: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray, lengths: np.ndarray) -> "RunLengthIndex":
        """Index strings of the given lengths, each followed in ``text`` by one zero byte."""
        if len(text) > MAX_SYMBOLS:
            raise ValueError(f"one index holds at most {MAX_SYMBOLS} bytes")
        offsets = lengths_to_offsets(lengths + 1)
        ends = offsets[1:] - 1
        suffix_lengths = (np.repeat(ends, lengths + 1) - np.arange(len(text))).astype(
            np.int32
        )
        words = _words(text)
        suffix_array = _build_suffix_array(words, suffix_lengths)

        preceding = np.roll(text, 1).astype(np.uint16)
        preceding[offsets[:-1]] = _TERMINATOR
        bwt = preceding.take(suffix_array)
        is_run_start = run_start_mask(bwt)
        starts = np.flatnonzero(is_run_start)
        stops = np.append(starts[1:], len(text))
        symbols = bwt.take(starts)

        # Sorted by byte, the runs map to consecutive rows after the terminator rows.
        order = np.argsort(symbols, kind="stable")[
            : np.count_nonzero(symbols != _TERMINATOR)
        ]
        first_rows = starts.take(order)
        last_rows = stops.take(order) - 1
        head_positions = suffix_array.take(first_rows) - 1
        predecessors = np.append(ends[-1], suffix_array.take(last_rows) - 1)[:-1]
        targets, samples, lcp_lengths = np.zeros((3, len(starts)), np.int32)
        targets[order] = (
            len(lengths) + lengths_to_offsets(last_rows - first_rows + 1)[:-1]
        )
        samples[order] = predecessors
        lcp_lengths[order] = _common_prefix_lengths(
            words, suffix_lengths, head_positions, predecessors
        )
        runs = np.column_stack([starts.astype(np.int32), targets, samples, lcp_lengths])
        return cls(RankBitVector(is_run_start), runs, ends)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Find each suffix's longest prefix match among the suffixes that sort before it.

        Returns the match position and length for each text position. All strings are traversed
        backwards through the index in lockstep. Within a run the match extends by one byte; at the
        start of a run it resets to the suffix array sample.
        """
        sources, lengths = np.zeros((2, self.string_ends[-1] + 1), np.int32)
        sources[self.string_ends[1:]] = self.string_ends[:-1]
        sizes = np.diff(self.string_ends, prepend=-1) - 1
        rows = np.argsort(-sizes, kind="stable")
        positions = self.string_ends[rows]
        source = sources[positions]
        length = lengths[positions]
        for n_active in np.searchsorted(-sizes[rows], -np.arange(sizes.max())):
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            start, target, sample, lcp_length = self.runs.take(
                self.run_starts.rank(rows), axis=0
            ).T
            within_run = rows > start
            sources[positions] = source = np.where(
                within_run, source[:n_active] - 1, sample
            )
            lengths[positions] = length = np.where(
                within_run, length[:n_active] + 1, lcp_length
            )
            rows = rows + (target - start)
        return sources, lengths


def _words(text: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position into a uint64 that preserves lexicographic order."""
    padded = np.append(text, np.zeros(8, np.uint8))
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def _build_suffix_array(words: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each pass.

    Suffixes end at string boundaries, and equal suffixes keep the order of their strings.
    """
    prefix_lengths = np.minimum(suffix_lengths, _INITIAL_PREFIX_LENGTH).astype(np.uint8)
    padding_bits = 8 * (_INITIAL_PREFIX_LENGTH - prefix_lengths)
    keys = (
        words >> 8 * (8 - _INITIAL_PREFIX_LENGTH) >> padding_bits << padding_bits << 3
    ) | prefix_lengths

    suffix_array = np.arange(len(words))
    ranks = np.empty(len(words), np.int32)
    rows = suffix_array.copy()
    positions = suffix_array.copy()
    depth = _INITIAL_PREFIX_LENGTH
    while len(rows):
        packed = (keys << _POSITION_BITS) | positions.view(np.uint64)
        packed.sort()
        positions = (packed & MAX_SYMBOLS - 1).view(np.int64)
        is_group_start = run_start_mask(packed >> _POSITION_BITS) | (
            suffix_lengths.take(positions) < depth
        )
        suffix_array[rows] = positions
        groups = np.maximum.accumulate(rows * is_group_start)
        ranks[positions] = groups
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows = rows.take(tied)
        positions = positions.take(tied)
        keys = (
            groups.take(tied) << _POSITION_BITS | ranks.take(positions + depth)
        ).view(np.uint64)
        depth *= 2
    return suffix_array


def _common_prefix_lengths(
    words: np.ndarray, suffix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing eight bytes at a time."""
    max_lengths = np.minimum(suffix_lengths.take(left), suffix_lengths.take(right))
    lengths = np.zeros(len(left), np.int32)
    pairs, offset = np.arange(len(left)), 0
    while len(pairs):
        diff_bits = (
            words.take(left[pairs] + offset) ^ words.take(right[pairs] + offset)
        ).byteswap()
        lengths[pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        pairs = pairs[(diff_bits == 0) & (offset < max_lengths[pairs])]
    return np.minimum(lengths, max_lengths)
