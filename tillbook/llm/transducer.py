"""A byte-level BPE tokenizer as a deterministic transducer that emits token counts.

A state holds the tokenizer's unresolved input: the type of the current piece (pre-token), the
characters whose piece depends on lookahead, and the bytes that could still merge with later
ones. A transition consumes one character and emits the number of tokens it finalizes.

The full transducer is far too large to build, and a corpus visits only a small part of it.
Transitions are therefore compiled lazily from the merge rules and cached.
"""

import json
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property, lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.arrays import GOLDEN_GAMMA

START_STATE = 0

# Surrogates never occur in decoded text, so they are safe to use as sentinels.
END_OF_TEXT = "\ud800"
SPECIAL_TOKEN = "\ud801"

# Suffixes that the byte-level pre-tokenizer splits into separate pieces.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_CODE_BITS = 21
_EMPTY_SLOT = -1
_UNKNOWN = -1


@dataclass(frozen=True)
class MergeRules:
    """A tokenizer's BPE merges in priority order, and its special tokens."""

    merges: tuple[tuple[bytes, bytes], ...]
    special_tokens: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str | Path) -> "MergeRules":
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or spec.get("normalizer")
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = tuple(
            (_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs
        )
        return cls(merges, tuple(token["content"] for token in added_tokens))

    @cached_property
    def transducer(self) -> "Transducer":
        """The lazily compiled transducer, cached for the lifetime of these rules.

        Once the rules are broadcast, a worker reuses it across tasks and frees it for another job.
        """
        return Transducer(self)


class PieceType(IntEnum):
    """The types of piece produced by pre-tokenization. No token spans two pieces."""

    NONE = 0
    LETTERS = 1
    DIGITS = 2
    SIGNS = 3
    SPACES = 4
    CONTRACTION = 5


class State(NamedTuple):
    """The current piece type, its pending bytes, and characters not yet assigned to a piece."""

    piece: PieceType = PieceType.NONE
    pending: bytes = b""
    held: str = ""


class Transducer:
    """A cache of compiled transitions, backed by a hash table with vectorized lookups."""

    def __init__(self, rules: MergeRules):
        ranks = {pair: rank for rank, pair in enumerate(rules.merges)}
        tokens = (left + right for left, right in rules.merges)
        self._unfinished = {token[:n] for token in tokens for n in range(1, len(token))}
        self._boundaries = lru_cache(maxsize=1 << 16)(
            partial(_token_boundary_mask, ranks)
        )
        self.clear()

    def clear(self) -> None:
        """Discard all compiled transitions and all state IDs except ``START_STATE``."""
        self.n_transitions = 0
        self._states = [State()]
        self._numbers = {State(): START_STATE}
        self._allocate(1 << 16)

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, code point) pair."""
        if 2 * (self.n_transitions + len(states)) > len(self._keys):
            self._grow(len(states))
        slots = self._slots((states.astype(np.int64) << _CODE_BITS) | code_points)
        transitions = self._transitions.take(slots, axis=0)
        if len(misses := np.flatnonzero(transitions[:, 0] == _UNKNOWN)):
            new_slots = np.unique(slots[misses])
            self._transitions[new_slots] = [
                self._compiled(key) for key in self._keys[new_slots].tolist()
            ]
            self.n_transitions += len(new_slots)
            transitions[misses] = self._transitions[slots[misses]]
        return transitions[:, 0], transitions[:, 1]

    def _allocate(self, capacity: int) -> None:
        self._keys = np.full(capacity, _EMPTY_SLOT, np.int64)
        self._transitions = np.full((capacity, 2), _UNKNOWN, np.int32)

    def _grow(self, n_new_keys: int) -> None:
        occupied = self._keys != _EMPTY_SLOT
        keys = self._keys[occupied]
        transitions = self._transitions[occupied]
        self._allocate(2 << (len(keys) + n_new_keys).bit_length())
        self._transitions[self._slots(keys)] = transitions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, inserting new keys into the first empty slot."""
        mask = len(self._keys) - 1
        slots = ((keys.view(np.uint64) * GOLDEN_GAMMA) >> 64 - mask.bit_length()).view(
            np.int64
        )
        unresolved = np.flatnonzero(self._keys.take(slots) != keys)
        while len(unresolved):
            to_insert = unresolved[self._keys[slots[unresolved]] == _EMPTY_SLOT]
            self._keys[slots[to_insert]] = keys[to_insert]
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) & mask
        return slots

    def _compiled(self, key: int) -> tuple[int, int]:
        state_id, code_point = divmod(key, 1 << _CODE_BITS)
        next_state, emitted = self._read(self._states[state_id], chr(code_point))
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return self._numbers[next_state], emitted

    def _read(self, state: State, character: str) -> tuple[State, int]:
        """Compute one transition from the pre-tokenization and merge rules."""
        piece, pending, held = state
        if piece == PieceType.CONTRACTION:
            return self._read_contraction(held + character)
        if character in (END_OF_TEXT, SPECIAL_TOKEN):
            return State(), self._count(pending + held.encode()) + (
                character == SPECIAL_TOKEN
            )
        char_type = _classify_character(character)
        if char_type == piece == PieceType.SPACES:
            return self._settled(char_type, pending + held.encode(), character)
        if char_type == piece:
            return self._settled(char_type, pending + character.encode())

        # A whitespace run's last character starts the next piece if it is " ", else forms its own.
        flushed = self._count(pending) + (held != " ") * self._count(held.encode())
        if held == " ":
            next_state, emitted = self._settled(char_type, b" " + character.encode())
        elif char_type == PieceType.SPACES:
            next_state = State(char_type, held=character)
            emitted = 0
        elif character == "'":
            next_state = State(PieceType.CONTRACTION, held=character)
            emitted = 0
        else:
            next_state, emitted = self._settled(char_type, character.encode())
        return next_state, flushed + emitted

    def _read_contraction(self, text: str) -> tuple[State, int]:
        if text in CONTRACTIONS:
            return State(), self._count(text.encode())
        if any(contraction.startswith(text) for contraction in CONTRACTIONS):
            return State(PieceType.CONTRACTION, held=text), 0
        state, total = State(PieceType.SIGNS, b"'"), 0
        for character in text[1:]:
            state, emitted = self._read(state, character)
            total += emitted
        return state, total

    def _settled(
        self, piece: PieceType, pending: bytes, held: str = ""
    ) -> tuple[State, int]:
        """Emit the leading tokens of ``pending`` that no further input can change.

        A later token can start inside ``pending`` only where the remaining bytes are a prefix of a
        longer token, and the bytes before a token's start always merge as they would in isolation.
        Boundaries common to all those cases are final.
        """
        final_mask = self._boundaries(pending)
        for start in range(len(pending)):
            if final_mask and pending[start:] in self._unfinished:
                final_mask &= self._boundaries(pending[:start])
        return (
            State(piece, pending[final_mask.bit_length() :], held),
            final_mask.bit_count(),
        )

    def _count(self, piece: bytes) -> int:
        return self._boundaries(piece).bit_count()


def _token_boundary_mask(
    merge_ranks: dict[tuple[bytes, bytes], int], piece: bytes
) -> int:
    """Return a bitmask of the bytes in ``piece`` that end a token after all merges are applied."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    no_merge_rank = len(merge_ranks)
    while ranks := [
        merge_ranks.get(pair, no_merge_rank) for pair in zip(parts, parts[1:])
    ]:
        if (min_rank := min(ranks)) == no_merge_rank:
            break
        i = ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    boundaries = end = 0
    for part in parts:
        end += len(part)
        boundaries |= 1 << end - 1
    return boundaries


@cache
def _classify_character(character: str) -> PieceType:
    """Classify a character with ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, piece in (
        ("a", PieceType.LETTERS),
        ("1", PieceType.DIGITS),
        ("!", PieceType.SIGNS),
    ):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return piece
    return PieceType.SPACES


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_unicode_to_byte_map()).encode("latin-1")


@cache
def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up to the invisible bytes they represent in vocabulary files."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(invisible_bytes, start=256))
