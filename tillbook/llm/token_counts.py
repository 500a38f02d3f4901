"""Exact token counting with a compiled transducer, without materialising tokens.

Texts are split into short chunks at arbitrary character positions, and all chunks run through the
transducer in lockstep. A chunk's state map gives the exit state and token count for each possible
entry state. Map composition is associative, so a parallel prefix scan yields the cumulative token
count at every chunk, at the same cost per character for one long text as for many
short ones.
"""

import re
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.batches import with_text_columns
from tillbook.llm.transducer import (
    END_OF_TEXT,
    SPECIAL_TOKEN,
    START_STATE,
    MergeRules,
    Transducer,
)

# Prime, so chunk boundaries in a long run of one character quickly cover every offset in a token.
CHUNK_SIZE = 127
MAX_TRANSITIONS = 1_000_000
COUNT_BATCH_SIZE = 2 * 1024 * 1024

_LOOKBACK_LENGTH = 20
_STATE_BITS = 32


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` using a byte-level BPE ``tokenizers`` file.

    Counts match the library's without added special tokens; a special token that appears in a text
    counts as one token. Null and empty texts count as 0. Counts depend only on the untruncated
    text, so duplicate rows get equal counts and nulls in other columns have no effect. Existing
    output columns are overwritten, empty input returns an empty DataFrame, and no shuffle is
    required. The tokenizer file only needs to exist on the driver.
    """
    broadcast_rules = docs.sparkSession.sparkContext.broadcast(
        MergeRules.from_file(tokenizer_file)
    )

    def count_batch(texts: list[bytes]) -> dict[str, np.ndarray | list[int]]:
        return {
            "n_bytes": list(map(len, texts)),
            "n_tokens": count_tokens_per_text(texts, broadcast_rules.value),
        }

    return with_text_columns(
        docs, count_batch, "n_bytes long, n_tokens long", COUNT_BATCH_SIZE
    )


def count_tokens_per_text(texts: list[bytes], rules: MergeRules) -> np.ndarray:
    """Return the number of tokens in each text."""
    transducer = rules.transducer
    if transducer.n_transitions > MAX_TRANSITIONS:
        transducer.clear()
    chunks, offsets = _chunk_texts(texts, rules.special_tokens)
    cumulative_counts = prefix_scan(*_build_state_maps(transducer, chunks))
    return np.diff(cumulative_counts[offsets[1:] - 1], prepend=0)


def prefix_scan(exits: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk, starting from entry 0 of the first.

    ``exits[i, e]`` is the entry of chunk ``i + 1`` reached from entry ``e`` of chunk ``i``. Each
    pass composes every map with the one ``stride`` chunks before it (Hillis and Steele, 1986).
    """
    exits = exits.copy()
    token_counts = token_counts.copy()
    stride = 1
    while stride < len(exits):
        previous_exits = exits[:-stride]
        token_counts[stride:] = token_counts[:-stride] + np.take_along_axis(
            token_counts[stride:], previous_exits, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], previous_exits, axis=1)
        stride *= 2
    return token_counts[:, 0]


def _chunk_texts(
    texts: list[bytes], special_tokens: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a code point matrix with one chunk per column, and each text's chunk offsets."""
    decoded = [text.decode(errors="replace") for text in texts]
    if special_tokens:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, reverse=True)))
        )
        decoded = [pattern.sub(SPECIAL_TOKEN, text) for text in decoded]
    chunk_counts = [len(text) // CHUNK_SIZE + 1 for text in decoded]
    padded = "".join(
        text.ljust(count * CHUNK_SIZE, END_OF_TEXT)
        for text, count in zip(decoded, chunk_counts)
    )
    code_points = np.array([padded]).view(np.uint32)
    return np.ascontiguousarray(
        code_points.reshape(-1, CHUNK_SIZE).T
    ), lengths_to_offsets(chunk_counts)


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each chunk's state map over candidate entry states that include the actual one.

    The state depends mostly on recent input, so the end of the previous chunk nearly always
    predicts the entry state. Exit states missing from the next chunk's entry states are added
    until a fixed point is reached.
    """
    n_chunks = chunks.shape[1]
    predicted_states, _ = _run_transducer(
        transducer, np.full(n_chunks - 1, START_STATE), chunks[-_LOOKBACK_LENGTH:, :-1]
    )
    missing = (np.arange(n_chunks) << _STATE_BITS) | np.append(
        START_STATE, predicted_states
    )
    entries = successors = counts = np.empty(0, np.int64)
    while len(missing):
        chunk_ids, states = np.divmod(missing, 1 << _STATE_BITS)
        states, token_counts = _run_transducer(
            transducer, states, chunks.take(chunk_ids, axis=1)
        )
        next_entries = ((chunk_ids + 1) % n_chunks << _STATE_BITS) | states
        entries = np.append(entries, missing)
        counts = np.append(counts, token_counts)
        successors = np.append(successors, next_entries)
        missing = np.setdiff1d(next_entries, entries)

    order = np.argsort(entries)
    entries, chunk_ids = entries[order], entries[order] >> _STATE_BITS
    entry_indices = np.arange(len(entries)) - np.searchsorted(chunk_ids, chunk_ids)
    exits, token_counts = np.zeros((2, n_chunks, entry_indices.max() + 1), np.int64)
    exits[chunk_ids, entry_indices] = entry_indices[
        np.searchsorted(entries, successors[order])
    ]
    token_counts[chunk_ids, entry_indices] = counts[order]
    return exits, token_counts


def _run_transducer(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(len(states), np.int64)
    for code_points in chunks:
        states, token_counts = transducer.step(states, code_points)
        total += token_counts
    return states, total
