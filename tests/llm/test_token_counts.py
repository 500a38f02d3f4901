"""Tests that transducer token counts exactly match the reference tokenizer library."""

import random
import weakref

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import check_operator_contract, collect_by_doc_id
from tillbook.llm import queries, token_counts
from tillbook.llm.transducer import MergeRules

FRAGMENTS = [
    *"' 's 'r 're 'l 'll 've 't e l S the ing Ġ 1 23 . !! - = é 漢 \U0001f3ec ½ \u0301".split(),
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u180e\x00",
    "  ",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def rules():
    return MergeRules.from_file(queries.default_tokenizer_path())


@pytest.fixture(scope="module")
def by_library():
    tokenizer = Tokenizer.from_file(str(queries.default_tokenizer_path()))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def counts(texts, rules):
    return token_counts.count_tokens_per_text(
        [text.encode() for text in texts], rules
    ).tolist()


@settings(max_examples=60)
@given(texts=st.lists(st.text(), min_size=1))
def test_counts_match_reference_for_arbitrary_text(rules, by_library, texts):
    assert counts(texts, rules) == list(map(by_library, texts))


def test_counts_match_reference_for_edge_cases_across_chunk_boundaries(
    rules, by_library
):
    rng = random.Random(8)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in range(400)]
    assert counts(texts, rules) == list(map(by_library, texts))


def test_counts_match_reference_for_long_prefix_dependent_runs(rules, by_library):
    patterns = ["a", "ab", "0", "-", "=", " ", "\n", "é", "ÃÂ", "'"]
    texts = [
        prefix + pattern * 3_001 for pattern in patterns for prefix in ("", "b", " #")
    ]
    assert counts(texts, rules) == list(map(by_library, texts))


def test_transducer_is_garbage_collected_with_its_rules():
    rules = MergeRules(((b"a", b"b"),), ())
    assert token_counts.count_tokens_per_text([b"abab c"], rules).tolist() == [4]
    transducer_ref = weakref.ref(rules.transducer)
    assert transducer_ref().n_transitions > 0
    del rules
    assert transducer_ref() is None


def test_counts_match_reference_after_transducer_reset(rules, by_library, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 0)
    for text in ("It's the first text.", "And that's the second."):
        assert counts([text], rules) == [by_library(text)]


def test_prefix_scan_matches_sequential_evaluation():
    exit_states, emitted_counts = np.random.default_rng(2).integers(4, size=(2, 37, 4))
    state, totals = 0, [0]
    for chunk in range(37):
        totals.append(totals[-1] + emitted_counts[chunk, state])
        state = exit_states[chunk, state]
    assert token_counts.prefix_scan(exit_states, emitted_counts).tolist() == totals[1:]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules.from_file(
            queries.default_tokenizer_path().with_name("word_bpe_49k.json")
        )


def test_edge_case_rows(spark, by_library):
    tokenizer_path = queries.default_tokenizer_path()
    results = check_operator_contract(
        spark, lambda docs: token_counts.count_tokens(docs, tokenizer_path)
    )
    for text, row in results.items():
        assert (row.n_bytes, row.n_tokens) == (
            len((text or "").encode()),
            by_library(text),
        )


def test_query_matches_reference(spark, sample_dir, sample, by_library):
    results = collect_by_doc_id(queries.token_counts(spark, sample_dir))
    for doc_id, doc in sample.items():
        n_tokens = by_library(doc["text"])
        assert results[doc_id] == (
            doc_id,
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 512,
        )
