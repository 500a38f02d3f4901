"""Tests for the quality rules: base counts and classification of low-quality text."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    check_operator_contract,
    collect_by_doc_id,
    make_documents_df,
    labels,
    prose,
)
from tillbook.llm import queries
from tillbook.llm.arrays import sigmoid
from tillbook.llm.linear import fit_platt_scaling
from tillbook.llm.quality_rules import (
    apply_quality_rules,
    base_counts,
    fit_quality_rules,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def make_menu_text(seed):
    return " | ".join(prose(seed).split())


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [prose(i) if i % 2 else make_menu_text(i) for i in range(80)]
    )
    invalid_labels = [(None, 1), (3, None), (5, 7), (1000, 0)]
    return fit_quality_rules(
        docs_df, labels(spark, [(i, i % 2) for i in range(80)] * 2 + invalid_labels)
    )


@settings(max_examples=200)
@given(st.lists(st.text("ab é#|\n\r\x0b\x1c\u00a0\U0001f3ec  "), min_size=1))
def test_base_counts_match_reference(texts):
    counts = base_counts([text.encode() for text in texts])
    assert [dict(zip(counts, row)) for row in zip(*counts.values())] == list(
        map(recount, texts)
    )


def test_handles_edge_case_rows(spark, model):
    actual = check_operator_contract(spark, lambda df: apply_quality_rules(df, model))
    for text, row in actual.items():
        assert recount(text or "").items() <= row.asDict().items()
        assert row.kept == (row.n_words >= 50) and 0 <= row.quality_probability <= 1


def test_thresholds_are_inclusive_and_low_quality_text_is_rejected(spark, model):
    at_repeat_limit = f"{prose('twice', 25)} {prose('once', 50)} {prose('twice', 25)}"
    over_repeat_limit = f"{prose('twice', 25)} {prose('once', 49)} {prose('twice', 25)}"
    texts = [
        prose("a", 50),
        prose("a", 49),
        at_repeat_limit,
        over_repeat_limit,
        make_menu_text("unseen"),
    ]
    actual = collect_by_doc_id(
        apply_quality_rules(make_documents_df(spark, texts), model)
    )
    assert [actual[doc_id].base_failed for doc_id in range(5)] == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert [actual[doc_id].kept for doc_id in range(5)] == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    targets = (rng.random(20_000) < sigmoid(3 * margins - 1)).astype(float)
    assert fit_platt_scaling(margins, targets) == pytest.approx((3, -1), abs=0.15)
    assert fit_platt_scaling(margins[:0], targets[:0]) == (1, 0)


def test_query_keeps_high_quality_sample_documents(spark, sample_dir, sample):
    actual = collect_by_doc_id(queries.quality_rules(spark, sample_dir))
    for doc_id, doc in sample.items():
        assert recount(doc["text"]).items() <= actual[doc_id].asDict().items()
    eval_ids = [
        doc_id
        for doc_id, doc in sample.items()
        if "quality" in doc and not actual[doc_id].base_failed
    ]
    assert (
        np.mean(
            [actual[doc_id].kept == sample[doc_id]["quality"] for doc_id in eval_ids]
        )
        > 0.97
    )
