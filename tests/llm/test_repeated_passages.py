"""Test passage deduplication against a reference that tracks all windows of earlier documents."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    check_operator_contract,
    collect_by_doc_id,
    make_document,
    make_documents_df,
    prose,
)
from tillbook.llm import queries
from tillbook.llm.anchors import Passages, window_anchors
from tillbook.llm.arrays import find_true_runs
from tillbook.llm.repeated_passages import (
    _mark_within_keys,
    _split_skewed_keys,
    remove_repeated_passages,
)
from tillbook.llm.run_length_index import RunLengthIndex


def reference_remove_passages(texts, window=50):
    """Return each document's removed spans and remaining bytes, computed by brute force."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        encoded = (texts[doc_id] or "").encode()
        windows = [
            encoded[start : start + window]
            for start in range(len(encoded) - window + 1)
        ]
        duplicate_mask = np.zeros(len(encoded), bool)
        for start, content in enumerate(windows):
            if content in seen:
                duplicate_mask[start : start + window] = True
        seen.update(windows)
        kept_bytes = np.frombuffer(encoded, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = (list(zip(*find_true_runs(duplicate_mask))), kept_bytes)
    return results


def build_index(strings):
    passages = Passages.of(np.arange(len(strings)), np.zeros(len(strings)), strings)
    return RunLengthIndex.build(passages.text, passages.lengths)


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0aaa\xff"), max_size=40).map(bytes), min_size=1
    )
)
def test_matching_statistics_agree_with_naive_suffix_array(strings):
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    sources, lengths = build_index(strings).matching_statistics()
    for prev_position, position in zip(suffix_array, suffix_array[1:]):
        common_prefix = os.path.commonprefix(
            [suffixes[prev_position], suffixes[position]]
        )
        assert (sources[position], lengths[position]) == (
            prev_position,
            len(common_prefix),
        )


def test_duplicates_do_not_add_index_runs():
    text = prose(1).encode()
    assert len(build_index([text] * 200).runs) == len(build_index([text]).runs)


def test_anchor_depends_only_on_window_content():
    text = np.frombuffer(prose(2, 12_000).encode(), np.uint8)
    for window in (8, 17, 50):
        anchors = window_anchors(text, window)
        for start in (0, 1, 2**15 - 3, 2**15, len(text) - window):
            assert (
                window_anchors(text[start : start + window], window)[0]
                == anchors[start]
            )


def test_finds_matches_when_key_spans_multiple_batches():
    rng = random.Random(5)
    texts = {doc_id: "".join(rng.choices("ab", k=12)) for doc_id in range(60)}
    columns = {"doc_id": list(texts), "start": [0] * 60, "key": [1] * 60}
    table = pa.table(columns | {"text": [text.encode() for text in texts.values()]})
    matches = pa.Table.from_batches(
        _mark_within_keys(8, iter(table.to_batches(3)))
    ).to_pylist()
    expected = {
        doc_id
        for doc_id, (spans, _) in reference_remove_passages(texts, window=8).items()
        if spans
    }
    assert {match["doc_id"] for match in matches} == expected and 10 < len(
        expected
    ) < 55


def test_adversarial_inputs_match_reference(spark):
    rng = random.Random(9)
    shared_passage = prose("shared", 200)
    line = prose("line", 30)[:40]
    full_window = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    cases = [
        full_window[:25],
        full_window[25:],
        f"<{full_window}>",
        f"({full_window[:49]})",
        full_window,
        full_window[::-1] * 3,
    ]
    cases += [
        "z" * 3_000,
        "z" * 49,
        "z" * 50,
        f"é{shared_passage}é",
        f"©{shared_passage}è",
        None,
        "",
    ]
    cases += [
        prose("long", 30_000),
        f"{prose('head', 30_000)} {prose('long', 30_000)[-70:]}",
    ]
    cases += [f"{prose(i % 90, 3)}{line}{prose(i % 70, 3)}" for i in range(300)]
    cases += [
        shared_passage[:offset] + "#" + shared_passage[offset:]
        for offset in rng.sample(range(len(shared_passage)), 60)
    ]
    cases += ["".join(rng.choices(["ab" * 9, "ba" * 7, "c"], k=12)) for _ in range(100)]
    texts = {7 * i - 20: text for i, text in enumerate(cases)}

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rows = [
        make_document(*pair) for pair in rng.sample(sorted(texts.items()), len(texts))
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(session, rows), anchor_limit=10)
    )
    expected = reference_remove_passages(texts)
    assert {
        doc_id: (row.removed_spans, row.kept_bytes) for doc_id, row in actual.items()
    } == expected
    assert (
        actual[7 * 10 - 20].kept_text == "" and len(actual[7 * 10 - 20].kept_bytes) == 2
    )


def test_handles_window_repeated_beyond_index_capacity(spark):
    texts = [
        "z" * 200_000,
        f"<{'z' * 100_000}>",
        "no end " * 60_000,
        "no end " * 60_000,
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert [actual[doc_id].kept_text for doc_id in range(4)] == [
        texts[0],
        "<>",
        texts[2],
        "",
    ]


def test_skewed_key_is_split_with_first_occurrence_in_every_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "10")
    columns = ("id AS doc_id", "0 AS start", "5 AS stop", "1L AS key")
    spans_df = session.range(7, 607).selectExpr(
        *columns, "binary(repeat('z', 54)) AS text"
    )
    groups = defaultdict(list)
    for row in _split_skewed_keys(
        spans_df.union(spans_df), window=50, limit=10
    ).collect():
        groups[row.key].append((row.doc_id, row.start))
    assert set().union(*groups.values()) == {
        (doc_id, start) for doc_id in range(7, 607) for start in range(5)
    }
    assert all(len(group) < 400 and min(group) == (7, 0) for group in groups.values())


def test_duplicate_rows_count_as_one_document(spark):
    texts = {1: prose(1, 30), 2: f"{prose(2, 30)}#{prose(1, 30)}", 3: prose(2, 30)}
    rows = [
        make_document(doc_id, texts[doc_id]) for doc_id in [1] * 500 + [2] * 500 + [3]
    ]
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), anchor_limit=10
    ).collect()
    expected = reference_remove_passages(texts)
    assert len(actual) == len(rows)
    assert all(
        (row.removed_spans, row.kept_bytes) == expected[row.doc_id] for row in actual
    )


def test_handles_edge_case_rows(spark):
    for text, row in check_operator_contract(spark, remove_repeated_passages).items():
        assert row.kept_text == (text or "") and not row.removed_spans


def test_query_matches_reference(spark, sample_dir, sample):
    actual = collect_by_doc_id(queries.repeated_passages(spark, sample_dir))
    for doc_id, (spans, kept_bytes) in reference_remove_passages(
        {doc_id: doc["text"] for doc_id, doc in sample.items()}
    ).items():
        n_bytes = len(sample[doc_id]["text"].encode())
        assert actual[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
