"""Tests for benchmark decontamination: leaks, paraphrases, false positives and retrieval recall."""

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    make_documents_df,
    prose,
)
from tillbook.llm import queries
from tillbook.llm.characters import hash_normalised_words
from tillbook.llm.decontamination import (
    find_benchmark_matches,
    common_subsequence_length,
    flag_contamination,
)
from tillbook.sources.inputs import input_path

BENCHMARK_ITEMS = [
    prose(f"item {i}", n_words)
    for i, n_words in enumerate([12, 30, 40, 40, 40, 40, 300])
]


def make_benchmark_df(spark, texts, **extra_cols):
    return spark.createDataFrame(
        pa.table({"item_id": range(len(texts)), "text": texts, **extra_cols})
    )


def surround_with_filler(passage, seed, n_words=100):
    return (
        f"{prose(f'before {seed}', n_words + seed)} {passage} {prose(f'after {seed}')}"
    )


def replace_words(text, every, first=0, last=None):
    words = text.split()
    for i in range(first, last or len(words), every):
        words[i] = f"synonym{i}"
    return " ".join(words)


@settings(max_examples=200)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming_reference(item, window):
    row = [0] * (len(window) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for i, window_word in enumerate(window):
            row.append(
                prev_row[i] + 1
                if item_word == window_word
                else max(prev_row[i + 1], row[-1])
            )
    assert common_subsequence_length(item, window) == row[-1]


def test_flags_leaks_and_paraphrases_and_handles_edge_cases(spark):
    cases = {
        100: (surround_with_filler(BENCHMARK_ITEMS[0], 1), [0]),
        101: (
            surround_with_filler(BENCHMARK_ITEMS[1].upper().replace(" ", ", "), 2),
            [1, 9],
        ),
        102: (surround_with_filler(replace_words(BENCHMARK_ITEMS[2], every=6), 3), [2]),
        103: (
            surround_with_filler(
                replace_words(BENCHMARK_ITEMS[3], every=2, last=30), 4
            ),
            [3],
        ),
        104: (
            surround_with_filler(
                replace_words(BENCHMARK_ITEMS[4], every=2, first=10), 5
            ),
            [],
        ),
        105: (surround_with_filler(" ".join(BENCHMARK_ITEMS[5].split()[-8:]), 6), []),
        106: (
            surround_with_filler(
                f"{BENCHMARK_ITEMS[6]} {BENCHMARK_ITEMS[0]}", 7, n_words=100_000
            ),
            [0, 6],
        ),
        107: (BENCHMARK_ITEMS[2], [2]),
        None: (surround_with_filler(BENCHMARK_ITEMS[5], 8), [5]),
    }
    rows = [
        make_document(doc_id, text, lang=None) for doc_id, (text, _) in cases.items()
    ]
    rows += [make_document(107, BENCHMARK_ITEMS[2])]
    rows += [
        make_document(i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, *map(prose, range(40))])
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["item_id", "cosine"], lit("mine"))
    )

    actual = flag_contamination(
        docs_df,
        make_benchmark_df(spark, [*BENCHMARK_ITEMS, None, "", BENCHMARK_ITEMS[1], "x"]),
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = cases.get(row.doc_id, ("", []))[1]
        assert (row.item_ids, row.contaminated) == (
            expected,
            bool(expected),
        ), row.doc_id
        assert (row.lcs_share is None) == (not expected)


def test_loose_paraphrase_requires_matching_answer_in_any_block(spark):
    paraphrases = [replace_words(item, every=3) for item in BENCHMARK_ITEMS[2:4]]
    texts = [
        surround_with_filler(f"{paraphrases[0]} It is Forty-two.", 1),
        surround_with_filler(f"{paraphrases[1]} It is nine.", 2),
    ]
    texts += [BENCHMARK_ITEMS[4]]
    benchmark_df = make_benchmark_df(
        spark, BENCHMARK_ITEMS[2:5], answer=["forty two", "seven", None]
    )
    actual = find_benchmark_matches(
        make_documents_df(spark, texts), benchmark_df, block_bytes=500
    ).collect()
    assert sorted((row.doc_id, row.item_id, row.answer_found) for row in actual) == [
        (0, 0, True),
        (2, 2, True),
    ]


def test_query_matches_brute_force_search(spark, sample_dir, sample):
    items = pq.read_table(input_path(sample_dir, "benchmark")).to_pylist()
    benchmark_hashes = hash_normalised_words([item["text"].encode() for item in items])
    expected = set()
    for doc_id, doc in sample.items():
        doc_hashes = hash_normalised_words([doc["text"].encode()]).values.tolist()
        for i, item in enumerate(items):
            item_hashes = benchmark_hashes[i].tolist()
            windows = (
                doc_hashes[start : start + 2 * len(item_hashes)]
                for start in range(0, len(doc_hashes), 4)
            )
            min_lcs_length = 0.75 * len(item_hashes)
            if common_subsequence_length(
                item_hashes, doc_hashes
            ) >= min_lcs_length and any(
                common_subsequence_length(item_hashes, window) >= min_lcs_length
                for window in windows
            ):
                expected.add((doc_id, item["item_id"]))
    actual = collect_by_doc_id(queries.benchmark_contamination(spark, sample_dir))
    assert actual.keys() == sample.keys() and len(expected) > 10
    assert {
        (doc_id, item_id) for doc_id, row in actual.items() for item_id in row.item_ids
    } == expected
