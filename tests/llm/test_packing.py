"""Tests for sequence packing: exact token coverage, conflict constraints and best-fit placement."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
)
from tillbook.llm import queries
from tillbook.llm.packing import pack_best_fit, pack_documents, pack_texts
from tillbook.llm.simhash import compute_fingerprint

BITMASKS = st.sampled_from([0, 1, 2, 4, 8])


def validate_and_get_bins(chunks, token_counts, capacity):
    """Assert that chunks fill documents and bins without gaps or overlap; return doc IDs per bin."""
    tokens_by_doc = Counter()
    tokens_by_bin = Counter()
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.piece):
        tokens_by_doc[chunk.doc_id] += chunk.n_tokens
        assert chunk.doc_offset == chunk.piece * capacity
    for chunk in sorted(
        (c for c in chunks if c.n_tokens), key=lambda chunk: chunk.bin_offset
    ):
        assert chunk.bin_offset == tokens_by_bin[chunk.bin_id]
        tokens_by_bin[chunk.bin_id] += chunk.n_tokens
        bins[chunk.bin_id].append(chunk.doc_id)
    assert (
        dict(tokens_by_doc) == token_counts and max(tokens_by_bin.values()) <= capacity
    )
    return list(bins.values())


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 10), BITMASKS, BITMASKS), min_size=1),
    st.integers(1, 2),
)
def test_best_fit_matches_brute_force_search(chunks, max_per_source):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (remaining, bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if (remaining := 10 - sum(other[0] for other in bin_chunks)) >= size
            and (
                not source
                or sum(other[1] == source for other in bin_chunks) < max_per_source
            )
            and (not cluster or all(other[2] != cluster for other in bin_chunks))
        ]
        expected.append(min(candidates)[1] if candidates else len(bins))
        if not candidates:
            bins.append([])
        bins[expected[-1]].append((size, source, cluster))
    assert (
        pack_best_fit(*map(list, zip(*chunks)), 10, max_per_source)[0].tolist()
        == expected
    )


def test_packs_skewed_groups_and_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(6)
    rows = [
        (i, rng.randint(1, 130), i % 3 and i % 17, i % 4 and i) for i in range(1000)
    ]
    rows += [
        (1000, None, 1, 1),
        (1001, 0, 1, 1),
        (1002, -4, 1, 1),
        (1003, 100, None, None),
    ]
    rows += [(1004, 100_001, 2, 2), (None, 7, None, None), *[(1005, 3, 5, 5)] * 2]
    table = pa.table(
        list(map(list, zip(*rows))), names=["doc_id", "n_tokens", "source", "cluster"]
    )
    docs_df = spark.createDataFrame(table).withColumns(
        {"piece": lit("x"), "shard": lit("y")}
    )

    chunks = pack_documents(docs_df, capacity=100, shard_pieces=500).collect()
    token_counts = {
        doc_id: max(n_tokens or 0, 0) for doc_id, n_tokens, _, _ in rows
    } | {1005: 6}
    bins = validate_and_get_bins(chunks, token_counts, 100)
    conflict_keys = {row[0]: row[2:] for row in rows}
    for doc_ids in bins:
        for keys in zip(*(conflict_keys[doc_id] for doc_id in doc_ids)):
            non_null_keys = [key for key in keys if key is not None]
            assert len(set(non_null_keys)) == len(non_null_keys)
    assert sum(token_counts.values()) > 0.95 * 100 * len(bins)
    assert {chunk.doc_id for chunk in chunks if chunk.bin_id is None} == {
        1000,
        1001,
        1002,
    }
    assert Counter(
        pack_documents(docs_df.repartition(7), 100, 1, 500).collect()
    ) == Counter(chunks)
    assert pack_documents(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("hot_id", [None, -1])
def test_hot_doc_id_does_not_skew_shards(spark, hot_id):
    doc_id = when(col("id") % 3 > 0, col("id")).otherwise(lit(hot_id))
    columns = {
        "doc_id": doc_id,
        "n_tokens": lit(30),
        "source": doc_id,
        "cluster": doc_id,
    }
    chunks = pack_documents(
        spark.range(3000).withColumns(columns), 100, 1, 100
    ).collect()
    validate_and_get_bins(
        chunks, {i: 30 for i in range(3000) if i % 3} | {hot_id: 30_000}, 100
    )
    assert max(Counter(chunk.bin_id >> 32 for chunk in chunks).values()) <= 200


def test_near_duplicates_never_share_a_sequence(spark):
    def hamming_distance(left, right):
        differing_bits = compute_fingerprint(left.encode(), 3) ^ compute_fingerprint(
            right.encode(), 3
        )
        return (differing_bits % 2**64).bit_count()

    text = prose("original", 200)
    variants = (f"{text} {prose(i, 1)}" for i in range(40))
    near_duplicates = [
        text,
        *(variant for variant in variants if 1 <= hamming_distance(text, variant) <= 3),
    ]
    conflicting_cols = dict.fromkeys(
        ["fingerprint", "cluster", "root", "place"], lit("mine")
    )
    docs_df = make_documents_df(spark, near_duplicates + EDGE_CASE_TEXTS).withColumns(
        conflicting_cols
    )

    def count_near_duplicate_bins(max_distance):
        actual = collect_by_doc_id(
            pack_texts(docs_df, queries.default_tokenizer_path(), 10**6, max_distance)
        )
        assert len(actual) == len(near_duplicates + EDGE_CASE_TEXTS)
        return len({actual[doc_id].bin_id for doc_id in range(len(near_duplicates))})

    assert (
        count_near_duplicate_bins(0)
        < count_near_duplicate_bins(3)
        == len(near_duplicates)
    )


def test_query_packs_all_tokens_efficiently_and_separates_duplicates(
    spark, sample_dir, sample
):
    token_counts = {
        doc_id: row.n_tokens
        for doc_id, row in collect_by_doc_id(
            queries.token_counts(spark, sample_dir)
        ).items()
    }
    bins = validate_and_get_bins(
        queries.packed_sequences(spark, sample_dir).collect(), token_counts, 2048
    )
    assert sum(token_counts.values()) > 0.98 * 2048 * len(bins)
    for column in ("source", "text"):
        assert all(
            len({sample[doc_id][column] for doc_id in doc_ids}) == len(doc_ids)
            for doc_ids in bins
        )
