"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    make_documents_df,
    prose,
)
from tillbook.llm import queries, simhash


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_clusters(fingerprints):
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b c d", prose("long", 120_000)], ids=len
)
def test_fingerprint_matches_reference(text):
    assert simhash.compute_fingerprint(text.encode(), 3) % 2**64 == reference_simhash(
        text
    )


@pytest.mark.parametrize("cell_limit", [40, 2048])
def test_components_match_brute_force_for_dense_clusters_and_chains(spark, cell_limit):
    rng = random.Random(4)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre, chain = rng.getrandbits(64), [0]
    dense_cluster = [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(500)]
    for _ in range(200):
        chain.append(flip_random_bits(chain[-1], rng.choice([3, 3, 3, 4])))
    values = np.array(sorted({*dense_cluster, *chain}), np.uint64).view(np.int64)

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    fingerprints_df = session.createDataFrame(pa.table({"fingerprint": values}))
    edges = simhash.find_spanning_edges(fingerprints_df, 3, cell_limit).collect()
    fingerprints = {value: value for value in values.tolist()}
    assert reference_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints
    )


def test_handles_edge_case_rows_and_large_duplicate_group(spark):
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [make_document(doc_id, prose("copied", 10)) for doc_id in range(100, 3100)]
    rows += [make_document(50, prose(50), lang=None)] * 2 + [
        make_document(None, prose(51))
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"fingerprint": lit("x"), "leads": lit("y")}
    )

    actual = simhash.find_near_duplicate_groups(docs_df).collect()
    expected = {doc_id: doc_id for doc_id in range(len(EDGE_CASE_TEXTS))} | {
        1: 0,
        2: 0,
        50: 50,
        None: None,
    }
    expected |= dict.fromkeys(range(100, 3100), 100)
    assert (
        len(actual) == len(rows)
        and {row.doc_id: row.component_id for row in actual} == expected
    )

    reordered_df = docs_df.select(docs_df.columns[::-1])
    deduplicated_rows = simhash.drop_near_duplicates(reordered_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        set(expected.values()) - {None}
    )
    assert set(deduplicated_rows) <= set(reordered_df.collect())


def test_query_matches_brute_force_clustering(spark, sample_dir, sample):
    fingerprints = {
        doc_id: reference_simhash(doc["text"]) for doc_id, doc in sample.items()
    }
    component_ids = brute_force_clusters(fingerprints)
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sample
    }
    assert collect_by_doc_id(queries.simhash_groups(spark, sample_dir)) == expected
