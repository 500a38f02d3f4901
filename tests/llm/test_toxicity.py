"""Tests for toxicity model training and generalisation to unseen text. The insults are synthetic."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    check_operator_contract,
    collect_by_doc_id,
    make_documents_df,
    labels,
    prose,
)
from tillbook.llm import linear, queries
from tillbook.llm.labels import sample_labelled_documents
from tillbook.llm.toxicity import fit_toxicity, log_count_ratios, score_toxicity

INSULTS = ("grubwit", "sludgebrain", "fopdoodle")


def make_toxic_text(seed, n_words=60):
    return f"{prose(seed, n_words)} {INSULTS[seed % 3]} {prose(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [prose(n) if n % 4 else make_toxic_text(n) for n in range(400)]
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(linear, "SHARD_BYTES", 70_000)
        return fit_toxicity(
            docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
        )


def test_detects_single_insult_regardless_of_case_or_text_length(spark, model):
    toxic = [
        make_toxic_text(500),
        make_toxic_text(501).upper(),
        make_toxic_text(502, 5_000),
        "you **grubwit**!",
    ]
    clean = [prose(n) for n in range(600, 620)] + [prose(620, 5_000), ""]
    results = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, toxic + clean), model)
    )
    assert [results[doc_id].predicted for doc_id in sorted(results)] == [1] * len(
        toxic
    ) + [0] * len(clean)


def test_edge_case_rows(spark, model):
    results = check_operator_contract(spark, lambda docs: score_toxicity(docs, model))
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in results.values())


def test_only_significant_ngrams_get_nonzero_weight():
    ratios = log_count_ratios(
        np.array([45, 0, 0, 0]), np.array([5, 0, 1, 10]), (90, 10)
    )
    assert ratios == pytest.approx(
        [0, 0, 0, np.log(1.03 / 0.03) * (1 - 6 / (20 * np.log(10)))]
    )


def test_score_defaults_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, [prose(1)])
    (row,) = score_toxicity(docs, fit_toxicity(docs, labels(spark, []))).collect()
    assert (row.score, row.predicted) == (0.5, 1)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, ["text"] * 50)
    labels_df = labels(spark, [(n, 1) for n in range(50)])
    sampled_ids = collect_by_doc_id(
        sample_labelled_documents(docs, labels_df, 10)
    ).keys()
    assert len(sampled_ids) == 10
    assert (
        collect_by_doc_id(
            sample_labelled_documents(docs.repartition(3), labels_df.repartition(5), 10)
        ).keys()
        == sampled_ids
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    results = collect_by_doc_id(
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in results.items()
    )
    label_rows = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    labelled_results = [
        (label["toxic"], results[label["doc_id"]]) for label in label_rows
    ]
    y_true, y_pred = np.array(
        [(toxic, row.predicted) for toxic, row in labelled_results if row.held_out]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.02
