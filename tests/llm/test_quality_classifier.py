"""Tests for the boosted-tree quality classifier: nonlinear boundaries and held-out accuracy."""

import numpy as np
import pytest

from tests.llm.corpus import (
    check_operator_contract,
    collect_by_doc_id,
    make_documents_df,
    labels,
    prose,
)
from tillbook.llm import queries
from tillbook.llm.arrays import sigmoid
from tillbook.llm.boosted_trees import BoostingParams
from tillbook.llm.quality_classifier import (
    document_statistics,
    fit_quality_classifier,
    score_quality,
)


def reference_predict(model, row):
    margin = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] >= thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return sigmoid(margin)


def test_model_learns_circular_boundary_and_matches_reference_traversal():
    features = np.random.default_rng(3).normal(size=(4000, 4))
    features[:, 3] = 1
    targets = (np.hypot(features[:, 0], features[:, 1]) < 1).astype(int)
    model = BoostingParams().fit(features[:3000], targets[:3000])
    scores = model.probabilities(features[3000:])
    assert np.mean((scores >= 0.5) == targets[3000:]) > 0.96
    assert scores[:20] == pytest.approx(
        [reference_predict(model, row) for row in features[3000:3020]]
    )


def test_fit_handles_empty_and_single_class_training_data():
    features = np.zeros((30, 2))
    assert (
        BoostingParams().fit(features[:0], np.zeros(0)).probabilities(features[:1])
        == 0.5
    )
    assert (
        BoostingParams().fit(features, np.ones(30)).probabilities(features[:1]) > 0.95
    )


def test_document_statistics_match_hand_computed_values():
    actual = document_statistics([b"", "Éa, éa!\nÉa, éa!\n42 $".encode()])
    assert all(empty_text_value == 0 for empty_text_value, _ in actual.values())
    expected = {
        "n_chars": 20,
        "n_words": 5,
        "upper_share": 2 / 20,
        "symbol_share": 1 / 20,
        "cries_per_word": 2 / 5,
        "mean_word_length": 2,
        "repeated_1gram_share": 3 / 5,
        "repeated_2gram_share": 2 / 4,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, [prose(i) if i % 2 else prose(i).upper() for i in range(60)] + [None]
    )
    labels_df = labels(
        spark, [(i, i % 2) for i in range(61)] * 2 + [(None, 1), (2, None)]
    )
    model = fit_quality_classifier(docs_df, labels_df)
    actual = check_operator_contract(spark, lambda df: score_quality(df, model))
    for row in actual.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    assert actual[prose(99)].predicted == 1


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    actual = collect_by_doc_id(queries.quality_scores(spark, sample_dir))
    assert actual.keys() == sample.keys()
    eval_ids = [
        doc_id
        for doc_id, doc in sample.items()
        if "quality" in doc and actual[doc_id].held_out
    ]
    assert (
        np.mean(
            [
                actual[doc_id].predicted == sample[doc_id]["quality"]
                for doc_id in eval_ids
            ]
        )
        > 0.95
    )
