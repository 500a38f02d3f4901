"""Tests for language profiles and language identification on unseen text."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    SYLLABLES,
    check_operator_contract,
    collect_by_doc_id,
    make_document,
    make_documents_df,
    prose,
)
from tillbook.llm import language, queries


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        make_document(i, prose(i, 200, lang), lang=lang)
        for i in range(9)
        for lang in SYLLABLES
    ]
    return make_documents_df(
        spark, [*rows, make_document(50, prose(50), lang=None), make_document(51, None)]
    )


@pytest.fixture(scope="module")
def profiles(training):
    return language.fit_languages(training)


def test_profile_equals_sum_of_products_of_rotated_letter_vectors():
    def unpack_vector(letter):
        packed = language.letter_vectors(np.array([ord(letter)]), 256)
        return 1 - 2 * np.unpackbits(packed.view(np.uint8)).astype(int)

    def reference_profile(text):
        return sum(
            count.bit_length()
            * np.roll(unpack_vector(a), 128)
            * np.roll(unpack_vector(b), 64)
            * unpack_vector(c)
            for (a, b, c), count in Counter(zip(text, text[1:], text[2:])).items()
        )

    long_text = " ".join(prose(1, 300, lang) for lang in SYLLABLES).replace(".", "")
    letters, _ = language.extract_letters(
        ["Été, 12 été!".encode(), b"", long_text.encode()]
    )
    short_profile, empty_profile, long_profile = language.bundle_ngrams(
        letters, np.arange(3), 256
    )
    assert (
        short_profile == reference_profile(" été été ")
    ).all() and not empty_profile.any()
    assert (long_profile == reference_profile(f" {' '.join(long_text.split())} ")).all()


def test_prototypes_do_not_depend_on_partitioning(training, profiles):
    refit_profiles = language.fit_languages(training.repartition(5))
    assert refit_profiles.languages == profiles.languages == ("east", "north", "south")
    assert (refit_profiles.prototypes == profiles.prototypes).all()


def test_handles_edge_case_rows(spark, profiles):
    actual = check_operator_contract(
        spark, lambda df: language.identify_language(df, profiles)
    )
    for text, row in actual.items():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_breaks_ties_alphabetically_and_returns_und_without_training_data(spark):
    tied_df = make_documents_df(
        spark, [make_document(1, "same", lang=lang) for lang in ("zz", "aa")]
    )
    assert language.fit_languages(tied_df).nearest([b"same"])[0] == "aa"
    assert language.fit_languages(make_documents_df(spark, [])).nearest([b"same"]) == (
        "und",
        0,
    )


def test_filter_drops_unknown_and_disallowed_languages(spark, profiles):
    texts = [
        prose(70),
        prose(71, lang="south"),
        "καλημέρα σε όλο τον κόσμο",
        "123",
        None,
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"score": lit(-1), "row": lit("mine")}
    )
    assert (
        language.filter_by_language(docs_df, profiles).collect()
        == docs_df.collect()[:2]
    )
    assert collect_by_doc_id(
        language.filter_by_language(docs_df, profiles, ["south"])
    ).keys() == {1}


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    actual = collect_by_doc_id(queries.document_languages(spark, sample_dir))
    assert all(
        actual[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id in sample
    )
    is_correct = [
        row.lang_pred == sample[doc_id]["lang"]
        for doc_id, row in actual.items()
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.98
