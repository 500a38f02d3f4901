"""Test that latent term vectors are fitted on all passages. All text is synthetic."""

import numpy as np

from tests.llm.corpus import make_documents_df, prose
from tillbook.llm.characters import hash_normalised_words
from tillbook.llm.latent_space import BLOCK_WORDS, N_TERMS, fit_term_vectors


def terms_of(text):
    return (1 + hash_normalised_words([text.encode()]).values % (N_TERMS - 1)).astype(
        int
    )


def passage_term_counts(texts):
    passages = [
        terms[start : start + 2 * BLOCK_WORDS]
        for terms in map(terms_of, filter(None, texts))
        for start in range(0, max(len(terms) - BLOCK_WORDS, 1), BLOCK_WORDS)
    ]
    return np.array([np.bincount(terms, minlength=N_TERMS) for terms in passages])


def test_fit_uses_every_passage_of_large_corpus(spark):
    texts = [f"common word{i}" for i in range(40_000)]
    vectors = fit_term_vectors(
        make_documents_df(spark, texts), make_documents_df(spark, ["common question"])
    )
    assert np.linalg.norm(vectors[terms_of(" ".join(texts))], axis=1).min() > 0


def test_term_vectors_match_dense_svd(spark):
    corpus = [prose(i, n_words) for i, n_words in enumerate([3, 32, 33, 80])]
    corpus += [None, "", "again " * 20 + "and again", corpus[1], corpus[1]]
    benchmark = [prose("asked", 40), prose("short", 9)]
    count_matrices = [passage_term_counts(corpus), passage_term_counts(benchmark)]
    all_counts = np.vstack(count_matrices)
    idf = np.log((2 + len(all_counts)) / (1 + np.count_nonzero(all_counts, axis=0)))
    tfidf = [counts * idf for counts in count_matrices]
    tfidf = [
        matrix / np.linalg.norm(matrix, axis=1)[:, None] / len(matrix) ** 0.5
        for matrix in tfidf
    ]
    components = np.linalg.svd(np.vstack(tfidf), full_matrices=False).Vh[:5]

    term_mask = all_counts.any(axis=0)
    expected = (components * idf).T[term_mask]
    actual = fit_term_vectors(
        make_documents_df(spark, corpus), make_documents_df(spark, benchmark), rank=5
    )[term_mask]
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=1e-4)
