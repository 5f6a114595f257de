import random
from collections import Counter

import numpy as np
import pytest

from avaluo.llm.block_max import BlockMaxIndex
from avaluo.llm.toxicity import fit_toxicity, with_toxicity
from avaluo.operators.lookup import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    collect_sorted,
    prose,
)

# Nonsense words used as placeholders for insults.
INSULTS = "grawlix jarns nittle quimp snorf blerg".split()


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_block_max_top_k_matches_brute_force(k):
    rng = np.random.default_rng(k)
    vectors = rng.integers(1, 4, (500, 40)) * (rng.random((500, 40)) < 0.08) / 4
    rows, terms = vectors.nonzero()
    index = BlockMaxIndex(rows, terms, vectors[rows, terms], 40, block_size=4)
    for query in vectors[:100]:
        dot_products = vectors @ query
        expected_ids = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[row] > 0
        ]
        actual_ids, scores = index.nearest(query.nonzero()[0], query[query > 0], k)
        assert (actual_ids.tolist(), scores.tolist()) == (
            expected_ids,
            dot_products[expected_ids].tolist(),
        )


def make_toxic_text(seed: int) -> str:
    return " ".join([prose(seed), *random.Random(seed).sample(INSULTS, 3)])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else prose(seed) for seed in range(300)
    ]
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(300)] + [
        (0, 1),
        (None, 1),
        (1, None),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    return fit_toxicity(documents(spark, texts), labels_df)


def test_scores_unseen_texts_and_returns_evidence(spark, model):
    texts = [
        make_toxic_text(1000),
        make_toxic_text(1001).upper(),
        prose(1002, 20_000) + " snorf jarns",
        prose(1003),
    ]
    *toxic_rows, clean_row = collect_sorted(
        with_toxicity(documents(spark, texts), model), "doc_id"
    )
    assert clean_row["toxicity"] < 0.1
    for row in toxic_rows:
        similarities = [example["cosine"] for example in row["evidence"]]
        assert (
            row["toxicity"] > 0.8
            and len(similarities) == 15
            and similarities == sorted(similarities)[::-1]
        )
        assert all(int(example["key"]) % 5 == 0 for example in row["evidence"])


@pytest.fixture(scope="module")
def scarce(spark):
    # Synthetic data: the second language has too few toxic examples to identify any term as toxic.
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else prose(seed) for seed in range(100)
    ]
    texts += [prose(seed, language="bb") for seed in range(100, 140)]
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(140)]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    return texts, fit_toxicity(documents(spark, texts), labels_df)


def test_matches_duplicates_of_training_examples_without_toxic_terms(spark, scarce):
    train_texts, model = scarce
    rows = collect_sorted(with_toxicity(documents(spark, train_texts), model), "doc_id")
    assert [row["doc_id"] for row in rows if row["toxicity"] > 0.5] == list(
        range(0, 140, 5)
    )
    for row in rows[100:]:
        nearest = row["evidence"][0]
        assert (nearest["key"], nearest["cosine"]) == (
            str(row["doc_id"]),
            pytest.approx(1),
        )


def test_texts_without_toxic_terms_use_full_vocabulary_knn(spark, scarce):
    train_texts, model = scarce
    query_texts = [prose(seed, language="bb") for seed in range(1000, 1300)]
    bags_of_words = [Counter(text.split()) for text in train_texts + query_texts]
    vocabulary = sorted(set().union(*bags_of_words[:140]))
    counts = np.array([[bag[word] for word in vocabulary] for bag in bags_of_words])
    idf = np.log(141 / (1 + (counts[:140] > 0).sum(axis=0))) + 1
    vectors = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = collect_sorted(with_toxicity(documents(spark, query_texts), model), "doc_id")
    for row, similarities in zip(rows, vectors[140:] @ vectors[:140].T, strict=True):
        expected_top_k = pytest.approx(np.sort(similarities)[::-1][:15])
        assert [example["cosine"] for example in row["evidence"]] == expected_top_k
        assert [
            similarities[int(example["key"])] for example in row["evidence"]
        ] == expected_top_k


def test_edge_case_rows(odd_docs, model):
    rows = collect_sorted(with_toxicity(odd_docs, model))
    assert_other_columns_preserved(rows)
    assert all(0 < row["toxicity"] < 0.5 for row in rows) and rows[0]["evidence"] == []
    assert with_toxicity(odd_docs.limit(0), model).collect() == []


def test_score_defaults_to_one_third_without_labels(spark, odd_docs):
    untrained_model = fit_toxicity(
        odd_docs, create_local_dataframe(spark, [], "doc_id bigint, toxic int")
    )
    scores = [
        row["toxicity"]
        for row in collect_sorted(with_toxicity(odd_docs, untrained_model))
    ]
    assert scores == pytest.approx([1 / 3] * len(scores))
