import numpy as np
import pyarrow as pa
import pytest

from avaluo.llm.arrays import sigmoid
from avaluo.llm.examples import labelled_sample
from avaluo.llm.quality import FtrlParams, drop_low_quality, fit_quality, with_quality
from avaluo.operators.lookup import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    collect_sorted,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed: int, language: str = "aa") -> str:
    """Generate synthetic low-quality text: all caps with exclamation marks, or repeated words."""
    words = prose(seed, 30, language).split()
    return "!! ".join(words).upper() if seed % 2 else " ".join(sorted(words[:5] * 10))


def test_unregularized_ftrl_matches_adagrad():
    ftrl = FtrlParams(alpha=0.5, beta=1.0, l1=0, l2=0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 3))
    weights = np.zeros(3)
    squared_gradient_sum = np.zeros(3)
    for values, label in zip(rng.random((50, 3)), rng.integers(2, size=50)):
        ftrl.update(state, np.arange(3), values, label)
        gradient = (sigmoid(weights @ values) - label) * values
        squared_gradient_sum += gradient**2
        weights -= ftrl.alpha * gradient / (ftrl.beta + np.sqrt(squared_gradient_sum))
    assert ftrl.weights(*state) == pytest.approx(weights)
    assert not FtrlParams(l1=100).weights(*state).any()


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        prose(seed) if seed % 3 else make_low_quality_text(seed) for seed in range(150)
    ]
    label_rows = [(seed, int(seed % 3 > 0)) for seed in range(150)]
    return documents(spark, texts), create_local_dataframe(
        spark, label_rows, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality(*examples, shard_examples=50)


def test_drops_low_quality_text_even_with_unseen_vocabulary(spark, model):
    texts = [
        prose(500),
        make_low_quality_text(501),
        make_low_quality_text(502),
        make_low_quality_text(503, "bb"),
        prose(504, 20_000),
    ]
    filtered_df = drop_low_quality(documents(spark, texts), model)
    assert dict(filtered_df.collect()) == {0: texts[0], 4: texts[4]}


def test_model_is_independent_of_partitioning(examples, model):
    refitted_model = fit_quality(
        *(df.repartition(5) for df in examples), shard_examples=50
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_edge_case_scores_match_sigmoid_of_sparse_dot_product(odd_docs, model):
    rows = collect_sorted(with_quality(odd_docs, model))
    assert_other_columns_preserved(rows)
    for row in rows:
        [(buckets, values)] = model.space.vectors(pa.array([row["text"] or ""]))
        expected = sigmoid(model.weights[buckets] @ values)
        assert row["quality_score"] == pytest.approx(expected, abs=1e-5)


def test_empty_tables(spark, odd_docs):
    untrained_model = fit_quality(
        odd_docs, create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert {
        row["quality_score"]
        for row in collect_sorted(with_quality(odd_docs, untrained_model))
    } == {0.5}
    assert with_quality(odd_docs.limit(0), untrained_model).collect() == []


def test_labelled_sample_returns_one_row_per_key(spark, odd_docs):
    label_rows = [(5, 0), (5, 1), (1, 0), (2, None), (3, 7), (None, 1), (99, 1)]
    labels_df = create_local_dataframe(spark, label_rows, LABELS_SCHEMA)
    rows = labelled_sample(
        odd_docs, labels_df, "quality", 2, "text", "doc_id"
    ).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, ""), (5, 1, min(prose(5), prose(6)))]
