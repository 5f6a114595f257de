import itertools

import numpy as np
import pytest

from avaluo.llm.languages import fit_languages, forward_backward, with_languages
from avaluo.operators.lookup import create_local_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    assert_other_columns_preserved,
    documents,
    collect_sorted,
    prose,
)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    potentials = rng.random((6, 3))
    transitions = rng.random((3, 3))
    index = rng.integers(6, size=11)
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        paths = [
            list(path)
            for path in itertools.product(range(3), repeat=end - start)
            if path
        ]
        scores = [
            potentials[index[start:end], path].prod()
            * transitions[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, score in zip(paths, scores):
            marginals[np.arange(start, end), path] += score / sum(scores)
            np.add.at(transition_counts, (path[:-1], path[1:]), score / sum(scores))
    actual = forward_backward(potentials, index, offsets, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, 80, language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, prose(0), None), (1, None, "aa"), (2, "12 ...", "dd")]
    train_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    return fit_languages(train_df, steps=20)


def test_segments_mixed_language_text(spark, model):
    parts = {
        "aa": prose(100, 6),
        "cc": prose(101, 30, "cc").title(),
        "bb": prose(102, 4, "bb"),
    }
    [row] = with_languages(
        documents(spark, [" 😀 ".join(parts.values())]), model
    ).collect()
    assert [(s.language, row.text[s.start : s.end]) for s in row.segments] == list(
        parts.items()
    )
    assert (row.language, row.language_share) == ("cc", pytest.approx(0.75, abs=0.02))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_edge_case_rows(odd_docs, model):
    rows = collect_sorted(with_languages(odd_docs, model))
    assert_other_columns_preserved(rows, "language")
    for row in rows:
        if row["doc_id"] in (1, 2, 3, 12):
            assert (row["language"], row["language_share"], row["segments"]) == (
                "und",
                0,
                [],
            )
        else:
            assert row["language"] in SYLLABLES and 0 < row["language_share"] <= 1
    assert (
        with_languages(odd_docs.filter("doc_id = 1"), model).first().language == "und"
    )
    assert with_languages(odd_docs.limit(0), model).collect() == []


def test_untrained_model_predicts_undetermined_language(odd_docs):
    untrained_model = fit_languages(odd_docs.limit(0), label="label")
    assert {
        row["language"]
        for row in collect_sorted(with_languages(odd_docs, untrained_model))
    } == {"und"}
