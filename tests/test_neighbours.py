"""The neighbour search against a comparison of all pairs."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext

from avaluo.kernels.cells import SearchBlock
from avaluo.models import neighbours
from avaluo.operators.lookup import create_local_dataframe
from avaluo.operators.scaling import Standardizer
from avaluo.plans import comparables
from tests.support import collect_by_key, get_physical_plan

FEATURES = ["a", "b", "c"]


def brute_force_knn(points: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    distances = np.sqrt(((points - query) ** 2).sum(axis=1)).round(9)
    return np.argsort(distances, kind="stable")[:k]


@settings(deadline=None, max_examples=30, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 3000),
    st.integers(1, 40),
    st.sampled_from([0, 1, 9]),
)
def test_block_search_is_exact_with_ties_and_outliers(seed, size, k, decimals):
    rng = np.random.default_rng(seed)
    points, queries = (rng.standard_cauchy((n, 4)).round(decimals) for n in (size, 25))
    who, found, _ = SearchBlock(points, k).nearest(
        queries, np.full(len(queries), 1e100)
    )
    for place, query in enumerate(queries):
        assert (
            found[who == place].tolist() == brute_force_knn(points, query, k).tolist()
        )


def scattered(size: int, seed: int) -> pd.DataFrame:
    """A third of the rows on one point, the rest on a coarse grid, in groups of unlike size."""
    rng = np.random.default_rng(seed)
    frame = pd.DataFrame(rng.normal(0, 2, (size, 3)).round(1), columns=FEATURES)
    frame.loc[rng.random(size) < 1 / 3, FEATURES] = 0.5
    frame.loc[0, "a"] = 1e6
    frame["kind"] = rng.choice(["big", "medium", "small"], size, p=[0.85, 0.14, 0.01])
    frame.loc[1:2, "kind"] = ["pair", f"only in {seed}"]
    return frame.assign(
        id=rng.permutation(size) + 2**33, label=rng.integers(0, 4, size)
    )


@pytest.fixture
def tiny_cells(monkeypatch):
    """Cells and blocks so small that a few thousand rows need every mechanism of a huge table."""
    limits = dict(SMALLEST_CELL_ROWS=70, LARGEST_CELL_ROWS=70, MAX_SUBCELLS=3)
    limits |= dict(KNOWN_BLOCK_ROWS=45, QUERY_BLOCK_ROWS=45)
    for name, limit in limits.items():
        monkeypatch.setattr(neighbours, name, limit)


@pytest.mark.parametrize(("k", "by"), [(1, []), (60, []), (5, ["kind"])])
def test_search_equals_brute_force(spark, tiny_cells, k, by):
    known = scattered(3000, 1).sort_values("id")
    queries = scattered(300, 2)
    result = neighbours.nearest(
        *map(spark.createDataFrame, (known, queries)), FEATURES, k, by=by
    )
    found = result.toPandas().sort_values("rank").groupby("id").neighbour_id.agg(list)
    assert not any(
        join in get_physical_plan(result) for join in ("Cartesian", "NestedLoop")
    )
    for query in queries.itertuples():
        own = known[known.kind == query.kind] if by else known
        nearest = brute_force_knn(
            own[FEATURES].to_numpy(), np.array([query.a, query.b, query.c]), k
        )
        assert found.get(query.id, []) == own.id.iloc[nearest].tolist()


def test_approximate_search_misses_nothing_within_its_reach(spark, tiny_cells):
    known = scattered(3000, 1)
    queries = scattered(300, 2)
    sides = map(spark.createDataFrame, (known, queries))
    result = neighbours.nearest(*sides, FEATURES, 9, reach=0.5)
    for key, found in result.toPandas().groupby("id"):
        query = queries.set_index("id").loc[key, FEATURES].to_numpy(float)
        distances = np.linalg.norm(known[FEATURES] - query, axis=1)
        assert len(found) == 9
        assert set(known.id[distances < 0.5 * found.distance.max()]) <= set(
            found.neighbour_id
        )


def test_the_reach_widens_until_the_recall_holds_on_any_cluster(spark, monkeypatch):
    rng = np.random.default_rng(0)
    flags = [f"flag_{place}" for place in range(15)]
    known, queries = (
        pd.DataFrame(rng.normal(rng.integers(2, size=(size, 15)), 0.02), columns=flags)
        for size in (21_000, 200)
    )
    sides = [
        spark.createDataFrame(side.reset_index(names="id")) for side in (known, queries)
    ]
    results = []
    for cores in (1, 500):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        result = neighbours.nearest(*sides, flags, 9, reach=0.5, recall=0.9).toPandas()
        results.append(result.sort_values(["id", "rank"], ignore_index=True))
    pd.testing.assert_frame_equal(*results)
    radii = [
        np.sort(np.linalg.norm(known.values - query, axis=1))[8]
        for query in queries.values
    ]
    assert (results[0].distance <= np.repeat(radii, 9) + 1e-9).mean() >= 0.9


def test_search_with_nothing_on_one_side(spark):
    rows = spark.createDataFrame(scattered(5, 1))
    columns = neighbours.nearest(rows, rows, FEATURES, 9).columns
    for known, queries in [(rows.limit(0), rows), (rows, rows.limit(0))]:
        result = neighbours.nearest(known, queries, FEATURES, 9)
        assert result.columns == columns and result.isEmpty()


def test_votes_take_the_smallest_label_on_a_tie(spark):
    ranked = [(1, rank, label) for rank, label in enumerate([5, 3, 5, 3, 9], start=1)]
    found = create_local_dataframe(spark, ranked, "id int, rank int, neighbour_y int")
    votes = collect_by_key(neighbours.predictions_by_k(found, "y"), "k", "prediction")
    assert votes == {1: 5, 2: 3, 3: 5, 4: 3, 5: 3}
    assert collect_by_key(
        neighbours.predict(found, "y", rule="mean"), "k", "prediction"
    ) == {5: 5}


def test_ranking_tasks_multiply_with_the_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SORTED_ROWS_PER_TASK", 500, raising=False)
    known, queries = (
        spark.range(n).selectExpr("id", "sqrt(id) AS a") for n in (100, 600)
    )
    found = neighbours.nearest(known, queries, ["a"], 10)
    sizes = (
        found.selectExpr("spark_partition_id() AS task").toPandas().task.value_counts()
    )
    assert sizes.sum() == 6000 and sizes.max() < 1000


def test_a_feature_is_computed_once_and_incomplete_points_are_left_out(spark):
    records = [(1, "x", 1.0), (2, "x", None), (3, "x", float("nan")), (4, None, 8.0)]
    rows = create_local_dataframe(
        spark, records, "id int, kind string, a double"
    ).repartition(2)
    points = neighbours._as_points(
        rows.selectExpr("id", "kind", "cbrt(a) AS a"), ["a"], ["kind"]
    )
    assert (
        get_physical_plan(points.selectExpr("*", "xxhash64(_point) AS digest")).count(
            "CBRT"
        )
        == 1
    )
    assert [row.id for row in points.collect()] == [1]


def test_pricing_searches_no_more_neighbours_than_any_type_uses(
    spark, odd_dir, monkeypatch
):
    layout = "tipodepropiedad string, k int, best boolean"
    sweep = create_local_dataframe(
        spark, [("Casa", 2, True), ("Casa", 9, False), ("Lote", 1, True)], layout
    )
    monkeypatch.setattr(comparables, "_sweep_by_type", lambda _: sweep)
    searched = []

    def recording(known, asked, features, k, *others):
        searched.append(k)
        return neighbours.nearest(known, asked, features, k, *others)

    monkeypatch.setattr(comparables, "nearest", recording)
    prices = comparables.value_with_type_neighbours(spark, odd_dir).collect()
    assert searched == [2]
    assert {(row.tipodepropiedad == "Casa", row.k) for row in prices} == {
        (True, 2),
        (False, 1),
    }


def test_features_that_are_constant_or_unknown_are_not_stretched(spark):
    rows = create_local_dataframe(
        spark, [(1, 5, None), (5, 5, None)], "a int, b int, c int"
    )
    some, none = (
        Standardizer(FEATURES).fit(own).moments.table for own in (rows, rows.limit(0))
    )
    assert some.collect() == [([3, 5, None], [2, 1, 1])]
    assert none.collect() == [([None] * 3, [1] * 3)]
