import numpy as np
import pytest

from avaluo.operators import lookup, quantiles
from avaluo.operators.fences import OutlierFilter
from avaluo.operators.lookup import create_local_dataframe
from avaluo.operators.quantiles import approximate_quantiles, exact_quantiles
from tests.support import collect_by_key, get_physical_plan, values

PROBABILITIES = {
    "least": 0.0,
    "p01": 0.01,
    "q1": 0.25,
    "median": 0.5,
    "p99": 0.99,
    "most": 1.0,
}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    return {
        "long tail": rng.lognormal(9, 2, 3000),
        "both signs": rng.normal(0, 1e-3, 701),
        "one coarse bin": 1e9 + rng.random(2000),
        "mostly one value": np.concatenate(
            [np.full(1500, 7.0), 7 + rng.random(40) * 1e-9]
        ),
        "extremes": np.array([-1e300, -0.0, 0.0, 5e-324, 1e300]),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([-3.0]),
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        (name, float(x)) for name, group_values in groups.items() for x in group_values
    ]
    records += [(None, 1.0), ("pair", None), ("empty", None)]
    return create_local_dataframe(spark, records, "name string, x double")


@pytest.mark.parametrize("regime", ["small", "huge groups", "countless groups"])
def test_exact_quantiles_match_numpy(rows, groups, regime, monkeypatch):
    if regime == "huge groups":
        monkeypatch.setattr(quantiles, "FINE_BINS", 16)
    if regime == "countless groups":
        monkeypatch.setattr(lookup, "BROADCAST_ROWS", 3)
    actual = {
        row.name: row
        for row in exact_quantiles(rows, "x", PROBABILITIES, ["name"]).collect()
    }
    assert actual.keys() == groups.keys()
    for name, group_values in groups.items():
        assert actual[name].n_values == len(group_values)
        expected = np.quantile(group_values, list(PROBABILITIES.values()))
        np.testing.assert_allclose(actual[name][2:], expected, rtol=1e-13)


def test_ungrouped_quantiles_avoid_cross_join_and_handle_empty_input(rows, groups):
    median_df = exact_quantiles(rows.filter("name = 'long tail'"), "x", {"median": 0.5})
    assert median_df.first().median == pytest.approx(np.median(groups["long tail"]))
    assert "NestedLoop" not in get_physical_plan(median_df)
    assert tuple(exact_quantiles(rows.limit(0), "x", {"median": 0.5}).first()) == (
        0,
        None,
    )


def test_approximate_quantiles_have_small_rank_error(rows, groups):
    estimates = collect_by_key(
        approximate_quantiles(rows, "x", {"q1": 0.25}, ["name"]), "name", "q1"
    )
    assert estimates.keys() == groups.keys()
    assert (groups["long tail"] <= estimates["long tail"]).mean() == pytest.approx(
        0.25, abs=0.002
    )


@pytest.fixture
def prices(spark):
    records = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("a", None)]
    return create_local_dataframe(spark, records, "kind string, x double")


def test_outlier_filter_drops_nulls_unless_keep_missing_is_set(prices):
    model = OutlierFilter("x", ["kind"]).fit(prices)
    box_stats = model.boxes(prices).first()
    assert (box_stats.q1, box_stats.q3, box_stats.upper_fence) == (1.75, 4.75, 9.25)
    assert (box_stats.whisker_high, box_stats.n_outliers) == (3, 1)
    assert values(model.training_rows(prices), "x") == [1, 2, 3]
    keep_missing_model = OutlierFilter("x", keep_missing=True).fit(prices)
    assert values(keep_missing_model.inliers(prices), "x") == [1, 2, 3, None]
    assert model.transform(prices).count() == 5


def test_outlier_bounds_are_inclusive_and_classify_only_fitted_groups(spark, prices):
    model = OutlierFilter("x", ["kind"]).fit(prices)
    records = [
        ("a", 9.25),
        ("a", 9.26),
        ("a", -3.0),
        ("a", None),
        ("new", 1.0),
        (None, 99.0),
    ]
    test_df = create_local_dataframe(spark, records, "kind string, x double")
    outlier_labels = values(model.judge(test_df), "verdict")
    assert outlier_labels == ["inside", "high", "low", "missing", None, None]
    assert values(model.inliers(test_df), "x") == [9.25, 99]
