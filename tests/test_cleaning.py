"""Tests for cleaning operators, imputers, scalers and the recipes that chain them."""

import math

import pytest
from pyspark.ml import Pipeline

from avaluo.operators import cleaning
from avaluo.operators.imputers import (
    MeanImputer,
    ModeImputer,
    NullRateImputer,
    GroupPresenceFlagger,
)
from avaluo.operators.lookup import create_local_dataframe
from avaluo.operators.scaling import SkewLogTransformer, Standardizer
from avaluo.operators.stages import Recipe, step, make_training_stage
from tests.support import collect_by_key, values


@pytest.fixture
def table(spark):
    return lambda *records: create_local_dataframe(
        spark, records, "kind string, a double, b double"
    )


def pairs(df) -> list[tuple]:
    return [tuple(row) for row in df.select("a", "b").collect()]


def test_null_category_is_neither_exempt_nor_excluded(table):
    df = table(
        ("land", None, 1.0),
        ("house", None, 2.0),
        (None, None, 3.0),
        ("house", 1.0, 4.0),
    )
    assert values(
        cleaning.drop_invalid_unless_exempt(df, "a", "kind", ["land"]), "b"
    ) == [1, 4]
    assert values(cleaning.exclude_categories(df, "kind", ["house"]), "b") == [1, 3]
    assert values(cleaning.drop_incomplete(df, ["kind", "a"]), "b") == [4]


def test_casts_truncate_toward_zero(table):
    df = table(("x", 2.7, -2.7), ("x", None, 1e30))
    assert pairs(cleaning.cast_features(df, ["a", "b"])) == [(2, -2), (None, None)]
    assert pairs(cleaning.cast_features(df, ["a"], zero_fill=True))[1] == (0, 1e30)


def test_fills_nulls_and_applies_lower_bound_from_another_column(table):
    df = table(("x", None, 80.0), ("x", 200.0, None), ("x", 60.0, 90.0))
    filled_df = cleaning.fill_from_column(df, {"a": "b", "b": "a"})
    assert pairs(filled_df) == [(80, 80), (200, 200), (60, 90)]
    assert pairs(cleaning.raise_to(df, "a", "b")) == [(None, 80), (200, None), (90, 90)]


def test_fill_by_rule_evaluates_condition_on_original_values(table):
    df = table(("land", None, 5.0), ("land", 1.0, None), (None, None, 5.0))
    rule = {"condition": "kind = 'land' AND a IS NULL", "columns": ["a", "b"]}
    assert pairs(cleaning.fill_by_rule(df, **rule)) == [(0, 5), (1, None), (None, 5)]
    assert pairs(cleaning.fill_by_rule(df, **rule, overwrite=True))[0] == (0, 0)


def test_log_transform_round_trips(table):
    log_df = cleaning.log_transform(table(("x", 99.0, -1.0)), ["a", "b"])
    assert pairs(log_df) == [(pytest.approx(math.log(100)), None)]
    assert values(cleaning.log_transform(log_df, ["a"], inverse=True), "a") == [
        pytest.approx(99)
    ]


def test_mode_imputer_breaks_ties_by_smallest_value_and_skips_null_groups(table):
    tied_records = [("x", a, None) for a in (2.0, 2.0, 1.0, 1.0, None, None, None)]
    train_df = table(*tied_records, (None, 9.0, 9.0))
    test_df = table(
        ("x", None, None), ("x", 7.0, None), (None, None, None), ("new", None, None)
    )
    imputed_df = ModeImputer(["a", "b"], by=["kind"]).fit(train_df).transform(test_df)
    assert pairs(imputed_df) == [(1, None), (7, None), (None, None), (None, None)]
    assert imputed_df.columns == test_df.columns


def test_ungrouped_mode_imputer_handles_mixed_types(table):
    train_df = table(("b", 3.0, None), ("B", 3.0, None), (None, 1.0, None))
    imputed_df = (
        ModeImputer(["kind", "a", "b"])
        .fit(train_df)
        .transform(table((None, None, None)))
    )
    assert tuple(imputed_df.first()) == ("B", 3, None)


def test_null_rate_imputer_fills_zero_when_group_reaches_threshold(table):
    train_df = table(
        *[("land", a, 1.0) for a in (None, None, 1.0, 1.0, 1.0)],
        *[("house", a, 1.0) for a in (None, 1.0, 1.0, 1.0, 1.0)],
    )
    null_records = [(kind, None, 50.0) for kind in ("land", "house", "new", None)]
    test_df = table(*null_records, ("land", 5.0, None))
    imputed_df = (
        NullRateImputer("a", "b", ["kind"], 0.4).fit(train_df).transform(test_df)
    )
    assert pairs(imputed_df) == [(0, 50), (50, 50), (50, 50), (50, 50), (5, 0)]


def test_presence_flag_is_set_when_mode_ties_with_null(table):
    train_df = table(
        *[("tie", a, None) for a in (1.0, 1.0, None, None)],
        *[("scattered", a, None) for a in (1.0, 2.0, 3.0, None, None)],
        (None, 1.0, 1.0),
    )
    flagged_df = (
        GroupPresenceFlagger(["a", "b"], ["kind"], "stated")
        .fit(train_df)
        .transform(train_df)
    )
    assert collect_by_key(flagged_df, "kind", "stated") == {
        "tie": True,
        "scattered": False,
        None: False,
    }


def test_standardizer_uses_population_stddev_per_group(table):
    train_df = table(
        ("x", 1.0, 4.0), ("x", 3.0, 4.0), ("y", 0.0, 0.0), ("y", 10.0, 2.0)
    )
    test_df = table(("x", 5.0, 6.0), ("y", 0.0, 2.0), ("new", 1.0, 1.0))
    scaled_df = Standardizer(["a", "b"], ["kind"]).fit(train_df).transform(test_df)
    assert pairs(scaled_df) == [(3, 2), (-1, 1), (None, None)]


def test_only_right_skewed_columns_are_log_transformed(table):
    df = table(*[("x", x, -x) for x in (1.0, 2.0, 3.0, 10.0)])
    assert pairs(SkewLogTransformer(["a", "b"]).fit(df).transform(df))[0] == (
        math.log(2),
        -1,
    )


def test_recipes_drop_rows_from_training_only(table):
    df = table(("x", 1.0, 0.0), ("x", None, 0.0), (None, 100.0, 0.0), (None, None, 0.0))
    filter_stage = make_training_stage(cleaning.drop_incomplete, columns=["kind"])
    model = Recipe([filter_stage, MeanImputer(["a"])]).fit(df)
    assert values(model.training_rows(df), "a") == [1, 1]
    assert values(model.transform(df), "a") == [1, 1, 100, 1]


def test_stages_work_in_a_spark_ml_pipeline(table):
    df = table(("x", 4.0, None), ("x", None, None))
    pipeline = Pipeline(
        stages=[MeanImputer(["a"]), step(cleaning.fill_constant, columns=["b"])]
    )
    assert pairs(pipeline.fit(df).transform(df)) == [(4, 0), (4, 0)]
