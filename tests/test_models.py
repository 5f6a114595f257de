"""Tests for the estimators on small datasets with known expected results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import array, col, expr, lit

from avaluo.models import linear, moments, trees
from avaluo.models.adaptive import AdaptiveBoosting
from avaluo.models.curves import MedianCurves
from avaluo.models.ensembles import IsolatedModel, Stacking, blend
from avaluo.models.grouped import GroupedBoosting
from avaluo.models.importance import (
    select_important_features,
    impurity_importance,
    split_importance,
)
from avaluo.models.linear import (
    Lasso,
    LeastSquares,
    SimpleLinearRegression,
    LinearSvr,
    Ridge,
)
from avaluo.models.trees import Boosting, Forest, ModelSize, Tree, TreeLearner
from avaluo.operators.cleaning import log_transform
from avaluo.operators.lookup import create_local_dataframe
from avaluo.operators.stages import Recipe, step
from tests.support import get_physical_plan, rms, values

FEATURES = ["signal", "noise", "constant"]


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(4)
    signal = rng.uniform(0, 10, 600)
    place = rng.choice(["north", "south", "east"], 600)
    y = 3 * signal + 2 * (place == "south") + 7 + rng.normal(0, 0.3, 600)
    columns = {
        "id": range(600),
        "signal": signal,
        "noise": rng.random(600),
        "constant": 0.1,
    }
    return pd.DataFrame(columns | {"place": place, "y": y})


@pytest.fixture(scope="module")
def rows(spark, frame):
    return (
        spark.createDataFrame(frame)
        .coalesce(2)
        .withColumn("terms", array("place"))
        .cache()
    )


def predictions(model, df) -> np.ndarray:
    return np.array(values(model.transform(df).orderBy("id"), "target"))


def test_least_squares_handles_constant_and_collinear_features(rows, frame):
    collinear_df = rows.withColumn("twice", 2 * col("signal"))
    model = LeastSquares(["constant", "signal", "twice"], "y").fit(collinear_df)
    assert model.coefficients[0] == 0
    expected = np.polyval(np.polyfit(frame.signal, frame.y, 1), frame.signal)
    np.testing.assert_allclose(predictions(model, collinear_df), expected)
    np.testing.assert_allclose(
        predictions(SimpleLinearRegression("signal", "y").fit(rows), rows), expected
    )
    np.testing.assert_allclose(
        predictions(SimpleLinearRegression("constant", "y").fit(rows), rows),
        frame.y.mean(),
    )


@pytest.mark.parametrize(
    "learner", [Ridge(FEATURES, "y", 40, "terms"), Lasso(FEATURES, "y", 0.1, "terms")]
)
def test_direct_and_iterative_solvers_agree(rows, learner, monkeypatch):
    direct_model = learner.fit(rows)
    monkeypatch.setattr(moments, "MAX_PREDICTORS", 2)
    np.testing.assert_allclose(
        learner.fit(rows).coefficients, direct_model.coefficients, atol=1e-4
    )


def test_linear_svr_is_robust_to_label_outliers(rows):
    corrupted_df = rows.withColumn("y", expr("IF(id % 25 = 0, 100 * y, y)"))
    assert LinearSvr(["signal"], "y").fit(corrupted_df).coefficients[
        0
    ] == pytest.approx(3, abs=0.2)
    assert LeastSquares(["signal"], "y").fit(corrupted_df).coefficients[0] > 6


@pytest.mark.parametrize(
    "learner", [Ridge(FEATURES, "y"), TreeLearner(Tree(2), FEATURES, "y")]
)
def test_fit_raises_when_all_labels_are_null(rows, learner):
    with pytest.raises(ValueError, match="no row with a known y"):
        learner.fit(rows.withColumn("y", lit(None).cast("double")))


def test_boosting_learning_rate_scales_residual_correction(spark):
    records = [(0, 0.0, 0.0), (1, 1.0, 10.0), (2, 2.0, 100.0)]
    df = create_local_dataframe(spark, records, "id int, x double, y double")
    model = TreeLearner(Boosting(trees=2, depth=1, rate=0.1), ["x"], "y").fit(df)
    assert predictions(model, df)[0] == pytest.approx(5 - 0.1 * 5)


def test_trees_split_on_missing_values(spark):
    records = [(0, None, 9.0), (1, 0.0, 1.0), (2, -5.0, 1.0)]
    df = create_local_dataframe(spark, records, "id int, x double, y double")
    assert predictions(TreeLearner(Tree(1), ["x"], "y").fit(df), df).tolist() == [
        9,
        1,
        1,
    ]


def test_fit_is_independent_of_input_partitioning(rows):
    learner = TreeLearner(
        Boosting(3, 3, row_share=0.5, column_share=0.7), FEATURES, "y"
    )
    shuffled_df = rows.repartition(5, "noise")
    np.testing.assert_array_equal(
        *(predictions(learner.fit(df), rows) for df in (rows, shuffled_df))
    )


def test_fit_is_independent_of_cluster_size(spark, monkeypatch):
    large_df = spark.range(2 * trees.MIN_PARTITION_ROWS + 1)
    large_df = large_df.selectExpr("id", "id % 97 AS x", "id % 97 + hash(id) % 50 AS y")
    results = []
    for cores in (1, 500):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = TreeLearner(Boosting(2, 3, row_share=0.5), ["x"], "y").fit(large_df)
        results.append(predictions(model, large_df.where("id < 97")))
    np.testing.assert_array_equal(*results)


def test_forest_respects_leaf_limit(rows):
    model = TreeLearner(
        Forest(2).within(ModelSize(forest_leaves=8)), FEATURES, "y"
    ).fit(rows)
    assert 2 * 3 <= model.trees.totalNumNodes <= 2 * 15


def test_boosting_supports_early_stopping(rows):
    settings = Boosting(200, 4, rate=1.0, validation_share=0.3)
    assert TreeLearner(settings, ["noise"], "y").fit(rows).trees.getNumTrees < 10


def test_solver_logs_non_convergence_at_max_steps(rows, caplog):
    LinearSvr(["signal"], "y", max_steps=1).fit(rows)
    assert "not converged after 1 steps" in caplog.text


def test_feature_importances_rank_signal_first(spark, rows):
    model = TreeLearner(Forest(3, 5), FEATURES, "y", terms="terms").fit(rows)
    importances = split_importance(spark, model).toPandas().set_index("feature")
    assert importances.splits.sum() == (model.trees.totalNumNodes - 3) / 2
    assert importances.gain_share.idxmax() == "signal"
    assert impurity_importance(spark, model).first().feature == "signal"
    assert importances.loc["constant", ["splits", "gain_share", "cover"]].tolist() == [
        0,
        0,
        0,
    ]
    assert select_important_features(impurity_importance(spark, model)) == ["signal"]


def test_size_limits_never_increase_model_size():
    limits = ModelSize(
        boosted_trees=10, boosted_depth=6, forest_trees=20, forest_depth=8
    )
    assert Boosting(500, 5).within(limits) == Boosting(10, 5)
    assert Forest(5).within(limits) == Forest(5, 8)
    assert Boosting(500, 10).within(ModelSize()) == Boosting(500, 10)


def test_adaptive_boosting_matches_reference_weights_and_weighted_median(rows, frame):
    model = AdaptiveBoosting(FEATURES, "y", trees=6).fit(rows)
    features_df = model.space.with_vector(rows).orderBy("id")
    tree_preds = np.array(
        [values(tree.transform(features_df), "_prediction") for tree in model.trees]
    )
    assert len(tree_preds) == 6

    sample_weights = np.ones(len(frame))
    for y_pred, tree_weight in zip(tree_preds, model.weights):
        in_leaf = y_pred == y_pred[0]
        assert y_pred[0] == pytest.approx(
            np.average(frame.y[in_leaf], weights=sample_weights[in_leaf])
        )
        loss = np.abs(y_pred - frame.y) / np.abs(y_pred - frame.y).max()
        mean_loss = np.average(loss, weights=sample_weights)
        assert tree_weight == pytest.approx(math.log((1 - mean_loss) / mean_loss))
        sample_weights = sample_weights * np.exp(-tree_weight * (1 - loss))

    cumulative_weights = np.array(model.weights)[tree_preds.argsort(axis=0)].cumsum(
        axis=0
    )
    median_indices = (cumulative_weights >= sum(model.weights) / 2).argmax(axis=0)
    medians = np.sort(tree_preds, axis=0)[median_indices, frame.id]
    np.testing.assert_array_equal(predictions(model, rows), medians)


def test_adaptive_boosting_stops_on_perfect_fit(rows):
    assert (
        len(AdaptiveBoosting(FEATURES, "y").fit(rows.withColumn("y", lit(4.0))).trees)
        == 1
    )


def test_grouped_boosting_fits_one_model_per_group(spark):
    schema = "id int, kind string, x double, y double"
    records = [
        ("up", 0.0, 1.0),
        ("up", 1.0, 2.0),
        ("down", 0.0, 9.0),
        ("down", 1.0, 8.0),
    ]
    records.append(("one", 0.0, 5.0))
    train_df = create_local_dataframe(
        spark, [(key, *row) for key, row in enumerate(records)], schema
    )
    kinds = ["up", "down", "one", "new", None]
    test_df = create_local_dataframe(
        spark, [(key, kind, 1.0, None) for key, kind in enumerate(kinds)], schema
    )
    model = GroupedBoosting(Boosting(1, 2), ["x"], "y", ["kind"]).fit(train_df)
    assert predictions(model, test_df).tolist() == [2, 8, 0, 0, 0]
    assert model.transform(test_df.limit(0)).isEmpty()
    plan = get_physical_plan(model.transform(test_df))
    assert "Python" not in plan and plan.count("THEN UDF(") == 2


def test_single_group_predictions_match_spark_ml(rows):
    settings = Boosting(4, 4, 0.3)
    with_nulls_df = rows.withColumn("noise", expr("IF(y < 9, NULL, noise)"))
    grouped = GroupedBoosting(settings, ["signal", "noise"], "y", ["constant"]).fit(
        with_nulls_df
    )
    ungrouped = TreeLearner(settings, ["signal", "noise"], "y").fit(with_nulls_df)
    np.testing.assert_allclose(
        predictions(grouped, with_nulls_df),
        predictions(ungrouped, with_nulls_df),
        rtol=1e-12,
    )


def test_single_point_curve_is_constant_and_applies_only_to_its_group(spark):
    schema = "id int, kind string, x double, y double"
    train_df = create_local_dataframe(
        spark, [(0, "a", 3.0, y) for y in (1.0, 2.0, 90.0)], schema
    )
    test_df = create_local_dataframe(
        spark, [(0, "a", 50.0, None), (1, "b", 3.0, None)], schema
    )
    assert predictions(
        MedianCurves("x", "y", ["kind"]).fit(train_df), test_df
    ).tolist() == [2, None]


def test_blend_is_a_weighted_sum(spark):
    df = create_local_dataframe(
        spark, [(100.0, 200.0), (None, 1.0)], "forest double, boosting double"
    )
    assert values(blend(df, {"forest": 0.4, "boosting": 0.6}), "target") == [160, None]


def test_stacking_isolates_base_model_preprocessing(rows, frame):
    base_learners = {
        "curved": Recipe(
            [
                step(log_transform, columns=["signal"]),
                SimpleLinearRegression("signal", "y"),
            ]
        ),
        "straight": SimpleLinearRegression("signal", "y"),
    }
    model = Stacking(base_learners, LeastSquares(list(base_learners), "y")).fit(rows)
    scored = model.transform(rows).toPandas().sort_values("id")
    np.testing.assert_array_equal(scored.signal, frame.signal)
    np.testing.assert_allclose(
        scored.straight, predictions(model.find(IsolatedModel)[1].model, rows)
    )
    assert rms(scored.target - scored.y) < 1.1


def test_large_linear_svr_fit_avoids_arrow_conversion_per_iteration(spark, monkeypatch):
    large_df = spark.range(260_000, numPartitions=2).selectExpr(
        "id % 90 - 7 AS x",
        "nullif(id % 7, 0) AS z",
        "3 * (id % 90) + exp(hash(id) / 1e9) AS y",
    )
    calls = []
    map_in_arrow = type(large_df).mapInArrow
    monkeypatch.setattr(
        type(large_df),
        "mapInArrow",
        lambda *args: calls.append(args) or map_in_arrow(*args),
    )
    learner = LinearSvr(["x", "z"], "y", tolerance=0, max_steps=3)
    packed_model = learner.fit(large_df)
    assert len(calls) == 2
    monkeypatch.setattr(linear, "LARGEST_UNPACKED_ROWS", math.inf)
    unpacked_model = learner.fit(large_df)
    assert packed_model.coefficients == pytest.approx(
        unpacked_model.coefficients, abs=1e-7
    )
    assert packed_model.intercept == pytest.approx(unpacked_model.intercept, abs=1e-6)
