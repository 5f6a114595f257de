"""Tests comparing trees trained on packed rows with Spark ML. All test data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from avaluo.kernels import histograms
from avaluo.models import packed_trees, trees
from avaluo.models.importance import split_importance
from avaluo.models.trees import Boosting, Forest, ModelSize, TreeLearner
from avaluo.operators.cleaning import log_transform
from avaluo.operators.stages import Recipe, step
from avaluo.plans import tree_valuation
from avaluo.sources.saved_models import load_model, save_model
from tests.support import rms, values

FEATURES = ["size", "age", "flag", "constant"]
STUMPS = ModelSize(boosted_trees=1, boosted_depth=1, forest_trees=1, forest_depth=1)


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(3000, numPartitions=2).selectExpr(
        "id",
        "pmod(hash(id, 1), 60) AS size",
        "nullif(pmod(hash(id, 2), 9), 0) AS age",
        "id % 2 AS flag",
        "1 AS constant",
        "IF(id % 5 = 0, array(), array(concat('a', id % 7), concat('b', id % 11))) AS terms",
    )
    signal = (
        "size * (1 + flag) + coalesce(age, 40) + IF(array_contains(terms, 'a3'), 50, 0)"
    )
    return features_df.selectExpr("*", f"{signal} + hash(id) / 1e9 AS y")


def predictions(model, df) -> np.ndarray:
    return np.array(values(model.transform(df).orderBy("id"), "target"))


@pytest.mark.parametrize(
    "settings",
    [
        Boosting(3, 3, 0.3, smallest_leaf=20),
        Forest(2, 4, bootstrap=False, max_leaves=20),
    ],
)
def test_packed_trees_match_spark_ml(spark, rows, settings, monkeypatch, tmp_path):
    learner = TreeLearner(settings, FEATURES, "y", terms="terms")
    unpacked_model = learner.fit(rows)
    monkeypatch.setattr(trees, "LARGEST_UNPACKED_BYTES", 0)
    monkeypatch.setattr(packed_trees, "CHECKPOINT_INTERVAL", 2)
    monkeypatch.setattr(packed_trees, "SUMS_PER_PASS", 1500)
    save_model(spark, learner.fit(rows), str(tmp_path / "model"))
    packed_model = load_model(spark, str(tmp_path / "model"))
    np.testing.assert_allclose(
        predictions(packed_model, rows), predictions(unpacked_model, rows), rtol=1e-9
    )
    actual, expected = (
        split_importance(spark, m).orderBy("rank").toPandas()
        for m in (packed_model, unpacked_model)
    )
    metrics = ["splits", "cover", "gain_share"]
    np.testing.assert_allclose(actual[metrics], expected[metrics], rtol=1e-7)


@pytest.mark.parametrize("settings", [Boosting(2, 3, 0.5, 0.5, 0.7), Forest(4, 3, 3)])
def test_row_sampling_is_independent_of_partitioning(
    spark, rows, settings, monkeypatch, tmp_path
):
    monkeypatch.setattr(trees, "LARGEST_UNPACKED_BYTES", 0)
    learner = TreeLearner(settings, FEATURES, "y")
    model = learner.fit(rows)
    monkeypatch.setattr(packed_trees, "LARGEST_TASK_ROWS", 1000)
    y_pred = predictions(learner.fit(rows.repartition(5, "size")), rows)
    np.testing.assert_array_equal(y_pred, predictions(model, rows))
    y_true = np.array(values(rows.orderBy("id"), "y"))
    assert rms(y_pred - y_true) < 0.8 * y_true.std()

    model.trees.save(str(tmp_path / "trees"))
    roots_df = (
        spark.read.parquet(str(tmp_path / "trees/data"))
        .select("nodeData.*")
        .where("id = 0")
    )
    sample_sizes = values(roots_df, "rawCount")
    assert len(set(sample_sizes)) > 1
    np.testing.assert_allclose(
        sample_sizes, 3000 * getattr(settings, "row_share", 1), rtol=0.08
    )


@pytest.mark.parametrize("settings", [Boosting(1, 1), Forest(1, 1, bootstrap=False)])
def test_large_table_uses_packed_training_on_all_rows(spark, settings, monkeypatch):
    for estimator in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(
            estimator, "fit", lambda *_: pytest.fail("rows were not packed")
        )
    large_df = spark.range(400_000, numPartitions=2).selectExpr(
        "id", "id % 9 AS x", "id % 9 DIV 5 AS y"
    )
    model = TreeLearner(settings, ["x"], "y").fit(large_df)
    assert predictions(model, large_df.where("id < 9")).tolist() == [0] * 5 + [1] * 4
    assert split_importance(spark, model).first().cover == 400_000


@pytest.mark.parametrize(
    "settings", [Boosting(2, 4, 0.5, 0.5, 0.7), Forest(2, 8, 6, 3)]
)
def test_histogram_subtraction_builds_same_trees_from_fewer_rows(
    rows, settings, monkeypatch
):
    row_counts, original_rate = [], packed_trees._rate

    def spy_rate(blocks, growth_params, partial_trees, nodes, *args):
        row_counts[-1] += sum(
            partial_trees[tree].nodes[node].sums.real for tree, node in nodes
        )
        return original_rate(blocks, growth_params, partial_trees, nodes, *args)

    monkeypatch.setattr(trees, "LARGEST_UNPACKED_BYTES", 0)
    monkeypatch.setattr(packed_trees, "_rate", spy_rate)
    results = []
    for cache_size in (0, 200, packed_trees.KEPT_SUMS):
        monkeypatch.setattr(packed_trees, "KEPT_SUMS", cache_size)
        row_counts.append(0)
        model = TreeLearner(settings, FEATURES, "y", terms="terms").fit(rows)
        results.append(predictions(model, rows).tolist())
    assert results[0] == results[1] == results[2]
    assert (
        row_counts[2] <= row_counts[0] / 2
        and row_counts[2] < row_counts[1] < row_counts[0]
    )


@pytest.fixture
def packings(monkeypatch) -> list:
    """Force packed training for any input size and record the blocks from each packing call."""
    recorded_blocks = []
    original_blocks = packed_trees._blocks

    def spy_blocks(*args):
        recorded_blocks.append(blocks := original_blocks(*args))
        return blocks

    monkeypatch.setattr(trees, "LARGEST_UNPACKED_BYTES", 0)
    monkeypatch.setattr(packed_trees, "_blocks", spy_blocks)
    return recorded_blocks


def test_blend_packs_rows_once_per_run(spark, odd_dir, packings):
    tree_valuation.value_with_blend(spark, odd_dir, size=STUMPS)
    assert len(packings) == 2


def test_similar_feature_sets_share_packed_blocks_without_changing_predictions(
    rows, packings
):
    train_df = rows.withColumn("hint", rows.y.cast("int"))
    settings = Boosting(2, 2, 0.5, 0.8, 0.7)
    log_step = step(log_transform, columns=["target"])
    learners = [
        TreeLearner(settings, ["hint", *FEATURES], "y", terms="terms"),
        Recipe([TreeLearner(settings, FEATURES[::-1], "y", terms="terms"), log_step]),
    ]
    results = trees.fit_concurrently(
        learners, train_df, lambda model: predictions(model, train_df)
    )
    assert len(packings) == 1 and not packings[0].is_cached
    for learner, y_pred in zip(learners, results):
        np.testing.assert_array_equal(
            y_pred, predictions(learner.fit(train_df), train_df)
        )


@pytest.mark.parametrize("features", [[], FEATURES])
def test_numeric_features_are_combined_into_one_column_for_packing(
    rows, features, monkeypatch
):
    learner = TreeLearner(Boosting(1, 2), features, "y", terms="terms")
    unpacked_model = learner.fit(rows)
    input_columns = []
    original_blocks = packed_trees._blocks

    def spy_blocks(projected_df, *args):
        input_columns.append(projected_df.columns)
        return original_blocks(projected_df, *args)

    monkeypatch.setattr(trees, "LARGEST_UNPACKED_BYTES", 0)
    monkeypatch.setattr(packed_trees, "_blocks", spy_blocks)
    y_pred = predictions(learner.fit(rows), rows)
    assert input_columns == [["_label", "_draw", "_hot", "_numbers"]]
    np.testing.assert_allclose(y_pred, predictions(unpacked_model, rows), rtol=1e-9)


def test_wide_tree_levels_route_only_sampled_rows_without_changing_histograms(
    monkeypatch,
):
    ids = np.arange(4000)
    candidates = histograms.Candidates([np.array([0.5, 1.5])], 1)
    columns = {"_label": ids / 1, "_draw": ids, "_numbers": [[i % 3.0] for i in ids]}
    batch = pa.record_batch(columns | {"_hot": [[0] if i % 2 else [] for i in ids]})
    (packed_batch,) = histograms.pack(candidates, [batch])
    blocks = [[column[0].as_py() for column in packed_batch.columns]]
    growth_params = histograms.Growth(candidates, [0.5, 0.8], 2, 1, 1.0, 0)
    requests = {0: ([[(0, 0, 1)], [(1, 2, 3), (2, 1, 5)]], [3, 4, 6])}

    def compute_histograms() -> dict:
        return {
            key: sums.tolist()
            for key, sums in histograms.node_sums(growth_params, requests, (), blocks)
        }

    def spy_descend(router, block, sampled_rows, nodes):
        routed_counts.append(len(sampled_rows))
        return original_descend(router, block, sampled_rows, nodes)

    full_scan_histograms = compute_histograms()
    routed_counts = []
    original_descend = histograms._TreeRouter._descend
    monkeypatch.setattr(histograms, "FEW_SPLITS", 1)
    monkeypatch.setattr(histograms._TreeRouter, "_descend", spy_descend)
    assert (
        compute_histograms() == full_scan_histograms and len(full_scan_histograms) == 3
    )
    assert routed_counts == [pytest.approx(2000, rel=0.05)]
