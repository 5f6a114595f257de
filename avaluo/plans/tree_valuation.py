"""Jobs that predict listing prices with random forests, boosted trees and ensembles of the two.

Each ``value_with`` job fits its recipe twice: on a training split, to score the holdout set
(``split`` is ``holdout``), and on all training listings, to score the test set (``test``).
It writes ``prices``, the test ``predictions`` as CSV, the final ``model`` and the holdout metrics.
Where a job takes ``settings`` from a hyperparameter search, they override its preset and size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from avaluo.models.ensembles import Stacking, blend
from avaluo.models.trees import ModelSize, TreeLearner, ConcurrentTreeLearners
from avaluo.operators.imputers import MeanImputer
from avaluo.operators.metrics import compute_regression_metrics
from avaluo.operators.relational import union_with_tag, filter_by_tag
from avaluo.operators.splits import holdout_split
from avaluo.operators.stages import FittedRecipe, Learner, Recipe, step
from avaluo.plans import presets, recipes
from avaluo.schema import (
    FLAG_COLUMNS,
    ID,
    LISTING_SCHEMA,
    MEASURE_COLUMNS,
    PRICE,
    UNPRICED_LISTING_SCHEMA,
)
from avaluo.session import parallel_map, run_concurrently
from avaluo.sources.csv_files import read_csv_or_parquet
from avaluo.sources.outputs import Outputs
from avaluo.sources.tables import listings, table_path, read_training_listings


@dataclass(frozen=True)
class ValuationResult:
    """Predicted prices by ``split`` and id, and the final model, including its preprocessing."""

    prices: DataFrame
    model: FittedRecipe


def write_scores_and_predictions(prices: DataFrame, outputs: Outputs) -> None:
    """Report error metrics for the ``holdout`` rows and write the ``test`` rows as predictions."""
    metrics = compute_regression_metrics(
        filter_by_tag(prices, "holdout"), PRICE, "target"
    )
    outputs.report(
        "holdout_scores", metrics.select("n_rows", "mae", "rmse", "rmsle", "n_skipped")
    )
    outputs.predictions(filter_by_tag(prices, "test"))


def validate_and_predict(
    learner: Learner,
    train_df: DataFrame,
    test_df: DataFrame,
    outputs: Outputs,
    holdout_fraction: float = presets.HOLDOUT_20_PERCENT,
    columns: Sequence[str] = ("target",),
) -> ValuationResult:
    """Validate a learner that outputs a ``target`` price, and predict prices for the test set."""
    splits = {
        "holdout": holdout_split(train_df, ID, holdout_fraction),
        "test": (train_df, test_df),
    }

    def fit_and_predict(split: str) -> tuple[FittedRecipe, DataFrame]:
        fit_df, scoring_df = splits[split]
        model = learner.fit(fit_df)
        return model, model.transform(scoring_df)

    (_, holdout_predictions), (model, test_predictions) = parallel_map(
        outputs.spark, fit_and_predict, splits
    )
    predictions = union_with_tag(
        {"holdout": holdout_predictions, "test": test_predictions}
    ).select("split", ID, PRICE, *columns)
    prices, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table("prices", predictions),
        lambda: outputs.model("model", model),
    )
    write_scores_and_predictions(prices, outputs)
    return ValuationResult(prices.drop(PRICE), model)


def build_boosting_recipe(size: ModelSize, settings: Mapping | None = None) -> Recipe:
    """Extend the rebased recipe with target encoding and boosted trees."""
    tree_settings = replace(presets.TUNED_BOOSTING.within(size), **(settings or {}))
    learner = TreeLearner(tree_settings, recipes.REBASED_FEATURES, PRICE)
    return recipes.rebased().then(recipes.build_price_encoder(), learner)


def build_forest_recipe(size: ModelSize, settings: Mapping | None = None) -> Recipe:
    """Extend the standard recipe with target encoding and a random forest."""
    tree_settings = replace(presets.TUNED_FOREST.within(size), **(settings or {}))
    learner = TreeLearner(tree_settings, recipes.STANDARD_FEATURES, PRICE)
    return recipes.standard().then(recipes.build_price_encoder(), learner)


def _build_ensemble_recipe(
    preprocessing: Recipe, features: Sequence[str], size: ModelSize
) -> Recipe:
    forest = TreeLearner(presets.BLEND_FOREST.within(size), features, PRICE, "forest")
    boosting = TreeLearner(
        presets.TUNED_BOOSTING.within(size), features, PRICE, "boosting"
    )
    return preprocessing.then(
        recipes.build_price_encoder(), ConcurrentTreeLearners([forest, boosting])
    )


def price_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SIZE,
    settings: Mapping | None = None,
) -> ValuationResult:
    """Run the boosted-tree valuation on training and test tables, each in Parquet or CSV."""
    train_df = read_csv_or_parquet(spark, train_path, LISTING_SCHEMA)
    test_df = read_csv_or_parquet(spark, test_path, UNPRICED_LISTING_SCHEMA)
    recipe = build_boosting_recipe(size, settings)
    outputs = Outputs(spark, out_dir, settings=recipe.steps[-1].settings)
    return validate_and_predict(recipe, train_df, test_df, outputs)


def value_with_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SIZE,
    settings: Mapping | None = None,
) -> DataFrame:
    """Predict prices with boosted trees on the rebased features."""
    paths = table_path(data_dir, "listings_train"), table_path(
        data_dir, "listings_test"
    )
    return price_files(spark, *paths, out_dir, size, settings).prices


def value_with_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SIZE,
    settings: Mapping | None = None,
) -> DataFrame:
    """Predict prices with a tuned random forest on the standard features."""
    recipe = build_forest_recipe(size, settings)
    outputs = Outputs(spark, out_dir, settings=recipe.steps[-1].settings)
    return validate_and_predict(
        recipe, *listings(spark, data_dir), outputs, presets.HOLDOUT_25_PERCENT
    ).prices


def value_with_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SIZE,
) -> DataFrame:
    """Predict prices with weighted and equal-weight blends of a random forest and boosted trees."""
    outputs = Outputs(spark, out_dir, model_size=size)
    recipe = _build_ensemble_recipe(
        recipes.rebased(), recipes.REBASED_FEATURES, size
    ).then(
        step(blend, weights=presets.BLEND_WEIGHTS),
        step(blend, weights=presets.EQUAL_WEIGHTS, output="target_equal"),
    )
    columns = ("forest", "boosting", "target", "target_equal")
    prices = validate_and_predict(
        recipe, *listings(spark, data_dir), outputs, columns=columns
    ).prices
    outputs.predictions(
        filter_by_tag(prices, "test"), "target_equal", "predictions_equal"
    )
    return prices


def value_with_compact_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SIZE,
) -> DataFrame:
    """Predict prices by averaging a random forest and boosted trees on the compact features."""
    outputs = Outputs(spark, out_dir, model_size=size)
    recipe = _build_ensemble_recipe(
        recipes.compact(), recipes.COMPACT_FEATURES, size
    ).then(step(blend, weights=presets.EQUAL_WEIGHTS))
    columns = ("forest", "boosting", "target")
    prices = validate_and_predict(
        recipe, *listings(spark, data_dir), outputs, columns=columns
    ).prices
    outputs.predictions(filter_by_tag(prices, "test"), "forest", "predictions_forest")
    return prices


def value_with_stacking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SIZE,
) -> DataFrame:
    """Predict prices by stacking a random forest and boosted trees with a boosted meta-learner."""
    base_learners = {
        "forest": build_forest_recipe(size),
        "boosting": build_boosting_recipe(size),
    }
    stacking = Stacking(
        base_learners,
        TreeLearner(presets.TUNED_BOOSTING.within(size), list(base_learners), PRICE),
    )
    outputs, (train_df, test_df) = Outputs(spark, out_dir, model_size=size), listings(
        spark, data_dir
    )
    return validate_and_predict(
        stacking, train_df, test_df, outputs, columns=(*base_learners, "target")
    ).prices


def decision_tree_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SIZE,
) -> DataFrame:
    """Validate a single regression tree on one-hot categories and mean-imputed numeric features.

    Returns a predicted price for every training listing, and reports metrics for both splits.
    """
    outputs = Outputs(spark, out_dir, model_size=size)
    fit_df, holdout_df = holdout_split(
        read_training_listings(spark, data_dir), ID, presets.HOLDOUT_25_PERCENT
    )
    features = [*MEASURE_COLUMNS, *FLAG_COLUMNS, "anio_mes"]
    recipe = Recipe(
        [
            MeanImputer(MEASURE_COLUMNS),
            step(recipes.with_year_month),
            step(recipes.with_category_terms, with_null=True),
            TreeLearner(
                presets.SINGLE_TREE.within(size), features, PRICE, terms="terms"
            ),
        ]
    )
    predictions = recipe.fit(fit_df).transform(
        union_with_tag({"fit": fit_df, "holdout": holdout_df})
    )
    prices = outputs.table("prices", predictions.select(ID, "split", PRICE, "target"))
    metrics = compute_regression_metrics(prices, PRICE, "target", by=["split"])
    outputs.report("scores", metrics.select("split", "n_rows", "rmsle", "mae"))
    return prices.drop(PRICE)
