"""Jobs that predict listing prices with baselines, linear models and fitted curves."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit

from avaluo.functions.numbers import restore_price
from avaluo.models.curves import MedianCurves
from avaluo.models.features import FeatureSpace
from avaluo.models.linear import (
    Lasso,
    LeastSquares,
    SimpleLinearRegression,
    LinearSvr,
    MeanBaseline,
    Ridge,
    constant_model,
)
from avaluo.models.tuning import MEAN_RMSE, POOLED_RMSE, Standings, penalty_sweep
from avaluo.operators.cleaning import drop_incomplete
from avaluo.operators.encoders import LabelEncoder
from avaluo.operators.imputers import MeanImputer, ModeImputer
from avaluo.operators.lookup import Lookup
from avaluo.operators.metrics import compute_regression_metrics
from avaluo.operators.quantiles import exact_quantiles
from avaluo.operators.relational import (
    extremes,
    unpivot_columns,
    union_with_tag,
    filter_by_tag,
)
from avaluo.operators.splits import holdout_split, with_fold
from avaluo.operators.stages import FittedRecipe, Recipe, step, make_training_stage
from avaluo.plans import presets, recipes
from avaluo.plans.recipes import AREA, LOG_PRICE_PER_AREA, PRICE_PER_AREA
from avaluo.schema import (
    AGE,
    CATEGORICAL_COLUMNS,
    COVERED_AREA,
    FLAG_COLUMNS,
    ID,
    MEASURE_COLUMNS,
    PRICE,
    TYPE,
)
from avaluo.sources.outputs import Outputs
from avaluo.sources.storage import materialize
from avaluo.sources.tables import listings, read_training_listings

RIDGE_ALPHA = 5.0
RIDGE_ALPHAS = (0.05, 0.1, 0.3, 1.0, 3.0, 5.0)
LASSO_ALPHAS = (1.0, 0.1, 0.001, 0.0005)

# The standard features without "extras", which is a sum of other features and so collinear.
LEAST_SQUARES_FEATURES = (
    *CATEGORICAL_COLUMNS,
    *MEASURE_COLUMNS,
    *FLAG_COLUMNS,
    "dia",
    "mes",
    "anio",
)


def _build_area_regression(output_column: str = "target") -> Recipe:
    return Recipe(
        [
            MeanImputer([COVERED_AREA]),
            SimpleLinearRegression(COVERED_AREA, PRICE, output_column),
        ]
    )


def value_with_area_line(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict prices by linear regression on covered area and write headerless predictions."""
    train, test = listings(spark, data_dir)
    predictions = (
        _build_area_regression().fit(train).transform(test).select(ID, "target")
    )
    Outputs(spark, out_dir).predictions(predictions, header=False)
    return predictions


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline models on the fit and holdout splits to benchmark other models."""
    fit_df, holdout_df = holdout_split(
        read_training_listings(spark, data_dir), ID, presets.HOLDOUT_25_PERCENT
    )
    baselines = _build_area_regression("area_line").then(
        MeanBaseline(PRICE, "mean"), constant_model(1, "one")
    )
    predictions = baselines.fit(fit_df).transform(
        union_with_tag({"fit": fit_df, "holdout": holdout_df})
    )
    unpivoted = unpivot_columns(
        predictions, ["one", "mean", "area_line"], keep=["split", PRICE]
    )
    scores = compute_regression_metrics(
        unpivoted, PRICE, "value", by=["column_name", "split"]
    )
    return scores.selectExpr(
        "column_name AS model", "split", "n_rows", "mae", "rmsle", "n_skipped"
    )


def _label_encode_and_split(
    train: DataFrame,
) -> tuple[FittedRecipe, DataFrame, DataFrame]:
    """Fit the standard recipe with label encoding and return it with the fit and holdout splits."""
    standard_recipe = recipes.standard().fit(train)
    features_df = materialize(standard_recipe.training_rows(train))
    encoder = LabelEncoder(CATEGORICAL_COLUMNS).fit(features_df)
    fit_df, holdout_df = holdout_split(
        encoder.transform(features_df), ID, presets.HOLDOUT_25_PERCENT
    )
    return FittedRecipe([standard_recipe, encoder]), fit_df, holdout_df


def value_with_least_squares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate a multiple linear regression and predict test prices without refitting.

    Reports error metrics for the fit and holdout splits, and writes headerless predictions.
    """
    out = Outputs(spark, out_dir)
    train, test = listings(spark, data_dir)
    preprocessor, fit_df, holdout_df = _label_encode_and_split(train)
    model = LeastSquares(LEAST_SQUARES_FEATURES, PRICE).fit(fit_df)
    combined = union_with_tag(
        {"fit": fit_df, "holdout": holdout_df, "test": preprocessor.transform(test)}
    )
    predictions = out.table(
        "prices", model.transform(combined).select("split", ID, PRICE, "target")
    )

    scores = compute_regression_metrics(
        predictions.filter("split != 'test'"), PRICE, "target", by=["split"]
    )
    out.report(
        "scores", scores.select("split", "n_rows", "rmsle", "n_skipped", "rmse", "mae")
    )
    out.predictions(filter_by_tag(predictions, "test"), header=False)
    return predictions.filter("split != 'fit'").drop(PRICE)


def least_squares_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least squares coefficients, in pesos per unit of each feature."""
    _, fit_df, _ = _label_encode_and_split(read_training_listings(spark, data_dir))
    return (
        LeastSquares(LEAST_SQUARES_FEATURES, PRICE).fit(fit_df).coefficient_table(spark)
    )


def linear_svr_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear SVR with absolute error loss, which is more robust to mistyped prices."""
    features_df = materialize(
        recipes.standard().prepare(read_training_listings(spark, data_dir))
    )
    splits = holdout_split(features_df, ID, presets.HOLDOUT_25_PERCENT)
    fit_df, holdout_df = map(
        recipes.build_price_encoder().fit(splits[0]).transform, splits
    )
    estimator = LinearSvr(recipes.STANDARD_FEATURES, PRICE)
    model = estimator.fit(fit_df)

    scores = compute_regression_metrics(model.transform(holdout_df), PRICE, "target")
    Outputs(spark, out_dir).report(
        "holdout_scores", scores.select("n_rows", "rmsle", "n_skipped")
    )
    objective = lit(estimator.objective(model, fit_df))
    return model.coefficient_table(spark).withColumn("objective", objective)


def value_with_ridge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = RIDGE_ALPHA,
) -> DataFrame:
    """Predict prices by ridge regression on log unit price, with one-hot encoded categories."""
    out = Outputs(spark, out_dir)
    train, test = listings(spark, data_dir)
    recipe = recipes.build_linear_features_recipe().then(
        Ridge(recipes.LINEAR_FEATURES, LOG_PRICE_PER_AREA, alpha, terms="terms"),
        step(recipes.with_restored_prices),
    )
    predictions = out.table(
        "prices", recipe.fit(train).transform(test).select(ID, AREA, "target")
    )
    out.predictions(predictions)
    return predictions


def _prepare_linear_folds(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureSpace, DataFrame]:
    """Return the ridge feature space and the rows assigned to folds, excluding a 25% holdout."""
    features_df = materialize(
        recipes.build_linear_features_recipe().prepare(
            read_training_listings(spark, data_dir)
        )
    )
    fit_df, _ = holdout_split(features_df, ID, presets.HOLDOUT_25_PERCENT)
    feature_space = FeatureSpace.of(features_df, recipes.LINEAR_FEATURES, "terms")
    return feature_space, with_fold(fit_df, ID, presets.NUM_FOLDS)


def ridge_alpha_sweep(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = RIDGE_ALPHAS
) -> DataFrame:
    """Cross-validate the ridge model over several regularization strengths and flag the best."""
    feature_space, folds_df = _prepare_linear_folds(spark, data_dir)
    scores = penalty_sweep(folds_df, Ridge(feature_space, LOG_PRICE_PER_AREA), alphas)
    cv_results = Standings(scores, MEAN_RMSE).table(spark)
    return cv_results.selectExpr(
        "double(candidate) AS alpha",
        "fold",
        "n_rows",
        "rmse",
        "overall AS mean_rmse",
        "best",
    )


def lasso_coefficients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alphas: Sequence[float] = LASSO_ALPHAS,
) -> DataFrame:
    """Fit a cross-validated lasso on log unit price and report which features it selects.

    ``extreme`` flags the ten lowest and the ten highest coefficients.
    """
    feature_space, folds_df = _prepare_linear_folds(spark, data_dir)
    estimator = Lasso(feature_space, LOG_PRICE_PER_AREA)
    best_alpha = Standings(penalty_sweep(folds_df, estimator, alphas), POOLED_RMSE).best
    coefficients = (
        replace(estimator, alpha=best_alpha).fit(folds_df).coefficient_table(spark)
    )
    coefficients = coefficients.selectExpr(
        "feature", f"{best_alpha}D AS alpha", "coefficient", "coefficient != 0 AS kept"
    )

    predictors = coefficients.filter("feature != 'intercept'")
    counts = predictors.selectExpr(
        "count_if(kept) AS n_kept", "count_if(NOT kept) AS n_eliminated"
    )
    Outputs(spark, out_dir).report("predictors", counts)
    extreme_coefficients = extremes(predictors, ["coefficient", "feature"], 10)
    extreme_flags = extreme_coefficients.groupBy("feature").agg(
        F.max("extreme").alias("extreme")
    )
    return coefficients.join(extreme_flags, "feature", "left")


def value_with_age_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict prices from cubic fits of median unit price on age, per property type and age band.

    Listings with no matching curve fall back to the median predicted unit price.
    """
    out = Outputs(spark, out_dir)
    train, test = listings(spark, data_dir)
    recipe = recipes.build_unit_price_recipe().then(
        make_training_stage(drop_incomplete, columns=[TYPE]),
        ModeImputer([AGE]),
        step(recipes.with_age_band),
        MedianCurves(AGE, PRICE_PER_AREA, by=[TYPE, "age_band"], output="curve"),
    )
    scored = materialize(recipe.fit(train).transform(test).select(ID, AREA, "curve"))
    median_lookup = Lookup.of(exact_quantiles(scored, "curve", {"typical": 0.5}), [])
    unit_price = coalesce("curve", "typical")
    predictions = median_lookup.join(scored).select(
        ID,
        unit_price.alias("unit_price"),
        isnull("curve").alias("fallback"),
        restore_price(AREA, unit_price, logged=False).alias("target"),
    )
    out.predictions(predictions)
    return predictions
