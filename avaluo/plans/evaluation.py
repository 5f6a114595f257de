"""Jobs that split listings for validation and evaluate stored estimates from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, isnotnull

from avaluo.models.ensembles import blend
from avaluo.operators import metrics
from avaluo.operators.profiles import histogram
from avaluo.operators.relational import join_features, drop_by_keys
from avaluo.operators.splits import assign_splits
from avaluo.plans import presets
from avaluo.schema import CITY, DATE, ID, PRICE, TYPE
from avaluo.sources.outputs import Outputs
from avaluo.sources.storage import materialize
from avaluo.sources.tables import price_estimates, read_training_listings


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    holdout_fraction: float = presets.HOLDOUT_25_PERCENT,
    num_folds: int = presets.NUM_FOLDS,
) -> DataFrame:
    """Assign each training listing to the holdout set or a fold, based only on its id."""
    return assign_splits(
        read_training_listings(spark, data_dir), ID, holdout_fraction, num_folds
    )


def _load_deduplicated_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-null estimates, deduplicated so that redelivered rows do not affect results."""
    return price_estimates(spark, data_dir).filter(isnotnull("target")).distinct()


def _load_estimates_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    deduplicated = _load_deduplicated_estimates(spark, data_dir)
    estimates = deduplicated.groupBy("model", ID).agg(avg("target").alias("estimate"))
    return join_features(
        estimates, read_training_listings(spark, data_dir).select(ID, PRICE), ID
    )


def _compute_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals, checkpointing the expensive join because callers read them twice."""
    matched = materialize(
        _load_estimates_with_prices(spark, data_dir).filter(isnotnull(PRICE))
    )
    return metrics.with_residuals(matched, PRICE, "estimate")


def estimate_scores(
    spark: SparkSession, data_dir: str, base_model: str = "linear"
) -> DataFrame:
    """Compute each model's regression metrics and its gain over the baseline model."""
    estimates = _load_estimates_with_prices(spark, data_dir)
    scores = metrics.compute_regression_metrics(
        estimates, PRICE, "estimate", by=["model"]
    )
    summary = scores.drop("r2", "miss_rate").withColumnRenamed("n_rows", "n_scored")
    return metrics.with_gain_over_baseline(materialize(summary), base_model)


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each model, the listings whose absolute residual exceeds that model's RMSE."""
    outliers = metrics.filter_residual_outliers(
        _compute_residuals(spark, data_dir), by=["model"]
    )
    return outliers.selectExpr(
        "model", ID, PRICE, "estimate", "residual", "log_error", "rmse AS model_rmse"
    )


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of each model's residuals with equal-width bins."""
    return histogram(
        _compute_residuals(spark, data_dir), "residual", bins, ["model"]
    ).drop("upper_edge")


def blend_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Blend stored forest and boosting estimates into one price per listing, without refitting.

    Writes the weighted blend to ``predictions`` and the unweighted mean to ``predictions_equal``.
    """
    out = Outputs(spark, out_dir)
    models = list(presets.BLEND_WEIGHTS)
    pivoted = (
        _load_deduplicated_estimates(spark, data_dir)
        .filter(col("model").isin(models))
        .groupBy(ID)
        .agg(
            *(
                expr(f"avg(target) FILTER (WHERE model = '{name}') AS {name}")
                for name in models
            )
        )
    )
    weighted = blend(pivoted, presets.BLEND_WEIGHTS)
    blended = out.table(
        "prices", blend(weighted, presets.EQUAL_WEIGHTS, "target_equal")
    )
    out.predictions(blended)
    out.predictions(blended, "target_equal", "predictions_equal")
    return blended


def listings_without_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training listings that were not used to validate any model."""
    train = read_training_listings(spark, data_dir).select(ID, TYPE, CITY, DATE, PRICE)
    return drop_by_keys(train, price_estimates(spark, data_dir), ID)
