"""Evaluation metrics for regression and classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log1p,
    try_divide,
)

from avaluo.functions.columns import ColumnOrName, column, quoted
from avaluo.functions.numbers import root_mean_square
from avaluo.operators.lookup import Lookup


def compute_regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics per group or overall; Spark prunes any that are not selected.

    ``rmsle`` uses ln(1 + x), so predictions at or below -1 are excluded from it and counted in
    ``n_skipped``. ``accuracy`` is 100 minus the mean absolute percentage error, ``r2`` is the
    coefficient of determination and ``miss_rate`` is the fraction of predictions that are not
    exact matches. Rows with a null actual value count only towards ``n_unmatched``.
    """
    y_true, y_pred = quoted(actual), quoted(predicted)
    metric_exprs = [
        f"count({y_true}) AS n_rows",
        f"count_if({y_true} IS NULL) AS n_unmatched",
        f"avg(abs({y_pred} - {y_true})) AS mae",
        f"sqrt(avg(pow({y_pred} - {y_true}, 2))) AS rmse",
        f"sqrt(avg(pow(log1p({y_pred}) - log1p({y_true}), 2))) AS rmsle",
        f"count_if({y_true} IS NOT NULL AND {y_pred} <= -1) AS n_skipped",
        f"100 - 100 * avg(try_divide(abs({y_pred} - {y_true}), {y_true})) AS accuracy",
        f"1 - try_divide(avg(pow({y_pred} - {y_true}, 2)), var_pop({y_true})) AS r2",
        f"avg(double({y_pred} != {y_true})) AS miss_rate",
    ]
    return df.groupBy(*by).agg(*map(expr, metric_exprs))


def gain_percent(accuracy: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the relative improvement in accuracy over a baseline, as a percentage."""
    return try_divide(100 * (column(accuracy) - column(baseline)), baseline)


def with_gain_over_baseline(scores: DataFrame, base_model: str) -> DataFrame:
    """Add ``gain_percent``, the accuracy improvement of each ``model`` over ``base_model``."""
    baseline = scores.filter(col("model") == base_model).select("accuracy").scalar()
    return scores.withColumn("gain_percent", gain_percent("accuracy", baseline))


def with_residuals(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Add ``residual`` (actual minus predicted) and the absolute ``log_error``."""
    return df.withColumns(
        {
            "residual": col(actual) - col(predicted),
            "log_error": F.abs(log1p(actual) - log1p(predicted)),
        }
    )


def filter_residual_outliers(residuals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows whose absolute ``residual`` exceeds their group's ``rmse``."""
    group_rmse = residuals.groupBy(*by).agg(root_mean_square("residual").alias("rmse"))
    return (
        Lookup.of(group_rmse, by)
        .join(residuals)
        .filter(F.abs("residual") > col("rmse"))
    )


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Count the rows for each observed pair of ``actual`` and ``predicted`` classes."""
    class_cols = [col(actual).alias("actual"), col(predicted).alias("predicted")]
    return df.groupBy(*class_cols).agg(count("*").alias("n_rows"))


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Compute support, precision, recall and F1 per ``class``; division by zero yields 0."""
    class_counts = confusion_matrix(df, actual, predicted).selectExpr(
        "stack(2, actual, n_rows, 0L, IF(actual = predicted, n_rows, 0), predicted, 0L, n_rows, 0L)"
        " AS (class, n_actual, n_predicted, n_correct)"
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    support = F.sum("n_actual")
    n_predicted = F.sum("n_predicted")
    n_correct = F.sum("n_correct")
    return class_counts.groupBy("class").agg(
        support.alias("support"),
        safe_divide(n_correct, n_predicted).alias("precision"),
        safe_divide(n_correct, support).alias("recall"),
        safe_divide(2 * n_correct, support + n_predicted).alias("f1"),
    )


def error_rates(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the misclassification count and rate, per group or overall."""
    is_misclassified = col(actual) != col(predicted)
    return df.groupBy(*by).agg(
        count_if(is_misclassified).alias("n_wrong"),
        avg(is_misclassified.cast("double")).alias("error_rate"),
    )
