"""Tests for evaluation metrics and for summary statistics not covered by job-level SQL checks."""

import numpy as np
import pandas as pd
import pytest

from avaluo.operators import metrics, profiles
from avaluo.operators.correlations import correlation_matrix
from avaluo.operators.lookup import create_local_dataframe
from tests.support import collect_by_key, values


def test_log_error_is_relative(spark):
    df = create_local_dataframe(
        spark, [(10.0, 1010.0), (1e6, 1_001_000.0)], "y double, p double"
    )
    residuals = metrics.with_residuals(df, "y", "p")
    assert values(residuals, "residual") == [-1000, -1000]
    assert values(residuals, "log_error") == pytest.approx([4.5208, 0.0010], abs=1e-4)


def test_regression_metrics_count_unmatched_and_skipped_rows(spark):
    records = [(9.0, 99.0), (4.0, -1.0), (2.0, 2.0), (None, -5.0)]
    df = create_local_dataframe(spark, records, "y double, p double")
    scores = metrics.compute_regression_metrics(df, "y", "p").first().asDict()
    assert scores == pytest.approx(
        {
            "n_rows": 3,
            "n_unmatched": 1,
            "mae": 95 / 3,
            "rmse": (8125 / 3) ** 0.5,
            "rmsle": np.log(10) / 2**0.5,
            "n_skipped": 1,
            "accuracy": 100 - 100 * (10 + 1.25) / 3,
            "r2": 1 - 8125 / 26,
            "miss_rate": 2 / 3,
        }
    )


def test_gain_is_null_when_baseline_is_missing(spark):
    scores = create_local_dataframe(
        spark, [("a", 50.0), ("b", 75.0)], "model string, accuracy double"
    )
    assert collect_by_key(
        metrics.with_gain_over_baseline(scores, "a"), "model", "gain_percent"
    ) == {"a": 0, "b": 50}
    assert values(metrics.with_gain_over_baseline(scores, "c"), "gain_percent") == [
        None,
        None,
    ]


def test_classes_absent_from_predictions_or_labels_score_zero(spark):
    df = create_local_dataframe(spark, ["aa", "aa", "ac", "ba"], "y string, p string")
    report = {
        row[0]: row[1:] for row in metrics.classification_report(df, "y", "p").collect()
    }
    assert report == {
        "a": (3, 2 / 3, 2 / 3, 2 / 3),
        "b": (1, 0, 0, 0),
        "c": (0, 0, 0, 0),
    }
    assert tuple(metrics.error_rates(df, "y", "p").first()) == (2, 0.5)


def test_null_percent_rounds_half_up(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id >= 201, 1, NULL) AS x")
    assert collect_by_key(
        profiles.null_profile(df, min_nulls=1), "column_name", "percent"
    ) == {"x": 1.01}
    assert values(profiles.null_profile(df.limit(0)), "percent") == [None, None]


def test_histogram_puts_constant_column_in_first_bin(spark):
    df = spark.range(3).selectExpr("7D AS x")
    assert collect_by_key(profiles.histogram(df, "x", 3), "bin", "n_rows") == {
        0: 3,
        1: 0,
        2: 0,
    }


def test_correlations_merge_exactly_across_batches_and_tasks(spark):
    rng = np.random.default_rng(2)
    trend = np.linspace(0, 1, 3000)
    pandas_df = pd.DataFrame(
        {
            "far": 1e9 + trend,
            "noisy": trend + rng.normal(0, 1, 3000),
            "late": rng.random(3000),
        }
    )
    pandas_df["step"] = np.where(trend < 0.5, 0.3, 0.1)
    pandas_df.loc[trend < 0.5, "late"] = np.nan
    pandas_df = pandas_df.mask(rng.random(pandas_df.shape) < 0.2)

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    spark_df = session.createDataFrame(pandas_df).replace(float("nan"), None)
    expected = (pandas_df - pandas_df.min()).corr()
    for row in correlation_matrix(spark_df, pandas_df.columns).collect():
        assert row.n_pairs == len(pandas_df[[row.column_a, row.column_b]].dropna())
        r = expected[row.column_a][row.column_b]
        assert row.r == (None if np.isnan(r) else pytest.approx(r, abs=1e-6))
