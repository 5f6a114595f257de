"""Pearson correlations computed over rows where both columns are non-null."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, try_divide, when

from avaluo.functions.columns import literal_array, quoted
from avaluo.functions.numbers import correlation
from avaluo.kernels.products import COMOMENT_SCHEMA, pairwise_comoments
from avaluo.operators.cleaning import drop_incomplete
from avaluo.operators.relational import unpivot_columns, top_k

DECIMALS = 6


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``r`` for each column pair with ``column_a <= column_b`` by name.

    Runs in a single scan. Each task computes partial moments with matrix products, which is far
    cheaper than one aggregate per pair. The partial moments are then merged by pair.
    """
    sorted_columns = sorted(columns)
    casts_sql = ", ".join(f"double({quoted(name)})" for name in sorted_columns)
    moments_df = df.selectExpr(f"array({casts_sql}) AS numbers").mapInArrow(
        partial(pairwise_comoments, width=len(sorted_columns)), COMOMENT_SCHEMA
    )
    pair_window = Window.partitionBy("i", "j")

    def center_mean(mean_column: str) -> Column:
        weighted_sum = F.sum(col("n") * col(mean_column)).over(pair_window)
        return col(mean_column) - try_divide(weighted_sum, F.sum("n").over(pair_window))

    r = expr(
        """CASE WHEN min(low_i) < max(high_i) AND min(low_j) < max(high_j) THEN try_divide(
            sum(products + n * offset_i * offset_j),
            sqrt(sum(squares_i + n * offset_i * offset_i))
                * sqrt(sum(squares_j + n * offset_j * offset_j))) END"""
    )
    column_names = literal_array(sorted_columns, "string")
    return (
        moments_df.withColumns(
            {"offset_i": center_mean("mean_i"), "offset_j": center_mean("mean_j")}
        )
        .groupBy("i", "j")
        .agg(
            F.sum("n").cast("bigint").alias("n_pairs"), F.round(r, DECIMALS).alias("r")
        )
        .select(
            get(column_names, expr("int(i)")).alias("column_a"),
            get(column_names, expr("int(j)")).alias("column_b"),
            "n_pairs",
            "r",
        )
    )


def target_correlation(
    df: DataFrame, columns: Sequence[str], target: str, strong_threshold: float = 0.5
) -> DataFrame:
    """Rank columns by the absolute value of their correlation ``r`` with the target."""
    correlations_df = (
        unpivot_columns(df, columns, keep=[target])
        .groupBy("column_name")
        .agg(F.round(correlation("value", target), DECIMALS).alias("r"))
    )
    return _rank_correlations(correlations_df, len(columns), strong_threshold)


def target_correlation_from_matrix(
    matrix_df: DataFrame,
    columns: Sequence[str],
    target: str,
    strong_threshold: float = 0.5,
) -> DataFrame:
    """Derive ``target_correlation`` from a ``correlation_matrix`` without rescanning the data."""
    column_a = col("column_a")
    column_b = col("column_b")
    feature = when(column_a == target, column_b).when(column_b == target, column_a)
    correlations_df = matrix_df.filter(feature.isin(*columns)).select(
        feature.alias("column_name"), "r"
    )
    return _rank_correlations(correlations_df, len(columns), strong_threshold)


def _rank_correlations(df: DataFrame, limit: int, strong_threshold: float) -> DataFrame:
    flagged_df = df.withColumn(
        "strong", coalesce(F.abs("r") >= strong_threshold, lit(False))
    )
    return top_k(flagged_df, [F.abs("r").desc_nulls_last(), "column_name"], limit)


def segment_correlation(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    group_keys: Sequence[str],
    segment: Column,
) -> DataFrame:
    """Correlate each column with the target per group, both overall and within a segment."""
    flagged_df = drop_incomplete(df, [*group_keys, target]).withColumn(
        "_inside", segment
    )
    segment_value = when(col("_inside"), col("value"))
    return (
        unpivot_columns(flagged_df, columns, keep=[*group_keys, target, "_inside"])
        .groupBy(*group_keys, "column_name")
        .agg(
            count("value").alias("n_pairs"),
            F.round(correlation("value", target), DECIMALS).alias("r"),
            count(segment_value).alias("n_segment"),
            F.round(correlation(segment_value, target), DECIMALS).alias("r_segment"),
        )
        .withColumn("change", col("r") - col("r_segment"))
    )
