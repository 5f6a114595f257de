"""Distribution drift metrics between training data and the data to be scored.

Each metric returns one row per ``column_name`` with the non-null counts ``n_train`` and ``n_test``,
the count ``n_unseen`` of test values unseen in training, and a ``distance`` from 0 to 1. The
distance is null if either dataset has no non-null values. All results are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    spark_partition_id,
    try_divide,
    when,
)

from avaluo.operators.lookup import Lookup, create_local_dataframe
from avaluo.operators.relational import unpivot_columns, union_with_tag
from avaluo.sources.storage import materialize

_SIDES = ("train", "test")


def _value_counts(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str], dtype: str
) -> DataFrame:
    values_df = unpivot_columns(
        union_with_tag({"train": train_df, "test": test_df}), columns, ["split"], dtype
    ).dropna()
    count_exprs = (count_if(col("split") == split).alias(split) for split in _SIDES)
    return values_df.groupBy("column_name", "value").agg(*count_exprs)


def _summarize_drift(
    counts_df: DataFrame, columns: Sequence[str], is_unseen: Column, distance: Column
) -> DataFrame:
    drift_df = counts_df.groupBy("column_name", "n_train", "n_test").agg(
        F.sum(when(is_unseen, col("test"))).alias("n_unseen"),
        distance.alias("distance"),
    )
    names_df = create_local_dataframe(
        counts_df.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(drift_df, "column_name", "left").fillna(
        0, ["n_train", "n_test", "n_unseen"]
    )


def _proportion_difference(train_column: str, test_column: str) -> Column:
    return F.abs(
        try_divide(train_column, "n_train") - try_divide(test_column, "n_test")
    )


def category_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the total variation distance. Values absent from training count as unseen."""
    counts_df = materialize(_value_counts(train_df, test_df, columns, "string"))
    totals_df = counts_df.groupBy("column_name").agg(
        *(F.sum(s).alias(f"n_{s}") for s in _SIDES)
    )
    distance = F.sum(_proportion_difference(*_SIDES)) / 2
    joined_df = Lookup.of(totals_df, ["column_name"]).join(counts_df)
    capped_distance = when(distance > 1, 1.0).otherwise(distance)
    return _summarize_drift(joined_df, columns, col("train") == 0, capped_distance)


def numeric_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance. Values outside the training range count as unseen.

    Distinct values are sorted globally. Cumulative counts are computed per partition and offset by
    the totals of preceding partitions, so no column has to fit in a single task.
    """
    sorted_df = _value_counts(train_df, test_df, columns, "double").orderBy(
        "column_name", "value"
    )
    counts_df = materialize(sorted_df.withColumn("part", spark_partition_id()))
    column_window = Window.partitionBy("column_name")
    partition_window = Window.partitionBy("column_name", "part").orderBy("value")
    total_exprs, running_counts = [], {}
    for split in _SIDES:
        offset = F.sum(split).over(column_window.orderBy("part")) - col(split)
        total_exprs += F.sum(split).over(column_window).alias(
            f"n_{split}"
        ), offset.alias(f"{split}_before")
        running_counts[f"{split}_so_far"] = col(f"{split}_before") + F.sum(split).over(
            partition_window
        )
    subtotals_df = counts_df.groupBy("column_name", "part").agg(
        *(F.sum(s).alias(s) for s in _SIDES)
    )
    offsets = Lookup.of(
        subtotals_df.select("column_name", "part", *total_exprs),
        ["column_name", "part"],
    )
    is_unseen = expr("train = 0 AND train_so_far IN (0, n_train)")
    cumulative_df = offsets.join(counts_df).withColumns(running_counts)
    return _summarize_drift(
        cumulative_df,
        columns,
        is_unseen,
        F.max(_proportion_difference(*running_counts)),
    )
