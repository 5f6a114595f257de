"""Data profiling: null counts, distributions, cardinality and trends."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from avaluo.functions.columns import quoted
from avaluo.functions.numbers import skewness, has_multiple_values
from avaluo.operators.cleaning import drop_incomplete
from avaluo.operators.fences import OutlierFilter
from avaluo.operators.lookup import Lookup
from avaluo.operators.quantiles import QUARTILES, exact_quantiles
from avaluo.operators.relational import unpivot_columns
from avaluo.operators.scaling import SKEWNESS_LIMIT

HLL_LG_CONFIG_K = 14
BOX_PLOT_COLUMNS = ("n_rows", *QUARTILES, "whisker_low", "whisker_high", "n_outliers")


def null_profile(rows: DataFrame, min_nulls: int = 0) -> DataFrame:
    """Return row count, null count and null percentage for columns with ``min_nulls`` or more."""
    count_exprs = [
        expr(f"count({quoted(name)}) AS {quoted(name)}") for name in rows.columns
    ]
    non_null_counts = unpivot_columns(
        rows.agg(expr("count(*) AS n"), *count_exprs), rows.columns, ["n"], "bigint"
    )
    null_counts = non_null_counts.selectExpr(
        "column_name", "n AS n_rows", "n - value AS n_null"
    )
    return compute_null_percentages(null_counts).filter(col("n_null") >= min_nulls)


def compute_null_percentages(counts: DataFrame) -> DataFrame:
    """Build the ``null_profile`` output from precomputed ``n_rows`` and ``n_null`` counts."""
    # Use integer arithmetic to round half up exactly, which floating point cannot guarantee.
    basis_points = "(20000 * n_null + n_rows) DIV nullif(2 * n_rows, 0)"
    return counts.selectExpr(
        "column_name", "n_rows", "n_null", f"{basis_points} / 100D AS percent"
    )


def count_null_pairs(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count rows where both columns are null, per group and column pair (including self-pairs).

    Rows are pre-aggregated by null pattern, so only a few rows per group are exploded into pairs.
    """
    sorted_columns = sorted(columns)
    null_flags = [isnull(name).alias(f"_{i}") for i, name in enumerate(sorted_columns)]
    null_patterns = drop_incomplete(rows, by).groupBy(*by, *null_flags).count()
    names = array(*map(lit, sorted_columns))
    pairs = ", ".join(
        f"named_struct('a', {a}, 'b', {b}, 'both', _{a} AND _{b})"
        for a, b in itertools.combinations_with_replacement(
            range(len(sorted_columns)), 2
        )
    )
    return (
        null_patterns.selectExpr("*", f"inline(array({pairs}))")
        .groupBy(
            *by, get(names, "a").alias("column_a"), get(names, "b").alias("column_b")
        )
        .agg(
            expr("sum(count) AS n_rows"), expr("sum(IF(both, count, 0)) AS n_both_null")
        )
    )


def compute_column_moments(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-column summary statistics in one aggregation; Spark prunes unused ones."""
    values = unpivot_columns(rows, columns).withColumn("logged", log1p("value"))
    return values.groupBy("column_name").agg(
        count("value").alias("n_values"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        skewness("value").alias("skewness"),
        skewness("logged").alias("log_skewness"),
    )


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    return with_quartiles(compute_column_moments(rows, columns), rows, columns)


def with_quartiles(
    moments: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build the ``describe`` output by joining exact quartiles to precomputed moments.

    ``moments`` must come from ``compute_column_moments`` on the same rows and columns.
    """
    values = unpivot_columns(rows, columns)
    quartiles = exact_quantiles(values, "value", QUARTILES, ["column_name"]).drop(
        "n_values"
    )
    return moments.join(quartiles, "column_name", "left").select(
        "column_name",
        "n_values",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def profile_tails(rows: DataFrame, value_col: str) -> DataFrame:
    """Compare the 1st and 99th percentiles with the min and max, and count rows in each tail."""
    percentiles = exact_quantiles(rows, value_col, {"p01": 0.01, "p99": 0.99})
    p01 = F.max("p01")
    p99 = F.max("p99")
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    return (
        Lookup.of(percentiles, [])
        .join(rows)
        .agg(
            p01.alias("p01"),
            p99.alias("p99"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            try_divide(p01, min_value).alias("low_ratio"),
            try_divide(max_value, p99).alias("high_ratio"),
            count_if(col(value_col) < col("p01")).alias("n_below"),
            count_if(col(value_col) > col("p99")).alias("n_above"),
        )
    )


def count_distinct_values(rows: DataFrame) -> DataFrame:
    """Compute the exact number of distinct non-null values per column in a single scan."""
    return compute_column_counts(rows).select("column_name", "n_distinct")


def compute_column_counts(rows: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``n_distinct`` per column in a single scan."""

    def normalize_column(name: str, dtype: str) -> str:
        if dtype in ("double", "float"):
            return f"{name} + 0 AS {name}"  # Adding 0 normalizes -0 to 0.
        if dtype == "string":
            # Hash long strings to reduce shuffle size. Unhashed strings are shorter than a
            # SHA-256 hex digest, so they cannot collide with one.
            return f"IF(octet_length({name}) < 64, {name}, sha2({name}, 256)) AS {name}"
        return name

    normalized_df = rows.selectExpr(
        *(normalize_column(quoted(name), dtype) for name, dtype in rows.dtypes)
    )
    values = unpivot_columns(normalized_df, rows.columns, dtype="string")
    return values.groupBy("column_name").agg(
        count("*").alias("n_rows"),
        count_if(isnull("value")).alias("n_null"),
        count_distinct("value").alias("n_distinct"),
    )


def approximate_distinct_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute non-null and HyperLogLog distinct counts (about 1% error) per group and column."""

    def build_counts_struct(name: str):
        hashed = when(isnotnull(name), xxhash64(name))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, HLL_LG_CONFIG_K))
        return struct(
            count(name).alias("n_values"), estimate.alias("n_distinct")
        ).alias(name)

    wide_df = (
        drop_incomplete(rows, by).groupBy(*by).agg(*map(build_counts_struct, columns))
    )
    return wide_df.unpivot(list(by), list(columns), "column_name", "counts").select(
        *by, "column_name", "counts.*"
    )


def compute_group_stats(
    rows: DataFrame,
    by: Sequence[str],
    means: Mapping[str, str],
    medians: Mapping[str, str],
) -> DataFrame:
    """Compute ``n_rows`` and the named means and exact medians per group, skipping null keys."""
    mean_exprs = [avg(column).alias(name) for name, column in means.items()]
    stats = (
        drop_incomplete(rows, by)
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), *mean_exprs)
    )
    for name, column in medians.items():
        median = exact_quantiles(rows, column, {name: 0.5}, by).drop("n_values")
        stats = stats.join(median, list(by), "left")
    return stats


def compare_columns(
    rows: DataFrame, left: str, right: str, by: Sequence[str]
) -> DataFrame:
    """Count rows per group where ``left`` is <, = or > ``right``, or where either is null."""
    left_col, right_col = col(left), col(right)
    return (
        drop_incomplete(rows, by)
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            count_if(left_col < right_col).alias("n_less"),
            count_if(left_col == right_col).alias("n_equal"),
            count_if(left_col > right_col).alias("n_greater"),
            count_if(left_col.isNull() | right_col.isNull()).alias("n_missing"),
        )
    )


def profile_skewness(
    rows: DataFrame, columns: Sequence[str], threshold: float = SKEWNESS_LIMIT
) -> DataFrame:
    """Compute each column's skewness and, if it exceeds ``threshold``, that of ln(1 + x)."""
    return recommend_log_transform(compute_column_moments(rows, columns), threshold)


def recommend_log_transform(
    moments: DataFrame, threshold: float = SKEWNESS_LIMIT
) -> DataFrame:
    """Build the ``profile_skewness`` output from the result of ``compute_column_moments``."""
    needs_log = coalesce(col("skewness") > threshold, lit(False))
    return moments.select(
        "column_name",
        "skewness",
        needs_log.alias("needs_log"),
        when(needs_log, col("log_skewness")).alias("log_skewness"),
    )


def histogram(
    rows: DataFrame, value_col: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows in equal-width bins over each group's range.

    Empty bins are included, and the last bin includes its upper edge.
    """
    values = rows.select(*by, col(value_col).alias("x")).dropna()
    bounds = values.groupBy(*by).agg(F.min("x").alias("low"), F.max("x").alias("high"))
    bounds_lookup = Lookup.of(bounds, by)
    bin_index = f"coalesce(floor(try_divide({num_bins} * (x - low), high - low)), 0)"
    binned_df = bounds_lookup.join(values).selectExpr(
        "*", f"int(least({bin_index}, {num_bins - 1})) AS bin"
    )
    all_bins = bounds_lookup.table.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin"
    )
    return (
        binned_df.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*by, "low", "high", "bin")
        .agg(count("x").alias("n_rows"))
        .select(
            *by,
            "bin",
            expr(f"low + bin * (high - low) / {num_bins} AS lower_edge"),
            expr(f"low + (bin + 1) * (high - low) / {num_bins} AS upper_edge"),
            "n_rows",
        )
    )


def compute_box_plot_stats(
    rows: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and outlier count."""
    return (
        OutlierFilter(value_col, by)
        .fit(rows)
        .boxes(rows)
        .select(*by, *BOX_PLOT_COLUMNS)
    )


def fit_trend_line(
    rows: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares line per group; slope and intercept are null if ``x`` is constant."""
    return (
        drop_incomplete(rows, [*by, x, y])
        .groupBy(*by)
        .agg(
            count("*").alias("n_points"),
            when(has_multiple_values(x), regr_slope(y, x)).alias("slope"),
            when(has_multiple_values(x), regr_intercept(y, x)).alias("intercept"),
        )
    )
