"""Exact and approximate quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module
builds a histogram instead, which allows map-side aggregation. Cumulative counts identify the bin
containing each target rank, called its bracket. Brackets are split into finer bins until they are
small enough to count by distinct value. Input rows are never shuffled, and each task holds only a
bounded histogram per group. Two scans handle tens of millions of rows per group, and three handle
about a trillion.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, percentile_approx, struct, when

from avaluo.functions.columns import quoted
from avaluo.operators.cleaning import drop_incomplete
from avaluo.operators.lookup import Lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

COARSE_BINS_PER_LOG_UNIT = 256
FINE_BINS = 65_536
SKETCH_ACCURACY = 2_000

_CONTAINS_RANK = "_before <= _rank AND _rank < _before + _size"


def exact_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_values`` and one exact quantile column per named probability for each group.

    Quantile p is interpolated linearly at position p * (n - 1) of the sorted values. Rows with a
    null key or a null or non-finite value are skipped. Without ``by``, the result always has one
    row. The input is scanned more than once, so checkpoint it if it is nondeterministic.
    """
    # Use exact fractions so floating-point error cannot push 0.01 * 700 just past rank 7.
    fractions = [
        Fraction(probability).limit_denominator()
        for probability in probabilities.values()
    ]
    # Wrap the value in a generator to block predicate pushdown. Otherwise, each filter below
    # would re-evaluate the expression that computes it.
    value_generator = expr(f"stack(1, true, double({quoted(value)})) AS (_all, _value)")
    coarse_bin = expr(
        f"bigint(sign(_value) * log1p(abs(_value)) * {COARSE_BINS_PER_LOG_UNIT})"
    )
    group_cols = list(by) or ["_all"]
    values = (
        drop_incomplete(rows, by)
        .select(*by, value_generator)
        .filter("abs(_value) < double('Infinity')")
        .select(*group_cols, "_value", coarse_bin.alias("_coarse"))
    )

    join_keys = [*group_cols, "_coarse"]
    brackets = Lookup.of(
        _build_coarse_brackets(values, fractions, group_cols), join_keys
    )
    while not brackets.table.filter(_needs_refinement()).isEmpty():
        brackets = Lookup.of(_refine_brackets(brackets, values, group_cols), join_keys)

    agg_exprs = ["coalesce(max(_n), 0) AS n_values"]
    for i, (name, fraction) in enumerate(zip(probabilities, fractions)):
        lower, upper = (
            f"max(IF(_target = {2 * i + offset}, _low, NULL))" for offset in (0, 1)
        )
        weight = f"{fraction.numerator} * (max(_n) - 1) % {fraction.denominator} / {fraction.denominator}"
        agg_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({weight}) AS {quoted(name)}"
        )
    return (
        _refine_brackets(brackets, values, group_cols)
        .groupBy(*by)
        .agg(*map(expr, agg_exprs))
    )


def _needs_refinement() -> Column:
    return expr(f"_size > {FINE_BINS} AND _low < _high")


def _count_bins(values: DataFrame, *keys: str | Column) -> DataFrame:
    agg_exprs = ["count(*) AS _size", "min(_value) AS _low", "max(_value) AS _high"]
    return values.groupBy(*keys).agg(*map(expr, agg_exprs))


def _count_in_lower_bins(*keys: str) -> Column:
    return F.sum("_size").over(Window.partitionBy(*keys).orderBy("_low")) - col("_size")


def _build_coarse_brackets(
    values: DataFrame, fractions: Sequence[Fraction], group_cols: list[str]
) -> DataFrame:
    """Build one bracket per group and ``_target``: each quantile's floor rank, then its ceiling.

    A bracket covers ``_size`` of the group's ``_n`` values, from ``_low`` to ``_high``, including
    the value at ``_rank``. ``_before`` is the number of values below the bracket.
    """
    ranks = ", ".join(
        f"({fraction.numerator} * (_n - 1) + {rounding_offset}) DIV {fraction.denominator}"
        for fraction in fractions
        for rounding_offset in (0, fraction.denominator - 1)
    )
    group_size = F.sum("_size").over(Window.partitionBy(*group_cols))
    return (
        _count_bins(values, *group_cols, "_coarse")
        .withColumns({"_before": _count_in_lower_bins(*group_cols), "_n": group_size})
        .selectExpr("*", f"posexplode(array({ranks})) AS (_target, _rank)")
        .filter(_CONTAINS_RANK)
    )


def _refine_brackets(
    brackets: Lookup, values: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Narrow each bracket to the finer bin that contains its target rank.

    Brackets with at most ``FINE_BINS`` rows resolve to a single value.
    """
    unresolved = brackets.narrowed(brackets.table.filter("_low < _high"))
    candidates = unresolved.join(values, "inner").filter(
        "_value BETWEEN _low AND _high"
    )
    equal_width_bin = expr(f"floor((_value - _low) / (_high - _low) * {FINE_BINS})")
    fine_bin = (
        when(_needs_refinement(), equal_width_bin)
        .otherwise(col("_value"))
        .alias("_fine")
    )
    return (
        _count_bins(
            candidates,
            *group_cols,
            "_coarse",
            "_target",
            "_rank",
            "_n",
            "_before",
            fine_bin,
        )
        .drop("_fine")
        .unionByName(brackets.table.filter("_low = _high"))
        .repartition(*group_cols)
        .withColumn(
            "_before", col("_before") + _count_in_lower_bins(*group_cols, "_target")
        )
        .filter(_CONTAINS_RANK)
    )


def approximate_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one scan; rank error is <= n / ``SKETCH_ACCURACY``."""
    sketch = percentile_approx(
        col(value).cast("double"), list(probabilities.values()), SKETCH_ACCURACY
    )
    quantiles_df = (
        rows.dropna(subset=[*by, value])
        .groupBy(*by)
        .agg(count(value).alias("n_values"), sketch.alias("_found"))
    )
    quantile_cols = [
        get("_found", i).alias(name) for i, name in enumerate(probabilities)
    ]
    return quantiles_df.select(*by, "n_values", *quantile_cols)


def sketch_columns(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute ``n_values`` and an array of approximate ``quantiles`` per ``column_name``."""

    def build_summary_struct(name: str) -> Column:
        sketch = percentile_approx(
            col(name).cast("double"), probabilities, SKETCH_ACCURACY
        )
        return struct(count(name).alias("n_values"), sketch.alias("quantiles")).alias(
            name
        )

    wide_df = rows.agg(*map(build_summary_struct, columns))
    return wide_df.unpivot([], list(columns), "column_name", "summary").select(
        "column_name", "summary.*"
    )
