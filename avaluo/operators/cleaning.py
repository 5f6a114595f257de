"""Stateless row-level filters and cleaning transformations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    expr,
    isnotnull,
    isnull,
    log1p,
    when,
)

from avaluo.operators.relational import drop_rows


def drop_incomplete(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    for name in columns:
        rows = rows.filter(isnotnull(name))
    return rows


def drop_invalid_unless_exempt(
    rows: DataFrame,
    required_column: str,
    category: str,
    exempt_categories: Sequence[str],
) -> DataFrame:
    """Keep rows with a non-null ``required_column`` or an exempt (non-null) category."""
    return rows.filter(
        isnotnull(required_column) | col(category).isin(*exempt_categories)
    )


def exclude_categories(
    rows: DataFrame, category: str, excluded: Sequence[str]
) -> DataFrame:
    """Drop rows whose category is in ``excluded``, keeping rows with a null category."""
    return drop_rows(rows, col(category).isin(*excluded))


def cast_features(
    rows: DataFrame, columns: Iterable[str], zero_fill: bool = False
) -> DataFrame:
    """Truncate the columns to integers. Nulls and overflows yield null, or 0 with ``zero_fill``."""
    columns = list(columns)
    cast_df = rows.withColumns({name: col(name).try_cast("int") for name in columns})
    return cast_df.fillna(0, columns) if zero_fill else cast_df


def fill_constant(
    rows: DataFrame, columns: Iterable[str], value: float | str = 0
) -> DataFrame:
    """Fill nulls in the given columns with a constant."""
    return rows.fillna(value, list(columns))


def fill_from_column(rows: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Fill nulls in each column with the original, unfilled value of its source column."""
    return rows.withColumns(
        {name: coalesce(name, source) for name, source in sources.items()}
    )


def fill_by_rule(
    rows: DataFrame,
    condition: str,
    columns: Iterable[str],
    value: float = 0,
    overwrite: bool = False,
) -> DataFrame:
    """Set nulls (or all values, with ``overwrite``) to ``value`` where the SQL condition holds."""
    matches_rule = expr(condition)
    updates = {}
    for name in columns:
        should_fill = matches_rule if overwrite else matches_rule & isnull(name)
        updates[name] = when(should_fill, value).otherwise(col(name))
    return rows.withColumns(updates)


def raise_to(rows: DataFrame, column: str, floor: str) -> DataFrame:
    """Clip ``column`` to the lower bound in the ``floor`` column, preserving nulls."""
    below_floor = col(column) < col(floor)
    return rows.withColumn(column, when(below_floor, col(floor)).otherwise(col(column)))


def log_transform(
    rows: DataFrame, columns: Iterable[str], inverse: bool = False
) -> DataFrame:
    """Apply ln(1 + x) to the columns (null for x <= -1), or exp(x) - 1 if ``inverse`` is set."""
    transform = expm1 if inverse else log1p
    return rows.withColumns({name: transform(name) for name in columns})
