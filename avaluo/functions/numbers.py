"""Arithmetic and aggregates that return null, rather than an error or NaN, where undefined."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    expm1,
    isnotnull,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from avaluo.functions.columns import ColumnOrName, column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, column(value))


def unit_price(price: ColumnOrName, area: ColumnOrName) -> Column:
    """Return the price per unit of area; null where the area is 0."""
    return try_divide(price, area)


def total(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns row-wise; null if any of them is null."""
    return reduce(operator.add, map(column, columns))


def bucketize(
    value: ColumnOrName,
    boundaries: Sequence[float],
    closed: Literal["left", "right"] = "right",
) -> Column:
    """Return the value's 1-based bucket index, given ascending ``boundaries``.

    A value equal to a boundary falls in the lower bucket if buckets are closed on the right.
    """
    compare = {"right": operator.gt, "left": operator.ge}[closed]
    return (
        total(compare(column(value), boundary).cast("int") for boundary in boundaries)
        + 1
    )


def convert_currency(price: ColumnOrName, exchange_rate: float) -> Column:
    """Convert a price, where ``exchange_rate`` is the cost of one unit of the target currency."""
    return column(price) / exchange_rate


def restore_price(
    area: ColumnOrName, price_per_unit: ColumnOrName, logged: bool = True
) -> Column:
    """Compute the total price from a price per unit of area, inverting log1p if ``logged``."""
    return column(area) * (expm1(price_per_unit) if logged else column(price_per_unit))


def root_mean_square(value: ColumnOrName) -> Column:
    """Aggregate: return the root mean square of the non-null values."""
    return sqrt(avg(column(value) * column(value)))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: check whether the group has at least two distinct values.

    Variance is not a reliable test: merged partial variances of a constant may not be exactly 0.
    """
    return F.min(value) < F.max(value)


def skewness(value: ColumnOrName) -> Column:
    """Aggregate: return the population skewness; null for a constant or empty group."""
    return when(has_multiple_values(value), F.skewness(value))


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Aggregate: return Pearson's r over non-null pairs; null if either column is constant."""
    x = when(isnotnull(right), column(left))
    y = when(isnotnull(left), column(right))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )
