"""Date features of ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, month, year

from avaluo.functions.columns import ColumnOrName, column


def date_parts(date: ColumnOrName) -> tuple[Column, Column, Column]:
    """Extract the day of the month, month and year."""
    return dayofmonth(date), month(date), year(date)


def year_month(date: ColumnOrName) -> Column:
    """Return the month as a sortable ``yyyyMM`` integer, e.g. 201603 for March 2016."""
    return year(date) * 100 + month(date)


def epoch_nanos(date: ColumnOrName) -> Column:
    """Return Unix epoch nanoseconds, treating the timestamp as UTC; null on bigint overflow."""
    elapsed = column(date) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(20, 6)") * 1_000_000_000).try_cast("bigint")


def rebase_age(age: ColumnOrName, date: ColumnOrName, base_year: int) -> Column:
    """Convert an age recorded at ``date`` to the age as of ``base_year``."""
    return column(age) + (base_year - year(date))
