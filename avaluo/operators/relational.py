"""Projections, filters, joins, unions and ranking."""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import DataType

from avaluo.functions.columns import (
    ColumnOrName,
    literal_array,
    match_column_names,
    quoted,
)
from avaluo.sources.storage import materialize

_ROWS_PER_PARTITION_ID = 2**33


def select_features(
    rows: DataFrame,
    keep: Iterable[str] = ("*",),
    drop: Iterable[str] = (),
    between: tuple[str, str] | None = None,
    of_type: type[DataType] = DataType,
    suffix: str = "",
) -> DataFrame:
    """Select the columns matching all criteria, in ``keep`` order, and append ``suffix`` to each.

    ``keep`` and ``drop`` accept names or ``*`` patterns; ``between`` is an inclusive column range.
    """
    names = rows.columns
    column_range = (
        names[names.index(between[0]) : names.index(between[1]) + 1]
        if between
        else names
    )
    allowed_columns = set(column_range) - set(match_column_names(drop, names))
    selected_columns = [
        name
        for name in match_column_names(keep, names)
        if name in allowed_columns and isinstance(rows.schema[name].dataType, of_type)
    ]
    return rows.selectExpr(
        *(f"{quoted(name)} AS {quoted(name + suffix)}" for name in selected_columns)
    )


def keep_rows(rows: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where ``condition``, a Column or SQL expression, is true."""
    return rows.filter(condition)


def drop_rows(rows: DataFrame, condition: Column | str) -> DataFrame:
    """Drop rows where ``condition`` is true, keeping those where it is false or null."""
    condition = expr(condition) if isinstance(condition, str) else condition
    return rows.filter(~condition.eqNullSafe(True))


def unpivot_columns(
    rows: DataFrame,
    columns: Iterable[str],
    keep: Sequence[str] = (),
    dtype: str = "double",
) -> DataFrame:
    """Unpivot columns into ``column_name`` and ``value`` so one scan can aggregate them all."""
    columns = list(columns)
    casts = [
        f"CAST({quoted(name)} AS {dtype}) AS _{i}" for i, name in enumerate(columns)
    ]
    value_cols = [expr(f"_{i} AS {quoted(name)}") for i, name in enumerate(columns)]
    cast_df = rows.selectExpr(*map(quoted, keep), *casts)
    return cast_df.unpivot(list(keep), value_cols, "column_name", "value")


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame if it has too few partitions to use all cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def join_features(
    rows: DataFrame, features: DataFrame, join_key: str, default: float | None = None
) -> DataFrame:
    """Left join ``features`` on ``join_key``, filling null features with ``default`` if given."""
    joined_df = rows.join(features, join_key, "left")
    feature_cols = [name for name in features.columns if name != join_key]
    return joined_df if default is None else joined_df.fillna(default, feature_cols)


def drop_by_keys(rows: DataFrame, excluded_df: DataFrame, join_key: str) -> DataFrame:
    """Anti join against ``excluded_df``, deduplicating its keys first to reduce shuffle size."""
    return rows.join(excluded_df.select(join_key).distinct(), join_key, "left_anti")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_tag(
    tables: Mapping[str, DataFrame], tag_col: str = "split"
) -> DataFrame:
    """Union the tables, recording each row's source table name in a leading ``tag_col`` column."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    )


def filter_by_tag(rows: DataFrame, name: str, tag_col: str = "split") -> DataFrame:
    """Return the rows that ``union_with_tag`` tagged with ``name``, without the tag column."""
    return rows.filter(col(tag_col) == name).drop(tag_col)


def top_k(rows: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``rank``.

    Each task emits only its local top ``k``, and the window ranks only the final ``k`` rows.
    """
    top_df = rows.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def extremes(rows: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Rank the ``k`` lowest and ``k`` highest rows, tagged ``low`` or ``high`` in ``extreme``."""
    descending = [desc(name) for name in order_by]
    return union_with_tag(
        {"low": top_k(rows, order_by, k), "high": top_k(rows, descending, k)}, "extreme"
    )


def with_rank(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global 1-based ``rank`` by ``order_by``, which must have no ties.

    An unpartitioned window would move all rows to one task. Instead, this uses a distributed sort
    and adds each row's index within its partition to the row count of the preceding partitions.
    """
    indexed_df = materialize(
        rows.orderBy(*order_by).withColumn("_seat", monotonically_increasing_id())
    )
    partition_id = expr(f"int(_seat DIV {_ROWS_PER_PARTITION_ID})")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    partition_offsets = literal_array(
        itertools.accumulate(ordered_sizes, initial=1), "bigint"
    )
    rank = get(partition_offsets, partition_id) + col("_seat") % _ROWS_PER_PARTITION_ID
    return indexed_df.withColumn("rank", rank).drop("_seat")
