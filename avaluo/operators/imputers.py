"""Missing value imputation from training statistics. Fitting ignores rows with a null group key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, expr, grouping, when

from avaluo.functions.columns import quoted
from avaluo.operators.cleaning import drop_incomplete
from avaluo.operators.lookup import Lookup
from avaluo.operators.stages import Learner, Stage


@dataclass(eq=False)
class ImputerModel(Stage):
    """Fills nulls with a fitted value per group and column. Unseen groups keep their nulls."""

    columns: Sequence[str]
    values: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_exprs = {name: coalesce(name, f"_fill_{name}") for name in self.columns}
        temp_columns = [f"_fill_{name}" for name in self.columns]
        return self.values.join(df).withColumns(fill_exprs).drop(*temp_columns)


@dataclass(eq=False)
class MeanImputer(Learner):
    """Imputes nulls with the column mean, per group or globally."""

    columns: Sequence[str]
    by: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> ImputerModel:
        mean_exprs = [avg(name).alias(f"_fill_{name}") for name in self.columns]
        means_df = drop_incomplete(df, self.by).groupBy(*self.by).agg(*mean_exprs)
        return ImputerModel(self.columns, Lookup.of(means_df, self.by))


@dataclass(eq=False)
class ModeImputer(Learner):
    """Imputes nulls with the column mode, per group or globally. Ties use the smallest value."""

    columns: Sequence[str]
    by: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> ImputerModel:
        mode_exprs = [
            expr(
                f"min_by({column}, struct(-_n, {column})) FILTER (WHERE {column} IS NOT NULL)"
            ).alias(f"_fill_{name}")
            for name, column in zip(self.columns, map(quoted, self.columns))
        ]
        modes_df = (
            _count_values(df, self.columns, self.by).groupBy(*self.by).agg(*mode_exprs)
        )
        return ImputerModel(self.columns, Lookup.of(modes_df, self.by))


def _count_values(
    df: DataFrame, columns: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Compute value counts (``_n``) per group and column in a single scan, including nulls.

    ``_counted`` is the index in ``columns`` of the column each row counts; the others are null.
    Pre-aggregating avoids collecting a group's values into a single buffer, as ``mode`` does.
    """
    index_exprs = [
        when(grouping(name) == 0, index) for index, name in enumerate(columns)
    ]
    return (
        drop_incomplete(df, group_keys)
        .groupingSets([[*group_keys, name] for name in columns], *group_keys, *columns)
        .agg(count("*").alias("_n"), coalesce(*index_exprs).alias("_counted"))
    )


@dataclass(eq=False)
class NullRateImputerModel(Stage):
    """Fills nulls in two related columns with 0 in ``sparse_groups``, otherwise from each other."""

    first: str
    second: str
    sparse_groups: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        zero_if_sparse = when(col("_sparse"), 0.0)
        fill_exprs = {
            self.first: coalesce(self.first, zero_if_sparse, self.second),
            self.second: coalesce(self.second, zero_if_sparse, self.first),
        }
        return self.sparse_groups.join(df).withColumns(fill_exprs).drop("_sparse")


@dataclass(eq=False)
class NullRateImputer(Learner):
    """Identifies groups where null means "not applicable" rather than "not reported".

    A group qualifies if the null rate of ``first`` is at least ``share``. For example, land
    listings have no covered area.
    """

    first: str
    second: str
    by: Sequence[str]
    share: float

    def _fit(self, df: DataFrame) -> NullRateImputerModel:
        is_sparse = expr(
            f"count_if({quoted(self.first)} IS NULL) >= {self.share}BD * count(*)"
        )
        groups_df = (
            drop_incomplete(df, self.by)
            .groupBy(*self.by)
            .agg(is_sparse.alias("_sparse"))
        )
        return NullRateImputerModel(
            self.first, self.second, Lookup.of(groups_df.filter("_sparse"), self.by)
        )


@dataclass(eq=False)
class GroupPresenceFlaggerModel(Stage):
    """Adds a boolean column indicating whether the row belongs to one of ``groups``."""

    output: str
    groups: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.groups.join(df).fillna(False, [self.output])


@dataclass(eq=False)
class GroupPresenceFlagger(Learner):
    """Flags groups where any column has a non-null value that is at least as frequent as null."""

    columns: Sequence[str]
    by: Sequence[str]
    output: str

    def _fit(self, df: DataFrame) -> GroupPresenceFlaggerModel:
        presence_sql = " OR ".join(
            f"max(IF({column} IS NULL, 0, _n)) >= "
            f"max(IF({column} IS NULL AND _counted = {index}, _n, 0))"
            for index, column in enumerate(map(quoted, self.columns))
        )
        counts_df = _count_values(df, self.columns, self.by)
        groups_df = counts_df.groupBy(*self.by).agg(
            expr(presence_sql).alias(self.output)
        )
        return GroupPresenceFlaggerModel(
            self.output, Lookup.of(groups_df.filter(col(self.output)), self.by)
        )
