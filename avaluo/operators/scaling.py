"""Estimators for scaling numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, stddev_pop, when

from avaluo.functions.columns import quoted
from avaluo.functions.numbers import skewness, has_multiple_values
from avaluo.operators.cleaning import drop_incomplete, log_transform
from avaluo.operators.lookup import Lookup
from avaluo.operators.stages import Learner, Stage, FunctionStage, step

SKEWNESS_LIMIT = 0.75


@dataclass(eq=False)
class StandardizerModel(Stage):
    """Replaces columns with their z-scores; groups not seen in training get null."""

    columns: Sequence[str]
    moments: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        z_scores = {
            name: expr(f"(double({quoted(name)}) - _centres[{i}]) / _scales[{i}]")
            for i, name in enumerate(self.columns)
        }
        return self.moments.join(df).withColumns(z_scores).drop("_centres", "_scales")


@dataclass(eq=False)
class Standardizer(Learner):
    """Fits means and population standard deviations, per group or overall.

    Constant columns use a scale of 1.
    """

    columns: Sequence[str]
    by: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> StandardizerModel:
        values = ", ".join(f"double({quoted(name)})" for name in self.columns)
        indices = range(len(self.columns))
        means = ", ".join(f"max(IF(_place = {i}, _centre, NULL))" for i in indices)
        scales = ", ".join(
            f"coalesce(max(IF(_place = {i}, _scale, NULL)), 1)" for i in indices
        )
        stddev = when(has_multiple_values("_value"), stddev_pop("_value"))
        # Explode to one row per value because Spark skips whole-stage codegen for wide aggregates.
        moments = (
            drop_incomplete(df, self.by)
            .select(*self.by, expr(f"posexplode(array({values})) AS (_place, _value)"))
            .groupBy(*self.by, "_place")
            .agg(avg("_value").alias("_centre"), stddev.alias("_scale"))
            .groupBy(*self.by)
            .agg(
                expr(f"array({means}) AS _centres"), expr(f"array({scales}) AS _scales")
            )
        )
        return StandardizerModel(self.columns, Lookup.of(moments, self.by))


@dataclass(eq=False)
class SkewLogTransformer(Learner):
    """Fits a stage that applies ln(1 + x) to columns whose skewness exceeds ``limit``."""

    columns: Sequence[str]
    limit: float = SKEWNESS_LIMIT

    def _fit(self, df: DataFrame) -> FunctionStage:
        column_skewness = zip(
            self.columns, df.agg(*map(skewness, self.columns)).first()
        )
        skewed_columns = [
            name
            for name, skew in column_skewness
            if skew is not None and skew > self.limit
        ]
        return step(log_transform, columns=skewed_columns)
