"""Outlier detection using Tukey's fences: 1.5 interquartile ranges (IQR) beyond the quartiles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from avaluo.functions.columns import quoted
from avaluo.operators.lookup import Lookup
from avaluo.operators.quantiles import QUARTILES, approximate_quantiles, exact_quantiles
from avaluo.operators.stages import Learner, Stage

_FENCE_COLUMNS = ("lower_fence", "upper_fence")


@dataclass(eq=False)
class OutlierFilterModel(Stage):
    """Fitted quartiles and fences per group. In a recipe, it filters only the training data."""

    value: str
    bounds: Lookup
    keep_missing: bool

    def judge(self, df: DataFrame) -> DataFrame:
        """Classify each row, adding ``lower_fence``, ``upper_fence`` and ``verdict`` columns.

        ``verdict`` is ``missing``, ``low``, ``high`` or ``inside`` (bounds inclusive). It is null
        if the row's group has no fences.
        """
        value = quoted(self.value)
        outlier_status = expr(
            f"""CASE WHEN lower_fence IS NULL THEN NULL WHEN {value} IS NULL THEN 'missing'
                     WHEN {value} < lower_fence THEN 'low' WHEN {value} > upper_fence THEN 'high'
                     ELSE 'inside' END"""
        )
        return self._with_fences(df).withColumn("verdict", outlier_status)

    def inliers(self, df: DataFrame) -> DataFrame:
        """Keep rows within their group's fences, plus rows with a null group key."""
        in_bounds = f"{quoted(self.value)} BETWEEN lower_fence AND upper_fence"
        keep_conditions = [f"coalesce({in_bounds}, {self.keep_missing})"]
        keep_conditions += [f"{quoted(key)} IS NULL" for key in self.bounds.keys]
        return (
            self._with_fences(df)
            .filter(" OR ".join(keep_conditions))
            .drop(*_FENCE_COLUMNS)
        )

    def _with_fences(self, df: DataFrame) -> DataFrame:
        fences_df = self.bounds.table.select(*self.bounds.keys, *_FENCE_COLUMNS)
        return self.bounds.narrowed(fences_df).join(df)

    def boxes(self, df: DataFrame) -> DataFrame:
        """Compute box plot stats per group: quartiles, fences, whiskers, row and outlier counts."""
        value = col(self.value)
        in_bounds = value.between(col("lower_fence"), col("upper_fence"))
        return (
            self.bounds.join(df.select(*self.bounds.keys, value).dropna(), "inner")
            .groupBy(*self.bounds.keys)
            .agg(
                count("*").alias("n_rows"),
                *(F.max(name).alias(name) for name in (*QUARTILES, *_FENCE_COLUMNS)),
                F.min(when(in_bounds, value)).alias("whisker_low"),
                F.max(when(in_bounds, value)).alias("whisker_high"),
                count_if(~in_bounds).alias("n_outliers"),
            )
        )

    def training_rows(self, df: DataFrame) -> DataFrame:
        return self.inliers(df)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(eq=False)
class OutlierFilter(Learner):
    """Fits Tukey's fences on ``value`` per group, or globally if ``by`` is empty.

    Rows with a null value or no fences for their group are outliers unless ``keep_missing`` is set.
    ``approximate`` computes quartiles in a single scan; exact quartiles take two or three.
    """

    value: str
    by: Sequence[str] = ()
    keep_missing: bool = False
    approximate: bool = False
    reach: float = 1.5

    def _fit(self, df: DataFrame) -> OutlierFilterModel:
        compute_quantiles = (
            approximate_quantiles if self.approximate else exact_quantiles
        )
        bounds_df = compute_quantiles(df, self.value, QUARTILES, self.by).selectExpr(
            "*",
            f"q1 - {self.reach}D * (q3 - q1) AS lower_fence",
            f"q3 + {self.reach}D * (q3 - q1) AS upper_fence",
        )
        return OutlierFilterModel(
            self.value, Lookup.of(bounds_df, self.by), self.keep_missing
        )
