"""Per-group polynomial regression, fitted for all groups at once using aggregations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from avaluo.functions.columns import quoted
from avaluo.operators.lookup import Lookup
from avaluo.operators.quantiles import exact_quantiles
from avaluo.operators.stages import Learner, Stage


@dataclass(eq=False)
class CurveModel(Stage):
    """Adds the group's polynomial evaluated at ``x`` as ``output``, or null if none was fitted."""

    x: str
    degree: int
    coefficients: Lookup
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        coef_cols = [f"_c{power}" for power in range(self.degree + 1)]
        polynomial = " + ".join(
            f"{c} * pow({quoted(self.x)}, {power})" for power, c in enumerate(coef_cols)
        )
        return (
            self.coefficients.join(df)
            .withColumn(self.output, expr(polynomial))
            .drop(*coef_cols)
        )


@dataclass(eq=False)
class MedianCurves(Learner):
    """Fits a polynomial ridge regression per group to the median of ``y`` at each ``x``.

    The intercept is not penalized, so a group with a single point gets a constant fit.
    """

    x: str
    y: str
    by: Sequence[str]
    degree: int = 3
    alpha: float = 1.0
    output: str = "target"

    def _fit(self, df: DataFrame) -> CurveModel:
        powers = range(1, self.degree + 1)
        medians_df = exact_quantiles(
            df, self.y, {"_y": 0.5}, [*self.by, self.x]
        ).selectExpr("*", *(f"pow({quoted(self.x)}, {i}) AS _x{i}" for i in powers))
        # Build the centred normal equations: _a{i}_{j} is the matrix, _b{i} the right-hand side.
        agg_exprs = ["avg(_y) AS _mean_y", *(f"avg(_x{i}) AS _mean{i}" for i in powers)]
        for i in powers:
            agg_exprs.append(f"count(*) * covar_pop(_x{i}, _y) AS _b{i}")
            agg_exprs += [
                f"count(*) * covar_pop(_x{i}, _x{j}) + {self.alpha * (i == j)}D AS _a{i}_{j}"
                for j in powers
            ]
        equations_df = medians_df.groupBy(*self.by).agg(*map(expr, agg_exprs))

        solved_df = _solve_gauss_jordan(equations_df, powers).selectExpr(
            "*", *(f"try_divide(_b{i}, _a{i}_{i}) AS _c{i}" for i in powers)
        )
        intercept = " - ".join(["_mean_y", *(f"_c{i} * _mean{i}" for i in powers)])
        coefficients_df = solved_df.select(
            *self.by, expr(f"{intercept} AS _c0"), *(f"_c{i}" for i in powers)
        )
        return CurveModel(
            self.x, self.degree, Lookup.of(coefficients_df, self.by), self.output
        )


def _solve_gauss_jordan(equations_df: DataFrame, indices: range) -> DataFrame:
    """Apply Gauss-Jordan elimination to each row's linear system.

    The systems are positive definite, so no pivoting is needed.
    """
    for pivot in indices:
        updates = {}
        for i in (idx for idx in indices if idx != pivot):
            factor = f"try_divide(_a{i}_{pivot}, _a{pivot}_{pivot})"
            updates[f"_b{i}"] = expr(f"_b{i} - {factor} * _b{pivot}")
            for j in range(pivot + 1, indices.stop):
                updates[f"_a{i}_{j}"] = expr(f"_a{i}_{j} - {factor} * _a{pivot}_{j}")
        equations_df = equations_df.withColumns(updates)
    return equations_df
