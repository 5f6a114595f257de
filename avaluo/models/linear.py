"""Linear models: constant baselines, least squares, ridge, lasso and support vector regression."""

import logging
import math
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
    stddev_samp,
    when,
)

from avaluo.functions.columns import literal_array, quoted
from avaluo.functions.numbers import has_multiple_values
from avaluo.models import moments
from avaluo.models.features import Features, FeatureSpace
from avaluo.models.moments import Design, Moments
from avaluo.operators.lookup import create_local_dataframe
from avaluo.operators.stages import Learner, Stage
from avaluo.sources.storage import materialize

MAX_SOLVER_ITERATIONS = 1_000
# Above this row count, a reweighted fit packs the rows once to avoid converting them per iteration.
LARGEST_UNPACKED_ROWS = 250_000

log = logging.getLogger(__name__)


@dataclass(eq=False)
class LinearModel(Stage):
    """Adds the linear prediction as the ``output`` column. Null features are treated as 0."""

    space: FeatureSpace
    coefficients: Sequence[float]
    intercept: float
    output: str

    def numeric_part(self) -> Column:
        """Return the intercept plus the weighted numeric features, excluding indicator features."""
        weighted_features = zip(self.coefficients, self.space.numbers(0.0))
        return expr(
            " + ".join(
                [f"{self.intercept}D", *(f"{w}D * {x}" for w, x in weighted_features)]
            )
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        if not self.space.terms:
            return df.withColumn(self.output, self.numeric_part())
        term_weights = literal_array(
            self.coefficients[len(self.space.numeric) :], "double"
        )
        prediction = aggregate(
            "_hot", self.numeric_part(), lambda acc, i: acc + term_weights[i]
        )
        return (
            self.space.with_hot_places(df)
            .withColumn(self.output, prediction)
            .drop("_hot")
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``coefficient`` of each ``feature``, plus a row for the intercept."""
        records = [
            *zip(self.space.names, self.coefficients),
            ("intercept", self.intercept),
        ]
        return create_local_dataframe(
            spark, records, "feature string, coefficient double"
        )


def constant_model(value: float, output: str = "target") -> LinearModel:
    """Return a model that predicts ``value`` for every row."""
    return LinearModel(FeatureSpace([]), [], float(value), output)


@dataclass(eq=False)
class MeanBaseline(Learner):
    """Predicts the mean label."""

    label: str
    output: str = "target"

    def _fit(self, df: DataFrame) -> LinearModel:
        return constant_model(df.agg(avg(self.label)).first()[0] or 0.0, self.output)


@dataclass(eq=False)
class SimpleLinearRegression(Learner):
    """Least squares on a single feature. Predicts the mean label if the feature is constant."""

    feature: str
    label: str
    output: str = "target"

    def _fit(self, df: DataFrame) -> LinearModel:
        x, y = self.feature, self.label
        slope = coalesce(when(has_multiple_values(x), regr_slope(y, x)), lit(0.0))
        intercept = coalesce(
            when(has_multiple_values(x), regr_intercept(y, x)), avg(y), lit(0.0)
        )
        estimates = df.agg(slope, intercept).first()
        return LinearModel(FeatureSpace([x]), [estimates[0]], estimates[1], self.output)


@dataclass(eq=False)
class SquaredErrorLearner(Learner):
    """Linear regression with penalty ``alpha`` on unscaled features and an unpenalized intercept.

    Solved exactly from moments computed in a single scan. Falls back to Spark ML's iterative
    solver when there are more than ``moments.MAX_PREDICTORS`` features.
    """

    features: Features
    label: str
    alpha: float = 0.0
    terms: str | None = None
    output: str = "target"

    @abstractmethod
    def solve(self, stats: Moments) -> tuple[np.ndarray, float]:
        """Compute the coefficients and intercept from the given moments."""

    @abstractmethod
    def _iterative_penalty(self, df: DataFrame) -> dict[str, float]:
        """Return the equivalent Spark ML regularization parameters."""

    def from_moments(self, space: FeatureSpace, stats: Moments) -> LinearModel:
        """Fit a model from precomputed moments."""
        coefficients, intercept = self.solve(stats)
        return LinearModel(space, coefficients.tolist(), intercept, self.output)

    def _fit(self, df: DataFrame) -> LinearModel:
        space = FeatureSpace.of(df, self.features, self.terms)
        if len(space.names) <= moments.MAX_PREDICTORS:
            return self.from_moments(space, Design.of(df, space, self.label).moments())
        labelled_df = df.filter(isnotnull(self.label)).fillna(0, list(space.numeric))
        spark_model = LinearRegression(
            featuresCol="_features",
            labelCol=self.label,
            solver="l-bfgs",
            standardization=False,
            maxIter=MAX_SOLVER_ITERATIONS,
            tol=1e-10,
            **self._iterative_penalty(labelled_df),
        ).fit(
            materialize(space.with_vector(labelled_df).select("_features", self.label))
        )
        if spark_model.summary.totalIterations >= MAX_SOLVER_ITERATIONS:
            log.warning(
                "the iterative solver has not converged after %d steps",
                MAX_SOLVER_ITERATIONS,
            )
        coefficients = spark_model.coefficients.toArray().tolist()
        return LinearModel(space, coefficients, spark_model.intercept, self.output)


class Ridge(SquaredErrorLearner):
    """Minimizes the sum of squared errors plus ``alpha`` times the sum of squared coefficients."""

    def solve(self, stats: Moments) -> tuple[np.ndarray, float]:
        return stats.ridge(self.alpha)

    def _iterative_penalty(self, df: DataFrame) -> dict[str, float]:
        label_stddev, n_rows = df.agg(stddev_samp(self.label), count("*")).first()
        return {
            "regParam": self.alpha * (label_stddev or 0.0) / n_rows,
            "elasticNetParam": 0.0,
        }


class LeastSquares(Ridge):
    """Ordinary least squares (ridge without a penalty). Constant features get coefficient 0."""


class Lasso(SquaredErrorLearner):
    """Minimizes half the mean squared error plus ``alpha`` times the coefficients' L1 norm."""

    def solve(self, stats: Moments) -> tuple[np.ndarray, float]:
        return stats.lasso(self.alpha)

    def _iterative_penalty(self, df: DataFrame) -> dict[str, float]:
        return {"regParam": self.alpha, "elasticNetParam": 1.0}


@dataclass(eq=False)
class LinearSvr(Learner):
    """Linear support vector regression with epsilon = 0.

    Minimizes ``cost`` times the sum of absolute errors plus half the sum of squared coefficients,
    including the intercept. Uses iteratively reweighted least squares (IRLS): each iteration is a
    ridge fit with rows weighted by the inverse of their previous absolute error. An iteration
    never increases the objective and takes one scan of a materialized copy of the data.
    """

    features: Sequence[str]
    label: str
    cost: float = 1.0
    tolerance: float = 1e-4
    max_steps: int = 100
    output: str = "target"

    def _fit(self, df: DataFrame) -> LinearModel:
        space = FeatureSpace.of(df, self.features)
        projected_df = df.selectExpr(*map(quoted, [*space.numeric, self.label]))
        if projected_df.count() > LARGEST_UNPACKED_ROWS:
            design = Design.of(projected_df, space, self.label)
            with design.packed() as packed_design:
                return self._descend(design, packed_design.by_inverse_error)
        design = Design.of(materialize(projected_df), space, self.label)

        def reweight_moments(
            coefficients: np.ndarray, intercept: float, floor: float
        ) -> Moments:
            model = LinearModel(space, coefficients.tolist(), intercept, self.output)
            return design.moments(1 / greatest(self._error(model), lit(floor)))

        return self._descend(design, reweight_moments)

    def _descend(
        self, design: Design, reweight_moments: Callable[..., Moments]
    ) -> LinearModel:
        space, unweighted = design.space, design.moments()
        coefficients, intercept = unweighted.ridge(1 / self.cost, 1 / self.cost)
        # Floor the errors so that a row with a near-zero residual does not dominate the weights.
        floor = (
            1e-4 * math.sqrt(unweighted.mean_squared_error(coefficients, intercept))
            or 1e-9
        )

        previous_objective = math.inf
        for _ in range(self.max_steps):
            model = LinearModel(space, coefficients.tolist(), intercept, self.output)
            weighted = reweight_moments(coefficients, intercept, floor)
            # Squared errors weighted by 1 / |error| sum to the total absolute error.
            absolute_error = weighted.n_rows * weighted.mean_squared_error(
                coefficients, intercept
            )
            objective = self.cost * absolute_error + _l2_penalty(model)
            coefficients, intercept = weighted.ridge(1 / self.cost, 1 / self.cost)
            if previous_objective - objective <= self.tolerance * objective:
                break
            previous_objective = objective
        else:
            log.warning(
                "the absolute-error fit has not converged after %d steps",
                self.max_steps,
            )
        return LinearModel(space, coefficients.tolist(), intercept, self.output)

    def objective(self, model: LinearModel, df: DataFrame) -> float:
        """Evaluate the training objective for ``model`` on ``df``."""
        return self.cost * df.agg(F.sum(self._error(model))).first()[0] + _l2_penalty(
            model
        )

    def _error(self, model: LinearModel) -> Column:
        return F.abs(col(self.label) - model.numeric_part())


def _l2_penalty(model: LinearModel) -> float:
    return sum(value * value for value in [*model.coefficients, model.intercept]) / 2
