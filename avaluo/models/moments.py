"""Gram matrices of the features and label: sufficient statistics for squared-error linear models.

A single scan computes the moments of every fold. Each penalty can then be fitted on any folds and
scored on any other without rescanning the data. Matrix size depends only on the feature count.
"""

import logging
import operator
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, sqrt

from avaluo.functions.columns import quoted
from avaluo.kernels.products import (
    GRAM_SCHEMA,
    MATRIX_SCHEMA,
    gram_entries,
    inverse_error_gram,
    packed_matrices,
)
from avaluo.models.features import FeatureSpace

MAX_PREDICTORS = 2_048

_LASSO_MAX_ITERATIONS = 20_000
_LASSO_TOLERANCE = 1e-8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Moments:
    """The Gram matrix Z'Z, where a row of Z is 1, then the label and features minus ``origin``.

    Using a data row as the origin keeps the sums small, and exactly 0 for a constant column.
    """

    products: np.ndarray
    origin: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products, self.origin)

    @property
    def n_rows(self) -> float:
        """The number of rows, or their total weight."""
        return float(self.products[0, 0])

    def _centred(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and the scatter matrix of the label and features."""
        sums = self.products[0, 1:]
        scatter = self.products[1:, 1:] - np.outer(sums, sums) / self.n_rows
        return self.origin + sums / self.n_rows, scatter

    def ridge(
        self, alpha: float, intercept_alpha: float = 0.0
    ) -> tuple[np.ndarray, float]:
        """Return coefficients and intercept minimizing squared error plus an L2 penalty ``alpha``.

        With collinear features and no penalty, this is the minimum-norm solution in standard units.
        """
        means, scatter = self._centred()
        # After eliminating the intercept, its penalty acts like an extra observation at the means.
        shrinkage = self.n_rows / (self.n_rows + intercept_alpha)
        scatter = scatter + intercept_alpha * shrinkage * np.outer(means, means)
        system = scatter[1:, 1:] + alpha * np.eye(len(means) - 1)
        scale = _inverse_sqrt(system.diagonal())
        scaled_system = system * np.outer(scale, scale)
        target = scatter[1:, 0] * scale
        if alpha > 0:
            coefficients = scale * np.linalg.solve(scaled_system, target)
        else:
            coefficients = (
                scale * np.linalg.lstsq(scaled_system, target, rcond=1e-12)[0]
            )
        return coefficients, float(shrinkage * (means[0] - means[1:] @ coefficients))

    def lasso(self, alpha: float) -> tuple[np.ndarray, float]:
        """Return coefficients and intercept minimizing half the MSE plus an L1 penalty ``alpha``.

        Most coefficients end up at 0, so a feature enters the active set only once its absolute
        gradient exceeds its penalty.
        """
        means, scatter = self._centred()
        covariance = scatter / self.n_rows
        scale = _inverse_sqrt(covariance.diagonal()[1:])
        correlation = covariance[1:, 1:] * np.outer(scale, scale)
        target = covariance[1:, 0] * scale
        tolerance = _LASSO_TOLERANCE * np.sqrt(max(covariance[0, 0], 0.0))

        weights = np.zeros(len(scale))
        active = np.zeros(len(scale), bool)
        while (
            entering := ~active
            & (np.abs(target - correlation @ weights) > alpha * scale)
        ).any():
            active |= entering
            system = correlation[np.ix_(active, active)]
            weights[active] = _solve_fista(
                system, target[active], alpha * scale[active], tolerance
            )
        coefficients = scale * weights
        return coefficients, float(means[0] - means[1:] @ coefficients)

    def mean_squared_error(self, coefficients: np.ndarray, intercept: float) -> float:
        """Compute a linear model's mean squared error from these moments."""
        means, scatter = self._centred()
        residual_coefs = np.concatenate([[1.0], -coefficients])
        variance = max(residual_coefs @ scatter @ residual_coefs / self.n_rows, 0.0)
        return float(variance + (residual_coefs @ means - intercept) ** 2)


def _solve_fista(
    system: np.ndarray, target: np.ndarray, penalties: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run accelerated proximal gradient descent (Beck and Teboulle, 2009) with adaptive restart."""
    step_size = 1 / np.abs(system).sum(axis=1).max()
    current = extrapolated = np.zeros(len(target))
    momentum_steps = 0
    for _ in range(_LASSO_MAX_ITERATIONS):
        updated = extrapolated - step_size * (system @ extrapolated - target)
        thresholded = updated - updated.clip(
            -step_size * penalties, step_size * penalties
        )
        delta = thresholded - current
        proximal_step = thresholded - extrapolated
        momentum_steps = momentum_steps + 1 if proximal_step @ delta > 0 else 0
        current = thresholded
        extrapolated = thresholded + momentum_steps / (momentum_steps + 3) * delta
        if np.abs(proximal_step).max() <= tolerance:
            break
    else:
        log.warning("the lasso has not converged after %d steps", _LASSO_MAX_ITERATIONS)
    return current


def _inverse_sqrt(values: np.ndarray) -> np.ndarray:
    return np.divide(
        1, np.sqrt(values.clip(min=0)), np.zeros(len(values)), where=values > 0
    )


@dataclass(frozen=True)
class PackedDesign:
    """The design matrix Z as cached blocks, for fits that reweight the rows at every iteration."""

    matrices: RDD
    origin: np.ndarray

    def by_inverse_error(
        self, coefficients: np.ndarray, intercept: float, floor: float
    ) -> Moments:
        """Compute the moments with each row weighted by ``1 / max(|residual|, floor)``."""
        slopes = np.concatenate([[1.0], -coefficients])
        residual_coefs = np.concatenate([[slopes @ self.origin - intercept], slopes])
        partition_grams = self.matrices.mapPartitions(
            partial(inverse_error_gram, residual_coefs, floor)
        )
        return Moments(partition_grams.treeReduce(operator.add), self.origin)


@dataclass(frozen=True)
class Design:
    """The design matrix of labelled rows, for computing moments. Null features are treated as 0."""

    rows: DataFrame
    space: FeatureSpace
    values: list[str]
    origin: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, space: FeatureSpace, label: str) -> "Design":
        """Build the design matrix from the rows with a non-null label."""
        if len(space.names) > MAX_PREDICTORS:
            raise ValueError(
                f"more than {MAX_PREDICTORS} predictors for a direct solution"
            )
        labelled_df = space.with_hot_places(df.filter(isnotnull(label)))
        value_exprs = [f"double({quoted(label)})", *space.numbers(0.0)]
        origin = labelled_df.selectExpr(*value_exprs).first()
        if origin is None:
            raise ValueError(f"no row with a known {label} to learn from")
        return cls(labelled_df, space, value_exprs, tuple(origin))

    @contextmanager
    def packed(self) -> Iterator[PackedDesign]:
        """Yield the label and numeric features as matrices, cached until the context exits."""
        shifted = (
            f"{expr} - {offset}D" for expr, offset in zip(self.values, self.origin)
        )
        columns = [f"{expr} AS _{i}" for i, expr in enumerate(["1D", *shifted])]
        matrices = (
            self.rows.selectExpr(*columns)
            .mapInArrow(packed_matrices, MATRIX_SCHEMA)
            .rdd
        )
        matrices.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield PackedDesign(matrices, np.array(self.origin))
        finally:
            matrices.unpersist()

    def moments(self, weight: Column | None = None) -> Moments:
        """Compute the moments of all rows, optionally weighted."""
        return self.moments_by_fold(lit(0), weight)[0]

    def moments_by_fold(
        self, fold: Column, weight: Column | None = None
    ) -> dict[int, Moments]:
        """Compute the moments of each non-empty fold. Weights require all-numeric features."""
        if weight is not None and self.space.terms:
            raise ValueError("indicators cannot be weighted")
        size = len(self.space.names) + 2
        shifted = (
            f"_root * ({expr} - {offset}D)"
            for expr, offset in zip(self.values, self.origin)
        )
        entries_df = (
            self.rows.withColumn("_root", lit(1.0) if weight is None else sqrt(weight))
            .select(
                fold.alias("fold"),
                F.expr(f"array(_root, {', '.join(shifted)}) AS dense"),
                col("_hot").alias("hot"),
            )
            .mapInArrow(partial(gram_entries, size=size), GRAM_SCHEMA)
            .groupBy("fold", "i", "j")
            .sum("product")
        )
        folds, i, j, sums = (
            column.to_numpy() for column in entries_df.toArrow().columns
        )
        origin = np.concatenate([self.origin, np.zeros(len(self.space.terms))])
        fold_moments = {}
        for fold_id in np.unique(folds).tolist():
            in_fold = folds == fold_id
            gram = np.zeros((size, size))
            gram[i[in_fold], j[in_fold]] = gram[j[in_fold], i[in_fold]] = sums[in_fold]
            fold_moments[fold_id] = Moments(gram, origin)
        return fold_moments
