"""Regression trees, forests and boosted trees, as Spark ML models."""

import logging
import math
from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from avaluo.functions.draws import seeded_hash_uniform
from avaluo.models.features import Features, FeatureSpace
from avaluo.models.packed_trees import SPLIT_CANDIDATES, PackedRows
from avaluo.operators.stages import (
    FittedRecipe,
    Learner,
    Recipe,
    ParallelEstimators,
    Stage,
)
from avaluo.session import parallel_map
from avaluo.sources.storage import materialize

MAX_TREE_DEPTH = 30
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 1_000_000
# Partitions only grow beyond MIN_PARTITION_ROWS once this partition count is reached.
MANY_PARTITIONS = 256
# Approximate Spark ML cache overhead per row, on top of four bytes per feature. Training data
# estimated to exceed LARGEST_UNPACKED_BYTES is packed.
UNPACKED_ROW_BYTES = 200
LARGEST_UNPACKED_BYTES = 64 * 2**20
# Every pass reads all packed features, so fits share packed data only if each uses most of them.
MIN_FEATURE_OVERLAP = 0.8

_COMMON_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
    "maxBins": SPLIT_CANDIDATES,
    "seed": 2016,
}

log = logging.getLogger(__name__)


def _clamp_depth(depth: int | None) -> int:
    if depth is not None and depth > MAX_TREE_DEPTH:
        log.warning(
            "depth %d becomes %d, the most that Spark's trees allow",
            depth,
            MAX_TREE_DEPTH,
        )
    return min(depth or MAX_TREE_DEPTH, MAX_TREE_DEPTH)


@dataclass(frozen=True)
class ModelSize:
    """Upper limits on tree model size, trading accuracy for training time.

    A deep forest grows with its training data, and the application holds the whole model in memory.
    Setting ``forest_leaves`` keeps each tree below twice that many nodes, regardless of row count.
    """

    boosted_trees: float = math.inf
    boosted_depth: int = MAX_TREE_DEPTH
    forest_trees: float = math.inf
    forest_depth: int = MAX_TREE_DEPTH
    forest_leaves: int | None = None


@dataclass(frozen=True)
class Tree:
    """Hyperparameters for a single squared-error regression tree."""

    depth: int = MAX_TREE_DEPTH
    smallest_leaf: int = 1

    def within(self, size: ModelSize) -> "Tree":
        """Return a copy of these settings capped at the size limits."""
        return replace(self, depth=min(self.depth, size.forest_depth))

    def estimator(self) -> DecisionTreeRegressor:
        """Build the Spark ML estimator for these settings."""
        return DecisionTreeRegressor(
            maxDepth=_clamp_depth(self.depth),
            minInstancesPerNode=self.smallest_leaf,
            **_COMMON_PARAMS,
        )


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest (Breiman, 2001).

    ``features_per_split`` is ``all``, ``sqrt`` or a number. A ``depth`` of ``None`` uses Spark's
    maximum depth. Spark has no minimum split size, so ``smallest_split`` is approximated by a
    minimum leaf size of half that value. The minimum leaf size is also raised as needed to limit
    each tree to ``max_leaves`` leaves.
    """

    trees: int
    depth: int | None = None
    features_per_split: str | int = "all"
    smallest_leaf: int = 1
    smallest_split: int = 2
    bootstrap: bool = True
    max_leaves: int | None = None

    def within(self, size: ModelSize) -> "Forest":
        """Return settings capped at the limits, normalized so equivalent forests compare equal."""
        exceeds_depth_limit = size.forest_depth < min(
            self.depth or MAX_TREE_DEPTH, MAX_TREE_DEPTH
        )
        return replace(
            self,
            trees=min(self.trees, size.forest_trees),
            depth=(
                size.forest_depth if exceeds_depth_limit else _clamp_depth(self.depth)
            ),
            smallest_leaf=max(self.smallest_leaf, self.smallest_split // 2),
            smallest_split=2,
            max_leaves=min(
                filter(None, [self.max_leaves, size.forest_leaves]), default=None
            ),
        )

    def estimator(self) -> RandomForestRegressor:
        """Build the Spark ML estimator for these settings."""
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=_clamp_depth(self.depth),
            featureSubsetStrategy=str(self.features_per_split),
            minInstancesPerNode=max(self.smallest_leaf, self.smallest_split // 2),
            bootstrap=self.bootstrap,
            **_COMMON_PARAMS,
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for squared-error gradient boosting (Friedman, 2002).

    Each tree samples ``row_share`` of the rows, and each split ``column_share`` of the features.
    A positive ``validation_share`` holds out that fraction of the rows for early stopping.
    """

    trees: int
    depth: int
    rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    smallest_leaf: int = 1
    validation_share: float = 0.0

    def within(self, size: ModelSize) -> "Boosting":
        """Return a copy of these settings capped at the size limits."""
        depth = min(self.depth, size.boosted_depth)
        return replace(self, trees=min(self.trees, size.boosted_trees), depth=depth)

    def estimator(self) -> GBTRegressor:
        """Build the Spark ML estimator for these settings."""
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=_clamp_depth(self.depth),
            # Spark fits each tree to the loss's gradient, which is twice the residual.
            stepSize=self.rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            minInstancesPerNode=self.smallest_leaf,
            **_COMMON_PARAMS,
        )


type TreeSettings = Tree | Forest | Boosting


def repartition_evenly(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Hash-partition by ``key`` and sort within partitions, sizing them from ``n_rows``.

    This balances the tasks in every iteration. Because Spark samples rows by position, it also
    makes a fit independent of the cluster, the input partitioning and task retries.
    """
    n_partitions = max(
        math.ceil(n_rows / MAX_PARTITION_ROWS),
        min(MANY_PARTITIONS, math.ceil(n_rows / MIN_PARTITION_ROWS)),
    )
    return df.repartition(n_partitions, key).sortWithinPartitions(key)


def build_training_matrix(
    df: DataFrame, space: FeatureSpace, label: str, key: str
) -> DataFrame:
    """Return labelled rows as key, ``_features`` and ``_label``, checkpointed for iteration."""
    vectorized_df = space.with_vector(df.filter(isnotnull(label)))
    numeric_label = col(label).cast("double").alias("_label")
    materialized_df = materialize(vectorized_df.select(key, "_features", numeric_label))
    n_rows = materialized_df.count()
    if n_rows == 0:
        raise ValueError(f"no row with a known {label} to learn from")
    return repartition_evenly(materialized_df, key, n_rows)


@dataclass(eq=False)
class TreeModel(Stage):
    """Adds a fitted tree model's predictions as the ``output`` column."""

    space: FeatureSpace
    trees: Model
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.trees.transform(self.space.with_vector(df))
        return scored_df.withColumnRenamed("_prediction", self.output).drop("_features")

    def learning_curve(self, df: DataFrame, label: str) -> list[float]:
        """Return a boosted model's RMSE on ``df`` after each iteration, computed in one scan."""
        labelled_df = self.space.with_vector(df.filter(isnotnull(label)))
        eval_df = labelled_df.select(
            "_features", col(label).cast("double").alias("_label")
        )
        return [
            math.sqrt(mse)
            for mse in self.trees.evaluateEachIteration(eval_df, "squared")
        ]


@dataclass(eq=False)
class TreeLearner(Learner):
    """Fits trees for ``label`` from the columns matching ``features`` and an array of ``terms``."""

    settings: TreeSettings
    features: Features
    label: str
    output: str = "target"
    terms: str | None = None
    key: str = "id"

    def _fit(self, df: DataFrame) -> TreeModel:
        return _SharedTrainingData(df, [self]).fit(self)


class _SharedTrainingData:
    """Training data counted and packed once for learners with the same terms, label and key."""

    def __init__(self, df: DataFrame, learners: Sequence[TreeLearner]):
        first = learners[0]
        self.rows = df
        space = FeatureSpace.of(df, first.features, first.terms)
        self.spaces = {
            est: replace(space, numeric=_numeric_features(est, df)) for est in learners
        }
        feature_names = dict.fromkeys(
            name for s in self.spaces.values() for name in s.numeric
        )
        label = col(first.label).cast("double")
        train_df = df.filter(isnotnull(first.label)).withColumn("_label", label)
        n_fits = sum(_can_be_packed(learner.settings) for learner in learners)
        shared_space = replace(space, numeric=list(feature_names))
        self.packed = PackedRows(
            train_df, shared_space, first.key, _COMMON_PARAMS["seed"], n_fits
        )

    def fit(self, learner: TreeLearner) -> TreeModel:
        n_rows = self.packed.n_rows
        space = self.spaces[learner]
        is_large = (
            n_rows * (UNPACKED_ROW_BYTES + 4 * len(space.names))
            > LARGEST_UNPACKED_BYTES
        )
        estimator = learner.settings.estimator()
        is_holdout = None
        match learner.settings:
            case Forest(max_leaves=int(max_leaves)):
                leaf_size = math.ceil(n_rows / max_leaves)
                estimator.setMinInstancesPerNode(
                    max(leaf_size, estimator.getMinInstancesPerNode())
                )
            case Boosting(validation_share=fraction) if fraction > 0:
                is_holdout = (
                    seeded_hash_uniform(learner.key, _COMMON_PARAMS["seed"]) < fraction
                )
                estimator.setParams(validationIndicatorCol="_aside", validationTol=1e-5)
        if is_large and _can_be_packed(learner.settings):
            model = self.packed.fit(estimator, space.numeric)
        else:
            df = build_training_matrix(self.rows, space, learner.label, learner.key)
            model = estimator.fit(
                df if is_holdout is None else df.withColumn("_aside", is_holdout)
            )
        return TreeModel(space, model, learner.output)


def _can_be_packed(settings: TreeSettings) -> bool:
    if isinstance(settings, Boosting):
        return settings.validation_share <= 0
    return isinstance(settings, Forest)


def _numeric_features(learner: TreeLearner, df: DataFrame) -> Sequence[str]:
    return FeatureSpace.of(df, learner.features).numeric


def _leading_tree_learner(learner: Estimator) -> TreeLearner | None:
    """Return the tree learner if it is standalone or a recipe's first step and only estimator."""
    if isinstance(learner, Recipe) and learner.steps:
        learner, *remaining_steps = learner.steps
        if any(isinstance(step, Estimator) for step in remaining_steps):
            return None
    return learner if isinstance(learner, TreeLearner) else None


def _can_share_scan(learners: Sequence[Estimator], df: DataFrame) -> bool:
    tree_learners = [_leading_tree_learner(learner) for learner in learners]
    if (
        None in tree_learners
        or len({(est.terms, est.label, est.key) for est in tree_learners}) > 1
    ):
        return False
    if any(isinstance(est.features, FeatureSpace) for est in tree_learners):
        return all(est.features == tree_learners[0].features for est in tree_learners)
    feature_sets = [set(_numeric_features(est, df)) for est in tree_learners]
    return min(map(len, feature_sets)) >= MIN_FEATURE_OVERLAP * len(
        set.union(*feature_sets)
    )


def group_by_shared_scan(
    learners: Iterable[Estimator], df: DataFrame
) -> list[list[Estimator]]:
    """Group learners that can share a single scan of ``df``.

    Only tree learners with the same terms, label and key, and mostly overlapping features, qualify.
    """
    groups = []
    for learner in dict.fromkeys(learners):
        if group := next(
            (g for g in groups if _can_share_scan([*g, learner], df)), None
        ):
            group.append(learner)
        else:
            groups.append([learner])
    return groups


def fit_concurrently[Outcome](
    learners: Sequence[Estimator],
    df: DataFrame,
    callback: Callable[[Transformer], Outcome],
) -> list[Outcome]:
    """Fit the learners concurrently and return ``callback(model)`` for each, in input order.

    The training data is packed once per group from ``group_by_shared_scan``.
    """

    def fit_group(group: list[Estimator]) -> dict[Estimator, Outcome]:
        if _leading_tree_learner(group[0]) is None:
            return {group[0]: callback(group[0].fit(df))}
        shared_data = _SharedTrainingData(
            df, [_leading_tree_learner(learner) for learner in group]
        )

        def fit_learner(learner: Estimator) -> Outcome:
            model = shared_data.fit(_leading_tree_learner(learner))
            if isinstance(learner, Recipe):
                model = FittedRecipe([model, *learner.steps[1:]])
            return callback(model)

        return dict(zip(group, parallel_map(df.sparkSession, fit_learner, group)))

    results = ChainMap(
        *parallel_map(df.sparkSession, fit_group, group_by_shared_scan(learners, df))
    )
    return [results[learner] for learner in learners]


class ConcurrentTreeLearners(ParallelEstimators):
    """Fits tree learners in parallel, sharing input scans via ``fit_concurrently``."""

    def _fit(self, df: DataFrame) -> FittedRecipe:
        return FittedRecipe(fit_concurrently(self.learners, df, lambda model: model))
