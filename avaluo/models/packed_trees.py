"""Forests and boosted trees for tables that are too long or too wide for Spark ML's own fit.

Spark ML caches several objects for each row, with four bytes for every predictor, absent terms
included. Here a row takes twelve bytes, at most one more per numeric predictor, and two per term
that it has. The method is the same (PLANET; Panda et al., 2009): for each level of the trees, tasks
sum their rows by node, a shuffle adds up each node's sums, and its best split is collected.
The largest nodes' sums are collected too: only the smaller child of such a node needs summing, as
the other is the difference. The result is an ordinary Spark ML model.

Rows are drawn by their key and label rather than by their place, so they need no sort, and a fit is
the same on any cluster.
"""

import heapq
import itertools
import json
import math
import operator
import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from avaluo.functions.draws import seeded_hash_uniform
from avaluo.kernels import histograms
from avaluo.kernels.histograms import Candidates, Growth, Key
from avaluo.models.features import TREE_MISSING_VALUE, FeatureSpace
from avaluo.operators.lookup import create_local_dataframe
from avaluo.sources.storage import make_unique_path, get_shared_dir

SPLIT_CANDIDATES = 64
THRESHOLD_SAMPLE_ROWS = 10_000
MIN_TASK_ROWS = 100_000
LARGEST_TASK_ROWS = 3_000_000
# A task holds so many sums at most; a level with more takes several passes.
SUMS_PER_PASS = 2**22
# So many sums at most are kept from one level for the next.
KEPT_SUMS = 2**19
CHECKPOINT_INTERVAL = 25

# A few fits keep the cluster busy. More would only add their rows to its memory and disks.
_concurrency_limiter = threading.BoundedSemaphore(4)

type Ensemble = GBTRegressor | RandomForestRegressor


@dataclass
class _Node:
    sums: complex = 0j
    candidate: int = -1
    gain: float = -1.0
    left: int = -1

    @property
    def mean(self) -> float:
        return self.sums.imag / max(self.sums.real, 1)


@dataclass
class _Tree:
    nodes: list[_Node] = field(default_factory=lambda: [_Node()])
    levels: list[list[tuple[int, int, int]]] = field(default_factory=list)


class _Versions:
    """The blocks as a fit rewrites them. A version is freed once the next has been computed."""

    def __init__(self, first: RDD, release: Callable[[], object]):
        self.latest = first
        self._releases = [release]
        self._rewrites = 0

    def rewrite(self, kernel: Callable) -> None:
        self.free(keep=1)
        self.latest = self.latest.mapPartitions(kernel).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._releases.append(self.latest.unpersist)
        self._rewrites += 1
        if self._rewrites % CHECKPOINT_INTERVAL == 0:
            self.latest.checkpoint()

    def free(self, keep: int = 0) -> None:
        while len(self._releases) > keep:
            self._releases.pop(0)()


class PackedRows:
    """Rows with a ``_label``, packed for the first of so many ``fits`` and freed after the last."""

    def __init__(
        self, rows: DataFrame, space: FeatureSpace, key: str, seed: int, fits: int
    ):
        self.n_rows, self._mass = rows.agg(count("*"), F.sum(F.abs("_label"))).first()
        self._rows = rows.withColumn("_draw", xxhash64(lit(seed), key, "_label"))
        self._space = space
        self._seed = seed
        self._fits = fits
        self._lock = threading.Lock()
        self._cuts = None
        self._blocks = None

    def fit(self, estimator: Ensemble, numeric: Sequence[str]) -> Model:
        """A model with the estimator's settings, of those ``numeric`` predictors and all terms."""
        used = [self._space.numeric.index(name) for name in numeric]
        with _concurrency_limiter:
            with self._lock:
                if self._blocks is None:
                    self._pack()
            candidates = Candidates(self._cuts, len(self._space.terms), used)
            versions = _Versions(self._blocks, self._release)
            growth = Growth(
                candidates,
                _bootstrap_cdf(estimator),
                _features_per_split(
                    estimator.getFeatureSubsetStrategy(), candidates.n_features
                ),
                estimator.getMinInstancesPerNode(),
                8 * math.ulp(self._mass),
                self._seed,
            )
            fit = _boost if isinstance(estimator, GBTRegressor) else _bag
            try:
                trees = fit(versions, growth, estimator)
            finally:
                versions.free()
        return _to_spark_model(self._rows.sparkSession, estimator, candidates, trees)

    def _pack(self) -> None:
        rows, space = self._rows, self._space
        get_shared_dir(rows.sparkSession)
        numbers = [
            f"{value} AS _number_{at}"
            for at, value in enumerate(space.numbers(TREE_MISSING_VALUE))
        ]
        drawn = rows.filter(
            seeded_hash_uniform("_draw", self._seed)
            < THRESHOLD_SAMPLE_ROWS / self.n_rows
        )
        sample = (
            drawn.selectExpr("_draw", *numbers)
            .sort("_draw")
            .limit(2 * THRESHOLD_SAMPLE_ROWS)
        )
        columns = sample.toArrow().columns[1:]
        self._cuts = [
            _compute_thresholds(values.to_numpy(), SPLIT_CANDIDATES)
            for values in columns
        ]
        # Spark measures each column of a batch after every row, so one array is sent faster.
        listed = f"CAST(array({', '.join(space.numbers(TREE_MISSING_VALUE))}) AS array<double>) AS _numbers"
        narrow = space.with_hot_places(rows).selectExpr(
            "_label", "_draw", "_hot", listed
        )
        self._blocks = _blocks(
            narrow, Candidates(self._cuts, len(space.terms)), self.n_rows
        )

    def _release(self) -> None:
        with self._lock:
            self._fits -= 1
            if self._fits == 0:
                self._blocks.unpersist()


def _compute_thresholds(sample: np.ndarray, bins: int) -> np.ndarray:
    """Midpoints between neighbouring values: all, or those nearest to equally spaced ranks."""
    values, counts = np.unique(sample, return_counts=True)
    middles = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return middles
    ranks = np.arange(1, bins) * len(sample) / bins
    nearest = np.abs(counts.cumsum()[:-1, None] - ranks).argmin(axis=0)
    # A frequent value is nearest to several ranks; the spare ones pass to the next values.
    places = np.maximum.accumulate(nearest - np.arange(bins - 1)) + np.arange(bins - 1)
    return middles[places[places < len(middles)]]


def _bootstrap_cdf(estimator: Ensemble) -> list[float]:
    share = estimator.getSubsamplingRate()
    if isinstance(estimator, GBTRegressor) or not estimator.getBootstrap():
        return [1 - share]
    poisson = (
        math.exp(-share) * share**times / math.factorial(times) for times in range(12)
    )
    return list(itertools.accumulate(poisson))


def _features_per_split(strategy: str, n: int) -> int:
    named = {
        "all": n,
        "sqrt": math.sqrt(n),
        "log2": math.log2(n),
        "onethird": n / 3,
        "auto": n / 3,
    }
    if strategy in named:
        return max(math.ceil(named[strategy]), 1)
    return int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * n)


def _blocks(rows: DataFrame, candidates: Candidates, n_rows: int) -> RDD:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = math.ceil(
        max(n_rows / LARGEST_TASK_ROWS, min(cores, n_rows / MIN_TASK_ROWS))
    )
    layout = ", ".join(f"{part} binary" for part in histograms.BLOCK_PARTS)
    packed = rows.mapInArrow(partial(histograms.pack, candidates), layout)
    return packed.repartition(tasks).rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _bag(
    blocks: _Versions, growth: Growth, estimator: RandomForestRegressor
) -> list[_Tree]:
    return _grow_trees(
        blocks.latest, growth, range(estimator.getNumTrees()), estimator.getMaxDepth()
    )


def _boost(blocks: _Versions, growth: Growth, estimator: GBTRegressor) -> list[_Tree]:
    """As in Spark ML, the first tree fits the label in full, and the others twice the residual."""
    trees = []
    for number in range(estimator.getMaxIter()):
        if trees:
            share, scale = (1, 2) if number == 1 else (2 * estimator.getStepSize(), 1)
            explained = share * np.array([node.mean for node in trees[-1].nodes])
            last = growth.candidates, trees[-1].levels, explained, scale
            blocks.rewrite(partial(histograms.relabelled, *last))
        trees += _grow_trees(
            blocks.latest, growth, range(number, number + 1), estimator.getMaxDepth()
        )
    return trees


def _grow_trees(blocks: RDD, growth: Growth, numbers: range, depth: int) -> list[_Tree]:
    """The trees with these numbers, grown side by side, a level at a time."""
    trees = {number: _Tree() for number in numbers}

    def size(key: Key) -> float:
        return trees[key[0]].nodes[key[1]].sums.real

    summed, parents = [(number, 0) for number in numbers], {}
    for level in range(1, depth + 1):
        siblings = [(number, sibling) for (number, _), (sibling, _) in parents.items()]
        room = (
            KEPT_SUMS // (len(growth.candidates.features) + 1) if level < depth else 0
        )
        kept = set(heapq.nlargest(room, summed + siblings, size))
        found = _rate(blocks, growth, trees, summed, parents, kept)
        summed, parents = [], {}
        for tree in trees.values():
            tree.levels.append([])
        for number, node, whole, split, sums in sorted(found):
            tree = trees[number]
            tree.nodes[node] = _Node(whole)
            if not split:
                continue
            (candidate, gain, right), left = split, len(tree.nodes)
            tree.nodes[node] = _Node(whole, candidate, gain, left)
            tree.nodes += [_Node(whole - right), _Node(right)]
            tree.levels[-1].append((node, candidate, left))
            smaller, larger = sorted([(number, left), (number, left + 1)], key=size)
            growing = [
                key
                for key in (smaller, larger)
                if size(key) >= 2 * growth.smallest_leaf
            ]
            if growing and sums is not None:
                growing, parents[smaller] = [smaller], (larger[1], sums)
            summed += growing
    return list(trees.values())


def _rate(
    blocks: RDD,
    growth: Growth,
    trees: dict[int, _Tree],
    summed: list[Key],
    parents: dict[Key, tuple[int, np.ndarray]],
    kept: set[Key],
) -> list[tuple]:
    """The ``best_splits`` of the ``summed`` nodes, and of the siblings that ``parents`` names."""
    candidates, found = growth.candidates, []
    per_pass = max(SUMS_PER_PASS // (sum(candidates.widths) + candidates.n_terms), 1)
    for part in itertools.batched(summed, per_pass):
        nodes = defaultdict(list)
        for number, node in part:
            nodes[number].append(node)
        asked = {number: (trees[number].levels, own) for number, own in nodes.items()}
        above = {key: parents[key] for key in part if key in parents}
        sent = len(part) * len(candidates.features) * blocks.getNumPartitions()
        found += (
            blocks.mapPartitions(
                partial(histograms.node_sums, growth, asked, {*kept, *above})
            )
            .reduceByKey(operator.add, sent // SUMS_PER_PASS + 1)
            .flatMap(partial(histograms.best_splits, growth, above, kept))
            .collect()
        )
    return found


def _to_spark_model(
    spark: SparkSession, estimator: Ensemble, candidates: Candidates, trees: list[_Tree]
) -> Model:
    """The trees, saved in Spark ML's format and loaded. Nodes have their gain but no impurity."""
    boosted = isinstance(estimator, GBTRegressor)
    kind = GBTRegressionModel if boosted else RandomForestRegressionModel

    def metadata(name: str, settings: dict) -> str:
        origin = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "sparkVersion": spark.version,
        }
        sizes = {"numFeatures": candidates.n_features, "numTrees": len(trees)}
        own = {
            "uid": estimator.uid,
            "timestamp": 0,
            "paramMap": settings,
            "defaultParamMap": {},
        }
        return json.dumps(origin | sizes | own)

    def described(place: int, node: _Node) -> tuple:
        right, split = -1, (-1, [], -1)
        if node.left >= 0:
            right, at = node.left + 1, node.candidate
            split = int(candidates.features[at]), [float(candidates.thresholds[at])], -1
        sums = [node.sums.real, node.sums.imag, math.nan]
        return (
            place,
            node.mean,
            math.nan,
            sums,
            int(sums[0]),
            node.gain,
            node.left,
            right,
            split,
        )

    folder = make_unique_path(spark, "trees")
    member = metadata("DecisionTreeRegressionModel", {})
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    whole = create_local_dataframe(
        spark, [[metadata(kind.__name__, settings)]], "value string"
    )
    whole.write.text(f"{folder}/metadata")
    weight = estimator.getStepSize() if boosted else 1.0
    members = [
        (number, member, weight if number else 1.0) for number in range(len(trees))
    ]
    create_local_dataframe(
        spark, members, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    create_local_dataframe(
        spark,
        (
            (at, described(*node))
            for at, tree in enumerate(trees)
            for node in enumerate(tree.nodes)
        ),
        """treeID int, nodeData struct<
            id int, prediction double, impurity double, impurityStats array<double>,
            rawCount bigint, gain double, leftChild int, rightChild int, split struct<
                featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>""",
    ).write.parquet(f"{folder}/data")
    return kind.load(folder)
