"""Exact k-nearest-neighbour search without a cross join.

1. Duplicate points are limited to the k with the lowest keys, as the rest cannot be neighbours.
2. A k-d tree, built on executors from samples, partitions the known rows into similar-sized cells.
3. Each query searches its own cell. The k-th nearest distance there bounds its search radius.
4. It then searches the other cells whose bounding box is within that radius.
5. A window function keeps the top k of each query's small candidate set.

Known rows and queries are cogrouped by cell. A cell with too many of either is split into blocks,
so the number of rows a task holds stays bounded regardless of data skew.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    avg,
    col,
    count,
    expr,
    lit,
    min_by,
    rint,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from avaluo.functions.columns import quoted
from avaluo.functions.draws import seeded_hash_uniform
from avaluo.kernels import search
from avaluo.kernels.arrays import as_matrix
from avaluo.kernels.cells import DISTANCE_DECIMALS, ROOT, BoundingBoxes, CellTree
from avaluo.operators.lookup import Lookup, create_local_dataframe
from avaluo.sources.storage import materialize

SMALLEST_CELL_ROWS = 1_000
LARGEST_CELL_ROWS = 100_000
KNOWN_BLOCK_ROWS = 400_000
QUERY_BLOCK_ROWS = 100_000
SORTED_ROWS_PER_TASK = 500_000
MAX_CELLS = 2**16
MAX_SUBCELLS = 1_024
SAMPLE_PER_CELL = 64
GROWTH_PASSES = 3
# The target cell size grows from SMALLEST_CELL_ROWS to LARGEST_CELL_ROWS only once there are this many cells.
MANY_CELLS = 16
RECALL_QUERIES = 2_000
REACH_STEP = 0.15


def nearest(
    known_df: DataFrame,
    queries_df: DataFrame,
    features: Sequence[str],
    k: int,
    key: str = "id",
    by: Sequence[str] = (),
    reach: float = 1.0,
    recall: float = 0.0,
) -> DataFrame:
    """Find the ``k`` nearest known rows for each query within its ``by`` group.

    The result has the queries' non-feature columns, the known rows' columns prefixed with
    ``neighbour_``, the Euclidean ``distance`` and a 1-based ``rank``. Distances equal to nine
    decimals are ranked by key. Keys must be unique on each side. Rows with a null feature or group
    are dropped.

    A ``reach`` below 1 makes the search approximate and cheaper: other cells are searched only
    within that fraction of the radius, so a missed row is at least ``reach`` times as far as the
    k-th neighbour. ``reach`` is increased until a sample of ``RECALL_QUERIES`` queries meets the
    target ``recall``, the fraction of returned rows that are true neighbours.
    """
    renames = {
        name: f"neighbour_{name}"
        for name in known_df.columns
        if name not in (*features, *by)
    }
    known_points = _as_points(known_df, features, by).withColumnsRenamed(renames)
    query_points = _as_points(queries_df, features, by)
    request = search.SearchRequest(
        k,
        reach,
        renames[key],
        query_points.drop("_point").columns,
        list(renames.values()),
    )
    passthrough_fields = [
        *query_points.drop("_point").schema,
        *known_points.select(*request.known_columns).schema,
    ]
    candidate_schema = (
        StructType(passthrough_fields).toNullable().add("distance", "double")
    )
    probe_schema = StructType.fromDDL(
        "_point array<double>, _radius double, _cell bigint"
    )

    # Leading with a hash lets Spark sort by a number rather than by comparing arrays.
    point_window = Window.partitionBy(xxhash64("_point"), *by, "_point")
    duplicate_rank = row_number().over(point_window.orderBy(request.known_key))
    eligible_points = (
        known_points.withColumn("_copy", duplicate_rank)
        .filter(col("_copy") <= k)
        .drop("_copy")
    )
    cells = _Cells.of(
        eligible_points, request.known_key, by, dimensions=len(features) + 1
    )
    if cells is None:
        return create_local_dataframe(
            known_df.sparkSession, [], candidate_schema.add("rank", "integer")
        )

    def find_neighbours(df: DataFrame, reach: float) -> DataFrame:
        own_cell_df = cells.meet(
            df,
            key,
            partial(search.visit_home, replace(request, reach=reach), cells.boxes),
            StructType([*candidate_schema, *probe_schema]),
        ).transform(materialize)
        probes_df = own_cell_df.filter("_cell IS NOT NULL").select(
            *request.query_columns, *probe_schema.names
        )
        other_cells_df = cells.meet(
            probes_df, key, partial(search.visit_other, request), candidate_schema
        )
        candidates_df = (
            own_cell_df.filter("_cell IS NULL")
            .select(*candidate_schema.names)
            .unionByName(other_cells_df)
        )
        n_tasks = math.ceil(df.count() * k / SORTED_ROWS_PER_TASK)
        if n_tasks > 1:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            candidates_df = candidates_df.repartition(max(n_tasks, parallelism), key)
        return _top_k_neighbours(candidates_df, key, request.known_key, k)

    assigned_df = materialize(
        query_points.withColumn("_cell", _assign_cell(cells.tree))
    )
    if recall > 0 and reach < 1:
        reach = _calibrate_reach(find_neighbours, assigned_df, key, reach, recall)
    return find_neighbours(assigned_df, reach)


def _calibrate_reach(
    find_neighbours: Callable[[DataFrame, float], DataFrame],
    queries_df: DataFrame,
    key: str,
    reach: float,
    recall: float,
) -> float:
    """Increase ``reach`` until a sample of queries meets the target ``recall``, and return it."""
    sample_df = materialize(
        queries_df.orderBy(xxhash64(key), key).limit(RECALL_QUERIES)
    )
    exact_radii = Lookup.of(
        find_neighbours(sample_df, 1.0)
        .groupBy(key)
        .agg(F.max("distance").alias("_true")),
        [key],
    )
    is_true_neighbour = (
        col("distance") <= col("_true") + 10.0**-DISTANCE_DECIMALS
    ).cast("int")
    while reach < 1:
        sample_recall = (
            exact_radii.join(find_neighbours(sample_df, reach))
            .agg(avg(is_true_neighbour))
            .first()[0]
        )
        if sample_recall is None or sample_recall >= recall:
            break
        reach = min(1.0, reach + REACH_STEP)
    return reach


def predictions_by_k(
    neighbours_df: DataFrame,
    label: str,
    key: str = "id",
    rule: Literal["vote", "mean"] = "vote",
) -> DataFrame:
    """Return each query's ``prediction`` for every ``k`` up to the searched k, reusing one search.

    The ``vote`` rule picks the most frequent label among the k nearest, or the smallest on a tie.
    """
    label_col = f"neighbour_{label}"
    running_window = Window.partitionBy(key).orderBy("rank")
    vote_count = row_number().over(Window.partitionBy(key, label_col).orderBy("rank"))
    prediction = {
        "vote": min_by(label_col, struct(-col("_votes"), label_col)),
        "mean": avg(label_col),
    }[rule]
    predictions_df = neighbours_df.withColumn("_votes", vote_count).withColumn(
        "prediction", prediction.over(running_window)
    )
    return predictions_df.drop("_votes").withColumnRenamed("rank", "k")


def predict(
    neighbours_df: DataFrame,
    label: str,
    key: str = "id",
    rule: Literal["vote", "mean"] = "vote",
) -> DataFrame:
    """Return one row per query with the ``prediction`` from all its ``k`` neighbours."""
    predictions_df = predictions_by_k(neighbours_df, label, key, rule)
    max_k = F.max("k").over(Window.partitionBy(key))
    return predictions_df.withColumn("_last", max_k).filter("k = _last").drop("_last")


def _top_k_neighbours(
    candidates_df: DataFrame, key: str, known_key: str, k: int
) -> DataFrame:
    """Keep each query's ``k`` nearest candidates. Ties are given exactly the same distance."""
    rank = row_number().over(Window.partitionBy(key).orderBy("_rounded", known_key))
    return (
        candidates_df.withColumn(
            "_rounded", rint(col("distance") * 10**DISTANCE_DECIMALS)
        )
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .withColumn(
            "distance", F.min("distance").over(Window.partitionBy(key, "_rounded"))
        )
        .drop("_rounded")
    )


def _as_points(df: DataFrame, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    group_coordinate = (
        f"hash({', '.join(map(quoted, by))}) * {search.GROUP_GAP}D" if by else "0D"
    )
    coordinates = ", ".join(f"double({quoted(name)})" for name in features)
    # Wrap the point in explode() so it is computed once. Otherwise the filter and every later use
    # would inline each feature expression, generating a method too large for the JVM to compile.
    point = expr(f"explode(array(array({group_coordinate}, {coordinates})))")
    valid_df = df.dropna(subset=list(by)) if by else df
    # The predicate is null if a coordinate is null, so the filter drops those rows too.
    is_complete = ~array_contains("_point", math.nan)
    return valid_df.withColumn("_point", point).filter(is_complete).drop(*features)


def _assign_cell(tree: CellTree) -> Column:
    return arrow_udf(lambda points: search.locate(tree, points), "bigint")("_point")


@dataclass(frozen=True)
class _Cells:
    """The known rows with their ``_cell``, and a spatial index to find the cells near a point."""

    rows: DataFrame
    key: str
    by: Sequence[str]
    tree: CellTree
    boxes: BoundingBoxes
    sizes: dict[int, int]

    @classmethod
    def of(
        cls, points: DataFrame, key: str, by: Sequence[str], dimensions: int
    ) -> "_Cells | None":
        """Partition points into at most a few times ``MAX_CELLS`` cells; ``None`` if empty."""
        df = materialize(points.withColumn("_cell", lit(ROOT).cast("bigint")))
        n_rows = df.count()
        if n_rows == 0:
            return None
        balanced_size = n_rows / MANY_CELLS
        target_size = max(
            min(balanced_size, LARGEST_CELL_ROWS),
            SMALLEST_CELL_ROWS,
            n_rows / MAX_CELLS,
        )
        bounds = [
            expr(
                f"array({', '.join(f'{agg}(_point[{d}])' for d in range(dimensions))}) AS {agg}"
            )
            for agg in ("min", "max")
        ]

        splits, oversized_cells = [], {ROOT: n_rows}
        for seed in range(GROWTH_PASSES):
            splits += _grow_subtrees(df, key, oversized_cells, target_size, seed)
            tree = CellTree(splits)
            df = materialize(df.withColumn("_cell", _assign_cell(tree)))
            extents = (
                df.groupBy("_cell").agg(count("*").alias("size"), *bounds).toArrow()
            )
            cell_sizes = dict(
                zip(extents["_cell"].to_pylist(), extents["size"].to_pylist())
            )
            oversized_cells = {
                cell: size
                for cell, size in cell_sizes.items()
                if size > 3 * target_size
            }
            if not oversized_cells:
                break
        boxes = BoundingBoxes(
            extents["_cell"].to_numpy(),
            as_matrix(extents["min"]),
            as_matrix(extents["max"]),
        )
        return cls(df, key, by, tree, boxes, cell_sizes)

    def meet(
        self, queries_df: DataFrame, key: str, kernel: Callable, schema: StructType
    ) -> DataFrame:
        """Cogroup by cell and apply ``kernel(known, queries)`` to each pair of blocks."""
        query_counts = dict(queries_df.groupBy("_cell").count().collect())
        block_counts = [
            (
                cell,
                math.ceil(self.sizes.get(cell, 1) / KNOWN_BLOCK_ROWS),
                math.ceil(n_queries / QUERY_BLOCK_ROWS),
            )
            for cell, n_queries in query_counts.items()
        ]
        lookup_schema = "_cell bigint, _known_blocks int, _query_blocks int"
        block_lookup = Lookup(
            create_local_dataframe(
                queries_df.sparkSession, block_counts, lookup_schema
            ),
            ["_cell"],
            small=True,
        )
        group_keys = [*self.by, "_cell", "_known_block", "_query_block"]
        n_blocks = sum(
            known_blocks * query_blocks
            for _, known_blocks, query_blocks in block_counts
        )
        n_rows = sum(
            self.sizes.get(cell, 0) * query_blocks + query_counts[cell] * known_blocks
            for cell, known_blocks, query_blocks in block_counts
        )
        n_tasks = _choose_task_count(queries_df.sparkSession, n_blocks, n_rows)

        def group_by_block(
            df: DataFrame, row_key: str, block_col: str, other_block_col: str
        ) -> GroupedData:
            """Hash each row to a block and replicate it for every block of the other side."""
            # Re-alias the columns: the sides may share lineage, and cogroup needs distinct columns.
            columns = (f"{name} AS {name}" for name in map(quoted, df.columns))
            replicated_df = block_lookup.join(df, "inner").selectExpr(
                *columns,
                f"int(pmod(xxhash64({quoted(row_key)}), {block_col}s)) AS {block_col}",
                f"explode(sequence(0, {other_block_col}s - 1)) AS {other_block_col}",
            )
            return replicated_df.repartition(n_tasks, *group_keys).groupBy(*group_keys)

        known_groups = group_by_block(
            self.rows, self.key, "_known_block", "_query_block"
        )
        query_groups = group_by_block(queries_df, key, "_query_block", "_known_block")
        return known_groups.cogroup(query_groups).applyInArrow(
            lambda left, right: kernel(left, right), schema
        )


def _choose_task_count(spark: SparkSession, n_blocks: int, n_rows: int) -> int:
    """Choose enough tasks that blocks rarely share one, as search is costly for its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = math.ceil(n_rows / SORTED_ROWS_PER_TASK)
    return min(
        2 * n_blocks + 1,
        max(
            8 * spark.sparkContext.defaultParallelism,
            shuffle_partitions,
            required_tasks,
        ),
    )


def _grow_subtrees(
    df: DataFrame, key: str, cell_sizes: dict[int, int], target_size: float, seed: int
) -> list[tuple[int, int, float]]:
    """Compute splits for the given cells. Sampling only sets the boundaries; no rows are lost."""
    fractions = [
        (cell, SAMPLE_PER_CELL * min(size / target_size, MAX_SUBCELLS) / size)
        for cell, size in cell_sizes.items()
    ]
    fractions_df = create_local_dataframe(
        df.sparkSession, fractions, "_cell bigint, _share double"
    )
    sample_df = (
        Lookup(fractions_df, ["_cell"], small=True)
        .join(df, "inner")
        .filter(seeded_hash_uniform(key, seed) < col("_share"))
        .select("_cell", "_point")
    )
    splits_df = sample_df.groupBy("_cell").applyInArrow(
        lambda cell_sample: search.split_cell(cell_sample, SAMPLE_PER_CELL),
        search.SPLIT_SCHEMA,
    )
    return [tuple(split) for split in splits_df.collect()]
