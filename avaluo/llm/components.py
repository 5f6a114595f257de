"""Connected components over a DataFrame of edges.

Large-star and small-star steps (Kiveris et al., "Connected components in MapReduce and beyond",
2014) alternate with task-local contraction of bounded edge batches, which saves most iterations.
Neither a component nor a node's neighbours ever have to fit in one task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode

from avaluo.operators.lookup import salted_join
from avaluo.sources.storage import materialize


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite edges so that each node points to the smallest node in its local component."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parents[is_leaf]]})


def _contract(edges_df: DataFrame, batch_links: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_links:
                yield _build_star_edges(buffer)
                buffer = []
        if buffer:
            yield _build_star_edges(buffer)

    edges_df = materialize(edges_df)
    num_partitions = max(1, math.ceil(edges_df.count() / batch_links))
    return materialize(
        edges_df.coalesce(num_partitions).mapInArrow(
            contract_partition, "node bigint, root bigint"
        )
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return degrees_df.filter("is_leaf = 1 AND links > 1").count() == 0


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum neighbour smaller than ``endpoint_col``, or null if none exists."""
    min_neighbours_df = edges_df.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return salted_join(edges_df, min_neighbours_df, [endpoint_col], "left")


def connected_components(
    edges_df: DataFrame, batch_links: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots have no row.

    ``edges_df`` has two bigint columns. Ordering, duplicates, self-loops and edges with a null
    endpoint do not affect the result. Each task buffers about ``batch_links`` edges at a time.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges_df = _contract(edges_df.filter("node != root"), batch_links)
    while not _is_star_forest(edges_df):
        large_star_df = _with_min_neighbour(edges_df, "root").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
        small_star_df = _with_min_neighbour(
            materialize(large_star_df), "node"
        ).selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        edges_df = _contract(small_star_df.distinct(), batch_links)
    return edges_df
