"""Per-task kernels for nearest-neighbour search, with Arrow inputs and outputs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from avaluo.kernels.arrays import as_matrix
from avaluo.kernels.cells import SearchBlock, BoundingBoxes, CellTree, build_splits

# A point's first coordinate is its group index times GROUP_GAP, which exceeds any search radius.
GROUP_GAP = 1e120
WHOLE_GROUP = 1e100

SPLIT_SCHEMA = "node bigint, dimension bigint, threshold double"


@dataclass(frozen=True)
class SearchRequest:
    """Search parameters, and the query and reference (``known``) columns to pass through."""

    k: int
    reach: float
    known_key: str
    query_columns: list[str]
    known_columns: list[str]


def split_cell(sample: pa.Table, leaf_size: int) -> pa.Table:
    """Build the subtree that partitions a cell, using a sample of its rows."""
    splits = build_splits(
        as_matrix(sample["_point"]), leaf_size, root=sample["_cell"][0].as_py()
    )
    tree = CellTree(splits)
    return pa.table(
        {"node": tree.nodes, "dimension": tree.dimensions, "threshold": tree.thresholds}
    )


def locate(tree: CellTree, points: pa.Array) -> pa.Array:
    """Return the cell ID of each point."""
    return pa.array(tree.locate(as_matrix(points)))


def visit_home(
    request: SearchRequest, boxes: BoundingBoxes, known: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's candidates in its own cell, then a row per other ``_cell`` to probe."""
    radii = np.full(len(queries), WHOLE_GROUP)
    query_idx, candidates = _candidates(request, known, queries, radii)
    candidate_counts = np.bincount(query_idx, minlength=len(queries))
    max_distances = np.zeros(len(queries))
    np.maximum.at(max_distances, query_idx, candidates["distance"].to_numpy())
    radii[candidate_counts == request.k] = max_distances[candidate_counts == request.k]

    probe_query_idx = probe_cells = np.empty(0, np.int64)
    # Queries are replicated to every block of their cell, so only the first block emits probes.
    if len(queries) and queries["_known_block"][0].as_py() == 0:
        probe_query_idx, probe_cells = boxes.within(
            as_matrix(queries["_point"]), radii * request.reach
        )
        is_other_cell = probe_cells != queries["_cell"][0].as_py()
        probe_query_idx = probe_query_idx[is_other_cell]
        probe_cells = probe_cells[is_other_cell]
    probes = (
        queries.select([*request.query_columns, "_point"])
        .take(probe_query_idx)
        .append_column("_radius", pa.array(radii[probe_query_idx]))
        .append_column("_cell", pa.array(probe_cells))
    )
    return pa.concat_tables([candidates, probes], promote_options="default")


def visit_other(request: SearchRequest, known: pa.Table, queries: pa.Table) -> pa.Table:
    """Return a cell's candidates within the ``_radius`` of each query from another cell."""
    return _candidates(request, known, queries, queries["_radius"].to_numpy())[1]


def _candidates(
    request: SearchRequest, known: pa.Table, queries: pa.Table, radii: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    query_idx = neighbour_idx = np.empty(0, np.int64)
    distances = np.empty(0)
    if len(known) and len(queries):
        known = known.sort_by(request.known_key)
        block = SearchBlock(as_matrix(known["_point"]), request.k)
        query_idx, neighbour_idx, distances = block.nearest(
            as_matrix(queries["_point"]), radii
        )
    columns = {name: queries[name].take(query_idx) for name in request.query_columns}
    columns |= {name: known[name].take(neighbour_idx) for name in request.known_columns}
    return query_idx, pa.table(columns | {"distance": distances})
