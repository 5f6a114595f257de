"""Spatial partitioning with a k-d tree (Bentley, 1975), and nearest-neighbour search in a cell.

Nodes are numbered as in a heap: the root is 1 and the children of n are 2n and 2n + 1. A tree is
therefore just a set of splits, and subtrees built in different tasks merge by concatenation.
"""

import numpy as np

from avaluo.kernels.arrays import positions_by_value

ROOT = 1
DISTANCE_DECIMALS = 9

_MAX_NODE_ID = 2**62
_ROUNDING_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS
_LEAF_ROWS = 1_024
_QUERY_CHUNK_SIZE = 2_048


class CellTree:
    """A k-d tree whose splits route a point right when its coordinate exceeds the threshold."""

    def __init__(self, splits: list[tuple[int, int, float]]):
        sorted_splits = sorted(splits)
        self.nodes = np.array([node for node, _, _ in sorted_splits], np.int64)
        self.dimensions = np.array(
            [dimension for _, dimension, _ in sorted_splits], np.int64
        )
        self.thresholds = np.array(
            [threshold for _, _, threshold in sorted_splits], float
        )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf that contains each point."""
        cells = np.full(len(points), ROOT, np.int64)
        active_idx = np.arange(len(points))
        while active_idx.size:
            split_idx, found = _lookup_sorted(self.nodes, cells[active_idx])
            active_idx = active_idx[found]
            goes_right = (
                points[active_idx, self.dimensions[split_idx]]
                > self.thresholds[split_idx]
            )
            cells[active_idx] = 2 * cells[active_idx] + goes_right
        return cells


class BoundingBoxes:
    """The bounding boxes of the non-empty leaves and of all their ancestors."""

    def __init__(self, leaves: np.ndarray, lows: np.ndarray, highs: np.ndarray):
        ancestor_levels = [
            leaves >> shift for shift in range(int(leaves.max()).bit_length())
        ]
        self.nodes = np.unique(np.concatenate(ancestor_levels))
        self.is_leaf = np.isin(self.nodes, leaves)
        self.lows = np.full((len(self.nodes), lows.shape[1]), np.inf)
        self.highs = -self.lows
        for ancestors in ancestor_levels:
            box_idx = np.searchsorted(self.nodes, ancestors)
            np.minimum.at(self.lows, box_idx, lows)
            np.maximum.at(self.highs, box_idx, highs)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the (point index, leaf ID) pairs where the leaf's box is in the point's radius."""
        point_idx = np.arange(len(points))
        nodes = np.full(len(points), ROOT, np.int64)
        matched_idx, leaves = [], []
        while point_idx.size:
            box_idx, found = _lookup_sorted(self.nodes, nodes)
            point_idx, nodes = point_idx[found], nodes[found]
            delta = points.take(point_idx, axis=0)
            delta -= np.minimum(
                np.maximum(delta, self.lows.take(box_idx, 0)),
                self.highs.take(box_idx, 0),
            )
            in_radius = (
                _squared_norms(delta) <= (radii[point_idx] + _ROUNDING_TOLERANCE) ** 2
            )
            is_match = in_radius & self.is_leaf[box_idx]
            descend = in_radius & ~self.is_leaf[box_idx]
            matched_idx.append(point_idx[is_match])
            leaves.append(nodes[is_match])
            point_idx = point_idx[descend].repeat(2)
            nodes = (2 * nodes[descend, None] + [0, 1]).ravel()
        return np.concatenate(matched_idx), np.concatenate(leaves)


def build_splits(
    points: np.ndarray, leaf_size: int, root: int = ROOT
) -> list[tuple[int, int, float]]:
    """Return (node, dimension, threshold) splits that bisect the points down to ``leaf_size``."""
    splits, stack = [], [(root, points)]
    while stack:
        node, node_points = stack.pop()
        if len(node_points) <= leaf_size or node >= _MAX_NODE_ID:
            continue
        if split := _choose_split(node_points, smallest_side=leaf_size // 4):
            goes_right = node_points[:, split[0]] > split[1]
            splits.append((node, *split))
            stack += [
                (2 * node, node_points[~goes_right]),
                (2 * node + 1, node_points[goes_right]),
            ]
    return splits


def _choose_split(points: np.ndarray, smallest_side: int) -> tuple[int, float] | None:
    """Choose the dimension and near-median threshold that best separate the points, if any.

    A dimension scores higher for a large variance and for a wide gap at the split, as in a binary
    feature. Each side needs ``smallest_side`` points, except in dimension 0, which encodes groups.
    """
    sorted_coords, n = np.sort(points.T), len(points)
    gaps = np.diff(sorted_coords)
    left_counts = np.arange(1, n)
    min_counts = np.where(gaps > 0, np.minimum(left_counts, n - left_counts), 0)
    split_idx = np.arange(len(sorted_coords)), min_counts.argmax(axis=1)
    is_valid = min_counts[split_idx] >= np.where(
        split_idx[0] == 0, 1, max(smallest_side, 1)
    )
    if not is_valid.any():
        return None
    scores = sorted_coords.var(axis=1) + gaps[split_idx] ** 2 * (
        min_counts[split_idx] / n
    )
    dimension = int(np.where(is_valid, scores, -1).argmax())
    return dimension, float(
        sorted_coords[dimension, split_idx[1][dimension] + np.arange(2)].mean()
    )


class SearchBlock:
    """The points searched by one task, indexed by a local k-d tree with small leaves."""

    def __init__(self, points: np.ndarray, k: int):
        self.points, self.k = points, k
        self.tree = CellTree(build_splits(points, max(_LEAF_ROWS, 4 * k)))
        self.members = dict(positions_by_value(self.tree.locate(points)))
        self.boxes = BoundingBoxes(
            np.array(list(self.members)),
            np.array(
                [points[point_idx].min(axis=0) for point_idx in self.members.values()]
            ),
            np.array(
                [points[point_idx].max(axis=0) for point_idx in self.members.values()]
            ),
        )

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, point index and distance for each query's k nearest in its radius.

        Results are grouped by query, then sorted by rounded distance and point index.
        """
        query_leaves = self.tree.locate(queries)
        results = []
        for chunk in np.array_split(
            query_leaves.argsort(), len(queries) // _QUERY_CHUNK_SIZE + 1
        ):
            query_idx, point_idx = self._candidates(
                queries[chunk], query_leaves[chunk], radii[chunk]
            )
            query_idx = chunk[query_idx]
            distances = np.sqrt(
                _squared_norms(queries[query_idx] - self.points[point_idx])
            )
            order = np.lexsort(
                (point_idx, distances.round(DISTANCE_DECIMALS), query_idx)
            )
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_k = order[rank < self.k]
            results.append((query_idx[top_k], point_idx[top_k], distances[top_k]))
        return tuple(np.concatenate(column) for column in zip(*results))

    def _candidates(
        self, queries: np.ndarray, query_leaves: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find a superset of the k nearest, scanning a query's leaf first to shrink its radius."""
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for leaf, query_idx in positions_by_value(query_leaves):
            if leaf in self.members:
                hits.append(self._scan(leaf, queries, query_idx, radii))
        probe_query_idx, probe_leaves = self.boxes.within(queries, radii)
        is_other_leaf = probe_leaves != query_leaves[probe_query_idx]
        probe_query_idx = probe_query_idx[is_other_leaf]
        probe_leaves = probe_leaves[is_other_leaf]
        for leaf, probe_idx in positions_by_value(probe_leaves):
            hits.append(self._scan(leaf, queries, probe_query_idx[probe_idx], radii))
        query_idx, point_idx, lower_bounds = map(np.concatenate, zip(*hits))
        in_radius = lower_bounds <= (radii[query_idx] + _ROUNDING_TOLERANCE) ** 2
        return query_idx[in_radius], point_idx[in_radius]

    def _scan(
        self, leaf: int, queries: np.ndarray, query_idx: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the leaf's points within the radii, with lower bounds on their squared distances.

        Shrinks ``radii`` in place for each query that finds at least k points in this leaf.
        """
        point_idx = self.members[leaf]
        origin = self.points[point_idx[0]]
        leaf_points = self.points[point_idx] - origin
        query_points = queries[query_idx] - origin
        leaf_sq_norms = _squared_norms(leaf_points)
        query_sq_norms = _squared_norms(query_points)
        # Compute |a|² - 2ab + |b|² as one matrix product, minus a bound on its rounding error.
        error_bound = 1e-13 * (query_sq_norms + leaf_sq_norms.max())
        lhs = np.column_stack(
            [query_sq_norms - error_bound, query_points, np.ones(len(query_points))]
        )
        sq_dists = (
            lhs
            @ np.column_stack(
                [np.ones(len(leaf_points)), -2 * leaf_points, leaf_sq_norms]
            ).T
        )

        in_radius = sq_dists <= (radii[query_idx, None] + _ROUNDING_TOLERANCE) ** 2
        # Top-k selection is the most expensive step, and only shrinks radii that contain k points.
        shrink_idx = np.flatnonzero(
            np.bitwise_count(np.packbits(in_radius, axis=1)).sum(axis=1) >= self.k
        )
        if shrink_idx.size:
            shrink_sq_dists = sq_dists[shrink_idx]
            radius_idx = query_idx[shrink_idx]
            kth = np.partition(shrink_sq_dists, self.k - 1)[:, self.k - 1]
            radii[radius_idx] = np.minimum(
                radii[radius_idx],
                np.sqrt((kth + 2 * error_bound[shrink_idx]).clip(min=0)),
            )
            in_radius[shrink_idx] = (
                shrink_sq_dists <= (radii[radius_idx, None] + _ROUNDING_TOLERANCE) ** 2
            )
        hits = np.flatnonzero(in_radius)
        return (
            query_idx[hits // len(point_idx)],
            point_idx[hits % len(point_idx)],
            sq_dists.ravel()[hits],
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``sorted_values`` of the keys found, and a mask of those keys."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return indices[found], found
