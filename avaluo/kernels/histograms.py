"""Per-task kernels for tree training: packing rows, building node histograms and scoring splits.

Each sum is a complex number: the real part is the row count, the imaginary part the label total.
"""

from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from avaluo.kernels.arrays import as_matrix

BLOCK_PARTS = ("labels", "draws", "codes", "terms", "sizes", "holders")
BLOCK_ROWS = 2**16
MAX_CODES = 128
# Up to this many splits per level, testing all rows against each is faster than per-row lookups.
FEW_SPLITS = 16

# (tree index, node index)
Key = tuple[int, int]


class Candidates:
    """Candidate splits: one per threshold of each numeric feature, then one per term.

    Numeric features with few thresholds share a column of one-byte codes and aggregate together.
    The code layout covers all ``cuts``; ``feature_idx`` selects the features that a model uses.
    """

    def __init__(
        self,
        cuts: Sequence[np.ndarray],
        n_terms: int,
        feature_idx: Sequence[int] | None = None,
    ):
        self.widths, layout = [1], []
        for n_bins in (len(edges) + 1 for edges in cuts):
            if min(self.widths) * n_bins > MAX_CODES:
                self.widths.append(1)
            column = next(
                i for i, width in enumerate(self.widths) if width * n_bins <= MAX_CODES
            )
            layout.append((column, self.widths[column]))
            self.widths[column] *= n_bins
        feature_idx = range(len(cuts)) if feature_idx is None else feature_idx
        self.cuts = [cuts[i] for i in feature_idx]
        self.places = [layout[i] for i in feature_idx]
        self.n_terms = n_terms
        self.n_features = len(feature_idx) + n_terms
        self.thresholds = np.concatenate([*self.cuts, np.full(n_terms, 0.5)])
        self.features = np.arange(self.n_features).repeat(
            [*map(len, self.cuts), *[1] * n_terms]
        )
        self.tests, columns, goes_right = [], [], []
        for n_bins, (column, stride) in zip(
            (len(edges) + 1 for edges in self.cuts), self.places
        ):
            self.tests += [(stride * n_bins, stride * i) for i in range(1, n_bins)]
            columns += [column] * (n_bins - 1)
            goes_right += [
                np.arange(MAX_CODES) // stride % n_bins > i for i in range(n_bins - 1)
            ]
        self.columns = np.array(columns, np.intp)
        self.goes_right = np.array(goes_right, bool).reshape(-1, MAX_CODES)


@dataclass(frozen=True)
class Growth:
    """Tree training parameters. ``chances`` is the CDF of how many times a tree samples a row.

    Labels are quantized to multiples of ``unit``, so sums do not depend on row order.
    """

    candidates: Candidates
    chances: Sequence[float]
    features_per_split: int
    smallest_leaf: int
    unit: float
    seed: int

    def offered(self, tree: int, node: int) -> np.ndarray:
        """Return the indices of the candidate splits in the node's random feature subset."""
        order = np.random.default_rng([self.seed, tree, node]).permutation(
            self.candidates.n_features
        )
        return np.flatnonzero(order[self.candidates.features] < self.features_per_split)


def pack(
    candidates: Candidates, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack ``_label``, ``_draw``, ``_hot`` and the ``_numbers`` list into one row per block."""
    for table in _rebatch(batches):
        codes = np.zeros((len(candidates.widths), len(table)), np.uint8)
        features = as_matrix(table["_numbers"]).T
        for values, edges, (column, stride) in zip(
            features, candidates.cuts, candidates.places
        ):
            codes[column] += (edges.searchsorted(values) * stride).astype(np.uint8)
        term_idx = pc.list_flatten(table["_hot"]).to_numpy().astype(np.int64)
        row_idx = np.arange(len(table)).repeat(
            pc.list_value_length(table["_hot"]).to_numpy()
        )
        postings = np.sort(term_idx * BLOCK_ROWS + row_idx)
        terms, term_counts = np.unique(postings // BLOCK_ROWS, return_counts=True)
        parts = [
            table["_label"].to_numpy(),
            table["_draw"].to_numpy().astype(np.uint32),
            codes,
        ]
        parts += [terms, term_counts, (postings % BLOCK_ROWS).astype(np.uint16)]
        yield pa.record_batch([[part.tobytes()] for part in parts], names=BLOCK_PARTS)


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= BLOCK_ROWS:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, BLOCK_ROWS)
            buffer = table.slice(BLOCK_ROWS).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range, avoiding the cost of NumPy's bounds check."""
    return values.take(indices, mode="wrap")


class _PackedBlock:
    """Packed rows. ``holders`` is an inverted index: the rows containing each of ``terms``."""

    def __init__(self, parts: Sequence[bytes]):
        dtypes = float, np.uint32, np.uint8, np.int64, np.int64, np.uint16
        self.labels, self.draws, codes, self.terms, self.sizes, self.holders = map(
            np.frombuffer, parts, dtypes
        )
        self.codes = codes.reshape(-1, len(self.labels))
        self.starts = np.append(0, self.sizes.cumsum())

    def lots(self, tree: int) -> np.ndarray:
        """Return a uniform 16-bit sampling hash for each row, independent across trees."""
        hashes = self.draws + np.uint32(tree * 0x9E3779B9 % 2**32)
        hashes ^= hashes >> 16
        hashes *= np.uint32(0x85EBCA6B)
        hashes ^= hashes >> 13
        hashes *= np.uint32(0xC2B2AE35)
        hashes >>= 16
        return hashes

    def seats(self, row_idx: np.ndarray) -> np.ndarray:
        """Map each row of the block to its position in ``row_idx``, or -1 if absent."""
        positions = np.full(len(self.labels), -1, np.int32)
        positions[row_idx] = np.arange(len(row_idx), dtype=np.int32)
        return positions

    def holding(self, term: int) -> np.ndarray:
        """Return the indices of the rows that contain the term."""
        return self.holders[
            slice(*self.starts[self.terms.searchsorted([term, term + 1])])
        ]

    def right_of(self, candidates: Candidates, candidate: int) -> np.ndarray:
        """Return 1 for each row that the split routes to the right child, else 0."""
        if candidate >= len(candidates.columns):
            goes_right = np.zeros(len(self.labels), np.uint8)
            goes_right[self.holding(candidate - len(candidates.columns))] = 1
            return goes_right
        column, (modulus, threshold) = (
            candidates.columns[candidate],
            candidates.tests[candidate],
        )
        codes = self.codes[column]
        if modulus < candidates.widths[column]:
            codes = codes - codes // modulus * modulus
        return (codes >= threshold).view(np.uint8)


class _TreeRouter:
    """Routes rows through a tree, given its splits (node, candidate, left child) level by level."""

    def __init__(self, candidates: Candidates, levels: Sequence[Sequence[tuple]]):
        self.candidates = candidates
        self.size = 1 + 2 * sum(map(len, levels))
        self.top, levels = [], list(levels)
        # Node indices in the top levels must fit in a byte.
        while levels and len(levels[0]) <= min(FEW_SPLITS, 127 - len(self.top)):
            self.top += levels.pop(0)
        self.column = np.zeros(self.size, np.intp)
        self.onward = (
            np.arange(self.size, dtype=np.int32)
            .repeat(MAX_CODES)
            .reshape(-1, MAX_CODES)
        )
        self.term_splits = [[] for _ in levels]
        for level, level_term_splits in zip(levels, self.term_splits):
            for node, candidate, left_child in level:
                self.onward[node] = left_child
                if candidate < len(candidates.columns):
                    self.column[node] = candidates.columns[candidate]
                    self.onward[node] += candidates.goes_right[candidate]
                else:
                    level_term_splits.append(
                        (candidate - len(candidates.columns), left_child)
                    )

    def leaves(self, block: _PackedBlock) -> np.ndarray:
        return self._descend(
            block, np.arange(len(block.labels)), self._below_top(block)
        )

    def arrivals(
        self, block: _PackedBlock, is_sampled: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and slots of the sampled rows whose leaf has a non-negative slot."""
        nodes = self._below_top(block)
        if not self.term_splits:
            active = np.zeros(len(nodes), bool)
            for node in np.flatnonzero(slots >= 0).tolist():
                active |= nodes == node
            row_idx = np.flatnonzero(active & is_sampled)
            return row_idx, _take(slots, _take(nodes, row_idx))
        row_idx = np.flatnonzero(is_sampled)
        row_slots = _take(slots, self._descend(block, row_idx, nodes))
        active = np.flatnonzero(row_slots >= 0)
        return _take(row_idx, active), _take(row_slots, active)

    def _below_top(self, block: _PackedBlock) -> np.ndarray:
        nodes = np.zeros(len(block.labels), np.uint8)
        for node, candidate, left_child in self.top:
            child_offset = block.right_of(self.candidates, candidate)
            child_offset += left_child - node
            child_offset *= (nodes == node).view(np.uint8)
            nodes += child_offset
        return nodes

    def _descend(
        self, block: _PackedBlock, row_idx: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        nodes = _take(start_nodes, row_idx).astype(np.intp)
        offsets = self.column * len(start_nodes)
        positions = block.seats(row_idx) if any(self.term_splits) else None
        for level_term_splits in self.term_splits:
            flat_idx = _take(offsets, nodes)
            flat_idx += row_idx
            nodes *= MAX_CODES
            nodes += _take(block.codes, flat_idx)
            nodes[:] = _take(self.onward, nodes)
            for term, left_child in level_term_splits:
                term_rows = positions[block.holding(term)]
                term_rows = term_rows[term_rows >= 0]
                nodes[term_rows[nodes[term_rows] == left_child]] = left_child + 1
        return nodes


def node_sums(
    growth: Growth,
    trees: dict[int, tuple[list, list[int]]],
    in_full: Container[Key],
    blocks: Iterable[Sequence[bytes]],
) -> Iterator[tuple[Key, np.ndarray]]:
    """Yield each requested node's right-child sums for its feature subset, then its total.

    ``trees`` maps a tree index to its levels and requested nodes. Nodes in ``in_full`` get a sum
    for every candidate split. Only sampled rows in the requested nodes are aggregated, and only
    over the terms they contain: the side without a term is derived by subtracting from the total.
    """
    candidates = growth.candidates
    sample_counts = np.searchsorted(
        growth.chances, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    sample_threshold = int(np.count_nonzero(sample_counts == 0))
    used_columns = sorted({0, *candidates.columns.tolist()})
    widths = [*candidates.widths, candidates.n_terms]
    tree_states = []
    for tree, (levels, nodes) in trees.items():
        router = _TreeRouter(candidates, levels)
        slots = np.full(router.size, -1)
        slots[nodes] = range(len(nodes))
        tree_states.append(
            (tree, router, slots, [np.zeros((len(nodes), n), complex) for n in widths])
        )

    for block in map(_PackedBlock, blocks):
        labels = np.rint(block.labels / growth.unit) * growth.unit
        for tree, router, slots, (*code_hists, term_hist) in tree_states:
            hashes = block.lots(tree)
            row_idx, row_slots = router.arrivals(
                block, hashes >= sample_threshold, slots
            )
            row_stats = np.ones(len(row_idx), complex)
            row_stats.imag = _take(labels, row_idx)
            if sample_counts[-1] > 1:
                row_stats *= _take(sample_counts, _take(hashes, row_idx))
            for column in used_columns:
                sums = code_hists[column]
                codes = block.codes[column]
                np.add.at(
                    sums.ravel(),
                    row_slots * sums.shape[1] + _take(codes, row_idx),
                    row_stats,
                )
            if len(block.holders):
                positions = _take(block.seats(row_idx), block.holders)
                posting_idx = np.flatnonzero(positions >= 0)
                positions = _take(positions, posting_idx)
                terms = block.terms.repeat(
                    np.diff(posting_idx.searchsorted(block.starts))
                )
                flat_idx = _take(row_slots, positions) * candidates.n_terms + terms
                np.add.at(term_hist.ravel(), flat_idx, _take(row_stats, positions))

    for tree, _, _, (*code_hists, term_hist) in tree_states:
        totals = np.zeros((len(term_hist), len(candidates.features) + 1), complex)
        totals[:, len(candidates.columns) : -1] = term_hist
        totals[:, -1] = code_hists[0].sum(axis=1)
        start = 0
        for edges, (column, stride) in zip(candidates.cuts, candidates.places):
            bin_sums = (
                code_hists[column]
                .reshape(len(totals), -1, len(edges) + 1, stride)
                .sum((1, 3))
            )
            totals[:, start : start + len(edges)] = bin_sums[:, :0:-1].cumsum(axis=1)[
                :, ::-1
            ]
            start += len(edges)
        for node, sums in zip(trees[tree][1], totals):
            if not sums[-1]:
                continue
            if (tree, node) not in in_full:
                sums = sums[np.append(growth.offered(tree, node), -1)]
            yield (tree, node), sums


def best_splits(
    growth: Growth,
    parents: Mapping[Key, tuple[int, np.ndarray]],
    kept: Container[Key],
    summed: tuple[Key, np.ndarray],
) -> Iterator[tuple]:
    """Yield the tree, node, node total, best split and, for split nodes in ``kept``, all sums.

    ``parents`` maps some nodes to their sibling and their parent's sums. The sibling is scored too,
    using histogram subtraction: the parent's sums minus the node's.
    """
    (tree, node), sums = summed
    sums_by_node = {node: sums}
    if (tree, node) in parents:
        sibling, parent_sums = parents[tree, node]
        sums_by_node[sibling] = parent_sums - sums
    for node, sums in sums_by_node.items():
        candidate_idx = growth.offered(tree, node)
        node_total = complex(sums[-1])
        right_sums = (
            sums[candidate_idx]
            if len(sums) > len(growth.candidates.features)
            else sums[:-1]
        )
        split = _find_best_split(
            candidate_idx, right_sums, node_total, growth.smallest_leaf
        )
        yield tree, node, node_total, split, (
            sums if split and (tree, node) in kept else None
        )


def _find_best_split(
    candidate_idx: np.ndarray, right: np.ndarray, whole: complex, smallest_leaf: float
) -> tuple[int, float, complex] | None:
    """Return (candidate, gain, right sum) for the split that most reduces variance, if any does."""
    is_valid = np.minimum(right.real, whole.real - right.real) >= smallest_leaf
    left = whole - right[is_valid]
    right = right[is_valid]
    mean_diff = left.imag / left.real - right.imag / right.real
    gains = left.real * right.real * (mean_diff / whole.real) ** 2
    if not gains.any():
        return None
    best = gains.argmax()
    return int(candidate_idx[is_valid][best]), float(gains[best]), complex(right[best])


def relabelled(
    candidates: Candidates,
    levels: list,
    explained: np.ndarray,
    scale: float,
    blocks: Iterable[Sequence[bytes]],
) -> Iterator[tuple[bytes, ...]]:
    """Yield the blocks with labels replaced by residuals: ``scale * (label - explained[leaf])``."""
    router = _TreeRouter(candidates, levels)
    for parts in blocks:
        block = _PackedBlock(parts)
        residuals = block.labels - _take(explained, router.leaves(block))
        yield (scale * residuals).tobytes(), *parts[1:]
