"""An inverted index for exact top-k dot product search that skips most postings.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
"""

import numpy as np

from avaluo.llm.arrays import sizes_to_offsets

# Scores are rounded so that ties do not depend on floating-point summation order.
_DECIMALS = 10


class BlockMaxIndex:
    """Index of positive sparse vectors, given in COO format as ``row_ids``, ``terms``, ``weights``.

    Each term's postings are split into blocks of ``block_size`` consecutive rows, and the maximum
    weight of each block is stored. Pruning works best when adjacent rows are similar.
    """

    def __init__(
        self,
        row_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 64,
    ):
        self.blocks = int(row_ids.max(initial=0)) // block_size + 1
        term_block_ids = terms * self.blocks + row_ids // block_size
        order = np.argsort(term_block_ids, kind="stable")
        self.rows = row_ids[order]
        self.weights = weights[order]
        self.starts = sizes_to_offsets(
            np.bincount(term_block_ids, minlength=term_count * self.blocks)
        )
        self.maxima = np.zeros((term_count, self.blocks))
        np.maximum.at(self.maxima.ravel(), term_block_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows by positive dot product with a query.

        Blocks are scored in descending order of upper bound, until no bound reaches the k-th score.
        Ties are broken by lowest row id.
        """
        upper_bounds = weights @ self.maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        row_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            new_row_ids, new_scores = self._score(
                terms, weights, pending_blocks[:batch_size]
            )
            row_ids = np.append(row_ids, new_row_ids)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((row_ids, -scores))[:k]
            row_ids = row_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
            batch_size *= 4
        return row_ids, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_ids = (terms[:, None] * self.blocks + blocks).ravel()
        ends = self.starts[term_block_ids + 1]
        sizes = ends - self.starts[term_block_ids]
        cumulative_sizes = sizes.cumsum()
        postings = (ends - cumulative_sizes).repeat(sizes) + np.arange(
            cumulative_sizes[-1]
        )
        partial_scores = self.weights[postings] * weights.repeat(len(blocks)).repeat(
            sizes
        )
        scores = np.bincount(self.rows[postings], partial_scores)
        row_ids = scores.nonzero()[0]
        return row_ids, scores[row_ids].round(_DECIMALS)
