"""An inverted index that scores every row, for queries too long for score-bound pruning to help."""

from collections.abc import Iterator

import numpy as np

from avaluo.llm.arrays import sizes_to_offsets, offsets_to_segment_ids

# The most frequent terms dominate the cost and are faster to score with a dense matrix product.
_COMMON_TERMS = 256
_QUERY_BATCH_SIZE = 128
# Round scores so that ties do not depend on floating-point summation order.
_DECIMALS = 10


class FullScanIndex:
    """An index of sparse vectors with positive weights, built from CSR-format arrays."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        term_count: int,
    ):
        self.size = len(offsets) - 1
        doc_freqs = np.bincount(terms, minlength=term_count)
        self.starts = sizes_to_offsets(doc_freqs)
        self.common = np.sort(np.argsort(-doc_freqs, kind="stable")[:_COMMON_TERMS])
        row_ids = np.arange(self.size, dtype=np.min_scalar_type(self.size)).repeat(
            np.diff(offsets)
        )
        order = np.argsort(terms, kind="stable")
        self.rows = row_ids[order]
        self.weights = weights[order]

    def nearest(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        k: int,
        num_candidates: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top ``k`` row IDs by positive dot product, with their scores.

        Only the first ``num_candidates`` rows are considered. Ties are broken by lowest row ID.
        """
        for scores in self._products(terms, weights, offsets):
            scores = scores[:num_candidates]
            threshold = (
                np.partition(scores, -k)[-k] - 10.0**-_DECIMALS
                if k < num_candidates
                else 0
            )
            row_ids = np.flatnonzero(scores > max(threshold, 0))
            rounded_scores = scores[row_ids].round(_DECIMALS)
            top_k = np.argsort(-rounded_scores, kind="stable")[:k]
            yield row_ids[top_k], rounded_scores[top_k]

    def _postings(self, terms: np.ndarray) -> list[slice]:
        return list(
            map(slice, self.starts[terms].tolist(), self.starts[terms + 1].tolist())
        )

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        matrix = np.zeros((len(self.common), self.size))
        for term_row, postings in zip(matrix, self._postings(self.common)):
            term_row[self.rows[postings]] = self.weights[postings]
        is_common = np.isin(terms, self.common)
        query_ids = offsets_to_segment_ids(offsets)
        for batch_start in range(0, len(offsets) - 1, _QUERY_BATCH_SIZE):
            batch_offsets = offsets[batch_start : batch_start + _QUERY_BATCH_SIZE + 1]
            common_indices = batch_offsets[0] + np.flatnonzero(
                is_common[batch_offsets[0] : batch_offsets[-1]]
            )
            queries = np.zeros((len(batch_offsets) - 1, len(self.common)))
            column_indices = np.searchsorted(self.common, terms[common_indices])
            queries[query_ids[common_indices] - batch_start, column_indices] = weights[
                common_indices
            ]
            for scores, start, end in zip(
                queries @ matrix, batch_offsets, batch_offsets[1:]
            ):
                rare_indices = start + np.flatnonzero(~is_common[start:end])
                if len(rare_indices):
                    scores += self._score(terms[rare_indices], weights[rare_indices])
                yield scores

    def _score(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        postings = self._postings(terms)
        row_ids = np.concatenate([self.rows[term_slice] for term_slice in postings])
        contributions = weights.repeat(self.starts[terms + 1] - self.starts[terms])
        contributions *= np.concatenate(
            [self.weights[term_slice] for term_slice in postings]
        )
        return np.bincount(row_ids, contributions, self.size)
