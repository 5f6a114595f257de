"""Gram matrices and co-moments, computed with matrix products and emitted once per task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from avaluo.kernels.arrays import as_matrix, positions_by_value

GRAM_SCHEMA = "fold int, i bigint, j bigint, product double"
MATRIX_SCHEMA = "n_rows bigint, numbers binary"
COMOMENT_SCHEMA = (
    "i bigint, j bigint, n double, mean_i double, mean_j double, squares_i double, "
    "squares_j double, products double, low_i double, low_j double, high_i double, high_j double"
)


def gram_entries(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero upper-triangular entries of the Gram matrix Z'Z for each ``fold``.

    A row of Z is its ``dense`` features followed by indicators, which are 1 at its ``hot`` indices.
    """
    grams: dict[int, np.ndarray] = {}
    for batch in batches:
        for fold, row_idx in positions_by_value(batch["fold"].to_numpy()):
            if fold not in grams:
                grams[fold] = np.zeros((size, size))
            _accumulate_gram(grams[fold], batch.take(row_idx))
    for fold, gram in grams.items():
        i, j = np.nonzero(np.triu(gram))
        folds = np.full(len(i), fold, np.int32)
        yield pa.record_batch({"fold": folds, "i": i, "j": j, "product": gram[i, j]})


def _accumulate_gram(gram: np.ndarray, batch: pa.RecordBatch) -> None:
    dense = as_matrix(batch["dense"])
    n_dense = dense.shape[1]
    gram[:n_dense, :n_dense] += dense.T @ dense

    row_idx = batch["hot"].value_parent_indices().to_numpy()
    col_idx = batch["hot"].flatten().to_numpy() + n_dense
    for column in range(n_dense):
        gram[column] += np.bincount(col_idx, dense[row_idx, column], len(gram))
    # Column indices are sorted within a row, so pairing them at each lag fills the upper triangle.
    for lag in range(np.bincount(row_idx).max(initial=0)):
        same_row = np.flatnonzero(row_idx[lag:] == row_idx[: len(row_idx) - lag])
        np.add.at(gram, (col_idx[same_row], col_idx[same_row + lag]), 1.0)


def packed_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each non-empty batch of doubles into one row holding its LZ4-compressed columns."""
    for batch in filter(len, batches):
        columns = np.stack([column.to_numpy() for column in batch.columns])
        compressed = pa.compress(columns.tobytes(), "lz4", asbytes=True)
        yield pa.record_batch({"n_rows": [len(batch)], "numbers": [compressed]})


def inverse_error_gram(
    residual: np.ndarray, floor: float, matrices: Iterable[tuple[int, bytes]]
) -> Iterator[np.ndarray]:
    """Yield Z'WZ of ``packed_matrices``, weighting each row z by 1 / max(|z . residual|, floor)."""
    gram = np.zeros((len(residual), len(residual)))
    for n_rows, compressed in matrices:
        buffer = pa.decompress(compressed, n_rows * residual.nbytes, "lz4")
        columns = np.frombuffer(buffer).reshape(-1, n_rows)
        gram += (columns / np.maximum(np.abs(residual @ columns), floor)) @ columns.T
    yield gram


def pairwise_comoments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield pairwise-complete counts, means, centred sums and ranges of the ``numbers`` columns.

    In the matrices below, entry (i, j) describes column i over the rows where j is also non-null.
    """
    n, mean, squares, products = np.zeros((4, width, width))
    low = np.full((width, width), np.inf)
    high = np.full((width, width), -np.inf)
    for batch in batches:
        values = as_matrix(batch["numbers"])
        not_null = ~np.isnan(values)
        batch_mean = np.nansum(values, axis=0) / not_null.sum(axis=0).clip(min=1)
        centred = np.where(not_null, values - batch_mean, 0.0)
        mask = not_null.astype(float)

        n_batch = mask.T @ mask
        offset = centred.T @ mask / n_batch.clip(min=1)
        # Merge the batch into the running totals with the update of Chan, Golub and LeVeque (1983).
        delta = batch_mean[:, None] + offset - mean
        weight = n_batch / (n + n_batch).clip(min=1)
        squares += (centred**2).T @ mask - n_batch * offset**2 + n * weight * delta**2
        products += (
            centred.T @ centred
            - n_batch * offset * offset.T
            + n * weight * delta * delta.T
        )
        mean += weight * delta
        n += n_batch
        for j in range(width):
            paired = values[not_null[:, j]]
            low[:, j] = np.fmin(low[:, j], np.fmin.reduce(paired, initial=np.inf))
            high[:, j] = np.fmax(high[:, j], np.fmax.reduce(paired, initial=-np.inf))

    i, j = np.triu_indices(width)
    entries = {"i": i, "j": j, "n": n[i, j], "mean_i": mean[i, j], "mean_j": mean[j, i]}
    entries |= {
        "squares_i": squares[i, j],
        "squares_j": squares[j, i],
        "products": products[i, j],
    }
    entries |= {
        "low_i": low[i, j],
        "low_j": low[j, i],
        "high_i": high[i, j],
        "high_j": high[j, i],
    }
    yield pa.record_batch(entries)
