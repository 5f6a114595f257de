"""Array conversion and grouping helpers shared by the kernels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix, with NaN for null."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, offsets = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, offsets[1:]))
