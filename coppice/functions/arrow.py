"""Move between Arrow list columns and numpy matrices inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Equally long lists of floats as one row each; null entries become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_columns(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Like ``to_matrix``, but with each feature's values contiguous in one row."""
    return np.ascontiguousarray(to_matrix(vectors, width).T)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut flat ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_columns(columns: np.ndarray) -> pa.ListArray:
    """The inverse of ``to_columns``."""
    width, count = columns.shape
    return to_lists(columns.T.ravel(), np.full(count, width))
