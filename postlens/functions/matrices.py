"""Vector and matrix operations on Arrow batches."""

import numpy as np
import pyarrow as pa

# Number of vectors to gather at a time, small enough to fit in the CPU cache.
_GATHER_ROWS = 1024
_MAX_PRODUCTS_PER_BATCH = 2_000_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, pa.array(matrix.ravel())
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, leaving zero rows unchanged."""
    matrix = np.asarray(matrix, dtype=np.float64)
    norms = np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(norms > 0, norms, 1.0)


def cosines(matrix: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of each row to a small set of unit vectors; zero rows score 0.

    Floating-point rounding in a matrix product depends on the batch shape. Results are compared for
    exact equality when they are merged, so each row is reduced independently.
    """
    normalised = unit_rows(matrix)
    similarities = np.zeros((len(normalised), len(directions)))
    for col_index, direction in enumerate(directions):
        similarities[:, col_index] += (normalised * direction).sum(axis=1)
    return similarities


def row_slices(num_rows: int, num_cols: int) -> list[slice]:
    """Split the rows of a matrix product into slices small enough to compute in a single batch."""
    batch_size = max(_MAX_PRODUCTS_PER_BATCH // max(num_cols, 1), 1)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def segment_sums(
    matrix: np.ndarray,
    row_indices: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Split `row_indices` into consecutive segments of the given lengths, and sum `matrix[segment]` for each."""
    starts = np.cumsum(lengths) - lengths
    sums = np.zeros((len(lengths), matrix.shape[1]))
    for length in np.unique(lengths[lengths > 0]):
        segment_ids = np.flatnonzero(lengths == length)
        batch_size = max(_GATHER_ROWS // length, 1)
        for batch_start in range(0, len(segment_ids), batch_size):
            batch_ids = segment_ids[batch_start : batch_start + batch_size]
            for offset in range(0, length, _GATHER_ROWS):
                positions = starts[batch_ids, None] + np.arange(
                    offset, min(offset + _GATHER_ROWS, length)
                )
                gathered = matrix[row_indices[positions]]
                if weights is None:
                    sums[batch_ids] += gathered.sum(axis=1)
                else:
                    sums[batch_ids] += np.matmul(
                        weights[positions][:, None, :], gathered
                    )[:, 0]
    return sums
