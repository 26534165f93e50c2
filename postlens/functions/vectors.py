"""Operations on columns that hold one vector per row."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    col,
    size,
    zip_with,
)

from postlens.functions.matrices import to_list_array, to_matrix

# Maps a matrix with one vector per row to a matrix with the same number of rows.
RowTransform = Callable[[np.ndarray], np.ndarray]


def map_vectors(vector: Column | str, transform: RowTransform) -> Column:
    """Apply a NumPy function to a column of equal-length vectors, one Arrow batch at a time."""

    @arrow_udf("array<double>")
    def map_rows(vectors: pa.Array) -> pa.Array:
        return to_list_array(transform(to_matrix(vectors)))

    return map_rows(vector)


def is_nonzero(vector: Column | str) -> Column:
    """Check whether a vector has at least one nonzero element."""
    return (array_min(vector) < 0) | (array_max(vector) > 0)


def sum_vectors(vectors: str) -> Column:
    """Compute the element-wise sum of a non-empty array of vectors."""
    rest = F.slice(vectors, 2, size(vectors))
    return aggregate(
        rest,
        col(vectors)[0],
        lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b),
    )
