"""Embedding utilities: vector validation and conversion between Arrow lists and NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, mode

VALUES_PER_BATCH = 1 << 20


def filter_valid_vectors(
    df: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    """Return the rows with a valid `vector`, and the vector dimension.

    Drops rows with a null `vec_id`, and vectors that are null, all zero, contain a null or
    non-finite component, or do not match `dimension`, which defaults to the most common length.
    """
    size = F.size("vector")
    valid_df = df.where(
        col("vec_id").isNotNull()
        & forall("vector", lambda component: F.abs(component) < math.inf)
        & exists("vector", lambda component: component != 0)
    )
    if dimension is None:
        dimension = valid_df.agg(mode(size, deterministic=True)).first()[0] or 1
    return valid_df.where(size == dimension), dimension


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(list_array), -1 if len(list_array) else 1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def paired_dot_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the dot products of the given pairs of rows.

    Unlike matrix multiplication, rounding is independent of position, so duplicates tie exactly.
    """
    products = np.empty(len(left_indices))
    batch_size = max(1, VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_indices[batch]] * right[right_indices[batch]]).sum(
            axis=1
        )
    return products
