"""Validation and normalisation of embeddings for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, isnotnull, when


def validate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``id`` with its double-precision ``vector``, or null if none is valid.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. If
    an id has several valid vectors, the lexicographically smallest is kept. Rows with a null id are
    dropped.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    return (
        embeddings.filter(isnotnull("vec_id"))
        .select(
            col("vec_id").cast("long").alias("id"),
            when(is_valid, vector).alias("vector"),
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding shorter ones to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    mask = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to a magnitude near 1, so that squaring cannot overflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
