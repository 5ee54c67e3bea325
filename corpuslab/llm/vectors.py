"""Convert embeddings to matrices and compute cosine similarity in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_embedding(embedding: Column) -> Column:
    """Check that a vector is non-null, nonzero and finite, as cosine similarity requires."""
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(embedding, lambda value: value != 0), lit(False))


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack valid embeddings into a float64 matrix, zero-padding rows to ``width``.

    Each row is scaled by a power of two, which is exact, to avoid overflow or underflow on squaring.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(embeddings).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows as float32, which is precise enough for routing. Zero rows stay zero."""
    return (matrix / np.maximum(norms(matrix), 1e-30)[:, None]).astype(np.float32)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of ``left`` and ``right``."""
    return left @ right.T / np.outer(norms(left), norms(right))
