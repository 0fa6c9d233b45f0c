"""Embedding vectors on a grid of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def on_grid(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, x): each component times ``scale``, rounded down, as a long.

    Vectors that are null or empty or hold null or non-finite components are
    left out.
    """
    v = F.col(vector_col)
    fine = F.forall(v, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size(v) > 0)
    return vectors.where(fine).select(
        F.col(id_col).alias("id"), F.transform(v, lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def usual_length(grid: DataFrame) -> int:
    """The length most vectors have (the shorter one on a tie); 0 for an empty table."""
    most = grid.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return most["n"] if most else 0


def rows_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The lists of a column, all of one length, as rows of an array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
