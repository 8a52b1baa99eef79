"""Vectors as rows of packed doubles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (array<double>) of rows with an id and only finite components.

    Rows that repeat an id are one vector: the smallest, if they differ. Empty vectors
    are left out.
    """
    rows = table.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A row for each vector, shorter ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out
