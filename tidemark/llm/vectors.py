"""Helpers for columns that hold one vector per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    broken = F.exists(F.col(vector).cast("array<double>"), lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.col(vector).isNotNull() & ~broken


def whole_numbers(vectors: DataFrame, vec_id: str, vector: str, scale: int, offset: int = 0) -> DataFrame:
    """``vec_id`` and ``vector`` with each component c as floor(scale * c) + offset, without incomplete vectors."""
    scaled = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return vectors.where(complete(vector)).select(F.col(vec_id).alias("vec_id"), scaled.alias("vector"))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 0), dtype=np.int64)
