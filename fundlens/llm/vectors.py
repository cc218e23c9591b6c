"""Vector columns: which rows are sound, and matrices from Arrow lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sound(vector: Column) -> Column:
    """Whether a vector is not null or empty and all its numbers are finite."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def equally_long(rows: DataFrame, column: str, longest: int) -> DataFrame:
    """Pad the vectors with zeros to ``longest`` numbers."""
    v = F.col(column)
    return rows.withColumn(column, F.concat(v, F.array_repeat(F.lit(0).cast(rows.schema[column].dataType.elementType), F.lit(longest) - F.size(v))))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 0))
