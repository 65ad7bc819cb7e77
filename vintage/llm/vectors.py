"""Vector columns: which vectors take part, and their rows as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components must stay below this, so that products and their sums fit 64 bits.
LARGEST = 2.0 ** 28


def finite(vector: Column, scale: float = 1.0) -> Column:
    """Whether a vector has components, none of them null, non-finite or too large."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def of_usual_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector is as long as most are, the shorter on a tie, and that length."""
    lengths = rows.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("rows"))
    usual = lengths.orderBy(F.desc("rows"), "length").first()
    length = usual["length"] if usual else 0
    return rows.filter(F.size(vector) == length), length


def whole_numbers(column: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """The vectors times ``scale``, rounded down, as one matrix with a row for each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(len(column), -1)
