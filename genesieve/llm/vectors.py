"""Which rows of a table of embeddings can be computed with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that are not null and have only finite components.

    All have one length: the most common one, the greater of two equally common. Vectors of another length are left
    out, and so are empty ones. Other columns are ignored."""
    kind = vectors.schema["embedding"].dataType.elementType.typeName()
    kind = kind if kind in ("float", "double") else "double"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>").alias("embedding"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == F.lit(usual["length"] if usual else 0))


def as_matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Lists of one length, none of them null, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(dtype, copy=False)
