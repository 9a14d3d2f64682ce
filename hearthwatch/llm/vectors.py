"""What the embedding operators share: usable vectors, and packing them for numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null, not zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the first division keeps huge and tiny values in range."""
    rows = rows / np.abs(rows).max(axis=-1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=-1, keepdims=True))


def whole_units(df: DataFrame, vector: str, per_one: int = 256) -> DataFrame:
    """Rows whose ``vector`` has only finite components (zeros are fine), each turned into whole units, ``per_one`` to 1, rounded down."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(vector, lambda x: F.floor(x.cast("double") * per_one).cast("long"))
    return df.where(F.col(vector).isNotNull() & finite).withColumn(vector, units)
