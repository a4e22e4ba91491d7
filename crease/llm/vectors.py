"""Embedding vectors as whole numbers, the common input of the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(table: DataFrame, vector: str, most: int, scale: int = SCALE) -> DataFrame:
    """Replace each component c of the ``vector`` column by floor(scale * c), as array<long>.

    Rows whose vector is null or empty, or holds null, NaN, infinite or oversized
    components (``most`` or more after scaling), are left out. So are vectors of another
    length than most rows have (of equally common lengths the greater one counts).
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    fits = F.forall(scaled, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < most))
    usable = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(fits)
    sizes = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    if sizes:
        usable = usable.where(F.size(vector) == sizes[0]["size"])
    return usable.withColumn(vector, F.transform(scaled, lambda c: F.floor(c)))


def as_matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists all have the same length."""
    return column.flatten().to_numpy().reshape(len(column), -1)
