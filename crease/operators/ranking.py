"""Top-k reports over marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, per: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` overall, or within each ``per`` group, with a 1-based rank.

    Overall, Spark keeps the best ``k`` of each partition before merging
    (TakeOrderedAndProject), so only ``k`` rows per task move. Per group, the
    row-number filter becomes a group limit applied before and after the shuffle.
    """
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
