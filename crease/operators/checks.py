"""Integrity checks re-aimed as jobs that return violations.

Parquet tables enforce no primary key, NOT NULL or column width, so each
constraint is a small aggregate that reports what breaks it. A strict build
calls ``require_empty`` before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import over_width


def duplicate_keys(df: DataFrame, key_cols: list[str], count_col: str = "row_count") -> DataFrame:
    """Key values held by two or more rows; all-null keys count as one value."""
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) >= 2)


def null_counts(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, null_count) for each column, zero counts included; one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], cols, "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count"
    )


def width_violations(df: DataFrame, widths: dict[str, int], table_name: str | None = None) -> DataFrame:
    """(column_name, width, over_count) per declared column: non-null values wider than declared; one scan."""
    cols = list(widths)
    agg = df.agg(*[F.count_if(over_width(c, w)).alias(c) for c, w in widths.items()])
    long = agg.unpivot([], cols, "column_name", "over_count")
    width_of = F.create_map(*[x for c, w in widths.items() for x in (F.lit(c), F.lit(w))])
    out = long.select("column_name", width_of[F.col("column_name")].cast("int").alias("width"), "over_count")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise when a violation report has rows (used by strict builds before writing)."""
    found = violations.limit(1).count()
    if found:
        raise ValueError(f"integrity check failed: {what}")
