"""Realigning match lines shifted by commas inside the venue.

A venue written as ``"Ground, Quarter, City"`` is split at its commas by the raw
load, so every later field moves right and the surplus lands in the last field.
The repair moves the fields back, one place per step, for as long as the probe
column (``result_margin`` after the steps so far) holds text that is neither
missing, ``NA`` nor a number, at most ``max_shift`` times.

Each step only reads its own row, so the steps collapse into one projection:

* the shift depth ``k`` is the position of the first probe that stops the
  repair among the raw ``result_margin``, ``target_runs`` ... (``max_shift`` when
  none does);
* with ``t`` = the movable fields followed by the comma-separated pieces of the
  last field, the venue is ``t[0..k]`` joined by commas, field ``i`` of the
  movable block is ``t[i + k]`` (empty text past the end), and the last field is
  what remains of it.

This is a single narrow projection: no recursion, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import is_na, is_numeric
from crease.sources.schemas import MAX_SHIFT, MOVABLE_FIELDS, SHIFT_PROBES


def stops_repair(c: Column) -> Column:
    """A probe value that ends the repair: missing, ``NA`` or numeric."""
    return c.isNull() | F.coalesce(is_na(c), F.lit(False)) | F.coalesce(is_numeric(c), F.lit(False))


def shift_depth(probes: list[str] = SHIFT_PROBES, max_shift: int = MAX_SHIFT) -> Column:
    """Depth of the shift: index of the first probe that stops the repair, else ``max_shift``."""
    depth = None
    for k, name in enumerate(probes[:max_shift]):
        cond = stops_repair(F.col(name))
        depth = F.when(cond, F.lit(k)) if depth is None else depth.when(cond, F.lit(k))
    return depth.otherwise(F.lit(max_shift))


def repair_shift(
    df: DataFrame,
    movable: list[str] = MOVABLE_FIELDS,
    absorb_col: str = "umpire2",
    probes: list[str] = SHIFT_PROBES,
    max_shift: int = MAX_SHIFT,
    depth_col: str = "depth",
) -> DataFrame:
    """Add ``depth`` and rewrite the movable fields and ``absorb_col`` of every row.

    Fields before the movable block never move; nothing is trimmed and quotes
    stay. Other columns pass through.
    """
    n = len(movable)
    tokens = F.concat(
        F.array(*[F.col(c) for c in movable]),
        F.coalesce(F.split(F.col(absorb_col), ",", -1), F.array(F.lit(None).cast("string"))),
    )
    staged = df.withColumn(depth_col, shift_depth(probes, max_shift)).withColumn("_tokens", tokens)

    k = F.col(depth_col)
    t = F.col("_tokens")
    padded = F.concat(t, F.array_repeat(F.lit(""), max_shift + 1))

    venue = None
    for depth in range(max_shift + 1):
        parts = [F.get(t, j) for j in range(depth + 1)]
        joined = parts[0] if depth == 0 else F.concat_ws(",", *parts)
        any_null = None
        for p in parts:
            any_null = p.isNull() if any_null is None else (any_null | p.isNull())
        value = F.when(any_null, F.lit(None).cast("string")).otherwise(joined)
        venue = F.when(k == depth, value) if venue is None else venue.when(k == depth, value)

    moved = {movable[0]: venue}
    for i in range(1, n):
        moved[movable[i]] = F.get(padded, k + F.lit(i))
    remaining = F.greatest(F.size(t) - F.lit(n) - k, F.lit(0))
    moved[absorb_col] = F.when(k == 0, F.col(absorb_col)).otherwise(
        F.array_join(F.slice(t, k + F.lit(n + 1), remaining), ",")
    )

    out_cols = [moved[c].alias(c) if c in moved else F.col(c) for c in staged.columns if c != "_tokens"]
    return staged.select(*out_cols)


def keep_latest(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (compared left to right).

    Null keys form one group. The winner is taken whole. Implemented as a
    ``max`` over a struct, which Spark aggregates partially before the shuffle,
    so a key holding a large share of the rows is reduced map-side instead of
    landing whole in one task.
    """
    rest = [c for c in df.columns if c not in key_cols and c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in order_cols + rest])).alias("_best")
    picked = df.groupBy(*key_cols).agg(best)
    return picked.select(*key_cols, *[F.col(f"_best.{c}").alias(c) for c in order_cols + rest]).select(*df.columns)
