"""Surrogate keys: dense ids, dimensions built from names, the dimension sync and lookups.

Dense ids never pass through one task. Rows are spread over hash buckets of
their ordering columns, numbered inside each bucket by a window, and shifted by
the running size of the buckets before them. The bucket-size table has one row
per bucket, so it is the only thing broadcast and its size is fixed by the
bucket count. Ids depend only on the data, so a rerun gives every row the same
number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import name_key

_BUCKET = "_id_bucket"
_HASH = "_id_hash"
_POS = "_id_pos"
_OFFSET = "_id_offset"

# Hash buckets used to number rows. The count is fixed rather than taken from
# the session, so ids do not change with cluster size or partition settings.
# Each bucket is numbered by one window task, so the count bounds the rows per
# task: dimension members are few, fact rows are the whole feed.
MEMBER_ID_BUCKETS = 1024
ROW_ID_BUCKETS = 65536
# Keys over which rows without a name are dealt in a join.
SPREAD = 64


def dense_ids(
    df: DataFrame,
    id_col: str,
    order_cols: list[str],
    start: int | Column = 0,
    buckets: int | None = None,
    id_type: str = "int",
    together: list[Column] | None = None,
    size: str | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1`` .. ``start + n``.

    Rows equal in ``order_cols`` must be copies of each other. Which row gets
    which number is decided by a hash of ``order_cols`` and then their values,
    so it is stable across reruns and independent of how the input is split
    (for a given ``buckets``). Rows are shuffled and sorted once; bucket sizes come
    from ``order_cols`` alone.

    Rows equal in ``together``, made of ``order_cols``, share a bucket and are numbered in
    order. Neighbours that resemble each other then stay so, and compress well when
    they are shuffled and stored.

    With ``size``, a column, each row stands for so many ids and gets the first of them.
    """
    n = buckets or MEMBER_ID_BUCKETS
    hashed = df.withColumn(_HASH, F.xxhash64(*(together or [F.col(c) for c in order_cols])))
    keyed = hashed.withColumn(_BUCKET, F.pmod(F.col(_HASH), F.lit(n)))

    # Rows are ordered by their 64-bit hash first: the sort then compares one
    # long for almost every pair, and the columns only break hash ties.
    within = Window.partitionBy(_BUCKET).orderBy(F.col(_HASH), *[F.col(c).asc_nulls_first() for c in order_cols])
    position = F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size) + 1 if size else F.row_number().over(within)
    numbered = keyed.withColumn(_POS, position.cast("long"))

    # One row per bucket: its first id is the total size of the buckets before it.
    sizes = keyed.groupBy(_BUCKET).agg((F.sum(size) if size else F.count("*")).alias("_size"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BUCKET, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias(_OFFSET))

    start_col = start if isinstance(start, Column) else F.lit(start)
    # Null-safe equality keeps the optimizer from inferring a not-null filter on
    # one branch only, so both branches keep sharing one exchange of ``keyed``.
    offsets = offsets.withColumnRenamed(_BUCKET, "_offset_bucket")
    out = numbered.join(F.broadcast(offsets), numbered[_BUCKET].eqNullSafe(offsets["_offset_bucket"])).withColumn(
        id_col, (start_col.cast("long") + F.col(_OFFSET) + F.col(_POS)).cast(id_type)
    )
    return out.drop(_BUCKET, _HASH, _POS, _OFFSET, "_offset_bucket")


def build_dimension(
    candidates: DataFrame,
    value_cols: list[str],
    id_col: str,
    start: int | Column = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Dimension of distinct members of ``candidates`` with dense ids.

    Values equal under the name key (case folded, trailing spaces removed) in
    every part form one member, shown by the smallest spelling of each part.
    Null equals null. Returns ``id_col`` followed by ``value_cols``.
    """
    keys = [f"_key{i}" for i in range(len(value_cols))]
    spellings = candidates.select(*value_cols).distinct()
    grouped = spellings.groupBy(*[name_key(c).alias(k) for c, k in zip(value_cols, keys)]).agg(
        *[F.min_by(c, c).alias(c) for c in value_cols]
    )
    return dense_ids(grouped, id_col, keys, start=start, buckets=buckets).select(id_col, *value_cols)


def distinct_names(df: DataFrame, name_cols: list[str], out_col: str) -> DataFrame:
    """Distinct non-null values over several columns under the name key, shown by the smallest spelling.

    One scan: the columns are exploded into one and reduced to distinct
    spellings (a hash aggregation, partial before the shuffle), and only those
    are grouped by key to pick the smallest. Taking ``min`` of a string over
    every row would force a sort-based aggregation of the whole input.
    """
    exploded = df.select(F.explode(F.array(*[F.col(c) for c in name_cols])).alias(out_col)).where(
        F.col(out_col).isNotNull()
    )
    return smallest_spelling(exploded, [], out_col).select(out_col)


def smallest_spelling(df: DataFrame, group_cols: list[str], name_col: str, key_col: str = "_key") -> DataFrame:
    """Per (group columns, name key of ``name_col``): the smallest spelling of ``name_col``.

    Distinct spellings are found first with a hash aggregation, so the string
    minimum (which Spark can only aggregate by sorting) runs on the distinct
    spellings rather than on every row. ``min_by(x, x)`` equals ``min(x)``; it
    is used because the optimizer drops a distinct step below a plain ``min``,
    which ignores duplicates anyway, and would then sort every row.
    """
    distinct = df.select(*group_cols, name_col).distinct()
    return distinct.groupBy(*group_cols, name_key(name_col).alias(key_col)).agg(
        F.min_by(name_col, name_col).alias(name_col)
    )


def sync_dimension(
    dim: DataFrame,
    names: DataFrame,
    id_col: str,
    name_col: str,
    fullname_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """New members for ``dim``: names whose key is neither in ``dim`` nor ``NA``.

    ``names`` has one column ``name_col``. New members get ids after the current
    maximum, dense. Returns only the new rows (same columns as ``dim``); running
    the sync again after appending them returns nothing.
    """
    members = names.groupBy(name_key(name_col).alias("_key")).agg(F.min(name_col).alias(name_col))
    existing = dim.select(name_key(name_col).alias("_key"))
    new = members.join(existing, "_key", "left_anti").where(F.col("_key") != F.lit("na"))
    start = dim.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    new = dense_ids(new, id_col, ["_key"], start=start, buckets=buckets)
    cols = [F.col(id_col), F.col(name_col)]
    if fullname_col:
        cols.append(F.col(name_col).alias(fullname_col))
    return new.select(*cols)


def new_members(stored: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``members`` whose name keys are not in ``stored``, with ids after its greatest.

    Both are dimensions of the same columns, the id first; names must not be null.
    """
    id_col, *names = stored.columns
    keys = {f"_key{i}": name_key(c) for i, c in enumerate(names) if c != "player_fullname"}
    known = stored.select(*[key.alias(k) for k, key in keys.items()])
    new = members.drop(id_col).withColumns(keys).join(known, list(keys), "left_anti")
    start = stored.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return dense_ids(new, id_col, list(keys), start=start).select(*stored.columns)


def resolve_names(
    df: DataFrame,
    dim: DataFrame,
    dim_id: str,
    dim_keys: list[Column],
    roles: dict[str, list[Column]],
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``dim`` once per role and add the resolved id columns.

    ``roles`` maps each output id column to the fact-side key expressions,
    compared with ``dim_keys`` by equality (a null never matches). Rows are
    never dropped or repeated, as member keys are unique. Each role is its own
    equi-join; the optimizer broadcasts the dimension once it has measured it as
    small, and reuses that broadcast across roles.

    In roles that most rows leave empty, missing names (null or ``NA``) would all be
    shuffled to one task. With ``spread_by``, columns that tell rows apart, they are dealt
    over ``SPREAD`` keys, and a member called NA is repeated for each.
    """
    if spread_by:
        missing = F.coalesce(dim_keys[0] == "na", F.lit(False))
        every = F.explode(F.when(missing, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0))))
        dim = dim.select("*", every.alias("_spread"))
        dim_keys = [*dim_keys, F.col("_spread")]
        dealt = F.pmod(F.xxhash64(*spread_by), F.lit(SPREAD)).cast("int")
        roles = {out: [*keys, F.when(keys[0].isNull() | (keys[0] == "na"), dealt).otherwise(0)] for out, keys in roles.items()}
    for out_col, fact_keys in roles.items():
        fk = [f"_fk_{out_col}_{i}" for i in range(len(fact_keys))]
        dk = [f"_dk_{out_col}_{i}" for i in range(len(dim_keys))]
        left = df.select("*", *[e.alias(n) for e, n in zip(fact_keys, fk)])
        right = dim.select(*[e.alias(n) for e, n in zip(dim_keys, dk)], F.col(dim_id).alias(out_col))
        cond = [left[a] == right[b] for a, b in zip(fk, dk)]
        df = left.join(right, cond, "left").drop(*fk, *dk)
    return df
