"""Shards that all hold the same mixture of sources.

Rows are shuffled within each source by a seeded hash, spread evenly over the interval
from 0 to 1 by their rank there, and read off in that order: every stretch of it
holds each source in proportion. Equal stretches are the shards. Where a source begins
is drawn by a hash too, so that many small sources don't meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.tables import stored

# Rows are ranked bucket by bucket, so that no task sorts a whole source.
BUCKETS = 2048


def _ranked(rows: DataFrame, groups: list[str], bucket: Column, order: list[str], rank: str, total: str) -> DataFrame:
    """Number the rows of each group from 0, by bucket and then ``order``; ``rows`` must be a stored table."""
    rows = rows.withColumn("bucket", bucket.cast("int"))
    sizes = rows.groupBy(*groups, "bucket").agg(F.count("*").alias("in_bucket"))
    group = Window.partitionBy(*groups)  # at most BUCKETS rows for each group
    offsets = stored(sizes.select(
        *groups, "bucket",
        (F.sum("in_bucket").over(group.orderBy("bucket")) - F.col("in_bucket")).alias("offset"),
        F.sum("in_bucket").over(group).alias(total),
    ), "offsets")
    place = F.row_number().over(Window.partitionBy(*groups, "bucket").orderBy(*order)) - 1
    return (rows.withColumn("place", place).join(offsets, [*groups, "bucket"])
            .withColumn(rank, F.col("place") + F.col("offset")).drop("bucket", "place", "offset"))


def interleave(docs: DataFrame, shards: int, source: str = "source", doc_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """Give every row a ``shard`` (0 to shards - 1) and a ``slot`` in it (from 0, without gaps).

    Shards differ by at most one row, and each holds its share of every source to
    within about one row. A null source is a source of its own. Which rows meet
    depends on the seed and the ids; repeated ids are told apart by the order in
    which they are stored. All columns of ``docs`` stay, except that columns named
    like the added ones are replaced; leave out wide columns that the result
    doesn't need, as rows are shuffled twice.
    """
    # Under these names columns of the input cannot clash with those of the work.
    held = {c: f"kept {i}" for i, c in enumerate(docs.columns) if c not in ("shard", "slot")}
    rows = stored(docs.select(
        *[F.col(f"`{c}`").alias(name) for c, name in held.items()],
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("_key"),
        F.monotonically_increasing_id().alias("_row"),
    ), "rows")
    shuffled = _ranked(rows, ["_source"], F.pmod(F.shiftright("_key", 32), F.lit(BUCKETS)), ["_key", "_row"], "_rank", "_of")
    begin = F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(1 << 32)) / float(1 << 32)
    spread = stored(shuffled.withColumn("_at", (F.col("_rank") + begin) / F.col("_of")), "spread")
    placed = _ranked(spread.withColumn("_all", F.lit(0)), ["_all"], F.floor(F.col("_at") * BUCKETS), ["_at", "_source"], "_place", "_rows")
    shard = F.expr(f"_place * {shards} div _rows")
    first = F.expr(f"(shard * _rows + {shards - 1}) div {shards}")
    kept = [F.col(f"`{name}`").alias(c) for c, name in held.items()]
    return placed.withColumn("shard", shard).select(*kept, F.col("shard").cast("int").alias("shard"), (F.col("_place") - first).alias("slot"))
