"""The feed as it stands today: one row per ball, and every match record with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from crease.functions import strict_date, to_int
from crease.plans.cleaning import clean_deliveries
from crease.sources.schemas import DELIVERY_FIELDS, MATCH_FIELDS

BALL_KEY = ["match_id", "inning", "over_no", "ball"]
VERSION_FIELDS = [c for c in MATCH_FIELDS if c != "id"]


def ball_lines(raw_deliveries: DataFrame) -> DataFrame:
    """Every landed line with a whole ball key, typed, those of one match in one task; headers among the data are left out.

    This is the only shuffle that balls need, as all that follows works within matches.
    Lines of a match land next to each other and repeat most names, so they compress well.
    """
    return clean_deliveries(raw_deliveries, also=("source_file", "line_no", "landed_at")).dropna(subset=BALL_KEY).repartition("match_id")


def matches_with_balls(raw_deliveries: DataFrame) -> DataFrame:
    """match_id of every match that has a ball."""
    return clean_deliveries(raw_deliveries).dropna(subset=BALL_KEY).select("match_id").distinct()


def versions_in_time() -> WindowSpec:
    """The lines of each ball in the order in which they replace each other; copies of a line are neighbours."""
    return Window.partitionBy(*BALL_KEY).orderBy("landed_at", "source_file", "line_no")


def current_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """One clean row per ball: the latest landed, then that of the greatest file and line.

    ``versions`` counts the landed lines of the ball, copies once.
    """
    rest = [c for c in DELIVERY_FIELDS if c not in BALL_KEY]
    places = {"versions": F.dense_rank().over(versions_in_time()).cast("long"), "later": F.lead("match_id").over(versions_in_time())}
    return ball_lines(raw_deliveries).withColumns(places).where(F.col("later").isNull()).select(*BALL_KEY, *rest, "source_file", "line_no", "versions")


def match_history(repaired: DataFrame) -> DataFrame:
    """Every version of each match record, by raw id text, with the period in which it was valid.

    Of lines landed at the same time the most shifted counts, then that of the
    greatest file and line. A line that repeats the version before it makes no new one.
    """
    fields = F.struct(*VERSION_FIELDS)
    landed = repaired.where(F.col("id").isNotNull()).groupBy("id", "landed_at").agg(
        F.max(F.struct("depth", "source_file", "line_no", fields.alias("fields"))).alias("line")
    ).select("id", "landed_at", "line.fields")
    in_time = Window.partitionBy("id").orderBy("landed_at")
    changes = landed.withColumn("before", F.lag("fields").over(in_time)).where(~F.col("before").eqNullSafe(F.col("fields")))
    return changes.select(
        "id", F.row_number().over(in_time).alias("version"), F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"), "fields.*",
    )


def match_dates(history: DataFrame) -> DataFrame:
    """match_id, match_date: the earliest date that current records give for each typed id."""
    current = history.where(F.col("valid_to").isNull()).select(to_int("id").alias("match_id"), strict_date("match_date").alias("match_date"))
    return current.dropna().groupBy("match_id").agg(F.min("match_date").alias("match_date"))
