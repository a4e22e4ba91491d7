"""Data-quality reports: keys, required columns, declared widths and failed casts.

Each report is one scan with conditional counts, unpivoted to one row per
column. Clean tables keep failed values as null; these reports say how many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import is_na_or_null, season_from_label, sentinel_decimal, sentinel_int, strict_date, to_int
from crease.operators import duplicate_keys, null_counts, width_violations
from crease.plans.cleaning import clean_matches
from crease.sources.schemas import (
    CLEAN_DELIVERY_WIDTHS,
    DELIVERY_INT_FIELDS,
    DELIVERY_WIDTHS,
    FACT_MATCH_WIDTHS,
    MATCH_WIDTHS,
)


def match_key_violations(matches_clean: DataFrame) -> DataFrame:
    """match_id, row_count for ids held by two or more clean match rows (null ids are one value)."""
    return duplicate_keys(matches_clean, ["id"]).select(F.col("id").alias("match_id"), "row_count")


def judged_matches(latest: DataFrame) -> DataFrame:
    """Clean match rows with ``raw_id`` and ``status``: "loaded", or the first rule of a strict load that the row breaks."""
    raw_date = F.col("match_date").alias("raw_date")
    rows = clean_matches(latest, also=(F.col("id").alias("raw_id"), raw_date))
    # Rows without an id are spread by their text, as they may be many.
    same_id = Window.partitionBy("id", F.when(F.col("id").isNull(), F.col("raw_id")))
    status = (
        F.when(F.col("id").isNull(), "id missing").when(F.count("*").over(same_id) > 1, "id repeated")
        .when(F.col("match_date").isNull() & F.col("raw_date").isNotNull(), "date unreadable").otherwise("loaded")
    )
    return rows.withColumn("status", status).drop("raw_date")


def required_nulls(matches_clean: DataFrame, teams: DataFrame, venues: DataFrame, players: DataFrame, umpires: DataFrame) -> DataFrame:
    """Null counts of the columns the warehouse declares required."""
    return (
        null_counts(matches_clean, "matches_clean", ["id"])
        .unionByName(null_counts(teams, "dim_teams", ["team_name"]))
        .unionByName(null_counts(venues, "dim_venues", ["venue_name", "city"]))
        .unionByName(null_counts(players, "dim_players", ["player_name", "player_fullname"]))
        .unionByName(null_counts(umpires, "dim_umpires", ["umpire_name"]))
    )


def match_widths(raw_matches: DataFrame) -> DataFrame:
    """Raw match values wider than the declared field widths, per column."""
    return width_violations(raw_matches, MATCH_WIDTHS)


def ball_widths(raw_deliveries: DataFrame, deliveries_clean: DataFrame) -> DataFrame:
    """Raw and clean delivery values wider than their declared widths, per table and column."""
    return width_violations(raw_deliveries, DELIVERY_WIDTHS, "bronze_deliveries").unionByName(
        width_violations(deliveries_clean, CLEAN_DELIVERY_WIDTHS, "deliveries_clean")
    )


def all_widths(raw_matches: DataFrame, raw_deliveries: DataFrame, deliveries_clean: DataFrame, fact_matches: DataFrame) -> DataFrame:
    """Every declared width check in one report: raw loads, and later tables narrower than their source."""
    return (
        width_violations(raw_matches, MATCH_WIDTHS, "bronze_matches")
        .unionByName(width_violations(raw_deliveries, DELIVERY_WIDTHS, "bronze_deliveries"))
        .unionByName(width_violations(deliveries_clean, CLEAN_DELIVERY_WIDTHS, "deliveries_clean"))
        .unionByName(width_violations(fact_matches, FACT_MATCH_WIDTHS, "fact_matches"))
    )


def _failures(df: DataFrame, table_name: str, typed: dict[str, Column]) -> DataFrame:
    aggs = [F.count_if(~is_na_or_null(c) & expr.isNull()).alias(c) for c, expr in typed.items()]
    cols = list(typed)
    return df.agg(*aggs).unpivot([], cols, "column_name", "failed_count").select(
        F.lit(table_name).alias("table_name"), "column_name", "failed_count"
    )


def cast_failures(repaired: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Non-missing raw values that failed to convert, per typed column of the clean tables.

    Match rows are counted after the repair and before one row per id is kept.
    """
    match_types = {
        "id": to_int("id"),
        "season": season_from_label("season"),
        "match_date": strict_date("match_date"),
        "result_margin": sentinel_int("result_margin"),
        "target_runs": sentinel_int("target_runs"),
        "target_overs": sentinel_decimal("target_overs"),
    }
    delivery_types = {c: to_int(c) for c in DELIVERY_INT_FIELDS}
    return _failures(repaired, "matches_clean", match_types).unionByName(
        _failures(raw_deliveries, "deliveries_clean", delivery_types)
    )
