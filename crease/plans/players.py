"""Players across all their spellings: the registry, scorecards and form.

A player is told apart by the composed, lower-case form of the name. Composing
needs Python, so it runs on distinct names only: ball rows are grouped by the
name as written and the few results are given to players afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import nfc
from crease.plans.reports import is_stray_header
from crease.sources.schemas import PLAYER_ROLES

SUBSTITUTE = r"(?is)^sub \((.*)\)\z"
FORM_MATCHES = 10


def _named(name: Column) -> Column:
    """A name without its padding; null if it is empty or NA."""
    name = F.trim(name)
    return F.when((name != "") & (F.lower(name) != "na"), name)


def _fielders(text: Column) -> Column:
    """The fielders of one text: parts between commas, a substitute by the name in brackets."""
    return F.transform(F.split(text, ","), lambda part: F.when(
        F.trim(part).rlike(SUBSTITUTE), F.regexp_extract(F.trim(part), SUBSTITUTE, 1)).otherwise(part))


def player_names(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """written, player_name, player_key: every name in the feed as written but for padding, composed, and in lower case."""
    awards = raw_matches.select(F.col("player_of_match").alias("written"))
    # Each text is taken apart once, however many balls repeat it.
    texts = F.array(*[F.struct(F.col(c).alias("text"), F.lit(c == "fielder").alias("of_fielders")) for c in PLAYER_ROLES])
    texts = raw_deliveries.where(~is_stray_header()).select(F.inline(texts)).where("text IS NOT NULL").distinct()
    played = texts.select(F.explode(F.when(F.col("of_fielders"), _fielders(F.col("text"))).otherwise(F.array("text"))).alias("written"))
    written = awards.union(played).select(_named(F.col("written")).alias("written")).dropna().distinct()
    composed = written.withColumn("player_name", nfc("written"))
    return composed.withColumn("player_key", F.lower("player_name"))


def player_registry(names: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per player: key, smallest name, full name from the curated list, and number of spellings."""
    spellings = names.select("player_key", "player_name").distinct()
    players = spellings.groupBy("player_key").agg(F.min_by("player_name", "player_name").alias("player_name"), F.count("*").alias("spellings"))
    full = listed.select(F.lower(nfc(F.trim("player_name"))).alias("player_key"), "player_fullname")
    full = full.groupBy("player_key").agg(F.min("player_fullname").alias("player_fullname"))
    return players.join(full, "player_key", "left").select(
        "player_key", "player_name", F.coalesce("player_fullname", "player_name").alias("player_fullname"), "spellings")


def spellings_of_players(names: DataFrame) -> DataFrame:
    """written, player: the registered name for each name as written."""
    players = names.groupBy("player_key").agg(F.min_by("player_name", "player_name").alias("player"))
    return names.join(players, "player_key").select("written", "player")


def with_players(df: DataFrame, spellings: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """Replace names as written in ``column`` by the registered ones; other values are no players."""
    return df.withColumnRenamed(column, "written").join(spellings, "written", how).drop("written").withColumnRenamed("player", column)


def match_scorecards(current: DataFrame, spellings: DataFrame) -> DataFrame:
    """Batting, dismissal and bowling figures of every player in every innings."""
    figures = ["runs", "balls_faced", "fours", "sixes", "balls_bowled", "runs_conceded", "wickets"]
    runs = F.coalesce("batsman_runs", F.lit(0))
    conceded = F.coalesce("total_runs", F.lit(0)) - F.coalesce("extra_runs", F.lit(0))
    out = F.struct("over_no", "ball", "dismissal_kind", F.col("bowler").alias("dismissed_by"))

    def role(name: str, dismissed: bool = False, **values: Column) -> Column:
        counts = [values.get(f, F.lit(0)).cast("long").alias(f) for f in figures]
        return F.struct(F.col(name).alias("player_name"), *counts, F.when(F.lit(dismissed), out).alias("dismissal"))

    one = F.lit(1)
    roles = F.array(
        role("batter", runs=runs, balls_faced=one, fours=(runs == 4).cast("int"), sixes=(runs == 6).cast("int")),
        role("bowler", balls_bowled=one, runs_conceded=conceded, wickets=F.coalesce("is_wicket", F.lit(0))),
        F.when(F.col("is_wicket") == 1, role("player_dismissed", dismissed=True)),
    )
    parts = current.select("match_id", "inning", F.inline(F.filter(roles, lambda r: r.isNotNull())))
    sums = [F.sum(f).alias(f) for f in figures] + [F.max("dismissal").alias("dismissal")]
    per_spelling = parts.groupBy("match_id", "inning", "player_name").agg(*sums)
    cards = with_players(per_spelling, spellings, "player_name").groupBy("match_id", "inning", "player_name").agg(*sums)
    cards = with_players(cards.select("*", "dismissal.dismissal_kind", "dismissal.dismissed_by"), spellings, "dismissed_by", "left")
    return cards.select("match_id", "inning", "player_name", *figures[:4], "dismissal_kind", "dismissed_by", *figures[4:])


def player_form(current: DataFrame, spellings: DataFrame, dates: DataFrame) -> DataFrame:
    """Runs of every batter in every dated match, and their mean over the last ten matches batted in."""
    per_spelling = current.groupBy("match_id", "batter").agg(F.coalesce(F.sum("batsman_runs"), F.lit(0)).alias("runs"))
    named = with_players(per_spelling, spellings, "batter").groupBy("match_id", F.col("batter").alias("player_name"))
    runs = named.agg(F.sum("runs").alias("runs")).join(dates, "match_id")
    last = Window.partitionBy("player_name").orderBy("match_date", "match_id").rowsBetween(1 - FORM_MATCHES, 0)
    return runs.select("player_name", "match_id", "match_date", "runs", F.avg("runs").over(last).alias("form_average"))
