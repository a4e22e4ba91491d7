"""Analyses of the feed as it stands: audits, player histories, run values and the performance cube.

All read one current row per ball and the current match records. Where players are
named, balls are grouped by the name as written first, or the small table of spellings is joined.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import nfc
from crease.plans.cleaning import clean_matches
from crease.plans.current import ball_lines, versions_in_time
from crease.plans.players import with_players

GRAINS = ["batter", "bowler", "venue", "match_year"]
# A forecast counts a year's balls less by this factor for each year that has passed,
YEARLY_WEIGHT = 0.7
# and adds so many balls of an average batter.
AVERAGE_BALLS = 300


def current_records(history: DataFrame) -> DataFrame:
    """The current version of every match record, typed; ``record`` is its id as written."""
    return clean_matches(history.where(F.col("valid_to").isNull()), also=(F.col("id").alias("record"),))


def _smallest(column: str) -> Column:
    """The smallest text, without the sort that a plain minimum of strings needs."""
    return F.min_by(column, column)


def match_result_audit(current: DataFrame, history: DataFrame) -> DataFrame:
    """What the balls say about each match's result, and the first of result, winner and margin recorded otherwise."""
    innings = current.where(F.col("inning").isin(1, 2)).groupBy("match_id", "inning").agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).alias("runs"), F.sum("is_wicket").alias("wickets"), _smallest("batting_team").alias("team"))
    first, second = (innings.where(F.col("inning") == i).select("match_id", F.struct("runs", "wickets", "team").alias(name))
                     for i, name in ((1, "first"), (2, "second")))
    records = current_records(history).withColumnRenamed("id", "match_id")
    by_rain_rule = (F.upper("method") == "D/L") & (F.col("target_runs") > 0)
    target = F.when(by_rain_rule, F.col("target_runs").cast("long")).otherwise(F.col("first.runs") + 1)
    short = target - F.col("second.runs")
    found = records.join(first, "match_id").join(second, "match_id").select(
        F.col("record").alias("id"), "match_id", "result", "winner", "result_margin",
        F.when(short <= 0, "wickets").when(short == 1, "tie").otherwise("runs").alias("found_result"),
        F.when(short <= 0, F.col("second.team")).when(short > 1, F.col("first.team")).alias("found_winner"),
        F.when(short <= 0, 10 - F.col("second.wickets")).when(short > 1, short - 1).alias("found_margin"),
    )

    def same(recorded: str, derived: str) -> Column:
        return F.lower(F.trim(recorded)).eqNullSafe(F.lower(F.trim(derived)))

    differs = (F.when(~same("result", "found_result"), "result").when(F.col("found_result") == "tie", "none")
               .when(~same("winner", "found_winner"), "winner")
               .when(~F.col("result_margin").eqNullSafe(F.col("found_margin")), "margin").otherwise("none"))
    return found.select("id", "match_id", "found_result", "found_winner", "found_margin", differs.alias("differs"))


def player_run_values(current: DataFrame, spellings: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Runs that each batter's and bowler's balls added to what their innings could expect.

    What an innings can expect depends on its number, the ball and the wickets down: the
    mean of the runs that followed in all innings that came to that state.
    """
    innings = Window.partitionBy("match_id", "inning").orderBy("over_no", "ball")
    runs = F.coalesce(F.col("total_runs"), F.lit(0)).cast("long")
    down = F.coalesce(F.sum("is_wicket").over(innings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    balls = current.select("match_id", "inning", "over_no", "ball", "batter", "bowler", runs.alias("runs"), down.alias("down"),
                           F.sum(runs).over(innings.rowsBetween(0, Window.unboundedFollowing)).alias("rest"))
    state = F.struct("inning", "over_no", "ball", "down")
    balls = balls.select("batter", "bowler", "runs", "rest", state.alias("state"), F.lead(state).over(innings).alias("next"))
    expected = keep(balls.groupBy("state").agg(F.avg("rest").alias("expected")))
    after = expected.select(F.col("state").alias("next"), F.col("expected").alias("expected_next"))
    value = F.col("runs") + F.coalesce("expected_next", F.lit(0.0)) - F.col("expected")
    valued = balls.join(expected, "state").join(after, "next", "left").select("batter", "bowler", value.alias("value"))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("player_name")) for role in ("batter", "bowler")])
    per_spelling = valued.select("value", F.inline(roles)).groupBy("role", "player_name").agg(F.count("*").alias("balls"), F.sum("value").alias("value"))
    return with_players(per_spelling, spellings, "player_name").groupBy("role", "player_name").agg(
        F.sum("balls").alias("balls"), F.round(F.sum("value"), 6).alias("run_value"))


def player_team_spells(current: DataFrame, spellings: DataFrame, dates: DataFrame) -> DataFrame:
    """Unbroken runs of matches that each player appeared in for one team."""
    sides = {"batter": "batting_team", "non_striker": "batting_team", "bowler": "bowling_team"}
    roles = F.array(*[F.struct(F.col(role).alias("player_name"), F.col(team).alias("team")) for role, team in sides.items()])
    played = current.select("match_id", F.inline(roles)).dropna().distinct()
    played = with_players(played, spellings, "player_name").join(dates, "match_id").withColumn("team_key", F.lower("team"))
    names = played.groupBy("team_key").agg(_smallest("team").alias("team_name"))
    appearances = played.select("player_name", "match_date", "match_id", "team_key").distinct().join(names, "team_key")
    in_time = Window.partitionBy("player_name").orderBy("match_date", "match_id", "team_name")
    begins = (~F.lag("team_name").over(in_time).eqNullSafe(F.col("team_name"))).cast("int")
    numbered = appearances.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_time).cast("int"))
    return numbered.groupBy("player_name", "spell", "team_name").agg(
        F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"), F.count("*").alias("matches"))


def restated_runs(raw_deliveries: DataFrame, spellings: DataFrame) -> DataFrame:
    """Balls and runs that each landed file changed for each batter by replacing earlier versions of balls."""
    # A line that repeats batter and runs of the one before, as copies do, changes nothing.
    runs = F.coalesce("batsman_runs", F.lit(0)).cast("long")
    old = F.lag(F.struct("batter", runs.alias("runs"))).over(versions_in_time())
    replaced = ball_lines(raw_deliveries).select("source_file", "batter", runs.alias("runs"), old.alias("old")).where(
        F.col("old").isNotNull() & ~F.struct("batter", "runs").eqNullSafe(F.col("old")))
    replaced = replaced.select("source_file", "batter", "runs", F.col("old.batter").alias("old_batter"), F.col("old.runs").alias("old_runs"))
    replaced = with_players(with_players(replaced, spellings, "batter", "left"), spellings, "old_batter", "left")

    def change(player: str, runs: Column) -> Column:
        return F.struct(F.col(player).alias("player_name"), runs.alias("change"))

    one_batter = F.col("batter").eqNullSafe(F.col("old_batter"))
    changes = F.when(one_batter & (F.col("runs") == F.col("old_runs")), F.array().cast("array<struct<player_name:string,change:bigint>>")).when(
        one_batter, F.array(change("batter", F.col("runs") - F.col("old_runs")))).otherwise(
        F.array(change("batter", F.col("runs")), change("old_batter", -F.col("old_runs"))))
    return replaced.select("source_file", F.inline(changes)).where(F.col("player_name").isNotNull()).groupBy("source_file", "player_name").agg(
        F.count("*").alias("balls_changed"), F.sum("change").alias("run_change"))


def venue_registry(history: DataFrame) -> DataFrame:
    """One entry per ground and city, however the ground is written.

    A ground is the venue's text up to the first comma or bracket. A missing city is that of
    the ground's other matches if they all name the same.
    """
    def present(name: str) -> Column:
        text = F.trim(name)
        return F.when((text != "") & (F.lower(text) != "na"), text)

    written = history.where(F.col("valid_to").isNull()).groupBy(present("venue").alias("venue"), present("city").alias("city"))
    written = written.agg(F.count("*").alias("matches")).where(F.col("venue").isNotNull())
    rows = written.select(nfc("venue").alias("venue"), nfc("city").alias("city"), "matches")
    ground = F.trim(F.replace(F.regexp_extract("venue", r"^[^,(]*", 0), F.lit('"'), F.lit("")))
    rows = rows.withColumn("ground", ground).where(F.col("ground") != "").withColumns({"ground_key": F.lower("ground"), "own_city": F.lower("city")})
    cities = rows.groupBy("ground_key").agg(F.min("own_city").alias("one"), F.max("own_city").alias("other"))
    cities = cities.select("ground_key", F.when(F.col("one") == F.col("other"), F.col("one")).alias("only_city"))
    placed = rows.join(cities, "ground_key").withColumn("city_key", F.coalesce("own_city", "only_city"))
    return placed.groupBy("ground_key", "city_key").agg(
        _smallest("ground").alias("ground_name"), _smallest("city").alias("city"),
        F.count_distinct("venue").alias("venue_names"), F.sum("matches").alias("matches"),
    ).drop("ground_key", "city_key")


def _with_totals(*columns: str) -> Column:
    """The row once for each choice of ``columns``; those left out become null and true in ``all_<column>``."""
    choices = product((False, True), repeat=len(columns))
    return F.inline(F.array(*[F.struct(
        *[F.lit(out).alias(f"all_{c}") for c, out in zip(columns, choice)],
        *[F.when(F.lit(not out), F.col(c)).alias(c) for c, out in zip(columns, choice)]) for choice in choices]))


def performance_cube(current: DataFrame, spellings: DataFrame, history: DataFrame, with_balls: DataFrame) -> DataFrame:
    """Balls, runs, wickets and matches for every combination of batter, bowler, venue and year.

    Each match is added up by itself first, for every choice of batter and bowler. Matches are
    then counted like balls, and the totals over venues and years are made where the rows of a
    player or pair lie. ``with_balls`` has the ids of all matches in ``current``.
    """
    figures, players = ["balls", "runs", "wickets"], ["all_batter", "all_bowler", "batter", "bowler"]
    runs = F.coalesce(F.sum("batsman_runs"), F.lit(0)).alias("runs")
    met = current.groupBy("match_id", "batter", "bowler").agg(F.count("*").alias("balls"), runs, F.sum("is_wicket").alias("wickets"))
    met = with_players(with_players(met, spellings, "batter", "left"), spellings, "bowler", "left")
    sums = [F.sum(c).alias(c) for c in figures]
    per_match = met.select("match_id", *figures, _with_totals("batter", "bowler")).groupBy("match_id", *players).agg(*sums)
    records = current_records(history).groupBy(F.col("id").alias("match_id")).agg(
        F.min_by(F.struct("venue", F.year("match_date").alias("match_year")), "record").alias("record"))
    played = records.join(with_balls, "match_id").select("match_id", "record.*", F.lower("record.venue").alias("venue_key"))
    names = played.groupBy("venue_key").agg(_smallest("venue").alias("name"))
    played = played.join(names, "venue_key", "left").select("match_id", F.col("name").alias("venue"), "match_year")
    finest = per_match.join(played, "match_id", "left").groupBy(*players, "venue", "match_year").agg(*sums, F.count("*").alias("matches"))
    figures, sums = [*figures, "matches"], [*sums, F.sum("matches").alias("matches")]
    cube = finest.repartition(*players).select(*players, *figures, _with_totals("venue", "match_year"))
    cube = cube.groupBy(*players, "all_venue", "all_match_year", "venue", "match_year").agg(*sums)
    grain = F.concat_ws(",", *[F.when(~F.col(f"all_{c}"), c) for c in GRAINS])
    return cube.select(grain.alias("grain"), *GRAINS, *figures)


def batter_forecast(current: DataFrame, spellings: DataFrame, dates: DataFrame) -> DataFrame:
    """Runs per ball of every batter in every year, and what earlier years let expect.

    The forecast is the mean over the batter's earlier balls, recent years counting more,
    and some balls of an average batter, which steady it for those who faced few.
    """
    balls = current.where(F.col("batsman_runs").isNotNull()).groupBy("match_id", "batter").agg(F.count("*").alias("balls"), F.sum("batsman_runs").alias("runs"))
    sums = [F.sum(c).alias(c) for c in ("balls", "runs")]
    years = with_players(balls, spellings, "batter").join(dates, "match_id").groupBy(
        F.col("batter").alias("player_name"), F.year("match_date").alias("match_year")).agg(*sums)
    # One row per year, a few dozen however large the feed is.
    per_year = years.groupBy("match_year").agg(*sums)
    spans = years.groupBy("player_name").agg(F.min("match_year").alias("first")).join(F.broadcast(per_year.agg(F.max("match_year").alias("last"))))
    grid = spans.select("player_name", "first", F.explode(F.sequence("first", F.col("last") + 1)).alias("match_year"))
    weight = F.pow(F.lit(1 / YEARLY_WEIGHT), F.col("match_year") - F.col("first"))
    earlier = Window.partitionBy("player_name").orderBy("match_year").rowsBetween(Window.unboundedPreceding, -1)
    batters = grid.join(years, ["player_name", "match_year"], "left").withColumns(
        {f"past_{c}": F.coalesce(F.sum(F.col(c) * weight).over(earlier) / weight, F.lit(0.0)) for c in ("balls", "runs")})
    before = per_year.select(F.col("match_year").alias("year"), F.col("balls").alias("all_balls"), F.col("runs").alias("all_runs"))
    ahead = per_year.select(F.explode(F.array(F.col("match_year"), F.col("match_year") + 1)).alias("y")).agg(F.min("y").alias("low"), F.max("y").alias("high"))
    ahead = ahead.where(F.col("low").isNotNull()).select(F.explode(F.sequence("low", "high")).alias("match_year"))
    means = ahead.join(F.broadcast(before), F.col("year") < F.col("match_year")).groupBy("match_year").agg((F.sum("all_runs") / F.sum("all_balls")).alias("mean"))
    forecast = (F.col("past_runs") + AVERAGE_BALLS * F.col("mean")) / (F.col("past_balls") + AVERAGE_BALLS)
    return batters.where(F.col("match_year") > F.col("first")).join(F.broadcast(means), "match_year").select(
        "player_name", "match_year", F.coalesce("balls", F.lit(0)).alias("balls_faced"), (F.col("runs") / F.col("balls")).alias("runs_per_ball"), forecast.alias("forecast"))
