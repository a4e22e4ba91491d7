"""Star schema: four dimensions, the match fact and the delivery fact.

Dimensions hold one member per name key (case folded, trailing spaces removed)
with dense integer ids. Facts replace names by ids through left equi-joins, so a
fact keeps exactly the rows of its clean table; a name without a member gets a
null id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import is_na_or_null, name_key
from crease.operators import build_dimension, dense_ids, distinct_names, resolve_names, sync_dimension
from crease.operators.keys import ROW_ID_BUCKETS
from crease.sources.schemas import FACT_DELIVERY_COLUMNS, FACT_MATCH_COLUMNS, LINE, PLAYER_ROLES

UNKNOWN_CITY = "Unknown City"
# Lines of a file that are numbered in one go.
LINES_TOGETHER = 4096


def _present(c: str) -> Column:
    """Not null and not the NA sentinel, tested on the value as written."""
    return ~is_na_or_null(c)


def _candidates(matches: DataFrame, cols: list[str], out: str, drop_na: bool, trim: bool) -> DataFrame:
    values = matches.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(out))
    values = values.where(_present(out) if drop_na else F.col(out).isNotNull())
    return values.select(F.trim(out).alias(out)) if trim else values


# Dimensions by the default rules: members are trimmed; null and NA are dropped
# before trimming (so a padded " NA" survives as "NA").

def dim_teams(matches: DataFrame, drop_na: bool = True, trim: bool = True) -> DataFrame:
    """team_id, team_name from team1 and team2."""
    return build_dimension(_candidates(matches, ["team1", "team2"], "team_name", drop_na, trim), ["team_name"], "team_id")


def dim_umpires(matches: DataFrame, drop_na: bool = True, trim: bool = True) -> DataFrame:
    """umpire_id, umpire_name from umpire1 and umpire2 (overflow text is one candidate)."""
    return build_dimension(
        _candidates(matches, ["umpire1", "umpire2"], "umpire_name", drop_na, trim), ["umpire_name"], "umpire_id"
    )


def dim_venues(matches: DataFrame, drop_na: bool = True, trim: bool = True, default_city: str | None = UNKNOWN_CITY) -> DataFrame:
    """venue_id, venue_name, city: distinct (venue, city) pairs; a missing city becomes ``default_city``."""
    rows = matches.where(_present("venue") if drop_na else F.col("venue").isNotNull())
    venue = F.trim("venue") if trim else F.col("venue")
    city = F.trim("city") if trim else F.col("city")
    if default_city is not None:
        city = F.coalesce(city, F.lit(default_city))
    pairs = rows.select(venue.alias("venue_name"), city.alias("city"))
    return build_dimension(pairs, ["venue_name", "city"], "venue_id")


def dim_players(matches: DataFrame) -> DataFrame:
    """player_id, player_name, player_fullname from the player-of-the-match names."""
    names = _candidates(matches, ["player_of_match"], "player_name", drop_na=True, trim=True)
    dim = build_dimension(names, ["player_name"], "player_id")
    return dim.select("player_id", "player_name", F.col("player_name").alias("player_fullname"))


def dim_players_seeded(seed: DataFrame) -> DataFrame:
    """The curated list as the player dimension: player_id = list position, names as given.

    Fails when two short names share a name key or two full names are equal.
    """
    short_dups = F.count(F.lit(1)).over(Window.partitionBy(name_key("player_name")))
    full_dups = F.count(F.lit(1)).over(Window.partitionBy("player_fullname"))
    checked = seed.select(
        F.col("seq").cast("int").alias("player_id"), "player_name", "player_fullname",
        short_dups.alias("_short"), full_dups.alias("_full"),
    )
    guard = F.when((F.col("_short") > 1) | (F.col("_full") > 1), F.raise_error(F.lit("player list has duplicate names")))
    return checked.select(
        "player_id",
        F.coalesce(guard.cast("string"), F.col("player_name")).alias("player_name"),
        "player_fullname",
    )


def player_roster(deliveries_clean: DataFrame) -> DataFrame:
    """Distinct player names over all player roles of the clean deliveries."""
    return distinct_names(deliveries_clean, PLAYER_ROLES, "player_name")


def sync_players(dim: DataFrame, deliveries_clean: DataFrame) -> DataFrame:
    """New player members found in the deliveries (ids after the current maximum)."""
    return sync_dimension(dim, player_roster(deliveries_clean), "player_id", "player_name", "player_fullname")


def key_matches(
    matches_clean: DataFrame,
    teams: DataFrame,
    venues: DataFrame,
    players: DataFrame,
    umpires: DataFrame,
    default_city: str | None = UNKNOWN_CITY,
) -> DataFrame:
    """Clean match rows with their resolved id columns added (names kept).

    With ``default_city`` a missing city matches the venue member carrying that
    default; without it a missing city never matches.
    """
    city = F.coalesce(F.col("city"), F.lit(default_city)) if default_city is not None else F.col("city")
    df = resolve_names(
        matches_clean, venues, "venue_id", [name_key("venue_name"), name_key("city")],
        {"venue_id": [name_key("venue"), name_key(city)]},
    )
    df = resolve_names(
        df, teams, "team_id", [name_key("team_name")],
        {role + "_id": [name_key(role)] for role in ("team1", "team2", "toss_winner", "winner")},
    )
    df = resolve_names(df, players, "player_id", [name_key("player_name")], {"player_of_match_id": [name_key("player_of_match")]})
    df = resolve_names(
        df, umpires, "umpire_id", [name_key("umpire_name")],
        {"umpire1_id": [name_key("umpire1")], "umpire2_id": [name_key("umpire2")]},
    )
    return df


def fact_matches(keyed_matches: DataFrame) -> DataFrame:
    """The match fact: one row per clean match row, names replaced by ids."""
    return keyed_matches.withColumnRenamed("id", "match_id").select(*FACT_MATCH_COLUMNS)


def key_deliveries(deliveries_clean: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Clean delivery rows with their resolved team and player ids added (names kept)."""
    df = resolve_names(
        deliveries_clean, teams, "team_id", [name_key("team_name")],
        {"batting_team_id": [name_key("batting_team")], "bowling_team_id": [name_key("bowling_team")]},
    )
    df = resolve_names(
        df, players, "player_id", [name_key("player_name")],
        {role + "_id": [name_key(role)] for role in PLAYER_ROLES}, spread_by=["match_id", "inning", "over_no", "ball"],
    )
    return df


def whole_files(deliveries: DataFrame) -> DataFrame:
    """file, first_line, lines: the files of which each line from the first to the last is there once.

    Lines are marked in words of 64 bits, so this is one hash aggregation of few rows.
    """
    word, bit = F.floor(F.col("line_no") / 64), F.pmod("line_no", F.lit(64)).cast("int")
    marked = deliveries.groupBy(F.col("source_file").alias("file"), word.alias("word")).agg(
        F.count("*").alias("rows"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"),
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    files = marked.groupBy("file").agg(
        F.sum("rows").alias("lines"), F.sum(F.bit_count("marks")).alias("distinct"), F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
    whole = files.where("file IS NOT NULL AND lines = distinct AND lines = last_line - first_line + 1")
    return whole.select("file", "first_line", "lines")


def number_deliveries(deliveries_clean: DataFrame, start: int = 0, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Add ``delivery_id``, dense from ``start + 1`` and stable across reruns, by the line each row came from.

    In a whole file the id of the first line gives those of all others, so its rows need no
    shuffle. Rows of other files, such as those loaded twice, are numbered after these, some thousand
    lines at a time; copies of one line may swap ids, which shows in no result. ``keep`` stores
    the table of files and reads it back, so that the optimizer knows how small it is.
    """
    files = keep(dense_ids(whole_files(deliveries_clean), "first_id", ["file"], start=start, id_type="long", size="lines"))
    in_file = deliveries_clean["source_file"] == files["file"]
    in_order = deliveries_clean.join(files, in_file).withColumn("delivery_id", F.col("first_id") + F.col("line_no") - F.col("first_line"))
    after = start + files.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    stretch = [F.col("source_file"), F.floor(F.col("line_no") / LINES_TOGETHER)]
    rest = dense_ids(deliveries_clean.join(files, in_file, "left_anti"), "delivery_id", LINE[::-1], start=after, buckets=ROW_ID_BUCKETS, id_type="long", together=stretch)
    return in_order.select(*rest.columns).union(rest)


def fact_deliveries(keyed_deliveries: DataFrame) -> DataFrame:
    """The delivery fact: one row per numbered clean delivery, names replaced by ids."""
    return keyed_deliveries.select(*FACT_DELIVERY_COLUMNS)
