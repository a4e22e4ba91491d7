"""Analytical and feed-monitoring reports over the warehouse layers.

Each report is one DataFrame job. Ball-level inputs are always collapsed
(grouped or pre-aggregated) before they meet match-level tables, and names are
attached to integer ids after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import is_na_or_null, name_key, nfc, season_from_label, sentinel_decimal, sentinel_int, to_int, wicket_flag
from crease.operators import smallest_spelling
from crease.plans.marts import member_ids
from crease.sources.schemas import DELIVERY_FIELDS, MATCH_FIELDS, PLAYER_ROLES

# --- repair and typing views -------------------------------------------------


def shift_depths(repaired: DataFrame) -> DataFrame:
    """source_file, line_no, depth of every raw match row."""
    return repaired.select("source_file", "line_no", "depth")


def repaired_rows(repaired: DataFrame) -> DataFrame:
    """source_file, line_no, depth and the 20 realigned fields."""
    return repaired.select("source_file", "line_no", "depth", *MATCH_FIELDS)


def kept_rows(latest: DataFrame) -> DataFrame:
    """The kept row per raw id: 20 fields, depth, source_file, line_no."""
    return latest.select(*MATCH_FIELDS, "depth", "source_file", "line_no")


def depth_profile(repaired: DataFrame) -> DataFrame:
    """How many raw match rows needed each repair depth."""
    return repaired.groupBy("depth").agg(F.count(F.lit(1)).alias("row_count"))


def season_labels(raw_matches: DataFrame) -> DataFrame:
    """raw_season, season, row_count per distinct raw season text (null is one value)."""
    counts = raw_matches.groupBy(F.col("season").alias("raw_season")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("raw_season", season_from_label("raw_season").alias("season"), "row_count")


def sentinel_values(repaired: DataFrame) -> DataFrame:
    """Typed margin and targets of every repaired row (NA and missing read as 0)."""
    return repaired.select(
        "source_file", "line_no",
        sentinel_int("result_margin").alias("result_margin"),
        sentinel_int("target_runs").alias("target_runs"),
        sentinel_decimal("target_overs").alias("target_overs"),
    )


def wicket_spellings(raw_deliveries: DataFrame) -> DataFrame:
    """raw_value, is_wicket, row_count per distinct raw wicket flag text (null is one value)."""
    counts = raw_deliveries.groupBy(F.col("is_wicket").alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("raw_value", wicket_flag("raw_value").alias("is_wicket"), "row_count")


def misaligned_rows(latest: DataFrame) -> DataFrame:
    """Kept rows whose venue opens a quote the repair never closed, or whose team1 ends one."""
    opened = F.col("venue").startswith('"') & ~F.col("venue").endswith('"')
    cond = F.coalesce(opened, F.lit(False)) | F.coalesce(F.col("team1").endswith('"'), F.lit(False))
    return latest.where(cond).select("id", "depth", "venue", "team1", "team2", "result_margin")


def match_versions(raw_matches: DataFrame) -> DataFrame:
    """Raw ids delivered with differing content, with first and last landing times."""
    per_version = raw_matches.where(F.col("id").isNotNull()).groupBy(*MATCH_FIELDS).agg(
        F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")
    )
    per_id = per_version.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_landed"),
        F.max("_last").alias("last_landed"),
    )
    return per_id.where(F.col("versions") >= 2)


def duplicate_match_ids(raw_matches: DataFrame) -> DataFrame:
    """Integer match ids held by two or more raw lines, with spellings and files."""
    typed = raw_matches.where(F.col("id").isNotNull()).select(
        to_int("id").alias("match_id"), F.col("id").alias("_raw"), "source_file"
    ).where(F.col("match_id").isNotNull())
    per_id = typed.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("_raw").alias("spelling_count"),
        F.count_distinct("source_file").alias("file_count"),
    )
    return per_id.where(F.col("line_count") >= 2)


# --- ball-feed monitoring ----------------------------------------------------


def is_stray_header() -> Column:
    """True for a ball row that repeats the names of its columns."""
    words = [F.lower(F.trim(c)).eqNullSafe(F.lit(c)) for c in ("match_id", "inning", "batter")]
    return words[0] & words[1] & words[2]


def stray_headers(ball_rows: DataFrame) -> DataFrame:
    """Per source file, header lines of concatenated files that landed as ball rows."""
    return ball_rows.where(is_stray_header()).groupBy("source_file").agg(F.count(F.lit(1)).alias("header_rows"))


def duplicate_rows(raw_deliveries: DataFrame) -> DataFrame:
    """Groups of raw ball rows identical in all 17 fields, with copies and distinct files."""
    # Identical rows share their match and a hash, so rows alone with theirs are done with before any are grouped.
    rows = raw_deliveries.select(*DELIVERY_FIELDS, "source_file").repartition("match_id").withColumn("_hash", F.xxhash64(*DELIVERY_FIELDS))
    alike = F.count("*").over(Window.partitionBy("match_id", "_hash"))
    groups = rows.withColumn("_alike", alike).where("_alike > 1").groupBy(*DELIVERY_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("file_count")
    )
    return groups.where(F.col("copies") >= 2)


def late_rows(ball_rows: DataFrame, matches_clean: DataFrame, days: int = 30) -> DataFrame:
    """Per landed file, ball rows that arrived more than ``days`` days after their match.

    Ball rows are first collapsed per (file, match, landing time), so the join
    with match dates carries one row per file and match instead of every ball.
    """
    dates = matches_clean.where(F.col("id").isNotNull() & F.col("match_date").isNotNull()).groupBy(
        F.col("id").alias("match_id")
    ).agg(F.min("match_date").alias("match_date"))
    landed = ball_rows.select(to_int("match_id").alias("match_id"), "source_file", "landed_at").where(
        F.col("match_id").isNotNull()
    ).groupBy("source_file", "match_id", "landed_at").agg(F.count(F.lit(1)).alias("_rows"))
    joined = landed.join(dates, "match_id")
    due = F.date_add("match_date", days).cast("timestamp_ntz")
    late = joined.where(F.col("landed_at") > due)
    return late.groupBy("source_file").agg(
        F.sum("_rows").alias("late_rows"),
        F.max(F.datediff(F.to_date("landed_at"), F.col("match_date"))).cast("long").alias("max_delay_days"),
    )


def name_variants(raw_deliveries: DataFrame) -> DataFrame:
    """Player names written in more than one spelling (padding, case or Unicode form).

    Distinct raw names are counted first; only those distinct values go through
    Unicode composition.
    """
    values = raw_deliveries.select(F.explode(F.array(*[F.col(c) for c in PLAYER_ROLES])).alias("value"))
    values = values.where(F.col("value").isNotNull() & (F.upper(F.trim("value")) != F.lit("NA")))
    per_value = values.groupBy("value").agg(F.count(F.lit(1)).alias("_rows"))
    canon = per_value.select(F.lower(nfc(F.trim("value"))).alias("canonical"), "_rows")
    groups = canon.groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("rows"))
    return groups.where(F.col("spellings") >= 2)


def innings_totals(deliveries_clean: DataFrame) -> DataFrame:
    """Runs, wickets, deliveries and legal deliveries per match and innings.

    Balls are counted per spelling of the batting team first, in one hash
    aggregation, so the smallest spelling is taken over a few rows per innings.
    """
    rows = deliveries_clean.where(F.col("match_id").isNotNull() & F.col("inning").isNotNull())
    legal = ~F.lower("extras_type").isin("wides", "noballs")
    counts = rows.groupBy("match_id", "inning", "batting_team").agg(
        F.sum("total_runs").alias("runs"),
        F.sum("is_wicket").cast("long").alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(F.coalesce(legal, F.lit(True))).alias("legal_balls"),
    )
    return counts.groupBy("match_id", "inning").agg(
        F.min("batting_team").alias("batting_team"),
        *[F.sum(c).alias(c) for c in ("runs", "wickets", "balls", "legal_balls")],
    )


def orphan_deliveries(deliveries_clean: DataFrame, matches_clean: DataFrame) -> DataFrame:
    """Ball rows whose match id is null or names no clean match, per match id."""
    per_match = deliveries_clean.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("ball_count"), F.sum("total_runs").alias("run_total")
    )
    known = matches_clean.where(F.col("id").isNotNull()).select(F.col("id").alias("_id")).distinct()
    return per_match.join(known, per_match["match_id"] == known["_id"], "left_anti")


def matches_without_deliveries(matches_clean: DataFrame, deliveries_clean: DataFrame) -> DataFrame:
    """Clean matches no ball row refers to."""
    delivered = deliveries_clean.where(F.col("match_id").isNotNull()).select("match_id").distinct()
    rows = matches_clean.where(F.col("id").isNotNull())
    missing = rows.join(delivered, rows["id"] == delivered["match_id"], "left_anti")
    return missing.select(F.col("id").alias("match_id"), "match_date", "result")


# --- star-schema reports -----------------------------------------------------


def head_to_head(fact_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Per unordered pair of teams that met: matches, wins of each side, matches without a winner."""
    t1 = teams.select(F.col("team_id").alias("team1_id"), F.col("team_name").alias("_n1"))
    t2 = teams.select(F.col("team_id").alias("team2_id"), F.col("team_name").alias("_n2"))
    games = fact_matches.where(
        F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull() & (F.col("team1_id") != F.col("team2_id"))
    ).select("team1_id", "team2_id", "winner_id").join(t1, "team1_id").join(t2, "team2_id")
    first = F.col("_n1") < F.col("_n2")
    a_id = F.when(first, F.col("team1_id")).otherwise(F.col("team2_id"))
    b_id = F.when(first, F.col("team2_id")).otherwise(F.col("team1_id"))
    sided = games.select(
        F.least("_n1", "_n2").alias("team_a"), F.greatest("_n1", "_n2").alias("team_b"),
        a_id.alias("_a"), b_id.alias("_b"), "winner_id",
    )
    won_a = F.col("winner_id") == F.col("_a")
    won_b = F.col("winner_id") == F.col("_b")
    return sided.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(won_a).alias("wins_a"),
        F.count_if(won_b).alias("wins_b"),
        F.count_if(F.col("winner_id").isNull() | (~won_a & ~won_b)).alias("no_winner"),
    )


def venue_results(fact_matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue id (null is a group): matches, decided matches, toss winner also won."""
    per = fact_matches.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("winner_id").alias("decided"),
        F.count_if(F.col("winner_id") == F.col("toss_winner_id")).alias("toss_winner_won"),
    )
    joined = per.join(venues, "venue_id", "left")
    return joined.select("venue_name", "city", "matches", "decided", "toss_winner_won")


def umpire_matches(fact_matches: DataFrame, umpires: DataFrame) -> DataFrame:
    """Matches officiated by each umpire member in either role (0 when none)."""
    roles = fact_matches.select(F.explode(F.array_distinct(F.array("umpire1_id", "umpire2_id"))).alias("umpire_id"))
    per = roles.where(F.col("umpire_id").isNotNull()).groupBy("umpire_id").agg(F.count(F.lit(1)).alias("matches"))
    joined = umpires.join(per, "umpire_id", "left")
    return joined.select("umpire_name", F.coalesce("matches", F.lit(0).cast("long")).alias("matches"))


def mvp_awards(fact_matches: DataFrame, players: DataFrame) -> DataFrame:
    """Player-of-the-match awards per player member (0 when none)."""
    per = fact_matches.where(F.col("player_of_match_id").isNotNull()).groupBy(
        F.col("player_of_match_id").alias("player_id")
    ).agg(F.count(F.lit(1)).alias("awards"))
    joined = players.join(per, "player_id", "left")
    return joined.select("player_name", F.coalesce("awards", F.lit(0).cast("long")).alias("awards"))


def season_summary(matches_clean: DataFrame) -> DataFrame:
    """Per season (null is a group): matches, no results, ties, rain-rule results and teams."""
    base = matches_clean.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.lower("result") == F.lit("no result")).alias("no_result"),
        F.count_if(F.lower("result") == F.lit("tie")).alias("ties"),
        F.count_if(F.lower("method") == F.lit("d/l")).alias("rain_rule"),
    )
    sides = matches_clean.select("season", F.explode(F.array("team1", "team2")).alias("_team"))
    sides = sides.where(~is_na_or_null("_team")).select("season", name_key("_team").alias("_key"))
    teams = sides.distinct().groupBy("season").agg(F.count(F.lit(1)).alias("teams"))
    joined = base.join(teams, base["season"].eqNullSafe(teams["season"]), "left")
    return joined.select(
        base["season"], "matches", "no_result", "ties", "rain_rule",
        F.coalesce("teams", F.lit(0).cast("long")).alias("teams"),
    )


def fielder_dismissals(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Catches, run-outs and stumpings credited to each fielder (clean delivery rows in).

    Wickets are counted per fielder name key first; keys are resolved to player
    members afterwards, and names without a member are not credited.
    """
    kind = F.lower("dismissal_kind")
    wickets = deliveries.where((F.col("is_wicket") == 1) & F.col("fielder").isNotNull())
    per = wickets.groupBy(name_key("fielder").alias("_fielder")).agg(
        F.count_if(kind == F.lit("caught")).alias("catches"),
        F.count_if(kind == F.lit("run out")).alias("run_outs"),
        F.count_if(kind == F.lit("stumped")).alias("stumpings"),
    )
    joined = member_ids(per, "_fielder", players, "player_name", "player_id", "player_id", {"player_name": "player_name"})
    return joined.select("player_name", "catches", "run_outs", "stumpings")


def distinct_mvps(matches_clean: DataFrame) -> DataFrame:
    """Distinct player-of-the-match names (NA included), one per name key."""
    named = matches_clean.where(F.col("player_of_match").isNotNull())
    return named.groupBy(name_key("player_of_match").alias("_key")).agg(
        F.min("player_of_match").alias("player_of_match")
    ).select("player_of_match")


def umpire_count(umpires: DataFrame) -> DataFrame:
    """Number of distinct umpire ids in the umpire dimension."""
    return umpires.agg(F.count_distinct("umpire_id").alias("umpire_count"))


MATCH_KEY_SOURCES = {
    "venue_id": "venue", "team1_id": "team1", "team2_id": "team2", "toss_winner_id": "toss_winner",
    "winner_id": "winner", "player_of_match_id": "player_of_match", "umpire1_id": "umpire1", "umpire2_id": "umpire2",
}
DELIVERY_KEY_SOURCES = {
    "batting_team_id": "batting_team", "bowling_team_id": "bowling_team",
    **{role + "_id": role for role in PLAYER_ROLES},
}


def _unresolved(keyed: DataFrame, table_name: str, sources: dict[str, str]) -> DataFrame:
    aggs = []
    for id_col, name_col in sources.items():
        missing = F.col(id_col).isNull()
        aggs.append(F.count_if(missing).alias(f"{id_col}__null"))
        aggs.append(F.count_if(missing & ~is_na_or_null(name_col)).alias(f"{id_col}__unmatched"))
    counts = keyed.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                 F.col(f"{c}__unmatched").alias("unmatched_count"))
        for c in sources
    ])
    return counts.select(F.inline(pairs)).select(F.lit(table_name).alias("table_name"), "*")


def unresolved_keys(matches_keyed: DataFrame, deliveries_keyed: DataFrame) -> DataFrame:
    """Per id column of both facts: null ids, and those whose source name was present."""
    return _unresolved(matches_keyed, "fact_matches", MATCH_KEY_SOURCES).unionByName(
        _unresolved(deliveries_keyed, "fact_deliveries", DELIVERY_KEY_SOURCES)
    )


def row_reconcile(matches_clean: DataFrame, fact_matches: DataFrame, deliveries_clean: DataFrame, fact_deliveries: DataFrame) -> DataFrame:
    """Row counts of each fact against its clean source."""
    def one(name: str, source: DataFrame, fact: DataFrame) -> DataFrame:
        fact_rows = fact.agg(F.count(F.lit(1))).scalar()
        return source.agg(F.count(F.lit(1)).alias("source_rows")).select(
            F.lit(name).alias("table_name"), "source_rows", fact_rows.alias("fact_rows"),
            (F.col("source_rows") == fact_rows).alias("equal"),
        )

    return one("fact_matches", matches_clean, fact_matches).unionByName(
        one("fact_deliveries", deliveries_clean, fact_deliveries)
    )


# --- estimates ---------------------------------------------------------------


def approx_batters(deliveries_clean: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct batters per batting team, both compared by name key.

    By default the count is exact: (team, batter) pairs are collapsed map-side
    and then counted per team, two small aggregations whose size is the number
    of distinct pairs, so any error bound holds. With ``rsd`` a HyperLogLog
    sketch of that relative standard error is used instead, for feeds whose
    pair count outgrows a shuffle; at small counts a sketch can miss by one.
    """
    rows = deliveries_clean.where(F.col("batting_team").isNotNull() & F.col("batter").isNotNull())
    if rsd is not None:
        return rows.groupBy(name_key("batting_team").alias("_team")).agg(
            F.min("batting_team").alias("batting_team"),
            F.approx_count_distinct(name_key("batter"), rsd).cast("double").alias("approx_batters"),
        ).select("batting_team", "approx_batters")
    pairs = rows.select("batting_team", name_key("batter").alias("_batter")).distinct()
    counts = pairs.select(name_key("batting_team").alias("_team"), "_batter").distinct().groupBy("_team").agg(
        F.count(F.lit(1)).cast("double").alias("approx_batters")
    )
    names = smallest_spelling(pairs, [], "batting_team", "_team")
    return counts.join(names, "_team").select("batting_team", "approx_batters")


def innings_quantiles(deliveries_clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per batter: innings count and estimated median and 90th percentile innings score."""
    rows = deliveries_clean.where(F.col("match_id").isNotNull() & F.col("batter").isNotNull())
    spelled = rows.groupBy("match_id", "inning", "batter").agg(F.sum("batsman_runs").alias("_runs"))
    innings = spelled.groupBy("match_id", "inning", name_key("batter").alias("_key")).agg(
        F.coalesce(F.sum("_runs"), F.lit(0).cast("long")).alias("_score"), F.min("batter").alias("batter"),
    )
    per = innings.groupBy("_key").agg(
        F.min("batter").alias("batter"),
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("_score", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per.select(
        "batter", "innings", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )
