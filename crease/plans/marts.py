"""Gold marts: career batting and bowling, yearly standings, season splits and leaderboards.

Every mart aggregates clean deliveries by name key first (a member id is a
function of the name key) and resolves keys to ids and names afterwards, so the
shuffle carries partial aggregates rather than ball rows, a hot team or player
is reduced map-side, and each dimension lookup runs once per distinct name
instead of once per ball. Matches join in only after deliveries have been
collapsed to one row per (match, name).

The counting rules are the warehouse's own and deliberately differ from
official scoring: wides and no-balls count as balls faced and bowled, no extra
is charged to the bowler, every wicket (run-outs included) is the bowler's,
overs are a decimal fraction of balls, and standings use the calendar year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import name_key
from crease.operators import top_k


def exact_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half away from zero to ``places`` decimals, as a double.

    Computed in integers, so ties are decided on the exact value rather than on
    a binary double (1.005 becomes 1.01). A null numerator gives null.
    """
    scale = 10 ** places
    num = numerator.cast("long") * F.lit(scale)
    den = denominator.cast("long")
    magnitude = F.floor((F.abs(num) * F.lit(2) + den) / (den * F.lit(2)))
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return (signed.cast("double") / F.lit(float(scale)))


def _rate(numerator: Column, denominator: Column, scale: int, places: int) -> Column:
    """round(numerator / denominator * scale, places), half away from zero."""
    return exact_ratio(numerator.cast("long") * F.lit(scale), denominator, places)


def member_ids(df: DataFrame, key_col: str, dim: DataFrame, name_col: str, id_col: str, out_col: str,
               extra: dict[str, str] | None = None, how: str = "inner") -> DataFrame:
    """Replace a name-key column by the id of the dimension member with that key.

    Used on aggregates, not on ball rows: the marts group deliveries by name
    key first, so each lookup runs once per distinct name (or match and name)
    rather than once per ball. ``extra`` adds further dimension columns
    (output name -> dimension column).
    """
    cols = [name_key(name_col).alias("_member_key"), F.col(id_col).alias(out_col)]
    cols += [F.col(src).alias(dst) for dst, src in (extra or {}).items()]
    lookup = dim.select(*cols)
    joined = df.join(lookup, df[key_col] == lookup["_member_key"], how)
    return joined.drop("_member_key", key_col)


def batting_mart(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Career batting per player used as batter: balls, runs, strike rate, fours, sixes.

    ``deliveries`` are clean delivery rows; batters are resolved to player ids
    after grouping by name key (a key maps to exactly one member).
    """
    per = deliveries.where(F.col("batter").isNotNull()).groupBy(name_key("batter").alias("_batter")).agg(
        F.count(F.lit(1)).alias("balls_faced"),
        F.sum("batsman_runs").alias("total_runs"),
        F.count_if(F.col("batsman_runs") == 4).alias("total_fours"),
        F.count_if(F.col("batsman_runs") == 6).alias("total_sixes"),
    )
    joined = member_ids(per, "_batter", players, "player_name", "player_id", "player_id",
                        {"batsman_name": "player_fullname"})
    return joined.select(
        "player_id", "batsman_name", "balls_faced", "total_runs",
        _rate(F.col("total_runs"), F.col("balls_faced"), 100, 2).alias("strike_rate"),
        "total_fours", "total_sixes",
    )


def bowling_mart(deliveries: DataFrame, players: DataFrame, min_balls: int = 6) -> DataFrame:
    """Career bowling per player with at least ``min_balls`` deliveries (clean delivery rows in)."""
    per = deliveries.where(F.col("bowler").isNotNull()).groupBy(name_key("bowler").alias("_bowler")).agg(
        F.count(F.lit(1)).alias("balls_bowled"),
        F.sum("total_runs").alias("_total"),
        F.sum("extra_runs").alias("_extras"),
        F.sum("is_wicket").alias("total_wickets"),
    ).where(F.col("balls_bowled") >= min_balls)
    joined = member_ids(per, "_bowler", players, "player_name", "player_id", "player_id",
                        {"bowler_name": "player_fullname"})
    conceded = F.col("_total") - F.col("_extras")
    balls = F.col("balls_bowled")
    return joined.select(
        "player_id", "bowler_name", "balls_bowled",
        exact_ratio(balls, F.lit(6), 1).alias("overs_bowled"),
        conceded.alias("runs_conceded"),
        "total_wickets",
        _rate(conceded, balls, 6, 2).alias("economy_rate"),
    )


def match_years(fact_matches: DataFrame) -> DataFrame:
    """match_id, match_year for fact rows with an id (a repeated id keeps each row)."""
    return fact_matches.where(F.col("match_id").isNotNull()).select("match_id", F.year("match_date").alias("match_year"))


def team_match_base(fact_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per fact row and participating team (a team on both sides counts once).

    The ``team = team1 OR team = team2`` condition is rewritten as an explode of
    the two ids followed by an equi-join, so no nested-loop join is planned.
    """
    sides = fact_matches.select(
        "match_id", "match_date", "winner_id", "toss_winner_id",
        F.explode(F.array_distinct(F.array("team1_id", "team2_id"))).alias("team_id"),
    ).where(F.col("team_id").isNotNull())
    joined = sides.join(teams.select("team_id", "team_name"), "team_id")
    return joined.select(
        "team_id", "team_name", "match_id",
        F.year("match_date").alias("match_year"),
        F.when(F.col("winner_id") == F.col("team_id"), 1).otherwise(0).alias("is_win"),
        F.when(F.col("toss_winner_id") == F.col("team_id"), 1).otherwise(0).alias("is_toss_win"),
    )


def yearly_results(base: DataFrame) -> DataFrame:
    """Matches played, wins and toss wins per team and calendar year (null year is a group)."""
    return base.groupBy("team_id", "team_name", "match_year").agg(
        F.count("match_id").alias("total_matches_played"),
        F.sum("is_win").cast("long").alias("total_wins"),
        F.sum("is_toss_win").cast("long").alias("toss_wins"),
    )


def yearly_runs_by_id(deliveries: DataFrame, fact_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """batting_team_id, match_year, total_runs: runs per batting team and year of the match.

    Clean deliveries are summed per (match, batting team name key) before the
    team lookup and the match fact join; names without a member share the null
    team id, and orphan or null match ids drop at the match join.
    """
    per_match = deliveries.groupBy("match_id", name_key("batting_team").alias("_team")).agg(
        F.sum("total_runs").alias("_runs")
    )
    ided = member_ids(per_match, "_team", teams, "team_name", "team_id", "batting_team_id", how="left")
    joined = ided.join(match_years(fact_matches), "match_id")
    return joined.groupBy("batting_team_id", "match_year").agg(F.sum("_runs").alias("total_runs"))


def yearly_runs(deliveries: DataFrame, fact_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """team_name, match_year, total_runs (a null team id keeps a null name)."""
    runs = yearly_runs_by_id(deliveries, fact_matches, teams)
    names = teams.select(F.col("team_id"), "team_name")
    joined = runs.join(names, runs["batting_team_id"] == names["team_id"], "left")
    return joined.select("team_name", "match_year", "total_runs")


def standings_mart(fact_matches: DataFrame, deliveries: DataFrame, teams: DataFrame) -> DataFrame:
    """Yearly standings: results per team and year, with the runs it scored that year (0 if none)."""
    results = yearly_results(team_match_base(fact_matches, teams))
    runs = yearly_runs_by_id(deliveries, fact_matches, teams)
    cond = (results["team_id"] == runs["batting_team_id"]) & (results["match_year"] == runs["match_year"])
    joined = results.join(runs, cond, "left")
    return joined.select(
        "team_name", results["match_year"], "total_matches_played", "total_wins", "toss_wins",
        F.coalesce(runs["total_runs"], F.lit(0).cast("long")).alias("total_runs_this_year"),
    )


def batting_by_year(deliveries: DataFrame, fact_matches: DataFrame, players: DataFrame) -> DataFrame:
    """Batting per player and calendar year: balls faced, runs and strike rate."""
    per_match = deliveries.where(F.col("batter").isNotNull()).groupBy(
        "match_id", name_key("batter").alias("_batter")
    ).agg(F.count(F.lit(1)).alias("_balls"), F.sum("batsman_runs").alias("_runs"))
    ided = member_ids(per_match, "_batter", players, "player_name", "player_id", "player_id",
                      {"batsman_name": "player_fullname"})
    joined = ided.join(match_years(fact_matches), "match_id").groupBy("player_id", "batsman_name", "match_year").agg(
        F.sum("_balls").alias("balls_faced"), F.sum("_runs").alias("total_runs")
    )
    return joined.select(
        "batsman_name", "match_year", "balls_faced", "total_runs",
        _rate(F.col("total_runs"), F.col("balls_faced"), 100, 2).alias("strike_rate"),
    )


def bowling_by_year(deliveries: DataFrame, fact_matches: DataFrame, players: DataFrame) -> DataFrame:
    """Bowling per player and calendar year: balls, runs conceded and wickets (no minimum)."""
    per_match = deliveries.where(F.col("bowler").isNotNull()).groupBy(
        "match_id", name_key("bowler").alias("_bowler")
    ).agg(
        F.count(F.lit(1)).alias("_balls"),
        F.sum("total_runs").alias("_total"),
        F.sum("extra_runs").alias("_extras"),
        F.sum("is_wicket").alias("_wickets"),
    )
    ided = member_ids(per_match, "_bowler", players, "player_name", "player_id", "player_id",
                      {"bowler_name": "player_fullname"})
    joined = ided.join(match_years(fact_matches), "match_id").groupBy("player_id", "bowler_name", "match_year").agg(
        F.sum("_balls").alias("balls_bowled"),
        F.sum("_total").alias("_total"),
        F.sum("_extras").alias("_extras"),
        F.sum("_wickets").alias("total_wickets"),
    )
    return joined.select(
        "bowler_name", "match_year", "balls_bowled",
        (F.col("_total") - F.col("_extras")).alias("runs_conceded"),
        "total_wickets",
    )


# Overs (from 0) of each phase of a twenty-over innings.
PHASES = {"powerplay": (0, 5), "middle": (6, 14), "death": (15, 19)}
REGULAR_INNINGS = (1, 2)


def phase_scoring(deliveries: DataFrame, fact_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Runs, balls, legal balls, wickets and run rate per batting team, year and innings phase.

    Only regular innings (1 and 2) and overs 0-19 count. Deliveries are summed
    per (match, batting team name key, phase) first; teams without a member
    share the null name, and orphan matches drop at the match join.
    """
    over = F.col("over_no")
    phase = None
    for name, (first, last) in PHASES.items():
        cond = over.between(first, last)
        phase = F.when(cond, F.lit(name)) if phase is None else phase.when(cond, F.lit(name))
    legal = F.coalesce(~F.lower("extras_type").isin("wides", "noballs"), F.lit(True))
    rows = deliveries.where(F.col("inning").isin(*REGULAR_INNINGS)).withColumn("phase", phase).where(
        F.col("phase").isNotNull()
    )
    per_match = rows.groupBy("match_id", name_key("batting_team").alias("_team"), "phase").agg(
        F.sum("total_runs").alias("_runs"), F.count(F.lit(1)).alias("_balls"),
        F.count_if(legal).alias("_legal"), F.sum("is_wicket").alias("_wickets"),
    )
    ided = member_ids(per_match, "_team", teams, "team_name", "team_id", "batting_team_id", how="left")
    per_year = ided.join(match_years(fact_matches), "match_id").groupBy("batting_team_id", "match_year", "phase").agg(
        F.sum("_runs").alias("runs"), F.sum("_balls").alias("balls"),
        F.sum("_legal").alias("legal_balls"), F.sum("_wickets").alias("wickets"),
    )
    names = teams.select("team_id", "team_name")
    joined = per_year.join(names, per_year["batting_team_id"] == names["team_id"], "left")
    rate = F.when(F.col("legal_balls") > 0, _rate(F.col("runs"), F.col("legal_balls"), 6, 2))
    return joined.select("team_name", "match_year", "phase", "runs", "balls", "legal_balls", "wickets",
                         rate.alias("run_rate"))


def extras_conceded(deliveries: DataFrame, fact_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Extras conceded per bowling team, calendar year and extras type (case folded; NA left out).

    Summed per (match, bowling team name key, type) first; teams without a
    member share the null name, and orphan matches drop at the match join.
    """
    kind = F.lower("extras_type")
    rows = deliveries.where(kind != F.lit("na"))
    per_match = rows.groupBy("match_id", name_key("bowling_team").alias("_team"), kind.alias("extras_type")).agg(
        F.count(F.lit(1)).alias("_balls"), F.sum("extra_runs").alias("_runs")
    )
    ided = member_ids(per_match, "_team", teams, "team_name", "team_id", "bowling_team_id", how="left")
    per_year = ided.join(match_years(fact_matches), "match_id").groupBy("bowling_team_id", "match_year", "extras_type").agg(
        F.sum("_balls").alias("deliveries"), F.sum("_runs").alias("extra_runs")
    )
    names = teams.select("team_id", "team_name")
    joined = per_year.join(names, per_year["bowling_team_id"] == names["team_id"], "left")
    return joined.select("team_name", "match_year", "extras_type", "deliveries", "extra_runs")


def toss_outcomes(fact_matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue, calendar year and toss decision: matches with a known toss winner and how often it won."""
    rows = fact_matches.where(F.col("toss_winner_id").isNotNull()).select(
        "venue_id", F.year("match_date").alias("match_year"), F.lower("toss_decision").alias("toss_decision"),
        (F.col("winner_id") == F.col("toss_winner_id")).alias("_won"),
    )
    per = rows.groupBy("venue_id", "match_year", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if("_won").alias("toss_winner_won")
    )
    joined = per.join(venues, "venue_id", "left")
    return joined.select("venue_name", "city", "match_year", "toss_decision", "matches", "toss_winner_won")


def dismissal_kinds(deliveries: DataFrame, fact_matches: DataFrame) -> DataFrame:
    """Wickets per calendar year and dismissal kind (case folded), and how many name a fielder.

    Wicket rows are counted per (match, kind) first; orphan matches drop at the
    match join. A fielder is named when the field is present and not NA.
    """
    wickets = deliveries.where(F.col("is_wicket") == 1)
    named = F.col("fielder").isNotNull() & ~F.coalesce(F.lower(F.rtrim("fielder")) == F.lit("na"), F.lit(False))
    per_match = wickets.groupBy("match_id", F.lower("dismissal_kind").alias("dismissal_kind")).agg(
        F.count(F.lit(1)).alias("_wickets"), F.count_if(named).alias("_fielded")
    )
    per_year = per_match.join(match_years(fact_matches), "match_id").groupBy("match_year", "dismissal_kind").agg(
        F.sum("_wickets").alias("wickets"), F.sum("_fielded").alias("with_fielder")
    )
    return per_year.select("match_year", "dismissal_kind", "wickets", "with_fielder")


def career_span(deliveries: DataFrame, fact_matches: DataFrame, players: DataFrame) -> DataFrame:
    """First and last year and distinct matches of each player who batted or bowled."""
    keys = deliveries.select(
        "match_id", F.explode(F.array_distinct(F.array(name_key("batter"), name_key("bowler")))).alias("_player")
    ).where(F.col("_player").isNotNull()).distinct()
    involved = member_ids(keys, "_player", players, "player_name", "player_id", "player_id")
    dated = involved.join(match_years(fact_matches), "match_id")
    span = dated.groupBy("player_id").agg(
        F.min("match_year").alias("first_year"),
        F.max("match_year").alias("last_year"),
        F.count_distinct("match_id").alias("matches"),
    )
    return span.join(players.select("player_id", "player_name"), "player_id").select(
        "player_name", "first_year", "last_year", "matches"
    )


def batting_leaderboard(mart: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` career run scorers; ties broken by name."""
    order = [F.col("total_runs").desc_nulls_last(), F.col("batsman_name").asc_nulls_last()]
    return top_k(mart, order, k).select("rank", "batsman_name", "total_runs", "balls_faced", "strike_rate")


def bowling_leaderboard(mart: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` career wicket takers; economy, then name, break ties."""
    order = [
        F.col("total_wickets").desc_nulls_last(),
        F.col("economy_rate").asc_nulls_last(),
        F.col("bowler_name").asc_nulls_last(),
    ]
    return top_k(mart, order, k).select("rank", "bowler_name", "total_wickets", "economy_rate", "balls_bowled")


def yearly_batting_leaderboard(season_stats: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` run scorers of each calendar year; ties broken by name."""
    order = [F.col("total_runs").desc_nulls_last(), F.col("batsman_name").asc_nulls_last()]
    ranked = top_k(season_stats.where(F.col("match_year").isNotNull()), order, k, per=["match_year"])
    return ranked.select("match_year", "rank", "batsman_name", "total_runs", "balls_faced", "strike_rate")


def standings_leaderboard(standings: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` teams of each calendar year by wins, then runs, then name."""
    order = [
        F.col("total_wins").desc_nulls_last(),
        F.col("total_runs_this_year").desc_nulls_last(),
        F.col("team_name").asc_nulls_last(),
    ]
    ranked = top_k(standings.where(F.col("match_year").isNotNull()), order, k, per=["match_year"])
    return ranked.select("match_year", "rank", "team_name", "total_wins", "total_matches_played", "total_runs_this_year")
