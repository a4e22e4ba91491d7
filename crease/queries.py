"""Named queries over a landed feed folder.

Every function takes ``(spark, feed_dir)``: ``feed_dir`` holds the landed
``match_lines``, ``ball_rows`` and ``player_names`` tables. Each returns a
DataFrame over the whole feed; the functions that store tables write them below
the session's ``spark.checkpoint.dir``, one warehouse per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans import analysis, cleaning, current, marts, models, players, quality, rebuild, reports, star
from crease.plans.build import WarehouseBuild
from crease.sources import raw
from crease.sources.schemas import DELIVERY_FIELDS, LINE
from crease.sources.store import WarehouseStore


def _default(spark: SparkSession, feed_dir: str) -> WarehouseBuild:
    return WarehouseBuild(spark, feed_dir)


def _single(spark: SparkSession, feed_dir: str) -> WarehouseBuild:
    """A build for a query that reads each layer once, so nothing is stored on the way."""
    return WarehouseBuild(spark, feed_dir, materialize=False)


def _own_store(spark: SparkSession, feed_dir: str, name: str) -> WarehouseStore:
    """The store of a query that writes single tables, apart from the rebuilt warehouse."""
    return rebuild.default_store(spark, feed_dir, name=name.replace("_", "-"), prefix=f"crease_{name}")


# --- raw layer ---------------------------------------------------------------


def bronze_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw match table: each landed line split by position into 20 text fields (surplus in the last)."""
    store = _own_store(spark, feed_dir, "bronze_matches")
    return raw.bronze_matches_view(store.write(_single(spark, feed_dir).raw_matches, "bronze", "matches"))


def bronze_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw deliveries table: the 17 landed text fields of every ball row, unchanged."""
    store = _own_store(spark, feed_dir, "bronze_deliveries")
    return raw.bronze_deliveries_view(store.write(_single(spark, feed_dir).raw_deliveries, "bronze", "deliveries"))


# --- repair and typing -------------------------------------------------------


def shift_depth(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many places each raw match line was shifted by commas inside its venue."""
    return reports.shift_depths(_default(spark, feed_dir).repaired)


def repair_shifted_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw match lines realigned: fields moved back by the measured shift, up to five places."""
    return reports.repaired_rows(_default(spark, feed_dir).repaired)


def latest_per_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One repaired line per raw match id: the most shifted, then the most recently landed."""
    return reports.kept_rows(_single(spark, feed_dir).latest)


def season_normalize(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Integer season of every raw season label (a split label gives its first year)."""
    return reports.season_labels(_default(spark, feed_dir).raw_matches)


def sentinel_defaults(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Typed margin and target fields of every repaired line, NA and missing read as zero."""
    return reports.sentinel_values(_default(spark, feed_dir).repaired)


def wicket_flag(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The 0/1 wicket flag of every raw spelling, with how many rows use it."""
    return reports.wicket_spellings(_default(spark, feed_dir).raw_deliveries)


def matches_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Typed, trimmed match table from repaired lines, one per raw id."""
    store = _own_store(spark, feed_dir, "matches_clean")
    return store.write(_single(spark, feed_dir).matches_clean, "silver", "matches_clean")


def matches_clean_monolith(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Typed match table by the alternative rules; rows with an unreadable date go to the table ``matches_quarantine``."""
    build, store = WarehouseBuild(spark, feed_dir, rules=cleaning.MONOLITH), _own_store(spark, feed_dir, "matches_clean_monolith")
    store.write(cleaning.undated_matches(build.latest), "silver", "matches_quarantine", switch=False)
    return store.write(build.matches_clean, "silver", "matches_clean")


def deliveries_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Typed, trimmed deliveries: one row per raw ball row."""
    store = _own_store(spark, feed_dir, "deliveries_clean")
    return store.write(_single(spark, feed_dir).deliveries_clean, "silver", "deliveries_clean").drop(*LINE)


def repair_depth_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many raw match lines needed each repair depth."""
    return reports.depth_profile(_default(spark, feed_dir).repaired)


# --- dimensions --------------------------------------------------------------


def dim_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Team dimension from raw, unrepaired match lines."""
    return WarehouseBuild(spark, feed_dir, dims_from="raw").dim_teams


def dim_venues(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Venue dimension (venue, city) from raw, unrepaired match lines."""
    return WarehouseBuild(spark, feed_dir, dims_from="raw").dim_venues


def dim_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Initial player dimension from the raw player-of-the-match names."""
    return WarehouseBuild(spark, feed_dir, dims_from="raw").dim_players


def dim_umpires(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Umpire dimension from both raw, unrepaired umpire fields."""
    return WarehouseBuild(spark, feed_dir, dims_from="raw").dim_umpires


def dim_teams_monolith(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Team dimension by the alternative rules (repaired, untrimmed, NA and empty kept)."""
    return WarehouseBuild(spark, feed_dir, rules=cleaning.MONOLITH).dim_teams


def dim_venues_monolith(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Venue dimension by the alternative rules (repaired, untrimmed, missing city kept null)."""
    return WarehouseBuild(spark, feed_dir, rules=cleaning.MONOLITH).dim_venues


def dim_umpires_monolith(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Umpire dimension by the alternative rules (repaired, untrimmed, empty text kept)."""
    return WarehouseBuild(spark, feed_dir, rules=cleaning.MONOLITH).dim_umpires


def dims_monolith(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The three dimensions of the alternative rules in one table: dimension, member_id, member_name, city."""
    b = WarehouseBuild(spark, feed_dir, rules=cleaning.MONOLITH)
    teams = b.dim_teams.select(F.lit("dim_teams").alias("dimension"), F.col("team_id").alias("member_id"),
                               F.col("team_name").alias("member_name"), F.lit(None).cast("string").alias("city"))
    venues = b.dim_venues.select(F.lit("dim_venues").alias("dimension"), F.col("venue_id").alias("member_id"),
                                 F.col("venue_name").alias("member_name"), "city")
    umpires = b.dim_umpires.select(F.lit("dim_umpires").alias("dimension"), F.col("umpire_id").alias("member_id"),
                                   F.col("umpire_name").alias("member_name"), F.lit(None).cast("string").alias("city"))
    return teams.unionByName(venues).unionByName(umpires)


def dim_players_seeded(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The curated player list as the player dimension, ids in list order."""
    return WarehouseBuild(spark, feed_dir, rules=cleaning.MONOLITH).dim_players


def player_roster(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct player name in any player role of the clean deliveries."""
    return star.player_roster(_default(spark, feed_dir).deliveries_clean)


def dim_players_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The initial player dimension after adding every unseen delivery player."""
    build = WarehouseBuild(spark, feed_dir, dims_from="raw", materialize=False)
    store = _own_store(spark, feed_dir, "dim_players_sync")
    build.use(dim_players=store.write(build.dim_players, "silver", "dim_players", switch=False))
    players = store.append(build.new_players, "silver", "dim_players")
    store.switch_tables()
    return players


# --- facts -------------------------------------------------------------------


def _stored_facts(spark: SparkSession, feed_dir: str, fact: str) -> DataFrame:
    """Store a fact and the dimensions it refers to; the stored fact."""
    build, store = _single(spark, feed_dir), _own_store(spark, feed_dir, fact)
    return rebuild.store_fact(build, store, fact)


def fact_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Match fact: clean matches with names resolved to dimension ids (dimensions from repaired rows)."""
    return _stored_facts(spark, feed_dir, "fact_matches")


def fact_matches_bronze_dims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Match fact resolved against dimensions built from raw, unrepaired rows."""
    return WarehouseBuild(spark, feed_dir, dims_from="raw").fact_matches


def fact_matches_monolith(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Match fact by the alternative rules (untrimmed members, seeded players)."""
    return WarehouseBuild(spark, feed_dir, rules=cleaning.MONOLITH).fact_matches


def fact_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivery fact: team and player ids after the player sync, plus a dense delivery id."""
    return _stored_facts(spark, feed_dir, "fact_deliveries")


def delivery_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every clean delivery row with a dense, distinct, rerun-stable 64-bit id."""
    b = _default(spark, feed_dir)
    return star.number_deliveries(b.deliveries_clean, keep=b.keep).select("delivery_id", *DELIVERY_FIELDS)


# --- marts -------------------------------------------------------------------


def mart_batsman_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Career batting per player: balls, runs, strike rate, fours and sixes."""
    return _default(spark, feed_dir).batting_mart


def mart_bowler_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Career bowling per player with six or more deliveries."""
    return _default(spark, feed_dir).bowling_mart


def team_match_base(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per match and participating team with year, win and toss-win flags."""
    return _default(spark, feed_dir).team_match_base.drop("team_id")


def team_year_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Matches played, wins and toss wins per team and calendar year."""
    return marts.yearly_results(_default(spark, feed_dir).team_match_base).drop("team_id")


def team_year_runs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Runs per batting team and calendar year of the match."""
    b = _default(spark, feed_dir)
    return marts.yearly_runs(b.deliveries_clean, b.fact_matches, b.dim_teams)


def mart_team_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Yearly standings: matches, wins, toss wins and runs per team."""
    return _default(spark, feed_dir).standings_mart


def batting_season_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Batting per player and calendar year."""
    b = _default(spark, feed_dir)
    return marts.batting_by_year(b.deliveries_clean, b.fact_matches, b.players)


def bowling_season_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bowling per player and calendar year."""
    b = _default(spark, feed_dir)
    return marts.bowling_by_year(b.deliveries_clean, b.fact_matches, b.players)


def player_career_span(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First and last year and matches of every player who batted or bowled."""
    b = _default(spark, feed_dir)
    return marts.career_span(b.deliveries_clean, b.fact_matches, b.players)


def over_phase_scoring(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Runs, balls, wickets and run rate per batting team and year in the powerplay, middle and death overs."""
    b = _default(spark, feed_dir)
    return marts.phase_scoring(b.deliveries_clean, b.fact_matches, b.dim_teams)


def extras_conceded(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Extras conceded per bowling team, year and extras type."""
    b = _default(spark, feed_dir)
    return marts.extras_conceded(b.deliveries_clean, b.fact_matches, b.dim_teams)


def toss_decision_outcomes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per venue, year and toss decision: matches and how often the toss winner won."""
    b = _default(spark, feed_dir)
    return marts.toss_outcomes(b.fact_matches, b.dim_venues)


def dismissal_kinds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Wickets per year and dismissal kind, and how many of them name a fielder."""
    b = _default(spark, feed_dir)
    return marts.dismissal_kinds(b.deliveries_clean, b.fact_matches)


def batting_leaderboard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top ten career run scorers."""
    return marts.batting_leaderboard(_default(spark, feed_dir).batting_mart)


def bowling_leaderboard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top ten career wicket takers, economy breaking ties."""
    return marts.bowling_leaderboard(_default(spark, feed_dir).bowling_mart)


def leaderboard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top ten run scorers of each calendar year."""
    return marts.yearly_batting_leaderboard(batting_season_stats(spark, feed_dir))


def standings_leaderboard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top three teams of each year by wins, runs breaking ties."""
    return marts.standings_leaderboard(_default(spark, feed_dir).standings_mart)


# --- reports -----------------------------------------------------------------


def innings_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Runs, wickets, balls and legal balls of every innings."""
    return reports.innings_totals(_default(spark, feed_dir).deliveries_clean)


def team_head_to_head(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Record of every pair of teams that met."""
    b = _default(spark, feed_dir)
    return reports.head_to_head(b.fact_matches, b.dim_teams)


def venue_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Matches, decided matches and toss-winner wins per venue."""
    b = _default(spark, feed_dir)
    return reports.venue_results(b.fact_matches, b.dim_venues)


def umpire_match_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Matches officiated by each umpire."""
    b = _default(spark, feed_dir)
    return reports.umpire_matches(b.fact_matches, b.dim_umpires)


def mvp_award_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Player-of-the-match awards per player."""
    b = _default(spark, feed_dir)
    return reports.mvp_awards(b.fact_matches, b.dim_players)


def season_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Matches, no results, ties, rain-rule results and teams per season."""
    return reports.season_summary(_default(spark, feed_dir).matches_clean)


def fielder_dismissals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Catches, run-outs and stumpings per fielder."""
    b = _default(spark, feed_dir)
    return reports.fielder_dismissals(b.deliveries_clean, b.players)


def name_variant_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Player names written in more than one spelling in the ball feed."""
    return reports.name_variants(_default(spark, feed_dir).raw_deliveries)


def misaligned_after_repair(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Kept match rows still misaligned after the repair (an unclosed venue quote)."""
    return reports.misaligned_rows(_single(spark, feed_dir).latest)


def match_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw match ids delivered with differing content in different lines."""
    return reports.match_versions(_default(spark, feed_dir).raw_matches)


def stray_header_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Header lines that landed inside ball files as data rows, per file."""
    return reports.stray_headers(_default(spark, feed_dir).ball_rows)


def duplicate_ball_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw ball rows that occur more than once with identical fields."""
    return reports.duplicate_rows(_default(spark, feed_dir).raw_deliveries)


def late_ball_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per landed file, ball rows arriving more than 30 days after their match."""
    b = _single(spark, feed_dir)
    return reports.late_rows(b.ball_rows, b.matches_clean, days=30)


def duplicate_match_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Match ids on more than one raw line, with spellings and files."""
    return reports.duplicate_match_ids(_default(spark, feed_dir).raw_matches)


def orphan_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ball rows whose match id is missing or unknown, per match id."""
    b = _single(spark, feed_dir)
    return reports.orphan_deliveries(b.deliveries_clean, b.matches_clean)


def matches_without_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean matches that no ball row refers to."""
    b = _single(spark, feed_dir)
    return reports.matches_without_deliveries(b.matches_clean, b.deliveries_clean)


def unresolved_fact_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per fact id column: null ids and names that found no dimension member."""
    b = _default(spark, feed_dir)
    return reports.unresolved_keys(b.matches_keyed, b.deliveries_keyed)


def fact_row_reconcile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each fact's row count against its clean source."""
    b = _default(spark, feed_dir)
    return reports.row_reconcile(b.matches_clean, b.fact_matches, b.deliveries_clean, b.fact_deliveries)


def distinct_mvps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct player-of-the-match names of clean matches."""
    return reports.distinct_mvps(_single(spark, feed_dir).matches_clean)


def umpire_count(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Number of distinct umpires in the default umpire dimension."""
    return reports.umpire_count(_single(spark, feed_dir).dim_umpires)


def approx_distinct_batters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct batters per batting team."""
    return reports.approx_batters(_default(spark, feed_dir).deliveries_clean)


def approx_innings_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated median and 90th percentile innings score of every batter."""
    return reports.innings_quantiles(_default(spark, feed_dir).deliveries_clean)


# --- players and matches as they stand ----------------------------------------


def current_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One current row per ball: re-sent and twice-loaded balls count once, the latest correction wins."""
    return _default(spark, feed_dir).current_deliveries


def match_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every version of each match record with the time it was valid."""
    return _default(spark, feed_dir).match_history


def player_registry(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One entry per player across all spellings, with the full name from the curated list."""
    b = _default(spark, feed_dir)
    return players.player_registry(players.player_names(b.raw_matches, b.raw_deliveries), b.player_names)


def match_scorecards(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each player's batting, dismissal and bowling figures in every innings."""
    b = _default(spark, feed_dir)
    return players.match_scorecards(b.current_deliveries, b.player_spellings)


def player_form(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Runs of every batter match by match, with the average over the last ten."""
    b = _default(spark, feed_dir)
    return players.player_form(b.current_deliveries, b.player_spellings, current.match_dates(b.match_history))


def match_result_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The recorded result, winner and margin of every match against its balls."""
    b = _default(spark, feed_dir)
    return analysis.match_result_audit(b.current_deliveries, b.match_history)


def player_run_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Runs that each player's balls added to what their innings could expect, batting and bowling."""
    b = _default(spark, feed_dir)
    return analysis.player_run_values(b.current_deliveries, b.player_spellings, b.keep)


def player_team_spells(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which teams each player belonged to, and when."""
    b = _default(spark, feed_dir)
    return analysis.player_team_spells(b.current_deliveries, b.player_spellings, b.keep(current.match_dates(b.match_history)))


def restated_runs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Why batting totals moved: balls and runs that each landed file changed for each batter."""
    b = _default(spark, feed_dir)
    return analysis.restated_runs(b.raw_deliveries, b.player_spellings)


def venue_registry(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One entry per ground and city across all the names a ground goes by."""
    return analysis.venue_registry(_default(spark, feed_dir).match_history)


def performance_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Batting and bowling figures at every grain of batter, bowler, venue and year, stored for reports."""
    b, store = _default(spark, feed_dir), _own_store(spark, feed_dir, "performance_cube")
    cube = analysis.performance_cube(b.current_deliveries, b.player_spellings, b.match_history, current.matches_with_balls(b.raw_deliveries))
    return store.write(cube, "gold", "performance_cube")


def batter_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Runs per ball to expect of every batter in each year, the coming one included."""
    b = _default(spark, feed_dir)
    return analysis.batter_forecast(b.current_deliveries, b.player_spellings, b.keep(current.match_dates(b.match_history)))


def adjusted_player_ratings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Runs per ball of every batter and bowler, allowing for the strength of their opponents."""
    b = _default(spark, feed_dir)
    return models.adjusted_ratings(b.current_deliveries, b.player_spellings, b.keep)


def chase_win_probability(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How likely the batting side is to win, after every ball of a chase."""
    b = _default(spark, feed_dir)
    return models.chase_probabilities(b.keep(models.chase_states(b.current_deliveries)))


# --- checks ------------------------------------------------------------------


def check_unique(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Match ids breaking the primary key of the clean match table."""
    return quality.match_key_violations(_single(spark, feed_dir).matches_clean)


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Null counts of the match id and the dimension names."""
    b = _default(spark, feed_dir)
    return quality.required_nulls(b.matches_clean, b.dim_teams, b.dim_venues, b.dim_players, b.dim_umpires)


def match_widths(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw match values wider than their declared widths."""
    return quality.match_widths(_default(spark, feed_dir).raw_matches)


def ball_widths(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw and clean delivery values wider than their declared widths."""
    b = _default(spark, feed_dir)
    return quality.ball_widths(b.raw_deliveries, b.deliveries_clean)


def check_widths(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every declared width check: raw match and ball values, and narrower clean and fact columns."""
    b = _default(spark, feed_dir)
    return quality.all_widths(b.raw_matches, b.raw_deliveries, b.deliveries_clean, b.fact_matches)


def cast_failure_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Non-missing raw values that failed to convert, per typed column."""
    b = _default(spark, feed_dir)
    return quality.cast_failures(b.repaired, b.raw_deliveries)


# --- stored warehouse --------------------------------------------------------


def warehouse_rebuild(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild every stored layer from the feed and report each table's row count."""
    return rebuild.rebuild_warehouse(spark, feed_dir, rebuild.default_store(spark, feed_dir))


def mart_views(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the three marts as live views over the stored star schema; rows per view."""
    store = rebuild.default_store(spark, feed_dir)
    rebuild.rebuild_warehouse(spark, feed_dir, store)
    return rebuild.mart_view_counts(spark, store)


def strict_match_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load matches under the declared keys and strict dates; offending rows are set aside with their reason."""
    return rebuild.load_matches(_default(spark, feed_dir), _own_store(spark, feed_dir, "strict_match_load"))


def full_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reload the stored clean tables twice; row counts after the second reload."""
    store = rebuild.default_store(spark, feed_dir, name="refresh", prefix="crease_refresh")
    return rebuild.reload_clean_tables(spark, feed_dir, store, times=2)


def monolith_rebuild(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild the clean layer by the alternative rules; row count per table."""
    store = rebuild.default_store(spark, feed_dir, name="monolith", prefix="crease_monolith")
    return rebuild.rebuild_monolith(spark, feed_dir, store)

