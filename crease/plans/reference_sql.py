"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

These statements are a second, independent formulation used to test the Spark
jobs: the repair is written as the original step-by-step recursion rather than
the closed form, and every star-schema report is computed through name keys
instead of surrogate ids. They read the landed tables ``match_lines``,
``ball_rows`` and ``player_names`` as views of those names. Queries whose
output carries surrogate ids (numbered in an open order) have no statement here.

Rates are rounded half away from zero on their exact value, in integers.
Conditional counts coalesce their condition, because DuckDB's ``count_if``
yields NULL rather than 0 when every condition in a group is NULL.
"""

from __future__ import annotations

_NUMERIC = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _int(x: str) -> str:
    """Lenient integer of a text expression."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END)"


def _dec(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\\.[0-9]*)?') THEN TRY_CAST(trim({x}) AS DECIMAL(4,1)) END)"


def _na(x: str) -> str:
    return f"(lower(rtrim({x})) = 'na')"


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT {_na(x)})"


def _key(x: str) -> str:
    return f"lower(rtrim({x}))"


def _rate(num: str, den: str, scale: int, places: int) -> str:
    """num / den * scale rounded half away from zero to ``places`` decimals (exact, in integers)."""
    n = f"(CAST({num} AS BIGINT) * {scale * 10 ** places})"
    d = f"CAST({den} AS BIGINT)"
    return f"(CAST(sign({n}) * ((abs({n}) * 2 + {d}) // (2 * {d})) AS DOUBLE) / {10 ** places})"


_MOVABLE = ["venue", "team1", "team2", "toss_winner", "toss_decision", "winner", "result", "result_margin",
            "target_runs", "target_overs", "super_over", "method", "umpire1"]
_FIELDS = ["id", "season", "city", "match_date", "match_type", "player_of_match", *_MOVABLE, "umpire2"]
_BALL = ["match_id", "inning", "batting_team", "bowling_team", "over_no", "ball", "batter", "bowler", "non_striker",
         "batsman_runs", "extra_runs", "total_runs", "extras_type", "is_wicket", "player_dismissed", "dismissal_kind",
         "fielder"]

_split_cols = ",\n    ".join(f"nullif(p[{i + 1}], '') AS {c}" for i, c in enumerate(_FIELDS[:-1]))
_step_cols = ", ".join(
    ["venue || ',' || team1"] + _MOVABLE[2:] + [
        "CASE WHEN strpos(umpire2, ',') > 0 THEN left(umpire2, strpos(umpire2, ',') - 1) ELSE umpire2 END",
        "CASE WHEN strpos(umpire2, ',') > 0 THEN substr(umpire2, strpos(umpire2, ',') + 1) ELSE '' END",
    ]
)

# Raw, repaired, kept and clean match rows.
MATCH_CTES = f"""
lines AS (
  SELECT source_file, line_no, landed_at, regexp_replace(line, '\\r$', '') AS text
  FROM match_lines WHERE line_no <> 1
),
bronze AS (
  SELECT
    {_split_cols},
    nullif(array_to_string(p[20:], ','), '') AS umpire2,
    source_file, line_no, landed_at
  FROM (SELECT *, string_split(text, ',') AS p FROM lines WHERE text <> '')
),
steps AS (
  SELECT source_file, line_no, 0 AS depth, {", ".join(_MOVABLE)}, umpire2 FROM bronze
  UNION ALL
  SELECT source_file, line_no, depth + 1, {_step_cols}
  FROM steps
  WHERE depth < 5
    AND NOT (result_margin IS NULL OR {_na('result_margin')} OR regexp_full_match(result_margin, {_NUMERIC}))
),
repaired AS (
  SELECT b.id, b.season, b.city, b.match_date, b.match_type, b.player_of_match,
         {", ".join('s.' + c for c in _MOVABLE)}, s.umpire2, s.depth, b.source_file, b.line_no, b.landed_at
  FROM bronze b
  JOIN (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY depth DESC) = 1) s
    USING (source_file, line_no)
),
kept AS (
  SELECT * FROM repaired
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC, landed_at DESC, source_file DESC, line_no DESC) = 1
),
clean AS (
  SELECT
    {_int('id')} AS id,
    CASE WHEN strpos(season, '/') > 0 THEN {_int('left(season, 4)')} ELSE {_int('season')} END AS season,
    trim(city) AS city,
    CASE WHEN regexp_full_match(match_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(match_date AS DATE) END
      AS match_date,
    trim(match_type) AS match_type, trim(player_of_match) AS player_of_match, trim(venue) AS venue,
    trim(team1) AS team1, trim(team2) AS team2, trim(toss_winner) AS toss_winner,
    trim(toss_decision) AS toss_decision, trim(winner) AS winner, trim(result) AS result,
    CASE WHEN result_margin IS NULL OR {_na('result_margin')} THEN 0 ELSE {_int('result_margin')} END AS result_margin,
    CASE WHEN target_runs IS NULL OR {_na('target_runs')} THEN 0 ELSE {_int('target_runs')} END AS target_runs,
    CASE WHEN target_overs IS NULL OR {_na('target_overs')} THEN CAST(0 AS DECIMAL(4,1)) ELSE {_dec('target_overs')} END
      AS target_overs,
    trim(super_over) AS super_over, trim(method) AS method, trim(umpire1) AS umpire1, trim(umpire2) AS umpire2
  FROM kept
)"""

# Clean deliveries.
BALL_CTES = f"""
dclean AS (
  SELECT
    {_int('match_id')} AS match_id, {_int('inning')} AS inning,
    trim(batting_team) AS batting_team, trim(bowling_team) AS bowling_team,
    {_int('over_no')} AS over_no, {_int('ball')} AS ball,
    trim(batter) AS batter, trim(bowler) AS bowler, trim(non_striker) AS non_striker,
    {_int('batsman_runs')} AS batsman_runs, {_int('extra_runs')} AS extra_runs, {_int('total_runs')} AS total_runs,
    CASE WHEN extras_type IS NULL OR upper(trim(extras_type)) = 'NA' THEN 'NA' ELSE trim(extras_type) END AS extras_type,
    CASE WHEN lower(trim(is_wicket)) IN ('1', 'true', 'yes') THEN 1 ELSE 0 END AS is_wicket,
    trim(player_dismissed) AS player_dismissed, trim(dismissal_kind) AS dismissal_kind, trim(fielder) AS fielder,
    source_file, line_no, landed_at
  FROM ball_rows
)"""

# Members of the default build, by name key: teams, players after the sync, umpires, venues.
STAR_CTES = f"""
teams AS (
  SELECT {_key('t')} AS k, min(t) AS team_name FROM (
    SELECT trim(team1) AS t FROM clean WHERE {_present('team1')}
    UNION ALL SELECT trim(team2) FROM clean WHERE {_present('team2')}
  ) GROUP BY 1
),
mvps AS (
  SELECT {_key('t')} AS k, min(t) AS player_name FROM (
    SELECT trim(player_of_match) AS t FROM clean WHERE {_present('player_of_match')}
  ) GROUP BY 1
),
roster AS (
  SELECT {_key('n')} AS k, min(n) AS player_name FROM (
    SELECT unnest([batter, bowler, non_striker, player_dismissed, fielder]) AS n FROM dclean
  ) WHERE n IS NOT NULL GROUP BY 1
),
players AS (
  SELECT k, player_name FROM mvps
  UNION ALL
  SELECT r.k, r.player_name FROM roster r ANTI JOIN mvps m ON r.k = m.k WHERE r.k <> 'na'
),
umpires AS (
  SELECT {_key('t')} AS k, min(t) AS umpire_name FROM (
    SELECT trim(umpire1) AS t FROM clean WHERE {_present('umpire1')}
    UNION ALL SELECT trim(umpire2) FROM clean WHERE {_present('umpire2')}
  ) GROUP BY 1
),
venues AS (
  SELECT {_key('v')} AS vk, {_key('c')} AS ck, min(v) AS venue_name, min(c) AS city FROM (
    SELECT trim(venue) AS v, coalesce(trim(city), 'Unknown City') AS c FROM clean WHERE {_present('venue')}
  ) GROUP BY 1, 2
),
fm AS (
  SELECT c.*, CAST(year(c.match_date) AS INTEGER) AS match_year,
         t1.team_name AS team1_name, t2.team_name AS team2_name,
         tw.team_name AS toss_name, w.team_name AS winner_name,
         u1.umpire_name AS umpire1_name, u2.umpire_name AS umpire2_name,
         p.player_name AS mvp_name, v.venue_name AS venue_member, v.city AS venue_city
  FROM clean c
  LEFT JOIN teams t1 ON {_key('c.team1')} = t1.k
  LEFT JOIN teams t2 ON {_key('c.team2')} = t2.k
  LEFT JOIN teams tw ON {_key('c.toss_winner')} = tw.k
  LEFT JOIN teams w ON {_key('c.winner')} = w.k
  LEFT JOIN umpires u1 ON {_key('c.umpire1')} = u1.k
  LEFT JOIN umpires u2 ON {_key('c.umpire2')} = u2.k
  LEFT JOIN mvps p ON {_key('c.player_of_match')} = p.k
  LEFT JOIN venues v ON {_key('c.venue')} = v.vk AND {_key("coalesce(c.city, 'Unknown City')")} = v.ck
),
fd AS (
  SELECT d.*, bt.team_name AS batting_name, pb.player_name AS batter_name, pw.player_name AS bowler_name,
         pf.player_name AS fielder_name
  FROM dclean d
  LEFT JOIN teams bt ON {_key('d.batting_team')} = bt.k
  LEFT JOIN players pb ON {_key('d.batter')} = pb.k
  LEFT JOIN players pw ON {_key('d.bowler')} = pw.k
  LEFT JOIN players pf ON {_key('d.fielder')} = pf.k
),
years AS (SELECT id AS match_id, match_year FROM fm WHERE id IS NOT NULL)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes) + "\n"


_ALL = (MATCH_CTES, BALL_CTES, STAR_CTES)

BRONZE_MATCHES_SQL = _with(MATCH_CTES) + f"SELECT {', '.join(_FIELDS)}, source_file, line_no FROM bronze"

BRONZE_DELIVERIES_SQL = f"SELECT {', '.join(_BALL)}, source_file, line_no FROM ball_rows"

SHIFT_DEPTH_SQL = _with(MATCH_CTES) + "SELECT source_file, line_no, CAST(depth AS INTEGER) AS depth FROM repaired"

REPAIR_SHIFTED_ROWS_SQL = _with(MATCH_CTES) + (
    f"SELECT source_file, line_no, CAST(depth AS INTEGER) AS depth, {', '.join(_FIELDS)} FROM repaired"
)

LATEST_PER_KEY_SQL = _with(MATCH_CTES) + (
    f"SELECT {', '.join(_FIELDS)}, CAST(depth AS INTEGER) AS depth, source_file, line_no FROM kept"
)

REPAIR_DEPTH_PROFILE_SQL = _with(MATCH_CTES) + (
    "SELECT CAST(depth AS INTEGER) AS depth, count(*) AS row_count FROM repaired GROUP BY depth"
)

SEASON_NORMALIZE_SQL = _with(MATCH_CTES) + f"""
SELECT season AS raw_season,
       CASE WHEN strpos(season, '/') > 0 THEN {_int('left(season, 4)')} ELSE {_int('season')} END AS season,
       count(*) AS row_count
FROM bronze GROUP BY season"""

SENTINEL_DEFAULTS_SQL = _with(MATCH_CTES) + f"""
SELECT source_file, line_no,
  CASE WHEN result_margin IS NULL OR {_na('result_margin')} THEN 0 ELSE {_int('result_margin')} END AS result_margin,
  CASE WHEN target_runs IS NULL OR {_na('target_runs')} THEN 0 ELSE {_int('target_runs')} END AS target_runs,
  CASE WHEN target_overs IS NULL OR {_na('target_overs')} THEN CAST(0 AS DECIMAL(4,1)) ELSE {_dec('target_overs')} END
    AS target_overs
FROM repaired"""

WICKET_FLAG_SQL = """
SELECT is_wicket AS raw_value,
       CASE WHEN lower(trim(is_wicket)) IN ('1', 'true', 'yes') THEN 1 ELSE 0 END AS is_wicket,
       count(*) AS row_count
FROM ball_rows GROUP BY is_wicket"""

MATCHES_CLEAN_SQL = _with(MATCH_CTES) + "SELECT * FROM clean"

DELIVERIES_CLEAN_SQL = _with(BALL_CTES) + "SELECT * EXCLUDE (source_file, line_no, landed_at) FROM dclean"

MISALIGNED_AFTER_REPAIR_SQL = _with(MATCH_CTES) + """
SELECT id, CAST(depth AS INTEGER) AS depth, venue, team1, team2, result_margin FROM kept
WHERE coalesce(starts_with(venue, '"') AND NOT ends_with(venue, '"'), false) OR coalesce(ends_with(team1, '"'), false)"""

MATCH_CORRECTIONS_SQL = _with(MATCH_CTES) + f"""
SELECT id, count(*) AS versions, min(f) AS first_landed, max(l) AS last_landed FROM (
  SELECT {', '.join(_FIELDS)}, min(landed_at) AS f, max(landed_at) AS l FROM bronze WHERE id IS NOT NULL
  GROUP BY ALL
) GROUP BY id HAVING count(*) >= 2"""

DUPLICATE_MATCH_IDS_SQL = _with(MATCH_CTES) + f"""
SELECT match_id, count(*) AS line_count, count(DISTINCT raw) AS spelling_count,
       count(DISTINCT source_file) AS file_count
FROM (SELECT {_int('id')} AS match_id, id AS raw, source_file FROM bronze WHERE id IS NOT NULL)
WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) >= 2"""

STRAY_HEADER_ROWS_SQL = """
SELECT source_file, count(*) AS header_rows FROM ball_rows
WHERE lower(trim(match_id)) = 'match_id' AND lower(trim(inning)) = 'inning' AND lower(trim(batter)) = 'batter'
GROUP BY source_file"""

DUPLICATE_BALL_ROWS_SQL = f"""
SELECT {', '.join(_BALL)}, count(*) AS copies, count(DISTINCT source_file) AS file_count
FROM ball_rows GROUP BY ALL HAVING count(*) >= 2"""

LATE_BALL_ROWS_SQL = _with(MATCH_CTES) + f"""
, dates AS (SELECT id, min(match_date) AS d FROM clean WHERE id IS NOT NULL AND match_date IS NOT NULL GROUP BY id)
SELECT b.source_file, count(*) AS late_rows, max(date_diff('day', dates.d, CAST(b.landed_at AS DATE))) AS max_delay_days
FROM (SELECT {_int('match_id')} AS mid, source_file, landed_at FROM ball_rows) b
JOIN dates ON b.mid = dates.id
WHERE b.landed_at > CAST(dates.d + INTERVAL 30 DAY AS TIMESTAMP)
GROUP BY b.source_file"""

INNINGS_TOTALS_SQL = _with(BALL_CTES) + """
SELECT match_id, inning, min(batting_team) AS batting_team, sum(total_runs)::BIGINT AS runs,
       sum(is_wicket)::BIGINT AS wickets, count(*) AS balls,
       count_if(coalesce(lower(extras_type) NOT IN ('wides', 'noballs'), true)) AS legal_balls
FROM dclean WHERE match_id IS NOT NULL AND inning IS NOT NULL GROUP BY match_id, inning"""

ORPHAN_DELIVERIES_SQL = _with(*_ALL[:2]) + """
SELECT match_id, count(*) AS ball_count, sum(total_runs)::BIGINT AS run_total FROM dclean d
WHERE d.match_id IS NULL OR NOT EXISTS (SELECT 1 FROM clean c WHERE c.id = d.match_id)
GROUP BY match_id"""

MATCHES_WITHOUT_DELIVERIES_SQL = _with(*_ALL[:2]) + """
SELECT id AS match_id, match_date, result FROM clean c
WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dclean d WHERE d.match_id = c.id)"""

CHECK_UNIQUE_SQL = _with(MATCH_CTES) + "SELECT id AS match_id, count(*) AS row_count FROM clean GROUP BY id HAVING count(*) >= 2"

DISTINCT_MVPS_SQL = _with(MATCH_CTES) + f"""
SELECT min(player_of_match) AS player_of_match FROM clean WHERE player_of_match IS NOT NULL
GROUP BY {_key('player_of_match')}"""

PLAYER_ROSTER_SQL = _with(BALL_CTES) + f"""
SELECT min(n) AS player_name FROM (
  SELECT unnest([batter, bowler, non_striker, player_dismissed, fielder]) AS n FROM dclean
) WHERE n IS NOT NULL GROUP BY {_key('n')}"""

UMPIRE_COUNT_SQL = _with(*_ALL) + "SELECT count(*) AS umpire_count FROM umpires"

SEASON_SUMMARY_SQL = _with(MATCH_CTES) + f"""
, base AS (
  SELECT season, count(*) AS matches, count_if(coalesce(lower(result) = 'no result', false)) AS no_result,
         count_if(coalesce(lower(result) = 'tie', false)) AS ties, count_if(coalesce(lower(method) = 'd/l', false)) AS rain_rule
  FROM clean GROUP BY season
), sides AS (
  SELECT season, count(DISTINCT {_key('t')}) AS teams FROM (
    SELECT season, team1 AS t FROM clean UNION ALL SELECT season, team2 FROM clean
  ) WHERE {_present('t')} GROUP BY season
)
SELECT b.season, b.matches, b.no_result, b.ties, b.rain_rule, coalesce(s.teams, 0) AS teams
FROM base b LEFT JOIN sides s ON b.season IS NOT DISTINCT FROM s.season"""

TEAM_MATCH_BASE_SQL = _with(*_ALL) + f"""
, base AS (
  SELECT f.*, x.team_name FROM (SELECT row_number() OVER () AS rid, * FROM fm) f,
       LATERAL (SELECT DISTINCT unnest([f.team1_name, f.team2_name]) AS team_name) x
  WHERE x.team_name IS NOT NULL
)
SELECT team_name, id AS match_id, match_year,
       CASE WHEN winner_name = team_name THEN 1 ELSE 0 END AS is_win,
       CASE WHEN toss_name = team_name THEN 1 ELSE 0 END AS is_toss_win
FROM base"""

TEAM_YEAR_RESULTS_SQL = _with(*_ALL) + """
, base AS (
  SELECT f.*, x.team_name FROM (SELECT row_number() OVER () AS rid, * FROM fm) f,
       LATERAL (SELECT DISTINCT unnest([f.team1_name, f.team2_name]) AS team_name) x
  WHERE x.team_name IS NOT NULL
)
SELECT team_name, match_year, count(id) AS total_matches_played,
       sum(CASE WHEN winner_name = team_name THEN 1 ELSE 0 END)::BIGINT AS total_wins,
       sum(CASE WHEN toss_name = team_name THEN 1 ELSE 0 END)::BIGINT AS toss_wins
FROM base GROUP BY team_name, match_year"""

TEAM_YEAR_RUNS_SQL = _with(*_ALL) + """
SELECT d.batting_name AS team_name, y.match_year, sum(d.total_runs)::BIGINT AS total_runs
FROM fd d JOIN years y ON d.match_id = y.match_id
GROUP BY d.batting_name, y.match_year"""

MART_TEAM_STANDINGS_SQL = _with(*_ALL) + """
, base AS (
  SELECT f.*, x.team_name FROM (SELECT row_number() OVER () AS rid, * FROM fm) f,
       LATERAL (SELECT DISTINCT unnest([f.team1_name, f.team2_name]) AS team_name) x
  WHERE x.team_name IS NOT NULL
), results AS (
  SELECT team_name, match_year, count(id) AS total_matches_played,
         sum(CASE WHEN winner_name = team_name THEN 1 ELSE 0 END)::BIGINT AS total_wins,
         sum(CASE WHEN toss_name = team_name THEN 1 ELSE 0 END)::BIGINT AS toss_wins
  FROM base GROUP BY team_name, match_year
), runs AS (
  SELECT d.batting_name AS team_name, y.match_year, sum(d.total_runs)::BIGINT AS total_runs
  FROM fd d JOIN years y ON d.match_id = y.match_id GROUP BY ALL
)
SELECT r.team_name, r.match_year, r.total_matches_played, r.total_wins, r.toss_wins,
       coalesce(u.total_runs, 0)::BIGINT AS total_runs_this_year
FROM results r LEFT JOIN runs u ON r.team_name = u.team_name AND r.match_year = u.match_year"""

_BATTING = f"""
SELECT batter_name AS batsman_name, count(*) AS balls_faced, sum(batsman_runs)::BIGINT AS total_runs,
       {_rate('sum(batsman_runs)', 'count(*)', 100, 2)} AS strike_rate,
       count_if(coalesce(batsman_runs = 4, false)) AS total_fours,
       count_if(coalesce(batsman_runs = 6, false)) AS total_sixes
FROM fd WHERE batter_name IS NOT NULL GROUP BY batter_name"""

_BOWLING = f"""
SELECT bowler_name, count(*) AS balls_bowled,
       {_rate('count(*)', '6', 1, 1)} AS overs_bowled,
       (sum(total_runs) - sum(extra_runs))::BIGINT AS runs_conceded, sum(is_wicket)::BIGINT AS total_wickets,
       {_rate('sum(total_runs) - sum(extra_runs)', 'count(*)', 6, 2)} AS economy_rate
FROM fd WHERE bowler_name IS NOT NULL GROUP BY bowler_name HAVING count(*) >= 6"""

BATTING_LEADERBOARD_SQL = _with(*_ALL) + f"""
, mart AS ({_BATTING})
SELECT CAST(row_number() OVER (ORDER BY total_runs DESC NULLS LAST, batsman_name ASC) AS INTEGER) AS rank,
       batsman_name, total_runs, balls_faced, strike_rate
FROM mart ORDER BY rank LIMIT 10"""

BOWLING_LEADERBOARD_SQL = _with(*_ALL) + f"""
, mart AS ({_BOWLING})
SELECT CAST(row_number() OVER (ORDER BY total_wickets DESC NULLS LAST, economy_rate ASC NULLS LAST,
                                  bowler_name ASC NULLS LAST) AS INTEGER) AS rank,
       bowler_name, total_wickets, economy_rate, balls_bowled
FROM mart ORDER BY rank LIMIT 10"""

STANDINGS_LEADERBOARD_SQL = MART_TEAM_STANDINGS_SQL.replace(
    "\nSELECT r.team_name, r.match_year,", "\n, standings AS (SELECT r.team_name, r.match_year,", 1
) + """)
SELECT match_year, rank, team_name, total_wins, total_matches_played, total_runs_this_year FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY match_year ORDER BY total_wins DESC NULLS LAST,
                 total_runs_this_year DESC NULLS LAST, team_name ASC) AS INTEGER) AS rank
  FROM standings WHERE match_year IS NOT NULL
) WHERE rank <= 3"""

_BATTING_SEASONS = f"""
SELECT d.batter_name AS batsman_name, y.match_year, count(*) AS balls_faced,
       sum(d.batsman_runs)::BIGINT AS total_runs, {_rate('sum(d.batsman_runs)', 'count(*)', 100, 2)} AS strike_rate
FROM fd d JOIN years y ON d.match_id = y.match_id
WHERE d.batter_name IS NOT NULL GROUP BY d.batter_name, y.match_year"""

BATTING_SEASON_STATS_SQL = _with(*_ALL) + _BATTING_SEASONS

YEARLY_BATTING_LEADERBOARD_SQL = _with(*_ALL) + f"""
, stats AS ({_BATTING_SEASONS})
SELECT match_year, rank, batsman_name, total_runs, balls_faced, strike_rate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY match_year ORDER BY total_runs DESC NULLS LAST,
                 batsman_name ASC) AS INTEGER) AS rank
  FROM stats WHERE match_year IS NOT NULL
) WHERE rank <= 10"""

BOWLING_SEASON_STATS_SQL = _with(*_ALL) + """
SELECT d.bowler_name, y.match_year, count(*) AS balls_bowled,
       (sum(d.total_runs) - sum(d.extra_runs))::BIGINT AS runs_conceded, sum(d.is_wicket)::BIGINT AS total_wickets
FROM fd d JOIN years y ON d.match_id = y.match_id
WHERE d.bowler_name IS NOT NULL GROUP BY d.bowler_name, y.match_year"""

PLAYER_CAREER_SPAN_SQL = _with(*_ALL) + """
, involved AS (
  SELECT DISTINCT match_id, player_name FROM (
    SELECT match_id, unnest([batter_name, bowler_name]) AS player_name FROM fd
  ) WHERE player_name IS NOT NULL
)
SELECT i.player_name, min(y.match_year) AS first_year, max(y.match_year) AS last_year,
       count(DISTINCT i.match_id) AS matches
FROM involved i JOIN years y ON i.match_id = y.match_id GROUP BY i.player_name"""

OVER_PHASE_SCORING_SQL = _with(*_ALL) + f"""
, phased AS (
  SELECT d.*, CASE WHEN over_no BETWEEN 0 AND 5 THEN 'powerplay' WHEN over_no BETWEEN 6 AND 14 THEN 'middle'
                   WHEN over_no BETWEEN 15 AND 19 THEN 'death' END AS phase
  FROM fd d WHERE inning IN (1, 2)
), agg AS (
  SELECT p.batting_name AS team_name, y.match_year, p.phase, sum(p.total_runs)::BIGINT AS runs, count(*) AS balls,
         count_if(coalesce(lower(p.extras_type) NOT IN ('wides', 'noballs'), true)) AS legal_balls,
         sum(p.is_wicket)::BIGINT AS wickets
  FROM phased p JOIN years y ON p.match_id = y.match_id
  WHERE p.phase IS NOT NULL GROUP BY ALL
)
SELECT team_name, match_year, phase, runs, balls, legal_balls, wickets,
       CASE WHEN legal_balls > 0 THEN {_rate('runs', 'legal_balls', 6, 2)} END AS run_rate
FROM agg"""

EXTRAS_CONCEDED_SQL = _with(*_ALL) + f"""
, bowled AS (
  SELECT d.match_id, lower(d.extras_type) AS extras_type, d.extra_runs, t.team_name
  FROM dclean d LEFT JOIN teams t ON {_key('d.bowling_team')} = t.k
  WHERE lower(d.extras_type) <> 'na'
)
SELECT b.team_name, y.match_year, b.extras_type, count(*) AS deliveries, sum(b.extra_runs)::BIGINT AS extra_runs
FROM bowled b JOIN years y ON b.match_id = y.match_id
GROUP BY b.team_name, y.match_year, b.extras_type"""

TOSS_DECISION_OUTCOMES_SQL = _with(*_ALL) + """
SELECT venue_member AS venue_name, venue_city AS city, match_year, lower(toss_decision) AS toss_decision,
       count(*) AS matches, count_if(coalesce(winner_name = toss_name, false)) AS toss_winner_won
FROM fm WHERE toss_name IS NOT NULL
GROUP BY venue_member, venue_city, match_year, lower(toss_decision)"""

DISMISSAL_KINDS_SQL = _with(*_ALL) + """
SELECT y.match_year, lower(d.dismissal_kind) AS dismissal_kind, count(*) AS wickets,
       count_if(coalesce(d.fielder IS NOT NULL AND lower(rtrim(d.fielder)) <> 'na', false)) AS with_fielder
FROM dclean d JOIN years y ON d.match_id = y.match_id
WHERE d.is_wicket = 1
GROUP BY y.match_year, lower(d.dismissal_kind)"""

FIELDER_DISMISSALS_SQL = _with(*_ALL) + """
SELECT fielder_name AS player_name,
       count_if(coalesce(lower(dismissal_kind) = 'caught', false)) AS catches,
       count_if(coalesce(lower(dismissal_kind) = 'run out', false)) AS run_outs,
       count_if(coalesce(lower(dismissal_kind) = 'stumped', false)) AS stumpings
FROM fd WHERE is_wicket = 1 AND fielder_name IS NOT NULL GROUP BY fielder_name"""

TEAM_HEAD_TO_HEAD_SQL = _with(*_ALL) + """
SELECT least(team1_name, team2_name) AS team_a, greatest(team1_name, team2_name) AS team_b, count(*) AS matches,
       count_if(coalesce(winner_name = least(team1_name, team2_name), false)) AS wins_a,
       count_if(coalesce(winner_name = greatest(team1_name, team2_name), false)) AS wins_b,
       count_if(winner_name IS NULL OR winner_name NOT IN (team1_name, team2_name)) AS no_winner
FROM fm WHERE team1_name IS NOT NULL AND team2_name IS NOT NULL AND team1_name <> team2_name
GROUP BY 1, 2"""

VENUE_RESULTS_SQL = _with(*_ALL) + """
SELECT venue_member AS venue_name, venue_city AS city, count(*) AS matches, count(winner_name) AS decided,
       count_if(coalesce(winner_name = toss_name, false)) AS toss_winner_won
FROM fm GROUP BY venue_member, venue_city"""

UMPIRE_MATCH_COUNTS_SQL = _with(*_ALL) + """
SELECT u.umpire_name, count(f.rid) AS matches FROM umpires u
LEFT JOIN (SELECT row_number() OVER () AS rid, umpire1_name, umpire2_name FROM fm) f
  ON u.umpire_name = f.umpire1_name OR u.umpire_name = f.umpire2_name
GROUP BY u.umpire_name"""

MVP_AWARD_COUNTS_SQL = _with(*_ALL) + """
SELECT m.player_name, count(f.mvp_name) AS awards FROM mvps m LEFT JOIN fm f ON f.mvp_name = m.player_name
GROUP BY m.player_name"""

NAME_VARIANT_REPORT_SQL = """
SELECT canonical, count(DISTINCT v) AS spellings, count(*) AS rows FROM (
  SELECT v, lower(nfc_normalize(trim(v))) AS canonical FROM (
    SELECT unnest([batter, bowler, non_striker, player_dismissed, fielder]) AS v FROM ball_rows
  ) WHERE v IS NOT NULL AND upper(trim(v)) <> 'NA'
) GROUP BY canonical HAVING count(DISTINCT v) >= 2"""

_MATCH_WIDTHS = {
    "id": 20, "season": 20, "city": 100, "match_date": 20, "match_type": 50, "player_of_match": 100, "venue": 150,
    "team1": 100, "team2": 100, "toss_winner": 100, "toss_decision": 50, "winner": 100, "result": 50,
    "result_margin": 50, "target_runs": 20, "target_overs": 20, "super_over": 5, "method": 20, "umpire1": 100,
    "umpire2": 100,
}
_BALL_WIDTHS = {
    "match_id": 20, "inning": 5, "batting_team": 200, "bowling_team": 200, "over_no": 5, "ball": 5, "batter": 100,
    "bowler": 100, "non_striker": 100, "batsman_runs": 5, "extra_runs": 5, "total_runs": 5, "extras_type": 50,
    "is_wicket": 5, "player_dismissed": 100, "dismissal_kind": 50, "fielder": 100,
}


def _width_rows(table: str, widths: dict[str, int], prefix: str = "") -> str:
    return "\nUNION ALL ".join(
        f"SELECT {prefix}'{c}' AS column_name, {w} AS width, count_if(coalesce(length(rtrim({c})) > {w}, false)) AS over_count FROM {table}"
        for c, w in widths.items()
    )


MATCH_WIDTHS_SQL = _with(MATCH_CTES) + _width_rows("bronze", _MATCH_WIDTHS)

ALL_WIDTHS_SQL = _with(MATCH_CTES, BALL_CTES) + "\nUNION ALL ".join([
    _width_rows("bronze", _MATCH_WIDTHS, "'bronze_matches' AS table_name, "),
    _width_rows("ball_rows", _BALL_WIDTHS, "'bronze_deliveries' AS table_name, "),
    _width_rows("dclean", {"batting_team": 100, "bowling_team": 100}, "'deliveries_clean' AS table_name, "),
    _width_rows("clean", {"toss_decision": 50, "result": 50}, "'fact_matches' AS table_name, "),
])

BALL_WIDTHS_SQL = _with(BALL_CTES) + _width_rows("ball_rows", _BALL_WIDTHS, "'bronze_deliveries' AS table_name, ") + (
    "\nUNION ALL " + _width_rows("dclean", {"batting_team": 100, "bowling_team": 100}, "'deliveries_clean' AS table_name, ")
)

_MATCH_CASTS = {
    "id": _int("id"),
    "season": f"CASE WHEN strpos(season, '/') > 0 THEN {_int('left(season, 4)')} ELSE {_int('season')} END",
    "match_date": "CASE WHEN regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(match_date AS DATE) END",
    "result_margin": f"CASE WHEN {_na('result_margin')} THEN 0 ELSE {_int('result_margin')} END",
    "target_runs": f"CASE WHEN {_na('target_runs')} THEN 0 ELSE {_int('target_runs')} END",
    "target_overs": f"CASE WHEN {_na('target_overs')} THEN 0 ELSE {_dec('target_overs')} END",
}

CAST_FAILURE_REPORT_SQL = _with(MATCH_CTES) + "\nUNION ALL ".join(
    [f"SELECT 'matches_clean' AS table_name, '{c}' AS column_name, "
     f"count_if(coalesce({_present(c)} AND ({expr}) IS NULL, false)) AS failed_count FROM repaired" for c, expr in _MATCH_CASTS.items()]
    + [f"SELECT 'deliveries_clean', '{c}', count_if(coalesce({_present(c)} AND {_int(c)} IS NULL, false)) FROM ball_rows"
       for c in ["match_id", "inning", "over_no", "ball", "batsman_runs", "extra_runs", "total_runs"]]
)


# The feed as it stands: one row per ball, players across spellings, match versions.
_NAMED = "CASE WHEN lower(trim({0})) NOT IN ('', 'na') THEN nfc_normalize(trim({0})) END"
_SUBSTITUTE = r"'^sub \((.*)\)$', 1, 'is'"
CURRENT_CTES = f"""
balls AS (
  SELECT *, count(DISTINCT (source_file, line_no)) OVER (PARTITION BY match_id, inning, over_no, ball) AS versions
  FROM dclean WHERE match_id IS NOT NULL AND inning IS NOT NULL AND over_no IS NOT NULL AND ball IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, inning, over_no, ball ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
),
names AS (
  SELECT DISTINCT {_NAMED.format('n')} AS name FROM (
    SELECT player_of_match AS n FROM bronze
    UNION ALL
    SELECT unnest([batter, bowler, non_striker, player_dismissed]
                  || coalesce(list_transform(string_split(fielder, ','), lambda x: CASE
                       WHEN regexp_matches(trim(x), '^sub \\(.*\\)$', 'is') THEN regexp_extract(trim(x), {_SUBSTITUTE}) ELSE x END), []))
    FROM ball_rows
    WHERE NOT coalesce(lower(trim(match_id)) = 'match_id' AND lower(trim(inning)) = 'inning' AND lower(trim(batter)) = 'batter', false)
  ) WHERE {_NAMED.format('n')} IS NOT NULL
),
registry AS (SELECT lower(name) AS player_key, min(name) AS player_name, count(*) AS spellings FROM names GROUP BY 1),
landed AS (
  SELECT * FROM repaired WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY depth DESC, source_file DESC, line_no DESC) = 1
),
changed AS (
  SELECT * FROM (SELECT *, hash({", ".join(_FIELDS)}) AS content, lag(hash({", ".join(_FIELDS)})) OVER (PARTITION BY id ORDER BY landed_at) AS before FROM landed)
  WHERE content IS DISTINCT FROM before
),
history AS (
  SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, {", ".join(_FIELDS[1:])}
  FROM changed WINDOW w AS (PARTITION BY id ORDER BY landed_at)
)"""
_STANDING = _with(MATCH_CTES, BALL_CTES, CURRENT_CTES)

CURRENT_DELIVERIES_SQL = _STANDING + """
SELECT match_id, inning, over_no, ball, batting_team, bowling_team, batter, bowler, non_striker, batsman_runs, extra_runs,
       total_runs, extras_type, is_wicket, player_dismissed, dismissal_kind, fielder, source_file, line_no, versions
FROM balls"""

MATCH_HISTORY_SQL = _STANDING + "SELECT * FROM history"

PLAYER_REGISTRY_SQL = _STANDING + f"""
SELECT r.player_key, r.player_name, coalesce(l.player_fullname, r.player_name) AS player_fullname, r.spellings
FROM registry r LEFT JOIN (
  SELECT lower(nfc_normalize(trim(player_name))) AS player_key, min(player_fullname) AS player_fullname FROM player_names GROUP BY 1
) l USING (player_key)"""

MATCH_SCORECARDS_SQL = _STANDING + f"""
, keyed AS (
  SELECT *, lower({_NAMED.format('batter')}) AS b, lower({_NAMED.format('bowler')}) AS w, lower({_NAMED.format('player_dismissed')}) AS o FROM balls
),
taking_part AS (
  SELECT match_id, inning, b AS k FROM keyed UNION SELECT match_id, inning, w FROM keyed
  UNION SELECT match_id, inning, o FROM keyed WHERE is_wicket = 1
),
batting AS (
  SELECT match_id, inning, b AS k, CAST(coalesce(sum(batsman_runs), 0) AS BIGINT) AS runs, count(*) AS faced,
         count(*) FILTER (batsman_runs = 4) AS fours, count(*) FILTER (batsman_runs = 6) AS sixes
  FROM keyed GROUP BY ALL
),
bowling AS (
  SELECT match_id, inning, w AS k, count(*) AS bowled,
         CAST(sum(coalesce(total_runs, 0) - coalesce(extra_runs, 0)) AS BIGINT) AS conceded, CAST(sum(is_wicket) AS BIGINT) AS wickets
  FROM keyed GROUP BY ALL
),
dismissed AS (
  SELECT match_id, inning, o AS k, dismissal_kind, w AS taker FROM keyed WHERE is_wicket = 1
  QUALIFY row_number() OVER (PARTITION BY match_id, inning, o ORDER BY over_no DESC, ball DESC) = 1
)
SELECT t.match_id, t.inning, r.player_name, coalesce(runs, 0) AS runs, coalesce(faced, 0) AS balls_faced, coalesce(fours, 0) AS fours,
       coalesce(sixes, 0) AS sixes, dismissal_kind, d.player_name AS dismissed_by, coalesce(bowled, 0) AS balls_bowled,
       coalesce(conceded, 0) AS runs_conceded, coalesce(wickets, 0) AS wickets
FROM taking_part t JOIN registry r ON t.k = r.player_key
LEFT JOIN batting USING (match_id, inning, k) LEFT JOIN bowling USING (match_id, inning, k) LEFT JOIN dismissed x USING (match_id, inning, k)
LEFT JOIN registry d ON x.taker = d.player_key"""

PLAYER_FORM_SQL = _STANDING + f"""
, dates AS (
  SELECT {_int('id')} AS match_id, min(TRY_CAST(match_date AS DATE)) AS match_date FROM history
  WHERE valid_to IS NULL AND regexp_full_match(match_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY 1
),
scores AS (
  SELECT lower({_NAMED.format('batter')}) AS player_key, match_id, CAST(coalesce(sum(batsman_runs), 0) AS BIGINT) AS runs FROM balls GROUP BY ALL
)
SELECT player_name, match_id, match_date, runs,
       avg(runs) OVER (PARTITION BY player_name ORDER BY match_date, match_id ROWS 9 PRECEDING) AS form_average
FROM scores JOIN dates USING (match_id) JOIN registry USING (player_key) WHERE match_date IS NOT NULL"""

STRICT_MATCH_LOAD_SQL = _with(MATCH_CTES) + f"""
SELECT id, match_id, CASE
  WHEN match_id IS NULL THEN 'id missing'
  WHEN count(*) OVER (PARTITION BY match_id) > 1 THEN 'id repeated'
  WHEN match_date IS NOT NULL AND NOT (regexp_full_match(match_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(match_date AS DATE) IS NOT NULL)
    THEN 'date unreadable'
  ELSE 'loaded' END AS status
FROM (SELECT *, {_int('id')} AS match_id FROM kept)"""

_RECORD_CTES = f"""
, records AS (
  SELECT id, {_int('id')} AS match_id, trim(venue) AS venue, lower(trim(result)) AS result, lower(trim(winner)) AS winner, upper(trim(method)) AS method,
         CASE WHEN regexp_full_match(match_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(match_date AS DATE) END AS match_date,
         coalesce({_int('result_margin')}, 0) AS margin, coalesce({_int('target_runs')}, 0) AS target_runs
  FROM history WHERE valid_to IS NULL
),
players AS (
  SELECT b.*, x.player_name AS batter_name, y.player_name AS bowler_name, z.player_name AS partner_name
  FROM balls b LEFT JOIN registry x ON lower({_NAMED.format('b.batter')}) = x.player_key
  LEFT JOIN registry y ON lower({_NAMED.format('b.bowler')}) = y.player_key LEFT JOIN registry z ON lower({_NAMED.format('b.non_striker')}) = z.player_key
)"""

MATCH_RESULT_AUDIT_SQL = _STANDING + _RECORD_CTES + """
, scores AS (
  SELECT match_id, inning, coalesce(sum(total_runs), 0) AS runs, sum(is_wicket) AS wickets, min(batting_team) AS team FROM balls GROUP BY ALL
),
found AS (
  SELECT r.*, a.team AS team1, b.team AS team2, b.wickets, CASE WHEN method = 'D/L' AND target_runs > 0 THEN target_runs ELSE a.runs + 1 END - b.runs AS short
  FROM records r JOIN scores a ON a.match_id = r.match_id AND a.inning = 1 JOIN scores b ON b.match_id = r.match_id AND b.inning = 2
),
judged AS (
  SELECT *, CASE WHEN short <= 0 THEN 'wickets' WHEN short = 1 THEN 'tie' ELSE 'runs' END AS found_result,
         CASE WHEN short <= 0 THEN team2 WHEN short > 1 THEN team1 END AS found_winner,
         CAST(CASE WHEN short <= 0 THEN 10 - wickets WHEN short > 1 THEN short - 1 END AS BIGINT) AS found_margin
  FROM found
)
SELECT id, match_id, found_result, found_winner, found_margin, CASE
  WHEN result IS DISTINCT FROM found_result THEN 'result' WHEN short = 1 THEN 'none'
  WHEN winner IS DISTINCT FROM lower(trim(found_winner)) THEN 'winner' WHEN margin IS DISTINCT FROM found_margin THEN 'margin' ELSE 'none' END AS differs
FROM judged"""

PLAYER_RUN_VALUES_SQL = _STANDING + _RECORD_CTES + """
, states AS (
  SELECT batter_name, bowler_name, match_id, inning, over_no, ball, coalesce(total_runs, 0) AS runs,
         coalesce(sum(is_wicket) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS down,
         sum(coalesce(total_runs, 0)) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest
  FROM players WINDOW w AS (PARTITION BY match_id, inning ORDER BY over_no, ball)
),
expected AS (SELECT *, avg(rest) OVER (PARTITION BY inning, over_no, ball, down) AS e FROM states),
valued AS (SELECT *, runs + coalesce(lead(e) OVER (PARTITION BY match_id, inning ORDER BY over_no, ball), 0) - e AS value FROM expected)
SELECT role, player_name, count(*) AS balls, round(sum(value), 6) AS run_value FROM (
  SELECT 'batter' AS role, batter_name AS player_name, value FROM valued UNION ALL SELECT 'bowler', bowler_name, value FROM valued
) WHERE player_name IS NOT NULL GROUP BY ALL"""

PLAYER_TEAM_SPELLS_SQL = _STANDING + _RECORD_CTES + """
, dates AS (SELECT match_id, min(match_date) AS match_date FROM records WHERE match_date IS NOT NULL GROUP BY 1),
played AS (
  SELECT DISTINCT player_name, match_date, match_id, min(team) OVER (PARTITION BY lower(team)) AS team_name FROM (
    SELECT batter_name AS player_name, match_id, batting_team AS team FROM players
    UNION ALL SELECT partner_name, match_id, batting_team FROM players UNION ALL SELECT bowler_name, match_id, bowling_team FROM players
  ) JOIN dates USING (match_id) WHERE player_name IS NOT NULL AND team IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY match_date, match_id, team_name)
            - row_number() OVER (PARTITION BY player_name, team_name ORDER BY match_date, match_id) AS island
  FROM played
),
spells AS (
  SELECT player_name, team_name, min(match_date) AS first_date, max(match_date) AS last_date, count(*) AS matches,
         min((match_date, match_id, team_name)) AS start
  FROM placed GROUP BY player_name, team_name, island
)
SELECT player_name, CAST(row_number() OVER (PARTITION BY player_name ORDER BY start) AS INTEGER) AS spell, team_name, first_date, last_date, matches FROM spells"""

RESTATED_RUNS_SQL = _STANDING + f"""
, versions AS (
  SELECT match_id, inning, over_no, ball, source_file, line_no, any_value(landed_at) AS landed_at,
         any_value(lower({_NAMED.format('batter')})) AS k, coalesce(any_value(batsman_runs), 0) AS runs
  FROM dclean WHERE match_id IS NOT NULL AND inning IS NOT NULL AND over_no IS NOT NULL AND ball IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
),
pairs AS (
  SELECT source_file, k, runs, lag(k) OVER w AS old_k, lag(runs) OVER w AS old_runs
  FROM versions WINDOW w AS (PARTITION BY match_id, inning, over_no, ball ORDER BY landed_at, source_file, line_no)
),
restated AS (SELECT * FROM pairs WHERE old_runs IS NOT NULL AND (k IS DISTINCT FROM old_k OR runs != old_runs)),
parts AS (
  SELECT source_file, k, runs AS change, 1 AS n FROM restated
  UNION ALL SELECT source_file, old_k, -old_runs, CAST(k IS DISTINCT FROM old_k AS INTEGER) FROM restated
)
SELECT source_file, player_name, CAST(sum(n) AS BIGINT) AS balls_changed, CAST(sum(change) AS BIGINT) AS run_change
FROM parts JOIN registry ON k = player_key GROUP BY ALL"""

VENUE_REGISTRY_SQL = _STANDING + f"""
, written AS (
  SELECT {_NAMED.format('venue')} AS venue, {_NAMED.format('city')} AS city,
         trim(replace(regexp_extract({_NAMED.format('venue')}, '^[^,(]*'), '"', '')) AS ground
  FROM history WHERE valid_to IS NULL
),
filled AS (
  SELECT *, lower(ground) AS g, coalesce(lower(city), (SELECT min(lower(o.city)) FROM written o WHERE lower(o.ground) = lower(w.ground)
                                                     HAVING count(DISTINCT lower(o.city)) = 1)) AS c
  FROM written w WHERE venue IS NOT NULL AND ground != ''
)
SELECT min(ground) AS ground_name, min(city) AS city, count(DISTINCT venue) AS venue_names, count(*) AS matches FROM filled GROUP BY g, c"""

PERFORMANCE_CUBE_SQL = _STANDING + _RECORD_CTES + """
, places AS (SELECT match_id, venue, year(match_date) AS match_year FROM records QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY id) = 1),
facts AS (
  SELECT batter_name AS batter, bowler_name AS bowler, min(venue) OVER (PARTITION BY lower(venue)) AS venue, CAST(match_year AS INTEGER) AS match_year,
         match_id, batsman_runs, is_wicket
  FROM players LEFT JOIN places USING (match_id)
)
SELECT concat_ws(',', CASE WHEN grouping(batter) = 0 THEN 'batter' END, CASE WHEN grouping(bowler) = 0 THEN 'bowler' END,
                 CASE WHEN grouping(venue) = 0 THEN 'venue' END, CASE WHEN grouping(match_year) = 0 THEN 'match_year' END) AS grain,
       batter, bowler, venue, match_year, count(*) AS balls, CAST(coalesce(sum(batsman_runs), 0) AS BIGINT) AS runs,
       CAST(sum(is_wicket) AS BIGINT) AS wickets, count(DISTINCT match_id) AS matches
FROM facts GROUP BY CUBE (batter, bowler, venue, match_year)"""


REFERENCE_SQL = {
    "bronze_matches": BRONZE_MATCHES_SQL,
    "bronze_deliveries": BRONZE_DELIVERIES_SQL,
    "shift_depth": SHIFT_DEPTH_SQL,
    "repair_shifted_rows": REPAIR_SHIFTED_ROWS_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "repair_depth_profile": REPAIR_DEPTH_PROFILE_SQL,
    "season_normalize": SEASON_NORMALIZE_SQL,
    "sentinel_defaults": SENTINEL_DEFAULTS_SQL,
    "wicket_flag": WICKET_FLAG_SQL,
    "matches_clean": MATCHES_CLEAN_SQL,
    "deliveries_clean": DELIVERIES_CLEAN_SQL,
    "misaligned_after_repair": MISALIGNED_AFTER_REPAIR_SQL,
    "match_corrections": MATCH_CORRECTIONS_SQL,
    "duplicate_match_ids": DUPLICATE_MATCH_IDS_SQL,
    "stray_header_rows": STRAY_HEADER_ROWS_SQL,
    "duplicate_ball_rows": DUPLICATE_BALL_ROWS_SQL,
    "late_ball_rows": LATE_BALL_ROWS_SQL,
    "innings_totals": INNINGS_TOTALS_SQL,
    "orphan_deliveries": ORPHAN_DELIVERIES_SQL,
    "matches_without_deliveries": MATCHES_WITHOUT_DELIVERIES_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "distinct_mvps": DISTINCT_MVPS_SQL,
    "player_roster": PLAYER_ROSTER_SQL,
    "umpire_count": UMPIRE_COUNT_SQL,
    "season_summary": SEASON_SUMMARY_SQL,
    "team_match_base": TEAM_MATCH_BASE_SQL,
    "team_year_results": TEAM_YEAR_RESULTS_SQL,
    "team_year_runs": TEAM_YEAR_RUNS_SQL,
    "mart_team_standings": MART_TEAM_STANDINGS_SQL,
    "batting_leaderboard": BATTING_LEADERBOARD_SQL,
    "bowling_leaderboard": BOWLING_LEADERBOARD_SQL,
    "standings_leaderboard": STANDINGS_LEADERBOARD_SQL,
    "leaderboard": YEARLY_BATTING_LEADERBOARD_SQL,
    "batting_season_stats": BATTING_SEASON_STATS_SQL,
    "bowling_season_stats": BOWLING_SEASON_STATS_SQL,
    "player_career_span": PLAYER_CAREER_SPAN_SQL,
    "fielder_dismissals": FIELDER_DISMISSALS_SQL,
    "over_phase_scoring": OVER_PHASE_SCORING_SQL,
    "extras_conceded": EXTRAS_CONCEDED_SQL,
    "dismissal_kinds": DISMISSAL_KINDS_SQL,
    "toss_decision_outcomes": TOSS_DECISION_OUTCOMES_SQL,
    "team_head_to_head": TEAM_HEAD_TO_HEAD_SQL,
    "venue_results": VENUE_RESULTS_SQL,
    "umpire_match_counts": UMPIRE_MATCH_COUNTS_SQL,
    "mvp_award_counts": MVP_AWARD_COUNTS_SQL,
    "name_variant_report": NAME_VARIANT_REPORT_SQL,
    "match_widths": MATCH_WIDTHS_SQL,
    "check_widths": ALL_WIDTHS_SQL,
    "ball_widths": BALL_WIDTHS_SQL,
    "cast_failure_report": CAST_FAILURE_REPORT_SQL,
    "current_deliveries": CURRENT_DELIVERIES_SQL,
    "match_history": MATCH_HISTORY_SQL,
    "player_registry": PLAYER_REGISTRY_SQL,
    "match_scorecards": MATCH_SCORECARDS_SQL,
    "player_form": PLAYER_FORM_SQL,
    "strict_match_load": STRICT_MATCH_LOAD_SQL,
    "match_result_audit": MATCH_RESULT_AUDIT_SQL,
    "player_run_values": PLAYER_RUN_VALUES_SQL,
    "player_team_spells": PLAYER_TEAM_SPELLS_SQL,
    "restated_runs": RESTATED_RUNS_SQL,
    "venue_registry": VENUE_REGISTRY_SQL,
    "performance_cube": PERFORMANCE_CUBE_SQL,
}
