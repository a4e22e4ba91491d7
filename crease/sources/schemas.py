"""Field lists, declared widths and clean types of the warehouse tables."""

from __future__ import annotations

# The 20 fields of a match line, in file order (the file's "date" is match_date).
MATCH_FIELDS = [
    "id", "season", "city", "match_date", "match_type", "player_of_match", "venue",
    "team1", "team2", "toss_winner", "toss_decision", "winner", "result", "result_margin",
    "target_runs", "target_overs", "super_over", "method", "umpire1", "umpire2",
]

# Declared widths of the raw match table, in characters.
MATCH_WIDTHS = {
    "id": 20, "season": 20, "city": 100, "match_date": 20, "match_type": 50,
    "player_of_match": 100, "venue": 150, "team1": 100, "team2": 100, "toss_winner": 100,
    "toss_decision": 50, "winner": 100, "result": 50, "result_margin": 50, "target_runs": 20,
    "target_overs": 20, "super_over": 5, "method": 20, "umpire1": 100, "umpire2": 100,
}

# The 17 fields of a ball row, in file order.
DELIVERY_FIELDS = [
    "match_id", "inning", "batting_team", "bowling_team", "over_no", "ball", "batter",
    "bowler", "non_striker", "batsman_runs", "extra_runs", "total_runs", "extras_type",
    "is_wicket", "player_dismissed", "dismissal_kind", "fielder",
]

# The landed line that a row came from; rows equal in both are copies.
LINE = ["source_file", "line_no"]

# Declared widths of the raw deliveries table, in characters.
DELIVERY_WIDTHS = {
    "match_id": 20, "inning": 5, "batting_team": 200, "bowling_team": 200, "over_no": 5,
    "ball": 5, "batter": 100, "bowler": 100, "non_striker": 100, "batsman_runs": 5,
    "extra_runs": 5, "total_runs": 5, "extras_type": 50, "is_wicket": 5,
    "player_dismissed": 100, "dismissal_kind": 50, "fielder": 100,
}

# Clean delivery columns narrower than their raw source.
CLEAN_DELIVERY_WIDTHS = {"batting_team": 100, "bowling_team": 100}
# Match fact columns narrower than the clean match table they come from.
FACT_MATCH_WIDTHS = {"toss_decision": 50, "result": 50}

# Columns that move when a venue with commas shifts a match line.
MOVABLE_FIELDS = MATCH_FIELDS[6:19]          # venue .. umpire1
# Raw columns probed, in order, to measure the shift.
SHIFT_PROBES = ["result_margin", "target_runs", "target_overs", "super_over", "method"]
MAX_SHIFT = 5

DELIVERY_INT_FIELDS = ["match_id", "inning", "over_no", "ball", "batsman_runs", "extra_runs", "total_runs"]
DELIVERY_NAME_FIELDS = [
    "batting_team", "bowling_team", "batter", "bowler", "non_striker",
    "player_dismissed", "dismissal_kind", "fielder",
]
PLAYER_ROLES = ["batter", "bowler", "non_striker", "player_dismissed", "fielder"]

MATCH_TEXT_FIELDS = [
    "city", "match_type", "player_of_match", "venue", "team1", "team2", "toss_winner",
    "toss_decision", "winner", "result", "super_over", "method", "umpire1", "umpire2",
]

FACT_MATCH_COLUMNS = [
    "match_id", "season", "venue_id", "team1_id", "team2_id", "toss_winner_id", "toss_decision",
    "winner_id", "player_of_match_id", "result", "result_margin", "target_runs", "target_overs",
    "super_over", "method", "match_date", "match_type", "umpire1_id", "umpire2_id",
]

FACT_DELIVERY_COLUMNS = [
    "delivery_id", "match_id", "inning", "batting_team_id", "bowling_team_id", "over_no", "ball",
    "batter_id", "bowler_id", "non_striker_id", "batsman_runs", "extra_runs", "total_runs",
    "extras_type", "is_wicket", "player_dismissed_id", "dismissal_kind", "fielder_id",
]
