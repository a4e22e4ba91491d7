"""Each query against its reference SQL run in DuckDB over the same landed tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from crease import queries as q
from crease.plans.reference_sql import REFERENCE_SQL
from tests.conftest import sf_dir

# Ball-level and repair queries are also run on the copy with nulls, repeated rows and repeated keys.
ODD_CASES = [
    "bronze_matches", "deliveries_clean", "matches_clean", "latest_per_key", "duplicate_ball_rows",
    "name_variant_report", "fielder_dismissals", "mart_team_standings", "cast_failure_report",
    "over_phase_scoring", "extras_conceded", "current_deliveries", "match_history", "player_registry",
    "match_scorecards", "player_form", "strict_match_load",
    "match_result_audit", "player_run_values", "player_team_spells", "restated_runs", "venue_registry", "performance_cube",
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return str(value)
    return value


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in ("match_lines", "ball_rows", "player_names"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _compare(spark, folder: str, name: str) -> None:
    res = _duck(folder).execute(REFERENCE_SQL[name])
    cols = [d[0] for d in res.description]
    expect = Counter(tuple(_norm(v) for v in row) for row in res.fetchall())
    df = getattr(q, name)(spark, folder)
    assert df.columns == cols
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == expect, (list((expect - got).items())[:3], list((got - expect).items())[:3])


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name):
    _compare(spark, sf_dir("sf0.001"), name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    _compare(spark, sf_dir("odd"), name)
