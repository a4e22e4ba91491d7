"""Estimates against exact values computed independently in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

from crease import queries as q
from tests.conftest import sf_dir

FEED = sf_dir("sf0.01")

INNINGS_SQL = """
SELECT kk AS k,
       list(coalesce(s, 0) ORDER BY coalesce(s, 0)) AS scores
FROM (
  SELECT match_id, inning, lower(rtrim(trim(batter))) AS kk,
         sum(CASE WHEN regexp_full_match(trim(batsman_runs), '[+-]?[0-9]+') THEN TRY_CAST(trim(batsman_runs) AS INTEGER) END) AS s
  FROM (SELECT CASE WHEN regexp_full_match(trim(match_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(match_id) AS INTEGER) END AS match_id,
               CASE WHEN regexp_full_match(trim(inning), '[+-]?[0-9]+') THEN TRY_CAST(trim(inning) AS INTEGER) END AS inning,
               batter, batsman_runs
        FROM read_parquet('{path}'))
  WHERE match_id IS NOT NULL AND batter IS NOT NULL
  GROUP BY match_id, inning, kk
) GROUP BY 1
"""


def test_distinct_batters_within_five_percent(spark):
    exact = dict(duckdb.sql(f"""
        SELECT lower(rtrim(trim(batting_team))), count(DISTINCT lower(rtrim(trim(batter))))
        FROM read_parquet('{os.path.join(FEED, 'ball_rows.parquet')}')
        WHERE batting_team IS NOT NULL AND batter IS NOT NULL GROUP BY 1
    """).fetchall())
    got = {r.batting_team.rstrip(" ").lower(): r.approx_batters for r in q.approx_distinct_batters(spark, FEED).collect()}
    assert set(got) == set(exact)
    for team, count in exact.items():
        assert abs(got[team] - count) <= 0.05 * count, team


def test_innings_quantiles_within_rank_bound(spark):
    rows = duckdb.sql(INNINGS_SQL.format(path=os.path.join(FEED, "ball_rows.parquet"))).fetchall()
    scores = {}
    for key, values in rows:
        scores.setdefault(key, []).extend(values)
    got = {r.batter.rstrip(" ").lower(): r for r in q.approx_innings_quantiles(spark, FEED).collect()}
    assert set(got) == set(scores)
    for key, values in scores.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.innings == n
        slack = max(1, n / 100)
        for q_, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q_ * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (key, est)
            assert min(abs(r - target) for r in ranks) <= slack, (key, q_, est)
