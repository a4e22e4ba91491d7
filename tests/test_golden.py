"""End-to-end checks on a small hand-written feed covering the repair's cases.

All names and rows are invented for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from crease import queries as q
from crease.plans import reports
from crease.plans.build import WarehouseBuild
from crease.plans.star import UNKNOWN_CITY
from tests.conftest import MATCH_HEADER, ball, write_feed

MATCH_LINES = [
    MATCH_HEADER,
    "1,2007/08,Alton,2008-04-18,League,A One,Oval,Reds,Blues,Reds,field,Blues,runs,14,161,20,N,NA,U Ash,U Birch",
    '2,2008,Brook,2008-04-19,League,B Two,"Park, North",Blues,Greens,Blues,bat,Blues,wickets,5,120,9.2,N,D/L,U Ash,U Cedar',
    '3,2009,Crane,2009-04-20,Final,A One,"Bowl, East, Crane",Reds,Greens,Greens,bat,Reds,runs,3,150,20,N,NA,U Birch,U Cedar',
    "4,2009,,2009-04-21,League,NA,Oval,Reds,Blues,Blues,field,NA,no result,NA,NA,NA,N,NA,U Ash,U Birch",
    '5,2009,Crane,2009-04-22,League,NA,"Bowl, East, Crane",Blues,Greens,Blues,bat,NA,no result,NA,NA,NA,N,NA,U Ash,U Cedar',
    "6,2020/21, Alton ,2020-09-19,League,C Three,Oval,Reds,Blues,Reds,bat,Reds,tie,,140,20,Y,NA,U Ash,U Birch",
]

BALLS = [
    ball("1,1,Blues,Reds,0,1,A One,D Four,B Two,4,0,4,,0,NA,NA,NA"),
    ball("1,1,Blues,Reds,0,2,A One,D Four,B Two,0,1,1,wides,0,NA,NA,NA"),
    ball("1,1, Blues ,Reds,0,3, A One ,D Four,B Two,6,0,6,NA,0,NA,NA,NA"),
    ball("1,1,Blues,Reds,0,4,A One,D Four,B Two,1,0,1,,0,NA,NA,NA"),
    ball("1,1,Blues,Reds,0,5,B Two,D Four,A One,0,0,0,, YES ,A One,run out,E Five"),
    ball("1,1,Blues,Reds,0,6,B Two,D Four,C Three,x,0,2,,0,NA,NA,NA"),
    ball("1,1,Blues,Reds,0,7,B Two,D Four,C Three,0,0,0,,true,B Two,bowled,NA"),
    ball("3,1,Reds,Greens,0,1,C Three,E Five,D Four,2,0,2,,,NA,NA,NA"),
    ball("99,1,Reds,Greens,0,1,C Three,E Five,D Four,4,0,4,,0,NA,NA,NA"),
]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_feed(spark, folder, {"matches/2008.csv": MATCH_LINES}, BALLS)


def by_id(rows, key="id"):
    return {r[key]: r for r in rows}


def test_repair_and_cleaning(spark, feed):
    clean = by_id(q.matches_clean(spark, feed).collect())
    expect = {
        1: (2007, "Oval", "Reds", 14, 161, "U Birch"),
        2: (2008, '"Park, North"', "Blues", 5, 120, "U Cedar"),
        3: (2009, '"Bowl, East, Crane"', "Reds", 3, 150, "U Cedar"),
        4: (2009, "Oval", "Reds", 0, 0, "U Birch"),
        5: (2009, '"Bowl', "East", 0, None, "NA,U Ash,U Cedar"),
        6: (2020, "Oval", "Reds", 0, 140, "U Birch"),
    }
    assert set(clean) == set(expect)
    for mid, (season, venue, team1, margin, target, umpire2) in expect.items():
        row = clean[mid]
        assert (row.season, row.venue, row.team1, row.result_margin, row.target_runs, row.umpire2) == (
            season, venue, team1, margin, target, umpire2,
        ), mid
    assert clean[2].target_overs == Decimal("9.2")
    assert clean[6].city == "Alton"
    depths = {r.line_no - 1: r.depth for r in q.shift_depth(spark, feed).collect()}
    assert depths == {1: 0, 2: 1, 3: 2, 4: 0, 5: 0, 6: 0}


def test_batting_mart(spark, feed):
    rows = {r.batsman_name: r for r in q.mart_batsman_performance(spark, feed).collect()}
    assert set(rows) == {"A One", "B Two", "C Three"}
    assert tuple(rows["A One"][2:]) == (4, 11, 275.0, 1, 1)
    assert tuple(rows["B Two"][2:]) == (3, 0, 0.0, 0, 0)
    assert tuple(rows["C Three"][2:]) == (2, 6, 300.0, 1, 0)


def test_bowling_mart(spark, feed):
    rows = q.mart_bowler_performance(spark, feed).collect()
    assert len(rows) == 1
    assert tuple(rows[0][1:]) == ("D Four", 7, 1.2, 13, 2, 11.14)


def test_standings(spark, feed):
    got = sorted(tuple(r) for r in q.mart_team_standings(spark, feed).collect())
    expect = sorted([
        ("Blues", 2008, 2, 2, 1, 14), ("Greens", 2008, 1, 0, 0, 0), ("Reds", 2008, 1, 0, 1, 0),
        ("Blues", 2009, 1, 0, 1, 0), ('Crane"', 2009, 1, 0, 0, 0), ("East", 2009, 1, 0, 0, 0),
        ("Greens", 2009, 1, 0, 1, 0), ("Reds", 2009, 2, 1, 0, 2),
        ("Blues", 2020, 1, 0, 0, 0), ("Reds", 2020, 1, 1, 1, 0),
    ])
    assert got == expect


def test_players_and_sync(spark, feed):
    dim = q.dim_players_sync(spark, feed).collect()
    names = sorted(r.player_name for r in dim)
    assert names == ["A One", "B Two", "C Three", "D Four", "E Five"]
    ids = sorted(r.player_id for r in dim)
    assert ids == [1, 2, 3, 4, 5]
    mvp_ids = {r.player_name: r.player_id for r in dim if r.player_name in ("A One", "B Two", "C Three")}
    assert sorted(mvp_ids.values()) == [1, 2, 3]


def test_raw_dimensions(spark, feed):
    teams = sorted(r.team_name for r in q.dim_teams(spark, feed).collect())
    assert teams == ["Blues", 'Crane"', "East", 'North"', "Reds"]
    venues = {(r.venue_name, r.city) for r in q.dim_venues(spark, feed).collect()}
    assert venues == {("Oval", "Alton"), ("Oval", UNKNOWN_CITY), ('"Park', "Brook"), ('"Bowl', "Crane")}
    umpires = {r.umpire_name for r in q.dim_umpires(spark, feed).collect()}
    assert umpires == {"U Ash", "U Birch", "D/L", "N", "U Ash,U Cedar", "NA,U Birch,U Cedar", "NA,U Ash,U Cedar"}
    fact = by_id(q.fact_matches_bronze_dims(spark, feed).collect(), "match_id")
    assert fact[2].venue_id is None and fact[3].venue_id is None
    assert fact[1].venue_id is not None


def test_monolith_rules(spark, feed):
    clean = by_id(q.matches_clean_monolith(spark, feed).collect())
    assert clean[1].season == 2008
    assert clean[6].city == " Alton "
    assert clean[6].result_margin is None
    fact = by_id(q.fact_matches_monolith(spark, feed).collect(), "match_id")
    assert fact[4].venue_id is None
    assert fact[1].venue_id is not None


def test_fact_rows_preserved(spark, feed):
    rows = {r.table_name: r for r in q.fact_row_reconcile(spark, feed).collect()}
    assert rows["fact_matches"].source_rows == rows["fact_matches"].fact_rows == 6
    assert rows["fact_deliveries"].source_rows == rows["fact_deliveries"].fact_rows == 9
    assert all(r.equal for r in rows.values())


def test_orphans(spark, feed):
    rows = q.orphan_deliveries(spark, feed).collect()
    assert [(r.match_id, r.ball_count, r.run_total) for r in rows] == [(99, 1, 4)]


def test_monolith_dimensions_together(spark, feed):
    together = [tuple(r) for r in q.dims_monolith(spark, feed).collect()]
    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    expect = sorted(
        [("dim_teams", r.team_id, r.team_name, None) for r in q.dim_teams_monolith(spark, feed).collect()]
        + [("dim_venues", r.venue_id, r.venue_name, r.city) for r in q.dim_venues_monolith(spark, feed).collect()]
        + [("dim_umpires", r.umpire_id, r.umpire_name, None) for r in q.dim_umpires_monolith(spark, feed).collect()],
        key=key,
    )
    assert sorted(together, key=key) == expect
    # Untrimmed members: the fragments of the row the repair stops early on keep their leading spaces.
    assert {t[2] for t in together if t[0] == "dim_teams"} == {"Reds", "Blues", "Greens", " East", ' Crane"'}


def test_monolith_rebuild_stores_the_rows_of_its_queries(spark, feed):
    stored = {r.table_name: r.row_count for r in q.monolith_rebuild(spark, feed).collect()}
    queries = {
        "matches_clean": q.matches_clean_monolith, "dim_teams": q.dim_teams_monolith, "dim_venues": q.dim_venues_monolith,
        "dim_umpires": q.dim_umpires_monolith, "fact_matches": q.fact_matches_monolith, "fact_deliveries": q.deliveries_clean,
    }
    assert {name: stored[name] for name in queries} == {name: query(spark, feed).count() for name, query in queries.items()}
    # The listed player is one of the five who play.
    assert stored["dim_players"] == 5


def test_ids_without_a_member(spark, feed):
    nulls = {"winner_id": (1, 0), "player_of_match_id": (2, 0), "player_dismissed_id": (7, 0), "fielder_id": (8, 0)}
    rows = q.unresolved_fact_keys(spark, feed).collect()
    assert len(rows) == 15 and {r.column_name: tuple(r[2:]) for r in rows if r.null_count} == nulls
    # Without one bowler, who also stood at the other end twice.
    build = WarehouseBuild(spark, feed)
    build.use(players=build.players.where("player_name != 'D Four'"))
    rows = reports.unresolved_keys(build.matches_keyed, build.deliveries_keyed).collect()
    assert {r.column_name: r.unmatched_count for r in rows if r.unmatched_count} == {"bowler_id": 7, "non_striker_id": 2}
