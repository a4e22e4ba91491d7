"""Stored rebuilds, reloads, published views and strict-build failures, on small invented feeds."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crease import queries as q
from crease.plans import rebuild
from crease.plans.build import WarehouseBuild
from crease.sources.schemas import DELIVERY_FIELDS
from crease.sources.store import WarehouseStore
from tests.conftest import MATCH_HEADER, ball, write_feed
from tests.test_golden import BALLS, MATCH_LINES

EDGE_LINES = [
    MATCH_HEADER,
    "7,2009,Alton,2009-04-01,League,A One,Oval,Reds,Blues,Reds,bat,Reds,runs,5,150,20,N,NA,U Ash,U Birch",
    "07,2009,Alton,2009-04-02,League,A One,Oval,reds,Blues,Blues,bat,Blues,runs,5,150,20,N,NA,U Ash,U Birch",
    "x,2009,Alton,2009-04-03,League,A One,Oval,Reds ,Reds,Reds,bat,Reds,runs,5,150,20,Y,NA,U Ash,U Birch",
    "8,2009,Alton,2015-02-30,League,A One,Oval,Blues,Reds,Reds,bat,Reds,runs,5,150,20,NOPE!!,NA,U Ash,U Birch",
    "9,2009,Alton",
    "10,2009,Alton,2009-04-05,League,A One,Oval,Blues,BLUES,Blues,bat,Blues,runs,5,150,20,N,NA,U Ash,U Birch",
]
EDGE_BALLS = [
    ball("8,1,Blues,Reds,0,1,A One,D Four,B Two,4,,4,,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,0,2,A One,D Four,B Two,1,1,2,wides,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,0,3,A One,D Four,B Two,1,0,1,,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,0,4,A One,D Four,B Two,1,0,1,,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,0,5,A One,D Four,B Two,1,0,1,,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,0,6,A One,D Four,B Two,1,0,1,,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,1,1,A One,E Five,B Two,1,0,1,,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,1,2,A One,E Five,B Two,1,0,1,,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,1,3,A One,E Five,B Two,1,0,1,,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,1,4,A One,E Five,B Two,1,0,1,,0,NA,NA,NA"),
    ball("8,1,Blues,Reds,1,5,A One,E Five,B Two,1,0,1,,0,NA,NA,NA"),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_feed(spark, str(tmp_path_factory.mktemp("rebuild")), {"matches/2008.csv": MATCH_LINES}, BALLS)


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_feed(
        spark, str(tmp_path_factory.mktemp("edge")),
        {"matches/2009.csv": EDGE_LINES, "matches/empty.csv": [MATCH_HEADER]}, EDGE_BALLS,
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rebuild_twice_and_after_a_stop(spark, golden):
    store = rebuild.default_store(spark, golden)
    first = dict(_rows(rebuild.rebuild_warehouse(spark, golden, store)))
    facts = _rows(store.read("silver", "fact_deliveries"))
    players = _rows(store.read("silver", "dim_players"))
    # A stop after a partial write leaves stray rows; the next run replaces them.
    junk = store.read("silver", "fact_deliveries").limit(3)
    store.append(junk, "silver", "fact_deliveries")
    store.append(store.read("silver", "dim_players"), "silver", "dim_players")
    second = dict(_rows(rebuild.rebuild_warehouse(spark, golden, store)))
    assert first == second
    assert first["fact_deliveries"] == 9 and first["dim_players"] == 5 and first["mart_team_standings"] == 10
    assert _rows(store.read("silver", "fact_deliveries")) == facts
    assert _rows(store.read("silver", "dim_players")) == players


def test_views_follow_rewrites(spark, golden, scratch):
    store = rebuild.default_store(spark, golden)
    rebuild.rebuild_warehouse(spark, golden, store).collect()
    views = rebuild.publish_marts(store)
    batting = spark.table(views["mart_batsman_performance"])
    assert _rows(batting) == _rows(q.mart_batsman_performance(spark, golden))
    assert _rows(spark.table(views["mart_bowler_performance"])) == _rows(q.mart_bowler_performance(spark, golden))
    assert _rows(spark.table(views["mart_team_standings"])) == _rows(q.mart_team_standings(spark, golden))
    # Rewrite the stored fact with only match 3 (through a scratch copy, as a table cannot overwrite itself).
    store.read("silver", "fact_deliveries").where(F.col("match_id") == 3).write.parquet(f"{scratch}/only_match_3")
    store.write(spark.read.parquet(f"{scratch}/only_match_3"), "silver", "fact_deliveries")
    assert spark.table(views["mart_batsman_performance"]).count() == 1
    rebuild.rebuild_warehouse(spark, golden, store).collect()


def test_views_follow_the_latest_rebuilt_feed(spark, golden, edge):
    rebuild.rebuild_warehouse(spark, golden, rebuild.default_store(spark, golden)).collect()
    rebuild.rebuild_warehouse(spark, edge, rebuild.default_store(spark, edge)).collect()
    views = rebuild.publish_marts(rebuild.default_store(spark, edge))
    got = Counter(tuple(r) for r in spark.table(views["mart_team_standings"]).collect())
    assert got == Counter(tuple(r) for r in q.mart_team_standings(spark, edge).collect())


def test_full_refresh_replaces_stale_contents(spark, golden, scratch):
    store = WarehouseStore(spark, scratch, prefix="crease_refresh_test")
    stale = q.matches_clean(spark, golden).union(q.matches_clean(spark, golden))
    store.write(stale, "silver", "matches_clean")
    counts = dict(_rows(rebuild.reload_clean_tables(spark, golden, store, times=2)))
    assert counts == {"matches_clean": 6, "deliveries_clean": 9}


def test_edge_rows(spark, edge):
    clean = q.matches_clean(spark, edge).collect()
    assert len(clean) == 6
    dupes = _rows(q.check_unique(spark, edge))
    assert dupes == [(7, 2)]
    nulls = {(r.table_name, r.column_name): r.null_count for r in q.check_not_null(spark, edge).collect()}
    assert nulls[("matches_clean", "id")] == 1
    assert all(v == 0 for k, v in nulls.items() if k[0] != "matches_clean")
    short = [r for r in clean if r.id == 9][0]
    assert short.city == "Alton" and short.venue is None and short.umpire2 is None
    teams = sorted(r.team_name for r in q.dim_teams(spark, edge).collect())
    # One member per name key, shown by its smallest spelling in code-point order.
    assert teams == ["BLUES", "Reds"]
    widths = {r.column_name: r.over_count for r in q.match_widths(spark, edge).collect()}
    assert widths["super_over"] == 1 and widths["id"] == 0


def test_edge_marts(spark, edge):
    results = {(r.team_name, r.match_year): r for r in q.team_year_results(spark, edge).collect()}
    # "x" has no integer id, so it is not counted as played.
    assert results[("Reds", 2009)].total_matches_played == 2
    # A team listed on both sides plays that match once.
    assert results[("BLUES", 2009)].total_matches_played == 3
    assert results[("BLUES", 2009)].total_wins == 2
    standings = {(r.team_name, r.match_year): r.total_runs_this_year for r in q.mart_team_standings(spark, edge).collect()}
    assert standings[("BLUES", None)] == 0
    bowling = {r.bowler_name: r for r in q.mart_bowler_performance(spark, edge).collect()}
    assert set(bowling) == {"D Four"}
    # The null extra on the first ball leaves its 4 runs fully conceded.
    assert bowling["D Four"].runs_conceded == 9


def test_monolith_rebuild_fails_before_writing(spark, edge):
    store = rebuild.default_store(spark, edge, name="monolith-test", prefix="crease_monolith_test")
    with pytest.raises(ValueError):
        rebuild.rebuild_monolith(spark, edge, store)
    with pytest.raises(FileNotFoundError):
        store.read("silver", "matches_clean")


def test_monolith_rules_set_unreadable_dates_aside(spark, scratch):
    dates = {"1": "2015-03-04", "2": "03/04/2015", "3": "2015-02-30", "4": "31/02/2015", "5": "NA", "6": ""}
    lines = [MATCH_HEADER] + [f"{i},2009,Alton,{date},League,A One,Oval,Reds,Blues" for i, date in dates.items()]
    folder = write_feed(spark, scratch, {"m.csv": lines}, [])
    clean = {r.id: (str(r.match_date), r.season) for r in q.matches_clean_monolith(spark, folder).collect()}
    assert clean == {1: ("2015-03-04", 2015), 2: ("2015-04-03", 2015), 6: ("None", None)}
    store = rebuild.default_store(spark, folder, name="matches-clean-monolith", prefix="crease_matches_clean_monolith")
    assert {(r.id, r.match_date) for r in store.read("silver", "matches_quarantine").collect()} == {(i, dates[i]) for i in "345"}
    assert q.fact_matches_monolith(spark, folder).count() == 3


def test_seeded_players_reject_duplicates(spark, scratch):
    folder = write_feed(spark, scratch, {"m.csv": [MATCH_HEADER]}, [], players=[(1, "A One", "Alpha One"), (2, "a one ", "Another One")])
    with pytest.raises(PySparkException):
        q.dim_players_seeded(spark, folder).collect()


def test_failed_write_leaves_the_old_rows(spark, scratch):
    store = WarehouseStore(spark, scratch, prefix="crease_failed_write_test")
    store.write(spark.range(5), "silver", "numbers")
    with pytest.raises(PySparkException):
        store.write(spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), "silver", "numbers")
    assert store.read("silver", "numbers").count() == 5
    assert spark.table(store.table_name("silver", "numbers")).count() == 5
    # A new session has no catalog entry and finds what was published, also while a later write waits.
    other = WarehouseStore(spark.newSession(), scratch, prefix="crease_failed_write_other")
    assert other.read("silver", "numbers").count() == 5
    # Tables written together are switched together.
    store.write(spark.range(7), "silver", "numbers", switch=False)
    assert store.read("silver", "numbers").count() == other.read("silver", "numbers").count() == 5
    store.switch_tables()
    assert store.read("silver", "numbers").count() == 7


def test_one_feed_never_changes_the_views_of_another(spark, golden, edge):
    store = rebuild.default_store(spark, golden)
    rebuild.rebuild_warehouse(spark, golden, store)
    batting = _rows(spark.table(rebuild.publish_marts(store)["mart_batsman_performance"]))
    rebuild.default_store(spark, edge).write(q.dim_players(spark, edge), "silver", "dim_players")
    assert _rows(spark.table(rebuild.publish_marts(store)["mart_batsman_performance"])) == batting


def test_strict_rebuild_stops_at_repeated_ids(spark, edge):
    store = rebuild.default_store(spark, edge, name="strict-test", prefix="crease_strict_test")
    with pytest.raises(ValueError, match="match ids"):
        rebuild.rebuild_warehouse(spark, edge, store, strict=True)
    with pytest.raises(FileNotFoundError):
        store.read("silver", "matches_clean")


def test_queries_store_their_tables(spark, golden):
    written = {
        "bronze_matches": ("bronze", "matches"), "bronze_deliveries": ("bronze", "deliveries"), "matches_clean": ("silver", "matches_clean"),
        "deliveries_clean": ("silver", "deliveries_clean"), "fact_matches": ("silver", "fact_matches"),
        "fact_deliveries": ("silver", "fact_deliveries"), "dim_players_sync": ("silver", "dim_players"),
    }
    for name, table in written.items():
        returned = getattr(q, name)(spark, golden).count()
        store = rebuild.default_store(spark, golden, name=name.replace("_", "-"), prefix=f"crease_{name}")
        assert spark.table(store.table_name(*table)).count() == returned > 0


def test_role_ids_translate_back_to_names(spark, golden):
    store = rebuild.default_store(spark, golden)
    rebuild.rebuild_warehouse(spark, golden, store)
    key = lambda name: None if name is None or name.strip().lower() == "na" else name.strip().lower()
    names = {r.player_id: key(r.player_name) for r in store.read("silver", "dim_players").collect()}
    teams = {r.team_id: key(r.team_name) for r in store.read("silver", "dim_teams").collect()}
    players = ["batter", "bowler", "non_striker", "player_dismissed", "fielder"]
    sides = ["batting_team", "bowling_team"]
    got = Counter((r.match_id, *[teams.get(r[c + "_id"]) for c in sides], *[names.get(r[c + "_id"]) for c in players])
                  for r in store.read("silver", "fact_deliveries").collect())
    want = Counter((r.match_id, *[key(r[c]) for c in sides + players]) for r in q.deliveries_clean(spark, golden).collect())
    assert got == want


def _landed(spark, folder, days):
    """A build of what had landed in the first ``days`` days of the year."""
    build = WarehouseBuild(spark, folder)
    cut = f"landed_at < timestamp_ntz'2021-01-{days + 1:02d} 00:00:00'"
    build.use(match_lines=build.match_lines.where(cut), ball_rows=build.ball_rows.where(cut))
    return build


@pytest.fixture(scope="module")
def growing(spark, tmp_path_factory):
    """A feed that lands over several days and months: later files bring teams, players, and a re-sent match."""
    again = [MATCH_HEADER, MATCH_LINES[1].replace("Reds", "Greens"), "77,2009,Alton,2009-04-01,League,Z Last,Oval,Golds,Blues,Golds,bat,Golds,runs,5,150,20,N,NA,U Ash,U Birch"]
    folder = write_feed(spark, str(tmp_path_factory.mktemp("growing")), {"matches/2008.csv": MATCH_LINES, "matches/again.csv": again}, [])
    files = [("balls/1.csv", datetime(2021, 1, 1, 9), BALLS[:4]), ("balls/2.csv", datetime(2020, 12, 1), [ball("77,1,Golds,Blues,0,1,A One,Q New,B Two,4,0,4,,0,NA,NA,NA")]),
             ("balls/3.csv", datetime(2021, 1, 2, 9), BALLS[4:] + [ball("77,1,Golds,Blues,0,2,Q Newer,Q New,B Two,4,0,4,,0,NA,NA,NA")])]
    rows = [(*row, source, i + 2, at) for source, at, some in files for i, row in enumerate(some)]
    schema = ", ".join(f"{c} string" for c in DELIVERY_FIELDS) + ", source_file string, line_no bigint, landed_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/ball_rows.parquet")
    return folder


def _named_facts(build):
    """Rows of the delivery fact with names in place of ids."""
    names = {r.player_id: r.player_name for r in build.read("silver", "dim_players").collect()}
    teams = {r.team_id: r.team_name for r in build.read("silver", "dim_teams").collect()}
    return Counter((r.match_id, r.over_no, r.ball, teams.get(r.batting_team_id), teams.get(r.bowling_team_id), names.get(r.batter_id), names.get(r.bowler_id), r.total_runs)
                   for r in build.read("silver", "fact_deliveries").collect())


def test_update_touches_only_what_changes(spark, growing, scratch):
    store = WarehouseStore(spark, f"{scratch}/updated", prefix="crease_update_test")
    rebuild.store_warehouse(_landed(spark, growing, 1), store)
    first = store.switch_tables()
    old = {dim: set(_rows(first.read("silver", dim))) for dim in rebuild.DIMENSIONS}
    ids = {(r.source_file, r.line_no): r.delivery_id for r in first.read("silver", "deliveries_clean").collect()}
    rebuild.update_warehouse(WarehouseBuild(spark, growing), store)
    second = store.published()
    whole = WarehouseStore(spark, f"{scratch}/whole", prefix="crease_update_whole")
    rebuild.rebuild_warehouse(spark, growing, whole)
    for table in [("silver", "matches_clean"), ("bronze", "matches"), ("bronze", "deliveries")]:
        assert Counter(_rows(second.read(*table).select([F.col(c).cast("string") for c in second.read(*table).columns]).na.fill(""))) == Counter(
            _rows(whole.read(*table).select([F.col(c).cast("string") for c in whole.read(*table).columns]).na.fill("")))
    assert _named_facts(second) == _named_facts(whole.published())
    for name in rebuild.MART_VIEWS:
        assert Counter(map(str, second.view(name).drop("player_id").collect())) == Counter(map(str, whole.published().view(name).drop("player_id").collect()))
    assert all(old[dim] <= set(_rows(second.read("silver", dim))) for dim in old)
    after = {(r.source_file, r.line_no): r.delivery_id for r in second.read("silver", "deliveries_clean").collect()}
    assert ids.items() <= after.items() and sorted(after.values()) == list(range(1, len(after) + 1))
    # The new team batted in the part of 2020, whose facts are written again. That of 2021 gets a folder of new rows beside the old.
    parts = {name: [dict_of_parts(b, name) for b in (first, second)] for name in ("deliveries_clean", "fact_deliveries")}
    assert parts["deliveries_clean"][0]["2020"] == parts["deliveries_clean"][1]["2020"]
    assert parts["fact_deliveries"][0]["2020"].isdisjoint(parts["fact_deliveries"][1]["2020"])
    assert all(old["2021"] < new["2021"] for old, new in parts.values())
    # A second update finds nothing new.
    rebuild.update_warehouse(WarehouseBuild(spark, growing), store)
    assert store.published().number == second.number


def test_deliveries_are_stored_without_a_shuffle(spark, growing, scratch, monkeypatch):
    plans, write = {}, WarehouseStore.write
    monkeypatch.setattr(WarehouseStore, "write", lambda store, df, layer, name, **how: plans.update({name: df}) or write(store, df, layer, name, **how))
    store = WarehouseStore(spark, f"{scratch}/stored", prefix="crease_stored_test")
    rebuild.store_star_schema(WarehouseBuild(spark, growing, materialize=False), store)
    assert "Rebalance" not in plans["deliveries_clean"]._jdf.queryExecution().optimizedPlan().toString()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_update_stores_new_deliveries_once(spark, growing, scratch, monkeypatch):
    store = WarehouseStore(spark, f"{scratch}/once", prefix="crease_once_test")
    rebuild.store_warehouse(_landed(spark, growing, 1), store)
    store.switch_tables()
    kept, keep = [], WarehouseBuild.keep
    monkeypatch.setattr(WarehouseBuild, "keep", lambda build, df: kept.append(df.columns) or keep(build, df))
    rebuild.update_warehouse(WarehouseBuild(spark, growing), store)
    assert kept and not [columns for columns in kept if "non_striker" in columns]


def test_summed_marts_read_no_balls_and_follow_updates(spark, growing, scratch):
    store = WarehouseStore(spark, f"{scratch}/summed", prefix="crease_summed_test")
    rebuild.store_warehouse(_landed(spark, growing, 1), store, summed=True)
    first = store.switch_tables()
    rebuild.update_warehouse(WarehouseBuild(spark, growing), store)
    second = store.published()
    for build in (first, second):
        tables = {name: build.source("silver", name) for name in [*rebuild.STAR_SCHEMA, "delivery_sums"]}
        pairs = [(build.view(name), sql) for name, sql in rebuild.MART_VIEWS.items()]
        # Too few balls for the bowling mart have landed, so what it reads is compared as well.
        pairs.append((spark.sql(rebuild.FROM_SUMS["bowlers"].format(**tables)), rebuild.FROM_BALLS["bowlers"]))
        for summed, sql in pairs:
            live = spark.sql(sql.format(**tables))
            assert live.schema.simpleString() == summed.schema.simpleString()
            assert Counter(map(tuple, summed.collect())) == Counter(map(tuple, live.collect()))
            assert not [file for file in summed.inputFiles() if "/fact_deliveries/" in file]
        assert pairs[0][0].count() and pairs[2][0].count() and pairs[3][0].count()
    # Sums of 2020, where a team gained its member, are replaced; those of 2021 are added to.
    parts = [{part: {f for p, f in build.tables["silver", "delivery_sums"] if p == part} for part in ("2020", "2021")} for build in (first, second)]
    assert parts[0]["2020"].isdisjoint(parts[1]["2020"]) and parts[0]["2021"] < parts[1]["2021"]
    # A rebuild without sums leaves none behind.
    rebuild.rebuild_warehouse(spark, growing, store)
    assert ("silver", "delivery_sums") not in store.published().tables
    assert Counter(map(str, store.published().view("mart_team_standings").collect())) == Counter(map(str, second.view("mart_team_standings").collect()))


def dict_of_parts(build, name):
    found = {}
    for part, folder in build.tables["silver", name]:
        found.setdefault(part, set()).add(folder)
    return found


class Stopped(Exception):
    pass


def test_a_rebuild_stopped_anywhere_leaves_the_published_one(spark, growing, scratch, monkeypatch):
    store = WarehouseStore(spark, scratch, prefix="crease_stop_test")
    rebuild.store_warehouse(_landed(spark, growing, 1), store)
    first = store.switch_tables()
    reader = WarehouseStore(spark.newSession(), scratch, prefix="crease_stop_reader")

    def seen():
        build = reader.published()
        tables = {name: build.read(*name).count() for name in build.tables}
        return tables | {name: build.view(name).count() for name in build.views}

    before, writes = seen(), len(first.tables) + 1
    assert len(before) == 14
    plain = WarehouseStore._store
    for stop in range(1, writes + 1):
        left = [stop]

        def counted(self, *args):
            left[0] -= 1
            if left[0] < 0:
                raise Stopped
            return plain(self, *args)

        monkeypatch.setattr(WarehouseStore, "_store", counted)
        with pytest.raises(Stopped):
            rebuild.rebuild_warehouse(spark, growing, WarehouseStore(spark, scratch, prefix="crease_stop_test"))
            raise Stopped
        if stop < writes:
            assert reader.published().number == first.number
        if stop in (1, writes - 1):
            assert seen() == before
    after = seen()
    assert after.keys() == before.keys() and after["bronze", "deliveries"] == len(BALLS) + 2 > before["bronze", "deliveries"]
    # What the published build does not need goes, but only once it is old enough; a reader of the old build keeps its files till then.
    assert store.remove_replaced(older_than=3600) == [] and first.read("silver", "matches_clean").count() > 0
    assert len(store.remove_replaced(older_than=0)) > writes and store.replaced() == []
    assert seen() == after
    kept = os.listdir(f"{scratch}/silver/matches_clean")
    assert len([k for k in kept if k.startswith("v-")]) == 1


def test_strict_load_sets_rows_aside_or_fails_whole(spark, edge):
    store = rebuild.default_store(spark, edge, name="strict-load-test", prefix="crease_strict_load_test")
    with pytest.raises(ValueError, match="match rows"):
        rebuild.load_matches(WarehouseBuild(spark, edge), store, quarantine=False)
    with pytest.raises(FileNotFoundError):
        store.read("silver", "matches_clean")
    status = {r.id: r.status for r in rebuild.load_matches(WarehouseBuild(spark, edge), store).collect()}
    assert status == {"7": "id repeated", "07": "id repeated", "x": "id missing", "8": "date unreadable", "9": "loaded", "10": "loaded"}
    assert {r.match_id for r in store.read("silver", "fact_matches").collect()} == {9, 10}
    assert store.read("silver", "matches_quarantine").count() == 4
