"""Dense ids, dimensions, the sync and lookups."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crease.operators import build_dimension, dense_ids, resolve_names, sync_dimension
from crease.functions import name_key
from crease.plans.star import number_deliveries


def test_dense_ids_are_one_to_n_and_stable(spark):
    df = spark.range(0, 5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"))
    first = {r.k: r.rid for r in dense_ids(df, "rid", ["k"]).collect()}
    assert sorted(first.values()) == list(range(1, 5001))
    again = {r.k: r.rid for r in dense_ids(df.repartition(7), "rid", ["k"], buckets=4).collect()}
    assert sorted(again.values()) == list(range(1, 5001))
    # The same bucket count gives the same numbering whatever the input split.
    third = {r.k: r.rid for r in dense_ids(df.repartition(3), "rid", ["k"], buckets=4).collect()}
    assert again == third


def test_dense_ids_with_start_offset(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    ids = sorted(r.rid for r in dense_ids(df, "rid", ["k"], start=10).collect())
    assert ids == [11, 12, 13]


def test_row_ids_keep_copies(spark):
    lines = [(f"f{i % 3}", i, f"r{i % 50}") for i in range(700)] + [("f1", 9000, "dup")] * 30 + [("f2", 9001, None)] * 4
    df = spark.createDataFrame(lines, "source_file string, line_no long, name string")
    out = number_deliveries(df).collect()
    assert sorted(r.delivery_id for r in out) == list(range(1, len(lines) + 1))
    assert Counter((r.source_file, r.line_no, r.name) for r in out) == Counter(lines)
    again = {r.delivery_id: (r.source_file, r.line_no, r.name) for r in number_deliveries(df.repartition(6)).collect()}
    assert again == {r.delivery_id: (r.source_file, r.line_no, r.name) for r in out}


def test_lines_of_a_file_are_numbered_in_order(spark):
    df = spark.createDataFrame([("f1", i) for i in range(2, 1000)], "source_file string, line_no long")
    numbered = number_deliveries(df.repartition(5)).orderBy("delivery_id").collect()
    assert [r.line_no for r in numbered] == list(range(2, 1000))


def test_whole_files_are_numbered_without_a_shuffle(spark, scratch):
    def keep(df):
        df.write.parquet(f"{scratch}/files")
        return spark.read.parquet(f"{scratch}/files")

    once = [(f"f{i % 3}", i // 3) for i in range(600)]
    others = [("twice", i // 2) for i in range(200)] + [("gap", i) for i in (1, 2, 4)] + [(None, 1), (None, 2), ("f9", None)]
    df = spark.createDataFrame(once + others, "source_file string, line_no long")
    out = number_deliveries(df.repartition(5), start=7, keep=keep)
    rows = out.collect()
    assert sorted(r.delivery_id for r in rows) == list(range(8, 8 + len(once + others)))
    assert Counter((r.source_file, r.line_no) for r in rows) == Counter(once + others)
    files = spark.read.parquet(f"{scratch}/files").collect()
    assert sorted((r.file, r.first_line, r.lines) for r in files) == [("f0", 0, 200), ("f1", 0, 200), ("f2", 0, 200)]
    in_order = out._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "Window" not in in_order and "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_dimension_merges_spellings(spark):
    df = spark.createDataFrame([("Reds ",), ("reds",), ("Blues",), ("BLUES",)], "team_name string")
    dim = build_dimension(df, ["team_name"], "team_id").collect()
    assert sorted(r.team_name for r in dim) == ["BLUES", "Reds "]
    assert sorted(r.team_id for r in dim) == [1, 2]


def test_sync_adds_only_new_members_and_is_idempotent(spark):
    dim = spark.createDataFrame([(1, "A One", "Alpha One"), (2, "B Two", "B Two")], "player_id int, player_name string, player_fullname string")
    names = spark.createDataFrame([("a one",), ("C Three",), ("NA",), (" na",), ("C Three ",)], "player_name string")
    new = sync_dimension(dim, names, "player_id", "player_name", "player_fullname")
    rows = new.collect()
    # " na" differs from NA by its leading space, so it is a member of its own.
    assert sorted(r.player_name for r in rows) == [" na", "C Three"]
    assert sorted(r.player_id for r in rows) == [3, 4]
    assert all(r.player_fullname == r.player_name for r in rows)
    grown = dim.unionByName(new)
    assert sync_dimension(grown, names, "player_id", "player_name", "player_fullname").count() == 0


def test_lookup_keeps_rows_and_nulls_unknown_names(spark):
    facts = spark.createDataFrame([("Reds",), ("reds ",), ("Greens",), (None,), ("Reds",)], "team string")
    dim = spark.createDataFrame([(1, "Reds"), (2, "Blues")], "team_id int, team_name string")
    out = resolve_names(facts, dim, "team_id", [name_key("team_name")], {"team_id": [name_key("team")]}).collect()
    assert len(out) == 5
    assert Counter(r.team_id for r in out) == Counter({1: 3, None: 2})


def test_row_ids_do_not_depend_on_partition_settings(spark):
    df = spark.createDataFrame([(f"n{i % 7}", i // 2) for i in range(3000)], "source_file string, line_no long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = Counter((r.delivery_id, r.source_file, r.line_no) for r in number_deliveries(df).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        second = Counter((r.delivery_id, r.source_file, r.line_no) for r in number_deliveries(df.repartition(5)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second
    assert sorted(rid for rid, _, _ in first.elements()) == list(range(1, 3001))


@pytest.mark.parametrize("members", [["A One", "B Two"], ["A One", "NA"]])
def test_rows_without_a_name_do_not_meet_in_one_task(spark, members):
    rows = spark.range(20_000).selectExpr("id", "CASE WHEN id % 20 = 0 THEN 'a one ' WHEN id % 2 = 0 THEN 'NA' END AS name")
    dim = spark.createDataFrame(list(enumerate(members, start=1)), "player_id int, player_name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = resolve_names(rows, dim, "player_id", [name_key("player_name")], {"found": [name_key("name")]}, spread_by=["id"])
        got = found.groupBy(F.spark_partition_id().alias("task"), "found").count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    tasks = {}
    for r in got:
        tasks[r.task] = tasks.get(r.task, 0) + r["count"]
    assert sum(tasks.values()) == 20_000 and max(tasks.values()) < 3 * 20_000 / 8
    na = members.index("NA") + 1 if "NA" in members else None
    by_id = {i: sum(r["count"] for r in got if r.found == i) for i in (1, 2)}
    assert by_id == {1: 1000, 2: 9000 if na else 0}
