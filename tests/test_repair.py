"""The one-projection repair against a step-by-step realignment, plus single-row cases."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from crease.operators import keep_latest, repair_shift
from crease.sources.schemas import MATCH_FIELDS, MOVABLE_FIELDS, SHIFT_PROBES

NUMBER = re.compile(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
SCHEMA = ", ".join(f"{c} string" for c in MATCH_FIELDS) + ", row_no int"


def _stops(value):
    return value is None or value.rstrip(" ").lower() == "na" or NUMBER.match(value) is not None


def step_by_step(row: dict, max_shift: int = 5) -> tuple[int, dict]:
    """Realign one row a step at a time: glue team1 onto the venue, move fields left, split umpire2."""
    cur = dict(row)
    depth = 0
    while depth < max_shift and not _stops(cur["result_margin"]):
        nxt = dict(cur)
        nxt["venue"] = None if cur["venue"] is None or cur["team1"] is None else cur["venue"] + "," + cur["team1"]
        for a, b in zip(MOVABLE_FIELDS[1:-1], MOVABLE_FIELDS[2:]):
            nxt[a] = cur[b]
        ump2 = cur["umpire2"]
        if ump2 is not None and "," in ump2:
            head, rest = ump2.split(",", 1)
            nxt["umpire1"], nxt["umpire2"] = head, rest
        else:
            nxt["umpire1"], nxt["umpire2"] = ump2, ""
        cur = nxt
        depth += 1
    return depth, cur


def random_value(rng: random.Random):
    return rng.choice([None, "NA", " na ", "12", "3.5", "1e3", "x", "wickets", "Team A", " 7 ", "", "-4", ".5", "N"])


def random_row(rng: random.Random) -> dict:
    row = {c: random_value(rng) for c in MATCH_FIELDS}
    pieces = rng.randint(0, 5)
    row["umpire2"] = rng.choice([None, ",".join(rng.choice(["U A", "U B", "", "NA", "7"]) for _ in range(pieces)) or "U Z"])
    return row


def test_closed_form_matches_steps(spark):
    rng = random.Random(7)
    rows = [random_row(rng) for _ in range(3000)]
    # Force every depth to occur: make the first k probes junk and the next one numeric.
    for k in range(6):
        r = random_row(rng)
        for j, probe in enumerate(SHIFT_PROBES):
            r[probe] = "junk" if j < k else "5"
        rows.append(r)
    df = spark.createDataFrame([tuple(r[c] for c in MATCH_FIELDS) + (i,) for i, r in enumerate(rows)], SCHEMA)
    got = {r.row_no: r for r in repair_shift(df).collect()}
    depths_seen = set()
    for i, row in enumerate(rows):
        depth, expect = step_by_step(row)
        depths_seen.add(depth)
        out = got[i]
        assert out.depth == depth, (i, row)
        for c in MATCH_FIELDS:
            assert out[c] == expect[c], (i, c, row, out[c], expect[c])
    assert depths_seen == {0, 1, 2, 3, 4, 5}


def _one(spark, **fields):
    base = {c: None for c in MATCH_FIELDS}
    base.update(fields)
    return spark.createDataFrame([tuple(base[c] for c in MATCH_FIELDS) + (0,)], SCHEMA)


def test_junk_margin_shifts_a_good_row(spark):
    row = _one(spark, venue="Oval", team1="Reds", team2="Blues", toss_winner="Reds", toss_decision="field",
               winner="Blues", result="runs", result_margin="abc", target_runs="161", target_overs="20",
               super_over="N", method="NA", umpire1="U Ash", umpire2="U Birch")
    out = repair_shift(row).first()
    assert out.depth == 1
    assert out.venue == "Oval,Reds"
    assert out.result_margin == "161"
    assert out.umpire1 == "U Birch"
    assert out.umpire2 == ""


def test_all_probes_junk_stops_at_five(spark):
    row = _one(spark, venue="V", team1="a", result_margin="p", target_runs="q", target_overs="r",
               super_over="s", method="t", umpire1="u", umpire2="w")
    assert repair_shift(row).first().depth == 5


def test_null_team1_in_shifted_row_gives_null_venue(spark):
    row = _one(spark, venue='"Park', team1=None, result_margin="junk", target_runs="5")
    out = repair_shift(row).first()
    assert out.depth == 1 and out.venue is None


def test_keep_latest_prefers_deeper_row(spark):
    df = spark.createDataFrame(
        [("7", 0, "a", 1), ("7", 1, "b", 2), (None, 0, "c", 3), (None, 2, "d", 4)],
        "id string, depth int, payload string, line_no int",
    )
    kept = {r.id: r for r in keep_latest(df, ["id"], ["depth", "line_no"]).collect()}
    assert kept["7"].payload == "b"
    assert kept[None].payload == "d"
    assert len(kept) == 2


def test_keep_latest_takes_whole_rows(spark):
    df = spark.createDataFrame(
        [("1", 1, "x", "y", 1), ("1", 1, "p", "q", 2)], "id string, depth int, a string, b string, line_no int"
    )
    row = keep_latest(df, ["id"], ["depth", "line_no"]).first()
    assert (row.a, row.b) == ("p", "q")
    assert df.select(F.count("*")).first()[0] == 2
