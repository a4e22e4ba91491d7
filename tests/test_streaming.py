"""Streaming jobs on small landing folders, stopped and restarted between files. All rows are invented."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest

from crease.plans.build import WarehouseBuild
from crease.session import settings
from crease.streaming import totals
from tests.conftest import ball, write_feed
from tests.test_golden import BALLS, MATCH_LINES


def _land(spark, rows, schema, landing: str, name: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}")


def _balls(texts, source: str, landed: datetime):
    return [ball(t) + (source, i + 2, landed) for i, t in enumerate(texts)]


def test_team_runs_do_not_send_all_matches_through_the_driver(spark, scratch, capsys):
    build = WarehouseBuild(spark, write_feed(spark, f"{scratch}/feed", {"matches/2008.csv": MATCH_LINES}, BALLS))
    build.ball_rows.write.parquet(f"{scratch}/landing/one")
    running = totals.start_team_runs(spark, f"{scratch}/landing", build.dim_teams, build.fact_matches, f"{scratch}/runs", f"{scratch}/checkpoint")
    running.awaitTermination()
    running.explain()
    assert "SortMergeJoin [match_id" in capsys.readouterr().out
    assert totals.read_team_runs(spark, f"{scratch}/runs", build.dim_teams).count() > 0


def test_settings_hold_only_within_their_block(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), settings(spark, {name: "7"}):
        assert spark.conf.get(name) == "7"
        raise ValueError
    assert spark.conf.get(name) == before
