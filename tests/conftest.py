from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from crease import build_session
from crease.sources.schemas import DELIVERY_FIELDS

# Folder holding sf0.001, sf0.01 and sf0.1 (and odd): required, no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        app_name="crease-tests",
        conf={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crease-ckpt-", dir="/tmp"))
    return session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="crease-test-", dir="/tmp")


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


MATCH_HEADER = (
    "id,season,city,date,match_type,player_of_match,venue,team1,team2,toss_winner,toss_decision,"
    "winner,result,result_margin,target_runs,target_overs,super_over,method,umpire1,umpire2"
)

LANDED = datetime(2021, 1, 5, 12, 0, 0)


def write_feed(spark: SparkSession, folder: str, match_files: dict[str, list[str]], ball_rows: list[tuple],
               players: list[tuple] | None = None, ball_file: str = "balls/drop_0001.csv",
               ball_landed: datetime = LANDED) -> str:
    """Write a small landed feed (match lines, ball rows, player list) as Parquet tables."""
    lines = []
    for i, (source, body) in enumerate(match_files.items()):
        landed = datetime(2021, 1, 1 + i, 8, 0, 0)
        for n, text in enumerate(body, start=1):
            lines.append((source, n, text, landed))
    spark.createDataFrame(
        lines, "source_file string, line_no bigint, line string, landed_at timestamp_ntz"
    ).write.mode("overwrite").parquet(f"{folder}/match_lines.parquet")
    schema = ", ".join(f"{c} string" for c in DELIVERY_FIELDS) + ", source_file string, line_no bigint, landed_at timestamp_ntz"
    rows = [tuple(r) + (ball_file, i + 2, ball_landed) for i, r in enumerate(ball_rows)]
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/ball_rows.parquet")
    spark.createDataFrame(players or [(1, "A One", "Alpha One")], "seq bigint, player_name string, player_fullname string").write.mode(
        "overwrite"
    ).parquet(f"{folder}/player_names.parquet")
    return folder


def ball(text: str) -> tuple:
    """One ball row from comma-separated text; empty fields are null (surplus stays in the last field)."""
    parts = text.split(",", len(DELIVERY_FIELDS) - 1)
    parts += [""] * (len(DELIVERY_FIELDS) - len(parts))
    return tuple(p if p != "" else None for p in parts)
