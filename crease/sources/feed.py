"""The landed feed: raw match lines, raw ball rows and the curated player list.

A feed folder holds one Parquet table per input: ``match_lines``, ``ball_rows``
and ``player_names``. Readers only declare what to read; Catalyst prunes the
columns each job needs and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_LINES = "match_lines"
BALL_ROWS = "ball_rows"
PLAYER_NAMES = "player_names"


def table_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(feed_dir, name))


def match_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """source_file, line_no, line, landed_at: one row per text line of a match file."""
    return read_table(spark, feed_dir, MATCH_LINES)


def ball_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The 17 text fields of each landed ball row plus source_file, line_no, landed_at."""
    return read_table(spark, feed_dir, BALL_ROWS)


def player_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """seq, player_name, player_fullname: the curated list in list order."""
    return read_table(spark, feed_dir, PLAYER_NAMES)
