"""Raw (bronze) loads: landed text becomes declared all-text tables.

Nothing is typed, trimmed or filtered here. A match line is split by position at
commas; quotes are ordinary characters, so a venue written as ``"Ground, City"``
spills into the next fields and the surplus stays in the last field. The repair
in ``crease.operators.repair`` relies on exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.schemas import DELIVERY_FIELDS, MATCH_FIELDS

LINE_META = ["source_file", "line_no", "landed_at"]


def split_fields(line: Column, fields: list[str]) -> list[Column]:
    """Split one text line into ``len(fields)`` text columns.

    The last field keeps the rest of the line, commas included; missing fields
    of a short line and empty fields are null.
    """
    parts = F.split(line, ",", len(fields))
    return [F.nullif(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(fields)]


def load_raw_matches(lines: DataFrame, fields: list[str] = MATCH_FIELDS) -> DataFrame:
    """Raw match table from landed lines (source_file, line_no, line, landed_at).

    Skips each file's header (line 1) and lines that are empty once a trailing
    carriage return is removed. Repeated lines each give a row. Keeps the landing
    metadata next to the 20 text fields.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    body = lines.where((F.col("line_no") != 1)).select(text.alias("_text"), *LINE_META)
    body = body.where(F.col("_text") != F.lit(""))
    return body.select(*split_fields(F.col("_text"), fields), *LINE_META)


def load_raw_deliveries(rows: DataFrame) -> DataFrame:
    """Raw deliveries table: the 17 text fields exactly as landed, plus landing metadata."""
    return rows.select(*DELIVERY_FIELDS, *LINE_META)


def bronze_matches_view(raw: DataFrame) -> DataFrame:
    """The raw match table as published: 20 text fields, source_file and line_no."""
    return raw.select(*MATCH_FIELDS, "source_file", "line_no")


def bronze_deliveries_view(raw: DataFrame) -> DataFrame:
    """The raw deliveries table as published: 17 text fields, source_file and line_no."""
    return raw.select(*DELIVERY_FIELDS, "source_file", "line_no")
