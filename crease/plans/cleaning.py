"""Clean (silver) tables: repaired, typed and trimmed rows.

Two rule sets build the clean match table:

* ``modular`` (the default): trims text, reads the season from its label,
  turns bad dates into null and reads missing numbers as 0;
* ``monolith``: keeps text untrimmed, takes the season from the date, which may
  also be written day first, sets rows with an unreadable date aside and keeps missing
  numbers null.

Both repair shifted lines first and keep one line per raw id: the most shifted
one, then the most recently landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import (
    either_date,
    extras_category,
    season_from_label,
    sentinel_decimal,
    sentinel_int,
    strict_date,
    to_int,
    wicket_flag,
)
from crease.operators import keep_latest, repair_shift
from crease.sources.schemas import (
    DELIVERY_FIELDS,
    DELIVERY_INT_FIELDS,
    DELIVERY_NAME_FIELDS,
    LINE,
    MATCH_FIELDS,
    MATCH_TEXT_FIELDS,
)

MODULAR = "modular"
MONOLITH = "monolith"

# Tie order among lines of one raw id: most shifted, then latest landed, then file and line.
LATEST_ORDER = ["depth", "landed_at", "source_file", "line_no"]


def repaired_matches(raw_matches: DataFrame) -> DataFrame:
    """Raw match rows with ``depth`` and the realigned fields."""
    return repair_shift(raw_matches)


def latest_matches(repaired: DataFrame) -> DataFrame:
    """One repaired row per raw id text (null ids are one group)."""
    return keep_latest(repaired, ["id"], LATEST_ORDER)


def _check_rules(rules: str) -> None:
    if rules not in (MODULAR, MONOLITH):
        raise ValueError(f"unknown rules {rules!r}; expected {MODULAR!r} or {MONOLITH!r}")


def clean_matches(latest: DataFrame, rules: str = MODULAR, also: tuple[Column, ...] = ()) -> DataFrame:
    """Typed match table (20 columns) from the kept repaired rows; ``also`` adds columns of these."""
    _check_rules(rules)
    if rules == MODULAR:
        typed = {
            "id": to_int("id"),
            "season": season_from_label("season"),
            "match_date": strict_date("match_date"),
            "result_margin": sentinel_int("result_margin"),
            "target_runs": sentinel_int("target_runs"),
            "target_overs": sentinel_decimal("target_overs"),
        }
        typed.update({c: F.trim(F.col(c)) for c in MATCH_TEXT_FIELDS})
    else:
        latest = latest.where(~_unreadable(either_date("match_date")))
        date = either_date("match_date")
        typed = {
            "id": to_int("id"),
            "season": F.year(date),
            "match_date": date,
            "result_margin": sentinel_int("result_margin", null_is_zero=False),
            "target_runs": sentinel_int("target_runs", null_is_zero=False),
            "target_overs": sentinel_decimal("target_overs", null_is_zero=False),
        }
        typed.update({c: F.col(c) for c in MATCH_TEXT_FIELDS})
    return latest.select(*[typed[c].alias(c) for c in MATCH_FIELDS], *also)


def _unreadable(date: Column) -> Column:
    return F.col("match_date").isNotNull() & date.isNull()


def bad_dates(latest: DataFrame) -> DataFrame:
    """Kept rows whose non-null date text is not a real yyyy-MM-dd day."""
    return latest.where(_unreadable(strict_date("match_date")))


def undated_matches(latest: DataFrame) -> DataFrame:
    """The repaired text of kept rows that the ``monolith`` rules set aside: their date is no real day in either form."""
    return latest.where(_unreadable(either_date("match_date"))).select(*MATCH_FIELDS, *LINE)


def clean_deliveries(raw_deliveries: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Typed deliveries: lenient integers, trimmed names, extras type defaulted, 0/1 wicket flag.

    One row per raw row; nothing is filtered or deduplicated. A pure projection,
    so it keeps the scan's partitioning and needs no shuffle. ``also`` names raw
    columns to keep beside the 17 fields.
    """
    typed = {c: to_int(c) for c in DELIVERY_INT_FIELDS}
    typed.update({c: F.trim(F.col(c)) for c in DELIVERY_NAME_FIELDS})
    typed["extras_type"] = extras_category("extras_type")
    typed["is_wicket"] = wicket_flag("is_wicket")
    return raw_deliveries.select(*[typed[c].alias(c) for c in DELIVERY_FIELDS], *also)
