"""Column rules: lenient casts, sentinels, seasons, dates, flags and name keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from crease.functions import (
    extras_category,
    is_na,
    is_numeric,
    name_key,
    over_width,
    season_from_label,
    sentinel_decimal,
    sentinel_int,
    strict_date,
    to_decimal_4_1,
    to_int,
    wicket_flag,
)


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_to_int(spark):
    values = ["7", " 07 ", "+5", "-3", "1.0", "x", "four", "", None, "99999999999", "1e3", "١٢"]
    assert _eval(spark, values, to_int) == [7, 7, 5, -3, None, None, None, None, None, None, None, None]


def test_sentinels(spark):
    values = ["NA", "na ", " NA", None, "12", "12 runs", ""]
    assert _eval(spark, values, sentinel_int) == [0, 0, None, 0, 12, None, None]
    assert _eval(spark, values, lambda c: sentinel_int(c, null_is_zero=False)) == [0, 0, None, None, 12, None, None]
    overs = ["20", "9.2", "9.25", "-9.25", "999.96", "NA", None, "x", "20."]
    assert _eval(spark, overs, sentinel_decimal) == [
        Decimal("20.0"), Decimal("9.2"), Decimal("9.3"), Decimal("-9.3"), None, Decimal("0.0"), Decimal("0.0"), None,
        Decimal("20.0"),
    ]


def test_season_labels(spark):
    values = ["2009", "2007/08", "20x9", " 2010 ", None, "2020/21"]
    assert _eval(spark, values, season_from_label) == [2009, 2007, None, 2010, None, 2020]


def test_strict_dates(spark):
    values = ["2008-04-18", "2015-02-30", "18/04/2008", "2008-4-18", "", None, "2008-04-18 x"]
    assert _eval(spark, values, strict_date) == [dt.date(2008, 4, 18), None, None, None, None, None, None]


def test_wicket_flag_and_extras(spark):
    flags = ["1", "true", "YES", " yes ", "0", "false", "no", "", None, "is_wicket"]
    assert _eval(spark, flags, wicket_flag) == [1, 1, 1, 1, 0, 0, 0, 0, 0, 0]
    extras = [None, "NA", " na ", "wides", " noballs "]
    assert _eval(spark, extras, extras_category) == ["NA", "NA", "NA", "wides", "noballs"]


def test_name_key_and_na(spark):
    values = ["Reds ", "REDS", " Reds", "NA ", "na", " NA", None]
    assert _eval(spark, values, name_key) == ["reds", "reds", " reds", "na", "na", " na", None]
    assert _eval(spark, values, is_na) == [False, False, False, True, True, False, None]


# Composed "\u00e9" is one code point; "e" + combining acute ("e\u0301") is two.
@pytest.mark.parametrize("text,width,over", [("abcde", 5, False), ("abcdef", 5, True), ("abcde   ", 5, False),
                                             ("\u00e9" * 5, 5, False), ("e\u0301" * 3, 5, True)])
def test_width_counts_code_points(spark, text, width, over):
    assert _eval(spark, [text], lambda c: over_width(c, width)) == [over]


def test_numbers_with_a_line_break_are_damaged(spark):
    row = spark.createDataFrame([("7\r",)], "x string").select(to_int("x"), to_decimal_4_1("x"), is_numeric("x")).first()
    assert tuple(row) == (None, None, False)
