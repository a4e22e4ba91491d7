"""Column rules shared by the warehouse jobs; every one is a built-in Spark expression."""

from crease.functions.columns import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NUMERIC_PATTERN,
    as_col,
    either_date,
    extras_category,
    is_na,
    is_na_or_null,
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
from crease.functions.unicode import nfc

__all__ = [
    "DATE_PATTERN",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "NUMERIC_PATTERN",
    "as_col",
    "either_date",
    "extras_category",
    "is_na",
    "is_na_or_null",
    "is_numeric",
    "name_key",
    "nfc",
    "over_width",
    "season_from_label",
    "sentinel_decimal",
    "sentinel_int",
    "strict_date",
    "to_decimal_4_1",
    "to_int",
    "wicket_flag",
]
