"""Column-level rules of the warehouse.

Every function returns a Spark ``Column`` built from built-in expressions, so the
rules run inside whole-stage code generation and never call into Python.

Text equality follows the source system's collation: case is ignored and
trailing spaces do not count. ``name_key`` is that comparison key; joins,
distinct sets and the ``NA`` sentinel test all go through it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ would let a line break pass.
# "Is this text numeric?": optional spaces, optional sign, digits with an
# optional point (or a point then digits), optional exponent, optional spaces.
NUMERIC_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# A lenient integer once surrounding spaces are removed: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal once surrounding spaces are removed: optional sign, digits,
# optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# Dates are written as yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: str | Column) -> Column:
    """Comparison key of a name: trailing spaces removed, case folded."""
    return F.lower(F.rtrim(as_col(c)))


def is_na(c: str | Column) -> Column:
    """True for the ``NA`` sentinel, ignoring case and trailing spaces (null stays null)."""
    return name_key(c) == F.lit("na")


def is_na_or_null(c: str | Column) -> Column:
    c = as_col(c)
    return c.isNull() | F.coalesce(is_na(c), F.lit(False))


def is_numeric(c: str | Column) -> Column:
    return as_col(c).rlike(NUMERIC_PATTERN)


def to_int(c: str | Column) -> Column:
    """Lenient integer: surrounding spaces ignored, optional sign, digits, int range; else null."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def to_decimal_4_1(c: str | Column) -> Column:
    """Decimal overs: rounded half away from zero to one place; null when not a number or too wide."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(4,1)"))


def sentinel_int(c: str | Column, null_is_zero: bool = True) -> Column:
    """Integer with ``NA`` read as 0; a null is 0 too unless ``null_is_zero`` is off."""
    c = as_col(c)
    on_null = F.lit(0) if null_is_zero else F.lit(None).cast("int")
    return F.when(c.isNull(), on_null).when(is_na(c), F.lit(0)).otherwise(to_int(c))


def sentinel_decimal(c: str | Column, null_is_zero: bool = True) -> Column:
    """decimal(4,1) with ``NA`` read as 0; a null is 0 too unless ``null_is_zero`` is off."""
    c = as_col(c)
    zero = F.lit(0).cast("decimal(4,1)")
    on_null = zero if null_is_zero else F.lit(None).cast("decimal(4,1)")
    return F.when(c.isNull(), on_null).when(is_na(c), zero).otherwise(to_decimal_4_1(c))


def season_from_label(c: str | Column) -> Column:
    """``2009`` gives 2009; a split label such as ``2007/08`` gives its first four characters, 2007."""
    c = as_col(c)
    return F.when(c.contains("/"), to_int(F.substring(c, 1, 4))).otherwise(to_int(c))


def strict_date(c: str | Column) -> Column:
    """A real day written as yyyy-MM-dd, else null."""
    c = as_col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def either_date(c: str | Column) -> Column:
    """A real day written as yyyy-MM-dd or, day first, as dd/MM/yyyy; else null."""
    c = as_col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "dd/MM/yyyy")).otherwise(strict_date(c))


def wicket_flag(c: str | Column) -> Column:
    """1 for ``1``, ``true`` or ``yes`` in any case and padding; 0 otherwise, null included."""
    return F.when(F.lower(F.trim(as_col(c))).isin("1", "true", "yes"), F.lit(1)).otherwise(F.lit(0))


def extras_category(c: str | Column) -> Column:
    """Trimmed extras type, ``NA`` when missing."""
    c = as_col(c)
    t = F.trim(c)
    return F.when(c.isNull() | (F.upper(t) == F.lit("NA")), F.lit("NA")).otherwise(t)


def over_width(c: str | Column, width: int) -> Column:
    """True when a value is longer than ``width`` code points, trailing spaces not counted."""
    return F.char_length(F.rtrim(as_col(c))) > F.lit(width)
