"""Unicode composition, the one rule Spark has no built-in for.

Feed files disagree on composed and decomposed accents. Folding names to the
composed form (NFC) is done by an Arrow-batched pandas UDF; callers apply it to
distinct names only, never to every ball row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: str | Column) -> Column:
    """The composed (NFC) form of a string column; null stays null."""
    return _nfc(F.col(c) if isinstance(c, str) else c)
