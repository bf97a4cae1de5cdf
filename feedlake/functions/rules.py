"""Caller-supplied rules as UDFs, and vectorised (pandas) forms of the built-in cleaners.

The built-in cleaners are native expressions; these exist for rules a caller writes in
Python. A row-at-a-time ``udf`` suits cheap scalar rules; ``vectorized=True`` wraps a
function over pandas Series as an Arrow-batched pandas UDF, which is much faster.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.cleaners import SUFFIX_FACTORS

_INT64_MAX = (1 << 63) - 1


def apply_rule(
    df: DataFrame,
    column: str,
    fn: Callable,
    return_type: T.DataType | str,
    output: str | None = None,
    vectorized: bool = False,
) -> DataFrame:
    """Add ``output`` (default: replace ``column``) holding ``fn`` applied to ``column``."""
    # A plain wrapper: the rule's own type hints must not be read as an Arrow UDF signature.
    rule = F.pandas_udf(fn, return_type) if vectorized else F.udf(lambda value: fn(value), return_type)
    return df.withColumn(output or column, rule(F.col(column)))


def parse_follower_text(text: str | None) -> int | None:
    """Follower-count text to a number: ASCII digits with an optional 'k' or 'M' suffix; else None."""
    if text is None or text == "":
        return None
    factor = SUFFIX_FACTORS.get(text[-1], 1)
    digits = text[:-1] if text[-1] in SUFFIX_FACTORS else text
    if digits == "" or not all("0" <= ch <= "9" for ch in digits):
        return None
    value = int(digits) * factor
    return value if value <= _INT64_MAX else None


def follower_count_series(texts: pd.Series) -> pd.Series:
    """Vectorised follower-count parsing over a Series of texts (nullable Int64 result)."""
    parts = texts.str.extract(r"\A([0-9]+)([kM]?)\Z")
    digits = parts[0]
    factor = parts[1].map({"k": SUFFIX_FACTORS["k"], "M": SUFFIX_FACTORS["M"], "": 1})
    # Python integers keep values past 64 bits exact until they are range-checked.
    values = [
        (int(d) * int(f)) if isinstance(d, str) and (int(d) * int(f)) <= _INT64_MAX else None
        for d, f in zip(digits, factor.fillna(1))
    ]
    return pd.Series(values, index=texts.index, dtype="Int64")


def flag_series(flags: pd.Series) -> pd.Series:
    """Vectorised flag cleaning: 1 true, 0 false, anything else NULL (nullable boolean)."""
    return flags.map({1: True, 0: False}).astype("boolean")


def follower_count_vectorized(c: Column | str) -> Column:
    return F.pandas_udf(follower_count_series, T.LongType())(F.col(c) if isinstance(c, str) else c)


def flag_vectorized(c: Column | str) -> Column:
    return F.pandas_udf(flag_series, T.BooleanType())(F.col(c) if isinstance(c, str) else c)


def _ship_with_udfs() -> None:
    """Send this module's functions to Python workers by value, so workers need not import feedlake."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()
