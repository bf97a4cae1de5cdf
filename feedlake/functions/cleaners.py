"""The seven field cleaners, as native Spark expressions.

Every cleaner is a ``Column -> Column`` function, so a plan that uses them stays
inside whole-stage code generation and needs no Python worker. NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import schema as S

# ASCII digits with an optional lower-case k (thousands) or upper-case M (millions),
# and nothing else. \A and \z anchor the whole text; Java's $ would allow a final newline.
FOLLOWER_PATTERN = r"\A([0-9]+)([kM]?)\z"
SUFFIX_FACTORS = {"k": 1_000, "M": 1_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def follower_count(c: Column | str) -> Column:
    """Follower-count text such as ``874``, ``12k`` or ``3M`` to a BIGINT; NULL when malformed or above 64 bits."""
    text = _col(c)
    digits = F.regexp_extract(text, FOLLOWER_PATTERN, 1)
    suffix = F.regexp_extract(text, FOLLOWER_PATTERN, 2)
    factor = F.when(suffix == "k", F.lit(SUFFIX_FACTORS["k"])).when(suffix == "M", F.lit(SUFFIX_FACTORS["M"])).otherwise(F.lit(1))
    number = F.nullif(digits, F.lit("")).try_cast("bigint")
    return F.try_multiply(number, factor.cast("bigint"))


def flag_to_boolean(c: Column | str) -> Column:
    """Numeric flag to BOOLEAN: 1 is true, 0 is false, anything else NULL (a cast would make 2 true)."""
    flag = _col(c)
    return F.when(flag == 1, F.lit(True)).when(flag == 0, F.lit(False))


def null_placeholder(c: Column | str, placeholder: str) -> Column:
    """NULL when the text is exactly ``placeholder`` (case and spaces count), else the text unchanged."""
    return F.nullif(_col(c), F.lit(placeholder))


def strip_prefix_everywhere(c: Column | str, prefix: str = S.SAVE_LOCATION_PREFIX) -> Column:
    """Remove every occurrence of ``prefix`` (case-sensitive) from the text."""
    return F.replace(_col(c), F.lit(prefix), F.lit(""))


def cleaned_columns(placeholders: dict[str, str] | None = None) -> dict[str, Column]:
    """The seven cleaned columns, keyed by the column each one replaces."""
    placeholders = S.PLACEHOLDERS if placeholders is None else placeholders
    cols = {
        "follower_count": follower_count("follower_count"),
        "downloaded": flag_to_boolean("downloaded"),
        "save_location": strip_prefix_everywhere("save_location"),
    }
    for name, text in placeholders.items():
        cols[name] = null_placeholder(name, text)
    return cols


def clean_pins(df: DataFrame, placeholders: dict[str, str] | None = None) -> DataFrame:
    """Replace the seven cleaned columns in place; every other column and the row count are kept."""
    return df.withColumns(cleaned_columns(placeholders))


def project_curated(df: DataFrame, extra_front: tuple[str, ...] = ()) -> DataFrame:
    """The curated projection: ``unique_id`` dropped, the ten other fields in curated order."""
    return df.select(*extra_front, *S.CURATED_COLUMNS)
