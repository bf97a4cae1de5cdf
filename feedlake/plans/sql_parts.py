"""Shared DuckDB SQL fragments for statements of the jobs' results in SQL.

The statements read the feed's tables as views named after them. They state each
result a second way, independently of Spark, and the tests compare the two.
"""

from __future__ import annotations

from feedlake import schema as S


def q(name: str) -> str:
    return f'"{name}"'


def follower_count_sql(c: str) -> str:
    """The follower-count cleaner in SQL: ASCII digits with optional k/M, NULL past 64 bits."""
    digits = f"regexp_extract({c}, '^([0-9]+)[kM]?$', 1)"
    factor = f"CASE right({c}, 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END"
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]+[kM]?$') AND length({digits}) <= 19 "
        f"THEN TRY_CAST(CAST({digits} AS HUGEINT) * {factor} AS BIGINT) END"
    )


def clean_select(prefix: str = "", fields: tuple[str, ...] = S.PIN_FIELDS) -> str:
    """Select list of the cleaned ``fields`` (contract order by default), reading columns ``prefix + name``."""
    p = prefix
    out = []
    for f in fields:
        c = f"{p}{q(f)}"
        if f == "follower_count":
            out.append(f"{follower_count_sql(c)} AS follower_count")
        elif f == "downloaded":
            out.append(f"CASE {c} WHEN 1 THEN true WHEN 0 THEN false END AS downloaded")
        elif f in S.PLACEHOLDERS:
            out.append(f"nullif({c}, '{S.PLACEHOLDERS[f]}') AS {q(f)}")
        elif f == "save_location":
            out.append(f"replace({c}, '{S.SAVE_LOCATION_PREFIX}', '') AS save_location")
        else:
            out.append(f"{c} AS {q(f)}")
    return ", ".join(out)


def json_record_select(j: str) -> str:
    """Select list of the 11 contract fields taken by name from JSON ``j``: integers only in the
    integer fields, any value's text in the text fields, NULL when missing or null."""
    out = []
    for f in S.PIN_FIELDS:
        path = f"'$.\"{f}\"'"
        if f in S.INTEGER_FIELDS:
            out.append(f"CASE WHEN json_type({j}, {path}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract({j}, {path}) AS BIGINT) END AS {q(f)}")
        else:
            out.append(f"json_extract_string({j}, {path}) AS {q(f)}")
    return ", ".join(out)


UTC_HOUR = "to_timestamp(floor(epoch_us({c}) / 3600000000) * 3600)"
UTC_DAY = "CAST(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER) AS DATE)"

# The source rows cleaned, in source column order.
CLEANED_ROWS_CTE = f"cleaned AS (SELECT {clean_select(fields=S.SOURCE_COLUMNS)} FROM pin_rows)"

# Distinct messages, their text, and their records (one per object, or per element of an array
# of objects and nulls).
MESSAGE_RECORDS_CTE = f"""msgs AS (SELECT DISTINCT * FROM pin_messages),
txt AS (
  SELECT topic, {q('partition')}, {q('offset')}, {q('timestamp')}, decode(value) AS t FROM msgs
),
typed AS (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) END AS jt FROM txt),
elems AS (
  SELECT {q('partition')}, {q('offset')}, {q('timestamp')}, 0 AS element, CAST(t AS JSON) AS j FROM typed WHERE jt = 'OBJECT'
  UNION ALL
  SELECT {q('partition')}, {q('offset')}, {q('timestamp')}, e.i AS element, json_extract(t, '$[' || e.i || ']') AS j
  FROM typed, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS e(i)
  WHERE jt = 'ARRAY'
    AND list_bool_and(list_transform(CAST(json_extract(t, '$[*]') AS JSON[]), lambda x: json_type(x) IN ('OBJECT', 'NULL')))
),
recs AS (
  SELECT {q('partition')}, {q('offset')}, {q('timestamp')}, CAST(element AS INTEGER) AS element, {json_record_select('j')} FROM elems
)"""

CLEAN_RECORDS_CTE = f"""{MESSAGE_RECORDS_CTE},
clean AS (SELECT {q('partition')}, {q('offset')}, {q('timestamp')}, element, {clean_select()} FROM recs)"""
