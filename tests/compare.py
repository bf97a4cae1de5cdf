"""Comparing a Spark result with a DuckDB statement of it over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEED_TABLES = ("pin_rows", "pin_posts", "pin_messages", "archive_uploads", "consumer_commits", "source_reads")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Rows of a Spark DataFrame; collected timestamps are local times of this Python process."""
    rows = [tuple(r) for r in df.collect()]
    out = [tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) and x.tzinfo is None else x for x in r) for r in rows]
    return df.columns, out


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark result and the SQL give the same columns and the same bag of rows."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(data_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} sql={dcols}"
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark={len(srows)} sql={len(drows)}\n"
        f"  only in spark: {[str(r)[:400] for r in only_spark]}\n  only in sql: {[str(r)[:400] for r in only_sql]}"
    )
