"""Extracting a relational table over JDBC in parallel ranges of its integer key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators.order_statistics import even_limits


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest key, computed by the database (one row comes back)."""
    quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(key)
    q = f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return (int(row[0]) if row[0] is not None else 0, int(row[1]) if row[1] is not None else 0)


def key_counts(spark: SparkSession, url: str, table: str, key: str, low: int, high: int, width: int, properties: dict[str, str] | None = None) -> dict[int, int]:
    """Rows in each range of ``width`` keys from ``low`` up to ``high``, counted by the database."""
    quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(key)
    part = f"SELECT FLOOR(({quoted} - {low}) / {width}) AS part FROM {table} WHERE {quoted} BETWEEN {low} AND {high}"
    counted = spark.read.jdbc(url, f"(SELECT part, COUNT(*) AS n FROM ({part}) parts GROUP BY part) counts", properties=properties or {})
    return {int(part): int(n) for part, n in counted.collect()}


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """All rows and columns of ``table``, read by up to ``num_partitions`` parallel range queries on ``key``.

    Limits come from the database's own counts of keys, so ranges hold about as many rows each however uneven the keys
    are. The first and last range are open and the first takes null keys, so every row is read exactly once.
    """
    low, high = key_bounds(spark, url, table, key, properties)
    quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(key)
    limits = even_limits(lambda a, b, width: key_counts(spark, url, table, key, a, b, width, properties), low, high, max(1, num_partitions))
    if not limits:
        return spark.read.jdbc(url, table, properties=properties or {})
    between = [f"{quoted} >= {a} AND {quoted} < {b}" for a, b in zip(limits, limits[1:], strict=False)]
    ranges = [f"{quoted} < {limits[0]} OR {quoted} IS NULL", *between, f"{quoted} >= {limits[-1]}"]
    return spark.read.jdbc(url, table, predicates=ranges, properties=properties or {})


def write_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Insert the rows of ``df`` into ``table`` over JDBC, one connection per task."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
