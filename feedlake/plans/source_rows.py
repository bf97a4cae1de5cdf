"""Jobs over the relational source table of stored pins (``pin_rows``)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake import schema as S
from feedlake.functions.cleaners import clean_pins, follower_count, project_curated
from feedlake.functions.codec import ascii_json
from feedlake.operators.hot_keys import join_per_key
from feedlake.operators.numbering import number_rows, running_total
from feedlake.operators.order_statistics import key_at
from feedlake.session import run_folder
from feedlake.sources.jdbc import read_in_ranges
from feedlake.sources.tables import read_table, write_table
from feedlake.sources.topic import PIN_TOPIC, as_messages, publish


def source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pin_rows")


def clean_rows(rows: DataFrame) -> DataFrame:
    """The source rows with the seven cleaners applied, all columns kept, in source order."""
    return clean_pins(rows).select(*S.SOURCE_COLUMNS)


def clean_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row cleaned: follower_count BIGINT, downloaded BOOLEAN, placeholders NULL,
    save-location prefixes removed; row count, NULLs and repeated content kept."""
    return clean_rows(source_rows(spark, data_dir))


def _preview_cell(c: str, width: int = 20) -> F.Column:
    text = F.col(c).cast("string")
    shown = F.when(F.char_length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text)
    return F.coalesce(shown, F.lit("null")).alias(c)


def preview_table(curated: DataFrame, rows: int = 20, width: int = 20) -> DataFrame:
    """The first ``rows`` rows by index, every cell as the text a console table shows
    (NULL as 'null', long text cut to ``width`` characters ending in '...')."""
    first = curated.orderBy("index").limit(rows)
    return first.select(*[_preview_cell(c, width) for c in curated.columns])


def preview_curated(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Console preview of the curated records: first 20 by index, long cells cut to 20 characters."""
    preview = preview_table(project_curated(clean_rows(source_rows(spark, data_dir))))
    if show:
        preview.show(20, truncate=False)
    return preview


def validate_rows(rows: DataFrame) -> DataFrame:
    missing = F.filter(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in S.PIN_FIELDS]), lambda name: name.isNotNull()
    )
    return rows.select("index", (F.size(missing) == 0).alias("complete"), missing.alias("missing_fields"))


def validate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source row: complete (no NULL column) and the names of its NULL fields in contract order."""
    return validate_rows(source_rows(spark, data_dir))


def _trimmed(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def distinct_tags(tag_list: F.Column) -> F.Column:
    """The distinct tags of a comma-separated list, without the white space around them."""
    return F.array_distinct(F.filter(F.transform(F.split(tag_list, ","), _trimmed), lambda t: t != F.lit("")))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag of the cleaned tag lists: rows carrying it and distinct pins among them."""
    rows = clean_rows(source_rows(spark, data_dir)).where(F.col("tag_list").isNotNull())
    exploded = rows.select("unique_id", F.explode(distinct_tags(F.col("tag_list"))).alias("tag"))
    return exploded.groupBy("tag").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("unique_id").alias("pins"))


def top_pins_by_followers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` distinct pins (first row of each unique_id) with the most cleaned followers."""
    rows = clean_rows(source_rows(spark, data_dir)).where(F.col("unique_id").isNotNull())
    first = rows.groupBy("unique_id").agg(
        F.min_by(F.struct("index", "title", "follower_count"), F.col("index")).alias("r")
    )
    ranked = first.select("unique_id", "r.*").where(F.col("follower_count").isNotNull())
    best = ranked.orderBy(F.col("follower_count").desc(), F.col("index").asc()).limit(top)
    w = Window.orderBy(F.col("follower_count").desc(), F.col("index").asc())
    return best.select(F.row_number().over(w).alias("rank"), "index", "unique_id", "title", "follower_count")


def unparsed_follower_counts(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Follower-count texts the cleaner cannot read: raw text, rows holding it, smallest index.
    The offending source rows are written to a quarantine folder."""
    rows = source_rows(spark, data_dir)
    bad = rows.where(F.col("follower_count").isNotNull() & follower_count("follower_count").isNull())
    bad.write.mode("overwrite").parquet(quarantine_dir or run_folder(spark, "unparsed_follower_counts"))
    return bad.groupBy(F.col("follower_count").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("index").alias("min_index")
    )


def placeholder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned text column: exact placeholders, near misses left untouched, empty strings and NULLs."""
    rows = source_rows(spark, data_dir)
    aggs = []
    for col, text in S.PLACEHOLDERS.items():
        c = F.col(col)
        near = (c != F.lit(text)) & (F.lower(_trimmed(c)) == F.lit(text.strip().lower()))
        aggs += [
            F.count_if(c == F.lit(text)).alias(f"{col}__exact"),
            F.count_if(near).alias(f"{col}__near"),
            F.count_if(c == F.lit("")).alias(f"{col}__empty"),
            F.count_if(c.isNull()).alias(f"{col}__nulls"),
        ]
    totals = rows.agg(*aggs)
    per_rule = F.array(
        *[
            F.struct(
                F.lit(col).alias("column"),
                F.lit(text).alias("placeholder"),
                *[F.col(f"{col}__{m}").alias(m) for m in ("exact", "near", "empty", "nulls")],
            )
            for col, text in S.PLACEHOLDERS.items()
        ]
    )
    return totals.select(F.inline(per_rule))


def duplicate_source_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """unique_ids stored under two or more indexes: copies, first index, all indexes, and whether
    every copy is identical apart from its index."""
    rows = source_rows(spark, data_dir).where(F.col("unique_id").isNotNull())
    others = F.struct(*[F.col(c) for c in S.SOURCE_COLUMNS if c not in ("index",)])
    grouped = rows.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("index").alias("first_index"),
        F.sort_array(F.collect_list("index")).alias("indexes"),
        F.min(others).alias("_lo"),
        F.max(others).alias("_hi"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "unique_id", "copies", "first_index", "indexes", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def first_keys(rows: DataFrame, key: str, count: int, name: str = "position") -> DataFrame:
    """The first ``count`` keys in ascending order with their zero-based place. Only these keys are numbered, by range
    partitions, so memory doesn't grow with ``count``."""
    last = key_at(rows, key, count)
    keys = rows.select(key) if last is None else rows.select(key).where(F.col(key) < last)
    return number_rows(keys, [F.col(key)], name=name, start=0).where(F.col(name) < count)


def row_at(rows: DataFrame, n: int, key: str = "index") -> DataFrame:
    """The row at zero-based place ``n`` in ``key`` order (a unique key), or no row past the end."""
    found = key_at(rows, key, n)
    return rows.limit(0) if found is None else rows.where(F.col(key) == found)


def row_at_offset(spark: SparkSession, data_dir: str, n: int = 37) -> DataFrame:
    """The source row at zero-based position ``n`` in index order (default 37), or nothing."""
    return row_at(source_rows(spark, data_dir), n)


def draw_position(seed: int, draw: int, positions: int) -> int:
    """Position hit by one draw: the first 8 hex digits of md5('<seed>:<draw>') modulo ``positions``."""
    return int(hashlib.md5(f"{seed}:{draw}".encode("ascii")).hexdigest()[:8], 16) % positions


def posting_draws(rows: DataFrame, seed: int = 100, draws: int = 10_000, positions: int = 11_001) -> DataFrame:
    """Seeded uniform draws with replacement of positions 0..positions-1, each joined to the
    source row at that place in index order; a draw past the end gives no row."""
    spark = rows.sparkSession
    d = spark.range(draws).select(F.col("id").alias("draw"))
    hex8 = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("draw").cast("string"))), 1, 8)
    d = d.withColumn("position", F.pmod(F.conv(hex8, 16, 10).cast("bigint"), F.lit(positions)))
    # Only the first `positions` rows can be hit: number their keys, then fetch the hit rows by key.
    places = first_keys(rows, "index", positions)
    hits = d.join(places, "position")
    return hits.join(rows, "index").select("draw", "position", *S.SOURCE_COLUMNS)


def emulate_posting_draws(spark: SparkSession, data_dir: str, seed: int = 100, draws: int = 10_000, positions: int = 11_001) -> DataFrame:
    """Posting emulation: 10,000 seeded draws of source positions 0..11000 and the rows they hit."""
    return posting_draws(source_rows(spark, data_dir), seed, draws, positions)


def popular_draws(rows: DataFrame, reads: DataFrame, seed: int = 100, draws: int | None = None) -> DataFrame:
    """Seeded draws with replacement in which a row comes up as often as ``reads`` have its index: ``draw`` and the row.

    In order of index, each row covers as many places as it has reads. A draw hits a place by a hash, so the result doesn't depend on
    how the tables are split. Without ``draws`` there are as many as places. Rows and draws meet by blocks of places, and
    a popular row is in as many blocks as it covers.
    """
    counted = reads.groupBy("index").agg(F.count("*").alias("weight")).join(rows.select("index"), "index")
    placed = running_total(counted, ["index"], "weight", "end")
    covered, known = placed.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    block = 16 * -(-covered // max(known, 1)) or 1
    start = F.col("end") - F.col("weight")
    blocks = F.sequence(F.floor(start / block), F.floor((F.col("end") - 1) / block))
    # At most a thousand rows have over a thousandth of all reads. Only these are worth repeating.
    popular = placed.where(F.col("weight") * 1000 > covered).select("index")
    placed = placed.select("index", start.alias("start"), "end", F.explode(blocks).alias("block"))
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary")), 1, 15)
    place = F.conv(digits, 16, 10).cast("bigint") % F.lit(max(covered, 1))
    hits = rows.sparkSession.range((covered if draws is None else draws) if covered else 0).select(F.col("id").alias("draw"), place.alias("place"))
    hits = hits.withColumn("block", F.floor(F.col("place") / block)).join(placed, "block").where("place >= start and place < end")
    return join_per_key(hits.select("draw", "index"), rows, ["index"], by=["draw"], frequent=popular).select("draw", *S.SOURCE_COLUMNS)


def emulate_popular_posting(spark: SparkSession, data_dir: str, seed: int = 100, draws: int | None = None) -> DataFrame:
    """Posting emulation as uneven as the log of earlier reads: popular rows are drawn more often."""
    return popular_draws(source_rows(spark, data_dir), read_table(spark, data_dir, "source_reads"), seed, draws)


def extract_in_key_ranges(rows: DataFrame, key: str, out_dir: str, num_ranges: int | None = None) -> DataFrame:
    """Write ``rows`` to the lake range-partitioned on ``key`` (each file one key range, sorted),
    and return the written table."""
    n = num_ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, key).sortWithinPartitions(key)
    return write_table(ranged, out_dir)


def source_extract_full(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, jdbc_url: str | None = None, table: str = "pin_rows",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The whole source table, every row and column unchanged, written to the lake in key ranges. With ``jdbc_url`` it is
    read from that database, by one range query for each shuffle partition."""
    out = out_dir or run_folder(spark, "source_extract_full")
    if jdbc_url:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return write_table(read_in_ranges(spark, jdbc_url, table, "index", ranges, properties), out)
    return extract_in_key_ranges(source_rows(spark, data_dir), "index", out)


def publish_rows(rows: DataFrame, target: str | dict[str, str], topic: str = PIN_TOPIC) -> DataFrame:
    """Publish every complete row as one unkeyed ASCII JSON message; return (index, value text)."""
    complete = rows.where(F.greatest(*[F.col(f).isNull().cast("int") for f in S.PIN_FIELDS]) == 0)
    values = complete.select("index", ascii_json().alias("value"))
    publish(as_messages(values, topic), target)
    return values


def publish_source_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Complete source rows published straight to the topic, one ASCII JSON message each."""
    target = target or run_folder(spark, "publish_source_records")
    values = publish_rows(source_rows(spark, data_dir), target)
    return values


def custom_rule_udf(spark: SparkSession, data_dir: str, rule=None, column: str = "follower_count", return_type: str = "bigint", vectorized: bool = False) -> DataFrame:
    """Apply a caller-supplied typed Python function to one column of the source rows. A ``vectorized`` rule takes and
    returns pandas Series.

    By default the rule is the follower-count parser written in plain Python, so its
    output can be checked against the native cleaner: index, the raw text and the value.
    """
    from feedlake.functions.rules import apply_rule, parse_follower_text

    rows = source_rows(spark, data_dir).select("index", column)
    return apply_rule(rows, column, rule or parse_follower_text, return_type, output="value", vectorized=vectorized)
