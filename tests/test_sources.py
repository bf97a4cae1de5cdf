"""Round trips through the sinks and sources: object archive, topic folder, lake table and JDBC."""

import json
import os

from pyspark.sql import functions as F

from feedlake.functions.codec import ascii_json, decode_messages
from feedlake.plans import archive, source_rows
from feedlake.schema import MESSAGE_SCHEMA, PIN_FIELDS, SOURCE_COLUMNS, SOURCE_SCHEMA
from feedlake.sources import jdbc
from feedlake.sources.topic import as_messages, publish


def test_archive_objects_are_indented_records(spark, sf001, out_dir):
    records = archive.archive_topic_to_objects(spark, sf001, out_dir=out_dir)
    keys = sorted(os.listdir(f"{out_dir}/bucket"))
    assert len(keys) == records.count()
    sample = records.orderBy("offset").first()
    text = open(f"{out_dir}/bucket/{sample.object_key}", encoding="utf-8").read()
    assert text.splitlines()[1].startswith('    "category": ')
    assert json.loads(text) == {f: sample[f] for f in PIN_FIELDS}


def test_topic_publish_and_replay(spark, sf001, out_dir):
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet")
    values = source_rows.publish_rows(rows, f"{out_dir}/topic")
    published = spark.read.parquet(f"{out_dir}/topic")
    assert published.where(F.col("key").isNotNull()).count() == 0
    msgs = published.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = decode_messages(msgs).select(*SOURCE_COLUMNS)
    complete = rows.dropna()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, complete.collect()))
    assert all(v.value.isascii() for v in values.collect())


def test_lake_extract_round_trip(spark, sf001, out_dir):
    out = source_rows.source_extract_full(spark, sf001, out_dir=out_dir)
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, rows.collect()))


def test_jdbc_ranges_are_even_for_uneven_keys(spark, out_dir):
    """Nine of ten rows have keys in a hundredth of the range."""
    url = f"jdbc:derby:{out_dir}/uneven;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    keys = [*range(0, 9000), *range(9000, 900_000, 891), None]
    jdbc.write_rows(spark.createDataFrame([(k, f"row {k}") for k in keys], "ITEM bigint, NAME string").coalesce(1), url, "ITEMS", props)
    back = jdbc.read_in_ranges(spark, url, "ITEMS", "ITEM", 4, props)
    sizes = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 2 * len(keys) / 4
    assert sorted(r.NAME for r in back.collect()) == sorted(f"row {k}" for k in keys)


def test_jdbc_range_read_round_trip(spark, sf001, out_dir):
    url = f"jdbc:derby:{out_dir}/derby;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet")
    narrow = rows.select("index", "category", "unique_id", "follower_count", "downloaded")
    jdbc.write_rows(narrow.withColumnRenamed("index", "pin_index"), url, "PINS", props)
    back = jdbc.read_in_ranges(spark, url, "PINS", "pin_index", 4, props)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, narrow.collect()))


def test_messages_schema_matches_table(spark, sf001):
    assert spark.read.parquet(f"{sf001}/pin_messages.parquet").schema.simpleString() == MESSAGE_SCHEMA.simpleString()


def test_ascii_messages_parse_back(spark, sf001, out_dir):
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet").dropna().limit(50)
    publish(as_messages(rows.select(ascii_json().alias("value")), "t"), f"{out_dir}/t")
    for r, m in zip(sorted(rows.collect(), key=lambda r: r["index"]), sorted(spark.read.parquet(f"{out_dir}/t").collect(), key=lambda m: json.loads(m.value)["index"])):
        assert json.loads(m.value) == {f: r[f] for f in PIN_FIELDS}


def test_day_partitions_rewrite_only_present_days(spark, sf001, out_dir):
    from feedlake.plans import topic

    table = topic.curated_daily_partitions(spark, sf001, out_dir=f"{out_dir}/daily")
    days = sorted(r.day for r in table.select("day").distinct().collect())
    first, rest = days[0], days[1:]
    before_rest = sorted(map(tuple, table.where(F.col("day") != first).collect()))
    # Rewrite the first day with only one of its rows; every other day must stay as it was.
    one = table.where(F.col("day") == first).orderBy("partition", "offset", "element").limit(1)
    after = topic.write_daily_partitions(one, f"{out_dir}/daily")
    assert after.where(F.col("day") == first).count() == 1
    assert sorted(map(tuple, after.where(F.col("day") != first).collect())) == before_rest
    folders = sorted(n for n in os.listdir(f"{out_dir}/daily") if n.startswith("day="))
    assert folders == sorted(f"day={d.isoformat()}" for d in days)
