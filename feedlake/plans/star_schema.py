"""A star schema for reports over the cleaned topic: one fact per record, with pin, category and tag dimensions.

Each day is loaded by itself. A load first gives keys to the values that no earlier load has seen, then writes the day's
facts with the keys of all their values. Keys never change, so loading a day again writes the same facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.timeparts import utc_day
from feedlake.plans.source_rows import distinct_tags
from feedlake.plans.topic import clean_topic, write_daily_partitions
from feedlake.session import run_folder
from feedlake.sources import keyed_table

FACT = ("partition", "offset", "element", "day", "follower_count")
FACTS = "partition int, offset bigint, element int, follower_count bigint, pin_key bigint, category_key bigint, tag_keys array<bigint>, day date"
MEMBER = ["dimension", "value"]
MEMBER_SCHEMA = T.StructType(
    [T.StructField("dimension", T.StringType()), T.StructField("value", T.StringType()), T.StructField("key", T.LongType())]
)


def members(spark: SparkSession, out: str) -> DataFrame:
    """The key of every value of the dimensions pin, category and tag: dimension, value and key."""
    loads = [keyed_table.folder(f"{out}/dimensions", keyed_table.CHANGES, v) for v in keyed_table.versions(spark, f"{out}/dimensions")]
    return spark.read.schema(MEMBER_SCHEMA).parquet(*loads) if loads else spark.createDataFrame([], MEMBER_SCHEMA)


def references(records: DataFrame) -> DataFrame:
    """A row for each value that a record refers to, at least one per record: the fact's columns, dimension and value."""
    of = lambda dimension, value: F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))
    tags = F.transform(F.coalesce(distinct_tags(F.col("tag_list")), F.array().cast("array<string>")), lambda tag: of("tag", tag))
    found = F.concat(F.array(of("pin", F.col("unique_id")), of("category", F.col("category"))), tags)
    # A day's records often lie in one block of a file, which a single task reads. Others help to split their tags.
    dealt = records.repartition("partition", "offset", "element")
    return dealt.select(*FACT, F.explode(found).alias("member")).select(*FACT, "member.*")


def load_day(records: DataFrame, out: str, day: dt.date) -> None:
    """Load the cleaned ``records`` of one day into the star schema at ``out``. Loads must follow one another."""
    spark = records.sparkSession
    refs = references(records)
    known = members(spark, out)
    top = known.agg(F.max("key")).first()[0] or 0
    new = refs.where("value is not null").select(*MEMBER).distinct().join(known, MEMBER, "left_anti")
    # The tasks that number the values also write them: a task that is repeated replaces all numbers it gave.
    numbered = new.withColumn("key", F.monotonically_increasing_id() + F.lit(top + 1))
    version = max(keyed_table.versions(spark, f"{out}/dimensions"), default=0) + 1
    numbered.write.mode("overwrite").parquet(keyed_table.folder(f"{out}/dimensions", keyed_table.CHANGES, version))

    key = lambda dimension: F.when(F.col("dimension") == dimension, F.col("key"))
    facts = refs.join(members(spark, out), MEMBER, "left").groupBy(*FACT).agg(
        F.max(key("pin")).alias("pin_key"), F.max(key("category")).alias("category_key"), F.collect_list(key("tag")).alias("tag_keys")
    )
    facts.drop("day").write.mode("overwrite").parquet(f"{out}/facts/day={day.isoformat()}")


def read_facts(spark: SparkSession, out: str) -> DataFrame:
    """Every fact with its values looked up in the dimensions."""
    loaded = keyed_table.versions(spark, f"{out}/dimensions")
    facts = spark.read.schema(FACTS).parquet(f"{out}/facts") if loaded else spark.createDataFrame([], FACTS)
    of = lambda dimension, key: F.struct(F.lit(dimension).alias("dimension"), key.alias("key"))
    found = F.concat(F.array(of("pin", F.col("pin_key")), of("category", F.col("category_key"))), F.transform("tag_keys", lambda k: of("tag", k)))
    refs = facts.select(*FACT, F.explode(found).alias("member")).select(*FACT, "member.*")
    pick = lambda dimension, column: F.when(F.col("dimension") == dimension, F.col(column))
    read = refs.join(members(spark, out), ["dimension", "key"], "left").groupBy(*FACT).agg(
        F.max(pick("pin", "key")).alias("pin_key"),
        F.max(pick("pin", "value")).alias("unique_id"),
        F.max(pick("category", "key")).alias("category_key"),
        F.max(pick("category", "value")).alias("category"),
        F.array_sort(F.collect_list(pick("tag", "value"))).alias("tags"),
    )
    return read.select("partition", "offset", "element", "day", "pin_key", "unique_id", "category_key", "category", "tags", "follower_count")


def reporting_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the cleaned topic into a star schema, day by day in order, and return the facts with their values."""
    out = out_dir or run_folder(spark, "reporting_star_schema")
    recs = clean_topic(spark, data_dir, keep=("partition", "offset", "timestamp")).withColumn("day", utc_day("timestamp"))
    records = write_daily_partitions(recs.select(*FACT, "unique_id", "category", "tag_list"), f"{out}/records")
    for row in records.select("day").distinct().orderBy("day").collect():
        load_day(records.where(F.col("day") == row.day), out, row.day)
    return read_facts(spark, out)
