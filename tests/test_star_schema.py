"""Loading days into the star schema."""

import datetime as dt

from pyspark.sql import functions as F

from feedlake.plans.star_schema import load_day, members, read_facts, references, reporting_star_schema
from feedlake.plans.topic_sql import STAR_SCHEMA_FACTS
from tests.compare import diff

SCHEMA = "partition int, offset bigint, element int, day date, follower_count bigint, unique_id string, category string, tag_list string"
FIRST, SECOND = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_keys_stay_when_days_are_loaded_again(spark, out_dir):
    days = {
        FIRST: [(0, 1, 0, FIRST, 5, "a", "art", "x, y,x,,"), (0, 2, 0, FIRST, None, None, None, None), (0, 3, 0, FIRST, 5, "art", "art", "art")],
        SECOND: [(0, 4, 0, SECOND, 7, "b", "art", "y,z"), (0, 4, 1, SECOND, 7, "a", "", "")],
    }
    days = {day: spark.createDataFrame(rows, SCHEMA) for day, rows in days.items()}
    keys = lambda: {(r.dimension, r.value): r.key for r in members(spark, out_dir).collect()}
    load_day(days[FIRST], out_dir, FIRST)
    first = keys()
    load_day(days[SECOND], out_dir, SECOND)
    both, facts = keys(), sorted(read_facts(spark, out_dir).collect())
    assert first.items() <= both.items() and len(set(both.values())) == len(both) == 9 and min(both.values()) > 0
    load_day(days[FIRST], out_dir, FIRST)
    assert keys() == both and sorted(read_facts(spark, out_dir).collect()) == facts
    assert [(r.offset, r.element, r.unique_id, r.category, r.tags, r.follower_count) for r in facts] == [
        (1, 0, "a", "art", ["x", "y"], 5),
        (2, 0, None, None, [], None),
        (3, 0, "art", "art", ["art"], 5),
        (4, 0, "b", "art", ["y", "z"], 7),
        (4, 1, "a", "", [], 7),
    ]
    assert facts[0].pin_key == facts[4].pin_key == both["pin", "a"] and facts[1].pin_key is None


def test_facts_match_sql(spark, sf001):
    assert diff(reporting_star_schema(spark, sf001).drop("pin_key", "category_key"), sf001, STAR_SCHEMA_FACTS) is None


def test_nothing_loaded(spark, out_dir):
    assert read_facts(spark, out_dir).count() == 0


def test_many_tasks_split_the_records_of_one_file(spark, out_dir):
    row = [F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(0).alias("element"), F.lit(FIRST).alias("day"), F.lit(1).alias("follower_count")]
    spark.range(1000).coalesce(1).select(*row, F.lit("a").alias("unique_id"), F.lit("art").alias("category"), F.lit("x,y").alias("tag_list")).write.parquet(f"{out_dir}/records")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # Spark gives so few rows to one task
    spark.conf.set(merging, "false")
    try:
        found = references(spark.read.parquet(f"{out_dir}/records")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(merging)
    assert len(found) > 1 and sum(r["count"] for r in found) == 4 * 1000
