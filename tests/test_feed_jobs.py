"""Side outputs and repeated runs of the jobs that span the feed."""

import datetime as dt
import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from feedlake.functions.codec import decode_messages
from feedlake.operators.components import connected_components
from feedlake.plans import source_rows, topic
from feedlake.schema import PIN_FIELDS
from feedlake.sources import jdbc
from feedlake.streaming import jobs as streams


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repaired_messages_are_published_and_the_rest_kept(spark, sf001, out_dir):
    mended = topic.repair_bad_messages(spark, sf001, out_dir=out_dir)
    values = [json.loads(r.value) for r in spark.read.parquet(f"{out_dir}/topic").collect()]
    assert sorted(map(str, values)) == sorted(str({f: r[f] for f in PIN_FIELDS}) for r in mended.collect())
    bad, kept = (spark.read.parquet(f"{out_dir}/{name}").select("partition", "offset") for name in ("bad", "quarantine"))
    assert bag(bad.subtract(kept)) == bag(mended.select("partition", "offset").distinct().subtract(kept))


def test_source_table_is_extracted_over_jdbc(spark, sf001, out_dir):
    url = f"jdbc:derby:{out_dir}/derby;create=true"
    properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = source_rows.source_rows(spark, sf001).select("index", "category", "downloaded")
    jdbc.write_rows(rows, url, "PINS", properties)
    back = source_rows.source_extract_full(spark, "", out_dir=f"{out_dir}/lake", jdbc_url=url, table="PINS", properties=properties)
    assert bag(back) == bag(rows)


KAFKA = {"kafka.bootstrap.servers": "localhost:1"}


@pytest.mark.parametrize(
    "job",
    [
        lambda s, d, out: topic.batch_clean_topic(s, d, out_dir=out, kafka_options={**KAFKA, "subscribe": "pins.raw"}),
        lambda s, d, out: topic.land_topic(s, {**KAFKA, "subscribe": "pins.raw"}, out),
        lambda s, d, out: streams.stream_validate_posts(s, d, out_dir=out, kafka_target=KAFKA),
    ],
)
def test_jobs_take_kafka_options(spark, sf001, out_dir, job):
    """There is no Kafka connector here, so a job that asks for Kafka fails for want of it."""
    with pytest.raises(Exception, match="(?i)data source: ?kafka|find.*kafka"):
        job(spark, sf001, out_dir)


def test_stream_runs_until_stopped(spark, sf001, out_dir):
    spark.conf.set(streams.TRIGGER, "1 second")
    try:
        with ThreadPoolExecutor(1) as pool:
            job = pool.submit(streams.stream_dedupe_messages, spark, sf001, out_dir)
            deadline = time.monotonic() + 60
            while not (spark.streams.active and spark.streams.active[0].lastProgress and os.path.exists(f"{out_dir}/sink/_spark_metadata/0")):
                assert time.monotonic() < deadline and not job.done()
                time.sleep(0.5)
            assert not job.done()
            spark.streams.active[0].stop()
            assert job.result(timeout=60).count() == topic.unique_messages(spark, sf001).count()
    finally:
        spark.conf.unset(streams.TRIGGER)


def test_groups_around_one_hot_key(spark):
    hot = spark.range(3000).select(F.col("id").alias("node"), F.lit("shared").alias("key"))
    rest = spark.range(3000, 9000).select(F.col("id").alias("node"), (F.col("id") / 2).cast("int").cast("string").alias("key"))
    found = connected_components(hot.unionByName(rest))
    assert dict(found.collect()) == {i: 0 if i < 3000 else i // 2 * 2 for i in range(9000)}
