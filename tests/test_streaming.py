"""Streaming jobs over many micro-batches equal their batch results, and restarts add nothing."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlake.plans import topic
from feedlake.streaming import jobs as streams
from tests.compare import _norm, spark_rows


def _bag(df):
    cols, rows = spark_rows(df)
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _write_slices(df, slice_col, n, path):
    tagged = df.withColumn("_slice", slice_col).cache()
    for i in range(1, n + 1):
        tagged.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(path)
    tagged.unpersist()


@pytest.fixture(scope="module")
def split_feed(spark, tmp_path_factory, sf001):
    """The topic and the posts as folders of several files in rough arrival order."""
    root = str(tmp_path_factory.mktemp("feed"))
    # Slices are written one after another, so files arrive in the feed's own order: offsets per
    # partition rise with time and producer times lag by at most six hours.
    msgs = spark.read.parquet(f"{sf001}/pin_messages.parquet")
    _write_slices(msgs, F.ntile(6).over(Window.orderBy("offset", "partition")), 6, f"{root}/pin_messages.parquet")
    p = spark.read.parquet(f"{sf001}/pin_posts.parquet")
    _write_slices(p, F.ntile(4).over(Window.orderBy("received_at", "post_id")), 4, f"{root}/pin_posts.parquet")
    for t in ("pin_rows", "consumer_commits", "archive_uploads"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    return root


def test_partition_progress_over_batches(spark, split_feed, tmp_path):
    got = {r.partition: (r.messages, r.last_offset) for r in streams.stream_partition_progress(spark, split_feed, out_dir=str(tmp_path), max_files_per_trigger=1).collect()}
    exp = topic.unique_messages(spark, split_feed).groupBy("partition").agg(F.count(F.lit(1)).alias("m"), F.max("offset").alias("o"))
    assert got == {r.partition: (r.m, r.o) for r in exp.collect()}


def test_archive_stream_restart(spark, split_feed, tmp_path):
    first = streams.stream_archive_topic(spark, split_feed, out_dir=str(tmp_path), max_files_per_trigger=2)
    n = first.count()
    assert n == topic.unique_messages(spark, split_feed).count()
    assert streams.stream_archive_topic(spark, split_feed, out_dir=str(tmp_path), max_files_per_trigger=2).count() == n


def test_kafka_options_select_the_kafka_source(spark):
    # No broker or connector here: asking for Kafka must fail on the missing 'kafka' source,
    # which shows the job reads from Kafka rather than from files.
    with pytest.raises(Exception, match="(?i)kafka"):
        streams.message_stream(spark, "/nonexistent", kafka_options={"kafka.bootstrap.servers": "localhost:1", "subscribe": "pins.raw"})


def test_hourly_jobs_count_a_topic_stored_partition_by_partition(spark, tmp_path, sf001):
    """Files that follow the stored row order jump back in time at each topic partition; nothing may be lost."""
    feed = str(tmp_path / "feed")
    rows = spark.read.parquet(f"{sf001}/pin_messages.parquet").withColumn("_row", F.monotonically_increasing_id())
    _write_slices(rows, F.ntile(4).over(Window.orderBy("_row")), 4, f"{feed}/pin_messages.parquet")
    recs = topic.clean_topic(spark, feed, keep=("partition", "offset", "timestamp")).withColumn("hour", F.date_trunc("hour", "timestamp"))

    counts = streams.stream_category_counts_hourly(spark, feed, out_dir=str(tmp_path / "a"), max_files_per_trigger=1)
    assert _bag(counts) == _bag(recs.groupBy("hour", "category").agg(F.count("*")))

    known = recs.where("unique_id is not null")
    top = streams.stream_hourly_top_pins(spark, feed, out_dir=str(tmp_path / "b"), max_files_per_trigger=1)
    assert _bag(top) == _bag(streams.leaderboard(known.groupBy("hour", "unique_id").agg(F.count("*").alias("records")), 3))

    distinct = dict(known.groupBy("hour").agg(F.count_distinct("unique_id")).collect())
    found = dict(streams.stream_approx_distinct_pins_hourly(spark, feed, out_dir=str(tmp_path / "c"), max_files_per_trigger=1).collect())
    assert found.keys() == distinct.keys() and all(abs(found[h] - n) <= 0.03 * n for h, n in distinct.items())


def test_console_prints_every_row(spark, split_feed, tmp_path, capsys):
    shown = streams.stream_console_sink(spark, split_feed, out_dir=str(tmp_path), max_files_per_trigger=2).collect()
    assert len(capsys.readouterr().out.splitlines()) == sum(r.rows for r in shown) == topic.clean_topic(spark, split_feed).count()
