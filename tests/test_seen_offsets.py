"""Streams recognise copies of messages by ranges of offsets, whose number doesn't grow with the messages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.schema import MESSAGE_SCHEMA, PIN_SCHEMA
from feedlake.streaming import jobs as streams


def write_messages(spark, root, offsets):
    """One more file of the topic, with two copies of each message and a time in a local clock's repeated hour."""
    rows = spark.createDataFrame([(o, p) for o in offsets for p in (0, 1)] * 2, "offset bigint, partition int")
    time = F.timestamp_seconds(F.lit(1_762_063_200) + F.col("offset")).alias("timestamp")
    text = F.concat(F.lit("message "), "offset").cast("binary")
    messages = rows.select(F.lit(None).cast("binary").alias("key"), text.alias("value"), F.lit("t").alias("topic"), "partition", "offset", time, F.lit(0).alias("timestampType"))
    messages.coalesce(1).write.mode("append").parquet(f"{root}/pin_messages.parquet")


def test_state_grows_with_gaps_only(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    sizes = []
    # The third batch repeats all earlier offsets and the fourth leaves a gap.
    for offsets in (range(0, 50), range(50, 400), range(0, 400), range(500, 900)):
        write_messages(spark, data, offsets)
        found = streams.stream_dedupe_messages(spark, data, out)
        state = spark.read.format("statestore").load(f"{out}/checkpoint").select(F.col("value.groupState.starts").alias("starts"))
        sizes.append(sorted(len(r.starts) for r in state.collect()))
    assert sizes == [[1, 1], [1, 1], [1, 1], [2, 2]]
    assert found.schema == MESSAGE_SCHEMA
    rows = found.collect()
    assert len(rows) == len({(r.partition, r.offset) for r in rows}) == 2 * 800
    assert found.where(F.unix_seconds("timestamp") != F.lit(1_762_063_200) + F.col("offset")).isEmpty()


@pytest.mark.parametrize("job", [streams.stream_dedupe_messages, streams.stream_reject_quarantine])
def test_state_entries_stand_for_few_offsets(spark, tmp_path, job):
    """A Python worker keeps messages until it is done with their entry."""
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_messages(spark, data, range(0, 200_000, 500))
    assert job(spark, data, out).count() == 2 * 400  # no text is a record, so all are bad messages too
    state = spark.read.format("statestore").load(f"{out}/checkpoint").select("value.groupState.*").collect()
    assert len(state) == 2 * 4 and all(max(r.ends) - min(r.starts) <= 50_000 for r in state)


def test_only_bad_messages_are_told_apart_in_the_quarantine(spark, tmp_path):
    """Good messages never reach a Python worker. The bad ones, made up for the test, are no valid UTF-8."""
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    good = F.to_json(F.struct(*[F.lit("1").cast(f.dataType).alias(f.name) for f in PIN_SCHEMA]))
    value = F.when(F.col("offset") % 10 == 0, F.unhex(F.lit("7BFF"))).otherwise(good.cast("binary"))
    write_messages(spark, str(tmp_path / "plain"), range(200))
    plain = spark.read.parquet(f"{tmp_path}/plain/pin_messages.parquet")
    for _ in range(2):  # the second batch repeats the first
        plain.withColumn("value", value).write.mode("append").parquet(f"{data}/pin_messages.parquet")
        found = streams.stream_reject_quarantine(spark, data, out)
        assert found.where("hex(value) = '7BFF' and records = 0").count() == found.count() == 2 * 20
    state = spark.read.format("statestore").load(f"{out}/checkpoint").select("value.groupState.*").collect()
    assert sum(end - start for r in state for start, end in zip(r.starts, r.ends)) == 2 * 20
