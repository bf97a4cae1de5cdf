"""The message topic: replaying it in batch, subscribing to it as a stream, publishing to it.

With a Kafka connector on the classpath, pass ``{"kafka.bootstrap.servers": ..., "subscribe": ...}``.
Offline, a topic is a folder of Parquet files with Kafka's message columns; the same
jobs run on either, because both give the same seven columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.sources.keyed_table import folder, versions

BATCH = "batch-"

# The topic that carries pin records.
PIN_TOPIC = "pins.raw"


def replay_topic(spark: SparkSession, kafka_options: dict[str, str]) -> DataFrame:
    """The whole topic from its first offset, as a batch DataFrame (Kafka source)."""
    return spark.read.format("kafka").options(**{"startingOffsets": "earliest", **kafka_options}).load()


def subscribe_topic(spark: SparkSession, kafka_options: dict[str, str]) -> DataFrame:
    """A stream over the topic starting at its earliest offset (Kafka source)."""
    return spark.readStream.format("kafka").options(**{"startingOffsets": "earliest", **kafka_options}).load()


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once.

    Copies of a message (same topic, partition and offset) are identical in every column, so a
    whole-row distinct is the key deduplication; it runs as a hash aggregate with map-side
    partial aggregation, where keeping one copy per key of a BINARY value would need a sort.
    """
    return messages.distinct()


def as_messages(values: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """Unkeyed messages for ``topic`` from a text column, in Kafka's producer columns."""
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value_col).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(messages: DataFrame, target: str | dict[str, str]) -> None:
    """Publish (key, value, topic) rows: to Kafka when ``target`` holds producer options,
    else append them as Parquet files to the folder ``target``."""
    if isinstance(target, dict):
        messages.write.format("kafka").options(**target).save()
    else:
        messages.write.mode("append").parquet(target)


def publish_once(messages: DataFrame, topic_dir: str, batch: int) -> None:
    """Publish one numbered batch to a topic kept in a folder, so that ``read_published`` gives each message once.

    A batch counts once it is complete. One that stopped half-way is never read, and publishing it again replaces it.
    """
    messages.write.mode("overwrite").parquet(folder(topic_dir, BATCH, batch))


def read_published(spark: SparkSession, topic_dir: str, schema: T.StructType) -> DataFrame:
    """The messages of all complete batches of a topic."""
    complete = [folder(topic_dir, BATCH, batch) for batch in versions(spark, topic_dir, BATCH)]
    return spark.read.schema(schema).parquet(*complete) if complete else spark.createDataFrame([], schema)
