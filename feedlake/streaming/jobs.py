"""Streaming jobs: clean, archive, deduplicate, quarantine, validate, count and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlake import schema as S
from feedlake.functions.codec import decode_messages as decode, is_one_json_value, value_text
from feedlake.plans.posts import ACCEPTED_COLUMNS, conform, checked_posts
from feedlake.plans.topic import UPSERT_COLUMNS, UPSERT_ORDER, bad_messages, cleaned_records, upsert_candidates
from feedlake.functions.codec import ascii_json
from feedlake.session import run_folder
from feedlake.sources import keyed_table
from feedlake.sources.tables import stream_table
from feedlake.sources.topic import PIN_TOPIC, as_messages, publish, subscribe_topic
from feedlake.streaming.seen_offsets import unseen_messages

# The hourly aggregates have no watermark: a topic read from its start jumps back in time with every
# partition, so any bound on lateness would drop records.
HOUR = "1 hour"


def message_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None
) -> DataFrame:
    """The topic as a stream: a Kafka subscription from the earliest offset when ``kafka_options``
    are given, else the message files of ``data_dir``."""
    if kafka_options:
        return subscribe_topic(spark, kafka_options)
    return stream_table(spark, data_dir, "pin_messages", max_files_per_trigger)


def unique_message_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None
) -> DataFrame:
    """Messages with each (topic, partition, offset) once, however far apart the copies arrive.
    The seen keys are kept in the state store for the life of the stream. For streams that aggregate; others have
    ``new_message_stream``."""
    return message_stream(spark, data_dir, max_files_per_trigger, kafka_options).dropDuplicates(list(S.MESSAGE_KEY))


def new_message_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None
) -> DataFrame:
    """Messages with each (topic, partition, offset) once, however far apart the copies arrive, for streams that only append.
    Their state holds ranges of seen offsets."""
    return unseen_messages(message_stream(spark, data_dir, max_files_per_trigger, kafka_options))


# Session setting: how often a stream looks for new data, such as "1 minute". Unset, it ends with the data at hand.
TRIGGER = "spark.feedlake.trigger"


def run_stream(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Run the query on everything available now, or until it is stopped if the session sets ``TRIGGER``. Surfaces any
    failure."""
    every = SparkSession.active().conf.get(TRIGGER, None)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    w = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    q = w.start(path) if path else w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _append_files(df: DataFrame, out: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    writer = df.writeStream.format(fmt).outputMode("append").options(**(options or {}))
    run_stream(writer, f"{out}/checkpoint", f"{out}/sink")


def stream_clean_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the topic from its earliest offset, decode and clean each record, append to a
    checkpointed Parquet sink, and return the sink."""
    out = out_dir or run_folder(spark, "stream_clean_topic")
    _append_files(cleaned_records(new_message_stream(spark, data_dir, max_files_per_trigger, kafka_options)), out)
    return spark.read.parquet(f"{out}/sink")


def stream_dedupe_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Drop redelivered copies of topic messages as they stream in; the first copy is emitted once."""
    out = out_dir or run_folder(spark, "stream_dedupe_messages")
    _append_files(new_message_stream(spark, data_dir, max_files_per_trigger, kafka_options), out)
    return spark.read.schema(S.MESSAGE_SCHEMA).parquet(f"{out}/sink")


ARCHIVE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"
# Microsecond timestamps with their UTC offset, so the archive round-trips in any session time zone.
ARCHIVE_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def stream_archive_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Continuously copy raw topic messages, value as text and undecoded, to JSON files in storage."""
    out = out_dir or run_folder(spark, "stream_archive_topic")
    raw = new_message_stream(spark, data_dir, max_files_per_trigger, kafka_options).select(
        "topic", "partition", "offset", "timestamp", value_text("value").alias("value")
    )
    _append_files(raw, out, fmt="json", options=ARCHIVE_JSON_OPTIONS)
    return spark.read.schema(ARCHIVE_SCHEMA).options(**ARCHIVE_JSON_OPTIONS).json(f"{out}/sink")


def stream_reject_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Route messages that give no complete record to a quarantine sink as they arrive."""
    out = out_dir or run_folder(spark, "stream_reject_quarantine")
    bad = bad_messages(message_stream(spark, data_dir, max_files_per_trigger, kafka_options), (*S.MESSAGE_KEY, "timestamp"))
    # Copies of a message are alike, so only bad ones need to be told apart. Their bytes may be no valid text, which Python can't take.
    found = unseen_messages(bad.withColumn("value", F.col("value").cast("binary")))
    _append_files(found.withColumn("value", value_text("value")).drop("topic"), out)
    return spark.read.parquet(f"{out}/sink")


def _per_batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def stream_validate_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_target: dict[str, str] | None = None) -> DataFrame:
    """Validate posts as they arrive: accepted records to the accepted sink and the topic, rejects
    with their reason to a quarantine. Each micro-batch overwrites its own folders, so a retried
    batch replaces its earlier attempt. With ``kafka_target`` (producer options) the records go to a Kafka topic, where
    a retried batch is published again."""
    out = out_dir or run_folder(spark, "stream_validate_posts")
    stream = stream_table(spark, data_dir, "pin_posts", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_posts(batch).persist()
        accepted = conform(checked)
        accepted.write.mode("overwrite").parquet(_per_batch_folder(f"{out}/accepted", batch_id))
        records = as_messages(accepted.select(ascii_json().alias("value")), PIN_TOPIC)
        if kafka_target:
            publish(records, kafka_target)
        else:
            records.write.mode("overwrite").parquet(_per_batch_folder(f"{out}/topic", batch_id))
        checked.where(~F.col("accepted")).select("post_id", "received_at", "body", "reason").write.mode("overwrite").parquet(
            _per_batch_folder(f"{out}/rejected", batch_id)
        )
        checked.unpersist()

    run_stream(stream.writeStream.foreachBatch(handle), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/accepted").select(*ACCEPTED_COLUMNS)


#: Micro-batches between two snapshots of a stream's table, so that readers never go through more changes than these.
COMPACT_EVERY = 50


def _merge_batch(table: str, rows: DataFrame, key: list[str], order: list[str], batch_id: int) -> None:
    """Merge a micro-batch into a keyed table; a retried batch replaces its earlier attempt."""
    keyed_table.write_changes(table, rows, key, order, version=batch_id + 1)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        keyed_table.compact(rows.sparkSession, table, rows.schema, key, order)


def _run_aggregate(agg: DataFrame, out: str, key: list[str]) -> DataFrame:
    """Run a streaming aggregate into a keyed table and return its current rows. Each micro-batch writes only the rows
    it updated; those of later batches win."""
    table, order = f"{out}/table", ["_batch"]
    stamped = lambda batch, batch_id: batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(table, stamped(batch, batch_id), key, order, batch_id)

    run_stream(agg.writeStream.outputMode("update").foreachBatch(handle), f"{out}/checkpoint")
    return keyed_table.read_current(agg.sparkSession, table, stamped(agg, 0).schema, key, order).drop("_batch")


def _hourly(df: DataFrame) -> F.Column:
    return F.window("timestamp", HOUR)


def stream_category_counts_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Hourly record counts per category by message time, however late a message is,
    kept in a keyed table that every micro-batch updates."""
    out = out_dir or run_folder(spark, "stream_category_counts_hourly")
    recs = cleaned_records(unique_message_stream(spark, data_dir, max_files_per_trigger, kafka_options), keep=("partition", "offset", "timestamp"))
    agg = (
        recs.groupBy(_hourly(recs).alias("w"), "category")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("w.start").alias("hour"), "category", "records")
    )
    return _run_aggregate(agg, out, ["hour", "category"])


def stream_hourly_top_pins(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None, top: int = 3) -> DataFrame:
    """Streaming leaderboard: records per pin and hour are kept up to date in a keyed table; the
    leaderboard ranks each hour's pins, most records first, ties by unique_id."""
    out = out_dir or run_folder(spark, "stream_hourly_top_pins")
    recs = decode(unique_message_stream(spark, data_dir, max_files_per_trigger, kafka_options), keep=("partition", "offset", "timestamp"))
    recs = recs.where(F.col("unique_id").isNotNull())
    agg = (
        recs.groupBy(_hourly(recs).alias("w"), "unique_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("w.start").alias("hour"), "unique_id", "records")
    )
    counts = _run_aggregate(agg, out, ["hour", "unique_id"])
    return leaderboard(counts, top)


def leaderboard(counts: DataFrame, top: int) -> DataFrame:
    """Top ``top`` unique_ids per hour by records, ties by unique_id; rank 1 is the most frequent."""
    w = Window.partitionBy("hour").orderBy(F.col("records").desc(), F.col("unique_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("hour", F.col("rank").cast("int").alias("rank"), "unique_id", "records")


# Sketch size of the distinct counts: 2^14 registers, about 0.8% standard error, exact in its
# small-count mode.
HLL_LG_K = 14


def stream_approx_distinct_pins_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Streaming estimate of distinct pins per hour of message time, from mergeable HLL sketches
    kept per hour (copies of a message do not change a distinct count)."""
    out = out_dir or run_folder(spark, "stream_approx_distinct_pins_hourly")
    recs = decode(message_stream(spark, data_dir, max_files_per_trigger, kafka_options), keep=("partition", "offset", "timestamp"))
    recs = recs.where(F.col("unique_id").isNotNull())
    agg = (
        recs.groupBy(_hourly(recs).alias("w"))
        .agg(F.hll_sketch_agg("unique_id", HLL_LG_K).alias("sketch"))
        .select(F.col("w.start").alias("hour"), "sketch")
    )
    table = _run_aggregate(agg, out, ["hour"])
    return table.select("hour", F.hll_sketch_estimate("sketch").alias("pins"))


def _invalid_json(text: F.Column) -> F.Column:
    return text.isNull() | ~is_one_json_value(text) | (F.try_parse_json(text).isNull() & F.json_object_keys(text).isNull())


def stream_partition_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Per topic partition: distinct messages seen, last offset, latest producer time and messages
    whose value is NULL or not valid JSON, kept up to date per micro-batch."""
    out = out_dir or run_folder(spark, "stream_partition_progress")
    # Only whether a value is bad goes through the deduplication, not the value.
    msgs = message_stream(spark, data_dir, max_files_per_trigger, kafka_options)
    msgs = msgs.select(*S.MESSAGE_KEY, "timestamp", _invalid_json(value_text("value")).alias("bad")).dropDuplicates(list(S.MESSAGE_KEY))
    agg = msgs.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("offset").alias("last_offset"),
        F.max("timestamp").alias("latest"),
        F.count_if("bad").alias("bad_values"),
    )
    return _run_aggregate(agg, out, ["partition"])


def stream_curated_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Merge each micro-batch of cleaned records into the table of current records per unique_id.
    A record replaces the stored one only if its message is later (timestamp, partition, offset, element)."""
    out = out_dir or run_folder(spark, "stream_curated_upsert")
    recs = cleaned_records(message_stream(spark, data_dir, max_files_per_trigger, kafka_options), keep=("partition", "offset", "timestamp"))
    table = f"{out}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(table, upsert_candidates(batch), ["unique_id"], UPSERT_ORDER, batch_id)

    run_stream(recs.writeStream.foreachBatch(handle), f"{out}/checkpoint")
    current = keyed_table.read_current(spark, table, upsert_candidates(recs).schema, ["unique_id"], UPSERT_ORDER)
    return current.select(*UPSERT_COLUMNS)


def stream_console_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Print every newly cleaned stream row to the console as JSON until the stream is drained or
    stopped; returns the number of rows printed per micro-batch."""
    out = out_dir or run_folder(spark, "stream_console_sink")
    recs = cleaned_records(new_message_stream(spark, data_dir, max_files_per_trigger, kafka_options))
    printed: list[tuple[int, int]] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = 0
        # Rows come to the driver a partition at a time.
        for row in batch.select(F.to_json(F.struct("*"))).toLocalIterator():
            print(row[0])
            rows += 1
        printed.append((batch_id, rows))

    run_stream(recs.writeStream.foreachBatch(handle), f"{out}/checkpoint")
    return spark.createDataFrame(printed, "batch_id bigint, rows bigint")
