"""Jobs over the message topic (``pin_messages``, a replay of the topic from its first offset)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schema as S
from feedlake.functions.cleaners import clean_pins
from feedlake.functions.codec import STRICT_JSON, ascii_json, decode_messages as decode, is_json_object, is_one_json_value, parse_records, value_text
from feedlake.functions.timeparts import utc_day, utc_hour
from feedlake.operators.numbering import number_rows
from feedlake.operators.sequences import running_max_before
from feedlake.session import run_folder
from feedlake.sources import keyed_table
from feedlake.sources.tables import read_table, table_path, write_table
from feedlake.sources.topic import PIN_TOPIC, as_messages, distinct_messages, publish, publish_once, read_published, replay_topic

DECODED_KEEP = ("partition", "offset")
# Offsets per bucket when a per-partition scan is split into parallel pieces.
OFFSET_BUCKET = 1 << 20


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pin_messages")


def land_topic(spark: SparkSession, kafka_options: dict[str, str], data_dir: str) -> None:
    """Replay a Kafka topic from its first offset into ``data_dir``, where every topic job reads it."""
    replay_topic(spark, kafka_options).write.parquet(table_path(data_dir, "pin_messages"))


def unique_messages(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """Each message once: all of it, or its key and ``columns``. Naming the columns keeps the others,
    above all the value, out of the shuffle."""
    found = messages(spark, data_dir)
    return distinct_messages(found.select(*S.MESSAGE_KEY, *columns) if columns else found)


def message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(messages(spark, data_dir).select(*S.MESSAGE_KEY))


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (topic, partition, offset) once, with all seven message columns; nothing is decoded."""
    return unique_messages(spark, data_dir)


def decoded_records(msgs: DataFrame, keep: tuple[str, ...] = DECODED_KEEP) -> DataFrame:
    return decode(msgs, keep)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pin records from the topic: partition, offset, element and the 11 fields."""
    return decoded_records(unique_messages(spark, data_dir))


def cleaned_records(msgs: DataFrame, keep: tuple[str, ...] = DECODED_KEEP) -> DataFrame:
    """Decoded and cleaned records in contract order after ``keep`` and element."""
    recs = clean_pins(decoded_records(msgs, keep))
    return recs.select(*keep, "element", *S.PIN_FIELDS)


def clean_topic(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = DECODED_KEEP) -> DataFrame:
    return cleaned_records(unique_messages(spark, data_dir), keep)


def batch_clean_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, kafka_options: dict[str, str] | None = None
) -> DataFrame:
    """Replay the whole topic, decode and clean every record, and write the records as a table.
    With ``kafka_options`` the topic is read from Kafka, else from the message table."""
    out = out_dir or run_folder(spark, "batch_clean_topic")
    found = distinct_messages(replay_topic(spark, kafka_options)) if kafka_options else unique_messages(spark, data_dir)
    return write_table(cleaned_records(found), out)


def has_gap(record: Column) -> Column:
    """True when a record is NULL or lacks one of the contract's fields."""
    return record.isNull() | F.greatest(*[record[f].isNull().cast("int") for f in S.PIN_FIELDS]).cast("boolean")


def bad_messages(msgs: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Messages that give no record, or a record with a NULL field as decoded: the ``keep`` columns, the value as text and the
    record count."""
    flagged = msgs.select(*keep, value_text("value").alias("value"), parse_records(value_text("value")).alias("_recs"))

    flagged = flagged.select(
        *keep,
        "value",
        F.when(F.col("_recs").isNull(), F.lit(0)).otherwise(F.size("_recs")).cast("int").alias("records"),
        F.coalesce(F.exists("_recs", has_gap), F.lit(False)).alias("_incomplete"),
    )
    return flagged.where((F.col("records") == 0) | F.col("_incomplete")).drop("_incomplete")


def quarantine_bad_messages(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Topic messages that give no complete record, raw value kept, written to a quarantine folder."""
    out = quarantine_dir or run_folder(spark, "quarantine_bad_messages")
    return write_table(bad_messages(unique_messages(spark, data_dir)), out)


# Fields of old or damaged producers, by the contract field whose value they hold.
MENDED_FROM = {"is_image_or_video": "is_img_or_video", "index": "index_raw"}


def mended_records(text: Column) -> Column:
    """The records of a message as an array: each with ``was_incomplete``, and its missing fields filled from
    ``MENDED_FROM``."""
    wider = T.StructType([*S.PIN_SCHEMA, *[T.StructField(old, S.PIN_SCHEMA[f].dataType) for f, old in MENDED_FROM.items()]])
    value = lambda r, f: F.coalesce(r[f], r[MENDED_FROM[f]]) if f in MENDED_FROM else r[f]
    mend = lambda r: F.struct(has_gap(r).alias("was_incomplete"), *[value(r, f).alias(f) for f in S.PIN_FIELDS])
    return F.transform(parse_records(text, wider), mend)


def repair_bad_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mend the incomplete records of quarantined messages, publish those that are now complete, and keep the messages
    that hold a record beyond mending, or none, in the quarantine."""
    out = out_dir or run_folder(spark, "repair_bad_messages")
    bad = quarantine_bad_messages(spark, data_dir, f"{out}/bad")
    read = bad.withColumn("mended", mended_records(F.col("value")))
    hopeless = F.coalesce(F.size("mended") == 0, F.lit(True)) | F.exists("mended", has_gap)
    read.where(hopeless).select(bad.columns).write.mode("overwrite").parquet(f"{out}/quarantine")
    records = read.select("partition", "offset", F.posexplode("mended").alias("element", "r")).where(F.col("r.was_incomplete") & ~has_gap(F.col("r")))
    mended = write_table(records.select("partition", "offset", "element", *[f"r.{f}" for f in S.PIN_FIELDS]), f"{out}/mended")
    publish(as_messages(mended.select(ascii_json().alias("value")), PIN_TOPIC), f"{out}/topic")
    return mended


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of the cleaned records: records, distinct pins, videos and largest follower count."""
    recs = clean_topic(spark, data_dir)
    return recs.groupBy("category").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("unique_id").alias("pins"),
        F.count_if(F.col("is_image_or_video") == "video").alias("videos"),
        F.max("follower_count").alias("max_followers"),
    )


def category_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and category: records, distinct pins and the category's share of the day."""
    recs = clean_topic(spark, data_dir, keep=("partition", "offset", "timestamp"))
    daily = recs.groupBy(utc_day("timestamp").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("unique_id").alias("pins")
    )
    # Days x categories is small; the share window runs on the aggregated rows.
    day_total = F.sum("records").over(Window.partitionBy("day"))
    return daily.select("day", "category", "records", "pins", (F.col("records") / day_total).alias("share"))


def clean_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data-quality totals over the cleaned records."""
    recs = clean_topic(spark, data_dir)
    cols = ["title", "description", "tag_list", "follower_count", "downloaded", "image_src", "save_location", "unique_id"]
    return recs.agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(c).alias(c) for c in cols],
        F.sum("follower_count").alias("follower_sum"),
    )


def conflicting_pin_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """unique_ids whose records disagree: record count and distinct versions of the other ten fields."""
    recs = clean_topic(spark, data_dir).where(F.col("unique_id").isNotNull())
    version = F.struct(*[F.col(f) for f in S.PIN_FIELDS if f != "unique_id"])
    per_version = recs.groupBy("unique_id", version.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    per_pin = per_version.groupBy("unique_id").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("versions"))
    return per_pin.where(F.col("versions") >= 2)


CURATED_DAILY_COLUMNS = ("partition", "offset", "element", "day") + S.CURATED_COLUMNS


def curated_daily(recs: DataFrame) -> DataFrame:
    return recs.withColumn("day", utc_day("timestamp")).select(*CURATED_DAILY_COLUMNS)


def write_daily_partitions(df: DataFrame, out: str) -> DataFrame:
    """Write ``df`` partitioned by day; a rewrite replaces only the days present in ``df``. Rows are dealt out by day
    first, with a large day split over several tasks, so a day's folder has few files."""
    df.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out).select(*df.columns)


def curated_daily_partitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated topic records written to a table with one folder per UTC message day."""
    recs = clean_topic(spark, data_dir, keep=("partition", "offset", "timestamp"))
    return write_daily_partitions(curated_daily(recs), out_dir or run_folder(spark, "curated_daily_partitions"))


UPSERT_COLUMNS = ("unique_id",) + tuple(f for f in S.PIN_FIELDS if f != "unique_id") + ("partition", "offset", "timestamp")
UPSERT_ORDER = ["timestamp", "partition", "offset", "element"]


def upsert_candidates(recs: DataFrame) -> DataFrame:
    """Records with a unique_id, with the columns the keyed table stores (element kept for ordering)."""
    return recs.where(F.col("unique_id").isNotNull()).select(*UPSERT_COLUMNS, "element")


def curated_upsert_by_unique_id(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current cleaned record per unique_id: the record of the latest message (ties to larger
    partition, offset, element), merged into a table keyed by unique_id."""
    recs = clean_topic(spark, data_dir, keep=("partition", "offset", "timestamp"))
    table = table_dir or run_folder(spark, "curated_upsert_by_unique_id")
    merged = keyed_table.merge(table, upsert_candidates(recs), ["unique_id"], UPSERT_ORDER)
    return merged.select(*UPSERT_COLUMNS)


def top_pins_by_message_count(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` unique_ids with the most records on the topic, ties by unique_id."""
    recs = decode_messages(spark, data_dir).where(F.col("unique_id").isNotNull())
    counts = recs.groupBy("unique_id").agg(F.count(F.lit(1)).alias("records"))
    best = counts.orderBy(F.col("records").desc(), F.col("unique_id").asc()).limit(top)
    w = Window.orderBy(F.col("records").desc(), F.col("unique_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "unique_id", "records")


def messages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and UTC hour: messages, offset range and payload bytes."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).alias("size")
    msgs = unique_messages(spark, data_dir, "timestamp", size)
    return msgs.groupBy("partition", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("size").cast("bigint").alias("bytes"),
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose producer time is earlier than that of some message before them in the partition."""
    msgs = unique_messages(spark, data_dir, "timestamp")
    with_prior = running_max_before(msgs, ["topic", "partition"], "offset", "timestamp", OFFSET_BUCKET, "_prior")
    late = with_prior.where(F.col("timestamp") < F.col("_prior"))
    lag = (F.unix_micros("_prior") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return late.select("partition", "offset", "timestamp", lag.alias("lag_seconds"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: first and last offset, distinct offsets, missing offsets and runs of missing offsets."""
    offsets = message_keys(spark, data_dir)
    per_part = offsets.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages")
    )
    # A run of missing offsets ends just before an offset o whose predecessor o-1 is absent.
    successors = offsets.select("partition", (F.col("offset") + 1).alias("offset"))
    run_ends = offsets.join(successors, ["partition", "offset"], "left_anti")
    runs = run_ends.groupBy("partition").agg(F.count(F.lit(1)).alias("_starts"))
    out = per_part.join(runs, "partition", "left")
    return out.select(
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        (F.coalesce(F.col("_starts"), F.lit(0)) - 1).cast("bigint").alias("gaps"),
    )


def resume_points(commits: DataFrame) -> DataFrame:
    """Per partition, the committed offset of its latest commit with a non-NULL offset
    (largest committed_at, then larger offset); repeated log rows count once."""
    done = commits.where(F.col("committed_offset").isNotNull())
    return done.groupBy("partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed")
    )


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a restarted consumer still has to read: offsets at or after each partition's resume point."""
    points = resume_points(read_table(spark, data_dir, "consumer_commits"))
    joined = messages(spark, data_dir).join(F.broadcast(points), "partition", "left")
    todo = joined.where(F.col("committed").isNull() | (F.col("offset") >= F.col("committed")))
    return distinct_messages(todo.select("topic", "partition", "offset", "timestamp", value_text("value").alias("value")))


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: end offset, resume point and messages left from it."""
    msgs = message_keys(spark, data_dir)
    points = resume_points(read_table(spark, data_dir, "consumer_commits"))
    joined = msgs.join(F.broadcast(points), "partition", "left")
    pending = F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))
    return joined.groupBy("partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.max("committed").alias("committed"),
        F.count_if(pending).alias("lag"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level field found in the topic's JSON objects: objects carrying it, whether it is in
    the contract, and for contract fields how many objects hold it null or mistyped."""
    msgs = unique_messages(spark, data_dir)
    text = value_text("value")
    # Every value as an array of element texts: an object is one element, an array its elements. Read as
    # VARIANT, an element that is a string keeps its quotes, so JSON inside it doesn't count as an object.
    valid = F.when(is_one_json_value(text), text)
    elements = F.coalesce(
        F.when(is_json_object(text), F.array(text)),
        F.transform(F.from_json(valid, "array<variant>", STRICT_JSON), lambda e: F.to_json(e)),
        F.from_json(valid, "array<string>", STRICT_JSON),
    )
    objs = msgs.select(F.explode(elements).alias("obj")).where(F.json_object_keys("obj").isNotNull())
    fields = objs.select(
        F.explode(F.array_distinct(F.json_object_keys("obj"))).alias("field"),
        F.try_variant_get(F.try_parse_json("obj"), "$", "map<string,variant>").alias("_map"),
    )
    vtype = F.schema_of_variant(F.element_at(F.col("_map"), F.col("field")))
    is_int_field = F.col("field").isin(*S.INTEGER_FIELDS)
    typed_ok = F.when(is_int_field, (vtype == "BIGINT") | vtype.rlike(r"\ADECIMAL\([0-9]+,0\)\z")).otherwise(vtype == "STRING")
    in_contract = F.col("field").isin(*S.PIN_FIELDS)
    mistyped = in_contract & F.col("_map").isNotNull() & ~F.coalesce(typed_ok, F.lit(False))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("objects"),
        F.first(in_contract).alias("in_contract"),
        F.when(F.first(in_contract), F.count_if(mistyped)).alias("mistyped"),
    )


def source_vs_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source row: how many topic records carry its index (0 when none)."""
    per_index = decode_messages(spark, data_dir).where(F.col("index").isNotNull()).groupBy("index").agg(
        F.count(F.lit(1)).alias("records")
    )
    rows = read_table(spark, data_dir, "pin_rows").select("index", "unique_id")
    joined = rows.join(per_index, "index", "left")
    return joined.select("index", "unique_id", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"))



def category_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each category's share of the cleaned topic records: day, category,
    share, prev_share (its share on the previous day with records, NULL on its first day) and change.
    Trending topics show as large positive changes."""
    trend = category_trend_daily(spark, data_dir)
    # One row per (day, category): the window runs on the small aggregated table.
    w = Window.partitionBy("category").orderBy("day")
    prev = F.lag("share").over(w)
    return trend.select("day", "category", "share", prev.alias("prev_share"), (F.col("share") - prev).alias("change"))


def follower_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pins whose cleaned follower count in the source table differs from the one in their current
    topic record (latest message per unique_id): index, unique_id, source_followers, topic_followers."""
    from feedlake.plans.source_rows import clean_rows

    recs = clean_topic(spark, data_dir, keep=("partition", "offset", "timestamp"))
    current = upsert_candidates(recs).groupBy("unique_id").agg(
        F.max_by("follower_count", F.struct(*[F.col(c) for c in UPSERT_ORDER])).alias("topic_followers")
    )
    rows = clean_rows(read_table(spark, data_dir, "pin_rows")).where(F.col("unique_id").isNotNull())
    joined = rows.select("index", "unique_id", F.col("follower_count").alias("source_followers")).join(current, "unique_id")
    return joined.where(~F.col("source_followers").eqNullSafe(F.col("topic_followers"))).select(
        "index", "unique_id", "source_followers", "topic_followers"
    )


def keyed_messages(messages: DataFrame, partitions: int = 3) -> DataFrame:
    """The records of ``messages`` as messages keyed by pin: all of a pin in one partition, in order of time, with offsets that
    count from 0 without gaps. Records without a unique_id are left out."""
    recs = decode(messages, keep=("partition", "offset", "timestamp")).where("unique_id is not null")
    target = F.pmod(F.xxhash64("unique_id"), F.lit(partitions)).cast("int")
    source = [F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "element"]
    made = recs.select(target.alias("partition"), F.col("unique_id").alias("key"), ascii_json().alias("value"), "timestamp", *source)
    numbered = number_rows(made, ["partition", "timestamp", "source_partition", "source_offset", "element"], name="number")
    # One row for each partition of the new topic.
    first = numbered.groupBy("partition").agg(F.min("number").alias("first"))
    placed = numbered.join(F.broadcast(first), "partition").withColumn("offset", F.col("number") - F.col("first"))
    return placed.select("partition", "offset", "key", "value", "timestamp", "source_partition", "source_offset", "element")


def topic_rekey_by_pin(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the topic into one keyed by pin, so that consumers get a pin's records together and in order of time. A run that stops
    half-way and is repeated with the same ``out_dir`` gives readers each message once."""
    out = out_dir or run_folder(spark, "topic_rekey_by_pin")
    keyed = keyed_messages(unique_messages(spark, data_dir))
    publish_once(keyed, out, batch=1)
    return read_published(spark, out, keyed.schema)
