"""Jobs over the archive: the object-store write log of the archiving consumers (``archive_uploads``)
and the topic replay that feeds it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schema as S
from feedlake.functions.cleaners import clean_pins, follower_count
from feedlake.functions.codec import indented_json, is_json_object
from feedlake.functions.timeparts import utc_day
from feedlake.operators.latest import latest_per_key
from feedlake.operators.numbering import number_rows
from feedlake.plans.topic import decode_messages, write_daily_partitions
from feedlake.session import ensure_checkpoint_dir, run_folder
from feedlake.sources import keyed_table
from feedlake.sources.archive import bucket_state, read_objects, write_objects
from feedlake.sources.tables import read_table, write_table

# Object names the archiving consumer writes: consumer<i>.json at the top level of the bucket.
COUNTER_KEY = r"\Aconsumer([0-9]+)\.json\z"
# Glob consumer*.json at the top level, case-sensitive (a * never crosses '/').
ARCHIVE_GLOB = r"\Aconsumer[^/]*\.json\z"


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_uploads")


def archive_bucket_state(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The bucket's final state: the latest write of every object name, upserted into a keyed table."""
    log = uploads(spark, data_dir)
    table = table_dir or run_folder(spark, "archive_bucket_state")
    merged = keyed_table.merge(table, log, ["object_key"], ["uploaded_at", "upload_id"])
    return merged.select("object_key", "upload_id", "run_id", "body", "uploaded_at", "size_bytes")


def canonical_record(body: F.Column) -> F.Column:
    """The parsed object as canonical JSON (fields sorted, spacing removed), NULL if not one object."""
    return F.when(is_json_object(body), F.to_json(F.try_parse_json(body)))


def archive_overwrite_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects written more than once: writes, runs, unreadable writes, distinct records, and whether
    the rewrites changed the stored record."""
    log = uploads(spark, data_dir).select("object_key", "run_id", "body")
    per_key = log.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(~is_json_object(F.col("body"))).alias("unreadable"),
        F.count_distinct(canonical_record(F.col("body"))).alias("distinct_records"),
    )
    changed = (F.col("distinct_records") > 1) | ((F.col("unreadable") > 0) & (F.col("unreadable") < F.col("writes")))
    return per_key.where(F.col("writes") >= 2).select(
        "object_key", "writes", "runs", "unreadable", "distinct_records", changed.alias("changed")
    )


def archive_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer run: writes, time span, highest object counter, bytes, unreadable bodies and odd names."""
    log = uploads(spark, data_dir)
    counter = F.when(F.col("object_key").rlike(COUNTER_KEY), F.regexp_extract("object_key", COUNTER_KEY, 1).try_cast("bigint"))
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("uploaded_at").alias("first_at"),
        F.max("uploaded_at").alias("last_at"),
        F.max(counter).alias("max_counter"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_if(~is_json_object(F.col("body"))).alias("unreadable"),
        F.count_if(~F.col("object_key").rlike(COUNTER_KEY)).alias("odd_keys"),
    )


def parse_objects(objects: DataFrame, keep: tuple[str, ...] = ("object_key",)) -> DataFrame:
    """Objects whose body is one JSON object: the ``keep`` columns and the record, parsed by field name."""
    readable = objects.where(is_json_object(F.col("body")))
    return readable.select(*keep, F.from_json("body", S.PIN_SCHEMA).alias("r")).select(*keep, "r.*")


def clean_archive(objects: DataFrame, out: str) -> DataFrame:
    """Archived objects to curated rows; objects that are not one JSON object go to ``out/quarantine``.

    The parsed objects are stored in ``out/parsed``, because opening many small objects again costs more than a copy."""
    readable = is_json_object(F.col("body"))
    record = F.from_json(F.when(readable, F.col("body")), S.PIN_SCHEMA)
    parsed = objects.select("object_key", readable.alias("readable"), F.when(~readable, F.col("body")).alias("body"), record.alias("r"))
    parsed = write_table(parsed, f"{out}/parsed")
    parsed.where("not readable").select("object_key", "body").write.mode("overwrite").parquet(f"{out}/quarantine")
    return clean_pins(parsed.where("readable").select("object_key", "r.*")).select("object_key", *S.CURATED_COLUMNS)


def stored_objects(spark: SparkSession, data_dir: str, bucket: str | None, pattern: str = "*") -> DataFrame:
    """object_key and body of every object: those in ``bucket`` that fit ``pattern``, or as the write log leaves them."""
    if bucket:
        return read_objects(spark, bucket, pattern, recursive=True)
    return bucket_state(uploads(spark, data_dir)).select("object_key", "body")


def batch_clean_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None, bucket: str | None = None) -> DataFrame:
    """Batch job over the consumer*.json objects of the archive: clean seven fields, keep the curated columns and write
    them as a table. Reads the objects in ``bucket``, for example s3a://archive, or else rebuilds them from the write log."""
    out = out_dir or run_folder(spark, "batch_clean_archive")
    objects = stored_objects(spark, data_dir, bucket, "consumer*.json")
    curated = clean_archive(objects.where(F.col("object_key").rlike(ARCHIVE_GLOB)), out)
    return write_table(curated, f"{out}/curated")


def batch_followers_all_objects(spark: SparkSession, data_dir: str, bucket: str | None = None) -> DataFrame:
    """Every object of the archive (or of ``bucket``), whatever its name: the parsed follower count of its record."""
    return parse_objects(stored_objects(spark, data_dir, bucket)).select("object_key", follower_count("follower_count").alias("follower_count"))


ARCHIVE_RECORD_COLUMNS = ("object_key", "partition", "offset", "element") + S.PIN_FIELDS


def number_records(recs: DataFrame, first: int = 1) -> DataFrame:
    """Records numbered from ``first`` on by (partition, offset, element), each named consumer<n>.json."""
    numbered = number_rows(recs, [F.col("partition"), F.col("offset"), F.col("element")], name="_n", start=first)
    return numbered.withColumn("object_key", F.format_string("consumer%d.json", F.col("_n"))).drop("_n")


def archive_topic_to_objects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archiving consumer: replay the topic, number the records 1, 2, 3 and write each as its own
    indented JSON object named consumer<n>.json. Returns one row per written object."""
    out = out_dir or run_folder(spark, "archive_topic_to_objects")
    named = number_records(decode_messages(spark, data_dir)).select(*ARCHIVE_RECORD_COLUMNS)
    # Numbering runs once: the numbered records are stored, then the objects are written from them.
    records = write_table(named, f"{out}/records")
    written = write_objects(records.select("object_key", indented_json().alias("content")), f"{out}/bucket")
    written.write.mode("overwrite").parquet(f"{out}/manifest")
    return records


LEDGER_SCHEMA = "owner string, first bigint, count bigint"


def reserve_numbers(spark: SparkSession, ledger: str, owner: str, count: int) -> int:
    """First of ``count`` consecutive numbers that nobody else has, from 1 on. The table at ``ledger`` keeps them for ``owner``,
    who gets the same ones when asking again. Owners must ask one after another."""
    schema = T.StructType.fromDDL(LEDGER_SCHEMA)
    held = {r.owner: r for r in keyed_table.read_current(spark, ledger, schema, ["owner"], ["first"]).collect()}
    if owner in held:
        if held[owner]["count"] != count:
            raise ValueError(f"{owner} has {held[owner]['count']} numbers reserved, not {count}")
        return held[owner]["first"]
    first = max((r["first"] + r["count"] for r in held.values()), default=1)
    keyed_table.write_changes(ledger, spark.createDataFrame([(owner, first, count)], schema), ["owner"], ["first"])
    return first


def archive_run(recs: DataFrame, out: str, run: str) -> None:
    """Write one consumer run's records as objects whose numbers follow those of the runs before.

    The numbers are reserved before anything is written. A run that stopped half-way and is repeated with the same records thus
    writes the same objects again, and no run overwrites another's.
    """
    spark = recs.sparkSession
    first = reserve_numbers(spark, f"{out}/numbers", run, recs.count())
    records = write_table(number_records(recs, first), f"{out}/records/run={run}")
    write_objects(records.select("object_key", indented_json().alias("content")), f"{out}/bucket").write.mode("overwrite").parquet(f"{out}/manifest/run={run}")


def committing_run(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """``messages`` with the ``run_id`` of the first run that committed them, null if none did."""
    known = commits.where("committed_offset is not null").groupBy("partition")
    # One row for each partition of the topic.
    runs = known.agg(F.collect_set(F.struct("run_id", "committed_offset")).alias("_runs"))
    after = F.filter("_runs", lambda run: run["committed_offset"] > F.col("offset"))
    return messages.join(F.broadcast(runs), "partition", "left").withColumn("run_id", F.array_min(after["run_id"])).drop("_runs")


def archive_resumed_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archiving consumer across restarts: each run writes the messages it committed, and a last one all others, with object
    numbers that go on from run to run. Returns where every record was written."""
    out = out_dir or run_folder(spark, "archive_resumed_runs")
    commits = read_table(spark, data_dir, "consumer_commits")
    incoming = committing_run(decode_messages(spark, data_dir), commits)
    incoming = write_table(incoming, f"{out}/incoming")
    runs = [r.run_id for r in commits.select("run_id").distinct().orderBy("run_id").collect()]
    for run in [*runs, None]:
        archive_run(incoming.where(F.col("run_id").eqNullSafe(run)), out, "open" if run is None else str(run))
    return spark.read.schema("object_key string, run_id bigint, partition int, offset bigint, element int").parquet(f"{out}/records/*")


REFRESH_ORDER = ["uploaded_at", "upload_id"]


def refresh_archive_table(writes: DataFrame, out: str) -> DataFrame:
    """Clean the objects written on one or more days, merge them into the curated table at ``out`` and log each day.

    A day's latest write of an object counts; if it is not one JSON object, the object leaves the table. Days must be
    given in order over successive calls; repeating the last call leaves the table, the log and the quarantine as they are. Returns the log rows of
    these days. ``refreshed_archive_table`` reads the table.
    """
    spark, table = writes.sparkSession, f"{out}/table"
    matching = writes.where(F.col("object_key").rlike(ARCHIVE_GLOB)).withColumn("day", utc_day("uploaded_at"))
    daily = latest_per_key(matching.select("object_key", "day", *REFRESH_ORDER, "body"), ["object_key", "day"], REFRESH_ORDER)
    daily = write_table(daily.withColumn("readable", is_json_object(F.col("body"))), f"{out}/batches/{uuid.uuid4().hex}")
    write_daily_partitions(daily.where("not readable"), f"{out}/quarantine")

    record = F.from_json(F.when(F.col("readable"), F.col("body")), S.PIN_SCHEMA)
    parsed = daily.select("object_key", *REFRESH_ORDER, "readable", record.alias("r")).select("object_key", *REFRESH_ORDER, "readable", "r.*")
    updates = clean_pins(parsed).select("object_key", *REFRESH_ORDER, "readable", *S.CURATED_COLUMNS)

    # An earlier attempt at these days may have changed the table already. The log compares with the table before it.
    first_day = daily.agg(F.min("day")).first()[0]
    earlier = None if first_day is None else utc_day("uploaded_at") < F.lit(first_day)
    before = keyed_table.read_current(spark, table, updates.schema, ["object_key"], REFRESH_ORDER, earlier).where("readable")
    rows_before = before.count()
    known = daily.join(before.select("object_key", F.lit(True).alias("stored")), "object_key", "left")
    had = F.coalesce(F.lag("readable").over(Window.partitionBy("object_key").orderBy("day")), F.col("stored"), F.lit(False))
    runs = known.withColumn("had", had).groupBy("day").agg(
        F.count("*").alias("objects"),
        F.count_if(F.col("readable") & ~F.col("had")).alias("inserted"),
        F.count_if(F.col("readable") & F.col("had")).alias("replaced"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(~F.col("readable") & F.col("had")).alias("removed"),
    )
    # One row per day: the running total is a small window.
    total = F.sum(F.col("inserted") - F.col("removed")).over(Window.orderBy("day")) + rows_before
    log = write_daily_partitions(runs.withColumn("total", total), f"{out}/runs")
    keyed_table.write_changes(table, updates, ["object_key"], REFRESH_ORDER)
    return log


def refreshed_archive_table(spark: SparkSession, out: str) -> DataFrame:
    """The curated table that ``refresh_archive_table`` keeps: one cleaned row per readable object."""
    record = T.StructType([f for name in S.CURATED_COLUMNS for f in S.CLEAN_SCHEMA if f.name == name])
    schema = T.StructType([f for name in ("object_key", *REFRESH_ORDER) for f in S.UPLOAD_SCHEMA if f.name == name])
    schema = T.StructType([*schema, T.StructField("readable", T.BooleanType()), *record])
    current = keyed_table.read_current(spark, f"{out}/table", schema, ["object_key"], REFRESH_ORDER)
    return current.where("readable").select("object_key", *S.CURATED_COLUMNS)


def archive_daily_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the curated archive table with every day of the write log: one log row per day, with the objects
    written, inserted, replaced, unreadable and removed, and the table's size after it."""
    return refresh_archive_table(uploads(spark, data_dir), out_dir or run_folder(spark, "archive_daily_refresh"))


def lost_records(log: DataFrame) -> DataFrame:
    """Records that some write held but no object of the bucket holds any more, each with its first write's body."""
    body = F.col("body")
    # A body with a repeated key has no canonical form and stands for itself.
    record = F.sha2(F.coalesce(canonical_record(body), F.when(is_json_object(body), body)), 256)
    ensure_checkpoint_dir(log.sparkSession)
    held = log.select("object_key", *REFRESH_ORDER, record.alias("record")).checkpoint()
    surviving = bucket_state(held).select("record").where("record is not null").distinct()
    per_record = held.where("record is not null").groupBy("record").agg(
        F.min("upload_id").alias("first_upload_id"), F.count("*").alias("writes"), F.max("uploaded_at").alias("last_at")
    )
    lost = per_record.join(surviving, "record", "left_anti").drop("record")
    first = lost.join(log.select(F.col("upload_id").alias("first_upload_id"), "body"), "first_upload_id")
    unique_id = F.from_json("body", S.PIN_SCHEMA)["unique_id"]
    return first.select("first_upload_id", unique_id.alias("unique_id"), "writes", "last_at", "body")


def archive_recover_lost_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find archived records that restarted consumers overwrote and write each back as an object of its own.
    The new names match ``consumer*.json``, hold this run's id and so are unused, and no consumer writes to them."""
    out = out_dir or run_folder(spark, "archive_recover_lost_records")
    lost = write_table(lost_records(uploads(spark, data_dir)), f"{out}/lost")
    name = F.concat(F.lit(f"consumer-recovered-{uuid.uuid4().hex}-"), F.col("first_upload_id"), F.lit(".json"))
    objects = lost.select(name.alias("object_key"), F.col("body").alias("content"))
    write_objects(objects, f"{out}/bucket").write.mode("overwrite").parquet(f"{out}/manifest")
    return lost
