"""Keeping a curated table in step with a bucket of archived objects, by reading only what changed.

The table holds one row for each object, with the time and size that the store gave for it when it was read. A run lists
the bucket, compares the listing with these rows and reads the objects that are new or differ. What it found and what
it read are written together, so a run that stops half-way leaves the table as it was, and the next one does its work.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schema as S
from feedlake.functions.cleaners import clean_pins
from feedlake.functions.codec import is_json_object
from feedlake.plans.archive import ARCHIVE_GLOB
from feedlake.sources import keyed_table
from feedlake.sources.archive import list_objects, read_listed

KEY, ORDER = ["object_key"], ["run"]
# Times are in microseconds.
LISTED = {"object_key": T.StringType(), "modified": T.LongType(), "size": T.LongType(), "listed_at": T.LongType()}
STATE = {**LISTED, "stored": T.BooleanType(), "run": T.LongType(), "readable": T.BooleanType()}
OBJECT_SCHEMA = T.StructType(
    [*[T.StructField(name, kind) for name, kind in STATE.items()], *[S.CLEAN_SCHEMA[name] for name in S.CURATED_COLUMNS]]
)


def changed_objects(listed: DataFrame, known: DataFrame, settle_seconds: int) -> DataFrame:
    """The rows of ``listed`` that are new or differ from ``known``, and with ``stored`` false those that are gone.

    Stores give times in whole seconds, so an object may be rewritten without a new time just after it was listed.
    Objects that were younger than ``settle_seconds`` when they were listed therefore count as changed once more.
    """
    before = known.where("stored").select("object_key", F.struct("modified", "size", "listed_at").alias("old"))
    both = listed.withColumn("stored", F.lit(True)).join(before, "object_key", "full_outer")
    settled = F.col("old.modified") + settle_seconds * 1_000_000 < F.col("old.listed_at")
    same = settled & (F.col("old.modified") == F.col("modified")) & (F.col("old.size") == F.col("size"))
    return both.where(~F.coalesce(same, F.lit(False))).select(*LISTED, F.coalesce("stored", F.lit(False)).alias("stored"))


def refresh_from_bucket(spark: SparkSession, bucket: str, table: str, settle_seconds: int = 60) -> DataFrame:
    """Bring the curated table at ``table`` up to date with the consumer*.json objects of ``bucket``.

    Only new and rewritten objects are read; deleted ones leave the table. Returns the rows of the changed objects:
    ``stored`` is false for a deleted one, ``readable`` for one that is not one JSON object. ``settle_seconds`` must
    cover the difference between the clocks of the store and of this machine. Runs must follow one another.
    """
    now = time.time_ns() // 1000
    listing = list_objects(spark, bucket).where(F.col("object_key").rlike(ARCHIVE_GLOB))
    listed = listing.select("object_key", F.unix_micros("modified").alias("modified"), "size", F.lit(now).alias("listed_at"))
    changed = changed_objects(listed, keyed_table.read_current(spark, table, OBJECT_SCHEMA, KEY, ORDER), settle_seconds)
    # Names are short, so by their bytes a million objects would be one task's work.
    spread = changed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "object_key")
    read = read_listed(spread.where("stored"), bucket).unionByName(spread.where("not stored"), allowMissingColumns=True)

    run = max(keyed_table.versions(spark, table) + keyed_table.versions(spark, table, keyed_table.SNAPSHOT), default=0) + 1
    checked = read.withColumns({"run": F.lit(run).cast("bigint"), "readable": is_json_object(F.col("body"))})
    record = F.from_json(F.when(F.col("readable"), F.col("body")), S.PIN_SCHEMA)
    rows = clean_pins(checked.select(*STATE, record.alias("r")).select(*STATE, "r.*")).select(*OBJECT_SCHEMA.names)
    keyed_table.write_changes(table, rows, KEY, ORDER, run)
    return spark.read.schema(OBJECT_SCHEMA).parquet(keyed_table.folder(table, keyed_table.CHANGES, run))


def bucket_table(spark: SparkSession, table: str) -> DataFrame:
    """The curated table that ``refresh_from_bucket`` keeps: one cleaned row for each readable object."""
    current = keyed_table.read_current(spark, table, OBJECT_SCHEMA, KEY, ORDER)
    return current.where("stored and readable").select("object_key", *S.CURATED_COLUMNS)
