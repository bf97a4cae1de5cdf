"""Jobs that keep the archive complete and handy: records that it lacks are added, many small objects are packed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schema as S
from feedlake.functions.codec import ascii_json, indented_json
from feedlake.operators.numbering import running_total
from feedlake.plans.archive import parse_objects, stored_objects
from feedlake.plans.topic import decode_messages
from feedlake.session import run_folder
from feedlake.sources.archive import write_objects
from feedlake.sources.tables import write_table

PLACE = ("partition", "offset", "element")


def missing_records(records: DataFrame, objects: DataFrame) -> DataFrame:
    """Complete ``records`` that none of the ``objects`` holds, each once: where it first occurs, how often, and its 11 fields."""
    digest = F.sha2(ascii_json(), 256).alias("digest")
    complete = " and ".join(f"`{f}` is not null" for f in S.PIN_FIELDS)
    place = F.struct(*PLACE)
    wanted = records.where(complete).groupBy(digest).agg(
        F.min(place).alias("place"), F.count("*").alias("records"), F.any_value(F.struct(*S.PIN_FIELDS)).alias("r")
    )
    held = parse_objects(objects).where(complete).select(digest)
    return wanted.join(held, "digest", "left_anti").select("place.*", "records", "r.*")


def archive_backfill_from_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None, bucket: str | None = None) -> DataFrame:
    """Complete the archive: write every record of the topic that no stored object holds as an object of its own.

    Compares with the objects in ``bucket`` and writes the new ones there; without one, it takes the objects of the write log
    and writes to a folder. New names hold this run's id, so no object is overwritten. Returns the records written.
    """
    out = out_dir or run_folder(spark, "archive_backfill_from_topic")
    missing = write_table(missing_records(decode_messages(spark, data_dir), stored_objects(spark, data_dir, bucket)), f"{out}/missing")
    name = F.concat(F.lit(f"consumer-backfill-{uuid.uuid4().hex}-"), F.concat_ws("-", *PLACE), F.lit(".json"))
    objects = missing.select(name.alias("object_key"), indented_json().alias("content"))
    write_objects(objects, bucket or f"{out}/bucket").write.mode("overwrite").parquet(f"{out}/manifest")
    return missing


PACK_BYTES = 128 << 20
PACKED_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("object_key", "body", "pack")])


def assign_packs(sizes: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """``sizes`` (object_key, size_bytes) with the ``pack`` of each object.

    The objects are laid end to end in order of their names, and this line is cut every ``pack_bytes``. The objects between
    two cuts share a pack; one that lies across a cut gets its own. So no pack holds more than ``pack_bytes``, but for a
    single larger object, and there are at most twice as many packs as cuts, and one more.
    """
    placed = running_total(sizes, ["object_key"], "size_bytes", "end")
    start = F.col("end") - F.col("size_bytes")
    first = F.expr(f"(end - size_bytes) div {pack_bytes}")
    inside = F.col("end") <= (first + 1) * pack_bytes
    name = F.when(inside, F.format_string("pack-%d", first)).otherwise(F.format_string("pack-%d-at-%d", first, start))
    return placed.select("object_key", "size_bytes", name.alias("pack"))


def archive_pack_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, bucket: str | None = None, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Pack the archive's many small objects into few large files, one folder for each pack, and write a manifest that
    names the pack of every object. Returns all objects, read back from the packs."""
    out = out_dir or run_folder(spark, "archive_pack_objects")
    objects = write_table(stored_objects(spark, data_dir, bucket), f"{out}/objects") if bucket else stored_objects(spark, data_dir, None)
    sizes = objects.select("object_key", F.octet_length("body").cast("bigint").alias("size_bytes"))
    manifest = write_table(assign_packs(sizes, pack_bytes), f"{out}/manifest")
    packed = objects.join(manifest.select("object_key", "pack"), "object_key")
    # One task writes a pack, as one file.
    packed.repartition("pack").select(*PACKED_SCHEMA.names).write.mode("overwrite").partitionBy("pack").parquet(f"{out}/packs")
    stored = spark.read.schema(PACKED_SCHEMA).parquet(f"{out}/packs")
    return stored.select("object_key", "pack", F.octet_length("body").cast("bigint").alias("size_bytes"), "body")
