"""Record contract and table schemas of the pin feed.

A pin record has eleven required fields. ``index`` and ``downloaded`` are integers,
the other nine are text. The source table stores the same fields with ``index`` first.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven contract fields, in contract order.
PIN_FIELDS: tuple[str, ...] = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Contract fields that hold integers; every other field holds text.
INTEGER_FIELDS: tuple[str, ...] = ("index", "downloaded")

# Column order of the relational source table.
SOURCE_COLUMNS: tuple[str, ...] = ("index",) + tuple(f for f in PIN_FIELDS if f != "index")

# Columns kept by the curated projection, in output order (unique_id is dropped).
CURATED_COLUMNS: tuple[str, ...] = (
    "index",
    "category",
    "title",
    "description",
    "tag_list",
    "follower_count",
    "downloaded",
    "is_image_or_video",
    "image_src",
    "save_location",
)

# Placeholder texts the upstream systems write instead of a missing value.
TITLE_PLACEHOLDER = "No Title Data Available"
DESCRIPTION_PLACEHOLDER = "No description available Story format"
TAG_LIST_PLACEHOLDER = "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"
IMAGE_SRC_PLACEHOLDER = "Image src error."
# Prefix the storage client writes before every saved folder.
SAVE_LOCATION_PREFIX = "Local save in "

# Column -> placeholder that cleaning turns into NULL.
PLACEHOLDERS: dict[str, str] = {
    "title": TITLE_PLACEHOLDER,
    "description": DESCRIPTION_PLACEHOLDER,
    "tag_list": TAG_LIST_PLACEHOLDER,
    "image_src": IMAGE_SRC_PLACEHOLDER,
}


def _field_type(name: str) -> T.DataType:
    return T.LongType() if name in INTEGER_FIELDS else T.StringType()


# Raw record as it travels on the wire and in the archive.
PIN_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in PIN_FIELDS])

# Relational source table.
SOURCE_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in SOURCE_COLUMNS])

# Record after the seven cleaners, in contract order.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(
            f,
            T.LongType() if f in ("index", "follower_count") else T.BooleanType() if f == "downloaded" else T.StringType(),
            True,
        )
        for f in PIN_FIELDS
    ]
)

# A topic message, as a Kafka source returns it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Columns that identify one message on a topic.
MESSAGE_KEY: tuple[str, ...] = ("topic", "partition", "offset")

# A request received by the ingestion API.
POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# One object-store write made by an archiving consumer.
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("uploaded_at", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
    ]
)

# Offsets committed by consumer runs, one row per run and partition.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)

# Reads of single source rows, which say when a row was seen in the source table.
READ_SCHEMA = T.StructType(
    [
        T.StructField("read_id", T.LongType(), True),
        T.StructField("read_at", T.TimestampType(), True),
        T.StructField("index", T.LongType(), True),
        T.StructField("unique_id", T.StringType(), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "pin_rows": SOURCE_SCHEMA,
    "pin_posts": POST_SCHEMA,
    "pin_messages": MESSAGE_SCHEMA,
    "archive_uploads": UPLOAD_SCHEMA,
    "consumer_commits": COMMIT_SCHEMA,
    "source_reads": READ_SCHEMA,
}
