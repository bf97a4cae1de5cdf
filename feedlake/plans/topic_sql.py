"""DuckDB statements of the topic jobs' results, used by the tests."""

from __future__ import annotations

from feedlake import schema as S
from feedlake.plans.sql_parts import CLEAN_RECORDS_CTE, MESSAGE_RECORDS_CTE, UTC_DAY, UTC_HOUR, follower_count_sql, q

_FIELDS = ", ".join(q(f) for f in S.PIN_FIELDS)
_KEYED = f'"partition", "offset", element, {_FIELDS}'

DEDUPE_REDELIVERED_MESSAGES = 'SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM pin_messages'

DECODE_MESSAGES = f"WITH {MESSAGE_RECORDS_CTE} SELECT {_KEYED} FROM recs"

BATCH_CLEAN_TOPIC = f"WITH {CLEAN_RECORDS_CTE} SELECT {_KEYED} FROM clean"

_ANY_NULL = " OR ".join(f"{q(f)} IS NULL" for f in S.PIN_FIELDS)
QUARANTINE_BAD_MESSAGES = f"""WITH {MESSAGE_RECORDS_CTE},
per_msg AS (SELECT "partition", "offset", count(*) AS n, bool_or({_ANY_NULL}) AS incomplete FROM recs GROUP BY ALL)
SELECT t."partition", t."offset", t."timestamp", t.t AS value, CAST(coalesce(p.n, 0) AS INTEGER) AS records
FROM txt t LEFT JOIN per_msg p USING ("partition", "offset")
WHERE coalesce(p.n, 0) = 0 OR p.incomplete"""

CATEGORY_SUMMARY = f"""WITH {CLEAN_RECORDS_CTE}
SELECT category, count(*) AS records, count(DISTINCT unique_id) AS pins,
  count(*) FILTER (WHERE is_image_or_video = 'video') AS videos, max(follower_count) AS max_followers
FROM clean GROUP BY category"""

CATEGORY_TREND_DAILY = f"""WITH {CLEAN_RECORDS_CTE},
daily AS (
  SELECT {UTC_DAY.format(c='"timestamp"')} AS day, category, count(*) AS records, count(DISTINCT unique_id) AS pins
  FROM clean GROUP BY ALL
)
SELECT day, category, records, pins, records / sum(records) OVER (PARTITION BY day) AS share FROM daily"""

_PROFILED = ["title", "description", "tag_list", "follower_count", "downloaded", "image_src", "save_location", "unique_id"]
CLEAN_COLUMN_PROFILE = f"""WITH {CLEAN_RECORDS_CTE}
SELECT count(*) AS records, {', '.join(f'count({q(c)}) AS {q(c)}' for c in _PROFILED)}, sum(follower_count) AS follower_sum FROM clean"""

_OTHER_TEN = ", ".join(q(f) for f in S.PIN_FIELDS if f != "unique_id")
CONFLICTING_PIN_VERSIONS = f"""WITH {CLEAN_RECORDS_CTE}
SELECT unique_id, count(*) AS records, count(DISTINCT row({_OTHER_TEN})) AS versions
FROM clean WHERE unique_id IS NOT NULL GROUP BY unique_id HAVING count(DISTINCT row({_OTHER_TEN})) >= 2"""

CURATED_DAILY_PARTITIONS = f"""WITH {CLEAN_RECORDS_CTE}
SELECT "partition", "offset", element, {UTC_DAY.format(c='"timestamp"')} AS day, {', '.join(q(c) for c in S.CURATED_COLUMNS)} FROM clean"""

_UPSERT = ", ".join(q(c) for c in ("unique_id",) + tuple(f for f in S.PIN_FIELDS if f != "unique_id") + ("partition", "offset", "timestamp"))
CURATED_UPSERT_BY_UNIQUE_ID = f"""WITH {CLEAN_RECORDS_CTE}
SELECT {_UPSERT} FROM clean WHERE unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, element DESC) = 1"""

TOP_PINS_BY_MESSAGE_COUNT = f"""WITH {MESSAGE_RECORDS_CTE},
counts AS (SELECT unique_id, count(*) AS records FROM recs WHERE unique_id IS NOT NULL GROUP BY unique_id)
SELECT CAST(row_number() OVER (ORDER BY records DESC, unique_id) AS INTEGER) AS rank, unique_id, records
FROM counts ORDER BY records DESC, unique_id LIMIT 10"""

MESSAGES_PER_HOUR = f"""WITH msgs AS (SELECT DISTINCT * FROM pin_messages)
SELECT "partition", {UTC_HOUR.format(c='"timestamp"')} AS hour, count(*) AS messages, min("offset") AS min_offset,
  max("offset") AS max_offset, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM msgs GROUP BY ALL"""

LATE_MESSAGES = """WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM pin_messages),
prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM msgs
)
SELECT "partition", "offset", "timestamp", (epoch_us(before) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds
FROM prior WHERE "timestamp" < before"""

OFFSET_GAPS = """WITH o AS (SELECT DISTINCT "partition", "offset" FROM pin_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM o)
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
  max("offset") - min("offset") + 1 - count(*) AS missing, count(*) FILTER (WHERE "offset" - prev > 1) AS gaps
FROM l GROUP BY "partition\""""

_RESUME = """points AS (
  SELECT "partition", committed_offset AS committed FROM (SELECT DISTINCT * FROM consumer_commits)
  WHERE committed_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, committed_offset DESC) = 1
)"""

RESUME_AFTER_STOP = f"""WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM pin_messages), {_RESUME}
SELECT topic, m."partition", "offset", "timestamp", decode(value) AS value
FROM msgs m LEFT JOIN points p USING ("partition") WHERE p.committed IS NULL OR m."offset" >= p.committed"""

PARTITION_LAG = f"""WITH msgs AS (SELECT DISTINCT topic, "partition", "offset" FROM pin_messages), {_RESUME}
SELECT m."partition", max("offset") + 1 AS end_offset, max(p.committed) AS committed,
  count(*) FILTER (WHERE p.committed IS NULL OR m."offset" >= p.committed) AS lag
FROM msgs m LEFT JOIN points p USING ("partition") GROUP BY m."partition\""""

_CONTRACT = ", ".join(f"'{f}'" for f in S.PIN_FIELDS)
_INTS = ", ".join(f"'{f}'" for f in S.INTEGER_FIELDS)
SCHEMA_DRIFT_REPORT = f"""WITH msgs AS (SELECT DISTINCT * FROM pin_messages),
txt AS (SELECT decode(value) AS t FROM msgs),
typed AS (SELECT t, CASE WHEN json_valid(t) THEN json_type(t) END AS jt FROM txt),
objs AS (
  SELECT CAST(t AS JSON) AS o FROM typed WHERE jt = 'OBJECT'
  UNION ALL
  SELECT e AS o FROM typed, unnest(CAST(json_extract(t, '$[*]') AS JSON[])) AS u(e) WHERE jt = 'ARRAY' AND json_type(e) = 'OBJECT'
),
fields AS (SELECT o, f AS field FROM objs, unnest(list_distinct(json_keys(o))) AS k(f)),
checked AS (
  SELECT field, json_type(o, '$."' || field || '"') AS vt FROM fields
)
SELECT field, count(*) AS objects, field IN ({_CONTRACT}) AS in_contract,
  CASE WHEN field IN ({_CONTRACT}) THEN count(*) FILTER (WHERE
    CASE WHEN field IN ({_INTS}) THEN vt NOT IN ('UBIGINT', 'BIGINT') ELSE vt <> 'VARCHAR' END) END AS mistyped
FROM checked GROUP BY field"""

SOURCE_VS_TOPIC_RECONCILE = f"""WITH {MESSAGE_RECORDS_CTE},
per_index AS (SELECT "index", count(*) AS records FROM recs WHERE "index" IS NOT NULL GROUP BY "index")
SELECT r."index", r.unique_id, coalesce(p.records, 0) AS records FROM pin_rows r LEFT JOIN per_index p USING ("index")"""

# Streaming jobs whose final sink equals a batch result.
STREAM_ARCHIVE_TOPIC = 'SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS value FROM pin_messages'

STREAM_CATEGORY_COUNTS_HOURLY = f"""WITH {CLEAN_RECORDS_CTE}
SELECT {UTC_HOUR.format(c='"timestamp"')} AS hour, category, count(*) AS records FROM clean GROUP BY ALL"""

STREAM_HOURLY_TOP_PINS = f"""WITH {MESSAGE_RECORDS_CTE},
counts AS (
  SELECT {UTC_HOUR.format(c='"timestamp"')} AS hour, unique_id, count(*) AS records FROM recs WHERE unique_id IS NOT NULL GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY records DESC, unique_id) AS rank FROM counts)
SELECT hour, CAST(rank AS INTEGER) AS rank, unique_id, records FROM ranked WHERE rank <= 3"""

STREAM_PARTITION_PROGRESS = """WITH msgs AS (SELECT DISTINCT * FROM pin_messages)
SELECT "partition", count(*) AS messages, max("offset") AS last_offset, max("timestamp") AS latest,
  count(*) FILTER (WHERE value IS NULL OR NOT json_valid(decode(value))) AS bad_values
FROM msgs GROUP BY "partition\""""

CATEGORY_SHARE_SHIFT = f"""WITH daily AS ({CATEGORY_TREND_DAILY})
SELECT day, category, share, lag(share) OVER (PARTITION BY category ORDER BY day) AS prev_share,
  share - lag(share) OVER (PARTITION BY category ORDER BY day) AS change
FROM daily"""

FOLLOWER_COUNT_DRIFT = f"""WITH {CLEAN_RECORDS_CTE},
current AS (
  SELECT unique_id, follower_count AS topic_followers FROM clean WHERE unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, element DESC) = 1
),
src AS (SELECT "index", unique_id, {follower_count_sql('follower_count')} AS source_followers FROM pin_rows WHERE unique_id IS NOT NULL)
SELECT s."index", s.unique_id, s.source_followers, c.topic_followers
FROM src s JOIN current c USING (unique_id) WHERE s.source_followers IS DISTINCT FROM c.topic_followers"""

# Records with their missing fields taken from an old producer's field names.
_MENDED = {
    "is_image_or_video": "coalesce(is_image_or_video, json_extract_string(j, '$.is_img_or_video')) AS is_image_or_video",
    "index": "coalesce(\"index\", CASE WHEN json_type(j, '$.index_raw') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.index_raw') AS BIGINT) END) AS \"index\"",
}
REPAIR_BAD_MESSAGES = f"""WITH {MESSAGE_RECORDS_CTE},
mended AS (
  SELECT r."partition", r."offset", r.element, {', '.join(_MENDED.get(f, q(f)) for f in S.PIN_FIELDS)}
  FROM recs r JOIN elems e ON r."partition" = e."partition" AND r."offset" = e."offset" AND r.element = e.element
  WHERE {_ANY_NULL}
)
SELECT * FROM mended WHERE NOT ({_ANY_NULL})"""

# The keys of pins and categories are left out.
STAR_SCHEMA_FACTS = f"""WITH {CLEAN_RECORDS_CTE}
SELECT "partition", "offset", element, {UTC_DAY.format(c='"timestamp"')} AS day, unique_id, category,
  coalesce(list_sort(list_distinct(list_filter(
    list_transform(string_split(tag_list, ','), lambda t: regexp_replace(t, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')), lambda t: t <> ''))), []) AS tags, follower_count
FROM clean"""
