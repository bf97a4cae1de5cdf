"""DuckDB statements of the archive jobs' results, used by the tests."""

from __future__ import annotations

from feedlake import schema as S
from feedlake.plans.posts_sql import CONFORMED_CTE
from feedlake.plans.sql_parts import MESSAGE_RECORDS_CTE, clean_select, follower_count_sql, json_record_select, q
from feedlake.plans.topic_sql import DECODE_MESSAGES

_STATE = """state AS (
  SELECT * FROM archive_uploads
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
)"""
IS_OBJECT = "(json_valid({b}) AND json_type({b}) = 'OBJECT')"

ARCHIVE_BUCKET_STATE = f"WITH {_STATE} SELECT object_key, upload_id, run_id, body, uploaded_at, size_bytes FROM state"

ARCHIVE_RUN_SUMMARY = f"""SELECT run_id, count(*) AS writes, min(uploaded_at) AS first_at, max(uploaded_at) AS last_at,
  max(CASE WHEN regexp_matches(object_key, '^consumer[0-9]+\\.json$') THEN TRY_CAST(regexp_extract(object_key, '^consumer([0-9]+)\\.json$', 1) AS BIGINT) END) AS max_counter,
  CAST(sum(size_bytes) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE NOT {IS_OBJECT.format(b='body')}) AS unreadable,
  count(*) FILTER (WHERE NOT regexp_matches(object_key, '^consumer[0-9]+\\.json$')) AS odd_keys
FROM archive_uploads GROUP BY run_id"""

# A record's canonical text: its fields sorted by name with their JSON values.
_CANONICAL = (
    "array_to_string(list_sort(list_transform(json_keys(body), lambda k: k || '=' || "
    "CAST(json_extract(body, '$.\"' || k || '\"') AS VARCHAR))), chr(1))"
)
ARCHIVE_OVERWRITE_CONFLICTS = f"""WITH w AS (
  SELECT object_key, run_id, {IS_OBJECT.format(b='body')} AS readable,
    CASE WHEN {IS_OBJECT.format(b='body')} THEN {_CANONICAL} END AS record
  FROM archive_uploads
),
k AS (
  SELECT object_key, count(*) AS writes, count(DISTINCT run_id) AS runs, count(*) FILTER (WHERE NOT readable) AS unreadable,
    count(DISTINCT record) AS distinct_records
  FROM w GROUP BY object_key HAVING count(*) >= 2
)
SELECT object_key, writes, runs, unreadable, distinct_records,
  distinct_records > 1 OR (unreadable > 0 AND unreadable < writes) AS changed FROM k"""

_PARSED = f"""parsed AS (
  SELECT object_key, {json_record_select('CAST(body AS JSON)')} FROM state WHERE {IS_OBJECT.format(b='body')} {{where}}
)"""

BATCH_CLEAN_ARCHIVE = f"""WITH {_STATE}, {_PARSED.format(where="AND regexp_matches(object_key, '^consumer[^/]*\\.json$')")}
SELECT object_key, {clean_select(fields=S.CURATED_COLUMNS)} FROM parsed"""

BATCH_FOLLOWERS_ALL_OBJECTS = f"""WITH {_STATE}, {_PARSED.format(where='')}
SELECT object_key, {follower_count_sql('follower_count')} AS follower_count FROM parsed"""

ARCHIVE_TOPIC_TO_OBJECTS = f"""WITH {MESSAGE_RECORDS_CTE}
SELECT 'consumer' || CAST(row_number() OVER (ORDER BY "partition", "offset", element) AS VARCHAR) || '.json' AS object_key,
  "partition", "offset", element, {', '.join(q(f) for f in S.PIN_FIELDS)} FROM recs"""

ARCHIVE_DAILY_REFRESH = f"""WITH daily AS (
  SELECT object_key, CAST(epoch_us(uploaded_at) // 86400000000 AS INTEGER) AS d, {IS_OBJECT.format(b='body')} AS readable
  FROM archive_uploads WHERE regexp_matches(object_key, '^consumer[^/]*\\.json$')
  QUALIFY row_number() OVER (PARTITION BY object_key, d ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
changes AS (SELECT *, coalesce(lag(readable) OVER (PARTITION BY object_key ORDER BY d), false) AS had FROM daily),
runs AS (
  SELECT d, count(*) AS objects, count(*) FILTER (WHERE readable AND NOT had) AS inserted, count(*) FILTER (WHERE readable AND had) AS replaced,
    count(*) FILTER (WHERE NOT readable) AS unreadable, count(*) FILTER (WHERE NOT readable AND had) AS removed
  FROM changes GROUP BY d
)
SELECT DATE '1970-01-01' + d AS day, objects, inserted, replaced, unreadable, removed,
  CAST(sum(inserted - removed) OVER (ORDER BY d) AS BIGINT) AS total
FROM runs"""

ARCHIVE_RECOVER_LOST_RECORDS = f"""WITH {_STATE},
held AS (
  SELECT upload_id, uploaded_at, body, {_CANONICAL} AS record, upload_id IN (SELECT upload_id FROM state) AS survives
  FROM archive_uploads WHERE {IS_OBJECT.format(b='body')}
)
SELECT min(upload_id) AS first_upload_id, json_extract_string(arg_min(body, upload_id), '$.unique_id') AS unique_id, count(*) AS writes,
  max(uploaded_at) AS last_at, arg_min(body, upload_id) AS body
FROM held GROUP BY record HAVING NOT bool_or(survives)"""

FEED_END_TO_END = f"""WITH {CONFORMED_CTE}
SELECT 'consumer' || row_number() OVER (ORDER BY received_at, post_id) || '.json' AS object_key, {clean_select(fields=S.CURATED_COLUMNS)}
FROM conformed JOIN pin_posts USING (post_id)"""

ARCHIVE_RESUMED_RUNS = f"""WITH records AS ({DECODE_MESSAGES}),
owned AS (
  SELECT r."partition", r."offset", r.element, min(c.run_id) AS run_id
  FROM records r LEFT JOIN consumer_commits c ON c."partition" = r."partition" AND c.committed_offset > r."offset" GROUP BY ALL
)
SELECT 'consumer' || row_number() OVER (ORDER BY run_id NULLS LAST, "partition", "offset", element) || '.json' AS object_key,
  run_id, "partition", "offset", element
FROM owned"""

_COMPLETE = " AND ".join(f"{q(f)} IS NOT NULL" for f in S.PIN_FIELDS)
_RECORD = ", ".join(q(f) for f in S.PIN_FIELDS)
ARCHIVE_BACKFILL_FROM_TOPIC = f"""WITH {_STATE}, {_PARSED.format(where='')}, {MESSAGE_RECORDS_CTE},
first AS (
  SELECT "partition", "offset", element, count(*) OVER same AS records, {_RECORD} FROM recs WHERE {_COMPLETE}
  WINDOW same AS (PARTITION BY {_RECORD})
  QUALIFY row_number() OVER (PARTITION BY {_RECORD} ORDER BY "partition", "offset", element) = 1
)
SELECT * FROM first WHERE ({_RECORD}) NOT IN (SELECT ({_RECORD}) FROM parsed WHERE {_COMPLETE})"""

# The pack of an object is left out.
PACKED_OBJECTS = f"WITH {_STATE} SELECT object_key, strlen(body) AS size_bytes, body FROM state"
