"""DuckDB statements of the results of the jobs that follow pins over time, used by the tests."""

from __future__ import annotations

from feedlake import schema as S
from feedlake.plans.archive_sql import IS_OBJECT
from feedlake.plans.posts_sql import CONFORMED_CTE
from feedlake.plans.sql_parts import CLEAN_RECORDS_CTE, MESSAGE_RECORDS_CTE, clean_select, json_record_select, q

PIN_LIFECYCLE = f"""WITH {CONFORMED_CTE}, {MESSAGE_RECORDS_CTE},
seen AS (
  SELECT unique_id, 'source' AS place, read_at AS seen_at FROM source_reads
  UNION ALL SELECT c.unique_id, 'posts', p.received_at FROM conformed c JOIN pin_posts p USING (post_id)
  UNION ALL SELECT unique_id, 'topic', "timestamp" FROM recs
  UNION ALL SELECT json_extract_string(CASE WHEN {IS_OBJECT.format(b='body')} THEN body END, '$.unique_id'), 'archive', uploaded_at FROM archive_uploads
)
SELECT unique_id, {', '.join(f"{f}(seen_at) FILTER (WHERE place = '{p}') AS {p}_{e}" for p in ('source', 'posts', 'topic', 'archive') for e, f in (('first', 'min'), ('last', 'max')))}
FROM seen WHERE unique_id IS NOT NULL GROUP BY unique_id"""

POST_TO_TOPIC_LATENCY = f"""WITH {CONFORMED_CTE}, {MESSAGE_RECORDS_CTE},
accepted AS (SELECT c.post_id, p.received_at, c."index", c.unique_id FROM conformed c JOIN pin_posts p USING (post_id)),
found AS (
  SELECT a.post_id, a.received_at, min(r."timestamp") AS appeared_at
  FROM accepted a LEFT JOIN recs r ON r."index" = a."index" AND r.unique_id = a.unique_id AND r."timestamp" >= a.received_at
  GROUP BY ALL
)
SELECT *, (epoch_us(appeared_at) - epoch_us(received_at)) / 1000000.0 AS delay_seconds FROM found"""

_CONTENT = ", ".join(q(f) for f in S.PIN_FIELDS if f != "unique_id")
PIN_VERSION_HISTORY = f"""WITH {CLEAN_RECORDS_CTE},
marked AS (
  SELECT *, row({_CONTENT}) IS DISTINCT FROM lag(row({_CONTENT})) OVER pin AS starts FROM clean WHERE unique_id IS NOT NULL
  WINDOW pin AS (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset", element)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset", element) AS version FROM marked
),
versions AS (
  SELECT unique_id, CAST(version AS BIGINT) AS version, min("timestamp") AS valid_from, count(*) AS records, {_CONTENT}
  FROM numbered GROUP BY ALL
)
SELECT unique_id, version, valid_from, lead(valid_from) OVER (PARTITION BY unique_id ORDER BY version) AS valid_to, records, {_CONTENT}
FROM versions"""

_FIELDS = ", ".join(q(f) for f in S.PIN_FIELDS)
PIN_BEST_RECORD = f"""WITH {CONFORMED_CTE}, {MESSAGE_RECORDS_CTE},
objects AS (SELECT uploaded_at, {json_record_select('CAST(body AS JSON)')} FROM archive_uploads WHERE {IS_OBJECT.format(b='body')}),
records AS (
  SELECT p.received_at AS seen_at, c.* EXCLUDE (post_id) FROM conformed c JOIN pin_posts p USING (post_id)
  UNION ALL SELECT "timestamp", {_FIELDS} FROM recs
  UNION ALL SELECT uploaded_at, {_FIELDS} FROM objects
),
cleaned AS (SELECT seen_at, {clean_select()} FROM records)
SELECT unique_id, max(seen_at) AS seen_at,
  {', '.join(f'first({q(f)} ORDER BY cleaned.seen_at DESC, {q(f)}) FILTER (WHERE {q(f)} IS NOT NULL) AS {q(f)}' for f in S.PIN_FIELDS if f != "unique_id")}
FROM cleaned WHERE unique_id IS NOT NULL GROUP BY unique_id"""

POST_CHANGE_AUDIT = f"""WITH {CONFORMED_CTE}, {CLEAN_RECORDS_CTE},
arrived AS (SELECT c.post_id, p.received_at, {clean_select('c.')} FROM conformed c JOIN pin_posts p USING (post_id)),
latest AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY unique_id, "timestamp" ORDER BY "partition" DESC, "offset" DESC, element DESC) = 1
)
SELECT a.post_id, a.unique_id, a.received_at, r."timestamp" AS previous_at,
  CASE WHEN r."timestamp" IS NOT NULL THEN list_filter(
    [{', '.join(f"CASE WHEN a.{q(f)} IS DISTINCT FROM r.{q(f)} THEN '{f}' END" for f in S.PIN_FIELDS if f != "unique_id")}],
    lambda f: f IS NOT NULL) END AS changed
FROM arrived a ASOF LEFT JOIN latest r ON a.unique_id = r.unique_id AND r."timestamp" < a.received_at"""
