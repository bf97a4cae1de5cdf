"""DuckDB statements of the ingestion-API jobs' results, used by the tests."""

from __future__ import annotations

from feedlake import schema as S
from feedlake.plans.sql_parts import MESSAGE_RECORDS_CTE, UTC_DAY, UTC_HOUR, q


def _field_error(f: str) -> str:
    path = f"'$.\"{f}\"'"
    t = f"json_type(body, {path})"
    if f in S.INTEGER_FIELDS:
        ok = (
            f"({t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN') OR ({t} = 'VARCHAR' AND "
            f"regexp_matches(json_extract_string(body, {path}), '^\\s*[+-]?[0-9]+\\s*$')))"
        )
        wrong = f"'{f} is not an integer'"
    else:
        ok = f"({t} IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))"
        wrong = f"'{f} is not a string'"
    return f"CASE WHEN {t} IS NULL THEN 'missing field {f}' WHEN {t} = 'NULL' THEN 'null field {f}' WHEN NOT {ok} THEN {wrong} END"


_ERRORS = f"list_filter([{', '.join(_field_error(f) for f in S.PIN_FIELDS)}], lambda e: e IS NOT NULL)"

CHECKED_CTE = f"""checked AS (
  SELECT post_id, received_at, body,
    CASE
      WHEN body IS NULL THEN 'empty body'
      WHEN NOT json_valid(body) THEN 'not valid JSON'
      WHEN json_type(body) <> 'OBJECT' THEN 'not a JSON object'
      WHEN len(json_keys(body)) <> len(list_distinct(json_keys(body))) THEN 'repeated key'
      WHEN len({_ERRORS}) > 0 THEN array_to_string({_ERRORS}, '; ')
    END AS reason
  FROM pin_posts
)"""


def _conformed(f: str) -> str:
    path = f"'$.\"{f}\"'"
    t = f"json_type(body, {path})"
    if f in S.INTEGER_FIELDS:
        return (
            f"CASE WHEN {t} = 'VARCHAR' THEN TRY_CAST(regexp_extract(json_extract_string(body, {path}), '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) "
            f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(body, {path}) AS BOOLEAN) THEN 1 ELSE 0 END "
            f"WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(body, {path}) AS DOUBLE)) AS BIGINT) "
            f"ELSE TRY_CAST(json_extract(body, {path}) AS BIGINT) END AS {q(f)}"
        )
    return f"json_extract_string(body, {path}) AS {q(f)}"


CONFORMED_CTE = f"""{CHECKED_CTE},
conformed AS (SELECT post_id, {', '.join(_conformed(f) for f in S.PIN_FIELDS)} FROM checked WHERE reason IS NULL)"""

VALIDATE_POSTS = f"WITH {CHECKED_CTE} SELECT post_id, reason IS NULL AS accepted, reason FROM checked"

CONFORM_POSTS = f"WITH {CONFORMED_CTE} SELECT * FROM conformed"

NUMBER_POSTS = """SELECT post_id, row_number() OVER (ORDER BY received_at, post_id) AS seq,
  'consumer' || CAST(row_number() OVER (ORDER BY received_at, post_id) AS VARCHAR) || '.json' AS object_key FROM pin_posts"""

_WITH_PREV = """prev AS (
  SELECT *, lag(received_at) OVER (PARTITION BY body ORDER BY received_at, post_id) AS prev_at FROM {src}
)"""

DUPLICATE_POST_BURSTS = f"""WITH {_WITH_PREV.format(src='pin_posts')},
starts AS (SELECT *, CASE WHEN prev_at IS NULL OR epoch_us(received_at) - epoch_us(prev_at) > 60000000 THEN 1 ELSE 0 END AS s FROM prev),
bursts AS (SELECT *, sum(s) OVER (PARTITION BY body ORDER BY received_at, post_id ROWS UNBOUNDED PRECEDING) AS burst FROM starts)
SELECT first(post_id ORDER BY received_at, post_id) AS first_post_id, count(*) AS posts, min(received_at) AS first_at, max(received_at) AS last_at
FROM bursts GROUP BY body, burst HAVING count(*) >= 2"""

POST_ACCEPTANCE_BY_DAY = f"""WITH {CHECKED_CTE}, {_WITH_PREV.format(src='checked')}
SELECT {UTC_DAY.format(c='received_at')} AS day, count(*) AS posts, count(*) FILTER (WHERE reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE prev_at IS NOT NULL AND epoch_us(received_at) - epoch_us(prev_at) <= 60000000) AS retries
FROM prev GROUP BY ALL"""

SOURCE_ROWS_NEVER_POSTED = f"""WITH {CONFORMED_CTE}
SELECT "index", unique_id, {' AND '.join(f'{q(f)} IS NOT NULL' for f in S.PIN_FIELDS)} AS complete
FROM pin_rows WHERE "index" NOT IN (SELECT "index" FROM conformed WHERE "index" IS NOT NULL)"""

HOURLY_INGEST_DASHBOARD = f"""WITH {CHECKED_CTE}, {MESSAGE_RECORDS_CTE},
p AS (SELECT {UTC_HOUR.format(c='received_at')} AS hour, count(*) AS posts, count(*) FILTER (WHERE reason IS NULL) AS accepted FROM checked GROUP BY ALL),
m AS (SELECT {UTC_HOUR.format(c='"timestamp"')} AS hour, count(*) AS messages FROM msgs GROUP BY ALL),
r AS (SELECT {UTC_HOUR.format(c='"timestamp"')} AS hour, count(*) AS records FROM recs GROUP BY ALL),
hours AS (SELECT hour FROM p UNION SELECT hour FROM m)
SELECT h.hour, coalesce(p.posts, 0) AS posts, coalesce(p.accepted, 0) AS accepted, coalesce(m.messages, 0) AS messages,
  coalesce(r.records, 0) AS records
FROM hours h LEFT JOIN p USING (hour) LEFT JOIN m USING (hour) LEFT JOIN r USING (hour)"""

_SOURCE_VALUE = ", ".join(f"CASE WHEN list_contains(bad, '{f}') THEN s.{q(f)} ELSE r.{q(f)} END AS {q(f)}" for f in S.PIN_FIELDS)
REPAIR_REJECTED_POSTS = f"""WITH {CHECKED_CTE},
rejected AS (
  SELECT post_id, list_filter([{', '.join(f"CASE WHEN {_field_error(f)} IS NOT NULL THEN '{f}' END" for f in S.PIN_FIELDS)}], lambda f: f IS NOT NULL) AS bad,
    {', '.join(_conformed(f) for f in S.PIN_FIELDS)}
  FROM checked WHERE reason NOT IN ('empty body', 'not valid JSON', 'not a JSON object', 'repeated key')
),
found AS (
  SELECT post_id, bad AS mended, {_SOURCE_VALUE}
  FROM rejected r JOIN pin_rows s
    ON (list_contains(bad, 'index') OR r."index" = s."index") AND (list_contains(bad, 'unique_id') OR r.unique_id = s.unique_id)
  WHERE NOT (list_contains(bad, 'index') AND list_contains(bad, 'unique_id'))
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY s."index") = 1
)
SELECT * FROM found WHERE {' AND '.join(f"NOT (list_contains(mended, '{f}') AND {q(f)} IS NULL)" for f in S.PIN_FIELDS)}"""
