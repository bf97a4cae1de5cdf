"""DuckDB statements of the source-table jobs' results, used by the tests."""

from __future__ import annotations

from feedlake import schema as S
from feedlake.plans.sql_parts import CLEANED_ROWS_CTE, follower_count_sql, q

_SOURCE = ", ".join(q(c) for c in S.SOURCE_COLUMNS)

CLEAN_SOURCE_ROWS = f"WITH {CLEANED_ROWS_CTE} SELECT * FROM cleaned"

VALIDATE_SOURCE_ROWS = (
    "SELECT \"index\", "
    + " AND ".join(f"{q(f)} IS NOT NULL" for f in S.PIN_FIELDS)
    + " AS complete, list_filter(["
    + ", ".join(f"CASE WHEN {q(f)} IS NULL THEN '{f}' END" for f in S.PIN_FIELDS)
    + "], lambda x: x IS NOT NULL) AS missing_fields FROM pin_rows"
)

TAG_COUNTS = f"""WITH {CLEANED_ROWS_CTE},
pieces AS (
  SELECT DISTINCT "index", unique_id, regexp_replace(piece, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS tag
  FROM cleaned, unnest(string_split(tag_list, ',')) AS u(piece)
  WHERE tag_list IS NOT NULL
)
SELECT tag, count(*) AS rows, count(DISTINCT unique_id) AS pins FROM pieces WHERE tag <> '' GROUP BY tag"""

TOP_PINS_BY_FOLLOWERS = f"""WITH {CLEANED_ROWS_CTE},
firsts AS (
  SELECT * FROM cleaned WHERE unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY "index") = 1
)
SELECT CAST(row_number() OVER (ORDER BY follower_count DESC, "index") AS INTEGER) AS rank, "index", unique_id, title, follower_count
FROM firsts WHERE follower_count IS NOT NULL ORDER BY follower_count DESC, "index" LIMIT 10"""

UNPARSED_FOLLOWER_COUNTS = f"""SELECT follower_count AS raw, count(*) AS rows, min("index") AS min_index
FROM pin_rows WHERE follower_count IS NOT NULL AND ({follower_count_sql('follower_count')}) IS NULL
GROUP BY follower_count"""

PLACEHOLDER_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", '{p}' AS placeholder,
  count(*) FILTER (WHERE {q(c)} = '{p}') AS exact,
  count(*) FILTER (WHERE {q(c)} <> '{p}' AND lower(regexp_replace({q(c)}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) = lower('{p.strip()}')) AS near,
  count(*) FILTER (WHERE {q(c)} = '') AS empty,
  count(*) FILTER (WHERE {q(c)} IS NULL) AS nulls
FROM pin_rows"""
    for c, p in S.PLACEHOLDERS.items()
)

_OTHERS = ", ".join(q(c) for c in S.SOURCE_COLUMNS if c != "index")
DUPLICATE_SOURCE_PINS = f"""SELECT unique_id, count(*) AS copies, min("index") AS first_index, list_sort(list("index")) AS indexes,
  count(DISTINCT row({_OTHERS})) = 1 AS identical
FROM pin_rows WHERE unique_id IS NOT NULL GROUP BY unique_id HAVING count(*) >= 2"""

ROW_AT_OFFSET = f'SELECT {_SOURCE} FROM pin_rows ORDER BY "index" LIMIT 1 OFFSET 37'

EMULATE_POSTING_DRAWS = f"""WITH d AS (
  SELECT range AS draw, CAST('0x' || substr(md5('100:' || CAST(range AS VARCHAR)), 1, 8) AS BIGINT) % 11001 AS position
  FROM range(10000)
),
r AS (SELECT row_number() OVER (ORDER BY "index") - 1 AS position, * FROM pin_rows)
SELECT d.draw, d.position, {', '.join('r.' + q(c) for c in S.SOURCE_COLUMNS)} FROM d JOIN r USING (position)"""

EMULATE_POPULAR_POSTING = f"""WITH weighed AS (
  SELECT p."index", count(*) AS weight FROM pin_rows p JOIN source_reads s ON s."index" = p."index" GROUP BY p."index"
),
placed AS (SELECT "index", weight, sum(weight) OVER (ORDER BY "index") AS "end" FROM weighed),
total AS (SELECT CAST(sum(weight) AS BIGINT) AS n FROM weighed),
draws AS (
  SELECT range AS draw, CAST('0x' || substr(md5('100:' || CAST(range AS VARCHAR)), 1, 15) AS BIGINT) % n AS place
  FROM total, LATERAL (SELECT unnest(range(n)) AS range)
)
SELECT d.draw, {', '.join('r.' + q(c) for c in S.SOURCE_COLUMNS)}
FROM draws d JOIN placed p ON d.place >= p."end" - p.weight AND d.place < p."end" JOIN pin_rows r ON p."index" = r."index"
WHERE p.weight > 0"""

SOURCE_EXTRACT_FULL = f"SELECT {_SOURCE} FROM pin_rows"


def _cell(c: str) -> str:
    t = f"CAST({q(c)} AS VARCHAR)"
    return f"CASE WHEN {q(c)} IS NULL THEN 'null' WHEN length({t}) > 20 THEN substr({t}, 1, 17) || '...' ELSE {t} END AS {q(c)}"


PREVIEW_CURATED = f"""WITH {CLEANED_ROWS_CTE},
first AS (SELECT * FROM cleaned ORDER BY "index" LIMIT 20)
SELECT {', '.join(_cell(c) for c in S.CURATED_COLUMNS)} FROM first"""

CUSTOM_RULE_UDF = f"""SELECT "index", follower_count, {follower_count_sql('follower_count')} AS value FROM pin_rows"""
