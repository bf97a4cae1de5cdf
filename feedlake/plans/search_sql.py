"""DuckDB statements of the results of the search jobs, used by the tests."""

from __future__ import annotations

from feedlake.plans.sql_parts import CLEANED_ROWS_CTE

PIN_SEARCH_INDEX = f"""WITH {CLEANED_ROWS_CTE},
found AS (
  SELECT "index", lower(unnest(regexp_extract_all(concat_ws(' ', title, description, tag_list), '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM cleaned
),
postings AS (SELECT "index", word, count(*) AS occurrences FROM found GROUP BY ALL)
SELECT "index", word, occurrences,
  occurrences * ln(((SELECT count(DISTINCT "index") FROM found) + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS weight
FROM postings"""

TAG_ASSOCIATION_RULES = f"""WITH {CLEANED_ROWS_CTE},
pieces AS (SELECT "index", regexp_replace(unnest(string_split(tag_list, ',')), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS tag FROM cleaned),
tags AS (SELECT DISTINCT "index", tag FROM pieces WHERE tag <> ''),
total AS (SELECT count(DISTINCT "index") AS n FROM tags),
one AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
two AS (
  SELECT a.tag AS a, b.tag AS b, count(*) AS n FROM tags a JOIN tags b ON a."index" = b."index" AND a.tag <> b.tag GROUP BY ALL
),
three AS (
  SELECT a.tag AS a, b.tag AS b, c.tag AS c, count(*) AS n FROM tags a JOIN tags b ON a."index" = b."index" AND a.tag < b.tag
  JOIN tags c ON c."index" = a."index" AND c.tag <> a.tag AND c.tag <> b.tag GROUP BY ALL
),
rules AS (
  SELECT [two.a] AS given, two.b AS suggested, two.n AS "rows", two.n / one.n AS confidence FROM two JOIN one ON one.tag = two.a
  UNION ALL
  SELECT [three.a, three.b], three.c, three.n, three.n / two.n FROM three JOIN two ON two.a = three.a AND two.b = three.b
)
SELECT given, suggested, "rows", confidence, confidence / (one.n / total.n) AS lift
FROM rules JOIN one ON one.tag = suggested, total
WHERE "rows" / total.n >= 0.01 AND confidence >= 0.1"""
