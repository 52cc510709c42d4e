"""DuckDB statements of what the exactly-defined rating jobs return, over views named
after the tables. Used by the tests to check the Spark jobs."""

from __future__ import annotations

_CLEAN = "trim(regexp_replace(line, '\\r$', ''))"
_RATING_RE = "^(\\d+),([1-5]),(\\d{4}-\\d{2}-\\d{2})$"


def _blocks(table: str) -> str:
    return f"""
SELECT file_path, line_no, text, is_header,
       last_value(hdr IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS item_id
FROM (SELECT file_path, line_no, {_CLEAN} AS text,
             regexp_matches({_CLEAN}, '^(-?\\d+):$') AS is_header,
             CASE WHEN regexp_matches({_CLEAN}, '^(-?\\d+):$')
                  THEN TRY_CAST(regexp_extract({_CLEAN}, '^(-?\\d+):$', 1) AS INTEGER) END AS hdr
      FROM {table} WHERE {_CLEAN} <> '')
"""


RATINGS = f"""
WITH b AS ({_blocks('rating_lines')}),
g AS (SELECT TRY_CAST(regexp_extract(text, '{_RATING_RE}', 1) AS INTEGER) AS user_id, item_id,
             CAST(regexp_extract(text, '{_RATING_RE}', 2) AS DOUBLE) AS rating,
             TRY_CAST(regexp_extract(text, '{_RATING_RE}', 3) AS DATE) AS rated_on
      FROM b WHERE NOT is_header AND item_id IS NOT NULL AND regexp_matches(text, '{_RATING_RE}'))
SELECT user_id, item_id, rating, rated_on FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_on DESC, rating DESC) AS rn
  FROM g WHERE user_id > 0 AND rated_on IS NOT NULL) WHERE rn = 1
"""

PROBE = f"""
WITH b AS ({_blocks('probe_lines')})
SELECT DISTINCT item_id, TRY_CAST(text AS INTEGER) AS user_id FROM b
WHERE NOT is_header AND item_id IS NOT NULL AND regexp_matches(text, '^\\d+$') AND TRY_CAST(text AS INTEGER) > 0
"""

_TITLE_RE = "(?s)^([^,]*),([^,]*),(.*)$"
TITLES = f"""
SELECT item_id, year, title FROM (
  SELECT TRY_CAST(regexp_extract(line, '{_TITLE_RE}', 1) AS INTEGER) AS item_id,
         CASE WHEN regexp_extract(line, '{_TITLE_RE}', 2) <> 'NULL'
              THEN TRY_CAST(regexp_extract(line, '{_TITLE_RE}', 2) AS INTEGER) END AS year,
         regexp_extract(line, '{_TITLE_RE}', 3) AS title
  FROM title_lines WHERE regexp_matches(line, '{_TITLE_RE}')) WHERE item_id IS NOT NULL
"""

MERGED_EXPORT = f"""
SELECT item_id, user_id, item_id || ', ' || user_id || ',' || CAST(rating AS INTEGER) || ',' ||
       strftime(rated_on, '%Y-%m-%d') AS line FROM ({RATINGS})
"""

PROBE_SPLIT = f"""
SELECT r.user_id, r.item_id, r.rating, r.rated_on, p.user_id IS NOT NULL AS in_probe
FROM ({RATINGS}) r LEFT JOIN ({PROBE}) p ON r.user_id = p.user_id AND r.item_id = p.item_id
"""

SUMMARY = f"SELECT count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users, count(*) AS n_ratings FROM ({RATINGS})"

DISTRIBUTION = f"""
SELECT rating, count(*) AS n_ratings, 100.0 * count(*) / (SELECT count(*) FROM ({RATINGS})) AS percent
FROM ({RATINGS}) GROUP BY rating
"""

ITEM_STATS = f"SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ({RATINGS}) GROUP BY item_id"

USER_PROBE_LISTS = f"""
WITH s AS ({PROBE_SPLIT}),
r AS (SELECT user_id, list(DISTINCT item_id ORDER BY item_id) AS rated_items FROM s WHERE NOT in_probe GROUP BY user_id),
p AS (SELECT user_id, list(DISTINCT item_id ORDER BY item_id) AS probe_items FROM ({PROBE}) GROUP BY user_id)
SELECT r.user_id, rated_items, coalesce(probe_items, []) AS probe_items FROM r LEFT JOIN p USING (user_id)
"""

_TOP_USERS = f"""
SELECT user_id FROM (SELECT user_id, count(*) AS n FROM ({RATINGS}) GROUP BY user_id) ORDER BY n DESC, user_id LIMIT 5
"""

UNRATED_CANDIDATES = f"""
WITH r AS ({RATINGS}),
pop AS (SELECT item_id, count(*) AS n_ratings FROM r GROUP BY item_id HAVING count(*) >= 15),
c AS (SELECT item_id, n_ratings FROM pop WHERE item_id IN (SELECT item_id FROM ({TITLES})))
SELECT u.user_id, c.item_id FROM ({_TOP_USERS}) u, c
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.user_id AND r.item_id = c.item_id)
"""


def _factor(tag: str, key: str, k: int) -> str:
    return (f"((CAST(('0x' || substr(md5(concat_ws(':', '{tag}', {key}, {k})), 1, 8)) AS BIGINT) % 2001) - 1000)"
            f" / 1000.0")


_DOT = "list_reduce([0.0, " + ", ".join(
    f"{_factor('u', 'user_id', k)} * {_factor('i', 'item_id', k)}" for k in range(10)) + "], lambda a, b: a + b)"

TOP_N_FIXED = f"""
WITH r AS ({RATINGS}),
pop AS (SELECT item_id, count(*) AS n_ratings FROM r GROUP BY item_id HAVING count(*) >= 15),
t AS ({TITLES}),
c AS (SELECT u.user_id, pop.item_id, pop.n_ratings FROM ({_TOP_USERS}) u, pop
      WHERE pop.item_id IN (SELECT item_id FROM t)
        AND NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.user_id AND r.item_id = pop.item_id)),
s AS (SELECT *, {_DOT} AS predicted FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY predicted DESC, item_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, t.title, predicted, n_ratings
FROM k JOIN t USING (item_id) WHERE rank <= 15
"""

FIXED_FACTOR_PROBE = f"""
SELECT user_id, item_id, rating, {_DOT} + 3.6 AS predicted, {_DOT} + 3.6 - rating AS error
FROM ({PROBE_SPLIT}) WHERE in_probe
"""

OFFSET_PREDICTIONS = f"""
WITH s AS ({PROBE_SPLIT}), t AS (SELECT * FROM s WHERE NOT in_probe), m AS (SELECT avg(rating) AS mean FROM t HAVING count(*) > 0),
i AS (SELECT item_id, sum(rating - mean) / (count(*) + 10) AS item_offset FROM t, m GROUP BY item_id),
u AS (SELECT user_id, sum(rating - mean - item_offset) / (count(*) + 10) AS user_offset FROM t JOIN i USING (item_id), m GROUP BY user_id)
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, mean + coalesce(item_offset, 0) + coalesce(user_offset, 0) AS predicted
FROM s LEFT JOIN i USING (item_id) LEFT JOIN u USING (user_id), m WHERE in_probe
"""

LENS_DESCRIBE = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM lens_ratings"
    for c in ["user_id", "movie_id", "rating", "rated_at"])

LENS_UPSERT = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM lens_ratings) WHERE rn = 1
"""
