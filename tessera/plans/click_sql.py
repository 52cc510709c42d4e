"""DuckDB statements of what the exactly-defined click jobs return, over views named
after the tables. Used by the tests to check the Spark jobs."""

from __future__ import annotations

from tessera.sources.click import CAT_COLS, INT_COLS

_TEXTS = [f"coalesce(CAST({c} AS VARCHAR), '')" for c in INT_COLS] + [f"coalesce({c}, '')" for c in CAT_COLS]


def _pairs(where: str = "", keep: str = "row_id, ") -> str:
    return " UNION ALL ".join(
        f"SELECT {keep}{n} AS field, {t} AS value FROM click_log {where}" for n, t in enumerate(_TEXTS))


def _hex_ok(c: str) -> str:
    return f"regexp_matches(trim({c}), '^[0-9a-fA-F]{{1,8}}$')"


def _hex_unsigned(c: str) -> str:
    return f"CASE WHEN {_hex_ok(c)} THEN CAST(('0x' || trim({c})) AS BIGINT) END"


def _keyed_unit(seed, key: str) -> str:
    return f"CAST(('0x' || substr(md5(concat_ws(':', '{seed}', {key})), 1, 8)) AS BIGINT) / 4294967296.0"


FEATURE_PAIRS = _pairs()

ONEHOT_DICTIONARY = f"""
SELECT field, value, row_number() OVER (ORDER BY field, value) - 1 AS idx
FROM (SELECT DISTINCT field, value FROM ({_pairs('WHERE label IS NOT NULL', '')}))
"""

FIELD_CARDINALITY = f"""
SELECT field, count(DISTINCT value) AS n_values FROM ({_pairs('WHERE label IS NOT NULL', '')}) GROUP BY field
"""

FEATURE_FREQUENCY = f"""
SELECT field, value, count(*) AS n_rows FROM ({_pairs('WHERE label IS NOT NULL', '')}) GROUP BY field, value
"""

FREQUENCY_HISTOGRAM = f"""
WITH f AS ({FEATURE_FREQUENCY}),
b AS (SELECT CAST(pow(2, ceil(log2(n_rows))) AS INTEGER) AS bucket FROM f WHERE n_rows <= 1024)
SELECT bucket, CAST(ceil(log2(bucket)) AS INTEGER) AS log2_bucket, count(*) AS n_features FROM b GROUP BY bucket
"""

DESCRIBE_COLUMNS = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, "
    f"CAST(min({c}) AS BIGINT) AS min, CAST(max({c}) AS BIGINT) AS max FROM click_log" for c in INT_COLS)

COLUMN_MAXIMA = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(max({c}) AS BIGINT) AS max_value FROM click_log WHERE label IS NOT NULL"
    for c in INT_COLS)

NUMERIC_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS present, count(*) - count({c}) AS missing, "
    f"count(DISTINCT {c}) AS \"distinct\" FROM click_log" for c in INT_COLS)

NUMERIC_SKEW = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness FROM "
    f"(SELECT avg(pow({c} - mu, 2)) AS m2, avg(pow({c} - mu, 3)) AS m3 FROM click_log, "
    f"(SELECT avg({c}) AS mu FROM click_log))" for c in INT_COLS)

_CAT_LONG = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM click_log" for c in CAT_COLS)

CATEGORY_FREQUENCY = f"""
SELECT "column", value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM click_log) AS share
FROM ({_CAT_LONG}) GROUP BY "column", value
"""

TOP_CATEGORIES = f"""
SELECT "column", CAST(rank AS INTEGER) AS rank, value, n_rows FROM (
  SELECT "column", value, n_rows,
         row_number() OVER (PARTITION BY "column" ORDER BY n_rows DESC, value) AS rank
  FROM (SELECT "column", value, count(*) AS n_rows FROM ({_CAT_LONG}) WHERE value IS NOT NULL
        GROUP BY "column", value)) WHERE rank <= 10
"""

HEAVY_TOKENS = f"""
SELECT "column", value, count(*) AS approx_rows FROM ({_CAT_LONG}) WHERE value IS NOT NULL
GROUP BY "column", value HAVING count(*) >= 0.01 * (SELECT count(*) FROM click_log)
"""

_INT_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in INT_COLS)
_CAT_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in CAT_COLS)

DAY_PROFILE = f"""
WITH d AS (SELECT row_id, any_value(day) AS day, count(*) AS copies FROM click_log GROUP BY row_id),
l AS (SELECT day, copies, lag(day) OVER (ORDER BY row_id) AS prev FROM d),
late AS (SELECT day, sum(copies) AS n_late FROM l WHERE day < prev GROUP BY day),
p AS (SELECT day, count(*) AS n_rows, count(label) AS n_labelled, count(*) FILTER (WHERE label = 1) AS n_clicks,
             sum({_INT_NULLS}) AS i_n, sum({_CAT_NULLS}) AS c_n FROM click_log GROUP BY day)
SELECT p.day, n_rows, n_labelled, n_clicks,
       CASE WHEN n_labelled > 0 THEN n_clicks / n_labelled END AS click_rate,
       i_n / (n_rows * 13.0) AS int_missing, c_n / (n_rows * 26.0) AS cat_missing,
       CAST(coalesce(n_late, 0) AS BIGINT) AS n_late
FROM p LEFT JOIN late USING (day)
"""

ROW_INDEX = "SELECT row_number() OVER (ORDER BY row_id) - 1 AS idx, row_id FROM click_log"

ORDERED_SPLIT = """
SELECT row_id, CASE WHEN rn <= (n * 9) // 10 THEN 'train' ELSE 'test' END AS split
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) AS rn, count(*) OVER () AS n
      FROM (SELECT DISTINCT row_id FROM click_log))
"""

SAMPLE_ROWS = f"SELECT row_id, day, label FROM click_log WHERE {_keyed_unit(42, 'row_id')} < 0.1"

_SPLIT = (f"CASE WHEN {_keyed_unit(42, 'row_id')} < 0.8 THEN 'train' "
          f"WHEN {_keyed_unit(42, 'row_id')} < 0.9 THEN 'validation' ELSE 'test' END")

RANDOM_SPLIT = f"SELECT row_id, {_SPLIT} AS split FROM (SELECT DISTINCT row_id FROM click_log WHERE label IS NOT NULL)"

BASELINE_LOG_LOSS = f"""
WITH s AS (SELECT {_SPLIT} AS split, label FROM click_log WHERE label IS NOT NULL),
c AS (SELECT split, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_clicks FROM s GROUP BY split),
p AS (SELECT CASE n_clicks / n_rows WHEN 0 THEN 1e-11 WHEN 1 THEN 1 - 1e-11 ELSE n_clicks / n_rows END AS p FROM c WHERE split = 'train')
SELECT split, n_rows, n_clicks, n_clicks / n_rows AS click_rate,
       avg(CASE WHEN label = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS baseline_log_loss
FROM s JOIN c USING (split), p GROUP BY split, n_rows, n_clicks
"""

_SPARSE_PAIRS = ", ".join([f"'{j}:' || i{j}" for j in range(1, 14)]
                          + [f"'{13 + k}:' || ({_hex_unsigned(f'c{k}')})" for k in range(1, 27)])
DAYS_TO_LIBSVM = f"""
SELECT day, row_id, concat_ws(' ', CAST(label AS VARCHAR), {_SPARSE_PAIRS}) AS line
FROM click_log WHERE label IS NOT NULL AND day BETWEEN 0 AND 23
"""

_SIGNED = ", ".join([f"'{j}:' || coalesce(i{j}, 0)" for j in range(1, 14)]
                    + [f"'{13 + k}:' || (CASE WHEN ({_hex_unsigned(f'c{k}')}) >= 2147483648 "
                       f"THEN ({_hex_unsigned(f'c{k}')}) - 4294967296 ELSE ({_hex_unsigned(f'c{k}')}) END)"
                       for k in range(1, 27)])
CATEGORICAL_LIBSVM = f"""
SELECT row_id, concat_ws(' ', CAST(label AS VARCHAR), {_SIGNED}) AS line FROM click_log WHERE label IS NOT NULL
"""

_TOKENS = ", ".join([f"'{j}:' || coalesce(i{j}, 0)" for j in range(1, 14)]
                    + [f"'{13 + k}:' || coalesce(trim(c{k}), '')" for k in range(1, 27)])
TOKEN_LIBSVM = f"""
SELECT row_id, concat_ws(' ', CAST(label AS VARCHAR), {_TOKENS}) AS line FROM click_log WHERE label IS NOT NULL
"""

_VW_TOKENS = ", ".join(f"nullif(trim(c{k}), '')" for k in range(1, 27))
VW_WEIGHTED = f"""
SELECT row_id, concat_ws(' ', CAST(label AS VARCHAR), '1.0', '|i',
  {", ".join(f"'I{j}:' || coalesce(i{j}, 0)" for j in range(1, 14))}, '|c', {_VW_TOKENS}) AS line
FROM click_log WHERE label IS NOT NULL
"""

VW_TAGGED = f"""
SELECT row_id, concat_ws(' ', CASE WHEN label IS NULL OR label = 1 THEN '1' ELSE '-1' END,
  '''' || row_id, '|i', {", ".join(f"'I{j}:' || i{j}" for j in range(1, 14))}, '|c', {_VW_TOKENS}) AS line
FROM click_log
"""
