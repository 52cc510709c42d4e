"""Comparison helpers: Spark rows against DuckDB rows as sorted, normalised multisets."""

import datetime
import math

import duckdb

TABLES = ["click_log", "ad_impressions", "rating_lines", "probe_lines", "title_lines", "lens_ratings",
          "digit_libsvm", "digit_csv", "loss_runs"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def canon(rows):
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(spark_rows, duck_rows):
    a, b = canon(spark_rows), canon(duck_rows)
    if len(a) != len(b):
        return False, f"row counts {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-6 * max(1.0, abs(u), abs(v)):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""
