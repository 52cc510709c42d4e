"""Global ordering helpers give the same answers at any partition count, checked against
plain Python on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F
from tessera.operators.ordering import fill_down, global_row_number, previous_value, running_totals
from tessera.sources.lines import with_block_item


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_row_number(spark, parts):
    random.seed(parts)
    keys = [random.randint(0, 40) for _ in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
    got = global_row_number(df, ["k"], "idx", n_ranges=parts + 2).orderBy("idx").collect()
    assert [r.idx for r in got] == list(range(500))
    assert [r.k for r in got] == sorted(keys)


def test_running_totals_and_previous(spark):
    rows = [(i * 3, i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    got = running_totals(df, ["k"], ["v"], n_ranges=6).orderBy("k").collect()
    acc = 0
    for r in got:
        acc += r.v
        assert r.cum_v == acc
    prev = previous_value(df, "k", "v", "p", n_ranges=6).orderBy("k").collect()
    assert prev[0].p is None and all(prev[i].p == prev[i - 1].v for i in range(1, len(prev)))


def test_fill_down_across_ranges(spark):
    # made-up block file: headers every few lines, one file spanning many ranges
    lines, item = [], None
    for no in range(1, 400):
        if no % 13 == 1:
            item = no
            lines.append(("f", no, f"{item}:"))
        else:
            lines.append(("f", no, f"{no},3,2004-01-01"))
    lines.append(("g", 1, "5,3,2004-01-01"))  # before any header
    df = spark.createDataFrame(lines, "file_path string, line_no long, line string").repartition(4)
    got = {(r.file_path, r.line_no): r.item_id for r in with_block_item(df).collect()}
    for fp, no, text in lines:
        want = None if fp == "g" else ((no - 1) // 13) * 13 + 1
        assert got[(fp, no)] == want
    filled = fill_down(df.withColumn("h", F.when(F.col("line").endswith(":"), F.col("line_no"))),
                       "file_path", "line_no", "h", "hh", n_ranges=9)
    assert filled.where(F.col("hh").isNull()).count() == 1
