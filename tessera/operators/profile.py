"""Column profiles: describe, maxima, counts, skewness, category frequencies and
frequent values. Each profile is one aggregation pass; wide results are unpivoted
into one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unpivot_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``column, value`` of the given columns (values as text)."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_kv")).select(*keep, "_kv.column", "_kv.value")


def describe_columns(df: DataFrame, columns: Sequence[str], as_double: bool = False) -> DataFrame:
    """``column, n, mean, stddev, min, max`` per column; sample stddev, NULL below 2 values."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__sd"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    cast = "double" if as_double else None

    def mm(c, s):
        col = F.col(f"{c}__{s}")
        return col.cast(cast) if cast else col.cast("bigint")

    rows = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
        F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
        mm(c, "min").alias("min"), mm(c, "max").alias("max")) for c in columns])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def column_maxima(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    wide = df.agg(*[F.max(c).cast("bigint").alias(c) for c in columns])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("max_value")) for c in columns
    ])).alias("r")).select("r.*")


def numeric_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, present, missing, distinct`` per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__p"), F.count_distinct(c).alias(f"{c}__d")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__p").alias("present"),
        (F.col("_rows") - F.col(f"{c}__p")).alias("missing"),
        F.col(f"{c}__d").alias("distinct")) for c in columns])).alias("r")).select("r.*")


def numeric_skew(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Population skewness m3 / m2^1.5; NULL without values or when m2 is 0."""
    aggs = []
    for c in columns:
        aggs += [F.skewness(c).alias(f"{c}__s"), F.var_pop(c).alias(f"{c}__v")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("column"),
        F.when(F.col(f"{c}__v") > 0, F.col(f"{c}__s")).alias("skewness")) for c in columns
    ])).alias("r")).select("r.*")


def category_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, value, n_rows, share`` for every value (NULL included) of every column.

    Counting is a hash aggregate with map-side combining, so a value that covers a
    large share of rows is collapsed per task before the shuffle.
    """
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = unpivot_values(df, columns).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.crossJoin(F.broadcast(total)).select(  # one-row table
        "column", "value", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"))


def top_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values per column: ``column, rank, value, n_rows``.

    Ties go to the smaller value. The rank filter becomes a per-task group limit
    before the shuffle, so no column's full value list moves to one task.
    """
    counts = unpivot_values(df, columns).where(F.col("value").isNotNull()).groupBy(
        "column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column").orderBy(F.col("n_rows").desc(), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "column", F.col("rank").cast("int"), "value", "n_rows")


def frequent_values(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of rows, per column: ``column, value, approx_rows``.

    Counts come from one hash aggregate whose map-side combine keeps at most one
    entry per value and task, so even a value covering a third of the rows adds one
    record per task to the shuffle; the reported counts are exact.
    """
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = unpivot_values(df, columns).where(F.col("value").isNotNull()).groupBy(
        "column", "value").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.crossJoin(F.broadcast(total)).where(  # one-row table
        F.col("approx_rows") >= F.col("_total") * F.lit(min_share)).select(
        "column", "value", "approx_rows")
