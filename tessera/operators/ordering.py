"""Order-dependent computations without funnelling data through one partition.

Spark's unpartitioned windows move every row to a single task. The helpers here let
Spark range-partition the rows by their keys and store them once with the number of
their range, so that every later pass sees the same ranges. They compute within each
range and add offsets from a small per-range summary, whose size is bounded by the
number of ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, shuffle_partitions


def with_ranges(df: DataFrame, keys: Sequence[str], n_ranges: int | None = None) -> DataFrame:
    """Store the rows in key order with their range's number (``_part``) and their place in it (``_place``).

    Rows with equal keys share a range; keys of a lower range are smaller, NULL being smallest.
    """
    ranged = df.repartitionByRange(n_ranges or shuffle_partitions(df.sparkSession), *keys).sortWithinPartitions(*keys)
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # its lower 33 bits count a task's rows
    return cut_lineage(ranged.select("*", F.spark_partition_id().alias("_part"), in_task.alias("_place")))


def _offsets(per_range: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exclusive prefix sums over range index of a table with one row per range."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select(
        "_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in cols])


def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str = "idx",
                      n_ranges: int | None = None) -> DataFrame:
    """Add a gap-free 0-based row number in ascending ``order_cols`` order.

    Rows with equal keys take consecutive numbers. The rows are shuffled once.
    """
    ranged = with_ranges(df, order_cols, n_ranges)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    return ranged.join(F.broadcast(_offsets(sizes, ["_n"])), "_part").select(
        *[F.col(c) for c in df.columns], (F.col("_off__n") + F.col("_place")).alias(name))


def running_totals(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                   prefix: str = "cum_", n_ranges: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` in ascending ``order_cols`` order.

    Meant for tables whose keys are distinct (aggregate first).
    """
    ranged = with_ranges(df, order_cols, n_ranges)
    within = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_run_{c}") for c in sum_cols])
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(c) for c in sum_cols])
    return local.join(F.broadcast(_offsets(totals, sum_cols)), "_part").select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in sum_cols])


def previous_value(df: DataFrame, order_col: str, value_col: str, name: str,
                   n_ranges: int | None = None) -> DataFrame:
    """Add the ``value_col`` of the row with the next smaller ``order_col`` (NULL for the first).

    ``order_col`` must be distinct. The last row of each range is carried into the
    first row of the next non-empty range.
    """
    ranged = with_ranges(df, [order_col], n_ranges)
    within = Window.partitionBy("_part").orderBy(order_col)
    local = ranged.withColumn("_prev", F.lag(value_col).over(within))
    lasts = ranged.groupBy("_part").agg(F.max_by(value_col, order_col).alias("_last"))
    carry = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    return local.join(F.broadcast(carry), "_part").select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col("_prev"), F.col("_carry")).alias(name))


def fill_down(df: DataFrame, group_col: str, order_col: str, value_col: str, name: str,
              n_ranges: int | None = None) -> DataFrame:
    """Carry the latest non-NULL ``value_col`` down each group in ``order_col`` order.

    A group (a file) may span several ranges, so a block's header can sit in an
    earlier range than its lines. Each range fills locally; the last header of every
    (range, group) piece is carried into later pieces of the same group through a
    small per-piece table.
    """
    ranged = with_ranges(df, [group_col, order_col], n_ranges)
    within = Window.partitionBy("_part", group_col).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last(value_col, ignorenulls=True).over(within))
    pieces = ranged.groupBy("_part", group_col).agg(
        F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("_last"))
    earlier = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = pieces.select("_part", group_col, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return local.join(carry, ["_part", group_col], "left").select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col("_local"), F.col("_carry")).alias(name))
