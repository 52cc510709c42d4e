"""Joins in which a few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_ONE_IN = 10_000


def join_by_frequent_keys(rows: DataFrame, lookup: DataFrame, on: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with a table that has one row for each key and, in ``count``, how many rows have that key.

    Keys with over one in ``FREQUENT_ONE_IN`` of the counted rows can't be more than that number; they are broadcast, so their
    rows stay where they are. Only the others are shuffled, and none of these fills a task. Store
    both tables first if they are costly, as each is read twice. The column ``count`` is dropped.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * FREQUENT_ONE_IN > total
    frequent, rare = lookup.where(often).drop(count), lookup.where(~often).drop(count)
    return (rows.join(F.broadcast(frequent), on)
            .unionByName(rows.join(F.broadcast(frequent.select(*on)), on, "left_anti").join(rare, on)))
