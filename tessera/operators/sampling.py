"""Repeatable sampling, weighted splits and sharding.

Every random choice is a keyed hash of the row's key and a seed, so results do not
depend on partitioning or file layout, copies of a row always go together, and the
same seed gives the same rows on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_unit
from tessera.operators.ordering import global_row_number

CLICK_SPLIT = {"train": 0.8, "validation": 0.1, "test": 0.1}
CLICK_SPLIT_SEED = 42


def split_column(keys: Sequence, weights: dict[str, float], seed) -> Column:
    """Name of the split chosen for the key: u = h(seed, key) / 2^32 against cumulative weights."""
    keys = [k if isinstance(k, Column) else F.col(k) for k in keys]
    total = float(sum(weights.values()))
    u = keyed_unit(seed, *keys)
    names = list(weights)
    expr = None
    cum = 0.0
    for name in names[:-1]:
        cum += weights[name] / total
        expr = (F.when(u < F.lit(cum), F.lit(name)) if expr is None
                else expr.when(u < F.lit(cum), F.lit(name)))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def keyed_sample(df: DataFrame, keys: Sequence, fraction: float, seed) -> DataFrame:
    """Bernoulli sample by key, without replacement. At fraction 1 the input is returned."""
    if fraction >= 1.0:
        return df
    keys = [k if isinstance(k, Column) else F.col(k) for k in keys]
    return df.where(keyed_unit(seed, *keys) < F.lit(float(fraction)))


def nested_split(df: DataFrame, keys: Sequence[str], first: float = 0.8, second: float = 0.75, seed=11,
                 names=("train", "validation", "test")) -> DataFrame:
    """Add ``split``: ``first`` of the rows, of which ``second`` train and the rest validate; what is left tests.

    Rows are ranked by a keyed hash and cut at exact places, so the shares (60/20/20 by default)
    hold at any size. Copies of a row stand together; at most one group of them lies across each cut.
    """
    keyed = df.withColumn("_u", keyed_unit(seed, *[F.col(k) for k in keys]))
    total = keyed.agg(F.count("*").alias("_n"))
    place = F.col("_place") / F.col("_n")
    return (global_row_number(keyed, ["_u", *keys], "_place").crossJoin(F.broadcast(total))  # one-row table
            .withColumn("split", F.when(place < first * second, names[0]).when(place < first, names[1]).otherwise(names[2]))
            .drop("_u", "_n", "_place"))


def ordered_shards(df: DataFrame, order_cols: Sequence, size: int, name: str = "shard") -> DataFrame:
    """Shard = floor(position / size) for the 0-based position in ``order_cols`` order."""
    numbered = global_row_number(df, order_cols, "_pos")
    return numbered.withColumn(name, F.floor(F.col("_pos") / F.lit(size)).cast("int")).drop("_pos")


def shuffled_shards(df: DataFrame, keys: Sequence[str], n_shards: int, seed) -> DataFrame:
    """Shuffle rows by a keyed hash, then cut ``n_shards`` shards of ceil(n / n_shards) rows; ``position`` is the shuffled place."""
    keyed = df.withColumn("_u", keyed_unit(seed, *[F.col(k) for k in keys]))
    numbered = global_row_number(keyed, ["_u", *keys], "position")
    n = numbered.agg(F.count(F.lit(1)).alias("_n"))
    per = F.ceil(F.col("_n") / F.lit(n_shards))
    return (numbered.crossJoin(F.broadcast(n))  # one-row table
            .withColumn("shard", F.floor(F.col("position") / F.greatest(per, F.lit(1))).cast("int"))
            .drop("_u", "_n"))
