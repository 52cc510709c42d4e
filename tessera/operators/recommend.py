"""Matrix factorisation and top-N recommendation.

Candidates for a requested user are popular catalogue items the user has not
rated. The requested user list is bounded by the caller; candidate pairs are built
by expanding each popular item with that list (never users x all items), rated pairs
are removed with an anti join, and the top N per user is a window rank whose limit
Spark applies per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import built_weight


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                          F.avg("rating").alias("mean_rating"))


def most_active_users(ratings: DataFrame, k: int) -> list[int]:
    """The ``k`` users with most ratings, ties to the smaller id (a bounded list)."""
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return [r["user_id"] for r in counts.orderBy(F.col("n").desc(), "user_id").limit(k).collect()]


def unrated_candidates(ratings: DataFrame, catalogue: DataFrame, users: Sequence[int],
                       threshold: int) -> DataFrame:
    """``user_id, item_id, n_ratings``: catalogue items with at least ``threshold`` ratings
    that the user has not rated."""
    wanted = ratings.sparkSession.createDataFrame([(int(u),) for u in users], "user_id int")
    stats = item_rating_stats(ratings).where(F.col("n_ratings") >= threshold)
    popular = stats.join(catalogue.select("item_id"), "item_id", "left_semi")
    items = popular.agg(F.collect_list(F.struct("item_id", "n_ratings")).alias("items"))  # one row, as long as the catalogue
    pairs = wanted.crossJoin(F.broadcast(items)).select("user_id", F.inline("items"))
    rated = ratings.join(wanted, "user_id", "left_semi").select("user_id", "item_id")
    return pairs.join(rated, ["user_id", "item_id"], "left_anti").select("user_id", "item_id", "n_ratings")


def top_n(scored: DataFrame, n: int, catalogue: DataFrame) -> DataFrame:
    """Rank 1..n per user by ``predicted`` descending, then item_id; add the title."""
    w = Window.partitionBy("user_id").orderBy(F.col("predicted").desc(), F.col("item_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.join(catalogue.select("item_id", "title"), "item_id").select(
        "user_id", F.col("rank").cast("int"), "item_id", "title", "predicted", "n_ratings")


def fit_als(ratings: DataFrame, rank: int = 10, iterations: int = 10, reg: float = 0.09,
            seed: int = 10, user: str = "user_id", item: str = "item_id",
            checkpoint_interval: int = 5) -> ALSModel:
    """Explicit-feedback ALS. With a checkpoint folder configured, the factor lineage is
    checkpointed every ``checkpoint_interval`` iterations so long fits survive lost work."""
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol=user, itemCol=item,
              ratingCol="rating", coldStartStrategy="nan", checkpointInterval=checkpoint_interval)
    return als.fit(ratings)


def predict_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` (NULL when the user or item has no factors)."""
    out = model.transform(pairs)
    return out.withColumn("predicted", F.when(~F.isnan("prediction"), F.col("prediction"))).drop("prediction")


def built_factors(tag: str, key: Column, rank: int = 10) -> Column:
    """Deterministic factor vector: component k is (h(tag, key, k) mod 2001 - 1000) / 1000."""
    return F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), lambda k: built_weight(tag, key, k))


def built_dot(user: Column, item: Column, rank: int = 10) -> Column:
    """Dot product of the built user and item factors, summed in component order."""
    prods = F.zip_with(built_factors("u", user, rank), built_factors("i", item, rank), lambda a, b: a * b)
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)
