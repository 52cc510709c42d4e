"""Jobs over logged losses of multiclass training runs (method, passes, learning rate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table, run_folder

LOSS = "loss_runs"


def _rounded(df: DataFrame, decimals: int = 4) -> DataFrame:
    """learning_rate and average_loss rounded half to even."""
    return df.withColumn("learning_rate", F.bround("learning_rate", decimals)).withColumn(
        "average_loss", F.bround("average_loss", decimals))


def loss_runs_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded loss log with a train/test split name; written to one folder per split."""
    r = _rounded(read_table(spark, data_dir, LOSS))
    out = r.select("method", "passes", "learning_rate", "average_loss",
                   F.when(F.col("is_train") == 1, "train").when(F.col("is_train") == 0, "test").alias("split"))
    path = f"{run_folder(spark, 'loss_runs_rounded')}/runs"
    out.write.partitionBy("split").parquet(path)
    return out


def loss_runs_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method, every test run whose rounded loss equals the method's lowest."""
    r = _rounded(read_table(spark, data_dir, LOSS)).where(
        (F.col("is_train") == 0) & F.col("average_loss").isNotNull())
    lowest = r.groupBy("method").agg(F.min("average_loss").alias("average_loss"))
    return r.join(lowest, ["method", "average_loss"]).select("method", "passes", "learning_rate", "average_loss")


def loss_runs_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest loss per (method, train/test, passes, learning rate); the pivot of passes by
    learning rate is written per method and train/test."""
    r = read_table(spark, data_dir, LOSS)
    long = r.groupBy("method", "is_train", "passes", "learning_rate").agg(
        F.min("average_loss").alias("min_loss"), F.count(F.lit(1)).alias("n_runs"))
    base = run_folder(spark, "loss_runs_grid")
    long.write.parquet(f"{base}/long")
    long = spark.read.parquet(f"{base}/long")
    rates = sorted(r2["learning_rate"] for r2 in long.select("learning_rate").distinct().collect())
    pivot = long.groupBy("method", "is_train", "passes").pivot("learning_rate", rates).agg(F.first("min_loss"))
    pivot.write.partitionBy("method", "is_train").option("header", True).csv(f"{base}/pivot")
    return long
