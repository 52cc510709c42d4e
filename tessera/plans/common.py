"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_folder


def materialize(spark: SparkSession, df: DataFrame, job: str, name: str = "result") -> DataFrame:
    """Write a job's (small) result table to its run folder and return it read back.

    Model jobs cache their training data; writing the result first lets them
    release the caches while the returned DataFrame stays valid and cheap.
    """
    path = f"{run_folder(spark, job)}/{name}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def write_single_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """A small report as one headed CSV file."""
    df.coalesce(1).write.mode("error").option("header", header).csv(path)
