"""Incremental ingestion of rating files into the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import read_stored
from tessera.sources.ratings import flatten_ratings, latest_per_pair

LINES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                             T.StructField("line_no", T.LongType()),
                             T.StructField("line", T.StringType())])


def run_rating_ingest(spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Merge arriving rating lines (each landing file holds whole rating files) into the
    ratings table as an upsert on (user, item): later date wins, then higher rating.

    The table is versioned by micro-batch (``version=<batch id>``): a batch reads the
    newest earlier version, merges its parsed ratings and writes its own version,
    overwriting it on replay. Bad lines go to ``quarantine/batch=<id>``.
    """
    stream = (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        ratings, bad = flatten_ratings(batch)
        bad.write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch={batch_id}")
        stored, prev = read_stored(s, f"{table_dir}/ratings"), None
        if stored is not None:
            stored = stored.where(F.col("version") < batch_id)
            prev = stored.agg(F.max("version")).first()[0]
        merged_in = ratings
        if prev is not None:
            current = stored.where(F.col("version") == prev).drop("version")
            merged_in = current.unionByName(ratings)
        merged = latest_per_pair(merged_in).select("user_id", "item_id", "rating", "rated_on")
        merged.write.mode("overwrite").parquet(f"{table_dir}/ratings/version={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    stored = spark.read.parquet(f"{table_dir}/ratings")
    last = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == last).drop("version")
