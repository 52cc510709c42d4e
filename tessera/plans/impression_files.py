"""Loads headed, quoted CSV files of ad impressions, setting broken lines aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage, run_folder

IMPRESSION_COLUMNS = ["id", "click", "hour", "c1", "banner_pos", "site_id", "site_domain", "site_category", "app_id", "app_domain",
                      "app_category", "device_id", "device_ip", "device_model", "device_type", "device_conn_type",
                      "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21"]
#: Quotes are doubled inside quoted values. Nothing between two commas is NULL and "" an empty text: a line break, which no line can hold, stands for NULL.
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\n", "emptyValue": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"}


def parse_impression_lines(lines: DataFrame) -> DataFrame:
    """Parse the CSV text in ``value``: the 24 columns as text, ``value``, and ``reason`` where a line is no impression.

    Headers, which concatenated files repeat anywhere, have the reason 'header'; lines with another number of fields 'fields';
    those whose click is neither 0, 1 nor missing 'click'.
    """
    schema = ", ".join(f"`{c}` string" for c in [*IMPRESSION_COLUMNS, "broken"])
    parsed = lines.select("value", F.from_csv("value", schema, CSV_OPTIONS).alias("row")).select("value", "row.*")
    reason = (F.when(F.col("broken").isNotNull() | (F.trim("value") == ""), "fields")
              .when(F.col("click") == "click", "header")
              .when(~F.col("click").isin("0", "1"), "click"))
    return parsed.select(*IMPRESSION_COLUMNS, "value", reason.alias("reason"))


def ingest_impression_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the CSV files of a folder: the clean rows are written as a table and returned, with ``click`` as a number.

    Broken lines are written with their text and reason to the folder ``quarantine`` beside that table.
    """
    base = run_folder(spark, "impression_files")
    parsed = cut_lineage(parse_impression_lines(spark.read.text(path)))
    parsed.where(F.col("reason") != "header").select("value", "reason").write.parquet(f"{base}/quarantine")
    clean = parsed.where(F.col("reason").isNull()).select(*IMPRESSION_COLUMNS).withColumn("click", F.col("click").cast("int"))
    clean.write.parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/clean")
