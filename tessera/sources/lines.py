"""Text files kept as lines: (file_path, line_no, line).

Block files (rating and probe files) have ``N:`` header lines that own the lines
below them; the item of each line is carried down in line order per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import fill_down

HEADER_PATTERN = r"^(-?\d+):$"


def clean_line(line: Column) -> Column:
    """One trailing carriage return and surrounding blanks removed."""
    return F.trim(F.regexp_replace(line, "\r$", ""))


def with_block_item(lines: DataFrame) -> DataFrame:
    """Add ``text`` (cleaned line, empty lines dropped), ``is_header`` and ``item_id``.

    ``item_id`` is the id of the nearest header at or above the line in its file,
    NULL before the first header and under one whose number is no item id.
    """
    text = lines.select("file_path", "line_no", clean_line(F.col("line")).alias("text")).where(
        F.col("text") != ""
    )
    header_id = F.when(F.col("text").rlike(HEADER_PATTERN), F.regexp_extract("text", HEADER_PATTERN, 1))
    marked = text.withColumn("is_header", F.col("text").rlike(HEADER_PATTERN)).withColumn(
        "_header_item", header_id
    )
    filled = fill_down(marked, "file_path", "line_no", "_header_item", "item_id")
    return filled.drop("_header_item").withColumn("item_id", F.col("item_id").try_cast("int"))


def read_bracketed_rows(spark: SparkSession, path: str) -> DataFrame:
    """``label, features`` of text lines like '[1, 5, 0, -1]': the first integer is the label.

    Lists may have any length and blanks anywhere; anything but integers fails the job.
    """
    numbers = F.split(F.regexp_replace("value", r"[\[\]\s]", ""), ",").cast("array<int>")
    return (spark.read.text(path).select(numbers.alias("row"))
            .select(F.get("row", F.lit(0)).alias("label"), F.slice("row", F.lit(2), F.size("row")).alias("features")))
