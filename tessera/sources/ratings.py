"""Rating inputs: item-block rating files, probe files and the title catalogue.

Rating and probe files are read as (file_path, line_no, line). An ``N:`` header
owns the lines below it in its file; the header is carried down by line number even
when a file's lines are spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.lines import with_block_item

RATING_PATTERN = r"^(\d+),([1-5]),(\d{4}-\d{2}-\d{2})$"
USER_PATTERN = r"^\d+$"
TITLE_PATTERN = r"(?s)^([^,]*),([^,]*),(.*)$"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty, non-header line with its item and either a parsed rating or a
    ``reason`` it is bad: ``file_path, line_no, line, item_id, user_id, rating, rated_on, reason``."""
    blocks = with_block_item(lines).where(~F.col("is_header"))
    ok = F.col("text").rlike(RATING_PATTERN)
    user = F.when(ok, F.regexp_extract("text", RATING_PATTERN, 1).try_cast("int"))
    rating = F.when(ok, F.regexp_extract("text", RATING_PATTERN, 2).cast("double"))
    date = F.when(ok, F.regexp_extract("text", RATING_PATTERN, 3).try_cast("date"))
    parsed = blocks.select("file_path", "line_no", F.col("text").alias("line"), "item_id",
                           user.alias("user_id"), rating.alias("rating"), date.alias("rated_on"))
    reason = (F.when(F.col("item_id").isNull(), F.lit("no header"))
              .when(~F.col("line").rlike(RATING_PATTERN), F.lit("malformed"))
              .when(F.col("user_id").isNull() | (F.col("user_id") <= 0), F.lit("bad user"))
              .when(F.col("rated_on").isNull(), F.lit("bad date")))
    return parsed.withColumn("reason", reason)


def latest_per_pair(ratings: DataFrame, user: str = "user_id", item: str = "item_id",
                    time_col: str = "rated_on", value: str = "rating") -> DataFrame:
    """One row per (user, item): the latest ``time_col``, then the higher ``value``."""
    best = F.max(F.struct(F.col(time_col).alias("t"), F.col(value).alias("v")))
    return ratings.groupBy(user, item).agg(best.alias("_b")).select(
        user, item, F.col("_b.v").alias(value), F.col("_b.t").alias(time_col))


def flatten_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ratings ``user_id, item_id, rating, rated_on``, quarantine ``file_path, line_no, line, reason``)."""
    parsed = parse_rating_lines(lines)
    good = parsed.where(F.col("reason").isNull())
    ratings = latest_per_pair(good).select("user_id", "item_id", "rating", "rated_on")
    bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return ratings, bad


def parse_probe_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line, headers included: ``file_path, line_no, line, is_header, item_id, user_id, reason``.

    ``reason`` says why a line below a header is no user id; it is NULL for good lines and headers.
    """
    user = F.when(~F.col("is_header") & F.col("text").rlike(USER_PATTERN), F.col("text").try_cast("int"))
    parsed = with_block_item(lines).select("file_path", "line_no", F.col("text").alias("line"), "is_header", "item_id",
                                           user.alias("user_id"))
    reason = (F.when(F.col("is_header"), F.lit(None).cast("string"))
              .when(F.col("item_id").isNull(), F.lit("no header"))
              .when(F.col("user_id").isNull() | (F.col("user_id") <= 0), F.lit("malformed")))
    return parsed.withColumn("reason", reason)


def flatten_probe(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct ``item_id, user_id`` probe pairs, quarantine of unparseable lines)."""
    parsed = parse_probe_lines(lines).where(~F.col("is_header"))
    pairs = parsed.where(F.col("reason").isNull()).select("item_id", "user_id").distinct()
    bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return pairs, bad


def parse_titles(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue ``item_id, year, title``, quarantine ``line_no, line, reason``).

    Lines split at their first two commas; the title keeps everything after them.
    """
    m = F.col("line").rlike(TITLE_PATTERN)
    item = F.when(m, F.regexp_extract("line", TITLE_PATTERN, 1).try_cast("int"))
    year_text = F.regexp_extract("line", TITLE_PATTERN, 2)
    year = F.when(m & (year_text != "NULL"), year_text.try_cast("int"))
    title = F.when(m, F.regexp_extract("line", TITLE_PATTERN, 3))
    parsed = lines.select("line_no", "line", item.alias("item_id"), year.alias("year"), title.alias("title"))
    reason = (F.when(~F.col("line").rlike(TITLE_PATTERN), F.lit("fewer than two commas"))
              .when(F.col("item_id").isNull(), F.lit("bad id")))
    parsed = parsed.withColumn("reason", reason)
    return (parsed.where(F.col("reason").isNull()).select("item_id", "year", "title"),
            parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"))


def read_merged_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, item_id, rating`` of text lines 'item, user,rating,...'; further fields are ignored.

    A line without these three numbers fails the job, since a dropped rating would go unseen.
    """
    lines = spark.read.text(path)
    fields = F.transform(F.split("value", ","), lambda field: F.trim(field))

    def number(place: int, kind: str) -> Column:
        return F.coalesce(F.get(fields, F.lit(place)).try_cast(kind),
                          F.raise_error(F.concat(F.lit("not a merged rating line: "), F.col("value"))).cast(kind))

    return lines.select(number(1, "int").alias("user_id"), number(0, "int").alias("item_id"),
                        number(2, "double").alias("rating"))
