"""Exact duplicates through recipes of content-defined chunks.

A text is cut where its content says so: at a blank after a full stop, a line end or one of
a few word endings, within size limits. Equal texts are thus cut alike, and passages that texts share
give equal chunks. Each distinct chunk gets an identifier once; grouping on the chunk
text itself verifies that an identifier stands for one text. From then on documents are ordered
lists of identifiers: grouping and joining move these, never the long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import run_folder

#: 1,024 characters at least, 8,192 at most, else up to the first place that looks like a border.
CHUNK = r"(?s).{1024,8191}?[.\n]\s|.{1,8192}"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """Null as empty, A-Z in lower case, all else as it is."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def chunks(text: Column) -> Column:
    """The chunks of a normalized text in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of texts that are equal after lower-casing A-Z; null counts as empty.

    Returns for every row ``doc_id``; ``keep_id``, the largest ``doc_id`` with that text;
    ``group_size``, the rows with it; ``kept``, whether this row's document stays; and
    ``text_sha256`` of the normalized text. Rows that repeat a ``doc_id`` with the same text are one
    document and share its fate. Rows without ``doc_id`` count, and stay only if no row of
    the group has one. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact_duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), normalized(F.col("text")).alias("text"))
    # Two of n distinct chunks share 64 bits with a chance of n * n / 2^65, so this list has a handful of ids at 100 TB.
    shared = (texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
              .groupBy(F.xxhash64("chunk").alias("id")).count().where("count > 1").select("id").collect())
    shared = F.array(*(F.lit(r.id) for r in shared)).cast("array<bigint>")

    def identifier(chunk: Column) -> Column:
        """64 bits where they stand for one text in the corpus; where they don't, the text as well."""
        return F.struct(F.xxhash64(chunk).alias("id"), F.when(F.array_contains(shared, F.xxhash64(chunk)), chunk).alias("text"))

    (texts.select("doc_id", F.transform(chunks(F.col("text")), identifier).alias("recipe"), F.sha2("text", 256).alias("text_sha256"))
     .write.parquet(f"{folder}/recipes"))
    recipes = spark.read.parquet(f"{folder}/recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
