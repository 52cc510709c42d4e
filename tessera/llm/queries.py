"""One job for each operator over the whole table that it is for: ``documents``, ``embeddings`` or ``pages``.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, chunk_recipes, collocations, hard_negatives, language_id, licenses, near_duplicates, quality_outliers,
                         slot_shards, source_mix, token_counts, token_files, warc)
from tessera.session import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, by source weights 5, 2, 1."""
    taken, _ = source_mix.mix_sources(documents(spark, data_dir))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and tags in each document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a third of the documents, chosen by a checksum of the id, is never learned from."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    return (language_id.identify(docs, model, keep=("doc_id", "held_out")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document, and whether it is kept."""
    return quality_outliers.judge_quality(documents(spark, data_dir))


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to seekable files and reads them back: place, length and checksum of each."""
    read = token_files.store_and_read(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return chunk_recipes.exact_duplicates(documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them."""
    return bpe.encode_and_decode(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), ("n_tokens", "ids_sha256", "decoded_sha256"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of near equal size."""
    return slot_shards.shard_by_bytes(documents(spark, data_dir), shards=40)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    counts = token_counts.count_tokens(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.collocations(documents(spark, data_dir))


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchors (every fiftieth vector), positives and hard negatives; the label of every seventh vector is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    embeddings = read_table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 50 == 0)


def web_archive_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads them back: size, digest and kind of each page's record."""
    return warc.archive_and_read(read_table(spark, data_dir, "pages")).drop("html")
