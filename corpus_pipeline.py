"""From raw documents to training tokens, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_unit
from tessera.llm import bpe, chunk_recipes, language_id, near_duplicates, source_mix
from tessera.llm.queries import documents, tokenizer_file
from tessera.operators.joins import join_by_frequent_keys
from tessera.session import run_folder


def rows_of(docs: DataFrame) -> DataFrame:
    """``doc_id, text, source`` and, untouched in one struct, the whole input row, whose other columns may have any name."""
    return docs.select("doc_id", "text", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told or clearly isn't the labelled one, and fill in missing languages."""
    model = language_id.train(docs)
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # names that can't clash with those of the predictions
    text, lang = (plain.columns[docs.columns.index(c)] for c in ("text", "lang"))
    found = language_id.identify(plain, model, keep=tuple(plain.columns), label=lang, text=text)
    if model.languages:
        found = found.where("accepted")
    return found.withColumn(lang, F.coalesce(lang, "lang_pred")).select(*plain.columns).toDF(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, that with the largest ``doc_id``."""
    stay = (chunk_recipes.exact_duplicates(docs).where("kept")
            .select(F.col("doc_id").alias("stay_id"), F.col("text_sha256").alias("stay_text")).distinct())
    again = Window.partitionBy("stay_id", "stay_text").orderBy("stay_id", "stay_text")
    return (rows_of(docs).withColumn("own_text", F.sha2(chunk_recipes.normalized(F.col("text")), 256))
            .join(stay, F.col("doc_id").eqNullSafe(F.col("stay_id")) & (F.col("own_text") == F.col("stay_text")))
            .withColumn("copy", F.row_number().over(again)).where("copy = 1").select("row.*"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest ``doc_id``.

    Where an id has several texts, all but one of them go by a hash of id and text, so that each is judged by itself.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    repeated = texts.groupBy("doc_id").agg(F.min("key").alias("own"), F.max("key").alias("last")).where("own < last").select("doc_id", "own")
    named = texts.join(repeated, "doc_id", "left").withColumn("name", F.expr("if(key <> own, key, doc_id)"))
    groups = near_duplicates.near_duplicate_groups(named.select(F.col("name").alias("doc_id"), "text"))
    members = (named.select("doc_id", "key", "name").distinct()
               .join(groups.select(F.col("doc_id").alias("name"), "component_id").distinct(), "name").checkpoint())
    several = (members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("stay"), F.count("*").alias("members"))
               .where("members > 1").checkpoint())
    drop = join_by_frequent_keys(members, several, ["component_id"], "members").where("key <> stay.key").select("key")
    return rows_of(docs).withColumn("key", F.xxhash64("doc_id", "text")).join(drop, "key", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources stand in their target proportions.

    A document appears as often as the mix takes its words on average. What is over whole copies is the chance of one more,
    drawn from a hash of the row, so that sources with long documents meet their targets too. Texts without words are left out.
    """
    taken, _ = source_mix.mix_sources(docs)
    rates = (taken.where("size > 0").groupBy(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"))
             .agg((F.sum("taken") / F.sum("size")).alias("rate")))
    draw = keyed_unit("mixed_sources", F.col("doc_id"), F.xxhash64("source", "text"))
    times = F.floor("rate") + F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return (rows_of(docs).where(F.col("text").rlike(source_mix.WORD))
            .join(rates, F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_source")))
            .withColumn("times", times).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; ``ids`` are little-endian unsigned 32-bit integers."""
    return bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"), ("n_tokens", "ids", "ids_sha256", "decoded_sha256"))


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_documents", distinct_documents),
    ("mixed_sources", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's table is kept in the run's folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
