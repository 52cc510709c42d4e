"""A training mix whose sources stand in target proportions, drawn in blocks of fixed length.

Each source is packed into blocks of equal word count. A source's target decides how many
slots of the mix it fills; its slots fall on output shards by equal chances, so the counts
that a shard gets are multinomial. A pseudorandom permutation for each source and pass
says which block a slot holds, and blocks and documents meet by index: no shuffled copy of the
corpus is sorted anywhere, and a source that holds a third of it is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_folder

WEIGHTS = (5, 2, 1)
SHARE_OF_CORPUS = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 1024
OUTPUT_SHARDS = 256
PACKING_BUCKETS = 4096

WORD = r"[^\x20\x09-\x0D]+"

#: Multipliers of the index permutations: primes, so that one at least shares no factor with any block count below 2^32.
_PRIMES = (1_000_000_007, 1_000_000_009, 1_000_000_021, 1_000_000_033, 1_000_000_087)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE_OF_CORPUS,
                   most: float = MOST_PASSES) -> DataFrame:
    """``source, source_size, target`` for ``sizes`` (``source, source_size``, one row for each source).

    Sources in code point order, null last, weigh ``weights`` in turn and split ``share`` of
    all words by weight. A target stops at ``most`` times its source; what is over goes to the
    others by weight. That leaves one rate per weight unit for all that do not stop, found by
    adding up sources in the order in which they stop: the rate left by the sources before
    grows until the last one that has to stop, and falls after it.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    stops = Window.orderBy("stop", "n").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    return (sizes.withColumn("n", F.row_number().over(order) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int")))
            .withColumn("stop", most * F.col("source_size") / F.col("weight"))
            .withColumn("rate", (share * F.sum("source_size").over(every) - F.coalesce(most * F.sum("source_size").over(stops), F.lit(0)))
                        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(stops), F.lit(0))))
            .withColumn("rate", F.max("rate").over(every))
            .select("source", "source_size", F.coalesce(F.least(F.col("rate") * F.col("weight"), most * F.col("source_size")),
                                                        most * F.col("source_size")).cast("double").alias("target")))


def _permuted(index: Column, count: Column, *key: Column) -> Column:
    """A pseudorandom permutation of ``0 .. count - 1``, another one for each key."""
    usable = F.filter(F.array(*(F.lit(p).cast("long") for p in _PRIMES)), lambda p: count % p != 0)
    factor = F.element_at(usable, (F.pmod(F.xxhash64(*key, F.lit(1)), F.size(usable)) + 1).cast("int"))
    return (index * factor + F.pmod(F.xxhash64(*key, F.lit(2)), count)) % count


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS) -> tuple[DataFrame, DataFrame]:
    """Mix all documents to the targets of their sources.

    Returns two tables. The first has every row of ``docs``: ``doc_id, source, size`` (words),
    ``source_size, target`` and ``taken``, the words that the mix takes, repeats counted. The
    second is the mix itself: ``shard, source, pass, block`` and in it ``doc_id, first_word,
    last_word`` (word numbers in the document, the last excluded). Null and blank texts have
    no words and are never taken; a null source is a source. Repeated rows are packed
    separately. A rerun gives the same result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "source_mix")
    bucket = F.pmod(F.xxhash64("doc_id", "size"), F.lit(PACKING_BUCKETS).cast("long"))
    (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                 F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
     .withColumn("bucket", bucket).write.parquet(f"{folder}/sizes"))
    sizes = spark.read.parquet(f"{folder}/sizes")
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                            F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.withColumn("at", F.coalesce(F.sum("size").over(inside), F.lit(0)))
     .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
     .select("doc_id", "source", "size", (F.col("before") + F.col("at")).alias("at")).write.parquet(f"{folder}/packed"))
    packed = spark.read.parquet(f"{folder}/packed")
    targets.write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    # A source's slots in order: passes over its full blocks in permuted order, each pass closed by the rest that fills no block.
    words, full = F.col("source_size"), F.floor(F.col("source_size") / block_words)
    wanted = F.round("target").cast("long")
    passes = (targets.where("target >= 0.5")
              .select("source", "source_size", wanted.alias("wanted"), F.explode(F.sequence(F.lit(0), F.floor((wanted - 1) / words))).alias("pass"))
              .withColumn("left", F.least(F.col("wanted") - F.col("pass") * words, words)))
    ranges = passes.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("left") - 1) / block_words / 1024))))
    slots = (ranges.repartition("source", "pass", "part")
             .withColumn("i", F.explode(F.sequence(F.col("part") * 1024, F.least(F.col("part") * 1024 + 1023, F.floor((F.col("left") - 1) / block_words)))))
             .select("source", "pass", F.when(F.col("i") < full, _permuted(F.col("i"), F.greatest(full, F.lit(1)), F.col("source"), F.col("pass")))
                     .otherwise(full).alias("block"),
                     F.least(F.lit(block_words), F.col("left") - F.col("i") * block_words).alias("length"),
                     F.pmod(F.xxhash64("source", "pass", "i", F.lit(3)), F.lit(shards).cast("long")).cast("int").alias("shard")))
    first, last = F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)
    pieces = packed.where("size > 0").withColumn("b", F.explode(F.sequence(first, last))).withColumnRenamed("source", "s")
    begin = F.col("block") * block_words
    (slots.join(pieces, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
     .select("shard", "source", "pass", "block", "doc_id", "at", (F.greatest("at", begin) - F.col("at")).alias("first_word"),
             (F.least(F.col("at") + F.col("size"), begin + F.col("length")) - F.col("at")).alias("last_word"))
     .where("last_word > first_word").write.parquet(f"{folder}/mix"))
    mix = spark.read.parquet(f"{folder}/mix")
    taken = mix.groupBy(F.col("source").alias("s"), F.col("at").alias("a")).agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    whole = (packed.join(taken, F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("a")) & (F.col("size") > 0), "left")
             .join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")))
             .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
    return whole, mix.drop("at")
