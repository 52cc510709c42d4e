"""Shards of near equal bytes through a fixed number of virtual slots.

A record's id decides its slot and never changes it. A small table maps slots to shards; each
edit of it is a new version. Rebalancing moves only slots that do not fit their shard, so most
records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import bind
from tessera.session import run_folder

SLOTS = 8192
RECORD_OVERHEAD = 16


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a slot map: ``version, virtual_slot, shard``, dealt in turn."""
    slot = F.col("id").alias("virtual_slot")
    return spark.range(slots).select(F.lit(1).alias("version"), slot, (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map`` for the bytes that each slot holds now.

    Slots are taken from the largest to the smallest. One stays in its shard while the
    shard is under an equal share with it, and else goes to the shard with the fewest bytes. The
    work is one fold over the fixed number of slots, whatever the number of records.
    ``shards`` may exceed the number in the map: new shards begin empty.
    """
    sized = slot_map.join(slot_bytes, "virtual_slot", "left").select(
        F.struct((-F.coalesce("bytes", F.lit(0))).alias("minus_bytes"), "virtual_slot", "shard").alias("s"), "version")
    one = sized.agg(F.array_sort(F.collect_list("s")).alias("slots"), F.max("version").alias("version"),
                    (-F.sum("s.minus_bytes") / shards).alias("share"))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("load"), F.expr("cast(array() as array<int>)").alias("to"))

    def place(state, s):
        load, size = state["load"], -s["minus_bytes"]
        fits = (s["shard"] < shards) & (F.get(load, s["shard"]) + size <= F.col("share"))
        to = F.when(fits, s["shard"]).otherwise(F.array_position(load, F.array_min(load)).cast("int") - 1)
        return bind(to, lambda to: F.struct(
            F.transform(load, lambda x, i: x + F.when(i == to, size).otherwise(0)).alias("load"),
            F.concat(state["to"], F.array(to)).alias("to")))

    return (one.select((F.col("version") + 1).alias("version"), "slots", F.aggregate("slots", start, place)["to"].alias("to"))
            .select("version", F.explode(F.arrays_zip("slots", "to")).alias("x"))
            .select("version", F.col("x.slots.virtual_slot").alias("virtual_slot"), F.col("x.to").alias("shard")))


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Deal documents to ``shards`` shards of near equal size.

    A record's size is its UTF-8 bytes plus 16 for what stands around it; a null text has no bytes.
    Returns for every row ``doc_id, size, text_crc32, law`` (``bytes``), ``shard`` (from 0),
    ``slot`` (its place in the shard, without gaps from 0), ``grown_shard`` (null: under this law
    another shard count may move any record), ``virtual_slot`` and ``version`` of the map
    used. Both versions of the map are kept in the run's folder. Rows without ``doc_id`` are
    dealt by their text. A record larger than an equal share makes its shard larger.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "slot_shards")
    text = F.coalesce("text", F.lit(""))
    (docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(RECORD_OVERHEAD).cast("long")).alias("size"),
                 F.crc32(text.cast("binary")).alias("text_crc32"))
     .withColumn("virtual_slot", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_crc32")), F.lit(SLOTS).cast("long")))
     .write.parquet(f"{folder}/records"))
    records = spark.read.parquet(f"{folder}/records")
    slots = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    first_map(spark, shards).write.partitionBy("version").parquet(f"{folder}/slot_map")
    rebalance(first_map(spark, shards), slots, shards).write.mode("append").partitionBy("version").parquet(f"{folder}/slot_map")
    newest = spark.read.parquet(f"{folder}/slot_map").where("version = 2")
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = newest.join(slots, "virtual_slot").select(
        "version", "virtual_slot", "shard", F.coalesce(F.sum("records").over(in_shard), F.lit(0)).alias("before"))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("place", F.row_number().over(in_slot) - 1)
            .join(F.broadcast(placed), "virtual_slot")  # at most SLOTS rows
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("before") + F.col("place")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version"))
