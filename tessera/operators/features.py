"""Feature engineering for click rows: (field, value) pairs, one-hot dictionaries and
encodings, MD5 feature hashing, capped one-hot and scaled/folded encodings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tessera.functions.hexcodes import valid_hex_token
from tessera.operators.ordering import global_row_number
from tessera.session import cut_lineage
from tessera.sources.click import CAT_COLS, INT_COLS, N_FIELDS, feature_texts

DEFAULT_HASH_BUCKETS = 32768
#: One-hot encoding looks up the distinct values of so many rows at a time; a value's number among them fits two bytes.
ENCODED_BLOCK_ROWS = 65_536


# ---------------------------------------------------------------- pairs and dictionary

def feature_pairs(df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """One row per input row and field 0..38: ``field`` and its text ``value`` ('' if missing)."""
    return df.select(*keep, F.posexplode(feature_texts()).alias("field", "value"))


def onehot_dictionary(rows: DataFrame) -> DataFrame:
    """Number each distinct (field, value) of ``rows`` 0..n-1 by field, then value (binary order).

    The dictionary stays a distributed table; numbering uses range partitions.
    """
    distinct = feature_pairs(rows, keep=()).distinct()
    return global_row_number(distinct, ["field", "value"], "idx")


def _blocks_of_rows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of ``most`` rows; the last one may have fewer."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, most - n)
            held, n, batch = [*held, part], n + part.num_rows, batch.slice(part.num_rows)
            if n == most:
                yield pa.Table.from_batches(held).combine_chunks()
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def onehot_encode(rows: DataFrame, dictionary: DataFrame, strict: bool = False,
                  keep: Sequence[str] = ("label",)) -> DataFrame:
    """Sparse 0/1 encoding: ``row_id``, the columns of ``keep``, ``size, indices`` (ascending dictionary indices).

    Unseen (field, value) pairs are ignored, or with ``strict`` make the job fail with a message naming one of them.
    Rows are packed into blocks that list each of their values once. Only these lists meet the dictionary, which stays
    a distributed table, so what is joined grows with the distinct values of the blocks and no frequent value fills a task.
    """
    kept = ["row_id", *keep]
    types = {c: rows.schema[c].dataType.simpleString() for c in kept}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks_of_rows(batches, ENCODED_BLOCK_ROWS):
            texts = table.column("_texts").chunk(0).flatten()
            coded = [texts.take(pa.array(np.arange(i, len(texts), N_FIELDS))).dictionary_encode() for i in range(N_FIELDS)]
            codes = b"".join(c.indices.to_numpy().astype("u2").tobytes() for c in coded)
            whole = pa.array([0, table.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([codes], pa.binary()), pa.array([[c.dictionary.to_pylist() for c in coded]], pa.list_(pa.list_(pa.string()))),
                 *(pa.ListArray.from_arrays(whole, table.column(c).chunk(0)) for c in kept)], ["_codes", "_values", *kept])

    def encode(block: pa.Table, found: pa.Table) -> pa.Table:
        codes = np.frombuffer(block.column("_codes")[0].as_py(), "u2").reshape(N_FIELDS, -1)
        unseen = np.iinfo("i8").max
        known = np.full((N_FIELDS, int(codes.max()) + 1), unseen)
        known[found.column("field").to_numpy(), found.column("code").to_numpy()] = found.column("idx").to_numpy()
        indices = np.stack([own.take(code) for own, code in zip(known, codes)], axis=1)
        indices.sort(axis=1)
        seen = indices < unseen
        ends = pa.array(np.append(0, np.cumsum(seen.sum(axis=1))), pa.int32())
        return pa.table({**{c: block.column(c).combine_chunks().flatten() for c in kept},
                         "indices": pa.ListArray.from_arrays(ends, pa.array(indices[seen]))})

    lists = "".join(f", `{c}` array<{t}>" for c, t in types.items())
    blocks = cut_lineage(rows.select(*kept, feature_texts().alias("_texts"))
                         .mapInArrow(pack, f"_codes binary, _values array<array<string>>{lists}")
                         .withColumn("_block", F.monotonically_increasing_id()))
    listed = (blocks.select(F.col("_block").alias("of"), F.posexplode("_values").alias("field", "texts"))
              .select("of", "field", F.posexplode("texts").alias("code", "value")))
    idx = F.col("idx").cast("long")
    if strict:
        idx = F.coalesce(idx, F.raise_error(F.concat(F.lit("unseen feature: field "), F.col("field").cast("string"),
                                                     F.lit(" value '"), F.col("value"), F.lit("'"))).cast("long"))
    found = (listed.join(dictionary.select("field", "value", "idx"), ["field", "value"], "left" if strict else "inner")
             .select("of", "field", "code", idx.alias("idx")))
    encoded = blocks.drop("_values").groupBy("_block").cogroup(found.groupBy("of")).applyInArrow(
        encode, ", ".join([*(f"`{c}` {t}" for c, t in types.items()), "indices array<long>"]))
    size = dictionary.agg(F.count(F.lit(1)).alias("size"))
    return encoded.crossJoin(F.broadcast(size)).select("row_id", *keep, "size", "indices")  # one-row table


# ---------------------------------------------------------------- hashing

def _hashed_rows(texts: pa.ListArray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many buckets each row has, the rows' ascending buckets, and the number of distinct tokens in each.

    A token is a field's text followed by the field's number. Each is hashed once, however many rows hold it.
    """
    flat, numbers = texts.flatten(), {}
    tokens = np.empty((len(texts), N_FIELDS), "i8")
    for i in range(N_FIELDS):
        coded = flat.take(pa.array(np.arange(i, len(flat), N_FIELDS))).dictionary_encode()
        own = [numbers.setdefault(text + str(i).encode(), len(numbers)) for text in coded.dictionary.to_pylist()]
        tokens[:, i] = np.array(own, "i8")[coded.indices.to_numpy()]
    tokens.sort(axis=1)
    again = tokens[:, 1:] == tokens[:, :-1]
    tokens[:, 1:][again] = len(numbers)  # beyond the last bucket
    buckets = np.array([*(int.from_bytes(hashlib.md5(t).digest()) % n_buckets for t in numbers), n_buckets], "i8")[tokens]
    buckets.sort(axis=1)
    starts = np.ones(buckets.shape, bool)
    starts[:, 1:] = buckets[:, 1:] != buckets[:, :-1]
    at = np.flatnonzero(starts)
    found, counts = buckets.ravel()[at], np.diff(np.append(at, buckets.size))
    real = found < n_buckets
    return (starts & (buckets < n_buckets)).sum(axis=1), found[real], counts[real]


def hash_features(df: DataFrame, n_buckets: int = DEFAULT_HASH_BUCKETS,
                  keep: Sequence[str] = ("row_id", "label")) -> DataFrame:
    """Hash each row into ``n_buckets`` buckets: ascending distinct MD5 buckets (``indices``)
    and the number of the row's distinct tokens in each (``values``). Map-only, no shuffle."""
    if not 0 < n_buckets <= 2**31:
        raise ValueError("bucket count must be in 1..2^31")
    rows = df.select(*keep, feature_texts().cast("array<binary>").alias("_texts"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, indices, values = _hashed_rows(batch.column("_texts"), n_buckets)
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.ListArray.from_arrays(ends, pa.array(indices, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(values, pa.float64()))], [*keep, "indices", "values"])

    return rows.mapInArrow(hashed, StructType([*(f for f in rows.schema.fields if f.name != "_texts"),
                                               StructField("indices", ArrayType(IntegerType())), StructField("values", ArrayType(DoubleType()))]))


# ---------------------------------------------------------------- capped one-hot

def capped_width(n_values: Column) -> Column:
    """One-hot width for a column with ``n_values`` distinct values: itself up to 10,
    12 up to 99, 16 up to 999, else 0 (the column is dropped)."""
    return (
        F.when(n_values <= 10, n_values)
        .when(n_values <= 99, F.lit(12))
        .when(n_values <= 999, F.lit(16))
        .otherwise(F.lit(0))
    )


def capped_onehot_slots(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per kept column and train value: ``column, value, slot, width``.

    Widths come from the train cardinality. Only columns with fewer than 1,000 values
    are kept, so each per-column window holds under 1,000 rows and the whole slot
    table under 1,000 rows per column.
    """
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                            for c in columns])).alias("kv")
    ).select("kv.column", "kv.value").where(F.col("value").isNotNull()).distinct()
    counts = long.groupBy("column").agg(F.count(F.lit(1)).alias("n_values"))
    kept = counts.withColumn("width", capped_width(F.col("n_values"))).where(F.col("width") > 0)
    ranked = long.join(F.broadcast(kept), "column").withColumn(
        "pos", F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1
    )
    per_slot = F.ceil(F.col("n_values") / F.col("width"))
    return ranked.select(
        "column", "value", F.floor(F.col("pos") / per_slot).cast("int").alias("slot"),
        F.col("width").cast("int").alias("width"),
    )


def _indicator_block(width: int, slot: Column) -> Column:
    """``width`` 0/1 entries with a 1 at ``slot`` (all 0 when slot is NULL)."""
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda i: F.when(i == slot, F.lit(1)).otherwise(F.lit(0)))


def apply_capped_onehot(rows: DataFrame, slots: DataFrame, widths: dict[str, int],
                        label: Column) -> DataFrame:
    """Add ``features``: label, then a 0/1 block per kept column (all 0 for unseen values).

    ``widths`` maps kept columns, in order, to their width; the slot table is bounded
    (under 1,000 rows per column) and joined by broadcast, one column at a time.
    """
    out = rows
    blocks = []
    for c, width in widths.items():
        lookup = slots.where(F.col("column") == c).select(
            F.col("value").alias(c), F.col("slot").alias(f"_slot_{c}"))
        out = out.join(F.broadcast(lookup), c, "left")
        blocks.append(_indicator_block(width, F.col(f"_slot_{c}")))
    features = F.concat(F.array(label.cast("int")), *blocks) if blocks else F.array(label.cast("int"))
    return out.withColumn("features", features).drop(*[f"_slot_{c}" for c in widths])


# ---------------------------------------------------------------- scaled and folded

# Widths of the 26 categorical columns (file columns 14..39) used to place each
# column's folded hash range; from the click-log LibSVM preprocessing convention.
FOLD_WIDTHS = [500000, 16000, 13000, 7000, 20000, 5, 7000, 1500, 50, 300000, 60000, 50000, 10,
               2300, 7000, 60, 5, 1000, 20, 400000, 160000, 400000, 50000, 10000, 100, 50]
FOLD_MODULUS = 262145
BIAS_INDEX = 262146


def fold_offsets() -> list[int]:
    """Offset of categorical column k (1-based): 14 for the first, then the running sum of
    the earlier widths."""
    offsets = [14]
    running = 0
    for w in FOLD_WIDTHS[:-1]:
        running += w
        offsets.append(running)
    return offsets


def scaled_pairs(maxima: dict[str, Column]) -> Column:
    """Sorted distinct (idx, value) structs: max-scaled integers, folded categoricals, bias."""
    ints = [
        F.when(
            F.col(c).isNotNull() & maxima[c].isNotNull() & (maxima[c] != 0),
            F.struct(F.lit(j + 1).alias("idx"), (F.col(c) / maxima[c]).alias("value")),
        )
        for j, c in enumerate(INT_COLS, start=1)
    ]
    cats = []
    for k, (c, off) in enumerate(zip(CAT_COLS, fold_offsets()), start=1):
        tok = F.conv(valid_hex_token(F.col(c)), 16, 10).cast("bigint")
        cats.append(F.when(tok.isNotNull(), F.struct(
            (F.pmod(tok, F.lit(FOLD_MODULUS)) + F.lit(off + 1)).cast("int").alias("idx"),
            F.lit(1.0).alias("value"))))
    bias = F.struct(F.lit(BIAS_INDEX).alias("idx"), F.lit(1.0).alias("value"))
    everything = F.filter(F.array(*ints, *cats, bias), lambda s: s.isNotNull())
    return F.array_sort(F.array_distinct(everything))
