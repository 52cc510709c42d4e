"""Collocations: phrases whose words keep company, mined exactly by partitioning (the SON algorithm).

Documents fall into a few shards. A phrase that occurs ``least`` times in all occurs at least
``least / shards`` times in one of them, so each shard is mined completely at that lower support
and the union of what is frequent somewhere holds every frequent phrase. Those candidates are then
counted over all documents, first by code and those still frequent by their words. A shard may be far larger
than a task: its phrases are counted by a shuffle of sorted, packed codes, of which two equal ones at worst add a
candidate. Phrases of three and four words are mined after pairs, and only where all their pairs are candidates.

The set of candidates travels to tasks as a table of ``FILTER_BITS`` bits, whatever the size of the corpus. A fuller
table lets more phrases through to the exact count, and never loses one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import text_batches
from tessera.session import shuffle_partitions

LONGEST = 4
SHARDS = 4
CODE_BITS = 40
FILTER_BITS = 28
HELD_WORDS = 1 << 21
HELD_PHRASES = 1 << 19
UNKNOWN = "und"

_BLANK, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[0x09, 0x20]] = True
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, LONGEST, dtype=np.uint64) | np.uint64(1)


class Phrases:
    """The words of some texts, and which neighbours lie within one piece of one text."""

    def __init__(self, data: np.ndarray, at: np.ndarray, langs: list[str]) -> None:
        self.data, self.langs = text_batches.LOWER[data], langs
        ink = ~(_BLANK | _BREAK)[data]
        edges = np.concatenate(([False], ink, [False]))
        start = edges[1:] & ~edges[:-1]
        start[at[:-1]] |= edges[1:][at[:-1]]
        stop = edges[:-1] & ~edges[1:]
        stop[at[1:]] |= edges[:-1][at[1:]]
        self.begin, self.end = np.flatnonzero(start[:-1] & ink), np.flatnonzero(stop)
        self.text = np.searchsorted(at, self.begin, side="right") - 1
        piece = np.searchsorted(np.flatnonzero(_BREAK[data]), self.begin)
        self.alone = (np.diff(piece) != 0) | (np.diff(self.text) != 0)

    def places(self, size: int) -> np.ndarray:
        """Whether a phrase of ``size`` words begins at each word."""
        n = len(self.begin)
        fits = np.arange(n) <= n - size
        for k in range(min(size, n) - 1):
            fits[:n - 1 - k] &= ~self.alone[k:]
        return fits

    def hashes(self, seed: int = 0) -> Callable[[int], np.ndarray]:
        """For a size, the hash of the phrase (and its language) that begins at each word."""
        langs = np.array([xxhash.xxh3_64_intdigest(x.encode(), seed=seed) for x in self.langs], np.uint64)
        words = text_batches.word_hashes(self.data, self.begin, self.end, seed)
        own = langs[self.text] if len(self.text) else np.zeros(0, np.uint64)

        def phrases(size: int) -> np.ndarray:
            total = own + np.uint64(size)
            for k in range(min(size, len(words))):
                total[:len(words) - k] += words[k:] * _PLACES[k]
            return text_batches.mix(total)
        return phrases

    def codes(self) -> Callable[[int], np.ndarray]:
        """Shorter hashes, by which phrases are sifted before their words are looked at."""
        hashes = self.hashes()
        return lambda size: hashes(size) >> np.uint64(64 - CODE_BITS)


def _seen(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code has its bit set in a table of candidates."""
    bit = codes >> np.uint64(CODE_BITS - FILTER_BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _table(candidates: DataFrame) -> np.ndarray:
    """Candidates' codes as a table of bits: 32 MB, however many they are."""
    rows = (candidates.select(F.shiftright("phrase", CODE_BITS - FILTER_BITS).alias("bit")).groupBy(F.shiftright("bit", 6).alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")).toArrow())
    table = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    table[rows.column("place").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def _planes(numbers: np.ndarray) -> bytes:
    """First bytes of all 32-bit numbers, then all second bytes, and so on, which packs well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _cell_bits(docs: DataFrame) -> int:
    """Counts meet in 256 cells, or as many as the session has shuffle partitions, so that none outgrows a task."""
    return max(8, (shuffle_partitions(docs.sparkSession) - 1).bit_length())


def pack(codes: np.ndarray, bits: int) -> list[tuple[int, int, bytes]]:
    """Distinct codes and how often each occurs, cut by their first ``bits``: cell, number of codes, packed steps and counts."""
    found, times = np.unique(codes, return_counts=True)
    low = np.uint64((1 << CODE_BITS - bits) - 1)
    cuts = np.searchsorted(found >> np.uint64(CODE_BITS - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    steps = np.diff(found & low, prepend=np.uint64(0))
    zstd = zstandard.ZstdCompressor(level=1)
    out = []
    for cell, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            steps[a] = found[a] & low
            out.append((cell, int(b - a), zstd.compress(_planes(steps[a:b]) + _planes(times[a:b]))))
    return out


def unpack(cell: int, size: int, packed: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes in a packed cell, and how often each occurs."""
    steps, times = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(2, 4, size)
    codes, times = (np.ascontiguousarray(x.T).view("<u4")[:, 0].astype(np.int64) for x in (steps, times))
    return np.cumsum(codes) + (cell << CODE_BITS - bits), times


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Phrases]]:
    for part, data, at in text_batches.slices(batches):
        yield part, Phrases(data, at, part.column("lang").to_pylist())


def _frequent(docs: DataFrame, sizes: range, least: int, candidates: np.ndarray | None = None, pairs: np.ndarray | None = None) -> np.ndarray:
    """Table of the phrases that occur ``least`` times or more within some value of ``shard``.

    With ``candidates``, only these are counted; with ``pairs``, only phrases all of whose pairs are among them.
    """
    known, bits = docs.sparkSession.sparkContext.broadcast((candidates, pairs)), _cell_bits(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in range(SHARDS)]
        size = 0
        candidates, pairs = known.value

        def packed() -> pa.RecordBatch:
            rows = [(shard, *row) for shard, parts in enumerate(held) if parts for row in pack(np.concatenate(parts), bits)]
            for parts in held:
                parts.clear()
            columns = zip(*rows) if rows else ((), (), (), ())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                                              ["shard", "cell", "size", "packed"])

        for part, texts in _texts(batches):
            codes = texts.codes()
            shards = part.column("shard").to_numpy()[texts.text]
            good = None if pairs is None else _seen(pairs, codes(2))
            for k in sizes:
                fits, found = texts.places(k), codes(k)
                if candidates is not None:
                    fits &= _seen(candidates, found)
                if good is not None:
                    for j in range(k - 1):
                        fits[:len(fits) - j] &= good[j:]
                for shard in np.unique(shards):
                    held[shard].append(found[fits & (shards == shard)])
                size += int(fits.sum())
            if size >= HELD_WORDS:
                yield packed()
                size = 0
        yield packed()

    def frequent(rows: pa.Table) -> pa.Table:
        codes, times = map(np.concatenate, zip(*(unpack(r["cell"], r["size"], r["packed"], bits) for r in rows.to_pylist())))
        order = np.argsort(codes, kind="stable")
        first = np.flatnonzero(np.diff(codes[order], prepend=-1))
        return pa.table({"phrase": codes[order][first][np.add.reduceat(times[order], first) >= least]})

    return _table(docs.mapInArrow(count, "shard int, cell int, size int, packed binary").groupBy("shard", "cell").applyInArrow(frequent, "phrase long"))


def _count(docs: DataFrame, phrases: np.ndarray) -> DataFrame:
    """Occurrences of each phrase in a table: ``lang, size, phrase, times``; all words of a language stand under size 0."""
    known, bits = docs.sparkSession.sparkContext.broadcast(phrases), _cell_bits(docs)
    schema = pa.schema({"lang": pa.string(), "size": pa.int32(), "phrase": pa.string(), "times": pa.int64()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, tuple[str, int, bytes]] = {}
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            keys = np.concatenate([k for k, _ in held]) if held else np.zeros(0, np.uint64)
            keys, place = np.unique(keys, return_inverse=True)
            times = np.zeros(len(keys), np.int64)
            np.add.at(times, place, np.concatenate([n for _, n in held]) if held else np.zeros(0, np.int64))
            cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            cells, data = [], []
            for cell, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    columns = zip(*sorted((*names[k], n) for k, n in zip(keys[a:b].tolist(), times[a:b].tolist())))
                    rows, sink = pa.table([pa.array(c) for c in columns], names=schema.names).cast(schema), pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                        out.write_table(rows)
                    cells.append(cell)
                    data.append(sink.getvalue().to_pybytes())
            names.clear()
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(data, pa.binary())], ["cell", "packed"])

        for _, texts in _texts(batches):
            codes, hashes, plain = texts.codes(), texts.hashes(seed=1), texts.data.tobytes()
            for lang, n in Counter(texts.langs[t] for t in texts.text.tolist()).items():
                key = xxhash.xxh3_64_intdigest(lang.encode(), seed=2)
                names[key] = lang, 0, b""
                held.append((np.array([key], np.uint64), np.array([n])))
            for k in range(1, LONGEST + 1):
                at = np.flatnonzero(texts.places(k) & _seen(known.value, codes(k)))
                keys, first, times = np.unique(hashes(k)[at], return_index=True, return_counts=True)
                held.append((keys, times))
                for key, i in zip(keys.tolist(), at[first].tolist()):
                    if key not in names:
                        names[key] = texts.langs[texts.text[i]], k, b" ".join(plain[texts.begin[i]:texts.end[i + k - 1]].split())
            if len(names) >= HELD_PHRASES:
                yield packed()
        yield packed()

    def total(rows: pa.Table) -> pa.Table:
        parts = pa.concat_tables(pa.ipc.open_stream(p).read_all() for p in rows.column("packed").to_pylist())
        return parts.group_by(["lang", "size", "phrase"]).aggregate([("times", "sum")]).rename_columns(schema.names)

    return (docs.mapInArrow(count, "cell int, packed binary").groupBy("cell")
            .applyInArrow(total, "lang string, size int, phrase string, times long"))


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """All phrases of one to four words that occur ``least`` times or more in their language, with exact counts.

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends; phrases don't cross a cut.
    Returns ``lang, size, phrase, times``, and under size 0 the number of words of every language.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text",
                       F.pmod(F.xxhash64("text"), F.lit(SHARDS)).cast("byte").alias("shard"))
    local = -(-least // SHARDS)
    pairs = _frequent(docs, range(1, 3), local)
    candidates = pairs | _frequent(docs, range(3, LONGEST + 1), local, pairs=pairs)
    often = _frequent(docs.withColumn("shard", F.lit(0).cast("byte")), range(1, LONGEST + 1), least, candidates)
    return _count(docs, often).where((F.col("times") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words in each language, by how much their words keep together.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times, scores
    2,000,000 a / (l + r), rounded down; its weakest cut counts, the earliest of equal ones. A phrase is left out if a
    longer frequent one holds it and occurs at least 0.8 times as often.

    Reads ``text`` (null: empty) and ``lang`` (null: ``und``); other columns may have any name, and repeated rows count again.
    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the number of words in the language; equal scores go by ``a``, then by phrase.
    """
    found = frequent_phrases(docs, least).checkpoint()
    words = F.split("phrase", " ")

    def part(first: F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice("words", first, size), " ")

    phrases = found.where("size > 1").withColumn("words", words)
    inner = reduce(DataFrame.unionAll, [
        phrases.where(F.col("size") >= start + size + (start == 0))
        .select("lang", part(F.lit(start + 1), F.lit(size)).alias("phrase"), F.lit(None).cast("long").alias("a"), F.col("times").alias("around"))
        for size in range(2, LONGEST) for start in range(LONGEST - size + 1)])
    alone = (phrases.select("lang", "phrase", F.col("times").alias("a"), F.lit(0).cast("long").alias("around")).unionAll(inner)
             .groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("around").alias("around"))
             .where("cast(around as decimal(20)) * 100 < cast(a as decimal(20)) * 80"))
    counts = found.where("size > 0").select("lang", "phrase", "times")
    cuts = (alone.withColumn("words", words).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", F.col("phrase").alias("whole"), "a", "cut", part(F.lit(1), F.col("cut")).alias("head"),
                    part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("tail")))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l")), ["lang", "head"])
              .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r")), ["lang", "tail"])
              .withColumn("score", F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)"))
              .groupBy("lang", F.col("whole").alias("phrase"), "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = found.where("size = 0").select("lang", F.col("times").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
