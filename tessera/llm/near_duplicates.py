"""Near-duplicate documents: a similarity join on parity sketches of word shingles.

Every distinct shingle flips one bit of a sketch, so the sketches of two documents
differ in at most as many bits as their shingle sets do. The wide form of a sketch (2^64
bits) is kept as the sorted list of its set bits. If two sets have a Jaccard similarity
of at least 3/4, each keeps at least 3/4 of its bits in the other; by the pigeonhole
principle the first quarter (plus one) of the set bits of both, in one common order, then
share a bit, and documents are joined on those bits only. The folded form (a few
bits per shingle, a power of two, so one width for each band of sizes) then rejects pairs
whose Hamming distance already proves too large a difference. What is left is verified on
the shingle sets of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text_batches
from tessera.llm.components import connected_components
from tessera.llm.text_batches import mix
from tessera.session import run_folder

SHINGLE_WORDS = 5
MOST_COMMON = 1 << 21
SAMPLE_ONE_IN = 8
CELL = 4096
NEAREST = 6
NEAREST_ONE_IN = 8
MOST_BROADCAST = 1 << 20

_PLACES = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text under five words is one shingle."""
    begin, end, first = text_batches.words(data, at)
    word = text_batches.word_hashes(text_batches.LOWER[data], begin, end)
    del begin, end
    joined = np.zeros(max(0, len(word) - SHINGLE_WORDS + 1), np.uint64)
    for k, place in enumerate(_PLACES):
        joined += word[k:k + len(joined)] * place
    joined = mix(joined)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(joined[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            out.append(mix((word[a:b] * _PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def folded_sketch(shingles: np.ndarray, width: int = 2) -> bytes:
    """Parities of the shingles that fall on each of at least ``width`` bits per shingle."""
    bits = 1 << max(6, int(width * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(17)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def hamming(a: bytes, b: bytes) -> int:
    """Differing bits of two folded sketches; the wider is folded to the other's width first."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def _common_bits(docs: DataFrame) -> np.ndarray:
    """Shingles so common that joining on them first would pair half the corpus.

    They come last in the common order of bits. That order decides only how much work the
    join does, never its result, so it is read off one document in eight, and only the
    ``MOST_COMMON`` shingles with the highest counts are used: 16 MB at most, however large the corpus.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, at in text_batches.slices(batches):
            sets = shingle_sets(data, at)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["bit"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0)
    counts = (sample.select("text").mapInArrow(shingles, "bit long").groupBy("bit").count()
              .where("count > 2").checkpoint())
    least, room = 3, MOST_COMMON
    for row in counts.groupBy("count").agg(F.count("*").alias("bits")).orderBy(F.desc("count")).collect():
        room -= row.bits
        if room < 0:
            least = row["count"] + 1
            break
    rows = counts.where(F.col("count") >= least).select("bit").toArrow()
    return np.sort(rows.column("bit").to_numpy().view(np.uint64))


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, folded sketch, leading bits."""
    common = docs.sparkSession.sparkContext.broadcast(_common_bits(docs))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = common.value
        for part, data, at in text_batches.slices(batches):
            sets = shingle_sets(data, at)
            lead = []
            for s in sets:
                take = len(s) // 4 + 1 if len(s) else 0
                if len(late) and len(s):
                    hot = late[np.minimum(np.searchsorted(late, s), len(late) - 1)] == s
                    s = np.concatenate((s[~hot], s[hot]))
                lead.append(s[:take].view(np.int64))
            ends = np.cumsum([0, *map(len, lead)])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([folded_sketch(s) for s in sets], pa.binary()), pa.array([folded_sketch(s, 8) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lead)))],
                ["doc_id", "n", "f1", "f2", "sketch", "wide", "lead"])

    return docs.mapInArrow(sketch, "doc_id long, n long, f1 long, f2 long, sketch binary, wide binary, lead array<long>")


def _nearest(found: np.ndarray) -> np.ndarray:
    """Of rows ``a, b, differing bits``, the ``NEAREST`` with the fewest bits for each document on either side."""
    both = np.concatenate((found, found[:, [1, 0, 2]]))
    both = np.unique(both[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]
    _, first, many = np.unique(both[:, 0], return_index=True, return_counts=True)
    return both[np.arange(len(both)) - np.repeat(first, many) < NEAREST]


def _close(ids: np.ndarray, components: np.ndarray, n: np.ndarray, sketches: list[bytes], nearest: bool) -> np.ndarray:
    """Pairs of different components whose sketches and sizes allow a link, one row each.

    With ``nearest``, only the closest partners of each document.
    """
    words = np.array([len(x) // 8 for x in sketches])
    out = [np.zeros((0, 3), np.int64)]
    for w in np.unique(words):
        own, wide = np.flatnonzero(words == w), np.flatnonzero(words == 2 * w)  # sizes further apart can't link
        table = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(-1, w)
        if len(wide):
            folded = np.frombuffer(b"".join(sketches[i] for i in wide), np.uint64).reshape(-1, 2, w)
            table = np.concatenate((table, folded[:, 0] ^ folded[:, 1]))
        other = np.concatenate((own, wide))
        step = max(1, (1 << 20) // (w * len(other)))
        for k in range(0, len(own), step):
            i, j = own[k:k + step, None], other[None]
            differ = np.bitwise_count(table[k:k + len(i), None] ^ table[None]).sum(axis=2, dtype=np.int64)
            fit = ((7 * differ <= n[i] + n[j]) & (components[i] != components[j])
                   & (4 * np.minimum(n[i], n[j]) >= 3 * np.maximum(n[i], n[j])))
            x, y = np.nonzero(fit)
            found = np.stack((ids[own[k + x]], ids[other[y]], differ[x, y]), axis=1)
            out.append(_nearest(found) if nearest else found)
    found = np.concatenate(out)
    found = _nearest(found) if nearest else found
    return np.unique(np.sort(found[:, :2], axis=1), axis=0)


def _close_pairs(placed: DataFrame, sketches: DataFrame, nearest: bool = False) -> DataFrame:
    """Pairs that share a bit, lie in different components and whose sketches allow a link.

    Documents that share a bit meet in one cell, or, where they are more than ``CELL``, in one for
    each two blocks of them. Cells only pass on pairs that the sketches can't rule out.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table) -> np.ndarray:
            cell, ids, component, n = (rows.column(c).to_numpy() for c in ("cell", "doc_id", "component", "n"))
            sketch = rows.column("sketch").to_pylist()
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
            return np.concatenate([_close(ids[a:b], component[a:b], n[a:b], sketch[a:b], nearest) for a, b in zip(cuts, cuts[1:])])

        def batch(found: np.ndarray) -> pa.RecordBatch:
            found = np.unique(found, axis=0)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for rows in batches:
            cell = rows.column("cell").to_numpy()
            last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if last:
                yield batch(pairs(pa.Table.from_batches([*held, rows.slice(0, last)])))
                held = []
            elif held and len(cell) and held[0].column("cell")[0].as_py() != cell[0]:
                yield batch(pairs(pa.Table.from_batches(held)))
                held = []
            held.append(rows.slice(last))
        if held:
            yield batch(pairs(pa.Table.from_batches(held)))

    blocks = F.ceil(F.col("docs") / CELL)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    cells = (placed.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.xxhash64("bit", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "doc_id", "component"))
    return (cells.join(sketches, "doc_id").select("cell", "doc_id", "component", "n", "sketch")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long"))


def _by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) a ``doc_id`` in ``ids``.

    The ids are broadcast if there are at most ``MOST_BROADCAST`` (8 MB), so that wide rows stay in place, else joined.
    """
    ids = ids.checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids, "doc_id", how)


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets have a Jaccard similarity of at least 3/4.

    Only texts that a pair still needs are moved.
    """
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            keep = [7 * hamming(x, y) <= m + n for x, y, m, n in
                    zip(rows["wide_a"], rows["wide_b"], rows["n_a"], rows["n_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b")):
                x, y = (shingle_sets(*text_batches.flat(pa.array([t.as_py()], pa.large_string())))[0] for t in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(table: DataFrame, end: str, *columns: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns))

    close = (pairs.join(side(sketches, "a", "n", "wide"), "a").join(side(sketches, "b", "n", "wide"), "b")
             .where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)").mapInArrow(near, "a long, b long").checkpoint())
    needed = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = _by_id(docs.select("doc_id", "text"), needed, "left_semi")
    return (close.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(equal, "a long, b long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of 0.75 or more.

    Words are runs of non-blank characters after lower-casing A-Z; a set holds the
    distinct runs of five words (all words as one run where there are fewer).

    Returns ``doc_id, n_shingles, component_id`` for every input row; ``component_id``
    is the smallest ``doc_id`` reachable over links. Null or blank texts have no shingles
    and stand alone. Rows that repeat a ``doc_id`` are linked like any others, through
    their own texts. A row without ``doc_id`` keeps its size, and has no component.
    Other columns of ``docs`` are not read.

    Equal sets are merged first. The rest are compared in three steps, so that a group of
    thousands of near copies costs a few comparisons for each member: first every document with three others on
    each of its bits (smallest and largest id, and one by hash), then with the closest sketches of other groups, on one
    bit in eight, and last, on all bits, with every document still in another group. Only the last step has to be complete.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = stored(_sketches(docs), "sketches")
    sets = every.where("doc_id is not null and n > 0").groupBy("n", "f1", "f2").agg(F.min("doc_id").alias("set_id"))
    members = stored(every.select("doc_id", "n", "f1", "f2").join(sets, ["n", "f1", "f2"], "left")
                     .select("doc_id", "n", "set_id"), "members")
    copies = members.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("set_id")).alias("head")).where("not head").select("doc_id")
    bits = _by_id(every.where("doc_id is not null").select("doc_id", "lead"), copies, "left_anti").select("doc_id", F.explode("lead").alias("bit"))
    sketches = every.select("doc_id", "n", "sketch", "wide")
    shared = stored(bits.groupBy("bit").agg(F.count("*").alias("docs"), F.min("doc_id").alias("a"),
                                            F.max("doc_id").alias("b")).where("docs > 1"), "shared")
    crowded = stored(bits.join(shared.where("docs > 2"), "bit"), "crowded")
    middle = crowded.groupBy("bit").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("c"))
    stars = (shared.select("a", "b").unionAll(
        crowded.join(middle, "bit").select(F.explode(F.array("a", "b", "c")).alias("center"), "doc_id")
        .select(F.least("center", "doc_id").alias("a"), F.greatest("center", "doc_id").alias("b")))
        .where("a < b").distinct())
    links = stored(_verified(stars, sketches, docs), "links")

    def apart(crowd: DataFrame, links: DataFrame) -> DataFrame:
        """Documents with their components, on bits where these differ."""
        found = connected_components(links).withColumnRenamed("id", "doc_id")
        placed = (crowd.select("bit", "docs", "doc_id").join(found, "doc_id", "left")
                  .select("bit", "docs", "doc_id", F.coalesce("component", "doc_id").alias("component")))
        several = placed.groupBy("bit").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        return placed.join(several.select("bit"), "bit")

    own = crowded.groupBy("doc_id").agg(F.min_by(F.struct("bit", "docs"), F.xxhash64("bit")).alias("own")).select("own.*", "doc_id")
    some = (crowded.where(F.pmod(F.xxhash64("bit"), F.lit(NEAREST_ONE_IN)) == 0).select("bit", "docs", "doc_id")
            .unionByName(own).distinct())  # so that every document meets others here, however few bits it shares
    nearest = _close_pairs(apart(some, links), sketches, nearest=True).distinct().join(stars, ["a", "b"], "left_anti")
    links = links.unionAll(stored(_verified(nearest, sketches, docs), "nearest"))
    rest = _close_pairs(apart(crowded, links), sketches).distinct().join(stars, ["a", "b"], "left_anti")
    more = stored(_verified(rest, sketches, docs), "more")
    repeated = members.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a < last")
    same_id = members.join(repeated, "doc_id").select("a", F.col("set_id").alias("b")).where("a < b")
    found = connected_components(links.unionAll(more).unionAll(same_id))
    return (members.join(found.withColumnRenamed("id", "set_id"), "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "set_id", "doc_id").alias("component_id")))
