"""Hard negatives: for an anchor and a positive, the best-scoring vectors of other labels within a window of scores.

Scores are inner products. Every vector is augmented by one component so that all have equal length; the inner product
with an anchor then depends on the angle alone. Tasks build a cover tree of their own vectors for each label, whose nodes know the angle
that covers everything below them, level by level narrower. An angle bounds all scores of a node, so a best-first descent skips
nodes outside the anchor's windows or below what it has found, and computes scores exactly at the leaves.

Anchors are sent to all tasks in blocks of at most ``ANCHORS_AT_ONCE``; the vectors stay where they are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_folder

SCALE = 256
ANCHORS_AT_ONCE = 1 << 15
TREE_ROWS = 1 << 16
LEAF = 256
CHILDREN = 16
#: Squared length up to which all scores are exact in double precision.
LONGEST = float(1 << 52)
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
FOUND = ["anchor_id", "window", "score", "vec_id"]
SCHEMA = ", ".join(f"{c} long" for c in FOUND)


class CoverTree:
    """Cover trees over integer vectors, one for each label, in flat arrays. Children of a node stand side by side."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        length = (vectors ** 2).sum(axis=1)
        self.radius = float(np.sqrt(length.max(initial=0)))
        self.points = np.column_stack((vectors, np.sqrt(np.maximum(self.radius ** 2 - length, 0))))
        order, first, last, center, angle, children, node_label = [], [], [], [], [], [], []
        waiting = []

        def add(rows: np.ndarray, middle: int, label: int) -> None:
            first.append(0), last.append(0), children.append((0, 0)), center.append(middle), node_label.append(label)
            far = self._distances(rows, middle)
            angle.append(2 * np.arcsin(min(1.0, float(far.max()) / (2 * self.radius))) if self.radius else 0.0)
            waiting.append((len(first) - 1, rows, far))

        for label in np.unique(labels):
            rows = np.flatnonzero(labels == label)
            add(rows, rows[0], int(label))
        self.roots = len(first)
        size = 0
        while waiting:
            node, rows, far = waiting.pop()
            if len(rows) <= LEAF or far.max() == 0:
                order.append(rows)
                first[node], last[node] = size, size + len(rows)
                size += len(rows)
                continue
            begin, cover = len(first), far.max() / 2
            own, best, middles = np.zeros(len(rows), np.int64), far.copy(), [center[node]]
            while len(middles) < CHILDREN and (best.max() > cover or len(middles) == 1):
                middles.append(rows[best.argmax()])
                near = self._distances(rows, middles[-1])
                closer = near < best
                own[closer], best[closer] = len(middles) - 1, near[closer]
            for k, middle in enumerate(middles):
                if len(part := rows[own == k]):
                    add(part, middle, node_label[node])
            children[node] = begin, len(first)
        order = np.concatenate(order) if order else np.zeros(0, np.int64)
        self.ids, self.vectors = ids[order], vectors[order]
        self.first, self.last, self.children, self.labels = first, last, children, np.array(node_label)
        self.centers, self.angles = vectors[center], np.array(angle)

    def _distances(self, rows: np.ndarray, middle: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[middle]) ** 2).sum(axis=1))

    def bounds(self, nodes: slice, anchor: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
        """Highest and lowest score that any vector below each node can have."""
        most = self.radius * length
        if not most:
            return np.zeros(nodes.stop - nodes.start), np.zeros(nodes.stop - nodes.start)
        to = np.arccos(np.clip(self.centers[nodes] @ anchor / most, -1, 1))
        slack = 1 + 1e-7 * most
        return (most * np.cos(np.maximum(to - self.angles[nodes], 0)) + slack,
                most * np.cos(np.minimum(to + self.angles[nodes], np.pi)) - slack)

    def search(self, anchor_id: int, anchor: np.ndarray, label: int, same: bool, windows: list[tuple[int, int]],
               found: list[list[tuple[int, int]]], most: int) -> None:
        """Add to ``found``, per window, the best ``most`` scores inside it, as (-score, id) in ascending order."""
        length = float(np.sqrt(anchor @ anchor))

        def lowest() -> int:
            return min(max(low, -best[-1][0]) if len(best) == most else low for (low, _), best in zip(windows, found))

        floor, top = lowest(), max(high for _, high in windows)
        queue: list[tuple[float, int]] = []

        def visit(nodes: slice) -> None:
            high, low = self.bounds(nodes, anchor, length)
            fits = (high >= floor) & (low <= top)
            if nodes.start == 0:
                fits &= (self.labels[nodes] == label) == same
            for k in np.flatnonzero(fits).tolist():
                heappush(queue, (-high[k], nodes.start + k))

        visit(slice(0, self.roots))
        while queue:
            high, node = heappop(queue)
            if -high < floor:
                break
            if self.children[node][1]:
                visit(slice(*self.children[node]))
                continue
            a, b = self.first[node], self.last[node]
            scores = self.vectors[a:b] @ anchor
            hits = np.flatnonzero((scores >= floor) & (scores <= top))
            if not len(hits):
                continue
            pairs = sorted((-int(s), i) for s, i in zip(scores[hits].tolist(), self.ids[a:b][hits].tolist()) if i != anchor_id)
            for (low, high), best in zip(windows, found):
                inside = [p for p in pairs if low <= -p[0] <= high][:most]
                best[:] = sorted(set(best).union(inside))[:most]
            floor = lowest()


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[CoverTree]:
    """Trees over at most ``TREE_ROWS`` rows each."""
    held, size = [], 0

    def tree() -> CoverTree:
        rows = pa.Table.from_batches(held)
        return CoverTree(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector")))

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= TREE_ROWS:
            yield tree()
            held, size = [], 0
    if held:
        yield tree()


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def _best(rows: DataFrame, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """For every anchor and each of its windows, the ``most`` best rows of its label (``same``) or of others.

    ``anchors`` has ``vec_id, label, vector, windows`` (a list of ``low, high``). Returns ``anchor_id, window, score, vec_id, place``.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard_negatives")
    anchors = anchors.checkpoint()
    blocks = max(1, 2 * anchors.count() // ANCHORS_AT_ONCE)
    for block in range(blocks):
        sent = spark.sparkContext.broadcast(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow())

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            asked = sent.value.select(["vec_id", "label", "windows"]).to_pylist()
            vectors = _matrix(sent.value.column("vector"))
            found = [[[] for _ in a["windows"]] for a in asked]
            for tree in _trees(batches):
                for a, vector, lists in zip(asked, vectors, found):
                    tree.search(a["vec_id"], vector, a["label"], same, [(w["low"], w["high"]) for w in a["windows"]], lists, most)
            out = [(a["vec_id"], w, -s, i) for a, lists in zip(asked, found) for w, best in enumerate(lists) for s, i in best]
            for at in range(0, len(out), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out[at:at + (1 << 16)])], FOUND)

        rows.mapInArrow(search, SCHEMA).write.parquet(f"{folder}/block={block}")
        sent.destroy()
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(SCHEMA).parquet(folder).withColumn("place", F.row_number().over(order)).where(F.col("place") <= most))


def _whole(embeddings: DataFrame) -> DataFrame:
    """Usable rows with vectors of whole numbers, one for each ``vec_id``, stored once for all searches."""
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(usable)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
            .where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) <= LONGEST))
    width = F.lit(rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    path = f"{run_folder(rows.sparkSession, 'hard_negatives')}/vectors"
    (rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))))
     .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, up to ``negatives`` rows of other labels.

    Components count as ``floor(256 x)``; a score is the inner product with the anchor, and the smaller ``vec_id`` wins a tie.
    A negative scores between ``least_percent`` and ``most_percent`` of the positive; a positive below 0 thus has none.
    ``is_anchor`` is a condition on ``vec_id`` and ``label``.

    Reads ``vec_id, embedding, label``. Rows with a null among them, a component that is null or not finite, or a length
    beyond 2^26 after scaling take no part. Shorter vectors are filled up with zeros. Of rows that repeat a ``vec_id``, the one
    with the smallest label, then vector, counts. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = _whole(embeddings)
    anchors = rows.where(is_anchor)
    window = F.struct(F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high"))
    near = _best(rows, anchors.withColumn("windows", F.array(window)), True, positives)
    pairs = (near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "score", F.col("vec_id").alias("id")))).alias("pairs")).checkpoint())
    windows = F.expr(f"transform(pairs, p -> struct(({least_percent} * p.score + 99) div 100 as low, {most_percent} * p.score div 100 as high))")
    asked = anchors.join(pairs, "vec_id").withColumn("windows", windows).drop("pairs")
    far = _best(rows, asked, False, negatives)
    pair = F.get("pairs", F.col("window").cast("int"))
    return (far.withColumnRenamed("vec_id", "negative_id").join(pairs.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
            .select("anchor_id", pair["id"].alias("positive_id"), F.col("place").alias("rank"), "negative_id",
                    pair["score"].alias("positive_score"), F.col("score").alias("negative_score")))
