"""Hard negatives against all inner products. All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int, place string"


def plain(rows):
    usable = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, vector) in usable.items():
        if a % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in usable.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            fit = [(s, i) for s, i, same in scores if not same and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("leaf", [256, 4])
def test_hard_negatives_equal_all_inner_products(spark, monkeypatch, leaf):
    """Some vectors are repeated often, some are far longer than the rest, and one label holds a third of them."""
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(12, 6))
    vectors = middles[draw.integers(0, 12, 600)] + 0.2 * draw.normal(size=(600, 6))
    vectors[100:160], vectors[200:210], vectors[300] = vectors[100], vectors[200:210] * 50, 0
    rows = [(i, v, int(k) if k < 5 else 0, 1, "x") for i, (v, k) in enumerate(zip(vectors.astype(np.float32).tolist(), draw.integers(0, 7, 600)))]
    rows += [(600, None, 1, 1, ""), (605, [1.0] * 6, None, 1, ""), (610, [float("nan")] + [1.0] * 5, 1, 1, ""), (None, [1.0] * 6, 1, 1, ""),
             (615, [None] + [1.0] * 5, 1, 1, ""), (620, [float("inf")] * 6, 1, 1, ""), (625, [3.0, 1.0], 2, 1, ""), (630, [], 2, 1, ""), rows[5], rows[7]]
    table = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    want = plain(rows)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 500


def test_few_or_no_rows(spark):
    for rows in ([], [(0, [1.0], 1, 1, "")], [(0, [1.0], 1, 1, ""), (1, [1.0], 1, 1, "")]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 50 == 0).count() == 0


def test_a_tree_skips_far_nodes():
    """Of tight clusters, only those near the anchor are opened."""
    draw = np.random.default_rng(1)
    middles = 1000 * draw.normal(size=(40, 3))
    vectors = np.floor(middles[np.arange(8000) % 40] + draw.normal(size=(8000, 3)))
    tree = hard_negatives.CoverTree(np.arange(8000), np.zeros(8000, int), vectors)
    opened = []
    tree.first = type("Seen", (list,), {"__getitem__": lambda self, k: opened.append(k) or list.__getitem__(self, k)})(tree.first)
    found = [[]]
    tree.search(-1, vectors[0], 0, True, [(-1 << 62, 1 << 62)], found, 5)
    scores = vectors @ vectors[0]
    assert [-s for s, _ in found[0]] == sorted(scores, reverse=True)[:5]
    assert len(opened) < 0.3 * sum(not c[1] for c in tree.children)
