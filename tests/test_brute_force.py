"""Jobs without a SQL statement, checked against plain Python on the sf0.01 tables."""

import hashlib
import math

import numpy as np
import pytest
from tessera.operators.features import hash_features
from tessera.plans import click_profile
from tessera.sources.click import CAT_COLS, INT_COLS


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _tokens(row):
    texts = [("" if row[c] is None else str(row[c])) for c in INT_COLS] + \
            [("" if row[c] is None else row[c]) for c in CAT_COLS]
    return {v + str(i) for i, v in enumerate(texts)}


def _buckets(row, n=32768):
    counts = {}
    for t in _tokens(row):
        b = int(hashlib.md5(t.encode()).hexdigest(), 16) % n
        counts[b] = counts.get(b, 0) + 1
    return counts


def test_hash_features_brute_force(spark, sf):
    raw = {r.row_id: r for r in click_profile.click_rows(spark, sf).collect()}
    got = click_profile.hash_features(spark, sf).collect()
    assert len(got) == sum(1 for _ in click_profile.click_rows(spark, sf).collect())
    for r in got:
        want = _buckets(raw[r.row_id])
        assert list(r.indices) == sorted(want) and list(r["values"]) == [float(want[b]) for b in sorted(want)]


def test_fixed_weight_scoring_brute_force(spark, sf):
    raw = {r.row_id: r for r in click_profile.click_rows(spark, sf).collect()}
    for r in click_profile.click_fixed_weight_scoring(spark, sf).collect():
        thousandths = -1000
        for b, c in _buckets(raw[r.row_id]).items():
            h = int(hashlib.md5(f"w:{b}:0".encode()).hexdigest()[:8], 16)
            thousandths += c * (h % 2001 - 1000)
        margin = thousandths / 1000
        p = 1 / (1 + math.exp(-max(-20.0, min(20.0, margin))))
        assert r.margin == margin
        assert abs(r.probability - p) < 1e-12
        if r.label is None:
            assert r.log_loss is None
        else:
            arg = p if r.label == 1 else 1 - p
            assert abs(r.log_loss + math.log(arg if arg != 0 else 1e-11)) < 1e-9


def test_roc_points_brute_force(spark, sf):
    scored = [(r.probability, r.label) for r in click_profile.click_fixed_weight_scoring(spark, sf).collect()
              if r.label is not None]
    P = sum(1 for _, l in scored if l == 1)
    N = len(scored) - P
    pts = sorted(click_profile.click_roc_curve(spark, sf).collect(), key=lambda r: -r.probability)
    assert len(pts) == len({s for s, _ in scored})
    for r in pts[:: max(1, len(pts) // 50)]:
        tp = sum(1 for s, l in scored if l == 1 and s >= r.probability)
        fp = sum(1 for s, l in scored if l != 1 and s >= r.probability)
        assert (r.tp, r.fp) == (tp, fp) and r.tpr == tp / P and r.fpr == fp / N
    assert pts[-1].tpr == 1.0 and pts[-1].fpr == 1.0
