"""Estimates behind the outlier rule, against every possible subset, and groups of few texts."""

from itertools import combinations

import numpy as np
import pytest

from tessera.llm.quality_outliers import CUT_DEVIATE, _chi_square, judge_quality, robust_distances, robust_estimates
from tessera.session import run_folder

SPREAD = {"a": 0.01, "b": 0.01}


def test_estimate_has_the_smallest_determinant_of_all_subsets(spark):
    draw = np.random.default_rng(3)
    groups = {"x": draw.normal(0, 1, (12, 2)), "y": draw.normal(5, 2, (12, 2))}
    for points in groups.values():
        points[:3] += 40  # junk, a quarter of each group
    rows = [(name, float(a), float(b)) for name, points in groups.items() for a, b in points]
    found = robust_estimates(spark.createDataFrame(rows, "group string, a double, b double"), SPREAD, run_folder(spark, "estimates"))
    for row in found.collect():
        subsets = [groups[row["group"]][list(chosen)] for chosen in combinations(range(12), 9)]
        best = min(subsets, key=lambda s: np.linalg.det(np.cov(s.T, bias=True) + 1e-4 * np.eye(2)))
        cov = np.cov(best.T, bias=True)
        assert row["n"] == 12
        assert [row["m0"], row["m1"]] == pytest.approx(best.mean(axis=0))
        assert [row["c0_0"], row["c0_1"], row["c1_1"]] == pytest.approx([cov[0, 0], cov[0, 1], cov[1, 1]])


def distances(spark, small):
    """Largest distance in a group of ``small`` rows around 3 beside a group of 900 around 0, and that of a far row in it."""
    draw = np.random.default_rng(5)
    points = [("big", *p) for p in draw.normal(0, 1, (900, 2)).tolist()] + [("small", *p) for p in draw.normal(3, 1, (150, 2)).tolist()[:small]]
    rows = [(("all", name), a, b) for name, a, b in points] + [(("all", "small"), 60.0, -60.0)]
    vectors = spark.createDataFrame(rows, "groups struct<g0: string, g1: string>, a double, b double")
    found = robust_distances(vectors, SPREAD, run_folder(spark, "distances")).where("groups.g1 = 'small'").collect()
    return max(r["distance"] for r in found if r["a"] != 60.0), next(r["distance"] for r in found if r["a"] == 60.0)


def test_one_more_row_changes_distances_little(spark):
    cut = _chi_square(len(SPREAD), CUT_DEVIATE)
    for small in (1, 99):
        usual, far = distances(spark, small)
        after, far_after = distances(spark, small + 1)
        assert max(usual, after) < cut < min(far, far_after)
        assert far_after == pytest.approx(far, rel=0.1)


def test_empty_table_and_unknown_groups(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    schema = "doc_id long, text string, lang string, source string"
    assert judge_quality(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, text, None, None), (2, text, "en", None), (3, text, None, "web"), (4, None, None, None), (5, text, "en", "null")]
    found = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, schema)).collect()}
    assert found == {1: True, 2: True, 3: True, 4: False, 5: True}
