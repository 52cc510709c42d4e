"""Gradient descent over grids and batches against numpy, and jobs with declared bounds. All rows are made up."""

import numpy as np
import pytest
from tessera.plans.click_profile import baseline_by_split


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(8)
    return [(int(draw.integers(2)), sorted(draw.choice(12, draw.integers(0, 6), replace=False).tolist())) for _ in range(90)]


def plain(rows, step, reg, steps, hinge):
    x = np.array([[float(k in i) for k in range(12)] + [1.0] for _, i in rows])
    y, w = np.array([label for label, _ in rows]), np.array([0.0] * 12 + [1.0])
    for t in range(1, steps + 1):
        m = x @ w
        slope = np.where((2 * y - 1) * m < 1, 1 - 2 * y, 0) if hinge else 1 / (1 + np.exp(-m)) - y
        eta = step / np.sqrt(t)
        w = w * (1 - eta * reg) - eta * x.T @ slope / len(y)
    return w


def test_baseline_where_all_or_none_click(spark):
    rows = [("train", 1), ("test", 1), ("other", 0)]
    got = {r.split: r.baseline_log_loss for r in baseline_by_split(spark.createDataFrame(rows, "split string, label int")).collect()}
    assert got["test"] == pytest.approx(1.000000083e-11, rel=1e-9) and got["other"] == pytest.approx(25.3284360229)
    rows = [("train", 0), ("other", 1)]
    got = {r.split: r.baseline_log_loss for r in baseline_by_split(spark.createDataFrame(rows, "split string, label int")).collect()}
    assert got["train"] == pytest.approx(1.000000083e-11, rel=1e-9) and got["other"] == pytest.approx(25.3284360229)
