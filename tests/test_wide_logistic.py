"""Logistic regression with its weights in a table against plain numpy, and one-hot encoding with hot values. All rows are made up."""

import numpy as np
import pytest

from tessera.operators import features
from tessera.plans import click_models
from tessera.sources.click import FEATURE_COLS, INT_COLS


@pytest.mark.parametrize("one_in", [2, 100, 10_000])
def test_encoding_with_frequent_and_rare_values(spark, monkeypatch, one_in):
    monkeypatch.setattr("tessera.operators.joins.FREQUENT_ONE_IN", one_in)
    def row(k, day):
        values = [k % 3 if c in INT_COLS else None if k % 2 else f"{k % 11:x}" for c in FEATURE_COLS]
        return (k, None if day else k % 2, day, *values)
    types = ", ".join(f"{c} {'int' if c in INT_COLS else 'string'}" for c in FEATURE_COLS)
    fit = [row(k, 0) for k in range(40)] + [row(5, 0)] * 3
    df = spark.createDataFrame(fit + [row(k, 1) for k in range(100, 130)], f"row_id long, label int, day int, {types}")
    known = sorted({(f, "" if v is None else str(v)) for r in fit for f, v in enumerate(r[3:])}, key=lambda p: (p[0], p[1].encode()))
    place = {p: k for k, p in enumerate(known)}
    got = features.onehot_encode(df, features.onehot_dictionary(df.where("day = 0")), keep=("label", "day"))
    want = [(r[0], r[1], r[2], len(known), sorted(place[p] for f, v in enumerate(r[3:]) if (p := (f, "" if v is None else str(v))) in place))
            for r in map(tuple, df.collect())]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_encoding_looks_up_the_values_of_a_block_once(spark, monkeypatch, capsys):
    monkeypatch.setattr("tessera.operators.features.ENCODED_BLOCK_ROWS", 16)
    types = ", ".join(f"{c} {'int' if c in INT_COLS else 'string'}" for c in FEATURE_COLS)
    rows = [(k, k % 2, *(k % 5 if c in INT_COLS else f"{k % 7:x}" for c in FEATURE_COLS)) for k in range(100)]
    df = spark.createDataFrame(rows, f"row_id long, label int, {types}").coalesce(2)
    dictionary = features.onehot_dictionary(df)
    got = features.onehot_encode(df, dictionary)
    places = {(r.field, r.value): r.idx for r in dictionary.collect()}
    assert {r.row_id: r.indices for r in got.collect()} == {
        r[0]: [places[f, str(v) if f < 13 else v] for f, v in enumerate(r[2:])] for r in rows}
    got.explain()
    assert "hashpartitioning(row_id" not in capsys.readouterr().out  # rows are never put together from single values


def test_onehot_model_beats_the_click_rate(spark, data_root):
    rows = {r.split: r for r in click_models.click_onehot_logistic(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == {"train", "validation", "test"}
    assert rows["train"].model_log_loss < rows["train"].baseline_log_loss


def test_smallest_weights_are_ranked(spark, data_root):
    rows = click_models.click_smallest_weights(spark, f"{data_root}/sf0.001", 7).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 8)) and [r.weight for r in rows] == sorted(r.weight for r in rows)
    assert rows[0].weight < 0
