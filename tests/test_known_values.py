"""Known answers for hashing, losses, gradient steps, text formats and failure paths.
All rows here are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_mod
from tessera.operators import features as feat
from tessera.sources.click import CLICK_LOG_SCHEMA


def click_frame(spark, rows):
    """Click rows from partial dicts; every other field is missing."""
    names = CLICK_LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CLICK_LOG_SCHEMA)


@pytest.mark.parametrize("tokens,n,expected", [
    (["mouse0", "black1"], 4, {2: 1, 3: 1}),
    (["cat0", "tabby1", "mouse2"], 4, {0: 2, 2: 1}),
    (["bear0", "black1", "salmon2"], 100, {5: 1, 14: 1, 72: 1}),
    (["mouse0", "black1"], 100, {14: 1, 31: 1}),
])
def test_md5_buckets(spark, tokens, n, expected):
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = {}
    for r in df.select(md5_mod(F.col("t"), n).alias("b")).collect():
        got[r.b] = got.get(r.b, 0) + 1
    assert got == expected


def test_md5_power_of_two_matches_full_width(spark):
    import hashlib
    toks = [f"tok{i}" for i in range(200)]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    got = [r.b for r in df.select(md5_mod(F.col("t"), 32768).alias("b")).collect()]
    want = [int(hashlib.md5(t.encode()).hexdigest(), 16) % 32768 for t in toks]
    assert got == want


def test_hash_features_dedupes_equal_tokens(spark):
    # field 1 holding '1' and field 11 empty both give the token '11'
    df = click_frame(spark, [{"row_id": 1, "day": 0, "label": 1, "i2": 1}])
    r = feat.hash_features(df, 32768).first()
    assert sum(r["values"]) == 38.0
    assert list(r["indices"]) == sorted(set(r["indices"]))


def test_onehot_encode_strict_names_unseen_feature(spark):
    fit = click_frame(spark, [{"row_id": 1, "day": 0, "label": 0, "c1": "aaaaaaaa"}])
    new = click_frame(spark, [{"row_id": 2, "day": 23, "c1": "bbbbbbbb"}])
    with pytest.raises(Exception, match="unseen feature: field 13 value 'bbbbbbbb'"):
        feat.onehot_encode(new, feat.onehot_dictionary(fit), strict=True).collect()
    ok = feat.onehot_encode(fit, feat.onehot_dictionary(fit), strict=True).collect()
    assert len(ok) == 1 and len(ok[0]["indices"]) == 39


def test_onehot_encode_keeps_copies_and_unseen_rows(spark):
    fit = click_frame(spark, [{"row_id": 1, "day": 0, "label": 0, "i1": 3}])
    rows = click_frame(spark, [{"row_id": 1, "day": 0, "label": 0, "i1": 3}, {"row_id": 1, "day": 0, "label": 0, "i1": 3},
                               {"row_id": 2, "day": 23, "i1": 9}])
    out = {(r.row_id, len(r.indices)) for r in feat.onehot_encode(rows, feat.onehot_dictionary(fit)).collect()}
    n = feat.onehot_encode(rows, feat.onehot_dictionary(fit)).count()
    assert n == 3 and (1, 39) in out and (2, 38) in out
