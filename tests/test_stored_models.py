"""Models stored by one process and used by another, calibration, and quoted CSV files. All rows are made up unless read from the tables."""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.plans import stored_models
from tessera.plans.impression_files import IMPRESSION_COLUMNS, ingest_impression_csv, parse_impression_lines
from tessera.session import read_table

SCORE_ELSEWHERE = """
import json, sys
from pyspark.sql import SparkSession
from tessera.plans.stored_models import score_unlabelled_clicks
folder, data, scratch = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", scratch).getOrCreate())
print(json.dumps(sorted(map(list, score_unlabelled_clicks(spark, data, folder).collect()))))
"""


def test_a_later_process_scores_with_the_stored_model(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    folder = stored_models.store_click_model(spark, data, f"{tmp_path}/model")
    here = sorted(map(list, stored_models.score_unlabelled_clicks(spark, data, folder).collect()))
    run = subprocess.run([sys.executable, "-c", SCORE_ELSEWHERE, folder, data, f"{tmp_path}/other"], cwd=Path(__file__).parents[1],
                         capture_output=True, text=True, check=True)
    there = json.loads(run.stdout.splitlines()[-1])
    assert len(here) == read_table(spark, data, "click_log").where("label is null").count() > 0
    assert [r[0] for r in here] == [r[0] for r in there] and [r[2] for r in here] == [r[2] for r in there]
    assert [r[1] for r in here] == pytest.approx([r[1] for r in there], abs=1e-12)
    assert all(p == int(q > 0.5) for _, q, p in here)


def test_unfinished_models_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="no finished click model"):
        stored_models.open_click_model(spark, f"{tmp_path}/none")


def test_calibration_never_decreases(spark):
    rows = spark.range(4000).select((F.col("id") / 4000).alias("probability"), (F.hash("id") % 100 < F.col("id") / 80 - 20).cast("int").alias("label"))
    curve = [r.calibrated for r in stored_models.fit_calibration(rows).transform(rows).orderBy("probability").collect()]
    assert curve == sorted(curve) and 0 <= curve[0] and curve[-1] <= 1
    assert stored_models.fit_calibration(rows.where("false")) is None


def test_calibrated_bins(spark, data_root):
    rows = stored_models.click_probability_calibration(spark, f"{data_root}/sf0.01").orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(1, 11)) and max(r.n_rows for r in rows) - min(r.n_rows for r in rows) <= 1
    for c in ("model_probability", "calibrated_probability"):
        assert [r[c] for r in rows] == sorted(r[c] for r in rows)


def test_quoted_lines(spark, tmp_path):
    def line(first, click, model):
        return ",".join([first, click, *['"a"'] * 11, model, *['""'] * 9, ""])
    lines = [line('"id"', '"click"', '"device_model"'), line('"7"', '"1"', '"x, ""y"" \\ z "'), line("", "", " 01"), line('"8"', '"2"', ""),
             line('"9"', '"0"', "")[:-1], line('"10"', '"0"', "") + ',"more"', "", line('"id"', '"click"', '"device_model"'), line('"11"', "0", '""')]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{tmp_path}/csv")
    got = ingest_impression_csv(spark, f"{tmp_path}/csv").collect()
    assert {(r.id, r.click, r.device_model, r.c20, r.c21) for r in got} == {
        ("7", 1, 'x, "y" \\ z ', "", None), (None, None, " 01", "", None), ("11", 0, "", "", None)}
    assert got[0].asDict().keys() == set(IMPRESSION_COLUMNS)
    reasons = parse_impression_lines(spark.read.text(f"{tmp_path}/csv")).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {None: 3, "header": 2, "click": 1, "fields": 3}
