"""Day files, unseen values, and rating and training rows that are read back from text."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import canon
from tessera.plans import click_formats, ratings
from tessera.session import run_folder
from tessera.sources.lines import read_bracketed_rows
from tessera.sources.ratings import read_merged_ratings
from test_known_values import click_frame


def _text(spark, lines, day=None):
    path = run_folder(spark, "test_text")
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(f"{path}/day={day}" if day is not None else path)
    return path


def test_bracketed_rows_of_any_length(spark):
    rows = read_bracketed_rows(spark, _text(spark, ["[1, 5, 0, -1]", "[ 0 ,2]", "[1]", "[1]"])).collect()
    assert canon(rows) == canon([(1, [5, 0, -1]), (0, [2]), (1, []), (1, [])])


def test_merged_ratings_come_back(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = ratings.rating_files_flatten(spark, data_dir).select("user_id", "item_id", "rating").collect()
    assert expected and canon(ratings.merged_ratings_read(spark, data_dir).collect()) == canon(expected)
    with pytest.raises(PySparkException):
        read_merged_ratings(spark, _text(spark, ["12, 7,4,2005-01-31", "12, seven,4"])).collect()


def test_date_folds_and_every_kth_line(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    folds = ratings.ratings_date_folds(spark, data_dir)
    assert folds.count() == ratings.ratings_table(spark, data_dir).count()
    assert folds.where(F.pmod(F.col("rated_seconds") / 86400, F.lit(10)) != F.col("fold")).count() == 0
    every = sorted(ratings.ratings_every_kth(spark, data_dir, k=1).collect(), key=lambda r: (r.file_path.encode(), r.line_no))
    assert canon(ratings.ratings_every_kth(spark, data_dir, k=7).collect()) == canon(every[::7])


def test_probe_predictions_cover_every_line(spark, data_root):
    rows = ratings.probe_predictions_export(spark, f"{data_root}/sf0.001")
    users = spark.read.parquet(f"{data_root}/sf0.001/probe_lines.parquet").where(r"trim(line) rlike '^[0-9]+\\r?$'")
    assert 0 < rows.count() <= users.count()
    assert rows.where("predicted is null or isnan(predicted)").count() == 0


def _click_table(spark, rows):
    folder = run_folder(spark, "test_clicks")
    click_frame(spark, rows).write.parquet(f"{folder}/click_log.parquet")
    return folder


def test_scaled_rows_without_copies_stay_in_place(spark, capsys):
    folder = _click_table(spark, [{"row_id": k, "day": 0, "label": k % 2, "i1": k, "c6": "a"} for k in (1, 2, 2, 3, 4, 4, 4)])
    got = click_formats.click_log_to_scaled_libsvm(spark, folder)
    want = [(k, i, v) for k in (1, 2, 3, 4) for i, v in ((2, k / 4), (556000 + 10 + 1, 1.0), (262146, 1.0))]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    got.explain()
    assert "LeftAnti" in capsys.readouterr().out
