"""Stored tables survive, nothing is cut off, and files keep their order. All rows are made up."""

import pytest
from tessera.plans import ratings
from tessera.session import read_stored
from tessera.sources.ratings import flatten_ratings

LINES = "file_path string, line_no long, line string"


def test_upserts_of_two_inputs_do_not_mix(spark, data_root):
    for sf in ("sf0.01", "sf0.001"):
        pairs = spark.read.parquet(f"{data_root}/{sf}/lens_ratings.parquet").select("user_id", "movie_id").distinct().count()
        assert ratings.lens_ratings_upsert(spark, f"{data_root}/{sf}").count() == pairs


def test_only_a_missing_table_counts_as_none(spark, tmp_path):
    assert read_stored(spark, str(tmp_path / "none")) is None
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not a parquet file")
    with pytest.raises(Exception, match="part-0"):
        read_stored(spark, str(broken))


def test_lines_under_an_oversized_header_are_quarantined(spark):
    lines = ["5:", "1,3,2004-01-01", "99999999999:", "2,4,2004-01-02", "6:", "3,5,2004-01-03"]
    good, bad = flatten_ratings(spark.createDataFrame([("f", i, x) for i, x in enumerate(lines, 1)], LINES))
    assert {(r.user_id, r.item_id) for r in good.collect()} == {(1, 5), (3, 6)}
    assert [r.line_no for r in bad.collect()] == [4]


def test_user_activity_counts_every_user_in_its_bucket(spark, data_root):
    sf = f"{data_root}/sf0.001"
    users = [r["count"] for r in ratings.ratings_table(spark, sf).groupBy("user_id").count().collect()]
    want = {}
    for n in users:
        bucket = next(1 << k for k in range(40) if 1 << k >= n)
        old = want.get(bucket, (0, 0))
        want[bucket] = (old[0] + 1, old[1] + n)
    assert {r.bucket: (r.n_users, r.n_ratings) for r in ratings.rating_user_activity(spark, sf).collect()} == want
