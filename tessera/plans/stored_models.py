"""Click models that outlive the run that fitted them.

A model folder holds the logistic model, a calibration map and a manifest of how rows are encoded. The manifest is
written last, so a folder without one is unfinished and is refused. Any later session scores rows from the folder alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.functions.vectors import sparse_vector
from tessera.operators.features import DEFAULT_HASH_BUCKETS, hash_features
from tessera.operators.ordering import global_row_number
from tessera.plans.click_models import probability_of_click
from tessera.plans.click_profile import click_rows, labelled_with_split
from tessera.plans.common import materialize
from tessera.session import run_folder, spread

ENCODING = "hashed-fields-1"
#: Probabilities are pooled to this many levels before calibration, which bounds the map.
CALIBRATION_LEVELS = 100


@dataclass
class StoredClickModel:
    """A model opened from its folder."""

    buckets: int
    threshold: float
    model: LogisticRegressionModel
    calibration: IsotonicRegressionModel | None

    def score(self, rows: DataFrame, keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
        """``keep`` columns, ``probability``, ``calibrated`` (NULL without a map) and the class ``predicted`` of click rows."""
        hashed = hash_features(rows, self.buckets, keep=keep).withColumn(
            "features", sparse_vector(self.buckets, F.col("indices"), F.col("values")))
        scored = probability_of_click(self.model.transform(hashed)).select(*keep, "probability")
        if self.calibration is None:
            scored = scored.withColumn("calibrated", F.lit(None).cast("double"))
        else:
            scored = self.calibration.transform(scored)
        return scored.withColumn("predicted", F.when(F.col("probability") > self.threshold, 1).otherwise(0))


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """A never decreasing map from ``probability`` to click rate, from rows with a ``label``; None without rows."""
    levels = scored.groupBy(F.floor(F.col("probability") * CALIBRATION_LEVELS)).agg(
        F.avg("probability").alias("probability"), F.avg("label").alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    if levels.isEmpty():
        return None
    return IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="n", predictionCol="calibrated").fit(levels)


def store_click_model(spark: SparkSession, data_dir: str, folder: str | None = None, reg: float = 1e-4,
                      buckets: int = DEFAULT_HASH_BUCKETS, threshold: float = 0.5) -> str:
    """Fit L2 logistic regression on hashed train rows, calibrate it on validation rows, and store both; returns the folder."""
    folder = folder or run_folder(spark, "click_model")
    hashed = hash_features(spread(labelled_with_split(spark, data_dir)), buckets, keep=("label", "split")).where("split <> 'test'")
    data = hashed.select("split", F.col("label").cast("double"), sparse_vector(buckets, F.col("indices"), F.col("values")).alias(
        "features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(F.col("split") == "train")
        model = LogisticRegression(regParam=reg, standardization=False, maxIter=100).fit(train)
        calibration = fit_calibration(probability_of_click(model.transform(data.where(F.col("split") == "validation"))))
        model.write().save(f"{folder}/model")
        if calibration:
            calibration.write().save(f"{folder}/calibration")
        manifest = [(ENCODING, buckets, threshold, calibration is not None, train.count())]
        spark.createDataFrame(manifest, "encoding string, buckets int, threshold double, calibrated boolean, train_rows long").coalesce(
            1).write.json(f"{folder}/manifest")
    finally:
        data.unpersist()
    return folder


def open_click_model(spark: SparkSession, folder: str) -> StoredClickModel:
    """Open a stored model; fails if it is unfinished or its rows were encoded in a way that this library does not know."""
    try:
        stored = spark.read.json(f"{folder}/manifest").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ValueError(f"no finished click model in {folder}") from error
    if stored["encoding"] != ENCODING:
        raise ValueError(f"click model in {folder} needs rows encoded as {stored['encoding']}")
    return StoredClickModel(stored["buckets"], stored["threshold"], LogisticRegressionModel.load(f"{folder}/model"),
                            IsotonicRegressionModel.load(f"{folder}/calibration") if stored["calibrated"] else None)


def score_unlabelled_clicks(spark: SparkSession, data_dir: str, model_folder: str) -> DataFrame:
    """Score the unlabelled click rows with a stored model; the scores are written as a table."""
    scored = open_click_model(spark, model_folder).score(click_rows(spark, data_dir).where(F.col("label").isNull()))
    return materialize(spark, scored.select("row_id", "probability", "predicted"), "click_scores")


def click_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flagship model, then score the unlabelled day in a session of its own that knows only the model's folder:
    probability of a click and the class (1 above 0.5)."""
    folder = store_click_model(spark, data_dir)
    return score_unlabelled_clicks(spark.newSession(), data_dir, folder)


def click_probability_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """How well the stored model's probabilities match click rates on test rows, as they are and calibrated: the rows in
    order of probability, cut into ``bins`` parts of equal size."""
    model = open_click_model(spark, store_click_model(spark, data_dir))
    test = labelled_with_split(spark, data_dir).where(F.col("split") == "test")
    ordered = global_row_number(model.score(test, ("label",)), ["probability"], "place")
    size = ordered.agg(F.count(F.lit(1)).alias("size"))
    placed = ordered.crossJoin(F.broadcast(size))  # one-row table
    report = placed.groupBy((F.expr(f"place * {int(bins)} div size") + 1).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("probability").alias("model_probability"),
        F.avg(F.coalesce("calibrated", "probability")).alias("calibrated_probability"), F.avg("label").alias("click_rate"))
    return materialize(spark, report, "click_probability_calibration")
