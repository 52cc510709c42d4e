"""Click-log profiling, encoding and splitting jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import built_weight
from tessera.functions.hexcodes import is_canonical_token
from tessera.functions.scoring import LOG_LOSS_EPSILON, clamped_sigmoid, pow2_bucket, row_log_loss
from tessera.operators import features as feat
from tessera.operators import profile as prof
from tessera.operators.evaluation import area_under_roc, binary_summary, roc_points
from tessera.operators.ordering import global_row_number, previous_value
from tessera.operators.sampling import CLICK_SPLIT, CLICK_SPLIT_SEED, keyed_sample, split_column
from tessera.session import cut_lineage, read_table, run_folder
from tessera.sources.click import CAT_COLS, INT_COLS, N_FIELDS, UNLABELLED_DAY, labelled

CLICK = "click_log"
FIXED_INTERCEPT = -1.0


def click_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLICK)


def labelled_with_split(spark: SparkSession, data_dir: str, weights=None, seed=CLICK_SPLIT_SEED) -> DataFrame:
    """Labelled click rows (copies kept) with the repeatable 80/10/10 split of their row_id."""
    return labelled(click_rows(spark, data_dir)).withColumn(
        "split", split_column(["row_id"], weights or CLICK_SPLIT, seed))


# ---------------------------------------------------------------- pairs, dictionary, encodings

def click_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, field, value) for all 39 fields of every click row; missing as ''."""
    return feat.feature_pairs(click_rows(spark, data_dir), keep=("row_id",))


def onehot_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (field, value) of the labelled rows numbered 0..n-1 by field then value."""
    return feat.onehot_dictionary(labelled(click_rows(spark, data_dir)))


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click row as ascending dictionary indices; unseen features ignored."""
    rows = click_rows(spark, data_dir)
    return feat.onehot_encode(rows, feat.onehot_dictionary(labelled(rows)))


def onehot_encode_strict(spark: SparkSession, data_dir: str, fit_rows: DataFrame | None = None,
                         encode_rows: DataFrame | None = None) -> DataFrame:
    """As onehot_encode, but a feature missing from the dictionary fails the job and names it."""
    rows = click_rows(spark, data_dir)
    fit = fit_rows if fit_rows is not None else labelled(rows)
    target = encode_rows if encode_rows is not None else fit
    return feat.onehot_encode(target, feat.onehot_dictionary(fit), strict=True)


def hash_features(spark: SparkSession, data_dir: str, n_buckets: int = feat.DEFAULT_HASH_BUCKETS) -> DataFrame:
    """MD5 feature hashing of every click row into ``n_buckets`` buckets."""
    return feat.hash_features(click_rows(spark, data_dir), n_buckets)


def click_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = feat.feature_pairs(labelled(click_rows(spark, data_dir)), keep=())
    return pairs.groupBy("field").agg(F.count_distinct("value").alias("n_values"))


def approx_field_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per field (relative error ``rsd``)."""
    pairs = feat.feature_pairs(labelled(click_rows(spark, data_dir)), keep=())
    return pairs.groupBy("field").agg(F.approx_count_distinct("value", rsd).alias("approx_values"))


def click_feature_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = feat.feature_pairs(labelled(click_rows(spark, data_dir)), keep=())
    return pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def click_frequency_histogram(spark: SparkSession, data_dir: str, cap: int = 1024) -> DataFrame:
    freq = click_feature_frequency(spark, data_dir).where(F.col("n_rows") <= cap)
    buckets = freq.select(pow2_bucket(F.col("n_rows"), cap).alias("bucket"))
    return buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_features")).select(
        F.col("bucket").cast("int"),
        F.ceil(F.log2(F.col("bucket").cast("double"))).cast("int").alias("log2_bucket"),
        "n_features")


def click_feature_sparsity(spark: SparkSession, data_dir: str,
                           n_buckets: int = feat.DEFAULT_HASH_BUCKETS) -> DataFrame:
    rows = labelled(click_rows(spark, data_dir))
    dim = feat.onehot_dictionary(rows).agg(F.count(F.lit(1)).alias("dimension"))
    hashed = feat.hash_features(rows, n_buckets).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size("indices")).cast("bigint").alias("nz"))
    both = hashed.crossJoin(F.broadcast(dim))  # two one-row tables
    onehot = both.select(F.lit("onehot").alias("encoding"), F.col("dimension").cast("bigint"),
                         (F.col("n") * N_FIELDS).cast("bigint").alias("total_nonzeros"),
                         F.try_divide(F.col("n") * F.lit(float(N_FIELDS)),
                                      F.col("n") * F.col("dimension")).alias("mean_share"))
    hashed_row = both.select(F.lit("hashed").alias("encoding"), F.lit(n_buckets).cast("bigint").alias("dimension"),
                             F.coalesce(F.col("nz"), F.lit(0)).cast("bigint").alias("total_nonzeros"),
                             F.try_divide(F.col("nz").cast("double"),
                                          F.col("n") * F.lit(n_buckets)).alias("mean_share"))
    return onehot.unionByName(hashed_row)


# ---------------------------------------------------------------- profiles

def click_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_columns(click_rows(spark, data_dir), INT_COLS)


def click_column_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_maxima(labelled(click_rows(spark, data_dir)), INT_COLS)


def click_numeric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_counts(click_rows(spark, data_dir), INT_COLS)


def click_numeric_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_skew(click_rows(spark, data_dir), INT_COLS)


def click_category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.category_frequency(click_rows(spark, data_dir), CAT_COLS)


def click_top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return prof.top_values(click_rows(spark, data_dir), CAT_COLS, k)


def click_heavy_tokens(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    return prof.frequent_values(click_rows(spark, data_dir), CAT_COLS, min_share)


def click_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored day: rows, labelled rows, clicks, click rate, missing shares and late rows.

    A row is late when its day is lower than the day of the previous distinct row_id;
    the previous row is found across range partitions, never in one task.
    """
    rows = click_rows(spark, data_dir)
    int_nulls = sum(F.col(c).isNull().cast("int") for c in INT_COLS)
    cat_nulls = sum(F.col(c).isNull().cast("int") for c in CAT_COLS)
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("label").alias("n_labelled"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_clicks"),
        F.sum(int_nulls).alias("_int_nulls"), F.sum(cat_nulls).alias("_cat_nulls"))
    distinct = rows.groupBy("row_id").agg(F.first("day").alias("day"),
                                          F.count(F.lit(1)).alias("copies"))
    prev = previous_value(distinct, "row_id", "day", "prev_day")
    late = prev.where(F.col("day") < F.col("prev_day")).groupBy("day").agg(
        F.sum("copies").alias("n_late"))
    return per_day.join(late, "day", "left").select(
        F.col("day").cast("int"), "n_rows", "n_labelled", "n_clicks",
        F.try_divide(F.col("n_clicks").cast("double"), F.col("n_labelled")).alias("click_rate"),
        (F.col("_int_nulls") / (F.col("n_rows") * len(INT_COLS))).alias("int_missing"),
        (F.col("_cat_nulls") / (F.col("n_rows") * len(CAT_COLS))).alias("cat_missing"),
        F.coalesce(F.col("n_late"), F.lit(0)).cast("bigint").alias("n_late"))


def click_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with invalid fields or repeated delivery, one per row_id.

    Writes the valid rows once each to a clean table and the reported rows to a
    quarantine table in the run folder.
    """
    rows = click_rows(spark, data_dir)
    checks = [
        F.when(~F.col("day").between(0, 23), F.lit("day")),
        F.when(F.col("label").isNull() & (F.col("day") != UNLABELLED_DAY), F.lit("label"))
        .when(F.col("label").isNotNull() & ~F.col("label").isin(0, 1), F.lit("label")),
        *[F.when(F.col(c).isNotNull() & ~is_canonical_token(F.col(c)), F.lit(c)) for c in CAT_COLS],
    ]
    bad = F.filter(F.array(*checks), lambda x: x.isNotNull())
    cols = [c for c in rows.columns if c != "row_id"]
    grouped = rows.withColumn("bad_columns", bad).groupBy("row_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        *[F.first(c).alias(c) for c in cols + ["bad_columns"]])
    base = run_folder(spark, "click_log_validate")
    grouped.write.parquet(f"{base}/checked")
    checked = spark.read.parquet(f"{base}/checked")
    checked.where(F.size("bad_columns") == 0).select(rows.columns).write.parquet(f"{base}/clean")
    report = checked.where((F.col("copies") > 1) | (F.size("bad_columns") > 0)).select(
        "row_id", "day", "copies", "bad_columns")
    report.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


# ---------------------------------------------------------------- order, samples, splits

def click_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_row_number(click_rows(spark, data_dir).select("row_id"), ["row_id"], "idx").select(
        "idx", "row_id")


def click_ordered_split(spark: SparkSession, data_dir: str, n_train: int | None = None) -> DataFrame:
    """First ``n_train`` distinct row_ids (default 90%, rounded down) train, the rest test."""
    ids = click_rows(spark, data_dir).select("row_id").distinct()
    ranked = global_row_number(ids, ["row_id"], "_pos")
    if n_train is None:
        total = ids.agg(F.count(F.lit(1)).alias("_n"))
        ranked = ranked.crossJoin(F.broadcast(total))  # one-row table
        cut = (F.col("_n") * 9).cast("bigint") / 10
        cut = F.floor(cut)
    else:
        cut = F.lit(int(n_train))
    return ranked.select("row_id", F.when(F.col("_pos") + 1 <= cut, F.lit("train"))
                         .otherwise(F.lit("test")).alias("split"))


def click_sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                      seed: int = 42) -> DataFrame:
    return keyed_sample(click_rows(spark, data_dir), ["row_id"], fraction, seed).select(
        "row_id", "day", "label")


def click_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = labelled(click_rows(spark, data_dir)).select("row_id").distinct()
    return ids.withColumn("split", split_column(["row_id"], CLICK_SPLIT, CLICK_SPLIT_SEED))


def baseline_by_split(rows: DataFrame) -> DataFrame:
    """``split, n_rows, n_clicks, click_rate, baseline_log_loss`` where the baseline always
    predicts the training click rate."""
    counts = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_clicks"))
    train = counts.where(F.col("split") == "train").select(
        (F.col("n_clicks") / F.col("n_rows")).alias("_p"))
    rate = F.col("_p")
    p = F.when(rate == 0.0, LOG_LOSS_EPSILON).when(rate == 1.0, 1 - LOG_LOSS_EPSILON).otherwise(rate)
    loss = -(F.col("n_clicks") * F.ln(p) + (F.col("n_rows") - F.col("n_clicks")) * F.ln(1 - p)) / F.col("n_rows")
    return counts.crossJoin(F.broadcast(train)).select(  # one-row table
        "split", "n_rows", "n_clicks", (F.col("n_clicks") / F.col("n_rows")).alias("click_rate"),
        loss.alias("baseline_log_loss"))


def click_baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_by_split(labelled_with_split(spark, data_dir))


# ---------------------------------------------------------------- fixed-weight scoring

def fixed_weight_margin(n_buckets: int = feat.DEFAULT_HASH_BUCKETS) -> F.Column:
    """intercept + sum of count_b * w_b over a row's hashed buckets, in ascending bucket order,
    with w_b = (h('w', b, 0) mod 2001 - 1000) / 1000 computed inline (no weight table)."""
    return F.aggregate(
        F.arrays_zip(F.col("indices").alias("b"), F.col("values").alias("v")),
        F.lit(FIXED_INTERCEPT),
        lambda acc, x: acc + x["v"] * built_weight("w", x["b"], F.lit(0)),
    )


def click_fixed_weight_scoring(spark: SparkSession, data_dir: str,
                               n_buckets: int = feat.DEFAULT_HASH_BUCKETS) -> DataFrame:
    """Margin, clamped-sigmoid probability and row log loss from built bucket weights.

    The weight vector has one entry per bucket, so it is built once and broadcast;
    margins are computed per Arrow batch (see ``fixed_weight_margin`` for the same
    margin as a pure SQL expression).
    """
    from tessera.functions.hashing import built_weight_vector
    from tessera.operators.linear import LinearModel
    hashed = feat.hash_features(click_rows(spark, data_dir), n_buckets)
    # weights are whole thousandths: sum them as integers and divide once
    thousandths = np.rint(built_weight_vector("w", n_buckets, 0) * 1000.0)
    model = LinearModel(thousandths, FIXED_INTERCEPT * 1000.0, scale=1000.0)
    with_p = model.with_margin(hashed).select("row_id", "label", "margin",
                           clamped_sigmoid(F.col("margin")).alias("probability"))
    return with_p.select("*", row_log_loss(F.col("probability"), F.col("label")).alias("log_loss"))


def click_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = click_fixed_weight_scoring(spark, data_dir).where(F.col("label").isNotNull())
    scored = scored.select("label", "probability")
    return roc_points(scored, "probability", "label")


def click_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, false positive rate, AUC and mean log loss of the fixed-weight scores. The
    scored rows (three narrow columns) are checkpointed once and read by each metric."""
    scored = click_fixed_weight_scoring(spark, data_dir).where(F.col("label").isNotNull())
    scored = cut_lineage(scored.select("label", "probability", "log_loss"))
    pred = F.when(F.col("probability") > 0.5, 1).otherwise(0)
    summary = binary_summary(scored, pred)
    loss = scored.agg(F.avg("log_loss").alias("mean_log_loss"))
    auc = area_under_roc(scored, "probability", "label")
    return summary.crossJoin(auc).crossJoin(loss).select(  # one-row tables
        "n_rows", "accuracy", "false_positive_rate", "auc", "mean_log_loss")
