"""Click-prediction model jobs: logistic regression (L-BFGS and gradient descent),
linear SVM, naive Bayes, a small neural network, tuning and comparisons.

Training rows are cached while a job fits several models and released before the
job returns; the (small) result table is written to the run folder and read back.
"""

from __future__ import annotations

import time

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.functions.scoring import clamped_sigmoid, row_log_loss
from tessera.functions.vectors import sparse_vector
from tessera.operators import features as feat
from tessera.operators.evaluation import area_under_roc, auc_by_group, binary_summary
from tessera.operators.linear import Examples, LinearModel, fit_linear, train_logistic_gd, train_svm_gd, with_bias_feature
from tessera.operators.neural import NeuralNetwork, fit_network
from tessera.operators.sampling import keyed_sample
from tessera.operators.wide_logistic import WideRows, fit_wide, fit_wide_logistic
from tessera.plans.click_formats import capped_onehot_rows
from tessera.plans.click_profile import baseline_by_split, click_rows, labelled_with_split
from tessera.plans.common import materialize, write_single_csv
from tessera.session import cut_lineage, run_folder, spread
from tessera.sources.click import N_FIELDS, labelled

N_HASH = feat.DEFAULT_HASH_BUCKETS


def _hashed_splits(spark: SparkSession, data_dir: str, n_buckets: int = N_HASH,
                   with_vector: bool = True) -> DataFrame:
    rows = spread(labelled_with_split(spark, data_dir))
    hashed = feat.hash_features(rows, n_buckets, keep=("row_id", "label", "split"))
    if with_vector:
        hashed = hashed.withColumn("features", sparse_vector(n_buckets, F.col("indices"), F.col("values")))
    return hashed.withColumn("label_d", F.col("label").cast("double"))


def probability_of_click(df: DataFrame) -> DataFrame:
    return df.withColumn("probability", vector_to_array(F.col("probability"))[1])


def _split_report(scored: DataFrame, with_baseline: bool = True) -> DataFrame:
    """Per split: n_rows, baseline and model log loss and AUC of ``probability``."""
    losses = scored.withColumn("_ll", row_log_loss(F.col("probability"), F.col("label"))).groupBy(
        "split").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("_ll").alias("model_log_loss"))
    aucs = auc_by_group(scored, "split", "probability", "label")
    out = losses.join(aucs, "split", "left")
    if with_baseline:
        base = baseline_by_split(scored.select("split", "label")).select("split", "baseline_log_loss")
        out = out.join(base, "split")
    return out


def click_hashed_logistic(spark: SparkSession, data_dir: str, reg: float = 1e-4,
                          max_iter: int = 100) -> DataFrame:
    """Flagship: 80/10/10 split, MD5-hashed features (2^15 buckets), L2 logistic regression
    (L-BFGS, intercept, no standardisation) on train; per split the base-rate and model
    log loss and the AUC."""
    data = _hashed_splits(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = LogisticRegression(featuresCol="features", labelCol="label_d", regParam=reg,
                                   elasticNetParam=0.0, standardization=False, maxIter=max_iter,
                                   fitIntercept=True).fit(data.where(F.col("split") == "train"))
        scored = probability_of_click(model.transform(data))
        report = _split_report(scored).select("split", "n_rows", "baseline_log_loss",
                                             "model_log_loss", "auc")
        return materialize(spark, report, "click_hashed_logistic")
    finally:
        data.unpersist()


def click_logistic_lbfgs(spark: SparkSession, data_dir: str, reg: float = 1e-3) -> DataFrame:
    """Quasi-Newton L2 logistic regression on hashed features, run to convergence."""
    data = _hashed_splits(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = LogisticRegression(featuresCol="features", labelCol="label_d", regParam=reg,
                                   standardization=False, maxIter=500, tol=1e-9,
                                   fitIntercept=True).fit(data.where(F.col("split") == "train"))
        scored = probability_of_click(model.transform(data))
        report = _split_report(scored, with_baseline=False).select("split", "n_rows", "model_log_loss", "auc")
        return materialize(spark, report, "click_logistic_lbfgs")
    finally:
        data.unpersist()


def click_logistic_gd_steps(spark: SparkSession, data_dir: str, steps: int = 3, step: float = 10.0,
                            reg: float = 1e-6, n_buckets: int = N_HASH) -> DataFrame:
    """Exactly ``steps`` full-batch gradient-descent steps on all labelled rows; the final
    non-zero bucket weights and the intercept (bucket -1)."""
    rows = spread(labelled(click_rows(spark, data_dir)))
    hashed = feat.hash_features(rows, n_buckets)
    model = train_logistic_gd(hashed, n_buckets, steps, step, reg, intercept=True)
    return materialize(spark, model.weights_frame(spark), "click_logistic_gd_steps")


def _scored_linear(df: DataFrame, model: LinearModel, values: str | None = "values") -> DataFrame:
    return model.with_margin(df, values).withColumn("probability", clamped_sigmoid(F.col("margin")))


def _onehot_splits(spark: SparkSession, data_dir: str, weights=None, seed=42):
    """The train dictionary, and the one-hot encoding of all labelled rows with their split; both are stored."""
    rows = labelled_with_split(spark, data_dir, weights, seed)
    dictionary = cut_lineage(feat.onehot_dictionary(rows.where(F.col("split") == "train")))
    return dictionary, cut_lineage(feat.onehot_encode(rows, dictionary, keep=("label", "split")))


def _fit_onehot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dictionary, encoded rows and the table of fitted weights: 50 steps of 10/sqrt(t), L2 1e-6."""
    dictionary, encoded = _onehot_splits(spark, data_dir)
    with WideRows(encoded.where(F.col("split") == "train")) as train:
        return dictionary, encoded, fit_wide_logistic(train, dictionary, iterations=50, step=10.0, reg=1e-6)


def click_onehot_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-descent logistic regression (50 steps of 10/sqrt(t), L2 1e-6) on one-hot
    features from a train-only dictionary; per split the base-rate and model log loss."""
    _, encoded, weights = _fit_onehot(spark, data_dir)
    with WideRows(encoded, ("label", "split")) as rows:
        losses = rows.margins(weights).withColumn("_ll", row_log_loss(clamped_sigmoid(F.col("margin")), F.col("label"))).groupBy(
            "split").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("_ll").alias("model_log_loss"))
        base = baseline_by_split(encoded.select("split", "label")).select("split", "baseline_log_loss")
        report = losses.join(base, "split").select("split", "n_rows", "baseline_log_loss", "model_log_loss")
        return materialize(spark, report, "click_onehot_logistic")


def click_smallest_weights(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` dictionary features with the lowest weights of the one-hot model."""
    dictionary, _, weights = _fit_onehot(spark, data_dir)
    lowest = dictionary.join(weights, "idx").orderBy("weight", "field", "value").limit(k)
    ranked = lowest.withColumn("rank", F.row_number().over(Window.orderBy("weight", "field", "value")).cast("int"))  # at most k rows
    return materialize(spark, ranked.select("rank", "field", "value", "weight"), "click_smallest_weights")


LOGISTIC_GRID = [(1.0, 1e-6), (1.0, 1e-3), (10.0, 1e-6), (10.0, 1e-3)]


def click_logistic_tuning(spark: SparkSession, data_dir: str, iterations: int = 500,
                          grid=None) -> DataFrame:
    """Grid over step size and L2 (500 gradient-descent steps each); the lowest validation
    log loss wins (earlier point on ties) and only the winner is scored on test."""
    grid = grid or LOGISTIC_GRID
    data = _hashed_splits(spark, data_dir, with_vector=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(F.col("split") == "train")
        results = []
        with Examples(train, N_HASH) as examples:
            models = fit_linear(examples, grid, iterations)
        for (step, reg), model in zip(grid, models):
            scored = _scored_linear(data.where(F.col("split") != "train"), model)
            losses = {r["split"]: r["loss"] for r in scored.withColumn(
                "_ll", row_log_loss(F.col("probability"), F.col("label"))).groupBy("split").agg(
                F.avg("_ll").alias("loss")).collect()}
            results.append([step, reg, losses.get("validation"), losses.get("test")])
        best = None
        for i, r in enumerate(results):
            if r[2] is not None and (best is None or r[2] < results[best][2]):
                best = i
        rows = [(r[0], r[1], r[2], i == best, r[3] if i == best else None) for i, r in enumerate(results)]
        out = spark.createDataFrame(rows, "step_size double, reg_param double, validation_log_loss double, "
                                          "is_best boolean, test_log_loss double")
        return materialize(spark, out, "click_logistic_tuning")
    finally:
        data.unpersist()


def click_linear_svm(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """Hinge-loss SVM (100 steps of 1/sqrt(t), L2) on hashed features: AUC of the margin and
    accuracy of its sign per split."""
    data = with_bias_feature(_hashed_splits(spark, data_dir, with_vector=False), N_HASH).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        model = train_svm_gd(data.where(F.col("split") == "train"), N_HASH + 1, 100, 1.0, reg, intercept=False)
        scored = model.with_margin(data)
        pred = F.when(F.col("margin") > 0, 1).otherwise(0)
        acc = scored.groupBy("split").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.when(pred == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"))
        aucs = auc_by_group(scored, "split", "margin", "label")
        return materialize(spark, acc.join(aucs, "split", "left").select(
            "split", "n_rows", "auc", "accuracy"), "click_linear_svm")
    finally:
        data.unpersist()


def click_naive_bayes_model(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on one-hot features in closed form, as aggregations:
    class priors (field and value NULL) and per-class feature log probabilities."""
    rows = labelled(click_rows(spark, data_dir))
    pairs = feat.feature_pairs(rows, keep=("label",))
    dictionary = pairs.select("field", "value").distinct()
    class_n = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    totals = class_n.agg(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("k"))
    dim = dictionary.agg(F.count(F.lit(1)).alias("d"))
    lam = F.lit(float(smoothing))
    priors = class_n.crossJoin(F.broadcast(totals)).select(  # one-row table
        F.col("label").cast("int"), F.lit(None).cast("int").alias("field"),
        F.lit(None).cast("string").alias("value"),
        F.ln((F.col("n_c") + lam) / (F.col("n") + F.col("k") * lam)).alias("log_prob"))
    counts = pairs.groupBy("label", "field", "value").agg(F.count(F.lit(1)).alias("cnt"))
    # classes are the label values present (0/1): a bounded list
    labels = [r["label"] for r in class_n.select("label").collect()]
    grid = dictionary.withColumn("label", F.explode(F.array(*[F.lit(v) for v in labels])))
    per_class = class_n.crossJoin(F.broadcast(dim))  # bounded by the class count
    feats = grid.join(counts, ["label", "field", "value"], "left").join(F.broadcast(per_class), "label")
    feature_rows = feats.select(
        F.col("label").cast("int"), "field", "value",
        F.ln((F.coalesce(F.col("cnt"), F.lit(0)) + lam) /
             (F.col("n_c") * N_FIELDS + F.col("d") * lam)).alias("log_prob"))
    return priors.unionByName(feature_rows)


COMPARE_SPLIT = {"train": 0.7, "validation": 0.15, "test": 0.15}
SVM_GRID = [1e-7, 1.0, 5e3, 1e4, 2e5]
NB_GRID = [1e-9, 5e-4, 1.0, 1e5, 2e6]
LR_GRID = [1e-8, 5e-7, 1.0, 1e3, 1e5]


def click_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune SVM, naive Bayes and logistic regression on validation accuracy (70/15/15 split,
    train one-hot dictionary) and report test accuracy of each winner. Writes each
    algorithm's curve and the summary as single-file reports."""
    dictionary, encoded = _onehot_splits(spark, data_dir, COMPARE_SPLIT, 25)
    size = dictionary.count()
    data = encoded.withColumn("features", sparse_vector(size, F.col("indices"),
                                                        F.transform("indices", lambda _: F.lit(1.0))))
    data = data.withColumn("label_d", F.col("label").cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(F.col("split") == "train")
        held = data.where(F.col("split") != "train")

        def accuracies(pred_df):
            return {r["split"]: r["acc"] for r in pred_df.groupBy("split").agg(
                F.avg(F.when(F.col("pred") == F.col("label"), 1.0).otherwise(0.0)).alias("acc")).collect()}

        rows = []
        with WideRows(train, size=size) as examples:
            svms = fit_wide(examples, [(1.0, reg) for reg in SVM_GRID], 100, hinge=True, intercept=0.0)
            logistics = fit_wide(examples, [(1.0, reg) for reg in LR_GRID], 200, intercept=0.0)
        with WideRows(held, ("label", "split"), size) as others:
            svm_margins, logistic_margins = (cut_lineage(others.all_margins(fitted)) for fitted in (svms, logistics))
        for i, reg in enumerate(SVM_GRID):
            p = svm_margins.withColumn("pred", F.when(F.get("margins", F.lit(i)) > 0, 1).otherwise(0))
            rows.append(("svm", reg, accuracies(p)))
        for s in NB_GRID:
            m = NaiveBayes(featuresCol="features", labelCol="label_d", smoothing=s,
                           modelType="multinomial").fit(train)
            p = m.transform(held).withColumn("pred", F.col("prediction").cast("int"))
            rows.append(("naive_bayes", s, accuracies(p)))
        for i, reg in enumerate(LR_GRID):
            p = logistic_margins.withColumn("pred", F.when(clamped_sigmoid(F.get("margins", F.lit(i))) > 0.5, 1).otherwise(0))
            rows.append(("logistic", reg, accuracies(p)))
        out_rows = []
        for algo in ("svm", "naive_bayes", "logistic"):
            algo_rows = [r for r in rows if r[0] == algo]
            best = None
            for i, r in enumerate(algo_rows):
                v = r[2].get("validation")
                if v is not None and (best is None or v > algo_rows[best][2]["validation"]):
                    best = i
            for i, r in enumerate(algo_rows):
                out_rows.append((algo, float(r[1]), r[2].get("validation"), i == best,
                                 r[2].get("test") if i == best else None))
        out = spark.createDataFrame(out_rows, "algorithm string, reg_param double, validation_accuracy double, "
                                              "is_best boolean, test_accuracy double")
        result = materialize(spark, out, "click_classifier_comparison")
        base = run_folder(spark, "click_classifier_comparison_reports")
        for algo in ("svm", "naive_bayes", "logistic"):
            write_single_csv(result.where(F.col("algorithm") == algo), f"{base}/{algo}")
        write_single_csv(result.where(F.col("is_best")), f"{base}/summary")
        return result
    finally:
        data.unpersist()


def click_minibatch_logistic(spark: SparkSession, data_dir: str, iterations: int = 1000,
                             step: float = 0.001, fraction: float = 1e-4, reg: float = 0.01) -> DataFrame:
    """Mini-batch gradient-descent logistic regression on capped one-hot impressions; validation
    accuracy, false positive rate and AUC of the 0/1 predictions."""
    enc = capped_onehot_rows(spark, data_dir).where(F.col("split").isin("train", "validation"))
    enc = enc.select("split", F.element_at("features", 1).alias("label"),
                     F.slice("features", 2, F.size("features")).alias("x"))
    enc = enc.where(F.col("label").isNotNull()).withColumn(
        "indices", F.filter(F.transform("x", lambda v, i: F.when(v == 1, i)), lambda i: i.isNotNull()))
    enc = enc.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        size = enc.select(F.max(F.size("x"))).first()[0] or 1
        # an explicit bias feature (index ``size``) that starts at weight 0, so the
        # untrained model predicts p = 0.5 rather than the SGD trainer's intercept of 1
        with_bias = enc.withColumn("indices", F.concat("indices", F.array(F.lit(size))))
        train = with_bias.where(F.col("split") == "train")
        model = train_logistic_gd(train, size + 1, iterations, step, reg, intercept=False,
                                  mini_batch_fraction=fraction, values=None)
        val = _scored_linear(with_bias.where(F.col("split") == "validation"), model, values=None)
        val = val.withColumn("pred", F.when(F.col("probability") > 0.5, 1).otherwise(0))
        summary = binary_summary(val, F.col("pred"))
        auc = area_under_roc(val.withColumn("pred_d", F.col("pred").cast("double")), "pred_d", "label")
        return materialize(spark, summary.crossJoin(auc).select(  # one-row tables
            "n_rows", "accuracy", "false_positive_rate", "auc"), "click_minibatch_logistic")
    finally:
        enc.unpersist()


def click_time_holdout_auc(spark: SparkSession, data_dir: str, n_buckets: int = N_HASH,
                           iterations: int = 100, step: float = 5.0, fraction: float = 0.2,
                           reg: float = 1e-6) -> DataFrame:
    """Mini-batch gradient descent on days 0-21 (hashed features), AUC of probabilities on day 22."""
    rows = spread(labelled(click_rows(spark, data_dir)).where(F.col("day") <= 22))
    hashed = feat.hash_features(rows, n_buckets, keep=("row_id", "label", "day")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        train = hashed.where(F.col("day") <= 21)
        test = hashed.where(F.col("day") == 22)
        model = train_logistic_gd(train, n_buckets, iterations, step, reg, intercept=True,
                                  mini_batch_fraction=fraction)
        scored = _scored_linear(test, model)
        auc = area_under_roc(scored, "probability", "label")
        counts = hashed.agg(F.count(F.when(F.col("day") <= 21, 1)).alias("n_train"),
                            F.count(F.when(F.col("day") == 22, 1)).alias("n_test"))
        return materialize(spark, counts.crossJoin(auc), "click_time_holdout_auc")  # one-row tables
    finally:
        hashed.unpersist()


def click_training_time_curve(spark: SparkSession, data_dir: str, fractions=(0.25, 0.5, 1.0),
                              iterations=(3, 10, 30)) -> DataFrame:
    """Seconds to fit and save L-BFGS logistic regression, and test AUC, by training fraction
    (keyed sample of the train split) and iteration count."""
    data = _hashed_splits(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = run_folder(spark, "click_training_time_curve")
        test = data.where(F.col("split") == "test")
        out = []
        for frac in fractions:
            train = keyed_sample(data.where(F.col("split") == "train"), ["row_id"], frac, 7)
            n_train = train.count()
            for iters in iterations:
                t0 = time.perf_counter()
                model = LogisticRegression(featuresCol="features", labelCol="label_d", regParam=1e-4,
                                           standardization=False, maxIter=iters).fit(train)
                model.write().save(f"{base}/model_{frac}_{iters}")
                secs = time.perf_counter() - t0
                auc = area_under_roc(probability_of_click(model.transform(test)), "probability",
                                     "label").first()["auc"]
                out.append((float(frac), int(iters), int(n_train), float(secs), auc))
        df = spark.createDataFrame(out, "fraction double, iterations int, n_train bigint, "
                                        "train_seconds double, test_auc double")
        return materialize(spark, df, "click_training_time_curve")
    finally:
        data.unpersist()


def click_neural_classifier(spark: SparkSession, data_dir: str, n_buckets: int = 1024,
                            hidden: int = 32, max_iter: int = 100) -> DataFrame:
    """Feed-forward network on hashed features (1,024 buckets): fit on train, save, reload,
    and score the test rows with the probability of a click."""
    data = cut_lineage(_hashed_splits(spark, data_dir, n_buckets, with_vector=False))
    with Examples(data.where(F.col("split") == "train"), n_buckets) as examples:
        model = fit_network(examples, hidden, max_iter, seed=7)
    path = f"{run_folder(spark, 'click_neural_classifier')}/model"
    model.save(spark, path)
    test = data.where(F.col("split") == "test").select("row_id", F.col("label").cast("int"), "indices", "values")
    return materialize(spark, NeuralNetwork.load(spark, path).with_probability(test), "click_neural_classifier")
