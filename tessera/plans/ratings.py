"""Rating-recommendation jobs: flatten rating and probe files, split, profile, fit ALS,
evaluate on the probe set and recommend unrated popular items."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.operators import recommend as rec
from tessera.operators.ordering import global_row_number
from tessera.plans.common import materialize, write_single_csv
from tessera.session import cut_lineage, read_stored, read_table, run_folder
from tessera.sources.ratings import (flatten_probe, flatten_ratings, parse_probe_lines, parse_rating_lines, parse_titles,
                                     read_merged_ratings)

TOP_N = 15
MIN_RATINGS = 15


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_ratings(read_table(spark, data_dir, "rating_lines"))[0]


def probe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_probe(read_table(spark, data_dir, "probe_lines"))[0]


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_titles(read_table(spark, data_dir, "title_lines"))[0]


def rating_files_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings, one per (user, item): latest date, then higher rating. Writes the
    ratings table and a quarantine of bad lines with their reason."""
    ratings, bad = flatten_ratings(read_table(spark, data_dir, "rating_lines"))
    base = run_folder(spark, "rating_files_flatten")
    ratings.write.parquet(f"{base}/ratings")
    bad.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/ratings")


def probe_files_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, bad = flatten_probe(read_table(spark, data_dir, "probe_lines"))
    base = run_folder(spark, "probe_files_flatten")
    pairs.write.parquet(f"{base}/pairs")
    bad.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/pairs")


def title_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    titles, bad = parse_titles(read_table(spark, data_dir, "title_lines"))
    base = run_folder(spark, "title_lines_parse")
    titles.write.parquet(f"{base}/titles")
    bad.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/titles")


def _merged_lines(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    r = ratings_table(spark, data_dir)
    line = F.concat(r.item_id.cast("string"), F.lit(", "), r.user_id.cast("string"), F.lit(","),
                    r.rating.cast("int").cast("string"), F.lit(","), F.date_format("rated_on", "yyyy-MM-dd"))
    out = cut_lineage(r.select("item_id", "user_id", line.alias("line")))
    out.select("line").write.text(path)
    return out


def merged_ratings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """'<item>, <user>,<rating>,<YYYY-MM-DD>' lines for readers that take item-first files."""
    return _merged_lines(spark, data_dir, f"{run_folder(spark, 'merged_ratings_export')}/lines")


def merged_ratings_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the merged item-first lines and reads the text back into ratings."""
    path = f"{run_folder(spark, 'merged_ratings_read')}/lines"
    _merged_lines(spark, data_dir, path)
    return read_merged_ratings(spark, path)


def ratings_date_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings keyed by the second their date begins (UTC) and folded by date into ten groups, one folder each."""
    days = F.unix_date("rated_on")
    folded = ratings_table(spark, data_dir).select(
        "user_id", "item_id", "rating", (days.cast("long") * 86400).alias("rated_seconds"), F.pmod(days, F.lit(10)).alias("fold"))
    path = f"{run_folder(spark, 'ratings_date_folds')}/ratings"
    folded.write.partitionBy("fold").parquet(path)
    return spark.read.parquet(path)


def ratings_every_kth(spark: SparkSession, data_dir: str, k: int = 5_000_000) -> DataFrame:
    """Every ``k``-th good rating line in file order, from the first: a spot check over the whole dump."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines")).where("reason is null")
    good = cut_lineage(parsed.select("file_path", "line_no", "item_id", "user_id", "rating"))
    return global_row_number(good, ["file_path", "line_no"], "number").where(F.col("number") % k == 0).drop("number")


def split_by_probe(ratings: DataFrame, probe: DataFrame) -> DataFrame:
    """Ratings with ``in_probe``: a left join on the distinct probe pairs."""
    marked = probe.select("user_id", "item_id").distinct().withColumn("in_probe", F.lit(True))
    return ratings.join(marked, ["user_id", "item_id"], "left").withColumn(
        "in_probe", F.coalesce(F.col("in_probe"), F.lit(False)))


def ratings_probe_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and probe ratings; writes both as headed CSVs of user, item, rating and a
    one-line report of probe pairs that have no rating."""
    ratings = ratings_table(spark, data_dir)
    probe = probe_pairs(spark, data_dir)
    base = run_folder(spark, "ratings_probe_split")
    split_by_probe(ratings, probe).write.parquet(f"{base}/split")
    split = spark.read.parquet(f"{base}/split")
    for flag, name in ((False, "training"), (True, "probe")):
        split.where(F.col("in_probe") == flag).select("user_id", "item_id", "rating").write.option(
            "header", True).csv(f"{base}/{name}_csv")
    unmatched = probe.join(split.where("in_probe"), ["user_id", "item_id"], "left_anti")
    write_single_csv(unmatched.agg(F.count(F.lit(1)).alias("probe_pairs_without_rating")), f"{base}/report")
    return split


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ratings_table(spark, data_dir)
    return r.agg(F.count_distinct("item_id").alias("n_items"), F.count_distinct("user_id").alias("n_users"),
                 F.count(F.lit(1)).alias("n_ratings"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ratings_table(spark, data_dir)
    total = r.agg(F.count(F.lit(1)).alias("_total"))
    counts = r.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.crossJoin(F.broadcast(total)).select(  # one-row table
        "rating", "n_ratings", (F.lit(100.0) * F.col("n_ratings") / F.col("_total")).alias("percent"))


def rating_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by number of ratings, in buckets up to each power of two; sizes candidate lists before recommending."""
    users = ratings_table(spark, data_dir).groupBy("user_id").agg(F.count("*").alias("n"))
    bucket = F.when(F.col("n") == 1, F.lit(1).cast("long")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.col("n") - 1))))
    return users.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n_users"), F.sum("n").alias("n_ratings"))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.item_rating_stats(ratings_table(spark, data_dir))


def user_probe_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with training ratings: sorted distinct rated items and probe items.
    Each list is bounded by the catalogue size."""
    split = split_by_probe(ratings_table(spark, data_dir), probe_pairs(spark, data_dir))
    rated = split.where(~F.col("in_probe")).groupBy("user_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("rated_items"))
    probes = probe_pairs(spark, data_dir).groupBy("user_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("probe_items"))
    return rated.join(probes, "user_id", "left").select(
        "user_id", "rated_items",
        F.coalesce(F.col("probe_items"), F.array().cast("array<int>")).alias("probe_items"))


def rating_matrix_export(spark: SparkSession, data_dir: str, users: list[int] | None = None) -> DataFrame:
    """Long item x requested-user matrix (mean rating, NULL when absent); writes the pivot
    with one column per requested user (default: the 20 most active users)."""
    r = ratings_table(spark, data_dir)
    users = users if users is not None else rec.most_active_users(r, 20)
    mine = r.where(F.col("user_id").isin(users))
    items = mine.select("item_id").distinct()
    grid = items.withColumn("user_id", F.explode(F.array(*[F.lit(int(u)) for u in users])))
    cells = mine.groupBy("item_id", "user_id").agg(F.avg("rating").alias("rating"))
    long = grid.join(cells, ["item_id", "user_id"], "left").select("item_id", "user_id", "rating")
    base = run_folder(spark, "rating_matrix_export")
    long.write.parquet(f"{base}/long")
    long = spark.read.parquet(f"{base}/long")
    long.groupBy("item_id").pivot("user_id", [int(u) for u in users]).agg(F.first("rating")).write.option(
        "header", True).csv(f"{base}/pivot")
    return long


def _probe_training(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_by_probe(ratings_table(spark, data_dir), probe_pairs(spark, data_dir))
    return split.persist(StorageLevel.MEMORY_AND_DISK)


def _eval_probe(model, train: DataFrame, probe: DataFrame) -> DataFrame:
    mean = train.agg(F.avg("rating").alias("_mean"))
    scored = rec.predict_pairs(model, probe).crossJoin(F.broadcast(mean))  # one-row table
    ok = F.col("predicted").isNotNull()
    return scored.agg(
        F.count(F.when(ok, 1)).alias("n_scored"),
        F.sqrt(F.avg(F.when(ok, (F.col("predicted") - F.col("rating")) ** 2))).alias("rmse"),
        F.sqrt(F.avg(F.when(ok, (F.col("_mean") - F.col("rating")) ** 2))).alias("mean_rmse"))


def als_probe_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS (rank 10, 10 iterations, regularisation 0.09, seed 10) on non-probe ratings; RMSE
    on probe ratings whose user and item were trained, against the training mean."""
    split = _probe_training(spark, data_dir)
    try:
        train = split.where(~F.col("in_probe"))
        probe = split.where(F.col("in_probe"))
        model = rec.fit_als(train)
        counts = split.agg(F.count(F.when(~F.col("in_probe"), 1)).alias("n_train"),
                           F.count(F.when(F.col("in_probe"), 1)).alias("n_probe"))
        return materialize(spark, counts.crossJoin(_eval_probe(model, train, probe)),  # one-row tables
                           "als_probe_rmse")
    finally:
        split.unpersist()


def probe_predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted rating for every user line of the probe files, also written as text in the files' own form.

    The model is that of ``als_probe_rmse``; pairs it can't score get the training mean.
    """
    base = run_folder(spark, "probe_predictions_export")
    split = _probe_training(spark, data_dir)
    try:
        train = split.where(~F.col("in_probe"))
        lines = cut_lineage(parse_probe_lines(read_table(spark, data_dir, "probe_lines")).where("reason is null"))
        mean = train.agg(F.avg("rating").alias("mean"))
        (rec.predict_pairs(rec.fit_als(train), lines.where("not is_header"))
         .crossJoin(F.broadcast(mean))  # one-row table
         .select("file_path", "line_no", "item_id", "user_id", F.coalesce(F.col("predicted").cast("double"), "mean").alias("predicted"))
         .write.parquet(f"{base}/predictions"))
    finally:
        split.unpersist()
    out = spark.read.parquet(f"{base}/predictions")
    text = (lines.where("is_header").select("file_path", "line_no", "line")
            .unionByName(out.select("file_path", "line_no", F.col("predicted").cast("string").alias("line"))))
    (text.repartition("file_path").sortWithinPartitions("file_path", "line_no")
     .select("file_path", "line").write.partitionBy("file_path").text(f"{base}/files"))
    return out


ALS_RANKS = [50, 80, 100]
ALS_REGS = [0.01, 0.02, 0.03, 0.05, 0.07, 1.0, 1.5, 2.0, 2.5]
ALS_ITERATIONS = [20, 50, 100]


def als_grid_search(spark: SparkSession, data_dir: str, ranks=None, regs=None, iterations=None,
                    parallelism: int = 4) -> DataFrame:
    """Grid over rank, regularisation and iterations scored by probe-set RMSE. Fits run as
    concurrent Spark jobs; the strictly lowest RMSE wins, earlier grid points on ties. The
    winning model is saved as fitted, in the run's folder."""
    grid = [(r, g, i) for r in (ranks or ALS_RANKS) for g in (regs or ALS_REGS)
            for i in (iterations or ALS_ITERATIONS)]
    split = _probe_training(spark, data_dir)
    try:
        train = split.where(~F.col("in_probe"))
        probe = split.where(F.col("in_probe"))

        def run(point):
            rank, reg, iters = point
            model = rec.fit_als(train, rank=rank, iterations=iters, reg=reg)
            return _eval_probe(model, train, probe).first()["rmse"], model

        scores, best, winner = [], None, None
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for score, model in pool.map(run, grid):
                if score is not None and (best is None or score < scores[best]):
                    best, winner = len(scores), model
                scores.append(score)
        if winner:
            winner.save(f"{run_folder(spark, 'als_grid_search')}/model")
        rows = [(r, float(g), it, s, i == best) for i, ((r, g, it), s) in enumerate(zip(grid, scores))]
        out = spark.createDataFrame(rows, "rank int, reg_param double, iterations int, "
                                          "validation_rmse double, is_best boolean")
        return materialize(spark, out, "als_grid_search")
    finally:
        split.unpersist()


def _recommend(model, ratings: DataFrame, titles: DataFrame, users, n: int, t: int) -> DataFrame:
    cands = rec.unrated_candidates(ratings, titles, users, t)
    scored = rec.predict_pairs(model, cands).where(F.col("predicted").isNotNull())
    return rec.top_n(scored, n, titles)


def recommend_top_n(spark: SparkSession, data_dir: str, users: list[int] | None = None,
                    n: int = TOP_N, threshold: int = MIN_RATINGS) -> DataFrame:
    """Top ``n`` unrated catalogue items with at least ``threshold`` ratings for the requested
    users (default: the 5 most active), from ALS fitted on all ratings."""
    ratings = ratings_table(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        users = users if users is not None else rec.most_active_users(ratings, 5)
        model = rec.fit_als(ratings)
        out = _recommend(model, ratings, catalogue(spark, data_dir), users, n, threshold)
        return materialize(spark, out, "recommend_top_n")
    finally:
        ratings.unpersist()


def unrated_candidates(spark: SparkSession, data_dir: str, users: list[int] | None = None,
                       threshold: int = MIN_RATINGS) -> DataFrame:
    ratings = ratings_table(spark, data_dir)
    users = users if users is not None else rec.most_active_users(ratings, 5)
    return rec.unrated_candidates(ratings, catalogue(spark, data_dir), users, threshold).select(
        "user_id", "item_id")


def top_n_fixed_factors(spark: SparkSession, data_dir: str, users: list[int] | None = None,
                        n: int = TOP_N, threshold: int = MIN_RATINGS) -> DataFrame:
    """Top-N from built (not learned) rank-10 factors, so results are exactly checkable."""
    ratings = ratings_table(spark, data_dir)
    users = users if users is not None else rec.most_active_users(ratings, 5)
    cands = rec.unrated_candidates(ratings, catalogue(spark, data_dir), users, threshold)
    scored = cands.withColumn("predicted", rec.built_dot(F.col("user_id"), F.col("item_id")))
    return rec.top_n(scored, n, catalogue(spark, data_dir))


def fixed_factor_probe_rmse(spark: SparkSession, data_dir: str, offset: float = 3.6) -> DataFrame:
    """Probe ratings with built-factor predictions (dot product + 3.6) and their error."""
    split = split_by_probe(ratings_table(spark, data_dir), probe_pairs(spark, data_dir))
    probe = split.where(F.col("in_probe"))
    pred = rec.built_dot(F.col("user_id"), F.col("item_id")) + F.lit(offset)
    out = probe.select("user_id", "item_id", "rating", pred.alias("predicted"))
    return out.withColumn("error", F.col("predicted") - F.col("rating"))


def rating_offset_predictions(spark: SparkSession, data_dir: str, shrink: float = 10.0) -> DataFrame:
    """Probe ratings predicted as the mean training rating plus an item's and a user's offset: the yardstick for factor models.

    An offset is the sum of what is left of its training ratings over their number plus ``shrink``, so few ratings move it
    little; without any it is 0. The root mean squared error is written as a one-line report.
    """
    split = cut_lineage(split_by_probe(ratings_table(spark, data_dir), probe_pairs(spark, data_dir)))
    training = split.where(~F.col("in_probe")).select("user_id", "item_id", "rating")
    mean = training.agg(F.avg("rating").alias("mean")).where(F.col("mean").isNotNull())  # at most one row

    def offsets(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.groupBy(key).agg((F.sum("left") / (F.count("left") + shrink)).alias(name))

    left = training.crossJoin(F.broadcast(mean)).select("user_id", "item_id", (F.col("rating") - F.col("mean")).alias("left"))
    items = cut_lineage(offsets(left, "item_id", "item_offset"))
    users = offsets(left.join(items, "item_id").withColumn("left", F.col("left") - F.col("item_offset")), "user_id", "user_offset")
    probe = split.where(F.col("in_probe")).select("user_id", "item_id", F.col("rating").cast("double")).crossJoin(F.broadcast(mean))
    predicted = F.col("mean") + F.coalesce("item_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0))
    out = materialize(spark, probe.join(items, "item_id", "left").join(users, "user_id", "left").select(
        "user_id", "item_id", "rating", predicted.alias("predicted")), "rating_offset_predictions")
    error = out.agg(F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)).alias("rmse"))
    write_single_csv(error, f"{run_folder(spark, 'rating_offset_predictions')}/report")
    return out


def refit_recommend_for_new_user(spark: SparkSession, data_dir: str, new_ratings: DataFrame,
                                 n: int = TOP_N, threshold: int = MIN_RATINGS) -> DataFrame:
    """Validate a new user's (item_id, rating) table, append it to the ratings, refit ALS and
    recommend for the new user (id = 1 + the largest user id).

    Ratings 1-5 are kept and 0 (unseen) skipped; any other value, or nothing left,
    fails the job before any fitting.
    """
    bad = new_ratings.where(~F.col("rating").isin(0, 1, 2, 3, 4, 5) | F.col("rating").isNull())
    first_bad = bad.limit(1).collect()
    if first_bad:
        raise ValueError(f"invalid rating for item {first_bad[0]['item_id']}: {first_bad[0]['rating']}")
    kept = new_ratings.where(F.col("rating").between(1, 5))
    if not kept.limit(1).collect():
        raise ValueError("no ratings left after skipping unseen items")
    ratings = ratings_table(spark, data_dir)
    new_id = ratings.agg(F.max("user_id")).first()[0] + 1
    additions = kept.select(F.lit(new_id).cast("int").alias("user_id"), F.col("item_id").cast("int"),
                            F.col("rating").cast("double"), F.current_date().alias("rated_on"))
    base = run_folder(spark, "new_user_refit_recommend")
    ratings.write.parquet(f"{base}/ratings")
    additions.write.mode("append").parquet(f"{base}/ratings")
    merged = spark.read.parquet(f"{base}/ratings").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = rec.fit_als(merged)
        out = _recommend(model, merged, catalogue(spark, data_dir), [new_id], n, threshold)
        return materialize(spark, out, "new_user_refit_recommend")
    finally:
        merged.unpersist()


# ---------------------------------------------------------------- second catalogue (headed ratings)

LENS = "lens_ratings"


def _lens_split(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.operators.sampling import split_column
    r = read_table(spark, data_dir, LENS)
    keys = ["user_id", "movie_id", "rated_at", "rating"]
    return r.withColumn("split", split_column(keys, {"train": 0.8, "test": 0.2}, 1234))


def _lens_model(train: DataFrame):
    return rec.fit_als(train, rank=10, iterations=5, reg=0.01, seed=10, item="movie_id")


def lens_als_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 keyed split of the rows, ALS (5 iterations, regularisation 0.01, rank 10); test
    RMSE over scored rows against the training mean."""
    data = _lens_split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(F.col("split") == "train")
        test = data.where(F.col("split") == "test")
        model = _lens_model(train)
        counts = data.agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
                          F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
        return materialize(spark, counts.crossJoin(_eval_probe(model, train, test)), "lens_als_eval")
    finally:
        data.unpersist()


def lens_user_ranking(spark: SparkSession, data_dir: str, user: int = 11) -> DataFrame:
    """One user's test rows ranked by predicted rating (unscored rows last)."""
    data = _lens_split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(F.col("split") == "train")
        mine = data.where((F.col("split") == "test") & (F.col("user_id") == user))
        scored = rec.predict_pairs(_lens_model(train), mine)
        w = Window.orderBy(F.col("predicted").desc_nulls_last(), F.col("movie_id"))  # one user's rows
        out = scored.select(F.row_number().over(w).cast("int").alias("rank"), "movie_id", "predicted")
        return materialize(spark, out, "lens_user_ranking")
    finally:
        data.unpersist()


def lens_ratings_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the headed ratings into the stored current-ratings table: one row per
    (user, movie), the latest rated_at winning, then the higher rating.

    The table is kept as versions (``version=N`` folders); a merge reads the newest
    version, unions the updates, keeps the winner per pair and appends version N+1.
    Without ``table_path`` the run starts a table of its own.
    """
    path = table_path or run_folder(spark, "lens_current_ratings")
    updates = read_table(spark, data_dir, LENS).select("user_id", "movie_id", "rating", "rated_at")
    stored = read_stored(spark, path)
    version, current = 0, None
    if stored is not None:
        version = stored.agg(F.max("version")).first()[0]
        current = stored.where(F.col("version") == version).drop("version")
    merged_in = updates if current is None else current.unionByName(updates)
    from tessera.sources.ratings import latest_per_pair
    merged = latest_per_pair(merged_in, "user_id", "movie_id", "rated_at", "rating").select(
        "user_id", "movie_id", "rating", "rated_at")
    merged.withColumn("version", F.lit(version + 1)).write.mode("append").partitionBy("version").parquet(path)
    return spark.read.parquet(path).where(F.col("version") == version + 1).drop("version")


def lens_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.operators.profile import describe_columns
    r = read_table(spark, data_dir, LENS)
    return describe_columns(r, ["user_id", "movie_id", "rating", "rated_at"], as_double=True)
