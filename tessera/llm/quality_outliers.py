"""Quality rules: text statistics, and outliers among them by minimum covariance determinant.

A text's statistics are set against what is usual for its language and source. What is usual
comes from the subset of three quarters of a group's texts whose covariance matrix has the
smallest determinant, so that junk in a group does not widen its own limits. The subset is
found by concentration steps from two starts, each a plain aggregation over all groups at once.
A group's estimate leans towards that of its language, and this towards that of all texts, the
more the fewer texts it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import run_folder

BLANK = r"[\x20\x09-\x0D]"
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Share of a group that its estimate rests on, concentration steps, and how many texts weigh as much as the wider group's estimate.
SUBSET = 0.75
STEPS = 3
LEANING = 1000

#: Normal deviate of the chi-square quantile beyond which a text is an outlier.
CUT_DEVIATE = 8.0

#: What is compared, with the least standard deviation that counts: most clean texts have none of what the last three
#: measure. It is wider for repeats, which have a rule of their own.
FEATURES = {"word_length": 0.05, "symbols": 0.05, "repeated_lines": 0.1, "repeated_words": 0.1}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of every whole text.

    Words are runs of non-blank characters; a null text has none. ``n_repeat_words`` counts the
    words that lie in a window of five words found twice or more in the text.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    split = (docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                         F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "lang", "source", F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                     (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                     F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{BLANK}+")).alias("words")))
    hashed = split.select("doc_id", "lang", "source", "n_symbols", "n_dup_lines", F.size("words").cast("long").alias("n_words"),
                          F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                          _place_bits().alias("bits"),
                          F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # A window's hash gives up its lowest bits to its place, so one sort of numbers brings equal windows together. The few
    # that agree in what is left are compared by their whole hashes.
    last = F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))
    windows = hashed.withColumn("windows", F.sort_array(F.transform(
        F.slice("hashes", 1, last), lambda h, i: _packed(_window_hash(i), i))))
    same = lambda a, b: F.coalesce(F.call_function("shiftright", a, F.col("bits")) == F.call_function("shiftright", b, F.col("bits")), F.lit(False))
    alike = windows.withColumn("alike", F.sort_array(F.transform(
        F.filter("windows", lambda x, i: same(x, F.get("windows", i + 1)) | same(x, F.get("windows", i - 1))),
        lambda x: F.struct(_window_hash(x.bitwiseAND(_mask()).cast("int")).alias("hash"), x.bitwiseAND(_mask()).alias("place")))))
    equal = lambda x, i: F.coalesce(x["hash"] == F.get("alike", i)["hash"], F.lit(False))
    repeated = alike.withColumn("places", F.sort_array(F.transform(
        F.filter("alike", lambda x, i: equal(x, i + 1) | equal(x, i - 1)), lambda x: x["place"])))
    covered = F.aggregate(F.transform("places", lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW).cast("long")))),
                          F.lit(0).cast("long"), lambda a, b: a + b)
    return repeated.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"))


def _place_bits() -> Column:
    """Bits that the number of any word takes."""
    return F.length(F.bin(F.size("words")))


def _window_hash(place: Column) -> Column:
    return F.xxhash64(*(F.get("hashes", place + k) for k in range(WINDOW)))


def _mask() -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1


def _packed(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.bitwise_not(_mask())).bitwiseOR(place.cast("long"))


def _inverse_root(cov: dict[tuple[int, int], Column], p: int) -> tuple[dict, Column]:
    """Cholesky factor of a covariance matrix as columns, and the logarithm of its determinant."""
    low: dict[tuple[int, int], Column] = {}
    for i in range(p):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - low[i, k] * low[j, k], range(j), cov[j, i])
            low[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / low[j, j]
    return low, 2 * reduce(lambda a, b: a + b, (F.log(low[i, i]) for i in range(p)))


def _chi_square(p: int, deviate: float) -> float:
    """Chi-square quantile by its cube-root normal approximation."""
    return p * (1 - 2 / (9 * p) + deviate * (2 / (9 * p)) ** 0.5) ** 3


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table of groups and read it back, so that joins know its size and broadcast it only if it is small."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _factors(columns: list[str], features: dict[str, float]) -> list[Column]:
    """``columns`` with the Cholesky factor ``l*`` and ``log_det`` of the covariances ``c*``."""
    p = len(features)
    least = list(features.values())
    low, log_det = _inverse_root({(j, i): F.col(f"c{j}_{i}") + (F.lit(least[i] ** 2) if i == j else 0)
                                  for i in range(p) for j in range(i + 1)}, p)
    return [*(F.col(c) for c in columns), *(x.alias(f"l{i}_{j}") for (i, j), x in low.items()), log_det.alias("log_det")]


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row from the mean ``m*`` and factor ``l*`` beside it."""
    solved: list[Column] = []
    for i, c in enumerate(names):
        rest = reduce(lambda a, k: a - F.col(f"l{i}_{k}") * solved[k], range(i), F.col(c) - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}_{i}"))
    return reduce(lambda a, b: a + b, (z * z for z in solved))


def robust_estimates(vectors: DataFrame, features: dict[str, float], folder: str) -> DataFrame:
    """Minimum-covariance-determinant estimate of every ``group``: its size ``n``, mean ``m*`` and covariances ``c*``.

    ``features`` names the columns to compare, with the least standard deviation of each.
    """
    names, p = list(features), len(features)

    def estimate(rows: DataFrame, name: str) -> DataFrame:
        """Mean, covariances, Cholesky factor and determinant of each group and start."""
        sums = rows.groupBy("group", "start").agg(
            *(F.avg(c).alias(f"m{i}") for i, c in enumerate(names)),
            *(F.covar_pop(names[j], names[i]).alias(f"c{j}_{i}") for i in range(p) for j in range(i + 1)))
        return _stored(sums.select(*_factors(sums.columns, features)), f"{folder}/{name}")

    def nearest(rows: DataFrame, name: str) -> DataFrame:
        limits = rows.groupBy("group", "start").agg(F.percentile_approx("distance", SUBSET, 1000).alias("limit"))
        return rows.join(_stored(limits, f"{folder}/limit_{name}"), ["group", "start"]).where("distance <= limit")

    middle = _stored(vectors.groupBy("group").agg(F.count("*").alias("n"), *(F.percentile_approx(c, 0.5, 1000).alias(f"mid_{c}") for c in names)),
                     f"{folder}/middle")
    off = vectors.join(middle, "group")
    off = off.select("group", *names, *(F.abs((F.col(c) - F.col(f"mid_{c}")) / features[c]).alias(f"off_{c}") for c in names))
    starts = F.array(F.struct(F.lit(0).alias("start"), reduce(lambda a, b: a + b, (F.col(f"off_{c}") for c in names)).alias("distance")),
                     F.struct(F.lit(1).alias("start"), F.greatest(*(F.col(f"off_{c}") for c in names)).alias("distance")))
    found = estimate(nearest(off.select("group", *names, F.inline(starts)), "step0"), "step0")
    for step in range(1, STEPS + 1):
        rows = vectors.join(found, "group").select("group", "start", *names, _distance(names).alias("distance"))
        found = estimate(nearest(rows, f"step{step}"), f"step{step}")
    best = found.groupBy("group").agg(F.min_by(F.struct(*found.columns[2:]), F.struct("log_det", "start")).alias("best"))
    return best.join(middle.select("group", "n"), "group").select("group", "n", *(F.col(f"best.{c}") for c in found.columns[2:] if c[0] in "mc"))


def robust_distances(vectors: DataFrame, features: dict[str, float], folder: str) -> DataFrame:
    """Squared Mahalanobis distance of every row from the robust estimate of its groups.

    ``groups`` lists the groups of a row from the widest to its own. An estimate is that of a
    mixture: of n texts of the group and ``LEANING`` drawn from the wider one. No size switches
    anything, and a small group that differs from the rest is not rejected for that alone.
    Distances are scaled so that their median is that of a normal distribution, unless that would
    stretch them; the medians lean in the same way. Adds column ``distance``.
    """
    names, p = list(features), len(features)
    levels = len(vectors.select("groups").schema["groups"].dataType.names)
    own = F.col("groups").getField(f"g{levels - 1}")
    every = F.explode(F.array(*(F.col(f"groups.g{k}") for k in range(levels))))
    estimates = _stored(robust_estimates(vectors.select(every.alias("group"), *names), features, folder), f"{folder}/estimates")

    kin = vectors.select("groups.*").distinct()
    for k in range(levels):
        kin = kin.join(estimates.select(F.col("group").alias(f"g{k}"), F.struct("*").alias(f"e{k}")), f"g{k}")
    share = lambda k: F.col(f"e{k}.n") / (F.col(f"e{k}.n") + LEANING)
    kin = _stored(kin.select(F.col(f"g{levels - 1}").alias("own"), *(share(k).alias(f"w{k}") for k in range(1, levels)),
                             *(f"e{k}" for k in range(levels))), f"{folder}/kin")
    leaning = kin.select("*", *(F.col(f"e0.{c}").alias(c) for c in estimates.columns[2:]))
    for k in range(1, levels):
        w, apart = F.col(f"w{k}"), [F.col(f"e{k}.m{i}") - F.col(f"m{i}") for i in range(p)]
        leaning = leaning.select(*kin.columns,
                                 *((F.col(f"m{i}") + w * apart[i]).alias(f"m{i}") for i in range(p)),
                                 *((w * F.col(f"e{k}.c{j}_{i}") + (1 - w) * F.col(f"c{j}_{i}") + w * (1 - w) * apart[j] * apart[i]).alias(f"c{j}_{i}")
                                   for i in range(p) for j in range(i + 1)))
    leaning = _stored(leaning.drop(*(f"e{k}" for k in range(levels))), f"{folder}/leaning")
    leaning = _stored(leaning.select(*_factors(leaning.columns, features)), f"{folder}/factors")
    far = vectors.withColumn("own", own).join(leaning, "own").withColumn("distance", _distance(names))

    medians = _stored(far.select(every.alias("group"), "distance").groupBy("group")
                      .agg((F.percentile_approx("distance", 0.5, 1000) / _chi_square(p, 0.0)).alias("scale")), f"{folder}/medians")
    scales = kin.select("own", *(F.col(f"e{k}.group").alias(f"g{k}") for k in range(levels)), *(f"w{k}" for k in range(1, levels)))
    for k in range(levels):
        scales = scales.join(medians.select(F.col("group").alias(f"g{k}"), F.col("scale").alias(f"s{k}")), f"g{k}")
    scale = reduce(lambda wide, k: F.col(f"w{k}") * F.col(f"s{k}") + (1 - F.col(f"w{k}")) * wide, range(1, levels), F.col("s0"))
    scales = _stored(scales.select("own", scale.alias("scale")), f"{folder}/scales")
    return far.join(scales, "own").select(*vectors.columns, (F.col("distance") / F.greatest("scale", F.lit(1.0))).alias("distance"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics of every text and whether it is kept.

    ``base_failed`` is true for under 10 words or over 20 % repeated ones. Of the others, a
    text is rejected if its statistics lie far outside what is usual for its language and
    source; the fewer texts these have, the more the rest of the language and all other texts
    count. A null text has no words and fails; null language and source are groups like others.
    Returns the columns of ``text_statistics`` without language and source, then
    ``base_failed, kept, distance`` (null if ``base_failed``).
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "quality_outliers")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    text_statistics(docs).withColumn("base_failed", failed).write.parquet(f"{folder}/statistics")
    rows = spark.read.parquet(f"{folder}/statistics")
    words = F.col("n_words") + 20  # so that a short text's shares are not judged by one word
    named = lambda level, *names: F.to_json(F.struct(F.lit(level).alias("level"), *names)).alias(f"g{level}")
    groups = F.struct(named(0), named(1, "lang"), named(2, "lang", "source"))  # from the widest to a text's own; nulls are left out of the names
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    vectors = rows.where("not base_failed").select(
        groups.alias("groups"), *columns,
        F.log((F.col("word_chars") + 100) / words).alias("word_length"), F.sqrt(F.col("n_symbols") / words).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / words).alias("repeated_lines"), F.sqrt(F.col("n_repeat_words") / words).alias("repeated_words"))
    far = robust_distances(vectors, FEATURES, folder)
    return (far.select(*columns, (F.col("distance") <= _chi_square(len(FEATURES), CUT_DEVIATE)).alias("kept"), "distance")
            .unionAll(rows.where("base_failed").select(*columns, F.lit(False), F.lit(None).cast("double"))))
