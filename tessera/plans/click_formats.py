"""Click-log and impression conversions to LibSVM, namespaced learner text and
bracketed rows. Each is a scan, a projection and a text write: no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import formats as fmt
from tessera.operators.sampling import keyed_sample, nested_split
from tessera.plans.click_profile import click_rows
from tessera.session import cut_lineage, output_root, read_table, run_folder
from tessera.sources.click import INT_COLS, labelled

IMPRESSIONS = "ad_impressions"
IMPRESSION_FEATURES = ["c1", "banner_pos", "site_id", "site_domain", "site_category", "app_id",
                       "app_domain", "app_category", "device_id", "device_ip", "device_model",
                       "device_type", "device_conn_type", "c14", "c15", "c16", "c17", "c18",
                       "c19", "c20", "c21"]


def _write_lines(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "error") -> None:
    """Write the ``line`` column as text, optionally one folder per ``partition_by`` value."""
    if partition_by:
        df.select(partition_by, "line").write.mode(mode).partitionBy(partition_by).text(path)
    else:
        df.select("line").write.mode(mode).text(path)


def click_days_to_libsvm(spark: SparkSession, data_dir: str, first_day: int = 0,
                         last_day: int = 23) -> DataFrame:
    """Labelled rows of the requested days as sparse LibSVM lines, one text folder per day."""
    rows = labelled(click_rows(spark, data_dir).where(F.col("day").between(first_day, last_day)))
    out = rows.select("day", "row_id", fmt.libsvm_sparse_line().alias("line"))
    _write_lines(out, run_folder(spark, "click_days_to_libsvm"), partition_by="day")
    return out


def click_log_to_categorical_libsvm(spark: SparkSession, data_dir: str,
                                    fraction: float = 1.0) -> DataFrame:
    """A keyed sample (seed 42; all rows at fraction 1) of labelled rows as LibSVM with
    zero-filled integers and signed 32-bit categorical values."""
    rows = labelled(keyed_sample(click_rows(spark, data_dir), ["row_id"], fraction, 42))
    out = rows.select("row_id", fmt.libsvm_signed_line().alias("line"))
    _write_lines(out, run_folder(spark, "click_log_to_categorical_libsvm"))
    return out


def click_log_to_token_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled(click_rows(spark, data_dir))
    out = rows.select("row_id", fmt.libsvm_token_line().alias("line"))
    _write_lines(out, run_folder(spark, "click_log_to_token_libsvm"))
    return out


def click_log_to_vw(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled(click_rows(spark, data_dir))
    out = rows.select("row_id", fmt.vw_weighted_line().alias("line"))
    _write_lines(out, run_folder(spark, "click_log_to_vw"))
    return out


def click_log_to_vw_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    out = click_rows(spark, data_dir).select("row_id", fmt.vw_tagged_line().alias("line"))
    _write_lines(out, run_folder(spark, "click_log_to_vw_tagged"))
    return out


def click_log_to_scaled_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max-scaled integers, folded hex categoricals and a bias feature.

    Writes one LibSVM line per labelled row (15 decimals) and the declared dimension
    (the largest index used); returns one row per distinct (row_id, idx).
    """
    rows = labelled(click_rows(spark, data_dir))
    maxima = rows.agg(*[F.max(c).alias(f"_max_{c}") for c in INT_COLS])
    with_max = rows.crossJoin(F.broadcast(maxima))  # one-row table
    pairs = feat.scaled_pairs({c: F.col(f"_max_{c}") for c in INT_COLS})
    encoded = with_max.select("row_id", "label", pairs.alias("pairs"))
    base = run_folder(spark, "click_log_to_scaled_libsvm")
    encoded.write.parquet(f"{base}/encoded")
    encoded = spark.read.parquet(f"{base}/encoded")
    encoded.select(fmt.libsvm_from_pairs(F.col("label"), F.col("pairs")).alias("line")).write.text(
        f"{base}/libsvm")
    encoded.select(F.max(F.element_at("pairs", -1)["idx"]).alias("dimension")).coalesce(1).write.csv(
        f"{base}/dimension", header=True)
    # few rows are delivered twice; only these are shuffled
    repeated = cut_lineage(encoded.groupBy("row_id").count().where("count > 1").select("row_id"))
    once = encoded.join(repeated, "row_id", "left_anti")
    distinct = once.unionByName(encoded.join(repeated, "row_id", "left_semi").dropDuplicates(["row_id"]))
    return distinct.select("row_id", F.explode("pairs").alias("p")).select(
        "row_id", F.col("p.idx").cast("int").alias("idx"), F.col("p.value").cast("double").alias("value"))


# ---------------------------------------------------------------- impressions

def impression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression rows without the header rows left by concatenated files."""
    df = read_table(spark, data_dir, IMPRESSIONS)
    return df.where(F.coalesce(F.col("click") != "click", F.lit(True)))


def impressions_to_vw_flat(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """'<click> | name:value ...' lines, appended to the output folder on every run."""
    rows = impression_rows(spark, data_dir)
    others = [c for c in rows.columns if c != "click"]
    out = rows.select("id", fmt.vw_flat_line("click", others).alias("line"))
    target = out_dir or f"{output_root(spark)}/tessera/impressions_to_vw_flat/lines"
    _write_lines(out, target, mode="append")
    return out


def _strip_quotes(c: str):
    return F.regexp_replace(F.col(c), r'^"(.*)"$', "$1")


def capped_onehot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, split, features`` for impressions: 60/20/20 split by id, capped one-hot fitted
    on train. The per-column width table is bounded (under 1,000 values per kept column)."""
    rows = impression_rows(spark, data_dir).select(
        "id", _strip_quotes("click").alias("click"), *[_strip_quotes(c).alias(c) for c in IMPRESSION_FEATURES])
    rows = cut_lineage(nested_split(cut_lineage(rows), ["id"]))
    train = rows.where(F.col("split") == "train")
    slots = cut_lineage(feat.capped_onehot_slots(train, IMPRESSION_FEATURES))
    # widths are one number per kept column (at most 21 values)
    width_rows = slots.select("column", "width").distinct().collect()
    found = {r["column"]: int(r["width"]) for r in width_rows}
    widths = {c: found[c] for c in IMPRESSION_FEATURES if c in found}
    encoded = feat.apply_capped_onehot(rows, slots, widths, F.col("click").try_cast("int"))
    return encoded.select("id", "split", "features")


def impressions_capped_onehot_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped one-hot impressions, written as '[1, 0, 1]' lines, one folder per split."""
    out = capped_onehot_rows(spark, data_dir)
    base = run_folder(spark, "impressions_capped_onehot_splits")
    out.write.parquet(f"{base}/encoded")
    out = spark.read.parquet(f"{base}/encoded")
    out.select("split", fmt.bracketed(F.col("features")).alias("line")).write.partitionBy(
        "split").text(f"{base}/splits")
    return out
