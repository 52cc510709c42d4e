"""Session helpers: where jobs write their outputs and how they read tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tessera.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    ``tessera.output.dir`` wins when set; otherwise the cluster's checkpoint folder
    (``spark.checkpoint.dir``) is used, since it is the one folder every executor can
    reach. Machine-local temporary folders are never chosen here.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        raise RuntimeError(
            f"no shared output folder: set {CHECKPOINT_DIR_CONF} or {OUTPUT_DIR_CONF}"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{output_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that earlier runs may have stored, or None if nothing is there yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly over the shuffle partitions, before costly work on each row.

    A scan has as many tasks as its files have row groups, which may be few; raw rows are also smaller than their features.
    """
    return df.repartition(shuffle_partitions(df.sparkSession))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a table to the run folder and read it back.

    Used before operators that read their input several times (range sampling, then
    the partitioned pass), so the upstream plan runs once and survives lost executors.
    """
    path = run_folder(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
