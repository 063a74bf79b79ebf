"""Shared folders for written tables, stream checkpoints and lineage cuts.

Everything a job writes goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder. When the
session names none, the catalog warehouse (``spark.sql.warehouse.dir``), also
a shared location, holds the work instead. Each run writes into a fresh
sub-folder, so no run ever removes another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "meterline"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, without a trailing slash."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job``."""
    return f"{shared_root(spark)}/{WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has no directory yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/{WORK_SUBDIR}/rdd-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from the written copy.

    Iterative jobs call this every few rounds so that plans stay short and a
    lost executor recomputes from the last written copy, not from the first
    scan. A written table (rather than ``DataFrame.checkpoint``) also starts a
    fresh plan with no constraints carried over from the old one.
    """
    spark = df.sparkSession
    path = run_folder(spark, "lineage")
    df.write.parquet(path)
    return spark.read.parquet(path)
