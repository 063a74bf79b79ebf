"""Catalog tables: managed, external, bucketed and dynamically partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS_PER_BUCKET = 4


def ensure_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def save_bucketed(df: DataFrame, table: str, buckets: int, key: str, sort_by: str | None = None,
                  path: str | None = None) -> None:
    """Save ``df`` as a catalog table bucketed by ``key`` (and sorted within buckets).

    Later joins and aggregations on ``key`` against a table bucketed the same
    way read co-located buckets instead of shuffling. With ``path`` the table
    is external, stored at that location. Rows are brought together by bucket
    first, each bucket in a few parts, so that no task writes to all buckets
    and no busy key fills one task.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    part = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS_PER_BUCKET))
    writer = df.repartition(bucket, part).write.mode("overwrite").format("parquet").bucketBy(buckets, key)
    if sort_by:
        writer = writer.sortBy(sort_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def create_partitioned_table(spark: SparkSession, table: str, ddl_columns: str, partition_column: str,
                             location: str | None = None) -> None:
    """Create a Parquet catalog table partitioned by ``partition_column`` if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}) USING parquet "
              f"PARTITIONED BY ({partition_column}){where}")


def insert_overwrite_partitions(df: DataFrame, table: str) -> None:
    """Insert by position, replacing only the partitions present in ``df``."""
    df.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)


def register_external(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Register files at ``path`` as an external table, in place of one registered before; its files stay."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is not an external table")
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source=fmt)


def drop_other_partitions(table: str, column: str, kept: DataFrame) -> None:
    """Take the partitions of an external ``table`` whose ``column`` value is not in ``kept`` out of the catalog."""
    spark = kept.sparkSession
    values = {f"{column}={r[0]}" for r in kept.select(column).distinct().collect()}  # one row per partition
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        if row[0] not in values:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION ({row[0]})")


def shared_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a global temporary view, visible to every session of the application."""
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.table(f"global_temp.{name}")
