"""Storage jobs: ORC and Avro copies, bucketed and partitioned catalog tables, partition upserts."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import gold
from meterline.plans.trips import BRONZE_SQL, load_bronze
from meterline.sources import catalog
from meterline.sources.files import read_avro, write_avro, write_orc
from meterline.sources.storage import run_folder
from meterline.sources.tables import read_table, table_path

ORC_COLUMNS = ["taxi_type", "pickup_ts", "pickup_location_id", "trip_distance", "total_amount", "store_and_fwd_flag"]


def bronze_orc_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Bronze columns stored as ORC with a bloom filter on pickup zone, read back."""
    path = run_folder(spark, "orc") + "/bronze"
    write_orc(load_bronze(spark, root).select(*ORC_COLUMNS), path, bloom_columns=["pickup_location_id"])
    return spark.read.orc(path).select(*ORC_COLUMNS)


BRONZE_ORC_ROUNDTRIP_SQL = f"SELECT {', '.join(ORC_COLUMNS)} FROM ({BRONZE_SQL})"

# Avro reader schema: LocationID and Zone projected, plus a new nullable field with a NULL default.
ZONE_READER_SCHEMA = json.dumps({
    "type": "record", "name": "topLevelRecord",
    "fields": [
        {"name": "LocationID", "type": ["int", "null"]},
        {"name": "Zone", "type": ["string", "null"]},
        {"name": "note", "type": ["null", "string"], "default": None},
    ],
})


def zones_avro_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup stored as Avro and read through a projecting reader schema."""
    path = run_folder(spark, "avro") + "/zones"
    write_avro(read_table(spark, root, "taxi_zones"), path)
    return read_avro(spark, path, ZONE_READER_SCHEMA).select("LocationID", "Zone", "note")


ZONES_AVRO_ROUNDTRIP_SQL = "SELECT LocationID, Zone, CAST(NULL AS VARCHAR) AS note FROM taxi_zones"

BUCKETED_COLUMNS = ["taxi_type", "pickup_ts", "pickup_location_id", "total_amount"]


def bronze_bucketed_table(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """Bronze saved as a catalog table with 64 buckets on pickup zone, sorted by pickup time, read back."""
    name = f"bronze_by_zone_{uuid.uuid4().hex[:12]}"
    catalog.save_bucketed(load_bronze(spark, root).select(*BUCKETED_COLUMNS), name, buckets, "pickup_location_id",
                          sort_by="pickup_ts", path=run_folder(spark, "bucketed") + "/" + name)
    return spark.table(name).select(*BUCKETED_COLUMNS)


BRONZE_BUCKETED_TABLE_SQL = f"SELECT {', '.join(BUCKETED_COLUMNS)} FROM ({BRONZE_SQL})"


def gold_catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts kept in a catalog table partitioned by year, loaded by dynamic partition insert.

    The zone lookup is registered beside it as an external table over its file.
    """
    catalog.ensure_database(spark, "gold")
    table = "gold.trips_per_month_by_year"
    location = run_folder(spark, "catalog") + "/trips_per_month_by_year"
    catalog.create_partitioned_table(spark, table, "pickup_month int, taxi_type string, trips_count bigint, pickup_year int",
                                     "pickup_year", location)
    counts = gold.trips_per_month(load_bronze(spark, root)).select("pickup_month", "taxi_type", "trips_count",
                                                                     "pickup_year")
    catalog.insert_overwrite_partitions(counts, table)
    catalog.drop_other_partitions(table, "pickup_year", counts)
    catalog.register_external(spark, "gold.taxi_zones_external", table_path(root, "taxi_zones"))
    return spark.table(table).select("pickup_month", "taxi_type", "trips_count", "pickup_year")


GOLD_CATALOG_TABLES_SQL = f"""
WITH bronze AS ({BRONZE_SQL})
SELECT pickup_month, taxi_type, count(*) AS trips_count, pickup_year FROM bronze GROUP BY ALL
"""

UPSERT_COLUMNS = ["pickup_ts", "taxi_type", "pickup_location_id", "total_amount", "pickup_year", "pickup_month"]


def upsert_month(batch: DataFrame, table_path_: str, year: int, month: int) -> None:
    """Replace one stored month by its rows in ``batch``, also if there are none; other months stay untouched."""
    rows = batch.filter((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
    rows.select(*[c for c in UPSERT_COLUMNS if c not in ("pickup_year", "pickup_month")]).write.mode("overwrite").parquet(
        f"{table_path_}/pickup_year={year}/pickup_month={month}")


def read_upserted(spark: SparkSession, table_path_: str) -> DataFrame:
    return spark.read.parquet(table_path_).select(
        "pickup_ts", "taxi_type", "pickup_location_id", "total_amount",
        F.col("pickup_year").cast("int"), F.col("pickup_month").cast("int"))
