"""Trip files of each fleet: declared schemas, scans and schema conformance.

A fleet is configuration only (name, pickup/dropoff column names, declared
schema), so adding a fleet needs no new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.casts import exact_cast

_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared yellow trip schema, in delivered column order.
YELLOW_SCHEMA = _schema(
    ("VendorID", _I),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _I),
    ("trip_distance", _D),
    ("RatecodeID", _I),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("payment_type", _I),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
)

# Declared green trip schema, in delivered column order.
GREEN_SCHEMA = _schema(
    ("VendorID", _I),
    ("lpep_pickup_datetime", _TS),
    ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S),
    ("RatecodeID", _I),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("passenger_count", _I),
    ("trip_distance", _D),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("ehail_fee", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("payment_type", _I),
    ("trip_type", _I),
    ("congestion_surcharge", _D),
)


@dataclass(frozen=True)
class Fleet:
    """One fleet's delivery contract."""

    name: str
    pickup_column: str
    dropoff_column: str
    schema: T.StructType

    def file_stem(self) -> str:
        return f"{self.name}_trips"


YELLOW = Fleet("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", YELLOW_SCHEMA)
GREEN = Fleet("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", GREEN_SCHEMA)
FLEETS: tuple[Fleet, ...] = (YELLOW, GREEN)


def scan_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read every trip file matching ``path`` (a file, folder or glob), whatever its month.

    Types come from the file footers; ``conform_schema`` turns them into the
    declared ones. Nothing is pruned by file name: a trip belongs to its pickup
    month, not to the month of the file that delivered it.
    """
    return spark.read.parquet(path)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One projection giving exactly the declared columns, in declared order.

    Present columns are cast with ``exact_cast`` (a non-whole or out-of-range
    value becomes NULL, the row stays); absent ones become typed NULLs. Rows
    are never filtered.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in stored:
            cols.append(exact_cast(F.col(field.name), stored[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
