"""Aggregates over parsed access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def access_log_stats(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, query) from the output of ``parse_lines``.

    ``query`` is the quoted request text. Lines whose user is a quoted dash,
    and lines that do not parse, share one all-NULL key; a '-' byte count and
    an unparsable line add 0 bytes.
    """
    keyed = F.col("parsed") & (F.col("user") != '"-"')
    return parsed.groupBy(
        F.when(keyed, F.col("ip")).alias("ip"), F.when(keyed, F.col("user")).alias("user"),
        F.when(keyed, F.col("request")).alias("query"),
    ).agg(F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce(F.col("bytes"), F.lit(0))).cast("bigint").alias("bytes"))


MONTHLY_FILE = r"([a-z]+)_tripdata_(\d{4}-(?:0[1-9]|1[0-2]))"  # fleet and month of a trip file's name


def deliveries(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Requests, failures, clients and bytes sent per monthly trip file (fleet, month), and its landed size.

    ``requests`` are parsed log rows and ``landed`` lists files by path and
    length. Files that were requested or have landed get a row; landed_bytes
    is NULL for those that have not.
    """
    def named(df: DataFrame, name: F.Column, pattern: str) -> DataFrame:
        both = [F.regexp_extract(name, pattern, i).alias(c) for i, c in ((1, "fleet"), (2, "month"))]
        return df.select(*both, *df.columns).filter(F.col("fleet") != "")

    asked = named(requests, F.substring_index("target", "?", 1), rf"^/trip-data/{MONTHLY_FILE}\.parquet\z")
    served = asked.groupBy("fleet", "month").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") != 200, 1)).alias("failures"),
        F.countDistinct("ip").alias("clients"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes_sent"))
    files = named(landed.select("path", "length"), F.substring_index("path", "/", -1), rf"^{MONTHLY_FILE}-01\.parquet\z")
    sizes = files.groupBy("fleet", "month").agg(F.max("length").alias("landed_bytes"))
    return served.join(sizes, ["fleet", "month"], "full_outer").select(
        "fleet", "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                            for c in ("requests", "failures", "clients", "bytes_sent")], "landed_bytes")
