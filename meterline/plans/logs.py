"""Access-log jobs: parsing with a quarantine, and per-client request statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.weblog import access_log_stats as stats
from meterline.operators.weblog import deliveries
from meterline.sources.access_log import COMBINED_LOG_PATTERN, parse_lines, parsed_rows, quarantine
from meterline.sources.storage import run_folder
from meterline.sources.tables import read_table


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the access log; unparsable lines are written unchanged to a quarantine table."""
    lines = read_table(spark, root, "access_lines")
    folder = run_folder(spark, "access_log")
    quarantine(lines).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return parsed_rows(lines)


def access_log_stats(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes per client, user and request line."""
    return stats(parse_lines(read_table(spark, root, "access_lines")))


_FIELDS = ("['ip', 'identity', 'user', 'dd', 'mon', 'yyyy', 'hh', 'mi', 'ss', 'sign', 'oh', 'om', "
           "'request', 'method', 'target', 'protocol', 'status', 'bytes', 'referrer', 'agent']")

PARSED_ACCESS_LINES_SQL = f"""
SELECT value, g.*, try(make_timestamp(CAST(g.yyyy AS BIGINT),
         list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], g.mon),
         CAST(g.dd AS BIGINT), CAST(g.hh AS BIGINT), CAST(g.mi AS BIGINT), CAST(g.ss AS DOUBLE))
       - (CASE WHEN g.sign = '-' THEN -1 ELSE 1 END) * (CAST(g.oh AS INTEGER) * 3600 + CAST(g.om AS INTEGER) * 60)
         * INTERVAL 1 SECOND) AS ts
FROM (SELECT value, regexp_extract(value, '{COMBINED_LOG_PATTERN}', {_FIELDS}) AS g
      FROM access_lines WHERE regexp_full_match(value, '{COMBINED_LOG_PATTERN}'))
"""

PARSE_ACCESS_LOG_SQL = f"""
SELECT ip, identity, "user", ts, method, target, protocol, CAST(status AS INTEGER) AS status,
       CASE WHEN bytes <> '-' THEN CAST(bytes AS BIGINT) END AS bytes, referrer, agent
FROM ({PARSED_ACCESS_LINES_SQL}) WHERE ts IS NOT NULL
"""

ACCESS_LOG_STATS_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL}),
k AS (
  SELECT CASE WHEN "user" <> '"-"' THEN ip END AS ip, CASE WHEN "user" <> '"-"' THEN "user" END AS "user",
         CASE WHEN "user" <> '"-"' THEN request END AS query,
         CASE WHEN bytes <> '-' THEN CAST(bytes AS BIGINT) ELSE 0 END AS b
  FROM p WHERE ts IS NOT NULL
  UNION ALL
  SELECT NULL, NULL, NULL, 0 FROM access_lines
  WHERE NOT regexp_full_match(value, '{COMBINED_LOG_PATTERN}') OR value IS NULL
     OR value IN (SELECT value FROM p WHERE ts IS NULL)
)
SELECT ip, "user", query, count(*) AS requests, CAST(sum(b) AS BIGINT) AS bytes FROM k GROUP BY 1, 2, 3
"""


def trip_file_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly trip file: how often, to how many clients and how completely it was served, and its landed size."""
    return deliveries(parsed_rows(read_table(spark, root, "access_lines")), read_table(spark, root, "landing_files"))


TRIP_FILE_DELIVERY_REPORT_SQL = f"""
WITH p AS (SELECT ip, status, bytes, regexp_extract(split_part(target, '?', 1),
             '^/trip-data/([a-z]+)_tripdata_([0-9]{{4}}-(?:0[1-9]|1[0-2]))\\.parquet$', ['fleet', 'month']) AS f
           FROM ({PARSED_ACCESS_LINES_SQL}) WHERE ts IS NOT NULL),
r AS (SELECT f.fleet AS fleet, f.month AS month, count(*) AS requests, count(*) FILTER (WHERE status <> '200') AS failures,
             count(DISTINCT ip) AS clients, sum(CASE WHEN bytes <> '-' THEN CAST(bytes AS BIGINT) ELSE 0 END) AS bytes_sent
      FROM p WHERE f.fleet <> '' GROUP BY 1, 2),
g AS (SELECT length, regexp_extract(path, '(?:^|/)([a-z]+)_tripdata_([0-9]{{4}}-(?:0[1-9]|1[0-2]))-01\\.parquet$',
                                    ['fleet', 'month']) AS f FROM landing_files),
l AS (SELECT f.fleet AS fleet, f.month AS month, max(length) AS landed_bytes FROM g WHERE f.fleet <> '' GROUP BY 1, 2)
SELECT fleet, month, coalesce(requests, 0) AS requests, coalesce(failures, 0) AS failures, coalesce(clients, 0) AS clients,
       CAST(coalesce(bytes_sent, 0) AS BIGINT) AS bytes_sent, landed_bytes
FROM r FULL JOIN l USING (fleet, month)
"""
