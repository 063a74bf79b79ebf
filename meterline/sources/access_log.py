"""Parsing raw access-log lines (combined log format) into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Combined log format, anchored at both ends, fields separated by single spaces:
# address, identity, user, [dd/Mon/yyyy:HH:MM:SS +hhmm], "METHOD target PROTOCOL",
# 3-digit status, bytes (digits or -), "referrer", "agent".
COMBINED_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '
    r'"(([A-Z]+) (\S+) ([A-Z]+/[0-9.]+))" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"\z'
)
_GROUPS = 20
_SEP = '"\n'  # no group holds both a quote and a line break, and none that ends in a quote holds a break

# English month abbreviations as they appear in log timestamps, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

PARSED_COLUMNS = ("ip", "identity", "user", "ts", "method", "target", "protocol", "status", "bytes",
                  "referrer", "agent")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once: the parsed columns, ``request`` (the quoted request
    text), the raw ``value`` and a ``parsed`` flag.

    The pattern runs once per line, rewriting a matching line into its groups
    joined by a separator that cannot occur in them, which a split then takes apart. The time is
    the bracketed local time minus its offset, so it is UTC regardless of the
    session time zone; a line whose date does not exist counts as unparsable.
    """
    value = F.col("value")
    matched = value.rlike(COMBINED_LOG_PATTERN)
    groups = F.split(F.regexp_replace(value, COMBINED_LOG_PATTERN,
                                      _SEP.join(f"${i}" for i in range(1, _GROUPS + 1))), _SEP)

    def g(i: int) -> Column:
        return F.get(groups, i - 1)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), g(5)).cast("int")
    local = F.try_make_timestamp_ntz(g(6).cast("int"), month, g(4).cast("int"), g(7).cast("int"),
                                     g(8).cast("int"), g(9).cast("int"))
    sign = F.when(g(10) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_s = (g(11).cast("int") * 3600 + g(12).cast("int") * 60) * sign
    ts = F.when(matched, F.timestamp_add("SECOND", -offset_s, local))
    ok = matched & ts.isNotNull()
    bytes_ = F.when(g(18) != "-", g(18).try_cast("bigint"))
    fields = {
        "ip": g(1), "identity": g(2), "user": g(3), "ts": ts, "method": g(14), "target": g(15),
        "protocol": g(16), "status": g(17).cast("int"), "bytes": bytes_, "referrer": g(19), "agent": g(20),
        "request": g(13),
    }
    return lines.select("value", ok.alias("parsed"), *[F.when(ok, c).alias(n) for n, c in fields.items()])


def parsed_rows(lines: DataFrame) -> DataFrame:
    """Typed columns of the lines that parse."""
    return parse_lines(lines).filter("parsed").select(*PARSED_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """The raw lines that do not parse, unchanged."""
    return parse_lines(lines).filter(~F.col("parsed")).select("value")
