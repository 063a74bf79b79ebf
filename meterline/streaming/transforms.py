"""Streaming transformations: each accepts any streaming DataFrame and returns one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.calendar import micros_between
from meterline.functions.text import space_split_words


def words(lines: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per space-separated word (empty words kept); NULL texts give none."""
    return lines.filter(F.col(text_column).isNotNull()).select(
        F.explode(space_split_words(F.col(text_column))).alias("word"))


def running_word_counts(lines: DataFrame, text_column: str = "text") -> DataFrame:
    """Running totals per word (a stateful aggregation; use complete or update output)."""
    return words(lines, text_column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def window_counts(df: DataFrame, ts: str, size: str, slide: str, keys: list[str]) -> DataFrame:
    """Counts per sliding event-time window and key; window starts align to multiples of ``slide``."""
    w = F.window(F.col(ts), size, slide)
    return (df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("trips_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "trips_count"))


def error_rates(parsed: DataFrame, size: str, slide: str, threshold: float = 0.05) -> DataFrame:
    """Per window and client: requests, non-200 failures, their share and whether it exceeds ``threshold``."""
    w = F.window(F.col("ts"), size, slide)
    agg = parsed.groupBy(w.alias("w"), "ip").agg(F.count(F.lit(1)).alias("requests"),
                                                  F.count(F.when(F.col("status") != 200, 1)).alias("failures"))
    rate = F.col("failures") / F.col("requests")
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ip", "requests",
                      "failures", rate.alias("error_rate"), (rate > threshold).alias("flagged"))


def window_clients(parsed: DataFrame, size: str, slide: str) -> DataFrame:
    """(window, ip) pairs seen, the state from which exact distinct clients per window are counted."""
    w = F.window(F.col("ts"), size, slide)
    return parsed.groupBy(w.alias("w"), "ip").agg(F.count(F.lit(1)).alias("n"))


def sessions(events: DataFrame, key: str, ts: str, gap: str) -> DataFrame:
    """Per-key sessions in which each next event comes less than ``gap`` after the one before.

    Returns start, end (last event + gap), length, number of events and the last event.
    Session windows also join events that are exactly their gap apart, so theirs is a microsecond shorter.
    """
    sw = F.session_window(F.col(ts), f"{gap} -1 microseconds")
    agg = events.groupBy(key, sw.alias("s")).agg(F.count(F.lit(1)).alias("num_events"), F.max(ts).alias("last_event"))
    return agg.select(key, F.col("s.start").alias("session_start"),
                      (F.col("last_event") + F.expr(f"INTERVAL '{gap}'")).alias("session_end"),
                      F.floor(micros_between(F.col("s.start"), F.col("last_event")) / 1000).cast("bigint").alias("duration_ms"),
                      "num_events", "last_event")


def grep_count(lines: DataFrame, needle: str) -> DataFrame:
    """One running row: lines containing ``needle`` and all lines."""
    return lines.agg(F.count(F.when(F.col("value").contains(needle), 1)).alias("matches"),
                     F.count(F.lit(1)).alias("lines"))


def fleet_moments(trips: DataFrame, value: str) -> DataFrame:
    """Running count, mean and sample variance of ``value`` per fleet."""
    v = F.col(value)
    return trips.filter(v.isNotNull()).groupBy("taxi_type").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"))
