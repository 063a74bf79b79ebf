"""Streaming jobs: each reads its tables as streams, runs to the end of the available
data with a checkpoint in the shared folder, and returns the final result table."""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.calendar import moment_to_wall_clock, ntz_literal, wall_clock_to_moment
from meterline.functions.distributions import welch_test
from meterline.operators import gold
from meterline.operators.bronze import build_bronze
from meterline.operators.joins import bounded_broadcast
from meterline.operators.models import PAYMENT_FEATURES, payment_rows
from meterline.plans.gold import AVG_COST_BY_PICKUP_LOCATION_SQL, MONTHLY_LONGEST_TRIP_SQL, TRIPS_PER_MONTH_SQL
from meterline.plans.logs import PARSED_ACCESS_LINES_SQL
from meterline.plans.text import DOCUMENT_WORD_COUNT_SQL
from meterline.plans.trips import BRONZE_SQL
from meterline.sources.access_log import parsed_rows
from meterline.sources.files import overwrite_partitions, read_with_schema
from meterline.sources.storage import cut_lineage, run_folder
from meterline.sources.tables import read_table
from meterline.sources.trips import FLEETS
from meterline.streaming import transforms as st
from meterline.streaming.online import (kmeans_update, least_squares_solution, least_squares_update, load_state,
                                        logistic_batch, save_state)
from meterline.streaming.runner import land_files, run_to_end, stream_files, stream_table

log = logging.getLogger(__name__)

BATCHES = 12  # turns, at most, in which the files of a table arrive


def _overwrite(path: str):
    """foreachBatch sink replacing ``path`` with each batch's complete result."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def _complete_result(spark: SparkSession, stream: DataFrame, job: str) -> DataFrame:
    folder = run_folder(spark, job)
    run_to_end(stream, f"{folder}/checkpoint", mode="complete", batch=_overwrite(f"{folder}/result"))
    return spark.read.parquet(f"{folder}/result")


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running word totals over streamed document texts; complete totals after every batch."""
    counts = st.running_word_counts(stream_table(spark, root, "documents"))
    return _complete_result(spark, counts, "stream_word_count").select("word", "count")


STREAM_WORD_COUNT_SQL = DOCUMENT_WORD_COUNT_SQL


def blocklist_counts(spark: SparkSession, lines: DataFrame, blocked: list[str], folder: str) -> DataFrame:
    """Word counts without ``blocked`` words, appended per batch, with a running tally of dropped words.

    Each batch writes its counts under its batch id, replacing any earlier
    attempt of the same batch, so a restart from the checkpoint never counts
    a batch twice. Returns the totals over all batches written so far.
    """
    counts_path, tally_path = f"{folder}/counts", f"{folder}/dropped"

    def batch(df: DataFrame, batch_id: int) -> None:
        ws = df.select(F.explode(F.split(F.col("text"), " ", -1)).alias("word"))
        is_blocked = F.col("word").isin(blocked)
        (ws.filter(~is_blocked).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
         .write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}"))
        (ws.agg(F.count(F.when(is_blocked, 1)).alias("dropped"))
         .write.mode("overwrite").parquet(f"{tally_path}/batch_id={batch_id}"))
        total = spark.read.parquet(tally_path).agg(F.sum("dropped")).first()[0]
        log.info("batch %d: dropped words so far %s", batch_id, total)

    run_to_end(lines.filter(F.col("text").isNotNull()).select("text"), f"{folder}/checkpoint", batch=batch)
    return spark.read.parquet(counts_path).groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


BLOCKED_WORDS = ["a", "b", "c"]


def stream_blocklist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word totals without the blocked words 'a', 'b' and 'c' over streamed document texts."""
    folder = run_folder(spark, "stream_blocklist_counts")
    return blocklist_counts(spark, stream_table(spark, root, "documents", batches=BATCHES), BLOCKED_WORDS, folder)


STREAM_BLOCKLIST_COUNTS_SQL = f"SELECT * FROM ({DOCUMENT_WORD_COUNT_SQL}) WHERE word NOT IN ('a', 'b', 'c')"


def stream_batch_word_counts(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Word counts within each micro-batch of newly arrived text files.

    The document texts are first landed as text files, which the stream takes
    in about ``batches`` turns. Returns (batch_id, word, count).
    """
    folder = run_folder(spark, "stream_batch_word_counts")
    texts = read_table(spark, root, "documents").filter(F.col("text").isNotNull()).select(F.col("text").alias("value"))
    turn = land_files(texts, f"{folder}/landing", batches, fmt="text")
    out = f"{folder}/counts"

    def batch(df: DataFrame, batch_id: int) -> None:
        (st.running_word_counts(df, "value").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    lines = stream_files(spark, f"{folder}/landing", "value string", fmt="text", files_per_batch=turn)
    run_to_end(lines, f"{folder}/checkpoint", batch=batch)
    return spark.read.parquet(out).select(F.col("batch_id").cast("bigint"), "word", "count")


def _bronze_stream(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    return build_bronze({f.name: stream_table(spark, root, f.file_stem(), batches) for f in FLEETS})


def stream_zone_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone over 10-minute windows sliding by 2 minutes of pickup time."""
    counts = st.window_counts(_bronze_stream(spark, root), "pickup_ts", "10 minutes", "2 minutes",
                              ["pickup_location_id"])
    return _complete_result(spark, counts, "stream_zone_window_counts").select(
        "window_start", "window_end", "pickup_location_id", "trips_count")


STREAM_ZONE_WINDOW_COUNTS_SQL = f"""
WITH b AS (SELECT pickup_location_id, time_bucket(INTERVAL 2 MINUTE, pickup_ts) AS s0 FROM ({BRONZE_SQL})),
w AS (SELECT pickup_location_id, s0 - k * INTERVAL 2 MINUTE AS window_start FROM b, range(5) r(k))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, pickup_location_id, count(*) AS trips_count
FROM w GROUP BY 1, 2, 3
"""


def _parsed_log_stream(spark: SparkSession, root: str) -> DataFrame:
    return parsed_rows(stream_table(spark, root, "access_lines"))


def stream_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of non-200 requests per client over 30-hour windows sliding by 2 hours, flagged above 5%."""
    rates = st.error_rates(_parsed_log_stream(spark, root), "30 hours", "2 hours", 0.05)
    return _complete_result(spark, rates, "stream_error_rate").select(
        "window_start", "window_end", "ip", "requests", "failures", "error_rate", "flagged")


def stream_active_clients(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct client addresses per 15-hour window sliding by 2 hours.

    The stream keeps one state row per (window, client); each batch counts
    the clients per window from that complete state.
    """
    folder = run_folder(spark, "stream_active_clients")
    pairs = st.window_clients(_parsed_log_stream(spark, root), "15 hours", "2 hours")
    result = f"{folder}/result"

    def batch(df: DataFrame, batch_id: int) -> None:
        (df.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
         .agg(F.count(F.lit(1)).alias("clients")).write.mode("overwrite").parquet(result))

    run_to_end(pairs, f"{folder}/checkpoint", mode="complete", batch=batch)
    return spark.read.parquet(result)


def stream_trip_zone_enrich(spark: SparkSession, root: str, sample: int = 10) -> DataFrame:
    """Streamed bronze trips inner-joined to the static zone lookup; a sample of each batch is logged."""
    folder = run_folder(spark, "stream_trip_zone_enrich")
    zones = read_table(spark, root, "taxi_zones").select(
        F.col("LocationID").cast("int").alias("pickup_location_id"), F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"))
    joined = (_bronze_stream(spark, root).select("taxi_type", "pickup_ts", "pickup_location_id", "total_amount")
              .join(bounded_broadcast(zones), "pickup_location_id"))
    out = f"{folder}/rows"

    def batch(df: DataFrame, batch_id: int) -> None:
        for row in df.limit(sample).collect():  # a fixed-size sample for display
            log.info("batch %d sample: %s", batch_id, row)
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_to_end(joined, f"{folder}/checkpoint", batch=batch)
    return spark.read.parquet(out).select("taxi_type", "pickup_ts", "pickup_location_id", "total_amount",
                                          "borough", "zone")


STREAM_TRIP_ZONE_ENRICH_SQL = f"""
SELECT b.taxi_type, b.pickup_ts, b.pickup_location_id, b.total_amount, z.Borough AS borough, z.Zone AS zone
FROM ({BRONZE_SQL}) b JOIN taxi_zones z ON b.pickup_location_id = z.LocationID
"""


def stream_grep_count(spark: SparkSession, root: str, needle: str = "yellow_tripdata") -> DataFrame:
    """Lines containing ``needle`` and all lines, over two unioned log streams.

    The log lines are landed into two folders by a seeded random split, so
    every line is in exactly one of the two streams.
    """
    folder = run_folder(spark, "stream_grep_count")
    lines = read_table(spark, root, "access_lines").withColumn("_u", F.rand(7))
    lines.filter(F.col("_u") < 0.5).drop("_u").write.parquet(f"{folder}/part_a")
    lines.filter(F.col("_u") >= 0.5).drop("_u").write.parquet(f"{folder}/part_b")
    a = stream_files(spark, f"{folder}/part_a", "value string")
    b = stream_files(spark, f"{folder}/part_b", "value string")
    counted = st.grep_count(a.unionByName(b), needle)
    return _complete_result(spark, counted, "stream_grep_count_result").select("matches", "lines")


STREAM_GREP_COUNT_SQL = """
SELECT count(*) FILTER (WHERE contains(value, 'yellow_tripdata')) AS matches, count(*) AS lines FROM access_lines
"""


SESSION_SCHEMA = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, duration_ms long, num_events long"


def report_sessions(events: DataFrame, gap: str, folder: str, late: str = "0 seconds") -> list[dict]:
    """Appends the sessions of streamed ``events`` (user_id, ts) to ``folder``/sessions as they expire.

    A session expires when some event of any user comes at least ``late`` after
    its end. It is then written once and leaves the state, which so holds open
    sessions only. Events that come more than ``late`` and the gap after newer
    ones are left out. Returns the progress of the latest batches.
    """
    moments = events.select("user_id", wall_clock_to_moment(F.col("ts")).alias("ts")).withWatermark("ts", late)
    found = st.sessions(moments, "user_id", "ts", gap).select(
        "user_id", *[moment_to_wall_clock(F.col(c)).alias(c) for c in ("session_start", "session_end")], "duration_ms", "num_events")
    return run_to_end(found, f"{folder}/checkpoint", sink_path=f"{folder}/sessions")


def user_sessions(spark: SparkSession, events: DataFrame, gap: str, folder: str, deliveries: int = 4) -> DataFrame:
    """All sessions of the table ``events`` (user_id, ts), which arrives in the order of its times.

    Each delivery lands as files and is taken up by the stream where it stopped.
    A last event without a user, long after all others, ends the open sessions.
    """
    landing = f"{folder}/landing"
    shares = [i / deliveries for i in range(1, deliveries)]
    found = events.agg(F.max("ts"), F.percentile_approx("ts", shares)).first()
    if found[0] is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    starts = [None, *sorted(set(found[1] or [])), None]
    for start, end in zip(starts, starts[1:]):
        part = events if start is None else events.filter(F.col("ts") > ntz_literal(start))
        part = part if end is None else part.filter(F.col("ts") <= ntz_literal(end))
        part.write.mode("append").parquet(landing)
        report_sessions(stream_files(spark, landing, events.schema), gap, folder)
    closing = spark.range(1).select(F.lit(None).cast(events.schema["user_id"].dataType).alias("user_id"),
                                    (ntz_literal(found[0]) + F.expr(f"INTERVAL '{gap}' * 2")).alias("ts"))
    closing.write.mode("append").parquet(landing)
    report_sessions(stream_files(spark, landing, events.schema), gap, folder)
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{folder}/sessions").filter("user_id is not null")


def stream_user_sessions(spark: SparkSession, root: str, gap: str = "10 hours") -> DataFrame:
    """Per-user sessions over streamed events, closed after ``gap`` without events."""
    events = read_table(spark, root, "events").select("user_id", "ts").dropna()
    return user_sessions(spark, events, gap, run_folder(spark, "stream_user_sessions"))


STREAM_USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, ts, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                                 OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 10 HOUR
                            THEN 1 ELSE 0 END AS new_session FROM e),
g AS (SELECT user_id, ts, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 10 HOUR AS session_end,
       CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS BIGINT) AS duration_ms, count(*) AS num_events
FROM g GROUP BY user_id, sid
"""


AB_SCHEMA = ("n_yellow bigint, n_green bigint, mean_yellow double, mean_green double, var_yellow double, "
             "var_green double, t_statistic double, df double, p_value double, significant boolean")


def fleet_ab_test(spark: SparkSession, trips: DataFrame, folder: str, level: float = 0.05) -> DataFrame:
    """(batch_id, Welch test of mean total amount so far) for every batch of streamed ``trips`` with both fleets.

    The stream keeps count, mean and variance per fleet, so each row covers
    everything read up to its batch, also after an earlier one was significant.
    """
    moments = st.fleet_moments(trips, "total_amount")

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = {r.taxi_type: r for r in df.collect()}  # one row per fleet
        found = []
        if "yellow" in rows and "green" in rows:
            y, g = rows["yellow"], rows["green"]
            t, dof, p = welch_test(spark, y.n, y.mean, y["var"] or 0.0, g.n, g.mean, g["var"] or 0.0)
            found = [(y.n, g.n, y.mean, g.mean, y["var"], g["var"], t, dof, p, None if p is None else p < level)]
        spark.createDataFrame(found, AB_SCHEMA).write.mode("overwrite").parquet(f"{folder}/tests/batch_id={batch_id}")

    run_to_end(moments, f"{folder}/checkpoint", mode="complete", batch=batch)
    return spark.read.schema(f"{AB_SCHEMA}, batch_id bigint").parquet(f"{folder}/tests")


def stream_fleet_ab_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch test of mean total amount, yellow against green, over all streamed trips.

    The test is updated after every batch; the first batch with a significant
    difference (p < 0.05) is logged.
    """
    tests = fleet_ab_test(spark, _bronze_stream(spark, root, batches=BATCHES), run_folder(spark, "stream_fleet_ab_test"))
    first = tests.filter("significant").agg(F.min("batch_id")).first()[0]
    log.info("first batch with a significant difference: %s", first)
    return tests.orderBy(F.desc("batch_id")).limit(1).drop("batch_id")


def stream_trip_file_ingest(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Trip files landing one after another, conformed and appended to a bronze table, exactly once.

    Each fleet's table is first landed as files that its stream takes in about
    ``batches`` turns, with the delivered schema cast to the declared one. The
    file sink's log keeps the appends exactly-once across restarts from the
    checkpoint.
    """
    folder = run_folder(spark, "stream_trip_file_ingest")
    streams = {}
    for fleet in FLEETS:
        raw, landing = read_table(spark, root, fleet.file_stem()), f"{folder}/landing/{fleet.name}"
        turn = land_files(raw, landing, batches)
        streams[fleet.name] = stream_files(spark, landing, raw.schema, files_per_batch=turn)
    return ingest_trips(spark, streams, folder)


def ingest_trips(spark: SparkSession, streams: dict[str, DataFrame], folder: str) -> DataFrame:
    """Appends the new rows of each fleet's stream to the bronze table in ``folder``, which is returned."""
    bronze = build_bronze(streams).select("taxi_type", "pickup_ts", "pickup_location_id", "trip_distance",
                                          "total_amount")
    run_to_end(bronze, f"{folder}/checkpoint", sink_path=f"{folder}/bronze")
    return spark.read.parquet(f"{folder}/bronze")


STREAM_TRIP_FILE_INGEST_SQL = f"""
SELECT taxi_type, pickup_ts, pickup_location_id, trip_distance, total_amount FROM ({BRONZE_SQL})
"""


def _windows_sql(size_hours: int, slide_hours: int, select: str, group: str) -> str:
    n = -(-size_hours // slide_hours)
    return f"""
WITH p AS (SELECT ip, status, target, ts FROM ({PARSED_ACCESS_LINES_SQL}) WHERE ts IS NOT NULL),
w AS (SELECT ip, status, target, ts, time_bucket(INTERVAL {slide_hours} HOUR, ts) - k * INTERVAL {slide_hours} HOUR AS window_start
      FROM p, range({n}) r(k))
SELECT window_start, window_start + INTERVAL {size_hours} HOUR AS window_end, {select}
FROM w WHERE window_start + INTERVAL {size_hours} HOUR > ts GROUP BY {group}
"""


STREAM_ERROR_RATE_SQL = _windows_sql(
    30, 2, "ip, count(*) AS requests, count(*) FILTER (WHERE status <> '200') AS failures, "
           "count(*) FILTER (WHERE status <> '200') / count(*) AS error_rate, "
           "count(*) FILTER (WHERE status <> '200') / count(*) > 0.05 AS flagged", "1, 2, 3")

STREAM_ACTIVE_CLIENTS_SQL = _windows_sql(15, 2, "count(DISTINCT ip) AS clients", "1, 2")


def seeded_word_counts(spark: SparkSession, lines: DataFrame, initial: DataFrame, folder: str) -> DataFrame:
    """Running word totals that start from ``initial`` (word, count).

    The stream keeps its own running counts; each batch merges them with the
    initial state (seed count plus stream count, 0 where absent) and replaces
    the result, so totals survive restarts through the stream's checkpoint.
    """
    seed = initial.select("word", F.col("count").cast("bigint").alias("seed"))
    result = f"{folder}/result"

    def batch(df: DataFrame, batch_id: int) -> None:
        merged = df.join(seed, "word", "full_outer").select(
            "word", (F.coalesce("seed", F.lit(0)) + F.coalesce("count", F.lit(0))).cast("bigint").alias("count"))
        merged.write.mode("overwrite").parquet(result)

    run_to_end(st.running_word_counts(lines), f"{folder}/checkpoint", mode="complete", batch=batch)
    return spark.read.parquet(result)


def pickup_centres(spark: SparkSession, trips: DataFrame, folder: str, k: int = 4, decay: float = 0.5) -> DataFrame:
    """Centres of streamed ``trips`` by pickup hour and distance after every batch written to ``folder``.

    Distances are compared by their inverse hyperbolic sine, close to a
    logarithm, so that refunded and extreme distances take part without
    ruling the centres. Each batch goes on from the stored state of the one
    before, so a restart continues and a replayed batch counts once.
    """
    feats = ["pickup_hour", "scaled_distance"]
    points = trips.filter(F.col("trip_distance").isNotNull()).select(
        F.hour("pickup_ts").cast("double").alias("pickup_hour"), F.asinh("trip_distance").alias("scaled_distance"))
    start = {"c": [[3.0 + 18.0 * i / max(k - 1, 1), 1.0 + i / k] for i in range(k)], "w": [0.0] * k}

    def batch(df: DataFrame, batch_id: int) -> None:
        state = load_state(spark, f"{folder}/centres", batch_id - 1) or start
        c, w = kmeans_update(np.array(state["c"]), np.array(state["w"]), df, feats, decay)
        save_state(spark, f"{folder}/centres", batch_id, {"c": c.tolist(), "w": w.tolist()})

    run_to_end(points, f"{folder}/checkpoint", batch=batch)
    saved = spark.read.parquet(f"{folder}/centres")
    parsed = saved.select("batch_id", F.from_json("state", "c array<array<double>>, w array<double>").alias("s"))
    return parsed.select("batch_id", F.posexplode(F.arrays_zip("s.c", "s.w")).alias("cluster", "z")).select(
        F.col("batch_id").cast("bigint"), F.col("cluster").cast("int"), F.col("z.c")[0].alias("pickup_hour"),
        F.sinh(F.col("z.c")[1]).alias("trip_distance"), F.col("z.w").alias("weight"))


def stream_kmeans_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Pickup clusters (hour of day, trip distance) updated per batch, older batches forgotten by half.

    Returns the centres after every batch: (batch_id, cluster, pickup_hour, trip_distance, weight).
    """
    return pickup_centres(spark, _bronze_stream(spark, root, batches=BATCHES), run_folder(spark, "stream_kmeans_pickups"))


def fare_line(spark: SparkSession, trips: DataFrame, folder: str) -> DataFrame:
    """Least-squares line of total amount on distance after every batch of streamed ``trips``.

    The line is learned from yellow trips and scored on the batch's green
    ones. The sums behind it are stored per batch and taken up by the next.
    """
    out = f"{folder}/scores"

    def batch(df: DataFrame, batch_id: int) -> None:
        state = load_state(spark, f"{folder}/sums", batch_id - 1) or {"s": [0.0] * 5}
        sums = least_squares_update(np.array(state["s"]), df.filter(F.col("taxi_type") == "yellow"),
                                    "trip_distance", "total_amount")
        save_state(spark, f"{folder}/sums", batch_id, {"s": sums.tolist()})
        b0, b1 = least_squares_solution(sums)
        scored = df.filter((F.col("taxi_type") == "green") & F.col("trip_distance").isNotNull()
                           & F.col("total_amount").isNotNull())
        err = scored.agg(F.sqrt(F.avg((F.lit(b0) + F.lit(b1) * F.col("trip_distance") - F.col("total_amount")) ** 2))
                         .alias("rmse")).first()["rmse"]
        spark.createDataFrame([(batch_id, int(sums[0]), b0, b1, err)],
                              "batch_id long, n_seen long, intercept double, slope double, rmse double") \
            .write.mode("overwrite").parquet(f"{out}/part={batch_id}")

    run_to_end(trips.select("taxi_type", "trip_distance", "total_amount"), f"{folder}/checkpoint", batch=batch)
    return spark.read.parquet(out).drop("part")


def stream_online_fare_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of total amount on distance learned from the yellow stream batch by batch,
    scoring the green stream with the model as it stands; (batch_id, n_seen, intercept, slope, rmse)."""
    return fare_line(spark, _bronze_stream(spark, root, batches=BATCHES), run_folder(spark, "stream_online_fare_regression"))


def payment_predictions(spark: SparkSession, trips: DataFrame, folder: str, memory: float = 0.5) -> DataFrame:
    """(taxi_type, scored_rows, card_share, accuracy) of card payments predicted for streamed ``trips``.

    Each batch is scored with what earlier ones taught, and then learned from
    by one Newton step, so features need no scaling. Its curvature counts
    earlier batches by ``memory`` to the power of their age: those at the start
    were taken with poor weights. Weights and curvature are stored per batch,
    so a restart goes on from them and a repeated batch counts once. Distances and money enter by their inverse
    hyperbolic sine, close to a logarithm, so that extreme trips do not rule the weights.
    """
    features = [F.asinh(f).alias(f) for f in PAYMENT_FEATURES]
    size = len(features) + 1
    start = {"w": [0.0] * size, "h": np.eye(size).tolist()}

    def batch(df: DataFrame, batch_id: int) -> None:
        state = load_state(spark, f"{folder}/weights", batch_id - 1) or start
        weights, curvature = np.array(state["w"]), np.array(state["h"])
        scored, gradient, more = logistic_batch(weights, payment_rows(df, ("taxi_type",)).select("taxi_type", "label", *features),
                                                PAYMENT_FEATURES, "label", "taxi_type")
        curvature = memory * curvature + more
        weights += np.linalg.solve(curvature, gradient)
        rows = [(name, *counts) for name, counts in scored.items()]
        spark.createDataFrame(rows, "taxi_type string, n long, ones long, right long").write.mode("overwrite").parquet(
            f"{folder}/scores/batch_id={batch_id}")
        save_state(spark, f"{folder}/weights", batch_id, {"w": weights.tolist(), "h": curvature.tolist()})

    run_to_end(trips, f"{folder}/checkpoint", batch=batch)
    scores = spark.read.schema("taxi_type string, n long, ones long, right long, batch_id long").parquet(f"{folder}/scores")
    n = F.sum("n")
    return scores.groupBy("taxi_type").agg(n.alias("scored_rows"), (F.sum("ones") / n).alias("card_share"),
                                           (F.sum("right") / n).alias("accuracy"))


def stream_card_payment_prediction(spark: SparkSession, root: str, batches: int = 12) -> DataFrame:
    """Card or cash predicted for arriving trips by a logistic model that keeps learning from the stream.

    Both fleets' tables are first landed as files that arrive in about ``batches`` turns.
    """
    folder = run_folder(spark, "stream_card_payment_prediction")
    streams = {}
    for fleet in FLEETS:
        raw, landing = read_table(spark, root, fleet.file_stem()), f"{folder}/landing/{fleet.name}"
        turn = land_files(raw, landing, batches)
        streams[fleet.name] = stream_files(spark, landing, raw.schema, files_per_batch=turn)
    return payment_predictions(spark, build_bronze(streams, keep=("payment_type",)), folder)


def kafka_lines(spark: SparkSession, servers: str, topics: str) -> DataFrame:
    """Values of Kafka topics as text lines (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics).load()
    return decode_kafka(raw)


def decode_kafka(records: DataFrame) -> DataFrame:
    """Kafka records (key, value binary, topic, partition, offset, timestamp) to (topic, value string)."""
    return records.select("topic", F.col("value").cast("string").alias("value"))


def kafka_trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """Access-log lines carried as Kafka-shaped records, decoded and counted per requested trip file.

    The log table is first landed as records in the Kafka source's shape; the
    decoding and counting are the same code a live Kafka stream would use.
    """
    folder = run_folder(spark, "kafka_trip_lines")
    lines = read_table(spark, root, "access_lines")
    (lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                  F.lit("access-log").alias("topic"), F.lit(0).alias("partition"),
                  F.monotonically_increasing_id().alias("offset"))
     .write.parquet(f"{folder}/records"))
    schema = spark.read.parquet(f"{folder}/records").schema
    decoded = decode_kafka(stream_files(spark, f"{folder}/records", schema))
    parsed = parsed_rows(decoded)
    files = F.regexp_extract(F.col("target"), r"([a-z]+_tripdata_\d{4}-\d{2})\.parquet", 1)
    counts = parsed.select(files.alias("trip_file")).filter(F.col("trip_file") != "").groupBy("trip_file").agg(
        F.count(F.lit(1)).alias("requests"))
    return _complete_result(spark, counts, "kafka_trip_counts")


def stream_page_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per page over 10-hour windows sliding by 2 hours, whatever their method or status.

    Each batch writes the views of its own lines under its batch id; the
    result adds them up. So there is no state to keep and no line is late.
    """
    folder = run_folder(spark, "stream_page_view_counts")
    keys = ["window_start", "window_end", "target"]

    def batch(df: DataFrame, batch_id: int) -> None:
        views = st.window_counts(df, "ts", "10 hours", "2 hours", ["target"]).withColumnRenamed("trips_count", "views")
        views.write.mode("overwrite").parquet(f"{folder}/views/batch_id={batch_id}")

    run_to_end(_parsed_log_stream(spark, root).select("ts", "target"), f"{folder}/checkpoint", batch=batch)
    return spark.read.parquet(f"{folder}/views").groupBy(*keys).agg(F.sum("views").alias("views"))


STREAM_PAGE_VIEW_COUNTS_SQL = _windows_sql(10, 2, "target, count(*) AS views", "1, 2, 3")


def stream_sentiment_top(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """(batch_id, word, count, score, weight): per batch of documents the ``k`` words with the highest count times score.

    Words are compared with the lexicon without regard to case.
    """
    folder = run_folder(spark, "stream_sentiment_top")
    lexicon = bounded_broadcast(read_table(spark, root, "word_scores").groupBy(F.lower("word").alias("word"))
                                .agg(F.max("score").alias("score")))

    def batch(df: DataFrame, batch_id: int) -> None:
        words = df.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{M}]+)"), 1)).alias("word"))
        weighed = (words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).join(lexicon, "word")
                   .withColumn("weight", F.col("count") * F.col("score")))
        (weighed.orderBy(F.desc("weight"), "word").limit(k)
         .write.mode("overwrite").parquet(f"{folder}/top/batch_id={batch_id}"))

    run_to_end(stream_table(spark, root, "documents", batches=BATCHES).select("text"), f"{folder}/checkpoint", batch=batch)
    return spark.read.parquet(f"{folder}/top").select(F.col("batch_id").cast("bigint"), "word", "count", "score", "weight")


GOLD_TABLES = {
    "trips_per_month": (gold.trips_per_month_from_rollup, "trips_count"),
    "monthly_longest_trip": (gold.monthly_longest_trip_from_rollup, "longest_trip"),
    "avg_cost_by_pickup_location": (gold.avg_cost_from_rollup, "avg_trip_cost"),
}


def keep_gold(spark: SparkSession, trips: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Keeps the three gold tables in ``folder`` current with streamed bronze ``trips``, and returns them.

    Each batch adds its own sums to the latest stored ones of the months that
    it touches, and rewrites the gold rows of these months and no others. Sums
    are stored by month and batch: a batch reads one version of each touched
    month, and a repeated attempt starts from the same one and replaces its own.
    """
    month, sums = ["pickup_year", "pickup_month"], f"{folder}/sums"
    schema = gold.shared_rollup(trips, keep_cents=True).schema
    empty = spark.createDataFrame([], schema)
    empty.withColumn("batch", F.lit(0)).write.mode("append").partitionBy(*month, "batch").parquet(sums)  # makes the folder

    def batch(df: DataFrame, batch_id: int) -> None:
        own = cut_lineage(gold.shared_rollup(df, keep_cents=True))
        held = spark.read.schema(f"{empty.schema.toDDL()}, batch int").parquet(sums).filter(F.col("batch") < batch_id)
        touched = own.select(*month).distinct()
        latest = held.join(F.broadcast(touched), month, "left_semi").groupBy(*month).agg(F.max("batch").alias("batch"))
        before = held.join(F.broadcast(latest), [*month, "batch"]).select(own.columns)  # one row per month is broadcast
        merged = cut_lineage(gold.merge_rollups(own.unionByName(before)))
        overwrite_partitions(merged.withColumn("batch", F.lit(batch_id)), sums, [*month, "batch"])
        for name, (derive, _) in GOLD_TABLES.items():
            overwrite_partitions(derive(merged), f"{folder}/gold/{name}", month)

    run_to_end(trips, f"{folder}/checkpoint", batch=batch)
    return {name: read_with_schema(spark, f"{folder}/gold/{name}", derive(empty).schema) for name, (derive, _) in GOLD_TABLES.items()}


def stream_gold_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the three gold tables, kept current while trips arrive as a stream."""
    trips = _bronze_stream(spark, root, batches=BATCHES)
    return stored_gold(keep_gold(spark, trips, run_folder(spark, "stream_gold_upkeep")))


def stored_gold(tables: dict[str, DataFrame]) -> DataFrame:
    """(gold_table, pickup_year, pickup_month, taxi_type, pickup_location_id, value) of all gold rows."""
    def column(df: DataFrame, name: str, kind: str) -> F.Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)

    rows = [df.select(F.lit(name).alias("gold_table"), column(df, "pickup_year", "int"), column(df, "pickup_month", "int"),
                      column(df, "taxi_type", "string"), column(df, "pickup_location_id", "int"),
                      F.col(GOLD_TABLES[name][1]).cast("double").alias("value")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)


STREAM_GOLD_UPKEEP_SQL = f"""
SELECT 'trips_per_month' AS gold_table, pickup_year, pickup_month, taxi_type, CAST(NULL AS INTEGER) AS pickup_location_id,
       CAST(trips_count AS DOUBLE) AS value FROM ({TRIPS_PER_MONTH_SQL})
UNION ALL SELECT 'monthly_longest_trip', pickup_year, pickup_month, taxi_type, NULL, longest_trip
FROM ({MONTHLY_LONGEST_TRIP_SQL})
UNION ALL SELECT 'avg_cost_by_pickup_location', pickup_year, pickup_month, NULL, pickup_location_id, avg_trip_cost
FROM ({AVG_COST_BY_PICKUP_LOCATION_SQL})
"""
