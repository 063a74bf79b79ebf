import pytest

from meterline.plans import streams
from tests.oracle import assert_matches_sql

CASES = [
    (streams.stream_word_count, streams.STREAM_WORD_COUNT_SQL),
    (streams.stream_blocklist_counts, streams.STREAM_BLOCKLIST_COUNTS_SQL),
    (streams.stream_zone_window_counts, streams.STREAM_ZONE_WINDOW_COUNTS_SQL),
    (streams.stream_trip_zone_enrich, streams.STREAM_TRIP_ZONE_ENRICH_SQL),
    (streams.stream_grep_count, streams.STREAM_GREP_COUNT_SQL),
    (streams.stream_user_sessions, streams.STREAM_USER_SESSIONS_SQL),
    (streams.stream_trip_file_ingest, streams.STREAM_TRIP_FILE_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


MORE = [
    (streams.stream_error_rate, streams.STREAM_ERROR_RATE_SQL),
    (streams.stream_active_clients, streams.STREAM_ACTIVE_CLIENTS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_windows_match_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def test_ab_test_and_batches(spark, small):
    from meterline.plans.trips import BRONZE_SQL
    from tests.oracle import duck
    row = streams.stream_fleet_ab_test(spark, small).first()
    want = duck(small).execute(f"SELECT taxi_type, count(total_amount), var_samp(total_amount) FROM ({BRONZE_SQL}) GROUP BY 1").fetchall()
    want = {w[0]: w for w in want}
    assert row.n_yellow == want["yellow"][1] and row.n_green == want["green"][1]
    assert abs(row.var_yellow - want["yellow"][2]) <= 1e-6 * want["yellow"][2]
    assert 0 <= row.p_value <= 1 and row.significant == (row.p_value < 0.05)
    per_batch = streams.stream_batch_word_counts(spark, small)
    total = {r.word: r.c for r in per_batch.groupBy("word").sum("count").withColumnRenamed("sum(count)", "c").collect()}
    from pyspark.sql import functions as F
    from meterline.operators.text import word_count
    from meterline.sources.tables import read_table
    lines = read_table(spark, small, "documents").select(F.explode(F.split("text", "\r\n|\r|\n")).alias("text"))
    assert total == {r.word: r["count"] for r in word_count(lines).collect()}
    assert per_batch.select("batch_id").distinct().count() > 1
