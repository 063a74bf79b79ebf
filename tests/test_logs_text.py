import pytest

from meterline.plans import logs
from tests.oracle import assert_matches_sql

CASES = [
    (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    (logs.access_log_stats, logs.ACCESS_LOG_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, job, sql):
    for root in (small, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_a_control_character_in_a_target_is_kept(spark):
    from meterline.sources.access_log import parsed_rows
    # A log line made up for this test.
    line = '10.0.0.1 - "-" [05/Feb/2021:10:00:00 +0100] "GET /a\u0001b HTTP/1.1" 200 5 "x\ny" "\n"'
    row = parsed_rows(spark.createDataFrame([(line,)], "value string")).first()
    assert (row.user, row.target, row.status, row.bytes, row.referrer, row.agent) == ('"-"', "/a\u0001b", 200, 5, "x\ny", "\n")
