import pytest

from meterline.plans import gold
from tests.oracle import assert_matches_sql

CASES = [
    (gold.trips_per_month, gold.TRIPS_PER_MONTH_SQL),
    (gold.trips_per_quarter, gold.TRIPS_PER_QUARTER_SQL),
    (gold.monthly_longest_trip, gold.MONTHLY_LONGEST_TRIP_SQL),
    (gold.avg_cost_by_pickup_location, gold.AVG_COST_BY_PICKUP_LOCATION_SQL),
    (gold.gold_shared_rollup, gold.GOLD_SHARED_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_matches_sql(spark, small, odd, job, sql):
    for root in (small, odd):
        assert_matches_sql(job(spark, root), root, sql, rel=0.0)
