import pytest

from meterline.plans import stores
from tests.oracle import assert_matches_sql

CASES = [
    (stores.bronze_orc_roundtrip, stores.BRONZE_ORC_ROUNDTRIP_SQL),
    (stores.zones_avro_roundtrip, stores.ZONES_AVRO_ROUNDTRIP_SQL),
    (stores.bronze_bucketed_table, stores.BRONZE_BUCKETED_TABLE_SQL),
    (stores.gold_catalog_tables, stores.GOLD_CATALOG_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, job, sql):
    for root in (small, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_catalog_insert_is_idempotent(spark, small):
    first = sorted(map(tuple, stores.gold_catalog_tables(spark, small).collect()))
    assert sorted(map(tuple, stores.gold_catalog_tables(spark, small).collect())) == first


def test_catalog_tables_follow_the_data_folder(spark, small, medium):
    from meterline.sources.tables import read_table
    for root in (small, medium):
        assert_matches_sql(stores.gold_catalog_tables(spark, root), root, stores.GOLD_CATALOG_TABLES_SQL)
        assert spark.table("gold.taxi_zones_external").inputFiles() == read_table(spark, root, "taxi_zones").inputFiles()
