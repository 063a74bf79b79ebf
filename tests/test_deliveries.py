"""Trips delivered as delimited text and JSON lines; the odd texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from meterline.sources.deliveries import TEXT_OPTIONS, read_delivery
from meterline.sources.trips import YELLOW

FLAGS = [None, "", " N ", 'a "quoted"; flag', "two\nlines", "two\r\nlines", "back\\slash\\", "é 漢", "\\N", "null", '"', "\t", ";", "'", "#x"]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_every_text_number_and_time_comes_back(spark, tmp_path, fmt):
    start = dt.datetime(2021, 3, 14, 2, 30, 0, 123457)  # a time that New York's clocks skipped
    rows = [(2.0, start + dt.timedelta(microseconds=i), flag, 0.1 + i / 3, None) for i, flag in enumerate(FLAGS)]
    table = spark.createDataFrame(rows, "VendorID double, tpep_pickup_datetime timestamp_ntz, store_and_fwd_flag string, "
                                        "trip_distance double, extra double")
    writer = table.coalesce(1).write.options(**TEXT_OPTIONS, sep=";") if fmt == "csv" else table.write.option(
        "timestampNTZFormat", TEXT_OPTIONS["timestampNTZFormat"])
    writer.format(fmt).save(f"{tmp_path}/in")
    found, set_aside = read_delivery(spark, f"{tmp_path}/in", fmt, YELLOW.schema)
    assert set_aside.count() == 0
    assert sorted(map(repr, map(tuple, found.select(table.columns).collect()))) == sorted(map(repr, rows))
