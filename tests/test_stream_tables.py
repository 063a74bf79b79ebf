"""Streams over a table in one file and over the same table as a folder of part files."""

from __future__ import annotations

from meterline.plans import streams
from meterline.streaming.runner import run_to_end, stream_table


def test_word_count_is_the_same_for_a_folder_of_part_files(spark, small, scratch):
    folder = f"{scratch}/parts"
    spark.read.parquet(f"{small}/documents.parquet").repartition(3).write.parquet(f"{folder}/documents.parquet")
    one, many = (sorted(map(tuple, streams.stream_word_count(spark, root).collect())) for root in (small, folder))
    assert one and one == many


def test_many_part_files_arrive_in_few_batches(spark, scratch):
    spark.range(30).repartition(30).write.parquet(f"{scratch}/many/numbers.parquet")
    seen = []
    stream = stream_table(spark, f"{scratch}/many", "numbers", batches=4)
    run_to_end(stream, f"{scratch}/many/checkpoint", batch=lambda df, _: seen.append(df.count()))
    assert len(seen) <= 4 and sum(seen) == 30
