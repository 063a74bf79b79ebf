"""Positions of rows in a global order, without a window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.storage import cut_lineage

_PART_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def with_positions(df: DataFrame, order: list[str], position: str) -> DataFrame:
    """``df`` with each row's place, from 0, in ascending order of the columns ``order``.

    A range-partitioned sort spreads the rows over tasks and is written once.
    A row's place is its index within its task plus the rows of the tasks
    before it; those offsets are one row per task, so broadcasting them is
    bounded by the number of tasks. Give ``order`` enough columns to tell equal
    keys apart, or a hot key fills one task.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_row", _PART_BITS))
    before = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before")))
    return (placed.join(F.broadcast(before), "_part")
            .withColumn(position, F.col("_before") + F.col("_row") - F.shiftleft(F.col("_part"), _PART_BITS))
            .drop("_row", "_part", "_before"))
