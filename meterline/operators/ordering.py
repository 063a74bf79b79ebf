"""Global order with dense positions, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.storage import cut_lineage

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def sorted_with_position(df: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Rows of ``df`` in ascending ``column`` order with positions 1..n.

    A range-partitioned sort spreads the rows over many tasks; a random second
    key lets it part the rows of one common value, too. The sorted
    rows are checkpointed once, each partition's row count gives its starting
    offset (a table with one row per partition, so its broadcast is bounded by
    the partition count), and a row's position is its partition's offset plus
    its index inside the partition. No step puts all rows in one task.
    """
    ordered = (df.withColumn("_tie", F.rand(0)).orderBy(F.col(column).asc(), "_tie").drop("_tie")
               .withColumn("_rid", F.monotonically_increasing_id()))
    ordered = cut_lineage(ordered.withColumn("_part", F.shiftright("_rid", _PART_BITS)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    local = F.col("_rid") - F.shiftleft(F.col("_part"), _PART_BITS)
    return (ordered.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + local + 1).alias(position), *df.columns))


def running_totals(df: DataFrame, column: str, amounts: list[str]) -> DataFrame:
    """``df`` with each of ``amounts`` summed over all rows up to and including the row's ``column``.

    ``column`` holds no value twice. A range-partitioned sort spreads the rows
    over tasks; each row adds the totals of the tasks before its own.
    """
    placed = cut_lineage(df.orderBy(column).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(*[F.sum(a).alias(f"_{a}") for a in amounts])  # one row per task
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_{a}").over(before), F.lit(0)).alias(f"_{a}") for a in amounts])
    own = Window.partitionBy("_part").orderBy(column)
    sums = {a: F.sum(a).over(own) + F.col(f"_{a}") for a in amounts}
    return placed.join(F.broadcast(offsets), "_part").select(*[sums.get(c, F.col(c)).alias(c) for c in df.columns])
