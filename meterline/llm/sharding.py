"""Shards that all hold the same mixture of sources, by interleaving the sources in proportion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import quoted
from meterline.llm.ranking import with_positions


def interleave(df: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows are shuffled by a seeded hash within their source and ranked there.
    Sorting all rows by rank / source size spreads every source evenly over
    the whole order, so that equal cuts of it have the same mixture: between
    shards a source's count differs by at most two, plus the number of sources
    times its share of the rows, and shard sizes by at most one. Null sources count as a source of their own. The two sorts carry
    every column, so give narrow rows and attach texts when the shards are
    written. An empty table gives an empty result; columns called ``shard``
    and ``slot`` are replaced.
    """
    rows = df.drop("shard", "slot").withColumn("_mixed", F.xxhash64(F.lit(seed), quoted(key), quoted(source)))
    ranked = with_positions(rows, [source, "_mixed", key], "_rank")
    sizes = (ranked.groupBy(quoted(source).alias("_source"))
             .agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_size")))
    spread = (ranked.join(sizes, quoted(source).eqNullSafe(F.col("_source")))
              .withColumn("_part_way", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_size"))
              .drop("_rank", "_first", "_size", "_source"))
    placed = with_positions(spread, ["_part_way", "_mixed", key], "_place")
    total = placed.count()
    return (placed.withColumn("shard", F.expr(f"_place * {shards} div {max(total, 1)}").cast("int"))
            .withColumn("slot", F.col("_place") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
            .drop("_mixed", "_part_way", "_place"))


def write_shards(placed: DataFrame, docs: DataFrame, folder: str, key: str = "doc_id") -> None:
    """Writes ``docs`` to ``folder``/shard=N/ in slot order; ``placed`` names shard and slot by ``key``.

    One task writes each shard, so choose the number of shards to make them fit.
    """
    shards = placed.select(key, "shard", "slot")
    (docs.drop("shard", "slot").join(shards, key).repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
