"""Connected components of link tables in a few rounds, whatever their diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.storage import cut_lineage

MOST_ROUNDS = 100


def smallest_linked(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id reachable from it.

    Each round first ties all larger neighbours of an id to its smallest
    neighbour, then all smaller ones, which halves long chains, so the rounds
    grow with the logarithm of the longest path. Group minima combine before
    the shuffle, so an id with very many links is no bottleneck. The link table
    is written to the shared folder every round. No links give no rows.
    """
    links = cut_lineage(_downward(links))
    size = _mark(links)
    for _ in range(MOST_ROUNDS):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _downward(large)
        under = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(under, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = cut_lineage(_downward(small.select("l.*")))
        before, size = size, _mark(links)
        if size == before:
            heads = links.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(heads)
    raise RuntimeError(f"components did not settle within {MOST_ROUNDS} rounds")


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _mark(links: DataFrame) -> tuple:
    """A count and a checksum, by which two link tables are compared."""
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
