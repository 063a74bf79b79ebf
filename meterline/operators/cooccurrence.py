"""Items that tend to be in the same baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.joins import bounded_broadcast
from meterline.sources.storage import cut_lineage

SHARED = 900  # sampled shared baskets of a pair at the least similarity: 20% off are six standard deviations


def similar_items(baskets: DataFrame, basket: str, item: str, least: float, shared: int = SHARED, seed: int = 42) -> DataFrame:
    """(a, b, similarity) for pairs a < b whose baskets have at least this cosine, within 20% of the exact one.

    ``baskets`` has one row for each item in a basket; repeats and NULL items do
    not count. The similarity is the number of shared baskets over the geometric mean of both
    items' baskets. An item in up to ``shared`` / ``least``² baskets takes part
    with all of them; of a more frequent one a seeded sample that falls with the
    root of their number, so that common items do not fill the join. Two items
    as similar as ``least`` are similarly frequent, and then still share about
    ``shared`` sampled baskets, which bounds the error.
    """
    pairs = cut_lineage(baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct())
    sizes = cut_lineage(pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
                        .withColumn("share", F.least(F.lit(1.0), F.sqrt(F.lit(shared / least**2) / F.col("n")))))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "basket", "item"), 11) + 0.5) / float(1 << 53)
    taken = pairs.join(bounded_broadcast(sizes), "item").filter(draw < F.col("share"))
    one, other = (taken.select("basket", F.col("item").alias(x), F.col("n").alias(f"n_{x}"), F.col("share").alias(f"share_{x}"))
                  for x in "ab")
    both = one.join(other, "basket").filter("a < b").groupBy("a", "b", "n_a", "n_b", "share_a", "share_b").count()
    similarity = F.col("count") / (F.col("share_a") * F.col("share_b")) / F.sqrt(F.col("n_a") * F.col("n_b").cast("double"))
    return both.select("a", "b", F.least(similarity, F.lit(1.0)).alias("similarity")).filter(F.col("similarity") >= least)
