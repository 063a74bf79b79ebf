"""Statistics over DataFrames: summaries, correlations, tests, densities, Gram matrices.

Everything is an aggregate with partial (per-task) steps; the only values
brought to the driver are fixed-size results (a test statistic, a d x d matrix
for d-dimensional vectors), never rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.distributions import kolmogorov_tail
from meterline.operators.joins import bounded_broadcast
from meterline.operators.ordering import running_totals
from meterline.sources.storage import cut_lineage


def chi_square_independence(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson chi-square test of each categorical feature against ``label``.

    Returns (feature, statistic, dof, p_value) over the observed values.
    Categories are indexed first, so any value type works; ``ChiSquareTest``
    builds one contingency table per feature with a distributed aggregate.
    """
    indexed = [f"{c}__idx" for c in features]
    stages = StringIndexer(inputCols=[*features, label], outputCols=[*indexed, f"{label}__idx"],
                           stringOrderType="alphabetAsc").fit(df)
    data = stages.transform(df)
    vec = VectorAssembler(inputCols=indexed, outputCol="__features").transform(data)
    res = ChiSquareTest.test(vec, "__features", f"{label}__idx", flatten=True)
    names = F.element_at(F.array(*[F.lit(c) for c in features]), F.col("featureIndex") + 1)
    return res.select(names.alias("feature"), F.col("statistic").alias("statistic"),
                      F.col("degreesOfFreedom").cast("int").alias("dof"), F.col("pValue").alias("p_value"))


def measure_summary(df: DataFrame, group: str, measures: list[str]) -> DataFrame:
    """Per group and measure over non-NULL values: n, mean, variance (n-1), min, max, num_nonzero, l1."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
    long = df.select(group, F.inline(values))
    return (long.filter(F.col("v").isNotNull()).groupBy(group, "measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.var_samp("v")).alias("variance"), F.min("v").alias("min"),
        F.max("v").alias("max"), F.count(F.when(F.col("v") != 0, 1)).alias("num_nonzero"),
        F.sum(F.abs("v")).alias("l1")))


def average_ranks(df: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Attach the ascending rank of ``column`` to every row, tied values taking their average rank.

    Distinct values and their counts are sorted by a range-partitioned sort;
    each value's count of smaller values is its partition's offset plus a
    running sum inside the partition. No step holds all values in one task.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    ordered = cut_lineage(counts.orderBy(column).withColumn("_part", F.spark_partition_id()))
    sizes = ordered.groupBy("_part").agg(F.sum("_c").alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    inner = Window.partitionBy("_part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (ordered.withColumn("_before", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
              .join(F.broadcast(offsets), "_part")
              .select(column, (F.col("_offset") + F.col("_before") + (F.col("_c") + 1) / 2.0).alias(rank_column)))
    return df.join(bounded_broadcast(cut_lineage(ranked)), column)


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """(method, x, y, r) for Pearson and Spearman over rows with all columns non-NULL.

    Pearson is one aggregate of ``corr`` per pair; Spearman is Pearson on
    average ranks.
    """
    rows = df.select(*columns).dropna()
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    base = cut_lineage(rows)
    for c in columns:
        base = average_ranks(base, c, f"{c}__rank")
    pearson = rows.agg(*[F.corr(a, b).alias(f"{a}|{b}") for a, b in pairs])
    spearman = base.agg(*[F.corr(f"{a}__rank", f"{b}__rank").alias(f"{a}|{b}") for a, b in pairs])

    def longify(wide: DataFrame, method: str) -> DataFrame:
        stacked = F.explode(F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"`{a}|{b}`").alias("r"))
                                      for a, b in pairs]))
        return wide.select(stacked.alias("s")).select(F.lit(method).alias("method"), "s.x", "s.y", "s.r")

    return longify(pearson, "pearson").unionByName(longify(spearman, "spearman"))


def gaussian_kde(df: DataFrame, column: str, points: list[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density of ``column`` at ``points``: one aggregate pass for all points."""
    norm = 1.0 / (bandwidth * math.sqrt(2 * math.pi))
    v = F.col(column)
    aggs = [F.avg(F.exp(-((F.lit(p) - v) ** 2) / (2 * bandwidth * bandwidth)) * norm).alias(f"p{i}")
            for i, p in enumerate(points)]
    wide = df.filter(v.isNotNull()).agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(float(p)).alias("point"), F.col(f"p{i}").alias("density"))
                                  for i, p in enumerate(points)]))
    return wide.select(stacked.alias("s")).select("s.point", "s.density")


def _partial_gram(dim: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((dim, dim))
        sums = np.zeros(dim)
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["v"].to_numpy()).astype(np.float64)
            gram += x.T @ x
            sums += x.sum(axis=0)
            n += len(x)
        i, j = np.meshgrid(np.arange(dim), np.arange(dim), indexing="ij")
        yield pd.DataFrame({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32),
                            "g": gram.ravel(), "s_i": sums[i.ravel()], "n": np.full(dim * dim, n, dtype=np.int64)})
    return run


def gram_matrix(vectors: DataFrame, column: str, dim: int) -> DataFrame:
    """(i, j, g, s_i, n): sums of x_i x_j, sums of x_i and the row count over fixed-length arrays.

    Each task multiplies its own rows (X_part^T X_part) with numpy; the d x d
    partial matrices are added by a grouped sum, so the shuffle carries d^2
    numbers per task whatever the row count.
    """
    arrays = vectors.select(F.col(column).cast("array<double>").alias("v"))
    partial = arrays.mapInPandas(_partial_gram(dim), "i int, j int, g double, s_i double, n long")
    return partial.groupBy("i", "j").agg(F.sum("g").alias("g"), F.sum("s_i").alias("s_i"), F.sum("n").alias("n"))


def column_cosine(gram: DataFrame) -> DataFrame:
    """(i, j, similarity) for i < j from a Gram matrix; NULL when a column is all zero."""
    diag = gram.filter(F.col("i") == F.col("j")).select(F.col("i").alias("k"), F.sqrt("g").alias("norm"))
    ni = diag.select(F.col("k").alias("i"), F.col("norm").alias("norm_i"))
    nj = diag.select(F.col("k").alias("j"), F.col("norm").alias("norm_j"))
    pairs = gram.filter(F.col("i") < F.col("j")).join(F.broadcast(ni), "i").join(F.broadcast(nj), "j")
    denom = F.col("norm_i") * F.col("norm_j")
    return pairs.select("i", "j", F.when(denom > 0, F.col("g") / denom).alias("similarity"))


def covariance_matrix(gram: DataFrame, dim: int) -> np.ndarray | None:
    """Sample covariance (n-1) from a Gram matrix: a d x d array on the driver; None for fewer than two vectors."""
    rows = gram.select("i", "j", "g", "s_i", "n").collect()  # exactly dim * dim rows
    g = np.zeros((dim, dim))
    s = np.zeros(dim)
    n = 0
    for r in rows:
        g[r.i, r.j] = r.g
        if r.j == 0:
            s[r.i] = r.s_i
        n = r.n
    if n < 2:
        return None
    mean = s / n
    return (g - n * np.outer(mean, mean)) / (n - 1)


def distribution_gap(df: DataFrame, group: str, value: str, one: str, other: str) -> tuple[int, int, float | None, float | None]:
    """(rows of ``one``, rows of ``other``, statistic, p-value) of the two-sample Kolmogorov-Smirnov test.

    The statistic is the largest gap between the two groups' shares of values up
    to some value. Equal values are counted first, so ties step together and
    only distinct values are sorted. NULL values are left out; without values on a side
    statistic and p-value are None.
    """
    counts = df.filter(F.col(value).isNotNull() & F.col(group).isin(one, other)).groupBy(value).agg(
        F.count(F.when(F.col(group) == one, 1)).alias("one"), F.count(F.when(F.col(group) == other, 1)).alias("other"))
    counts = cut_lineage(counts)
    n, m = counts.agg(F.coalesce(F.sum("one"), F.lit(0)), F.coalesce(F.sum("other"), F.lit(0))).first()
    if not n or not m:
        return n, m, None, None
    gap = F.abs(F.col("one") / F.lit(float(n)) - F.col("other") / F.lit(float(m)))
    statistic = running_totals(counts, value, ["one", "other"]).agg(F.max(gap)).first()[0]
    return n, m, statistic, kolmogorov_tail(statistic * math.sqrt(n * m / (n + m)))
