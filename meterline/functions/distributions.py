"""Significance tests on the driver from aggregated numbers."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def student_t_two_sided(spark: SparkSession, t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom, from the math library that Spark ships."""
    distribution = spark.sparkContext._jvm.org.apache.commons.math3.distribution.TDistribution(float(df))
    return min(1.0, 2.0 * distribution.cumulativeProbability(-abs(float(t))))


def welch_test(spark: SparkSession, n1: int, m1: float, v1: float, n2: int, m2: float,
               v2: float) -> tuple[float | None, float | None, float | None]:
    """(t, Welch-Satterthwaite df, two-sided p) for two samples' counts, means and sample variances.

    All three are None where the test is undefined: fewer than two values on a side, or no spread at all.
    """
    if min(n1, n2) < 2 or not v1 + v2 > 0:
        return None, None, None
    a, b = v1 / n1, v2 / n2
    t = (m1 - m2) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1))
    return t, df, student_t_two_sided(spark, t, df)


def kolmogorov_tail(x: float) -> float:
    """Probability that Kolmogorov's limiting distribution exceeds ``x``.

    Two series give the same function; the first converges fast for small ``x``, the second for the rest.
    """
    if x <= 0:
        return 1.0
    if x < 1:
        terms = (math.exp(-((2 * i - 1) * math.pi / x) ** 2 / 8) for i in range(1, 20))
        return min(1.0, max(0.0, 1 - math.sqrt(2 * math.pi) / x * sum(terms)))
    return 2 * sum((-1) ** (i - 1) * math.exp(-2 * (i * x) ** 2) for i in range(1, 20))
