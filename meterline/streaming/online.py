"""Online models updated batch by batch: streaming k-means with forgetting, least squares and logistic regression.

Each batch reduces its points to per-cluster (or per-model) sums with one
aggregate; only those few numbers reach the driver, where the model state
(k centres, or the normal equations) is updated and written, keyed by batch
id, to the shared folder, so a replayed batch overwrites instead of adding twice.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kmeans_update(centres: np.ndarray, weights: np.ndarray, batch: DataFrame, features: list[str],
                  decay: float) -> tuple[np.ndarray, np.ndarray]:
    """One streaming k-means step: assign the batch's points to the nearest centre and move
    each centre to the decayed weighted mean of its old position and its new points."""
    k = len(centres)
    dists = [sum((F.col(f) - float(centres[c][i])) ** 2 for i, f in enumerate(features)) for c in range(k)]
    nearest = F.array_position(F.array(*dists), F.array_min(F.array(*dists))) - 1
    sums = (batch.select(nearest.alias("c"), *features).groupBy("c")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in features]).collect())  # k rows
    new_c, new_w = centres.copy(), weights * decay
    for r in sums:
        c = int(r["c"])
        total = new_w[c] + r["n"]
        new_c[c] = (centres[c] * new_w[c] + np.array([r[f] for f in features])) / total
        new_w[c] = total
    return new_c, new_w


def least_squares_update(state: np.ndarray, batch: DataFrame, x: str, y: str) -> np.ndarray:
    """Add a batch's sufficient statistics (n, sum x, sum y, sum xx, sum xy) to ``state``."""
    r = batch.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.count(F.lit(1)), F.sum(x), F.sum(y), F.sum(F.col(x) * F.col(x)), F.sum(F.col(x) * F.col(y))).first()
    return state + np.array([float(v or 0.0) for v in r])


def least_squares_solution(state: np.ndarray) -> tuple[float, float]:
    """(intercept, slope) from accumulated sufficient statistics."""
    n, sx, sy, sxx, sxy = state
    denom = n * sxx - sx * sx
    slope = (n * sxy - sx * sy) / denom if denom else 0.0
    return float((sy - slope * sx) / n) if n else 0.0, float(slope)


def logistic_batch(weights: np.ndarray, batch: DataFrame, features: list[str], label: str,
                   group: str) -> tuple[dict, np.ndarray, np.ndarray]:
    """One pass over a batch with a logistic model as it stands.

    ``weights`` are the intercept and one weight per feature. Returns per
    ``group`` its (rows, rows of label 1, rows predicted right at probability
    0.5), and the gradient and curvature of the whole batch's likelihood, from
    which the model learns next.
    """
    xs = [F.lit(1.0), *[F.col(f) for f in features]]
    chance = 1 / (1 + F.exp(-sum((float(w) * x for w, x in zip(weights, xs)), F.lit(0.0))))
    scored = batch.withColumn("_p", chance)
    p, y, size = F.col("_p"), F.col(label), range(len(xs))
    rows = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y == 1).alias("ones"), F.count_if((p >= 0.5) == (y == 1)).alias("right"),
        F.array(*[F.sum((y - p) * xs[i]) for i in size]).alias("gradient"),
        F.array(*[F.sum(p * (1 - p) * xs[i] * xs[j]) for i in size for j in size]).alias("curvature")).collect()  # one per group
    gradient = sum((np.array(r["gradient"]) for r in rows), np.zeros(len(xs)))
    curvature = sum((np.array(r["curvature"]).reshape(len(xs), -1) for r in rows), np.zeros((len(xs), len(xs))))
    return {r[group]: (r["n"], r["ones"], r["right"]) for r in rows}, gradient, curvature


def load_state(spark, path: str, batch_id: int) -> dict | None:
    """What ``save_state`` stored for this batch; None for the time before the first one."""
    if batch_id < 0:
        return None
    return json.loads(spark.read.parquet(f"{path}/batch_id={batch_id}").first()["state"])


def save_state(spark, path: str, batch_id: int, payload: dict) -> None:
    """Stores a batch's state under its id, replacing that of an earlier attempt."""
    spark.createDataFrame([(json.dumps(payload),)], "state string") \
        .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
