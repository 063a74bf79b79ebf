"""Nearest neighbours of every vector, through lists of vectors around shared pivots.

A drawn sample of the vectors serves as pivots, and each vector is listed under
its nearest one; where vectors are dense, more pivots are drawn, so lists stay of
similar size. A vector is compared with the lists of its nearest pivots. How many
lists that takes is measured: a bounded sample is compared with all vectors,
and the search widens until it covers the wanted share of the true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.storage import cut_lineage

LISTED = 16_384  # vectors per pivot, on average
MEASURED = 300  # vectors that are compared with all others
COVERED = 0.97  # share of the measured vectors' true neighbours that the searched lists must hold
AT_ONCE = 1024  # rows of a distance matrix
COLUMNS = 4096  # and its columns


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def _closest(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """(id, other, distance) of the ``k`` nearest ``vectors`` of each of ``queries``, itself left out."""
    found = []
    norms = (vectors**2).sum(1)
    for at in range(0, len(ids), AT_ONCE):
        part, own = queries[at:at + AT_ONCE], ids[at:at + AT_ONCE]
        names, distances = [], []
        for start in range(0, len(others), COLUMNS):  # so that a long list needs no larger matrix
            listed, some = others[start:start + COLUMNS], vectors[start:start + COLUMNS]
            apart = norms[start:start + COLUMNS] - 2 * part @ some.T  # the query's own length is the same for all
            apart[own[:, None] == listed[None, :]] = np.inf
            count = min(k, len(listed))
            near = np.argpartition(apart, count - 1, axis=1)[:, :count]
            names.append(listed[near])
            distance = np.sqrt(((part[:, None, :] - some[near]) ** 2).sum(2))
            distances.append(np.where(names[-1] == own[:, None], np.inf, distance))
        if names:
            name, distance = np.hstack(names), np.hstack(distances)
            first = np.argsort(distance, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({"id": np.repeat(own, first.shape[1]), "other": np.take_along_axis(name, first, 1).ravel(),
                                       "distance": np.take_along_axis(distance, first, 1).ravel()}))
    whole = pd.concat(found) if found else pd.DataFrame({"id": [], "other": [], "distance": []})
    return whole[whole["id"] != whole["other"]]


def _best(pairs: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return pairs.withColumn("place", place).filter(F.col("place") <= k)


def _with_lists(classes: DataFrame, pivots: np.ndarray, count: int) -> DataFrame:
    """``classes`` (id, v) with ``lists``: the numbers of the ``count`` nearest pivots, nearest first."""
    norms = (pivots**2).sum(1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), AT_ONCE):
                part = frame.iloc[at:at + AT_ONCE]
                apart = norms - 2 * _matrix(part["v"]) @ pivots.T
                yield part.assign(lists=list(apart.argsort(axis=1, kind="stable")[:, :count].astype(np.int32)))

    return classes.select("id", "v").mapInPandas(run, f"id long, v {classes.schema['v'].dataType.simpleString()}, lists array<int>")


def _lists_needed(classes: DataFrame, pivots: np.ndarray, k: int) -> int:
    """How many lists, from the nearest on, hold ``COVERED`` of the true neighbours of a drawn sample."""
    sample = classes.orderBy(F.xxhash64(F.lit(1), "id")).limit(MEASURED).toPandas()
    ids, queries = sample["id"].to_numpy(), _matrix(sample["v"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = _matrix(frame["v"])
            near = _closest(ids, queries, frame["id"].to_numpy(), vectors, k)
            home = (((pivots**2).sum(1) - 2 * vectors @ pivots.T)).argmin(1)
            yield near.merge(pd.DataFrame({"other": frame["id"], "home": home}), on="other")

    true = _best(classes.select("id", "v").mapInPandas(run, "id long, other long, distance double, home int"), k)
    order = ((pivots**2).sum(1) - 2 * queries @ pivots.T).argsort(axis=1, kind="stable").argsort(axis=1)
    rank = {i: r for i, r in zip(ids.tolist(), order)}
    ranks = sorted(int(rank[r["id"]][r["home"]]) for r in true.select("id", "home").collect())  # at most k for each of the sample
    return ranks[math.ceil(COVERED * len(ranks)) - 1] + 1 if ranks else 1


def _search(classes: DataFrame, pivots: np.ndarray, lists: int, k: int) -> DataFrame:
    """(id, other, distance): the ``k`` nearest classes in the lists that each one is compared with.

    The vectors that look into a list are cut into as many parts as there are
    lists to look into, so that one task compares about ``LISTED`` vectors with as many others.
    """
    placed = cut_lineage(_with_lists(classes, pivots, lists))
    part = F.pmod(F.xxhash64("id"), F.lit(lists)).cast("int")
    asking = placed.select("id", "v", part.alias("part"), F.explode("lists").alias("list"))
    listed = placed.select("id", "v", F.col("lists")[0].alias("list"), F.explode(F.sequence(F.lit(0), F.lit(lists - 1))).alias("part"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "other": [], "distance": []})
        return _closest(left["id"].to_numpy(), _matrix(left["v"]), right["id"].to_numpy(), _matrix(right["v"]), k)

    pairs = asking.groupBy("list", "part").cogroup(listed.groupBy("list", "part")).applyInPandas(
        compare, "id long, other long, distance double")
    return _best(pairs, k)


def nearest_neighbors(vectors: DataFrame, k: int = 2, listed: int = LISTED) -> DataFrame:
    """(id, rank, neighbor, distance): the ``k`` nearest other vectors of each one, by exact Euclidean distance.

    ``vectors`` has (id, v) with distinct ids and arrays of equal length. About
    ``COVERED`` of the rows are true neighbours. Equal vectors are
    compared as one and are each other's neighbours at distance 0; ties go to
    the smaller id. Each vector gets ``k`` rows, or one for every other vector if there are fewer.
    """
    own = Window.partitionBy("v").orderBy("id")
    members = vectors.withColumn("n", F.row_number().over(own)).filter(F.col("n") <= k + 1)
    classes = cut_lineage(members.groupBy("v").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("members")))
    count = classes.count()
    drawn = classes.orderBy(F.xxhash64("id")).limit(max(1, math.ceil(count / listed))).select("v").collect()
    pivots = np.array([r["v"] for r in drawn], np.float64)
    lists = _lists_needed(classes, pivots, k) if count else 1
    while True:
        near = cut_lineage(_search(classes, pivots, lists, k)) if count else None
        full = min(k, count - 1)
        if not count or lists >= len(pivots) or near.groupBy("id").count().filter(F.col("count") < full).isEmpty():
            break  # else some lists held too few vectors
        lists = min(len(pivots), 2 * lists)
    if not count:
        return vectors.select("id", F.lit(0).alias("rank"), F.col("id").alias("neighbor"), F.lit(0.0).alias("distance")).limit(0)
    others = near.join(classes.select(F.col("id").alias("other"), "members"), "other").groupBy("id").agg(
        F.flatten(F.collect_list(F.transform("members", lambda m: F.struct(F.col("distance"), m.alias("neighbor"))))).alias("others"))
    ranked = classes.join(others, "id", "left").select("v", F.array_sort(F.concat(
        F.transform("members", lambda m: F.struct(F.lit(0.0).alias("distance"), m.alias("neighbor"))),
        F.coalesce("others", F.array().cast("array<struct<distance:double,neighbor:bigint>>")))).alias("near"))
    mine = F.slice(F.filter("near", lambda n: n["neighbor"] != F.col("id")), 1, k)
    return (vectors.join(ranked, "v").select("id", F.posexplode(mine).alias("place", "n"))
            .select("id", (F.col("place") + 1).cast("int").alias("rank"), "n.neighbor", "n.distance"))
