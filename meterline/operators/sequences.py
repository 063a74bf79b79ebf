"""Frequent sequences of events across users, counted without gathering any user's history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.storage import cut_lineage


def frequent_sequences(events: DataFrame, user: str, kind: str, order: list[str], min_support: float, max_len: int) -> DataFrame:
    """(sequence, freq) of the sequences of ``kind`` that at least ``min_support`` of the users' histories contain.

    A history is a user's rows by ``order``, equal ones by ``kind``; a sequence is contained when its
    kinds occur in this order, with anything in between. For each user and
    sequence only the earliest place where it can end is kept. A longer
    sequence ends at the first later row of its last kind, so each length is one
    join and a minimum, and sequences that are not frequent are not extended.
    """
    rows = events.select(user, kind, *order).dropna(subset=[user, kind])
    counted = rows.groupBy(user, kind, *order).agg(F.count(F.lit(1)).alias("_n"))
    places = cut_lineage(counted.select(F.col(user).alias("user"), F.col(kind).alias("kind"), *order, F.explode(F.expr("sequence(1L, _n)")).alias("_copy"))
                         .select("user", "kind", F.struct(*order, "kind", "_copy").alias("place")))
    users = places.select("user").distinct().count()
    least = max(1, math.ceil(min_support * users))
    ends = places.groupBy("user", F.array("kind").alias("sequence")).agg(F.min("place").alias("end"))
    found = []
    for length in range(1, max_len + 1):
        ends = cut_lineage(ends)
        frequent = cut_lineage(ends.groupBy("sequence").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= least))
        found.append(frequent)
        if length == max_len or frequent.isEmpty():
            break
        if length == 1:
            places = places.join(frequent.select(F.col("sequence")[0].alias("kind")), "kind", "left_semi")
        held = ends.join(frequent, "sequence", "left_semi")
        ends = (places.join(held, "user").filter(F.col("place") > F.col("end"))
                .groupBy("user", F.concat("sequence", F.array("kind")).alias("sequence")).agg(F.min("place").alias("end")))
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole
