"""Hard negatives for anchor vectors: rows of other labels that score almost as high as a positive.

Search works on an index of length buckets. Rows are sorted by length and cut
into buckets that keep, for each coordinate, the order of their rows by it. An
inner product of at least ``low`` needs a certain angle to the longest row of a
bucket, which leaves each coordinate of a matching row a feasible range around
the query's. The ranges of the query's largest coordinates (its focus) are looked
up in the sorted lists and intersected; only what is left is scored exactly.

Queries are packed into blocks too, and every bucket meets every block in its
own row of a join, so no comparison holds more than one of each. A first
pass over a few buckets finds scores that the best rows reach at least, so the
full pass emits few rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.whole_vectors import pack_whole, unpack
from meterline.sources.storage import cut_lineage

BUCKET = 2048  # rows of a length bucket
BLOCK = 2048  # queries that are searched together
FOCUS = 3  # coordinates whose feasible ranges are intersected
FIRST = 32  # one of so many buckets takes part in the first pass
FEW = 0.5  # share of a bucket up to which candidates are scored one query at a time
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

INDEX = "keys binary, labels binary, vectors binary, orders binary, size int, dims int"
QUERIES = "anchors binary, slots binary, wanted binary, lows binary, highs binary, anchor_vectors binary, queries int"


def _numbers(column: pa.Array) -> bytes:
    return np.asarray(column).astype("<i8").tobytes()


def build_index(rows: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Length buckets of ``rows`` (key, label, packed, length): one row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, count = [], 0

        def made():
            table = pa.Table.from_batches(kept)
            raw = table["packed"].to_pylist()
            dims = max(map(len, raw)) // 8
            vectors = unpack(raw, dims)
            units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
            return pa.RecordBatch.from_pylist([{
                "keys": _numbers(table["key"]), "labels": _numbers(table["label"]), "vectors": vectors.tobytes(),
                "orders": units.argsort(axis=0, kind="stable").T.astype("<u2").tobytes(), "size": len(raw), "dims": dims,
            }], schema=schema)

        schema = pa.schema([(n, pa.binary()) for n in ("keys", "labels", "vectors", "orders")]
                           + [("size", pa.int32()), ("dims", pa.int32())])
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, bucket - count)
                batch = batch.slice(part.num_rows)
                kept.append(part)
                count += part.num_rows
                if count == bucket:
                    yield made()
                    kept, count = [], 0
        if count:
            yield made()

    return (rows.orderBy(F.desc("length"), "key").select("key", "label", "packed").mapInArrow(run, INDEX)
            .withColumn("bucket", F.monotonically_increasing_id()))


def _query_blocks(queries: DataFrame, count: int) -> DataFrame:
    """``queries`` (anchor, label, packed, slot, low, high) in ``count`` rows."""
    def pack(table: pa.Table) -> pa.Table:
        raw = table["packed"].to_pylist()
        return pa.table({
            "block": pa.array([table["block"][0].as_py()], pa.int32()), "anchors": [_numbers(table["anchor"])],
            "slots": [_numbers(table["slot"])], "wanted": [_numbers(table["label"])], "lows": [_numbers(table["low"])],
            "highs": [_numbers(table["high"])], "anchor_vectors": [unpack(raw, max(map(len, raw)) // 8).tobytes()],
            "queries": pa.array([len(raw)], pa.int32())})

    numbered = queries.withColumn("block", F.pmod(F.xxhash64("anchor", "slot"), F.lit(count)).cast("int"))
    return numbered.groupBy("block").applyInArrow(pack, f"block int, {QUERIES}")


def _feasible(query: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest coordinate of a unit vector within an angle of another with coordinate ``query``."""
    there, apart = np.arccos(np.clip(query, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return np.cos(np.minimum(there + apart, np.pi)) - 1e-9, np.cos(np.maximum(there - apart, 0)) + 1e-9


def _candidates(units: np.ndarray, orders: np.ndarray, queries: np.ndarray, cosines: np.ndarray) -> Iterator[np.ndarray | None]:
    """For each unit query the rows whose focus coordinates are feasible at its cosine; None for all rows."""
    focus = np.argsort(-np.abs(queries), axis=1)[:, :FOCUS]
    least, most = _feasible(np.take_along_axis(queries, focus, 1), cosines[:, None])
    start, end = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
    for place in np.unique(focus):
        listed = units[orders[place], place]
        asked = focus == place
        start[asked] = np.searchsorted(listed, least[asked], "left")
        end[asked] = np.searchsorted(listed, most[asked], "right")
    for q in range(len(queries)):
        shortest = (end[q] - start[q]).argmin()
        if end[q, shortest] - start[q, shortest] > FEW * len(units):
            yield None
            continue
        rows = orders[focus[q, shortest], start[q, shortest]:end[q, shortest]]
        for f in range(focus.shape[1]):
            if f != shortest:
                value = units[rows, focus[q, f]]
                rows = rows[(value >= least[q, f]) & (value <= most[q, f])]
        yield rows


def _best_in_bucket(row: dict, top: int, same_label: bool) -> tuple[list[np.ndarray], ...]:
    """(anchor, slot, key, score) of the ``top`` best rows of one bucket for every query of one block."""
    keys, labels = (np.frombuffer(row[c], "<i8") for c in ("keys", "labels"))
    anchors, slots, wanted, lows, highs = (np.frombuffer(row[c], "<i8") for c in ("anchors", "slots", "wanted", "lows", "highs"))
    vectors = np.frombuffer(row["vectors"], "<i8").reshape(row["size"], -1)
    queries = np.frombuffer(row["anchor_vectors"], "<i8").reshape(row["queries"], -1)
    orders = np.frombuffer(row["orders"], "<u2").reshape(-1, row["size"])
    shared = min(vectors.shape[1], queries.shape[1])
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    exact = float if lengths.max() * query_lengths.max() < 2.0**52 else np.int64  # both exact, the first is faster
    units = vectors / np.maximum(lengths[:, None], 1e-300)
    reach = np.maximum(query_lengths * lengths.max(), 1e-300)
    cosines = lows / reach - 1e-9
    able = np.flatnonzero(cosines <= 1)
    unit_queries = np.zeros((len(able), vectors.shape[1]))
    unit_queries[:, :shared] = queries[able, :shared] / np.maximum(query_lengths[able, None], 1e-300)
    vectors, queries = vectors[:, :shared].astype(exact), queries[:, :shared].astype(exact)
    found = [], [], [], []
    for q, rows in zip(able, _candidates(units, orders, unit_queries, cosines[able])):
        rows = slice(None) if rows is None else rows
        scores = (vectors[rows] @ queries[q]).astype(np.int64)
        fits = (scores >= lows[q]) & (scores <= highs[q]) & (keys[rows] != anchors[q])
        fits &= (labels[rows] == wanted[q]) == same_label
        scores, ids = scores[fits], keys[rows][fits]
        if len(scores) > top:
            floor = np.partition(scores, len(scores) - top)[len(scores) - top]
            scores, ids = scores[scores >= floor], ids[scores >= floor]
        first = np.lexsort((ids, -scores))[:top]
        for column, values in zip(found, (np.full(len(first), anchors[q]), np.full(len(first), slots[q]), ids[first], scores[first])):
            column.append(values)
    return found


def _search(index: DataFrame, blocks: DataFrame, top: int, same_label: bool) -> DataFrame:
    """(anchor, slot, key, score, place): the ``top`` best rows in ``index`` for each query, places from 1.

    The buckets are dealt over stripes, and each stripe gets all blocks of the
    queries, which are far fewer than the rows. So a bucket is shuffled once.
    """
    stripes = max(1, min(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), index.count()))
    striped = index.withColumn("stripe", F.pmod(F.xxhash64("bucket"), F.lit(stripes)))
    spread = blocks.selectExpr("*", f"explode(sequence(0L, {stripes - 1}L)) as stripe")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = _best_in_bucket(batch.slice(at, 1).to_pylist()[0], top, same_label)
                columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["anchor", "slot", "key", "score"])

    cells = spread.join(striped.hint("merge"), "stripe").drop("stripe", "block", "bucket")  # never broadcast: both sides hold vectors
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "key")
    return (cells.mapInArrow(run, "anchor long, slot long, key long, score long")
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top))


def best_rows(index: DataFrame, queries: DataFrame, top: int, same_label: bool,
              first: int = FIRST, block: int = BLOCK) -> DataFrame:
    """(anchor, slot, key, score, place): for each of ``queries`` its ``top`` rows by inner product.

    Queries have anchor, label, packed, slot, low and high. Only rows with a
    score from low to high count, whose label is (``same_label``) or is not the
    query's, and whose key is not the anchor. Ties go to the smaller key.
    """
    queries = cut_lineage(queries)
    count = max(1, -(-queries.count() // block))
    few = index.filter(F.pmod(F.xxhash64("bucket"), F.lit(first)) == 0)
    sure = (_search(few, _query_blocks(queries, count), top, same_label)
            .filter(F.col("place") == top).select("anchor", "slot", F.col("score").alias("reached")))
    raised = (queries.join(sure, ["anchor", "slot"], "left")
              .withColumn("low", F.greatest("low", "reached")).drop("reached"))
    return _search(index, _query_blocks(raised, count), top, same_label)


def mine_hard_negatives(df: DataFrame, anchors: F.Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, bucket: int = BUCKET, first: int = FIRST) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    Scores are inner products of the components floor(``scale`` * x). The
    positives of an anchor are its best other rows of the same label; their
    negatives are the best rows of other labels that score no higher than the
    positive and at least ``least_percent`` of it. Ties go to the smaller key.
    Rows with a null key, label or vector or with null or non-finite components take no
    part; of rows that share a key, the one with the smallest label and vector
    counts; shorter vectors are filled up with zeros. Keys and labels are whole
    numbers. Anchors without positives or positives without negatives give no rows.
    """
    usable = df.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
                       F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).dropna()
    usable = usable.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    packed = pack_whole(usable, "vector", scale).filter("packed is not null").groupBy("key").agg(
        F.min(F.struct("label", "packed", "length", "is_anchor")).alias("row"))
    rows = cut_lineage(packed.select("key", "row.*"))
    index = cut_lineage(build_index(rows, bucket))
    asked = rows.filter("is_anchor").select(F.col("key").alias("anchor"), "label", "packed")
    near = best_rows(index, asked.select("*", F.lit(0).cast("long").alias("slot"), F.lit(LOWEST).alias("low"),
                                         F.lit(HIGHEST).alias("high")), positives, same_label=True, first=first)
    near = cut_lineage(near.select("anchor", F.col("key").alias("slot"), F.col("score").alias("high")))
    limits = near.filter("high >= 0").withColumn(  # below zero, no score is both high enough and no higher
        "low", F.ceil(F.col("high").cast("decimal(38,0)") * least_percent / 100).cast("long"))
    found = best_rows(index, limits.join(asked, "anchor"), negatives, same_label=False, first=first)
    return (found.join(near, ["anchor", "slot"])
            .select(F.col("anchor").alias("anchor_id"), F.col("slot").alias("positive_id"), F.col("place").alias("rank"),
                    F.col("key").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score")))
