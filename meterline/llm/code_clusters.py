"""Clustering of vectors that are stored as codes of their distinct parts.

The dimensions are cut into blocks. A chunk of vectors keeps, for each block,
a dictionary of the distinct parts that occur there, and every vector is a row
of codes into these dictionaries, from which it can be restored exactly. Each
round computes the distance of every dictionary entry to every centroid once
and adds up the distances of a vector's parts by code. The new centroids come
from the same dictionaries: each entry times the number of members that use it.

A dictionary belongs to its chunk, so coding needs no shuffle, nothing grows
with the number of vectors but the coded table, and a lost task is redone alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.whole_vectors import pack_whole, unpack
from meterline.sources.storage import cut_lineage

CHUNK = 8192  # vectors that share dictionaries; codes have 16 bits
BLOCK = 2  # dimensions of a part


def _coded_blocks(vectors: np.ndarray) -> tuple[bytes, bytes, list[int]]:
    """(codes, dictionaries one after the other, their lengths) of the blocks of some vectors."""
    codes, entries, lengths = [], [], []
    for at in range(0, vectors.shape[1], BLOCK):
        distinct, code = np.unique(vectors[:, at:at + BLOCK], axis=0, return_inverse=True)
        codes.append(code.ravel().astype("<u2").tobytes())
        entries.append(distinct.tobytes())
        lengths.append(len(distinct))
    return b"".join(codes), b"".join(entries), lengths


def encode_blocks(packed: DataFrame, key: str, dims: int) -> DataFrame:
    """One row per chunk of ``packed`` vectors: their keys, codes and dictionaries."""
    schema = T.StructType([T.StructField("keys", T.ArrayType(packed.schema[key].dataType))]
                          + list(T._parse_datatype_string("codes binary, entries binary, lengths array<int>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, rows = [], 0

        def chunk():
            table = pa.Table.from_batches(kept).combine_chunks()
            keys = table.column(0).chunk(0)
            codes, entries, lengths = _coded_blocks(unpack(table.column(1).to_pylist(), dims))
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), pa.array([codes], pa.binary()),
                 pa.array([entries], pa.binary()), pa.array([lengths], pa.list_(pa.int32()))],
                names=["keys", "codes", "entries", "lengths"])

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, CHUNK - rows)
                batch = batch.slice(part.num_rows)
                kept.append(part)
                rows += part.num_rows
                if rows == CHUNK:
                    yield chunk()
                    kept, rows = [], 0
        if rows:
            yield chunk()

    return packed.select(key, "packed").mapInArrow(run, schema)


class _Chunk:
    """The decoded columns of one row of ``encode_blocks``."""

    def __init__(self, batch: pa.RecordBatch, row: int, dims: int):
        self.keys = batch.column("keys")[row].values
        self.codes = np.frombuffer(batch.column("codes")[row].as_py(), "<u2").reshape(-1, len(self.keys))
        entries = np.frombuffer(batch.column("entries")[row].as_py(), "<i8")
        self.cuts = [slice(at, min(at + BLOCK, dims)) for at in range(0, dims, BLOCK)]
        self.blocks, done = [], 0
        for cut, length in zip(self.cuts, batch.column("lengths")[row].as_py()):
            width = cut.stop - cut.start
            self.blocks.append(entries[done:done + length * width].reshape(length, width))
            done += length * width

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(cluster, squared distance) of every vector; of equally near centroids the first one."""
        total = np.zeros((len(self.keys), len(centroids)), np.int64)
        for cut, block, codes in zip(self.cuts, self.blocks, self.codes):
            apart = ((block[:, None, :] - centroids[None, :, cut]) ** 2).sum(2)
            total += apart[codes]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(cluster)), cluster]

    def add_members(self, cluster: np.ndarray, sums: np.ndarray) -> None:
        """Adds every vector to its cluster's row of ``sums``."""
        for cut, block, codes in zip(self.cuts, self.blocks, self.codes):
            uses = np.bincount(cluster * len(block) + codes, minlength=len(sums) * len(block))
            sums[:, cut] += uses.reshape(len(sums), -1) @ block


def _moved(coded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its members' mean; one without members stays."""
    count, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(count, np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row, dims)
                cluster, _ = chunk.nearest(centroids)
                sizes += np.bincount(cluster, minlength=count)
                chunk.add_members(cluster, sums)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(count), pa.int32()), "size": sizes,
                                          "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    parts = coded.mapInArrow(run, "cluster int, size long, sums array<long>")
    totals = (parts.filter("size > 0").select("cluster", "size", F.posexplode("sums").alias("place", "part"))
              .groupBy("cluster", "place").agg(F.sum("size").alias("size"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    moved = centroids.copy()
    for row in totals.collect():  # as many rows as the centroids have components
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["size"]
    return moved


def _members(coded: DataFrame, centroids: np.ndarray, key: T.StructField) -> DataFrame:
    dims = centroids.shape[1]
    schema = T.StructType([key, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row, dims)
                cluster, distance = chunk.nearest(centroids)
                yield pa.RecordBatch.from_arrays([chunk.keys, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=schema.fieldNames())

    return coded.mapInArrow(run, schema)


def cluster_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 16, rounds: int = 3,
                    dims: int = 64, scale: int = 64, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(members, clusters) of the vectors of ``df`` with exactly ``dims`` finite, non-null components.

    Components count as floor(``scale`` * x). The first centroids are the
    ``count`` vectors (all, if fewer) whose ``seed:key`` has the smallest SHA-256.
    Each of ``rounds`` rounds assigns all vectors to their nearest centroid and
    moves it to the floor of their mean; equally near ones go to the smaller
    number, and a centroid without vectors stays. ``members`` has ``key``,
    cluster and squared distance, one row per row of ``df`` that is used, repeated
    keys included; ``clusters`` has cluster, size, inertia (summed distance) and
    centroid. No usable vectors give no rows. Other columns are left out.
    """
    packed = pack_whole(df.select(key, vector), vector, scale).filter(F.length("packed") == 8 * dims)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = packed.select("packed").orderBy(draw, key, "packed").limit(count).collect()
    coded = cut_lineage(encode_blocks(packed, key, dims))
    centroids = unpack([bytes(r["packed"]) for r in first], dims).copy()
    if first:
        for _ in range(rounds):
            centroids = _moved(coded, centroids)
    else:
        centroids = np.zeros((1, dims), np.int64)
    members = cut_lineage(_members(coded, centroids, packed.schema[key]))
    numbered = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(centroids.tolist())][:len(first)], "cluster int, centroid array<long>")
    sums = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia"))
    return members, numbered.join(sums, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("inertia", F.lit(0)).alias("inertia"), "centroid")
