"""Near copies among embedding vectors, through balanced binary codes.

Rotations learned by iterative quantisation turn each vector into codes whose
bits are set about half the time. Several hash tables, each over its own part
of a code, bring up the pairs whose parts differ in at most two bits; pairs
whose whole codes differ too much are left out, and the rest are compared by
the cosine of the original vectors. How many tables it takes and how much codes
may differ is measured on pairs made at the lowest cosine that counts.
"""

from __future__ import annotations

from math import comb, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.batches import add_columns
from meterline.llm.components import smallest_linked
from meterline.sources.storage import cut_lineage

COSINE = 0.9
PARTS = {4: 8, 3: 16, 2: 32}  # parts of a code, each with a hash table, and the most codes; fewer parts are wider and more selective
BITS = 64
ENTRY_WORK = 20  # measured: an entry is sorted and shuffled, a candidate pair only compared
MOST_MISSED = 0.002  # share of the pairs at the lowest cosine that meet in no table
MEASURED = 10_000  # pairs that the tables are measured on
SAMPLE = 20_000  # vectors that the rotations are learned from
ITERATIONS = 30


def _units(raw: list[bytes], kind: str, size: int) -> np.ndarray:
    """Unit vectors in double precision from packed ones; shorter vectors are filled up with zeros."""
    if all(len(r) == size * np.dtype(kind).itemsize for r in raw):
        rows = np.frombuffer(b"".join(raw), kind).reshape(-1, size).astype(np.float64)
    else:
        rows = np.zeros((len(raw), size))
        for i, r in enumerate(raw):
            rows[i, :len(r) // np.dtype(kind).itemsize] = np.frombuffer(r, kind)
    rows /= np.maximum(np.abs(rows).max(1, keepdims=True), np.finfo(float).tiny)  # so that squares neither over- nor underflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pack_vectors(df: DataFrame, vector: str) -> tuple[DataFrame, str]:
    """``df`` with ``packed`` in place of the vector column, and the NumPy type of its numbers.

    Null, empty and zero vectors and those with null or non-finite components have no ``packed``.
    """
    kind = "<f4" if isinstance(df.schema[vector].dataType.elementType, T.FloatType) else "<f8"

    def start():
        def compute(column):
            packed = []
            for row in column:
                values = None
                if row.is_valid and not row.values.null_count and len(row.values):
                    numbers = np.asarray(row.values).astype(kind)
                    values = numbers.tobytes() if np.isfinite(numbers).all() and numbers.any() else None
                packed.append(values)
            return [pa.array(packed, pa.binary())]

        return compute

    return add_columns(df, [vector], "packed binary", start).drop(vector), kind


def learn_rotation(units: np.ndarray, bits: int = BITS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) whose signs are balanced codes, by iterative quantisation.

    The main axes of the centred vectors are rotated, in turns, towards the
    nearest corners of a cube.
    """
    mean = units.mean(0)
    _, axes = np.linalg.eigh(np.cov(units - mean, rowvar=False).reshape(units.shape[1], -1))
    axes = axes[:, ::-1][:, :bits]
    placed = (units - mean) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))
    for _ in range(ITERATIONS):
        corners = np.where(placed @ turn > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(corners.T @ placed)
        turn = (left @ right).T
    return mean, axes @ turn


class Tables(NamedTuple):
    """Codes and hash tables that bring up nearly all pairs at a cosine."""

    mean: np.ndarray
    projections: list[np.ndarray]  # one for each code
    parts: int  # of each code
    count: int  # hash tables, over the parts of the codes in turn
    most_differing: int  # bits of all codes together


def _cuts(width: int, parts: int) -> list[range]:
    return [range(width * p // parts, width * (p + 1) // parts) for p in range(parts)]


def _work(tables: Tables, rows: int) -> float:
    """What it takes to enter so many unrelated vectors into these tables and to compare those that meet."""
    wide = max(map(len, _cuts(tables.projections[0].shape[1], tables.parts)))
    return tables.count * (ENTRY_WORK * 2 * rows * (wide + 1) + rows * (rows - 1) / 2 * (1 + wide + comb(wide, 2)) / 2**wide)


def _pairs_at(units: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample and others at this cosine to them.

    Half of these lie in any direction, half in that from one vector of the sample to another.
    """
    rng = np.random.default_rng(6)
    one, start, end = (units[rng.integers(len(units), size=MEASURED)] for _ in range(3))
    aside = rng.standard_normal(one.shape)
    aside[::2] = (end - start + 1e-9 * aside)[::2]
    aside -= np.einsum("ij,ij->i", aside, one)[:, None] * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), np.finfo(float).tiny)
    return one, cosine * one + np.sqrt(1 - cosine**2) * aside


def plan_tables(units: np.ndarray, cosine: float, rows: int) -> Tables | None:
    """The tables with the least work for ``rows`` vectors that miss at most ``MOST_MISSED`` of the pairs at ``cosine``.

    More vectors call for wider parts: these need more tables, but let fewer
    unrelated vectors meet, so the candidates of each vector stay about as many
    while the rows grow. None if even the narrowest parts of the most codes miss more.
    """
    one, two = _pairs_at(units, cosine)
    learned: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def code(number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        while len(learned) <= number:
            mean, projection = learn_rotation(units, seed=5 + len(learned))
            learned.append((mean, projection, ((one - mean) @ projection > 0) != ((two - mean) @ projection > 0)))
        return learned[number]

    def fewest(parts: int, most_work: float) -> Tables | None:
        met, differing = np.zeros(len(one), bool), np.zeros(len(one), int)
        for number in range(PARTS[parts]):
            mean, projection, differ = code(number)
            differing += differ.sum(1)
            for part, cut in enumerate(_cuts(projection.shape[1], parts)):
                met |= differ[:, cut].sum(1) <= 2
                tables = Tables(mean, [p for _, p, _ in learned[:number + 1]], parts, number * parts + part + 1, int(differing.max()))
                if _work(tables, rows) >= most_work:
                    return None
                if 1 - met.mean() <= MOST_MISSED:
                    return tables
        return None

    best = None
    for parts in PARTS:
        found = fewest(parts, _work(best, rows) if best else inf)
        if not found:
            break
        best = found
    return best


def _with_codes(df: DataFrame, kind: str, size: int, tables: Tables) -> DataFrame:
    def start():
        def compute(packed):
            units = _units(packed.to_pylist(), kind, size) - tables.mean if len(packed) else np.zeros((0, size))
            codes = []
            for projection in tables.projections:
                found = np.zeros((len(packed), BITS), np.uint8)
                found[:, :projection.shape[1]] = units @ projection > 0
                codes.append(pa.array(np.packbits(found, axis=1, bitorder="little").view("<i8").ravel(), pa.int64()))
            return codes

        return compute

    return add_columns(df, ["packed"], ", ".join(f"code{i} long" for i in range(len(tables.projections))), start)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def candidate_pairs(classes: DataFrame, tables: Tables) -> DataFrame:
    """(a, b, a_size, b_size) for heads whose codes nearly agree, each pair once.

    In every table both sides are entered under their own part of the code and
    under that part with each single bit flipped, so parts that differ in up
    to two bits meet. Of all places where a pair meets, only one counts: the
    first table in which it does, and there the key that is reached by flipping
    the lowest differing bit of ``a`` if there are two.
    """
    cuts = _cuts(tables.projections[0].shape[1], tables.parts)
    parts = [(f"code{t // tables.parts}", cuts[t % tables.parts], f"{_signed(sum(1 << b for b in cuts[t % tables.parts]))}L")
             for t in range(tables.count)]
    codes = [f"code{i}" for i in range(len(tables.projections))]
    keys = [f"struct({t} as t, ({code} & {mask}) ^ {f'shiftleft(1L, {b})' if b >= 0 else '0L'} as part)"
            for t, (code, cut, mask) in enumerate(parts) for b in (-1, *cut)]
    entries = classes.selectExpr("head", "size", *codes, f"explode(array({', '.join(keys)})) as k")
    one, two = (entries.selectExpr("k.t", "k.part", f"head as {x}", f"size as {x}_size", *(f"{c} as {x}_{c}" for c in codes))
                for x in "ab")
    differing = " + ".join(f"bit_count(a_{c} ^ b_{c})" for c in codes)
    first = " ".join(f"when bit_count((a_{c} ^ b_{c}) & {m}) <= 2 then {t}" for t, (c, _, m) in enumerate(parts))
    own = "case t " + " ".join(f"when {t} then a_{c} & {m}" for t, (c, _, m) in enumerate(parts)) + " end"
    differ = "case t " + " ".join(f"when {t} then (a_{c} ^ b_{c}) & {m}" for t, (c, _, m) in enumerate(parts)) + " end"
    meeting = f"({own}) ^ if(bit_count({differ}) = 2, ({differ}) & -({differ}), 0L)"
    return (one.join(two, ["t", "part"])
            .filter(f"a < b and {differing} <= {tables.most_differing} and t = case {first} end and part = {meeting}")
            .select("a", "b", "a_size", "b_size"))


def _all_pairs(classes: DataFrame) -> DataFrame:
    one, two = (classes.selectExpr(f"head as {x}", f"size as {x}_size") for x in "ab")
    return one.join(two, F.col("a") < F.col("b")).select("a", "b", "a_size", "b_size")


def _close_pairs(pairs: DataFrame, classes: DataFrame, kind: str, size: int, cosine: float) -> DataFrame:
    """The pairs whose original vectors have at least this cosine."""
    near = (pairs.join(classes.select(F.col("head").alias("a"), F.col("packed").alias("a_packed")), "a")
            .join(classes.select(F.col("head").alias("b"), F.col("packed").alias("b_packed")), "b"))

    def start():
        def compute(one, two):
            if not len(one):
                return [pa.array([], pa.float64())]
            return [pa.array(np.einsum("ij,ij->i", _units(one.to_pylist(), kind, size), _units(two.to_pylist(), kind, size)))]

        return compute

    return (add_columns(near, ["a_packed", "b_packed"], "cosine double", start).filter(F.col("cosine") >= cosine)
            .select("a", "b", "a_size", "b_size"))


def link_near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """(``key``, n_links, component_id, kept) for every vector of ``df``.

    ``n_links``: other vectors at ``cosine`` or above; ``component_id``: the
    smallest key reachable over such links; ``kept``: whether that is its own.
    Equal vectors are one class that is compared once and counted by its size.
    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing. The rotations are learned from at most ``SAMPLE``
    vectors; all vectors are indexed. Where most vectors are so close to each
    other that no codes tell the near ones apart, all pairs are compared.
    """
    packed, kind = pack_vectors(df.select(key, vector), vector)
    packed = cut_lineage(packed.withColumn("same", F.when(F.col("packed").isNotNull(), F.struct(
        F.xxhash64("packed").alias("x"), F.xxhash64(F.lit(1), "packed").alias("y")))))
    good = packed.filter("packed is not null")
    sample = [r[0] for r in good.orderBy(F.xxhash64(key), key).limit(SAMPLE).select("packed").toLocalIterator()]
    size = (good.agg(F.max(F.length("packed"))).first()[0] or 0) // np.dtype(kind).itemsize
    if not sample:
        return packed.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"),
                             F.lit(True).alias("kept"))
    tables = plan_tables(_units(sample, kind, size), cosine, good.count())
    classes = good.groupBy("same").agg(F.min(F.struct(F.col(key).alias("head"), "packed")).alias("one"),
                                       F.count(F.lit(1)).alias("size")).select("same", "one.*", "size")
    classes = cut_lineage(_with_codes(classes, kind, size, tables) if tables else classes)
    pairs = candidate_pairs(classes, tables) if tables else _all_pairs(classes)
    links = cut_lineage(_close_pairs(pairs, classes, kind, size, cosine))
    linked = (links.select(F.explode(F.array(F.struct(F.col("a").alias("head"), F.col("b_size").alias("n")),
                                             F.struct(F.col("b").alias("head"), F.col("a_size").alias("n")))).alias("l"))
              .groupBy("l.head").agg(F.sum("l.n").alias("others")))
    moved = smallest_linked(links.select("a", "b")).withColumnRenamed("id", "head")
    found = classes.select("same", "head", "size").join(linked, "head", "left").join(moved, "head", "left").select(
        "same", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "head").alias("component_id"))
    return (packed.select(key, "same").join(found, "same", "left")
            .select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", key).alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
