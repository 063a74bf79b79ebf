"""SimHash fingerprints of texts and the groups that few differing bits link.

Two fingerprints that differ in at most ``distance`` bits are found through a
generalised pigeonhole: the 64 bits are cut into parts with a threshold each,
and if the thresholds plus one sum to ``distance`` + 1, such a pair stays
within the threshold of at least one part. Correlated bits go into the same
part, and a dynamic programme gives each part the threshold that costs least
by the pairs it would bring up, counted over all fingerprints. Each candidate
is then compared in full, so the links are exact and complete.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterline.llm.batches import add_columns, utf8
from meterline.llm.components import smallest_linked
from meterline.sources.storage import cut_lineage

SHINGLE = 3
DISTANCE = 3
SEED = 42
BITS = 64
PART_COUNTS = (2, 3, 4)
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: a bit is set if over half the shingle hashes set it.

    Letters A to Z count as lower case. A text of fewer than ``width`` words
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = [words] if len(words) < width else zip(*(words[i:] for i in range(width)))
    hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], ">u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[at:at + HASHES_AT_ONCE]
        votes += np.unpackbits(some.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def add_fingerprints(df: DataFrame, text: str = "text", width: int = SHINGLE) -> DataFrame:
    """``df`` with a long column ``fingerprint``; a null text has no words."""
    def start():
        return lambda texts: [pa.array([fingerprint(t, width) for t in utf8(texts)], pa.int64())]

    return add_columns(df, [text], "fingerprint long", start)


def _joint_bits(prints: DataFrame) -> np.ndarray:
    """How often bits i and j are both set, over all fingerprints; the count of fingerprints comes last."""
    def count(batches):
        both, rows = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            values = np.asarray(batch.column(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            both += np.rint(bits.T @ bits).astype(np.int64)
            rows += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()),
                                          pa.array([*both.ravel().tolist(), rows], pa.int64())], names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in cells.collect():  # a fixed number of rows
        found[cell] = n
    return found


def grouped_bits(joint: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of about equal size, the most correlated ones together."""
    n = max(int(joint[-1]), 1)
    both = joint[:-1].reshape(BITS, BITS) / n
    rate = np.diag(both)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9))
    tied = np.abs(both - np.outer(rate, rate)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        first = max(sorted(left), key=lambda b: tied[b, sorted(left)].sum())
        group = [first]
        left.remove(first)
        while len(group) < BITS * (part + 1) // parts - BITS * part // parts:
            group.append(max(sorted(left), key=lambda b: tied[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _mask(bits: list[int]) -> int:
    """A signed 64-bit number with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _equal_pairs(prints: DataFrame, masks: list[int]) -> list[int]:
    """For each mask, how many pairs of all fingerprints agree on its bits."""
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("v"))
                                 for i, m in enumerate(masks)]))
    sizes = prints.select(values.alias("e")).groupBy("e.i", "e.v").agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = dict(sizes.groupBy("i").agg(F.sum(F.expr("n * (n - 1) / 2"))).collect())
    return [found.get(i, 0) for i in range(len(masks))]


def thresholds(widths: list[int], equal: list[float], odds: list[float], rows: int, distance: int) -> tuple[float, list[int]]:
    """(cost, threshold per part) with thresholds plus one summing to ``distance`` + 1; -1 leaves a part out.

    A part's cost is the keys that it probes plus the pairs that it is expected
    to bring up: those that agree on the part (``equal``), and for each bit
    that may differ, as many times more as the ``odds`` of differing say.
    """
    def cost(part: int, limit: int) -> float:
        keys = sum(comb(widths[part], k) for k in range(limit + 1))
        return 0.0 if limit < 0 else rows * (1 + keys) + equal[part] * sum(odds[part] ** k for k in range(limit + 1))

    best = {0: (0.0, [])}
    for part in range(len(widths)):
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (paid, chosen) in best.items():
            for limit in range(-1, min(2, distance - used) + 1):
                if used + limit + 1 <= distance + 1:
                    option = (paid + cost(part, limit), [*chosen, limit])
                    step[used + limit + 1] = min(step.get(used + limit + 1, option), option)
        best = step
    return best.get(distance + 1, (float("inf"), []))


def search_plan(prints: DataFrame, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part to probe: the cheapest plan over ``PART_COUNTS``."""
    joint = _joint_bits(prints)
    rate = np.diag(joint[:-1].reshape(BITS, BITS)) / max(int(joint[-1]), 1)
    differ = 2 * rate * (1 - rate)
    cuts = [grouped_bits(joint, n) for n in PART_COUNTS]
    equal = iter(_equal_pairs(prints, [_mask(bits) for cut in cuts for bits in cut]))
    plans = []
    for cut in cuts:
        odds = [float(sum(differ[b] / (1 - differ[b]) for b in bits)) for bits in cut]
        plans.append((*thresholds([len(b) for b in cut], [next(equal) for _ in cut], odds, int(joint[-1]), distance), cut))
    _, limits, cut = min(plans, key=lambda p: p[0])
    return [(bits, limit) for bits, limit in zip(cut, limits) if limit >= 0]


def near_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b) heads of all distinct fingerprints at most ``distance`` bits apart.

    ``prints`` (fingerprint, head) holds each fingerprint once. A pair may come
    up more than once. Hot keys are joined by plain equality, so that adaptive
    execution can split them.
    """
    kept, probes = [], []
    for part, (bits, limit) in enumerate(search_plan(prints, distance)):
        value = F.col("fingerprint").bitwiseAND(F.lit(_mask(bits)))
        kept.append(F.struct(F.lit(part).alias("part"), value.alias("value")))
        probes += [F.struct(F.lit(part).alias("part"), value.bitwiseXOR(F.lit(_mask(list(flipped)))).alias("value"))
                   for k in range(limit + 1) for flipped in combinations(bits, k)]

    def keyed(keys: list[F.Column], side: str) -> DataFrame:
        rows = prints.select(F.explode(F.array(*keys)).alias("k"), F.col("fingerprint").alias(f"{side}_print"),
                             F.col("head").alias(side))
        return rows.select("k.part", "k.value", f"{side}_print", side)

    return (keyed(kept, "a").join(keyed(probes, "b"), ["part", "value"])
            .filter((F.col("a_print") < F.col("b_print"))
                    & (F.bit_count(F.col("a_print").bitwiseXOR(F.col("b_print"))) <= distance))
            .select("a", "b"))


def group_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE,
                      distance: int = DISTANCE) -> DataFrame:
    """(``key``, fingerprint, component_id) of every row of ``df``.

    ``component_id`` is the smallest key reachable over links of at most
    ``distance`` differing bits. Equal fingerprints are joined into one class
    first, so a large group of copies is compared once. Texts without words
    share fingerprint 0 and are linked like any other. An empty table gives an
    empty result.
    """
    prints = cut_lineage(add_fingerprints(df.select(key, text), text, width).select(key, "fingerprint"))
    heads = cut_lineage(prints.groupBy("fingerprint").agg(F.min(key).alias("head")))
    moved = smallest_linked(near_fingerprints(heads, distance))
    named = heads.join(moved, F.col("head") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component", "head").alias("component_id"))
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE,
                     distance: int = DISTANCE) -> DataFrame:
    """``df`` with one document, that of the smallest key, of each group of near copies.

    Rows with a null key are no one's copy and stay; rows that share a key stay
    or go together.
    """
    groups = cut_lineage(group_near_copies(df, key, text, width, distance))
    return df.join(groups.filter(F.col(key) != F.col("component_id")).select(key), key, "left_anti").select(df.columns)
