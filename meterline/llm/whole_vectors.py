"""Vectors as whole numbers, so that sums, distances and products are exact whatever their order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.llm.batches import add_columns


def pack_whole(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """``df`` with ``packed``: floor(scale * x) of every component as little-endian 64-bit numbers.

    ``packed`` is null where the vector is null or holds null or non-finite
    components. Products of two such vectors have to fit into 64 bits, so a
    vector with larger components ends the job with an error.
    """
    def start():
        def compute(column):
            packed = []
            for row in column:
                values = None
                if row.is_valid and not row.values.null_count:
                    numbers = np.asarray(row.values).astype(np.float64) * scale
                    if np.isfinite(numbers).all():
                        numbers = np.floor(numbers)
                        if len(numbers) and 4 * len(numbers) * float(np.abs(numbers).max()) ** 2 >= 2.0**63:
                            raise ValueError(f"components times {scale} are too large for exact 64-bit products")
                        values = numbers.astype("<i8").tobytes()
                packed.append(values)
            return [pa.array(packed, pa.binary())]

        return compute

    return add_columns(df, [vector], "packed binary", start)


def unpack(raw: list[bytes], size: int) -> np.ndarray:
    """One row of ``size`` numbers per packed vector; shorter vectors are filled up with zeros."""
    if all(len(r) == 8 * size for r in raw):
        return np.frombuffer(b"".join(raw), "<i8").reshape(-1, size)
    rows = np.zeros((len(raw), size), np.int64)
    for i, r in enumerate(raw):
        rows[i, :len(r) // 8] = np.frombuffer(r, "<i8")
    return rows
