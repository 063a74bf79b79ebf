"""Adding columns that are computed in Arrow batches, with a bound on the rows held at once."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_AT_ONCE = 256


def quoted(name: str) -> F.Column:
    """The column called exactly ``name``, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` whose names do not clash with ``names`` (Spark ignores case)."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def add_columns(df: DataFrame, inputs: list[str], added: str,
                start: Callable[[], Callable[..., list[pa.Array]]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``added`` computed from the columns ``inputs``.

    ``start`` runs once per task and returns the function that turns slices of
    the input columns (Arrow arrays of at most ``ROWS_AT_ONCE`` rows) into the
    added ones. All other columns pass through; those that share a name with
    an added column are replaced.
    """
    fields = T._parse_datatype_string(added) if isinstance(added, str) else added
    names = fields.fieldNames()
    kept = without(df, names)
    extra = [c for c in inputs if c not in kept]
    narrowed = df.select(*[quoted(c) for c in kept],
                         *[quoted(c).alias(f"_input_{i}") for i, c in enumerate(extra)])
    places = [kept.index(c) if c in kept else len(kept) + extra.index(c) for c in inputs]
    width, out_names = len(kept), kept + names

    def run(batches):
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = compute(*[part.column(i) for i in places])
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(width)] + columns, names=out_names)

    schema = T.StructType([narrowed.schema[i] for i in range(width)] + list(fields))
    return narrowed.mapInArrow(run, schema)


class Remembered(dict):
    """Results of ``make`` by key, at most ``most`` of them.

    When half of that is full, it becomes the older half and replaces the one
    before; what is asked for again moves back. So keys that come up often stay.
    """

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self._make, self._half, self._older = make, most // 2, {}

    def __missing__(self, key):
        value = self._older.get(key)
        return self.remember(key, self._make(key) if value is None else value)

    def remember(self, key, value):
        """Stores and returns a value that was made elsewhere."""
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value

    def unknown(self, keys: set) -> list:
        """Those of ``keys`` that would have to be made."""
        return [k for k in keys if k not in self and k not in self._older]


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; a null is an empty text."""
    return [b if b is not None else b"" for b in column.cast(pa.binary()).to_pylist()]
