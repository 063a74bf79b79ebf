"""Trip files that arrive as delimited text or JSON lines, read by column name and checked against the declared columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROKEN = "_broken_record"
# Quotes are doubled inside quoted text, blanks are kept, and an empty text is quoted while NULL is not.
TEXT_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


EMPTY = "\ue000empty\ue000"  # stands for a quoted empty text while reading, which Spark else takes for NULL


def _as_delivered(kind: T.DataType) -> T.DataType:
    """The type that a text must fit: whole numbers may arrive as ``2.0``."""
    return T.DoubleType() if isinstance(kind, (T.IntegerType, T.LongType)) else kind


def read_delivery(spark: SparkSession, path: str, fmt: str, declared: T.StructType, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """(rows, set_aside) of the files at ``path``, ``fmt`` being ``csv`` with a header line or ``json`` lines.

    Columns are found by name; absent ones are left out and unknown ones
    ignored. ``rows`` has the declared types, but doubles where whole numbers
    are declared. ``set_aside`` keeps, as text, the records that cannot be
    parsed or hold a value that is no number or time where one is declared.
    """
    if fmt == "csv":
        reader = spark.read.options(**TEXT_OPTIONS, sep=sep)
        names = reader.csv(path).columns
        texts = reader.schema(_texts(names)).option("columnNameOfCorruptRecord", BROKEN).option("emptyValue", EMPTY).csv(path)
        quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in texts.columns}
        texts = texts.select(*[F.when(column == EMPTY, "").otherwise(column).alias(c) for c, column in quoted.items()])
    else:
        names = declared.fieldNames()
        texts = spark.read.schema(_texts(names)).option("columnNameOfCorruptRecord", BROKEN).json(path)
    known = [f for f in declared if f.name in names]
    typed = [F.col(f.name).try_cast(_as_delivered(f.dataType)).alias(f.name) for f in known]
    misfits = [F.col(f.name).isNotNull() & F.col(f.name).try_cast(_as_delivered(f.dataType)).isNull() for f in known]
    misfit = reduce(lambda a, b: a | b, misfits, F.col(BROKEN).isNotNull())
    return texts.filter(~misfit).select(*typed), texts.filter(misfit)


def _texts(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in [*names, BROKEN]])
