"""Properties carried by JSON text of unknown shape."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOUND = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("number", T.DoubleType())]))


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _flatten(value: dict, prefix: str, into: dict[str, float | None]) -> None:
    for name, inner in value.items():
        if isinstance(inner, dict):
            _flatten(inner, f"{prefix}{name}.", into)
        elif inner is not None:
            path = (prefix + name).encode("utf-16", "surrogatepass").decode("utf-16", "replace")  # lone halves of a character
            into[path] = inner if isinstance(inner, float) else None


def properties(text: str | None) -> list[dict] | None:
    """Path and, for numbers, value of every property of a JSON object; None if ``text`` holds no object."""
    found: dict[str, float | None] = {}
    try:
        value = json.loads(text or "", parse_int=float, parse_constant=_refuse)  # too large a number becomes infinite
        if not isinstance(value, dict):
            return None
        _flatten(value, "", found)
    except (ValueError, RecursionError):
        return None
    return [{"path": path, "number": number} for path, number in found.items()]


@F.pandas_udf(FOUND)
def find_properties(texts: pd.Series) -> pd.Series:
    return texts.map(properties)


def property_profile(found: DataFrame, group: str) -> DataFrame:
    """Per ``group`` and path in ``found`` (a column of ``find_properties``): rows, numbers and their range and mean."""
    each = found.select(group, F.inline("found"))
    return each.groupBy(group, "path").agg(
        F.count(F.lit(1)).alias("n_events"), F.count("number").alias("n_numbers"), F.min("number").alias("min_value"),
        F.max("number").alias("max_value"), F.avg("number").alias("mean_value"))
