"""Feature preparation over bronze: category indexes, buckets, scaling, imputation, assembly.

Fitted statistics (means, deviations, frequencies) are aggregates computed in
one pass and applied per row as literals or small joins, the way the
``pyspark.ml`` feature estimators fit and transform, while keeping arrays of
doubles at the API.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.calendar import minutes_between


def frequency_index(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """(column_name, value, count, index) per distinct non-NULL value as stored.

    Index 0 is the most frequent value, ties by value ascending (the
    ``StringIndexer`` frequency order). Values are counted with a partial
    aggregate; the ranking window sees one row per distinct value.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (df.select(F.inline(values)).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def bucketize(column: str, splits: list[float]):
    """Bucket b holds values v with splits[b] <= v < splits[b+1]; NULL stays NULL.

    The same rule as ``Bucketizer`` with ``-inf`` and ``+inf`` outer splits,
    written as a native expression.
    """
    c = F.col(column)
    expr = None
    for b in range(len(splits) - 1):
        cond = (c >= F.lit(splits[b])) & (c < F.lit(splits[b + 1]))
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    return expr.cast("int")


DISTANCE_SPLITS = [float("-inf"), 0.0, 1.0, 2.0, 5.0, 10.0, 20.0, float("inf")]


def distance_buckets(bronze: DataFrame, splits: list[float] = DISTANCE_SPLITS) -> DataFrame:
    """Trips per fleet and trip-distance bucket."""
    return bronze.groupBy("taxi_type", bucketize("trip_distance", splits).alias("bucket")).agg(
        F.count(F.lit(1)).alias("trips_count"))


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """(mean, sample standard deviation) of each column over its non-NULL values, one pass."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in columns}


def standardize(df: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """Standard scores (x - mean) / sd for each source column, named by ``columns``."""
    stats = column_stats(df, list(columns))
    outs = []
    for src, dst in columns.items():
        mean, sd = stats[src]
        if mean is None or sd is None or sd == 0:
            outs.append(F.lit(None).cast("double").alias(dst))
        else:
            outs.append(((F.col(src) - F.lit(mean)) / F.lit(sd)).alias(dst))
    return df.select(*keep, *outs)


def impute_means(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Replace NULLs in ``columns`` (as double) by the column's mean over non-NULL values."""
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(row[c]).cast("double")).alias(c)
                              for c in columns])


def trip_features(bronze: DataFrame) -> DataFrame:
    """features = [distance, passengers, fare, tip, pickup hour, duration minutes]; rows with a NULL skipped."""
    parts = [F.col("trip_distance"), F.col("passenger_count").cast("double"), F.col("fare_amount"),
             F.col("tip_amount"), F.hour("pickup_ts").cast("double"),
             minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))]
    complete = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])
    return bronze.filter(complete).select("taxi_type", "pickup_ts", "total_amount",
                                          F.array(*[p.cast("double") for p in parts]).alias("features"))


def polynomial_features(bronze: DataFrame) -> DataFrame:
    """Degree-two expansion [x, x*x, y, x*y, y*y] of distance x and duration minutes y."""
    x = F.col("trip_distance")
    y = minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))
    return (bronze.select("taxi_type", "pickup_ts", x.alias("x"), y.alias("y"))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
            .select("taxi_type", "pickup_ts",
                    F.array(F.col("x"), F.col("x") * F.col("x"), F.col("y"), F.col("x") * F.col("y"),
                            F.col("y") * F.col("y")).alias("expanded")))


def one_hot(df: DataFrame, numbers: list[str], categories: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, positions): ``df`` with a ``features`` list of ``numbers`` and one 0/1 entry per category value.

    The values of each category come by frequency, ties ascending, without the
    last one, which is all zeros. ``positions`` names the column and value of
    each place in the list. The distinct values shape every row, so they are
    few by nature and are listed on the driver. Rows must have no NULL in
    these columns.
    """
    listed, names = [], [(c, None) for c in numbers]
    for column, values in _values_by_frequency(df, categories).items():
        listed += [F.when(F.col(column) == v, 1.0).otherwise(0.0) for v in values[:-1]]
        names += [(column, str(v)) for v in values[:-1]]
    rows = df.withColumn("features", F.array(*[F.col(c).cast("double") for c in numbers], *listed))
    positions = [(i, column, value) for i, (column, value) in enumerate(names)]
    return rows, df.sparkSession.createDataFrame(positions, "position int, column_name string, value string")


def _values_by_frequency(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """The distinct values of each column, most frequent first, counted in one scan of ``df``."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).collect()  # one row per combination of categories
    found = {}
    for column in columns:
        counts: dict = {}
        for row in groups:
            counts[row[column]] = counts.get(row[column], 0) + row["n"]
        found[column] = sorted(counts, key=lambda v: (-counts[v], v))
    return found
