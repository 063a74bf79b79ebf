"""File formats: Parquet, ORC, Avro, JSON, CSV and text, partitioned and merged layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO_FORMAT = "avro"
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def write_partitioned(df: DataFrame, path: str, columns: list[str] | tuple[str, ...],
                      max_records_per_file: int = 5_000_000) -> None:
    """Write Parquet with one directory per value of ``columns``.

    No shuffle precedes the write: every task writes its own rows into the
    directories they belong to, so one busy month never lands in one task,
    and ``max_records_per_file`` bounds the file size.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*columns).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, columns: list[str] | tuple[str, ...]) -> None:
    """Replace only the partitions of the table at ``path`` for which ``df`` has rows.

    Other partitions are left untouched; rerunning with the same batch
    changes nothing.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read files at ``path`` with a given schema (partition columns included) and keep its column order."""
    return spark.read.format(fmt).schema(schema).load(path).select(*[f.name for f in schema.fields])


def read_merged(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read Parquet file groups whose schemas differ as one data set with the union of their columns.

    Parquet's own schema merging refuses a column stored as an integer in one
    group and a double in another, so each group is read on its own, columns
    of one name are widened to a common type (an int and a double give
    double, exactly), absent columns are NULL, and the groups are unioned by
    name. Columns keep the order of first appearance.
    """
    frames = [spark.read.parquet(p) for p in paths]
    types: dict[str, T.DataType] = {}
    for frame in frames:
        for field in frame.schema.fields:
            types[field.name] = _wider(types[field.name], field.dataType) if field.name in types else field.dataType
    aligned = [
        frame.select(*[(F.col(n).cast(t) if n in frame.columns else F.lit(None).cast(t)).alias(n)
                       for n, t in types.items()])
        for frame in frames
    ]
    out = aligned[0]
    for frame in aligned[1:]:
        out = out.unionByName(frame)
    return out


_NUMERIC_ORDER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    ranks = [next((i for i, k in enumerate(_NUMERIC_ORDER) if isinstance(t, k)), None) for t in (a, b)]
    if None in ranks:
        return T.StringType()
    return (a, b)[ranks.index(max(ranks))] if ranks[0] != ranks[1] else a


def write_orc(df: DataFrame, path: str, bloom_columns: list[str] | tuple[str, ...] = (),
              dictionary_threshold: float = 1.0) -> None:
    """Write ORC with bloom filters on ``bloom_columns`` and dictionary encoding."""
    writer = df.write.mode("overwrite").format("orc")
    if bloom_columns:
        writer = (writer.option("orc.bloom.filter.columns", ",".join(bloom_columns))
                  .option("orc.bloom.filter.fpp", 0.05))
    writer.option("orc.dictionary.key.threshold", dictionary_threshold).option(
        "orc.column.encoding.direct", "").save(path)


def avro_format(spark: SparkSession) -> str:
    """The Avro source name: the short name when registered, else the built-in class."""
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
        return AVRO_CLASS
    except Exception:
        return AVRO_FORMAT


def write_avro(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").format(avro_format(df.sparkSession)).save(path)


def read_avro(spark: SparkSession, path: str, reader_schema: str | None = None) -> DataFrame:
    """Read Avro records, optionally through a reader schema (JSON) that projects
    fields and fills new fields with their defaults."""
    reader = spark.read.format(avro_format(spark))
    if reader_schema:
        reader = reader.option("avroSchema", reader_schema)
    return reader.load(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; with no schema it is inferred (nested objects become structs, absent fields NULL)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             schema: T.StructType | str | None = None) -> DataFrame:
    """Delimited text; types are inferred when no schema is given."""
    reader = spark.read.option("sep", sep).option("header", header)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def parse_text(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Split text lines on ``sep`` into trimmed columns cast to ``schema`` (bad values become NULL)."""
    parts = F.split(F.col("value"), sep)
    cols = [F.trim(F.get(parts, i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return spark.read.text(path).select(*cols)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled vectors (label, features) from LIBSVM text."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def sql_on_file(spark: SparkSession, sql_template: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Run SQL against a file without registering it: ``{table}`` in the template
    becomes ``fmt.`path```."""
    return spark.sql(sql_template.format(table=f"{fmt}.`{path}`"))
