"""Running streaming queries over landed files to completion, with checkpoints in the shared folder."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                 glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of ``folder``; each new file is read once."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def stream_table(spark: SparkSession, root: str, name: str, batches: int | None = None) -> DataFrame:
    """Table ``{root}/{name}.parquet`` read as a stream, be it one file or a folder of part files.

    With ``batches`` its files arrive in at most so many turns, so that the work
    done for every batch does not grow with the number of files; else all at once.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    files = table.inputFiles()
    files_per_batch = max(1, math.ceil(len(files) / batches)) if batches else None
    if all(f.endswith(f"/{name}.parquet") for f in files):
        return stream_files(spark, root, table.schema, glob=f"{name}.parquet", files_per_batch=files_per_batch)
    return stream_files(spark, path, table.schema, files_per_batch=files_per_batch)


def land_files(df: DataFrame, path: str, batches: int, fmt: str = "parquet", most_rows: int = 1_000_000) -> int:
    """Writes ``df`` as files and returns how many of them a stream must take at once for about ``batches`` turns.

    Each task writes its own rows, so the number of files grows with the data.
    """
    rows = min(most_rows, max(1, math.ceil(df.count() / batches)))
    df.write.format(fmt).option("maxRecordsPerFile", rows).save(path)
    files = len(df.sparkSession.read.format(fmt).load(path).inputFiles())
    return max(1, math.ceil(files / batches))


def run_to_end(df: DataFrame, checkpoint: str, mode: str = "append",
               batch: Callable[[DataFrame, int], None] | None = None, sink_path: str | None = None,
               fmt: str = "parquet") -> list[dict]:
    """Process everything available now, then stop; rerunning resumes from ``checkpoint``.

    Returns the progress of the latest batches, with the size of their state.

    With ``batch`` each micro-batch goes to that function (``foreachBatch``);
    otherwise rows are appended to the file sink at ``sink_path``, whose log
    makes the output exactly-once across restarts.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch is not None:
        query = writer.foreachBatch(batch).start()
    else:
        query = writer.format(fmt).option("path", sink_path).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query.recentProgress
