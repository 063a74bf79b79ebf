"""Jobs over the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.json_properties import find_properties, property_profile
from meterline.operators.survival import return_quantiles, waiting_times
from meterline.sources.storage import cut_lineage, run_folder
from meterline.sources.tables import read_table


def event_property_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which properties the events' JSON carries, nested ones included, with their values per event type.

    Texts that hold no JSON object are written unchanged to a quarantine table.
    """
    return profile_properties(spark, read_table(spark, root, "events"), run_folder(spark, "event_properties"))


def profile_properties(spark: SparkSession, events: DataFrame, folder: str) -> DataFrame:
    """The profile of ``events`` (event_type, props); texts without an object go to ``folder``/quarantine."""
    read = events.filter(F.col("props").isNotNull()).select("event_type", "props", find_properties("props").alias("found"))
    kept = cut_lineage(read.withColumn("props", F.when(F.col("found").isNull(), F.col("props"))))
    kept.filter(F.col("found").isNull()).select("event_type", "props").write.parquet(f"{folder}/quarantine")
    return property_profile(kept, "event_type")


def time_to_next_event(spark: SparkSession, root: str) -> DataFrame:
    """Hours by which 30% and 60% of users come back after each type of event, from a Weibull model.

    Users who have not come back yet count as censored.
    """
    waits = cut_lineage(waiting_times(read_table(spark, root, "events")))
    return return_quantiles(waits, {"hours_30": 0.3, "hours_60": 0.6})
