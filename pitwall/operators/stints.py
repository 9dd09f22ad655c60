"""Stint segmentation: each driver's race split into maximal runs of laps on one compound.

This is a gaps-and-islands pass. Per race and driver, ordered by lap number, a lap opens a new
stint when it is the first lap or its compound differs from the previous lap's (compared
null-safely, so consecutive NULL compounds stay one stint). A running sum of those flags
numbers the stints, and a grouped aggregate collapses each run.

Both windows and the aggregate share one hash partitioning on ``(race, driver)``, so the plan
has a single exchange. A window partition is one driver's race, bounded by the race length
whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import scalars as X
from pitwall.schemas import RACE_KEY, STINTS

DRIVER_RACE = RACE_KEY + ["driver_id"]


def number_stints(laps: DataFrame) -> DataFrame:
    """Lap rows with the ``stint_number`` of the stint each belongs to."""
    w = Window.partitionBy(*DRIVER_RACE).orderBy("lap_number")
    prev = F.lag("tire_compound").over(w)
    opens = (F.row_number().over(w) == 1) | ~F.col("tire_compound").eqNullSafe(prev)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (laps.withColumn("_opens", opens.cast("int"))
            .withColumn("stint_number", F.sum("_opens").over(running).cast("int"))
            .drop("_opens"))


def segment_stints(laps: DataFrame) -> DataFrame:
    """One row per stint from stored lap rows (``clean_laps_full`` output)."""
    ms = X.lap_ms("lap_time")
    numbered = number_stints(laps.select(*DRIVER_RACE, "lap_number", "tire_compound", "lap_time"))
    return (numbered.groupBy(*DRIVER_RACE, "stint_number")
            .agg(F.min("lap_number").alias("start_lap"), F.max("lap_number").alias("end_lap"),
                 F.first("tire_compound").alias("tire_compound"),
                 F.count(F.lit(1)).cast("int").alias("stint_length"),
                 F.sum(ms).alias("_ms"), F.count(ms).alias("_n"))
            .withColumn("avg_lap_time", X.mean_seconds_from_ms(F.col("_ms"), F.col("_n")))
            .select(*STINTS.columns))
