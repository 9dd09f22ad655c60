"""Pit stops from the lap feed's pit-lane times.

A stop starts on a lap whose latest accepted message has a pit-in time (the in-lap) and ends on
the first later lap of the same driver with a pit-out time (the out-lap). Without one before the next
in-lap, the stop has no out-lap. The time lost is the
pit-lane time between the two marks. The window runs per race and driver over the laps already
partitioned that way by the lap collapse, so it adds no shuffle of the lap feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import laps as lap_ops
from pitwall.schemas import RACE_KEY

DRIVER_RACE = RACE_KEY + ["driver_id"]


def pit_stops(laps: DataFrame, schedule: DataFrame, results: DataFrame) -> DataFrame:
    """One row per pit stop: in-lap, out-lap, pit-lane seconds, compounds before and after."""
    acc = lap_ops.accepted_laps(laps, schedule, results)
    latest = lap_ops.collapse_messages(
        lap_ops.by_race(acc, laps), lap_ops.LAP_KEY,
        last=["Compound", "PitInTime", "PitOutTime"])
    rows = latest.select(
        "series", "year", F.col("RoundNumber").alias("round_number"),
        F.col("Driver").alias("driver_id"), F.col("LapNumber").try_cast("int").alias("lap_number"),
        F.col("Compound").alias("tire_compound"),
        F.when(~F.isnan("PitInTime"), F.col("PitInTime")).alias("pit_in"),
        F.when(~F.isnan("PitOutTime"), F.col("PitOutTime")).alias("pit_out"))
    w = Window.partitionBy(*DRIVER_RACE).orderBy("lap_number")
    after = w.rowsBetween(1, Window.unboundedFollowing)
    out_mark = F.struct(F.col("lap_number").alias("lap"), F.col("pit_out").alias("t"),
                        F.col("tire_compound").alias("c"))
    marked = F.col("pit_out").isNotNull() | F.col("pit_in").isNotNull()
    nxt = F.first(F.when(marked, out_mark), ignorenulls=True).over(after)
    nxt = F.when(nxt["t"].isNotNull(), nxt)
    stops = (rows.withColumn("_out", nxt).where(F.col("pit_in").isNotNull())
             .withColumn("stop_number", F.row_number().over(w).cast("int")))
    return stops.select(
        *DRIVER_RACE, "stop_number", F.col("lap_number").alias("in_lap"),
        F.col("_out.lap").alias("out_lap"),
        (F.col("_out.t") - F.col("pit_in")).alias("pit_lane_seconds"),
        F.col("tire_compound").alias("compound_before"), F.col("_out.c").alias("compound_after"))
