"""Laps run behind a safety car or under a virtual one, and figures that leave them out.

A lap's message also says how the track was, which team the car ran for, when the lap began and whether the
car used the pit lane. These columns come along with the lap through the one shuffle by race, and the
pace, undercut and strategy operators build on them.

To leave neutralised laps out of a figure, their lap times are set to NULL instead of removing the
laps: stints are then cut from all laps and keep their numbers, while every count, mean, spread and
fit of lap times covers the other laps only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.curated_sql import CURATED_CTES
from pitwall.operators import laps as lap_ops
from pitwall.schemas import RACE_KEY

#: Track status digits: safety car, virtual safety car out, virtual safety car ending. A status
#: holds the digits of everything that happened during the lap.
NEUTRAL_STATUS = "[467]"


def _pit_time(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def flagged_laps(accepted: DataFrame, laps: DataFrame) -> DataFrame:
    """Stored lap columns with ``track_status``, ``neutralised``, ``team``, ``lap_start``,
    ``pit_in`` and ``pit_out``, from the accepted messages of ``laps``."""
    latest = lap_ops.latest_laps(accepted, laps, ["TrackStatus", "Team", "LapStartDate",
                                                  "PitInTime", "PitOutTime"])
    return lap_ops.full_columns(
        latest, F.col("TrackStatus").alias("track_status"),
        F.coalesce(F.col("TrackStatus").rlike(NEUTRAL_STATUS), F.lit(False)).alias("neutralised"),
        F.col("Team").alias("team"), F.col("LapStartDate").alias("lap_start"),
        _pit_time("PitInTime").alias("pit_in"), _pit_time("PitOutTime").alias("pit_out"))


def neutralised_laps(flagged: DataFrame) -> DataFrame:
    """Every lap with its track status and whether it was neutralised."""
    return flagged.select(*RACE_KEY, "driver_id", "lap_number", "lap_time", "track_status",
                          "neutralised")


def untime_neutralised(flagged: DataFrame) -> DataFrame:
    """The same laps, those that were neutralised without a lap time."""
    return flagged.withColumn("lap_time", F.when(~F.col("neutralised"), F.col("lap_time")))


def on_track() -> Column:
    """Whether a flagged lap was neither neutralised nor in or out of the pit lane."""
    return ~F.col("neutralised") & F.col("pit_in").isNull() & F.col("pit_out").isNull()


#: Flagged laps as a common table expression on top of the curated ones.
FLAGGED_CTE = CURATED_CTES + r"""
, c_flagged AS (
  SELECT l.*, f.TrackStatus AS track_status, f.Team AS team, f.LapStartDate AS lap_start,
    COALESCE(regexp_matches(f.TrackStatus, '[467]'), false) AS neutralised,
    CASE WHEN CAST(f.PitInTime AS VARCHAR) NOT ILIKE '%nan' THEN f.PitInTime END AS pit_in,
    CASE WHEN CAST(f.PitOutTime AS VARCHAR) NOT ILIKE '%nan' THEN f.PitOutTime END AS pit_out
  FROM c_laps l JOIN c_lap_latest f ON f.series = l.series AND f.year = l.year
    AND f.RoundNumber = l.round_number AND f.Driver = l.driver_id AND f.LapNumber = l.lap_number)
"""

NEUTRALISED_LAPS_SQL = FLAGGED_CTE + """
SELECT series, year, round_number, driver_id, lap_number, lap_time, track_status, neutralised
FROM c_flagged
"""
