"""Pace of drivers, teams and compounds on laps that were not neutralised, and gaps on the road.

All inputs are flagged laps, which are partitioned by race already. Every window and grouping here
has the race in its key, so the laps are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import scalars as X
from pitwall.operators.neutralised import FLAGGED_CTE, on_track
from pitwall.schemas import RACE_KEY, SECONDS

SECTORS = ("sector1_time", "sector2_time", "sector3_time")


def sector_pace(flagged: DataFrame) -> DataFrame:
    """Best and mean sector times per race, driver and compound, and the best lap they add up to.

    The three best sectors may come from different laps. Untimed laps and pit laps count; NULL
    compounds form a group of their own.
    """
    best = [F.min(s).alias(f"best_{s}") for s in SECTORS]
    mean = [X.mean_seconds_from_ms(F.sum(X.lap_ms(s)), F.count(s)).alias(f"avg_{s}")
            for s in SECTORS]
    ideal = F.col("best_sector1_time") + F.col("best_sector2_time") + F.col("best_sector3_time")
    return (flagged.where(~F.col("neutralised")).groupBy(*RACE_KEY, "driver_id", "tire_compound")
            .agg(*best, *mean).withColumn("theoretical_best_lap", ideal.try_cast(SECONDS)))


def teammate_gap(flagged: DataFrame) -> DataFrame:
    """Mean lap-time gap of every two drivers of a team in a race, on comparable laps.

    Laps compare if both drivers have the lap number timed on the same known compound, outside the
    pit lane and not neutralised. Drivers without such laps keep their row. ``avg_gap`` is negative
    where ``driver_a``, the first by code, is faster.
    """
    laps = flagged.where(F.col("team") != "").withColumn(
        "drivers", F.collect_set("driver_id").over(Window.partitionBy(*RACE_KEY, "team")))
    ms = F.when(on_track() & F.col("tire_compound").isNotNull(), X.lap_ms("lap_time"))
    # Each lap number of a team meets once; its drivers' times are looked up for every pair.
    met = laps.groupBy(*RACE_KEY, "team", "lap_number").agg(
        F.sort_array(F.first("drivers")).alias("drivers"),
        F.map_from_entries(F.collect_list(F.struct("driver_id", F.struct(
            ms.alias("ms"), F.col("tire_compound").alias("on"))))).alias("lap"))

    def pair(a, b):
        one, two = (F.try_element_at(F.col("lap"), d) for d in (a, b))
        return F.struct(a.alias("driver_a"), b.alias("driver_b"),
                        F.when(one["on"] == two["on"], one["ms"] - two["ms"]).alias("gap"))

    pairs = F.flatten(F.transform("drivers", lambda a: F.transform(
        F.filter("drivers", lambda b: b > a), lambda b: pair(a, b))))
    return (met.select(*RACE_KEY, "team", F.inline(pairs))
            .groupBy(*RACE_KEY, "team", "driver_a", "driver_b")
            .agg(F.count("gap").alias("comparable_laps"),
                 X.mean_seconds_from_ms(F.sum("gap"), F.count("gap")).alias("avg_gap")))


def lap_gaps(flagged: DataFrame) -> DataFrame:
    """Seconds from the leader's start of each lap, and from the car next ahead on the road.

    That car is the other driver with the latest start before this one on any lap, the first by code
    if several started at once, so lapped cars count (``lapping``). Without a start time a lap has
    no gaps and is ahead of nobody.
    """
    start = F.unix_micros(F.col("lap_start").cast("timestamp"))
    laps = flagged.select(*RACE_KEY, "driver_id", "lap_number", start.alias("start"))
    race = Window.partitionBy(*RACE_KEY, F.col("start").isNull())
    road = race.orderBy("start", F.desc("driver_id"), "lap_number")
    car = F.struct("start", "driver_id", "lap_number")
    # ``other`` is the last car before this row with another driver: the row before, or its own.
    before = F.lag(car).over(road)
    other = F.last(F.when(before["driver_id"] != F.col("driver_id"), before), True).over(
        road.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = laps.withColumn("place", F.row_number().over(road)).withColumn("other", other)
    # The last row of an earlier moment, in road order; ties at this moment are left out.
    last = F.max(F.struct("place", car.alias("car"), "other")).over(
        race.orderBy("start").rangeBetween(Window.unboundedPreceding, -1))
    ahead = F.when(last["car"]["driver_id"] != F.col("driver_id"), last["car"]).otherwise(
        last["other"])
    leader = F.min("start").over(Window.partitionBy(*RACE_KEY, "lap_number"))
    known = F.col("start").isNotNull()
    return seen.withColumn("ahead", F.when(known, ahead)).select(
        *RACE_KEY, "driver_id", "lap_number",
        ((F.col("start") - leader) / 1e6).alias("gap_to_leader"),
        F.col("ahead.driver_id").alias("driver_ahead"),
        ((F.col("start") - F.col("ahead.start")) / 1e6).alias("gap_ahead"),
        (F.col("ahead.lap_number") < F.col("lap_number")).alias("lapping"))


SECTOR_PACE_SQL = FLAGGED_CTE + """
SELECT series, year, round_number, driver_id, tire_compound,
  MIN(sector1_time) AS best_sector1_time, MIN(sector2_time) AS best_sector2_time,
  MIN(sector3_time) AS best_sector3_time, AVG(CAST(sector1_time AS DOUBLE)) AS avg_sector1_time,
  AVG(CAST(sector2_time AS DOUBLE)) AS avg_sector2_time,
  AVG(CAST(sector3_time AS DOUBLE)) AS avg_sector3_time,
  MIN(sector1_time) + MIN(sector2_time) + MIN(sector3_time) AS theoretical_best_lap
FROM c_flagged WHERE NOT neutralised GROUP BY series, year, round_number, driver_id, tire_compound
"""

TEAMMATE_GAP_SQL = FLAGGED_CTE + """
, cars AS (SELECT DISTINCT series, year, round_number, team, driver_id FROM c_flagged WHERE team <> ''),
clean AS (SELECT * FROM c_flagged WHERE lap_time IS NOT NULL AND NOT neutralised
          AND pit_in IS NULL AND pit_out IS NULL)
SELECT a.series, a.year, a.round_number, a.team, a.driver_id AS driver_a, b.driver_id AS driver_b,
  COUNT(y.lap_time) AS comparable_laps, AVG(CAST(x.lap_time - y.lap_time AS DOUBLE)) AS avg_gap
FROM cars a JOIN cars b ON b.series = a.series AND b.year = a.year
  AND b.round_number = a.round_number AND b.team = a.team AND b.driver_id > a.driver_id
LEFT JOIN clean x ON x.series = a.series AND x.year = a.year AND x.round_number = a.round_number
  AND x.team = a.team AND x.driver_id = a.driver_id
LEFT JOIN clean y ON y.series = a.series AND y.year = a.year AND y.round_number = a.round_number
  AND y.team = a.team AND y.driver_id = b.driver_id AND y.lap_number = x.lap_number
  AND y.tire_compound = x.tire_compound
GROUP BY a.series, a.year, a.round_number, a.team, a.driver_id, b.driver_id
"""

LAP_GAPS_SQL = FLAGGED_CTE + """
, ahead AS (
  SELECT l.series, l.year, l.round_number, l.driver_id, l.lap_number,
    MAX({'at': o.lap_start, 'd': -ascii(o.driver_id), 'e': -ascii(substring(o.driver_id, 2)),
         'f': -ascii(substring(o.driver_id, 3)), 'driver': o.driver_id, 'lap': o.lap_number}) AS a
  FROM c_flagged l JOIN c_flagged o ON o.series = l.series AND o.year = l.year
    AND o.round_number = l.round_number AND o.driver_id <> l.driver_id
    AND o.lap_start < l.lap_start
  GROUP BY ALL)
SELECT l.series, l.year, l.round_number, l.driver_id, l.lap_number,
  (epoch_us(l.lap_start) - MIN(epoch_us(l.lap_start)) OVER (
    PARTITION BY l.series, l.year, l.round_number, l.lap_number)) / 1e6 AS gap_to_leader,
  a.a.driver AS driver_ahead, (epoch_us(l.lap_start) - epoch_us(a.a.at)) / 1e6 AS gap_ahead,
  a.a.lap < l.lap_number AS lapping
FROM c_flagged l LEFT JOIN ahead a USING (series, year, round_number, driver_id, lap_number)
"""
