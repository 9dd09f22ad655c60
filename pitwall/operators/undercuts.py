"""What each pit stop gained: places across the stop, and rivals who stopped later and lost out.

A race's stops and positions are collected into one row per race: about 20 cars with a few stops
and one position per lap each. Stops are then compared with rivals' later stops inside that row, so
the laps are shuffled once and no pairs of laps are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.neutralised import FLAGGED_CTE
from pitwall.schemas import RACE_KEY

DRIVER_RACE = RACE_KEY + ["driver_id"]


def _stops(flagged: DataFrame) -> DataFrame:
    """Laps with a ``stop`` on those on which the driver enters the pit lane."""
    laps = Window.partitionBy(*DRIVER_RACE).orderBy("lap_number")
    later = laps.rowsBetween(1, Window.unboundedFollowing)
    so_far = F.sum(F.col("neutralised").cast("int")).over(
        laps.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = flagged.withColumn("neutral", so_far)
    # The next lap with a pit mark is the out-lap, unless it only enters the pit lane again.
    after = F.first(F.when(F.coalesce("pit_in", "pit_out").isNotNull(), F.struct(
        F.when(F.col("pit_out").isNotNull(), F.col("lap_number")).alias("lap"),
        "position", "neutral")), True).over(later)
    out = F.when(after["lap"].isNotNull(), after)
    before = F.lag(F.struct("lap_number", "position")).over(laps)
    count = F.count("pit_in").over(laps.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = F.col("neutralised").cast("int")
    stop = F.struct(
        count.cast("int").alias("number"), F.col("lap_number").alias("in_lap"),
        out["lap"].alias("out_lap"), out["position"].alias("position_out"),
        F.when(before["lap_number"] == F.col("lap_number") - 1, before["position"])
        .alias("position_before"),
        F.coalesce(out["neutral"] - F.col("neutral") + own > 0, F.col("neutralised"))
        .alias("under_safety_car"))
    return marked.withColumn("stop", F.when(F.col("pit_in").isNotNull(), stop))


def undercut_by_stop(flagged: DataFrame) -> DataFrame:
    """One row per pit stop with the places it gained and the rivals it undercut.

    ``places_gained`` compares the lap before the in-lap with the out-lap. A rival is undercut if
    they were ahead before this stop, made their next stop later and came out behind; stops with a
    neutralised lap are no undercut and beat nobody. Unknown positions never count.
    """
    cars = _stops(flagged).groupBy(*DRIVER_RACE).agg(
        F.sort_array(F.collect_list("stop")).alias("stops"),
        F.map_from_entries(F.collect_list(F.struct("lap_number", "position"))).alias("places"))
    races = cars.groupBy(*RACE_KEY).agg(
        F.collect_list(F.struct("driver_id", "stops", "places")).alias("cars"))

    def undercut(car: Column, stop: Column, rival: Column) -> Column:
        answer = F.try_element_at(F.filter(rival["stops"], lambda s: s["in_lap"] > stop["in_lap"]),
                                  F.lit(1))
        was_ahead = F.try_element_at(rival["places"], stop["in_lap"] - 1) < stop["position_before"]
        is_behind = answer["position_out"] > F.try_element_at(car["places"], answer["out_lap"])
        return ((rival["driver_id"] != car["driver_id"]) & was_ahead & ~answer["under_safety_car"]
                & is_behind)

    def row(car: Column, stop: Column) -> Column:
        rivals = F.size(F.filter("cars", lambda rival: undercut(car, stop, rival)))
        return F.struct(
            car["driver_id"].alias("driver_id"), stop["number"].alias("stop_number"),
            stop["in_lap"].alias("in_lap"), stop["out_lap"].alias("out_lap"),
            (stop["position_before"] - stop["position_out"]).alias("places_gained"),
            stop["under_safety_car"].alias("under_safety_car"),
            F.when(~stop["under_safety_car"], rivals.cast("long")).alias("rivals_undercut"))

    return races.select(*RACE_KEY, F.inline(F.flatten(F.transform(
        "cars", lambda car: F.transform(car["stops"], lambda stop: row(car, stop))))))


UNDERCUT_BY_STOP_SQL = FLAGGED_CTE + """
, ins AS (SELECT *, row_number() OVER w AS stop_number, lead(lap_number) OVER w AS next_in
          FROM c_flagged WHERE pit_in IS NOT NULL
          WINDOW w AS (PARTITION BY series, year, round_number, driver_id ORDER BY lap_number)),
outs AS (SELECT i.series, i.year, i.round_number, i.driver_id, i.lap_number AS in_lap,
           i.stop_number, i.neutralised, MIN(o.lap_number) AS out_lap
         FROM ins i LEFT JOIN c_flagged o ON o.series = i.series AND o.year = i.year
           AND o.round_number = i.round_number AND o.driver_id = i.driver_id
           AND o.pit_out IS NOT NULL AND o.lap_number > i.lap_number
           AND (i.next_in IS NULL OR o.lap_number <= i.next_in)
         GROUP BY ALL),
stops AS (SELECT s.* EXCLUDE (neutralised), p.position AS before, q.position AS after,
            EXISTS (SELECT 1 FROM c_flagged n WHERE n.series = s.series AND n.year = s.year
              AND n.round_number = s.round_number AND n.driver_id = s.driver_id AND n.neutralised
              AND n.lap_number BETWEEN s.in_lap AND COALESCE(s.out_lap, s.in_lap)) AS sc
          FROM outs s
          LEFT JOIN c_flagged p ON p.series = s.series AND p.year = s.year
            AND p.round_number = s.round_number AND p.driver_id = s.driver_id
            AND p.lap_number = s.in_lap - 1
          LEFT JOIN c_flagged q ON q.series = s.series AND q.year = s.year
            AND q.round_number = s.round_number AND q.driver_id = s.driver_id
            AND q.lap_number = s.out_lap),
wins AS (SELECT s.series, s.year, s.round_number, s.driver_id, s.in_lap, COUNT(*) AS n
         FROM stops s JOIN stops r ON r.series = s.series AND r.year = s.year
           AND r.round_number = s.round_number AND r.driver_id <> s.driver_id AND r.in_lap > s.in_lap
           AND NOT r.sc AND NOT EXISTS (SELECT 1 FROM stops e WHERE e.series = r.series
             AND e.year = r.year AND e.round_number = r.round_number AND e.driver_id = r.driver_id
             AND e.in_lap > s.in_lap AND e.in_lap < r.in_lap)
         JOIN c_flagged a ON a.series = s.series AND a.year = s.year
           AND a.round_number = s.round_number AND a.driver_id = r.driver_id
           AND a.lap_number = s.in_lap - 1 AND a.position < s.before
         JOIN c_flagged b ON b.series = s.series AND b.year = s.year
           AND b.round_number = s.round_number AND b.driver_id = s.driver_id
           AND b.lap_number = r.out_lap AND b.position < r.after
         GROUP BY ALL)
SELECT s.series, s.year, s.round_number, s.driver_id, s.stop_number, s.in_lap, s.out_lap,
  s.before - s.after AS places_gained, s.sc AS under_safety_car,
  CASE WHEN NOT s.sc THEN COALESCE(w.n, 0) END AS rivals_undercut
FROM stops s LEFT JOIN wins w USING (series, year, round_number, driver_id, in_lap)
"""
