"""Race-level datasets behind the strategy view: lists, named stints and laps, chart rows, KPIs.

Every dataset covers all races in one job and carries the race key; :func:`of_race` keeps one race,
a filter that Catalyst pushes to the scan. The optional driver selection is a
list of ``driver_id`` applied first; an empty selection means everyone.

Per-race picks (fastest stint, longest stint, most aggressive driver) are grouped ``min`` or
``max`` aggregates over a struct led by the metric and then the tie-breakers, so they combine
map-side and never gather a race into one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import scalars as X
from pitwall.curated_sql import CURATED_CTES
from pitwall.operators.models import driver_strategies
from pitwall.schemas import RACE_KEY

#: Compound columns of the usage matrix, alphabetical.
USAGE_COMPOUNDS = ("HARD", "HYPERSOFT", "INTERMEDIATE", "MEDIUM", "SOFT", "SUPERSOFT",
                   "TEST_UNKNOWN", "ULTRASOFT", "UNKNOWN", "WET")


def _select_drivers(df: DataFrame, drivers: Sequence[str] | None) -> DataFrame:
    if drivers:
        return df.where(F.col("driver_id").isin(list(drivers)))
    return df


def of_race(rows: DataFrame, race: Sequence | None) -> DataFrame:
    """Rows of ``race``, a series, year and round number; of all races if it is None."""
    for column, value in zip(RACE_KEY, race or ()):
        rows = rows.where(F.col(column) == F.lit(value))
    return rows


def _ordered(rows: DataFrame, *order) -> DataFrame:
    """Rows with each race together and in ``order``; races are in no particular order."""
    return rows.repartition(*RACE_KEY).sortWithinPartitions(*RACE_KEY, *order)


def race_list(races: DataFrame) -> DataFrame:
    """Races for selection, newest first, undated races first."""
    return races.select("series", F.col("season_id").alias("year"), "round_number", "race_name",
                        "circuit_name", "race_date").orderBy(
        F.col("race_date").desc_nulls_first(), "series", "year", "round_number")


def driver_list(drivers: DataFrame) -> DataFrame:
    """Drivers for selection by name, with their current team."""
    return drivers.select("driver_id", "driver_name", "team_id").orderBy(
        F.col("driver_name").asc_nulls_last(), "driver_id")


def named_stints(stints: DataFrame, driver_names: DataFrame,
                 drivers: Sequence[str] | None = None) -> DataFrame:
    """Stints of the selected drivers with driver names, in no particular order."""
    s = _select_drivers(stints, drivers).join(driver_names, "driver_id", "inner")
    return s.select(*RACE_KEY, "driver_id", "driver_name", "stint_number", "tire_compound",
                    "start_lap", "end_lap", "stint_length", "avg_lap_time")


def race_stints(stints: DataFrame, driver_names: DataFrame,
                drivers: Sequence[str] | None = None) -> DataFrame:
    """Stints with driver names; within a race by start lap, then name and id."""
    return _ordered(named_stints(stints, driver_names, drivers), "start_lap",
                    F.col("driver_name").asc_nulls_last(), "driver_id", "stint_number")


def race_laps(laps: DataFrame, driver_names: DataFrame,
              drivers: Sequence[str] | None = None) -> DataFrame:
    """Laps with driver names; within a race by lap number, then name and id."""
    j = _select_drivers(laps, drivers).join(driver_names, "driver_id", "inner")
    return _ordered(j.select(*RACE_KEY, "driver_id", "driver_name", "lap_number", "lap_time",
                             "position", "tire_compound", "tire_life"),
                    "lap_number", F.col("driver_name").asc_nulls_last(), "driver_id")


def stint_timeline(named_stints: DataFrame) -> DataFrame:
    """One chart bar per stint: based at its first lap, as high as its length, compound colour."""
    c = X.none_text("tire_compound")
    return named_stints.select(
        *RACE_KEY, "driver_id", "stint_number", "driver_name",
        F.col("start_lap").alias("base"), F.col("stint_length").alias("height"),
        X.compound_color("tire_compound").alias("color"),
        X.name_label("driver_name", "tire_compound").alias("name"),
        F.concat(c, F.lit("<br>Laps "), F.col("start_lap").cast("string"), F.lit("-"),
                 F.col("end_lap").cast("string")).alias("text"))


def lap_time_traces(named_laps: DataFrame) -> DataFrame:
    """One lap-time series point per lap; untimed laps stay as NULL gaps."""
    return named_laps.select(*RACE_KEY, "driver_id", "driver_name", "lap_number", "lap_time")


def _pick(df: DataFrame, order: list, fields: list[str]) -> DataFrame:
    """Per race, the ``fields`` of the row that is smallest in ``order``."""
    packed = F.struct(*order, *[F.col(f).alias(f"v_{f}") for f in fields])
    return df.groupBy(*RACE_KEY).agg(F.min(packed).alias("_p")).select(
        *RACE_KEY, *[F.col(f"_p.v_{f}").alias(f) for f in fields])


def fastest_stint(named_stints: DataFrame) -> DataFrame:
    """Per race, the stint with the lowest mean lap time, however short."""
    timed = named_stints.where(F.col("avg_lap_time").isNotNull())
    order = [F.col("avg_lap_time").alias("o1"), F.col("start_lap").alias("o2"),
             F.col("driver_name").alias("o3"), F.col("driver_id").alias("o4"),
             F.col("stint_number").alias("o5")]
    return _pick(timed, order, ["driver_id", "driver_name", "tire_compound", "avg_lap_time"])


def longest_stint(named_stints: DataFrame) -> DataFrame:
    """Per race, the stint with the most laps; ties to the earlier start, then name and id."""
    order = [(-F.col("stint_length")).alias("o1"), F.col("start_lap").alias("o2"),
             F.col("driver_name").alias("o3"), F.col("driver_id").alias("o4"),
             F.col("stint_number").alias("o5")]
    return _pick(named_stints, order, ["driver_id", "driver_name", "tire_compound",
                                       "stint_length"])


def most_aggressive(named_stints: DataFrame) -> DataFrame:
    """Per race, the driver name with the shortest mean stint; ties to the first name."""
    per_driver = named_stints.groupBy(*RACE_KEY, "driver_name").agg(
        F.avg("stint_length").alias("avg_stint_length"))
    order = [F.col("avg_stint_length").alias("o1"), F.col("driver_name").alias("o2")]
    return _pick(per_driver, order, ["driver_name", "avg_stint_length"])


def compound_usage(named_stints: DataFrame,
                   compounds: Sequence[str] = USAGE_COMPOUNDS) -> DataFrame:
    """Per race and driver name, the number of stints on each listed compound.

    Stints on other values count in no column but still create the row; NULL compounds are
    dropped first.
    """
    s = named_stints.where(F.col("tire_compound").isNotNull())
    return s.groupBy(*RACE_KEY, "driver_name").agg(
        *[F.count(F.when(F.col("tire_compound") == F.lit(c), F.lit(1))).alias(c)
          for c in compounds])


def race_kpis(named_stints: DataFrame) -> DataFrame:
    """Per race highlights: fastest stint, longest stint, most aggressive driver, with labels.

    All three picks come from one pass over the stints: a first aggregate per race and driver
    name keeps that driver's best candidates and stint-length sums, a second per race picks.
    """
    fast_key = F.when(F.col("avg_lap_time").isNotNull(), F.struct(
        F.col("avg_lap_time").alias("o1"), F.col("start_lap").alias("o2"),
        F.col("driver_name").alias("o3"), F.col("driver_id").alias("o4"),
        F.col("stint_number").alias("o5"), F.col("tire_compound").alias("c")))
    long_key = F.struct(
        (-F.col("stint_length")).alias("o1"), F.col("start_lap").alias("o2"),
        F.col("driver_name").alias("o3"), F.col("driver_id").alias("o4"),
        F.col("stint_number").alias("o5"), F.col("tire_compound").alias("c"))
    per_driver = named_stints.groupBy(*RACE_KEY, "driver_name").agg(
        F.min(fast_key).alias("fast"), F.min(long_key).alias("long"),
        F.avg("stint_length").alias("avg_len"))
    per_race = per_driver.groupBy(*RACE_KEY).agg(
        F.min("fast").alias("fast"), F.min("long").alias("long"),
        F.min(F.struct(F.col("avg_len").alias("o1"), F.col("driver_name").alias("o2")))
        .alias("aggr"))
    fast_avg = F.col("fast.o1")
    long_len = -F.col("long.o1")
    aggr_avg = F.col("aggr.o1")
    return per_race.select(
        *RACE_KEY,
        F.when(F.col("fast").isNotNull(), X.name_label(F.col("fast.o3"), F.col("fast.c")))
        .alias("fastest_label"),
        fast_avg.alias("fastest_avg_lap_time"),
        F.when(fast_avg.isNotNull(), F.format_string("Avg Lap: %.2fs", fast_avg)).alias("fastest_text"),
        X.name_label(F.col("long.o3"), F.col("long.c")).alias("longest_label"),
        long_len.alias("longest_stint_length"),
        F.concat(long_len.cast("string"), F.lit(" laps")).alias("longest_text"),
        F.col("aggr.o2").alias("aggressive_driver"), aggr_avg.alias("aggressive_avg_stint_length"),
        F.format_string("Avg stint: %.1f laps", aggr_avg).alias("aggressive_text"))


def race_report(results: DataFrame, race_names: DataFrame, driver_names: DataFrame,
                qualifying: DataFrame, laps: DataFrame) -> DataFrame:
    """Every driver's race: start, finish, points, laps, fastest lap and tyre strategy.

    One row per result; what a driver lacks (a qualifying row, laps) is NULL, and laps are 0.
    """
    key = [*RACE_KEY, "driver_id"]
    rows = (results.join(race_names, RACE_KEY, "left").join(driver_names, "driver_id", "left")
            .join(qualifying.select(*key, "grid_position"), key, "left")
            .join(driver_strategies(laps), key, "left"))
    return rows.select(
        *key, "race_name", "driver_name", "grid_position", "final_position",
        (F.col("grid_position") - F.col("final_position")).alias("places_gained"), "points",
        "status", F.coalesce("laps", F.lit(0)).alias("laps"),
        F.col("fastest.lap_time").alias("fastest_lap_time"),
        F.col("fastest.lap_number").alias("fastest_lap_number"), "strategy")


# DuckDB SQL of the race views, on top of the curated table expressions.
_STINTS_NAMED = """
SELECT s.*, d.driver_name FROM c_stints s JOIN c_driver_names d USING (driver_id)
"""

RACE_LIST_SQL = CURATED_CTES + """
SELECT series, season_id AS year, round_number, race_name, circuit_name, race_date FROM c_races
ORDER BY race_date DESC NULLS FIRST, series, year, round_number
"""

DRIVER_LIST_SQL = CURATED_CTES + """
SELECT driver_id, driver_name, team_id FROM c_drivers ORDER BY driver_name NULLS LAST, driver_id
"""

RACE_STINTS_SQL = CURATED_CTES + f"""
SELECT series, year, round_number, driver_id, driver_name, stint_number, tire_compound,
  start_lap, end_lap, stint_length, avg_lap_time
FROM ({_STINTS_NAMED}) s
ORDER BY series, year, round_number, start_lap, driver_name NULLS LAST, driver_id, stint_number
"""

RACE_LAPS_SQL = CURATED_CTES + """
SELECT l.series, l.year, l.round_number, l.driver_id, d.driver_name, l.lap_number, l.lap_time,
  l.position, l.tire_compound, l.tire_life
FROM c_laps l JOIN c_driver_names d USING (driver_id)
ORDER BY series, year, round_number, lap_number, driver_name NULLS LAST, driver_id
"""

STINT_TIMELINE_SQL = CURATED_CTES + f"""
SELECT series, year, round_number, driver_id, stint_number, driver_name,
  start_lap AS base, stint_length AS height,
  CASE tire_compound WHEN 'SOFT' THEN 'red' WHEN 'MEDIUM' THEN 'yellow' WHEN 'HARD' THEN 'white'
    WHEN 'INTERMEDIATE' THEN 'green' WHEN 'WET' THEN 'blue' ELSE 'gray' END AS color,
  COALESCE(driver_name, 'None') || ' - ' || COALESCE(tire_compound, 'None') AS name,
  COALESCE(tire_compound, 'None') || '<br>Laps ' || CAST(start_lap AS VARCHAR) || '-'
    || CAST(end_lap AS VARCHAR) AS text
FROM ({_STINTS_NAMED}) s
"""

LAP_TIME_TRACES_SQL = CURATED_CTES + """
SELECT l.series, l.year, l.round_number, l.driver_id, d.driver_name, l.lap_number, l.lap_time
FROM c_laps l JOIN c_driver_names d USING (driver_id)
"""

FASTEST_STINT_SQL = CURATED_CTES + f"""
SELECT series, year, round_number, driver_id, driver_name, tire_compound, avg_lap_time
FROM (SELECT *, row_number() OVER (PARTITION BY series, year, round_number
        ORDER BY avg_lap_time, start_lap, driver_name NULLS FIRST, driver_id, stint_number) AS rn
      FROM ({_STINTS_NAMED}) s WHERE avg_lap_time IS NOT NULL) t
WHERE rn = 1
"""

LONGEST_STINT_SQL = CURATED_CTES + f"""
SELECT series, year, round_number, driver_id, driver_name, tire_compound, stint_length
FROM (SELECT *, row_number() OVER (PARTITION BY series, year, round_number
        ORDER BY stint_length DESC, start_lap, driver_name NULLS FIRST, driver_id, stint_number) AS rn
      FROM ({_STINTS_NAMED}) s) t
WHERE rn = 1
"""

MOST_AGGRESSIVE_SQL = CURATED_CTES + f"""
SELECT series, year, round_number, driver_name, avg_stint_length
FROM (SELECT *, row_number() OVER (PARTITION BY series, year, round_number
        ORDER BY avg_stint_length, driver_name NULLS FIRST) AS rn
      FROM (SELECT series, year, round_number, driver_name, AVG(stint_length) AS avg_stint_length
            FROM ({_STINTS_NAMED}) s GROUP BY series, year, round_number, driver_name) g) t
WHERE rn = 1
"""

COMPOUND_USAGE_SQL = CURATED_CTES + f"""
SELECT series, year, round_number, driver_name,
  {", ".join(f"COUNT(*) FILTER (WHERE tire_compound = '{c}') AS {c}" for c in USAGE_COMPOUNDS)}
FROM ({_STINTS_NAMED}) s WHERE tire_compound IS NOT NULL
GROUP BY series, year, round_number, driver_name
"""

def half_up(x: str, places: int) -> str:
    """SQL text rounding a double half-up on its shortest decimal form, as Spark's formatter does."""
    return (f"CAST(CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12)), {places}) "
            f"AS DECIMAL(38,{places})) AS VARCHAR)")


RACE_KPIS_SQL = CURATED_CTES + f"""
, fast AS ({FASTEST_STINT_SQL.split(CURATED_CTES, 1)[1]}),
long_ AS ({LONGEST_STINT_SQL.split(CURATED_CTES, 1)[1]}),
aggr AS ({MOST_AGGRESSIVE_SQL.split(CURATED_CTES, 1)[1]}),
races AS (SELECT DISTINCT series, year, round_number FROM ({_STINTS_NAMED}) s)
SELECT r.series, r.year, r.round_number,
  CASE WHEN f.series IS NOT NULL THEN COALESCE(f.driver_name, 'None') || ' - '
    || COALESCE(f.tire_compound, 'None') END AS fastest_label,
  f.avg_lap_time AS fastest_avg_lap_time,
  CASE WHEN f.avg_lap_time IS NOT NULL THEN 'Avg Lap: ' || {half_up('f.avg_lap_time', 2)} || 's' END AS fastest_text,
  CASE WHEN l.series IS NOT NULL THEN COALESCE(l.driver_name, 'None') || ' - '
    || COALESCE(l.tire_compound, 'None') END AS longest_label,
  l.stint_length AS longest_stint_length,
  CASE WHEN l.stint_length IS NOT NULL THEN CAST(l.stint_length AS VARCHAR) || ' laps' END AS longest_text,
  a.driver_name AS aggressive_driver, a.avg_stint_length AS aggressive_avg_stint_length,
  CASE WHEN a.avg_stint_length IS NOT NULL THEN 'Avg stint: ' || {half_up('a.avg_stint_length', 1)} || ' laps' END AS aggressive_text
FROM races r
LEFT JOIN fast f USING (series, year, round_number)
LEFT JOIN long_ l USING (series, year, round_number)
LEFT JOIN aggr a USING (series, year, round_number)
"""

RACE_REPORT_SQL = CURATED_CTES + """
, l AS (SELECT series, year, round_number, driver_id, COUNT(*) AS laps, MIN(lap_time) AS fastest
        FROM c_laps GROUP BY ALL),
f AS (SELECT l.*, (SELECT MIN(lap_number) FROM c_laps x WHERE x.series = l.series
        AND x.year = l.year AND x.round_number = l.round_number AND x.driver_id = l.driver_id
        AND x.lap_time = l.fastest) AS fastest_number FROM l),
s AS (SELECT series, year, round_number, driver_id,
        string_agg(COALESCE(tire_compound, 'NONE'), '-' ORDER BY stint_number) AS strategy
      FROM c_stints GROUP BY ALL)
SELECT r.series, r.year, r.round_number, r.driver_id, n.race_name, d.driver_name, q.grid_position,
  r.final_position, q.grid_position - r.final_position AS places_gained, r.points, r.status,
  COALESCE(f.laps, 0) AS laps, f.fastest AS fastest_lap_time,
  f.fastest_number AS fastest_lap_number, s.strategy
FROM c_results r
LEFT JOIN c_race_names n USING (series, year, round_number)
LEFT JOIN c_driver_names d USING (driver_id)
LEFT JOIN c_quali q USING (series, year, round_number, driver_id)
LEFT JOIN f USING (series, year, round_number, driver_id)
LEFT JOIN s USING (series, year, round_number, driver_id)
"""
