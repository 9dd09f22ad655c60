"""The curated star schema, derived lazily from the landed feed.

:class:`Curated` holds one lazily built DataFrame per curated table. Nothing runs until a
caller acts on a table; each table is built once per instance, so reports that share a table
also share its plan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import dimensions as dim
from pitwall.operators import laps as lap_ops
from pitwall.operators.joins import broadcast_if_small
from pitwall.operators.neutralised import flagged_laps
from pitwall.operators.stints import segment_stints
from pitwall.schemas import FEED_RACE_KEY, QUALIFYING_RESULTS
from pitwall.curated_sql import CURATED_CTES
from pitwall.sources.feed import Feed
from pitwall.sources.store import CuratedStore


class _RaceFeed(Feed):
    """A feed whose race-level tables are restricted lazily to chosen races."""

    RACE_TABLES = ("race_schedule", "session_results", "quali_results", "lap_feed")

    def __init__(self, feed: Feed, only):
        super().__init__(feed.spark, feed.feed_dir, feed.check, dict(feed._tables), feed.fmt)
        self._base = feed
        self._only = only
        self._restricted: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self.RACE_TABLES:
            return self._base.table(name)
        if name not in self._restricted:
            self._restricted[name] = self._only(self._base.table(name))
        return self._restricted[name]


class Curated:
    """Curated tables of a feed: seasons, teams, drivers, races, results, qualifying, laps, stints."""

    def __init__(self, feed: Feed):
        self.feed = feed

    @classmethod
    def for_races(cls, feed: Feed, races: DataFrame) -> "Curated":
        """Curated tables over the feed rows of the given races only (feed race key columns)."""
        keys = broadcast_if_small(races.select(*FEED_RACE_KEY).distinct())

        def only(df: DataFrame) -> DataFrame:
            return df.join(keys, FEED_RACE_KEY, "left_semi")

        return cls(_RaceFeed(feed, only))

    @classmethod
    def for_formats(cls, feed: Feed, formats: Iterable[str] | None = dim.DEFAULT_FORMATS,
                    years: Iterable[int] | None = None) -> "Curated":
        """Curated tables of the races ``season_schedule`` lists for ``formats`` and ``years``."""
        listed = dim.season_schedule(feed.race_schedule, formats, years).select(
            "series", "year", F.col("round_number").alias("RoundNumber"))
        return cls.for_races(feed, listed)

    # dimensions ------------------------------------------------------------------------------
    @cached_property
    def seasons(self) -> DataFrame:
        return dim.ensure_seasons(self.feed.race_schedule)

    @cached_property
    def teams(self) -> DataFrame:
        return dim.ensure_teams(self.feed.session_results)

    @cached_property
    def loaded_drivers(self) -> DataFrame:
        """Drivers as merged from results, before the lookup enrichment."""
        return dim.upsert_drivers(self.feed.session_results)

    @cached_property
    def drivers(self) -> DataFrame:
        return dim.enrich_drivers(self.loaded_drivers, self.feed.driver_lookup)

    @cached_property
    def races(self) -> DataFrame:
        return dim.upsert_races(self.feed.race_schedule)

    # facts -----------------------------------------------------------------------------------
    @cached_property
    def race_results(self) -> DataFrame:
        return dim.upsert_results(self.feed.session_results, self.feed.race_schedule)

    @cached_property
    def qualifying_results(self) -> DataFrame:
        return dim.qualifying_load(self.feed.quali_results, self.feed.race_schedule)

    @cached_property
    def checked_laps(self) -> DataFrame:
        return lap_ops.checked_laps(self.feed.lap_feed, self.feed.race_schedule,
                                    self.feed.session_results)

    @cached_property
    def lap_times(self) -> DataFrame:
        return lap_ops.clean_laps_full(self.feed.lap_feed, self.feed.race_schedule,
                                       self.feed.session_results, self.checked_laps)

    @cached_property
    def flagged_laps(self) -> DataFrame:
        """Laps with their track status, team, start and pit marks; needs the landed feed."""
        return flagged_laps(lap_ops.accepted_laps(
            self.feed.lap_feed, self.feed.race_schedule, self.feed.session_results,
            self.checked_laps), self.feed.lap_feed)

    @cached_property
    def rejected_laps(self) -> DataFrame:
        return lap_ops.quarantine_laps(self.feed.lap_feed, self.feed.race_schedule,
                                       self.feed.session_results, self.checked_laps)

    @cached_property
    def stints(self) -> DataFrame:
        return segment_stints(self.lap_times)

    @cached_property
    def race_names(self) -> DataFrame:
        """``(series, year, round_number, race_name)`` for joining names onto facts."""
        return self.races.select("series", F.col("season_id").alias("year"), "round_number",
                                 "race_name")

    @cached_property
    def driver_names(self) -> DataFrame:
        return self.drivers.select("driver_id", "driver_name")

    def tables(self) -> dict[str, DataFrame]:
        """The eight curated tables by name."""
        return {
            "seasons": self.seasons, "teams": self.teams, "drivers": self.drivers,
            "races": self.races, "qualifying_results": self.qualifying_results,
            "race_results": self.race_results, "lap_times": self.lap_times,
            "stints": self.stints,
        }


class StoredCurated(Curated):
    """Curated tables as a loaded store holds them; reports over it never read the raw feed."""

    def __init__(self, store: CuratedStore):
        self.store = store

    seasons = cached_property(lambda self: self.store.read("seasons"))
    teams = cached_property(lambda self: self.store.read("teams"))
    drivers = cached_property(lambda self: self.store.read("drivers"))
    races = cached_property(lambda self: self.store.read("races"))
    race_results = cached_property(lambda self: self.store.read("race_results"))
    lap_times = cached_property(lambda self: self.store.read("lap_times"))
    rejected_laps = cached_property(lambda self: self.store.read("rejected_laps"))
    stints = cached_property(lambda self: self.store.read("stints"))

    @cached_property
    def qualifying_results(self) -> DataFrame:
        """Stored qualifying results; none if they have not been loaded yet."""
        if self.store.has(QUALIFYING_RESULTS.name):
            return self.store.read(QUALIFYING_RESULTS.name)
        return self.store.spark.createDataFrame([], QUALIFYING_RESULTS.schema)


# DuckDB SQL of the curated tables, each on top of CURATED_CTES.
CLEAN_LAPS_FULL_SQL = CURATED_CTES + "SELECT * FROM c_laps"
QUARANTINE_LAPS_SQL = CURATED_CTES + "SELECT * FROM c_rejects"
STINTS_SQL = CURATED_CTES + "SELECT * FROM c_stints"
UPSERT_RACES_SQL = CURATED_CTES + "SELECT * FROM c_races"
ENSURE_TEAMS_SQL = CURATED_CTES + "SELECT * FROM c_teams"
UPSERT_DRIVERS_SQL = CURATED_CTES + "SELECT * FROM c_loaded_drivers"
ENRICH_DRIVERS_SQL = CURATED_CTES + "SELECT * FROM c_drivers"
UPSERT_RESULTS_SQL = CURATED_CTES + "SELECT * FROM c_results"
QUALIFYING_LOAD_SQL = CURATED_CTES + "SELECT * FROM c_quali"
ENSURE_SEASONS_SQL = """
SELECT DISTINCT year AS season_id, year, CAST(NULL AS VARCHAR) AS champion_driver_id
FROM race_schedule
"""
SEASON_SCHEDULE_SQL = """
SELECT series, year, RoundNumber AS round_number, EventName AS event_name,
  EventFormat AS event_format, EventDate AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY series, year, RoundNumber
                                   ORDER BY load_order DESC, msg_id DESC) AS rn
      FROM race_schedule) t
WHERE rn = 1 AND EventFormat IN ('conventional')
"""
SESSION_SCAN_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, year, RoundNumber
                                             ORDER BY load_order DESC, msg_id DESC) AS rn
                 FROM race_schedule) t
  WHERE rn = 1 AND EventFormat IN ('conventional'))
SELECT l.* FROM lap_feed l
WHERE EXISTS (SELECT 1 FROM cur c WHERE c.series = l.series AND c.year = l.year
              AND c.RoundNumber = l.RoundNumber)
"""
NORMALIZE_COMPOUND_SQL = r"""
WITH raw AS (SELECT DISTINCT Compound AS raw_compound FROM lap_feed),
s AS (SELECT raw_compound, upper(regexp_replace(raw_compound, '^\s+|\s+$', '', 'g')) AS u FROM raw)
SELECT raw_compound,
  CASE WHEN raw_compound IS NULL OR raw_compound = '' THEN NULL
       WHEN contains(u, 'SOFT') THEN 'SOFT' WHEN contains(u, 'MEDIUM') THEN 'MEDIUM'
       WHEN contains(u, 'HARD') THEN 'HARD' WHEN contains(u, 'INTER') THEN 'INTERMEDIATE'
       WHEN contains(u, 'WET') THEN 'WET' ELSE substring(u, 1, 10) END AS normalized
FROM s
"""
CLEAN_LAPS_SIMPLE_SQL = CURATED_CTES + r"""
SELECT series, year, RoundNumber AS round_number, Driver AS driver_id,
  TRY_CAST(LapNumber AS INTEGER) AS lap_number,
  CASE WHEN (CAST(LapTime AS VARCHAR) ILIKE '%nan') OR LapTime = 0 THEN NULL ELSE TRY_CAST(LapTime AS DECIMAL(9,3)) END AS lap_time,
  CASE WHEN (CAST(Position AS VARCHAR) ILIKE '%nan') THEN NULL ELSE TRY_CAST(trunc(Position) AS INTEGER) END AS position,
  CASE WHEN Compound IS NULL OR Compound = '' THEN NULL
       WHEN contains(u, 'SOFT') THEN 'SOFT' WHEN contains(u, 'MEDIUM') THEN 'MEDIUM'
       WHEN contains(u, 'HARD') THEN 'HARD' WHEN contains(u, 'INTER') THEN 'INTERMEDIATE'
       WHEN contains(u, 'WET') THEN 'WET' ELSE substring(u, 1, 10) END AS tire_compound,
  CASE WHEN (CAST(TyreLife AS VARCHAR) ILIKE '%nan') THEN NULL ELSE TRY_CAST(trunc(TyreLife) AS INTEGER) END AS tire_life
FROM (SELECT *, upper(regexp_replace(Compound, '^\s+|\s+$', '', 'g')) AS u FROM c_lap_latest) t
"""
REPLACE_BY_KEY_SQL = CURATED_CTES + """
SELECT series, year, RoundNumber AS round_number, Abbreviation AS driver_id,
  CASE WHEN (CAST(Position AS VARCHAR) ILIKE '%nan') THEN NULL ELSE TRY_CAST(trunc(Position) AS INTEGER) END AS final_position,
  CASE WHEN (CAST(Points AS VARCHAR) ILIKE '%nan') THEN NULL ELSE TRY_CAST(Points AS DECIMAL(5,2)) END AS points,
  substring(Status, 1, 50) AS status
FROM c_rr_last
"""
POSITION_DELTAS_SQL = CURATED_CTES + """
SELECT series, year, round_number, driver_id, lap_number, position, prev_position,
  prev_position - position AS positions_gained
FROM (SELECT *, lag(position) OVER (PARTITION BY series, year, round_number, driver_id
                                    ORDER BY lap_number) AS prev_position FROM c_laps) t
"""
LOAD_SUMMARY_SQL = CURATED_CTES + """
SELECT r.series, r.season_id AS year, r.round_number,
  (SELECT COUNT(*) FROM c_results x WHERE x.series = r.series AND x.year = r.season_id
     AND x.round_number = r.round_number) AS driver_count,
  (SELECT COUNT(*) FROM c_laps x WHERE x.series = r.series AND x.year = r.season_id
     AND x.round_number = r.round_number) AS lap_count,
  (SELECT COUNT(*) FROM c_stints x WHERE x.series = r.series AND x.year = r.season_id
     AND x.round_number = r.round_number) AS stint_count
FROM c_races r
"""
