"""Runnable jobs: one function per named query, taking a session and a landing folder.

Each job reads the landed feed tables under ``feed_dir`` with their declared schemas, builds the
curated tables it needs, and returns the result as a lazy DataFrame. Parameters default to the
scheduled reports' settings (season 2023, top 10 or 20). Jobs that store tables write below the
folder they are given, else below a fresh folder in the session's ``spark.checkpoint.dir``. Reports and race views
read a loaded store instead of the feed if ``store_root`` names one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import dimensions as dim
from pitwall.operators import laps as lap_ops
from pitwall.operators import models, pace, strategy, undercuts
from pitwall.operators import neutralised as neutral
from pitwall.operators.pitstops import pit_stops as _pit_stops
from pitwall.operators.positions import position_deltas as _position_deltas
from pitwall.operators.quality import constraint_violations as _constraint_violations
from pitwall.operators.stints import segment_stints
from pitwall.plans import loads
from pitwall.plans import race_views as views
from pitwall.plans import reports
from pitwall.plans.curated import Curated, StoredCurated
from pitwall.plans.pace_summary import TABLE, store_pace
from pitwall.plans.pace_summary import pace_percentiles as percentiles_of
from pitwall.plans.refresh import refresh_reports
from pitwall.schemas import FEED_SCHEMAS
from pitwall.session import fresh_work_dir
from pitwall.sources.feed import Feed
from pitwall.sources.store import CuratedStore, input_fingerprint


def _curated(spark: SparkSession, feed_dir: str, store_root: str | None = None) -> Curated:
    """Curated tables from a loaded store if one is given, else from the landed feed."""
    if store_root is not None:
        return StoredCurated(CuratedStore(spark, store_root))
    return Curated(Feed.load(spark, feed_dir))


def _loaded(spark: SparkSession, feed_dir: str, store_root: str | None, purpose: str) -> CuratedStore:
    """The store at ``store_root``, or a new one into which the whole feed is loaded."""
    if store_root is not None:
        return CuratedStore(spark, store_root)
    return loads.store_all(spark, fresh_work_dir(spark, purpose), Feed.load(spark, feed_dir))


# ---- schedule and scans ---------------------------------------------------------------------

def season_schedule(spark: SparkSession, feed_dir: str,
                    formats: Iterable[str] | None = dim.DEFAULT_FORMATS,
                    years: Iterable[int] | None = None) -> DataFrame:
    """Scheduled events of the chosen formats with their current name, one row per race."""
    return dim.season_schedule(Feed.load(spark, feed_dir).race_schedule, formats, years)


def session_scan(spark: SparkSession, feed_dir: str,
                 formats: Iterable[str] | None = dim.DEFAULT_FORMATS) -> DataFrame:
    """Landed lap rows of the races listed for ``formats``, unchanged."""
    feed = Feed.load(spark, feed_dir)
    return dim.session_scan(feed.lap_feed, feed.race_schedule, formats)


# ---- dimensions -----------------------------------------------------------------------------

def ensure_seasons(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _curated(spark, feed_dir).seasons


def ensure_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _curated(spark, feed_dir).teams


def upsert_races(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _curated(spark, feed_dir).races


def upsert_drivers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _curated(spark, feed_dir).loaded_drivers


def enrich_drivers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _curated(spark, feed_dir).drivers


def upsert_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _curated(spark, feed_dir).race_results


def qualifying_load(spark: SparkSession, feed_dir: str, store_root: str | None = None) -> DataFrame:
    """Store qualifying times and starting grid per race and driver; the stored rows."""
    return loads.qualifying_load(spark, feed_dir,
                                 store_root or fresh_work_dir(spark, "qualifying_load"))


def replace_by_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Results where the latest message of each race and driver replaces the whole row."""
    feed = Feed.load(spark, feed_dir)
    return dim.replace_results(feed.session_results, feed.race_schedule)


def assign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dim.assign_keys(Feed.load(spark, feed_dir).race_schedule)


def constraint_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    c = _curated(spark, feed_dir)
    return _constraint_violations(c.races, c.teams, c.drivers, c.race_results, c.lap_times,
                                  c.stints)


# ---- laps and stints ------------------------------------------------------------------------

def clean_laps_full(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _curated(spark, feed_dir).lap_times


def quarantine_laps(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _curated(spark, feed_dir).rejected_laps


def normalize_compound(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lap_ops.normalize_compounds(Feed.load(spark, feed_dir).lap_feed)


def clean_laps_simple(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = Feed.load(spark, feed_dir)
    return lap_ops.clean_laps_simple(feed.lap_feed, feed.race_schedule, feed.session_results)


def stints(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _curated(spark, feed_dir).stints


def position_deltas(spark: SparkSession, feed_dir: str, timed_only: bool = False) -> DataFrame:
    return _position_deltas(_curated(spark, feed_dir).lap_times, timed_only=timed_only)


def pit_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pit stops of every driver and race, from the pit-lane times of the lap feed."""
    feed = Feed.load(spark, feed_dir)
    return _pit_stops(feed.lap_feed, feed.race_schedule, feed.session_results)


# ---- reports --------------------------------------------------------------------------------

def shortest_stints(spark: SparkSession, feed_dir: str, season: int = 2023, k: int = 10,
                    store_root: str | None = None) -> DataFrame:
    c = _curated(spark, feed_dir, store_root)
    return reports.shortest_stints(c.stints, c.race_names, c.driver_names, season, k)


def tire_strategies(spark: SparkSession, feed_dir: str, season: int = 2023, k: int = 20,
                    store_root: str | None = None) -> DataFrame:
    c = _curated(spark, feed_dir, store_root)
    return reports.tire_strategies(c.stints, c.race_names, c.driver_names, season, k)


def undercut_effectiveness(spark: SparkSession, feed_dir: str, min_gains: int = 2, k: int = 20,
                           store_root: str | None = None) -> DataFrame:
    c = _curated(spark, feed_dir, store_root)
    return reports.undercut_effectiveness(c.lap_times, c.race_names, c.driver_names, min_gains, k)


def undercut_masters(spark: SparkSession, feed_dir: str, min_gains: int = 6, k: int = 10,
                     store_root: str | None = None) -> DataFrame:
    c = _curated(spark, feed_dir, store_root)
    return reports.undercut_masters(c.lap_times, c.driver_names, min_gains, k)


def position_changes(spark: SparkSession, feed_dir: str, k: int = 20,
                     store_root: str | None = None) -> DataFrame:
    c = _curated(spark, feed_dir, store_root)
    return reports.position_changes(c.lap_times, c.race_names, c.driver_names, k)


def quali_vs_race(spark: SparkSession, feed_dir: str, min_races: int = 5,
                  store_root: str | None = None) -> DataFrame:
    c = _curated(spark, feed_dir, store_root)
    return reports.quali_vs_race(c.qualifying_results, c.race_results, c.drivers, c.teams,
                                 min_races)


def compound_performance(spark: SparkSession, feed_dir: str, store_root: str | None = None) -> DataFrame:
    return reports.compound_performance(_curated(spark, feed_dir, store_root).lap_times)


def championship_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drivers' standings of every series and season after each round, with corrected points."""
    return reports.championship_standings(replace_by_key(spark, feed_dir))


def reports_refresh(spark: SparkSession, feed_dir: str, store_root: str | None = None,
                    race: Sequence | None = None) -> DataFrame:
    """Refresh the stored reports and race views, for all races or one; rows per table."""
    return refresh_reports(_loaded(spark, feed_dir, store_root, "reports_refresh"), race)


# ---- race views -----------------------------------------------------------------------------

def race_list(spark: SparkSession, feed_dir: str) -> DataFrame:
    return views.race_list(_curated(spark, feed_dir).races)


def driver_list(spark: SparkSession, feed_dir: str) -> DataFrame:
    return views.driver_list(_curated(spark, feed_dir).drivers)


def _stints_of(spark, feed_dir, drivers, store_root, race):
    c = _curated(spark, feed_dir, store_root)
    return views.named_stints(views.of_race(c.stints, race), c.driver_names, drivers)


def race_stints(spark: SparkSession, feed_dir: str, drivers: Sequence[str] | None = None,
                store_root: str | None = None, race: Sequence | None = None) -> DataFrame:
    c = _curated(spark, feed_dir, store_root)
    return views.race_stints(views.of_race(c.stints, race), c.driver_names, drivers)


def race_laps(spark: SparkSession, feed_dir: str, drivers: Sequence[str] | None = None,
              store_root: str | None = None, race: Sequence | None = None) -> DataFrame:
    c = _curated(spark, feed_dir, store_root)
    return views.race_laps(views.of_race(c.lap_times, race), c.driver_names, drivers)


def stint_timeline(spark: SparkSession, feed_dir: str, drivers: Sequence[str] | None = None,
                   store_root: str | None = None, race: Sequence | None = None) -> DataFrame:
    return views.stint_timeline(_stints_of(spark, feed_dir, drivers, store_root, race))


def lap_time_traces(spark: SparkSession, feed_dir: str, drivers: Sequence[str] | None = None,
                    store_root: str | None = None, race: Sequence | None = None) -> DataFrame:
    return views.lap_time_traces(race_laps(spark, feed_dir, drivers, store_root, race))


def fastest_stint(spark: SparkSession, feed_dir: str, drivers: Sequence[str] | None = None,
                  store_root: str | None = None, race: Sequence | None = None) -> DataFrame:
    return views.fastest_stint(_stints_of(spark, feed_dir, drivers, store_root, race))


def longest_stint(spark: SparkSession, feed_dir: str, drivers: Sequence[str] | None = None,
                  store_root: str | None = None, race: Sequence | None = None) -> DataFrame:
    return views.longest_stint(_stints_of(spark, feed_dir, drivers, store_root, race))


def most_aggressive(spark: SparkSession, feed_dir: str, drivers: Sequence[str] | None = None,
                    store_root: str | None = None, race: Sequence | None = None) -> DataFrame:
    return views.most_aggressive(_stints_of(spark, feed_dir, drivers, store_root, race))


def race_kpis(spark: SparkSession, feed_dir: str, drivers: Sequence[str] | None = None,
              store_root: str | None = None, race: Sequence | None = None) -> DataFrame:
    return views.race_kpis(_stints_of(spark, feed_dir, drivers, store_root, race))


def compound_usage(spark: SparkSession, feed_dir: str, drivers: Sequence[str] | None = None,
                   compounds: Sequence[str] = views.USAGE_COMPOUNDS,
                   store_root: str | None = None, race: Sequence | None = None) -> DataFrame:
    return views.compound_usage(_stints_of(spark, feed_dir, drivers, store_root, race), compounds)


def race_report(spark: SparkSession, feed_dir: str, store_root: str | None = None,
                race: Sequence | None = None) -> DataFrame:
    """Every driver's race from the stored tables, for all races or one."""
    c = StoredCurated(_loaded(spark, feed_dir, store_root, "race_report"))
    results, qualifying, laps = (views.of_race(rows, race) for rows in (
        c.race_results, c.qualifying_results, c.lap_times))
    return views.race_report(results, c.race_names, c.driver_names, qualifying, laps)


# ---- models ---------------------------------------------------------------------------------

def degradation_curves(spark: SparkSession, feed_dir: str) -> DataFrame:
    return models.degradation_curves(_curated(spark, feed_dir).lap_times)


def degradation_exp_fit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return models.degradation_exp_fit(_curated(spark, feed_dir).lap_times)


def fuel_corrected_laps(spark: SparkSession, feed_dir: str, sec_per_kg: float,
                        start_kg: float) -> DataFrame:
    """Fuel-corrected lap times, given a time cost per kilogram and the fuel at the start."""
    return models.fuel_corrected_laps(_curated(spark, feed_dir).lap_times, sec_per_kg, start_kg)


def stint_consistency(spark: SparkSession, feed_dir: str) -> DataFrame:
    return models.stint_consistency(_curated(spark, feed_dir).lap_times)


def track_pace(spark: SparkSession, feed_dir: str) -> DataFrame:
    c = _curated(spark, feed_dir)
    return models.track_pace(c.races, c.feed.circuit_info, c.lap_times)


def strategy_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    return models.strategy_comparison(_curated(spark, feed_dir).lap_times)


# ---- laps that were not neutralised ---------------------------------------------------------

def neutralised_laps(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every lap with its track status; pace figures without neutralised laps are stored besides.

    ``out_dir`` gets a folder for the laps and one each for ``compound_performance``,
    ``track_pace``, ``degradation_curves`` and ``stint_consistency`` without neutralised laps.
    """
    out = out_dir or fresh_work_dir(spark, "neutralised_laps")
    c = _curated(spark, feed_dir)
    c.flagged_laps.write.parquet(f"{out}/flagged_laps")
    flagged = spark.read.parquet(f"{out}/flagged_laps")
    laps = neutral.untime_neutralised(flagged)
    for name, rows in {
        "compound_performance": reports.compound_performance(laps),
        "track_pace": models.track_pace(c.races, c.feed.circuit_info, laps),
        "degradation_curves": models.degradation_curves(laps),
        "stint_consistency": models.stint_consistency(laps),
    }.items():
        rows.write.parquet(f"{out}/{name}")
    return neutral.neutralised_laps(flagged)


def sector_pace(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pace.sector_pace(_curated(spark, feed_dir).flagged_laps)


def teammate_gap(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pace.teammate_gap(_curated(spark, feed_dir).flagged_laps)


def lap_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pace.lap_gaps(_curated(spark, feed_dir).flagged_laps)


def pace_percentiles(spark: SparkSession, feed_dir: str, store_root: str | None = None,
                     races: DataFrame | None = None) -> DataFrame:
    """Percentiles of race pace per season and compound, from summaries stored per race.

    With ``races`` (``series, year, round_number``) only their laps are read and summarised anew.
    """
    store = CuratedStore(spark, store_root or fresh_work_dir(spark, "pace_percentiles"))
    feed = Feed.load(spark, feed_dir)
    curated = Curated(feed) if races is None else Curated.for_races(
        feed, races.withColumnRenamed("round_number", "RoundNumber"))
    version = input_fingerprint([feed.lap_feed], "pace", store.published_version())
    store_pace(store, curated.flagged_laps, races, version)
    return percentiles_of(store.read(TABLE))


def undercut_by_stop(spark: SparkSession, feed_dir: str) -> DataFrame:
    return undercuts.undercut_by_stop(_curated(spark, feed_dir).flagged_laps)


def fuel_and_wear_fit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return strategy.fuel_and_wear_fit(_curated(spark, feed_dir).flagged_laps)


def optimal_strategy(spark: SparkSession, feed_dir: str) -> DataFrame:
    return strategy.optimal_strategy(_curated(spark, feed_dir).flagged_laps)


def track_grip(spark: SparkSession, feed_dir: str) -> DataFrame:
    return strategy.track_grip(_curated(spark, feed_dir).flagged_laps)


# ---- loads and stored tables ----------------------------------------------------------------

def load_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drivers, laps and stints per race as a load would store them."""
    return loads.load_summary(_curated(spark, feed_dir))


def season_load(spark: SparkSession, feed_dir: str, store_root: str | None = None,
                years: Iterable[int] | None = None,
                formats: Iterable[str] | None = dim.DEFAULT_FORMATS) -> DataFrame:
    """Full load of the chosen seasons into a curated store; one summary row per loaded race."""
    root = store_root or fresh_work_dir(spark, "season_load")
    return loads.season_load(spark, feed_dir, root, years, formats)


def race_load(spark: SparkSession, feed_dir: str, store_root: str, series: str, year: int,
              grand_prix: str) -> DataFrame:
    """Merge one named race into the tables of an existing store."""
    return loads.race_load(spark, feed_dir, store_root, series, year, grand_prix)


def replace_race_load(spark: SparkSession, feed_dir: str, store_root: str, series: str,
                      year: int, grand_prix: str) -> DataFrame:
    """Replacing load of one named race into a store of the replacing loader."""
    return loads.replace_race_load(spark, feed_dir, store_root, series, year, grand_prix)


def late_lap_merge(spark: SparkSession, feed_dir: str, cutoff, store_root: str | None = None) -> DataFrame:
    """Store the laps landed by ``cutoff``, then merge the later ones race by race."""
    root = store_root or fresh_work_dir(spark, "late_lap_merge")
    feed = Feed.load(spark, feed_dir)
    early = F.col("landed_at") <= F.lit(cutoff)
    loads.initial_lap_store(spark, root, feed.replace(lap_feed=feed.lap_feed.where(early)))
    return loads.late_lap_merge(spark, root, feed, feed.lap_feed.where(~early))


def report_export(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the two scheduled reports as headed CSV folders; rows written per report."""
    out = out_dir or fresh_work_dir(spark, "report_export")
    c = _curated(spark, feed_dir)
    return loads.export_reports({
        "tire_strategies": reports.tire_strategies(c.stints, c.race_names, c.driver_names),
        "undercut_masters": reports.undercut_masters(c.lap_times, c.driver_names),
    }, out)


def fact_roundtrip(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store lap and stint facts split by race, read them back, count rows per table and race."""
    store = CuratedStore(spark, out_dir or fresh_work_dir(spark, "fact_roundtrip"))
    c = _curated(spark, feed_dir)
    laps = c.lap_times.checkpoint()
    loads.write_facts(store, laps, segment_stints(laps), "facts")
    return loads.fact_counts(loads.read_facts(store))


def schema_catalog(spark: SparkSession, feed_dir: str, store_root: str | None = None) -> DataFrame:
    """Create the eight curated tables empty and describe them, after checking every landed
    feed table against its declared schema (a differing file is refused)."""
    feed = Feed.load(spark, feed_dir)
    landed = {name: feed.table(name) for name in FEED_SCHEMAS}
    catalog = loads.schema_catalog(spark, store_root or fresh_work_dir(spark, "schema_catalog"))
    return catalog.unionByName(loads.feed_catalog(spark, landed))


#: Default SQL of ``stored_table_sql``: lap count and mean lap time per race and driver, for
#: one race when the bound parameters name it, else for every race.
RACE_PACE_SQL = """
SELECT l.series, l.year, l.round_number, r.race_name, l.driver_id, d.driver_name,
       COUNT(*) AS laps, AVG(CAST(l.lap_time AS DOUBLE)) AS avg_lap_time
FROM lap_times l
JOIN races r ON r.series = l.series AND r.season_id = l.year AND r.round_number = l.round_number
JOIN drivers d ON d.driver_id = l.driver_id
WHERE (:series IS NULL OR l.series = :series) AND (:year IS NULL OR l.year = :year)
  AND (:round_number IS NULL OR l.round_number = :round_number)
GROUP BY l.series, l.year, l.round_number, r.race_name, l.driver_id, d.driver_name
"""


def stored_table_sql(spark: SparkSession, feed_dir: str, sql: str = RACE_PACE_SQL,
                     args: dict | None = None, store_root: str | None = None) -> DataFrame:
    """Run SQL with bound parameters over stored curated tables (loaded first if no store given)."""
    if store_root is None:
        store_root = fresh_work_dir(spark, "stored_table_sql")
        loads.season_load(spark, feed_dir, store_root)
    bound = {"series": None, "year": None, "round_number": None}
    bound.update(args or {})
    return loads.stored_table_sql(spark, store_root, sql, bound)
