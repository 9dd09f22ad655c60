"""Stored reports and race views, refreshed from the loaded tables of a store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans import race_views as views
from pitwall.plans import reports
from pitwall.plans.curated import Curated, StoredCurated
from pitwall.schemas import RACE_KEY
from pitwall.sources.store import CuratedStore, fingerprint


def report_tables(c: Curated) -> dict[str, DataFrame]:
    """The reports over all races, with their usual settings."""
    return {
        "shortest_stints": reports.shortest_stints(c.stints, c.race_names, c.driver_names),
        "tire_strategies": reports.tire_strategies(c.stints, c.race_names, c.driver_names),
        "undercut_effectiveness": reports.undercut_effectiveness(c.lap_times, c.race_names,
                                                                 c.driver_names),
        "undercut_masters": reports.undercut_masters(c.lap_times, c.driver_names),
        "position_changes": reports.position_changes(c.lap_times, c.race_names, c.driver_names),
        "quali_vs_race": reports.quali_vs_race(c.qualifying_results, c.race_results, c.drivers,
                                               c.teams),
        "compound_performance": reports.compound_performance(c.lap_times),
    }


def race_tables(c: Curated, race: Sequence | None = None) -> dict[str, DataFrame]:
    """The data behind the race views, of all races or one."""
    stints, laps = views.of_race(c.stints, race), views.of_race(c.lap_times, race)
    named = views.named_stints(stints, c.driver_names)
    named_laps = views.race_laps(laps, c.driver_names)
    return {
        "race_stints": named, "race_laps": named_laps,
        "stint_timeline": views.stint_timeline(named),
        "lap_time_traces": views.lap_time_traces(named_laps),
        "compound_usage": views.compound_usage(named), "race_kpis": views.race_kpis(named),
    }


def refresh_reports(store: CuratedStore, race: Sequence | None = None) -> DataFrame:
    """Write all reports and race views and return the row count of each table as stored.

    With ``race`` (series, year, round number), only that race's rows of the race views are
    replaced; reports always cover all races. All tables change together.
    """
    c = StoredCurated(store)
    version = fingerprint("reports", race, store.published_version())
    paths = {name: store.write(name, rows, version) for name, rows in report_tables(c).items()}
    for name, rows in race_tables(c, race).items():
        if race is None:
            paths[name] = store.write(name, rows, version, RACE_KEY)
        else:
            only = store.spark.createDataFrame([tuple(race)],
                                               "series string, year int, round_number int")
            paths[name] = store.replace_races(name, rows, only, version)
    store.publish(version, paths)
    return reduce(DataFrame.unionByName, [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count") for name in paths])
