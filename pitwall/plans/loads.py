"""Loads of the landed feed into a curated table store, and jobs over stored tables.

``season_load`` is the full loader: every race of the chosen seasons and formats in one set of
Spark jobs, not a loop over races. Stints are segmented from the lap table as written, so the
two always agree, and the per-race summary is counted from the written tables. A race without a
name is reported in ``failed_races`` and left out; the others load.

Every write goes to a versioned folder of :class:`~pitwall.sources.store.CuratedStore` and the
whole table set is published at once, so a rerun with the same inputs changes nothing and a
stopped run is finished by running it again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import scalars as X
from pitwall.operators import dimensions as dim
from pitwall.operators import laps as lap_ops
from pitwall.operators.joins import broadcast_if_small
from pitwall.operators.messages import collapse_messages
from pitwall.operators.stints import segment_stints
from pitwall.plans.curated import Curated
from pitwall.schemas import (CURATED, DRIVERS, FEED_RACE_KEY, LAP_TIMES, QUALIFYING_RESULTS, RACE_KEY,
                             RACES, STINTS, TEAMS)
from pitwall.sources.feed import Feed
from pitwall.sources.store import CuratedStore, fingerprint, input_fingerprint

SUMMARY_COLUMNS = ["series", "year", "round_number", "race_name", "driver_count", "lap_count",
                   "rejected_laps", "stint_count"]


def _feed_key(races: DataFrame) -> DataFrame:
    return races.select("series", "year", F.col("round_number").alias("RoundNumber"))


def race_rule_failures(races: DataFrame) -> DataFrame:
    """Races whose own row cannot be stored because they have no name."""
    return races.where(F.col("race_name").isNull()).select(
        "series", F.col("season_id").alias("year"), "round_number",
        F.lit("race_name is NULL").alias("reason"))


def _count_by_race(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*RACE_KEY).agg(F.count(F.lit(1)).alias(name))


def load_report(c: Curated, failed: DataFrame) -> DataFrame:
    """One row per load: drivers the lookup enriched, drivers loaded, races left out."""
    matched = c.loaded_drivers.join(c.feed.driver_lookup.select("driver_id").distinct(),
                                    "driver_id", "left_semi")
    tagged = (matched.select(F.lit("enriched").alias("k"))
              .unionByName(c.loaded_drivers.select(F.lit("loaded").alias("k")))
              .unionByName(failed.select(F.lit("failed").alias("k"))))
    return tagged.agg(*[F.count(F.when(F.col("k") == tag, 1)).alias(name) for tag, name in (
        ("enriched", "drivers_enriched"), ("loaded", "drivers_loaded"),
        ("failed", "races_failed"))])


def load_counts(races: DataFrame, results: DataFrame, laps: DataFrame, stints: DataFrame,
                rejects: DataFrame | None = None) -> DataFrame:
    """Per race of ``races``: rows in results, laps, stints (and rejects), 0 when none."""
    base = races.select("series", F.col("season_id").alias("year"), "round_number", "race_name")
    parts = [("driver_count", results), ("lap_count", laps), ("stint_count", stints)]
    if rejects is not None:
        parts.append(("rejected_laps", rejects))
    out = base
    for name, df in parts:
        out = out.join(_count_by_race(df, name), RACE_KEY, "left")
    return out.na.fill(0, [p[0] for p in parts])


def load_summary(curated: Curated) -> DataFrame:
    """Drivers, laps and stints per race of the races dimension, 0 when a race has none."""
    return load_counts(curated.races, curated.race_results, curated.lap_times,
                       curated.stints).select("series", "year", "round_number", "driver_count",
                                              "lap_count", "stint_count")


# ---------------------------------------------------------------------------------------------
# Full season load
# ---------------------------------------------------------------------------------------------

#: Race columns of the stored tables that a load changes for its own races only.
RACE_TABLES = {"races": RACES.key, "race_results": RACE_KEY, "lap_times": RACE_KEY,
               "stints": RACE_KEY, "rejected_laps": RACE_KEY}


def _stored(store: CuratedStore, name: str, races: DataFrame) -> DataFrame | None:
    """A stored table, of which only the given races if it is stored by race."""
    if not store.has(name):
        return None
    return store.read(name, races if name in RACE_TABLES else None)


def merged_dimensions(store: CuratedStore, c: Curated, races: DataFrame) -> dict[str, DataFrame]:
    """Stored dimensions, and the stored rows of ``races``, with ``c`` merged in by the upsert rules."""
    cur = {t: _stored(store, t, races) for t in ("seasons", "teams", "drivers", "races", "race_results")}
    schedule, results = c.feed.race_schedule, c.feed.session_results
    return {
        "seasons": dim.ensure_seasons(schedule, cur["seasons"]),
        "teams": dim.ensure_teams(results, cur["teams"]),
        "drivers": dim.upsert_drivers(results, cur["drivers"]),
        "races": dim.upsert_races(schedule, cur["races"]),
        "race_results": dim.upsert_results(results, schedule, cur["race_results"]),
    }


def _write_changes(store: CuratedStore, version: str, tables: dict[str, DataFrame],
                   races: DataFrame) -> dict[str, str]:
    """Write whole tables, and the rows of ``races`` in tables stored by race.

    What a stopped run of the same version has written is taken as it is. Returns the folders.
    """
    done = store.written(version)
    return {name: done.get(name) or (
        store.replace_races(name, rows, races, version, RACE_TABLES[name]) if name in RACE_TABLES
        else store.write(name, rows, version)) for name, rows in tables.items()}


def season_load_version(store: CuratedStore, feed: Feed, years: Sequence[int] | None = None,
                        formats: Sequence[str] | None = dim.DEFAULT_FORMATS) -> str:
    """The name of a season load: its files and parameters, and the publication it builds on.

    It is the last publication's own name if that is the same load, which is then complete.
    """
    inputs = input_fingerprint(
        [feed.race_schedule, feed.session_results, feed.lap_feed, feed.driver_lookup],
        "season_load", sorted(years) if years is not None else None,
        sorted(formats) if formats is not None else None)
    last = store.published_version()
    return last if last and last.startswith(f"{inputs}-") else f"{inputs}-{fingerprint(last)}"


def _write_seasons(store: CuratedStore, version: str, c: Curated, races: DataFrame,
                   failed: DataFrame) -> None:
    """Write and publish what a season load changes, but for what a stopped run has written."""
    tables = merged_dimensions(store, c, races)
    tables["drivers"] = dim.enrich_drivers(tables["drivers"], c.feed.driver_lookup)
    tables |= {"failed_races": failed, "load_report": load_report(c, failed),
               "lap_times": c.lap_times, "rejected_laps": c.rejected_laps}
    paths = _write_changes(store, version, tables, races)
    laps = store.read_path(paths["lap_times"], races)
    paths |= _write_changes(store, version, {"stints": segment_stints(laps)}, races)
    store.publish(version, paths)


def season_load(spark: SparkSession, feed_dir: str, store_root: str,
                years: Iterable[int] | None = None,
                formats: Iterable[str] | None = dim.DEFAULT_FORMATS) -> DataFrame:
    """Load the chosen seasons into the store and return one summary row per loaded race.

    Dimensions are merged into the stored ones and the loaded races' facts replaced; all other
    races stay. Running it again with the same landed files and parameters writes nothing new;
    running it after a stopped run writes only the tables that run did not finish.
    """
    feed = Feed.load(spark, feed_dir)
    years = list(years) if years is not None else None
    formats = list(formats) if formats is not None else None
    store = CuratedStore(spark, store_root)
    version = season_load_version(store, feed, years, formats)

    listed = dim.season_schedule(feed.race_schedule, formats, years)
    failed = race_rule_failures(Curated.for_races(feed, _feed_key(listed)).races)
    good = listed.join(failed.select(*RACE_KEY), RACE_KEY, "left_anti").select(*RACE_KEY).checkpoint()
    if not store.was_published(version):
        _write_seasons(store, version, Curated.for_races(feed, _feed_key(good)), good, failed)
    return _summary(store, good)


def _summary(store: CuratedStore, loaded: DataFrame) -> DataFrame:
    """Names and stored row counts of the races in ``loaded``."""
    races = loaded.select(*RACE_KEY)
    return load_counts(*[store.read(t, races) for t in (
        "races", "race_results", "lap_times", "stints", "rejected_laps")]).select(*SUMMARY_COLUMNS)


def qualifying_load(spark: SparkSession, feed_dir: str, store_root: str) -> DataFrame:
    """Store the landed qualifying results, replacing stored rows of the same race and driver."""
    feed = Feed.load(spark, feed_dir)
    store = CuratedStore(spark, store_root)
    name = QUALIFYING_RESULTS.name
    rows = dim.replace_by_key(store.read(name) if store.has(name) else None,
                              dim.qualifying_load(feed.quali_results, feed.race_schedule),
                              QUALIFYING_RESULTS.key)
    version = input_fingerprint([feed.race_schedule, feed.quali_results], "qualifying_load",
                                store.published_version())
    store.publish(version, {name: store.write(name, rows, version, RACE_KEY)})
    return store.read(name)


# ---------------------------------------------------------------------------------------------
# One race, merged into existing tables
# ---------------------------------------------------------------------------------------------

def find_race(schedule: DataFrame, series: str, year: int, grand_prix: str) -> DataFrame:
    """Race key (feed names) of the race whose current name is exactly ``grand_prix``."""
    cur = dim.season_schedule(schedule, formats=None, years=[year])
    return _feed_key(cur.where((F.col("series") == series) & (F.col("event_name") == grand_prix)))


def race_load(spark: SparkSession, feed_dir: str, store_root: str, series: str, year: int,
              grand_prix: str) -> DataFrame:
    """Merge one named race into the stored tables: upsert dimensions, replace its facts."""
    feed = Feed.load(spark, feed_dir)
    store = CuratedStore(spark, store_root)
    race = find_race(feed.race_schedule, series, year, grand_prix)
    if race.isEmpty():
        return spark.createDataFrame([], _summary_schema())
    c = Curated.for_races(feed, race)
    laps = c.lap_times.checkpoint()
    facts = {"lap_times": laps, "stints": segment_stints(laps), "rejected_laps": c.rejected_laps}
    version = input_fingerprint([feed.race_schedule, feed.session_results, feed.lap_feed],
                                "race_load", series, year, grand_prix, store.published_version())
    race = race.withColumnRenamed("RoundNumber", "round_number").select(*RACE_KEY).checkpoint()
    store.publish(version, _write_changes(store, version, merged_dimensions(store, c, race) | facts,
                                          race))
    return _summary(store, race)


def _summary_schema() -> T.StructType:
    return T.StructType([
        T.StructField("series", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("round_number", T.IntegerType()), T.StructField("race_name", T.StringType()),
        T.StructField("driver_count", T.LongType()), T.StructField("lap_count", T.LongType()),
        T.StructField("rejected_laps", T.LongType()), T.StructField("stint_count", T.LongType()),
    ])


# ---------------------------------------------------------------------------------------------
# One race, replacing stored rows with the latest delivered values
# ---------------------------------------------------------------------------------------------

def replacing_tables(feed: Feed) -> dict[str, DataFrame]:
    """Rows the replacing loader stores for the races of ``feed``: latest message everywhere."""
    sched = dim.latest_messages(feed.race_schedule, FEED_RACE_KEY,
                                ["EventName", "Location", "SessionDate"])
    races = sched.select(
        "series", F.col("year").alias("season_id"), F.col("RoundNumber").alias("round_number"),
        F.substring("EventName", 1, 100).alias("race_name"),
        F.substring("Location", 1, 100).alias("circuit_name"),
        F.lit(None).cast("string").alias("country"), F.to_date("SessionDate").alias("race_date"),
        F.lit(None).cast("date").alias("qualifying_date"))
    seasons = feed.race_schedule.select("year").distinct().select(
        F.col("year").alias("season_id"), "year",
        F.lit(None).cast("string").alias("champion_driver_id"))
    entrants = feed.session_results.withColumn("team_id", X.team_key("TeamName"))
    teams = collapse_messages(entrants.where(F.col("team_id").isNotNull()), ["team_id"],
                              last=["TeamName"]).select(
        "team_id", F.substring("TeamName", 1, 100).alias("team_name"),
        F.lit(None).cast("string").alias("engine_manufacturer"),
        F.lit(None).cast("string").alias("country"))
    drivers = collapse_messages(entrants, ["Abbreviation"],
                                last=["FullName", "team_id", "DriverNumber"]).select(
        F.col("Abbreviation").alias("driver_id"),
        F.substring("FullName", 1, 100).alias("driver_name"),
        F.lit(None).cast("string").alias("nationality"),
        F.lit(None).cast("date").alias("date_of_birth"), "team_id",
        X.number_text("DriverNumber").alias("driver_number"))
    results = dim.replace_results(feed.session_results, feed.race_schedule)
    laps = lap_ops.clean_laps_simple(feed.lap_feed, feed.race_schedule, feed.session_results)
    return {"seasons": seasons, "races": races, "teams": teams, "drivers": drivers,
            "race_results": results, "lap_times": laps}


REPLACE_KEYS = {"seasons": ["season_id"], "races": RACES.key, "teams": TEAMS.key,
                "drivers": DRIVERS.key, "race_results": CURATED["race_results"].key}


def replace_race_load(spark: SparkSession, feed_dir: str, store_root: str, series: str,
                      year: int, grand_prix: str) -> DataFrame:
    """Replacing load of one named race; returns its stored result and lap counts.

    Its laps have no sector times. Stints that are stored for the race came from its earlier
    laps and are taken away.
    """
    feed = Feed.load(spark, feed_dir)
    store = CuratedStore(spark, store_root)
    race = find_race(feed.race_schedule, series, year, grand_prix)
    schema = "series string, year int, round_number int, driver_count bigint, lap_count bigint"
    if race.isEmpty():
        return spark.createDataFrame([], schema)
    c = Curated.for_races(feed, race)
    new = replacing_tables(c.feed)
    race = race.withColumnRenamed("RoundNumber", "round_number").select(*RACE_KEY).checkpoint()
    tables = {name: dim.replace_by_key(_stored(store, name, race), new[name], key)
              for name, key in REPLACE_KEYS.items()}
    laps = new["lap_times"].select(*[
        f.name if f.name in new["lap_times"].columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in LAP_TIMES.schema]).checkpoint()
    tables["lap_times"] = laps
    if store.has("stints"):
        tables["stints"] = spark.createDataFrame([], STINTS.schema)
    version = input_fingerprint([feed.race_schedule, feed.session_results, feed.lap_feed],
                                "replace_race_load", series, year, grand_prix,
                                store.published_version())
    store.publish(version, _write_changes(store, version, tables, race))
    return (race.join(_count_by_race(store.read("race_results", race), "driver_count"), RACE_KEY, "left")
            .join(_count_by_race(store.read("lap_times", race), "lap_count"), RACE_KEY, "left")
            .na.fill(0, ["driver_count", "lap_count"]))


# ---------------------------------------------------------------------------------------------
# Late and corrected laps
# ---------------------------------------------------------------------------------------------

def late_lap_merge(spark: SparkSession, store_root: str, feed: Feed, late: DataFrame) -> DataFrame:
    """Merge late lap messages into stored ``lap_times`` and rebuild stints of touched races.

    ``late`` holds the newly landed lap messages. Touched races are rebuilt from all their
    messages (stored state is itself derived from the feed), so corrections and repeats resolve
    exactly as in a full load; groups without a touched race are not rewritten.
    Returns per touched race: laps added, laps whose values changed, and stints afterwards.
    """
    store = CuratedStore(spark, store_root)
    touched = broadcast_if_small(late.select(*FEED_RACE_KEY).distinct())
    touched_c = touched.withColumnRenamed("RoundNumber", "round_number").checkpoint()
    # A driver is known by any race's results, so only the laps are restricted.
    c = Curated(feed.replace(lap_feed=feed.lap_feed.join(touched, FEED_RACE_KEY, "left_semi")))
    before = store.read("lap_times", touched_c).checkpoint()
    after = c.lap_times.checkpoint()
    stints = segment_stints(after).checkpoint()
    rejects = c.rejected_laps.checkpoint()
    version = input_fingerprint([feed.lap_feed, late], "late_lap_merge",
                                store.published_version())
    tables = {"lap_times": after, "stints": stints}
    if store.has("rejected_laps"):
        tables["rejected_laps"] = rejects
    store.publish(version, _write_changes(store, version, tables, touched_c))
    key = LAP_TIMES.key
    vals = [c for c in LAP_TIMES.columns if c not in key]
    b = before.select(*key, F.struct(*vals).alias("_b"))
    a = after.select(*key, F.struct(*vals).alias("_a"))
    j = a.join(b, key, "full_outer")
    per_race = j.groupBy(*RACE_KEY).agg(
        F.count(F.when(F.col("_b").isNull() & F.col("_a").isNotNull(), 1)).alias("laps_added"),
        F.count(F.when(F.col("_b").isNotNull() & F.col("_a").isNotNull()
                       & ~F.col("_a").eqNullSafe(F.col("_b")), 1)).alias("laps_replaced"))
    return (touched_c.join(per_race, RACE_KEY, "left")
            .join(_count_by_race(stints, "stint_count"), RACE_KEY, "left")
            .na.fill(0, ["laps_added", "laps_replaced", "stint_count"])
            .select(*RACE_KEY, "laps_added", "laps_replaced", "stint_count"))


def initial_lap_store(spark: SparkSession, store_root: str, feed: Feed) -> None:
    """Store ``lap_times``, ``stints`` and ``rejected_laps`` of a feed as a fresh publication."""
    store = CuratedStore(spark, store_root)
    c = Curated(feed)
    version = input_fingerprint([feed.lap_feed], "laps", store.published_version())
    paths = {"lap_times": store.write("lap_times", c.lap_times, version, RACE_KEY)}
    laps = store.read_path(paths["lap_times"])
    paths["stints"] = store.write("stints", segment_stints(laps), version, RACE_KEY)
    paths["rejected_laps"] = store.write("rejected_laps", c.rejected_laps, version, RACE_KEY)
    store.publish(version, paths)


def store_all(spark: SparkSession, store_root: str, feed: Feed) -> CuratedStore:
    """Store every curated table of a feed, qualifying results included, as a fresh publication."""
    store = CuratedStore(spark, store_root)
    version = input_fingerprint([feed.lap_feed], "all", store.published_version())
    paths: dict[str, str] = {}
    for name, rows in Curated(feed).tables().items():
        if name == "stints":
            rows = segment_stints(store.read_path(paths["lap_times"]))
        by_race = RACE_KEY if set(RACE_KEY) <= set(rows.columns) else ()
        paths[name] = store.write(name, rows, version, by_race or (RACES.key if name == "races" else ()))
    store.publish(version, paths)
    return store


# ---------------------------------------------------------------------------------------------
# Fact round trip, report export, schema catalog, SQL over stored tables
# ---------------------------------------------------------------------------------------------

FACT_SPECS = (LAP_TIMES, STINTS)


def write_facts(store: CuratedStore, laps: DataFrame, stints: DataFrame, version: str) -> None:
    """Store lap and stint facts split by race, published together."""
    paths = {spec.name: store.write(spec.name, df.select(*spec.columns), version, RACE_KEY,
                                     folder_per_race=True)
             for spec, df in zip(FACT_SPECS, (laps, stints))}
    store.publish(version, paths)


def rewrite_races(store: CuratedStore, laps: DataFrame, stints: DataFrame, races: DataFrame,
                  version: str) -> None:
    """Replace the facts of ``races`` with the given rows; a race without rows ends empty."""
    paths = {spec.name: store.replace_races(spec.name, df.select(*spec.columns), races, version)
             for spec, df in zip(FACT_SPECS, (laps, stints))}
    store.publish(version, paths)


def read_facts(store: CuratedStore) -> dict[str, DataFrame]:
    """Read the stored facts back with their declared column order and types."""
    return {spec.name: store.read(spec.name).select(*spec.columns) for spec in FACT_SPECS}


def fact_counts(facts: dict[str, DataFrame]) -> DataFrame:
    parts = [df.groupBy(*RACE_KEY).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), *RACE_KEY, "rows")
             for name, df in facts.items()]
    return reduce(DataFrame.unionByName, parts)


#: CSV options that keep values exactly as they are on the way out and back in.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported report folder back with the report's schema.

    Spark takes an empty text for NULL unless another text, here one that never occurs, is said to
    stand for NULL; an empty field without quotes is NULL all the same.
    """
    return spark.read.schema(schema).options(nullValue="\u0001", **CSV_OPTIONS).csv(path)


def export_reports(reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as a headed CSV folder ``output_<name>``; count the rows written.

    Reports are top-k results, so each is written as a single file. Values are written as
    they are (Spark trims surrounding spaces by default, which would change padded names);
    NULL becomes an empty field. The counts come from reading the folders back with each
    report's schema.
    """
    spark = next(iter(reports.values())).sparkSession
    counts = []
    for name, df in reports.items():
        path = f"{out_dir}/output_{name}"
        df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        back = read_report(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def schema_catalog(spark: SparkSession, store_root: str, version: str = "empty") -> DataFrame:
    """Create the eight curated tables empty in the store and describe their declared shape."""
    store = CuratedStore(spark, store_root)
    paths = {}
    for spec in CURATED.values():
        empty = spark.createDataFrame([], spec.schema)
        paths[spec.name] = store.write(spec.name, empty, version, RACE_TABLES.get(spec.name, ()))
    store.publish(version, paths)
    rows = []
    for spec in CURATED.values():
        for i, f in enumerate(spec.schema.fields):
            ref = spec.references.get(f.name)
            rows.append((spec.name, i + 1, f.name, f.dataType.simpleString(),
                         f.name in spec.key, f.name in spec.not_null,
                         spec.max_length.get(f.name), f"{ref[0]}.{ref[1]}" if ref else None))
    schema = ("table_name string, position int, column_name string, data_type string, "
              "is_key boolean, not_null boolean, max_length int, references_column string")
    return spark.createDataFrame(rows, schema)


def feed_catalog(spark: SparkSession, landed: dict[str, DataFrame]) -> DataFrame:
    """Catalog rows of the landed feed tables, in the shape of ``schema_catalog``."""
    rows = [(f"feed.{name}", i + 1, f.name, f.dataType.simpleString(), False,
             False, None, None)
            for name, df in landed.items() for i, f in enumerate(df.schema.fields)]
    schema = ("table_name string, position int, column_name string, data_type string, "
              "is_key boolean, not_null boolean, max_length int, references_column string")
    return spark.createDataFrame(rows, schema)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def stored_table_sql(spark: SparkSession, store_root: str, sql: str,
                     args: dict | None = None) -> DataFrame:
    """Run caller-written SQL with bound parameters over the published tables of a store."""
    store = CuratedStore(spark, store_root)
    register_views(spark, {t: store.read(t) for t in store.published()})
    return spark.sql(sql, args=args or {})

