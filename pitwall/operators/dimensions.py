"""Dimensions and result tables merged from feed messages.

Every operator is a pure ``(messages[, current]) -> next`` transformation. Parquet tables have
no ``MERGE``, so an upsert is a full outer join of the stored rows with the collapsed incoming
messages, taking each updatable column from the incoming side when it has the key and every
other column from the stored side when it has one. Loading the same messages twice therefore
equals loading them once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import scalars as X
from pitwall.operators.joins import broadcast_if_small
from pitwall.operators.messages import collapse_messages, latest_messages
from pitwall.schemas import (DRIVERS, FEED_RACE_KEY, QUALIFYING_RESULTS, RACE_KEY, RACE_RESULTS,
                             RACES, SEASONS, TEAMS)

DEFAULT_FORMATS = ("conventional",)


def merge_upsert(current: DataFrame | None, incoming: DataFrame, key: Sequence[str],
                 updatable: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``current`` on ``key``.

    New keys are inserted whole. For keys already stored, only ``updatable`` columns take the
    incoming value, even when it is NULL (a presence flag decides, not ``coalesce``).
    """
    incoming = incoming.select(*columns)
    if current is None:
        return incoming
    cur = current.select(*columns).withColumn("_cur", F.lit(True))
    inc = incoming.withColumn("_inc", F.lit(True))
    joined = cur.alias("c").join(inc.alias("i"), list(key), "full_outer")
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
        elif c in updatable:
            out.append(F.when(F.col("i._inc"), F.col(f"i.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
        else:
            out.append(F.when(F.col("c._cur"), F.col(f"c.{c}")).otherwise(F.col(f"i.{c}")).alias(c))
    return joined.select(*out)


def insert_missing(current: DataFrame | None, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the incoming rows whose key is not stored yet; stored rows stay unchanged."""
    if current is None:
        return incoming
    cols = current.columns
    return current.unionByName(incoming.select(*cols).join(current.select(*key), list(key),
                                                           "left_anti"))


def replace_by_key(current: DataFrame | None, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace every stored row whose key arrives again; rows of other keys are untouched."""
    if current is None:
        return incoming
    cols = current.columns
    return current.join(incoming.select(*key), list(key), "left_anti").unionByName(
        incoming.select(*cols))


def scheduled_races(schedule: DataFrame) -> DataFrame:
    """Distinct race keys ``(series, year, RoundNumber)`` that have a schedule message."""
    return schedule.select(*FEED_RACE_KEY).distinct()


def restrict_to_scheduled(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Rows of ``df`` (feed race key) whose race has a schedule message."""
    return df.join(broadcast_if_small(scheduled_races(schedule)), FEED_RACE_KEY, "left_semi")


# ---------------------------------------------------------------------------------------------
# Schedule
# ---------------------------------------------------------------------------------------------

def season_schedule(schedule: DataFrame, formats: Iterable[str] | None = DEFAULT_FORMATS,
                    years: Iterable[int] | None = None) -> DataFrame:
    """Scheduled events of the chosen formats and years with their current name, one per race.

    The current message of a race is its latest; its format decides whether the race is
    listed, so a renamed re-delivery changes the name but never the number of rows.
    """
    cur = latest_messages(schedule, FEED_RACE_KEY, ["EventName", "EventFormat", "EventDate"])
    if formats is not None:
        cur = cur.where(F.col("EventFormat").isin(list(formats)))
    if years is not None:
        cur = cur.where(F.col("year").isin(list(years)))
    return cur.select(
        "series", "year", F.col("RoundNumber").alias("round_number"),
        F.col("EventName").alias("event_name"), F.col("EventFormat").alias("event_format"),
        F.col("EventDate").alias("event_date"))


def session_scan(laps: DataFrame, schedule: DataFrame,
                 formats: Iterable[str] | None = DEFAULT_FORMATS) -> DataFrame:
    """Raw lap rows of the races listed for ``formats``, unchanged: NaN and repeats kept."""
    listed = season_schedule(schedule, formats).select(
        "series", "year", F.col("round_number").alias("RoundNumber"))
    return laps.join(broadcast_if_small(listed), FEED_RACE_KEY, "left_semi").select(*laps.columns)


def assign_keys(schedule: DataFrame) -> DataFrame:
    """A stable ``race_id`` per race, computed from the race key alone.

    Bits 0-11 hold the round, bits 12-23 the year and bits 24-62 a 39-bit hash of the series,
    so two races of one series never collide, ids do not depend on which races are loaded or in
    which order, and the value is never NULL.
    """
    return scheduled_races(schedule).select(
        "series", "year", F.col("RoundNumber").alias("round_number"),
        race_id_of("series", "year", "RoundNumber").alias("race_id"))


def race_id_of(series: str | Column, year: str | Column, round_number: str | Column) -> Column:
    s = F.col(series) if isinstance(series, str) else series
    y = F.col(year) if isinstance(year, str) else year
    r = F.col(round_number) if isinstance(round_number, str) else round_number
    series_bits = F.xxhash64(s).bitwiseAND(F.lit((1 << 39) - 1))
    return (series_bits * F.lit(1 << 24)
            + F.pmod(y.cast("bigint"), F.lit(4096)) * F.lit(4096)
            + F.pmod(r.cast("bigint"), F.lit(4096)))


def ensure_seasons(schedule: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One season per year in the schedule; stored seasons are kept, missing years added."""
    incoming = schedule.select("year").distinct().select(
        F.col("year").alias("season_id"), "year",
        F.lit(None).cast("string").alias("champion_driver_id"))
    return insert_missing(current, incoming, SEASONS.key).select(*SEASONS.columns)


def ensure_teams(results: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Teams keyed by the team key of result team names; the first name seen for a key wins."""
    named = results.withColumn("team_id", X.team_key("TeamName")).where(F.col("team_id").isNotNull())
    incoming = collapse_messages(named, ["team_id"], first=["TeamName"]).select(
        "team_id", F.col("TeamName").alias("team_name"),
        F.lit(None).cast("string").alias("engine_manufacturer"),
        F.lit(None).cast("string").alias("country"))
    return insert_missing(current, incoming, TEAMS.key).select(*TEAMS.columns)


def upsert_races(schedule: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Races from schedule messages; a later message for a known race changes only its name.

    The earliest message gives circuit and date, the latest the race name.
    """
    races = collapse_messages(schedule, FEED_RACE_KEY, first=["Location", "SessionDate"],
                              last=["EventName"])
    incoming = races.select(
        "series", F.col("year").alias("season_id"), F.col("RoundNumber").alias("round_number"),
        F.col("EventName").alias("race_name"), F.col("Location").alias("circuit_name"),
        F.lit(None).cast("string").alias("country"),
        F.to_date("SessionDate").alias("race_date"),
        F.lit(None).cast("date").alias("qualifying_date"))
    return merge_upsert(current, incoming, RACES.key, ["race_name"], RACES.columns)


def upsert_drivers(results: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Drivers from result entrants; a later message changes only the team, even to none."""
    entrants = results.withColumn("team_id", X.team_key("TeamName"))
    drv = collapse_messages(entrants, ["Abbreviation"], first=["FullName", "DriverNumber"],
                            last=["team_id"])
    incoming = drv.select(
        F.col("Abbreviation").alias("driver_id"), F.col("FullName").alias("driver_name"),
        F.lit(None).cast("string").alias("nationality"),
        F.lit(None).cast("date").alias("date_of_birth"), "team_id",
        X.number_text("DriverNumber").alias("driver_number"))
    return merge_upsert(current, incoming, DRIVERS.key, ["team_id"], DRIVERS.columns)


def enrich_drivers(drivers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Overwrite name, nationality and birth date of drivers found in the caller's lookup.

    Drivers are never added; team and number never change. The lookup is broadcast behind a
    row-count check.
    """
    lk = broadcast_if_small(lookup.select(
        F.col("driver_id"), F.col("driver_name").alias("lk_name"),
        F.col("nationality").alias("lk_nat"), X.iso_date("date_of_birth").alias("lk_dob"),
        F.lit(True).alias("lk_hit")).dropDuplicates(["driver_id"]))
    j = drivers.join(lk, "driver_id", "left")
    hit = F.coalesce(F.col("lk_hit"), F.lit(False))
    return j.select(
        "driver_id",
        F.when(hit, F.col("lk_name")).otherwise(F.col("driver_name")).alias("driver_name"),
        F.when(hit, F.col("lk_nat")).otherwise(F.col("nationality")).alias("nationality"),
        F.when(hit, F.col("lk_dob")).otherwise(F.col("date_of_birth")).alias("date_of_birth"),
        "team_id", "driver_number")


def upsert_results(results: DataFrame, schedule: DataFrame,
                   current: DataFrame | None = None) -> DataFrame:
    """Race classifications of scheduled races; a later message changes only the position."""
    res = restrict_to_scheduled(results, schedule)
    col = collapse_messages(res, FEED_RACE_KEY + ["Abbreviation"], first=["Points", "Status"],
                            last=["Position"])
    incoming = col.select(
        "series", "year", F.col("RoundNumber").alias("round_number"),
        F.col("Abbreviation").alias("driver_id"),
        X.whole_number("Position", zero_is_null=False).alias("final_position"),
        X.points("Points").alias("points"), F.substring("Status", 1, 50).alias("status"))
    return merge_upsert(current, incoming, RACE_RESULTS.key, ["final_position"],
                        RACE_RESULTS.columns)


def replace_results(results: DataFrame, schedule: DataFrame,
                    current: DataFrame | None = None) -> DataFrame:
    """Results of the replacing loader: the latest message of each key replaces the whole row."""
    res = restrict_to_scheduled(results, schedule)
    col = latest_messages(res, FEED_RACE_KEY + ["Abbreviation"], ["Position", "Points", "Status"])
    incoming = col.select(
        "series", "year", F.col("RoundNumber").alias("round_number"),
        F.col("Abbreviation").alias("driver_id"),
        X.whole_number("Position", zero_is_null=False).alias("final_position"),
        X.points("Points").alias("points"), F.substring("Status", 1, 50).alias("status"))
    return replace_by_key(current, incoming, RACE_RESULTS.key).select(*RACE_RESULTS.columns)


def qualifying_load(quali: DataFrame, schedule: DataFrame) -> DataFrame:
    """Qualifying times and starting grid per race and driver, from the latest message."""
    q = restrict_to_scheduled(quali, schedule)
    col = latest_messages(q, FEED_RACE_KEY + ["Abbreviation"], ["Q1", "Q2", "Q3", "GridPosition"])
    return col.select(
        "series", "year", F.col("RoundNumber").alias("round_number"),
        F.col("Abbreviation").alias("driver_id"),
        X.seconds("Q1").alias("q1_time"), X.seconds("Q2").alias("q2_time"),
        X.seconds("Q3").alias("q3_time"),
        X.whole_number("GridPosition", zero_is_null=False).alias("grid_position"),
    ).select(*QUALIFYING_RESULTS.columns)


__all__ = [
    "DEFAULT_FORMATS", "RACE_KEY", "assign_keys", "enrich_drivers",
    "ensure_seasons", "ensure_teams", "insert_missing", "merge_upsert", "qualifying_load",
    "race_id_of", "replace_by_key", "replace_results", "restrict_to_scheduled",
    "scheduled_races", "season_schedule", "session_scan", "upsert_drivers", "upsert_races",
    "upsert_results",
]
