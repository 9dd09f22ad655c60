"""Lap messages to stored lap rows, with a quarantine for the rows the lap table refuses.

A lap message is refused when it breaks one of three rules, checked in this order:

* ``no_lap_number``: ``LapNumber`` null, NaN, fractional, below 1 or too large for an integer;
* ``unknown_race``: its race has no schedule message;
* ``unknown_driver``: its ``Driver`` is no ``Abbreviation`` of any race result (exact match).

Accepted messages collapse to one row per lap, the latest message winning. The two rule
lookups are small (one row per race, one per driver code) and are broadcast behind a size
check. The accepted messages are hash-partitioned once by race, which has about a thousand laps
whatever the size of the feed: the collapse per lap and every later window over a race or a
driver's race (stints, position deltas, fuel) reuse that one exchange. Repeats are about one message in a hundred, so combining them map-side first would
save little and cost a second shuffle of the largest table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import scalars as X
from pitwall.operators.dimensions import scheduled_races
from pitwall.operators.joins import broadcast_if_small
from pitwall.operators.messages import collapse_messages, distinct_messages
from pitwall.schemas import FEED_RACE_KEY, LAP_TIMES, SIMPLE_LAP_TIMES

#: Rule names in the order they are reported.
LAP_RULES = ("no_lap_number", "unknown_race", "unknown_driver")

DRIVER_RACE_KEY = FEED_RACE_KEY + ["Driver"]
LAP_KEY = DRIVER_RACE_KEY + ["LapNumber"]
LAP_VALUES = ["LapTime", "Sector1Time", "Sector2Time", "Sector3Time", "Position", "Compound",
              "TyreLife"]

#: Laps that one task sorts where there are many, and how many may be left to Spark to deal out.
LAPS_PER_TASK = 100_000
FEW_LAPS = 1_000_000

#: Up to so many partitions (``spark.shuffle.sort.bypassMergeThreshold``), a scan task writes each lap
#: straight to its partition; with more, it first holds its laps in memory to sort them.
UNSORTED_PARTITIONS = 200
#: Laps that one task may sort before there are more partitions than that.
MOST_LAPS_PER_TASK = 1_000_000


def checked_laps(laps: DataFrame, schedule: DataFrame, results: DataFrame) -> DataFrame:
    """Lap messages with a boolean column per rule (true when the rule is broken)."""
    races = broadcast_if_small(scheduled_races(schedule).withColumn("_race_ok", F.lit(True)))
    codes = broadcast_if_small(
        results.select(F.col("Abbreviation").alias("Driver")).distinct()
        .withColumn("_driver_ok", F.lit(True)))
    n = F.col("LapNumber")
    j = laps.join(races, FEED_RACE_KEY, "left").join(codes, "Driver", "left")
    return j.select(
        *laps.columns,
        (n.isNull() | F.isnan(n) | (n != F.floor(n)) | (n < 1) | (n > (1 << 31) - 1))
        .alias("no_lap_number"),
        F.col("_race_ok").isNull().alias("unknown_race"),
        F.col("_driver_ok").isNull().alias("unknown_driver"))


def _refused(checked: DataFrame):
    return F.col(LAP_RULES[0]) | F.col(LAP_RULES[1]) | F.col(LAP_RULES[2])


def quarantine_laps(laps: DataFrame, schedule: DataFrame, results: DataFrame,
                    checked: DataFrame | None = None) -> DataFrame:
    """One row per distinct refused message with the rules it breaks, in rule order."""
    checked = checked if checked is not None else checked_laps(laps, schedule, results)
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in LAP_RULES]))
    refused = distinct_messages(checked.where(_refused(checked)))
    return refused.select(
        "msg_id", "series", "year", F.col("RoundNumber").alias("round_number"),
        F.col("Driver").alias("driver"), F.col("LapNumber").alias("lap_number"),
        reasons.alias("reasons"))


def accepted_laps(laps: DataFrame, schedule: DataFrame, results: DataFrame,
                  checked: DataFrame | None = None) -> DataFrame:
    """The lap messages no rule refuses, as landed."""
    checked = checked if checked is not None else checked_laps(laps, schedule, results)
    return checked.where(~_refused(checked)).select(*laps.columns)


def by_race(accepted: DataFrame, laps: DataFrame) -> DataFrame:
    """Accepted messages of ``laps`` partitioned by race, about ``LAPS_PER_TASK`` to a task.

    Adaptive execution merges partitions by their compressed size, and laps compress so well that
    one task would sort millions of them. A given number of partitions is not merged. It stays at
    ``UNSORTED_PARTITIONS`` until a task would get ``MOST_LAPS_PER_TASK``, because scan tasks hold
    millions of laps in memory beyond it. Counting ``laps`` as landed reads only the footers of
    Parquet files.

    Lap numbers become integers: grouping by a double normalises it, which costs a second sort, and
    windows over the stored integer a third.
    """
    whole = accepted.withColumn("LapNumber", F.col("LapNumber").try_cast("int"))
    count = laps.count()
    if count <= FEW_LAPS:
        return whole.repartition(*FEED_RACE_KEY)
    partitions = max(min(-(-count // LAPS_PER_TASK), UNSORTED_PARTITIONS),
                     -(-count // MOST_LAPS_PER_TASK))
    return whole.repartition(partitions, *FEED_RACE_KEY)


def latest_laps(accepted: DataFrame, laps: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per lap key from the latest accepted message of ``laps``, partitioned by race.

    ``keep`` names further feed columns to take from that message.
    """
    return collapse_messages(by_race(accepted, laps), LAP_KEY,
                             last=[*LAP_VALUES, *keep])


def clean_laps_full(laps: DataFrame, schedule: DataFrame, results: DataFrame,
                    checked: DataFrame | None = None) -> DataFrame:
    """Stored lap rows of the full loader: accepted, latest message per lap, times in seconds."""
    return full_columns(latest_laps(accepted_laps(laps, schedule, results, checked), laps))


def full_columns(latest: DataFrame, *more: Column) -> DataFrame:
    """Stored lap columns of the full loader from latest lap messages (feed columns), then ``more``."""
    return latest.select(
        "series", "year", F.col("RoundNumber").alias("round_number"),
        F.col("Driver").alias("driver_id"), F.col("LapNumber").try_cast("int").alias("lap_number"),
        X.seconds("LapTime").alias("lap_time"), X.seconds("Sector1Time").alias("sector1_time"),
        X.seconds("Sector2Time").alias("sector2_time"),
        X.seconds("Sector3Time").alias("sector3_time"),
        X.whole_number("Position").alias("position"), F.col("Compound").alias("tire_compound"),
        X.whole_number("TyreLife").alias("tire_life"), *more)


def clean_laps_simple(laps: DataFrame, schedule: DataFrame, results: DataFrame,
                      checked: DataFrame | None = None) -> DataFrame:
    """Lap rows of the replacing loader: no sectors, compound normalised, zeros kept."""
    latest = latest_laps(accepted_laps(laps, schedule, results, checked), laps)
    return latest.select(
        "series", "year", F.col("RoundNumber").alias("round_number"),
        F.col("Driver").alias("driver_id"), F.col("LapNumber").try_cast("int").alias("lap_number"),
        X.seconds("LapTime").alias("lap_time"),
        X.whole_number("Position", zero_is_null=False).alias("position"),
        X.normalize_compound("Compound").alias("tire_compound"),
        X.whole_number("TyreLife", zero_is_null=False).alias("tire_life"),
    ).select(*SIMPLE_LAP_TIMES.columns)


def normalize_compounds(laps: DataFrame) -> DataFrame:
    """One row per distinct raw compound text of the feed with its canonical name."""
    return laps.select(F.col("Compound").alias("raw_compound")).distinct().select(
        "raw_compound", X.normalize_compound("raw_compound").alias("normalized"))
