"""Stint segmentation on a hand-worked race, plus its laws on the sample tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedrows import feed, lap, race, result
from pitwall.plans.curated import Curated


def _stints(spark, laps):
    c = Curated(feed(spark, [race()], [result("AAA"), result("BBB")], laps))
    return [tuple(r) for r in c.stints.orderBy("driver_id", "stint_number").select(
        "driver_id", "stint_number", "start_lap", "end_lap", "tire_compound", "stint_length",
        "avg_lap_time").collect()]


def test_thirteen_lap_race(spark):
    # Lap 4 is a stop onto the same compound, lap 9 is untimed, laps 11 and 12 are missing,
    # and the driver returns to SOFT for the last stint.
    laps = [lap("AAA", 1, 90.0, "SOFT"), lap("AAA", 2, 91.0, "SOFT"), lap("AAA", 3, 92.0, "SOFT"),
            lap("AAA", 4, 95.0, "SOFT", life=1.0), lap("AAA", 5, 90.5, "SOFT"),
            lap("AAA", 6, 89.0, "MEDIUM"), lap("AAA", 7, 89.5, "MEDIUM"),
            lap("AAA", 8, 89.0, "MEDIUM"), lap("AAA", 9, float("nan"), "MEDIUM"),
            lap("AAA", 10, 0.0, "HARD"), lap("AAA", 13, 88.0, "SOFT"),
            lap("AAA", 14, 88.0, "SOFT"), lap("AAA", 15, 88.5, "SOFT")]
    random.Random(7).shuffle(laps)
    got = _stints(spark, laps)
    assert got == [
        ("AAA", 1, 1, 5, "SOFT", 5, (90 + 91 + 92 + 95 + 90.5) / 5),
        ("AAA", 2, 6, 9, "MEDIUM", 4, (89 + 89.5 + 89) / 3),
        ("AAA", 3, 10, 10, "HARD", 1, None),
        ("AAA", 4, 13, 15, "SOFT", 3, (88 + 88 + 88.5) / 3),
    ]


def test_null_compounds_form_one_stint_and_differ_from_values(spark):
    laps = [lap("BBB", 1, compound=None), lap("BBB", 2, compound=None),
            lap("BBB", 3, compound="soft "), lap("BBB", 4, compound="SOFT"),
            lap("BBB", 5, compound=None)]
    got = [(r[1], r[2], r[3], r[4]) for r in _stints(spark, laps)]
    assert got == [(1, 1, 2, None), (2, 3, 3, "soft "), (3, 4, 4, "SOFT"), (4, 5, 5, None)]


def test_driver_without_laps_has_no_stints(spark):
    got = _stints(spark, [lap("AAA", 1)])
    assert {r[0] for r in got} == {"AAA"}


def test_laws_on_sample_tables(spark, odd):
    from pitwall.sources.feed import Feed
    c = Curated(Feed.load(spark, odd))
    laps = c.lap_times.groupBy("series", "year", "round_number", "driver_id").count()
    lengths = c.stints.groupBy("series", "year", "round_number", "driver_id").agg(
        F.sum("stint_length").alias("n"))
    bad = laps.join(lengths, ["series", "year", "round_number", "driver_id"], "full_outer").where(
        ~F.col("count").eqNullSafe(F.col("n")))
    assert bad.count() == 0
    s = c.stints.alias("a").join(
        c.stints.alias("b"),
        [F.col("a.series") == F.col("b.series"), F.col("a.year") == F.col("b.year"),
         F.col("a.round_number") == F.col("b.round_number"),
         F.col("a.driver_id") == F.col("b.driver_id"),
         F.col("a.stint_number") + 1 == F.col("b.stint_number")])
    assert s.where(F.col("a.tire_compound").eqNullSafe(F.col("b.tire_compound"))).count() == 0
