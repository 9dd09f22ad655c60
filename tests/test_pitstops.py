"""Pit stops from pit-lane marks on laps built in the test (all values made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedrows import feed, lap, race, result
from pitwall.operators import laps as lap_ops
from pitwall.operators.pitstops import pit_stops

NAN = float("nan")


def test_stops_pair_in_and_out_laps(spark):
    f = feed(spark, [race()], [result("AAA"), result("BBB")], [
        lap("AAA", 1, PitInTime=NAN, PitOutTime=NAN), lap("AAA", 2, PitInTime=1000.0),
        lap("AAA", 3, compound="HARD", PitOutTime=1022.5), lap("AAA", 4, compound="HARD"),
        lap("AAA", 5, compound="HARD", PitInTime=2000.0),
        lap("AAA", 5, compound="HARD", PitInTime=2001.0),  # correction: the later message wins
        lap("AAA", 6, compound="SOFT", PitOutTime=2020.0),
        lap("BBB", 1), lap("BBB", 7, PitInTime=500.0)])  # retired in the pit lane: no out-lap
    got = sorted(tuple(r) for r in pit_stops(f.lap_feed, f.race_schedule,
                                             f.session_results).collect())
    assert [g[:6] for g in got] == [
        ("Test Cup", 2023, 1, "AAA", 1, 2), ("Test Cup", 2023, 1, "AAA", 2, 5),
        ("Test Cup", 2023, 1, "BBB", 1, 7)]
    assert got[0][6:] == (3, pytest.approx(22.5), "SOFT", "HARD")
    assert got[1][6:] == (6, pytest.approx(19.0), "HARD", "SOFT")
    assert got[2][6:] == (None, None, "SOFT", None)


def test_a_missing_out_mark_does_not_take_the_next_stops(spark):
    f = feed(spark, [race()], [result("AAA")], [
        lap("AAA", 2, PitInTime=1000.0), lap("AAA", 3), lap("AAA", 8, PitInTime=1500.0),
        lap("AAA", 9, PitInTime=1600.0, PitOutTime=1520.0), lap("AAA", 10, PitOutTime=1621.0)])
    got = sorted((r.in_lap, r.out_lap, r.pit_lane_seconds) for r in pit_stops(
        f.lap_feed, f.race_schedule, f.session_results).collect())
    assert got == [(2, None, None), (8, 9, 20.0), (9, 10, 21.0)]


def test_many_laps_are_dealt_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(lap_ops, "LAPS_PER_TASK", 4)
    monkeypatch.setattr(lap_ops, "FEW_LAPS", 100)
    rounds = range(1, 61)
    f = feed(spark, [race(rnd=r) for r in rounds], [result("AAA")],
             [lap("AAA", n, rnd=r, PitInTime=100.0 * n) for r in rounds for n in (1, 2)])
    stops = pit_stops(f.lap_feed, f.race_schedule, f.session_results)
    per_task = [r["count"] for r in stops.groupBy(F.spark_partition_id()).count().collect()]
    # 30 partitions for 60 races of two laps; hashing puts a few races together.
    assert sum(per_task) == 120 and len(per_task) > 15 and max(per_task) <= 16


def test_runs_on_sample_tables(spark, sf001):
    from pitwall import jobs
    df = jobs.pit_stops(spark, sf001)
    assert df.columns == ["series", "year", "round_number", "driver_id", "stop_number", "in_lap",
                          "out_lap", "pit_lane_seconds", "compound_before", "compound_after"]
    assert df.count() > 0
