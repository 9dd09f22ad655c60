"""Neutralised laps, stops and team gaps on small races worked out by hand (all values made up)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feedrows import feed, lap, race, result
from pitwall.operators import laps as lap_ops
from pitwall.operators import pace, undercuts
from pitwall.operators.neutralised import neutralised_laps, untime_neutralised
from pitwall.plans.curated import Curated

NAN = float("nan")


def _flagged(spark, laps, drivers=("AAA", "BBB", "CCC")):
    return Curated(feed(spark, [race()], [result(d) for d in drivers], laps)).flagged_laps


def test_status_of_the_latest_message_decides(spark):
    laps = _flagged(spark, [
        lap("AAA", 1, TrackStatus="1"), lap("AAA", 2, TrackStatus="41"), lap("AAA", 3, TrackStatus="26"),
        lap("AAA", 4), lap("AAA", 5, TrackStatus="25"), lap("AAA", 5, TrackStatus="7")])
    got = {r.lap_number: (r.track_status, r.neutralised) for r in neutralised_laps(laps).collect()}
    assert got == {1: ("1", False), 2: ("41", True), 3: ("26", True), 4: (None, False), 5: ("7", True)}


def test_an_early_stop_undercuts_the_rival_who_answers_later(spark):
    # AAA leads BBB and CCC. BBB stops on lap 3 and AAA on lap 5, coming out behind BBB. CCC stops
    # behind the safety car on lap 7 and gains a place from AAA, which is no undercut.
    order = {"AAA": [1, 1, 1, 1, 2, 3, 3, 3, 3], "BBB": [2, 2, 2, 3, 3, 1, 1, 1, 1],
             "CCC": [3, 3, 3, 2, 1, 2, 2, 2, 2]}
    stops = {"AAA": 5, "BBB": 3, "CCC": 7}
    laps = [lap(d, n, pos=float(p), PitInTime=100.0 * n if n == stops[d] else NAN,
                PitOutTime=100.0 * n if n == stops[d] + 1 else None,
                TrackStatus="4" if n in (7, 8) else "1")
            for d, places in order.items() for n, p in enumerate(places, 1)]
    got = {r.driver_id: tuple(r)[4:] for r in undercuts.undercut_by_stop(_flagged(spark, laps)).collect()}
    assert got == {"BBB": (1, 3, 4, -1, False, 1), "AAA": (1, 5, 6, -2, False, 0),
                   "CCC": (1, 7, 8, 0, True, None)}


def test_three_cars_of_a_team_give_three_pairs(spark):
    laps = [lap("AAA", n, t=90.0, Team="T") for n in (1, 2, 3, 4)]
    laps += [lap("BBB", 1, t=91.0, Team="T"), lap("BBB", 2, t=90.5, Team="T"),
             lap("BBB", 3, t=80.0, compound="HARD", Team="T"),
             lap("BBB", 4, t=80.0, Team="T", PitInTime=1.0), lap("CCC", 9, Team="T"),
             lap("DDD", 1, Team="U"), lap("EEE", 1, Team=""), lap("FFF", 1, Team="")]
    flagged = _flagged(spark, laps, ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"])
    got = sorted(tuple(r)[3:] for r in pace.teammate_gap(flagged).collect())
    assert got == [("T", "AAA", "BBB", 2, -0.75), ("T", "AAA", "CCC", 0, None),
                   ("T", "BBB", "CCC", 0, None)]


def test_laps_are_shuffled_once(spark, sf001):
    from pitwall import jobs
    for job in (jobs.teammate_gap, jobs.undercut_by_stop, jobs.lap_gaps, jobs.optimal_strategy):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_COL") == 1, job.__name__
        assert not re.findall(r"Exchange hashpartitioning\([^)]*round_number", plan), job.__name__


def test_gaps_of_many_laps_are_dealt_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(lap_ops, "LAPS_PER_TASK", 4)
    monkeypatch.setattr(lap_ops, "FEW_LAPS", 100)
    rounds = range(1, 61)
    c = Curated(feed(spark, [race(rnd=r) for r in rounds], [result("AAA")],
                     [lap("AAA", n, rnd=r) for r in rounds for n in (1, 2)]))
    per_task = [r["count"] for r in pace.lap_gaps(c.flagged_laps)
                .groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 120 and len(per_task) > 15 and max(per_task) <= 16
