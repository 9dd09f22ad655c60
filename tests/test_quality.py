"""Integrity report on curated rows built in the test (all values made up)."""

from __future__ import annotations

from feedrows import feed, lap, race, result
from pitwall.operators import laps as lap_ops
from pitwall.operators.quality import constraint_violations
from pitwall.plans.curated import Curated
from pitwall.schemas import DRIVERS, LAP_TIMES, RACE_RESULTS, RACES, STINTS, TEAMS


def test_each_rule_is_reported_once(spark):
    races = spark.createDataFrame([("Cup", 2023, 1, "GP", "Ring", None, None, None),
                                   ("Cup", 2023, 1, "GP again", "Ring", None, None, None),
                                   ("Cup", 2023, 2, None, "R" * 101, None, None, None)],
                                  RACES.schema)
    teams = spark.createDataFrame([("ALPHA", "Alpha", None, None)], TEAMS.schema)
    drivers = spark.createDataFrame([("AAA", "Ann", None, None, "ALPHA", 1),
                                     ("BBBB", None, None, None, "GHOST", 2)], DRIVERS.schema)
    results = spark.createDataFrame([("Cup", 2023, 1, "AAA", 1, None, "S" * 51),
                                     ("Cup", 2023, 9, "ZZZ", 2, None, "ok")], RACE_RESULTS.schema)
    laps = spark.createDataFrame([("Cup", 2023, 1, "AAA", 1, None, None, None, None, 1,
                                   "SUPERSOFT_XYZ", 1)], LAP_TIMES.schema)
    stints = spark.createDataFrame([("Cup", 2023, 1, "AAA", 1, 1, 1, "SOFT", 1, None)],
                                   STINTS.schema)
    got = sorted(tuple(r) for r in constraint_violations(
        races, teams, drivers, results, laps, stints).collect())
    assert got == sorted([
        ("races", "key", "series,season_id,round_number", "Cup|2023|1"),
        ("races", "not_null", "race_name", "Cup|2023|2"),
        ("races", "length", "circuit_name", "Cup|2023|2"),
        ("drivers", "length", "driver_id", "BBBB"),
        ("drivers", "not_null", "driver_name", "BBBB"),
        ("drivers", "reference", "team_id", "BBBB"),
        ("race_results", "length", "status", "Cup|2023|1|AAA"),
        ("race_results", "reference", "driver_id", "Cup|2023|9|ZZZ"),
        ("race_results", "reference", "series|year|round_number", "Cup|2023|9|ZZZ"),
        ("lap_times", "length", "tire_compound", "Cup|2023|1|AAA|1"),
    ])


def test_many_laps_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(lap_ops, "LAPS_PER_TASK", 4)
    monkeypatch.setattr(lap_ops, "FEW_LAPS", 10)
    c = Curated(feed(spark, [race()], [result("AAA")], [lap("AAA", n) for n in range(1, 21)],
                     lookup=[{"driver_id": "AAA", "driver_name": "Ann"}]))
    found = constraint_violations(c.races, c.teams, c.drivers, c.race_results, c.lap_times, c.stints)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Every reading of the laps gets 20 / 4 partitions, which adaptive execution does not merge.
    assert plan.count("5), REPARTITION_BY_NUM") >= 3 and "REPARTITION_BY_COL" not in plan
    assert found.count() == 0


def test_scan_tasks_need_not_sort_many_laps(spark, monkeypatch):
    monkeypatch.setattr(lap_ops, "LAPS_PER_TASK", 1)
    monkeypatch.setattr(lap_ops, "FEW_LAPS", 10)
    c = Curated(feed(spark, [race()], [result("AAA")], [lap("AAA", n) for n in range(1, 251)],
                     lookup=[{"driver_id": "AAA", "driver_name": "Ann"}]))
    found = constraint_violations(c.races, c.teams, c.drivers, c.race_results, c.lap_times, c.stints)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Spark writes 200 partitions without sorting; for 250 a scan task would sort its laps first.
    assert plan.count(" 200), REPARTITION_BY_NUM") >= 3 and " 250), REPARTITION_BY_NUM" not in plan
