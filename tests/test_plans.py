"""Physical plans: one shuffle of lap rows for stints, pushed-down filters, no Python rows."""

from __future__ import annotations

import re

from pitwall import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lap_shuffles(plan: str) -> int:
    """Exchanges of laps: the one by race, and any other that has a race's drivers as keys."""
    keys = re.findall(r"Exchange hashpartitioning\((series.*)", plan)
    return sum("REPARTITION_BY_COL" in k or "river" in k for k in keys)


def test_stints_shuffle_lap_rows_once(spark, sf001):
    plan = _plan(jobs.stints(spark, sf001))
    assert _lap_shuffles(plan) == 1, plan


def test_lap_rules_reach_the_scan(spark, sf001):
    df = jobs.clean_laps_full(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "lap_feed" in ln]
    assert scan and "PushedFilters: [IsNotNull(LapNumber), GreaterThanOrEqual(LapNumber,1.0)" in scan[0]
    assert "FreshTyre" not in scan[0]  # unused columns are pruned


def test_no_python_in_relational_queries(spark, sf001):
    for name in ("stints", "shortest_stints", "race_kpis", "compound_performance",
                 "degradation_curves", "strategy_comparison", "quali_vs_race"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan), name


def test_rule_lookups_are_broadcast(spark, sf001):
    plan = _plan(jobs.clean_laps_full(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_pit_stops_reuse_the_lap_partitioning(spark, sf001):
    plan = _plan(jobs.pit_stops(spark, sf001))
    assert _lap_shuffles(plan) == 1, plan


def test_fuel_correction_reuses_the_lap_partitioning(spark, sf001):
    plan = _plan(jobs.fuel_corrected_laps(spark, sf001, 0.03, 110.0))
    assert _lap_shuffles(plan) == 1 and plan.count("lap_feed") == 1, plan


def test_stint_models_scan_and_shuffle_laps_once(spark, sf001):
    for name in ("stint_consistency", "strategy_comparison"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert _lap_shuffles(plan) == 1 and plan.count("lap_feed") == 1, name
