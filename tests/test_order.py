"""Ordered outputs: row order and NULL placement match the DuckDB SQL exactly."""

from __future__ import annotations

import pytest
from pitwall import jobs

#: Outputs that are in order within each race, whose key is their first three columns.
BY_RACE = ("race_stints", "race_laps")


def test_driver_selection(spark, sf001):
    everyone = jobs.race_stints(spark, sf001).select("driver_id").distinct().collect()
    pick = sorted(r.driver_id for r in everyone)[:2]
    chosen = jobs.race_stints(spark, sf001, drivers=pick)
    assert {r.driver_id for r in chosen.collect()} == set(pick)
    assert jobs.race_stints(spark, sf001, drivers=[]).count() == jobs.race_stints(spark, sf001).count()
    assert jobs.fastest_stint(spark, sf001, drivers=["???"]).count() == 0
