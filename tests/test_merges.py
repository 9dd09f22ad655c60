"""Dimension merges: which columns later messages may change, and idempotence."""

from __future__ import annotations

from feedrows import race, result, rows
from pitwall.operators import dimensions as dim


def test_race_name_only_changes(spark):
    first = rows(spark, "race_schedule", [race(name="Old Name", location="Ring A")])
    later = rows(spark, "race_schedule", [race(name="New Name", location="Ring B",
                                              SessionDate=None)])
    stored = dim.upsert_races(first)
    merged = dim.upsert_races(later, stored).collect()
    assert len(merged) == 1
    r = merged[0]
    assert (r.race_name, r.circuit_name, r.race_date is not None) == ("New Name", "Ring A", True)
    both = rows(spark, "race_schedule", [race(name="Old Name", location="Ring A"),
                                        race(name="New Name", location="Ring B")])
    assert [tuple(x) for x in dim.upsert_races(both).collect()] == [tuple(r)]


def test_driver_team_changes_even_to_none(spark):
    msgs = rows(spark, "session_results", [
        result("AAA", name=" First Name ", team="Alpha Team", DriverNumber="7.0"),
        result("AAA", name="Second Name", team="", DriverNumber="9")])
    d = dim.upsert_drivers(msgs).collect()[0]
    assert (d.driver_name, d.team_id, d.driver_number) == (" First Name ", None, 7)
    again = dim.upsert_drivers(msgs, dim.upsert_drivers(msgs)).collect()
    assert [tuple(x) for x in again] == [tuple(d)]


def test_result_correction_changes_position_only(spark):
    sched = rows(spark, "race_schedule", [race()])
    msgs = rows(spark, "session_results", [
        result("AAA", Position=3.0, Points=15.0, Status="Finished"),
        result("AAA", Position=float("nan"), Points=0.0, Status="Disqualified"),
        result("BBB", rnd=7)])  # no schedule message: dropped
    r = dim.upsert_results(msgs, sched).collect()
    assert [(x.driver_id, x.final_position, float(x.points), x.status) for x in r] == [
        ("AAA", None, 15.0, "Finished")]
    rep = dim.replace_results(msgs, sched).collect()
    assert [(x.final_position, float(x.points), x.status) for x in rep] == [(None, 0.0, "Disqualified")]


def test_first_team_name_wins(spark):
    msgs = rows(spark, "session_results", [result("AAA", team="Blackwater Racing"),
                                           result("BBB", team="Blackwater Motorsport")])
    t = dim.ensure_teams(msgs).collect()
    assert [(x.team_id, x.team_name) for x in t] == [("BLACKWATER", "Blackwater Racing")]
    stored = dim.ensure_teams(msgs)
    later = rows(spark, "session_results", [result("CCC", team="BLACKWATER new")])
    assert sorted(x.team_name for x in dim.ensure_teams(later, stored).collect()) == [
        "Blackwater Racing"]


def test_seasons_insert_missing_only(spark):
    s1 = rows(spark, "race_schedule", [race(year=2022), race(year=2022, rnd=2)])
    s2 = rows(spark, "race_schedule", [race(year=2022), race(year=2023)])
    stored = dim.ensure_seasons(s1)
    assert sorted(r.season_id for r in dim.ensure_seasons(s2, stored).collect()) == [2022, 2023]


def test_race_ids_are_stable_and_distinct(spark):
    a = rows(spark, "race_schedule", [race(rnd=1), race(rnd=2), race(series="Other", rnd=1)])
    b = rows(spark, "race_schedule", [race(series="Other", rnd=1), race(rnd=1)])
    ka = {(r.series, r.round_number): r.race_id for r in dim.assign_keys(a).collect()}
    kb = {(r.series, r.round_number): r.race_id for r in dim.assign_keys(b).collect()}
    assert len(set(ka.values())) == 3
    assert all(ka[k] == v for k, v in kb.items())
