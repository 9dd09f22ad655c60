"""Loads into the curated store: repeatability, resumption, fact round trip, late laps, export."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import feedrows
from sqlcheck import assert_same_rows, rows_of_spark
from pitwall import jobs
from pitwall.operators import dimensions as dim
from pitwall.operators.stints import segment_stints
from pitwall.plans import loads
from pitwall.plans.curated import Curated
from pitwall.session import fresh_work_dir
from pitwall.sources.feed import Feed
from pitwall.sources.store import CuratedStore

TABLES = ("seasons", "teams", "drivers", "races", "race_results", "lap_times", "stints",
          "rejected_laps")


def _snapshot(spark, root):
    store = CuratedStore(spark, root)
    return {t: sorted(rows_of_spark(store.read(t).select(*sorted(store.read(t).columns))),
                      key=repr) for t in TABLES}


def test_season_load_twice_equals_once_and_counts_match(spark, sf0001):
    root = fresh_work_dir(spark, "test-season")
    first = sorted(rows_of_spark(loads.season_load(spark, sf0001, root)))
    snap = _snapshot(spark, root)
    second = sorted(rows_of_spark(loads.season_load(spark, sf0001, root)))
    assert first == second
    assert _snapshot(spark, root) == snap
    store = CuratedStore(spark, root)
    total_laps = sum(r[5] for r in first)
    assert total_laps == store.read("lap_times").count()


def test_resume_after_stop_equals_uninterrupted(spark, sf0001):
    clean = fresh_work_dir(spark, "test-clean")
    loads.season_load(spark, sf0001, clean).collect()
    stopped = fresh_work_dir(spark, "test-stopped")
    feed = Feed.load(spark, sf0001)
    store = CuratedStore(spark, stopped)
    version = loads.season_load_version(store, feed)
    c = Curated.for_formats(feed)
    store.write("seasons", c.seasons, version)
    store.write("lap_times", c.lap_times, version, ["series", "year", "round_number"])
    assert store.published() == {}  # nothing visible to readers before the run completes
    loads.season_load(spark, sf0001, stopped).collect()
    assert _snapshot(spark, stopped) == _snapshot(spark, clean)


def test_fact_roundtrip_rewrite_and_emptied_race(spark, sf0001):
    store = CuratedStore(spark, fresh_work_dir(spark, "test-facts"))
    c = Curated(Feed.load(spark, sf0001))
    laps = c.lap_times.checkpoint()
    stints = segment_stints(laps).checkpoint()
    loads.write_facts(store, laps, stints, "v1")
    back = loads.read_facts(store)
    assert back["lap_times"].schema == laps.schema
    assert_same_rows(rows_of_spark(back["lap_times"]), rows_of_spark(laps))
    assert_same_rows(rows_of_spark(back["stints"]), rows_of_spark(stints))
    key = ["series", "year", "round_number"]
    races = laps.select(*key).distinct().orderBy(*key).collect()
    one, two = races[0], races[1]

    def race(r):
        return ((F.col("series") == r.series) & (F.col("year") == r.year)
                & (F.col("round_number") == r.round_number))

    fewer = laps.where(race(one) & (F.col("lap_number") <= 3))
    loads.rewrite_races(store, fewer, segment_stints(fewer),
                        laps.where(race(one)).select(*key), "v2")
    back = loads.read_facts(store)
    assert_same_rows(rows_of_spark(back["lap_times"].where(race(one))), rows_of_spark(fewer))
    assert_same_rows(rows_of_spark(back["lap_times"].where(~race(one))),
                     rows_of_spark(laps.where(~race(one))))
    nothing = laps.where(F.lit(False))
    loads.rewrite_races(store, nothing, segment_stints(nothing),
                        laps.where(race(two)).select(*key), "v3")
    back = loads.read_facts(store)
    assert back["lap_times"].where(race(two)).count() == 0
    assert back["stints"].where(race(two)).count() == 0
    assert back["lap_times"].where(race(one)).count() == fewer.count()
    assert back["lap_times"].count() == laps.where(~race(one) & ~race(two)).count() + fewer.count()
    again = CuratedStore(spark, fresh_work_dir(spark, "test-facts-again"))
    loads.write_facts(again, laps, stints, "v1")
    assert_same_rows(rows_of_spark(loads.read_facts(again)["lap_times"]), rows_of_spark(laps))


def test_late_lap_merge_ends_equal_to_full_load(spark, sf001):
    feed = Feed.load(spark, sf001)
    times = feed.lap_feed.select(F.percentile_approx(
        F.unix_micros(F.col("landed_at").cast("timestamp")), 0.5)).first()[0]
    cutoff = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=times)
    root = fresh_work_dir(spark, "test-late")
    out = jobs.late_lap_merge(spark, sf001, cutoff, root).collect()
    assert out and sum(r.laps_added for r in out) > 0
    store = CuratedStore(spark, root)
    full = Curated(feed)
    assert_same_rows(rows_of_spark(store.read("lap_times").select(*full.lap_times.columns)),
                     rows_of_spark(full.lap_times))
    assert_same_rows(rows_of_spark(store.read("stints").select(*full.stints.columns)),
                     rows_of_spark(full.stints))


def test_exported_texts_keep_empty_and_null_apart(spark):
    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", " x "), ("d", '"')], "k string, v string")
    out = fresh_work_dir(spark, "test-csv")
    loads.export_reports({"texts": rows}, out)
    back = loads.read_report(spark, f"{out}/output_texts", rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_race_load_changes_only_that_race(spark, sf0001):
    root = fresh_work_dir(spark, "test-race-load")
    loads.season_load(spark, sf0001, root).collect()
    store = CuratedStore(spark, root)
    before = rows_of_spark(store.read("lap_times"))
    race = jobs.season_schedule(spark, sf0001).orderBy("series", "year", "round_number").first()
    out = jobs.race_load(spark, sf0001, root, race.series, race.year, race.event_name).collect()
    assert len(out) == 1 and out[0].lap_count > 0
    assert_same_rows(rows_of_spark(store.read("lap_times")), before)
    none = jobs.race_load(spark, sf0001, root, race.series, race.year, "No Such Race").collect()
    assert none == []


def test_stored_table_sql_binds_parameters(spark, sf0001):
    root = fresh_work_dir(spark, "test-sql")
    loads.season_load(spark, sf0001, root).collect()
    all_rows = jobs.stored_table_sql(spark, sf0001, store_root=root).collect()
    one = all_rows[0]
    some = jobs.stored_table_sql(spark, sf0001, store_root=root, args={
        "series": one.series, "year": one.year, "round_number": one.round_number}).collect()
    assert 0 < len(some) <= len(all_rows)
    assert {(r.series, r.year, r.round_number) for r in some} == {
        (one.series, one.year, one.round_number)}


def _rows(spark, root, table):
    return rows_of_spark(CuratedStore(spark, root).read(table))


def test_season_loads_add_to_the_store(spark, sf0001):
    years = sorted(r.year for r in jobs.season_schedule(spark, sf0001).select("year").distinct()
                   .collect())
    root = fresh_work_dir(spark, "test-seasons")
    one = rows_of_spark(loads.season_load(spark, sf0001, root, years[:1]))
    two = rows_of_spark(loads.season_load(spark, sf0001, root, years[1:]))
    # A race that a season load would not list stays when a season is loaded again.
    other = jobs.season_schedule(spark, sf0001, None).where("event_format != 'conventional'") \
        .orderBy("series", "year", "round_number").first()
    jobs.race_load(spark, sf0001, root, other.series, other.year, other.event_name).collect()
    before = {t: _rows(spark, root, t) for t in TABLES}
    assert {r[2] for r in before["seasons"]} | {r[1] for r in before["seasons"]} >= set(years)
    assert_same_rows(rows_of_spark(loads.season_load(spark, sf0001, root, years[:1])), one)
    for t in ("seasons", "races", "race_results", "lap_times", "stints", "rejected_laps"):
        assert_same_rows(_rows(spark, root, t), before[t])
    whole = fresh_work_dir(spark, "test-whole")
    assert_same_rows(one + two, rows_of_spark(loads.season_load(spark, sf0001, whole)))


def test_a_long_race_name_loads(spark, sf0001):
    long = "x" * 101
    races = feedrows.feed(spark, [feedrows.race(name=long, location=long)]).race_schedule
    assert loads.race_rule_failures(dim.upsert_races(races)).count() == 0


def test_replacing_a_race_keeps_a_loaded_store_readable(spark, sf0001):
    root = fresh_work_dir(spark, "test-replace")
    loads.season_load(spark, sf0001, root).collect()
    race = jobs.season_schedule(spark, sf0001).orderBy("series", "year", "round_number").first()
    key = (race.series, race.year, race.round_number)
    before = {t: [r for r in map(tuple, CuratedStore(spark, root).read(t).select(
        "series", "year", "round_number", "*").collect()) if r[:3] != key]
        for t in ("lap_times", "stints", "race_results")}
    out = jobs.replace_race_load(spark, sf0001, root, *key[:2], race.event_name).collect()
    store = CuratedStore(spark, root)
    for t, rows in before.items():
        now = list(map(tuple, store.read(t).select("series", "year", "round_number", "*").collect()))
        assert_same_rows([r for r in now if r[:3] != key], rows)
        if t == "lap_times":
            assert sum(r[:3] == key for r in now) == out[0].lap_count > 0
        if t == "stints":
            assert not any(r[:3] == key for r in now)


def test_other_columns_are_refused_before_publication(spark):
    store = CuratedStore(spark, fresh_work_dir(spark, "test-refuse"))
    key = ["series", "year", "round_number"]
    rows = spark.createDataFrame([("Test Cup", 2023, 1, 5)], "series string, year int, "
                                                             "round_number int, n int")
    store.publish("a", {"t": store.write("t", rows, "a")})
    with pytest.raises(ValueError):
        store.replace_races("t", rows.drop("n"), rows.select(*key), "b")
    assert store.read("t").count() == 1


def test_replacing_races_leaves_other_groups_alone(spark):
    store = CuratedStore(spark, fresh_work_dir(spark, "test-groups"))
    key = ["series", "year", "round_number"]
    table = "series string, year int, round_number int, n int"
    races = [(s, y, r) for s in ("Test Cup", "", None) for y in (2022, 2023, None) for r in (1, 2, 3, None)]
    want = {race: [race + (n,) for n in range(3)] for race in races}
    rows = spark.createDataFrame([row for part in want.values() for row in part], table)
    store.publish("a", {"t": store.write("t", rows, "a", key)})
    before = set(store.published()["t"])
    for i, race in enumerate([("Test Cup", 2023, 2), (None, 2022, None), ("New Cup", 2024, 1)]):
        want[race] = [race + (9,)] if i != 1 else []
        new, only = spark.createDataFrame(want[race], table), spark.createDataFrame([race], table[:-7])
        store.publish(f"b{i}", {"t": store.replace_races("t", new, only, f"b{i}")})
        assert_same_rows(rows_of_spark(store.read("t")), [row for part in want.values() for row in part])
        assert_same_rows(rows_of_spark(store.read("t", only)), want[race])
        now = set(store.published()["t"])
        assert len(before - now) <= 1 and len(now - before) <= 1
        before = now


def test_late_laps_of_a_session_without_results(spark):
    """A testing session has laps but no results; its drivers are known from other races."""
    f = feedrows.feed(
        spark, [feedrows.race(), feedrows.race(rnd=0, name="Test Days", fmt="testing")],
        [feedrows.result("AAA")],
        [feedrows.lap("AAA", 1), feedrows.lap("AAA", 2), feedrows.lap("AAA", 1, rnd=0)])
    root = fresh_work_dir(spark, "test-testing")
    late = F.col("RoundNumber") == 0
    laps = f.lap_feed.checkpoint()
    f = f.replace(lap_feed=laps)
    loads.initial_lap_store(spark, root, f.replace(lap_feed=laps.where(~late)))
    out = loads.late_lap_merge(spark, root, f, laps.where(late)).collect()
    assert [tuple(r) for r in out] == [("Test Cup", 2023, 0, 1, 0, 1)]
    assert_same_rows(_rows(spark, root, "lap_times"), rows_of_spark(Curated(f).lap_times))


def test_qualifying_results_are_stored(spark, sf0001):
    root = fresh_work_dir(spark, "test-qualifying")
    once = rows_of_spark(loads.qualifying_load(spark, sf0001, root))
    assert once and "qualifying_results" in CuratedStore(spark, root).published()
    assert_same_rows(rows_of_spark(loads.qualifying_load(spark, sf0001, root)), once)
