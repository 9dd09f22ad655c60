"""Reports and race views from a loaded store, and their refresh for all races or one."""

from __future__ import annotations

import pytest

from pitwall import jobs
from pitwall.plans import loads
from pitwall.plans.refresh import refresh_reports
from pitwall.session import fresh_work_dir
from pitwall.sources.feed import Feed
from sqlcheck import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def store(spark, sf0001, tmp_path_factory):
    return loads.store_all(spark, str(tmp_path_factory.mktemp("store")), Feed.load(spark, sf0001))


@pytest.mark.parametrize("name", ["shortest_stints", "race_stints"])
def test_store_gives_the_same_rows_without_the_feed(spark, sf0001, store, name):
    job = getattr(jobs, name)
    stored = job(spark, sf0001, store_root=store.root)
    assert_same_rows(rows_of_spark(stored), rows_of_spark(job(spark, sf0001)))
    assert not any(sf0001 in path for path in stored.inputFiles())


def test_refresh_of_one_race_leaves_the_tables_as_a_full_refresh(spark, sf0001, store):
    counts = {r.table_name: r.row_count for r in refresh_reports(store).collect()}
    assert len(counts) == 13
    want = {name: rows_of_spark(store.read(name)) for name in ("race_stints", "race_kpis")}
    assert_same_rows(want["race_stints"], rows_of_spark(jobs.race_stints(spark, sf0001)))
    race = store.read("stints").select("series", "year", "round_number").first()
    again = {r.table_name: r.row_count for r in refresh_reports(store, tuple(race)).collect()}
    assert again == counts
    for name, rows in want.items():
        assert_same_rows(rows_of_spark(store.read(name)), rows)


def test_one_race_of_the_race_report(spark, sf0001, store):
    everything = jobs.race_report(spark, sf0001, store.root)
    race = tuple(everything.select("series", "year", "round_number").first())
    one = rows_of_spark(jobs.race_report(spark, sf0001, store.root, race))
    assert_same_rows(one, [row for row in rows_of_spark(everything) if row[:3] == race])


def test_a_store_without_qualifying_results_has_reports(spark, sf0001):
    root = fresh_work_dir(spark, "test-no-qualifying")
    loaded = jobs.season_load(spark, sf0001, root).count()
    rows = jobs.race_report(spark, sf0001, root).collect()
    assert loaded and rows and all(r.grid_position is None for r in rows)
    assert jobs.quali_vs_race(spark, sf0001, store_root=root).count() == 0
