"""Season percentiles from stored race summaries against the sorted paces."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans.curated import Curated
from pitwall.session import fresh_work_dir
from pitwall.sources.feed import Feed


def _ranks_hold(laps, rows):
    """Whether at most a hundredth of the laps lies on the wrong side of each percentile."""
    groups: dict[tuple, list[float]] = {}
    for r in laps:
        groups.setdefault((r.series, r.year, r.tire_compound), []).append(r.pace)
    assert {(r.series, r.year, r.tire_compound): r.laps for r in rows} == {
        k: len(v) for k, v in groups.items()}
    for r in rows:
        paces = groups[r.series, r.year, r.tire_compound]
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(p <= value for p in paces) >= (share - 0.01) * len(paces)
            assert sum(p < value for p in paces) <= (share + 0.01) * len(paces)


def test_percentiles_hold_after_races_are_replaced(spark, sf001):
    key = ["series", "year", "round_number"]
    laps = Curated(Feed.load(spark, sf001)).flagged_laps.where(
        "not neutralised and lap_time is not null and tire_compound is not null").select(
        *key, "tire_compound", "lap_time").toPandas()
    laps["pace"] = laps.lap_time.astype(float) / laps.groupby(key).lap_time.transform("min").astype(float)
    laps = list(laps.itertuples())
    root = fresh_work_dir(spark, "test-pace")
    _ranks_hold(laps, jobs.pace_percentiles(spark, sf001, root).collect())

    # One race's laps are landed again without those on SOFT; the other races are not read.
    race = next(r for r in laps if r.tire_compound == "SOFT")
    same = [F.col(c) == v for c, v in (("series", race.series), ("year", race.year),
                                       ("RoundNumber", race.round_number))]
    feed, landed = Feed.load(spark, sf001), fresh_work_dir(spark, "test-pace-feed")
    for name in ("race_schedule", "session_results", "lap_feed"):
        rows = feed.table(name).where(same[0] & same[1] & same[2])
        if name == "lap_feed":
            rows = rows.where("Compound is distinct from 'SOFT'")
        rows.write.parquet(os.path.join(landed, f"{name}.parquet"))
    one = spark.createDataFrame([(race.series, race.year, race.round_number)],
                                "series string, year int, round_number int")
    kept = [r for r in laps if (r.series, r.year, r.round_number) != (
        race.series, race.year, race.round_number)]
    rows = jobs.pace_percentiles(spark, landed, root, one).collect()
    again = [r for r in laps if r not in kept and r.tire_compound != "SOFT"]
    fastest = min(r.lap_time for r in again)
    again = [r._replace(pace=float(r.lap_time) / float(fastest)) for r in again]
    _ranks_hold(kept + again, rows)
