"""Continuous lap ingestion: final tables equal the batch result, across a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F

import feedrows
from pitwall.session import fresh_work_dir
from pitwall.streaming import live


def _land(spark, laps, folder, day_filter):
    (laps.where(day_filter).withColumn("landed_day", F.to_date("landed_at"))
     .write.mode("append").partitionBy("landed_day").parquet(folder))


def test_late_and_corrected_laps_repair_stints(spark):
    """Made-up laps: a gap is filled, a stint split and joined again, and a driver left alone."""
    f = feedrows.feed(spark, [feedrows.race()], [feedrows.result("AAA"), feedrows.result("BBB")])
    merge = live.LapBatchMerger(fresh_work_dir(spark, "test-stints"), f.race_schedule,
                                f.session_results, track_compound_pace=False, track_stints=True)
    assert live.read_live_stints(spark, merge.store_root).count() == 0
    batches = [
        ([("AAA", 1, "SOFT"), ("AAA", 4, "SOFT"), ("BBB", 1, "HARD")], [(1, 1, 4, "SOFT", 2)]),
        ([("AAA", 2, "SOFT"), ("AAA", 3, "HARD")],
         [(1, 1, 2, "SOFT", 2), (2, 3, 3, "HARD", 1), (3, 4, 4, "SOFT", 1)]),
        ([("AAA", 3, "SOFT")], [(1, 1, 4, "SOFT", 4)]),
    ]
    for epoch, (laps, want) in enumerate(batches):
        rows = [feedrows.lap(d, n, Compound=c, load_order=10 * epoch + i)
                for i, (d, n, c) in enumerate(laps)]
        batch = feedrows.feed(spark, [], [], rows).lap_feed
        for _ in range(2 if epoch == 1 else 1):  # a batch repeated after a restart changes nothing
            merge(batch, epoch)
        stints = live.read_live_stints(spark, merge.store_root).orderBy("driver_id", "stint_number")
        got = [tuple(r) for r in stints.select("driver_id", "stint_number", "start_lap", "end_lap",
                                               "tire_compound", "stint_length").collect()]
        assert got == [("AAA", *w) for w in want] + [("BBB", 1, 1, 1, "HARD", 1)]
