"""Feed scans: declared schemas, refusal of differing files, other landing formats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows, rows_of_spark
from pitwall.session import fresh_work_dir
from pitwall.sources.feed import Feed, FeedSchemaError


def test_a_file_with_other_types_is_refused(spark, sf0001):
    bad = fresh_work_dir(spark, "test-bad-feed")
    laps = Feed.load(spark, sf0001).lap_feed
    laps.withColumn("LapNumber", F.col("LapNumber").cast("string")).write.parquet(
        os.path.join(bad, "lap_feed.parquet"))
    with pytest.raises(FeedSchemaError):
        Feed.load(spark, bad).lap_feed


def test_one_odd_file_among_many_is_refused(spark, sf0001):
    bad = fresh_work_dir(spark, "test-bad-feed-many")
    path = os.path.join(bad, "lap_feed.parquet")
    laps = Feed.load(spark, sf0001).lap_feed
    laps.repartition(4).write.parquet(path)
    laps.limit(5).drop("Team").write.mode("append").parquet(path)
    with pytest.raises(FeedSchemaError):
        Feed.load(spark, bad).lap_feed


def test_json_landing_reads_like_parquet(spark, sf0001):
    landing = fresh_work_dir(spark, "test-json-feed")
    feed = Feed.load(spark, sf0001)
    for name in ("race_schedule", "lap_feed"):
        (feed.table(name).write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
         .json(os.path.join(landing, f"{name}.json")))
    js = Feed.load(spark, landing, fmt="json")
    from pitwall.operators import dimensions as dim
    assert_same_rows(rows_of_spark(dim.session_scan(js.lap_feed, js.race_schedule)),
                     rows_of_spark(dim.session_scan(feed.lap_feed, feed.race_schedule)))
