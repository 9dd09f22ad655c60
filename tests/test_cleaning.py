"""Scalar cleaning rules and lap acceptance."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from feedrows import feed, lap, race, result
from pitwall.functions import scalars as X
from pitwall.operators import laps as lap_ops
from pitwall.plans.curated import Curated


def _apply(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_compound(spark):
    raw = [None, "", " ", " soft", "Medium ", "soft\t", " MEDIUM\n", "inter", "full wet",
           "medium-hard", "c3 soft", "nan", "SUPERSOFT", "TEST_UNKNOWN", "HARD", "Intermediate"]
    assert _apply(spark, X.normalize_compound, raw) == [
        None, None, "", "SOFT", "MEDIUM", "SOFT", "MEDIUM", "INTERMEDIATE", "WET", "MEDIUM",
        "SOFT", "NAN", "SOFT", "TEST_UNKNO", "HARD", "INTERMEDIATE"]


def test_normalize_is_idempotent_and_ignores_case_and_space(spark):
    raw = [" soft", "Medium ", "inter", "full wet", "TEST_UNKNOWN", "nan", "c3 soft"]
    once = _apply(spark, X.normalize_compound, raw)
    assert _apply(spark, X.normalize_compound, once) == once
    assert _apply(spark, X.normalize_compound, [f"  {r.upper()}\t" for r in raw]) == once


def test_team_key(spark):
    assert _apply(spark, X.team_key, ["Blackwater Racing", "Blackwater Motorsport", "", None,
                                      "corvid works racing"]) == [
        "BLACKWATER", "BLACKWATER", None, None, "CORVID_WOR"]


def test_seconds_whole_numbers_and_text_numbers(spark):
    assert _apply(spark, X.seconds, [91.2345, 0.0, float("nan"), None], "double") == [
        decimal.Decimal("91.235"), None, None, None]
    assert _apply(spark, X.whole_number, [3.0, 0.0, float("nan"), None], "double") == [3, None, None, None]
    assert _apply(spark, lambda c: X.whole_number(c, zero_is_null=False), [0.0], "double") == [0]
    assert _apply(spark, X.number_text, ["7", "7.0", " 7 ", "", None, "x", "nan"]) == [7, 7, 7, 0, 0, 0, 0]


def test_iso_date(spark):
    assert _apply(spark, X.iso_date, ["1996-04-12", "30/11/1990", "2001-02-30", None]) == [
        dt.date(1996, 4, 12), None, None, None]


def test_lap_rules_and_supersession(spark):
    f = feed(spark, [race()], [result("AAA")], [
        lap("AAA", 1, 90.0), lap("AAA", 1, 89.0),  # correction: the later message wins
        lap("AAA", None), lap("AAA", 2.5), lap("AAA", 0), lap("AAA", float("nan")),
        lap("ZZZ", 3), lap("AAA", 4, rnd=9), lap("ZZZ", 5, rnd=9)])
    c = Curated(f)
    laps = [(r.lap_number, float(r.lap_time)) for r in c.lap_times.collect()]
    assert laps == [(1, 89.0)]
    rejects = sorted(tuple(r.reasons) for r in c.rejected_laps.collect())
    assert rejects == sorted([("no_lap_number",)] * 4 + [("unknown_driver",), ("unknown_race",),
                                                          ("unknown_race", "unknown_driver")])


def test_every_message_is_accepted_or_quarantined_once(spark, odd):
    from pitwall.sources.feed import Feed
    f = Feed.load(spark, odd)
    checked = lap_ops.checked_laps(f.lap_feed, f.race_schedule, f.session_results)
    acc = lap_ops.accepted_laps(f.lap_feed, f.race_schedule, f.session_results, checked)
    rej = lap_ops.quarantine_laps(f.lap_feed, f.race_schedule, f.session_results, checked)
    ids = f.lap_feed.select("msg_id").distinct()
    a, r = acc.select("msg_id").distinct(), rej.select("msg_id")
    assert a.join(r, "msg_id").count() == 0
    assert a.count() + r.count() == ids.count()
    assert rej.count() == rej.select("msg_id").distinct().count()
