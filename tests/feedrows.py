"""Small feed tables built in tests from a few hand-written rows (all values are made up)."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from pitwall.schemas import FEED_SCHEMAS
from pitwall.sources.feed import Feed

_ids = itertools.count(1)
T0 = dt.datetime(2023, 5, 1, 12, 0)


def rows(spark: SparkSession, table: str, items: list[dict]) -> DataFrame:
    schema = FEED_SCHEMAS[table]
    out = []
    for i, r in enumerate(items):
        full = {f.name: None for f in schema.fields}
        if "msg_id" in full:
            full["msg_id"] = next(_ids)
            full["load_order"] = i + 1
            full["landed_at"] = T0 + dt.timedelta(minutes=i)
        full.update(r)
        out.append(tuple(full[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def race(series="Test Cup", year=2023, rnd=1, name="Test Grand Prix", fmt="conventional",
         location="Test Ring", **kw) -> dict:
    d = {"series": series, "year": year, "RoundNumber": rnd, "EventName": name,
         "EventFormat": fmt, "Location": location, "EventDate": dt.date(year, 5, 1),
         "SessionDate": dt.datetime(year, 5, 1, 15, 0)}
    d.update(kw)
    return d


def result(code, name=None, team="Alpha Team", series="Test Cup", year=2023, rnd=1, **kw) -> dict:
    d = {"series": series, "year": year, "RoundNumber": rnd, "Abbreviation": code,
         "FullName": name or f"Driver {code}", "TeamName": team, "DriverNumber": "1",
         "Position": 1.0, "Points": 10.0, "Status": "Finished"}
    d.update(kw)
    return d


def lap(code, n, t=90.0, compound="SOFT", pos=1.0, life=1.0, series="Test Cup", year=2023,
        rnd=1, **kw) -> dict:
    d = {"series": series, "year": year, "RoundNumber": rnd, "Driver": code,
         "LapNumber": None if n is None else float(n), "LapTime": t, "Sector1Time": 30.0,
         "Sector2Time": 30.0, "Sector3Time": 30.0, "Position": pos, "Compound": compound,
         "TyreLife": life}
    d.update(kw)
    return d


def feed(spark: SparkSession, schedule=(), results=(), laps=(), quali=(), circuits=(),
         lookup=()) -> Feed:
    return Feed(spark, None, False, {
        "race_schedule": rows(spark, "race_schedule", list(schedule)),
        "session_results": rows(spark, "session_results", list(results)),
        "lap_feed": rows(spark, "lap_feed", list(laps)),
        "quali_results": rows(spark, "quali_results", list(quali)),
        "circuit_info": spark.createDataFrame(list(circuits), FEED_SCHEMAS["circuit_info"]),
        "driver_lookup": spark.createDataFrame(list(lookup), FEED_SCHEMAS["driver_lookup"]),
    })
