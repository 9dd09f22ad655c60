"""Stint segmentation against a brute-force segmentation of random lap sequences."""

from __future__ import annotations

import decimal

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from pitwall.operators.stints import segment_stints
from pitwall.schemas import LAP_TIMES

COMPOUNDS = st.sampled_from(["SOFT", "MEDIUM", "HARD", " soft", None])
DRIVER = st.lists(st.tuples(st.integers(1, 60), COMPOUNDS,
                            st.one_of(st.none(), st.integers(60000, 120000))),
                  min_size=0, max_size=25, unique_by=lambda t: t[0])


def brute_force(laps):
    out = []
    for drv in sorted({d for d, *_ in laps}):
        rows = sorted((n, c, t) for d, n, c, t in laps if d == drv)
        runs = []
        for n, c, t in rows:
            if runs and runs[-1]["c"] == c:
                runs[-1]["laps"].append((n, t))
            else:
                runs.append({"c": c, "laps": [(n, t)]})
        for i, r in enumerate(runs, start=1):
            times = [t for _, t in r["laps"] if t is not None]
            out.append((drv, i, r["laps"][0][0], r["laps"][-1][0], r["c"], len(r["laps"]),
                        sum(times) / len(times) / 1000 if times else None))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=DRIVER, b=DRIVER, seed=st.randoms())
def test_stints_match_brute_force(spark, a, b, seed):
    laps = [("AAA", n, c, t) for n, c, t in a] + [("BBB", n, c, t) for n, c, t in b]
    seed.shuffle(laps)
    rows = [("Cup", 2023, 1, d, n, None if t is None else decimal.Decimal(t) / 1000, None, None,
             None, 1, c, 1) for d, n, c, t in laps]
    df = spark.createDataFrame(rows, LAP_TIMES.schema).repartition(3)
    got = sorted((r.driver_id, r.stint_number, r.start_lap, r.end_lap, r.tire_compound,
                  r.stint_length, r.avg_lap_time) for r in segment_stints(df).collect())
    want = brute_force(laps)
    assert [g[:6] for g in got] == [w[:6] for w in want]
    for g, w in zip(got, want):
        assert (g[6] is None) == (w[6] is None)
        if g[6] is not None:
            assert abs(g[6] - w[6]) < 1e-9
