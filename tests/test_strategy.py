"""Strategy models against dense solvers and full enumeration on short races (all values made up)."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from feedrows import feed, lap, race, result
from pitwall.operators import strategy
from pitwall.plans.curated import Curated

DRIVERS = ("AAA", "BBB", "CCC", "DDD")


def _race(seed: int, n_laps: int, stops: dict[str, list[tuple[str, int]]], rnd: int = 1) -> list[dict]:
    """Laps of drivers who run the given (compound, laps) stints, with noisy times."""
    r = random.Random(seed)
    rows = []
    for k, (driver, plan) in enumerate(stops.items()):
        tyres = [(c, age) for c, n in plan for age in range(1, n + 1)][:n_laps]
        for n, (compound, age) in enumerate(tyres, 1):
            wear = {"SOFT": 0.12, "MEDIUM": 0.07, "HARD": 0.03}[compound]
            level = {"SOFT": 88.0, "MEDIUM": 88.9, "HARD": 89.6}[compound]
            rows.append(lap(driver, n, t=round(level + k * 0.3 + wear * age - 0.05 * n
                                               + r.gauss(0, 0.2), 3),
                            compound=compound, life=float(age), rnd=rnd))
    return rows


def _flagged(spark, laps):
    rounds = sorted({x["RoundNumber"] for x in laps})
    return Curated(feed(spark, [race(rnd=n) for n in rounds],
                        [result(d, rnd=n) for d in DRIVERS for n in rounds], laps)).flagged_laps


PLANS = {
    1: {"AAA": [("SOFT", 8), ("HARD", 12)], "BBB": [("MEDIUM", 11), ("SOFT", 9)],
        "CCC": [("HARD", 14), ("MEDIUM", 6)], "DDD": [("SOFT", 5), ("SOFT", 7), ("HARD", 8)]},
    # Nobody stops, so tyre age and lap number can't be told apart.
    2: {"AAA": [("HARD", 20)], "BBB": [("HARD", 20)]},
    # HARD is only seen at one age besides; its slope is open, the others are not.
    3: {"AAA": [("SOFT", 6), ("SOFT", 14)], "BBB": [("SOFT", 10), ("SOFT", 9), ("HARD", 1)]},
}


def _dense(laps: list[dict]) -> dict[str, tuple]:
    laps = [x for x in laps if x["LapNumber"] > 1]
    drivers = sorted({x["Driver"] for x in laps})
    compounds = sorted({x["Compound"] for x in laps})
    design = np.array([[x["Driver"] == d for d in drivers] + [x["Compound"] == c for c in compounds]
                       + [x["TyreLife"] * (x["Compound"] == c) for c in compounds] + [x["LapNumber"]]
                       for x in laps], float)
    found = np.linalg.lstsq(design, np.array([x["LapTime"] for x in laps]), rcond=1e-10)[0]
    rank, size = np.linalg.matrix_rank(design), design.shape[1]

    def slope(k: int):
        one = np.eye(size)[k]
        return found[k] if np.linalg.matrix_rank(np.vstack([design, one])) == rank else None

    at = len(drivers) + len(compounds)
    return {c: (sum(x["Compound"] == c for x in laps), slope(at + k), slope(size - 1))
            for k, c in enumerate(compounds)}


def test_fuel_and_wear_equal_a_dense_solver(spark):
    races = {n: _race(n, 20, plans, n) for n, plans in PLANS.items()}
    shifted = [x | {"RoundNumber": 4, "LapTime": x["LapTime"] + 7 * (x["Driver"] == "BBB")}
               for x in races[1]]
    rows = strategy.fuel_and_wear_fit(_flagged(spark, sum(races.values(), shifted))).collect()
    got = {(r.round_number, r.tire_compound): (r.laps, r.wear_slope, r.fuel_slope) for r in rows}
    expected = {(n, c): v for n, laps in races.items() for c, v in _dense(laps).items()}
    expected |= {(4, c): v for (n, c), v in expected.items() if n == 1}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        for mine, value in zip(got[key], values):
            assert mine == (value if value is None else pytest.approx(value, rel=1e-6)), key
    assert got[2, "HARD"][1:] == (None, None) and got[3, "HARD"][1] is None
    assert got[3, "SOFT"][1] is not None


def test_best_plan_equals_full_enumeration():
    r = random.Random(3)
    for _ in range(25):
        lines = [{"compound": c, "start": r.uniform(80, 84), "slope": r.uniform(-0.2, 3),
                  "oldest": r.randint(2, 7)} for c in ("HARD", "SOFT")]
        n, loss = r.randint(1, 9), r.uniform(0, 6)
        best = None
        for cuts in itertools.product([0, 1], repeat=n - 1):
            ends = [i for i, cut in enumerate(cuts, 1) if cut] + [n]
            lengths = np.diff([0, *ends]).tolist()
            for used in itertools.product(lines, repeat=len(lengths)):
                if all(length <= u["oldest"] for length, u in zip(lengths, used)):
                    time = loss * (len(ends) - 1) + sum(
                        u["start"] + u["slope"] * age for length, u in zip(lengths, used)
                        for age in range(1, length + 1))
                    best = min(time, best or time)
        [plan] = strategy._best_plan(n, lines, loss)
        assert plan["plan_time"] == pytest.approx(best)
        lengths = np.diff([0, *plan["pit_laps"], n]).tolist()
        by_name = {line["compound"]: line for line in lines}
        used = [by_name[c] for c in plan["strategy"].split("-")]
        assert sum(u["start"] + u["slope"] * age for length, u in zip(lengths, used, strict=True)
                   for age in range(1, length + 1)) + loss * (len(used) - 1) == pytest.approx(best)


def test_strategy_and_grip_on_whole_races(spark):
    laps = _race(7, 20, PLANS[1]) + [lap("AAA", n, t=None, rnd=2) for n in (1, 2)]
    flagged = _flagged(spark, laps)
    plans = {r.round_number: r for r in strategy.optimal_strategy(flagged, min_laps=15).collect()}
    assert tuple(plans[2])[3:] == (2, None, None, None)
    assert plans[1].race_laps == 20
    assert plans[1].strategy.count("-") == len(plans[1].pit_laps)

    grip = sorted(strategy.track_grip(flagged, 0.001, min_laps=15).collect(), key=lambda r: r.lap_number)
    counts, residuals = _residuals(laps)
    values = [sum(residuals[n]) / counts[n] for n in sorted(counts)]
    weights = [counts[n] for n in sorted(counts)]
    # Each value of the best falling curve is a greatest mean over ends of a least mean over starts.
    curve = [max(min(np.average(values[a:b], weights=weights[a:b]) for a in range(i + 1))
                 for b in range(i + 1, len(values) + 1)) for i in range(len(values))]
    assert [(r.lap_number, r.laps) for r in grip] == list(zip(sorted(counts), weights))
    assert [r.grip_gain for r in grip] == pytest.approx([curve[0] - c for c in curve], abs=1e-9)
    assert max(r.grip_gain for r in grip) > 0


def _residuals(laps: list[dict]) -> tuple[dict, dict]:
    rows = [(x["Driver"], int(x["LapNumber"]), x["Compound"], x["TyreLife"],
             x["LapTime"] - 0.001 * 110 * (1 - (x["LapNumber"] - 1) / 20))
            for x in laps if x["RoundNumber"] == 1 and x["LapNumber"] > 1]
    lines = {}
    for c in {r[2] for r in rows}:
        x, y = zip(*[(r[3], r[4]) for r in rows if r[2] == c])
        if len(x) >= 15:
            lines[c] = np.polyfit(x, y, 1)
    beyond = [(d, n, y - np.polyval(lines[c], x)) for d, n, c, x, y in rows if c in lines]
    own = {d: np.mean([b for e, _, b in beyond if e == d]) for d, _, _ in beyond}
    counts, found = {}, {}
    for d, n, b in beyond:
        counts[n] = counts.get(n, 0) + 1
        found.setdefault(n, []).append(b - own[d])
    return counts, found
