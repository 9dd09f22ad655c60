"""Tyre wear, fuel effect, best strategy and track grip of a race from its own laps.

Laps are summed up by Spark first: per tyre age, compound and driver, or lap number. What is left of a
race is a few dozen numbers in one row, so the solvers (least squares, dynamic programming over laps, and
monotone regression) handle many races of an Arrow batch in a task, and races spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.functions import scalars as X
from pitwall.operators.models import fuel_corrected_laps
from pitwall.operators.neutralised import on_track
from pitwall.schemas import RACE_KEY

RACE = "series string, year int, round_number int, "


def _racing() -> Column:
    """Whether a flagged lap shows its tyre's pace: timed, of known tyre, on track and not lap 1."""
    known = [F.col(c).isNotNull() for c in ("lap_time", "tire_life", "tire_compound")]
    return known[0] & known[1] & known[2] & on_track() & (F.col("lap_number") > 1)


def _solve(races: DataFrame, step: Callable[..., list[dict]], schema: str) -> DataFrame:
    """Rows that ``step`` makes of each race's columns other than its key."""
    given = [c for c in races.columns if c not in RACE_KEY]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema(made)
        for batch in batches:
            rows = [dict(zip(RACE_KEY, race[:3])) | row
                    for race in zip(*(batch[c].to_pylist() for c in (*RACE_KEY, *given)))
                    for row in step(*race[3:])]
            yield pa.RecordBatch.from_pylist(rows, arrow)

    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(),
             "array<int>": pa.list_(pa.int32())}
    made = [(name, kinds[kind]) for name, kind in map(str.split, (RACE + schema).split(", "))]
    return races.mapInArrow(run, RACE + schema)


# ---- fuel and wear --------------------------------------------------------------------------

def _fit(groups: list[dict]) -> list[dict]:
    """Wear slope of each compound and the fuel slope, from sums per driver and compound.

    Lap time is a level per driver and per compound, plus a slope of tyre age per compound and one of
    the lap number. Taking each driver's means away removes their levels, which leaves two columns a
    compound and one for the lap number.
    """
    compounds = sorted({g["compound"] for g in groups})
    c, size = len(compounds), 2 * len(compounds) + 1
    squares, target = np.zeros((size, size)), np.zeros(size)
    drivers: dict[str, np.ndarray] = {}
    for g in sorted(groups, key=lambda g: (g["driver"], g["compound"])):
        k = compounds.index(g["compound"])
        at = [k, c + k, 2 * c]
        squares[np.ix_(at, at)] += [[g["n"], g["age"], g["lap"]],
                                    [g["age"], g["age_age"], g["age_lap"]],
                                    [g["lap"], g["age_lap"], g["lap_lap"]]]
        target[at] += g["ms"], g["age_ms"], g["lap_ms"]
        own = drivers.setdefault(g["driver"], np.zeros(size + 2))
        own[at] += g["n"], g["age"], g["lap"]
        own[-2:] += g["n"], g["ms"]
    for own in drivers.values():
        squares -= np.outer(own[:size], own[:size]) / own[-2]
        target -= own[:size] * own[-1] / own[-2]
    # In units of each column's spread; a column without any is left open.
    spread = np.sqrt(np.maximum(squares.diagonal(), 0))
    spread[spread < 1e-6] = np.inf
    values, vectors = np.linalg.eigh(squares / np.outer(spread, spread))
    free, fixed = vectors[:, values < 1e-9], vectors[:, values >= 1e-9]
    found = fixed @ (fixed.T @ (target / spread) / values[values >= 1e-9])
    known = np.linalg.norm(free, axis=1) < 1e-5
    slope = [float(s) if k else None for s, k in zip(found / spread / 1000, known)]
    return [{"tire_compound": name, "laps": sum(g["n"] for g in groups if g["compound"] == name),
             "wear_slope": slope[c + k], "fuel_slope": slope[-1]}
            for k, name in enumerate(compounds)]


def fuel_and_wear_fit(flagged: DataFrame) -> DataFrame:
    """Seconds a lap of tyre age costs on each compound, and a lap of the race by burnt fuel.

    One least-squares fit per race. A slope that its laps leave open is NULL.
    """
    age, lap = F.col("tire_life").cast("long"), F.col("lap_number").cast("long")
    ms = X.lap_ms("lap_time")
    sums = {"n": F.lit(1), "age": age, "lap": lap, "ms": ms, "age_age": age * age,
            "age_lap": age * lap, "lap_lap": lap * lap, "age_ms": age * ms, "lap_ms": lap * ms}
    groups = flagged.where(_racing()).groupBy(
        *RACE_KEY, F.col("driver_id").alias("driver"), F.col("tire_compound").alias("compound")).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()])
    races = groups.groupBy(*RACE_KEY).agg(
        F.collect_list(F.struct("driver", "compound", *sums)).alias("groups"))
    return _solve(races, _fit, "tire_compound string, laps long, wear_slope double, fuel_slope double")


# ---- best strategy --------------------------------------------------------------------------

def _corrected(flagged: DataFrame, sec_per_kg: float, start_kg: float) -> DataFrame:
    """Laps with fuel-corrected times, and whether each shows its tyre's pace."""
    laps = flagged.withColumn("racing", _racing())
    return fuel_corrected_laps(laps, sec_per_kg, start_kg,
                               keep=("race_laps", "tire_compound", "tire_life", "racing"))


def _tyre_line(min_laps: int, over: WindowSpec | None = None) -> Column:
    """The compound's line as a struct, or NULL if too few laps or tyre ages show it.

    An aggregate of the compound's laps, or with ``over`` a value on each of them.
    """
    def of_compound(aggregate: Column) -> Column:
        return aggregate.over(over) if over else aggregate

    age = F.when(F.col("racing"), F.col("tire_life"))
    y, x = F.when(F.col("racing"), F.col("corrected_lap_time")), age.cast("double")
    oldest = of_compound(F.max(age))
    line = F.struct(
        F.col("tire_compound").alias("compound"), of_compound(F.regr_slope(y, x)).alias("slope"),
        of_compound(F.regr_intercept(y, x)).alias("start"), oldest.alias("oldest"))
    return F.when((of_compound(F.count(age)) >= min_laps) & (of_compound(F.min(age)) < oldest), line)


def _best_plan(race_laps: int, lines: list[dict], pit_loss: float) -> list[dict]:
    """The fastest split of a race into stints: the best way to each lap extends one to an earlier."""
    none = {"race_laps": race_laps, "strategy": None, "pit_laps": None, "plan_time": None}
    if not lines:
        return [none]
    lines = sorted(lines, key=lambda line: line["compound"])
    longest = min(max(line["oldest"] for line in lines), race_laps)
    n = np.arange(1, longest + 1)
    stint = np.stack([np.where(n <= line["oldest"], n * line["start"] + line["slope"] * n * (n + 1) / 2,
                               np.inf) for line in lines]) + pit_loss
    # The first stint has no stop before it. ``choice`` is the last stint's compound and length.
    best, choice = np.full(race_laps + 1, -pit_loss), np.zeros((race_laps + 1, 2), np.int64)
    for lap in range(1, race_laps + 1):
        m = min(lap, longest)
        total = stint[:, :m] + best[lap - m:lap][::-1]
        k = int(total.argmin())
        best[lap], choice[lap] = total.flat[k], (k // m, k % m + 1)
    plan, lap = [], race_laps
    while lap:
        plan.append((lines[choice[lap][0]]["compound"], lap))
        lap -= int(choice[lap][1])
    plan.reverse()
    return [none | {"strategy": "-".join(c for c, _ in plan), "pit_laps": [at for _, at in plan[:-1]],
                    "plan_time": float(best[race_laps])}]


def optimal_strategy(flagged: DataFrame, sec_per_kg: float = 0.03, start_kg: float = 110.0,
                     pit_loss: float = 22.0, min_laps: int = 20) -> DataFrame:
    """Each race's fastest tyre strategy with its pit laps, by the wear that its own laps show.

    A compound can be used if at least ``min_laps`` laps show a line of fuel-corrected lap time over
    tyre age, and no longer than its oldest tyre among them. Races without one keep their row.
    """
    compounds = _corrected(flagged, sec_per_kg, start_kg).groupBy(*RACE_KEY, "tire_compound").agg(
        F.max("race_laps").alias("race_laps"), _tyre_line(min_laps).alias("line"))
    races = compounds.groupBy(*RACE_KEY).agg(F.max("race_laps").alias("race_laps"),
                                             F.collect_list("line").alias("lines"))
    return _solve(races, lambda laps, lines: _best_plan(laps, lines, pit_loss),
                  "race_laps int, strategy string, pit_laps array<int>, plan_time double")


# ---- track grip -----------------------------------------------------------------------------

def falling_fit(values: list[float], weights: list[int]) -> list[float]:
    """The never rising sequence with the least weighted squared distance from ``values``.

    Neighbours that rise are pooled into their mean until none is left.
    """
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] < pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools[-1]
            pools[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return [value for value, _, n in pools for _ in range(n)]


def _grip(laps: list[dict]) -> list[dict]:
    laps = sorted(laps, key=lambda lap: lap["lap_number"])
    curve = falling_fit([lap["residual"] for lap in laps], [lap["laps"] for lap in laps])
    return [{"lap_number": lap["lap_number"], "laps": lap["laps"], "grip_gain": curve[0] - value}
            for lap, value in zip(laps, curve)]


def track_grip(flagged: DataFrame, sec_per_kg: float = 0.03, start_kg: float = 110.0,
               min_laps: int = 20) -> DataFrame:
    """Seconds a lap that each race's track had gained by every lap, apart from fuel, tyre and driver.

    What a lap time has beyond its compound's line is compared with the driver's mean of it. A curve
    that never rises is fitted to the rest over lap numbers.
    """
    tyre = Window.partitionBy(*RACE_KEY, "tire_compound")
    laps = _corrected(flagged, sec_per_kg, start_kg).withColumn(
        "line", _tyre_line(min_laps, tyre))
    beyond = (F.col("corrected_lap_time") - F.col("line.start")
              - F.col("line.slope") * F.col("tire_life"))
    laps = laps.where(F.col("racing") & F.col("line").isNotNull()).withColumn("beyond", beyond)
    own = F.avg("beyond").over(Window.partitionBy(*RACE_KEY, "driver_id"))
    numbers = laps.withColumn("residual", F.col("beyond") - own).groupBy(*RACE_KEY, "lap_number").agg(
        F.count(F.lit(1)).alias("laps"), F.avg("residual").alias("residual"))
    races = numbers.groupBy(*RACE_KEY).agg(
        F.collect_list(F.struct("lap_number", "laps", "residual")).alias("numbers"))
    return _solve(races, _grip, "lap_number int, laps long, grip_gain double")
