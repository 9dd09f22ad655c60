"""Integrity report over the curated tables: key, not-null, length and reference rules.

Row-level rules of a table are evaluated in one pass: each row yields an array of the rules it
breaks, which is exploded. Reference rules are anti-lookups against the dimension keys, which
are broadcast behind a size check. Key rules are a grouped count. Every violation appears once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import broadcast_if_small

#: Length limits checked wherever a table has the column.
LENGTH_RULES = {"driver_id": 3, "team_id": 10, "team_name": 100, "driver_name": 100,
                "race_name": 100, "circuit_name": 100, "status": 50, "nationality": 50,
                "tire_compound": 12}

#: Columns that must not be NULL, per table.
NOT_NULL_RULES = {"races": ["race_name"], "teams": ["team_name"], "drivers": ["driver_name"],
                  "lap_times": ["lap_number"],
                  "stints": ["stint_number", "start_lap", "end_lap"]}

KEYS = {
    "races": ["series", "season_id", "round_number"],
    "teams": ["team_id"],
    "drivers": ["driver_id"],
    "race_results": ["series", "year", "round_number", "driver_id"],
    "lap_times": ["series", "year", "round_number", "driver_id", "lap_number"],
    "stints": ["series", "year", "round_number", "driver_id", "stint_number"],
}

RACE_COLS = ["series", "year", "round_number"]

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]


def _row_key(cols: list[str]):
    return F.array_join(F.array(*[F.col(c).cast("string") for c in cols]), "|", "")


def _row_rules(name: str, df: DataFrame, driver_keys: DataFrame, team_keys: DataFrame,
               race_keys: DataFrame) -> DataFrame:
    checks = []
    for c in NOT_NULL_RULES.get(name, []):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                         F.lit(c).alias("column_name"))))
    for c, limit in LENGTH_RULES.items():
        if c in df.columns:
            checks.append(F.when(F.length(c) > limit, F.struct(F.lit("length").alias("rule"),
                                                              F.lit(c).alias("column_name"))))
    j = df
    if name in ("race_results", "lap_times", "stints"):
        j = j.join(driver_keys, "driver_id", "left").join(race_keys, RACE_COLS, "left")
        checks.append(F.when(F.col("driver_id").isNotNull() & F.col("_drv").isNull(),
                             F.struct(F.lit("reference").alias("rule"),
                                      F.lit("driver_id").alias("column_name"))))
        checks.append(F.when(F.col("_race").isNull(),
                             F.struct(F.lit("reference").alias("rule"),
                                      F.lit("series|year|round_number").alias("column_name"))))
    if name == "drivers":
        j = j.join(team_keys, "team_id", "left")
        checks.append(F.when(F.col("team_id").isNotNull() & F.col("_team").isNull(),
                             F.struct(F.lit("reference").alias("rule"),
                                      F.lit("team_id").alias("column_name"))))
    if not checks:
        return None
    v = j.select(_row_key(KEYS[name]).alias("row_key"),
                 F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return v.select(F.lit(name).alias("table_name"), "v.rule", "v.column_name", "row_key")


def _key_rule(name: str, df: DataFrame) -> DataFrame:
    key = KEYS[name]
    dup = df.groupBy(*key).count().where(F.col("count") > 1)
    return dup.select(F.lit(name).alias("table_name"), F.lit("key").alias("rule"),
                      F.lit(",".join(key)).alias("column_name"), _row_key(key).alias("row_key"))


def constraint_violations(races: DataFrame, teams: DataFrame, drivers: DataFrame,
                          race_results: DataFrame, lap_times: DataFrame,
                          stints: DataFrame) -> DataFrame:
    """One row per violating row and rule across the six checked curated tables."""
    driver_keys = broadcast_if_small(drivers.select("driver_id").distinct()
                                     .withColumn("_drv", F.lit(True)))
    team_keys = broadcast_if_small(teams.select("team_id").distinct()
                                   .withColumn("_team", F.lit(True)))
    race_keys = broadcast_if_small(
        races.select("series", F.col("season_id").alias("year"), "round_number").distinct()
        .withColumn("_race", F.lit(True)))
    tables = {"races": races, "teams": teams, "drivers": drivers, "race_results": race_results,
              "lap_times": lap_times, "stints": stints}
    parts = []
    for name, df in tables.items():
        parts.append(_key_rule(name, df))
        rows = _row_rules(name, df, driver_keys, team_keys, race_keys)
        if rows is not None:
            parts.append(rows)
    return reduce(DataFrame.unionByName, parts).distinct()
