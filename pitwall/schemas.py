"""Declared schemas of the landed feed and of the curated star schema.

The feed tables arrive as Parquet exactly as the timing service delivers them: one row per
message, never cleaned. Their schemas are fixed here so that a scan can refuse a file whose
columns or types differ instead of silently coercing it.

The curated tables are the star schema the loaders write: four dimensions (seasons, teams,
drivers, races) and four facts (qualifying_results, race_results, lap_times, stints). Every
race-level table carries the natural race key ``(series, year|season_id, round_number)``;
``race_id`` is a derived surrogate used for storage layout only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampNTZType()
DT = T.DateType()
SECONDS = T.DecimalType(9, 3)
POINTS = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------------------------------------
# Landed feed
# ---------------------------------------------------------------------------------------------

RACE_SCHEDULE = _struct(
    ("msg_id", L), ("series", S), ("year", I), ("RoundNumber", I), ("EventName", S),
    ("OfficialEventName", S), ("Country", S), ("Location", S), ("EventFormat", S),
    ("EventDate", DT), ("SessionDate", TS), ("load_order", L), ("landed_at", TS),
)

SESSION_RESULTS = _struct(
    ("msg_id", L), ("series", S), ("year", I), ("RoundNumber", I), ("DriverNumber", S),
    ("Abbreviation", S), ("FullName", S), ("TeamName", S), ("Position", D),
    ("ClassifiedPosition", S), ("Points", D), ("Status", S), ("load_order", L), ("landed_at", TS),
)

QUALI_RESULTS = _struct(
    ("msg_id", L), ("series", S), ("year", I), ("RoundNumber", I), ("Abbreviation", S),
    ("DriverNumber", S), ("Q1", D), ("Q2", D), ("Q3", D), ("Position", D), ("GridPosition", D),
    ("load_order", L), ("landed_at", TS),
)

LAP_FEED = _struct(
    ("msg_id", L), ("series", S), ("year", I), ("RoundNumber", I), ("Driver", S),
    ("DriverNumber", S), ("Team", S), ("LapNumber", D), ("LapTime", D), ("Sector1Time", D),
    ("Sector2Time", D), ("Sector3Time", D), ("Position", D), ("Compound", S), ("TyreLife", D),
    ("FreshTyre", B), ("PitInTime", D), ("PitOutTime", D), ("TrackStatus", S),
    ("IsAccurate", B), ("Deleted", B), ("DeletedReason", S), ("LapStartDate", TS),
    ("load_order", L), ("landed_at", TS),
)

CIRCUIT_INFO = _struct(
    ("circuit_name", S), ("country", S), ("length_km", D), ("corners", I), ("direction", S),
)

DRIVER_LOOKUP = _struct(
    ("driver_id", S), ("driver_name", S), ("nationality", S), ("date_of_birth", S),
)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "race_schedule": RACE_SCHEDULE,
    "session_results": SESSION_RESULTS,
    "quali_results": QUALI_RESULTS,
    "lap_feed": LAP_FEED,
    "circuit_info": CIRCUIT_INFO,
    "driver_lookup": DRIVER_LOOKUP,
}

#: Natural key of a race in the feed and in the curated tables.
FEED_RACE_KEY = ["series", "year", "RoundNumber"]
RACE_KEY = ["series", "year", "round_number"]


# ---------------------------------------------------------------------------------------------
# Curated star schema
# ---------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class TableSpec:
    """Columns, key and integrity rules of one curated table."""

    name: str
    schema: T.StructType
    key: list[str]
    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    #: column -> (referenced table, referenced column)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    #: partition columns used when the table is stored
    partition_by: list[str] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


SEASONS = TableSpec(
    "seasons",
    _struct(("season_id", I), ("year", I), ("champion_driver_id", S)),
    key=["season_id"],
    not_null=["season_id", "year"],
    max_length={"champion_driver_id": 3},
)

TEAMS = TableSpec(
    "teams",
    _struct(("team_id", S), ("team_name", S), ("engine_manufacturer", S), ("country", S)),
    key=["team_id"],
    not_null=["team_id", "team_name"],
    max_length={"team_id": 10, "team_name": 100, "engine_manufacturer": 50, "country": 50},
)

DRIVERS = TableSpec(
    "drivers",
    _struct(("driver_id", S), ("driver_name", S), ("nationality", S), ("date_of_birth", DT),
            ("team_id", S), ("driver_number", I)),
    key=["driver_id"],
    not_null=["driver_id", "driver_name"],
    max_length={"driver_id": 3, "driver_name": 100, "nationality": 50, "team_id": 10},
    references={"team_id": ("teams", "team_id")},
)

RACES = TableSpec(
    "races",
    _struct(("series", S), ("season_id", I), ("round_number", I), ("race_name", S),
            ("circuit_name", S), ("country", S), ("race_date", DT), ("qualifying_date", DT)),
    key=["series", "season_id", "round_number"],
    not_null=["series", "season_id", "round_number", "race_name"],
    max_length={"race_name": 100, "circuit_name": 100, "country": 50},
)

QUALIFYING_RESULTS = TableSpec(
    "qualifying_results",
    _struct(("series", S), ("year", I), ("round_number", I), ("driver_id", S),
            ("q1_time", SECONDS), ("q2_time", SECONDS), ("q3_time", SECONDS),
            ("grid_position", I)),
    key=RACE_KEY + ["driver_id"],
    max_length={"driver_id": 3},
    references={"driver_id": ("drivers", "driver_id")},
)

RACE_RESULTS = TableSpec(
    "race_results",
    _struct(("series", S), ("year", I), ("round_number", I), ("driver_id", S),
            ("final_position", I), ("points", POINTS), ("status", S)),
    key=RACE_KEY + ["driver_id"],
    max_length={"driver_id": 3, "status": 50},
    references={"driver_id": ("drivers", "driver_id")},
)

LAP_TIMES = TableSpec(
    "lap_times",
    _struct(("series", S), ("year", I), ("round_number", I), ("driver_id", S),
            ("lap_number", I), ("lap_time", SECONDS), ("sector1_time", SECONDS),
            ("sector2_time", SECONDS), ("sector3_time", SECONDS), ("position", I),
            ("tire_compound", S), ("tire_life", I)),
    key=RACE_KEY + ["driver_id", "lap_number"],
    not_null=["lap_number"],
    max_length={"driver_id": 3, "tire_compound": 12},
    references={"driver_id": ("drivers", "driver_id")},
    partition_by=RACE_KEY,
)

SIMPLE_LAP_TIMES = TableSpec(
    "lap_times",
    _struct(("series", S), ("year", I), ("round_number", I), ("driver_id", S),
            ("lap_number", I), ("lap_time", SECONDS), ("position", I),
            ("tire_compound", S), ("tire_life", I)),
    key=RACE_KEY + ["driver_id", "lap_number"],
    not_null=["lap_number"],
    max_length={"driver_id": 3, "tire_compound": 12},
    references={"driver_id": ("drivers", "driver_id")},
    partition_by=RACE_KEY,
)

STINTS = TableSpec(
    "stints",
    _struct(("series", S), ("year", I), ("round_number", I), ("driver_id", S),
            ("stint_number", I), ("start_lap", I), ("end_lap", I), ("tire_compound", S),
            ("stint_length", I), ("avg_lap_time", D)),
    key=RACE_KEY + ["driver_id", "stint_number"],
    not_null=["stint_number", "start_lap", "end_lap"],
    max_length={"driver_id": 3, "tire_compound": 12},
    references={"driver_id": ("drivers", "driver_id")},
    partition_by=RACE_KEY,
)

QUARANTINE = TableSpec(
    "rejected_laps",
    T.StructType([
        T.StructField("msg_id", L, True), T.StructField("series", S, True),
        T.StructField("year", I, True), T.StructField("round_number", I, True),
        T.StructField("driver", S, True), T.StructField("lap_number", D, True),
        T.StructField("reasons", T.ArrayType(S, True), True),
    ]),
    key=["msg_id"],
)

#: The eight curated tables in load order (dimensions before facts).
CURATED: dict[str, TableSpec] = {
    t.name: t
    for t in (SEASONS, TEAMS, DRIVERS, RACES, QUALIFYING_RESULTS, RACE_RESULTS, LAP_TIMES, STINTS)
}
