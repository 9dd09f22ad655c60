"""The curated table store: Parquet folders with an append-only publication log.

Layout below a store root::

    <root>/tables/<table>/<version>-<attempt>/...   immutable folders of table rows
    <root>/_progress/                               append-only log: folders written
    <root>/_published/                              append-only log: published table sets

A load writes every table of its version to a fresh folder, records each finished write in
``_progress`` and, once all are written, appends one publication row naming every table's
folders. Readers resolve tables through the latest publication, so they see either the
previous complete set or the new one, never a mix.

Tables with race columns are stored in groups of races: one folder for each year and bucket of
its races. Replacing races writes fresh folders for the groups they belong to and copies the other
races of these groups; all other groups stay as they are, and reading chosen races opens only
their groups' folders. The number of groups grows with the years, not with the rows.

Library code never removes a file: a stopped load leaves at most some unpublished folders, and a
restarted load with the same version finds the finished tables in ``_progress`` and writes only
the rest.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.joins import broadcast_if_small
from pitwall.schemas import RACE_KEY

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("details", T.StringType()),
])

#: Groups into which the races of a year are split.
GROUPS_A_YEAR = 8
_GROUP = "storage_group"


def _group(key: Sequence[str], folder_per_race: bool) -> Column:
    """Group of the race that the columns ``key`` (series, year, round number) name."""
    series, year, number = map(F.col, key)
    race = F.xxhash64(series, number.cast("long"))
    return F.concat_ws("-", F.lit("races"), year,
                       F.hex(race) if folder_per_race else F.pmod(race, F.lit(GROUPS_A_YEAR)))


def _groups(rows: DataFrame, group: Column | str) -> list[str]:
    return sorted(r[0] for r in rows.select(group).distinct().collect())


def _match_races(rows: DataFrame, key: Sequence[str], races: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with ``races`` (series, year, round number), in which nulls are equal."""
    races = broadcast_if_small(races.toDF("_series", "_year", "_number").distinct())
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(key, races.columns)]
    return rows.join(races, same[0] & same[1] & same[2], how)


def fingerprint(*parts: object) -> str:
    """A short stable digest of parameters and input file lists, used as a version name."""
    h = hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode())
    return h.hexdigest()[:16]


def input_fingerprint(dfs: Iterable[DataFrame], *params: object) -> str:
    """Version name from the files behind the given scans and the load parameters.

    Landed files are immutable, so the same files and parameters always give the same version.
    """
    files = sorted(f for df in dfs for f in df.inputFiles())
    return fingerprint(files, *params)


class CuratedStore:
    """Versioned curated tables below ``root`` (a shared folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._logs: dict[tuple, list] = {}
        self._written: dict[str, dict] = {}

    # logs ------------------------------------------------------------------------------------
    def _log(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _append(self, log: str, rows: list[dict]) -> None:
        seq = time.time_ns()
        blank = {"path": None, "table_name": None}
        data = [dict(blank, seq=seq, **r) for r in rows]
        (self.spark.createDataFrame(data, _LOG_SCHEMA).coalesce(1)
         .write.mode("append").json(self._log(log)))
        self._logs = {k: v for k, v in self._logs.items() if k[0] != log}

    def _read_log(self, log: str, column: str | None = None, value: str | None = None) -> list:
        """Rows of a log whose ``column`` is ``value``, or its last row.

        Only these rows reach the driver, however long the log has become.
        """
        key = log, column, value
        if key not in self._logs:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).json(self._log(log))
            except Exception as e:  # the log does not exist yet
                if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                    return []
                raise
            rows = rows.where(F.col(column) == value) if column else rows.orderBy(
                F.desc("seq")).limit(1)
            self._logs[key] = rows.collect()
        return self._logs[key]

    def written(self, version: str) -> dict[str, str]:
        """Tables already written for ``version`` (by this or an earlier, stopped run)."""
        out: dict[str, tuple[int, str]] = {}
        for r in self._read_log("_progress", "version", version):
            if r.table_name not in out or r.seq > out[r.table_name][0]:
                out[r.table_name] = (r.seq, r.path)
        return {k: v[1] for k, v in out.items()}

    def _details(self, path: str) -> dict:
        """What was noted of a written folder: schema, race columns and groups."""
        if path not in self._written:
            self._written[path] = json.loads(self._read_log("_progress", "path", path)[0].details)
        return self._written[path]

    def _entries(self) -> dict[str, dict]:
        rows = self._read_log("_published")
        return json.loads(rows[0].details) if rows else {}

    def published(self) -> dict[str, list[str]]:
        """Folders of every table of the latest publication (empty before the first)."""
        return {k: sorted(v["folders"].values()) for k, v in self._entries().items()}

    def published_version(self) -> str | None:
        rows = self._read_log("_published")
        return rows[0].version if rows else None

    def was_published(self, version: str) -> bool:
        return bool(self._read_log("_published", "version", version))

    # tables ----------------------------------------------------------------------------------
    def write(self, table: str, df: DataFrame, version: str, race_key: Sequence[str] = (),
              folder_per_race: bool = False) -> str:
        """Write the whole table to a fresh folder and record it as written for ``version``.

        ``race_key`` names the columns of series, year and round number. They put races into
        groups, each race's rows together and sorted. With ``folder_per_race`` each race is a group.
        """
        return self._write(table, df, version, race_key, folder_per_race, None)

    def _write(self, table: str, df: DataFrame, version: str, race_key: Sequence[str],
               folder_per_race: bool, replaced: list[str] | None) -> str:
        path = f"{self.root}/tables/{table}/{version}-{uuid.uuid4().hex[:8]}"
        key = list(race_key)
        if key:
            rows = df.withColumn(_GROUP, _group(key, folder_per_race)).repartition(*key)
            rows.sortWithinPartitions(_GROUP, *key).write.mode("errorifexists").partitionBy(
                _GROUP).parquet(path)
            groups = _groups(self.spark.read.schema(f"{_GROUP} string").parquet(path), _GROUP)
        else:
            df.write.mode("errorifexists").parquet(path)
            groups = [""]
        self._written[path] = {
            "schema": df.schema.jsonValue(), "race_key": key, "replaced": replaced,
            "folder_per_race": folder_per_race,
            "folders": {g: f"{path}/{_GROUP}={g}" if g else path for g in groups}}
        self._append("_progress", [{"version": version, "table_name": table, "path": path,
                                    "details": json.dumps(self._written[path])}])
        return path

    def replace_races(self, table: str, rows: DataFrame, races: DataFrame, version: str,
                      race_key: Sequence[str] = RACE_KEY) -> str:
        """Write fresh folders for the groups of ``races``, in which ``rows`` take their place.

        ``races`` has series, year and round number in this order, and ``rows`` has rows of these
        races only; a race without any ends with none. Rows whose columns differ from the
        table's are refused. A table not stored yet is written whole.
        """
        if not self.has(table):
            return self.write(table, rows, version, race_key)
        entry = self._entries()[table]
        new, old = ({f.name: f.dataType.simpleString() for f in schema}
                    for schema in (rows.schema, T.StructType.fromJson(entry["schema"])))
        if new != old:
            raise ValueError(f"rows for {table} have columns {new}; the table has {old}")
        touched = self._touched(entry, races)
        kept = _match_races(self._read(entry, touched), race_key, races, "left_anti")
        return self._write(table, kept.unionByName(rows), version, race_key,
                           entry["folder_per_race"], touched)

    def publish(self, version: str, tables: dict[str, str]) -> None:
        """Make written tables and replaced races current for readers, in one appended row."""
        current = self._entries()
        for name, path in tables.items():
            entry = dict(self._details(path))
            replaced = entry.pop("replaced")
            if replaced is not None:
                entry["folders"] = {g: f for g, f in current[name]["folders"].items()
                                    if g not in replaced} | entry["folders"]
            current[name] = entry
        self._append("_published", [{"version": version, "details": json.dumps(current)}])

    def has(self, table: str) -> bool:
        return table in self._entries()

    def read(self, table: str, races: DataFrame | None = None) -> DataFrame:
        """The published rows of a table, or those of ``races`` (series, year, round number)."""
        return self._read_races(self._entries()[table], races)

    def _read_races(self, entry: dict, races: DataFrame | None) -> DataFrame:
        if races is None:
            return self._read(entry, list(entry["folders"]))
        return _match_races(self._read(entry, self._touched(entry, races)), entry["race_key"], races,
                            "left_semi")

    def read_path(self, path: str, races: DataFrame | None = None) -> DataFrame:
        """The rows that were written to a folder, published or not; with ``races``, only theirs."""
        return self._read_races(self._details(path), races)

    def _touched(self, entry: dict, races: DataFrame) -> list[str]:
        """Stored groups that may hold ``races``; a table without groups is one."""
        if not entry["race_key"]:
            return list(entry["folders"])
        groups = _groups(races, _group(races.columns, entry["folder_per_race"]))
        return [g for g in groups if g in entry["folders"]]

    def _read(self, entry: dict, groups: Sequence[str]) -> DataFrame:
        schema = T.StructType.fromJson(entry["schema"])
        if not groups:
            return self.spark.createDataFrame([], schema)
        return self._scan(schema, [entry["folders"][g] for g in groups])

    def _scan(self, schema: T.StructType, folders: list[str]) -> DataFrame:
        """Rows of folders, with the columns in the order they were written."""
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())
