"""Scans of the landed timing feed.

The feed lands as Parquet, one folder or file per table. Each scan reads with the declared
schema (no inference) after checking that the files agree with it: a file with other columns or
other types is refused with :class:`FeedSchemaError` rather than coerced into NULLs.
"""

from __future__ import annotations

import os
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.schemas import FEED_SCHEMAS


class FeedSchemaError(ValueError):
    """A landed file whose columns or types differ from the declared feed schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(feed_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of a feed table under a landing folder (``<dir>/<table>.<fmt>``)."""
    return os.path.join(feed_dir, f"{table}.{fmt}")


def _footer_columns(batches):
    """Column names in the footer of each Parquet file path (runs inside tasks)."""
    import pandas as pd
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for pdf in batches:
        names = []
        for path in pdf["path"]:
            if path.startswith("file:"):
                fs, local = pafs.LocalFileSystem(), unquote(path[len("file:"):])
            else:
                fs, local = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
            with fs.open_input_file(local) as f:
                names.append(",".join(pq.read_schema(f).names))
        yield pd.DataFrame({"path": pdf["path"], "columns": names})


def files_with_other_columns(spark: SparkSession, files: list[str],
                             schema: T.StructType) -> list[str]:
    """Files whose footer does not list exactly the declared columns, in order.

    The footers are read in parallel, one task per slice of the file list, so the check
    scales with the number of files rather than running on the driver.
    """
    expected = ",".join(schema.fieldNames())
    listing = spark.createDataFrame([(f,) for f in files], "path string")
    found = listing.repartition(max(1, min(len(files) // 64, 1024))).mapInPandas(
        _footer_columns, "path string, columns string")
    return [r.path for r in found.where(found["columns"] != expected).select("path").collect()]


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               check: bool = True) -> DataFrame:
    """Read one landed table with an explicit schema, refusing files that disagree with it.

    For Parquet the check merges the footers of every file (a metadata-only job when the table
    has several files), so a single odd file among thousands is still caught. Text formats are read with the schema and in
    ``FAILFAST`` mode, which refuses rows that do not parse.
    """
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        if check:
            files = df.inputFiles()
            if len(files) > 1:
                # Merging the footers refuses conflicting types; it cannot see a file that
                # lacks a column, so the column list of every file is checked as well.
                found = spark.read.option("mergeSchema", "true").parquet(path).schema
                odd = files_with_other_columns(spark, files, schema)
                if odd:
                    raise FeedSchemaError(f"{path}: {len(odd)} file(s) with other columns, "
                                          f"e.g. {odd[0]}")
            else:
                found = spark.read.parquet(*files).schema
            if _shape(found) != _shape(schema):
                raise FeedSchemaError(
                    f"{path}: columns {_shape(found)} differ from declared {_shape(schema)}")
        return df
    # The feed's times carry microseconds; Spark's text formats default to milliseconds.
    reader = (spark.read.schema(schema).option("mode", "FAILFAST")
              .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


class Feed:
    """The landed feed tables of one landing folder.

    Each table is read (and its files checked against the declared schema) on first use, so a
    job pays only for the tables it touches. ``replace`` swaps tables, e.g. for the rows of
    chosen races.
    """

    def __init__(self, spark: SparkSession, feed_dir: str | None = None, check: bool = True,
                 tables: dict[str, DataFrame] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.feed_dir = feed_dir
        self.check = check
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def load(cls, spark: SparkSession, feed_dir: str, check: bool = True,
             fmt: str = "parquet") -> "Feed":
        """The feed landed under ``feed_dir`` as ``parquet``, ``json`` or ``csv``."""
        return cls(spark, feed_dir, check, fmt=fmt)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.feed_dir is None:
                raise KeyError(f"feed table {name} was not given")
            self._tables[name] = read_table(self.spark, table_path(self.feed_dir, name, self.fmt),
                                            FEED_SCHEMAS[name], fmt=self.fmt, check=self.check)
        return self._tables[name]

    race_schedule = property(lambda self: self.table("race_schedule"))
    session_results = property(lambda self: self.table("session_results"))
    quali_results = property(lambda self: self.table("quali_results"))
    lap_feed = property(lambda self: self.table("lap_feed"))
    circuit_info = property(lambda self: self.table("circuit_info"))
    driver_lookup = property(lambda self: self.table("driver_lookup"))

    def replace(self, **tables: DataFrame) -> "Feed":
        """A copy with some tables swapped; the others are still read lazily."""
        unknown = set(tables) - set(FEED_SCHEMAS)
        if unknown:
            raise KeyError(f"not feed tables: {sorted(unknown)}")
        merged = dict(self._tables)
        merged.update(tables)
        return Feed(self.spark, self.feed_dir, self.check, merged, self.fmt)
