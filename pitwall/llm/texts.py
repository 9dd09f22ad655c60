"""What the corpus jobs share: the documents table, words, and bounded slices of Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import fresh_work_dir

#: A run of white space between words: space, tab, line feed, vertical tab, form feed, return.
SPACES = "[\\x20\\x09-\\x0D]+"

#: Bytes of text that a task turns into Python strings at a time.
SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def whole(column: str = "text") -> Column:
    """The whole text; a missing one counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once to a new folder below the shared checkpoint folder and read back.

    Later steps then read files that survive lost executors instead of computing rows again.
    """
    path = fresh_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sampled(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """All rows if there are at most ``most``, else about that many, chosen by a hash of ``key``."""
    share = most / max(most, rows.count())
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 40)) < int(share * (1 << 40)))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``max_bytes`` of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        block = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a slice, missing ones as empty strings."""
    return [t or "" for t in batch.column(column).to_pylist()]


def word_lists(batch: pa.RecordBatch, column: str = "text") -> list[list[bytes]]:
    """The words of each text in UTF-8, A-Z in lower case and other letters as they are.

    Bytes split at the white space of :data:`SPACES` exactly, and only A-Z change case.
    """
    data = batch.column(column).cast(pa.binary()).to_pylist()
    return [(t or b"").lower().split() for t in data]
