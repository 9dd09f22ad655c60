"""Exact deduplication by sorting whole texts.

Rows are range-partitioned by sampled splitters and sorted so that equal texts lie side by side;
each text is then compared in full with the one before it. The order is that of the text's first
characters, a 64-bit hash of the whole text, the text and the document id. Splitters therefore
stay small, and a group of copies of any size can be split over many partitions: what its parts
found meets afterwards, one row per part.

A missing text counts as empty, and empty texts are copies of each other. Of equal texts the row
with the largest ``doc_id`` stays (of rows that repeat that id, one); a missing id counts as the
smallest. Documents keep their columns whatever their names are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.llm import texts
from pitwall.llm.texts import whole

#: Characters of a text that lead the sort order.
LEADING_CHARS = 16

#: Slices of a run that wait for its end; a longer run is given out in parts.
WAITING_SLICES = 16

_MARKS = "keep_id long, group_size long, text_sha256 string, part long, last boolean, edge boolean"


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the runs of equal texts of one sorted partition.

    A run's rows wait as Arrow slices until it ends. A run at either edge of the partition may go
    on in the next one, and a long run is given out in parts; both count as edges.
    """
    part = TaskContext.get().partitionId() << 32
    first_key = key = text = None
    runs: list[dict] = []  # those that share the current key, in order
    in_parts = False  # whether rows of the current key have been given out

    def ended(edge: bool) -> Iterator[pa.RecordBatch]:
        for run in runs:
            left = run["size"]
            for rows in run["rows"]:
                n = len(rows)
                left -= n
                last = np.zeros(n, bool)
                last[-1] = left == 0
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([run["keep"]] * n, pa.int64()),
                     pa.array(np.full(n, run["size"], np.int64)),
                     pa.array([run["digest"]] * n, pa.string()),
                     pa.array(np.full(n, run["part"], np.int64)),
                     pa.array(last), pa.array(np.full(n, edge))],
                    ["document", "keep_id", "group_size", "text_sha256", "part", "last", "edge"])

    for batch in texts.slices(batches, "compared"):
        rows, ids = batch.column("document"), batch.column("doc_id").to_pylist()
        keys = list(zip(batch.column("leading").to_pylist(), batch.column("hash").to_pylist()))
        found = batch.column("compared").to_pylist()
        at = 0
        while at < len(found):
            end = at + 1
            while end < len(found) and found[end] == found[at]:
                end += 1
            long = bool(runs) and len(runs[-1]["rows"]) >= WAITING_SLICES
            if long:
                yield from ended(True)
                runs, in_parts = [], True
            if not runs or found[at] != text:
                if keys[at] != key:
                    yield from ended(in_parts or key == first_key)
                    runs, key, in_parts = [], keys[at], False
                    first_key = first_key or key
                text = found[at]
                part += 1
                runs.append({"rows": [], "size": 0, "part": part,
                             "digest": hashlib.sha256(text.encode()).hexdigest()})
            runs[-1]["rows"].append(rows.slice(at, end - at))
            runs[-1]["size"] += end - at
            runs[-1]["keep"] = ids[end - 1]
            at = end
    yield from ended(True)


def mark_copies(docs: DataFrame, carry: Sequence[str] = ("*",), column: str = "text") -> DataFrame:
    """``document`` (the carried columns), ``keep_id``, ``group_size``, ``text_sha256``, ``kept``.

    ``column`` holds the text to compare; a caller who wants looser equality normalises it first.
    """
    rows = docs.select(F.struct(*carry).alias("document"), "doc_id", whole(column).alias("compared"))
    order = ["leading", "hash"]
    rows = (rows.withColumn("leading", F.substring("compared", 1, LEADING_CHARS))
            .withColumn("hash", F.xxhash64("compared"))
            .repartitionByRange(*order, "doc_id")
            .sortWithinPartitions(*order, "compared", "doc_id"))
    schema = StructType([rows.schema["document"]])
    for field in StructType.fromDDL(_MARKS).fields:
        schema.add(field)
    marked = texts.stored(rows.mapInArrow(_compare_neighbours, schema), "exact-copies")

    # One row for each run at a partition's edge: at most a few for each partition.
    edges = (marked.where("edge").groupBy("text_sha256", "part")
             .agg(F.first("keep_id").alias("keep_id"), F.first("group_size").alias("size"))
             .groupBy("text_sha256")
             .agg(F.max(F.struct("keep_id", "part")).alias("best"), F.sum("size").alias("size")))
    whole_groups = F.broadcast(edges.withColumnRenamed("text_sha256", "edge_sha256"))
    joined = marked.join(whole_groups, F.col("edge")
                         & (F.col("text_sha256") == F.col("edge_sha256")), "left")
    return joined.select(
        "document", F.when(F.col("edge"), F.col("best.keep_id")).otherwise(F.col("keep_id"))
        .alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"), "text_sha256",
        (F.col("last") & (~F.col("edge") | (F.col("part") == F.col("best.part")))).alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with its columns unchanged."""
    return mark_copies(docs).where("kept").select("document.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays, the number of copies and whether it stays."""
    marked = mark_copies(texts.documents(spark, folder), ("doc_id",))
    return marked.select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256")
