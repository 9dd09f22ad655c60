"""Collapsing feed messages to one row per natural key.

A message is identified by ``msg_id``; exact re-deliveries repeat the whole row, and a
correction is a new message with a larger ``load_order``. The *latest* message of a key has the
largest ``(load_order, msg_id)``; the *earliest* the smallest.

Both are plain grouped ``max``/``min`` aggregates over a struct led by that ordering, so Spark
combines map-side before the shuffle: repeated messages of a hot key collapse in the task that
read them instead of travelling to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_FIELDS = ("load_order", "msg_id")


def _message(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in ORDER_FIELDS], *[F.col(c).alias(f"v_{c}") for c in cols])


def collapse_messages(df: DataFrame, keys: Sequence[str], first: Sequence[str] = (),
                      last: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: ``first`` columns from the earliest message, ``last`` from the latest.

    A column listed in both is taken from the latest message. ``load_order`` and ``msg_id`` of
    the latest message are kept as ``last_load_order`` and ``last_msg_id``.
    """
    first = [c for c in first if c not in last]
    aggs = [F.max(_message(list(last))).alias("_last")]
    if first:
        aggs.append(F.min(_message(list(first))).alias("_first"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_first.v_{c}").alias(c) for c in first]
    cols += [F.col(f"_last.v_{c}").alias(c) for c in last]
    cols += [F.col("_last.load_order").alias("last_load_order"),
             F.col("_last.msg_id").alias("last_msg_id")]
    return out.select(*cols)


def latest_messages(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with every column of ``cols`` from the latest message."""
    return collapse_messages(df, keys, last=cols)


def distinct_messages(df: DataFrame) -> DataFrame:
    """Drop exact re-deliveries: rows equal in ``msg_id`` are copies, so one per id is kept."""
    return df.dropDuplicates(["msg_id"])
