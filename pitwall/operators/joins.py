"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default bound on the rows of a side that may be broadcast (keys of races or drivers).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check is a bounded job (``limit(max_rows + 1).count()``), so the decision rests on the
    real size of the side, not on an estimate. Beyond the bound the join falls back to the
    shuffle join Catalyst picks, which AQE may still convert at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
