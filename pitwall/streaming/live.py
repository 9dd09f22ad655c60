"""Continuous lap ingestion with Structured Streaming.

The lap feed is read as a file stream with its declared schema. Each micro-batch is merged into
a stored lap state in ``foreachBatch``:

* messages are checked against the fixed schedule and results; refused ones join the stored
  quarantine of their race, one row per distinct message;
* accepted messages are collapsed to the latest per lap and merged with the stored state of
  the races they touch, again keeping the latest message per lap; only the stored
  groups of these races are read and written, and nothing is deleted. A batch replayed after a restart finds
  its own publication and changes nothing;
* for the compound pace, exact per race and compound power sums are recomputed for the
  touched races and stored beside the state; the comparison is a small aggregate over them;
* if wanted, the stints of the touched races are segmented anew from their merged laps, so a late or
  corrected lap may lengthen, split or join stints, and stored stints always belong to the stored laps.

No watermark is set: a message is never dropped for arriving late. The stored state is the lap
table itself, so no unbounded streaming state is kept in the state store, and the query resumes
from its checkpoint folder after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions import scalars as X
from pitwall.operators import laps as lap_ops
from pitwall.operators.messages import ORDER_FIELDS, collapse_messages
from pitwall.operators.stints import segment_stints
from pitwall.schemas import FEED_RACE_KEY, LAP_FEED, LAP_TIMES, RACE_KEY, STINTS
from pitwall.sources.store import CuratedStore

STATE_COLUMNS = lap_ops.LAP_KEY + lap_ops.LAP_VALUES + list(ORDER_FIELDS)


def _state_schema() -> T.StructType:
    fields = {f.name: f for f in LAP_FEED.fields}
    return T.StructType([fields[c] for c in STATE_COLUMNS])


def _checkpoint_location(root: str) -> str:
    return f"{root.rstrip('/')}/_stream_checkpoint"


def stored_laps(state: DataFrame) -> DataFrame:
    """The public lap table (``clean_laps_full`` columns) of a lap state."""
    return lap_ops.full_columns(state)


def compound_partials(laps: DataFrame) -> DataFrame:
    """Per race and compound: timed laps and exact millisecond power sums of lap time."""
    ms = X.lap_ms("lap_time")
    timed = laps.where(F.col("lap_time").isNotNull() & F.col("tire_compound").isNotNull())
    return timed.groupBy(*RACE_KEY, "tire_compound").agg(
        F.count(F.lit(1)).alias("n"), F.sum(ms).alias("s1"),
        F.sum(ms.cast("decimal(38,0)") * ms).alias("s2"))


def compound_pace(partials: DataFrame) -> DataFrame:
    """Compound comparison from stored partial sums: lap count, mean and sample deviation."""
    g = partials.groupBy("tire_compound").agg(
        F.sum("n").alias("lap_count"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))
    return g.select(
        "tire_compound", "lap_count",
        X.mean_seconds_from_ms(F.col("s1"), F.col("lap_count")).alias("avg_lap_time"),
        X.stddev_seconds_from_ms(F.col("s1"), F.col("s2"), F.col("lap_count"))
        .alias("lap_time_consistency"))


class LapBatchMerger:
    """``foreachBatch`` function merging micro-batches of lap messages into a stored state.

    The state (latest message per lap), the quarantine and the compound partial sums live in a
    :class:`~pitwall.sources.store.CuratedStore`. Each batch replaces the races it
    touches and publishes them in one step named after the batch id; a batch replayed after a
    restart finds its publication and does nothing.
    """

    def __init__(self, store_root: str, schedule: DataFrame, results: DataFrame,
                 track_compound_pace: bool = True, track_stints: bool = False):
        self.store_root = store_root
        # Only the race keys and driver codes of the fixed inputs are used; keep them cached
        # so each micro-batch does not recompute them.
        self.schedule = schedule.select(*FEED_RACE_KEY).distinct().cache()
        self.results = results.select("Abbreviation").distinct().cache()
        self.track_compound_pace = track_compound_pace
        self.track_stints = track_stints

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        store = CuratedStore(batch.sparkSession, self.store_root)
        version = f"batch-{epoch_id}"
        if store.was_published(version):
            return
        checked = lap_ops.checked_laps(batch, self.schedule, self.results).checkpoint()
        rejects = lap_ops.quarantine_laps(batch, self.schedule, self.results, checked)
        incoming = lap_ops.accepted_laps(batch, self.schedule, self.results, checked).select(
            *STATE_COLUMNS)
        touched = incoming.select(*FEED_RACE_KEY).union(
            rejects.select(*RACE_KEY)).distinct().checkpoint()

        old = store.read("lap_state", touched) if store.has("lap_state") else None
        both = incoming if old is None else old.unionByName(incoming)
        state = collapse_messages(both, lap_ops.LAP_KEY, last=lap_ops.LAP_VALUES).select(
            *lap_ops.LAP_KEY, *lap_ops.LAP_VALUES, F.col("last_load_order").alias("load_order"),
            F.col("last_msg_id").alias("msg_id")).checkpoint()
        old_rej = store.read("rejected_laps", touched) if store.has("rejected_laps") else None
        rej = (rejects if old_rej is None else old_rej.unionByName(rejects)).dropDuplicates(
            ["msg_id"]).checkpoint()
        new = {"lap_state": (state, FEED_RACE_KEY), "rejected_laps": (rej, RACE_KEY)}
        if self.track_compound_pace:
            new["compound_partials"] = compound_partials(stored_laps(state)), RACE_KEY
        if self.track_stints:
            new["stints"] = segment_stints(stored_laps(state)), RACE_KEY
        store.publish(version, {name: store.replace_races(name, rows, touched, version, key)
                                for name, (rows, key) in new.items()})


def start_lap_ingest(spark: SparkSession, source_dir: str, schedule: DataFrame,
                     results: DataFrame, store_root: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True, track_compound_pace: bool = True,
                     track_stints: bool = False) -> StreamingQuery:
    """Start the continuous lap ingestion from landed lap files under ``source_dir``.

    With ``available_now`` the query processes everything landed so far and stops; otherwise it
    keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(LAP_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).select(*[f.name for f in LAP_FEED.fields])
    writer = (stream.writeStream.foreachBatch(
        LapBatchMerger(store_root, schedule, results, track_compound_pace, track_stints))
        .option("checkpointLocation", _checkpoint_location(store_root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_live_laps(spark: SparkSession, store_root: str) -> DataFrame:
    """Current stored lap table of a live ingestion."""
    store = CuratedStore(spark, store_root)
    if not store.has("lap_state"):
        return stored_laps(spark.createDataFrame([], _state_schema()))
    return stored_laps(store.read("lap_state")).select(*LAP_TIMES.columns)


def read_live_stints(spark: SparkSession, store_root: str) -> DataFrame:
    """Current stints of a live ingestion that tracks them; none before its first batch."""
    store = CuratedStore(spark, store_root)
    return store.read("stints") if store.has("stints") else spark.createDataFrame([], STINTS.schema)


def read_live_rejects(spark: SparkSession, store_root: str) -> DataFrame:
    """Quarantined messages of a live ingestion, one row per distinct message."""
    return CuratedStore(spark, store_root).read("rejected_laps")


def read_live_compound_pace(spark: SparkSession, store_root: str) -> DataFrame:
    """Current compound comparison of a live ingestion."""
    return compound_pace(CuratedStore(spark, store_root).read("compound_partials"))
