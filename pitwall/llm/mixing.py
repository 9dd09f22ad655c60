"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target number of words. As many complete passes over the source as fit are taken
first. For the rest, every document draws an exponential key divided by its quality weight, and
the documents with the smallest keys are taken up to the remaining words. The key order is found
through sums of narrow key ranges, so no task sorts a source. One more document per source, the
one whose size comes nearest to the missing words, closes the gap.

Keys are hashes of ``doc_id``, so reruns agree. A missing source is a source of its own and
missing texts have no words; rows that repeat a ``doc_id`` and text are taken alike. Documents
keep their columns whatever their names are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.llm import texts
from pitwall.operators.joins import broadcast_if_small

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MAX_PASSES = 3
#: Key ranges for each factor of e between keys. Whatever the quality weights of a source's documents
#: are, a range holds at most one in ``e * RANGES`` of them on average.
RANGES = 1 << 13
#: Per-source figures up to this number of sources are broadcast.
BROADCAST_SOURCES = 100_000

_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text, and as its quality weight the letters' share of its other bytes."""
    for part in texts.slices(batches):
        data = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
        split = [len(t.split()) for t in data]
        letters = [len(t.translate(None, _NOT_LETTERS)) / max(1, len(t) - n + 1)
                   for t, n in zip(data, split)]
        yield pa.RecordBatch.from_arrays(
            [part.column("document"), pa.array(split, pa.int64()),
             pa.array([min(1.0, max(0.05, x)) for x in letters])], ["document", "size", "quality"])


def _targets(sizes: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Share all words among the sources by weight, none above ``max_passes`` times its size.

    Sources in the order of limit by weight reach their limits first. The first that doesn't
    gives the words per unit of weight for itself and all later ones.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", "number")
    everything = Window.partitionBy(F.lit(0))
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier),
                                                                 F.lit(0)))
             / F.sum("weight").over(later))
    return (sizes.withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("number") % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * float(max_passes))
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("ratio") >= F.col("level"),
                                              F.struct("ratio", "number", "level")))
                        .over(everything)["level"])
            .select("source", "source_size", F.least(
                "cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix(docs: DataFrame, carry: Sequence[str] = ("*",), weights: Sequence[float] = WEIGHTS,
        max_passes: int = MAX_PASSES, seed: int = 0) -> DataFrame:
    """``document`` (the carried columns), ``size``, ``source_size``, ``target`` and ``copies``."""
    rows = docs.select(F.struct(*carry).alias("document"), "text")
    schema = StructType([rows.schema["document"]]).add("size", "long").add("quality", "double")
    doc_id = F.col("document.doc_id")
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = texts.stored(
        rows.mapInArrow(_measure, schema).withColumn("key", -F.log(uniform) / F.col("quality"))
        .withColumn("range", F.floor(F.log("key") * RANGES).cast("int")), "mixing-sizes")
    keyed = rows.select(F.col("document.source").alias("source"), doc_id.alias("doc_id"),
                        "size", "key", "range")

    def same_source(plan: DataFrame) -> Column:
        return keyed.source.eqNullSafe(plan.plan_source)

    # Per source: complete passes, the words left for the last one, and the key range they end in.
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    ranges = texts.stored(ranges, "mixing-ranges")
    plan = _targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                    weights, max_passes)
    plan = (plan.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(
                F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
            .withColumnRenamed("source", "plan_source"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ends = (ranges.withColumn("before", before)
            .join(broadcast_if_small(plan, BROADCAST_SOURCES),
                  ranges.source.eqNullSafe(F.col("plan_source")))
            .where((F.col("before") <= F.col("rest"))
                   & (F.col("before") + F.col("words") > F.col("rest")))
            .groupBy("plan_source").agg(F.min(F.struct("range", "before")).alias("end")))
    ends = ends.withColumnRenamed("plan_source", "end_source")
    plan = texts.stored(plan.join(ends, F.col("plan_source").eqNullSafe(F.col("end_source")), "left")
                        .drop("end_source"), "mixing-plan")

    # The last document taken in that range, then the one that closes the gap.
    near = keyed.join(broadcast_if_small(plan, BROADCAST_SOURCES), same_source(plan)
                      & (F.col("range") == F.col("end.range")))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id")
    last = (near.withColumn("sum", F.col("end.before") + F.sum("size").over(in_order))
            .where("sum <= rest").groupBy("source")
            .agg(F.max(F.struct("key", "doc_id")).alias("last"), F.max("sum").alias("sum"))
            .withColumnRenamed("source", "last_source"))
    plan = (plan.join(last, F.col("plan_source").eqNullSafe(F.col("last_source")), "left")
            .withColumn("gap", F.col("rest") - F.coalesce("sum", "end.before", F.col("source_size")))
            .drop("last_source", "sum"))
    plan = texts.stored(plan, "mixing-plan")
    taken = F.coalesce((F.col("range") < F.col("end.range"))
                       | ((F.col("range") == F.col("end.range"))
                          & F.coalesce(F.struct("key", "doc_id") <= F.col("last"), F.lit(False))),
                       F.lit(True))
    misses = F.abs(F.col("size") - F.col("gap"))
    closing = (keyed.join(broadcast_if_small(plan, BROADCAST_SOURCES), same_source(plan))
               .where(~taken & (misses < F.col("gap"))).groupBy("source")
               .agg(F.min(F.struct(misses.alias("misses"), "key", "doc_id"))["doc_id"]
                    .alias("closing")).withColumnRenamed("source", "closing_source"))
    plan = texts.stored(
        plan.join(closing, F.col("plan_source").eqNullSafe(F.col("closing_source")), "left")
        .drop("closing_source"), "mixing-plan")

    rows = rows.withColumn("doc_id", doc_id)
    joined = rows.join(broadcast_if_small(plan, BROADCAST_SOURCES),
                       F.col("document.source").eqNullSafe(F.col("plan_source")))
    return joined.select("document", "size", "source_size", "target", (
        F.col("passes") + (taken | F.coalesce(F.col("doc_id") == F.col("closing"), F.lit(False)))
        .cast("long")).alias("copies"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged."""
    return (mix(docs).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's size and target."""
    return mix(texts.documents(spark, folder), ("doc_id", "source")).select(
        "document.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
