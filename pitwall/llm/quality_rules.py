"""Quality rules whose limits follow each language and source.

Fixed limits reject whole sources whose normal texts differ from the rest. Here every measure's
limit comes from mergeable quantile sketches of its values per language and source: a text fails
where it lies far outside the middle half of its own group. All steps are DataFrame functions.

Missing and empty texts have no words and fail the minimum length. A missing language or source
is a group like any other. Equal texts of one group get equal verdicts. Result columns replace
nothing: functions that return documents keep their columns whatever their names are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import texts
from pitwall.llm.texts import SPACES, whole
from pitwall.operators.joins import broadcast_if_small

#: Fewest words of a text that is kept.
MIN_WORDS = 50
#: Largest share of words, in percent, that lie in three-word windows found twice or more.
MAX_REPEAT_PERCENT = 50
#: A limit is the third quartile plus this many times the spread between the quartiles.
SPREADS = 6.0
#: Measures with the least spread that a group is taken to have, so that groups whose texts are
#: all alike don't reject each small difference.
LEAST_SPREAD = {"symbol_share": 0.01, "capital_share": 0.02, "repeat_share": 0.05,
                "mean_word_chars": 0.75, "dup_line_share": 0.1}
#: Groups up to this number have their limits broadcast; beyond it the join is shuffled.
BROADCAST_GROUPS = 100_000


def _words(text: Column) -> Column:
    """The words of a text; most texts hold only spaces and line feeds between them."""
    parts = F.when(text.rlike("[\\x09\\x0B-\\x0D]"), F.split(text, SPACES)).otherwise(
        F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "))
    return F.array_remove(parts, "")


def _measured(rows: DataFrame) -> DataFrame:
    """Add the counts of ``_text``. Repeated windows are found by sorting their 64-bit hashes."""
    rows = (rows
            .withColumn("_words", _words(F.col("_text")))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("_lines", F.filter(F.split("_text", "\n"),
                                           lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
            .withColumn("_windows", F.when(
                F.col("n_words") >= 3,
                F.slice(F.transform("_words", lambda w, i: F.xxhash64(
                    w, F.get("_words", i + 1), F.get("_words", i + 2))),
                    1, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")))))
    # Windows beside an equal one in sorted order, by their positions.
    rows = (rows.withColumn("_sorted", F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(F.transform("_windows", lambda h, i: F.struct(
                    h.alias("hash"), i.alias("at"))))))
            .withColumn("_repeated", F.sort_array(F.filter(
                F.transform("_sorted", lambda x, i: F.when(
                    (x["hash"] == F.get("_sorted", i + 1)["hash"])
                    | (x["hash"] == F.when(i > 0, F.get("_sorted", i - 1))["hash"]), x["at"])),
                lambda x: x.isNotNull())))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                F.transform("_repeated", lambda x, i: F.least(
                    F.lit(3), F.coalesce(F.get("_repeated", i + 1) - x, F.lit(3)))),
                F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long"))))
    return (rows
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_capitals", F.regexp_count("_text", F.lit("[A-Z]")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines")))
                        .cast("long"))
            .withColumn("_n_lines", F.size("_lines")))


def measure(docs: DataFrame, carry: Sequence[str] = ("*",)) -> DataFrame:
    """``document`` (the carried columns of ``docs``) and ``counts`` of its whole text."""
    m = _measured(docs.select(F.struct(*carry).alias("document"), whole().alias("_text")))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    n = F.greatest(F.col("n_words"), F.lit(1))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return m.select("document", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("n_capitals") / chars).alias("capital_share"),
        (F.col("n_repeat_words") / n).alias("repeat_share"),
        (F.col("word_chars") / n).alias("mean_word_chars"),
        (F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1))).alias("dup_line_share"),
    ).alias("counts"))


def limits(measured: DataFrame) -> DataFrame:
    """The upper limit of each measure per language and source, from KLL quantile sketches.

    Limits are rounded to hundredths, so the sketches' random choices rarely move them.
    """
    sketches = (measured.where(~F.col("counts.base_failed"))
                .groupBy(F.col("document.lang").alias("lang"),
                         F.col("document.source").alias("source"))
                .agg(*[F.kll_sketch_agg_double(f"counts.{m}").alias(m) for m in LEAST_SPREAD]))

    def limit(m: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
        return F.round(high + SPREADS * F.greatest(high - low, F.lit(least)), 2).alias(m)

    return sketches.select("lang", "source", F.struct(
        *[limit(m, least) for m, least in LEAST_SPREAD.items()]).alias("limits"))


def judge(docs: DataFrame, carry: Sequence[str] = ("*",)) -> DataFrame:
    """``document``, ``counts`` and ``kept`` for every row of ``docs``.

    The carried columns are stored with the counts; they must hold ``lang`` and ``source``.
    """
    measured = texts.stored(measure(docs, carry), "quality-counts")
    groups = broadcast_if_small(limits(measured), BROADCAST_GROUPS)
    outside = F.lit(False)
    for m in LEAST_SPREAD:
        outside |= F.coalesce(F.col(f"counts.{m}") > F.col(f"limits.{m}"), F.lit(False))
    return measured.join(
        groups, F.col("document.lang").eqNullSafe(groups.lang)
        & F.col("document.source").eqNullSafe(groups.source), "left").select(
            "document", "counts", (~F.col("counts.base_failed") & ~outside).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judge(texts.documents(spark, folder), ("doc_id", "lang", "source")).select(
        "document.doc_id", *[f"counts.{c}" for c in counts], "kept")
