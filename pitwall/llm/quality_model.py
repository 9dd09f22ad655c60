"""A quality classifier made of sparse rules that run as Spark column expressions.

Small boosted trees over text statistics suggest rules: each path from a root is a conjunction of
limits. A logistic regression with an L1 penalty gives most of them no weight. The few that remain
are compiled into one column expression, so scoring needs no Python.

The score depends on the text alone, so equal texts have equal scores. Missing and empty texts get
the score of a text without words. Without labelled rows, every score is one half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import texts, trees
from pitwall.llm.quality_rules import measure

STATISTICS = ("n_words", "n_dup_lines", "symbol_share", "capital_share", "repeat_share",
              "mean_word_chars", "dup_line_share")
#: Labelled rows that a model is fitted on; of more, about as many are chosen by a hash of their ids.
MAX_LABELLED = 50_000
#: Scores from this value on count as good quality.
GOOD = 0.7


@dataclass(frozen=True)
class RuleModel:
    """Rules as conditions ``(statistic, is_above, limit)`` with their weights."""

    intercept: float
    rules: list[tuple[tuple, float]]

    def score(self, statistic: dict[str, Column]) -> Column:
        """The probability of good quality as a column expression."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            holds = F.lit(True)
            for name, above, limit in conditions:
                holds &= (statistic[name] > limit) if above else (statistic[name] <= limit)
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400
           ) -> tuple[float, np.ndarray]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient steps."""
    x = np.column_stack([np.ones(len(x)), x])
    rate = 4 * len(y) / np.linalg.norm(x, 2) ** 2
    shrink = np.full(x.shape[1], penalty * rate)
    shrink[0] = 0
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        step = ahead + rate * (x.T @ (y - 1 / (1 + np.exp(-(x @ ahead))))) / len(y)
        new = np.sign(step) * np.maximum(np.abs(step) - shrink, 0)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return float(w[0]), w[1:]


def fit(x: np.ndarray, y: np.ndarray, names: tuple[str, ...] = STATISTICS,
        penalty: float = 0.002) -> RuleModel:
    """Fit rules on rows ``x`` of the named statistics with labels ``y`` (0 or 1)."""
    if not len(y):
        return RuleModel(0.0, [])
    found = list(dict.fromkeys(p for t in trees.boost(x, y) for p in trees.paths(t)))
    holds = np.column_stack([np.all([(x[:, f] > cut) == above for f, above, cut in p], axis=0)
                             for p in found]).astype(float) if found else np.empty((len(y), 0))
    intercept, weights = _lasso(holds, y, penalty)
    return RuleModel(intercept, [
        (tuple((names[f], above, cut) for f, above, cut in p), float(w))
        for p, w in zip(found, weights) if abs(w) > 1e-6])


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column,
                    max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``. ``held_out`` is an expression over ``doc_id``; labels
    of rows for which it holds are never learnt from.
    """
    counted = texts.stored(measure(docs, ("doc_id",)), "quality-statistics")
    rows = counted.select("document.doc_id", *[F.col(f"counts.{c}").cast("double").alias(c)
                                               for c in STATISTICS])
    known = labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", "quality")
    sample = texts.sampled(rows.join(known, "doc_id"), max_labelled, "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", *STATISTICS])
    model = fit(sample[list(STATISTICS)].to_numpy(float), sample["quality"].to_numpy(float))
    scored = rows.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         model.score({c: F.col(c) for c in STATISTICS}).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return score_documents(texts.documents(spark, folder), labels, held_out)
