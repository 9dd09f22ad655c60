"""A hashed maximum-entropy language model over a whole corpus.

Every word is reached by choices. The first one picks a class: the most frequent words are grouped
into classes of classes, and a second and a third choice pick one of them. All other words share a
class, in which the bits of a word's hash lead down a tree to a leaf. The number of leaves grows with the
vocabulary, so that a leaf holds few words, which keep the proportions of their counts. Choices are
softmaxes over weights of hashed features: the words one and two places before and, for classes,
both together. The numbers of weights grow with the
vocabulary as well. The model starts from word counts alone.

Training runs in rounds. In each one, every task takes gradient steps through its share of the
documents, starting from common weights, and the weighted mean of the tasks' changes gives the next
common weights. Each document is learnt from once. Word counts cover all documents. Words too many
to broadcast meet their counts in a shuffled join.

Missing and empty texts have one token, the end. Repeated rows are scored alike; columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import texts

#: Stands for the end of a text; no word holds white space.
END = b"\n"
#: Most words that are broadcast with their counts.
BROADCAST_WORDS = 200_000
#: Different words that a counting task holds before it passes them on.
HELD_WORDS = 500_000

#: Frequent words are reached by three choices among so many each.
WIDTH = 10
MODEL_WORDS = WIDTH ** 3
#: Different words for each leaf of the tree and weight of its choices, and for each row of weights
#: of classes and of words within them, at most; and the fewest of each.
LEAF_WORDS, TREE_WORDS, CLASS_ROW_WORDS, WORD_ROW_WORDS = 4, 8, 128, 64
LEAST_LEAVES, LEAST_TREE, LEAST_CLASS_ROWS, LEAST_WORD_ROWS = 2, 1 << 18, 1 << 17, 1 << 17
#: Tokens of one gradient step, rounds of training, and step sizes of softmaxes and of the tree.
STEP_TOKENS, ROUNDS, RATE, TREE_RATE = 32768, 2, 0.5, 0.01
#: Pieces in which tasks hand over their weights.
PIECES = 32
#: A round has at most so many tasks, or the root of the number of tokens divided by ``TASK_ROOT`` if
#: that is more. Every task hands over all weights, which grow with the corpus too.
TASKS, TASK_ROOT = 16, 500


def _bits(words: int, each: int, least: int) -> int:
    """Bits that number ``least`` places, or more if ``words`` would exceed ``each`` per place."""
    return (max(least, -(-words // each)) - 1).bit_length()


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by falling training count, and totals of all training tokens.

    ``leaves`` has the counts of the words of each leaf, with half a token added for each known word
    and for the unknown ones. Words with a class of their own are left out.
    """

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    leaves: np.ndarray

    @cached_property
    def rank(self) -> dict[bytes, int]:
        return dict(zip(self.words, range(len(self.words))))

    @cached_property
    def hashes(self) -> np.ndarray:
        return np.fromiter(map(crc32, self.words), np.uint32, len(self.words))

    @property
    def total(self) -> float:
        """All tokens with half a token added for each known word and for the unknown ones."""
        return self.tokens + 0.5 * (self.distinct + 1)

    @cached_property
    def modelled(self) -> int:
        """Number of words that have a choice of their own within a class."""
        return min(MODEL_WORDS, int((self.counts > 0).sum()))

    @cached_property
    def row_bits(self) -> tuple[int, int, int]:
        """Bits of the row numbers of weights of classes, of words within them and of the tree."""
        return (_bits(self.distinct, CLASS_ROW_WORDS, LEAST_CLASS_ROWS),
                _bits(self.distinct, WORD_ROW_WORDS, LEAST_WORD_ROWS),
                _bits(self.distinct, TREE_WORDS, LEAST_TREE))

    @property
    def sizes(self) -> list[int]:
        """Numbers of weights of the three kinds."""
        return [width << bits for width, bits in zip((WIDTH + 1, WIDTH, 1), self.row_bits)]

    @cached_property
    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What counts alone say: logarithms for classes and for the choices within them, first of
        all second and then of all third choices, and log-odds of the right side at each node of the tree. The root is node 1, and node ``n`` leads to
        ``2 * n`` and ``2 * n + 1``.
        """
        own = np.full(MODEL_WORDS, 1e-9)
        own[:self.modelled] = self.counts[:self.modelled] + 0.5
        own = own.reshape(-1, WIDTH)
        second = own.sum(1).reshape(-1, WIDTH)
        level, odds = self.leaves, []
        while len(level) > 1:
            left, right = level[::2], level[1::2]
            odds.insert(0, np.log(right / left))
            level = left + right
        first = np.append(second.sum(1), level)
        within = np.concatenate([second, own])
        return (np.log(first / first.sum()).astype(np.float32),
                np.log(within / within.sum(1, keepdims=True)).astype(np.float32),
                np.concatenate([np.zeros(1), *odds]).astype(np.float32))


class Model:
    """Weights of the features for classes, for words within them and for the tree."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self.weights = weights.copy()
        self.parts = [p.reshape(-1, width) for p, width in
                      zip(np.split(self.weights, np.cumsum(vocabulary.sizes[:2])),
                          (WIDTH + 1, WIDTH, 1))]
        self.squares = [np.ones(len(p), np.float32) for p in self.parts[:2]]
        self.modelled, self.leaves = vocabulary.modelled, len(vocabulary.leaves)
        self.shifts = [np.uint32(32 - bits) for bits in vocabulary.row_bits]
        self.class_bias, self.word_bias, self.odds = vocabulary.shares

    def _softmax(self, bias: np.ndarray, part: int, rows: list[np.ndarray], wanted: np.ndarray,
                 learn: bool) -> np.ndarray:
        """Log-probabilities of the ``wanted`` columns; a gradient step follows on ``learn``."""
        weights, squares = self.parts[part], self.squares[part]
        p = bias + weights.take(rows[0], axis=0)
        for r in rows[1:]:
            p += weights.take(r, axis=0)
        # Biases are logarithms of shares, so no exponential is large before weights are.
        np.exp(np.minimum(p, 60, out=p), out=p)
        p /= np.einsum("ij->i", p)[:, None]
        at = np.arange(len(wanted))
        found = np.log(np.maximum(p[at, wanted], 1e-30), dtype=np.float64)
        if learn:
            np.negative(p, out=p)
            p[at, wanted] += 1
            for r in rows:
                order = np.argsort(r.astype(np.uint16), kind="stable")
                if len(weights) > 1 << 16:
                    order = order[np.argsort((r[order] >> 16).astype(np.uint16), kind="stable")]
                places = r.take(order)
                first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
                used = places.take(first)
                change = np.add.reduceat(p.take(order, axis=0), first, axis=0)
                # One step size for all weights of a row.
                size = squares.take(used) + np.einsum("ij,ij->i", change, change)
                squares[used] = size
                change *= (RATE / np.sqrt(size))[:, None]
                change += weights.take(used, axis=0)
                weights[used] = change
        return found

    def _descend(self, leaf: np.ndarray, before: list[np.ndarray], learn: bool) -> np.ndarray:
        """Log-probabilities of the ways from the root to each ``leaf``; may learn as above."""
        weights = self.parts[2].ravel()
        depth = np.arange(self.leaves.bit_length() - 1, dtype=np.uint32)[:, None]
        below = (leaf | np.uint32(self.leaves)) >> depth
        node = below >> np.uint32(1)
        mixed = node * np.uint32(0xC2B2AE35)
        rows = [(((mixed ^ w) * np.uint32(by)) >> self.shifts[2]).ravel().astype(np.int64)
                for w, by in zip(before, (0x9E3779B1, 0x85EBCA6B))]
        side = (below & np.uint32(1)).astype(np.float32).ravel() * 2 - 1
        z = self.odds[node.ravel().astype(np.int64)]
        for r in rows:
            z += weights[r]
        z *= -side
        against = np.exp(np.minimum(z, 60, out=z), out=z)
        whole = against + 1
        if learn:
            change = TREE_RATE * side * against / whole
            for r in rows:
                np.add.at(weights, r, change)
        return -np.log(whole).reshape(len(depth), -1).sum(axis=0, dtype=np.float64)

    def run(self, ranks: np.ndarray, hashes: np.ndarray, lengths: np.ndarray, learn: bool = False
            ) -> np.ndarray:
        """The natural log-probability of each token's word or, where words share one, its leaf.

        ``ranks`` and ``hashes`` hold the tokens of several texts one after another; the rank is -1
        for words without one.
        """
        place = np.arange(len(ranks)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        before = []
        for back in (1, 2):
            words = np.zeros(len(ranks), np.uint32)
            words[back:] = hashes[:-back]
            words[place < back] = 0
            before.append(words)
        known = (ranks >= 0) & (ranks < self.modelled)
        group = np.where(known, ranks // WIDTH ** 2, WIDTH)
        a, b, c = (np.uint32(x) for x in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35))
        out = np.empty(len(ranks))
        for start in range(0, len(ranks), STEP_TOKENS):
            cut = slice(start, start + STEP_TOKENS)
            one, two = (w[cut] for w in before)
            rows = [(x >> self.shifts[0]).astype(np.int64) for x in (
                one * a, two * b, (one * c ^ two) * a)]
            out[cut] = self._softmax(self.class_bias, 0, rows, group[cut], learn)
            at = np.flatnonzero(known[cut])
            if len(at):
                # The second and the third choice of each word, one after another.
                rank = ranks[cut][at]
                of = np.concatenate([rank // WIDTH ** 2, WIDTH + rank // WIDTH])
                mixed = of.astype(np.uint32) * c
                rows = [(((np.tile(w[at], 2) ^ mixed) * by) >> self.shifts[1]).astype(np.int64)
                        for w, by in ((one, a), (two, b), (one * c ^ two, a))]
                wanted = np.concatenate([rank // WIDTH % WIDTH, rank % WIDTH])
                out[start + at] += self._softmax(self.word_bias[of], 1, rows, wanted, learn).reshape(
                    2, -1).sum(0)
            at = np.flatnonzero(~known[cut])
            if len(at):
                leaf = hashes[cut][at] & np.uint32(self.leaves - 1)
                out[start + at] += self._descend(leaf, [one[at], two[at]], learn)
        return out


def _encoded(part: pa.RecordBatch, vocabulary: Vocabulary
             ) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text, their ranks and hashes one after another, and the texts' lengths."""
    tokens = texts.word_lists(part)
    for words in tokens:
        words.append(END)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    flat = list(chain.from_iterable(tokens))
    ranks = np.fromiter(map(vocabulary.rank.get, flat, repeat(-1)), np.int64, len(flat))
    hashes = np.append(vocabulary.hashes, np.uint32(0))[ranks]
    rare = np.flatnonzero(ranks < 0)
    hashes[rare] = np.fromiter(map(crc32, map(flat.__getitem__, rare.tolist())), np.uint32,
                               len(rare))
    return tokens, ranks, hashes, lengths


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``n`` (its tokens in rows that are not ``held_out``) and ``everywhere`` (in all)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def given() -> pa.RecordBatch:
            words = list(counts[0].keys() | counts[1].keys())
            n, held = (np.fromiter(map(c.__getitem__, words), np.int64, len(words))
                       for c in counts)
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()).cast(pa.string()), pa.array(n), pa.array(n + held)],
                ["word", "n", "everywhere"])

        for part in texts.slices(batches):
            for words, held in zip(texts.word_lists(part), part.column("held_out").to_pylist()):
                counts[held].update(words)
                counts[held][END] += 1
            if len(counts[0]) + len(counts[1]) > HELD_WORDS:
                yield given()
        yield given()

    return (docs.select("text", "held_out").mapInArrow(run, "word string, n long, everywhere long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere")))


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The most frequent words, at most :data:`BROADCAST_WORDS`, and the counts of all others."""
    level = F.floor(F.log2("everywhere") * 16)
    sizes = sorted(counts.groupBy(level.alias("level")).agg(
        F.count("*").alias("words"), F.sum("n").alias("tokens"),
        F.count_if(F.col("n") > 0).alias("distinct")).collect(), reverse=True)
    least, words = float("inf"), 0
    for s in sizes:
        words += s["words"]
        if words > BROADCAST_WORDS:
            break
        least = s["level"]
    frequent = level >= F.lit(float(least))
    rows = sorted(((-r["n"], r["word"].encode()) for r in
                   counts.where(frequent).select("word", "n").collect()))
    distinct = sum(s["distinct"] for s in sizes)
    leaves = np.full(1 << _bits(distinct, LEAF_WORDS, LEAST_LEAVES), 0.5)
    leaf = F.crc32(F.col("word").cast("binary")).bitwiseAND(len(leaves) - 1)
    sums = counts.where("n > 0").groupBy(leaf.cast("int").alias("leaf")).agg(
        F.sum(F.col("n") + F.lit(0.5).cast("double")).alias("n")).toArrow()
    leaves[sums["leaf"].to_numpy()] += sums["n"].to_numpy()
    for n, word in rows[:MODEL_WORDS]:
        if n:
            leaves[crc32(word) & len(leaves) - 1] -= 0.5 - n
    return Vocabulary([w for _, w in rows], np.array([-n for n, _ in rows], np.int64),
                      sum(s["tokens"] for s in sizes), distinct, leaves), counts.where(~frequent)


def train(docs: DataFrame, words: Broadcast[Vocabulary], rounds: int = ROUNDS) -> np.ndarray:
    """The weights after every document of ``docs`` has been learnt from in one of the rounds."""
    context = docs.sparkSession.sparkContext
    weights = np.zeros(sum(words.value.sizes), np.float32)
    tasks = max(TASKS, int(words.value.tokens ** 0.5 / TASK_ROOT))
    for k in range(rounds):
        start = context.broadcast(weights)

        def learn(batches: Iterable[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            model, n = None, 0
            for part in texts.slices(batches):
                model = model or Model(words.value, start.value)
                _, ranks, hashes, lengths = _encoded(part, words.value)
                model.run(ranks, hashes, lengths, learn=True)
                n += len(ranks)
            if model:
                pieces = np.array_split((model.weights - start.value).astype(np.float16), PIECES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(PIECES, dtype=np.int32)), pa.array(np.full(PIECES, n)),
                     pa.array([p.tobytes() for p in pieces], pa.binary())], ["piece", "n", "change"])

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            tokens: Counter = Counter()
            for batch in batches:
                for piece, n, change in zip(*(c.to_pylist() for c in batch.columns)):
                    sums[piece] = sums.get(piece, 0) + n * np.frombuffer(change, np.float16).astype(
                        float)
                    tokens[piece] += n
            for piece, total in sums.items():
                mean = (total / tokens[piece]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()),
                                                  pa.array([mean.tobytes()], pa.binary())],
                                                 ["piece", "change"])

        share = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == k).select("text").coalesce(tasks)
        changes = (share.mapInArrow(learn, "piece int, n long, change binary")
                   .repartition("piece").mapInArrow(add, "piece int, change binary").collect())
        if changes:
            weights = weights + np.concatenate(
                [np.frombuffer(r["change"], np.float32) for r in sorted(changes)])
    return weights


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every row of ``docs`` by counts and by the model.

    ``held_out`` is an expression over ``doc_id``; rows for which it holds are never learnt from.
    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    docs = docs.select("doc_id", texts.whole().alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    vocabulary, rare_counts = _vocabulary(texts.stored(count_words(docs), "word-counts"))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    weights = context.broadcast(train(docs.where(~F.col("held_out")), shared))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        model = Model(words, weights.value)
        # A word's part of both scores that comes from its count; 0 for words that are joined.
        logs = np.append(np.log10(words.counts + 0.5), 0.0)
        row = TaskContext.get().partitionId() << 33
        for part in texts.slices(batches):
            tokens, ranks, hashes, lengths = _encoded(part, words)
            first = np.cumsum(lengths) - lengths
            other = (ranks < 0) | (ranks >= words.modelled)
            modelled = model.run(ranks, hashes, lengths) / np.log(10)
            leaf = hashes[other] & np.uint32(len(words.leaves) - 1)
            modelled[other] += logs[ranks[other]] - np.log10(words.leaves[leaf])
            known = np.append(words.counts > 0, False)[ranks]
            rare = [[], []]
            sizes = np.zeros(len(lengths) + 1, np.int32)
            for i in np.unique(np.repeat(np.arange(len(lengths)), lengths)[ranks < 0]).tolist():
                at = np.flatnonzero(ranks[first[i]:first[i] + lengths[i]] < 0).tolist()
                counted = Counter(map(tokens[i].__getitem__, at))
                rare[0] += counted.keys()
                rare[1] += counted.values()
                sizes[i + 1] = len(counted)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("held_out"),
                pa.array(row + np.arange(len(lengths))), pa.array(lengths),
                pa.array(np.add.reduceat(known.astype(np.int64), first)),
                pa.array(np.add.reduceat(logs[ranks], first) - lengths * np.log10(words.total)),
                pa.array(np.add.reduceat(modelled, first)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)),
                                         pa.StructArray.from_arrays(
                    [pa.array(rare[0], pa.binary()).cast(pa.string()),
                     pa.array(rare[1], pa.int64())], ["word", "times"]))],
                ["doc_id", "held_out", "row", "n_tokens", "n_known", "base_score", "score", "rare"])
            row += len(lengths)

    scored = texts.stored(docs.mapInArrow(
        run, "doc_id long, held_out boolean, row long, n_tokens long, n_known long, "
        "base_score double, score double, rare array<struct<word:string,times:long>>"),
        "model-scores")
    rest = (scored.select(F.col("row").alias("of"), F.inline("rare"))
            .join(rare_counts.select("word", "n"), "word").groupBy("of")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
                 F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("logs")))
    more = F.coalesce("logs", F.lit(0.0))
    return scored.join(rest, F.col("row") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learnt from four fifths of them."""
    return score(texts.documents(spark, folder),
                 F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
