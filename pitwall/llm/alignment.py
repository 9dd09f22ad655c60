"""Align the tokens of two tokenizers over the same texts and count which ids end together.

Both tokenizers split the same bytes, so each is a list of byte offsets at which its tokens end. The
offsets that occur in both lists are found by galloping: every end of the shorter list looks from
its expected place in the longer one, in steps of doubling width and then by halving the last step.
Common ends cut the tokens into the smallest groups that cover the same bytes, and the differences
between their places in each list say which tokens a group holds. The two tokens at a common end are
a link.

Texts are encoded and aligned once, in the task that reads them; each document's distinct links are
stored. Counts of id pairs over the corpus are sums of those, combined before they are shuffled, and
go back to the documents by a join. The pairs are broadcast if they are few, which is checked.

Missing and empty texts, and texts that a tokenizer does not keep byte by byte, have no tokens: all
counts are 0 and the digest is empty. Repeated rows are aligned and counted as often as they occur;
an empty table gives no rows; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_tokens, texts
from pitwall.operators.joins import BROADCAST_ROWS, broadcast_if_small

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, pairs array<long>, times array<int>")

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def gallop(keys: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each key the first place in ``longer`` whose value is not below it.

    Both arrays ascend. Every sixteenth key is searched first; the others start between the places
    of those around them, so most need one or two steps. All keys of a level move at once.
    """
    n = len(longer)
    if not n or not len(keys):
        return np.zeros(len(keys), np.int64)
    start = np.zeros(len(keys), np.int64)
    if len(keys) > 16:
        known = gallop(keys[::16], longer)
        width = np.diff(known, append=n)
        start = (known[:, None] + width[:, None] * np.arange(16) // 16).ravel()[:len(keys)]
        start = np.minimum(start, n - 1)
    up = longer[start] < keys
    # Values before ``low`` are below the key and those from ``high`` on are not.
    low, high = np.where(up, start + 1, 0), np.where(up, n, start)
    far, step = np.arange(len(keys)), 1
    while len(far):
        probe = start[far] + np.where(up[far], step, -step)
        inside = (probe >= 0) & (probe < n)
        far, probe = far[inside], probe[inside]
        less = longer[probe] < keys[far]
        low[far[less]] = probe[less] + 1
        high[far[~less]] = probe[~less]
        far, step = far[less == up[far]], step * 2
    near = np.flatnonzero(low < high)
    while len(near):
        middle = (low[near] + high[near]) // 2
        less = longer[middle] < keys[near]
        low[near[less]] = middle[less] + 1
        high[near[~less]] = middle[~less]
        near = near[low[near] < high[near]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both hold; each ascends without repeats."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    place = gallop(a, b)
    hit = np.flatnonzero(place < len(b))
    hit = hit[b[place[hit]] == a[hit]]
    return hit, place[hit]


class Aligner:
    """Both tokenizers, kept by a Python worker between tasks."""

    def __init__(self, rank_lines: bytes, piece_model: bytes):
        import sentencepiece

        self.a = byte_tokens.tokenizer(rank_lines)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes.fromhex(m[1]) if (m := _BYTE_PIECE.fullmatch(p))
                        else p.replace("▁", " ").encode() for p in pieces]
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        # Each id as text, followed by a comma or by the mark that ends its side of a group.
        n_a, n_b = len(self.a.sizes), len(pieces)
        self.b_first = 2 * n_a
        self.names = [f"{i}{mark}".encode() for n, end in ((n_a, "|"), (n_b, ";"))
                      for i in range(n) for mark in (",", end)]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for the text after a space, or None if bytes get lost."""
        if not text:
            return None
        ids = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, ids)) != b" " + text.encode():
            return None
        return self.a.encode(" " + text), np.array(ids, np.int64)

    def align(self, documents: list[str]) -> list[np.ndarray | list]:
        """Columns ``n_a`` to ``times`` of :data:`ALIGNED`, the last two as one flat list each.

        The texts are laid end to end, so one search aligns them all.
        """
        found = [self.tokens(t) for t in documents]
        held = [f for f in found if f]
        n_a, n_b = (np.array([len(f[side]) if f else 0 for f in found], np.int64)
                    for side in (0, 1))
        a, b = (np.concatenate([f[side] for f in held]).astype(np.int64) if held
                else np.empty(0, np.int64) for side in (0, 1))
        at_a, at_b = common_ends(np.cumsum(self.a.sizes[a]), np.cumsum(self.b_sizes[b]))
        doc = np.searchsorted(np.cumsum(n_a), at_a, "right")
        n_groups = np.bincount(doc, minlength=len(found))

        # Tokens in the order of the groups: a's of a group come after all b's of earlier groups.
        ends_a, ends_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        ends_a[at_a], ends_b[at_b] = True, True
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + np.append(0, at_b + 1)[group_a]] = 2 * a + ends_a
        text[np.arange(len(b)) + (at_a + 1)[group_b]] = self.b_first + 2 * b + ends_b
        digests, end = [], 0
        for n in (n_a + n_b).tolist():
            names = b"".join(map(self.names.__getitem__, text[end:end + n].tolist()))
            digests.append(hashlib.sha256(names[:-1]).hexdigest() if n else "")
            end += n

        links = doc << 40 | b[at_b] * len(self.a.sizes) + a[at_a]
        links, times = np.unique(links, return_counts=True)
        n_pairs = np.bincount(links >> 40, minlength=len(found))
        return [n_a, n_b, n_groups, n_groups, digests, n_pairs, links & (1 << 40) - 1, times]


_aligners: dict[tuple[int, int], Aligner] = {}


def _aligner(*files: bytes) -> Aligner:
    key = tuple(map(hash, files))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*files)
    return _aligners[key]


def align(docs: DataFrame, ranks_file: str, piece_file: str) -> DataFrame:
    """One row per document with the distinct links between its tokens: :data:`ALIGNED`.

    Links are numbers: the second tokenizer's id times the first one's vocabulary size, plus the
    first one's id. ``row`` tells rows with equal ids apart.
    """
    files = []
    for name in (ranks_file, piece_file):
        with open(name, "rb") as f:
            files.append(docs.sparkSession.sparkContext.broadcast(f.read()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*[f.value for f in files])
        row = TaskContext.get().partitionId() << 32
        for part in texts.slices(batches):
            *counts, n_pairs, pairs, times = aligner.align(texts.strings(part))
            ends = pa.array(np.append(0, np.cumsum(n_pairs)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"),
                 *map(pa.array, counts), pa.ListArray.from_arrays(ends, pa.array(pairs)),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
                [c.split()[0] for c in ALIGNED.split(", ")])
            row += part.num_rows

    return docs.select("doc_id", texts.whole().alias("text")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """``pair, n`` and whether ``n`` is the ``highest`` of all pairs with the same second id."""
    counts = (aligned.select(F.inline(F.arrays_zip("pairs", "times")))
              .groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n")))
    second = F.floor(F.col("pair") / vocabulary).alias("second")
    # At most one row per id of the second vocabulary, so it can always be broadcast.
    best = counts.groupBy(second).agg(F.max("n").alias("most"))
    return counts.withColumn("second", second).join(F.broadcast(best), "second").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("highest"))


def count_links(aligned: DataFrame, counts: DataFrame,
                broadcast_pairs: int = BROADCAST_ROWS) -> DataFrame:
    """Per document ``n_best``, its links of highest count, and ``count_sum``, their counts' sum.

    Beyond ``broadcast_pairs`` different pairs, links and their counts are shuffled instead.
    """
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed(
        "pairs", "pair")
    sums = links.join(broadcast_if_small(counts, broadcast_pairs), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("highest"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Links between the 50k byte-level and the 32k piece vocabulary in all documents."""
    ranks = texts.tokenizer_file("byte_bpe_50k.tiktoken")
    aligned = texts.stored(align(texts.documents(spark, folder), ranks,
                                 texts.tokenizer_file("piece_bpe_32k.model")), "aligned")
    with open(ranks, "rb") as f:
        vocabulary = len(byte_tokens.tokenizer(f.read()).sizes)
    return count_links(aligned, texts.stored(pair_counts(aligned, vocabulary), "pair-counts"))
