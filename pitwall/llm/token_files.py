"""Token-id files for training, compressed by a grammar and readable from any position.

Documents are encoded in ascending ``doc_id`` order, each followed by an end id, and stored as blocks
of about a million ids. A block is compressed by Re-Pair: frequent pairs of neighbouring ids are
replaced by new symbols, again and again. It stores each rule with the number of ids it stands
for, so a reader can skip to any document and expand only the symbols that cover it.

The files are Parquet with one block per row, so any storage that Spark writes can hold them.
Missing and empty texts have only the end id. Rows without a ``doc_id`` come first, and rows that
repeat one stay together. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm import texts
from pitwall.session import fresh_work_dir

#: Ids after which a block ends. A longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: Fewest occurrences of a pair that gets a rule, and most rules made in one round.
LEAST_COUNT, RULES_A_ROUND = 24, 2048
#: A round that shortens a block by less than this share is the last one.
LEAST_GAIN = 0.03
#: Encoded words that a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 800_000

BLOCKS = ("shard int, first_id long, n_ids long, doc_ids array<long>, lengths array<int>, "
          "symbols binary, rules binary, rule_lengths binary, rounds array<int>")


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols; those from ``rounds[0]`` on stand for the pairs in ``rules``.

    Rules of one round lie between two entries of ``rounds`` and use only earlier symbols.
    """

    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    rounds: list[int]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        for low, high in list(zip(self.rounds, self.rounds[1:]))[::-1]:
            made = (symbols >= low) & (symbols < high)
            at = np.flatnonzero(made)
            if len(at):
                pairs = self.rules[symbols[at] - self.rounds[0]]
                symbols = np.repeat(symbols, made.astype(np.int8) + 1)
                at = at + np.arange(len(at))
                symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
        return symbols

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, expanding only the symbols that cover them."""
        sizes = np.ones(len(self.symbols), np.int64)
        made = self.symbols >= self.rounds[0]
        sizes[made] = self.lengths[self.symbols[made] - self.rounds[0]]
        ends = np.cumsum(sizes)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        begin = ends[a] - sizes[a] if a < len(ends) else start
        return self.expand(self.symbols[a:b])[start - begin:stop - begin]


def _place(pairs: np.ndarray) -> np.ndarray:
    """The place of each pair in a table of hashes."""
    return (pairs * 0x9E3779B1 >> 20) & 0x3FFFF


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs by new symbols until a round gains little."""
    s = ids.astype(np.int32)
    first = int(s.max(initial=0)) + 1
    rounds, rules, lengths = [first], [np.empty((0, 2), np.int32)], np.empty(0, np.int64)
    while len(s) > 1:
        pair = s[:-1].astype(np.int64) << 32 | s[1:]
        # Count in a table of hashes first; only pairs in well-filled places are counted exactly.
        place = _place(pair)
        often = np.bincount(place, minlength=1 << 18)[place] >= LEAST_COUNT
        found, counts = np.unique(pair[often], return_counts=True)
        found, counts = found[counts >= LEAST_COUNT], counts[counts >= LEAST_COUNT]
        if len(found) > RULES_A_ROUND:
            found = np.sort(found[np.argpartition(counts, -RULES_A_ROUND)[-RULES_A_ROUND:]])
        if not len(found):
            break
        # Only pairs that share a place with a chosen one can be a hit.
        chosen = np.zeros(1 << 18, bool)
        chosen[_place(found)] = True
        at = np.flatnonzero(chosen[place])
        rule = np.searchsorted(found, pair[at])
        hit = found[np.minimum(rule, len(found) - 1)] == pair[at]
        at, rule = at[hit], rule[hit]
        # Of hits that overlap, every second one from the left is replaced.
        order = np.arange(len(at))
        first_of_run = np.append(True, np.diff(at) != 1)
        even = (order - np.maximum.accumulate(np.where(first_of_run, order, 0))) % 2 == 0
        at, rule = at[even], rule[even]
        gain = len(at) / len(s)
        new = np.stack([found >> 32, found & 0xFFFFFFFF], axis=1).astype(np.int32)
        known = np.concatenate([np.ones(first, np.int64), lengths])
        lengths = np.concatenate([lengths, known[new[:, 0]] + known[new[:, 1]]])
        s[at] = rule + rounds[-1]
        s = np.delete(s, at + 1)
        rules.append(new)
        rounds.append(rounds[-1] + len(new))
        if gain < LEAST_GAIN:
            break
    return Grammar(s, np.concatenate(rules), lengths, rounds)


#: Letters, symbols and digits that a word of plain Latin text, in lower case, is made of.
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+|[0-9]")
_NOT_PLAIN = r"[^!-&(-~À-ÖØ-öø-ÿ]"


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space, so that each word stands alone.

    Most tokenizers of this kind ignore case and take letters, symbols and digits apart. With such
    a one, the model encodes each part of plain words only once; other words, such as those with
    apostrophes or other scripts, go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        #: Stands between words that are encoded in one call.
        self.mark_id, self.mark = next(iter(special.items()), (-1, None))
        self.known: dict[str, bytes] = {}
        self.not_plain = re.compile("|".join([_NOT_PLAIN, *map(re.escape, special.values())]))
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(192, 256))}
        probe = "Ab1.É22!?xß{}-öÀÀ"
        if b"".join(map(self._part, _PARTS.findall(probe.lower()))) != self._ids(probe).tobytes():
            self.not_plain = re.compile("")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.translate(self.letters)
        ids = [t.id for t in self.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, words: list[str]) -> None:
        """Encode new words."""
        known, odd = self.known, self.not_plain.search
        for word in words:
            if not odd(word):
                parts = _PARTS.findall(word.lower())
                for part in parts:
                    if part not in known:
                        known[part] = self._part(part)
                known[word] = b"".join([known[part] for part in parts])
        self._learn_odd([w for w in words if w not in known])

    def _learn_odd(self, words: list[str]) -> None:
        """Encode words by the whole tokenizer, all but those that hold the mark in one call."""
        alone = [w for w in words if self.mark is None or self.mark in w]
        self.known.update((w, self._ids(w).tobytes()) for w in alone)
        rest = [w for w in words if w not in self.known]
        if not rest:
            return
        ids = self._ids((self.mark or "").join(rest))
        marks = np.flatnonzero(ids == self.mark_id)
        data = ids.tobytes()
        self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(
            rest, [0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)]))

    def encode(self, documents: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each document."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        words = [t.replace("\n", " ").split(" ") for t in documents]
        self.learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def _block(shard: int, before: int, ids: list, lengths: list[int], data: list[bytes]
           ) -> pa.RecordBatch:
    g = compress(np.frombuffer(b"".join(data), "<u4"))
    row = {"shard": shard, "first_id": before, "n_ids": sum(lengths), "doc_ids": ids,
           "lengths": lengths, "symbols": g.symbols.tobytes(), "rules": g.rules.tobytes(),
           "rule_lengths": g.lengths.tobytes(), "rounds": g.rounds}
    types = {"shard": pa.int32(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()),
             "rounds": pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in row.items()],
                                      list(row))


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode every whole text and write the ids in ascending ``doc_id`` order to ``folder``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(definition.value), TaskContext.get().partitionId()
        before, ids, lengths, data = 0, [], [], []
        for part in texts.slices(batches):
            for doc_id, found in zip(part.column("doc_id").to_pylist(),
                                     encoder.encode(texts.strings(part))):
                ids.append(doc_id)
                data.append(found + end)
                lengths.append(len(data[-1]) // 4)
            if sum(lengths) >= BLOCK_IDS:
                yield _block(shard, before, ids, lengths, data)
                before += sum(lengths)
                ids, lengths, data = [], [], []
        if ids:
            yield _block(shard, before, ids, lengths, data)

    (docs.select("doc_id", texts.whole().alias("text")).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS).write.parquet(folder))


def grammar(block: dict) -> Grammar:
    """The grammar of a stored block."""
    return Grammar(np.frombuffer(block["symbols"], np.int32),
                   np.frombuffer(block["rules"], np.int32).reshape(-1, 2),
                   np.frombuffer(block["rule_lengths"], np.int64), list(block["rounds"]))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the stored ids.

    ``start`` counts the ids of all documents before it. The shards' totals, one row for each
    task that wrote, are summed up first.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    offsets = totals.select("shard", (F.sum("total").over(Window.orderBy("shard"))
                                      - F.col("total")).alias("offset"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                g = grammar(block)
                data = g.expand(g.symbols).astype("<u4").tobytes()
                ends = np.cumsum(block["lengths"])
                starts = (ends - block["lengths"]).tolist()
                crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["shard"]] * len(crcs), pa.int32()),
                     pa.array(block["doc_ids"], pa.int64()),
                     pa.array(np.array(starts, np.int64) + block["first_id"]),
                     pa.array(block["lengths"], pa.int64()), pa.array(crcs, pa.int64())],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = blocks.mapInArrow(run, "shard int, doc_id long, start long, n_tokens long, "
                                  "ids_crc32 long")
    return rows.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' ids to a new folder and return what the files hold per document."""
    files = fresh_work_dir(spark, "token-files")
    write(texts.documents(spark, folder), files, texts.tokenizer_file("word_bpe_49k.json"))
    return read_index(spark, files)
