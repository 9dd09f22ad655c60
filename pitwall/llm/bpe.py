"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A task holds one DuckDB connection with the merge table. New words of a slice of documents become
rows (word, position, token); a recursive query joins neighbouring tokens to the merge table and
contracts each word's leftmost pair of minimum rank until no pair is left. Words are cut between bytes
that no token holds side by side; in those that are still long, a step contracts the pair's other places
too where the outcome is the same. Documents are then put
together from their words' tokens. Decoding joins token rows to the vocabulary and concatenates
them in order. Documents never leave their partition, so the job has no shuffle.

Missing and empty texts have no tokens and decode to an empty text; repeated rows are encoded
alike; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import texts
from pitwall.llm.texts import whole

#: Splits a text into the pieces that are encoded separately.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Encoded chunks that a worker remembers; the memory is emptied when it is full.
REMEMBERED_CHUNKS = 800_000

#: Tokens per word in order. The connection runs one thread and keeps the order of rows, so a
#: row's neighbours are the tokens beside it. ``{chosen}`` says where pairs are contracted.
MERGE_WORDS_SQL = """
WITH RECURSIVE step(word, pos, id, done) AS (
  SELECT word, pos, id, false FROM start_tokens
  UNION ALL
  (WITH paired AS MATERIALIZED (
     SELECT s.word, s.pos, s.id, m.alone, m.merged << 24 | s.pos AS choice
     FROM (SELECT word, pos, id,
                  CASE WHEN lead(word) OVER () = word
                       THEN id::BIGINT << 20 | lead(id) OVER () END AS pair
           FROM step WHERE NOT done) s
     LEFT JOIN merges m ON m.pair = s.pair),
   best AS (SELECT word, min(choice) AS choice FROM paired GROUP BY word),
   {chosen}
   SELECT word, pos, CASE WHEN merges_here THEN (choice >> 24)::INT ELSE id END, choice IS NULL
   FROM (SELECT *, lag(merges_here, 1, false) OVER () AS merged_away FROM chosen)
   WHERE NOT merged_away)
)
SELECT word, id FROM step WHERE done
"""

#: The leftmost place of each word's pair of lowest rank.
LEFTMOST = """
   chosen AS (
     SELECT p.word, p.pos, p.id, b.choice, coalesce(p.choice = b.choice, false) AS merges_here
     FROM paired p LEFT JOIN best b ON p.word = b.word)
"""

#: All places of that pair, unless its token can be part of a pair of lower rank (``alone``). Of
#: places side by side, which share tokens, every second one. Gives the same tokens in fewer steps.
EVERYWHERE = """
   lowest AS (
     SELECT p.word, p.pos, p.id, b.choice, row_number() OVER () AS n,
       coalesce(CASE WHEN p.alone THEN p.choice = b.choice
                ELSE p.choice >> 24 = b.choice >> 24 END, false) AS lowest
     FROM paired p LEFT JOIN best b ON p.word = b.word),
   chosen AS (
     SELECT *, lowest AND (n - coalesce(max(CASE WHEN NOT lowest THEN n END) OVER (
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)) % 2 = 1 AS merges_here
     FROM lowest)
"""

#: Bytes of a word from which on its pairs are contracted everywhere at once.
LONG_WORD = 100

#: Each document's bytes, as characters below 256, from its tokens in order.
DECODE_SQL = """
SELECT doc, string_agg(piece, '') AS bytes
FROM (SELECT doc, unnest(ids) AS id FROM encoded) JOIN vocabulary USING (id)
GROUP BY doc
"""

# A chunk starts before each space that precedes a character other than white space; no piece
# crosses such a place.
_CHUNK = regex.compile(r" (?=\S)")
_UNEVEN_SPACE = re.compile(r" (?=\s|$)")


class Codec:
    """Encoder and decoder for one vocabulary, kept by a Python worker between tasks."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        ranks = self.ranks
        pairs = [(ranks[t[:i]] << 20 | ranks[t[i:]], r) for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        early = {part for pair, merged in pairs for part in (pair >> 20, pair & 0xFFFFF)
                 if part > merged}
        #: Whether a token holds two bytes side by side.
        self.beside = np.zeros((256, 256), bool)
        for token in ranks:
            self.beside[list(token[:-1]), list(token[1:])] = True
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        # Joins keep the order of their left side's rows if the optimizer doesn't swap the sides.
        self.con.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        self._table("merges", pa.table({"pair": pa.array([p for p, _ in pairs], pa.int64()),
                                        "merged": pa.array([m for _, m in pairs], pa.int64()),
                                        "alone": pa.array([m in early for _, m in pairs])}))
        self._table("vocabulary", pa.table({
            "id": pa.array(ranks.values(), pa.int32()),
            "piece": pa.array([t.decode("latin-1") for t in ranks], pa.string())}))
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces = regex.compile(PIECES)
        self.known: dict[str, bytes] = {}
        self.heads: dict[str, bytes] = {}

    def _table(self, name: str, rows: pa.Table) -> None:
        self.con.register("given", rows)
        self.con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.con.unregister("given")

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        first = np.append(True, (np.diff(word) > 0) | ~self.beside[data[:-1], data[1:]])
        starts, part = np.flatnonzero(first), np.cumsum(first) - 1
        self.con.register("start_tokens", pa.table({
            "word": part.astype(np.int32),
            "pos": (np.arange(len(data)) - starts[part]).astype(np.int32), "id": self.first[data]}))
        longest = np.diff(starts, append=len(data)).max()
        out = self.con.sql(MERGE_WORDS_SQL.format(
            chosen=EVERYWHERE if longest >= LONG_WORD else LEFTMOST)).to_arrow_table()
        self.con.unregister("start_tokens")
        part = out["word"].to_numpy()
        ids = out["id"].to_numpy()[np.argsort(part, kind="stable")].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word[starts[part]], minlength=len(words))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, new: set[str]) -> dict[str, bytes]:
        """Tokens of chunks: each piece is a token of its own or is merged from its bytes."""
        split = {chunk: self.pieces.findall(chunk) for chunk in new}
        pieces = list({p for found in split.values() for p in found})
        data = [p.encode() for p in pieces]
        tokens = {p: self.ranks[d].to_bytes(4, "little")
                  for p, d in zip(pieces, data) if d in self.ranks}
        rest = [(p, d) for p, d in zip(pieces, data) if p not in tokens]
        tokens.update(zip([p for p, _ in rest], self.merge([d for _, d in rest])))
        return {chunk: b"".join([tokens[p] for p in found]) for chunk, found in split.items()}

    def encode(self, documents: list[str]) -> list[bytes]:
        """Token ids of each document, as little-endian unsigned 32-bit integers."""
        chunks = [_CHUNK.split(t) if _UNEVEN_SPACE.search(t) else t.split(" ")
                  for t in documents]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        known = self.known
        new = set().union(*(c[1:] for c in chunks)).difference(known)
        found = self.learn({" " + c for c in new} | {c[0] for c in chunks})
        known.update((c, found[" " + c]) for c in new)
        return [found[c[0]] + b"".join(map(known.__getitem__, c[1:])) for c in chunks]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each document's token ids stand for."""
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
        flat = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        self.con.register("encoded", pa.table({
            "doc": np.arange(len(encoded), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}))
        out = self.con.sql(DECODE_SQL).to_arrow_table()
        self.con.unregister("encoded")
        result = [b""] * len(encoded)
        for doc, text in zip(out["doc"].to_pylist(), out["bytes"].to_pylist()):
            result[doc] = text.encode("latin-1")
        return result


_codecs: dict[str, Codec] = {}


def _codec(rank_lines: bytes) -> Codec:
    key = hashlib.sha256(rank_lines).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(rank_lines)
    return _codecs[key]


def _apply(rows: DataFrame, column: str, ranks_file: str, schema: str,
           step: Callable[[Codec, pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Run ``step`` over slices of ``rows``; the rank file travels with the job as a broadcast."""
    with open(ranks_file, "rb") as f:
        ranks = rows.sparkSession.sparkContext.broadcast(f.read())
    names = [c.strip().split(" ")[0] for c in schema.split(",")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for part in texts.slices(batches, column):
            yield pa.RecordBatch.from_arrays(step(codec, part), names)

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of each whole text: ``doc_id, source, n_tokens, token_ids`` (array of int)."""
    def step(codec: Codec, part: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.encode(texts.strings(part))
        lengths = np.array([len(i) // 4 for i in ids], np.int64)
        flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return [part.column("doc_id"), part.column("source"), pa.array(lengths),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]

    return _apply(docs.select("doc_id", "source", whole().alias("text")), "text", ranks_file,
                  "doc_id long, source string, n_tokens long, token_ids array<int>", step)


def decode(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """The UTF-8 bytes of each row's ``token_ids``: ``doc_id, decoded``."""
    def step(codec: Codec, part: pa.RecordBatch) -> list[pa.Array]:
        ids = [np.array(i or [], "<u4").tobytes() for i in part.column("token_ids").to_pylist()]
        return [part.column("doc_id"), pa.array(codec.decode(ids), pa.binary())]

    def sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_arrays(step(codec, batch.slice(at, 256)),
                                                 ["doc_id", "decoded"])

    with open(ranks_file, "rb") as f:
        ranks = tokens.sparkSession.sparkContext.broadcast(f.read())
    return tokens.select("doc_id", "token_ids").mapInArrow(sized, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode every whole text, decode its ids, and return digests of both per document.

    Columns: ``doc_id, n_tokens, ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256``, which equals the digest of the text's UTF-8 bytes.
    """
    def step(codec: Codec, part: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.encode(texts.strings(part))
        return [part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(b).hexdigest() for b in codec.decode(ids)], pa.string())]

    return _apply(docs.select("doc_id", whole().alias("text")), "text", ranks_file,
                  "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", step)


def documents_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`round_trip` over the documents table with the 50k byte-level vocabulary."""
    return round_trip(texts.documents(spark, folder),
                      texts.tokenizer_file("byte_bpe_50k.tiktoken"))
