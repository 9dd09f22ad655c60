"""Pack documents into as few training sequences of a fixed number of tokens as possible.

Documents are encoded, closed by an end id and cut only if they are longer than a sequence. Each
piece then asks for three things at once: tokens, a place among the documents of a sequence, and
attention cost (the square of its length). Vector best-fit places the longest pieces first, each
into the open sequence that has room in every respect and is left with the smallest weighted norm
of free capacity.

Texts never leave the task that encodes them. What travels is one short row per piece, dealt evenly
over tasks in a random order, so that every block that is packed on its own holds a fair mix of
lengths. A block has at most one sequence more than it would need within a larger one, so the
number of sequences hardly depends on the number of blocks.

Missing and empty texts have only the end id and are packed like others; repeated rows are packed as
often as they occur; an empty table gives no rows; columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_tokens, texts

#: Pieces that are packed together, and the pieces of a task.
BLOCK_PIECES, TASK_PIECES = 1 << 14, 1 << 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, ranks_file: str, end_id: int, tokens: int) -> DataFrame:
    """Pieces of every encoded document with its end id: ``doc_id, piece, start, length, ids_crc32``.

    A document of more than ``tokens`` ids is cut so that all pieces but the first are full.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokens.tokenizer(ranks.value).encode
        for part in texts.slices(batches):
            rows, pieces = [], []
            for row, text in enumerate(texts.strings(part)):
                ids = np.append(encode(text), end_id).astype("<u4")
                ends = range((len(ids) - 1) % tokens + 1, len(ids) + 1, tokens)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append(row)
                    pieces.append((piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            piece, start, length, crc = np.array(pieces, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", texts.whole().alias("text")).mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, capacity: Sequence[float],
             weights: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and its offset there.

    ``capacity`` and ``weights`` are those of tokens, documents and attention cost. A piece that
    fits no sequence, even an empty one, has a sequence of its own.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    least = lengths[order[-1]] if len(order) else 0
    scale = np.sqrt(weights) / capacity
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) * scale[:, None]
    # Free capacity and numbers of the open sequences, in the first ``n`` columns.
    free, name, n, made = np.empty((3, len(lengths))), np.empty(len(lengths), np.int64), 0, 0
    full = np.asarray(capacity, float) * scale
    used = np.zeros(len(lengths), np.int64)
    for i in order:
        left = free[:, :n] - demand[:, i, None]
        norm = np.einsum("ij,ij->j", left, left)
        norm[left.min(axis=0) < -1e-9] = np.inf
        best = int(norm.argmin()) if n else 0
        if not n or norm[best] == np.inf:
            best, n = n, n + 1
            free[:, best], name[best], made = full, made, made + 1
        s = name[best]
        sequence[i], offset[i] = s, used[s]
        used[s] += lengths[i]
        free[:, best] -= demand[:, i]
        if capacity[0] - used[s] < least:
            # No piece fits any more; the last open sequence takes its column.
            n -= 1
            free[:, best], name[best] = free[:, n], name[n]
    return sequence, offset


def _blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of ``rows`` rows, the last one shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            yield table.slice(0, rows)
            held = table.slice(rows).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def pack(pieces: DataFrame, tokens: int, documents: int, attention: float,
         weights: Sequence[float] = (1.0, 0.1, 0.1)) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, within all three capacities of a sequence.

    ``pieces`` has ``doc_id, piece, start, length`` and any other columns. ``documents`` bounds the
    pieces of a sequence and ``attention`` the sum of their squared lengths.
    """
    pieces = texts.stored(pieces, "pieces")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema
                        if f.name not in ("sequence_id", "offset"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block in _blocks(batches, BLOCK_PIECES):
            sequence, offset = best_fit(block["length"].to_numpy(), (tokens, documents, attention),
                                        weights)
            yield from (block.append_column("sequence_id", pa.array(sequence + first))
                        .append_column("offset", pa.array(offset)).combine_chunks().to_batches())
            first += int(sequence.max()) + 1

    tasks = -(-pieces.count() // TASK_PIECES) or 1
    return (pieces.drop("sequence_id", "offset").repartition(tasks)
            .sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "start")
            .mapInArrow(run, columns + ", sequence_id long, offset long"))


def document_sequences(spark: SparkSession, folder: str, tokens: int = 1024) -> DataFrame:
    """All documents packed into sequences of ``tokens`` tokens, by the 50k byte-level vocabulary.

    The capacities for documents and attention are those that a sequence of single tokens and one
    of a single document need, so the number of tokens alone decides how many sequences there are.
    """
    pieces = cut_documents(texts.documents(spark, folder),
                           texts.tokenizer_file("byte_bpe_50k.tiktoken"), end_id=2, tokens=tokens)
    return pack(pieces, tokens, documents=tokens, attention=tokens**2)
