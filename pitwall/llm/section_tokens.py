"""Token counts of the sections of documents.

A document is encoded once as a whole, because its tokens differ from those of its parts encoded
alone. The tokens' spans are then matched with the sections' spans. A token that crosses a boundary
counts for the section that holds its middle byte (of two middle bytes, the first), so the
sections' counts add up to the document's.

A section is a line with its line feed. A missing or empty text has one empty section without
tokens. Repeated rows are counted alike; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import texts
from pitwall.llm.bpe import PIECES

SECTIONS = "doc_id long, section int, start long, end long, n_tokens long"

_encoders: dict[int, tuple] = {}


def _encoder(rank_lines: bytes) -> tuple:
    """An encoder and the number of bytes of each token, kept by a worker between tasks."""
    import tiktoken

    key = hash(rank_lines)
    if key not in _encoders:
        _encoders.clear()
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(t) for t in ranks]
        _encoders[key] = (tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks,
                                            special_tokens={}), sizes)
    return _encoders[key]


def count_by_span(token_bytes: np.ndarray, section_bytes: np.ndarray) -> np.ndarray:
    """Tokens per section, given the lengths of both, which cover the same text."""
    ends = np.cumsum(token_bytes)
    middle = (ends - token_bytes + ends - 1) // 2
    section = np.searchsorted(np.cumsum(section_bytes), middle, "right")
    return np.bincount(section, minlength=len(section_bytes))


def count_sections(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, section, start, end`` (in characters, end exclusive) and ``n_tokens``."""
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoder(ranks.value)
        for part in texts.slices(batches):
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for text in texts.strings(part):
                # Line feeds alone end a section; the text's last line may have none.
                lines = [line + "\n" for line in text.split("\n")]
                lines[-1] = lines[-1][:-1]
                lines = lines if lines[-1] or len(lines) == 1 else lines[:-1]
                chars = np.fromiter(map(len, lines), np.int64, len(lines))
                held = chars if text.isascii() else np.array([len(x.encode()) for x in lines])
                tokens = np.asarray(encoding.encode_to_numpy(text, disallowed_special=()))
                ends = np.cumsum(chars)
                for column, values in zip(columns, (
                        np.arange(len(lines), dtype=np.int32), ends - chars, ends,
                        count_by_span(sizes[tokens.astype(np.int64)], held))):
                    column.append(values)
            each = np.array([len(c) for c in columns[0]])
            ids = part.column("doc_id").take(pa.array(np.repeat(np.arange(len(each)), each)))
            yield pa.RecordBatch.from_arrays(
                [ids, *[pa.array(np.concatenate(c)) for c in columns]],
                ["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select("doc_id", texts.whole().alias("text")).mapInArrow(run, SECTIONS)


def document_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of all documents with the 50k byte-level vocabulary."""
    return count_sections(texts.documents(spark, folder),
                          texts.tokenizer_file("byte_bpe_50k.tiktoken"))
