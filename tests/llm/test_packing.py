"""Packing against the tokenizer library and against the smallest number of sequences."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpusrows import ODD_TEXTS, documents, prose
from tokenizers import Tokenizer

from pitwall.llm import packing, texts


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(spark):
    all_texts = ODD_TEXTS + prose(60)
    docs = documents(spark, all_texts, piece="clash", sequence_id="clash")
    cut = packing.cut_documents(docs, texts.tokenizer_file("byte_bpe_50k.tiktoken"), 2, 256)
    rows = packing.pack(cut, 256, documents=256, attention=256**2).collect()
    library = Tokenizer.from_file(texts.tokenizer_file("byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, t in enumerate(all_texts, 1):
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        mine = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // 256)))
        assert [r.start for r in mine] == [0, *np.cumsum([r.length for r in mine])[:-1]]
        assert all(r.length == 256 for r in mine[1:]) and sum(r.length for r in mine) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length]) for r in mine)
    for held in by_sequence.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [0, *np.cumsum([r.length for r in held])[:-1]]
        assert sum(r.length for r in held) <= 256
    least = -(-sum(r.length for r in rows) // 256)
    assert len(by_sequence) <= 1.05 * least, (len(by_sequence), least)


def test_every_capacity_holds_and_repeated_rows_stay(spark):
    rng = np.random.default_rng(5)
    lengths = [int(n) for n in rng.integers(1, 100, 500)] + [7] * 200
    rows = [(1, 0, 0, n) for n in lengths]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long")
    packed = packing.pack(pieces, 100, documents=3, attention=6000).collect()
    assert sorted(r.length for r in packed) == sorted(lengths)
    held = defaultdict(list)
    for r in packed:
        held[r.sequence_id].append(r.length)
    for h in held.values():
        assert sum(h) <= 100 and len(h) <= 3
        # A piece that alone costs more than the bound is on its own.
        assert sum(n * n for n in h) <= 6000 or len(h) == 1


def _fewest(lengths: list[int], capacity: int) -> int:
    """The smallest number of sequences, by trying every choice."""
    best = len(lengths)

    def place(i: int, free: list[int]) -> None:
        nonlocal best
        if len(free) >= best:
            return
        if i == len(lengths):
            best = len(free)
            return
        for s in range(len(free)):
            if free[s] >= lengths[i]:
                place(i + 1, [*free[:s], free[s] - lengths[i], *free[s + 1:]])
        place(i + 1, [*free, capacity - lengths[i]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(8))
def test_at_most_one_sequence_more_than_the_best_packing(seed):
    lengths = np.random.default_rng(seed).integers(1, 16, 9)
    sequence, _ = packing.best_fit(lengths, (20, 20, 400), (1, 0.1, 0.1))
    assert sequence.max() + 1 <= _fewest(lengths.tolist(), 20) + 1


def test_an_empty_table_and_blocks_of_any_size(spark):
    docs = documents(spark, ["a", "b"])
    cut = packing.cut_documents(docs.limit(0), texts.tokenizer_file("byte_bpe_50k.tiktoken"), 2, 8)
    assert packing.pack(cut, 8, 8, 64).count() == 0
    batches = [pa.record_batch({"x": pa.array(range(n), pa.int32())}) for n in (0, 5, 12, 3)]
    assert [b.num_rows for b in packing._blocks(batches, 8)] == [8, 8, 4]
