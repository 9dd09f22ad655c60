"""Tokenizing operators against the tokenizer libraries, with exact round trips."""

from __future__ import annotations

import base64
import random
import string
import time
import zlib

import numpy as np
import tiktoken
from corpusrows import ODD_TEXTS, documents, prose
from tokenizers import Tokenizer

from pitwall.llm import bpe, section_tokens, texts, token_files
from pitwall.session import fresh_work_dir


def _encoding():
    with open(texts.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


def test_byte_bpe_equals_the_library_and_decodes_exactly(spark):
    all_texts = ODD_TEXTS + prose(20)
    file, expected = texts.tokenizer_file("byte_bpe_50k.tiktoken"), _encoding()
    docs = documents(spark, all_texts, token_ids="clash")
    encoded = bpe.encode(docs, file)
    got = {r.doc_id: r for r in encoded.collect()}
    back = {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded, file).collect()}
    for i, t in enumerate(all_texts, 1):
        assert got[i].token_ids == expected.encode_ordinary(t or ""), i
        assert got[i].n_tokens == len(got[i].token_ids)
        assert back[i] == (t or "").encode()
    assert bpe.round_trip(docs.limit(0), file).count() == 0


def test_section_counts_add_up(spark):
    all_texts = ODD_TEXTS + ["ab\ncd\n\nef", "\n"]
    rows = section_tokens.count_sections(documents(spark, all_texts, section="clash"),
                                         texts.tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    encoding = _encoding()
    for i, t in enumerate(all_texts, 1):
        mine = sorted((r.section, r.start, r.end, r.n_tokens) for r in rows if r.doc_id == i)
        t = t or ""
        assert "".join(t[a:b] for _, a, b, _ in mine) == t
        assert all(t[a:b].count("\n") <= 1 for _, a, b, _ in mine)
        assert sum(n for *_, n in mine) == len(encoding.encode_ordinary(t))


def test_a_crossing_token_counts_where_its_middle_is():
    # Spans 0-1, 1-6 and 6-9: the second token's middle byte is 3, in the second section.
    assert section_tokens.count_by_span(np.array([1, 5, 3]), np.array([3, 4, 2])).tolist() == [1, 1, 1]
    assert section_tokens.count_by_span(np.array([2]), np.array([1, 1])).tolist() == [1, 0]


def test_grammar_reads_any_range():
    r = np.random.default_rng(5)
    for ids in (np.array([], "<u4"), np.array([7], "<u4"), np.full(999, 3, "<u4"),
                r.integers(0, 30, 30_000).astype("<u4")):
        g = token_files.compress(ids)
        assert (g.expand(g.symbols) == ids).all()
        for a, b in [(0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids), len(ids))]:
            assert (g.read(a, b) == ids[a:b]).all()
    assert len(g.symbols) < 0.8 * len(ids)


def test_token_files_hold_the_library_ids_in_order(spark):
    all_texts = ODD_TEXTS + prose(50)
    file, folder = texts.tokenizer_file("word_bpe_49k.json"), fresh_work_dir(spark, "test-files")
    token_files.write(documents(spark, all_texts, shard="clash").repartition(7), folder, file)
    rows = sorted(token_files.read_index(spark, folder).collect())
    tokenizer, start = Tokenizer.from_file(file), 0
    for i, (t, row) in enumerate(zip(all_texts, rows, strict=True), 1):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_long_words_take_few_steps():
    r = random.Random(8)
    with open(texts.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        codec = bpe.Codec(f.read())
    words = ["".join(r.choice(letters) for _ in range(n)) for letters, n in (
        (string.ascii_lowercase, 100_000), ("aab", 5000), ("0123", 1500), ("é日", 5000), ("=-", 5000))]
    words += ["".join(r.choice("aeinrst") for _ in range(r.randrange(250))) for _ in range(500)]
    started = time.monotonic()
    encoded = codec.encode(words)
    assert time.monotonic() - started < 60
    expected = _encoding()
    for word, ids in zip(words, encoded):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(word)
