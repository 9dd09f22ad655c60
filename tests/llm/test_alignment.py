"""Alignment of two tokenizers against a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from corpusrows import ODD_TEXTS, documents, prose
from tokenizers import Tokenizer

from pitwall.llm import alignment, texts

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def _ends(tokens: list[bytes]) -> list[int]:
    return np.cumsum([len(t) for t in tokens]).tolist()


def _expected(all_texts: list) -> list[tuple]:
    """Counts and groups of each text from the libraries' own tokens."""
    a_lib = Tokenizer.from_file(texts.tokenizer_file("byte_bpe_50k.json"))
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_file=texts.tokenizer_file(PIECES))
    alphabet = {chr(c): bytes([b]) for b, c in _byte_letters().items()}
    links, shown = [], []
    for text in all_texts:
        a = a_lib.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_lib.encode(text or "")
        a_bytes = [b"".join(alphabet[c] for c in a_lib.id_to_token(i)) for i in a]
        b_bytes = [bytes.fromhex(p[3:5]) if p.startswith("<0x") else p.replace("▁", " ").encode()
                   for p in map(b_lib.id_to_piece, b)]
        if not text or b"".join(b_bytes) != b" " + text.encode():
            links.append([])
            shown.append((0, 0, ""))
            continue
        end_a, end_b = _ends(a_bytes), _ends(b_bytes)
        common = sorted(set(end_a) & set(end_b))
        groups, last = [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if last < e <= end)
                                   for ids, ends in ((a, end_a), (b, end_b))))
            last = end
        links.append([(i, j) for i, e in zip(a, end_a) for j in [dict(zip(end_b, b)).get(e)]
                      if j is not None])
        shown.append((len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for found in links for pair in found)
    most: Counter = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, len(found), len(found), sum(counts[p] == most[p[1]] for p in found),
             sum(counts[p] for p in found), digest)
            for found, (n_a, n_b, digest) in zip(links, shown)]


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return dict(zip(plain, plain)) | {b: 256 + i for i, b in enumerate(rest)}


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 0])
def test_links_and_groups_equal_a_plain_comparison(spark, broadcast_pairs):
    all_texts = [t for t in ODD_TEXTS if len(t or "") < 10_000] + prose(25) + [
        "<|endoftext|> </s> <0x41> ▁ ", " leading", "日本語 and Ελλάδα", "\x00nul", "tab\there"]
    docs = documents(spark, all_texts, pairs="clash", row="clash")
    aligned = texts.stored(alignment.align(docs, texts.tokenizer_file(RANKS),
                                           texts.tokenizer_file(PIECES)), "test-aligned")
    counts = alignment.pair_counts(aligned, 50_256)
    rows = alignment.count_links(aligned, counts, broadcast_pairs).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(rows) == len(all_texts)
    assert [got[i] for i in range(1, len(all_texts) + 1)] == _expected(all_texts)


def test_galloping_equals_binary_search():
    rng = np.random.default_rng(1)
    for _ in range(300):
        keys, longer = (np.unique(rng.integers(0, rng.choice([30, 900, 9000]), rng.integers(0, 700)))
                        for _ in range(2))
        assert (alignment.gallop(keys, longer) == np.searchsorted(longer, keys)).all()
        a, b = alignment.common_ends(keys, longer)
        assert keys[a].tolist() == longer[b].tolist() == sorted({*keys.tolist()} & {*longer.tolist()})


def test_an_empty_table_has_no_rows(spark):
    aligned = alignment.align(documents(spark, ["a"]).limit(0), texts.tokenizer_file(RANKS),
                              texts.tokenizer_file(PIECES))
    assert alignment.count_links(aligned, alignment.pair_counts(aligned, 50_256)).count() == 0
