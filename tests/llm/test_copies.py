"""Exact and near copies against brute force over all pairs."""

from __future__ import annotations

import hashlib

import pytest
import xxhash
from corpusrows import ODD_TEXTS, documents, prose

from pitwall.llm import exact_dedup, simhash


def test_exact_copies(spark):
    all_texts = ODD_TEXTS + prose(30) + prose(30) + ["the same"] * 2500
    rows = exact_dedup.mark_copies(documents(spark, all_texts).repartition(5)).collect()
    groups: dict = {}
    for i, t in enumerate(all_texts, 1):
        groups.setdefault(t or "", []).append(i)
    assert len(rows) == len(all_texts)
    for r in rows:
        t = all_texts[r.document.doc_id - 1] or ""
        assert (r.keep_id, r.group_size) == (max(groups[t]), len(groups[t]))
        assert r.kept == (r.document.doc_id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_one_of_repeated_rows_stays(spark):
    docs = documents(spark, ["x", None], kept="clash", document="clash")
    kept = exact_dedup.drop_copies(docs.union(docs).union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def _fingerprint(text: str | None, n: int = 3) -> int:
    words = (text or "").encode().lower().split()
    runs = [words[i:i + n] for i in range(len(words) - n + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius", [0, 2])
def test_near_copies_link_as_all_pairs_would(spark, radius):
    base = prose(40, words=300)
    near = [t + f" more{i % 3}" for i, t in enumerate(base)]
    all_texts = ODD_TEXTS + base + near + base[:5]
    prints = [_fingerprint(t) for t in all_texts]
    least = list(range(len(prints)))
    for _ in prints:
        least = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= radius)
                 for p in prints]
    rows = simhash.near_copies(documents(spark, all_texts), 3, radius).collect()
    assert sorted(map(tuple, rows)) == [(i + 1, f"{p:016x}", least[i] + 1)
                                        for i, p in enumerate(prints)]
    kept = simhash.drop_near_copies(documents(spark, all_texts, fingerprint="clash"), 3, radius)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({a + 1 for a in least})
