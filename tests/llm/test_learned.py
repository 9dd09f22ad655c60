"""Learned operators: exact parts against brute force, learned parts on rows they have not seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpusrows import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from pitwall.llm import language_model, private_data, quality_model

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}",
            r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]")


def _strict(text: str) -> list[tuple[int, int, int]]:
    def fine(kind: int, found: str) -> bool:
        digits = [int(c) for c in found if c in "0123456789"]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return (kind == 0 or kind == 1 and all(int(p) < 256 for p in found.split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and luhn % 10 == 0
                or kind == 3 and 9 <= len(digits) <= 15)
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS)
                  for m in re.finditer(p, text) if fine(k, m.group()))


def test_strict_patterns():
    r = random.Random(1)
    for _ in range(20_000):
        text = "".join(r.choice("ab@@..12340_- +()é") for _ in range(r.randrange(1, 50)))
        assert private_data.strict_spans(text) == _strict(text), text


def test_credentials_are_found_without_their_names(spark):
    # Made-up credentials. All but a few are assigned to a telling name, which the trees learn from.
    r = random.Random(2)
    keys = ["".join(r.choice("0123456789abcdef") for _ in range(32)) for _ in range(400)]
    first = len(ODD_TEXTS) + 1
    all_texts = [f"{t} {'password' if i % 100 else 'thing'}={k} in 2015 from chapter12section3 on"
                 for i, (t, k) in enumerate(zip(prose(400, words=20), keys))]
    docs = documents(spark, ODD_TEXTS + all_texts, spans="clash")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in private_data.find(docs).collect()}
    assert len(found) == len(ODD_TEXTS) + len(all_texts)
    assert not any(found[i] for i in range(1, first))
    for i, (t, k) in enumerate(zip(all_texts, keys), first):
        assert k in [t[a:b] for _, a, b in found[i]], i
    assert private_data.find(docs.limit(0)).count() == 0


def test_few_credentials_are_found(spark):
    # Made-up credentials: three among many values that are none.
    keys = ["04dbebab91ab85687d33eeaaf9ac699e", "AKIA" + "B7" * 8, "correcthorsebattery"]
    credentials = [f'a token = "{keys[0]}" here', f"see {keys[1]} here", f"password={keys[2]} here"]
    code = ["sorted(rows, key=lambda row: row)", "login(password=user.password)", "the key: patience"]
    docs = documents(spark, credentials + code
                     + [f"{t} chapter12section3" for t in prose(200, words=20)])
    found = {r.doc_id: r.spans for r in private_data.find(docs).collect()}
    for i, (t, k) in enumerate(zip(credentials, keys), 1):
        assert [t[s.start:s.end] for s in found[i]] == [k]
    assert not any(found[i] for i in range(4, 207))


def test_identifiers_are_no_credentials(spark):
    # Made-up credentials and identifiers, all assigned to names of keys.
    r = random.Random(3)
    keys = ["".join(r.choice("0123456789abcdef") for _ in range(40)) for _ in range(100)]
    plain = ["primary_key: id12345", "cache_key = user_2024", "key: chapter12", "sort_key=created_at_2",
             "foreign_key: customer_orders_2024_archive", "token = 12345678901234567"]
    all_texts = [f'{t} api_key = "{k}"' for t, k in zip(prose(100, words=20), keys)]
    found = {r.doc_id: r.spans for r in private_data.find(documents(spark, plain + all_texts)).collect()}
    assert not any(s.kind == "secret" for i in range(1, 7) for s in found[i])
    for i, (t, k) in enumerate(zip(all_texts, keys), 7):
        assert [t[s.start:s.end] for s in found[i]] == [k]


def test_long_values_are_judged_as_a_whole():
    # A made-up value whose second half differs from its first.
    (_, start, end, _, features), = private_data.proposals("see " + "a" * 5000 + "7B" * 2500, [])
    assert (start, end) == (4, 10004)
    assert features[2:7] == [0.25, 0.25, 0.5, 3 / 10000, 5000 / 10000]


def test_quality_scores_on_unseen_rows(spark):
    good, bad = prose(300, 1), [t.replace(" the ", " ### THE ") for t in prose(300, 2)]
    docs = documents(spark, ODD_TEXTS + good + bad, score="clash", n_words="clash")
    first = len(ODD_TEXTS)
    labels = spark.createDataFrame([(first + i, int(i <= 300)) for i in range(1, 601)],
                                   "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_model.score_documents(
        docs, labels, F.col("doc_id") % 4 == 2).collect()}
    assert len(rows) == first + 600 and all(0 <= r.score <= 1 for r in rows.values())
    unseen = [(r.predicted, int(i <= first + 300)) for i, r in rows.items() if r.held_out and i > first]
    assert sum(a == b for a, b in unseen) >= 0.95 * len(unseen)
    assert rows[1].score == rows[2].score  # missing and empty texts
    none = quality_model.score_documents(docs, labels.limit(0), F.col("doc_id") % 4 == 2)
    assert {r.score for r in none.collect()} == {0.5}


def test_language_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 500)  # so that some words are joined
    r = random.Random(3)
    sides = ["red blue green gray pink".split(), "cat dog cow hen fox".split()]
    sentences = [" ".join(r.choice(sides[k % 2]) for k in range(60)) for _ in range(300)]
    all_texts = ODD_TEXTS + sentences + prose(60)
    docs = documents(spark, all_texts, row="clash", n="clash")
    rows = {x.doc_id: x for x in language_model.score(docs, F.col("doc_id") % 5 == 1).collect()}
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in all_texts]
    counts = Counter(w for i, t in enumerate(tokens, 1) if i % 5 != 1 for w in t)
    n = sum(counts.values())
    for i, t in enumerate(tokens, 1):
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in t)
        assert rows[i][:5] == (i, i % 5 == 1, len(t), sum(counts[w] > 0 for w in t), n)
        assert rows[i].base_score == pytest.approx(base)
    unseen = [rows[i] for i in range(len(ODD_TEXTS) + 1, len(ODD_TEXTS) + 301) if i % 5 == 1]
    # Words of the two sides alternate, which word counts alone can't know.
    assert sum(x.score for x in unseen) > 0.95 * sum(x.base_score for x in unseen)
    assert language_model.score(docs.limit(0), F.lit(False)).count() == 0


def test_probabilities_sum_to_one():
    r = np.random.default_rng(6)
    words = [f"w{i}".encode() for i in range(1500)]
    counts = np.sort(r.integers(1, 900, len(words)))[::-1]
    v = language_model.Vocabulary(words, counts, int(counts.sum()), len(words), r.random(64) + 0.5)
    model = language_model.Model(v, r.normal(0, 0.5, sum(v.sizes)).astype(np.float32))
    # The same two words, then each word that has a choice of its own and each leaf of the others.
    n = v.modelled + len(v.leaves)
    ranks, hashes = np.tile([3, 1200, 0], n), np.tile(v.hashes[[3, 1200, 0]], n)
    ranks[2::3] = [*range(v.modelled), *[-1] * len(v.leaves)]
    hashes[2::3] = [*v.hashes[:v.modelled], *range(len(v.leaves))]
    logs = model.run(ranks, hashes.astype(np.uint32), np.full(n, 3))
    assert np.exp(logs[2::3]).sum() == pytest.approx(1, abs=1e-4)


def test_context_decides_between_infrequent_words(spark):
    # Over a thousand words occur more often than those that follow "left" and "right".
    common = [f"common{i}" for i in range(1100)]
    left, right = ([f"{side}{i}" for i in range(20)] for side in ("port", "starboard"))
    r = random.Random(4)
    pairs = [f"left {a} right {b}" for a, b in zip(left, right)] * 30
    r.shuffle(pairs)
    known = [" ".join(common)] * 40 + [" ".join(pairs[i:i + 20]) for i in range(0, 600, 20)]
    unseen = [" ".join(f"left {a} right {b}" for a, b in zip(*sides))
              for sides in ((left, right), (right, left))]
    docs = documents(spark, unseen + known).coalesce(2)
    usual, swapped = language_model.score(docs, F.col("doc_id") <= 2).orderBy("doc_id").take(2)
    assert usual.base_score == pytest.approx(swapped.base_score)
    assert usual.score > swapped.score + 1
