"""Quality rules, source mixing and the whole pipeline on small tables."""

from __future__ import annotations

import re

import corpus_pipeline
import pytest
from corpusrows import ODD_TEXTS, documents, prose

from pitwall.llm import mixing, quality_rules
from pitwall.session import fresh_work_dir


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found: dict = {}
    for w in windows:
        found[w] = found.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdicts(spark):
    junk = " ".join(["#$% ||| word"] * 10 + prose(1, 9))
    all_texts = ODD_TEXTS + prose(60) + [junk, "a b c d e f g " * 20]
    docs = documents(spark, all_texts, counts="clash", limits="clash", kept="clash")
    rows = {r.document.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, t in enumerate(all_texts, 1):
        assert tuple(rows[i].counts)[:5] == _counts(t), i
        n, *_, repeated = _counts(t)
        assert rows[i].counts.base_failed == (n < 50 or 100 * repeated > 50 * n)
    kept = {i for i, r in rows.items() if r.kept}
    assert kept == set(range(len(ODD_TEXTS) + 1, len(ODD_TEXTS) + 61))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_the_mix_reaches_its_targets(spark):
    names = ["a"] * 30 + ["b"] * 400 + ["c"] * 100 + [None] * 50
    all_texts = ODD_TEXTS + prose(len(names) - len(ODD_TEXTS))
    docs = documents(spark, all_texts, source=lambda i: names[i - 1], size="clash", target="clash")
    rows = mixing.mix(docs).collect()
    total, by_source = sum(r["size"] for r in rows), {}
    for r in rows:
        taken = by_source.setdefault(r.document.source, [0, r.source_size, r.target])
        taken[0] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    assert sum(t for _, _, t in by_source.values()) == pytest.approx(total)
    assert by_source["a"][2] == 3 * by_source["a"][1]  # stops at three times its size
    for taken, _, target in by_source.values():
        assert abs(taken - target) <= 80
    again = {(r.document.doc_id, r["copies"]) for r in mixing.mix(docs.repartition(9)).collect()}
    assert again == {(r.document.doc_id, r["copies"]) for r in rows}
    assert mixing.repeat_documents(docs).columns == docs.columns


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 0)],
                                  "source string, source_size long")
    got = {r.source: r.target for r in mixing._targets(sizes, (5, 2, 1), 3).collect()}
    # Source a stops at 300 words; b and c share the other 1800 as 2 to 1. The fourth has no words.
    assert got == {"a": 300, "b": pytest.approx(1200), "c": pytest.approx(600), None: 0}


def test_key_ranges_stay_small_at_low_quality(spark, monkeypatch):
    # Tables of numbers all have the lowest quality weight.
    docs = documents(spark, [f"{i} 12 345 6789 0 11" for i in range(3000)])
    held, stored = [], mixing.texts.stored

    def watched(rows, purpose):
        if purpose == "mixing-sizes":
            held.extend(r["count"] for r in rows.groupBy("range").count().collect())
        return stored(rows, purpose)

    monkeypatch.setattr(mixing.texts, "stored", watched)
    assert sum(r["size"] * r["copies"] for r in mixing.mix(docs).collect()) == 6 * 3000
    assert sum(held) == 3000 and max(held) <= 10


def test_the_pipeline_runs_its_stages_in_order(spark):
    folder = fresh_work_dir(spark, "test-corpus")
    good = prose(60, words=200)
    documents(spark, good + ["too short", None] + good[:10] + [good[20] + " more"]).write.parquet(
        f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.n_tokens == len(r.token_ids) > 0 for r in rows)
    # Of equal texts the last stays, and short ones are gone.
    assert {r.doc_id for r in rows} <= set(range(11, 61)) | set(range(63, 74))


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, stage):
    assert stage(spark, documents(spark, ["x"]).limit(0), "").count() == 0
