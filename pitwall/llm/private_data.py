"""Personal data and credentials in texts.

Strict patterns find email and IP addresses, card and phone numbers. Beyond them, generous generators
propose overlapping spans: values with digits, assigned values and wide groups of digits. Boosted
trees score each proposal by its format and its surroundings, and thresholds calibrated for
precision select those that are added as ``secret`` or ``number``. Credentials that their form proves
are always added, however few there are.

The trees learn from proposals whose verdict is known from their form: numbers that strict patterns
accept, values of a known credential format, passwords, and long random-looking values assigned to a
name such as ``api_key``. Other values of such names, like ``primary_key: id12345``, prove nothing. The
features leave these names and checks out, so that similar values elsewhere are found as well. The
trees learn from a sample with as many proposals of each verdict as possible; all others calibrate
the thresholds.

Missing and empty texts have no spans; repeated rows get equal results; columns other than
``doc_id`` and ``text`` are ignored. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import texts, trees

KINDS = ("email", "ip", "card", "phone", "secret", "number")
SECRET, NUMBER = 4, 5

#: Expected number of proposals that the trees learn from, at most.
MAX_LEARNT = 20_000
#: What a proposal's form says of it.
UNKNOWN, LIKELY, PROVEN = 0, 1, 2
#: Steps of a score in which proposals are counted, for each unit of its log-odds.
STEPS = 20
#: Share of selected proposals that must be right among those that calibrate and one wrong one more,
#: so that few examples count as weak evidence.
PRECISION = 0.98

# A match can start only where a run of its first characters starts or the last match ended, so long
# runs are read once. Possessive quantifiers change no match here: what follows never overlaps.
_EMAIL = regex.compile(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
                       r"(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_VALUE = re.compile(r"[A-Za-z0-9+/_-]{8,}+")
_ASSIGNED = re.compile(r"(?<![A-Za-z_])([A-Za-z_]++) ?[=:] ?[\"']?([^\s\"']{6,}+)")
_WIDE_NUMBER = re.compile(r"\+?[0-9](?:[ ().-]{0,3}[0-9]){6,}+")

_SECRET_NAMES = re.compile(r"pass(word|wd|phrase)?|pwd|(\w+_)?(token|secret|key)", re.IGNORECASE)
_KEY_FORMAT = re.compile(r"AKIA[0-9A-Z]{16}")
_DIGITS = re.compile(r"[0-9]++")
_LETTER_BY_DIGIT = re.compile(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")
_CODE = re.compile(r"[()\[\]{}<>]")
_PASSWORD = re.compile(r"pass|pwd", re.IGNORECASE)

FEATURES = 11
_PROPOSALS = ("array<struct<kind:int,start:int,end:int,label:int,features:array<float>>>")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the strict patterns accept, in order."""
    spans = []
    if "@" in text:
        spans += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _digits(m.group())
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 9 <= len(_digits(m.group())) <= 15]
    return sorted(spans)


def _features(text: str, start: int, end: int, kind: int) -> list[float]:
    """Format of the span, then what surrounds it."""
    span = text[start:end]
    n, counts = len(span), Counter(span)
    # Each run of digits has two borders, except at the ends of the span.
    borders = 2 * len(_DIGITS.findall(span)) - ("0" <= span[0] <= "9") - ("0" <= span[-1] <= "9")
    before, after = text[max(0, start - 12):start], text[end:end + 12]
    return [kind, n, sum(counts[c] for c in "0123456789") / n,
            sum(k for c, k in counts.items() if c.isupper()) / n,
            sum(k for c, k in counts.items() if c.islower()) / n, len(counts) / n, borders / n,
            len(set(span.lower()) - set("0123456789abcdef")),
            float(before.rstrip("\"' ")[-1:] in ("=", ":")), len(_digits(before)),
            len(_digits(after))]


def _looks_random(value: str) -> bool:
    """Whether a value is long and changes between letters and digits as often as random ones do."""
    return len(value) >= 16 and len(_LETTER_BY_DIGIT.findall(value)) >= len(value) / 8


def _is_proven(name: str, assigned: str, value: str) -> bool:
    """Whether a value assigned to a secret's name is a credential, not prose, code or an identifier.

    "The key: patience", ``key=lambda``, ``password=user.password`` and ``cache_key = user_2024`` are
    none. ``assigned`` is what stands between the name and the value.
    """
    quoted = assigned[-1] in "\"'"
    if value[0] in "$<{%" or not quoted and _CODE.search(value):
        return False
    if _PASSWORD.match(name):
        return bool(_digits(value)) or "=" in assigned and not _PASSWORD.search(value)
    return _looks_random(value)


def proposals(text: str, strict: list[tuple[int, int, int]]) -> list[tuple]:
    """``(kind, start, end, label, features)`` of all proposed spans."""
    found: dict[tuple[int, int, int], int] = {}
    for token in _WITH_DIGIT.finditer(text):
        for m in _VALUE.finditer(text, token.start(), token.end()):
            if _digits(m.group()):
                known = _KEY_FORMAT.fullmatch(m.group())
                found[SECRET, m.start(), m.end()] = PROVEN if known else UNKNOWN
    if "=" in text or ":" in text:
        for m in _ASSIGNED.finditer(text):
            proven = _SECRET_NAMES.fullmatch(m.group(1)) and _is_proven(
                m.group(1), text[m.end(1):m.start(2)], m.group(2))
            label = PROVEN if proven else UNKNOWN
            key = SECRET, m.start(2), m.end(2)
            found[key] = max(label, found.get(key, UNKNOWN))
    at = 0
    for m in _WIDE_NUMBER.finditer(text):
        while at < len(strict) and strict[at][2] <= m.start():
            at += 1
        known = at < len(strict) and strict[at][0] < m.end()
        found[NUMBER, m.start(), m.end()] = LIKELY if known else UNKNOWN
    return [(kind, start, end, label, _features(text, start, end, kind))
            for (kind, start, end), label in found.items()]


@dataclass(frozen=True)
class Selector:
    """Trees that score proposals and the least score of each kind that is selected."""

    trees: list
    thresholds: dict[int, int]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of each row in whole steps."""
        p = np.clip(trees.probability(self.trees, features), 1e-12, 1 - 1e-12)
        return np.floor(np.log(p / (1 - p)) * STEPS).astype(np.int64)

    def select(self, rows: list[dict], scores: np.ndarray, strict: list[tuple[int, int, int]]
               ) -> list[tuple[int, int, int]]:
        """Proven and selected proposals that overlap no better one and no strict span.

        A secret may hold strict spans, such as digits that happen to look like a card number.
        """
        good = sorted((r["label"] != PROVEN, -s, r["start"], r["end"], r["kind"])
                      for r, s in zip(rows, scores.tolist())
                      if r["label"] == PROVEN or s >= self.thresholds.get(r["kind"], np.inf))
        if not good:
            return []
        size = max([g[3] for g in good] + [s[2] for s in strict]) + 2
        known, taken, within = np.zeros(size, bool), np.zeros(size, bool), np.zeros(size, int)
        for start, _, end in strict:
            known[start:end] = True
            within[start + 1] += 1
            within[end] -= 1
        within = np.cumsum(within)  # strict spans that would be cut in two at each place
        added = []
        for _, _, start, end, kind in good:
            clash = (within[start] or within[end] or known[start:end].all() if kind == SECRET
                     else known[start:end].any())
            if not clash and not taken[start:end].any():
                taken[start:end] = True
                added.append((start, kind, end))
        return added


def thresholds(counts: Iterable[tuple[int, int, int, int]]) -> dict[int, int]:
    """The least score of each kind down to which enough proposals are right.

    ``counts`` has the kind, the score, and the numbers of all and of right proposals with both.
    """
    found, seen = {}, {}
    for kind, score, n, right in sorted(counts, key=lambda c: -c[1]):
        n, right = np.add(seen.get(kind, (0, 0)), (n, right)).tolist()
        seen[kind] = n, right
        if right >= PRECISION * (n + 1):
            found[kind] = score
    return found


def _fit(found: DataFrame, max_learnt: int) -> Selector:
    """Learn from a sample of the proposals and calibrate on all others."""
    proposed = found.select("doc_id", F.inline("proposed")).withColumn(
        "right", F.col("label") != UNKNOWN)
    sizes = proposed.groupBy("kind", "right").count().collect()
    if not sizes:
        return Selector([], {})
    share = F.lit(0)
    for size in sizes:
        part = min(0.5, max_learnt / len(sizes) / size["count"])
        share = F.when((F.col("kind") == size["kind"]) & (F.col("right") == size["right"]),
                       int(part * (1 << 40))).otherwise(share)
    learnt = F.pmod(F.xxhash64("doc_id", "kind", "start", "end"), F.lit(1 << 40)) < share
    sample = proposed.where(learnt).toPandas().sort_values(["doc_id", "start", "end", "kind"])
    selector = Selector(trees.boost(
        np.array(sample["features"].tolist(), float).reshape(-1, FEATURES),
        sample["right"].to_numpy(float)), {})

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("kind"), batch.column("right"),
                 pa.array(selector.scores(x.reshape(-1, FEATURES)))], ["kind", "right", "score"])

    counts = (proposed.where(~learnt).select("kind", "right", "features")
              .mapInArrow(scored, "kind int, right boolean, score long").groupBy("kind", "score")
              .agg(F.count("*").alias("n"), F.count_if("right").alias("n_right")).collect())
    return Selector(selector.trees, thresholds(map(tuple, counts)))


def find(docs: DataFrame, max_learnt: int = MAX_LEARNT) -> DataFrame:
    """``doc_id`` and ``spans``: an array of ``kind, start, end`` by start, then kind."""
    def propose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches):
            strict, proposed = [], []
            for text in texts.strings(part):
                spans = strict_spans(text)
                strict.append([dict(zip(("start", "kind", "end"), s)) for s in spans])
                proposed.append([dict(zip(("kind", "start", "end", "label", "features"), p))
                                 for p in proposals(text, spans)])
            number = pa.int32()
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array(strict, pa.list_(pa.struct(
                    [("start", number), ("kind", number), ("end", number)]))),
                pa.array(proposed, pa.list_(pa.struct(
                    [("kind", number), ("start", number), ("end", number), ("label", number),
                     ("features", pa.list_(pa.float32()))])))], ["doc_id", "strict", "proposed"])

    found = texts.stored(docs.select("doc_id", texts.whole().alias("text")).mapInArrow(
        propose, "doc_id long, strict array<struct<start:int,kind:int,end:int>>, proposed "
        + _PROPOSALS), "private-data")
    selector = _fit(found, max_learnt)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            proposed = batch.column("proposed").to_pylist()
            x = np.array([p["features"] for rows in proposed for p in rows], float)
            scores = selector.scores(x.reshape(-1, FEATURES))
            ends = np.cumsum([len(rows) for rows in proposed])
            spans = []
            for rows, strict, end in zip(proposed, batch.column("strict").to_pylist(),
                                         ends.tolist()):
                kept = [(s["start"], s["kind"], s["end"]) for s in strict]
                kept += selector.select(rows, scores[end - len(rows):end], kept)
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(kept)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "spans"])

    return found.mapInArrow(
        choose, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digest of each document's strict spans, and all its spans."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    strict = of(*KINDS[:4])
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return find(texts.documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
