"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority over the hashes of a text's word shingles. Two
fingerprints within the radius agree on at least one of radius + 1 bands of bits, so each band's
value is a bucket that is compared on its own. A bucket's distinct fingerprints are sorted into
tiles by their number of set bits. Tile pairs whose numbers differ by more than the radius can't
hold a link and are skipped; the others are compared exactly with exclusive-or and bit counts.

Linked fingerprints form components, each named by its smallest ``doc_id``. Missing and empty texts
have fingerprint zero and are linked like any other; rows with a missing ``doc_id`` share one.
Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm import texts
from pitwall.llm.components import components
from pitwall.operators.joins import broadcast_if_small

SEED = 42
#: Fingerprints in a tile.
TILE = 512
#: Fingerprint pairs that a task compares at a time.
PAIRS_AT_A_TIME = 2_000_000

_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits that more than half of each text's hashes have.

    Eight bit counters share a 64-bit number, which 255 hashes can't overflow.
    """
    out = np.zeros(len(counts), np.uint64)
    has = np.flatnonzero(counts)
    if not len(has):
        return out
    parts = -(-counts // 255)
    text = np.repeat(np.arange(len(counts)), parts)
    first = np.cumsum(parts) - parts
    begin = (np.cumsum(counts) - counts)[text] + (np.arange(len(text)) - first[text]) * 255
    tally = np.empty((len(has), 8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, begin)
        tally[:, :, bit] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64),
                                           first[has], axis=0)
    majority = tally.reshape(-1, 64) * 2 > counts[has][:, None]
    out[has] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every whole text.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, join = xxhash.xxh64_intdigest, b" ".join
        for part in texts.slices(batches):
            hashes: list[int] = []
            counts = []
            for words in texts.word_lists(part):
                runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else (
                    [words] if words else [])
                before = len(hashes)
                hashes.extend([digest(s, SEED) for s in map(join, runs)])
                counts.append(len(hashes) - before)
            prints = _majority(np.array(hashes, np.uint64), np.array(counts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", texts.whole().alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _bands(radius: int) -> Column:
    """The bits of each of ``radius + 1`` bands, as structs of band number and value."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fingerprint", low)
                              .bitwiseAND((1 << (high - low)) - 1 if high - low < 64 else -1)
                              .alias("value")) for i, (low, high) in enumerate(zip(cuts, cuts[1:]))])


def _near(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the two tiles of each row; what is linked is given as links to its smallest node."""
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        n, m = (np.diff(x.offsets.to_numpy()).astype(np.int64) for x in (left, right))
        a, b = left.flatten(), right.flatten()
        bits, nodes = ([x.field(k).to_numpy() for x in (a, b)] for k in (0, 1))
        at, bt = np.cumsum(n) - n, np.cumsum(m) - m
        block = np.cumsum(n * m) // PAIRS_AT_A_TIME
        for rows in np.split(np.arange(len(n)), np.flatnonzero(np.diff(block)) + 1):
            pairs = n[rows] * m[rows]
            row = np.repeat(rows, pairs)
            k = np.arange(len(row)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            i, j = at[row] + k // m[row], bt[row] + k % m[row]
            close = np.bitwise_count(bits[0][i].view(np.uint64) ^ bits[1][j].view(np.uint64))
            hit = close <= radius
            x, y = nodes[0][i[hit]], nodes[1][j[hit]]
            yield _stars(x[x != y], y[x != y])


def _stars(x: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
    """Links from each node to the smallest that it reaches over the links ``x`` to ``y``."""
    nodes, ends = np.unique(np.concatenate([x, y]), return_inverse=True)
    x, y = np.split(ends, 2)
    least = np.arange(len(nodes))
    while True:
        new = least.copy()
        low = np.minimum(least[x], least[y])
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == least).all():
            break
        least = new
    moved = least != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes[moved]), pa.array(nodes[least[moved]])], ["a", "b"])


def links(classes: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` that join all nodes whose fingerprints lie within ``radius`` bits.

    ``classes`` holds each distinct ``fingerprint`` with its ``node``. No link within the radius is
    lost for the components, though of a linked group only links to its smallest node are given.
    """
    bucket = ["band", "value"]
    order = Window.partitionBy(*bucket, "ones").orderBy("fingerprint")
    tiles = (classes.select("fingerprint", "node", F.inline(_bands(radius)))
             .withColumn("ones", F.bit_count("fingerprint"))
             .withColumn("tile", ((F.row_number().over(order) - 1) / TILE).cast("int"))
             .groupBy(*bucket, "ones", "tile")
             .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members")))
    tiles = texts.stored(tiles, "simhash-tiles")
    other = tiles.select(*[F.col(c).alias(f"other_{c}") for c in tiles.columns])
    ahead = F.col("other_ones") - F.col("ones")
    pairs = tiles.join(other, (F.col("band") == F.col("other_band"))
                       & (F.col("value") == F.col("other_value")) & ahead.between(0, radius)
                       & ((ahead > 0) | (F.col("other_tile") > F.col("tile"))
                          | ((F.col("other_tile") == F.col("tile")) & (F.size("members") > 1))))
    return (pairs.select(F.col("members").alias("left"), F.col("other_members").alias("right"))
            .mapInArrow(lambda batches: _near(batches, radius), "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row."""
    prints = texts.stored(fingerprints(docs, shingle), "simhash-fingerprints")
    classes = texts.stored(prints.groupBy("fingerprint").agg(
        F.coalesce(F.min("doc_id"), F.lit(-1)).alias("node")), "simhash-classes")
    found = components(links(classes, radius))
    named = classes.join(found, "node", "left").select(
        F.col("fingerprint").alias("class"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("class")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


#: Dropped ids up to this number are broadcast; beyond it the documents are shuffled by id.
BROADCAST_IDS = 2_000_000


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each component, the one with the smallest id, with its columns unchanged."""
    found = texts.stored(near_copies(docs, shingle, radius), "simhash-components")
    dropped = found.where("doc_id != component_id").select("doc_id")
    return docs.join(broadcast_if_small(dropped, BROADCAST_IDS), "doc_id", "left_anti") \
        .select(*docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, two or fewer differing bits."""
    return near_copies(texts.documents(spark, folder), 3, 2)
