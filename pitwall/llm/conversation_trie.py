"""The trie of all conversation starts, with how many conversations share each one.

A node stands for a sequence of first turns; its members are the conversations that begin with it. The
turns of a conversation become a path of digests. Sorted paths put all members of a node next to each
other, so the table is cut at sampled splitters, and each shard is sorted and read once.

A node can reach over a cut only if the splitter there begins with it. The splitters' own trie, the
skeleton, is therefore broadcast: a shard finishes every other node by itself, and for skeleton
nodes it gives partial figures, which are summed over the shards. Paths are cut together with
conversation ids, so even a conversation that very many repeat is spread over shards.

A conversation is one row of 20 bytes a turn; texts are not kept. A shard's reader holds the open nodes
and those children that wait for their parent's smallest member. Hashing the members that end at one node
is sequential by nature: for skeleton nodes one task reads their ids in long strings, one after another.

Missing roles and texts count as empty. Turns without a number come first, and turns with equal numbers
are put in a fixed order by their digests; repeated rows are turns of their own. Conversations without
turns are members of the root alone. An empty table has no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import texts

#: Turns of a shard, most shards, and most turns of a splitter. The last two bound the skeleton.
SHARD_TURNS, MOST_SHARDS, SPLITTER_TURNS = 1 << 20, 4096, 256
#: Sampled paths for each splitter, and ids in a string of ends.
SAMPLES, ENDS = 64, 1 << 14
#: Bytes of a turn's digest.
UNIT = 16

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
#: ``skeleton`` is the node of a partial row, ``parent`` the skeleton node above a finished one.
#: ``ends`` holds ids of members that end at a skeleton node, in the order of ``shard`` and ``part``.
SHARD_ROWS = NODES + ", skeleton int, parent int, shard int, part long, ends string"


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: a digest and a number of words for each turn, in order.

    ``conversations`` may name further ids, which have no turns.
    """
    role, text = texts.whole("role"), texts.whole("text")
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256),
                         1, 2 * UNIT)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        rows = conversations.select("conv_id").distinct().join(rows, "conv_id", "full")
    return rows.select(
        "conv_id",
        F.coalesce(F.unhex(F.array_join(F.col("t.digest"), "")), F.lit(b"")).alias("path"),
        F.coalesce(F.col("t.words"), F.array().cast("array<int>")).alias("words"))


@dataclass
class Skeleton:
    """Splitters in order, and the trie of their paths; a parent comes before its children."""

    splitters: list[tuple[bytes, int]] = field(default_factory=list)
    child: dict[tuple[int, bytes], int] = field(default_factory=dict)
    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    words: list[int] = field(default_factory=lambda: [0])

    def add(self, path: bytes, words: list[int], conv_id: int) -> None:
        """Cut the table before this path and conversation."""
        self.splitters.append((path, conv_id))
        node = 0
        for depth, n in enumerate(words):
            key = node, path[depth * UNIT:(depth + 1) * UNIT]
            if key not in self.child:
                self.child[key] = len(self.parent)
                self.parent.append(node)
                self.depth.append(depth + 1)
                self.words.append(n)
            node = self.child[key]


def skeleton_of(rows: DataFrame, shards: int) -> Skeleton:
    """The skeleton of about ``shards`` shards with equal numbers of turns."""
    found = Skeleton()
    if shards < 2:
        return found
    sample = texts.sampled(rows, shards * SAMPLES, "conv_id").select(
        F.substring("path", 1, SPLITTER_TURNS * UNIT).alias("path"), "conv_id",
        F.slice("words", 1, SPLITTER_TURNS).alias("words"), (F.size("words") + 1).alias("size"))
    sample = sorted(((bytes(r.path), r.conv_id, r.words, r.size) for r in sample.toLocalIterator()),
                    key=lambda r: r[:2])
    share, seen = sum(r[3] for r in sample) / shards, 0
    for path, conv_id, words, size in sample:
        if seen // share < (seen + size) // share and seen:
            found.add(path, words, conv_id)
        seen += size
    return found


class _Node:
    """An open node: its members so far and what its finished children add up to."""

    __slots__ = ("words", "skeleton", "conv_id", "n_convs", "n_children", "n_leaves", "saved",
                 "ends", "waiting")

    def __init__(self, words: int, skeleton: int | None):
        self.words, self.skeleton, self.conv_id = words, skeleton, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends, self.waiting = None, []

    def meet(self, conv_id: int, n: int) -> None:
        self.n_convs += n
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)


class _Shard:
    """Reads the sorted paths of one shard and gives :data:`SHARD_ROWS`."""

    def __init__(self, number: int, skeleton: Skeleton):
        self.number, self.skeleton = number, skeleton
        self.path, self.open, self.rows, self.part = b"", [_Node(0, 0)], [], 0

    def read(self, path: bytes, words: list[int], conv_id: int) -> None:
        same, most = 0, min(len(path), len(self.path))
        while same < most and path[same:same + UNIT] == self.path[same:same + UNIT]:
            same += UNIT
        self.close(same // UNIT + 1)
        for depth in range(same // UNIT, len(words)):
            above = self.open[-1].skeleton
            self.open.append(_Node(words[depth], None if above is None else self.skeleton.child.get(
                (above, path[depth * UNIT:(depth + 1) * UNIT]))))
        self.path, node = path, self.open[-1]
        node.meet(conv_id, 1)
        if node.skeleton is None:
            if node.ends is None:
                node.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                node.ends.update(b",%d" % conv_id)
        else:
            node.ends = node.ends or []
            node.ends.append(str(conv_id))
            if len(node.ends) == ENDS:
                self._give_ends(node)

    def _give_ends(self, node: _Node) -> None:
        if node.ends:
            self.rows.append((None,) * 8 + (node.skeleton, None, self.number, self.part,
                                            ",".join(node.ends)))
            self.part, node.ends = self.part + 1, None

    def close(self, depth: int) -> None:
        """Finish open nodes until ``depth`` are left."""
        while len(self.open) > depth:
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            if node.skeleton is not None:
                self._give_ends(node)
                self.rows.append((node.conv_id, None, None, node.n_convs, node.n_children,
                                  node.n_leaves, node.saved, None, node.skeleton, None, None, None,
                                  None))
            else:
                node.n_leaves = node.n_leaves or 1
                node.saved += (node.n_convs - 1) * node.words
                self.rows.extend((*row[:2], node.conv_id, *row[3:]) for row in node.waiting)
                row = (node.conv_id, len(self.open), None, node.n_convs, node.n_children,
                       node.n_leaves, node.saved, (node.ends or hashlib.sha256()).hexdigest(),
                       None, above.skeleton, None, None, None)
                (self.rows if above.skeleton is not None else above.waiting).append(row)
                above.n_children += 1
            if above:
                above.meet(node.conv_id, node.n_convs)
                above.n_leaves += node.n_leaves
                above.saved += node.saved


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, f.type) for column, f in zip(zip(*rows), schema)], schema=schema)


def _arrow(columns: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])


def read_shards(rows: DataFrame, skeleton: Skeleton) -> DataFrame:
    """:data:`SHARD_ROWS` of paths that are dealt by the splitters and sorted in each shard."""
    sent = rows.sparkSession.sparkContext.broadcast(skeleton)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters = sent.value.splitters
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
            shard = pa.array([bisect_right(splitters, key) for key in keys], pa.int32())
            yield batch.append_column("shard", shard)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, shard = _arrow(SHARD_ROWS), None
        for batch in batches:
            for number, *row in zip(*(batch[c].to_pylist()
                                      for c in ("shard", "path", "words", "conv_id"))):
                if shard is None or shard.number != number:
                    if shard:
                        shard.close(0)
                        yield _batch(shard.rows, schema)
                    shard = _Shard(number, sent.value)
                shard.read(*row)
                if len(shard.rows) >= ENDS:
                    yield _batch(shard.rows, schema)
                    shard.rows = []
        if shard:
            shard.close(0)
            yield _batch(shard.rows, schema)

    return (rows.mapInArrow(deal, "conv_id long, path binary, words array<int>, shard int")
            .repartitionById(len(skeleton.splitters) + 1, "shard")
            .sortWithinPartitions("shard", "path", "conv_id").mapInArrow(read, SHARD_ROWS))


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each skeleton node from its sorted strings of ids."""
    schema, node, digest = _arrow("skeleton int, ends_sha256 string"), None, None
    for batch in batches:
        for skeleton, ends in zip(batch["skeleton"].to_pylist(), batch["ends"].to_pylist()):
            if skeleton == node:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                yield _batch([(node, digest.hexdigest())], schema)
            node, digest = skeleton, hashlib.sha256(ends.encode())
    if digest:
        yield _batch([(node, digest.hexdigest())], schema)


def skeleton_nodes(shard_rows: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The finished skeleton nodes in their order, from sums over all shards."""
    partial = shard_rows.where(F.col("skeleton").isNotNull())
    sums = {r.skeleton: r for r in partial.groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()}
    ends = partial.where(F.col("ends").isNotNull()).select("skeleton", "shard", "part", "ends")
    hashes = dict(ends.repartition("skeleton").sortWithinPartitions("skeleton", "shard", "part")
                  .mapInArrow(_hash_ends, "skeleton int, ends_sha256 string").collect())
    if not sums:
        return []
    n = len(skeleton.parent)
    children = [sums[i].n_children for i in range(n)]
    leaves, saved = ([getattr(sums[i], c) for i in range(n)] for c in ("n_leaves", "saved_tokens"))
    for parent in skeleton.parent[1:]:
        children[parent] += 1
    # Shards have added up all other nodes below; what skeleton nodes add themselves goes up here.
    own_leaves = [int(c == 0) for c in children]
    own_saved = [(sums[i].n_convs - 1) * skeleton.words[i] for i in range(n)]
    for i in range(n - 1, 0, -1):
        own_leaves[skeleton.parent[i]] += own_leaves[i]
        own_saved[skeleton.parent[i]] += own_saved[i]
    nothing = hashlib.sha256().hexdigest()
    return [(sums[i].conv_id, skeleton.depth[i], sums[skeleton.parent[i]].conv_id if i else None,
             sums[i].n_convs, children[i], leaves[i] + own_leaves[i], saved[i] + own_saved[i],
             hashes.get(i, nothing)) for i in range(n)]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie of conversation starts: :data:`NODES`.

    A node is named by its smallest member ``conv_id`` and its ``depth``. ``n_leaves`` counts the
    childless nodes of its subtree, and ``saved_tokens`` the words that its subtree's nodes need not
    hold again for each further member. ``ends_sha256`` is the digest of the ascending, comma-joined
    ids of the members that end there.
    """
    rows = texts.stored(paths(turns, conversations), "conversation-paths")
    size = rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    skeleton = skeleton_of(rows, min(-(-size // shard_turns), MOST_SHARDS))
    shard_rows = texts.stored(read_shards(rows, skeleton), "conversation-nodes")
    top = skeleton_nodes(shard_rows, skeleton)
    spark = turns.sparkSession
    above = spark.createDataFrame([(i, r[0]) for i, r in enumerate(top)], "parent int, above long")
    names = [c.split()[0] for c in NODES.split(", ")]
    finished = shard_rows.where(F.col("skeleton").isNull()).join(
        F.broadcast(above), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*names)
    return finished.unionByName(spark.createDataFrame(top, NODES))
