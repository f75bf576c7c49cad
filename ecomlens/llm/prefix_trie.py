"""The prefix trie of conversations: which openings are shared, by how many, and what that saves.

A node stands for a sequence of first turns; the conversations that start with it are its
members. In sorted order the members of a node are neighbours, so conversations are dealt out
by ranges of their turns. Only the prefixes at the cuts between two ranges, the skeleton, have
members in several ranges. Every task gets the trie of the skeleton, finishes all other nodes
of its range in one pass, and hands on partial sums for the skeleton's nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.llm.tables import saved

# Bytes of a turn's key in a path.
KEY = 16
# Conversation ids that are joined into one row on their way to a skeleton node's digest.
IDS_PER_ROW = 50_000
ROWS_PER_BATCH = 10_000

SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
# Finished nodes have no number; rows with one are parts of a skeleton node.
FOUND = f"node long, part long, place long, ends string, words long, parent long, depth long, parent_conv_id long, ends_sha256 string, {SUMS}"
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): a digest of KEY bytes and the number of words for each turn, in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("key"), words.alias("words")).alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
                .select("conv_id", F.unhex(F.array_join("t.key", "")).alias("path"), F.col("t.words").alias("words")))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    high = min(len(a), len(b)) // KEY
    if a[:high * KEY] == b[:high * KEY]:
        return high
    low = 0
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * KEY:middle * KEY] == b[low * KEY:middle * KEY]:
            low = middle
        else:
            high = middle
    return low


class Skeleton:
    """The trie of the prefixes at the cuts; node 0 is the root, and parents precede children."""

    def __init__(self, prefixes: list[bytes]):
        self.children: dict[tuple[int, bytes], int] = {}
        self.parents, self.depths = [-1], [0]
        for prefix in prefixes:
            node = 0
            for i in range(0, len(prefix), KEY):
                step = (node, prefix[i:i + KEY])
                if step not in self.children:
                    self.children[step] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(self.depths[node] + 1)
                node = self.children[step]


class OpenNode:
    """A node on the path that is being read; ``number`` is its place in the skeleton, if any."""

    __slots__ = ("number", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "waiting")

    def __init__(self, number: int | None, words: int):
        self.number, self.words = number, words
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0
        self.ends = None if number is None else []
        self.waiting: list[tuple] = []  # finished children, until this node's smallest member is known

    def joined(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n


def range_nodes(part: int, rows: Iterator[tuple[int, bytes, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of FOUND for one range, whose conversations come sorted by path and conv_id."""
    empty = hashlib.sha256().hexdigest()
    places = 0

    def ended(node: OpenNode) -> tuple:
        nonlocal places
        places += 1
        ids, node.ends = ",".join(map(str, node.ends)), []
        return (node.number, part, places, ids, 0, None, None, None, None, None, 0, 0, 0, 0)

    def close(depth: int) -> Iterator[tuple]:
        node, above = stack.pop(), stack[-1] if stack else None
        if above:
            above.joined(node.conv_id, node.n_convs)
        if node.number is not None:
            if node.ends:
                yield ended(node)
            yield (node.number, part, 0, None, node.words, None, depth, None, None,
                   node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved)
            return
        for parent, d, digest, sums in node.waiting:
            yield (None, part, 0, None, 0, parent, d, node.conv_id, digest, *sums)
        node.n_leaves += not node.n_children
        node.saved += (node.n_convs - 1) * node.words
        sums = (node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved)
        digest = node.ends.hexdigest() if node.ends else empty
        above.n_children += 1
        above.n_leaves += node.n_leaves
        above.saved += node.saved
        if above.number is None:
            above.waiting.append((None, depth, digest, sums))
        else:
            yield (None, part, 0, None, 0, above.number, depth, None, digest, *sums)

    stack, last = [OpenNode(0, 0)], b""
    for conv_id, path, words in rows:
        common = shared_turns(last, path)
        while len(stack) > common + 1:
            yield from close(len(stack) - 1)
        for d in range(common, len(path) // KEY):
            number = skeleton.children.get((stack[-1].number, path[d * KEY:(d + 1) * KEY]))
            stack.append(OpenNode(number, words[d]))
        node, last = stack[-1], path
        node.joined(conv_id, 1)
        if node.number is None:
            if node.ends:
                node.ends.update(b",%d" % conv_id)
            else:
                node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.append(conv_id)
            if len(node.ends) >= IDS_PER_ROW:
                yield ended(node)
    while stack:
        yield from close(len(stack) - 1)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple] = []
    for row in rows:
        buffer.append(row)
        if len(buffer) == ROWS_PER_BATCH:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*buffer), schema)], schema=schema)
            buffer = []
    if buffer:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*buffer), schema)], schema=schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """(first column, the other columns' values row by row) for runs of equal first values."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    row = next(rows, None)

    def run(first) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == first:
            yield row[1:]
            row = next(rows, None)

    while row is not None:
        yield row[0], run(row[0])


def _arrow(kind: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[t]) for name, t in (c.split() for c in kind.split(", "))])


def _cut_prefixes(ranges: DataFrame) -> list[bytes]:
    """The turns that both neighbours of each cut between two ranges share: one prefix per range, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, before = (batch.column(c).to_pylist() for c in ("first", "before"))
            yield pa.record_batch([batch.column("part"), pa.array([a[:KEY * shared_turns(a, b or b"")] for a, b in zip(first, before)], pa.binary())],
                                  ["part", "prefix"])

    ends = ranges.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    # One row per range, so a single window over all of them is small.
    cuts = ends.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("before"))
    return [bytes(r.prefix) for r in cuts.mapInArrow(run, "part long, prefix binary").orderBy("part").collect()]


def _skeleton_nodes(found: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The skeleton's nodes as rows of RESULT with their number: the ranges' parts added up, then
    passed from children to parents."""
    parts = (found.filter("node is not null and ends is null").groupBy("node")
                  .agg(F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
                       *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    # At most as many rows as the cuts' prefixes have turns.
    nodes = {r.node: r.asDict() for r in parts.collect()}
    for k in sorted(nodes, reverse=True):
        node, above = nodes[k], nodes.get(skeleton.parents[k])
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["depth"], node["parent_conv_id"] = skeleton.depths[k], above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for node, run in _runs(batches):
                digest = hashlib.sha256()
                for k, (ids,) in enumerate(run):
                    digest.update(b"," * (k > 0) + ids.encode())
                yield node, digest.hexdigest()
        yield from _batches(rows(), _arrow("node long, ends_sha256 string"))

    ends = (found.filter("ends is not null").repartition("node").sortWithinPartitions("node", "part", "place")
                 .select("node", "ends").mapInArrow(digests, "node long, ends_sha256 string"))
    columns = ["node", *[c for c in RESULT if c != "ends_sha256"]]
    rows = found.sparkSession.createDataFrame([tuple(n[c] for c in columns) for n in nodes.values()], ", ".join(f"{c} long" for c in columns))
    return rows.join(ends, "node", "left").select("node", *[c for c in RESULT if c != "ends_sha256"],
                                                  F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of all conversations, the textless root included.

    ``turns`` needs conv_id, turn, role and text; a conversation's turns are ordered by
    ``turn``, null first, and equal ones by a digest of role and text. A null role or text counts as empty.
    Repeated rows are turns of their own. ``ids`` (conv_id) adds conversations that may have
    no turns; they are members of the root alone. An empty table has no nodes.

    Returns conv_id (the smallest member, which with depth names the node), depth,
    parent_conv_id (conv_id of the parent; null for the root), n_convs (members), n_children,
    n_leaves (childless nodes of the subtree, itself included), saved_tokens (words that need
    no second reading if each node's last text is read once for all members, over the subtree)
    and ends_sha256 (digest of the ids, ascending and comma-joined, of members without further turns).
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = saved(conversation_paths(turns, ids), "conversation-paths")
    # The ids split a group of equal conversations over several ranges.
    ranges = saved(paths.repartitionByRange(parts, "path", "conv_id").withColumn("part", F.spark_partition_id().cast("long")), "conversation-ranges")
    skeleton = Skeleton(_cut_prefixes(ranges))
    shared = spark.sparkContext.broadcast(skeleton)  # no larger than the prefixes at the cuts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part, members in _runs(batches) for row in range_nodes(part, members, shared.value))
        yield from _batches(rows, _arrow(FOUND))

    found = saved(ranges.select("part", "conv_id", "path", "words").repartition(parts, "part")
                        .sortWithinPartitions("part", "path", "conv_id").mapInArrow(run, FOUND), "trie-nodes")
    top = saved(_skeleton_nodes(found, skeleton), "trie-skeleton")
    above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    rest = found.filter("node is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return top.select(*RESULT).unionByName(rest.select(*RESULT))
