"""Exact Jaccard self-join of documents on word shingles, by grouped shingle counts.

Shingles are hashed into groups. The counts per group make a document a point, and the sum of
the coordinate-wise minima of two points bounds the overlap of their sets from above. Only
pairs that this bound lets through are compared shingle by shingle.

The groups also deal the work out. Two sets that reach the threshold differ in at most ``k``
shingles, so of ``k + 1`` groups at least one holds the same shingles in both. Documents
meet in a block for each such group, never in one task for all, and each block is searched
with a packed R-tree over its points. Blocks above a fixed weight are cut into tiles, so that
no task holds a whole group of copies. No pair is missed, sampled or capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.llm.tables import saved
from ecomlens.llm.words import mix, shingle_sets, slices
from ecomlens.operators.graph import components_of_links
from ecomlens.operators.marks import marked

# Set sizes are split into ranges that grow by this factor.
SIZE_STEP = 1.25
# Ways to group the shingles of a set that leaves too many groups empty.
GROUPINGS = 8
# Shingles that one side of a tile holds at most, on average.
TILE_SHINGLES = 2_000_000
# Points in a leaf of the R-tree.
LEAF = 32
# Fewest and most groups of the counts that are kept for a document; longer ones have more.
FEWEST_GROUPS, MOST_GROUPS = 128, 4096


def size_ranges(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(range number, groups, empty groups that may be left out) in which a set of ``size`` has to appear.

    A set appears in its own range and in every higher one where a partner can still reach the
    threshold. With ``k`` the largest possible difference of two similar sets of the range
    and ``e`` groups that may be left out, there are k + 1 + 2e groups: two similar sets agree
    in at least 2e + 1 of them, and in e + 1 that neither leaves out.
    """
    out = []
    number = int(np.floor(np.log(max(size, 1)) / np.log(SIZE_STEP)))
    for r in count(number - 1):
        low, high = np.ceil(SIZE_STEP ** r), np.ceil(SIZE_STEP ** (r + 1)) - 1
        if percent * low > 100 * size:
            return out
        differing = int(2 * high * (100 - percent) // (100 + percent))
        if size <= high and differing > 0:
            left_out = 1 + differing // 8
            out.append((r, differing + 1 + 2 * left_out, left_out))


def groupings(number: int, groups: int, left_out: int) -> int:
    """How many groupings are tried in a size range: one if even its largest sets leave too many groups empty."""
    return GROUPINGS if groups * np.exp(-SIZE_STEP ** (number + 1) / groups) <= left_out else 1


def block_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """One key per size range and group, from the shingles the group holds, and the number of
    keys that the set shares with each similar one at least.

    Empty groups are alike in sets that have nothing in common, so they give no key. A set with too
    many of them is grouped anew by another hash, and has the keys of all groupings up to the
    first that suits it. Two similar sets both have those of the first that suits either. Only
    where none does, the last one's empty groups give keys too.
    """
    keys, shared = [np.empty(0, np.uint64)], []
    for number, groups, left_out in size_ranges(len(shingles), percent):
        last = groupings(number, groups, left_out) - 1
        for attempt in range(last + 1):
            hashed = mix(shingles + np.uint64(attempt)) if attempt else shingles
            group = (hashed % np.uint64(groups)).astype(np.int64)
            content = np.zeros(groups, np.uint64)
            np.add.at(content, group, mix(shingles))
            keep = np.bincount(group, minlength=groups) > 0
            suits = groups - keep.sum() <= left_out
            if attempt == last and not suits:
                keep[:] = True
            label = np.arange(groups, dtype=np.uint64) + np.uint64((number + 2 << 40) + (attempt << 32))
            keys.append(mix(content + mix(label))[keep])
            if suits:
                break
        shared.append(left_out + 1)
    return np.concatenate(keys), min(shared, default=0)


def group_number(size: int) -> int:
    """Groups for a set of ``size``: a power of two, about one for every six shingles."""
    return min(MOST_GROUPS, max(FEWEST_GROUPS, 1 << (size // 6).bit_length()))


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The counts for fewer groups; both numbers are powers of two."""
    return counts.reshape(-1, groups).sum(0, dtype=np.int32)


def group_counts(shingles: np.ndarray, groups: int) -> np.ndarray:
    """How many of the shingles fall into each of ``groups`` groups."""
    return np.bincount(((shingles >> np.uint64(20)) % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.int32)


class CountTree:
    """A packed two-level R-tree over the group counts of sets, which are given by rising size."""

    def __init__(self, points: np.ndarray, percent: int):
        self.points, self.percent = points, percent
        self.sizes = points.sum(1, dtype=np.int64)
        first = np.arange(0, len(points), LEAF)
        self.corners = np.maximum.reduceat(points, first)
        self.smallest = self.sizes[first]

    def needed(self, a: int, b: np.ndarray) -> np.ndarray:
        """The overlap that sets of sizes ``a`` and ``b`` need."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def within_leaves(self, i: int) -> np.ndarray:
        """Earlier sets of fitting size in leaves whose corner may reach the threshold with set ``i``."""
        low = int(np.searchsorted(self.sizes, -(-self.percent * self.sizes[i] // 100)))
        leaves = np.arange(low // LEAF, -(-i // LEAF))
        bound = np.minimum(self.corners[leaves], self.points[i]).sum(1)
        leaves = leaves[bound >= self.needed(self.sizes[i], self.smallest[leaves])]
        found = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        return found[(found >= low) & (found < i)]

    def reaching(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that may reach the threshold with set ``i``."""
        bound = np.minimum(self.points[others], self.points[i]).sum(1)
        return others[bound >= self.needed(self.sizes[i], self.sizes[others])]

    def candidates(self, i: int, labels: np.ndarray) -> np.ndarray:
        """Earlier, not yet connected sets that may reach the threshold with set ``i``."""
        found = self.within_leaves(i)
        return self.reaching(i, found[labels[found] != labels[i]])

    def paired(self) -> np.ndarray:
        """Whether each set has a partner that the bound lets through.

        Sets that have one already are only compared until set ``i`` has one too, nearest sizes
        first, so a large group of copies takes few comparisons for each member.
        """
        found = np.zeros(len(self.points), bool)
        for i in range(1, len(self.points)):
            others = self.within_leaves(i)
            known = found[others]
            partners = self.reaching(i, others[~known])
            found[partners] = True
            found[i] = len(partners) > 0
            rest, step = others[known], LEAF
            while len(rest) and not found[i]:
                found[i] = len(self.reaching(i, rest[-step:])) > 0
                rest, step = rest[:-step], 2 * step
        return found

    def links(self, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Linked pairs that connect all sets of each connected group; ends of a chain of
        links are not paired again."""
        labels = np.arange(len(sets))
        for i in range(1, len(sets)):
            for j in self.candidates(i, labels).tolist():
                if labels[i] == labels[j]:
                    continue
                both = overlap(sets[i], sets[j])
                if 100 * both >= self.percent * (len(sets[i]) + len(sets[j]) - both):
                    labels[labels == labels[j]] = labels[i]
                    yield i, j


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted arrays of distinct values share."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _set_ids(shingles: np.ndarray) -> int:
    """A number for the whole set; equal sets have equal numbers."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def shingle_profiles(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, k1, k2, n_shingles, set_id, counts) per row of ``docs``; no set_id without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, counts = [], [], []
            for _, data, offsets in slices(batch.column("text")):
                for s in shingle_sets(data, offsets, words):
                    sizes.append(len(s))
                    ids.append(_set_ids(s) if len(s) else None)
                    counts.append(group_counts(s, group_number(len(s))).tobytes())
            yield pa.record_batch([*[batch.column(c) for c in ("doc_id", "k1", "k2")], pa.array(sizes, pa.int64()),
                                   pa.array(ids, pa.int64()), pa.array(counts, pa.binary())],
                                  ["doc_id", "k1", "k2", "n_shingles", "set_id", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[c.alias(k) for k, c in _row_keys(docs).items()])
    return rows.mapInArrow(run, "doc_id long, k1 long, k2 long, n_shingles long, set_id long, counts binary")


def _blocks(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(block, set_id, parts): sets that meet another one, and the number of slices of the block.

    Sets that share fewer keys with all others together than they would with one similar set
    drop out. All keys with the same smallest member make one block, so copies that agree in
    many groups meet in a few blocks, not in one for each group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a text in this task send their keys once
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                keys, shared, ids, sizes = [], [], [], []
                for s in shingle_sets(data, offsets, words):
                    set_id = _set_ids(s) if len(s) else None
                    if set_id is None or set_id in seen:
                        continue
                    seen.add(set_id)
                    own, least = block_keys(s, percent)
                    keys.append(own)
                    shared.append(least)
                    ids.append(set_id)
                    sizes.append(len(s))
                if keys:
                    times = [len(k) for k in keys]
                    yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), times)),
                                           pa.array(np.repeat(np.array(sizes, np.int32), times)),
                                           pa.array(np.repeat(np.array(shared, np.int32), times))], ["key", "set_id", "size", "least"])

    members = Window.partitionBy("key")
    met = (docs.select("text").mapInArrow(run, "key long, set_id long, size int, least int")
               .withColumns({"block": F.min("set_id").over(members), "last": F.max("set_id").over(members)})
               .filter("block != last").groupBy("block", "set_id")
               .agg(F.max("size").alias("size"), F.max("least").alias("least"), F.count("*").alias("keys"))
               .withColumn("keys", F.sum("keys").over(Window.partitionBy("set_id"))).filter("keys >= least"))
    weight = F.sum(F.col("size").cast("long")).over(Window.partitionBy("block"))
    return met.select("block", "set_id", F.ceil(weight / TILE_SHINGLES).cast("int").alias("parts"))


def _tiles(blocks: DataFrame) -> DataFrame:
    """(tile, set_id): every two slices of a block meet in one tile."""
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("parts"))
    return (blocks.withColumn("own", own)
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "set_id"))


def _paired(tiles: DataFrame, percent: int) -> DataFrame:
    """Rows (tile, k1, k2) of ``tiles`` whose counts allow a partner in the same tile."""
    def found(tile: int, rows: list[tuple]) -> list[tuple[int, int, int]]:
        rows = [(np.frombuffer(counts, np.int32), k1, k2) for counts, k1, k2 in set(rows)]
        if len(rows) < 2:
            return []
        rows.sort(key=lambda r: int(r[0].sum()))
        groups = min(len(r[0]) for r in rows)
        keep = CountTree(np.stack([folded(r[0], groups) for r in rows]), percent).paired()
        return [(tile, k1, k2) for (_, k1, k2), kept in zip(rows, keep) if kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, []
        for batch in batches:
            out = []
            for number, *row in zip(*(batch.column(c).to_pylist() for c in ("tile", "counts", "k1", "k2"))):
                if number != last:
                    out += found(last, rows)
                    last, rows = number, []
                rows.append(tuple(row))
            yield as_batch(out)
        yield as_batch(found(last, rows))

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], ["tile", "k1", "k2"])

    parts = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(parts, "tile").sortWithinPartitions("tile").mapInArrow(run, "tile long, k1 long, k2 long")


def _row_keys(docs: DataFrame) -> dict[str, Column]:
    """Never-null columns that tell rows apart by doc_id and text."""
    return {"k1": F.coalesce(docs["doc_id"].cast("long"), F.lit(-1 << 63)), "k2": F.xxhash64(docs["text"])}


def _links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): set ids of linked pairs among the texts of each tile, enough of them to connect
    all that are connected there. ``texts`` has tile and text."""
    def found(tile: list[str]) -> list[tuple[int, int]]:
        sets = {}
        for _, data, offsets in slices(pa.array(tile, pa.string())):
            sets |= {_set_ids(s): s for s in shingle_sets(data, offsets, words) if len(s)}
        order = sorted(sets, key=lambda i: (len(sets[i]), i))
        if len(order) < 2:
            return []
        ordered = [sets[i] for i in order]
        points = np.stack([group_counts(s, group_number(len(ordered[-1]))) for s in ordered])
        return [(order[i], order[j]) for i, j in CountTree(points, percent).links(ordered)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tile, pairs = None, [], []
        for batch in batches:
            for number, text in zip(batch.column("tile").to_pylist(), batch.column("text")):
                if number != last:
                    pairs += found(tile)
                    last, tile = number, []
                tile.append(text.as_py())
        pairs += found(tile)
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*pairs) if pairs else ([], []))], ["a", "b"])

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(parts, "tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by a shingle overlap of at least ``percent``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Two documents link when
    100 * |A and B| >= percent * |A or B| for their sets of ``words``-word shingles (A-Z
    lower-cased, words split at ASCII white space). Returns, for each row of ``docs``:
    doc_id, n_shingles, component_id (smallest doc_id that links reach, itself included),
    set_group (number of the group; null for a document without words, which links with
    nothing), k1 and k2 (keys of the row, from doc_id and text).

    A shorter document has its whole word sequence as one shingle. Repeated rows and equal
    texts are linked. Rows without a doc_id take part; their component_id is null only if no
    row of the group has one. An empty table gives no rows.
    """
    profiles = saved(shingle_profiles(docs, words), "shingle-profiles")
    blocks = saved(_blocks(docs, words, percent), "shingle-blocks")
    # One document stands for all with the same shingles.
    first = profiles.filter("set_id is not null").groupBy("set_id").agg(F.min(F.struct("k1", "k2", "counts")).alias("first"))
    tiles = saved(_paired(_tiles(blocks).join(first, "set_id").select("tile", "first.*"), percent), "shingle-tiles")
    texts = marked(docs.select("text", *[c.alias(k) for k, c in _row_keys(docs).items()]), tiles, ["k1", "k2"])
    texts = texts.filter("marked").join(tiles, ["k1", "k2"])
    links = saved(_links(texts.select("tile", "text"), words, percent), "shingle-links")
    groups = components_of_links(links, "a", "b")
    sets = (profiles.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
                    .join(groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
                    .withColumn("set_group", F.coalesce("component", "set_id")))
    least = sets.groupBy("set_group").agg(F.min("first_id").alias("component_id"))
    named = sets.select("set_id", "set_group").join(least, "set_group")
    return (profiles.join(named, "set_id", "left")
                    .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                            "set_group", "k1", "k2"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id.

    Documents without words have no duplicates and all stay. Repeated rows count as copies.
    """
    labels = saved(near_duplicates(docs, words, percent).select("doc_id", "set_group", "k1", "k2"), "duplicate-groups")
    kept = labels.filter("set_group is not null").groupBy("set_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "k1", "k2")).alias("kept"))
    kept = kept.select(F.col("kept.k1").alias("k1"), F.col("kept.k2").alias("k2"), F.lit(True).alias("once"))
    wordless = labels.filter("set_group is null").select("k1", "k2", F.lit(False).alias("once")).distinct()
    # Whole rows are only sent where one of their key may have to go.
    dropped = labels.filter("set_group is not null").select("k1", "k2").exceptAll(kept.select("k1", "k2"))
    rows = marked(docs.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in _row_keys(docs).items()]), dropped, ["k1", "k2"])
    unique = rows.filter("not marked").select("row.*")
    rows = rows.filter("marked").join(kept.unionAll(wordless), ["k1", "k2"])
    # Repeated rows get different numbers only if they have no words.
    number = F.when(F.col("once"), F.lit(0)).otherwise(F.monotonically_increasing_id())
    return unique.unionAll(rows.withColumn("number", number).dropDuplicates(["k1", "k2", "number"]).select("row.*"))
