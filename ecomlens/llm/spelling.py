"""Groups of spelling variants: words one edit apart, found through pivotal bigrams.

Two words that differ by one edit share every bigram that the edit doesn't touch, and one edit
can't touch two disjoint bigrams. Each word therefore chooses two disjoint pivots among its
rarest bigrams, by dynamic programming, and is looked up by them among the rarest bigrams of
all other words. One of the two words always finds the other that way. A pivot that the
edit left alone stands at the same distance from the start of both words or from their end,
with the same characters between; that is the position limit, and it makes the lookup an
equality join. Matches are verified by their edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.llm.tables import saved
from ecomlens.llm.words import LOWER, slices, span_hashes, word_spans

GRAM = 2
# One edit: two disjoint pivots, chosen from the three rarest bigrams, of which two are always disjoint.
PIVOTS = 2
PREFIX = 3

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each maximal run of A-Z, a-z and U+00C0 to U+00FF within a row, and
    each row's first run. In UTF-8 those characters beyond ASCII are 0xC3 and one more byte."""
    latin = data == 0xC3
    inside = _ASCII_LETTER[data] | latin
    inside[1:] |= latin[:-1]
    # The spans of a mask: word_spans wants byte classes, so the mask takes the place of the bytes.
    return word_spans(inside.astype(np.uint8), offsets, np.arange(256) == 1)


def code_points(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Characters of each span of UTF-8 bytes."""
    begun = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])
    return begun[ends] - begun[starts]


def word_counts(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """(word, n): how often each run of Latin letters, A-Z lower-cased, occurs in all texts,
    for runs of at least ``min_length`` characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                starts, ends, _ = letter_runs(data, offsets)
                long = code_points(data, starts, ends) >= min_length
                starts, ends, data = starts[long], ends[long], LOWER[data]
                _, first, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.record_batch([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def bigram_frequencies(words: DataFrame) -> dict[str, int]:
    """In how many places of the different ``words`` each bigram stands. Words are made of 90
    letters, so there are at most 8,100 bigrams whatever the number of words."""
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(starts, lambda i: F.substring("word", i, F.lit(GRAM)))).alias("gram"))
    return {r.gram: r.n for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}


def prefix_grams(word: str, frequency: dict[str, int]) -> list[int]:
    """Positions, rising, of the PREFIX rarest bigrams, and of all that equal the last of these."""
    ranked = sorted((frequency.get(word[i:i + GRAM], 0), word[i:i + GRAM], i) for i in range(len(word) - GRAM + 1))
    last = ranked[:PREFIX][-1][:2]
    return sorted(i for n, gram, i in ranked if (n, gram) <= last)


def pivotal_grams(word: str, places: list[int], frequency: dict[str, int]) -> tuple[int, ...]:
    """The PIVOTS disjoint bigrams at ``places`` that together are rarest.

    ``best[k]`` is the rarest choice of k bigrams among those read so far, per last position."""
    best: list[list[tuple[int, tuple[int, ...]]]] = [[(0, ())]] + [[] for _ in range(PIVOTS)]
    for i in places:
        cost = frequency.get(word[i:i + GRAM], 0)
        for k in range(PIVOTS, 0, -1):
            fitting = [(n + cost, (*chosen, i)) for n, chosen in best[k - 1] if not chosen or chosen[-1] + GRAM <= i]
            if fitting:
                best[k].append(min(fitting))
    return min(best[PIVOTS])[1]


def lookups(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """(word, n, pivot, side, context, length): what each word is found by, and what it looks for.

    ``context`` is the word up to the end of a bigram (``side`` 0) or from its start on (1), and
    ``length`` that of the word which is found. Rows with ``pivot`` look for words whose length
    differs by at most one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                places, size = prefix_grams(word, frequency), len(word)
                pivots = pivotal_grams(word, places, frequency)
                for i in places:
                    for side, context in enumerate((word[:i + GRAM], word[i:])):
                        out.append((word, n, False, side, context, size))
                        if i in pivots:
                            out += [(word, n, True, side, context, other) for other in (size - 1, size, size + 1)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, types)], names)

    types = [pa.string(), pa.int64(), pa.bool_(), pa.int32(), pa.string(), pa.int32()]
    names = ["word", "n", "pivot", "side", "context", "length"]
    return words.select("word", "n").mapInArrow(run, "word string, n long, pivot boolean, side int, context string, length int")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every ordered pair of ``words`` that differ by exactly one
    inserted, deleted or replaced character. Words need three bigrams, so at least 4 characters."""
    rows = saved(lookups(words, bigram_frequencies(words)).select("word", "n", "pivot", F.xxhash64("side", "context", "length").alias("key")), "word-lookups")
    found = rows.filter("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (rows.filter("pivot").select("key", "word", "n").join(found, "key")
                 .filter((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)))
    columns = ["word", "n", "near", "near_n"]
    turned = [F.col(c).alias(name) for c, name in zip(["near", "near_n", "word", "n"], columns)]
    return pairs.select(F.inline(F.array(F.struct(*columns), F.struct(*turned)))).distinct()


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The words of all texts with the more usual spelling of each.

    ``docs`` needs ``text``. Words are runs of Latin letters with at least ``min_length``
    characters that occur ``min_count`` times or more. Returns word, form (the most frequent
    word one edit away, the smallest of equals, if it occurs ``times`` times as often; else
    null), root (reached by following forms to the last; the word itself without one), n, n_near
    (number of words one edit away) and form_n. Null and empty texts have no words, repeated rows
    count repeatedly, and an empty table gives no rows.
    """
    words = saved(word_counts(docs, min_length).filter(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= times * F.col("n")
    near = saved(near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")), "near-words")
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    # Counts rise by the factor at each step, which bounds the way to the root; each join doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.log(max(most / min_count, 1), times) if times > 1 else most
    for _ in range(math.ceil(math.log2(max(steps, 1))) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "word-roots")
    return (words.join(near, "word", "left").join(roots, "word", "left")
                 .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
