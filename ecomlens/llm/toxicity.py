"""A toxicity score learned by weak supervision.

Many voters look at a text: themes of a lexicon of insults, and beginnings of words that go
with toxic labels. A generative model of the votes estimates how often each voter fires on
toxic and on clean texts and how far voters repeat each other, and turns votes and given labels
into a probability for each training text. A linear classifier learned from those
probabilities scores every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.llm.tables import saved
from ecomlens.llm.words import LOWER, slices, span_hashes, word_spans

# Common English insults by theme.
LEXICON = {
    "stupidity": ["idiot", "moron", "stupid", "dumb", "imbecile", "fool", "cretin", "dimwit", "halfwit", "brainless"],
    "contempt": ["loser", "pathetic", "worthless", "useless", "clown", "coward", "failure", "nobody", "joke"],
    "filth": ["scum", "trash", "garbage", "filth", "vermin", "disgusting", "pig", "rat", "maggot", "parasite"],
    "hostility": ["hate", "despise", "ugly", "freak", "creep", "liar", "bastard", "damn", "hell", "jerk"],
}
# Bytes of the beginnings that are looked at besides whole words.
BEGINNINGS = (4, 6, 8)

# True for Latin letters and every byte of a non-ASCII character.
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and of its beginnings, for the texts of a slice."""
    starts, ends, first = word_spans(data, offsets, LETTER)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    parts = [(rows, starts, ends)]
    for n in BEGINNINGS:
        longer = ends - starts > n
        parts.append((rows[longer], starts[longer], starts[longer] + n))
    rows, starts, ends = (np.concatenate(c) for c in zip(*parts))
    return rows, span_hashes(LOWER[data], starts, ends)


def lexicon_marks() -> list[np.ndarray]:
    """The hashes of each theme's words."""
    out = []
    for words in LEXICON.values():
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        starts, ends, _ = word_spans(data, np.array([0, len(data)]), LETTER)
        out.append(span_hashes(data, starts, ends))
    return out


class Voters:
    """Which of the themes and learned marks stand in a text, one column each, and a constant last."""

    def __init__(self, marks: np.ndarray):
        themes = lexicon_marks()
        columns = [*[np.full(len(t), k) for k, t in enumerate(themes)], len(themes) + np.arange(len(marks))]
        keys, columns = np.concatenate([*themes, marks]), np.concatenate(columns)
        order = np.argsort(keys, kind="stable")
        self.keys, self.columns = keys[order], columns[order]
        self.size = len(themes) + len(marks) + 1

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        out = np.zeros((len(offsets) - 1, self.size), np.uint8)
        out[:, -1] = 1
        rows, hashes = word_marks(data, offsets)
        at = np.searchsorted(self.keys, hashes)
        for step in (0, 1):  # a word of the lexicon can be a learned mark too
            near = np.minimum(at + step, len(self.keys) - 1)
            hit = self.keys[near] == hashes
            out[rows[hit], self.columns[near[hit]]] = 1
        return out


def telling_marks(train: DataFrame, size: int, min_texts: int) -> np.ndarray:
    """The ``size`` marks that tell toxic texts best from clean ones, by the information that
    their presence gives. ``train`` has text and y."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = np.asarray(batch.column("y"))
            for row, data, offsets in slices(batch.column("text")):
                rows, hashes = word_marks(data, offsets)
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                marks, at = np.unique(hashes[new], return_inverse=True)
                toxic = np.bincount(at, y[row + rows[new]], len(marks))
                yield pa.record_batch([pa.array(marks.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(marks)).astype(float))],
                                      ["mark", "toxic", "n"])

    both = train.agg(F.sum("y").alias("toxic"), F.count("*").alias("n")).first()
    counts = train.mapInArrow(run, "mark long, toxic double, n double").groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    rate = F.lit(both.toxic / both.n)
    found = (F.col("toxic") + rate) / (F.col("n") + 1)
    gain = F.col("toxic") * F.log(found / rate)
    best = counts.filter((F.col("toxic") >= min_texts) & (found > 2 * rate)).orderBy(gain.desc(), "mark").limit(size).collect()
    return np.array([r.mark for r in best], np.int64).view(np.uint64)


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows (x, y) of the arrays that ``part`` makes of some of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            total = total + part(x.astype(float), np.asarray(batch.column("y")))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for part in batch.column(0).to_pylist():
                total = total + np.frombuffer(part)
        yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    # One array per partition of a bounded table is added up in one task.
    parts = rows.mapInArrow(run, "total binary").repartition(1)
    return np.frombuffer(parts.mapInArrow(add, "total binary").collect()[0].total)


class LabelModel:
    """The chance that a text is toxic, from its votes and its given label.

    Voters fire with their own rate on toxic and on clean texts. A voter that correlates with
    others, given the truth, repeats their evidence, so its own counts only in part. The given
    label is one more voter with its own accuracy.
    """

    def __init__(self, sums: np.ndarray, size: int):
        toxic, clean, agree = sums[:3]
        fired = sums[3:3 + 2 * size].reshape(2, size)
        together = sums[3 + 2 * size:].reshape(size, size)
        self.rates = (fired + 0.05) / (np.array([[toxic], [clean]]) + 1)
        self.prior = np.log((toxic + 1) / (clean + 1))
        accuracy = np.clip(agree / (toxic + clean), 0.6, 0.99)
        self.label = np.log(accuracy / (1 - accuracy))
        p = fired[0] / max(toxic, 1)
        spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
        correlation = (together / max(toxic, 1) - np.outer(p, p)) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 1)
        self.weight = 1 / np.clip(correlation, 0, 1).sum(1)

    def __call__(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        present, absent = np.log(self.rates[0] / self.rates[1]), np.log((1 - self.rates[0]) / (1 - self.rates[1]))
        votes = x @ (self.weight * (present - absent)) + self.weight @ absent
        return 1 / (1 + np.exp(-np.clip(self.prior + votes + self.label * (2 * y - 1), -30, 30)))


def fit_label_model(rows: DataFrame, size: int, rounds: int = 4) -> LabelModel:
    """Rates, correlations and accuracy by expectation and maximisation, from the given labels on."""
    model: LabelModel | None = None
    for _ in range(rounds):
        def part(x: np.ndarray, y: np.ndarray, model=model) -> np.ndarray:
            x = x[:, :size]
            p = model(x, y) if model else y
            return np.concatenate([[p.sum(), (1 - p).sum(), (p * y + (1 - p) * (1 - y)).sum()], p @ x, (1 - p) @ x, ((x * p[:, None]).T @ x).ravel()])

        model = LabelModel(_summed(rows, part), size)
    return model


def fit_classifier(rows: DataFrame, model: LabelModel, voters: int, size: int, penalty: float, rounds: int = 10) -> np.ndarray:
    """Weights of a logistic regression on the model's probabilities, by Newton's method."""
    weights = np.zeros(size)
    ridge = np.full(size, penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        def part(x: np.ndarray, y: np.ndarray, weights=weights) -> np.ndarray:
            p = 1 / (1 + np.exp(-(x @ weights)))
            return np.concatenate([x.T @ (model(x[:, :voters], y) - p), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

        sums = _summed(rows, part)
        step = np.linalg.solve(sums[size:].reshape(size, size) + np.diag(ridge), sums[:size] - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by a checksum of their number."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, marks: int = 256, voters: int = 96,
                    min_texts: int = 3, penalty: float = 0.3, toxic: float = 0.5) -> DataFrame:
    """Score every text by how likely it is toxic.

    ``docs`` needs doc_id and text, ``labels`` doc_id and ``toxic``. The model learns from
    about ``max_labelled`` labelled documents outside the held-out fifth, chosen by a hash of
    their number, and sees nothing but the text. ``marks`` words and beginnings of words are
    features of the classifier; the lexicon's themes and the best ``voters`` of them vote. Returns
    doc_id, held_out, score (0 to 1) and predicted (1 from ``toxic`` on).

    Null and empty texts get the score of a text without any mark. Labels that are null or belong
    to no document are left out, repeated ones count once per different text. Without labels of both kinds every
    score is 0. An empty table gives no rows.
    """
    spark = docs.sparkSession
    known = labels.filter("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("y")).filter(~held_out(F.col("doc_id")))
    share = int(1_000_000 * max_labelled / max(known.count(), max_labelled))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    # About max_labelled rows, whatever the number of documents.
    train = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id").select("text", "y")
    train = saved(train.dropDuplicates(), "labelled-texts")
    kinds = train.select("y").distinct().count()
    if kinds == 2:
        features = Voters(telling_marks(train, marks, min_texts))
        rows = saved(_features(train, "y", "double", "x binary", lambda x: pa.array([r.tobytes() for r in x], pa.binary()), features), "labelled-votes")
        voting = min(len(LEXICON) + voters, features.size - 1)
        weights = fit_classifier(rows, fit_label_model(rows, voting), voting, features.size, penalty)
        shared = spark.sparkContext.broadcast((features, weights))  # a few numbers per mark

        def score(x: np.ndarray) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-(x @ shared.value[1]))))
        result = _features(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", "long", "score double", score, features)
    else:
        result = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"))
    return result.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxic).cast("int").alias("predicted"))


def _features(rows: DataFrame, column: str, kind: str, made: str, make: Callable[[np.ndarray], pa.Array], features: Voters) -> DataFrame:
    """``column`` of ``rows`` with what ``make`` gives for each text's marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                yield pa.record_batch([batch.column(column).slice(row, len(offsets) - 1), make(features(data, offsets))], [column, made.split()[0]])

    return rows.select(column, "text").mapInArrow(run, f"{column} {kind}, {made}")
