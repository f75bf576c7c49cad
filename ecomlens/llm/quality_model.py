"""A text quality score: kernel ridge regression on document statistics, calibrated.

Random Fourier features approximate a Gaussian kernel, so the fit needs only sums over the
labelled documents (the normal equations), which every partition adds up on its own. Isotonic
calibration turns the raw score into the probability of a good document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.llm.tables import saved
from ecomlens.llm.words import LOWER, NOT_SPACE, sequence_hashes, slices, span_hashes, word_spans

# Byte classes whose shares of a text are statistics.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "shout": b"!?", "bar": b"|",
    "symbol": b"#*$%&<>=_~^", "bracket": b"()[]{}\"'", "line": b"\n", "beyond": bytes(range(0x80, 0x100)),
}
STATISTICS = [*CLASSES, "log_words", "word_length", "distinct_words", "distinct_runs", "distinct_lines"]

# Scores are grouped into steps of this width before calibration, between these bounds.
STEP, LOW, HIGH = 0.002, -1.0, 2.0


def statistics_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text of a slice; zeros for a text without words."""
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), len(STATISTICS)))
    for k, members in enumerate(CLASSES.values()):
        wanted = np.zeros(256, bool)
        wanted[list(members)] = True
        total = np.concatenate([[0], np.cumsum(wanted[data])])
        out[:, k] = np.diff(total[offsets]) / np.maximum(sizes, 1)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = span_hashes(LOWER[data], starts, ends)
    runs = sequence_hashes(words, 3)
    line_breaks = np.ones(256, bool)
    line_breaks[10] = False
    from_, to, first_line = word_spans(data, offsets, line_breaks)
    lines = span_hashes(data, from_, to)
    length = np.concatenate([[0], np.cumsum(ends - starts)])
    for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b > a:
            n, c, d = b - a, first_line[row], first_line[row + 1]
            out[row, -5:] = (np.log1p(n), (length[b] - length[a]) / n, len(np.unique(words[a:b])) / n,
                             len(np.unique(runs[a:b - 2])) / (n - 2) if n > 2 else 1, len(np.unique(lines[c:d])) / (d - c))
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics_of(data, offsets) for _, data, offsets in slices(batch.column("text"))]
            x = np.concatenate(rows) if rows else np.empty((0, len(STATISTICS)))
            offsets = np.arange(len(x) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.ravel()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, x array<double>")


class Features:
    """Standardised statistics mapped to ``size`` random cosines of a Gaussian kernel."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, size: int, width: float, seed: int):
        random = np.random.default_rng(seed)
        self.mean, self.scale = mean, np.maximum(deviation, 1e-6)
        self.waves = random.normal(size=(len(mean), size)) / width
        self.phase = random.uniform(0, 2 * np.pi, size)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        cosines = np.sqrt(2 / len(self.phase)) * np.cos(z @ self.waves + self.phase)
        return np.concatenate([cosines, np.ones((len(x), 1))], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.empty((0, len(STATISTICS)))


def fit_ridge(train: DataFrame, features: Features, penalty: float) -> np.ndarray:
    """Ridge weights for (x, y) from normal equations summed per partition, then per matrix row."""
    size = len(features.phase) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                part = batch.slice(a, 4096)
                z, y = features(_matrix(part.column("x"))), np.asarray(part.column("y"), float)
                total += z.T @ np.column_stack([z, y])
        if total.any():
            yield pa.record_batch([pa.array(np.arange(size)), pa.array(total.tolist())], ["i", "row"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows["i"].iloc[:1], "row": [np.sum(np.stack(rows["row"].to_list()), axis=0)]})

    kind = "i long, row array<double>"
    # As many rows as there are features, whatever the number of documents.
    rows = train.select("x", "y").mapInArrow(sums, kind).groupBy("i").applyInPandas(added, kind).collect()
    both = np.array([r.row for r in sorted(rows, key=lambda r: r.i)])
    count = both[-1, size - 1]
    ridge = np.eye(size) * penalty * np.sqrt(count)
    ridge[-1, -1] = 0
    return np.linalg.solve(both[:, :size] + ridge, both[:, size])


def isotonic(scores: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and rising rates of pooled neighbours: each rate is that of a run of scores."""
    pools: list[list[float]] = []
    for s, n, p in zip(scores, counts, positives):
        pools.append([s * n, n, p])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums, n, p = np.array(pools).T
    return sums / n, p / n


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by a checksum of their number."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, size: int = 192, width: float = 4.0, penalty: float = 0.01,
                   good: float = 0.7, seed: int = 5) -> DataFrame:
    """Score every text by how likely it is labelled good (``quality`` 1).

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality. The model learns from all
    labelled documents outside the held-out quarter and sees nothing but the text. Returns
    doc_id, held_out, score (0 to 1) and predicted (1 from ``good`` on).

    Null and empty texts get the score of a text without any statistics. Labels that are null
    or belong to no document are left out, and repeated labels count repeatedly. Without any
    label every score is 0.5. An empty table gives no rows.
    """
    found = saved(document_statistics(docs), "text-statistics")
    marks = labels.filter("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("y"))
    train = saved(found.join(marks, "doc_id").filter(~held_out(F.col("doc_id"))).select("x", "y"), "labelled-statistics")
    # Two numbers per statistic.
    moments = (train.select(F.posexplode("x").alias("k", "v")).groupBy("k")
                    .agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("deviation")).orderBy("k").collect())
    if moments:
        features = Features(np.array([m["mean"] for m in moments]), np.array([m.deviation for m in moments]), size, width, seed)
        weights = fit_ridge(train, features, penalty)

        def raw(x: np.ndarray) -> np.ndarray:
            return np.clip(features(x) @ weights, LOW, HIGH)

        bins = (_scored(train, "y", "double", raw).groupBy(F.round(F.col("score") / STEP).alias("bin"))
                .agg(F.count("*").alias("n"), F.sum("y").alias("good")).orderBy("bin").collect())  # at most (HIGH - LOW) / STEP rows
        centres, rates = isotonic(*np.array([(r.bin * STEP, r.n, r.good) for r in bins]).T)
    result = _scored(found, "doc_id", "long", lambda x: np.interp(raw(x), centres, rates) if moments else np.full(len(x), 0.5))
    return result.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= good).cast("int").alias("predicted"))


def _scored(rows: DataFrame, column: str, kind: str, score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``column`` with the score of each row's statistics."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(column), pa.array(score(_matrix(batch.column("x"))), pa.float64())], [column, "score"])

    return rows.select(column, "x").mapInArrow(run, f"{column} {kind}, score double")
