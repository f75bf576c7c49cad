"""Document fingerprints from closed syncmers."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ecomlens.llm.words import mix, slices

# Bytes of a substring and of the inner substrings whose minimum selects it.
OUTER = 40
INNER = 9
# Hex digits of an anchor.
DIGITS = 8
# Substrings looked at together.
PIECE = 1 << 20


def _inner_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every INNER consecutive bytes."""
    n = len(data) - INNER + 1
    low = np.zeros(n, np.uint64)
    for k in range(8):
        low |= data[k:k + n].astype(np.uint64) << np.uint64(8 * k)
    return mix(low * np.uint64(0x9E3779B97F4A7C15) + data[8:8 + n])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 64-bit hashes of the closed syncmers of ``data``.

    A substring of OUTER bytes is one if the smallest hash of its inner substrings is that of
    the first or the last. This depends on the substring alone, not on what surrounds it, so an
    edit changes no anchor outside its own reach, and long texts can be read in pieces.
    """
    pieces = [_anchors(data[a:a + PIECE + OUTER - 1]) for a in range(0, max(len(data) - OUTER + 1, 1), PIECE)]
    return np.concatenate([at + k * PIECE for k, (at, _) in enumerate(pieces)]), np.concatenate([hashes for _, hashes in pieces])


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = _inner_hashes(data)
    window = OUTER - INNER + 1
    least, width = inner, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    n = len(least)
    at = np.flatnonzero((least == inner[:n]) | (least == inner[window - 1:window - 1 + n]))
    middle = inner[(OUTER - INNER) // 2:]
    return at, mix(inner[at] + mix(inner[at + window - 1] + mix(middle[at])))


def sketch(data: np.ndarray) -> np.ndarray:
    """The anchors of a text in order, 32 bits each.

    An anchor that repeats one less than OUTER bytes before it is left out, so a text that
    repeats a few characters has few anchors.
    """
    if not len(data):
        return np.empty(0, np.uint32)
    if len(data) < OUTER:  # too short for a substring: the text itself is the only anchor
        padded = np.concatenate([data, np.full(OUTER, 255, np.uint8)])
        hashes = mix(np.array([_inner_hashes(padded)[:len(data) + 1].sum(dtype=np.uint64)]))
    else:
        at, hashes = anchors(data)
        if not len(at):  # no substring qualifies: its smallest inner hash stands for the text
            hashes = mix(_inner_hashes(data[:PIECE]).min(keepdims=True))
        order = np.argsort(hashes, kind="stable")[:len(at)]
        near = (np.diff(hashes[order]) == 0) & (np.diff(at[order]) < OUTER)
        keep = np.ones(len(hashes), bool)
        keep[order[1:][near]] = False
        hashes = hashes[keep]
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _numbered(x: np.ndarray) -> np.ndarray:
    """Each value with the number of its earlier occurrences, as one 64-bit value."""
    order = np.argsort(x, kind="stable")
    ordered = x[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    times = np.arange(len(x)) - np.repeat(first, np.diff(np.append(first, len(x))))
    out = np.empty(len(x), np.uint64)
    out[order] = ordered.astype(np.uint64) << np.uint64(32) | times.astype(np.uint64)
    return out


def longest_chain(x: np.ndarray, y: np.ndarray) -> int:
    """Most anchors that stand in both texts in the same order; the k-th occurrence of an
    anchor in one text can only be that in the other. Memory grows with the anchors alone."""
    if not len(x) or not len(y):
        return 0
    _, in_x, in_y = np.intersect1d(_numbered(x), _numbered(y), assume_unique=True, return_indices=True)
    places = in_y[np.argsort(in_x)]
    if (np.diff(places) > 0).all():
        return len(places)
    ends: list[int] = []  # the smallest end of a rising chain of each length
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


def likeness(x: np.ndarray, y: np.ndarray) -> float:
    """Share of text, from 0 to 1, that two sketches have in common.

    The longest chain of anchors that stand in both, in the same order, counts as common, so
    text inserted or left out anywhere costs only its own share.
    """
    if np.array_equal(x, y):
        return 1.0
    return 2 * longest_chain(x, y) / (len(x) + len(y))


def with_fingerprints(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``rows`` with fingerprints in place of the text columns ``text`` and ``others``, and a
    column ``near_<other>`` for each of these: how much of its text ``text`` shares, from 0 to 1.

    A fingerprint has DIGITS hex digits for each closed syncmer, in the order of the text, which
    is one for about every 16 bytes, so a passage keeps its anchors in a text of any length.
    Equal texts have equal fingerprints. A null or empty text has the empty fingerprint; one
    shorter than OUTER bytes has one anchor. Repeated rows get equal results, and an empty
    table gives no rows. Texts are handled in slices of a few MB.
    """
    texts = [text, *others]
    kept = [f for f in rows.schema if f.name not in texts]
    schema = StructType([*kept, *[StructField(t, StringType()) for t in texts], *[StructField(f"near_{t}", DoubleType()) for t in others]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(text)):
                part = batch.slice(row, len(offsets) - 1)
                sketches = [[sketch(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]]
                for other in others:
                    sketches.append([sketch(d[a:b]) for _, d, o in slices(part.column(other)) for a, b in zip(o[:-1], o[1:])])
                marks = [pa.array([s.astype(">u4").tobytes().hex() for s in column], pa.string()) for column in sketches]
                near = [pa.array([likeness(x, y) for x, y in zip(sketches[0], column)], pa.float64()) for column in sketches[1:]]
                yield pa.record_batch([*[part.column(f.name) for f in kept], *marks, *near], schema.names)

    return rows.select(*[f.name for f in kept], *texts).mapInArrow(run, schema)
