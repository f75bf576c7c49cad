"""Licence notices in texts, by an exact containment join with notice templates."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.llm.words import ALPHANUMERIC, LOWER, sequence_hashes, slices, span_hashes, word_spans

# Phrases that name a licence on their own, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

class Notice(NamedTuple):
    """A usual notice. A block of text that holds most of it grants the licence ``label`` only if it
    has all words of ``names`` and none of ``never``, which tell it from notices alike."""

    label: str
    text: str
    names: str
    never: str = ""


NOTICES = [
    Notice("mit", "released under the mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission charge copy"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "purpose fee"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache 2"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache compliance"),
    Notice("bsd", "released under the bsd license", "bsd"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
           "redistribution source binary"),
    Notice("gpl", "released under the gpl license", "gpl"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu 2", "lesser affero library 3"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu 3", "lesser affero 2"),
    Notice("gpl-2", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2",
           "gnu 2", "lesser affero library 3"),
    Notice("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3",
           "gnu 3", "lesser affero 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla 2"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by", "nc sa nd"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa", "nc"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd", "nc"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "commons attribution", "noncommercial sharealike noderivatives"),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike", "noncommercial"),
    Notice("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license", "attribution noderivatives", "noncommercial"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered domain"),
]

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), ALPHANUMERIC)
    return span_hashes(LOWER[data], starts, ends)


def _hashed(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, each row's first word) for slices of a batch of texts."""
    for row, data, offsets in slices(texts):
        starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
        yield row, span_hashes(LOWER[data], starts, ends), first


def token_frequencies(docs: DataFrame, tokens: np.ndarray) -> dict[int, int]:
    """How often each of ``tokens`` (hashes of template words) occurs in all texts."""
    tokens = np.unique(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(tokens) + 1, np.int64)
        for batch in batches:
            for _, words, _ in _hashed(batch.column(0)):
                at = np.minimum(np.searchsorted(tokens, words), len(tokens) - 1)
                counts += np.bincount(np.where(tokens[at] == words, at, len(tokens)), minlength=len(counts))
        yield pa.record_batch([pa.array(np.arange(len(tokens))), pa.array(counts[:-1])], ["token", "n"])

    # One row per distinct template word, whatever the number of texts.
    rows = docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    return {int(tokens[r.token]): r.n for r in rows}


class TemplateIndex:
    """Prefix index of templates for an exact containment search.

    Words are ordered from rare to frequent in the corpus. A block that holds ``need`` of a
    template's n words must hold one of its n - need + 1 rarest, so only blocks around those
    are looked at.
    """

    def __init__(self, notices: list[Notice], percent: int, frequency: dict[int, int]):
        self.sets = [np.unique(word_hashes(n.text)) for n in notices]
        self.labels = [n.label for n in notices]
        self.lengths = [len(word_hashes(n.text)) for n in notices]
        self.names = [(np.unique(word_hashes(n.names)), word_hashes(n.never)) for n in notices]
        self.needs = [-(-percent * len(s) // 100) for s in self.sets]
        self.tokens = np.unique(np.concatenate(self.sets))
        prefix: dict[int, list[tuple[int, int]]] = {}
        for k, (tokens, need) in enumerate(zip(self.sets, self.needs)):
            ranked = sorted(tokens.tolist(), key=lambda t: (frequency.get(t, 0), t))
            for place, token in enumerate(ranked[:len(tokens) - need + 1]):
                prefix.setdefault(token, []).append((k, place))
        self.prefix = prefix
        self.keys = np.array(sorted(prefix), np.uint64)
        self.ranks = [{t: i for i, t in enumerate(sorted(s.tolist(), key=lambda t: (frequency.get(t, 0), t)))} for s in self.sets]

    def search(self, words: np.ndarray) -> dict[str, float]:
        """Highest containment per label over all blocks of ``words`` that reach the threshold.

        A template's blocks are all runs of as many words as it has, plus a quarter.
        """
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        found: dict[str, float] = {}
        for i in np.flatnonzero(self.keys[at] == words).tolist():
            for k, place in self.prefix[int(words[i])]:
                length, need, size = self.lengths[k], self.needs[k], len(self.sets[k])
                span = length + length // 4
                low, high = max(0, i - span + 1), min(len(words), i + span)
                if min(span, high - low) < need:  # length filter: too few words for the overlap
                    continue
                near = words[low:high]
                hits = near[np.isin(near, self.sets[k])]
                # Positional filter: rarer words than this one come from blocks counted before.
                rest = {t for t in hits.tolist() if self.ranks[k][t] >= place}
                if len(rest) + place < need:
                    continue
                best = self._best(near, self.sets[k], span, *self.names[k])
                if best >= need:
                    found[self.labels[k]] = max(found.get(self.labels[k], 0.0), best / size)
        return found

    @staticmethod
    def _best(words: np.ndarray, tokens: np.ndarray, span: int, names: np.ndarray, never: np.ndarray) -> int:
        """Most distinct ``tokens`` in any ``span`` consecutive words that have all ``names`` and none of ``never``."""
        best = 0
        for s in np.flatnonzero(np.isin(words, tokens)).tolist():
            block = words[s:s + span]
            wrong = np.flatnonzero(np.isin(block, never))
            block = block[:wrong[0]] if len(wrong) else block
            if np.isin(names, block).all():
                best = max(best, len(np.intersect1d(block, tokens)))
        return best


def scan_licenses(docs: DataFrame, percent: int = 80, phrases: dict[str, str] = PHRASES, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licences that each document's text names or grants.

    Words are runs of digits, Latin letters and non-ASCII characters, A-Z lower-cased. Base
    labels come from places where a phrase's words stand consecutively. Further labels come
    from every block of text that holds at least ``percent`` of a notice's distinct words and
    the words that name its licence.

    ``docs`` needs doc_id and text. Returns doc_id, n_words, n_base (all places of phrases),
    first_word and last_word (smallest and largest start, else null), base_labels, labels
    (both distinct, sorted, comma-joined) and score (highest containment; 1 with a phrase). A
    null text has no words. Repeated rows get equal results; an empty table gives no rows.
    """
    vocabulary = np.concatenate([word_hashes(n.text) for n in notices])
    index = TemplateIndex(notices, percent, token_frequencies(docs, vocabulary))
    sequences = [(len(h := word_hashes(p)), sequence_hashes(h, len(h))[0], label) for p, label in phrases.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, words, first in _hashed(batch.column("text")):
                places = {}
                for n, wanted, label in sequences:
                    for i in np.flatnonzero(sequence_hashes(words, n) == wanted).tolist():
                        row = int(np.searchsorted(first, i, "right")) - 1
                        if i + n <= first[row + 1]:
                            places.setdefault(row, []).append((i - int(first[row]), label))
                rare = np.isin(words, index.keys)
                marked = set((np.searchsorted(first, np.flatnonzero(rare), "right") - 1).tolist())
                for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    base = places.get(row, [])
                    more = index.search(words[a:b]) if row in marked else {}
                    starts = [i for i, _ in base]
                    named = {label for _, label in base}
                    rows.append((b - a, len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(named)),
                                 ",".join(sorted(named | more.keys())), 1.0 if base else max(more.values(), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.string(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                                  [c.split()[0] for c in RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)
