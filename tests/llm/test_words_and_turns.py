"""Toxicity scores, spelling variants and the conversation trie on small built tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ecomlens.llm import prefix_trie, spelling, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_trie(turns, ids):
    """Every node by a dictionary of all prefixes."""
    given = defaultdict(list)
    for conv, turn, role, text in turns:
        given[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(given[c])) for c in {*given, *ids}}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    found = {}
    for path in sorted(members, key=len, reverse=True):
        convs, below = members[path], [found[c] for c in children[path]]
        words = len(WORD.findall(path[-1][1])) if path else 0
        ends = ",".join(str(c) for c in convs if paths[c] == path)
        found[path] = (convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(below), sum(b[5] for b in below) or 1,
                       sum(b[6] for b in below) + (len(convs) - 1) * words, hashlib.sha256(ends.encode()).hexdigest())
    return set(found.values())


def trie_rows(spark, turns, ids=()):
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, path string")
    got = prefix_trie.prefix_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert got.columns == prefix_trie.RESULT
    return [tuple(r) for r in got.collect()]


def test_trie_matches_a_dictionary_of_prefixes(spark):
    rng = random.Random(1)
    # Made-up turns; few different ones, so that openings are shared and many conversations are equal.
    turns = [(conv, turn, rng.choice(["user", "assistant", None]), rng.choice(["a b", "c", "", None, "d e f"]))
             for conv in range(400) for turn in range(rng.choice([0, 1, 2, 2, 5]))]
    turns += [(1000 + i, turn, "user", "the same words") for i in range(150) for turn in range(12)]
    turns += [(7, None, "user", "before all"), (7, None, "user", "before all"), (-3, 1, "user", "a b")]
    got = trie_rows(spark, turns, range(-5, 402))
    assert len(got) == len(set(got)) and set(got) == plain_trie(turns, range(-5, 402))
    assert trie_rows(spark, []) == []


def test_ends_of_a_split_group_arrive_in_order(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 3)
    turns = [(i, 0, "user", "hello") for i in range(500)]
    assert set(trie_rows(spark, turns)) == plain_trie(turns, ())


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def plain_variants(texts, times=5):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= times * words[w]}
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return out


def test_variants_match_all_pairs(spark):
    rng = random.Random(2)
    letters = "abÀéÿñ×"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 8))) for _ in range(60)]
    for w in list(words):
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1:], w[:i] + rng.choice(letters) + w[i:], w[:i] + rng.choice(letters) + w[i + 1:]]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ababab", "bababa", "abababa", "z" * 5000]
    texts = [" ".join([w.upper() if w.isascii() else w] * rng.choice([1, 5, 6, 30, 31, 160, 900])) for w in words] + ["", None, "12 x!", "Letters1letters_LETTERS letters-letters"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string")
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(texts)
    assert any(r[1] and r[2] != r[1] for r in got)  # a form that has a form itself
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_pivots_are_the_rarest_disjoint_pair():
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(6, 12)))
        frequency = {a + b: rng.randint(1, 9) for a in "abcd" for b in "abcd"}
        places = spelling.prefix_grams(word, frequency)
        cost = {i: frequency[word[i:i + 2]] for i in places}
        chosen = spelling.pivotal_grams(word, places, frequency)
        assert chosen[1] - chosen[0] >= 2
        assert sum(cost[i] for i in chosen) == min(cost[i] + cost[j] for i in places for j in places if j - i >= 2)


def test_toxicity_holds_on_unseen_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    got = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id").filter("held_out and toxic is not null").toPandas()
    toxic, clean = got[got.toxic == 1], got[got.toxic == 0]
    # About a tenth of the texts labelled toxic hold no word that sets them apart.
    assert toxic.predicted.mean() > 0.85 and clean.predicted.mean() < 0.01 and got.score.between(0, 1).all()


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "you idiot", "x")], "doc_id long, text string, score string")
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert [(r.score, r.predicted) for r in toxicity.toxicity_scores(docs, none).collect()] == [(0.0, 0)] * 4
    # Made-up insults and plain words.
    known = [(i, f"you are such an idiot, number {i}" if i % 3 == 0 else f"you are such a friend, number {i}", "x") for i in range(3, 200)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _, _ in known] + [(3, 1), (9999, 1)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs.unionAll(spark.createDataFrame(known, docs.schema)), labels).collect()
    assert len(got) == 4 + len(known)
    assert all(r.predicted == (r.doc_id is None or r.doc_id > 2 and r.doc_id % 3 == 0) for r in got)


def test_correlated_voters_count_in_part():
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.3
    votes = np.array([np.where(truth, rng.random(4000) < 0.7, rng.random(4000) < 0.1) for _ in range(3)]).T
    x = np.column_stack([votes, votes[:, 0], votes[:, 0]]).astype(float)  # the first voter three times
    p, q = truth.astype(float), 1 - truth
    model = toxicity.LabelModel(np.concatenate([[p.sum(), q.sum(), 4000], p @ x, q @ x, ((x * p[:, None]).T @ x).ravel()]), 5)
    assert np.allclose(model.weight[[0, 3, 4]], 1 / 3, atol=0.05) and (model.weight[1:3] > 0.8).all()
    assert np.allclose(model.rates[:, :3], [[0.7] * 3, [0.1] * 3], atol=0.05)


@pytest.mark.parametrize("text,runs", [("Ab1éÿ-×÷ ĀaЖ", ["Ab", "éÿ", "×÷", "a"]), ("", []), ("ÀÀ", ["ÀÀ"])])
def test_letter_runs(text, runs):
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = spelling.letter_runs(data, np.array([0, len(data)]))
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends)] == runs
