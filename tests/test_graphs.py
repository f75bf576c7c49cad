"""Graph reports against brute-force versions computed in the test."""

from __future__ import annotations

import os

import numpy as np

import oracle
from events import HOST, event, frame
from ecomlens import jobs
from ecomlens.plans import graphs

SID = "list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value"


def _union_find(groups):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for members in groups.values():
        for u in members:
            parent.setdefault(u, u)
        for u in members[1:]:
            a, b = find(members[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps: dict = {}
    for u in parent:
        comps.setdefault(find(u), []).append(u)
    return {u: (min(c), len(c)) for c in comps.values() for u in c}


def test_components_match_union_find(spark, data_root):
    d = os.path.join(data_root, "odd")
    _, rows = oracle.duck_rows(d, f"""SELECT DISTINCT user_pseudo_id, {SID}, event_date FROM ga_events
                                     WHERE user_pseudo_id IS NOT NULL AND {SID} IS NOT NULL""")
    groups: dict = {}
    for u, s, day in rows:
        groups.setdefault((s, day), []).append(u)
    expected = _union_find(groups)
    got = {r.user_pseudo_id: (r.component_id, r.component_size)
           for r in jobs.shared_session_id_components(spark, d).collect()}
    assert got == expected


def test_components_follow_long_chains(spark):
    # u0-u1 share id 1, u1-u2 share id 2, ... : one component of 6 users.
    ev = frame(spark, [event("page_view", user=f"u{i + k}", sid=i + 1) for i in range(5) for k in (0, 1)]
               + [event("page_view", user="lonely", sid=99)])
    got = {r.user_pseudo_id: (r.component_id, r.component_size)
           for r in graphs.shared_session_id_components(ev).collect()}
    assert got == {**{f"u{i}": ("u0", 6) for i in range(6)}, "lonely": ("lonely", 1)}


def _dense_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[v], idx[u]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        new = (1 - d) / n + d * (m @ spread + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            break
        r = new
    return {k: r[i] for k, i in idx.items()}, {k: out[i] for k, i in idx.items()}


def test_page_rank_matches_dense_power_iteration(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    _, rows = oracle.duck_rows(d, f"""
        SELECT user_pseudo_id, {SID}, event_timestamp,
               regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value,
                              '^[^?#]*', 0) AS b
        FROM ga_events WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND {SID} IS NOT NULL
          AND b IS NOT NULL""")
    sessions: dict = {}
    for u, s, ts, b in rows:
        sessions.setdefault((u, s), []).append((ts, b))
    nodes, edges = set(), {}
    for seq in sessions.values():
        seq.sort()
        nodes.update(b for _, b in seq)
        for (_, a), (_, b) in zip(seq, seq[1:]):
            if a != b:
                edges[(a, b)] = edges.get((a, b), 0) + 1
    ranks, out = _dense_pagerank(nodes, edges)
    got = {r.base_url: (r.page_rank, r.out_weight) for r in jobs.page_transition_rank(spark, d).collect()}
    assert set(got) == nodes
    for k, (rank, w) in got.items():
        assert abs(rank - ranks[k]) <= 1e-6 * ranks[k] and w == out[k]


def test_page_rank_of_a_tiny_graph(spark):
    ev = frame(spark, [event("page_view", url=f"https://{HOST}/{p}", ts=t) for t, p in enumerate("abcab")])
    got = {r.base_url.rsplit("/", 1)[1]: r.page_rank for r in graphs.page_transition_rank(ev).collect()}
    ranks, _ = _dense_pagerank({"a", "b", "c"}, {("a", "b"): 2, ("b", "c"): 1, ("c", "a"): 1})
    assert all(abs(got[k] - ranks[k]) < 1e-9 for k in ranks)


def test_page_moves_cross_hour_buckets(spark):
    hour = 3_600_000_000
    pages = [("a", 0), ("b", hour - 1), ("b", hour + 5), ("c", 3 * hour), ("a", 3 * hour), ("c", 3 * hour + 1)]
    ev = frame(spark, [event("page_view", ts=ts, url=f"https://{HOST}/{p}?x=1") for p, ts in pages]
               + [event("page_view", user="u2", ts=hour, url=f"https://{HOST}/c")])
    nodes, edges = graphs.page_transitions(ev)
    # Order within the session: a, b, b, a, c, c (ties broken by URL) -> a>b, b>a, a>c.
    got = {(r.src.rsplit("/", 1)[1], r.dst.rsplit("/", 1)[1]): r.weight for r in edges.collect()}
    assert got == {("a", "b"): 1, ("b", "a"): 1, ("a", "c"): 1}
    assert sorted(r.node.rsplit("/", 1)[1] for r in nodes.collect()) == ["a", "b", "c"]
