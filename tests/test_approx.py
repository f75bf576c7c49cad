"""Approximate reports checked against exact DuckDB answers within their stated bounds."""

from __future__ import annotations

import os

import oracle
from ecomlens import jobs

P = "list_filter(event_params, lambda p: p.key = '{}')[1].value.{}"
BASE = f"regexp_extract({P.format('page_location', 'string_value')}, '^[^?#]*', 0)"
DAY = "strptime(event_date, '%Y%m%d')::DATE"


def _within(est, exact):
    return est >= 0 and abs(est - exact) <= max(0.05 * exact, 2) and (exact != 0 or est == 0)


def test_approx_daily_kpis(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    _, exact = oracle.duck_rows(d, oracle.sql_text("daily_kpis"))
    est = {r[0]: r for r in jobs.approx_daily_kpis(spark, d).collect()}
    assert set(est) == {r[0] for r in exact}
    for r in exact:
        assert all(_within(est[r[0]][i], r[i]) for i in range(1, 7)), (r, est[r[0]])


def test_approx_sessions_by_page(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    sid = P.format("ga_session_id", "int_value")
    _, exact = oracle.duck_rows(d, f"""
        SELECT {DAY}, {BASE}, COUNT(*), COUNT(DISTINCT user_pseudo_id || CAST({sid} AS VARCHAR))
        FROM ga_events WHERE event_name IN ('page_view', 'screen_view') GROUP BY ALL""")
    est = {(r.date, r.base_url): (r.page_views, r.sessions) for r in jobs.approx_sessions_by_page(spark, d).collect()}
    assert set(est) == {(r[0], r[1]) for r in exact}
    for day, url, views, sessions in exact:
        assert est[(day, url)][0] == views and _within(est[(day, url)][1], sessions)


def test_approx_dwell_quantiles_rank_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    _, values = oracle.duck_rows(d, """
        WITH ts AS (SELECT DISTINCT user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]
                           .value.int_value AS VARCHAR) AS s, event_timestamp FROM ga_events),
        nx AS (SELECT s, event_timestamp, lead(event_timestamp) OVER (PARTITION BY s ORDER BY event_timestamp) AS n
               FROM ts WHERE s IS NOT NULL)
        SELECT strptime(event_date, '%Y%m%d')::DATE, CAST(floor((nx.n - g.event_timestamp) / 1000000) AS BIGINT)
        FROM (SELECT *, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]
                     .value.int_value AS VARCHAR) AS s FROM ga_events WHERE event_name = 'view_item') g
        JOIN nx ON nx.s = g.s AND nx.event_timestamp = g.event_timestamp WHERE nx.n IS NOT NULL""")
    by_day: dict = {}
    for day, v in values:
        by_day.setdefault(day, []).append(v)
    got = jobs.approx_dwell_quantiles(spark, d).collect()
    assert {r.date for r in got} == set(by_day)
    for r in got:
        vals = sorted(by_day[r.date])
        assert r.views == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            frac = sum(x <= v for x in vals) / len(vals)
            exact = vals[max(0, -(-int(q * len(vals) * 1_000_000) // 1_000_000) - 1)]
            assert v in vals and (q - 0.01 <= frac <= q + 0.01 or v == exact), (r.date, q, v, frac, exact)


def test_approx_top_pages_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    phi = 0.01
    _, exact = oracle.duck_rows(d, f"""
        SELECT {DAY}, {BASE} AS b, COUNT(*) FROM ga_events
        WHERE event_name IN ('page_view', 'screen_view') AND b IS NOT NULL GROUP BY ALL""")
    totals: dict = {}
    for day, _, c in exact:
        totals[day] = totals.get(day, 0) + c
    got = {(r.date, r.base_url): (r.est_views, r.total_views) for r in jobs.approx_top_pages(spark, d, phi=phi).collect()}
    for day, url, c in exact:
        n = totals[day]
        if c > phi * n:
            assert (day, url) in got
        if (day, url) in got:
            est, total = got[(day, url)]
            assert total == n and c - phi * n / 2 <= est <= c and c > phi * n / 2


def test_frequent_items_bound_on_a_skewed_stream(spark):
    from ecomlens.operators.sketches import frequent_items
    rows = [("d", "hot")] * 400 + [("d", f"u{i}") for i in range(600)] + [("d", "warm")] * 30
    df = spark.createDataFrame(rows, "g string, item string").repartition(7)
    got = {r.item: r.est for r in frequent_items(df, "g", "item", 0.02).collect()}
    assert set(got) >= {"hot", "warm"}
    assert 400 - 0.01 * len(rows) <= got["hot"] <= 400
    assert all(k in {"hot", "warm"} for k in got)
