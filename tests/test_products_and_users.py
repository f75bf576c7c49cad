"""Cases for products, reorders, the user base and the erasure of users, on made-up events."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter

from events import DAY, event, frame, item, param
from ecomlens.operators.ranks import medians
from ecomlens.plans import erasure, growth, paths, products, recommendations
from ecomlens.sources import SnapshotStore

HOUR = 3_600_000_000


def day(n):
    return DAY + dt.timedelta(days=n)


def test_medians_match_a_plain_calculation(spark):
    rng = random.Random(3)
    values = [(rng.choice("aabbbbbbbc"), rng.randrange(9) ** 3) for _ in range(400)] + [("d", 7)]
    rows = spark.createDataFrame(values, "g string, v long")
    got = {r.g: (r.n, r.median) for r in medians(rows, "v", ["g"]).collect()}
    assert got == {g: (len(vs), statistics.median(vs)) for g in "abcd" for vs in [[v for h, v in values if h == g]]}
    assert [tuple(r) for r in medians(rows, "v", []).collect()] == [(401, statistics.median(v for _, v in values))]
    assert [tuple(r) for r in medians(rows.limit(0), "v", []).collect()] == [(0, None)]


def test_catalogue_takes_the_usual_value_and_latest_price(spark):
    sku = [param("item_sku", s=" 007 ")]
    ev = frame(spark, [
        event("view_item", ts=1, items=[item(" A ", name="Flask", price=3.0, params=sku), item("A", name=" Flask ", price=float("nan"))]),
        event("view_item", ts=2, items=[item("A", name="FLASK", price=4.0, params=[param("item_sku", i=7)]), item(" ", name="lost"), item(None)]),
        event("view_item", ts=3, items=[item("A", name="", price=0.0, params=[param("item_sku", s="7a")]), item("B", name=None, category=" ", variant=None, price=None)]),
    ])
    got = {r.item_id: r for r in products.product_catalogue(ev).collect()}
    a, b = got["A"], got["B"]
    assert set(got) == {"A", "B"}
    assert (a.item_name, a.name_spellings, a.item_sku, a.price, a.last_seen_ts - a.first_seen_ts) == ("Flask", 2, 7, 4.0, 2)
    assert (b.item_name, b.item_category, b.item_variant, b.item_sku, b.price, b.name_spellings) == (None, None, None, None, None, 0)


def test_items_without_gaps_of_their_own_take_the_general_median(spark):
    def order(n, at, *ids, user="u1"):
        return event("purchase", user=user, ts=at * HOUR, txn=f"T{n}", items=[item(i) for i in ids])

    ev = frame(spark, [order(1, 0, "A", "A"), order(1, 5, "B"), order(2, 24, "A"), order(3, 72, "A"), order(4, 144, "A"), order(5, 150, "C", user="u2"),
                       order(6, 150, "A", user=None), event("page_view", ts=200 * HOUR)])
    got = {(r.user_pseudo_id, r.item_id): (r.orders, r.usual_days, r.is_due) for r in products.reorder_due(ev).collect()}
    assert got == {("u1", "A"): (4, 2.0, True), ("u1", "B"): (1, 2.0, True), ("u2", "C"): (1, 2.0, True)}
    once = products.reorder_due(frame(spark, [order(1, 0, "A")])).collect()
    assert [(r.orders, r.usual_days, r.is_due) for r in once] == [(1, None, False)]


def test_users_return_or_lapse_after_four_weeks(spark):
    seen = {"u1": [0, 28, 57], "u2": [1], "u3": [60]}
    ev = frame(spark, [event("session_start", user=u, shard=day(n), market=" us" if n else None) for u, days in seen.items() for n in days])
    rows = {(r.date, r.market_id): r for r in growth.user_base_growth(ev).collect()}
    shop = [rows[day(n), None] for n in range(61)]
    assert len(rows) == 61 + 60 and min(d for d, m in rows if m) == day(1)
    assert [n for n in range(61) if shop[n].new_users] == [0, 1, 60] and [n for n in range(61) if shop[n].returned_users] == [57]
    assert [n for n in range(61) if shop[n].lapsed_users] == [29, 56]
    for a, b in zip(shop, shop[1:]):
        assert b.active_28d == a.active_28d + b.new_users + b.returned_users - b.lapsed_users
    assert [shop[n].active_7d for n in (0, 6, 7, 8)] == [1, 2, 1, 0]


def contained(steps):
    """All paths in a session's (time, step) pairs, by plain enumeration."""
    found = {(): -1}
    for ts, step in sorted(steps):
        for path, end in list(found.items()):
            if ts > end and path[-1:] != (step,):
                grown = (*path, step)
                found[grown] = min(ts, found.get(grown, ts))
    return set(found) - {()}


def test_paths_match_an_enumeration_of_every_session(spark):
    rng = random.Random(8)
    names = ["view_item", "add_to_cart", "view_cart", "scroll"]
    made = {f"u{i}": [(rng.randrange(6), rng.choice(names)) for _ in range(rng.randrange(1, 7))] for i in range(40)}
    bought = {u: rng.randrange(7) for u in made if rng.random() < 0.4}
    ev = frame(spark, [event(name, user=u, ts=ts) for u, steps in made.items() for ts, name in steps + steps[:1]]
               + [event("purchase", user=u, ts=ts + late) for u, ts in bought.items() for late in (0, 3)])
    counts, buyers = Counter(), Counter()
    for u, steps in made.items():
        for path in contained([(ts, s) for ts, s in steps if s != "scroll" and ts < bought.get(u, 9)]):
            counts[" > ".join(path)] += 1
            buyers[" > ".join(path)] += u in bought
    got = {r.path: (r.sessions, r.buying_sessions, round(r.lift, 9)) for r in paths.purchase_paths(ev, min_percent=10).collect()}
    assert got == {p: (n, buyers[p], round(buyers[p] / n / (len(bought) / 40), 9)) for p, n in counts.items() if n >= 4}
    assert paths.purchase_paths(ev.limit(0)).collect() == []


def test_recommendations_are_new_to_the_user_and_follow_their_taste(spark, scratch_dir):
    rng = random.Random(4)
    known = {f"u{i}": {f"{'ab'[i % 2]}{n}" for n in rng.sample(range(8), 4)} for i in range(30)} | {"all": {f"{g}{n}" for g in "ab" for n in range(8)} - {"a3"}}
    ev = frame(spark, [event("view_item", user=u, items=[item(i) for i in sorted(ids)] + [item(None)], shard=day(n % 9)) for n, (u, ids) in enumerate(known.items())]
               + [event("view_item", user="late", items=[item("new")], shard=day(20))])
    rows = recommendations.product_recommendations(ev, scratch_dir + "/model", split=day(15), k=4, check_days=10).collect()
    offers = {u: [r.item_id for r in sorted(rows, key=lambda r: r.item_rank) if r.user_pseudo_id == u] for u in known}
    assert sum(map(len, offers.values())) == len(rows) and offers["all"] == ["a3"]
    assert all(len(set(offers[u])) == 4 and not set(offers[u]) & known[u] for u in known if u != "all")
    own = sum(i[0] == "ab"[int(u[1:]) % 2] for u, ids in offers.items() if u != "all" for i in ids)
    assert own > 0.5 * 4 * 30  # a third of the unknown items are to the user's taste
    saved = spark.read.parquet(scratch_dir + "/model/training").filter("chosen").first()
    assert (saved.first_day, saved.before_day) == (day(0), day(15))


def logs(spark):
    ev = frame(spark, [event("page_view", user=u, ts=i, shard=day(n)) for n, users in enumerate([["12", "12", None], ["3", "3"], ["12"]]) for i, u in enumerate(users)])
    sources = spark.createDataFrame([(i, s) for i, s in enumerate(["12100", "12100", "1", "12", "12x1", "x121", None, "3100"])], "source_id long, session_id string")
    return ev, sources


def test_erased_users_stay_out_of_later_deliveries(spark, scratch_dir):
    ev, sources = logs(spark)
    store = SnapshotStore(spark, scratch_dir)
    erasure.deliver(store, erasure.EVENTS, ev.filter(ev.shard_date < day(2)))
    erasure.deliver(store, erasure.SOURCES, sources)
    untouched = set(store.read(erasure.EVENTS, [str(day(1))]).inputFiles())
    erasure.erase_users(store, spark.createDataFrame([("12",), (None,), ("unknown",)], "id string"))
    assert set(store.read(erasure.EVENTS, [str(day(1))]).inputFiles()) == untouched
    expected = {(day(0), 3, 2, 1), (day(1), 2, 0, 2), (day(2), 1, 1, 0), (None, 8, 2, 6)}
    for again in range(2):
        erasure.deliver(store, erasure.EVENTS, ev)
        erasure.deliver(store, erasure.SOURCES, sources)
        assert {tuple(r)[1:] for r in erasure.audit(store).collect()} == expected
    assert sorted(str(r.user_pseudo_id) for r in store.read(erasure.EVENTS).collect()) == ["3", "3", "None"]
    assert sorted(str(r.session_id) for r in store.read(erasure.SOURCES).collect()) == ["1", "12", "12x1", "3100", "None", "x121"]
    assert store.former_folders()


def test_a_day_that_held_only_erased_users_is_empty(spark, scratch_dir):
    ev, _ = logs(spark)
    store = SnapshotStore(spark, scratch_dir)
    erasure.deliver(store, erasure.EVENTS, ev.filter(ev.shard_date == day(2)))
    erasure.erase_users(store, spark.createDataFrame([("12",)], "id string"))
    assert store.read(erasure.EVENTS) is None
    assert [tuple(r) for r in erasure.audit(store).collect()] == [("ga_events", day(2), 1, 1, 0)]
