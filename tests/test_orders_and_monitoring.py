"""Hand-computed cases for orders, monitoring, the curated store and abandoned carts, on made-up events."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from events import DAY, HOST, event, frame, item, param
from ecomlens import streaming
from ecomlens.operators.ranks import with_rows_below
from ecomlens.plans import curated, incremental, models, monitoring, orders
from ecomlens.sources import SnapshotStore, bucket

HOUR = 3_600_000_000


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def day(n):
    return DAY + dt.timedelta(days=n)


def sources(spark, *arrivals):
    return spark.createDataFrame(list(arrivals), "source_id long, session_id string, utm_source string, utm_medium string, utm_campaign string")


def test_credit_goes_to_touches_of_the_month_before(spark):
    ev = frame(spark, [event("page_view", sid=i, ts=t) for i, t in ((1, -31 * 24 * HOUR), (2, -30 * 24 * HOUR), (3, -5), (4, 7))]
               + [event("purchase", sid=3, txn="T1", revenue=10.0), event("purchase", sid=3, txn="T1", revenue=10.0, ts=9), event("purchase", user="u2", sid=9, txn="T2")])
    known = sources(spark, (1, "u11", "early", None, None), (2, "u12", " Mail ", "", "x"), (3, "u13", "ads", None, None), (4, "u13", " ", "cpc", None), (5, "u14", "late", None, None))
    got = {r.utm_source: tuple(r)[4:] for r in orders.channel_attribution(ev, known).collect()}
    assert got == {"ads": (1, 10.0, 0, 0.0, 0.5, 5.0), "mail": (0, 0.0, 1, 10.0, 0.5, 5.0), None: (1, 0.0, 1, 0.0, 1.0, 0.0)}


def test_days_credits_sum_to_their_orders(spark):
    rng = random.Random(5)
    ev = frame(spark, [event(rng.choice(["page_view", "purchase"]), user=f"u{rng.randrange(5)}", sid=rng.randrange(30), ts=rng.randrange(80 * 24) * HOUR,
                             txn=f"T{i}", revenue=rng.choice([None, 1.0, 2.5])) for i in range(400)])
    known = sources(spark, *[(i, f"u{i % 5}{i % 30}", rng.choice(["a", "b", "c", None]), None, None) for i in range(60)])
    credits = orders.channel_attribution(ev, known).groupBy("order_date").sum().toPandas().set_index("order_date").sort_index()
    truth = orders.orders(ev).groupBy(orders.shop_day("first_ts").alias("d")).agg(F.count("*").alias("n"), F.sum(F.coalesce("revenue", F.lit(0))).alias("r")).toPandas().set_index("d").sort_index()
    for model in ("last", "first", "linear"):
        assert (credits[f"sum({model}_orders)"] - truth.n).abs().max() < 1e-9 and (credits[f"sum({model}_revenue)"] - truth.r).abs().max() < 1e-9


def test_equal_buyers_have_equal_scores_at_any_partition_count(spark):
    ev = frame(spark, [event("purchase", user=f"u{i}", txn=f"T{i}-{k}", revenue=float(i // 5), ts=i // 3) for i in range(20) for k in range(1 + (i == 19))])
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for parts in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found.append(sorted(rows(orders.buyer_value_scores(ev), "user_pseudo_id", "recency_score", "frequency_score", "value_score")))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    scores = {u: s for u, *s in found[0]}
    assert found[0] == found[1] and scores["u0"] == [1, 1, 1] and scores["u19"] == [5, 5, 5]
    assert all(scores[f"u{i}"] == [1 + 5 * (i // 3 * 3) // 20, 1, 1 + 5 * (i // 5 * 5) // 20] for i in range(19))


def test_rows_below_match_a_plain_count(spark):
    values = [random.Random(6).randrange(30) for _ in range(500)]
    got = with_rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v", "below").collect()
    assert len(got) == 500 and all(r.below == sum(x < r.v for x in values) for r in got)


def test_reconciliation_keeps_groups_of_either_side(spark):
    late = dt.date(2024, 9, 12)  # the event date disagrees with the time, so rows and order fall on different days
    ev = frame(spark, [event("purchase", day=late, txn="T1", revenue=4.0, items=[item(price=2.0, quantity=3), item(price=None)], params=[param("value", d=5.0)]),
                       event("purchase", market=None, txn="(not set)", revenue=3.0)])
    got = {(r.date, r.market_id): tuple(r)[2:] for r in orders.revenue_reconciliation(ev).collect()}
    assert got == {(late, "US"): (1, 4.0, 5.0, 6.0, 0.0, 0, 0.0), (DAY, "US"): (0, 0.0, 0.0, 0.0, 0.0, 1, 4.0), (DAY, None): (1, 3.0, 0.0, 0.0, 3.0, 0, 0.0)}


def test_an_outage_shows_as_zero_and_is_flagged(spark):
    ev = frame(spark, [event("page_view", user=f"u{k}", day=day(n), market=" us ") for n in range(20) if n != 17 for k in range(10 + n % 2)])
    got = {r.date: r for r in monitoring.kpi_anomalies(ev).filter("metric = 'total_users'").collect()}
    assert sorted(got) == [day(n) for n in range(14, 20)]
    assert [d for d, r in got.items() if r.is_anomaly] == [day(17)]
    assert (got[day(17)].value, got[day(17)].expected, got[day(17)].spread, got[day(17)].market_id) == (0, 10.0, 1.0, "US")


def test_monitors_are_told_from_heavy_users(spark):
    rng = random.Random(7)
    visits = [("around-the-clock", n * 50 + h, (24 * n + h) * HOUR + rng.randrange(HOUR)) for n in range(3) for h in range(0, 24)]
    visits += [("clockwork", i, (24 * (i // 8) + 8 + i % 8) * HOUR) for i in range(40)]
    visits += [("heavy-user", i, (24 * (i // 6) + 7 + rng.randrange(14)) * HOUR + rng.randrange(HOUR)) for i in range(120)]
    ev = frame(spark, [event("page_view", user=u, sid=s, ts=t + k * 40_000_000, url=f"https://{HOST}/{k}") for u, s, t in visits for k in range(4)] + [event("page_view", user=None)])
    assert dict(rows(monitoring.automated_visitors(ev), "user_pseudo_id", "reason")) == {"around-the-clock": "around the clock", "clockwork": "even intervals"}
    assert rows(monitoring.people_kpis(ev), "total_users") == [(1,)]


def test_curated_store_takes_shards_once_and_merges_late_copies(spark, scratch_dir):
    good = event("purchase", txn=" T1 ", market=" us", host=" Shop ", params=[param("value", i=3)], items=[item()])
    first = frame(spark, [good, good, event("scroll", day=day(3), shard=day(0)), {**event("click"), "event_date": "unknown"}])
    late = frame(spark, [{**good, "shard_date": day(1)}, event("page_view", shard=day(1))])
    for batch in (late, first, late, first):
        store = curated.curate_events(spark, batch, scratch_dir)
    got = {r.event_name: r for r in curated.curated_events(store).collect()}
    r = got["purchase"]
    assert set(got) == {"purchase", "page_view"} and (r.shard_date, r.transaction_id, r.market_id, r.hostname, r.value_amount) == (DAY, "T1", "US", "shop", 3.0)
    assert sorted(rows(store.read("quarantine"), "event_name", "reason")) == [("click", "no valid event day"), ("scroll", "delivered before its event day")]
    totals = {r.event_day: tuple(r)[1:] for r in curated.audit(store).collect()}
    assert totals == {DAY: (4, 2, 2, 0, 0), day(3): (1, 0, 0, 1, 0), None: (1, 0, 0, 1, 0)}


def test_only_events_that_repeat_leave_their_task(spark):
    ev = frame(spark, [event(f"e{i}", items=[item()]) for i in range(40)] + [event("twice")] * 2).withColumn("copies", F.lit(1)).repartition(7)
    at = dict(rows(ev.withColumn("task", F.spark_partition_id()), "event_name", "task"))
    once = rows(curated.events_once(ev).withColumn("task", F.spark_partition_id()), "event_name", "copies", "task")
    assert sorted(r[:2] for r in once) == sorted([(f"e{i}", 1) for i in range(40)] + [("twice", 2)])
    assert all(task == at[name] for name, copies, task in once if copies == 1)


def test_a_lost_row_fails_the_audit(spark, scratch_dir):
    store = curated.curate_events(spark, frame(spark, [event("a"), event("b")]), scratch_dir)
    store.commit({"events": store.read("events").filter("event_name = 'a'").withColumn("part", F.lit(str(DAY)))})
    with pytest.raises(ValueError, match="differ from those delivered"):
        curated.curated_events(store)


def test_a_batch_rewrites_only_its_buckets(spark, scratch_dir):
    incremental.apply_transactions_batch(spark, frame(spark, [event("purchase", txn=f"T{i}", revenue=1.0) for i in range(50)]), scratch_dir)
    store = SnapshotStore(spark, scratch_dir)
    before = store._latest()[1]
    incremental.apply_transactions_batch(spark, frame(spark, [event("purchase", txn="T7", revenue=9.0, ts=-1, shard=day(1))]), scratch_dir)
    changed = {key for key, folder in store._latest()[1].items() if before.get(key) != folder}
    own = spark.range(1).select(F.lit("T7").alias("t")).select(bucket("t")).first()[0]
    assert changed == {("orders", own), ("_applied", day(1).isoformat())}


def test_a_crash_before_the_commit_leaves_the_former_table(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    numbers = spark.range(4).withColumn("part", F.col("id") % 2)
    store.commit({"numbers": numbers})
    with pytest.raises(Exception, match="no more rows"):
        store.commit({"numbers": numbers.withColumn("id", F.col("id") + 10), "others": spark.range(1).select(F.raise_error(F.lit("no more rows")).alias("id"), F.lit(0).alias("part"))})
    assert sorted(rows(store.read("numbers"), "id")) == [(0,), (1,), (2,), (3,)] and store.read("others") is None
    store.commit({"numbers": numbers.filter("part = 1").withColumn("id", F.col("id") + 10)})
    assert sorted(rows(store.read("numbers"), "id")) == [(0,), (2,), (11,), (13,)]


def test_profiles_keep_sessions_of_earlier_batches(spark, scratch_dir):
    incremental.apply_user_profiles_batch(spark, frame(spark, [event("page_view", sid=1), event("purchase", sid=2, txn="T1")]), scratch_dir)
    got = incremental.apply_user_profiles_batch(spark, frame(spark, [event("scroll", with_session=False, shard=day(1))]), scratch_dir)
    assert rows(got, "events", "sessions", "transactions") == [(3, 2, 1)]


def carts(spark, folder, *landings):
    """The listed carts after each landing, with the stream started anew each time."""
    found = []
    for landing in landings:
        frame(spark, landing).write.mode("append").parquet(f"{folder}/landing")
        query = streaming.abandoned_carts_stream(spark, f"{folder}/landing", f"{folder}/checkpoint", f"{folder}/carts", {"availableNow": True})
        query.awaitTermination()
        found.append(sorted(rows(streaming.read_abandoned_carts(spark, f"{folder}/carts"), "user_pseudo_id", "item_id", "units")))
    return found


def test_late_rows_list_and_withdraw_carts(spark, scratch_dir):
    added = event("add_to_cart", items=[item("A", quantity=3), item("B", quantity=None), item(None)])
    removed = event("remove_from_cart", ts=5, items=[item("A", quantity=1)])
    assert carts(spark, scratch_dir,
                 [added, added], [event("page_view", user=None, ts=HOUR)], [removed, added], [event("add_to_cart", user="u2", ts=-HOUR, items=[item("C")])],
                 [event("purchase", sid=None, ts=1)], [event("purchase", user="u2", ts=-2 * HOUR)]) == [
        [], [("u1", "A", 3)], [("u1", "A", 2)], [("u1", "A", 2), ("u2", "C", 1)], [("u2", "C", 1)], [("u2", "C", 1)]]


def test_item_volume_keeps_rows_without_a_day(spark, scratch_dir):
    for name in ("A", "B"):
        frame(spark, [{**event("add_to_cart", items=[item(name, name)]), "event_date": "unreadable"}]).write.mode("append").parquet(f"{scratch_dir}/landing")
        streaming.item_cart_volume_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint", f"{scratch_dir}/table", {"availableNow": True}).awaitTermination()
    assert sorted(rows(spark.read.parquet(f"{scratch_dir}/table"), "item_name")) == [("A",), ("B",)]


def test_propensity_takes_any_number_of_markets(spark):
    ev = frame(spark, [event(name, user=f"u{i}", market=f"m{i % 45}", txn="T" if name == "purchase" else None)
                       for i in range(90) for name in ("page_view", *["purchase"] * (i % 2))])
    sessions = models.session_features(ev)
    assert models.score_sessions(models.fit_propensity(sessions), sessions).count() == 90
