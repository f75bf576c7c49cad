"""Hand-computed cases for the export's dirty corners, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from events import DAY, HOST, event, frame, item, param
from ecomlens.functions import trim_space
from ecomlens.plans import errors, funnels, items, kpis, pages
from ecomlens.sources import SnapshotStore, read_events

PDP = f"https://{HOST}/categories/tools/acme-drill/"


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_day_range_keeps_inner_shards(spark, scratch_dir):
    days = [DAY - dt.timedelta(days=1), DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)]
    path = f"{scratch_dir}/ev"
    frame(spark, [event("page_view", day=d) for d in days]).write.partitionBy("shard_date").parquet(path)
    ev = read_events(spark, path, DAY, DAY + dt.timedelta(days=1))
    assert sorted(r[0] for r in ev.select("shard_date").collect()) == days[1:3]
    plan = ev.select("event_name")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "shard_date" in plan


def test_event_without_session_counts_user_not_session(spark):
    out = kpis.daily_kpis(frame(spark, [event("page_view", with_session=False)]))
    assert rows(out, "total_users", "sessions") == [(1, 0)]


def test_shared_session_id_is_two_sessions_but_one_bare_checkout_session(spark):
    ev = frame(spark, [event("begin_checkout", user="u1", sid=7), event("begin_checkout", user="u2", sid=7)])
    assert rows(kpis.daily_kpis(ev), "sessions", "users_with_begin_CheckOut") == [(2, 2)]
    assert rows(errors.checkout_errors(ev), "total_checkout_sessions") == [(1,)]


def test_repeated_market_key_takes_first(spark):
    ev = frame(spark, [event("view_item", market=None, params=[param("market_id", s="US"), param("market_id", s="GB")])])
    assert rows(funnels.market_purchase_funnel(ev), "market_id", "view_item_users") == [("US", 1)]


def test_purchase_alone_has_transaction_but_no_cart(spark):
    ev = frame(spark, [event("purchase", txn="T1", revenue=5.0)])
    assert rows(kpis.daily_kpis(ev), "users_with_add_to_cart", "users_with_transaction") == [(0, 1)]


def test_search_cohort_counts_whole_day_of_searcher(spark):
    d2 = DAY + dt.timedelta(days=1)
    ev = frame(spark, [event("add_to_cart", ts=1), event("view_search_results", ts=2),
                       event("add_to_cart", ts=3, day=d2)])
    out = kpis.search_user_kpis(ev)
    assert rows(out, "event_date", "users_with_add_to_cart") == [(DAY, 1)]


def test_pdp_transactions_count_valid_distinct_ids(spark):
    ev = frame(spark, [event("page_view", url=PDP), event("purchase", txn="T1"), event("purchase", txn="T1"),
                       event("purchase", txn="(not set)"), event("purchase", txn=None, revenue=3.0)])
    assert rows(funnels.pdp_funnel(ev), "total_transactions", "users_with_transaction") == [(1, 1)]


def test_pdp_session_across_midnight_credits_both_days(spark):
    d2 = DAY + dt.timedelta(days=1)
    ev = frame(spark, [event("page_view", url=PDP), event("page_view", url=PDP, day=d2, ts=10),
                       event("purchase", txn="T9", day=d2, ts=20)])
    assert sorted(rows(funnels.pdp_funnel(ev), "date", "total_transactions")) == [(DAY, 1), (d2, 1)]


def test_variant_url_is_not_a_product_view(spark):
    ev = frame(spark, [event("page_view", url=PDP + "?variationCode=2")])
    assert funnels.pdp_funnel(ev).count() == 0


def test_purchase_without_market_gives_no_market_row(spark):
    assert funnels.market_purchase_funnel(frame(spark, [event("purchase", market=None)])).count() == 0


def test_integer_slot_value_is_not_revenue(spark):
    ev = frame(spark, [event("purchase", params=[param("value", i=12)])])
    r = funnels.revenue_per_user(ev).collect()[0]
    assert (r.total_revenue, r.paying_users, r.ARPU, r.ARPPU) == (None, 0, None, None)


def test_registration_finisher_who_bought_first(spark):
    ev = frame(spark, [event("purchase", ts=1, revenue=10.0),
                       event("registration_step", ts=2, params=[param("registration_step", s="registration_complete")])])
    r = funnels.registration_funnel(ev).collect()[0]
    assert (r.users_started, r.users_registered, r.users_converted_same_day) == (0, 1, 1)
    assert (r.revenue_pool_starters, r.revenue_from_registrations) == (0.0, 10.0)


def test_registration_step_is_trimmed_and_lower_cased(spark):
    ev = frame(spark, [event("registration_step", params=[param("registration_step", s="  PageView\t")])])
    assert rows(funnels.registration_funnel(ev), "users_started") == [(1,)]


def test_checkout_errors_need_same_market(spark):
    err = param("error_id", s="checkout")
    ev = frame(spark, [event("begin_checkout", market="US"), event("site_error", market=None, params=[err])])
    got = {r.market_id: (r.total_checkout_sessions, r.sessions_with_error) for r in errors.checkout_errors(ev).collect()}
    assert got == {"US": (1, 0), None: (0, 0)}


def test_recovery_needs_strictly_later_purchase(spark):
    err = param("error_id", s="checkout")
    same = frame(spark, [event("site_error", ts=5, params=[err]), event("purchase", ts=5)])
    later = frame(spark, [event("site_error", ts=5, params=[err]), event("purchase", ts=6)])
    assert rows(errors.error_recovery(same), "recovered_users") == [(0,)]
    assert rows(errors.error_recovery(later), "recovered_users") == [(1,)]


def test_first_error_tie_goes_to_smallest_market(spark):
    err = param("error_id", s="checkout")
    ev = frame(spark, [event("site_error", ts=5, market="US", params=[err]),
                       event("site_error", ts=5, market="GB", params=[err])])
    assert rows(errors.first_checkout_error(ev), "market_id") == [("GB",)]


def test_error_found_on_any_element_with_the_key(spark):
    ev = frame(spark, [event("page_view", params=[param("error_id", s="login"), param("error_id", s="checkout")])])
    assert rows(errors.first_checkout_error(ev), "user_pseudo_id") == [("u1",)]


def test_add_to_cart_on_unviewed_page_has_no_viewers(spark):
    ev = frame(spark, [event("add_to_cart", url=f"https://{HOST}/cart/ ")])
    r = items.cart_adds_by_page(ev).collect()[0]
    assert (r.sessions_on_page, r.sessions_with_add_to_cart, r.page_location) == (None, 1, f"https://{HOST}/cart/")


def test_item_view_without_items_keeps_one_row(spark):
    ev = frame(spark, [event("view_item")])
    assert rows(items.item_view_rows(ev), "item_name") == [(None,)]
    assert items.item_view_cart_sessions(ev).count() == 0


def test_purchase_units_count_as_cart_volume(spark):
    ev = frame(spark, [event("purchase", items=[item(quantity=3)])])
    assert rows(items.item_cart_volume(ev), "item_add_to_cart", "add_to_cart_events") == [(3, 1)]


def test_source_filters_differ_between_reports(spark):
    src = lambda s: item(params=[param("add_to_cart_type", s=s)])
    ev = frame(spark, [event("add_to_cart", items=[src("pdp")]), event("add_to_cart", items=[src("PDP")], sid=2),
                       event("add_to_cart", items=[src(" pdp")], sid=3)])
    assert rows(items.item_cart_source_sessions(ev), "add_to_cart_type", "sessions_add_to_cart") == [("pdp", 2)]
    carts = items.item_cart_source_rows(ev).filter(F.col("add_to_cart_type").isin(items.ENGAGEMENT_SOURCES))
    assert rows(carts, "add_to_cart_type") == [("PDP",)]


def test_null_session_counts_once_among_source_sessions(spark):
    src = item(params=[param("add_to_cart_type", s="pdp")])
    ev = frame(spark, [event("add_to_cart", user=None, items=[src]), event("add_to_cart", user=None, ts=1, items=[src])])
    assert rows(items.item_cart_source_sessions(ev), "sessions_add_to_cart") == [(1,)]


def test_source_performance_repeats_totals_per_source(spark):
    totals = spark.createDataFrame([(DAY, "US", "Cat", "Item", 4, 1, 100.0)],
                                   "date date, market_id string, item_category string, item_name string, "
                                   "view_item_sessions bigint, sessions_purchase bigint, item_revenue double")
    sources = spark.createDataFrame([(DAY, " us", "cat ", "item", "pdp", 2), (DAY, "US", "CAT", "ITEM", "PCP ", 1)],
                                    "date date, market_id string, item_category string, item_name string, "
                                    "add_to_cart_type string, sessions_add_to_cart bigint")
    totals = totals.withColumns({"market_id": F.lit("US"), "item_category": F.lit("CAT"), "item_name": F.lit("ITEM")})
    out = items.item_source_performance(totals, sources)
    assert sorted(rows(out, "add_to_cart_type", "sessions_add_to_cart", "item_revenue")) == \
        [("pcp", 1, 100.0), ("pdp", 2, 100.0)]


def test_engagement_thresholds(spark):
    schema = "date date, market_id string, session_id string, item_name string, item_category string"
    views = spark.createDataFrame([(DAY, "US", f"s{i}", "I", "C") for i in range(4)], schema)
    durations = spark.createDataFrame([(DAY, "s0", "I", "C", 10), (DAY, "s1", "I", "C", 9), (DAY, "s2", "I", "C", 10),
                                       (DAY, "s3", "I", "C", None)],
                                      "date date, session_id string, item_name string, item_category string, "
                                      "duration_seconds bigint")
    clicks = spark.createDataFrame([(DAY, s, "info-link") for s, n in [("s0", 2), ("s1", 2), ("s2", 1), ("s3", 2)]
                                    for _ in range(n)], "date date, session_id string, link_classes string")
    carts = spark.createDataFrame([], "date date, session_id string, add_to_cart_type string, item_name string, "
                                      "item_category string")
    out = items.item_engagement(views, durations, clicks, carts)
    got = sorted(rows(out, "duration_seconds", "info_link_clicks", "passed_filters_flag"), key=str)
    assert sorted(got, key=str) == sorted([(10, 2, 1), (9, 2, 0), (10, 1, 0), (None, 2, 0)], key=str)


def test_duplicate_views_times_duplicate_carts_multiply(spark):
    schema = "date date, market_id string, session_id string, item_name string, item_category string"
    views = spark.createDataFrame([(DAY, "US", "s", "I", "C")] * 2, schema)
    durations = spark.createDataFrame([], "date date, session_id string, item_name string, item_category string, "
                                          "duration_seconds bigint")
    clicks = spark.createDataFrame([], "date date, session_id string, link_classes string")
    carts = spark.createDataFrame([(DAY, "s", "PDP", "I", "C")] * 2,
                                  "date date, session_id string, add_to_cart_type string, item_name string, "
                                  "item_category string")
    assert items.item_engagement(views, durations, clicks, carts).count() == 4


def test_dwell_uses_next_strictly_later_event_across_hour_buckets(spark):
    hour = 3_600_000_000
    ev = frame(spark, [event("view_item", ts=0, items=[item()]), event("scroll", ts=0),
                       event("view_item", ts=hour - 1_000_000, items=[item()]), event("click", ts=hour + 4_500_000),
                       event("view_item", ts=3 * hour, items=[item()])])
    got = sorted(r.dwell for r in items.view_dwell(ev).collect() if r.dwell is not None)
    assert got == [5, 3599]
    assert items.item_dwell(ev).collect()[0].duration_seconds == 3604


def test_ordered_funnel_needs_increasing_times(spark):
    ev = frame(spark, [event("add_to_cart", ts=1), event("view_item", ts=2), event("begin_checkout", ts=3),
                       event("add_to_cart", ts=4), event("purchase", ts=4)])
    r = funnels.ordered_checkout_funnel(ev).collect()[0]
    assert (r.reached_view_item, r.reached_add_to_cart, r.reached_begin_checkout, r.reached_purchase) == (1, 1, 0, 0)


def test_segments_of_search_and_cart_pages(spark):
    ev = frame(spark, [event("page_view", url=f"https://{HOST}/search/?q=x"), event("page_view", url=f"https://{HOST}/cart/")])
    assert sorted(r.Segment for r in funnels.session_segments(ev).collect()) == ["1. Overall", "2. Search", "5. Cart"]


def test_trim_space_removes_unicode_white_space(spark):
    df = spark.createDataFrame([("  pdp\t",), (" a b ",)], "s string")
    assert [r[0] for r in df.select(trim_space("s")).collect()] == ["pdp", "a b"]


def test_url_taxonomy_truth_table(spark):
    rules = spark.createDataFrame([(1, "acme", "Acme"), (2, "acme-pro", "Acme Pro"), (3, "zenith", "Zenith")],
                                  "rule_order bigint, token string, brand string")
    slugs = spark.createDataFrame([("tools", "Tools", "Hardware"), ("fasteners", "Fasteners", "Hardware"),
                                   ("paint", "Paint", None)], "slug string, category_label string, master_category string")
    h = f"https://{HOST}"
    cases = {
        f"{h}/categories/tools": (None, "Other", "Other Category", "category"),
        f"{h}/categories/tools/": (None, "Tools", "Hardware", "category"),
        f"{h}/categories/tools/?page=2": ("Non-Brand", "Tools", "Hardware", "?page=2"),
        f"{h}/categories/tools/acme-drill/": ("Acme", "Tools", "Hardware", "acme-drill"),
        f"{h}/categories/tools/acme-pro-saw/": ("Acme", "Tools", "Hardware", "acme-pro-saw"),
        f"{h}/categories/tools/ACMEX?variationCode=2": ("Acme", "Tools", "Hardware", "ACMEX?variationCode=2"),
        f"{h}/categories/paint/power/zenith-roller": ("Zenith", "Paint", "Other Category", "zenith-roller"),
        f"{h}/categories/misc/plain/": ("Non-Brand", "Other", "Other Category", "plain"),
        f"{h}/Addons/kit/": (None, "Other", "Non-Category Page", "Other"),
        h: (None, "Other", "Non-Category Page", "Other"),
    }
    ev = frame(spark, [event("page_view", url=u, ts=i) for i, u in enumerate(cases)])
    out = pages.classify_page_urls(ev, rules, slugs)
    got = {r.page_location: (r.PDP_Brand, r.category_lookup, r.master_category, r.page_type) for r in out.collect()}
    assert got == cases


def test_page_views_merge_simultaneous_views(spark):
    rules = spark.createDataFrame([], "rule_order bigint, token string, brand string")
    slugs = spark.createDataFrame([], "slug string, category_label string, master_category string")
    ev = frame(spark, [event("page_view", url=PDP, ts=1), event("page_view", url=PDP, ts=1)])
    assert rows(pages.page_performance(ev, rules, slugs), "total_page_views") == [(1,)]


def test_page_counts_tell_views_and_sessions_apart(spark):
    rules = spark.createDataFrame([], "rule_order bigint, token string, brand string")
    slugs = spark.createDataFrame([], "slug string, category_label string, master_category string")
    ev = frame(spark, [
        event("page_view", url=PDP, ts=1), event("page_view", url=PDP, ts=1, sid=101),  # one view, reported by two sessions
        event("page_view", url=PDP, ts=2), event("add_to_cart", url=f"https://{HOST}/cart/"),
        event("page_view", url=PDP, user="u11", sid=0, ts=3),                           # its session key differs from all others
        event("page_view", url=PDP, user="u11", sid=None, ts=4), event("page_view", url=PDP, user=None, ts=5),
    ])
    assert rows(pages.page_performance(ev, rules, slugs), "total_sessions_on_page", "total_page_views", "sessions_that_added_to_cart") == [(3, 4, 1)]


def test_sku_source_differs_between_page_reports(spark):
    rules = spark.createDataFrame([], "rule_order bigint, token string, brand string")
    slugs = spark.createDataFrame([], "slug string, category_label string, master_category string")
    ev = frame(spark, [event("page_view", url=PDP, ts=1),
                       event("view_item", url=PDP, ts=2, items=[item(item_id="A", params=[param("item_sku", i=7)])])])
    assert rows(pages.page_performance(ev, rules, slugs), "item_sku") == [("A",)]
    assert rows(pages.page_performance_by_sku_param(ev, rules, slugs), "item_sku") == [("7",)]


def test_search_terms_credit_only_later_outcomes(spark):
    from ecomlens.plans import search

    def searched(term, ts, user="u1", sid=100, market="US"):
        return event("view_search_results", user=user, sid=sid, ts=ts, market=market,
                     params=[param("search_term", s=term)])

    ev = frame(spark, [
        # u1/100: " Drill " and "drill" are one term; first search at ts 10, cart at 20 after it,
        # purchase at 5 before it (does not count).
        searched(" Drill ", 10), searched("drill", 30),
        event("add_to_cart", ts=20), event("purchase", ts=5, txn="T1"),
        # u1/101: searches drill, then buys with an unusable transaction id: not a purchase.
        searched("drill", 1, sid=101), event("purchase", sid=101, ts=2, txn="(not set)"),
        # u2/100: same bare session id as u1 but another session; buys after searching.
        searched("DRILL", 1, user="u2"), event("purchase", user="u2", ts=3, txn="T2"),
        # Blank term and a search without session id are ignored.
        searched("   ", 1, user="u3"), searched("saw", 1, user="u4", sid=None),
        # Cart at the very same timestamp as the search is not after it.
        searched("saw", 7, user="u5", market=None), event("add_to_cart", user="u5", ts=7),
    ])
    got = {(r.market_id, r.search_term): (r.search_sessions, r.search_users, r.searches,
                                          r.sessions_with_add_to_cart_after, r.sessions_with_purchase_after)
           for r in search.search_term_performance(ev).collect()}
    assert got == {("US", "drill"): (3, 2, 4, 1, 1), (None, "saw"): (1, 1, 1, 0, 0)}


def test_device_funnel_counts_a_user_on_each_device(spark):
    from ecomlens.plans import devices

    def on(device, browser, row):
        row["device"] = {"category": device, "web_info": {"browser": browser, "hostname": HOST}}
        return row

    ev = frame(spark, [
        on("mobile", "b1", event("view_item", ts=1)),
        on("mobile", "b1", event("add_to_cart", ts=2, sid=101)),
        on("desktop", "b2", event("purchase", ts=3, txn="T1")),
        on("desktop", "b2", event("begin_checkout", user="u2", with_session=False)),
        on("desktop", "b2", event("page_view", user=None)),
        on(None, None, event("purchase", user="u3", txn="(not set)")),
    ])
    got = {(r.device_category, r.browser): (r.total_users, r.sessions, r.view_item_users, r.add_to_cart_users,
                                            r.begin_checkout_users, r.purchase_users)
           for r in devices.device_funnel(ev).collect()}
    assert got == {("mobile", "b1"): (1, 2, 1, 1, 0, 0),
                   ("desktop", "b2"): (2, 1, 0, 0, 1, 1),
                   (None, None): (1, 1, 0, 0, 0, 0)}


def test_cart_removals_count_units_and_sessions(spark):
    drill = item(name="Drill", quantity=2)
    ev = frame(spark, [
        event("add_to_cart", items=[drill]), event("add_to_cart", items=[drill]),  # repeated row
        event("remove_from_cart", sid=101, items=[item(name="Drill", quantity=1)]),
        event("remove_from_cart", sid=102, items=[item(name="Drill", quantity=None)]),
        event("remove_from_cart", items=[item(name="Saw", quantity=3), item(name=None, quantity=9)]),
        event("view_item", items=[drill]),  # not a cart event
    ])
    got = {r.item_name: (r.units_added, r.units_removed, r.sessions_adding, r.sessions_removing, r.removal_rate)
           for r in items.item_cart_removals(ev).collect()}
    assert got == {"Drill": (4, 1, 1, 2, 0.25), "Saw": (0, 3, 0, 1, None)}


def test_landing_page_is_first_view_of_session(spark):
    from ecomlens.plans import landing

    home, shoes = f"https://{HOST}/?utm=1", f"https://{HOST}/shoes#top"
    ev = frame(spark, [
        # Session 100: two views at the same instant, the smaller URL lands; it adds and buys.
        event("page_view", ts=5, url=shoes), event("page_view", ts=5, url=home),
        event("add_to_cart", ts=6), event("purchase", ts=7, txn="T1"),
        # Session 101: an earlier event that is not a page view does not land; one view bounces.
        event("scroll", sid=101, ts=1, url=home), event("page_view", sid=101, ts=2, url=shoes),
        # Session 102 has no page view; the row without a session id is ignored.
        event("add_to_cart", sid=102), event("page_view", user="u9", with_session=False, url=home),
    ])
    got = {r.landing_page: (r.sessions, r.bounced_sessions, r.add_to_cart_sessions, r.purchase_sessions)
           for r in landing.landing_page_performance(ev).collect()}
    assert got == {f"https://{HOST}/": (1, 0, 1, 1), f"https://{HOST}/shoes": (1, 1, 0, 0)}


def test_login_conversion_splits_users_by_same_day_login(spark):
    from ecomlens.plans import devices

    nxt = DAY + dt.timedelta(days=1)
    ev = frame(spark, [
        event("login"), event("purchase", txn="T1"),                      # u1 day 1: logged in, buys
        event("purchase", day=nxt, txn="T2"),                              # u1 day 2: not logged in, buys
        event("login", user="u2"),                                         # u2: logged in, no purchase
        event("purchase", user="u3", txn="(not set)"),                     # u3: unusable id
        event("login", user=None),                                         # no user: left out
    ])
    got = {(r.date, r.login_segment): (r.users, r.purchasing_users) for r in devices.login_conversion(ev).collect()}
    assert got == {(DAY, "Logged In"): (2, 1), (DAY, "Not Logged In"): (1, 0), (nxt, "Not Logged In"): (1, 1)}


def test_a_page_view_delivered_twice_still_bounces(spark):
    from ecomlens.plans import landing
    view = event("page_view", url=f"https://{HOST}/a", ts=5)
    row = landing.landing_page_performance(frame(spark, [view, view])).first()
    assert (row.sessions, row.bounced_sessions) == (1, 1)


def test_first_kpi_batch_without_rows_on_the_host(spark, scratch_dir):
    from ecomlens.plans import incremental
    batch = frame(spark, [event("page_view")])
    assert incremental.apply_daily_kpis_batch(spark, batch, scratch_dir, "elsewhere.example.com").count() == 0


def test_brand_rules_of_any_number_match_token_prefixes(spark):
    from ecomlens.operators import with_brand

    h = f"https://{HOST}/categories"
    cases = {f"{h}/tools/Acme/9": "Slash", f"{h}//b12x": "B12", f"{h}/b12": None, f"{h}/tools/x/B7/": "B7",
             f"{h}/tools/none": "Non-Brand", "/x/b7": None, None: None}
    rules = spark.createDataFrame([(i + 10, f"b{i}", f"B{i}") for i in range(12_000) if i in (7, 12) or i > 12] +
                                  [(1, "acme/9", "Slash"), (2, "ACME", "Acme"), (3, None, "No token")],
                                  "rule_order bigint, token string, brand string")
    urls = spark.createDataFrame([(u,) for u in cases] * 2, "u string")
    got = with_brand(urls, "u", rules).collect()
    assert len(got) == 2 * len(cases) and {r.u: r.PDP_Brand for r in got} == cases


def test_recovery_state_holds_only_errors_and_purchases(spark, scratch_dir):
    from ecomlens.plans import incremental

    nxt = DAY + dt.timedelta(days=1)
    first = frame(spark, [event("page_view"), event("scroll", user="u2")])
    assert incremental.apply_error_recovery_batch(spark, first, scratch_dir).count() == 0
    second = frame(spark, [event("site_error", day=nxt, ts=5, params=[param("error_id", s="checkout")]), event("purchase", day=nxt, ts=6),
                           event("page_view", day=nxt, user="u3")])
    assert rows(incremental.apply_error_recovery_batch(spark, second, scratch_dir), "total_users_with_error", "recovered_users") == [(1, 1)]
    assert SnapshotStore(spark, scratch_dir).read("users").count() == 1


def test_segment_funnel_counts_sessions_in_every_segment_they_visit(spark):
    ev = frame(spark, [
        # u1 views a product and adds it on the cart page; u3 views it and begins checkout.
        event("page_view", url=PDP), event("view_item", url=PDP, items=[item()]), event("add_to_cart", url=f"https://{HOST}/cart/"),
        event("page_view", user="u3", url=PDP), event("view_item", user="u3", url=PDP, items=[item()]), event("begin_checkout", user="u3"),
        event("purchase", user="u2", txn="(not set)"),  # no usable transaction id
        event("page_view", user="u4", url=PDP, host="elsewhere.example.com"),
    ])
    got = {(r.item_sku, r.product_class, r.Segment): (r.total_users, r.sessions, r.atc_users, r.checkout_users, r.purchase_users)
           for r in funnels.segment_funnel(ev).collect()}
    assert got == {("A", "Cat", "1. Overall"): (2, 2, 1, 1, 0), ("A", "Cat", "4. Product"): (2, 2, 1, 1, 0),
                   ("A", "Cat", "5. Cart"): (1, 1, 1, 0, 0), ("(not set)", "(not set)", "1. Overall"): (1, 1, 0, 0, 0)}


def test_segment_funnel_spreads_items_over_the_days_of_a_session(spark):
    nxt = DAY + dt.timedelta(days=1)
    ev = frame(spark, [
        event("view_item", url=PDP, items=[item()]), event("page_view", url=f"{PDP}?from=mail", day=nxt),
        event("page_view", sid=101, url=PDP, day=nxt), event("page_view", user=None, url=PDP, day=nxt),
    ])
    got = {(r.date, r.item_sku, r.page_location): (r.total_users, r.sessions)
           for r in funnels.segment_funnel(ev).filter("Segment = '1. Overall'").collect()}
    assert got == {(DAY, "A", PDP): (1, 1), (nxt, "A", f"{PDP}?from=mail"): (1, 1), (nxt, "(not set)", PDP): (1, 1)}


def test_checkout_steps_are_timed_from_the_first_begin(spark):
    from ecomlens.plans import timing

    nxt, second = DAY + dt.timedelta(days=1), 1_000_000
    begin = event("begin_checkout", ts=10 * second, market=" us\t")
    ev = frame(spark, [
        begin, begin, event("begin_checkout", ts=30 * second),                         # a repeated row and a later start
        event("add_shipping_info", ts=5 * second), event("add_shipping_info", ts=10 * second),  # not later than the start
        event("purchase", ts=14 * second, day=nxt), event("purchase", ts=90 * second),  # past midnight; only the first counts
        event("begin_checkout", sid=101), event("purchase", sid=101, ts=second // 2),
        event("begin_checkout", sid=102, market=None), event("purchase", sid=103),      # no step; no start
        event("begin_checkout", user=None),
    ])
    got = {(r.market_id, r.step): (r.date, r.checkout_sessions, r.step_sessions, r.median_seconds, r.p90_seconds and round(r.p90_seconds, 6))
           for r in timing.checkout_step_timing(ev).collect()}
    assert got == {("US", "purchase"): (DAY, 2, 2, 2.25, 3.65), **{(m, s): (DAY, n, 0, None, None) for m, n in (("US", 2), (None, 1))
                   for s in timing.STEPS if (m, s) != ("US", "purchase")}}
