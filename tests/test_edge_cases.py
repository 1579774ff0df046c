"""Single-purpose cases of the attribution rules, on tiny hand-made tables."""

import datetime as dt
from decimal import Decimal

from touchline.operators import mart as M
from touchline.operators import touch as T
from touchline.plans import funnels
from touchline.sources import schemas

D0 = dt.datetime(2024, 1, 2, 10)


def frames(spark, sessions=(), leads=(), vk=(), ya=()):
    return (
        spark.createDataFrame(list(sessions), schemas.SESSIONS),
        spark.createDataFrame(list(leads), schemas.LEADS),
        [spark.createDataFrame(list(vk), schemas.AD_SPEND), spark.createDataFrame(list(ya), schemas.AD_SPEND)],
    )


def test_simultaneous_visits_pick_the_smallest_source_under_any_partitioning(spark):
    s, _, _ = frames(spark, [("a", D0, "yandex", "cpc", "x"), ("a", D0, "vk", "cpc", "x")])
    for parts in (1, 2, 5):
        assert [r.source for r in T.last_touch(s.repartition(parts)).collect()] == ["vk"]


def test_unknown_visit_time_counts_as_latest(spark):
    s, _, _ = frames(spark, [("a", D0, "vk", "cpc", "x"), ("a", None, "yandex", "cpc", "y")])
    assert [(r.source, r.visit_date) for r in T.last_touch(s).collect()] == [("yandex", None)]


def test_lead_with_unknown_time_is_kept_by_detail_and_unmatched_by_summary(spark):
    s, leads, _ = frames(spark, [("a", D0, "vk", "cpc", "x")], [("a", "L", None, 5, None, 142)])
    assert [r.lead_id for r in T.attribute_leads(s, leads).collect()] == ["L"]
    assert [r.lead_id for r in T.attribute_visitors(s, leads).collect()] == [None]


def test_null_visitor_is_one_visitor_that_counts_zero(spark):
    s, leads, feeds = frames(
        spark,
        [(None, D0, "vk", "cpc", "x"), (None, D0 + dt.timedelta(hours=1), "vk", "cpc", "x")],
        [(None, "L", D0 + dt.timedelta(days=1), 5, None, 142)],
    )
    touch = T.last_touch(s).collect()
    assert len(touch) == 1 and touch[0].visit_date == D0 + dt.timedelta(hours=1)
    rows = M.campaign_mart(s, leads, feeds).collect()
    assert [(r.visitors_count, r.leads_count) for r in rows] == [(0, 0)]


def test_spend_key_in_both_feeds_is_summed_once(spark):
    day = dt.date(2024, 1, 2)
    s, leads, feeds = frames(
        spark,
        [("a", D0, "vk", "cpc", "x")],
        vk=[(day, "vk", "cpc", "x", 10), (day, "VK", "cpc", "x", 99)],
        ya=[(day, "vk", "cpc", "x", 20), (day, "vk", "cpc", None, 7)],
    )
    rows = M.campaign_mart(s, leads, feeds).collect()
    # The upper-case key and the key without a campaign never match the click.
    assert [(r.visitors_count, r.total_cost) for r in rows] == [(1, 30)]


def test_visitors_without_leads_give_zero_and_null_rates(spark):
    s, leads, _ = frames(spark, [("a", D0, "vk", "cpc", "x"), ("b", D0, "vk", "cpc", "x")])
    assert [tuple(r) for r in funnels.funnel_paid(s, leads).collect()] == [(2, 0, 0, Decimal("0.00"), None)]


def test_later_click_takes_the_visitor_out_of_the_earlier_day(spark):
    s, leads, feeds = frames(
        spark,
        [("a", D0, "vk", "cpc", "x"), ("a", D0 + dt.timedelta(days=1), "vk", "cpc", "x")],
        [("a", "L", D0 + dt.timedelta(hours=5), 100, None, 142)],
    )
    # The lead came between the two clicks, so the last click credits nothing.
    rows = M.campaign_mart(s, leads, feeds).collect()
    assert [(r.visit_date, r.visitors_count, r.leads_count) for r in rows] == [("2024-01-03", 1, 0)]
