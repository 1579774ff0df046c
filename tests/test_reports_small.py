"""Every report on the small hand-made data set, against hand-derived rows."""

from decimal import Decimal

import pytest

from tests import fixtures
from touchline.operators import mart as M
from touchline.operators import spend as S
from touchline.operators import touch as T
from touchline.plans import economics, funnels, traffic

D = Decimal


@pytest.fixture(scope="module")
def small(spark):
    return fixtures.frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_detail_pairs_last_paid_click_with_later_leads(small):
    sessions, leads, _ = small
    detail = T.attribute_leads(sessions, leads)
    got = sorted((r.visitor_id, r.lead_id, r.utm_source) for r in detail.collect())
    # v3's only lead predates its last click, so v3 has no row; v1 keeps 'Yandex'.
    assert got == [("v1", "L1", "Yandex"), ("v2", None, "yandex"), ("v4", "L3", "vk"), ("v4", "L4", "vk"), ("v5", "L5", "telegram")]


def test_visitor_attribution_keeps_one_row_per_paid_visitor(small):
    sessions, leads, _ = small
    got = sorted((r.visitor_id, r.lead_id, r.utm_source, r.visit_date, r.created_at) for r in T.attribute_visitors(sessions, leads).collect())
    assert got == [
        ("v1", "L1", "yandex", "2024-01-02", "2024-01-04"),
        ("v2", None, "yandex", "2024-01-02", None),
        ("v3", None, "vk", "2024-01-03", None),
        ("v4", "L3", "vk", "2024-01-02", "2024-01-02"),
        ("v5", "L5", "telegram", "2024-01-02", "2024-01-03"),
    ]


def test_campaign_mart(small):
    sessions, leads, feeds = small
    mart = M.campaign_mart(sessions, leads, feeds)
    assert sorted(rows(mart), key=str) == sorted(
        [
            ("2024-01-02", 2, "yandex", "cpc", "alpha", 150, 1, 1, 1000),
            ("2024-01-02", 1, "vk", "social", "beta", None, 1, 1, 0),
            ("2024-01-03", 1, "vk", "cpc", "alpha", 60, 0, 0, 0),
            ("2024-01-02", 1, "telegram", "cpp", None, None, 1, 1, None),
        ],
        key=str,
    )
    top = rows(economics.top_campaign_days(mart))
    assert [r[2] for r in top] == ["yandex", "vk", "vk", "telegram"]


def test_traffic_reports(small):
    sessions, leads, _ = small
    assert rows(traffic.visitors_total(sessions)) == [(6,)]
    assert sorted(rows(traffic.visitors_daily(sessions))) == [("2024-01-01", 3), ("2024-01-02", 4), ("2024-01-03", 2)]
    assert rows(traffic.leads_total(leads)) == [(6,)]
    assert sorted(rows(traffic.leads_daily(leads))) == [("2024-01-02", 2), ("2024-01-03", 3), ("2024-01-04", 1)]
    by_source = rows(traffic.visitors_by_source(sessions))
    assert by_source[0] == ("vk", 3)
    # 'Yandex' and 'yandex' are separate groups with the same label.
    assert sorted(by_source) == [("google", 2), ("telegram", 1), ("vk", 3), ("yandex", 1), ("yandex", 1)]
    daily = rows(traffic.visitors_by_source_daily(sessions))
    assert [r[1] for r in daily] == sorted(r[1] for r in daily)
    assert sorted(daily) == sorted(
        [("vk", "2024-01-01", 2), ("google", "2024-01-01", 1), ("yandex", "2024-01-02", 1), ("yandex", "2024-01-02", 1),
         ("vk", "2024-01-02", 1), ("telegram", "2024-01-02", 1), ("google", "2024-01-03", 1), ("vk", "2024-01-03", 1)]
    )


def test_funnels(small):
    sessions, leads, _ = small
    assert rows(funnels.funnel_paid(sessions, leads)) == [(4, 4, 2, D("100.00"), D("50.00"))]
    assert rows(funnels.funnel_organic(sessions, leads)) == [(1, 1, 1, D("100.00"), D("100.00"))]
    assert rows(funnels.organic_source_revenue(sessions, leads)) == [("google", 1, 1000)]


def test_economics(small):
    sessions, leads, feeds = small
    mart = M.campaign_mart(sessions, leads, feeds)
    assert sorted(rows(economics.channel_spend_daily(mart)), key=str) == sorted(
        [("2024-01-02", "yandex", 150, 1000), ("2024-01-02", "vk", None, 0), ("2024-01-03", "vk", 60, 0)], key=str
    )
    assert sorted(rows(economics.channel_payback(mart))) == [("vk", 2, 60, 0), ("yandex", 2, 150, 1000)]
    assert rows(economics.unit_economics(mart)) == [(D("0.00"), D("0.16"), D("70.00"), D("376.19"))]
    assert rows(economics.unit_economics(mart, users=6, leads=6)) == [(D("35.00"), D("35.00"), D("70.00"), D("376.19"))]


def test_spend(small):
    _, _, feeds = small
    stacked = sorted(rows(S.daily_ad_spend(feeds)), key=str)
    assert stacked == sorted([("vk", "cpc", "alpha", 80, "2024-01-01"), ("vk", "cpc", "alpha", 60, "2024-01-03"), ("yandex", "cpc", "alpha", 150, "2024-01-02")], key=str)


def test_empty_inputs(spark):
    from touchline.sources import schemas

    sessions = spark.createDataFrame([], schemas.SESSIONS)
    leads = spark.createDataFrame([], schemas.LEADS)
    feeds = [spark.createDataFrame([], schemas.AD_SPEND)] * 2
    assert rows(traffic.visitors_total(sessions)) == [(0,)]
    assert rows(traffic.leads_total(leads)) == [(0,)]
    assert rows(traffic.visitors_daily(sessions)) == []
    assert rows(funnels.funnel_paid(sessions, leads)) == [(0, 0, None, None, None)]
    mart = M.campaign_mart(sessions, leads, feeds)
    assert rows(mart) == []
    assert rows(economics.unit_economics(mart)) == [(None, None, None, None)]
    assert rows(traffic.paid_organic_overlap(sessions)) == [(0, 0, 0)]
