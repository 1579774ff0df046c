"""Visitor journeys and unit economics over own totals, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from tests.test_plans import plan_text
from touchline.plans import economics, path_models
from touchline.sources import schemas

T0 = dt.datetime(2024, 1, 1, 9)
HOUR = dt.timedelta(hours=1)

# Made-up visits: v1 converts at T0 + 2h; v2 never does; v3 has a lead but no touch before it.
VISITS = [
    ("v1", T0, "VK", "cpc", "a"), ("v1", T0, "google", "organic", None), ("v1", T0 + 2 * HOUR, "vk", "social", None),
    ("v1", T0 + 3 * HOUR, "vk", "cpc", "late"), ("v1", T0, "direct", None, None), ("v1", None, "vk", "cpc", "a"),
    ("v2", T0, "vk", "cpc", "a"), ("v3", T0 + 5 * HOUR, "vk", "cpc", "a"), (None, T0, "vk", "cpc", "a"),
]
LEADS = [("v1", "1", T0 + 4 * HOUR, 0, None, 1), ("v1", "2", T0 + 2 * HOUR, 0, None, 1), ("v3", "3", T0, 0, None, 1), (None, "1", T0, 0, None, 1)]


def test_journeys(spark):
    sessions, leads = spark.createDataFrame(VISITS, schemas.SESSIONS), spark.createDataFrame(LEADS, schemas.LEADS)
    rows = path_models.visitor_journeys(sessions, leads).orderBy("visitor_id", "step").collect()
    at = T0 + 2 * HOUR
    assert [tuple(r) for r in rows] == [
        ("v1", 1, T0, "organic", "google", "organic", None, at),
        ("v1", 2, T0, "paid", "vk", "cpc", "a", at),
        ("v1", 3, at, "paid", "vk", "social", None, at),
    ]


def test_journeys_need_one_shuffle_of_the_visits(spark):
    """Visits and leads are dealt out by visitor once; splitting journeys of over one touch up changes no row."""
    sessions, leads = spark.createDataFrame(VISITS * 2, schemas.SESSIONS), spark.createDataFrame(LEADS, schemas.LEADS)
    found = path_models.visitor_journeys(sessions, leads)
    assert plan_text(found).count("hashpartitioning(visitor_id") <= 2
    split = path_models.visitor_journeys(sessions, leads, hot_key_rows=1)
    assert found.count() == 6 and sorted(found.collect(), key=str) == sorted(split.collect(), key=str)


def test_own_totals(spark):
    sessions, leads = spark.createDataFrame(VISITS, schemas.SESSIONS), spark.createDataFrame(LEADS, schemas.LEADS)
    summary = spark.createDataFrame([(100, 0, 250), (None, 2, None)], "total_cost bigint, purchases_count bigint, revenue bigint")
    (row,) = economics.unit_economics_of_totals(summary, sessions, leads).collect()
    assert tuple(row) == (3, 3, 2, 100, 250, Decimal("33.33"), Decimal("33.33"), Decimal("50.00"), Decimal("150.00"))
    (row,) = economics.unit_economics_of_totals(summary.limit(0), sessions.limit(0), leads.limit(0)).collect()
    assert tuple(row) == (0, 0, None, None, None, None, None, None, None)


def test_spend_coverage(spark):
    day = dt.date(2024, 1, 1)
    # Made-up spend: one key as clicked, one spelt otherwise, one never clicked, one without a campaign.
    feed = spark.createDataFrame(
        [(day, "vk", "cpc", "a", 60), (day, "VK", "cpc", "A ", 30), (day, "vk", "cpc", "b", 5), (day, "vk", "cpc", None, None), (day, "vk", "email", "a", 9)],
        schemas.AD_SPEND,
    )
    summary = spark.createDataFrame([("2024-01-01", "vk", "cpc", "a"), ("2024-01-01", "vk", "cpc", None)], "visit_date string, utm_source string, utm_medium string, utm_campaign string")
    rows = economics.campaign_spend_coverage(summary, [feed]).orderBy("utm_campaign").collect()
    assert [tuple(r)[3:] for r in rows] == [
        (None, None, 0, None, False), ("a", 90, 60, Decimal("66.67"), True), ("b", 5, 0, Decimal("0.00"), False)
    ]
