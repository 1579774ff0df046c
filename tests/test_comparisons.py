"""Clean visits, model comparison, restated summary days and the spend correlation, by hand and by SQL."""

import datetime as dt
import re

import pytest

from tests import fixtures
from tests.test_plans import plan_text
from touchline.operators import mart
from touchline.plans import economics, jobs, quality, touch_models
from touchline.sources import schemas
from touchline.sources.storage import CommittedTable

T0 = dt.datetime(2024, 1, 1, 9)
HOUR = dt.timedelta(hours=1)

CASES = {
    "clean_sessions": jobs.clean_sessions,
    "attribution_model_comparison": jobs.attribution_model_comparison,
    "campaign_mart_restatement": jobs.campaign_mart_restatement,
    "spend_organic_correlation": jobs.spend_organic_correlation,
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_clean_sessions(spark):
    # Made-up visits: b comes twice on one day, once on the next.
    visits = [("a", T0, " VK", "CPC", "x"), ("a", T0, "vk ", "cpc", "x"), ("b", T0, "vk", None, None), ("b", T0, "vk", None, None),
              ("b", T0 + 24 * HOUR, "vk", None, None), ("b", None, "vk", None, None), (None, None, "vk", "cpc", "x")]
    expected = [("a", T0, "vk", "cpc", "x", None), ("b", T0, "vk", None, None, "automated"),
                ("b", T0 + 24 * HOUR, "vk", None, None, "automated"), ("b", None, "vk", None, None, "no time"),
                (None, None, "vk", "cpc", "x", "no visitor")]
    sessions = spark.createDataFrame(visits, schemas.SESSIONS)
    # Visitors with over one visit are joined apart from the others, which doesn't change the rows.
    for hot_key_rows in (1, 1000):
        # 'a' also has two rows on a day, but only b reaches three in all.
        found = quality.clean_sessions(sessions.union(sessions.where("visitor_id = 'b'")), threshold=3, hot_key_rows=hot_key_rows)
        assert rows(found) == sorted(expected, key=str)


def test_visits_are_not_dealt_out_to_find_automated_visitors(spark, sf001):
    """The few automated visitors are sent to the visits, so only the search for repeats shuffles these."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = plan_text(quality.clean_sessions(spark.read.parquet(f"{sf001}/sessions.parquet")).where("problem IS NULL"))
    finally:
        spark.conf.set(key, before)
    assert not re.search(r"hashpartitioning\(visitor_id#\d+, \d+\)", plan)


def test_clean_and_rejected_visits_are_stored_apart(spark, sf001):
    total = jobs.clean_sessions(spark, sf001).count()
    clean, rejected = (CommittedTable(spark, jobs.dataset_folder(spark, sf001, "tables", name)).read() for name in ("clean_sessions", "rejected_sessions"))
    assert clean.where("problem IS NOT NULL").count() == 0 and rejected.where("problem IS NULL").count() == 0
    assert clean.count() + rejected.count() == total


def test_models_divide_the_same_leads(spark):
    # Made-up visitor: two visits at T0, one later, one after both leads; the second lead isn't won.
    sessions = spark.createDataFrame(
        [("a", T0, "VK", "cpc", "x"), ("a", T0, "yandex", "cpc", None), ("a", T0 + HOUR, "vk", "social", "y"), ("a", T0 + 9 * HOUR, "vk", "cpp", "z")],
        schemas.SESSIONS,
    )
    leads = spark.createDataFrame(
        [("a", "1", T0 + HOUR, 300, None, 142), ("a", "2", T0, 80, None, 1), ("a", "3", T0 - HOUR, 5, None, 142), ("b", "4", T0, 5, None, 142)],
        schemas.LEADS,
    )
    found = rows(touch_models.attribution_model_comparison(sessions, leads))
    assert [r[:5] for r in found] == [("vk", "cpc", "x", 1, 2), ("vk", "social", "y", 1, 0), ("yandex", "cpc", None, 0, 0)]
    assert [r[5] for r in found] == pytest.approx([5 / 6, 1 / 3, 5 / 6])
    assert [r[6:8] for r in found] == [(0, 300), (300, 0), (0, 0)]
    assert [r[8] for r in found] == pytest.approx([100, 100, 100])


def test_restated_days(spark):
    sessions, leads, feeds = fixtures.frames(spark)
    found = rows(mart.campaign_mart_restatement(sessions, leads, feeds, cut_off=dt.date(2024, 1, 2)))
    assert found == [
        # Leads of 3 and 4 January are credited to the clicks of the 2nd.
        ("2024-01-01", "vk", "cpc", "alpha", 1, 0, 80, None, 1, 0, 1, 0, 700, 0),
        ("2024-01-02", "telegram", "cpp", None, 1, 1, None, None, 0, 1, 0, 1, 0, None),
        ("2024-01-02", "yandex", "cpc", "alpha", 2, 2, 150, 150, 0, 1, 0, 1, 0, 1000),
    ]
    assert rows(mart.campaign_mart_restatement(sessions.limit(0), leads, feeds)) == []


def test_spend_correlation(spark):
    day = lambda n: dt.date(2024, 1, n)
    # Made-up days: 1, 2 and 3 organic visitors; spend of 10, 20 and 30 under two spellings.
    sessions = spark.createDataFrame(
        [(f"v{k}", T0 + 24 * n * HOUR, "google", "organic", None) for n in range(3) for k in range(n + 1)], schemas.SESSIONS
    )
    feed = spark.createDataFrame(
        [(day(1), "vk", "cpc", "a", 10), (day(2), "VK", "cpc", "a", 20), (day(3), "vk", "cpm", None, 30), (day(9), None, "cpc", "a", 5)],
        schemas.AD_SPEND,
    )
    found = {(r.utm_source, r.lag_days): (r.days, r.correlation) for r in economics.spend_organic_correlation(sessions, [feed], 3).collect()}
    assert found[("vk", 0)] == (3, pytest.approx(1.0)) and found[("vk", 1)] == (2, pytest.approx(1.0))
    assert found[("vk", 2)] == (1, None) and found[("vk", 3)] == (0, None) and found[(None, 0)] == (3, None)
    assert len(found) == 8
