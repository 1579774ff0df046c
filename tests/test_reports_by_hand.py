"""Reports and single steps on the small hand-made data set, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests import fixtures
from tests.test_plans import plan_text
from touchline.operators import mart, touch
from touchline.plans import economics, funnels, quality, steps, touch_models, traffic
from touchline.sources import schemas


@pytest.fixture(scope="module")
def small(spark):
    return fixtures.frames(spark)


@pytest.fixture(scope="module")
def folder(small, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    sessions, leads, (vk_ads, ya_ads) = small
    for name, rows in {"sessions": sessions, "leads": leads, "vk_ads": vk_ads, "ya_ads": ya_ads}.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def in_any_order(*expected):
    return sorted(expected, key=str)


def test_return_per_campaign_and_source(small):
    summary = mart.campaign_mart(*small)
    assert rows(economics.campaign_roi(summary)) == in_any_order(
        ("yandex", "cpc", "alpha", 150, 1000, D("566.67")),
        ("vk", "cpc", "alpha", 60, 0, D("-100.00")),
        ("vk", "social", "beta", None, 0, None),
        ("telegram", "cpp", None, None, None, None),
    )
    by_source = {r.utm_source: tuple(r)[1:] for r in economics.channel_unit_economics(summary).collect()}
    assert by_source["yandex"] == (150, 1000, D("75.00"), D("150.00"), D("150.00"), D("566.67"))
    assert by_source["vk"] == (60, 0, D("30.00"), D("60.00"), D("60.00"), D("-100.00"))


def test_spend_with_and_without_clicks(small):
    sessions, _, feeds = small
    day = lambda n: dt.date(2024, 1, n)
    assert rows(economics.ad_spend_by_source_daily(feeds)) == in_any_order((day(1), "vk", 80), (day(2), "yandex", 150), (day(3), "vk", 60))
    # Both visitors who clicked on 1 January clicked again later.
    assert rows(economics.unattributed_spend(touch.last_click_keys(sessions), feeds)) == [(day(1), "vk", "cpc", "alpha", 80)]


def test_traffic_by_week_and_month(small):
    for report, start in ((traffic.visitors_by_source_weekly, "2024-01-01"), (traffic.visitors_by_source_monthly, "2024-01")):
        assert rows(report(small[0])) == [("google", start, 2), ("telegram", start, 1), ("vk", start, 3), ("yandex", start, 2)]


def test_cohorts(small):
    # v1's lead comes three days after the first visit; v3's, v4's and v5's within two.
    assert rows(traffic.cohort_conversion(*small[:2], windows=(2, 30))) == [("2024-01-01", 3, 1, 2), ("2024-01-02", 3, 2, 2)]


def test_first_click_credit(small):
    assert rows(touch_models.first_paid_click_attribution(*small[:2])) == in_any_order(
        ("vk", "cpc", "alpha", 2, 2, 1700), ("vk", "social", "beta", 2, 1, 500), ("telegram", "cpp", None, 1, 1, 0)
    )


def test_funnels_by_day_and_source(small):
    assert rows(funnels.funnel_paid_daily(*small[:2])) == [("2024-01-02", 4, 4, 2)]
    assert rows(funnels.funnel_by_source(*small[:2])) == in_any_order(
        ("yandex", 2, 1, 1, D("50.00"), D("100.00")), ("vk", 1, 2, 1, D("200.00"), D("50.00")), ("telegram", 1, 1, 0, D("100.00"), D("0.00"))
    )


def test_quality_reports(small):
    sessions, leads, _ = small
    repeated = sessions.union(sessions.where("visitor_id = 'v2'"))
    nulls = {"visitor_id": 0, "visit_date": 0, "source": 0, "medium": 0, "campaign": 3}
    assert rows(quality.sessions_quality_report(repeated)) == in_any_order(*[(name, 10, count, 1) for name, count in nulls.items()])
    assert rows(quality.dedup_sessions(repeated)) == in_any_order(*fixtures.SESSIONS)
    assert rows(traffic.suspicious_visitors(repeated, threshold=2)) == [("v2", "2024-01-02", 2)]
    assert rows(quality.lead_status_conflicts(leads), "lead_id") == [("L3",), ("L4",), ("L5",)]
    assert rows(quality.leads_without_visits(sessions, leads), "lead_id") == [("L6",)]


# Step, the columns looked at, and their rows in any order.
STEPS = [
    (steps.filter_in_list, ["visitor_id"], [("v1",), ("v1",), ("v2",), ("v3",), ("v3",), ("v4",), ("v5",)]),
    (steps.filter_equals, ["lead_id"], [("L1",), ("L2",), ("L3",)]),
    (steps.literal_coercion, ["lead_id"], [("L1",), ("L2",), ("L4",), ("L5",)]),
    (steps.filter_time_order, ["visitor_id", "lead_id"], [("v1", "L1"), ("v4", "L3"), ("v4", "L4"), ("v5", "L5")]),
    (steps.join_left_equi, ["visitor_id", "lead_id"], [("v1", "L1"), ("v2", None), ("v3", "L2"), ("v4", "L3"), ("v4", "L4"), ("v5", "L5")]),
    (steps.join_left_temporal, ["visitor_id", "lead_id"], [("v1", "L1"), ("v2", None), ("v3", None), ("v4", "L3"), ("v4", "L4"), ("v5", "L5")]),
    (steps.agg_multi_distinct, [], [(4, 4)]),
    (steps.agg_count_non_null, [], [("2024-01-02", 3), ("2024-01-03", 0)]),
    (steps.agg_count_conditional, [], [("2024-01-02", 3), ("2024-01-03", 0)]),
    (steps.agg_sum_conditional, [], [("2024-01-02", 1000), ("2024-01-03", 0)]),
    (steps.agg_sum_indicator, [], [(2,)]),
    (steps.agg_grand_total, [], [(210, 1000, 3)]),
    (steps.window_row_number, ["visitor_id", "source", "rn"],
     [("v1", "Yandex", 1), ("v1", "vk", 2), ("v2", "yandex", 1), ("v3", "vk", 1), ("v3", "vk", 2), ("v4", "vk", 1), ("v5", "telegram", 1)]),
    (steps.union_all, ["daily_spent"], [(50,), (60,), (80,), (100,)]),
    (steps.fn_case_when, [], [("L1", 1, 1000), ("L2", 1, 700), ("L3", 1, 0), ("L4", 1, 500), ("L5", 1, None), ("L6", None, 0)]),
    (steps.fn_ratio, [], [("2024-01-02", 4, 4, D("100.00"))]),
    (steps.fn_relative_return, ["utm_source", "utm_medium", "roi"],
     [("yandex", "cpc", D("566.67")), ("vk", "cpc", D("-100.00")), ("vk", "social", None), ("telegram", "cpp", None)]),
    (steps.project_append, ["visitor_id", "v_date"], [(s[0], s[1].strftime("%Y-%m-%d")) for s in fixtures.SESSIONS]),
    (steps.fn_lower, ["source", "source_lower"], [(s[2], s[2].lower()) for s in fixtures.SESSIONS]),
]


@pytest.mark.parametrize("step, columns, expected", STEPS, ids=lambda v: getattr(v, "__name__", ""))
def test_step(spark, folder, step, columns, expected):
    assert rows(step(spark, folder), *columns) == in_any_order(*expected)


def test_report_orders(spark, folder):
    largest_first = ["L1", "L4", "L3", None, "L5"]
    assert [r.lead_id for r in steps.sort_detail(spark, folder).collect()] == largest_first
    assert [r.lead_id for r in steps.top_k(spark, folder).collect()] == largest_first
    by_revenue = [("yandex", "cpc"), ("vk", "social"), ("vk", "cpc"), ("telegram", "cpp")]
    assert [(r.utm_source, r.utm_medium) for r in steps.sort_mart(spark, folder).collect()] == by_revenue
    assert len(rows(steps.export_csv(spark, folder))) == 4


def test_rows_are_told_apart_by_hashes(spark):
    """Made-up visits that differ only in which columns are NULL, and one repeat; no task keeps whole rows."""
    at = dt.datetime(2024, 1, 1)
    visits = [("a", at, "x", None, None), ("a", at, None, "x", None), ("a", at, None, None, "x"), (None, at, "a", "x", None), ("a", at, None, "x", None)]
    found = quality.sessions_quality_report(spark.createDataFrame(visits, schemas.SESSIONS))
    assert "hashpartitioning(xxhash64" in plan_text(found)
    assert {r.repeat_rows for r in found.collect()} == {1}
