"""Visitors of any period and waiting for leads."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck, sql_rows
from touchline.plans import audience, jobs
from touchline.plans.sql import reference_sql
from touchline.sources import schemas

EXACT = """
SELECT a.day, b.day, (SELECT COUNT(DISTINCT visitor_id) FROM sessions WHERE visit_date::DATE BETWEEN a.day AND b.day)
FROM (SELECT DISTINCT visit_date::DATE AS day FROM sessions WHERE visit_date IS NOT NULL) AS a
JOIN (SELECT DISTINCT visit_date::DATE AS day FROM sessions WHERE visit_date IS NOT NULL) AS b ON a.day <= b.day
"""


def test_every_period_is_close_to_the_exact_count(spark, odd_dir):
    exact = {(first, last): count for first, last, count in sql_rows(duck(odd_dir), EXACT)[1]}
    found = {(r.from_day, r.to_day): r.visitors_count for r in jobs.visitors_any_period(spark, odd_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[period] - count) <= 0.05 * count for period, count in exact.items())


def test_summaries_of_several_loads_add_up(spark):
    """Made-up visits on both sides of a month's end; some come again on another day or in another load."""
    rows = [(f"v{i % 700}", dt.datetime(2024, 1, 30 + i % 2) + dt.timedelta(days=i % 3), "vk", "cpc", None) for i in range(3000)]
    load = lambda part: audience.visitor_days(spark.createDataFrame(part, schemas.SESSIONS))
    merged = audience.merge_visitor_days(load(rows[:2000]), load(rows[1500:]))
    for first, last in (("2024-01-30", "2024-02-02"), ("2024-01-31", "2024-02-01"), ("2025-01-01", "2025-01-02")):
        exact = len({v for v, t, *_ in rows if first <= str(t.date()) <= last})
        assert abs(audience.visitors_in_period(merged, first, last).first()[0] - exact) <= 0.05 * exact


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_waiting_curve_against_sql(spark, data_root, data):
    got = sorted(tuple(r) for r in jobs.lead_waiting_curve(spark, f"{data_root}/{data}").collect())
    want = sorted(sql_rows(duck(f"{data_root}/{data}"), reference_sql("lead_waiting_curve"))[1])
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=1e-6)


def test_waiting_curve_by_hand(spark):
    """Made up: leads after 1 and 3 days; one visitor is watched for 2 days only, one to the end on day 5."""
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    visits = [("a", day(0)), ("b", day(0)), ("c", day(3)), ("d", day(0)), ("d", day(5)), ("a", day(0.5)), (None, day(1)), ("e", None)]
    sessions = spark.createDataFrame([(v, t, "vk", "cpc", None) for v, t in visits], schemas.SESSIONS)
    leads = [("a", day(1.9)), ("a", day(1.9)), ("a", day(4)), ("b", day(3)), ("c", day(1)), ("x", day(2)), (None, day(4))]
    leads = spark.createDataFrame([(v, "L", t, 1, None, 1) for v, t in leads], schemas.LEADS)
    for hot_key_rows in (1, 1000):
        got = [tuple(r) for r in audience.lead_waiting_curve(sessions, leads, hot_key_rows).orderBy("days").collect()]
        # Day 1: 1 of 4 leaves a lead. Day 3: 1 of the 2 who are left, as c was watched for 2 days.
        assert got == [(1, 4, 1, pytest.approx(1 / 4)), (3, 2, 1, pytest.approx(1 - 3 / 4 / 2))]


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_anomalies_against_sql(spark, data_root, data):
    assert_same(jobs.traffic_anomalies(spark, f"{data_root}/{data}"), duck(f"{data_root}/{data}"), reference_sql("traffic_anomalies"))


def test_planted_days_stand_out_and_no_others(spark):
    """Made up: 20 visitors on weekdays and 8 at weekends for five weeks, but an outage on day 9 and a rush on day 20."""
    start = dt.datetime(2024, 1, 1)
    count = lambda day: {9: 0, 20: 60}.get(day, (8 if day % 7 > 4 else 20) + day % 2)
    rows = [(f"v{i}", start + dt.timedelta(days=day), "VK" if i % 2 else "vk", "cpc", None) for day in range(35) for i in range(count(day))]
    rows += rows[:50] + [("v", None, "vk", "cpc", None), ("v", None, "never", None, None)]
    found = audience.traffic_anomalies(spark.createDataFrame(rows, schemas.SESSIONS)).collect()
    assert len(found) == 35 and {(r.v_date - start.date()).days for r in found if r.is_anomaly} == {9, 20}


def test_anomalies_of_an_empty_table(spark):
    assert audience.traffic_anomalies(spark.createDataFrame([], schemas.SESSIONS)).count() == 0
