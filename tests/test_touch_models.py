"""Alternative attribution models against brute force."""

import datetime as dt

import pytest

from tests.oracle import duck, sql_rows
from touchline.plans import jobs, touch_models
from touchline.plans.sql import reference_sql
from touchline.sources import schemas


def close(a, b):
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def assert_close_rows(got, expected):
    def key(r):
        return tuple(str(x) for x in r[:3])

    got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert [key(r) for r in got] == [key(r) for r in expected]
    for g, e in zip(got, expected):
        assert close(g[3], e[3]) and close(g[4], e[4]), (g, e)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_linear_touch_matches_brute_force(spark, data_root, data):
    folder = f"{data_root}/{data}"
    got = [tuple(r) for r in jobs.linear_touch_attribution(spark, folder).collect()]
    assert_close_rows(got, sql_rows(duck(folder), reference_sql("linear_touch_attribution"))[1])


def test_linear_touch_by_hand(spark):
    def t(d, h, m=0, s=0):
        return dt.datetime(2024, 1, d, h, m, s)

    # Made-up visitor: three paid visits, one at the lead's exact instant, and a visit after the lead.
    sessions = spark.createDataFrame(
        [("a", t(1, 9), "vk", "cpc", "x"), ("a", t(1, 9, 0, 30), "vk", "cpc", "x"), ("a", t(2, 9), "Yandex", "cpc", "y"),
         ("a", t(3, 9), "vk", "cpc", "x"), ("b", t(1, 9), "vk", "organic", None)],
        schemas.SESSIONS,
    )
    leads = spark.createDataFrame(
        [("a", "L1", t(2, 9), 300, "won", 142), ("a", "L2", t(1, 9, 0, 30), 100, None, 143), ("b", "L3", t(2, 1), 5, None, 142)],
        schemas.LEADS,
    )
    got = {(r.utm_source, r.utm_campaign): (r.credited_leads, r.credited_revenue)
           for r in touch_models.linear_touch_attribution(sessions, leads).collect()}
    # L1 has 3 touches (x, x, y): 1/3 each, revenue 100 each; L2 has 2 touches (x, x): 1/2 each, not won.
    assert got.keys() == {("vk", "x"), ("yandex", "y")}
    assert close(got[("vk", "x")][0], 2 / 3 + 1) and close(got[("vk", "x")][1], 200)
    assert close(got[("yandex", "y")][0], 1 / 3) and close(got[("yandex", "y")][1], 100)
