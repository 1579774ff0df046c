"""Invariants on real tables, and random small tables against the reference SQL."""

import datetime as dt

import duckdb
import pandas as pd
from hypothesis import strategies as st
from pyspark.sql import functions as F
from touchline import config
from touchline.operators import mart as M
from touchline.operators import touch as T
from touchline.sources.tables import read_inputs


def test_summary_invariants(spark, odd_dir):
    i = read_inputs(spark, odd_dir)
    mart = M.campaign_mart(i.sessions, i.leads, i.ad_feeds)
    paid_visitors = i.sessions.where(F.col("medium").isin(*config.PAID_MEDIUMS)).agg(F.count_distinct("visitor_id")).first()[0]
    assert mart.agg(F.sum("visitors_count")).first()[0] == paid_visitors
    # Each attributed visitor carries at most one lead, and a lead only matches a known visitor.
    # (Purchases may exceed leads: a won lead with no lead_id is a purchase but not a counted lead.)
    bad = mart.where(
        (F.col("leads_count") > F.col("visitors_count")) | (F.col("purchases_count") > F.col("visitors_count"))
    ).count()
    assert bad == 0
    keys = mart.groupBy("visit_date", "utm_source", "utm_medium", "utm_campaign").count().where("count > 1").count()
    assert keys == 0


BASE = dt.datetime(2024, 1, 1)
visitors = st.sampled_from(["a", "b", "c", None])
times = st.one_of(st.none(), st.integers(0, 4).map(lambda h: BASE + dt.timedelta(hours=12 * h)))
texts = st.sampled_from(["vk", "Yandex", "yandex", None])
mediums = st.sampled_from(["cpc", "social", "organic", None])
session_rows = st.lists(st.tuples(visitors, times, texts, mediums, st.sampled_from(["x", "y", None])), max_size=12)
lead_rows = st.lists(
    st.tuples(visitors, st.sampled_from(["1", "2", "3", None]), times, st.one_of(st.none(), st.integers(0, 9)),
              st.sampled_from([config.WON_REASON, "lost", None]), st.sampled_from([142, 143, None])),
    max_size=6,
)
spend_rows = st.lists(
    st.tuples(st.integers(0, 2).map(lambda d: (BASE + dt.timedelta(days=d)).date()), texts, mediums,
              st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.integers(-5, 50))),
    max_size=5,
)
