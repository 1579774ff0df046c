"""Forecast against a direct least-squares fit; propensity on held-out rows."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from touchline.operators import mart as M
from touchline.plans import forecasting, jobs, propensity
from touchline.sources import schemas
from touchline.sources.tables import read_inputs


def test_forecast_matches_polyfit_for_every_source(spark, odd_dir):
    inputs = read_inputs(spark, odd_dir)
    summary = M.campaign_mart(inputs.sessions, inputs.leads, inputs.ad_feeds)
    got = {(r.utm_source, r.forecast_date): r for r in forecasting.spend_forecast(summary, inputs.ad_feeds).collect()}
    ads = pd.concat([pd.read_parquet(f"{odd_dir}/{n}.parquet") for n in ("vk_ads", "ya_ads")])
    ads = ads[ads.utm_medium.isin(["cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social"])].dropna(subset=["campaign_date"])
    earned = pd.DataFrame([(r.utm_source, r.visit_date, r.revenue) for r in summary.collect()], columns=["utm_source", "day", "value"])
    series = {"spend": ads.rename(columns={"campaign_date": "day", "daily_spent": "value"}), "revenue": earned}
    last, number = max(ads.campaign_date), lambda d: (pd.Timestamp(d) - pd.Timestamp("1970-01-01")).days
    sources = set()
    for name, frame in series.items():
        frame = frame.dropna(subset=["utm_source", "day"])
        for source, group in frame.groupby(frame.utm_source.str.lower()):
            sources.add(source)
            daily = group.groupby("day")["value"].sum(min_count=1).fillna(0).astype(float)
            x = np.array([number(d) for d in daily.index], float)
            slope, intercept = np.polyfit(x, daily.values, 1) if len(x) > 1 else (0.0, daily.values[0])
            for ahead in range(1, 8):
                day = pd.Timestamp(last) + pd.Timedelta(days=ahead)
                value = got[(source, day.strftime("%Y-%m-%d"))][f"{name}_forecast"]
                assert math.isclose(value, max(0.0, intercept + slope * number(day)), rel_tol=1e-6, abs_tol=1e-4)
    assert {source for source, _ in got} == sources and len(got) == 7 * len(sources)


def test_forecast_of_a_source_without_revenue_is_unknown(spark):
    day = dt.date(2024, 1, 1)
    # Made-up spend of one source under two spellings, and no attributed click at all.
    feed = spark.createDataFrame([(day, "VK", "cpc", "a", 10), (day + dt.timedelta(1), "vk", "cpc", "a", 20)], schemas.AD_SPEND)
    empty = M.campaign_mart(spark.createDataFrame([], schemas.SESSIONS), spark.createDataFrame([], schemas.LEADS), [feed])
    rows = forecasting.spend_forecast(empty, [feed], horizon_days=2).orderBy("forecast_date").collect()
    assert [(r.utm_source, r.forecast_date, round(r.spend_forecast, 6), r.revenue_forecast) for r in rows] == [
        ("vk", "2024-01-03", 30.0, None), ("vk", "2024-01-04", 40.0, None)
    ]


def test_propensity_learns_a_planted_signal(spark):
    rng = random.Random(7)
    t = dt.datetime(2024, 1, 1, 9)
    visits, leads = [], []
    # Made-up visitors: leads after 'good' campaigns are mostly won, after 'bad' mostly lost.
    for i in range(600):
        campaign = "good" if i % 2 == 0 else "bad"
        won = rng.random() < (0.85 if campaign == "good" else 0.15)
        status = 77 if i >= 500 else (142 if won else 143)
        visits.append((f"v{i}", t, "yandex", "cpc", campaign))
        leads.append((f"v{i}", f"L{i}", t + dt.timedelta(hours=2), 100, None, status))
    sessions = spark.createDataFrame(visits, schemas.SESSIONS)
    lead_df = spark.createDataFrame(leads, schemas.LEADS)
    closed = propensity.closed_leads(propensity.lead_features(sessions, lead_df))
    train, held_out = closed.randomSplit([0.7, 0.3], seed=3)
    model = propensity.sale_model().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="won", rawPredictionCol="rawPrediction").evaluate(model.transform(held_out))
    assert auc > 0.75
    scored = propensity.lead_sale_propensity(sessions, lead_df).collect()
    assert len(scored) == 100
    good = [r.won_probability for r in scored if int(r.lead_id[1:]) % 2 == 0]
    bad = [r.won_probability for r in scored if int(r.lead_id[1:]) % 2 == 1]
    assert min(good) > max(bad)


def test_propensity_scores_every_open_lead_once(spark, odd_dir):
    scored = jobs.lead_sale_propensity(spark, odd_dir)
    current = {r.lead_id: r.status_id for r in jobs.upsert_leads(spark, odd_dir).collect() if r.lead_id is not None}
    rows = scored.collect()
    ids = [r.lead_id for r in rows if r.lead_id is not None]
    assert sorted(ids) == sorted(lead for lead, status in current.items() if status not in (142, 143))
    assert all(0.0 <= r.won_probability <= 1.0 for r in rows)


@pytest.mark.parametrize("threshold", [1, 2])
def test_lead_features_same_with_hot_visitors_split(spark, odd_dir, threshold):
    import collections

    sessions = spark.read.parquet(f"{odd_dir}/sessions.parquet")
    leads = spark.read.parquet(f"{odd_dir}/leads.parquet")
    plain = propensity.lead_features(sessions, leads)
    split = propensity.lead_features(sessions, leads, hot_key_rows=threshold)
    assert split.columns == plain.columns
    assert collections.Counter(map(tuple, split.collect())) == collections.Counter(map(tuple, plain.collect()))
    assert split.count() == leads.count()
