"""Approximate reports against exact answers, within their stated error."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline.plans import funnels, jobs, traffic
from touchline.sources.tables import read_leads, read_sessions


def test_approx_distinct_visitors_within_five_percent(spark, odd_dir):
    sessions = read_sessions(spark, odd_dir)
    pairs = [
        (jobs.approx_visitors_total(spark, odd_dir), traffic.visitors_total(sessions), 0),
        (jobs.approx_visitors_daily(spark, odd_dir), traffic.visitors_daily(sessions), 1),
        (jobs.approx_visitors_by_source(spark, odd_dir),
         sessions.groupBy(F.lower("source").alias("source")).agg(F.count_distinct("visitor_id")), 1),
    ]
    for approx, exact, keys in pairs:
        got = {tuple(r[:keys]): r[keys] for r in approx.collect()}
        want = {tuple(r[:keys]): r[keys] for r in exact.collect()}
        assert got.keys() == want.keys()
        for k, n in want.items():
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("threshold", [None, 1, 2])
def test_delay_quantiles_within_one_percent_of_rank(spark, odd_dir, threshold):
    s = pd.read_parquet(f"{odd_dir}/sessions.parquet")
    leads = pd.read_parquet(f"{odd_dir}/leads.parquet")
    paid = s[s.medium.isin(["cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social"])]
    paid = paid.sort_values(["visitor_id", "visit_date", "source", "medium", "campaign"],
                            ascending=[True, False, True, True, True], na_position="last")
    # An unknown visit time counts as the latest, so it ranks first.
    paid = pd.concat([paid[paid.visit_date.isna()], paid[paid.visit_date.notna()]]).drop_duplicates("visitor_id")
    paid = paid[paid.visit_date.notna() & paid.visitor_id.notna()]
    joined = paid.merge(leads.dropna(subset=["visitor_id", "created_at"]), on="visitor_id")
    joined = joined[joined.created_at >= joined.visit_date]
    joined["hours"] = (joined.created_at - joined.visit_date).dt.total_seconds() / 3600
    joined["source_l"] = joined.source.str.lower()
    if threshold is None:
        result = jobs.lead_delay_quantiles(spark, odd_dir)
    else:
        result = funnels.lead_delay_quantiles(read_sessions(spark, odd_dir), read_leads(spark, odd_dir), hot_key_rows=threshold)
    got = {r.utm_source: r for r in result.collect()}
    assert len(got) == joined.groupby("source_l", dropna=False).ngroups
    for source, g in joined.groupby("source_l", dropna=False):
        key = None if pd.isna(source) else source
        row = got[key]
        values = np.sort(g.hours.values)
        assert row.n == len(values)
        for q, v in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            rank = np.searchsorted(values, v, side="left"), np.searchsorted(values, v, side="right")
            assert rank[0] - 0.01 * len(values) - 1 <= q * len(values) <= rank[1] + 0.01 * len(values) + 1
