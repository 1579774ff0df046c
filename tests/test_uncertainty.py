"""Ranges of campaigns' return against a plain bootstrap."""

import numpy as np

from touchline.operators.spend import UTM_KEY
from touchline.plans import jobs, uncertainty


def test_range_against_redrawing_every_visitor(spark):
    """Made-up sales: many small amounts and a few large ones."""
    amounts = [0] * 500 + [100] * 40 + [250] * 15 + [3000] * 3 + [None] * 5
    row = lambda i, amount, campaign: (f"v{i}", "2024-01-01", "vk", "cpc", campaign, f"L{i}", "2024-01-02", amount, None, 142)
    rows = [row(i, a, "sold") for i, a in enumerate(amounts)] + [row(1, 0, "unsold"), row(2, 500, "free"), row(3, 10, None)]
    kinds = "visitor_id string, visit_date string, utm_source string, utm_medium string, utm_campaign string, lead_id string, created_at string, amount bigint, closing_reason string, status_id bigint"
    attributed = spark.createDataFrame(rows, kinds)
    spend = spark.createDataFrame([("2024-01-01", "vk", "cpc", c, 8000) for c in ("sold", "unsold")], "visit_date string, utm_source string, utm_medium string, utm_campaign string, total_cost bigint")
    found = {r.utm_campaign: r for r in uncertainty.campaign_roi_intervals(attributed.repartition(7), spend).collect()}
    again = uncertainty.campaign_roi_intervals(attributed.orderBy("visitor_id"), spend).collect()
    assert sorted(map(str, again)) == sorted(map(str, found.values()))

    paid = np.array([a or 0 for a in amounts])
    redrawn = (np.random.default_rng(8).poisson(1, (40_000, len(paid))) @ paid - 8000) / 80
    sold = found["sold"]
    assert 0.01 <= (redrawn <= sold.roi_low).mean() and (redrawn < sold.roi_low).mean() <= 0.05
    assert 0.01 <= (redrawn >= sold.roi_high).mean() and (redrawn > sold.roi_high).mean() <= 0.05
    assert (found["unsold"].roi_low, found["unsold"].roi_high) == (-100, -100)
    assert found["free"].roi_low is found["free"].roi_high is found[None].roi_low is None


def test_one_row_for_each_campaign(spark, odd_dir):
    found = jobs.campaign_roi_intervals(spark, odd_dir).select(*UTM_KEY, "roi").collect()
    assert sorted(map(str, found)) == sorted(map(str, jobs.campaign_roi(spark, odd_dir).select(*UTM_KEY, "roi").collect()))
