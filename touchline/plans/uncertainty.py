"""How far a campaign's return could be from what it seems, given how few visitors buy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import expressions as X
from touchline.operators import mart as M
from touchline.operators.spend import UTM_KEY
from touchline.plans import economics

# Redraws of each campaign's visitors, and the share of them that the interval leaves out at each end.
REDRAWS = 4_000
TAIL = 0.025
# Different sale amounts whose redraws are held at a time.
AMOUNTS_AT_ONCE = 1_000


def _revenue_range(sales: pd.DataFrame) -> pd.DataFrame:
    """The middle of one campaign's redrawn revenues."""
    revenue = np.zeros(REDRAWS)
    sales = sales.sort_values("amount")
    for start in range(0, len(sales), AMOUNTS_AT_ONCE):
        part = sales.iloc[start : start + AMOUNTS_AT_ONCE]
        for seed, amount, visitors in zip(part["seed"], part["amount"], part["visitors"]):
            revenue += np.random.default_rng(seed % (1 << 63)).poisson(visitors, REDRAWS) * float(amount)
    low, high = np.quantile(revenue, [TAIL, 1 - TAIL], method="nearest")
    return pd.DataFrame({**{key: [sales[key].iloc[0]] for key in UTM_KEY}, "low": [low], "high": [high]})


def campaign_roi_intervals(attributed: DataFrame, spend: DataFrame) -> DataFrame:
    """Each campaign's return on investment with the range that holds it in 95% of redraws.

    In a redraw every visitor counts 0, 1, 2 ... times, Poisson-distributed with mean 1.
    Then the visitors who paid the same amount count together as often as a Poisson
    number whose mean is their number. So only one row per campaign and amount is
    drawn for. Draws depend on nothing but the key and the amount.

    ``attributed`` has one row per visitor and is read twice; ``spend`` is per day and key.
    """
    roi = economics.campaign_roi(M.campaign_mart_from(attributed, spend))
    sales = attributed.where(X.is_won_status() & (F.col("amount") != 0)).groupBy(*UTM_KEY, "amount").agg(F.count("*").alias("visitors"))
    kinds = ", ".join(f"{key} string" for key in UTM_KEY)
    drawn = sales.withColumn("seed", F.xxhash64(*UTM_KEY, "amount")).groupBy(*UTM_KEY).applyInPandas(_revenue_range, f"{kinds}, low double, high double")
    same = [roi[key].eqNullSafe(drawn[key]) for key in UTM_KEY]
    percent = lambda revenue: F.when(roi["roi"].isNotNull(), (F.coalesce(revenue, F.lit(0.0)) - roi["total_cost"]) * 100 / roi["total_cost"])
    low, high = percent(drawn["low"]), percent(drawn["high"])
    # A cost below 0 turns the range around.
    return roi.join(drawn, same, "left").select(
        *[roi[key] for key in UTM_KEY], roi["roi"], F.least(low, high).alias("roi_low"), F.greatest(low, high).alias("roi_high")
    )
