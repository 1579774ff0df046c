"""How long ad spend keeps bringing visitors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators.spend import paid_spend, stack

RATES = np.arange(100) / 100
# Rates whose squared error is this close to the least, as a share of the visitors' variation, count as equal.
EQUAL_ERROR = 1e-9


def fit_carry_over(spent: np.ndarray, visitors: np.ndarray) -> tuple[float, float, float] | None:
    """(rate, base, visitors per unit of spend) that fit the days best; None if either side never varies.

    The effect of a day's spend is that spend plus ``rate`` times the effect of the
    day before; visitors are a base plus a multiple of the effect, by least squares.
    """
    if len(spent) == 0 or np.ptp(spent) == 0 or np.ptp(visitors) == 0:
        return None
    effect = np.zeros((len(spent), len(RATES)))
    for day, amount in enumerate(spent):
        effect[day] = amount + (RATES * effect[day - 1] if day else 0)
    x, v = effect - effect.mean(axis=0), visitors - visitors.mean()
    xx, xv, vv = (x * x).sum(axis=0), v @ x, v @ v
    varies = xx > 1e-24 * (effect * effect).sum(axis=0)
    slope = np.divide(xv, xx, out=np.zeros_like(xx), where=varies)
    error = ((v[:, None] - slope * x) ** 2).sum(axis=0)
    best = int(np.argmax(error <= error.min() + EQUAL_ERROR * vv))
    return RATES[best], visitors.mean() - slope[best] * effect[:, best].mean(), slope[best]


def spend_carry_over(sessions: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Per source with paid spend, the share of its effect that lasts to the next day.

    Days run from the first to the last visit; days without spend or visitors count
    as 0. Spark sums spend and distinct paid visitors per source and day, and fits
    each source in a task of its own, from at most two rows a day. The figures are
    NULL for a source whose spend or visitors never vary.
    """
    known = sessions.where(F.col("visit_date").isNotNull())
    first, last = known.agg(F.to_date(F.min("visit_date")), F.to_date(F.max("visit_date"))).first()
    length = (last - first).days + 1 if first else 0
    number = lambda day: F.date_diff(F.to_date(day), F.lit(first).cast("date")).alias("day")
    spend = (
        stack([paid_spend(feed).select("campaign_date", "utm_source", "daily_spent") for feed in feeds])
        .groupBy(F.lower("utm_source").alias("utm_source"), number("campaign_date"))
        .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).cast("double").alias("spent"), F.lit(0.0).alias("visitors"))
    )
    paid = known.where(X.in_set("medium", config.PAID_MEDIUMS)).groupBy(F.lower("source").alias("utm_source"), number("visit_date"))
    visitors = paid.agg(F.lit(0.0).alias("spent"), F.count_distinct("visitor_id").cast("double").alias("visitors"))
    rows = spend.withColumn("has_spend", F.lit(True)).unionByName(visitors.withColumn("has_spend", F.lit(False)))

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        if not days["has_spend"].any():
            return pd.DataFrame(columns=["utm_source", "carry_over", "half_life_days", "base_visitors", "visitors_per_1000"])
        inside = days[days["day"].between(0, length - 1)]
        total = lambda column: np.bincount(inside["day"].astype(int), weights=inside[column], minlength=length)
        fitted = fit_carry_over(total("spent"), total("visitors"))
        figures = [None] * 4
        if fitted:
            rate, base, slope = fitted
            figures = [rate, np.log(0.5) / np.log(rate) if rate else 0.0, base, 1000 * slope]
        return pd.DataFrame(
            [[days["utm_source"].iloc[0], *figures]],
            columns=["utm_source", "carry_over", "half_life_days", "base_visitors", "visitors_per_1000"],
        )

    columns = "utm_source string, carry_over double, half_life_days double, base_visitors double, visitors_per_1000 double"
    return rows.groupBy("utm_source").applyInPandas(fit, columns)
