"""Trend forecast of daily spend and attributed revenue per ad platform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import expressions as X
from touchline.operators.spend import paid_spend, stack
from touchline.sources.storage import cut_lineage


def _day_number(day: Column) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date")).cast("double")


def _trend(series: DataFrame, value: str) -> DataFrame:
    """Least-squares line value = a + b * day per utm_source; a flat one through a single day."""
    x, y = _day_number(F.col("day")), F.col(value).cast("double")
    return series.groupBy("utm_source").agg(
        F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias(f"{value}_slope"),
        F.coalesce(F.regr_intercept(y, x), F.avg(y)).alias(f"{value}_intercept"),
        F.max("day").alias(f"{value}_last_day"),
    )


def spend_forecast(mart: DataFrame, feeds: Sequence[DataFrame], horizon_days: int = 7) -> DataFrame:
    """Daily spend and attributed revenue for the ``horizon_days`` after the history.

    Spend is the full paid spend of both feeds per day and source; revenue is
    the campaign summary's revenue per click day and source. Sources are
    lower-cased, and each one with any history is forecast, from the day after
    the last day of spend of any source. Each series gets its own least-squares
    trend line; forecasts below zero are reported as 0, and a series without
    history as NULL. Days without data are not filled in.
    """
    source = F.lower("utm_source").alias("utm_source")
    spend = (
        stack([paid_spend(f).select("campaign_date", "utm_source", "daily_spent") for f in feeds])
        .where(F.col("campaign_date").isNotNull() & F.col("utm_source").isNotNull())
        .groupBy(F.col("campaign_date").alias("day"), source)
        .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("spend"))
    )
    revenue = (
        mart.where(F.col("visit_date").isNotNull() & F.col("utm_source").isNotNull())
        .groupBy(F.to_date("visit_date").alias("day"), source)
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    )
    lines = cut_lineage(_trend(spend, "spend").join(_trend(revenue, "revenue"), "utm_source", "full"))
    last_day = lines.agg(F.coalesce(F.max("spend_last_day"), F.max("revenue_last_day"))).first()[0]
    day = F.date_add(F.lit(last_day).cast("date"), F.col("ahead"))
    at_least_zero = lambda value: F.when(value < 0, 0.0).otherwise(value)
    ahead = lines.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead"))
    return ahead.select(
        "utm_source",
        X.day_text(day).alias("forecast_date"),
        at_least_zero(F.col("spend_intercept") + F.col("spend_slope") * _day_number(day)).alias("spend_forecast"),
        at_least_zero(F.col("revenue_intercept") + F.col("revenue_slope") * _day_number(day)).alias("revenue_forecast"),
    )
