"""Conversion funnels over the attribution detail (every eligible lead).

Funnel "sales" are leads whose closing reason is exactly the won text; the
campaign summary's "purchases" also accept the won status. Paid and organic
funnels overlap: a visitor with both kinds of visit counts in both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators.joins import HOT_KEY_ROWS, split_inner_join
from touchline.operators.touch import attribute_leads, last_touch


def _funnel_measures(click_name: str, sales_name: str, empty_sales_null: bool) -> list[Column]:
    sales = (
        F.sum(F.when(X.is_won_reason(), F.lit(1)).otherwise(F.lit(0)))
        if empty_sales_null
        else F.count_if(X.is_won_reason())
    )
    return [
        F.count_distinct("visitor_id").alias(click_name),
        F.count_distinct("lead_id").alias("lead_count"),
        sales.cast("bigint").alias(sales_name),
    ]


def _with_rates(df: DataFrame, click_name: str, sales_name: str) -> DataFrame:
    return df.select(
        "*",
        X.rounded_ratio("lead_count", click_name, 100).alias("click_to_lead"),
        X.rounded_ratio(sales_name, "lead_count", 100).alias("lead_to_sale"),
    )


def conversion_funnel(detail: DataFrame, click_name: str = "click_count") -> DataFrame:
    """One row: distinct visitors, distinct leads, won-reason rows, and rates.

    click_to_lead = leads x 100 / visitors and lead_to_sale = sales x 100 /
    leads, exact to 2 places, NULL on a zero divisor. On empty input the sales
    count is NULL, as a SQL sum of no rows is.
    """
    sales_name = "successful_sales_count"
    counts = detail.agg(*_funnel_measures(click_name, sales_name, empty_sales_null=True))
    return _with_rates(counts, click_name, sales_name)


def funnel_paid(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Funnel of visitors' last paid visits."""
    return conversion_funnel(attribute_leads(sessions, leads, config.PAID_MEDIUMS), "paid_click_count")


def funnel_organic(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Funnel of visitors' last organic visits."""
    return conversion_funnel(attribute_leads(sessions, leads, config.ORGANIC_MEDIUMS), "free_click_count")


def funnel_paid_daily(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Paid funnel counts per day of the last paid click."""
    detail = attribute_leads(sessions, leads, config.PAID_MEDIUMS)
    return detail.groupBy(X.day_text("visit_date").alias("v_date")).agg(
        *_funnel_measures("click_count", "sales_count", empty_sales_null=False)
    )


def funnel_by_source(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Paid funnel per lower-cased source of the last paid click, with rates."""
    detail = attribute_leads(sessions, leads, config.PAID_MEDIUMS)
    counts = detail.groupBy(F.lower("utm_source").alias("utm_source")).agg(
        *_funnel_measures("click_count", "sales_count", empty_sales_null=False)
    )
    return _with_rates(counts, "click_count", "sales_count")


def organic_source_revenue(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitors and summed lead amounts (any status) per raw organic source.

    Ordered by revenue, largest first, NULLs last.
    """
    return organic_revenue_by_source(attribute_leads(sessions, leads, config.ORGANIC_MEDIUMS))


def organic_revenue_by_source(detail: DataFrame) -> DataFrame:
    """Visitors and summed lead amounts per raw source of an organic attribution detail."""
    return (
        detail.groupBy(F.col("utm_source").alias("source"))
        .agg(
            F.count_distinct("visitor_id").alias("visitors_count"),
            F.sum("amount").alias("overall_revenue"),
        )
        .orderBy(F.col("overall_revenue").desc_nulls_last())
    )


# Rank accuracy of the delay quantiles: the returned value's rank is within
# 1 / QUANTILE_ACCURACY of the group size of the requested rank.
QUANTILE_ACCURACY = 10_000


def lead_delay_quantiles(
    sessions: DataFrame,
    leads: DataFrame,
    mediums: Iterable[str] = config.PAID_MEDIUMS,
    quantiles: tuple[float, float] = (0.5, 0.9),
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Median and 90th percentile of hours from the last paid click to each lead.

    Per lower-cased source of the click; only known times, lead at or after the
    click; repeated lead rows count each time. Quantiles come from Spark's
    mergeable percentile sketch, so no group is ever gathered in one place,
    and visitors with more than ``hot_key_rows`` leads are split over several
    join tasks (:func:`split_inner_join`).
    """
    touch = last_touch(sessions, mediums).where(F.col("visit_date").isNotNull())
    delays = (
        split_inner_join(touch, leads.select("visitor_id", "created_at"), "visitor_id", hot_key_rows)
        .where(F.col("created_at").isNotNull() & (F.col("created_at") >= F.col("visit_date")))
        .select(F.lower("source").alias("utm_source"), X.hours_between("visit_date", "created_at").alias("hours"))
    )
    low, high = quantiles
    return delays.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hours", low, QUANTILE_ACCURACY).alias("p50_hours"),
        F.percentile_approx("hours", high, QUANTILE_ACCURACY).alias("p90_hours"),
    )
