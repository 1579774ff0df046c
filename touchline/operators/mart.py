"""The daily campaign summary ("mart").

One row per click day and UTM key of attributed visitors: how many visitors,
leads and purchases they brought, the revenue of won leads, and the ad cost
of that day and key. Revenue is booked on the click day, not the lead day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import expressions as X
from touchline.operators.spend import UTM_KEY, spend_by_key
from touchline.operators.touch import attribute_visitors

MART_KEY = ("visit_date", *UTM_KEY)
MART_COLUMNS = (
    "visit_date",
    "visitors_count",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "total_cost",
    "leads_count",
    "purchases_count",
    "revenue",
)


def summarise_visitors(attributed: DataFrame) -> DataFrame:
    """Group attributed visitors by click day and UTM key (NULLs group).

    purchases count leads won by reason or by status; revenue sums amounts of
    leads won by status only, other rows adding 0.
    """
    return attributed.groupBy(*MART_KEY).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count_if(X.is_purchase()).alias("purchases_count"),
        F.sum(F.when(X.is_won_status(), F.col("amount")).otherwise(F.lit(0))).alias("revenue"),
    )


# Per-key signed sums kept for a log of signed attribution rows; see signed_totals.
SIGNED_TOTALS = ("_rows", "_visitors", "_leads", "_purchases", "_revenue", "_revenue_terms")


def signed_totals(changes: DataFrame) -> DataFrame:
    """Per click day and UTM key, the signed sums behind the summary's measures.

    ``changes`` is a log of attribution rows carrying ``sign``: +1 adds a
    visitor's attribution, -1 takes back one added earlier. Every measure is a
    sum of per-row terms, so the log's signed sums equal the sums over the rows
    currently added. Totals of two parts of a log add up (:func:`merge_totals`),
    and they combine map-side: the shuffle carries one row per key and task.
    """
    sign = F.col("sign")
    term = F.when(X.is_won_status(), F.col("amount")).otherwise(F.lit(0))
    return changes.groupBy(*MART_KEY).agg(
        F.sum(sign).alias("_rows"),
        F.sum(F.when(F.col("visitor_id").isNotNull(), sign).otherwise(F.lit(0))).alias("_visitors"),
        F.sum(F.when(F.col("lead_id").isNotNull(), sign).otherwise(F.lit(0))).alias("_leads"),
        F.sum(F.when(X.is_purchase(), sign).otherwise(F.lit(0))).alias("_purchases"),
        F.sum(sign * F.coalesce(term, F.lit(0))).alias("_revenue"),
        F.sum(F.when(term.isNotNull(), sign).otherwise(F.lit(0))).alias("_revenue_terms"),
    )


def merge_totals(*totals: DataFrame) -> DataFrame:
    """Signed totals of several parts of one log, added per key (NULL keys group)."""
    stacked = reduce(DataFrame.unionByName, [t.select(*MART_KEY, *SIGNED_TOTALS) for t in totals])
    return stacked.groupBy(*MART_KEY).agg(*[F.sum(c).alias(c) for c in SIGNED_TOTALS])


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """The visitor summary from signed totals: keys whose rows all cancel have no row,
    and revenue stays NULL when every one of its terms is NULL, as in
    :func:`summarise_visitors`."""
    return totals.where(F.col("_rows") > 0).select(
        *MART_KEY,
        F.col("_visitors").cast("bigint").alias("visitors_count"),
        F.col("_leads").cast("bigint").alias("leads_count"),
        F.col("_purchases").cast("bigint").alias("purchases_count"),
        F.when(F.col("_revenue_terms") > 0, F.col("_revenue")).cast("bigint").alias("revenue"),
    )


def summarise_signed(changes: DataFrame) -> DataFrame:
    """:func:`summarise_visitors` of the rows a signed attribution log currently adds."""
    return summary_from_totals(signed_totals(changes))


def attach_spend(summary: DataFrame, spend: DataFrame) -> DataFrame:
    """Attach each key's spend (NULL when none matches) to the visitor summary.

    The spend side has one row per day and key; Spark chooses the join from
    its size at run time.
    """
    return summary.join(spend, list(MART_KEY), "left").select(*MART_COLUMNS)


def campaign_mart_from(attributed: DataFrame, spend: DataFrame) -> DataFrame:
    """The summary of attributed visitors with their spend.

    Visitors are aggregated before the spend join, so the join works on
    summary rows, not on visitors.
    """
    return attach_spend(summarise_visitors(attributed), spend)


def campaign_mart(sessions: DataFrame, leads: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """The whole daily campaign summary from the raw tables."""
    return campaign_mart_from(attribute_visitors(sessions, leads), spend_by_key(feeds))


def campaign_mart_restatement(
    sessions: DataFrame, leads: DataFrame, feeds: Sequence[DataFrame], cut_off: dt.date | None = None, days_back: int = 7
) -> DataFrame:
    """Summary rows up to the ``cut_off`` day that differ from the summary as it was on that day.

    Later visits and leads move credit between campaign days. The earlier
    summary is built from the visits and leads up to the end of the cut-off day,
    by default ``days_back`` days before the latest visit; spend and the leads'
    status are today's. Each measure appears as it was (``_then``) and as it is
    (``_now``). A summary without the row counts as zeros and no cost.
    """
    if cut_off is None:
        latest = sessions.agg(F.to_date(F.max("visit_date")).alias("day")).first().day
        cut_off = latest and latest - dt.timedelta(days=days_back)
    last_day = F.lit(cut_off).cast("date")
    visits_then, leads_then = (
        rows.where(F.to_date(time) <= last_day) for rows, time in ((sessions, "visit_date"), (leads, "created_at"))
    )
    builds = {"then": campaign_mart(visits_then, leads_then, feeds), "now": campaign_mart(sessions, leads, feeds)}
    stacked = reduce(DataFrame.unionByName, [rows.withColumn("build", F.lit(name)) for name, rows in builds.items()])
    measures = {"visitors_count": "visitors", "total_cost": "cost", "leads_count": "leads", "purchases_count": "purchases", "revenue": "revenue"}

    def measure(column: str, build: str) -> Column:
        # A key has at most one row in a build, so max only picks its value.
        value = F.max(F.when(F.col("build") == build, F.col(column)))
        missing = F.count_if(F.col("build") == build) == 0
        return value if column == "total_cost" else F.when(missing, F.lit(0)).otherwise(value)

    both = stacked.where(F.to_date("visit_date") <= last_day).groupBy(*MART_KEY).agg(
        *[measure(column, build).cast("bigint").alias(f"{name}_{build}") for column, name in measures.items() for build in builds]
    )
    same = [F.col(f"{name}_then").eqNullSafe(F.col(f"{name}_now")) for name in measures.values()]
    return both.where(~reduce(Column.__and__, same))
