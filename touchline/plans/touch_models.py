"""Alternative attribution models per UTM key, for comparison with last click."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators.joins import HOT_KEY_ROWS, split_inner_join, split_lookup_join
from touchline.operators.timelines import running_sums
from touchline.operators.touch import first_touch
from touchline.sources.storage import cut_lineage


def first_paid_click_attribution(
    sessions: DataFrame,
    leads: DataFrame,
    mediums: Iterable[str] = config.PAID_MEDIUMS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Leads credited to the visitor's first paid visit at or before the lead.

    The earliest paid visit at or before a lead is the visitor's earliest paid
    visit overall whenever that one is not after the lead, so one ranking per
    visitor (a partial top-1 before the shuffle) replaces a visit-by-lead join.
    Leads with no such visit are dropped; repeated lead rows count each time.
    Visitors with more than ``hot_key_rows`` leads are split over several
    join tasks (:func:`split_inner_join`).
    """
    first = first_touch(sessions, mediums)
    lead_rows = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "visitor_id", "created_at", "amount", "status_id"
    )
    credited = split_inner_join(first, lead_rows, "visitor_id", hot_key_rows).where(
        F.col("visit_date") <= F.col("created_at")
    )
    won = X.is_won_status()
    return credited.groupBy(
        F.lower("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    ).agg(
        F.count(F.lit(1)).alias("leads_count"),
        F.count_if(won).alias("won_count"),
        F.coalesce(F.sum(F.when(won, F.col("amount"))), F.lit(0)).cast("bigint").alias("revenue"),
    )


def _visits_before_leads(sessions: DataFrame, leads: DataFrame, mediums: Iterable[str]) -> DataFrame:
    """Paid visits at or before the visitor's last lead: the only ones that can earn anything."""
    paid = sessions.where(X.in_set("medium", mediums) & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    known = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
    last_leads = known.groupBy("visitor_id").agg(F.max("created_at").alias("last_lead"))
    found = split_lookup_join(paid.select("visitor_id", "visit_date", "source", "medium", "campaign"), last_leads, "visitor_id")
    return found.where(F.col("visit_date") <= F.col("last_lead")).drop("last_lead")


def _weighted_time_lines(sessions: DataFrame, leads: DataFrame, mediums: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Visits counted per visitor, instant and key, and every instant of a visitor with its leads' weight.

    The second table has, per visitor and instant ``t``: ``nv`` visits, ``nl``
    leads worth ``wa`` in all, ``visits_before`` (visits up to and including t),
    and the leads and worth that each of those visits earns when they are split
    equally, ``w_leads`` and ``w_revenue``. Both tables are stored in the shared
    checkpoint folder, since several steps read them.
    """
    paid = _visits_before_leads(sessions, leads, mediums)
    won_amount = F.when(X.is_won_status(), F.coalesce(F.col("amount"), F.lit(0))).otherwise(F.lit(0))
    lead_points = (
        leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("visitor_id", F.col("created_at").alias("t"))
        .agg(F.count(F.lit(1)).alias("nl"), F.sum(won_amount).alias("wa"))
        .select("visitor_id", "t", F.lit(0).cast("bigint").alias("nv"), "nl", "wa")
    )
    per_key_visits = cut_lineage(
        paid.groupBy("visitor_id", F.col("visit_date").alias("t"), "source", "medium", "campaign").agg(
            F.count(F.lit(1)).alias("visits")
        )
    )
    visit_points = per_key_visits.groupBy("visitor_id", "t").agg(F.sum("visits").alias("nv")).select(
        "visitor_id", "t", "nv", F.lit(0).cast("bigint").alias("nl"), F.lit(0).cast("bigint").alias("wa")
    )
    points = cut_lineage(
        visit_points.unionByName(lead_points)
        .groupBy("visitor_id", "t")
        .agg(F.sum("nv").alias("nv"), F.sum("nl").alias("nl"), F.sum("wa").alias("wa"))
    )
    counted = running_sums(points, ["visitor_id"], "t", [F.col("t").asc()], ["nv"])
    k = F.col("cum_nv")
    share = lambda total: F.when((F.col("nl") > 0) & (k > 0), F.col(total) / k).otherwise(F.lit(0.0))
    weighted = counted.select(
        "visitor_id", "t", "nv", "nl", "wa", k.alias("visits_before"), share("nl").alias("w_leads"), share("wa").alias("w_revenue")
    )
    return per_key_visits, cut_lineage(weighted)


def _equal_shares(weighted: DataFrame) -> DataFrame:
    """What each visit of a visitor's instant earns: the weights of all leads at or after it."""
    credited = running_sums(weighted, ["visitor_id"], "t", [F.col("t").desc()], ["w_leads", "w_revenue"], backwards=True)
    return credited.where(F.col("nv") > 0).select(
        "visitor_id", "t", F.col("cum_w_leads").alias("share_leads"), F.col("cum_w_revenue").alias("share_revenue")
    )


def _utm_key() -> list[Column]:
    return [F.lower("source").alias("utm_source"), F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign")]


def linear_touch_attribution(
    sessions: DataFrame, leads: DataFrame, mediums: Iterable[str] = config.PAID_MEDIUMS
) -> DataFrame:
    """Each lead's credit split equally over the visitor's paid visits at or before it.

    For a lead with k such visits (repeats included), each visit earns 1/k of
    the lead and 1/k of its amount if the lead is won by status. Leads with no
    earlier visit are dropped. Credits are summed per lower-cased source,
    medium and campaign.

    No visit-by-lead pairs are formed. Visits and leads are first collapsed to
    counts per visitor and instant. k at each lead instant is a running count
    of visits, and a visit's credit is a running sum, from the end of the
    time line, of 1/k over lead instants at or after it. Both running sums use
    :mod:`touchline.operators.timelines`, so no window holds a whole history.
    """
    visits, weighted = _weighted_time_lines(sessions, leads, mediums)
    return (
        visits.join(_equal_shares(weighted), ["visitor_id", "t"])
        .groupBy(*_utm_key())
        .agg(
            F.sum(F.col("visits") * F.col("share_leads")).cast("double").alias("credited_leads"),
            F.sum(F.col("visits") * F.col("share_revenue")).cast("double").alias("credited_revenue"),
        )
        .where(F.col("credited_leads") > 0)
    )


def attribution_model_comparison(
    sessions: DataFrame, leads: DataFrame, mediums: Iterable[str] = config.PAID_MEDIUMS
) -> DataFrame:
    """Leads and revenue per UTM key as credited to the last touch, the first touch, and all touches equally.

    A lead's touches are the visitor's paid visits at or before it; leads without
    any are dropped, so the three models divide the same leads and the same
    revenue (amounts of leads won by status). Of touches at one instant, the
    smallest source, medium and campaign is the last or first one.

    Leads between two touches have the same number of visits before them as the
    earlier touch has, which finds each lead's last touch by grouping.
    """
    visits, weighted = _weighted_time_lines(sessions, leads, mediums)
    credited = weighted.where(F.col("visits_before") > 0)
    touched_at = F.min(F.when(F.col("nv") > 0, F.col("t"))).alias("t")
    worth = lambda model: [F.sum("nl").alias(f"{model}_leads"), F.sum("wa").alias(f"{model}_revenue")]
    last = credited.groupBy("visitor_id", "visits_before").agg(touched_at, *worth("last")).drop("visits_before")
    first = credited.groupBy("visitor_id").agg(touched_at, *worth("first"))
    earned = (
        _equal_shares(weighted)
        .where(F.col("share_leads") > 0)
        .join(last, ["visitor_id", "t"], "left")
        .join(first, ["visitor_id", "t"], "left")
    )
    one_instant = Window.partitionBy("visitor_id", "t").orderBy(*[F.col(c).asc_nulls_last() for c in ("source", "medium", "campaign")])
    leading = F.row_number().over(one_instant) == 1
    whole = lambda c: F.coalesce(F.sum(F.when(F.col("leading"), F.col(c))), F.lit(0)).cast("bigint").alias(c)
    split = lambda c: F.sum(F.col("visits") * F.col(f"share_{c}")).cast("double").alias(f"linear_{c}")
    return (
        visits.withColumn("leading", leading)
        .join(earned, ["visitor_id", "t"])
        .groupBy(*_utm_key())
        .agg(
            whole("last_leads"), whole("first_leads"), split("leads"),
            whole("last_revenue"), whole("first_revenue"), split("revenue"),
        )
    )
