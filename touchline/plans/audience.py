"""Reports on how many people came, and how long they take to leave a lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import expressions as X
from touchline.operators.joins import HOT_KEY_ROWS, split_inner_join
from touchline.operators.spend import stack
from touchline.operators.touch import last_touch

# Registers of a daily sketch, as a power of 2: the estimate's standard error is 1.04 / sqrt(2^13), about 1.2%.
SKETCH_BITS = 13


def visitor_days(sessions: DataFrame) -> DataFrame:
    """One mergeable summary per visit day: ``day`` and ``visitors``, a sketch of a few KB of the distinct visitors."""
    known = sessions.where(F.col("visit_date").isNotNull())
    return known.groupBy(F.to_date("visit_date").alias("day")).agg(F.hll_sketch_agg("visitor_id", F.lit(SKETCH_BITS)).alias("visitors"))


def merge_visitor_days(*summaries: DataFrame) -> DataFrame:
    """Summaries of several loads of visits as one. A visit loaded twice changes nothing."""
    return stack(summaries).groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors"))


def visitors_in_period(days: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct visitors from the ``first`` to the ``last`` day (as yyyy-mm-dd), in one row."""
    period = days.where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(0)).alias("visitors_count"))


def visitors_any_period(days: DataFrame) -> DataFrame:
    """Distinct visitors from each day with visits to each later one, the day itself included.

    Every period is the one that ends a day earlier and one more day's summary.
    """
    begun = days.withColumn("begun", F.collect_list("day").over(Window.orderBy("day")))
    ranges = begun.select(F.explode("begun").alias("from_day"), F.col("day").alias("to_day"), "visitors")
    so_far = Window.partitionBy("from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select("from_day", "to_day", F.hll_sketch_estimate(F.hll_union_agg("visitors").over(so_far)).alias("visitors_count"))


def lead_waiting_curve(sessions: DataFrame, leads: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Share of visitors who have left a lead within ``days`` of their first visit.

    Some visitors came only shortly before the data end. They count among those
    who might have left a lead for as long as they were watched (the
    product-limit estimate), so recent visitors don't pull the share down.
    """
    visits = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    first = visits.groupBy("visitor_id").agg(F.min("visit_date").alias("first_visit"))
    created = leads.select("visitor_id", "created_at").where(F.col("created_at").isNotNull())
    later = split_inner_join(first, created, "visitor_id", hot_key_rows).where("created_at >= first_visit")
    lead = later.groupBy("visitor_id").agg(F.min("created_at").alias("lead"))
    times = [frame.agg(F.max(column).alias("end")) for frame, column in ((sessions, "visit_date"), (leads, "created_at"))]
    end = stack(times).agg(F.max("end")).first()[0]
    day = F.lit(24 * 3600 * 1_000_000)
    # Whole days between two times without a time zone, exact to the microsecond.
    waited = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_visit"), F.coalesce("lead", F.lit(end).cast("timestamp_ntz"))) / day)
    durations = first.join(lead, "visitor_id", "left").groupBy(waited.cast("bigint").alias("days")).agg(
        F.count("*").alias("leaving"), F.count("lead").alias("new_leads")
    )
    # One row per day of waiting from here on.
    longest_first, shortest_first = Window.orderBy(F.col("days").desc()), Window.orderBy("days")
    risks = durations.withColumn("at_risk", F.sum("leaving").over(longest_first)).where("new_leads > 0")
    waiting = F.product(1 - F.col("new_leads") / F.col("at_risk")).over(shortest_first)
    return risks.select("days", "at_risk", "new_leads", (1 - waiting).alias("share_with_lead"))


# How many times its usual spread a day's visitors may be off before the day stands out.
UNUSUAL = 5


def traffic_anomalies(sessions: DataFrame, unusual: float = UNUSUAL) -> DataFrame:
    """Visitors of each source on each calendar day, and whether that is far from usual for the weekday.

    ``usual`` is the median over the source's days of that weekday and ``spread`` the median
    distance from it over all its days, at least 1, so a single odd day moves neither.
    Days without visits count as 0, so an outage stands out too.
    """
    visits = sessions.where(F.col("visit_date").isNotNull()).select(F.lower("source").alias("source"), F.to_date("visit_date").alias("v_date"), "visitor_id")
    seen = visits.groupBy("source", "v_date").agg(F.count_distinct("visitor_id").alias("visitors"))
    first, last = sessions.agg(F.to_date(F.min("visit_date")), F.to_date(F.max("visit_date"))).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 day"))).alias("v_date")
    empty = visits.select("source").distinct().select("source", calendar, F.lit(0).cast("bigint").alias("visitors"))
    days = seen.union(empty).groupBy("source", "v_date").agg(F.max("visitors").alias("visitors"))
    usual = F.median("visitors").over(Window.partitionBy("source", F.weekday("v_date")))
    off = F.abs(F.col("visitors") - F.col("usual"))
    spread = F.greatest(F.median(off).over(Window.partitionBy("source")), F.lit(1.0))
    measured = days.withColumn("usual", usual).withColumn("spread", spread)
    return measured.select("source", "v_date", "visitors", "usual", "spread", (off > F.col("spread") * unusual).alias("is_anomaly"))


def visitor_profiles(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per known visitor: visits, first source, last paid campaign, leads and revenue.

    Exact repeats of a visit count once, a lead counts once however often it is
    listed, and a won lead is worth its largest won amount. Visits are summed per
    visitor and day first, and every step combines before its shuffle, so a
    visitor with very many visits or leads needs no task of its own.
    """
    at = F.col("visit_date")
    visits = sessions.where(F.col("visitor_id").isNotNull()).distinct()
    first = F.min(F.when(at.isNotNull(), F.struct(at.alias("at"), F.col("source").isNull().alias("unknown"), "source"))).alias("first")
    days = visits.groupBy("visitor_id", F.to_date(at).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.max(at).alias("last_visit"), first
    )
    seen = days.groupBy("visitor_id").agg(
        F.sum("visits").alias("visits"), F.count("day").alias("active_days"), F.min("first").alias("first"), F.max("last_visit").alias("last_visit")
    )
    paid = last_touch(sessions).select(
        "visitor_id", F.lower("source").alias("paid_source"), F.col("medium").alias("paid_medium"), F.col("campaign").alias("paid_campaign")
    )
    won = X.is_won_status()
    known = leads.where(F.col("visitor_id").isNotNull() & F.col("lead_id").isNotNull())
    each = known.groupBy("visitor_id", "lead_id").agg(F.count_if(won).alias("won"), F.max(F.when(won, F.col("amount"))).alias("amount"))
    sold = each.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("won") > 0).alias("sales"), F.sum("amount").alias("revenue")
    )
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return seen.join(paid, "visitor_id", "left").join(sold, "visitor_id", "left").select(
        "visitor_id", "visits", "active_days", F.col("first.at").alias("first_visit"), "last_visit",
        F.lower("first.source").alias("first_source"), "paid_source", "paid_medium", "paid_campaign",
        none("leads"), none("sales"), none("revenue"),
    )
