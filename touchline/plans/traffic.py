"""Traffic and lead-volume reports over the raw visits and leads.

Distinct counts are exact (``count(DISTINCT ...)``) unless the name says
approximate. Spark de-duplicates (group, visitor) pairs map-side before the
shuffle, so a visitor with a large share of all visits costs no more network
traffic than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators.joins import HOT_KEY_ROWS, split_inner_join

# Relative standard deviation of the approximate distinct counts. At 1% the
# error stays under 5% of the exact count with better than 99% confidence.
APPROX_RSD = 0.01


def visitors_total(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL visitor ids over all visits (0 on empty input)."""
    return sessions.agg(F.count_distinct("visitor_id").alias("visitors_count"))


def visitors_daily(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per visit day; an unknown time forms a NULL day."""
    return sessions.groupBy(X.day_text("visit_date").alias("v_date")).agg(
        F.count_distinct("visitor_id").alias("visitors_count")
    )


def visitors_by_source_daily(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per raw source and day, ordered by day (NULL last).

    Groups use the raw source; the label is lower-cased afterwards, so
    'Yandex' and 'yandex' give two rows both labelled 'yandex'.
    """
    grouped = sessions.groupBy("source", X.day_text("visit_date").alias("v_date")).agg(
        F.count_distinct("visitor_id").alias("visitor_count")
    )
    return grouped.select(F.lower("source").alias("source"), "v_date", "visitor_count").orderBy(
        F.col("v_date").asc_nulls_last()
    )


def visitors_by_source(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per raw source over all time, largest first."""
    grouped = sessions.groupBy("source").agg(F.count_distinct("visitor_id").alias("visitor_count"))
    return grouped.select(F.lower("source").alias("source"), "visitor_count").orderBy(
        F.col("visitor_count").desc()
    )


def visitors_by_source_weekly(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per lower-cased source and week (starting Monday)."""
    return sessions.groupBy(
        F.lower("source").alias("source"), X.week_start_text("visit_date").alias("week_start")
    ).agg(F.count_distinct("visitor_id").alias("visitor_count"))


def visitors_by_source_monthly(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per lower-cased source and calendar month."""
    return sessions.groupBy(
        F.lower("source").alias("source"), X.month_text("visit_date").alias("month")
    ).agg(F.count_distinct("visitor_id").alias("visitor_count"))


def leads_total(leads: DataFrame) -> DataFrame:
    """Distinct non-NULL lead ids, attributed or not (0 on empty input)."""
    return leads.agg(F.count_distinct("lead_id").alias("lead_count"))


def leads_daily(leads: DataFrame) -> DataFrame:
    """Distinct leads per creation day; a lead on two days counts on both."""
    return leads.groupBy(X.day_text("created_at").alias("created_date")).agg(
        F.count_distinct("lead_id").alias("lead_count")
    )


def approx_visitors_total(sessions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors; mergeable, fixed memory."""
    return sessions.agg(F.approx_count_distinct("visitor_id", rsd).alias("visitors_count"))


def approx_visitors_daily(sessions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per visit day."""
    return sessions.groupBy(X.day_text("visit_date").alias("v_date")).agg(
        F.approx_count_distinct("visitor_id", rsd).alias("visitors_count")
    )


def approx_visitors_by_source(sessions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per lower-cased source."""
    return sessions.groupBy(F.lower("source").alias("source")).agg(
        F.approx_count_distinct("visitor_id", rsd).alias("visitors_count")
    )


def paid_organic_overlap(sessions: DataFrame) -> DataFrame:
    """Visitors with a paid visit, with an organic visit, and with both."""
    per_visitor = (
        sessions.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.max(X.in_set("medium", config.PAID_MEDIUMS)).alias("paid"),
            F.max(X.in_set("medium", config.ORGANIC_MEDIUMS)).alias("organic"),
        )
    )
    return per_visitor.agg(
        F.count_if(F.col("paid")).alias("paid_visitors"),
        F.count_if(F.col("organic")).alias("organic_visitors"),
        F.count_if(F.col("paid") & F.col("organic")).alias("both_visitors"),
    )


def suspicious_visitors(sessions: DataFrame, threshold: int = config.SUSPICIOUS_VISITS_PER_DAY) -> DataFrame:
    """(visitor, day) pairs with at least ``threshold`` visits, repeats included."""
    known = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    per_day = known.groupBy("visitor_id", X.day_text("visit_date").alias("v_date")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    return per_day.where(F.col("visits") >= threshold)


def cohort_conversion(
    sessions: DataFrame,
    leads: DataFrame,
    windows: tuple[int, int] = (7, 30),
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Visitors per first-visit day, and how many left a lead within 7 and 30 days.

    A visitor converts within d days when a lead was created at or after the
    first visit and less than d x 24 hours later.

    Each visitor's first visit is joined to their leads. Visitors with more
    than ``hot_key_rows`` leads are split over several join tasks (see
    :func:`split_inner_join`); the per-visitor flags after the join combine
    map-side, so the split copies fold back before the next shuffle.
    """
    short, long_ = windows
    first = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id")
        .agg(F.min("visit_date").alias("first_visit"))
    )
    lead_times = leads.select("visitor_id", "created_at").where(F.col("created_at").isNotNull())
    pairs = split_inner_join(first, lead_times, "visitor_id", hot_key_rows)
    delay_ok = F.col("created_at") >= F.col("first_visit")
    converted = (
        pairs.where(delay_ok & (F.col("created_at") < F.col("first_visit") + F.make_dt_interval(F.lit(long_))))
        .groupBy("visitor_id")
        .agg(
            F.max(F.col("created_at") < F.col("first_visit") + F.make_dt_interval(F.lit(short))).alias("in_short"),
            F.lit(True).alias("in_long"),
        )
    )
    return (
        first.join(converted, "visitor_id", "left")
        .groupBy(X.day_text("first_visit").alias("cohort_day"))
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count_if(F.coalesce(F.col("in_short"), F.lit(False))).alias(f"leads_{short}d"),
            F.count_if(F.coalesce(F.col("in_long"), F.lit(False))).alias(f"leads_{long_}d"),
        )
    )
