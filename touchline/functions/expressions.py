"""Column expressions shared by the operators and reports.

All of them are Spark built-ins, so they stay inside whole-stage code
generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline import config

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_text(c: ColumnLike) -> Column:
    """A zone-less timestamp or date as ``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.date_format(col(c), config.DAY_FORMAT)


def month_text(c: ColumnLike) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(col(c), "yyyy-MM")


def week_start_text(c: ColumnLike) -> Column:
    """The Monday on or before the day, as ``yyyy-MM-dd`` text."""
    return F.date_format(F.trunc(F.to_date(col(c)), "week"), config.DAY_FORMAT)


def in_set(c: ColumnLike, values: Iterable[str]) -> Column:
    """Exact, case-sensitive membership; NULL is never a member."""
    return col(c).isin(list(values))


def is_won_reason(reason: ColumnLike = "closing_reason", won: str = config.WON_REASON) -> Column:
    """Closing reason is exactly the won text (NULL-safe: NULL gives false)."""
    return F.coalesce(col(reason) == F.lit(won), F.lit(False))


def is_won_status(status: ColumnLike = "status_id", won: int = config.WON_STATUS) -> Column:
    """Status is the won code (NULL-safe: NULL gives false)."""
    return F.coalesce(col(status) == F.lit(won), F.lit(False))


def is_purchase(reason: ColumnLike = "closing_reason", status: ColumnLike = "status_id") -> Column:
    """A purchase in the campaign summary: won by reason or by status."""
    return is_won_reason(reason) | is_won_status(status)


def rounded_ratio(numerator: ColumnLike, denominator: ColumnLike, scale: int = 1) -> Column:
    """numerator * scale / denominator rounded half away from zero to 2 places.

    Exact for whole-number inputs: the quotient is never formed in floating
    point or at a fixed decimal scale (which would round twice). With
    q = round(100 * n / d), q = sign(n * d) * floor((200|n| + |d|) / (2|d|)),
    computed in decimal(38,0). NULL when either side is NULL or d is 0.
    Result type decimal(38,2).
    """
    n = col(numerator).cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    d = col(denominator).cast("decimal(38,0)")
    top = F.abs(n) * F.lit(200).cast("decimal(38,0)") + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast("decimal(38,0)")
    whole = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    value = (signed / F.lit(100).cast("decimal(38,0)")).cast("decimal(38,2)")
    return F.when(d != 0, value).otherwise(F.lit(None).cast("decimal(38,2)"))


def epoch_seconds(c: ColumnLike) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp as decimal(38,6), without any time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (col(c) - epoch).cast("interval second").cast("decimal(38,6)")


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """(end - start) in hours as a double, computed without any time zone."""
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(38,6)")
    return seconds.cast("double") / F.lit(3600.0)


def last_visit_order() -> tuple[Column, ...]:
    """Which visit is a visitor's last.

    Latest time first (an unknown time counts as the latest), then the smallest
    source, medium and campaign, NULLs last. The tie-break makes the choice the
    same under any partitioning.
    """
    return (
        F.col("visit_date").desc_nulls_first(),
        F.col("source").asc_nulls_last(),
        F.col("medium").asc_nulls_last(),
        F.col("campaign").asc_nulls_last(),
    )


def first_visit_order() -> tuple[Column, ...]:
    """Which visit is a visitor's first: earliest, then smallest source, medium, campaign."""
    return (
        F.col("visit_date").asc_nulls_last(),
        F.col("source").asc_nulls_last(),
        F.col("medium").asc_nulls_last(),
        F.col("campaign").asc_nulls_last(),
    )


def first_lead_order() -> tuple[Column, ...]:
    """Which eligible lead a visitor keeps in the campaign summary.

    The earliest, then the smallest lead_id, status_id, amount and
    closing_reason, NULLs last.
    """
    return (
        F.col("created_at").asc_nulls_last(),
        F.col("lead_id").asc_nulls_last(),
        F.col("status_id").asc_nulls_last(),
        F.col("amount").asc_nulls_last(),
        F.col("closing_reason").asc_nulls_last(),
    )


def detail_order() -> tuple[Column, ...]:
    """Order of the attribution detail report.

    Largest amount first, then the visit's time and UTM key, then visitor and
    lead ids; the remaining lead columns make the order total, so the top rows
    never depend on partitioning.
    """
    return (
        F.col("amount").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
        F.col("visitor_id").asc_nulls_last(),
        F.col("lead_id").asc_nulls_last(),
        F.col("created_at").asc_nulls_last(),
        F.col("closing_reason").asc_nulls_last(),
        F.col("status_id").asc_nulls_last(),
    )


def mart_order() -> tuple[Column, ...]:
    """Order of the campaign summary report: most revenue, day, most visitors, UTM key."""
    return (
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
    )
