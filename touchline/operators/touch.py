"""Touch selection and lead attribution.

Two attribution rules exist side by side and both are kept:

* :func:`attribute_leads` pairs a visitor's last visit with *every* lead
  created at or after it (or with an unknown creation time). A visitor with no
  lead keeps one lead-less row; a visitor whose leads all came earlier is
  dropped. This feeds the detail report and the funnels.
* :func:`attribute_visitors` gives exactly one row per visitor, with at most one
  lead: the earliest created at or after the last visit. This feeds the daily
  campaign summary.

Neither is an as-of join: a lead between two clicks is credited to no click.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators.joins import HOT_KEY_ROWS, first_per_group, hot_keys, split_left_join

SESSION_COLUMNS = ("visitor_id", "visit_date", "source", "medium", "campaign")
LEAD_COLUMNS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")


def touches(sessions: DataFrame, mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """Visits whose medium is one of ``mediums`` (exact match)."""
    return sessions.select(*SESSION_COLUMNS).where(X.in_set("medium", mediums))


def last_touch(sessions: DataFrame, mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """Each visitor's last visit among those in ``mediums``; one row per visitor.

    The medium filter comes first, so a later visit of another kind never hides
    a paid one. The NULL visitor_id forms one visitor.
    """
    return first_per_group(touches(sessions, mediums), ["visitor_id"], X.last_visit_order())


def last_click_keys(sessions: DataFrame, mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """The click days and UTM keys of the daily campaign summary, one row per visitor.

    They depend only on each visitor's last visit, so leads are not read.
    """
    return last_touch(sessions, mediums).select(
        X.day_text("visit_date").alias("visit_date"),
        F.lower("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def first_touch(sessions: DataFrame, mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """Each visitor's first visit with a known time among those in ``mediums``."""
    known = touches(sessions, mediums).where(F.col("visit_date").isNotNull())
    return first_per_group(known, ["visitor_id"], X.first_visit_order())


def _lead_columns(leads: DataFrame) -> DataFrame:
    return leads.select("visitor_id", *LEAD_COLUMNS)


def attribute_leads(
    sessions: DataFrame,
    leads: DataFrame,
    mediums: Iterable[str] = config.PAID_MEDIUMS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Last visit paired with every eligible lead of the same visitor.

    A lead is eligible when it was created at or after the visit, or its
    creation time is unknown (an unknown visit time matches only unknown lead
    times). Visitors with no lead under their id keep one row with NULL lead
    columns; visitors whose leads are all earlier get no row.

    The time test is applied after the outer join, as a filter: a lead-less
    row has a NULL creation time and passes, a visitor whose leads all fail
    loses every row. One exchange per input: the ranked visits leave the
    window already partitioned by visitor.

    Visitors with more than ``hot_key_rows`` leads are split over several join
    tasks (see :func:`split_left_join`); such a visitor always has leads, so
    the padding rows of its split copies are dropped.
    """
    touch = last_touch(sessions, mediums)
    lead_rows = _lead_columns(leads)
    hot = hot_keys(lead_rows, "visitor_id", hot_key_rows)
    if hot is None:
        joined = touch.join(lead_rows, "visitor_id", "left")
    else:
        joined = split_left_join(touch, lead_rows, "visitor_id", hot)
        joined = joined.where(~F.col("_hot") | F.col("_matched").isNotNull())
    joined = joined.where(F.col("created_at").isNull() | (F.col("visit_date") <= F.col("created_at")))
    return joined.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        *LEAD_COLUMNS,
    )


def attribute_visitors(
    sessions: DataFrame,
    leads: DataFrame,
    mediums: Iterable[str] = config.PAID_MEDIUMS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """One row per visitor with a visit in ``mediums``, and at most one lead.

    The lead is the earliest created at or after the last visit (unknown times
    never match), ties broken by lead_id, status_id, amount, closing_reason.
    The source is lower-cased and both times become day text.

    The last visit is ranked before leads are joined: the order uses only visit
    columns, so the same visit wins as when ranking the joined rows, and no
    visit-by-lead rows are formed for visits that are not last. The time test
    sits in the join condition, so a visitor without an eligible lead keeps a
    lead-less row; the lead ranking then reuses the join's partitioning.
    Visitors with more than ``hot_key_rows`` leads are split over several join
    tasks; the partial top-1 before the next shuffle folds the copies back to
    one row per task.
    """
    return attribute_touches(last_touch(sessions, mediums), leads, hot_key_rows)


def attribute_touches(touch: DataFrame, leads: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The summary rule applied to last visits already chosen (one row per visitor)."""
    hot = hot_keys(_lead_columns(leads), "visitor_id", hot_key_rows)
    if hot is None:
        lead_rows = _lead_columns(leads).withColumnRenamed("visitor_id", "lead_visitor_id")
        joined = touch.join(
            lead_rows,
            (touch["visitor_id"] == lead_rows["lead_visitor_id"]) & (touch["visit_date"] <= lead_rows["created_at"]),
            "left",
        ).drop("lead_visitor_id")
    else:
        joined = split_left_join(
            touch, _lead_columns(leads), "visitor_id", hot, lambda l, r: l["visit_date"] <= r["created_at"]
        )
    chosen = first_per_group(joined, ["visitor_id"], X.first_lead_order())
    return chosen.select(
        "visitor_id",
        X.day_text("visit_date").alias("visit_date"),
        F.lower("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        "lead_id",
        X.day_text("created_at").alias("created_at"),
        "amount",
        "closing_reason",
        "status_id",
    )
