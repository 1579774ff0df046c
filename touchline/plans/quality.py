"""Load validation and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import config
from touchline.operators.joins import HOT_KEY_ROWS, MAX_HOT_KEYS, split_lookup_join
from touchline.operators.touch import SESSION_COLUMNS
from touchline.sources.storage import cut_lineage


def dedup_sessions(sessions: DataFrame) -> DataFrame:
    """Visits with exact repeat rows removed (NULL equal to NULL).

    Spark combines repeats map-side before the shuffle, so heavy repetition
    costs no extra network traffic.
    """
    return sessions.select(*SESSION_COLUMNS).distinct()


def clean_sessions(
    sessions: DataFrame, threshold: int = config.SUSPICIOUS_VISITS_PER_DAY, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Distinct visits in plain spelling, with the ``problem`` that makes a visit unusable.

    Source and medium lose outer spaces and become lower case. ``problem`` is
    'no visitor', 'no time' or 'automated', whichever applies first, and NULL for
    a clean visit. A visitor with ``threshold`` visits on any day, repeats
    included, is automated on all days.
    """
    visits = sessions.select(*SESSION_COLUMNS).withColumns({c: F.lower(F.trim(c)) for c in ("source", "medium")})
    automated = (
        visits.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", F.to_date("visit_date").alias("day"))
        .count()
        .where(F.col("count") >= threshold)
        .select("visitor_id", F.lit(True).alias("automated"))
        .distinct()
    )
    problem = (
        F.when(F.col("visitor_id").isNull(), "no visitor")
        .when(F.col("visit_date").isNull(), "no time")
        .when(F.col("automated"), "automated")
    )
    automated = cut_lineage(automated)
    if automated.limit(MAX_HOT_KEYS + 1).count() <= MAX_HOT_KEYS:
        # So a filter by problem comes before the distinct rows are found.
        marked = visits.join(F.broadcast(automated), "visitor_id", "left")
    else:
        marked = split_lookup_join(visits, automated, "visitor_id", hot_key_rows)
    return marked.select(*SESSION_COLUMNS, problem.alias("problem")).distinct()


def sessions_quality_report(sessions: DataFrame) -> DataFrame:
    """Per column: row count, NULL count, and rows that repeat an earlier row.

    One aggregate pass. Rows are told apart by 128 bits of hashes, so a task keeps
    two numbers per distinct row, however long its names are. A hash passes over
    NULLs, so which columns are NULL is hashed too.
    """
    columns = list(SESSION_COLUMNS)
    nulls = [F.col(c).isNull() for c in columns]
    totals = sessions.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(*[F.xxhash64(F.lit(seed), *nulls, *columns) for seed in (1, 2)]).alias("distinct_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    )
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("null_count")) for c in columns])
    )
    return totals.select(
        per_column.alias("c"), "row_count", (F.col("row_count") - F.col("distinct_rows")).alias("repeat_rows")
    ).select("c.column_name", "row_count", "c.null_count", "repeat_rows")


def lead_status_conflicts(leads: DataFrame) -> DataFrame:
    """Leads whose status and closing reason disagree about a sale."""
    won_reason = F.col("closing_reason").eqNullSafe(config.WON_REASON)
    won_status = F.col("status_id").eqNullSafe(config.WON_STATUS)
    return leads.where((won_status & ~won_reason) | (won_reason & ~won_status))


def leads_without_visits(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads whose visitor id is NULL or matches no visit at all."""
    visitors = sessions.select("visitor_id").where(F.col("visitor_id").isNotNull()).distinct()
    return leads.join(visitors, "visitor_id", "left_anti")
