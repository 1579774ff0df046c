"""Declared schemas of the input tables and of the stored results.

Inputs are always read with these schemas, never inferred: inference would turn
digit-only lead ids into numbers and drop their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

SESSIONS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)

# The CRM's dated exports: how each lead stood at the time of the export.
LEAD_EXPORTS = T.StructType(
    [
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)

AD_SPEND = T.StructType(
    [
        T.StructField("campaign_date", T.DateType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)

# The daily campaign summary, in report column order.
CAMPAIGN_MART = T.StructType(
    [
        T.StructField("visit_date", T.StringType()),
        T.StructField("visitors_count", T.LongType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("total_cost", T.LongType()),
        T.StructField("leads_count", T.LongType()),
        T.StructField("purchases_count", T.LongType()),
        T.StructField("revenue", T.LongType()),
    ]
)

# Attribution detail: a last visit with one of its eligible leads.
ATTRIBUTION_DETAIL = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "lead_exports": LEAD_EXPORTS,
    "vk_ads": AD_SPEND,
    "ya_ads": AD_SPEND,
    "manual_spend": AD_SPEND,
}
