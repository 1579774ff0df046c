"""The individual steps the reports are built from, each as a job on the real tables.

Every function takes ``(spark, data_dir)`` and shows one step — a scan, a
projection, a predicate, a join, an aggregate, a window, a sort, a set
operation or a scalar function — using exactly the expression the reports
use, so each step can be checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators import mart as M
from touchline.operators import spend as S
from touchline.operators import touch as T
from touchline.plans import economics
from touchline.plans.jobs import data_inputs, dataset_folder, summary_of
from touchline.sources import schemas
from touchline.sources.reports import read_csv_report, write_csv_report
from touchline.sources.storage import new_run_id
from touchline.sources.tables import read_leads, read_sessions, read_vk_ads, read_ya_ads

# Scans and sinks --------------------------------------------------------------------------------


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits table read with its declared schema."""
    return read_sessions(spark, data_dir)


def scan_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leads table read with its declared schema."""
    return read_leads(spark, data_dir)


def scan_vk_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first spend feed read with its declared schema."""
    return read_vk_ads(spark, data_dir)


def scan_ya_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second spend feed read with its declared schema."""
    return read_ya_ads(spark, data_dir)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the top campaign days as CSV and read the files back."""
    path = dataset_folder(spark, data_dir, "reports", "top_campaign_days_csv", new_run_id())
    write_csv_report(economics.top_campaign_days(summary_of(data_inputs(spark, data_dir))), path, single_file=True)
    return read_csv_report(spark, path, schemas.CAMPAIGN_MART)


# Projections and predicates ----------------------------------------------------------------------


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with their UTM columns renamed as the reports name them."""
    s = read_sessions(spark, data_dir)
    return s.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def project_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visit columns plus the computed visit day."""
    s = read_sessions(spark, data_dir)
    return s.select("*", X.day_text("visit_date").alias("v_date"))


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with a paid medium (exact, case-sensitive, NULL excluded)."""
    return T.touches(read_sessions(spark, data_dir), config.PAID_MEDIUMS)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose closing reason is exactly the won text."""
    return read_leads(spark, data_dir).where(X.is_won_reason())


def filter_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last paid visits with the leads created at or after them (inclusive, to the microsecond)."""
    i = data_inputs(spark, data_dir)
    touch = T.last_touch(i.sessions)
    return touch.join(i.leads.select("visitor_id", *T.LEAD_COLUMNS), "visitor_id", "inner").where(
        F.col("visit_date") <= F.col("created_at")
    )


def literal_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose numeric status equals the quoted code '142'."""
    return read_leads(spark, data_dir).where(F.col("status_id") == F.lit(str(config.WON_STATUS)))


# Joins -------------------------------------------------------------------------------------------


def join_left_equi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last paid visits left-joined to all leads of the same visitor."""
    i = data_inputs(spark, data_dir)
    return T.last_touch(i.sessions).join(i.leads.select("visitor_id", *T.LEAD_COLUMNS), "visitor_id", "left")


def join_left_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last paid visits left-joined to leads of the visitor created at or after them."""
    i = data_inputs(spark, data_dir)
    touch = T.last_touch(i.sessions)
    leads = i.leads.select(F.col("visitor_id").alias("lead_visitor_id"), *T.LEAD_COLUMNS)
    cond = (touch["visitor_id"] == leads["lead_visitor_id"]) & (touch["visit_date"] <= leads["created_at"])
    return touch.join(leads, cond, "left").drop("lead_visitor_id")


# Aggregates --------------------------------------------------------------------------------------


def agg_multi_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors and distinct leads of the paid attribution detail in one aggregate."""
    i = data_inputs(spark, data_dir)
    detail = T.attribute_leads(i.sessions, i.leads)
    return detail.agg(F.count_distinct("visitor_id").alias("visitors"), F.count_distinct("lead_id").alias("leads"))


def _attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    i = data_inputs(spark, data_dir)
    return T.attribute_visitors(i.sessions, i.leads)


def agg_count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed leads per click day: NULL-padded visitors are not counted."""
    return _attributed(spark, data_dir).groupBy("visit_date").agg(F.count("lead_id").alias("leads_count"))


def agg_count_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per click day: leads won by reason or by status."""
    return _attributed(spark, data_dir).groupBy("visit_date").agg(F.count_if(X.is_purchase()).alias("purchases_count"))


def agg_sum_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per click day: amounts of leads won by status, other rows adding 0."""
    revenue = F.sum(F.when(X.is_won_status(), F.col("amount")).otherwise(F.lit(0)))
    return _attributed(spark, data_dir).groupBy("visit_date").agg(revenue.alias("revenue"))


def agg_sum_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel sales: sum of a won-reason flag over the paid detail (NULL on no rows)."""
    i = data_inputs(spark, data_dir)
    detail = T.attribute_leads(i.sessions, i.leads)
    return detail.agg(F.sum(F.when(X.is_won_reason(), F.lit(1)).otherwise(F.lit(0))).alias("successful_sales_count"))


def agg_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign summary's cost, revenue and purchases summed into one row."""
    return summary_of(data_inputs(spark, data_dir)).agg(
        F.sum("total_cost").alias("total_cost"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("purchases_count").alias("total_purchases"),
    )


# Windows, sorts, sets ----------------------------------------------------------------------------


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's two latest paid visits with their rank (1 = last)."""
    paid = T.touches(read_sessions(spark, data_dir), config.PAID_MEDIUMS)
    window = Window.partitionBy("visitor_id").orderBy(*X.last_visit_order())
    ranked = paid.withColumn("rn", F.row_number().over(window).cast("bigint"))
    return ranked.where(F.col("rn") <= 2)


def sort_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole paid attribution detail in report order."""
    i = data_inputs(spark, data_dir)
    return T.attribute_leads(i.sessions, i.leads).orderBy(*X.detail_order())


def sort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole campaign summary in report order."""
    return summary_of(data_inputs(spark, data_dir)).orderBy(*X.mart_order())


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest attributed leads, without saving a report."""
    i = data_inputs(spark, data_dir)
    return T.attribute_leads(i.sessions, i.leads).orderBy(*X.detail_order()).limit(config.DETAIL_REPORT_ROWS)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid rows of both spend feeds stacked, duplicates kept."""
    i = data_inputs(spark, data_dir)
    return S.stack([S.paid_spend(i.vk_ads), S.paid_spend(i.ya_ads)])


# Scalar functions --------------------------------------------------------------------------------


def fn_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit's raw and lower-cased source."""
    return read_sessions(spark, data_dir).select("visitor_id", "source", F.lower("source").alias("source_lower"))


def fn_format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit's time and its day text."""
    return read_sessions(spark, data_dir).select("visitor_id", "visit_date", X.day_text("visit_date").alias("v_date"))


def fn_case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead's purchase flag and revenue contribution."""
    return read_leads(spark, data_dir).select(
        "lead_id",
        F.when(X.is_purchase(), F.lit(1)).alias("purchase"),
        F.when(X.is_won_status(), F.col("amount")).otherwise(F.lit(0)).alias("revenue"),
    )


def fn_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-to-lead percentage per day of the last paid click, as an exact decimal."""
    i = data_inputs(spark, data_dir)
    detail = T.attribute_leads(i.sessions, i.leads)
    counts = detail.groupBy(X.day_text("visit_date").alias("v_date")).agg(
        F.count_distinct("visitor_id").alias("click_count"), F.count_distinct("lead_id").alias("lead_count")
    )
    return counts.select("*", X.rounded_ratio("lead_count", "click_count", 100).alias("click_to_lead"))


def fn_relative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on cost of every campaign-summary row with spend, in percent (may be negative)."""
    mart = summary_of(data_inputs(spark, data_dir))
    return mart.select(
        *M.MART_KEY,
        "total_cost",
        "revenue",
        X.rounded_ratio(F.col("revenue") - F.col("total_cost"), "total_cost", 100).alias("roi"),
    )

