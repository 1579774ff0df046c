"""Jobs: one function per report, taking ``(spark, data_dir)``.

``data_dir`` holds the input tables (``sessions``, ``leads``, ``vk_ads``,
``ya_ads``, one Parquet table each). Every job reads them with the declared
schemas, builds its plan from the operators and returns the result as a
DataFrame. Jobs that store something (reports, the campaign summary, typed
tables) write it under the shared folder, in a place derived from the data
folder so that two data sets never mix.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators import mart as M
from touchline.operators import spend as S
from touchline.operators import touch as T
from touchline.operators.names import similar_names
from touchline.operators.sessions import sessions_from, visit_slots
from touchline.plans import audience, economics, funnels, quality, touch_models, traffic
from touchline.sources import schemas
from touchline.sources.reports import read_csv_report, write_csv_report
from touchline.sources.storage import CommittedTable, cut_lineage, job_folder, new_run_id
from touchline.sources.tables import Inputs, read_inputs, read_leads, read_sessions, read_table


def dataset_folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Shared folder for everything stored from one data folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return job_folder(spark, f"data-{tag}", *parts)


def stored_table(spark: SparkSession, data_dir: str, name: str) -> CommittedTable:
    """The committed table ``name`` stored for this data folder."""
    return CommittedTable(spark, dataset_folder(spark, data_dir, "tables", name))


def data_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The four input tables of a data folder, read with their declared schemas."""
    return read_inputs(spark, data_dir)


def summary_of(inputs: Inputs) -> DataFrame:
    """The whole campaign summary of the given inputs (not stored)."""
    return M.campaign_mart(inputs.sessions, inputs.leads, inputs.ad_feeds)


def _saved_report(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Store a small top-k report once, save it as CSV, and return the stored rows."""
    stored = cut_lineage(rows)
    write_csv_report(stored, dataset_folder(spark, data_dir, "reports", name, new_run_id()), single_file=True)
    return stored


# Attribution detail and its operators ---------------------------------------------------------


def last_paid_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 attributed leads by amount, saved as a CSV report."""
    inputs = data_inputs(spark, data_dir)
    detail = T.attribute_leads(inputs.sessions, inputs.leads, config.PAID_MEDIUMS)
    top = detail.orderBy(*X.detail_order()).limit(config.DETAIL_REPORT_ROWS)
    return _saved_report(spark, data_dir, "last_paid_click", top)


def attribute_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visitor's last paid visit with each lead created at or after it, or none."""
    inputs = data_inputs(spark, data_dir)
    return T.attribute_leads(inputs.sessions, inputs.leads, config.PAID_MEDIUMS)


def attribute_leads_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visitor's last organic visit with each lead created at or after it, or none."""
    inputs = data_inputs(spark, data_dir)
    return T.attribute_leads(inputs.sessions, inputs.leads, config.ORGANIC_MEDIUMS)


def last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's last paid visit, one row per visitor."""
    return T.last_touch(read_sessions(spark, data_dir), config.PAID_MEDIUMS)


def attribute_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per paid visitor: last paid visit and its earliest later lead, as day text."""
    inputs = data_inputs(spark, data_dir)
    return T.attribute_visitors(inputs.sessions, inputs.leads, config.PAID_MEDIUMS)


def daily_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid spend per feed, UTM key and day, both feeds stacked."""
    inputs = data_inputs(spark, data_dir)
    return S.daily_ad_spend(inputs.ad_feeds)


# The campaign summary --------------------------------------------------------------------------


def refresh_campaign_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored campaign summary from all history and publish it whole.

    The new version becomes visible only after it is completely written; a run
    stopped halfway leaves the previous version in place, and a rerun publishes
    a fresh complete one.
    """
    table = stored_table(spark, data_dir, "campaign_mart")
    version = table.write(summary_of(data_inputs(spark, data_dir)))
    return table.read(version)


def campaign_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign summary, written as the table the dashboard reports read."""
    return refresh_campaign_mart(spark, data_dir)


def campaign_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the stored campaign summary from all history."""
    return refresh_campaign_mart(spark, data_dir)


def top_campaign_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 summary rows by revenue, saved as a CSV report."""
    top = economics.top_campaign_days(summary_of(data_inputs(spark, data_dir)), config.MART_REPORT_ROWS)
    return _saved_report(spark, data_dir, "aggregate_last_paid_click", top)


def campaign_mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign summary rows that later visits and leads have changed since a week before the latest visit."""
    inputs = data_inputs(spark, data_dir)
    return M.campaign_mart_restatement(inputs.sessions, inputs.leads, inputs.ad_feeds)


def export_campaign_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the whole summary as CSV and return the rows read back from the files."""
    path = dataset_folder(spark, data_dir, "reports", "campaign_mart_csv", new_run_id())
    write_csv_report(summary_of(data_inputs(spark, data_dir)), path)
    return read_csv_report(spark, path, schemas.CAMPAIGN_MART)


# Dashboard reports -----------------------------------------------------------------------------


def visitors_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors over all visits."""
    return traffic.visitors_total(read_sessions(spark, data_dir))


def visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per visit day."""
    return traffic.visitors_daily(read_sessions(spark, data_dir))


def visitors_by_source_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per raw source and day, by day."""
    return traffic.visitors_by_source_daily(read_sessions(spark, data_dir))


def visitors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per raw source, largest first."""
    return traffic.visitors_by_source(read_sessions(spark, data_dir))


def visitors_by_source_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per lower-cased source and week."""
    return traffic.visitors_by_source_weekly(read_sessions(spark, data_dir))


def visitors_by_source_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per lower-cased source and month."""
    return traffic.visitors_by_source_monthly(read_sessions(spark, data_dir))


def leads_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leads."""
    return traffic.leads_total(read_leads(spark, data_dir))


def leads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leads per creation day."""
    return traffic.leads_daily(read_leads(spark, data_dir))


def funnel_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, leads, sales and conversion rates of last paid clicks."""
    inputs = data_inputs(spark, data_dir)
    return funnels.funnel_paid(inputs.sessions, inputs.leads)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general funnel over the paid attribution detail."""
    inputs = data_inputs(spark, data_dir)
    return funnels.conversion_funnel(T.attribute_leads(inputs.sessions, inputs.leads, config.PAID_MEDIUMS))


def funnel_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, leads, sales and conversion rates of last organic visits."""
    inputs = data_inputs(spark, data_dir)
    return funnels.funnel_organic(inputs.sessions, inputs.leads)


def funnel_paid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid funnel counts per day of the last paid click."""
    inputs = data_inputs(spark, data_dir)
    return funnels.funnel_paid_daily(inputs.sessions, inputs.leads)


def funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid funnel counts and rates per lower-cased source."""
    inputs = data_inputs(spark, data_dir)
    return funnels.funnel_by_source(inputs.sessions, inputs.leads)


def organic_source_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors and lead amounts per raw organic source, largest first."""
    inputs = data_inputs(spark, data_dir)
    return funnels.organic_source_revenue(inputs.sessions, inputs.leads)


def channel_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed cost and revenue per day for each ad platform."""
    return economics.channel_spend_daily(summary_of(data_inputs(spark, data_dir)))


def channel_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed visitors, cost and revenue per ad platform."""
    return economics.channel_payback(summary_of(data_inputs(spark, data_dir)))


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per user, lead and paying user, and ROI, over the whole summary."""
    return economics.unit_economics(summary_of(data_inputs(spark, data_dir)))


def unit_economics_own_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit economics divided by the data's own visitor and lead totals."""
    inputs = data_inputs(spark, data_dir)
    return economics.unit_economics_of_totals(summary_of(inputs), inputs.sessions, inputs.leads)


def campaign_spend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each campaign day's paid spend that the summary attributes."""
    inputs = data_inputs(spark, data_dir)
    return economics.campaign_spend_coverage(T.last_click_keys(inputs.sessions), inputs.ad_feeds)


def visitor_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered paid and organic touches of each converting visitor up to the first lead."""
    inputs = data_inputs(spark, data_dir)
    from touchline.plans import path_models

    return path_models.visitor_journeys(inputs.sessions, inputs.leads)


def channel_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per visitor, lead and paying user, and ROI, per source."""
    return economics.channel_unit_economics(summary_of(data_inputs(spark, data_dir)))


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed cost, revenue and ROI per UTM key."""
    return economics.campaign_roi(summary_of(data_inputs(spark, data_dir)))


def campaign_roi_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI per UTM key with the range that it keeps to in 95% of redraws of its visitors."""
    from touchline.plans import uncertainty

    inputs = data_inputs(spark, data_dir)
    attributed = cut_lineage(T.attribute_visitors(inputs.sessions, inputs.leads, config.PAID_MEDIUMS))
    return uncertainty.campaign_roi_intervals(attributed, S.spend_by_key(inputs.ad_feeds))


def campaign_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign names in spend paired with similar names in visits."""
    feeds = [read_table(spark, data_dir, name) for name in ("vk_ads", "ya_ads", "manual_spend")]
    spent = S.stack([feed.select("utm_campaign") for feed in feeds])
    pairs = similar_names(spent, read_sessions(spark, data_dir).select("campaign"))
    return pairs.withColumnsRenamed({"left_name": "spend_campaign", "right_name": "visit_campaign"})


def ad_spend_by_source_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full paid spend per day and source, attributed or not."""
    return economics.ad_spend_by_source_daily(data_inputs(spark, data_dir).ad_feeds)


def unattributed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid spend keys that no campaign-summary row matches."""
    inputs = data_inputs(spark, data_dir)
    return economics.unattributed_spend(T.last_click_keys(inputs.sessions), inputs.ad_feeds)


def spend_organic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each source's daily spend with organic visitors up to a week later."""
    inputs = data_inputs(spark, data_dir)
    return economics.spend_organic_correlation(inputs.sessions, inputs.ad_feeds)


DASHBOARD_REPORTS = (
    "visitors_total",
    "visitors_daily",
    "visitors_by_source_daily",
    "visitors_by_source",
    "leads_total",
    "leads_daily",
    "funnel_paid",
    "funnel_organic",
    "channel_spend_daily",
    "channel_payback",
    "organic_source_revenue",
    "unit_economics",
)


# Reports of the dashboard stored at the same time. The report jobs are small
# next to the shared inputs, so running a few side by side keeps the cluster's
# cores busy where one report alone would leave most of them idle.
DASHBOARD_WRITERS = 4


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign summary once, then recompute and store all twelve reports.

    Shared inputs are built once and stored: the campaign summary for the
    spend reports; the distinct (visitor, source, day) triples for the four
    traffic reports, whose distinct counts they leave unchanged and which are
    far fewer than visits; and the organic attribution detail for the two
    organic reports. The three shared inputs are built concurrently, then the
    reports are stored ``DASHBOARD_WRITERS`` at a time; each is still one
    Spark job published on its own. Returns one row per report: name, stored
    version, rows.
    """
    inputs = data_inputs(spark, data_dir)
    s, leads = inputs.sessions, inputs.leads
    mart_table = stored_table(spark, data_dir, "campaign_mart")
    shared = {
        "mart": lambda: mart_table.read(mart_table.write(summary_of(inputs))),
        "visitor_days": lambda: cut_lineage(
            s.select("visitor_id", "source", F.to_date("visit_date").alias("visit_date")).distinct()
        ),
        "organic": lambda: cut_lineage(T.attribute_leads(s, leads, config.ORGANIC_MEDIUMS)),
    }
    with ThreadPoolExecutor(max_workers=len(shared)) as pool:
        built = dict(zip(shared, pool.map(lambda build: build(), shared.values())))
    mart, visitor_days, organic = built["mart"], built["visitor_days"], built["organic"]
    reports = {
        "visitors_total": traffic.visitors_total(visitor_days),
        "visitors_daily": traffic.visitors_daily(visitor_days),
        "visitors_by_source_daily": traffic.visitors_by_source_daily(visitor_days),
        "visitors_by_source": traffic.visitors_by_source(visitor_days),
        "leads_total": traffic.leads_total(leads),
        "leads_daily": traffic.leads_daily(leads),
        "funnel_paid": funnels.funnel_paid(s, leads),
        "funnel_organic": funnels.conversion_funnel(organic, "free_click_count"),
        "channel_spend_daily": economics.channel_spend_daily(mart),
        "channel_payback": economics.channel_payback(mart),
        "organic_source_revenue": funnels.organic_revenue_by_source(organic),
        "unit_economics": economics.unit_economics(mart),
    }

    def store(name: str) -> DataFrame:
        table = CommittedTable(spark, dataset_folder(spark, data_dir, "dashboard", name))
        version = table.write(reports[name])
        return table.read(version).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(version).alias("version"), "rows"
        )

    with ThreadPoolExecutor(max_workers=DASHBOARD_WRITERS) as pool:
        summaries = list(pool.map(store, DASHBOARD_REPORTS))
    return S.stack(summaries)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store all twelve dashboard reports."""
    return refresh_dashboard(spark, data_dir)


# Traffic extras, approximations and quality ----------------------------------------------------


def approx_visitors_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors (HyperLogLog++)."""
    return traffic.approx_visitors_total(read_sessions(spark, data_dir))


def approx_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per visit day."""
    return traffic.approx_visitors_daily(read_sessions(spark, data_dir))


def approx_visitors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per lower-cased source."""
    return traffic.approx_visitors_by_source(read_sessions(spark, data_dir))


def paid_organic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with paid visits, organic visits, and both."""
    return traffic.paid_organic_overlap(read_sessions(spark, data_dir))


def suspicious_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor-days with implausibly many visits."""
    return traffic.suspicious_visitors(read_sessions(spark, data_dir))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's visits in sessions parted by more than 30 minutes without a visit."""
    return sessions_from(visit_slots(read_sessions(spark, data_dir)))


def visitors_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's visitors; from these, distinct visitors for every range of days."""
    table = stored_table(spark, data_dir, "visitor_days")
    return audience.visitors_any_period(table.read(table.write(audience.visitor_days(read_sessions(spark, data_dir)))))


def lead_waiting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visitors who have left a lead within n days of their first visit."""
    inputs = data_inputs(spark, data_dir)
    return audience.lead_waiting_curve(inputs.sessions, inputs.leads)


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a source brought far more or fewer visitors than usual for the weekday."""
    return audience.traffic_anomalies(read_sessions(spark, data_dir))


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a profile of every visitor: visits, sources, leads and revenue."""
    inputs = data_inputs(spark, data_dir)
    table = stored_table(spark, data_dir, "visitor_profiles")
    return table.read(table.write(audience.visitor_profiles(inputs.sessions, inputs.leads)))


def campaign_payback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's spend and revenue added up day by day."""
    inputs = data_inputs(spark, data_dir)
    return economics.campaign_payback_curve(T.attribute_visitors(inputs.sessions, inputs.leads), inputs.ad_feeds)


def frequent_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of sources that at least 5% of all journeys to a first lead contain."""
    from touchline.plans import frequent_paths

    return frequent_paths.frequent_paths(visitor_journeys(spark, data_dir))


def spend_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each source's ad effect lasts to the next day."""
    from touchline.plans import carry_over

    inputs = data_inputs(spark, data_dir)
    return carry_over.spend_carry_over(inputs.sessions, inputs.ad_feeds)


def lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CRM's dated exports into the stored ones, and store every state each lead was in."""
    from touchline.operators import lead_states

    seen, history = (stored_table(spark, data_dir, name) for name in ("lead_states", "lead_history"))
    stored = seen.read() if seen.latest_version() else None
    merged = seen.read(seen.write(lead_states.merge_exports(stored, read_table(spark, data_dir, "lead_exports"))))
    return history.read(history.write(lead_states.lead_history(merged)))


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-visit cohorts and their 7- and 30-day lead conversion."""
    inputs = data_inputs(spark, data_dir)
    return traffic.cohort_conversion(inputs.sessions, inputs.leads)


def lead_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile hours from last paid click to lead, per source."""
    inputs = data_inputs(spark, data_dir)
    return funnels.lead_delay_quantiles(inputs.sessions, inputs.leads)


def first_paid_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and revenue credited to the first paid click, per UTM key."""
    inputs = data_inputs(spark, data_dir)
    return touch_models.first_paid_click_attribution(inputs.sessions, inputs.leads)


def linear_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and revenue split equally over earlier paid visits, per UTM key."""
    inputs = data_inputs(spark, data_dir)
    return touch_models.linear_touch_attribution(inputs.sessions, inputs.leads)


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and revenue per UTM key under last-click, first-click and equal-share attribution."""
    inputs = data_inputs(spark, data_dir)
    return touch_models.attribution_model_comparison(inputs.sessions, inputs.leads)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions credited by Markov-chain removal effect, per channel."""
    from touchline.plans import path_models

    inputs = data_inputs(spark, data_dir)
    return path_models.markov_channel_attribution(inputs.sessions, inputs.leads)


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions credited by Shapley value, per channel."""
    from touchline.plans import path_models

    inputs = data_inputs(spark, data_dir)
    return path_models.shapley_channel_attribution(inputs.sessions, inputs.leads)


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's daily spend and attributed revenue per ad source."""
    from touchline.plans import forecasting

    inputs = data_inputs(spark, data_dir)
    return forecasting.spend_forecast(summary_of(inputs), inputs.ad_feeds)


def lead_sale_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won-sale probability of every open lead."""
    from touchline.operators.leads import in_export_order, upsert_leads as merge
    from touchline.plans import propensity

    leads = merge(None, in_export_order(read_leads(spark, data_dir)))
    return propensity.lead_sale_propensity(read_sessions(spark, data_dir), leads)


def sessions_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeat counts per visits column."""
    return quality.sessions_quality_report(read_sessions(spark, data_dir))


def lead_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose status and closing reason disagree about a sale."""
    return quality.lead_status_conflicts(read_leads(spark, data_dir))


def leads_without_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose visitor has no recorded visit."""
    inputs = data_inputs(spark, data_dir)
    return quality.leads_without_visits(inputs.sessions, inputs.leads)


def dedup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with exact repeats removed."""
    return quality.dedup_sessions(read_sessions(spark, data_dir))


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean visits and visits with a problem as two tables; return both together."""
    marked = quality.clean_sessions(read_sessions(spark, data_dir))
    clean = F.col("problem").isNull()
    parts = {"clean_sessions": marked.where(clean), "rejected_sessions": marked.where(~clean)}
    tables = {name: stored_table(spark, data_dir, name) for name in parts}
    return S.stack([tables[name].read(tables[name].write(rows)) for name, rows in parts.items()])


# Ingestion -------------------------------------------------------------------------------------


def _ingest(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema and store it as a typed table."""
    table = stored_table(spark, data_dir, name)
    return table.read(table.write(read_table(spark, data_dir, name)))


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the visits as a typed table and return it."""
    return _ingest(spark, data_dir, "sessions")


def ingest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the leads as a typed table and return it."""
    return _ingest(spark, data_dir, "leads")


def upsert_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the leads export into the stored current-leads table and publish it whole."""
    from touchline.operators.leads import in_export_order, upsert_leads as merge

    table = stored_table(spark, data_dir, "leads_current")
    current = table.read() if table.latest_version() else None
    return table.read(table.write(merge(current, in_export_order(read_leads(spark, data_dir)))))


def ingest_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each spend feed as a typed table; return both, tagged with their feed."""
    feeds = [
        _ingest(spark, data_dir, name).select(F.lit(name).alias("feed"), "*") for name in ("vk_ads", "ya_ads")
    ]
    return S.stack(feeds)
