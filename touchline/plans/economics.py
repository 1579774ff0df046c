"""Cost, revenue and return reports over the daily campaign summary.

They take the *whole* summary (see :mod:`touchline.operators.mart`), never its
top rows. Summary cost is the spend of campaign days that have an attributed
last click; spend on other days is reported by :func:`unattributed_spend`.
Ratios are exact decimals rounded half away from zero to 2 places, NULL when
a divisor is 0 or an input is NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators.spend import UTM_KEY, paid_spend, spend_keys, stack
from touchline.sources.storage import cut_lineage


def top_campaign_days(mart: DataFrame, limit: int = config.MART_REPORT_ROWS) -> DataFrame:
    """The summary's top rows by revenue (then day, visitors and UTM key)."""
    return mart.orderBy(*X.mart_order()).limit(limit)


def _ad_sources(mart: DataFrame, sources: Iterable[str]) -> DataFrame:
    return mart.where(X.in_set("utm_source", sources))


def channel_spend_daily(mart: DataFrame, sources: Iterable[str] = config.AD_SOURCES) -> DataFrame:
    """Attributed cost and revenue per day for each ad platform."""
    return (
        _ad_sources(mart, sources)
        .groupBy("visit_date", "utm_source")
        .agg(F.sum("total_cost").alias("overall_cost"), F.sum("revenue").alias("overall_revenue"))
    )


def channel_payback(mart: DataFrame, sources: Iterable[str] = config.AD_SOURCES) -> DataFrame:
    """Attributed visitors, cost and revenue over all days per ad platform."""
    return (
        _ad_sources(mart, sources)
        .groupBy("utm_source")
        .agg(
            F.sum("visitors_count").alias("visitors_count"),
            F.sum("total_cost").alias("total_cost"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def unit_economics(
    mart: DataFrame,
    users: int = config.DEFAULT_USER_COUNT,
    leads: int = config.DEFAULT_LEAD_COUNT,
) -> DataFrame:
    """Cost per user, per lead, per paying user and ROI over all summary rows.

    ``users`` and ``leads`` are the period's totals used as divisors; the
    defaults are the original dashboard's fixed figures.
    """
    totals = mart.agg(
        F.sum("total_cost").alias("c"),
        F.sum("revenue").alias("r"),
        F.sum("purchases_count").alias("p"),
    )
    return totals.select(
        X.rounded_ratio("c", F.lit(users)).alias("cpu"),
        X.rounded_ratio("c", F.lit(leads)).alias("cpl"),
        X.rounded_ratio("c", "p").alias("cppu"),
        X.rounded_ratio(F.col("r") - F.col("c"), "c", 100).alias("roi"),
    )


def unit_economics_of_totals(mart: DataFrame, sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """The summary's cost, purchases and revenue over all distinct visitors and leads.

    One row with the totals and the ratios of :func:`unit_economics`, NULL where
    a divisor is 0 or an operand is missing.
    """
    totals = mart.agg(
        F.sum("purchases_count").alias("purchases_count"), F.sum("total_cost").alias("total_cost"), F.sum("revenue").alias("revenue")
    )
    visitors = sessions.agg(F.count_distinct("visitor_id").alias("visitors_count"))
    distinct_leads = leads.agg(F.count_distinct("lead_id").alias("leads_count"))
    # Each side is one row.
    return visitors.crossJoin(distinct_leads).crossJoin(totals).select(
        "*",
        X.rounded_ratio("total_cost", "visitors_count").alias("cpu"),
        X.rounded_ratio("total_cost", "leads_count").alias("cpl"),
        X.rounded_ratio("total_cost", "purchases_count").alias("cppu"),
        X.rounded_ratio(F.col("revenue") - F.col("total_cost"), "total_cost", 100).alias("roi"),
    )


def channel_unit_economics(mart: DataFrame) -> DataFrame:
    """Cost per visitor, lead and paying user and ROI per source (NULL a group)."""
    totals = mart.groupBy("utm_source").agg(
        F.sum("visitors_count").alias("v"),
        F.sum("leads_count").alias("l"),
        F.sum("purchases_count").alias("p"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.select(
        "utm_source",
        "total_cost",
        "revenue",
        X.rounded_ratio("total_cost", "v").alias("cpu"),
        X.rounded_ratio("total_cost", "l").alias("cpl"),
        X.rounded_ratio("total_cost", "p").alias("cppu"),
        X.rounded_ratio(F.col("revenue") - F.col("total_cost"), "total_cost", 100).alias("roi"),
    )


def campaign_roi(mart: DataFrame) -> DataFrame:
    """Attributed cost, revenue and ROI per UTM key over all days."""
    totals = mart.groupBy(*UTM_KEY).agg(
        F.sum("total_cost").alias("total_cost"), F.sum("revenue").alias("revenue")
    )
    return totals.select(
        *UTM_KEY,
        "total_cost",
        "revenue",
        X.rounded_ratio(F.col("revenue") - F.col("total_cost"), "total_cost", 100).alias("roi"),
    )


def ad_spend_by_source_daily(feeds: Sequence[DataFrame], mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """Full paid spend per day and raw source, attributed or not."""
    rows = stack([paid_spend(f, mediums).select("campaign_date", "utm_source", "daily_spent") for f in feeds])
    return rows.groupBy("campaign_date", "utm_source").agg(F.sum("daily_spent").alias("total_spent"))


def unattributed_spend(clicks: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Paid spend keys that no summary row matches (or that have a NULL part).

    ``clicks`` holds the summary's click days and UTM keys, repeated or not. An anti join keeps keys with a NULL part, since NULL never equals anything.
    """
    keys = spend_keys(feeds).withColumn("visit_date", X.day_text("campaign_date"))
    matched = clicks.select("visit_date", *UTM_KEY).distinct()
    return keys.join(matched, ["visit_date", *UTM_KEY], "left_anti").select(
        "campaign_date", *UTM_KEY, "total_spent"
    )


def campaign_spend_coverage(click_keys: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """How much of each campaign day's paid spend the summary attributes.

    The summary takes spend whose day and UTM key equal those of a click. Here
    spend is grouped by the key in plain spelling (source and campaign
    lower-cased and trimmed), and ``spelling_mismatch`` marks groups in which
    some spend is missed although a click has the same plain key. ``click_keys``
    holds the summary's click days and UTM keys, repeated or not.
    """
    key, plain = ["campaign_date", "utm_source", "utm_medium", "utm_campaign"], lambda c: F.trim(F.lower(c))
    spelled = {"utm_source": plain("utm_source"), "utm_campaign": plain("utm_campaign")}
    spend = stack([paid_spend(feed).select(*key, "daily_spent") for feed in feeds]).groupBy(*key).agg(F.sum("daily_spent").alias("spent"))
    clicks = click_keys.select(F.to_date("visit_date").alias("campaign_date"), *key[1:]).dropna()
    exact = clicks.distinct().withColumn("attributed", F.lit(True))
    similar = clicks.withColumns(spelled).distinct().withColumn("clicked", F.lit(True))
    joined = spend.join(exact, key, "left").withColumns(spelled).join(similar, key, "left")
    totals = joined.groupBy(*key).agg(
        F.sum("spent").alias("total_spent"),
        F.coalesce(F.sum(F.when(F.col("attributed"), F.col("spent"))), F.lit(0)).alias("attributed_spent"),
        F.coalesce(F.bool_or(F.col("attributed").isNull() & F.col("clicked").isNotNull()), F.lit(False)).alias("spelling_mismatch"),
    )
    coverage = X.rounded_ratio("attributed_spent", "total_spent", 100)
    return totals.select(*key, "total_spent", "attributed_spent", coverage.alias("coverage"), "spelling_mismatch")


def spend_organic_correlation(sessions: DataFrame, feeds: Sequence[DataFrame], longest_lag: int = 7) -> DataFrame:
    """Correlation of each source's daily paid spend with organic visitors 0 to ``longest_lag`` days later.

    Only days with visits of any kind count. A day without spend counts as 0, and
    so does one without organic visitors. Pearson's coefficient is taken from
    exact sums, so days without spend need no rows; it is NULL if there are fewer
    than two pairs of days or if either side never varies.
    """
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    organic = F.when(X.in_set("medium", config.ORGANIC_MEDIUMS), F.col("visitor_id"))
    daily = cut_lineage(
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(F.to_date("visit_date").alias("later_day"))
        .agg(F.count_distinct(organic).alias("visitors"))
    )
    lags = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(longest_lag).cast("bigint"))).alias("lag_days")
    days = daily.select(F.col("later_day").alias("day"), lags)
    pairs = days.withColumn("later_day", F.date_add("day", F.col("lag_days").cast("int"))).join(daily, "later_day")
    y = exact("visitors")
    traffic = pairs.groupBy("lag_days").agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"))
    spend = (
        stack([paid_spend(feed).select("campaign_date", "utm_source", "daily_spent") for feed in feeds])
        .groupBy(F.lower("utm_source").alias("utm_source"), F.col("campaign_date").alias("day"))
        .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("spent"))
    )
    x = F.when(F.col("visitors").isNotNull(), exact("spent")).otherwise(F.lit(0))
    sums = (
        spend.select("*", lags)
        .join(pairs, ["day", "lag_days"], "left")
        .groupBy("utm_source", "lag_days")
        .agg(F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.coalesce(F.sum(x * y), F.lit(0)).alias("xy"))
        .join(traffic, "lag_days", "left")
    )
    n = exact("n")
    spread = lambda square, total: n * exact(square) - exact(total) * exact(total)
    both = F.sqrt(spread("xx", "x").cast("double")) * F.sqrt(spread("yy", "y").cast("double"))
    together = (n * exact("xy") - exact("x") * exact("y")).cast("double")
    correlation = F.when(both > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together / both)))
    return sums.select("utm_source", "lag_days", F.coalesce("n", F.lit(0)).alias("days"), correlation.alias("correlation"))


def campaign_payback_curve(attributed: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Each campaign's paid spend and attributed revenue added up day by day, and whether it has paid back.

    ``attributed`` has one row per visitor (see :func:`touchline.operators.touch.attribute_visitors`).
    Revenue counts on the day the lead was created. Rows without a day or with an
    incomplete key are left out; a campaign has a row on each day with spend or a
    sale. Sums per day come first, so a campaign's running sums cover its days only.
    """
    spend = stack([paid_spend(feed).select(*UTM_KEY, F.col("campaign_date").alias("day"), F.col("daily_spent").alias("spent")) for feed in feeds])
    sales = attributed.where(X.is_won_status()).select(*UTM_KEY, F.to_date("created_at").alias("day"), F.col("amount").alias("revenue"))
    both = spend.unionByName(sales, allowMissingColumns=True).dropna(subset=[*UTM_KEY, "day"])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    daily = both.groupBy(*UTM_KEY, "day").agg(total("spent"), total("revenue"))
    so_far = Window.partitionBy(*UTM_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = daily.select(*UTM_KEY, "day", *[F.sum(c).over(so_far).alias(f"{c}_so_far") for c in ("spent", "revenue")])
    return summed.withColumn("paid_back", F.col("revenue_so_far") >= F.col("spent_so_far"))
