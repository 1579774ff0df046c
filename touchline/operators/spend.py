"""Ad spend: per-feed daily totals and the spend matched to campaign days."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X

UTM_KEY = ("utm_source", "utm_medium", "utm_campaign")


def paid_spend(feed: DataFrame, mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """Spend rows whose utm_medium is a paid medium (exact match)."""
    return feed.where(X.in_set("utm_medium", mediums))


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name: duplicates kept."""
    return reduce(DataFrame.unionByName, frames)


def daily_ad_spend(feeds: Sequence[DataFrame], mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """Paid spend per feed, UTM key and day, the feeds' rows stacked unmerged.

    Each feed is summed on its own (case and spacing kept, NULLs grouping), so
    a key present in two feeds gives two rows. campaign_date becomes day text.
    """
    per_feed = [
        paid_spend(feed, mediums)
        .groupBy(*UTM_KEY, "campaign_date")
        .agg(F.sum("daily_spent").alias("total_cost"))
        .select(*UTM_KEY, "total_cost", X.day_text("campaign_date").alias("campaign_date"))
        for feed in feeds
    ]
    return stack(per_feed)


def spend_by_key(feeds: Sequence[DataFrame], mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """Paid spend of all feeds summed per day text and UTM key, one row per key.

    Only keys with every part known can ever match a campaign day, so the
    others are dropped here. Summing across feeds before the join keeps a key
    uploaded twice, or present in both feeds, from repeating summary rows.
    """
    rows = stack([paid_spend(f, mediums).select("campaign_date", *UTM_KEY, "daily_spent") for f in feeds])
    known = rows.where(
        F.col("campaign_date").isNotNull()
        & F.col("utm_source").isNotNull()
        & F.col("utm_medium").isNotNull()
        & F.col("utm_campaign").isNotNull()
    )
    return known.groupBy(X.day_text("campaign_date").alias("visit_date"), *UTM_KEY).agg(
        F.sum("daily_spent").alias("total_cost")
    )


def spend_keys(feeds: Sequence[DataFrame], mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """Paid spend of all feeds per (campaign_date, UTM key), NULL parts grouping."""
    rows = stack([paid_spend(f, mediums).select("campaign_date", *UTM_KEY, "daily_spent") for f in feeds])
    return rows.groupBy("campaign_date", *UTM_KEY).agg(F.sum("daily_spent").alias("total_spent"))
