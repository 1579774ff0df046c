"""A small hand-made data set with hand-derived report results.

All visitors, leads and amounts are made up for the tests. Dates are in 2024;
WON stands for the won closing reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from touchline import config
from touchline.sources import schemas

WON = config.WON_REASON


def ts(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


SESSIONS = [
    ("v1", ts(1, 9), "vk", "cpc", "alpha"),  # superseded click
    ("v1", ts(2, 9), "Yandex", "cpc", "alpha"),  # mixed-case source
    ("v1", ts(3, 9), "google", "organic", None),  # in both funnels
    ("v2", ts(2, 10), "yandex", "cpc", "alpha"),  # no lead
    ("v3", ts(1, 8), "vk", "cpc", "alpha"),  # click before the lead
    ("v3", ts(3, 8), "vk", "cpc", "alpha"),  # click after the lead
    ("v4", ts(2, 11), "vk", "social", "beta"),  # two leads, no spend
    ("v5", ts(2, 12), "telegram", "cpp", None),  # paid, not an ad platform
    ("v6", ts(1, 7), "google", "referral", None),  # neither paid nor organic
]

LEADS = [
    ("v1", "L1", ts(4, 9), 1000, WON, 142),  # ordinary sale
    ("v3", "L2", ts(2, 8), 700, WON, 142),  # before the last click: never credited
    ("v4", "L3", ts(2, 11), 200, WON, 143),  # same instant as the click; won by reason only
    ("v4", "L4", ts(3, 11), 500, None, 142),  # second lead; won by status only
    ("v5", "L5", ts(3, 12), None, None, 142),  # won with unknown amount
    ("v9", "L6", ts(3, 13), 50, "lost", 143),  # visitor with no visit
]

YA_ADS = [
    (dt.date(2024, 1, 2), "yandex", "cpc", "alpha", 100),  # shared by two visitors
    (dt.date(2024, 1, 2), "yandex", "cpc", "alpha", 50),  # second upload, summed
    (dt.date(2024, 1, 2), "yandex", "organic", "alpha", 999),  # not paid: filtered out
]

VK_ADS = [
    (dt.date(2024, 1, 1), "vk", "cpc", "alpha", 80),  # no last click that day
    (dt.date(2024, 1, 3), "vk", "cpc", "alpha", 60),  # cost without revenue
]


def frames(spark: SparkSession):
    return (
        spark.createDataFrame(SESSIONS, schemas.SESSIONS),
        spark.createDataFrame(LEADS, schemas.LEADS),
        [spark.createDataFrame(VK_ADS, schemas.AD_SPEND), spark.createDataFrame(YA_ADS, schemas.AD_SPEND)],
    )
