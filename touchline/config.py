"""Business constants of the attribution rules.

They are defaults: every operator that uses one takes it as a parameter.
"""

from __future__ import annotations

# UTM mediums that count as paid traffic, compared exactly (case-sensitive).
PAID_MEDIUMS: tuple[str, ...] = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# UTM mediums that count as organic traffic. Only "organic", not "everything unpaid".
ORGANIC_MEDIUMS: tuple[str, ...] = ("organic",)

# CRM closing reason of a successful sale ("successful sale" in Russian), compared exactly.
WON_REASON: str = "Успешная продажа"

# CRM status code of a won lead.
WON_STATUS: int = 142

# CRM status code of a lost (closed, not won) lead: the CRM's standard code,
# used only to pick training rows for the sale-propensity model.
LOST_STATUS: int = 143

# utm_source values of the two ad platforms whose spend feeds are loaded.
AD_SOURCES: tuple[str, ...] = ("yandex", "vk")

# Default divisors of cost per user and cost per lead in the unit-economics report.
# They are fixed totals from the original dashboard; pass your own period totals.
DEFAULT_USER_COUNT: int = 169140
DEFAULT_LEAD_COUNT: int = 1300

# Row counts of the two top-k reports.
DETAIL_REPORT_ROWS: int = 10
MART_REPORT_ROWS: int = 15

# Visits per visitor and day at which a visitor is flagged as automated traffic.
SUSPICIOUS_VISITS_PER_DAY: int = 50

# Day text format used for visit, lead and spend days.
DAY_FORMAT: str = "yyyy-MM-dd"
