"""Finding and masking personal data: patterns, checksums and nearby words."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.spans import find_spans, replace_spans


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.transform(values, doubled), F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(code: Column) -> Column:
    """Whether an account number passes the mod-97 check: rearranged and read as a number, it leaves 1."""
    moved = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))
    value = lambda c: F.when(c.rlike("[0-9]"), c.try_cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its check, and its score by the words around it.

    An item is reported if its score is at least ``needed``.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    likely: str = "$^"
    unlikely: str = "$^"
    needed: float = 0.0

    def scored(self, hit: Column, before: Column, after: Column) -> Column:
        # What else a number may be is said before it; the same word after it may belong to the next one.
        return (
            F.lit(self.score)
            + F.when(F.concat_ws(" ", before, after).rlike(f"(?i){self.likely}"), 0.1).otherwise(0.0)
            - F.when(before.rlike(f"(?i){self.unlikely}"), 0.2).otherwise(0.0)
        )

    def reported(self, hit: Column, before: Column, after: Column) -> Column:
        return self.valid(hit) & (self.scored(hit, before, after) >= self.needed)


_NAME, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# Numbers up to 255, with any leading zeros.
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Possessive quantifiers and the guards at the start keep matching linear in the text; they find what
# the plain patterns would. Scores are estimates of how sure a pattern that passed its check is.
EMAIL = Kind("email", rf"(?:\G|(?<!{_NAME})){_NAME}++@{_LABEL}++(?:\.{_LABEL}++)++", lambda hit: hit.isNotNull(), 0.9)
IP = Kind(
    "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda hit: hit.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.6,
    likely=r"\b(?:ip|host|address|server|login)\b", unlikely=r"\b(?:version|release|section|chapter)\b",
)
CARD = Kind(
    "card", r"[0-9](?:[\x20-]?[0-9]){12,}+", lambda hit: F.length(_digits(hit)).between(13, 19) & luhn_valid(_digits(hit)), 0.8,
    likely=r"\b(?:card|visa|mastercard|amex|credit|debit)\b", unlikely=r"\b(?:isbn|order|ticket|serial)\b",
)
PHONE = Kind(
    "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: F.length(_digits(hit)).between(9, 15), 0.7,
    likely=r"\b(?:phone|tel|call|mobile|fax)\b",
)
# Countries by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _iban(length: int, countries: str) -> str:
    """Account numbers of one length, whole or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")


IBAN = Kind(
    "iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_iban(*item) for item in _IBAN_COUNTRIES.items())})(?![A-Za-z0-9])",
    lambda hit: mod97_valid(F.regexp_replace(hit, " ", "")), 0.9, likely=r"\b(?:iban|account|bank)\b",
)
# A bare number of this form may be anything, so it takes a word nearby to count.
SOCIAL_SECURITY = Kind(
    "ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda hit: hit.isNotNull(), 0.4,
    likely=r"\b(?:ssn|social security|taxpayer)\b", unlikely=r"\b(?:part|order|model|serial)\b", needed=0.45,
)
KINDS = (EMAIL, IP, CARD, PHONE, IBAN, SOCIAL_SECURITY)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every document.

    Returns ``doc_id`` and ``spans``, an array of structs (kind, start, end, score),
    offsets in code points, in the order of ``KINDS`` and then of start. Patterns
    propose, checks confirm (number ranges, digit counts, Luhn for cards, mod-97
    for bank accounts), and words near a match raise or lower its score. Social
    security numbers have no check digit and are left out if their score is low.

    NULL and empty texts have no spans. Repeated rows stay repeated, ids may be
    NULL, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))

    def spans(kind: Kind) -> Column:
        found = find_spans(F.col("text"), kind.name, kind.pattern, kind.valid, kind.scored)
        return F.filter(found, lambda span: span.score >= kind.needed) if kind.needed else found

    return docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select("doc_id", F.concat(*map(spans, KINDS)).alias("spans"))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each confirmed item of personal data in the text replaced by its kind in brackets.

    Kinds are masked one after the other, bank accounts first, so that a part of a
    longer number is not taken for another kind. A NULL text stays NULL.
    """
    for kind in (IBAN, SOCIAL_SECURITY, EMAIL, IP, CARD, PHONE):
        docs = docs.withColumn(text_column, replace_spans(F.col(text_column), kind.pattern, kind.reported, f"[{kind.name}]"))
    return docs
