"""Finding credentials in text: fixed patterns and sliding-window entropy."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.spans import SPAN, bound, by_start, find_spans, walk

ASSIGNED = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Access key ids of at least 20 characters and lower-case hexadecimal runs of at least 24.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
# Strings that may be a random key: long, and with a digit, which keeps words out.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}"
WINDOW = 20
KINDS = ("assign", "access", "hex", "entropy")
# Entropy in bits per character that some window must reach, by character class.
HEX_ENTROPY = 3.0
MIXED_ENTROPY = 3.8
# Random keys of one letter case and digits have fewer characters to draw from: of 20 characters, one in 27 stays
# below this. Joined words reach it too, but seldom have digits in two places.
ONE_CASE_ENTROPY = 3.5
ONE_CASE = r"^(?=[A-Za-z]*[0-9]+[A-Za-z]+[0-9])(?:[a-z0-9]+|[A-Z0-9]+)=*$"
# Candidates that documentation and tests use as stand-ins.
ALLOWED = r"(?i)example|sample|placeholder|changeme|dummy|your[_-]|x{6}|0123456789|1234567890|abcdefgh"


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII string.

    The window moves one character at a time. Per step only the counts of the
    character that enters and of the one that leaves change, and with them the
    sum of c * log2(c) over all counts c. NULL if the string is shorter.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    of = lambda count: F.element_at(weight, count + 1)
    count = lambda text, character: F.length(text) - F.length(F.replace(text, character, F.lit("")))
    begin = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))

    def step(state: Column, character: Column) -> Column:
        full, held = F.length(state.held) == window, F.concat(state.held, character)
        entering, leaving = count(state.held, character), count(held, F.left(held, F.lit(1)))
        lost = F.when(full, of(leaving) - of(leaving - 1)).otherwise(0.0)
        total = state.sum + of(entering + 1) - of(entering) - lost
        return bound(
            F.struct(F.right(held, F.lit(window)).alias("held"), total.alias("sum")),
            lambda now: F.struct(now.held.alias("held"), now["sum"].alias("sum"), F.least(state.least, F.when(F.length(now.held) == window, now["sum"])).alias("least")),
        )

    return F.aggregate(F.split(value, ""), begin, step, lambda state: math.log2(window) - state.least / window)


def _apart(known: Column, strings: Column) -> Column:
    """The strings that overlap no known span. Neither kind overlaps itself much, so one walk along both is enough.

    A string waits until the next one starts, as known spans may still begin within it.
    """
    begin = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(None).cast(SPAN).alias("waiting"))
    last = F.struct(F.lit("entropy").alias("kind"), F.lit(None).cast("bigint").alias("start"), F.lit(None).cast("bigint").alias("end"), F.lit(None).cast("double").alias("score"))

    def step(state: Column, span: Column) -> Column:
        waits = F.when(span.start >= state.end, span)
        another = F.struct(F.struct(state.end.alias("end"), waits.alias("waiting")).alias("state"), state.waiting.alias("out"))
        free = F.when(state.waiting.end <= span.start, state.waiting)
        taken = F.struct(F.struct(F.greatest(state.end, span.end).alias("end"), free.alias("waiting")).alias("state"), F.lit(None).cast(SPAN).alias("out"))
        return F.when(span.kind == "entropy", another).otherwise(taken)

    return walk(F.concat(by_start(F.concat(known, strings), KINDS), F.array(last)), begin, step)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of likely credentials in every document.

    Returns ``doc_id``, ``known`` and ``random``, arrays of structs (kind, start,
    end, score), offsets in code points. ``known`` holds, in order of start: values
    assigned to a name such as password (kind assign, a value of 6 characters or
    more), access key ids (access) and hexadecimal runs (hex). ``random`` holds
    other long strings of which some window has a high entropy for its character
    class (kind entropy; the score is that entropy), unless they overlap a known
    span or hold an allowed stand-in.

    NULL and empty texts have no spans. Repeated rows stay repeated, ids may be
    NULL, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    always, certain = lambda hit: hit.isNotNull(), lambda hit, before, after: F.lit(1.0)
    assigned = find_spans(F.col("text"), "assign", ASSIGNED, lambda hit: F.length(F.regexp_extract(hit, ASSIGNED, 1)) >= 6, certain)
    access = find_spans(F.col("text"), "access", ACCESS_KEY, always, certain)
    runs = find_spans(F.col("text"), "hex", HEX_RUN, always, certain)
    needed = lambda hit: F.when(hit.rlike("^[0-9A-Fa-f]+$"), HEX_ENTROPY).when(hit.rlike(ONE_CASE), ONE_CASE_ENTROPY).otherwise(MIXED_ENTROPY)
    strings = find_spans(
        F.col("text"), "entropy", CANDIDATE, lambda hit: hit.isNotNull() & ~hit.rlike(ALLOWED),
        lambda hit, before, after: peak_entropy(hit) - needed(hit),
    )
    high = F.filter("strings", lambda s: s.score >= 0)
    return (
        docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
        .select("doc_id", by_start(F.concat(assigned, access, runs), KINDS).alias("known"), strings.alias("strings"))
        .select("doc_id", "known", F.when(F.size(high) > 0, _apart(F.col("known"), high)).otherwise(high).alias("random"))
    )
