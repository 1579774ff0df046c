"""Finding and replacing pattern matches in text with DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"
# Characters on each side of a match that count as its context.
CONTEXT = 40
# Spark copies what an aggregate over an array has gathered for each item, so results are gathered in chunks of this many.
CHUNK = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def walk(items: Column, state: Column, step: Callable[[Column, Column], Column], kind: str = SPAN) -> Column:
    """What ``step`` puts out along an array, without NULLs.

    ``step`` takes a state and an item and returns a struct of the next ``state`` and an
    output ``out``. A first pass finds the state before each chunk, and a second the outputs.
    """
    none = F.array().cast(f"array<{kind}>")

    def add(at: Column, item: Column) -> Column:
        grown = lambda r: F.when(r.out.isNotNull(), F.concat(at.found, F.array(r.out.cast(kind)))).otherwise(at.found)
        return bound(step(at.state, item), lambda r: F.struct(r.state.alias("state"), grown(r).alias("found")))

    def outputs(chunks: Column) -> Column:
        after = lambda states, chunk: F.aggregate(chunk, F.element_at(states, -1), lambda at, item: step(at, item).state)
        states = F.aggregate(chunks, F.array(state), lambda states, chunk: F.concat(states, F.array(after(states, chunk))))
        begin = lambda at: F.struct(at.alias("state"), none.alias("found"))
        return bound(states, lambda states: F.flatten(F.transform(chunks, lambda chunk, i: F.aggregate(chunk, begin(F.get(states, i)), add, lambda r: r.found))))

    def chunks(items: Column) -> Column:
        # Picked one by one: slice() would copy the whole array for each chunk.
        chunk = lambda first: F.transform(F.sequence(first, F.least(first + (CHUNK - 1), F.size(items) - 1)), lambda i: F.get(items, i))
        return F.transform(F.sequence(F.lit(0), F.size(items) - 1, F.lit(CHUNK)), chunk)

    return bound(items, lambda items: F.when(F.size(items) > 0, bound(chunks(items), outputs)).otherwise(none))


def _cut(text: Column, pattern: str) -> Column:
    """The text as an array of what precedes each match (gap), the match (hit), and the text around it (before, after).

    The last one is what follows the last match; its hit is NULL.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    near = lambda part: F.concat(part.gap, F.coalesce(part.hit, F.lit("")))
    side = lambda part: F.coalesce(near(part), F.lit(""))

    def around(parts: Column) -> Column:
        before = lambda part, i: F.right(F.concat(F.right(side(F.get(parts, i - 1)), F.lit(CONTEXT)), part.gap), F.lit(CONTEXT))
        after = lambda i: F.left(side(F.get(parts, i + 1)), F.lit(CONTEXT))
        return F.transform(parts, lambda part, i: F.struct(part.gap.alias("gap"), part.hit.alias("hit"), before(part, i).alias("before"), after(i).alias("after")))

    return bound(parts, around)


def find_spans(
    text: Column, kind: str, pattern: str, valid: Callable[[Column], Column], score: Callable[[Column, Column, Column], Column]
) -> Column:
    """Array of the leftmost non-overlapping matches of ``pattern`` that are ``valid``.

    Each is a struct of ``kind``, ``start`` and ``end`` (code points, end exclusive)
    and ``score``, which is computed from the match and the text before and after it.
    ``pattern`` must not match the empty string.
    """

    def step(at: Column, part: Column) -> Column:
        begin = at + F.length(part.gap)
        end = begin + F.length(part.hit)
        found = lambda: F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), score(part.hit, part.before, part.after).cast("double").alias("score"))
        return F.struct(F.coalesce(end, begin).alias("state"), F.when(valid(part.hit), found()).alias("out"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), walk(_cut(text, pattern), F.lit(0).cast("bigint"), step)).otherwise(none)


def replace_spans(
    text: Column, pattern: str, valid: Callable[[Column, Column, Column], Column], replacement: str
) -> Column:
    """The text with every match of ``pattern`` replaced that is ``valid``, given the text before and after it; NULL stays NULL."""
    kept = lambda part: F.when(valid(part.hit, part.before, part.after), F.lit(replacement)).otherwise(F.coalesce(part.hit, F.lit("")))
    rebuilt = F.array_join(F.transform(_cut(text, pattern), lambda part: F.concat(part.gap, kept(part))), "")
    return F.when(text.rlike(pattern), rebuilt).otherwise(text)


def by_start(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans in order of their start; those that start together in the order of ``kinds``."""
    rank = lambda span: F.array_position(F.array(*map(F.lit, kinds)), span.kind)
    ranked = F.transform(spans, lambda span: F.struct(span.start.alias("start"), rank(span).alias("rank"), span.alias("span")))
    return F.transform(F.sort_array(ranked), lambda r: r.span)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
