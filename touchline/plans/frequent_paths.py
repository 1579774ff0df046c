"""Sequences of traffic sources that many journeys share.

Paths are grown one source at a time from those that are frequent already: a
longer path is never in more journeys than its beginning. A journey holds a path
from its earliest match on, so each journey keeps one place per path.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.timelines import previous_values, running_sums
from touchline.sources.storage import cut_lineage

# Up to so many frequent paths of one length are broadcast.
BROADCAST_PATHS = 100_000


def distinct_journeys(steps: DataFrame) -> DataFrame:
    """The sources of each different journey: ``journey``, ``place`` (from 1), ``source``, ``times``.

    ``steps`` has ``visitor_id``, ``step``, ``visit_date`` and ``utm_source``. The same
    source several times in a row counts once. ``times`` tells how many visitors took
    the journey. Sources are marked, so that an unknown one (``-``) is not NULL. Equal
    journeys are found by 128 bits of hashes, so that no task holds a whole journey.
    """
    source = F.coalesce(F.concat(F.lit("+"), "utm_source"), F.lit("-")).alias("source")
    order = [F.col("visit_date").asc(), F.col("step").asc()]
    # Stored, so that the journeys are put together once and not for every level of the time line.
    known = cut_lineage(steps.select("visitor_id", "step", "visit_date", source))
    marked = previous_values(known, ["visitor_id"], "visit_date", order, "source")
    changes = marked.where(~F.col("source").eqNullSafe(F.col("prev_source"))).withColumn("one", F.lit(1).cast("bigint"))
    placed = running_sums(changes, ["visitor_id"], "visit_date", order, ["one"])
    rows = cut_lineage(placed.select("visitor_id", F.col("cum_one").alias("place"), "source"))
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "place", "source")).alias(f"digest_{seed}") for seed in (1, 2)]
    alike = rows.groupBy("visitor_id").agg(*digest).groupBy("digest_1", "digest_2")
    chosen = alike.agg(F.min("visitor_id").alias("visitor_id"), F.count(F.lit(1)).alias("times"))
    return rows.join(chosen.select("visitor_id", "times"), "visitor_id").withColumnRenamed("visitor_id", "journey")


def _next_places(journeys: DataFrame, least: int) -> DataFrame:
    """For every place of a journey (0: before it) and every frequent source, where that source comes next."""
    once = journeys.select("journey", "source", "times").distinct()
    frequent = once.groupBy("source").agg(F.sum("times").alias("in")).where(F.col("in") >= least).select("source")
    rows = journeys.join(frequent, "source").withColumn("at", F.timestamp_seconds("place"))
    earlier = previous_values(rows, ["journey", "source"], "at", [F.col("at").asc()], "place")
    since = F.explode(F.sequence(F.coalesce("prev_place", F.lit(0).cast("bigint")), F.col("place") - 1))
    return earlier.select("journey", since.alias("place"), "source", F.col("place").alias("next"))


def frequent_paths(steps: DataFrame, share: str = "0.05") -> DataFrame:
    """Every sequence of sources that at least ``share`` of all journeys contain, other sources between them or not.

    Returns ``path``, ``journeys`` (how many contain it) and their ``share``; see
    :func:`distinct_journeys` for ``steps``. Rounds go on until no longer path is frequent.
    """
    journeys = cut_lineage(distinct_journeys(steps))
    total = journeys.where("place = 1").agg(F.sum("times")).first()[0] or 0
    least = max(1, math.ceil(Fraction(share) * total))
    following = cut_lineage(_next_places(journeys, least))
    no_path = F.array().cast("array<string>")
    held = journeys.where("place = 1").select("journey", "times", no_path.alias("path"), F.lit(0).cast("bigint").alias("place"))
    found = held.select("path", F.lit(0).cast("bigint").alias("journeys")).limit(0)
    while True:
        grown = cut_lineage(
            held.join(following, ["journey", "place"]).select(
                "journey", "times", F.array_append("path", F.col("source")).alias("path"), F.col("next").alias("place")
            )
        )
        counts = grown.groupBy("path").agg(F.sum("times").alias("journeys")).where(F.col("journeys") >= least)
        frequent = cut_lineage(counts)
        number = frequent.count()
        if not number:
            break
        found = found.unionByName(frequent)
        kept = frequent.select("path")
        held = grown.join(F.broadcast(kept) if number <= BROADCAST_PATHS else kept, "path", "left_semi")
    named = F.transform("path", lambda s: F.when(s != "-", F.substring(s, 2, 1 << 30)))
    return found.select(named.alias("path"), "journeys", (F.col("journeys") / F.lit(max(total, 1))).alias("share"))
