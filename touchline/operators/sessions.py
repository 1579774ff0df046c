"""Sessions: a visitor's visits with no long pause between them.

Visits are first summed up per slot, a stretch of time as long as the pause that
ends a session. Visits of one slot always belong together, so the slots hold all that
sessions need. They combine map-side, in any order and over any number of
batches, and a visitor has at most one per pause, however many visits there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import expressions as X

# Seconds without a visit after which the next visit starts a new session.
PAUSE = 30 * 60
ENTRY = ("source", "medium", "campaign")


def _slots(rows: DataFrame, first: str, last: str, visits: Column, entry: Column) -> DataFrame:
    return rows.groupBy("visitor_id", "slot").agg(
        F.min(first).alias("first"), F.max(last).alias("last"), F.sum(visits).alias("visits"), F.min(entry).alias("entry")
    )


def visit_slots(sessions: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per visitor and slot with visits: earliest and latest time, number of visits, and the earliest visit."""
    known = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    slot = F.floor(X.epoch_seconds("visit_date") / pause).cast("bigint")
    # The smallest of these is the earliest visit; ties go to the smallest name, NULL last.
    entry = F.struct("visit_date", *[field for c in ENTRY for field in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    return _slots(known.withColumn("slot", slot), "visit_date", "visit_date", F.lit(1).cast("bigint"), entry)


def merge_slots(slots: DataFrame) -> DataFrame:
    """Slots of several batches of visits as if the visits had come together."""
    return _slots(slots, "first", "last", F.col("visits"), F.col("entry"))


def sessions_from(slots: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per session: its time, number of visits, and the source, medium and campaign of its first visit.

    ``slots`` must have been merged. A visit up to ``pause`` seconds after the one before continues its session.
    """
    in_time = Window.partitionBy("visitor_id").orderBy("slot")
    late = F.col("first") - F.lag("last").over(in_time) > F.make_dt_interval(secs=F.lit(pause))
    numbered = slots.withColumn("starts", F.coalesce(late, F.lit(True)).cast("int")).withColumn("session", F.sum("starts").over(in_time))
    return numbered.groupBy("visitor_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("visits").alias("visits"), F.min("entry").alias("entry")
    ).select("visitor_id", "session_start", "session_end", "visits", *[F.col(f"entry.{c}").alias(f"entry_{c}") for c in ENTRY])
