"""The history of every lead, from dated exports of the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.joins import first_per_group

# Of several rows of a lead in one export, that with the largest values counts, compared in this order.
STATE = ("amount", "status_id", "closing_reason", "created_at", "visitor_id")
HISTORY = ("lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id", "valid_from", "valid_to")


def merge_exports(stored: DataFrame | None, exports: DataFrame) -> DataFrame:
    """One row per lead and export time, from those stored before and further exports.

    Exports may come in any order and more than once. Every listed state is kept,
    not only changes: an export that arrives late may part two equal states.
    """
    rows = exports.select("lead_id", "exported_at", *STATE)
    if stored is not None:
        rows = stored.select(*rows.columns).unionByName(rows)
    known = rows.where(F.col("lead_id").isNotNull() & F.col("exported_at").isNotNull())
    return first_per_group(known, ["lead_id", "exported_at"], [F.col(c).desc_nulls_last() for c in STATE])


def lead_history(states: DataFrame) -> DataFrame:
    """Each state of each lead with the times from which and up to which it held; NULL if it still does.

    ``states`` has one row per lead and export time (see :func:`merge_exports`), so a
    window holds at most as many rows as there were exports.
    """
    by_time = Window.partitionBy("lead_id").orderBy("exported_at")
    state = F.struct(*STATE)
    marked = states.withColumn("before", F.lag(state).over(by_time)).where(~state.eqNullSafe(F.col("before")))
    until = F.lead("exported_at").over(by_time)
    return marked.withColumn("valid_to", until).withColumnRenamed("exported_at", "valid_from").select(*HISTORY)
