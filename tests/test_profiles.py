"""Profiles of visitors, histories of leads and payback of campaigns."""

import datetime as dt
import random

import pytest
from touchline.operators import lead_states
from touchline.sources import schemas


def exports(spark, *rows):
    """Made-up export rows: (day, lead, amount)."""
    return spark.createDataFrame(
        [(dt.datetime(2024, 1, day), lead, "v", None, amount, None, 1) for day, lead, amount in rows], schemas.LEAD_EXPORTS
    )


def history(states):
    day = lambda t: t and t.day
    return sorted((r.lead_id, day(r.valid_from), day(r.valid_to), r.amount) for r in lead_states.lead_history(states).collect())


def test_a_late_export_takes_its_place(spark):
    first = lead_states.merge_exports(None, exports(spark, (1, "a", 5), (3, "a", 5), (5, "a", None), (7, "a", 5)))
    assert history(first) == [("a", 1, 5, 5), ("a", 5, 7, None), ("a", 7, None, 5)]
    late = exports(spark, (2, "a", 9), (2, "a", 8))
    merged = lead_states.merge_exports(first, late)
    want = [("a", 1, 2, 5), ("a", 2, 3, 9), ("a", 3, 5, 5), ("a", 5, 7, None), ("a", 7, None, 5)]
    assert history(merged) == want
    assert history(lead_states.merge_exports(merged, late)) == want


def test_exports_in_any_order_give_the_same_history(spark):
    draw = random.Random(3)
    rows = [(day, f"l{lead}", draw.choice([1, 2, None])) for day in range(1, 12) for lead in range(6)]
    once = history(lead_states.merge_exports(None, exports(spark, *rows)))
    draw.shuffle(rows)
    states = lead_states.merge_exports(lead_states.merge_exports(None, exports(spark, *rows[:40])), exports(spark, *rows[30:]))
    assert history(states) == once
