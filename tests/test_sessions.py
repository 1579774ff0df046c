"""Sessions from a table and from a stream."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck, spark_rows
from tests.test_plans import plan_text
from touchline.operators.sessions import merge_slots, sessions_from, visit_slots
from touchline.plans import jobs
from touchline.plans.sql import reference_sql
from touchline.sources import schemas
from touchline.sources.storage import BatchTable
from touchline.streaming.queries import run_visit_sessions
from touchline.streaming.sources import read_stream

NOON = dt.datetime(2024, 1, 31, 12)


def visits(spark, *minutes):
    """Made-up visits of one visitor, that many minutes after noon; the source names the minute."""
    return spark.createDataFrame([("v", NOON + dt.timedelta(minutes=m), f"at {m}", "cpc", None) for m in minutes], schemas.SESSIONS)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_against_sql(spark, data_root, data):
    assert_same(jobs.visit_sessions(spark, f"{data_root}/{data}"), duck(f"{data_root}/{data}"), reference_sql("visit_sessions"))


def test_a_pause_of_exactly_half_an_hour_joins(spark):
    found = sessions_from(visit_slots(visits(spark, 0, 30, 60.001, 700, 725, 750, 750))).collect()
    assert [(r.session_start, r.session_end, r.visits, r.entry_source) for r in found] == [
        (NOON, NOON + dt.timedelta(minutes=30), 2, "at 0"),
        (NOON + dt.timedelta(minutes=60.001), NOON + dt.timedelta(minutes=60.001), 1, "at 60.001"),
        (NOON + dt.timedelta(minutes=700), NOON + dt.timedelta(minutes=750), 4, "at 700"),
    ]


def test_a_late_visit_joins_two_sessions_of_a_stream(spark, tmp_path):
    def run():
        stream = read_stream(spark, f"{tmp_path}/in", schemas.SESSIONS, max_files_per_trigger=1)
        return run_visit_sessions(stream, BatchTable(spark, f"{tmp_path}/table"), f"{tmp_path}/checkpoint", compact_every=2)

    parts = [(0, 50), (400,), (25,), (390, 50)]
    for part in parts[:2]:
        visits(spark, *part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    assert run().count() == 3
    for part in parts[2:]:
        visits(spark, *part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    whole = sessions_from(merge_slots(visit_slots(visits(spark, *sum(parts, ())))))
    assert sorted(spark_rows(run())) == sorted(spark_rows(run())) == sorted(spark_rows(whole))
    assert [r.visits for r in whole.orderBy("session_start").collect()] == [4, 2]


def test_stored_slots_are_shuffled_once(spark, tmp_path):
    visits(spark, 0, 20, 90).write.parquet(f"{tmp_path}/in")
    stream = read_stream(spark, f"{tmp_path}/in", schemas.SESSIONS)
    found = run_visit_sessions(stream, BatchTable(spark, f"{tmp_path}/table"), f"{tmp_path}/checkpoint")
    assert plan_text(found).count("hashpartitioning") == 1 and sorted(r.visits for r in found.collect()) == [1, 2]
