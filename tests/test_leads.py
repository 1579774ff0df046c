"""Merging CRM exports into the current leads table."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from touchline.operators.leads import in_export_order, upsert_leads
from touchline.plans import jobs
from touchline.sources import schemas

T0 = dt.datetime(2024, 1, 1, 9)


def test_newest_export_line_wins_and_unkeyed_rows_stay(spark):
    # Made-up CRM rows: a lead re-exported with a later status, and a row without an id.
    first = spark.createDataFrame(
        [("v1", "1", T0, 0, None, 1), ("v1", "1", T0, 500, "won", 142), ("v2", "2", T0, 0, "lost", 143), ("v3", None, T0, 1, None, 2)],
        schemas.LEADS,
    ).coalesce(1).withColumn("position", F.monotonically_increasing_id())
    merged = upsert_leads(None, first)
    got = sorted((r.lead_id, r.status_id) for r in merged.collect() if r.lead_id)
    assert got == [("1", 142), ("2", 143)]
    assert merged.where("lead_id IS NULL").count() == 1
    second = spark.createDataFrame([("v2", "2", T0, 900, "won", 142), ("v4", "4", T0, 0, None, 1)], schemas.LEADS)
    second = second.withColumn("position", F.lit(0).cast("bigint"))
    again = upsert_leads(merged, second)
    assert sorted((r.lead_id, r.status_id) for r in again.collect() if r.lead_id) == [("1", 142), ("2", 142), ("4", 1)]


def test_job_is_idempotent(spark, odd_dir):
    once = jobs.upsert_leads(spark, odd_dir)
    ids = [r.lead_id for r in once.collect() if r.lead_id is not None]
    assert len(ids) == len(set(ids))
    raw = spark.read.parquet(f"{odd_dir}/leads.parquet")
    assert len(set(ids)) == raw.where("lead_id IS NOT NULL").select("lead_id").distinct().count()
    twice = jobs.upsert_leads(spark, odd_dir)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_later_file_wins_whatever_its_size(spark):
    # Made-up exports of one lead: Spark reads the larger file first.
    for large_first in (True, False):
        folder = tempfile.mkdtemp()
        for age, (large, status) in enumerate([(large_first, 1), (not large_first, 142)]):
            rows = [("v", "7", T0, 0, None, status)] + [("v", f"x{i}", T0, i, "note " * 9, 1) for i in range(3000 if large else 1)]
            path = f"{folder}/part-{1 - age}.parquet"
            spark.createDataFrame(rows, schemas.LEADS).toPandas().astype({"created_at": "datetime64[us]"}).to_parquet(path)
            os.utime(path, (1_700_000_000 + age * 60,) * 2)
        merged = upsert_leads(None, in_export_order(spark.read.schema(schemas.LEADS).parquet(folder)))
        assert [r.status_id for r in merged.where("lead_id = '7'").collect()] == [142]
