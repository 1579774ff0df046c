"""Streaming jobs: results after restarts equal the batch results, never doubled."""

import os
import shutil
import tempfile

import pytest

from tests.oracle import assert_same, duck
from touchline.operators import touch as T
from touchline.plans import traffic
from touchline.plans.sql import reference_sql
from touchline.sources import schemas
from touchline.sources.storage import ChangelogTable, shared_folder
from touchline.streaming import queries as Q
from touchline.streaming.sources import read_stream


@pytest.fixture(scope="module")
def parts(spark, odd_dir):
    """The dirty visits table split into six files that arrive in two waves."""
    folder = os.path.join(shared_folder(spark), "tests", "parts-" + os.path.basename(tempfile.mkdtemp()))
    spark.read.parquet(f"{odd_dir}/sessions.parquet").repartition(6).write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    return folder, files


def landing(spark, parts, count, folder=None):
    src, files = parts
    folder = folder or os.path.join(shared_folder(spark), "tests", "landing-" + os.path.basename(tempfile.mkdtemp()))
    os.makedirs(folder, exist_ok=True)
    for name in files[:count]:
        if not os.path.exists(os.path.join(folder, name)):
            shutil.copy(os.path.join(src, name), os.path.join(folder, name))
    return folder


def state_dir(spark):
    return os.path.join(shared_folder(spark), "tests", "stream-" + os.path.basename(tempfile.mkdtemp()))


def test_append_is_exactly_once_across_restarts(spark, parts, odd_dir):
    root = state_dir(spark)
    folder = landing(spark, parts, 3)
    first = Q.append_to_table(read_stream(spark, folder, schemas.SESSIONS), f"{root}/t", f"{root}/c")
    assert first.count() > 0
    landing(spark, parts, 6, folder)
    # Restart over the same checkpoint, twice: the second run finds nothing new.
    Q.append_to_table(read_stream(spark, folder, schemas.SESSIONS), f"{root}/t", f"{root}/c")
    final = Q.append_to_table(read_stream(spark, folder, schemas.SESSIONS), f"{root}/t", f"{root}/c")
    assert_same(final, duck(odd_dir), reference_sql("all_sessions"))


def test_running_distinct_visitors_survive_restart(spark, parts, odd_dir):
    root = state_dir(spark)
    folder = landing(spark, parts, 2)
    table = ChangelogTable(spark, f"{root}/t")

    def run():
        stream = read_stream(spark, folder, schemas.SESSIONS)
        return Q.run_distinct_per_day(stream, "visit_date", "visitor_id", "visitors_count", "v_date", table, f"{root}/c")

    run()
    landing(spark, parts, 6, folder)
    run()
    final = run()
    expected = traffic.visitors_daily(spark.read.parquet(f"{odd_dir}/sessions.parquet"))
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_last_paid_touch_state_matches_batch_ranking(spark, parts, odd_dir):
    root = state_dir(spark)
    folder = landing(spark, parts, 4)
    table = ChangelogTable(spark, f"{root}/t")

    def run():
        return Q.upsert_changes(Q.last_visit_state(read_stream(spark, folder, schemas.SESSIONS)), table, ["visitor_id"], f"{root}/c")

    run()
    landing(spark, parts, 6, folder)
    final = run()
    expected = T.last_touch(spark.read.parquet(f"{odd_dir}/sessions.parquet"))
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_approximate_daily_visitors_within_five_percent(spark, parts, odd_dir):
    root = state_dir(spark)
    folder = landing(spark, parts, 6)
    changes = Q.approx_distinct_per_day(read_stream(spark, folder, schemas.SESSIONS), "visit_date", "visitor_id", "visitors_count", "v_date")
    approx = dict(map(tuple, Q.upsert_changes(changes, ChangelogTable(spark, f"{root}/t"), ["v_date"], f"{root}/c").collect()))
    exact = dict(map(tuple, traffic.visitors_daily(spark.read.parquet(f"{odd_dir}/sessions.parquet")).collect()))
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_compaction_keeps_the_current_table(spark, parts, odd_dir):
    root = state_dir(spark)
    folder = landing(spark, parts, 6)
    table = ChangelogTable(spark, f"{root}/t")
    stream = read_stream(spark, folder, schemas.SESSIONS, max_files_per_trigger=1)
    final = Q.run_distinct_per_day(stream, "visit_date", "visitor_id", "visitors_count", "v_date", table, f"{root}/c", compact_every=2)
    assert any("-snapshot-" in v for v in table._live_versions())
    expected = traffic.visitors_daily(spark.read.parquet(f"{odd_dir}/sessions.parquet"))
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_exact_counts_on_the_rocksdb_state_store(spark, parts, odd_dir):
    from touchline.session import ROCKSDB_STATE_STORE

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        root = state_dir(spark)
        folder = landing(spark, parts, 6)
        stream = read_stream(spark, folder, schemas.SESSIONS)
        final = Q.run_distinct_per_day(stream, "visit_date", "visitor_id", "visitors_count", "v_date", ChangelogTable(spark, f"{root}/t"), f"{root}/c")
    finally:
        spark.conf.set(key, before)
    expected = traffic.visitors_daily(spark.read.parquet(f"{odd_dir}/sessions.parquet"))
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_registered_stream_jobs_resume_without_double_counting(spark, odd_dir):
    from touchline.streaming import jobs as stream_jobs

    for job in (stream_jobs.sessions_append, stream_jobs.visitors_daily, stream_jobs.leads_daily):
        first = sorted(map(tuple, job(spark, odd_dir).collect()), key=str)
        again = sorted(map(tuple, job(spark, odd_dir).collect()), key=str)
        assert first == again
    assert stream_jobs.sessions_append(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/sessions.parquet").count()


def test_signed_summary_equals_summary_of_current_rows(spark, odd_dir):
    from pyspark.sql import functions as F

    from touchline.operators import mart as M

    sessions = spark.read.parquet(f"{odd_dir}/sessions.parquet")
    leads = spark.read.parquet(f"{odd_dir}/leads.parquet")
    rows = T.attribute_visitors(sessions, leads).withColumn("_half", F.abs(F.xxhash64("visitor_id")) % 2 == 0)
    first = rows.drop("_half")
    moved_before = rows.where("_half").drop("_half")
    # The moved visitors' rows shifted to another day and campaign, as a later visit would.
    moved_after = moved_before.withColumn("visit_date", F.lit("2099-01-01")).withColumn("utm_campaign", F.lit("later"))
    kept = rows.where(~F.col("_half")).drop("_half")

    def signed(df, sign):
        return df.withColumn("sign", F.lit(sign))

    log = (
        signed(first, 1)
        .unionByName(signed(moved_before, -1))
        .unionByName(signed(moved_after, 1))
        .unionByName(signed(kept, -1))
        .unionByName(signed(kept, 1))
    )
    want = M.summarise_visitors(kept.unionByName(moved_after))
    got = M.summarise_signed(log).select(*want.columns)
    assert got.dtypes == want.dtypes
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
