"""Typed reading, CSV reports and committed tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchline.sources import schemas
from touchline.sources.reports import read_csv_report, write_csv_report
from touchline.sources.storage import CommittedTable, shared_folder
from touchline.sources.tables import SchemaMismatchError, read_parquet_table


def scratch(spark, name):
    return os.path.join(shared_folder(spark), "tests", name + "-" + os.path.basename(tempfile.mkdtemp()))


def test_rejects_retyped_or_renamed_columns(spark):
    path = scratch(spark, "bad-leads")
    spark.createDataFrame([("v", 123)], "visitor_id string, lead_id long").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_parquet_table(spark, path, schemas.LEADS)


def test_reads_declared_schema_unchanged(spark, odd_dir):
    df = read_parquet_table(spark, f"{odd_dir}/leads.parquet", schemas.LEADS)
    assert df.schema == schemas.LEADS
    assert df.count() == spark.read.parquet(f"{odd_dir}/leads.parquet").count()


def test_csv_report_round_trip_keeps_odd_values(spark):
    # Made-up rows: Cyrillic, padded, quoted, multi-line and very long text, NULL and empty strings.
    rows = [
        ("2024-01-02", 1, "vk ", "cpc", "Осень_%_скидка", None, 0, 0, 0),
        ("2024-01-03", 2, "", "cpm", 'say "hi",\nbye', 10, 1, 1, 500),
        (None, 3, None, None, "x" * 5000, -5, 0, 0, None),
    ]
    df = spark.createDataFrame(rows, schemas.CAMPAIGN_MART)
    path = scratch(spark, "report")
    write_csv_report(df, path)
    back = read_csv_report(spark, path, schemas.CAMPAIGN_MART)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    header = spark.read.text(path).first().value
    assert header == ",".join(schemas.CAMPAIGN_MART.fieldNames())


def test_csv_report_writes_millisecond_timestamps(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 678901),)], "t timestamp_ntz")
    path = scratch(spark, "ts")
    write_csv_report(df, path, single_file=True)
    assert [r.value for r in spark.read.text(path).collect()] == ["t", "2024-01-02 03:04:05.678"]


def test_committed_table_ignores_unfinished_write(spark):
    table = CommittedTable(spark, scratch(spark, "committed"))
    first = table.write(spark.range(3))
    # A write that stopped before its commit marker: data present, never visible.
    spark.range(100).write.parquet(table.version_path("99990101T000000000000Z-stopped"))
    assert table.latest_version() == first
    assert table.read().count() == 3
    second = table.write(spark.range(5))
    assert table.latest_version() == second
    assert table.read().agg(F.sum("id")).first()[0] == 10


def test_a_write_is_visible_although_the_clock_is_behind(spark):
    table = CommittedTable(spark, scratch(spark, "clock"))
    table.write(spark.range(3), "29990101T000000000000Z-0a1b2c3d")
    for rows in (5, 7):
        assert table.latest_version() < table.write(spark.range(rows))
        assert table.read().count() == rows


def test_batch_table_replays_and_snapshots(spark):
    from touchline.sources.storage import BatchTable

    table = BatchTable(spark, scratch(spark, "batches"))
    schema = spark.range(1).schema
    table.append_batch(spark.range(0, 3), 0)
    table.append_batch(spark.range(3, 5), 1)
    table.append_batch(spark.range(3, 5), 1)  # a replayed batch: same rows again
    assert sorted(r.id for r in table.read_all(schema).collect()) == [0, 1, 2, 3, 4]
    table.compact_rows(schema, 1)
    table.append_batch(spark.range(5, 6), 2)
    assert len(table._live_versions()) == 2
    assert sorted(r.id for r in table.read_all(schema).collect()) == [0, 1, 2, 3, 4, 5]


def test_changelog_current_for_some_keys(spark):
    from touchline.sources.storage import ChangelogTable

    table = ChangelogTable(spark, scratch(spark, "changelog"))
    schema = spark.createDataFrame([], "k string, v bigint").schema
    table.append_change(spark.createDataFrame([("a", 1), ("b", 1), (None, 1), ("c", 1)], schema), "0001")
    table.append_change(spark.createDataFrame([("a", 2), (None, 2), ("c", 2)], schema), "0002")
    wanted = spark.createDataFrame([("a",), (None,), ("b",), ("b",), ("z",)], "k string")
    some = table.current(["k"], schema, only=wanted)
    assert sorted(map(tuple, some.collect()), key=str) == [("a", 2), ("b", 1), (None, 2)]
    full = {r.k: r.v for r in table.current(["k"], schema).collect()}
    assert {r.k: r.v for r in some.collect()} == {k: full[k] for k in ("a", "b", None)}
    # The keys are picked out before the newest-row ranking, not after it.
    plan = some._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")


@pytest.mark.parametrize("change", ["renamed", "retyped", "extra", "missing"])
def test_a_bad_second_file_is_rejected(spark, change):
    folder = tempfile.mkdtemp(dir=os.path.join(shared_folder(spark)).removeprefix("file:"))
    good = spark.createDataFrame([(dt.date(2024, 1, 1), "vk", "cpc", "a", 5)], schemas.AD_SPEND).coalesce(1)
    bad = {
        "renamed": good.withColumnRenamed("daily_spent", "spent"),
        "retyped": good.withColumn("daily_spent", F.col("daily_spent").cast("string")),
        "extra": good.withColumn("note", F.lit("x")),
        "missing": good.drop("daily_spent"),
    }[change]
    good.write.mode("append").parquet(f"{folder}/t")
    assert read_parquet_table(spark, f"{folder}/t", schemas.AD_SPEND).count() == 1
    bad.write.mode("append").parquet(f"{folder}/t")
    with pytest.raises(SchemaMismatchError):
        read_parquet_table(spark, f"{folder}/t", schemas.AD_SPEND)
