"""Streaming jobs taking ``(spark, data_dir)``.

Each job treats ``data_dir`` as the landing folder of its table's files,
processes every file available now and returns the stored result. Its
checkpoint and result live in a fixed folder under the shared folder, so a
repeated call (after a stop, a crash or new files) resumes where the last one
stopped and never counts a file twice. The folder name carries the version of
the stream's state, so state of another layout is never resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline import config
from touchline.plans.jobs import dataset_folder
from touchline.sources import schemas
from touchline.sources.storage import BatchTable, ChangelogTable
from touchline.streaming import queries as Q
from touchline.streaming.sources import read_stream


# Raised for a stream when the layout of its state or stored result changes; it then starts anew.
STATE_VERSIONS = {
    "sessions_append": 1,
    "visitors_daily": 1,
    "approx_visitors_daily": 1,
    "leads_daily": 1,
    "last_paid_touch": 1,
    "campaign_mart": 1,
    "visit_sessions": 1,
}
# Files of one micro-batch, so that a first run over a long history proceeds in parts.
FILES_PER_BATCH = 1_000


def _folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return dataset_folder(spark, data_dir, "streams", f"{name}-v{STATE_VERSIONS[name]}")


def _arriving(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Files of a table as they arrive: ``<name>*.parquet``, each a file or a folder of part files."""
    return read_stream(spark, f"{data_dir.rstrip('/')}/{name}*.parquet", schema, max_files_per_trigger=FILES_PER_BATCH)


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arriving(spark, data_dir, "sessions", schemas.SESSIONS)


def _leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arriving(spark, data_dir, "leads", schemas.LEADS)


def sessions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arriving visit files to the visits table, exactly once."""
    root = _folder(spark, data_dir, "sessions_append")
    return Q.append_to_table(_sessions(spark, data_dir), f"{root}/table", f"{root}/checkpoint")


def visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running exact distinct visitors per visit day."""
    root = _folder(spark, data_dir, "visitors_daily")
    return Q.run_distinct_per_day(
        _sessions(spark, data_dir), "visit_date", "visitor_id", "visitors_count", "v_date",
        ChangelogTable(spark, f"{root}/table"), f"{root}/checkpoint",
    )


def approx_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running approximate distinct visitors per visit day."""
    root = _folder(spark, data_dir, "approx_visitors_daily")
    changes = Q.approx_distinct_per_day(_sessions(spark, data_dir), "visit_date", "visitor_id", "visitors_count", "v_date")
    return Q.upsert_changes(changes, ChangelogTable(spark, f"{root}/table"), ["v_date"], f"{root}/checkpoint")


def leads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running exact distinct leads per creation day."""
    root = _folder(spark, data_dir, "leads_daily")
    return Q.run_distinct_per_day(
        _leads(spark, data_dir), "created_at", "lead_id", "lead_count", "created_date",
        ChangelogTable(spark, f"{root}/table"), f"{root}/checkpoint",
    )


def last_paid_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's last paid visit, kept current as visits arrive."""
    root = _folder(spark, data_dir, "last_paid_touch")
    changes = Q.last_visit_state(_sessions(spark, data_dir), config.PAID_MEDIUMS)
    return Q.upsert_changes(changes, ChangelogTable(spark, f"{root}/table"), ["visitor_id"], f"{root}/checkpoint")


def campaign_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign summary kept current over arriving visit, lead and spend files."""
    from touchline.streaming.mart import StreamingCampaignMart

    root = _folder(spark, data_dir, "campaign_mart")
    feeds = {name: _arriving(spark, data_dir, name, schemas.AD_SPEND) for name in ("vk_ads", "ya_ads")}
    return StreamingCampaignMart(spark, root).run(_sessions(spark, data_dir), _leads(spark, data_dir), feeds)


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of visits that arrive as files, in any order."""
    root = _folder(spark, data_dir, "visit_sessions")
    return Q.run_visit_sessions(_sessions(spark, data_dir), BatchTable(spark, f"{root}/table"), f"{root}/checkpoint")
