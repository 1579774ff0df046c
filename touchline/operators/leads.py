"""Keeping a current leads table from repeated CRM exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import first_per_group
from touchline.operators.touch import LEAD_COLUMNS

LEADS_COLUMNS = ("visitor_id", *LEAD_COLUMNS)


def in_export_order(export: DataFrame) -> DataFrame:
    """Lead rows read from Parquet files, with their ``position``: file time, file name and row.

    A row of a later file, or further down in the same file, has a larger
    position, whatever the order in which Spark reads the files.
    """
    place = F.struct("_metadata.file_modification_time", "_metadata.file_name", "_metadata.row_index")
    return export.select(*LEADS_COLUMNS, place.alias("position"))


def upsert_leads(current: DataFrame | None, export: DataFrame) -> DataFrame:
    """Merge a new export into the current leads: one row per lead_id, newest wins.

    A lead_id in the export replaces the stored row; within one export the row
    with the largest ``position`` (see :func:`in_export_order`) wins. Rows without a lead_id cannot be
    matched: each distinct such row is kept once, so merging the same export
    again changes nothing. The pick per lead_id is a partial top-1 before
    the shuffle, so a lead exported many times costs one row per task.
    """
    new = export.select(*LEADS_COLUMNS, "position").withColumn("_source", F.lit(1))
    rows = new
    if current is not None:
        old = current.select(*LEADS_COLUMNS).withColumn("position", F.lit(None).cast(export.schema["position"].dataType)).withColumn("_source", F.lit(0))
        rows = old.unionByName(new)
    keyed = rows.where(F.col("lead_id").isNotNull())
    unkeyed = rows.where(F.col("lead_id").isNull())
    newest = first_per_group(keyed, ["lead_id"], [F.col("_source").desc(), F.col("position").desc()])
    return newest.select(*LEADS_COLUMNS).unionByName(unkeyed.select(*LEADS_COLUMNS).distinct())
