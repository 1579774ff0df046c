"""Reading the input tables with their declared schemas.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files). Before reading, every file's own schema is checked against the declared
one, so a renamed, missing, extra or retyped column fails the job instead of
silently turning into NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline.sources import schemas


FOOTERS_AT_ONCE = 16


class SchemaMismatchError(ValueError):
    """The stored columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatchError unless names, order and types agree."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatchError(
            f"{what}: stored columns {[(n, t.simpleString()) for n, t in got]} "
            f"differ from declared {[(n, t.simpleString()) for n, t in want]}"
        )


def read_parquet_table(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema after validating the schema of each file.

    Only file footers are read for that, several at a time.
    """
    table = spark.read.schema(declared).parquet(path)
    check = lambda file: check_schema(spark.read.parquet(file).schema, declared, file)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for _ in pool.map(check, table.inputFiles()):
            pass
    return table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, name), schemas.INPUT_SCHEMAS[name])


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sessions")


def read_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leads")


def read_vk_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vk_ads")


def read_ya_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ya_ads")


@dataclass(frozen=True)
class Inputs:
    """The four input tables of one data folder."""

    sessions: DataFrame
    leads: DataFrame
    vk_ads: DataFrame
    ya_ads: DataFrame

    @property
    def ad_feeds(self) -> list[DataFrame]:
        return [self.vk_ads, self.ya_ads]


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        sessions=read_sessions(spark, data_dir),
        leads=read_leads(spark, data_dir),
        vk_ads=read_vk_ads(spark, data_dir),
        ya_ads=read_ya_ads(spark, data_dir),
    )
