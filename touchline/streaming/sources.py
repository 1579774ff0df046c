"""Streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``file_pattern``.

    The declared schema is always given; a stream never infers one. Each file
    is read once: the stream's checkpoint records which files it has taken.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
