"""CSV report sink.

Reports are written as UTF-8 CSV with a header line in the report's column
order, NULL as an empty field, an empty string as ``""``, spaces kept, and zone-less
timestamps to the millisecond. Reading a report back with its schema gives the
same rows, including Cyrillic text and very long or multi-line values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# What the reader substitutes for a quoted empty field before turning it back
# into an empty string; an unquoted empty field is NULL.
_EMPTY_MARK = "\u0000touchline-empty\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as CSV. ``single_file`` is for small top-k reports only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report back with its schema; the header must match the schema."""
    raw = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
