"""Where jobs store results, and how a stored table is replaced safely.

Results go under the cluster's shared folder, the one named by the session
setting ``spark.checkpoint.dir``, so every executor and every rerun sees them.
Nothing is written to a machine-local folder.

A :class:`CommittedTable` never overwrites data in place. Each write goes to a
new version folder, and only after Spark has committed that write is a one-line
marker appended to the table's commit log. Readers take the newest version that
has a marker. A job stopped halfway leaves an unmarked folder that no reader
sees, and a rerun simply adds the next version, so the visible table is always
one complete write: never partial, never doubled.
"""

from __future__ import annotations

import datetime as _dt
import operator
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX = "touchline"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for stored results (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


_RUN_TIME = "%Y%m%dT%H%M%S%fZ"


def new_run_id(after: str | None = None) -> str:
    """A sortable id: UTC time to the microsecond, then a random suffix.

    The id sorts after the earlier id ``after``, also on a host whose clock is behind.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if after:
        now = max(now, _dt.datetime.strptime(after.split("-")[0], _RUN_TIME) + _dt.timedelta(microseconds=1))
    return f"{now.strftime(_RUN_TIME)}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's output."""
    return "/".join([shared_folder(spark), _PREFIX, *parts])


class CommittedTable:
    """A table replaced as a whole by versioned writes plus a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, version: str) -> str:
        return f"{self.root}/data/version={version}"

    def write(self, df: DataFrame, version: str | None = None) -> str:
        """Write df as a new version, then publish it; returns the version."""
        version = version or new_run_id(after=self.latest_version())
        df.write.mode("errorifexists").option("compression", "zstd").parquet(self.version_path(version))
        marker = self.spark.createDataFrame([(version,)], "value string")
        marker.coalesce(1).write.mode("append").text(self.commit_log)
        return version

    def committed_versions(self) -> DataFrame:
        """One row per published version (column ``version``)."""
        return self.spark.read.text(self.commit_log).select(F.col("value").alias("version")).distinct()

    def latest_version(self) -> str | None:
        try:
            row = self.committed_versions().agg(F.max("version").alias("v")).first()
        except Exception as err:  # no commit log yet
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise
        return row["v"] if row else None

    def read(self, version: str | None = None) -> DataFrame:
        """The newest published version, or the given one."""
        version = version or self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(version))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and return the stored copy.

    Uses reliable ``checkpoint()``; the data survives the loss of any executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def with_row_keys(df: DataFrame, column: str) -> DataFrame:
    """A stored copy of df in which ``column`` has a different bigint in every row.

    The keys are stored with the rows, so they stay the same however often the copy
    is read. Their upper bits (from bit 33) number the partitions of df.
    """
    path = f"{job_folder(df.sparkSession, 'rows', new_run_id())}/keyed"
    df.withColumn(column, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


class BatchTable(CommittedTable):
    """A table grown by one published version per streaming micro-batch.

    Versions are named by batch id, so they sort in batch order. A batch
    replayed after a failure publishes a second version with the same rows;
    readers keep only the newest version of each batch, so rows are never
    doubled. A snapshot version (see :meth:`compact_rows`) holds every row up to
    its batch and sorts after that batch's versions; reads start from the
    newest snapshot, so their cost stays bounded however long a stream runs.
    """

    def append_batch(self, df: DataFrame, batch_id: int) -> str:
        return self.write(df, f"{batch_id:020d}-{uuid.uuid4().hex[:8]}")

    def _live_versions(self, before: str | None = None) -> list[str]:
        """Versions to read: from the newest snapshot on, all sorting before ``before`` if given."""
        if self.latest_version() is None:
            return []
        versions = [r.version for r in self.committed_versions().collect()]
        if before is not None:
            versions = [v for v in versions if v < before]
        snapshots = [v for v in versions if "-snapshot-" in v]
        if snapshots:
            newest = max(snapshots)
            versions = [v for v in versions if v >= newest]
        return versions

    def _read_versions(self, versions: list[str], schema: T.StructType) -> DataFrame:
        with_version = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        return (
            self.spark.read.schema(with_version)
            .option("basePath", f"{self.root}/data")
            .parquet(*[self.version_path(v) for v in versions])
        )

    def read_all(self, schema: T.StructType) -> DataFrame:
        """Every row of every batch, once (empty before the first batch)."""
        newest_per_batch: dict[str, str] = {}
        for v in self._live_versions():
            key = v if "-snapshot-" in v else v[:20]
            newest_per_batch[key] = max(v, newest_per_batch.get(key, v))
        if not newest_per_batch:
            return self.spark.createDataFrame([], schema)
        return self._read_versions(sorted(newest_per_batch.values()), schema).select(*schema.fieldNames())

    def compact_rows(self, schema: T.StructType, batch_id: int, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str:
        """Publish every row so far as one snapshot taken at ``batch_id``; ``combine`` may make fewer rows of them."""
        return self.write(combine(self.read_all(schema)), f"{batch_id:020d}-snapshot-{uuid.uuid4().hex[:8]}")


class ChangelogTable(BatchTable):
    """A keyed table kept current from the changed rows of each micro-batch.

    The current table takes, per key, the row of the newest published version.
    :meth:`compact` publishes the current table as a snapshot version, from
    which later reads start.
    """

    def append_change(self, df: DataFrame, order: str) -> str:
        """Publish changed rows under a sortable ``order`` key (a batch id or run id)."""
        return self.write(df, f"{order}-{uuid.uuid4().hex[:8]}")

    def current(
        self,
        keys: list[str],
        schema: T.StructType,
        before: str | None = None,
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Newest row per key from the newest snapshot onwards (empty before any write).

        With ``before``, only versions sorting before it count: the table as it
        stood before that batch, which a replayed batch needs to redo its work.
        With ``only`` (a frame holding the key columns), just those keys are
        returned, NULL matching NULL. Their rows are picked out before the
        newest-row ranking, so a micro-batch that touches a few keys shuffles
        and ranks only their rows, not the whole table; Spark does not move
        such a filter below the ranking on its own. With ``where``, only rows
        meeting it take part in the ranking.
        """
        from touchline.operators.joins import first_per_group

        live = self._live_versions(before)
        if not live:
            return self.spark.createDataFrame([], schema)
        rows = self._read_versions(live, schema)
        if where is not None:
            rows = rows.where(where)
        if only is not None:
            wanted = only.select(*[F.col(k).alias(f"_only_{k}") for k in keys]).distinct()
            match = [rows[k].eqNullSafe(wanted[f"_only_{k}"]) for k in keys]
            rows = rows.join(wanted, reduce(operator.and_, match), "left_semi")
        newest = first_per_group(rows, keys, [F.col("version").desc()])
        return newest.select(*schema.fieldNames())

    def snapshot_split(self) -> tuple[str | None, list[str]]:
        """The newest snapshot version (None before the first) and the live versions after it."""
        live = self._live_versions()
        snapshots = [v for v in live if "-snapshot-" in v]
        if not snapshots:
            return None, live
        newest = max(snapshots)
        return newest, [v for v in live if v != newest]

    def rows_of(self, versions: list[str], schema: T.StructType) -> DataFrame:
        """Every row of the given versions, each version once as written."""
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self._read_versions(versions, schema).select(*schema.fieldNames())

    def changes(self, schema: T.StructType) -> DataFrame:
        """Every row of every version from the newest snapshot on, each version once as written."""
        return self.rows_of(self._live_versions(), schema)

    def compact(self, keys: list[str], schema: T.StructType, order: str, where: Column | None = None) -> str:
        """Publish the current table (rows meeting ``where``, if given) as a snapshot taken at ``order``."""
        return self.write(self.current(keys, schema, where=where), f"{order}-snapshot-{uuid.uuid4().hex[:8]}")
