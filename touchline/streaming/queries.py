"""Stateful streaming queries and the sinks that keep their results current.

Each ``run_*`` function starts a query over a stream, processes everything
available (``availableNow`` by default), and returns the stored result as a
batch DataFrame. The checkpoint folder holds the stream's progress and state:
rerunning with the same folder resumes where the last run stopped, and input
taken before is never counted again.

Exact distinct counts keep one state entry per (day, id) pair and never drop
late rows; the pairs are a streaming aggregation, combined map-side every
batch. On large streams use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import config
from touchline.functions import expressions as X
from touchline.operators.sessions import merge_slots, sessions_from, visit_slots
from touchline.sources.storage import BatchTable, ChangelogTable


def _run(writer, available_now: bool, processing_time: str | None) -> None:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def append_to_table(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> DataFrame:
    """Append a stream's rows to a Parquet table exactly once across restarts.

    The file sink commits each micro-batch in its own log next to the data;
    readers of the table see only committed batches, so a batch replayed
    after a stop is never written twice.
    """
    writer = stream.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append"), available_now, processing_time)
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path)


# Micro-batches between compactions of a changelog table.
COMPACT_EVERY = 16


def upsert_changes(
    changes: DataFrame,
    table: ChangelogTable,
    keys: list[str],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Keep a keyed table current from a streaming aggregate in update mode.

    Every ``compact_every`` batches the table is compacted, so reading it never
    scans more than that many batches of changes.
    """
    schema = T.StructType(list(changes.schema.fields))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(keys, schema, f"{batch_id:020d}")

    writer = changes.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    _run(writer, available_now, processing_time)
    return table.current(keys, schema)


def first_seen_pairs(stream: DataFrame, day_column: str, id_column: str, day_name: str) -> DataFrame:
    """Streaming state of one row per (day, id), with the batch time it was first seen.

    A streaming aggregation combines each batch map-side before its shuffle,
    so an id holding a large share of a batch sends one row per task. (A
    streaming ``dropDuplicates`` has no such partial step.) ``batch_time`` is
    the time of the batch that last touched the pair, so a pair is new in a
    batch exactly when its first-seen time equals it.
    """
    stamped = stream.select(
        X.day_text(day_column).alias(day_name), F.col(id_column).alias("_id"), F.current_timestamp().alias("_seen")
    )
    return stamped.groupBy(day_name, "_id").agg(F.min("_seen").alias("first_seen"), F.max("_seen").alias("batch_time"))


def run_distinct_per_day(
    stream: DataFrame,
    day_column: str,
    id_column: str,
    count_name: str,
    day_name: str,
    table: ChangelogTable,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Keep exact counts of distinct non-NULL ids per day, as ``(day_name, count_name)`` rows.

    Each micro-batch adds its newly seen (day, id) pairs to the counts the
    table held before that batch, so replaying a batch writes the same counts
    again instead of adding twice. A day seen only with NULL ids counts 0.
    """
    schema = T.StructType([T.StructField(day_name, T.StringType()), T.StructField(count_name, T.LongType())])

    def publish(batch: DataFrame, batch_id: int) -> None:
        added = (
            batch.where(F.col("first_seen") == F.col("batch_time"))
            .groupBy(day_name)
            .agg(F.count("_id").alias("_added"))
        )
        before = table.current([day_name], schema, before=f"{batch_id:020d}").withColumnRenamed(day_name, "_day")
        counts = added.join(before, F.col(day_name).eqNullSafe(F.col("_day")), "left").select(
            day_name, (F.coalesce(F.col(count_name), F.lit(0)) + F.col("_added")).cast("bigint").alias(count_name)
        )
        table.append_batch(counts, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact([day_name], schema, f"{batch_id:020d}")

    pairs = first_seen_pairs(stream, day_column, id_column, day_name)
    writer = pairs.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    _run(writer, available_now, processing_time)
    return table.current([day_name], schema)


def approx_distinct_per_day(
    stream: DataFrame, day_column: str, id_column: str, count_name: str, day_name: str, rsd: float = 0.01
) -> DataFrame:
    """Running HyperLogLog++ estimate of distinct ids per day; fixed state per day."""
    return stream.groupBy(X.day_text(day_column).alias(day_name)).agg(
        F.approx_count_distinct(id_column, rsd).alias(count_name)
    )


def last_visit_state(stream: DataFrame, mediums: Iterable[str] = config.PAID_MEDIUMS) -> DataFrame:
    """Each visitor's last visit in ``mediums``, maintained as streaming state.

    The ranking rule (latest time, an unknown time counting as latest, then the
    smallest source, medium and campaign) is encoded as one struct whose
    minimum is the winning visit, so the state per visitor is a single row
    and partial aggregation happens before every shuffle.
    """
    rank = F.struct(
        F.col("visit_date").isNotNull().alias("known_time"),
        (-X.epoch_seconds("visit_date")).alias("newest_first"),
        F.col("source").isNull().alias("no_source"),
        F.col("source").alias("s"),
        F.col("medium").isNull().alias("no_medium"),
        F.col("medium").alias("m"),
        F.col("campaign").isNull().alias("no_campaign"),
        F.col("campaign").alias("c"),
    )
    visits = stream.where(X.in_set("medium", mediums))
    best = visits.groupBy("visitor_id").agg(
        F.min(F.struct(rank.alias("rank"), F.struct("visit_date", "source", "medium", "campaign").alias("row"))).alias("best")
    )
    return best.select("visitor_id", "best.row.visit_date", "best.row.source", "best.row.medium", "best.row.campaign")


def run_visit_sessions(
    stream: DataFrame,
    table: BatchTable,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Sessions of visits that arrive in any order; a late visit may join two sessions.

    Each micro-batch stores only its own slots (see :mod:`touchline.operators.sessions`), so
    a batch costs no more the longer the stream runs, and no visit comes too late.
    Slots are merged when the table is compacted and when it is read.
    """
    schema = visit_slots(stream.sparkSession.createDataFrame([], stream.schema)).schema

    def store(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(visit_slots(batch), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact_rows(schema, batch_id, merge_slots)

    _run(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), available_now, processing_time)
    # A visitor has few slots, so one shuffle by visitor serves both the merging and the sessions.
    return sessions_from(merge_slots(table.read_all(schema).repartition("visitor_id")))
