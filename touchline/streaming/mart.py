"""The daily campaign summary kept current while visits, leads and spend arrive.

State kept under one folder:

* each visitor's last paid visit, as streaming aggregation state whose changed
  rows are published per micro-batch (a later visit replaces the earlier one);
* the leads and each spend feed, appended once per micro-batch;
* each visitor's attribution (last paid visit and chosen lead) as a log of
  signed rows: after a batch, the visitors it touches are re-attributed, and
  one version holds their earlier rows with sign -1 and their new rows with
  sign +1;
* the published summary, a committed table replaced as a whole.

The summary is the signed sum of the log per click day and UTM key, joined to
the spend. The sums combine map-side, so publishing shuffles one row per key
and task, never one per visitor. A visitor whose last paid visit moves leaves
its earlier summary row, and a late lead or spend row is credited as soon as
it arrives. A replayed batch reads the rows its first attempt added as the
earlier ones, so it writes -new and +new, which cancel: nothing is doubled,
and a first attempt that never published its version is simply redone.
Compaction publishes, every few batches, one +1 row per visitor as a snapshot
from which later reads start, and stores that snapshot's signed sums per key,
so a publish reads those sums plus the changes made since the snapshot.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import config
from touchline.operators.mart import attach_spend, merge_totals, signed_totals, summary_from_totals
from touchline.operators.spend import spend_by_key
from touchline.operators.touch import SESSION_COLUMNS, attribute_touches
from touchline.sources import schemas
from touchline.sources.storage import BatchTable, ChangelogTable, CommittedTable, new_run_id
from touchline.streaming.queries import COMPACT_EVERY, last_visit_state

TOUCH_SCHEMA = schemas.SESSIONS
ATTRIBUTION_COLUMNS = (
    "visitor_id string, visit_date string, utm_source string, utm_medium string, utm_campaign string, "
    "lead_id string, created_at string, amount bigint, closing_reason string, status_id bigint"
)
ATTRIBUTION_SCHEMA = f"{ATTRIBUTION_COLUMNS}, sign int"


def _added():
    """Rows that add an attribution (sign +1), as opposed to taking one back."""
    return F.col("sign") > 0


class StreamingCampaignMart:
    """State and publishing of the streaming campaign summary under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: tuple[str, ...] = ("vk_ads", "ya_ads"),
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.touches = ChangelogTable(spark, f"{self.root}/last_paid_touch")
        self.attribution = ChangelogTable(spark, f"{self.root}/attribution")
        self.leads = BatchTable(spark, f"{self.root}/leads")
        self.feeds = {name: BatchTable(spark, f"{self.root}/spend/{name}") for name in feeds}
        self.totals = CommittedTable(spark, f"{self.root}/attribution_totals")
        self.summary = CommittedTable(spark, f"{self.root}/campaign_mart")
        self.compact_every = compact_every
        self._lock = threading.Lock()
        self.queries: list = []

    @property
    def _attribution_schema(self):
        return self.spark.createDataFrame([], ATTRIBUTION_SCHEMA).schema

    def current_attribution(self, only: DataFrame | None = None) -> DataFrame:
        """Each visitor's newest added attribution row (of the visitors in ``only``, if given)."""
        return self.attribution.current(["visitor_id"], self._attribution_schema, only=only, where=_added())

    def current_summary(self) -> DataFrame:
        """The summary from the attribution log and the spend stored so far.

        When the newest attribution snapshot has its signed totals stored, only
        the changes after it are read; otherwise (no snapshot yet, or a run
        stopped between writing a snapshot and its totals) the whole live log is.
        """
        schema = self._attribution_schema
        snapshot, later = self.attribution.snapshot_split()
        if snapshot is not None and self.totals.latest_version() == snapshot:
            totals = merge_totals(self.totals.read(snapshot), signed_totals(self.attribution.rows_of(later, schema)))
        else:
            totals = signed_totals(self.attribution.changes(schema))
        feeds = [table.read_all(schemas.AD_SPEND) for table in self.feeds.values()]
        return attach_spend(summary_from_totals(totals), spend_by_key(feeds))

    def compact_attribution(self) -> str:
        """Snapshot one +1 row per visitor, then store that snapshot's signed totals."""
        order = new_run_id(after=self.attribution.latest_version())
        snapshot = self.attribution.compact(["visitor_id"], self._attribution_schema, order, where=_added())
        self.totals.write(signed_totals(self.attribution.read(snapshot)), snapshot)
        return snapshot

    def publish(self) -> str:
        return self.summary.write(self.current_summary())

    def reattribute(self, visitors: DataFrame) -> None:
        """Recompute the attribution of the given visitor ids (NULL included) and publish it."""
        ids = visitors.select("visitor_id").distinct()
        touch = self.touches.current(["visitor_id"], TOUCH_SCHEMA, only=ids).select(*SESSION_COLUMNS)
        leads = self.leads.read_all(schemas.LEADS).join(ids, "visitor_id", "left_semi")
        earlier = self.current_attribution(only=ids).withColumn("sign", F.lit(-1))
        added = attribute_touches(touch, leads).withColumn("sign", F.lit(1))
        order = new_run_id(after=self.attribution.latest_version())
        self.attribution.append_change(earlier.unionByName(added), order)
        if self.compact_every and len(self.attribution.snapshot_split()[1]) >= self.compact_every:
            self.compact_attribution()

    def _append(self, table: BatchTable, schema, batch: DataFrame, batch_id: int) -> None:
        table.append_batch(batch, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            table.compact_rows(schema, batch_id)

    def _on_leads(self, batch: DataFrame, batch_id: int) -> None:
        with self._lock:
            self._append(self.leads, schemas.LEADS, batch, batch_id)
            self.reattribute(batch)
            self.publish()

    def _on_spend(self, table: BatchTable):
        def handle(batch: DataFrame, batch_id: int) -> None:
            with self._lock:
                self._append(table, schemas.AD_SPEND, batch, batch_id)
                self.publish()

        return handle

    def _on_touches(self, batch: DataFrame, batch_id: int) -> None:
        with self._lock:
            self.touches.append_batch(batch, batch_id)
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                self.touches.compact(["visitor_id"], TOUCH_SCHEMA, f"{batch_id:020d}")
            self.reattribute(batch)
            self.publish()

    def run(
        self,
        sessions: DataFrame,
        leads: DataFrame,
        feeds: Mapping[str, DataFrame],
        available_now: bool = True,
        processing_time: str = "1 minute",
    ) -> DataFrame:
        """Start the streams (checkpoints under root) and return the published summary.

        With ``available_now`` the streams process what has arrived, one after
        another, and stop; otherwise they run concurrently on a timer, their
        batches applied one at a time, and stay in ``self.queries`` for the
        caller to await or stop.
        """
        plans = [
            (leads.writeStream.foreachBatch(self._on_leads), "leads"),
            *[
                (stream.writeStream.foreachBatch(self._on_spend(self.feeds[name])), f"spend_{name}")
                for name, stream in feeds.items()
            ],
            (
                last_visit_state(sessions, config.PAID_MEDIUMS)
                .writeStream.outputMode("update")
                .foreachBatch(self._on_touches),
                "sessions",
            ),
        ]
        for writer, name in plans:
            writer = writer.option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
            query = writer.start()
            self.queries.append(query)
            if available_now:
                query.awaitTermination()
                if query.exception() is not None:
                    raise query.exception()
        if self.summary.latest_version() is None:
            self.publish()
        return self.summary.read()
