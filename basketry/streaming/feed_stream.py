"""Streaming the delta feed into the raw history, current orders and the weekly report.

Deliveries (file_name, received_at, content) arrive as a stream, in arrival order. Each
micro-batch is one load of a `LoadStore`: the deliveries taken, their records, rejected
records with their text, and optionally the rows added to the raw history and the
weeks recomputed in the product report. Readers see all of it at the commit, or nothing.

Exactly-once: a delivery is known by its name and content. A micro-batch replayed after
its commit finds all its deliveries taken; one that broke off before left nothing that
counts. So a stream continues rightly in a new application, even with a new checkpoint.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketry.plans import history as h
from basketry.plans import rollup
from basketry.plans.pipeline import DEFAULT_LOAD_INSTANT
from basketry.plans.raw_history import HISTORY, add_snapshot
from basketry.sources import feed
from basketry.sources.load_store import LoadStore
from basketry.sources.snapshot import with_audit_columns

TAKEN = "taken_deliveries"
RECORDS = "feed_records"
QUARANTINE = "rejected_records"


@dataclass
class FeedStreamSettings:
    """`keep_history` and `keep_weekly` start from `snapshot`, which they need."""

    keep_history: bool = False
    keep_weekly: bool = False
    snapshot: DataFrame | None = None
    snapshot_loaded_at: dt.datetime = DEFAULT_LOAD_INSTANT


class FeedProcessor:
    """The `foreachBatch` function and the tables it maintains."""

    def __init__(self, store: LoadStore, settings: FeedStreamSettings):
        self.store = store
        self.settings = settings

    def seed(self) -> None:
        """Add what the snapshot has new to the history, and start the weekly report from it if there is none."""
        keep = self.settings
        if not keep.keep_history and not keep.keep_weekly:
            return
        rows = with_audit_columns(keep.snapshot, keep.snapshot_loaded_at)
        if keep.keep_history:
            add_snapshot(self.store, rows)
        if keep.keep_weekly and self.store.table(rollup.REPORT) is None:
            load = self.store.begin()
            rollup.start_rollup(load, rows)
            load.commit()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        load = self.store.begin()
        taken = feed.taken_deliveries(feed.with_content_key(batch), self.store.table(TAKEN))
        # The CSV split is the only Python step; all later steps read its stored records.
        records = load.write(RECORDS, feed.delivery_records(taken))
        load.write(TAKEN, taken.select("file_name", "content_sha256", "received_at"))
        load.write(QUARANTINE, feed.quarantined_records(records))
        loaded = feed.loaded_records(records)
        if self.settings.keep_history:
            load.write(HISTORY, h.unseen_versions(loaded, self.store.table(HISTORY)))
        if self.settings.keep_weekly:
            rollup.merge_into_rollup(self.store, load, loaded)
        load.commit()


def loaded_rows(store: LoadStore) -> DataFrame:
    """Every record loaded so far."""
    return feed.loaded_records(store.table(RECORDS))


def current_orders(store: LoadStore) -> DataFrame:
    """The latest version of each order in the history as of the last commit."""
    return h.current_orders(store.table(HISTORY))


def start_feed_stream(
    deliveries: DataFrame,
    store: LoadStore,
    settings: FeedStreamSettings | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over a streaming DataFrame of deliveries; its checkpoint lies beside the store's tables."""
    processor = FeedProcessor(store, settings or FeedStreamSettings())
    processor.seed()
    writer = deliveries.writeStream.foreachBatch(processor).option("checkpointLocation", f"{store.location}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_deliveries_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Deliveries stored as parquet rows (file_name, received_at, content) in files under `folder`.

    New files are picked up oldest first; `files_per_trigger` bounds a micro-batch.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def read_landing_folder_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries straight from a landing folder of delivered files, one row per file.

    The file's name, its modification time as the arrival time and its bytes
    as text; every file is listed so the load history can report
    the ones that are not order files.
    """
    reader = spark.readStream.format("binaryFile")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder).select(*feed.file_columns())
