"""Write streams to a warehouse exactly once, and replay stored tables as ordered streams."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.increments import iter_batches_after
from tillhouse.sources.storage import Location, short_lived_copies
from tillhouse.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class Sink:
    """An idempotent ``foreachBatch`` sink that writes to a warehouse.

    ``apply`` receives each micro-batch and the warehouse as of the previous batch's commit. If
    ``aggregate`` is set, Spark manages its state and ``apply`` receives the complete result each time.
    """

    name: str
    apply: Callable[[DataFrame, Warehouse, Release], None]
    aggregate: Callable[[DataFrame], DataFrame] | None = None

    def apply_once(
        self, batch_df: DataFrame, batch_id: int, warehouse: Warehouse
    ) -> None:
        """Commit a batch's writes atomically with its ID, skipping them if Spark replays the batch."""
        last_committed_id = warehouse.mark(self.name, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"{self.name} is at batch {last_committed_id}, but its checkpoint is at {batch_id}"
            )
        if batch_id > last_committed_id:
            with short_lived_copies(), warehouse.release() as release:
                self.apply(batch_df, warehouse, release)
                release.mark(self.name, batch_id)
        elif self.aggregate:
            # Spark only commits a batch's state once its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()

    def writer(self, stream_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        """Build a stream writer for this sink. The caller sets the trigger and calls ``start()``."""
        return (
            (self.aggregate(stream_df) if self.aggregate else stream_df)
            .writeStream.outputMode("complete" if self.aggregate else "append")
            .option("checkpointLocation", (_home(self, warehouse) / "checkpoint").url)
            .foreachBatch(partial(self.apply_once, warehouse=warehouse))
        )

    def drain(self, stream_df: DataFrame, warehouse: Warehouse) -> None:
        """Process all currently available data, then stop."""
        self.writer(stream_df, warehouse).trigger(
            availableNow=True
        ).start().awaitTermination()


def _home(sink: Sink, warehouse: Warehouse) -> Location:
    return Location(warehouse.spark, f"{warehouse.root}/_streams/{sink.name}")


def has_inbox(sink: Sink, warehouse: Warehouse) -> bool:
    """Return whether ``deliver_in_order`` has fed this sink, which ties its checkpoint to the inbox source."""
    return (_home(sink, warehouse) / "inbox").exists()


def deliver_in_order(
    sink: Sink,
    source_df: DataFrame,
    id_column: str,
    warehouse: Warehouse,
    min_batches: int,
    max_batch_rows: int,
) -> None:
    """Stream the unprocessed rows of an append-only table to the sink in ``id_column`` order.

    Spark's file source cannot sort rows or split a file across batches, so rows are staged in an
    inbox in at least ``min_batches`` batches of up to roughly ``max_batch_rows`` rows. Each batch is
    a directory named after its last ID. It is written in parallel, moved into the inbox as a unit,
    and deleted once processed.
    """
    stream_dir = _home(sink, warehouse)
    last_id_key = f"{sink.name}_last_id"
    inbox = stream_dir / "inbox"

    def process_inbox(last_id: int | None) -> None:
        def process_batch(batch_df: DataFrame, _: Warehouse, release: Release) -> None:
            sink.apply(batch_df, warehouse, release)
            release.mark(last_id_key, last_id)

        reader = source_df.sparkSession.readStream.schema(source_df.schema).option(
            "recursiveFileLookup", "true"
        )
        replace(sink, apply=process_batch).drain(reader.parquet(inbox.url), warehouse)

    def stage_and_process(last_id: int | None, batch_df: DataFrame) -> None:
        temp_name = f"batch-{uuid.uuid4().hex}"
        batch_dir = (inbox / (temp_name if last_id is None else str(last_id))).claim()
        batch_df.write.parquet((stream_dir / temp_name).url)
        if not (stream_dir / temp_name).rename(batch_dir):
            raise OSError(f"could not deliver {batch_dir.url}")
        process_inbox(last_id)
        batch_dir.remove_if_own()

    last_id = warehouse.mark(last_id_key)
    if leftover_batches := inbox.names():
        candidate_ids = [
            last_id,
            *[int(name) for name in leftover_batches if not name.startswith("batch-")],
        ]
        last_id = max(
            (
                candidate_id
                for candidate_id in candidate_ids
                if candidate_id is not None
            ),
            default=None,
        )
        process_inbox(last_id)
        for name in leftover_batches:
            (inbox / name).remove_if_own()
    for batch in iter_batches_after(
        source_df, id_column, last_id, min_batches, max_batch_rows
    ):
        stage_and_process(*batch)
    if warehouse.mark(sink.name) is None:
        # Process one empty batch so that the sink still publishes its tables.
        stage_and_process(None, source_df.limit(0))
