"""Shared streaming utilities: checkpointing, deduplication and running a stream over all available data."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from coppice.session import checkpoint
from coppice.sources.location import Location
from coppice.sources.sinks import AppendTable, UpsertTable

IDLE_INTERVAL = "30 seconds"

TableReader = Callable[[], DataFrame]
BatchHandler = Callable[[DataFrame, int], None]


def for_each_batch(
    stream_df: DataFrame, state: Location, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that checkpoints under ``state``. After a failure, ``handler`` receives the same batch again."""
    return stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", (state / "progress").path
    )


def for_each_trigger(
    stream_df: DataFrame, state: Location, handler: BatchHandler
) -> DataStreamWriter:
    """Like ``for_each_batch``, but call ``handler`` on every trigger and available-now run, even without new rows.

    Use this for handlers that also read a table. Spark skips triggers without new data, so a second source adds one
    heartbeat row per trigger, which is filtered out before ``handler`` is called.
    """
    heartbeats = stream_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    merged = stream_df.unionByName(
        heartbeats.selectExpr("value AS _pulse"), allowMissingColumns=True
    )
    writer = for_each_batch(
        merged,
        state,
        lambda df, batch_id: handler(
            df.filter("_pulse IS NULL").drop("_pulse"), batch_id
        ),
    )
    return writer.trigger(processingTime=IDLE_INTERVAL)


@dataclass(frozen=True)
class HighWaterMark:
    """The running maximum of a value as of each batch, persisted in one small file per batch."""

    folder: Location

    def after(self, batch_id: int) -> int | None:
        return (self.folder / f"{batch_id}.json").read_json() if batch_id >= 0 else None

    def record(self, batch_id: int, value: int | None) -> int | None:
        candidates = (
            candidate
            for candidate in (self.after(batch_id - 1), value)
            if candidate is not None
        )
        (self.folder / f"{batch_id}.json").create_json(max(candidates, default=None))
        return self.after(batch_id)

    def batches_reaching(self, value: int, end_batch_id: int) -> range:
        """Return the batch IDs before ``end_batch_id`` whose high-water mark is at least ``value``."""

        def has_reached(batch_id: int) -> bool:
            return (mark := self.after(batch_id)) is not None and mark >= value

        return range(
            bisect_left(range(end_batch_id), True, key=has_reached), end_batch_id
        )


def deduplicate_across_batches(
    batch_df: DataFrame, table: AppendTable, batch_id: int, key: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of a micro-batch whose key is not in any earlier batch of ``table``, however old.

    Unlike streaming ``dropDuplicates``, this removes duplicates before the shuffle and keeps no unbounded state on the
    executors. The first key column is an integer that should increase over time: batches whose high-water mark is
    below the minimum incoming value are neither listed nor read.
    """
    if not batch_id:
        return batch_df.distinct()
    high_water_mark = HighWaterMark(table.location / "_high_water")
    distinct_df = checkpoint(batch_df.distinct())
    high_water_mark.record(
        batch_id - 1, table.read([batch_id - 1]).agg(F.max(key[0])).first()[0]
    )
    if (min_key := distinct_df.agg(F.min(key[0])).first()[0]) is None:
        return distinct_df
    recent_df = table.read(high_water_mark.batches_reaching(min_key, batch_id)).filter(
        col(key[0]) >= min_key
    )
    return distinct_df.join(recent_df, list(key), "left_anti")


class TableChangeTracker:
    """Maintains a snapshot of an externally updated table to detect which keys changed in each batch."""

    def __init__(self, folder: Location, read: TableReader, key: Sequence[str]):
        self._read = read
        self._sums = folder / "checksums"
        self.copy = UpsertTable(folder / "copy", read().schema, key)

    def changed_keys(self, batch_id: int) -> DataFrame:
        """Refresh the snapshot and return the changed keys. Skip the row comparison if the checksum is unchanged."""
        source_df = self._read()
        checksum = (
            (self._sums / f"{batch_id - 1}.json").read_json() if batch_id else None
        )
        if batch_id and checksum == self._checksum(source_df):
            self.copy.upsert(source_df.limit(0), batch_id)
        else:
            self.copy.mirror(source_df, batch_id)
        changed_df = self.copy.keys_changed_by(batch_id)
        # Checksum the snapshot rather than the source table, which may have changed again by now.
        if not changed_df.isEmpty():
            checksum = self._checksum(self.copy.read(batch_id + 1))
        (self._sums / f"{batch_id}.json").create_json(checksum)
        return changed_df

    @staticmethod
    def _checksum(df: DataFrame) -> str:
        return str(
            df.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28,0)"))).first()[
                0
            ]
        )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class StreamingTable:
    """A table and the unstarted stream writer that updates it."""

    table: AppendTable | UpsertTable
    writer: DataStreamWriter

    def caught_up(self) -> DataFrame:
        """Process all available data and return the updated table."""
        run_available_now(self.writer)
        return self.table.read()
