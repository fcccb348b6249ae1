"""State management for streams whose results depend on processing each run's events in ``event_id`` order.

Events may arrive arbitrarily late, and a late terminal event invalidates the events after it, so no watermark can
bound this state. A single run's state may also be too large for one state store key. State is stored in two tables
instead: a journal of deduplicated typed events, and one *carried* event per run that aggregates its live events so
far. In-order events are processed incrementally from the carried event. Only runs that receive an out-of-order event
are replayed, using an index to read just the journal batches that contain their events.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coppice.events.lifecycle import (
    EVENT_KEY,
    HEADER_COLUMNS,
    aggregate_run_events,
    filter_live_events,
)
from coppice.operators.skew import salted_join
from coppice.session import checkpoint
from coppice.sources.location import Location
from coppice.sources.sinks import AppendTable, UpsertTable
from coppice.streaming.runner import deduplicate_across_batches

IS_CARRIED = "is_carried"


@dataclass(frozen=True)
class BatchChanges:
    """Changes to the runs affected by a micro-batch.

    ``live`` holds their live events, starting with a carried event unless the run is new or in ``replayed``. Any
    results previously derived from a replayed run must be replaced.
    """

    live: DataFrame
    replayed: DataFrame | None


class RunHistory:
    """Per-run event history. Reads see the state before the current batch, so batch retries are idempotent."""

    def __init__(
        self,
        state: Location,
        events: DataFrame,
        latest_columns: Sequence[str] = (),
        sum_columns: Sequence[str] = (),
    ):
        self._newest = latest_columns
        self._summed = sum_columns
        self._journal = AppendTable(state / "journal", events.schema)
        self._index = UpsertTable(
            state / "index",
            "op_id string, journal_batch bigint",
            ["op_id", "journal_batch"],
        )
        self._carried = UpsertTable(
            state / "carried",
            events.select(*HEADER_COLUMNS, *latest_columns, *sum_columns).schema,
            ["op_id"],
        )

    def receive(
        self, events: DataFrame, batch_id: int, also_replay: DataFrame | None = None
    ) -> BatchChanges:
        """Record a micro-batch. ``also_replay`` lists additional runs, by ``op_id``, to replay from the start."""
        batch_df = self._journal.append(
            deduplicate_across_batches(events, self._journal, batch_id, EVENT_KEY),
            batch_id,
        )
        min_event_ids_df = batch_df.groupBy("op_id").agg(
            F.min("event_id").alias("arrived_id")
        )
        self._index.upsert(
            min_event_ids_df.withColumn("journal_batch", lit(batch_id)), batch_id
        )
        if not batch_id:
            return BatchChanges(
                filter_live_events(batch_df.withColumn(IS_CARRIED, lit(False))), None
            )

        carried_df = checkpoint(
            self._carried.read(batch_id, within=min_event_ids_df.select("op_id")).join(
                min_event_ids_df, "op_id"
            )
        )
        replay_ids_df = carried_df.filter(col("arrived_id") < col("event_id")).select(
            "op_id"
        )
        replay_ids_df = checkpoint(
            replay_ids_df
            if also_replay is None
            else replay_ids_df.union(also_replay).distinct()
        )
        if needs_replay := not replay_ids_df.isEmpty():
            batch_df = batch_df.unionByName(self._recorded(replay_ids_df, batch_id))
        resumed_df = (
            carried_df.join(replay_ids_df, "op_id", "left_anti")
            .drop("arrived_id")
            .withColumn(IS_CARRIED, lit(True))
        )
        combined_df = batch_df.withColumn(IS_CARRIED, lit(False)).unionByName(
            resumed_df, allowMissingColumns=True
        )
        return BatchChanges(
            filter_live_events(checkpoint(combined_df)),
            replay_ids_df if needs_replay else None,
        )

    def _recorded(self, run_ids_df: DataFrame, before_batch_id: int) -> DataFrame:
        index_rows = (
            self._index.read(before_batch_id, within=run_ids_df)
            .select("journal_batch")
            .distinct()
            .collect()
        )
        events = self._journal.read(sorted(batch_id for (batch_id,) in index_rows))
        return salted_join(
            events, run_ids_df, ["op_id"], "left_semi", spread_by="event_id"
        )

    def carry(self, live_events_df: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate the affected runs' live events, store the result for later batches, and return it."""
        aggregated_df = checkpoint(
            aggregate_run_events(live_events_df, self._newest, self._summed)
        )
        self._carried.upsert(aggregated_df, batch_id)
        return aggregated_df
