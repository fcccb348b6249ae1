"""Consume the request queue: admit each run once and quarantine entries with an invalid envelope."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from coppice.events.lifecycle import RUN_KEY
from coppice.operators.skew import salted_join
from coppice.protocol.admission import (
    get_first_entries,
    build_rejection_events,
    validate_envelopes,
)
from coppice.session import checkpoint
from coppice.sources import schemas
from coppice.sources.location import Location
from coppice.sources.sinks import AppendTable, UpsertTable
from coppice.streaming.runner import for_each_batch, deduplicate_across_batches

_VALIDATED_ENTRY_SCHEMA = (
    "entry_id bigint, op_type string, op_id string, code string, field string"
)


class IntakeTables:
    """The tables maintained by the queue consumer, stored under one folder.

    ``admitted`` holds each run's valid entry with the lowest ID, unmodified, no matter how late it arrives.
    ``quarantine`` records the error code and field of each rejected entry, and ``events`` has a FAILED event for it.
    """

    def __init__(self, folder: Location):
        self._state = folder / "state"
        self._seen = AppendTable(self._state / "seen", _VALIDATED_ENTRY_SCHEMA)
        self.admitted = UpsertTable(
            folder / "admitted", schemas.TASK_REQUESTS_SCHEMA, RUN_KEY
        )
        self.quarantine = AppendTable(folder / "quarantine", _VALIDATED_ENTRY_SCHEMA)
        self.events = AppendTable(folder / "events", schemas.RUN_EVENTS_SCHEMA)

    def consume(self, entries_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer that populates the tables. Redelivered entries are ignored."""
        return for_each_batch(entries_df, self._state, self._step)

    def _step(self, entries_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(
            validate_envelopes(
                deduplicate_across_batches(
                    entries_df, self._seen, batch_id, ["entry_id"]
                )
            )
        )
        self._seen.append(validated_df, batch_id)

        rejected_df = validated_df.filter(col("code").isNotNull())
        self.quarantine.append(rejected_df, batch_id)
        self.events.append(build_rejection_events(rejected_df), batch_id)

        valid_df = validated_df.filter(col("code").isNull())
        existing_df = self.admitted.read(
            batch_id, within=valid_df.select(*RUN_KEY).distinct()
        )
        self.admitted.upsert(
            get_first_entries(valid_df.select(*existing_df.columns).union(existing_df)),
            batch_id,
        )

    def outcomes(self) -> DataFrame:
        """Return each processed entry's outcome (ADMITTED, DUPLICATE or error code) and its run's admitted entry ID."""
        admitted_df = self.admitted.read().select(
            *RUN_KEY, col("entry_id").alias("winner")
        )
        return salted_join(
            self._seen.read(), admitted_df, RUN_KEY, "left", spread_by="entry_id"
        ).selectExpr(
            "entry_id",
            *RUN_KEY,
            "coalesce(code, IF(entry_id = winner, 'ADMITTED', 'DUPLICATE')) AS outcome",
            "IF(code IS NULL, winner, NULL) AS admitted_entry_id",
        )
