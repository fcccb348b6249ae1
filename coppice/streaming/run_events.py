"""Streaming tables derived from the raw event stream.

Their content depends only on which events have arrived, not on arrival order, duplicates, micro-batch boundaries or
restarts. Every function takes the event stream, an output folder for its table and a folder for its state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from coppice.events import control, progress, public_log
from coppice.events.lifecycle import (
    EVENT_KEY,
    PROGRESS_FIELDS,
    ending,
    progress_fields,
    get_run_status,
    parse_events,
)
from coppice.functions.columns import holds
from coppice.operators.skew import salted_join
from coppice.session import checkpoint
from coppice.sources.location import Location
from coppice.sources.sinks import AppendTable, UpsertTable
from coppice.streaming.history import IS_CARRIED, RunHistory
from coppice.streaming.runner import (
    StreamingTable,
    HighWaterMark,
    TableReader,
    TableChangeTracker,
    for_each_batch,
    for_each_trigger,
    deduplicate_across_batches,
)

PUBLIC_LOG_SCHEMA = "event_id bigint, op_id string, seq_no bigint, ts_ms bigint, public_type string, envelope string"
RUN_STATUS_SCHEMA = (
    "op_id string, state string, last_event_id bigint, phase string, processed_rows bigint, result_rows bigint, "
    "total_rows bigint, current_round bigint, total_rounds bigint, row_percent double, round_percent double"
)
ROUND_METRICS_SCHEMA = "op_id string, round_no bigint, metric_name string, train_value double, eval_value double"
PROGRESS_REPORTS_SCHEMA = "op_id string, event_id bigint, processed_rows bigint, total_rows bigint, row_percent double"
CANCELLATIONS_SCHEMA = (
    "op_id string, outcome string, stop_event_id bigint, phase string"
)
TIMEOUTS_SCHEMA = "op_id string, due_ms bigint, ended_ms bigint, error_code string"


def follow_reported_fields(
    events: DataFrame, folder: Location, state: Location
) -> StreamingTable:
    """Append reporting events with typed fields, dropping duplicates no matter how late they arrive."""
    parsed_df = public_log.extract_reported_fields(events)
    table = AppendTable(folder, parsed_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            deduplicate_across_batches(batch_df, table, batch_id, EVENT_KEY), batch_id
        )

    return StreamingTable(table, for_each_batch(parsed_df, state, process_batch))


def follow_public_log(
    events: DataFrame, folder: Location, state: Location
) -> StreamingTable:
    """Maintain each run's public events and their envelopes, numbered from 1 and stopping at its terminal event."""
    table = UpsertTable(folder, PUBLIC_LOG_SCHEMA, EVENT_KEY)
    parsed_df = public_log.prepare_publishable_events(events)
    history = RunHistory(
        state, parsed_df, public_log.FORWARD_FILL_COLUMNS, [public_log.SEQUENCE_COLUMN]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = history.receive(batch_df, batch_id)
        published_df = public_log.assign_sequence_numbers(changes.live).filter(
            ~col(IS_CARRIED)
        )
        table.upsert(
            published_df.withColumn("envelope", public_log.envelope()),
            batch_id,
            changes.replayed,
        )
        history.carry(changes.live, batch_id)

    return StreamingTable(table, for_each_batch(parsed_df, state, process_batch))


def follow_run_status(
    events: DataFrame, folder: Location, state: Location
) -> StreamingTable:
    """Maintain one row per run with its state and the latest known value of each progress field."""
    table = UpsertTable(folder, RUN_STATUS_SCHEMA, ["op_id"])
    parsed_df = parse_events(events, progress_fields)
    history = RunHistory(state, parsed_df, PROGRESS_FIELDS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            get_run_status(
                history.carry(history.receive(batch_df, batch_id).live, batch_id)
            ),
            batch_id,
        )

    return StreamingTable(table, for_each_batch(parsed_df, state, process_batch))


def follow_round_metrics(
    events: DataFrame, folder: Location, state: Location
) -> StreamingTable:
    """Maintain the latest training and validation values per run, boosting round and metric."""
    table = UpsertTable(
        folder, ROUND_METRICS_SCHEMA, ["op_id", "round_no", "metric_name"]
    )
    parsed_df = parse_events(events, progress.metric_fields)
    history = RunHistory(state, parsed_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = history.receive(batch_df, batch_id)
        table.upsert(
            progress.get_latest_round_metrics(changes.live), batch_id, changes.replayed
        )
        history.carry(changes.live, batch_id)

    return StreamingTable(table, for_each_batch(parsed_df, state, process_batch))


def follow_progress(
    events: DataFrame,
    folder: Location,
    state: Location,
    interval: int = progress.REPORT_INTERVAL_ROWS,
) -> StreamingTable:
    """Emit a progress report whenever a run's workers have processed ``interval`` rows since its previous report."""
    table = UpsertTable(folder, PROGRESS_REPORTS_SCHEMA, EVENT_KEY)
    parsed_df = parse_events(events, progress.counter_fields)
    history = RunHistory(
        state, parsed_df, ["total_rows", "reported_rows"], ["batch_rows"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = history.receive(batch_df, batch_id)
        reports = checkpoint(progress.build_progress_reports(changes.live, interval))
        table.upsert(reports, batch_id, changes.replayed)
        joined = changes.live.join(
            reports.select("op_id", "event_id", "processed_rows"),
            ["op_id", "event_id"],
            "left",
        )
        history.carry(
            joined.withColumn(
                "reported_rows", coalesce("processed_rows", "reported_rows")
            ),
            batch_id,
        )

    return StreamingTable(table, for_each_batch(parsed_df, state, process_batch))


def follow_cancellations(
    events: DataFrame, read_runs: TableReader, folder: Location, state: Location
) -> StreamingTable:
    """Track where cancel markers take effect. Runs are reloaded on every trigger; a changed marker replays its run."""
    table = UpsertTable(folder, CANCELLATIONS_SCHEMA, ["op_id"])
    null_event_id = lit(None).cast("bigint")
    parsed_df = parse_events(events).withColumn("stop_event_id", null_event_id)
    history = RunHistory(state, parsed_df, ["stop_event_id"])
    tracker = TableChangeTracker(
        state / "markers",
        lambda: read_runs().select("op_id", "cancel_ms").dropna(),
        ["op_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys = tracker.changed_keys(batch_id)
        markers = tracker.copy.read(batch_id + 1)
        replay_keys = changed_keys.join(markers, "op_id", "left_semi")
        changes = history.receive(batch_df, batch_id, also_replay=replay_keys)
        joined = salted_join(
            changes.live, markers, ["op_id"], "inner", spread_by="event_id"
        )
        compacted = history.carry(
            control.stop_at_cancel_marker(checkpoint(joined)), batch_id
        )
        affected_keys = replay_keys.union(compacted.select("op_id")).distinct()
        table.upsert(
            control.get_cancel_outcomes(affected_keys, compacted),
            batch_id,
            replacing=changed_keys,
        )

    return StreamingTable(table, for_each_trigger(parsed_df, state, process_batch))


def follow_timeouts(
    events: DataFrame, read_runs: TableReader, folder: Location, state: Location
) -> StreamingTable:
    """Track runs that missed their deadline in event time.

    A terminal event timestamped within the deadline clears the timeout, no matter how late it arrives. Runs are
    reloaded on every trigger. Each batch evaluates only the runs that changed, received a terminal event, or have a
    deadline that the event-time high-water mark has just passed.
    """

    def read_deadlines() -> DataFrame:
        return (
            read_runs()
            .select("op_id", "op_type", control.due_ms().alias("due_ms"))
            .dropna(subset=["due_ms"])
        )

    table = UpsertTable(folder, TIMEOUTS_SCHEMA, ["op_id"])
    deadlines = TableChangeTracker(state / "deadlines", read_deadlines, ["op_id"])
    terminal_events = UpsertTable(
        state / "endings", "op_id string, event_id bigint, ended_ms bigint", ["op_id"]
    )
    clock = HighWaterMark(state / "clock")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_run = checkpoint(
            batch_df.groupBy("op_id").agg(
                ending("ts_ms").alias("end"), F.max("ts_ms").alias("last")
            )
        )
        previous_ms = clock.after(batch_id - 1)
        now_ms = clock.record(batch_id, per_run.agg(F.max("last")).first()[0])
        ended = per_run.filter("end IS NOT NULL").selectExpr(
            "op_id", "end.event_id", "end.ts_ms AS ended_ms"
        )
        candidates = ended.union(
            terminal_events.read(batch_id, within=ended.select("op_id"))
        )
        first_event = F.min(struct("event_id", "ended_ms")).alias("first")
        terminal_events.upsert(
            candidates.groupBy("op_id").agg(first_event).select("op_id", "first.*"),
            batch_id,
        )

        changed_keys = deadlines.changed_keys(batch_id)
        due = col("due_ms")
        newly_due = deadlines.copy.read(batch_id + 1).filter(
            (due <= lit(now_ms)) & ~holds(due <= lit(previous_ms))
        )
        affected = checkpoint(
            changed_keys.union(ended.select("op_id"))
            .union(newly_due.select("op_id"))
            .distinct()
        )
        runs, end_times = (
            source.read(batch_id + 1, within=affected)
            for source in (deadlines.copy, terminal_events)
        )
        table.upsert(
            control.find_timed_out_runs(runs, end_times, now_ms),
            batch_id,
            replacing=affected,
        )

    headers = events.select(*EVENT_KEY, "ts_ms", "event_type")
    return StreamingTable(table, for_each_trigger(headers, state, process_batch))
