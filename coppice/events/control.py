"""Apply deadlines and cancel markers, and plan the recovery of unfinished runs after a restart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, try_add, when

from coppice.events.lifecycle import (
    CANCELLED,
    TERMINAL_TYPES,
    is_event_type,
    filter_live_events,
)
from coppice.events.public_log import lookup_by_op_type
from coppice.functions.columns import holds

FINISHED_STATUSES = ("FAILED", "STOPPED", "SUCCEEDED")


def due_ms() -> Column:
    """Return the earlier of a run's admission deadline and its request timeout, or null if neither is set."""
    limit_ms = col("limit_seconds").cast("bigint") * 1000
    return least("deadline_ms", try_add("received_ms", limit_ms))


def find_timed_out_runs(
    runs: DataFrame, end_times: DataFrame, now_ms: int | None
) -> DataFrame:
    """Return runs that ended at or after their ``due_ms``, or are still open once ``now_ms`` reaches it."""
    return (
        runs.join(end_times.select("op_id", "ended_ms"), "op_id", "left")
        .filter(coalesce("ended_ms", lit(now_ms)) >= col("due_ms"))
        .select(
            "op_id",
            "due_ms",
            "ended_ms",
            lookup_by_op_type(lambda vocab: vocab.timeout_code).alias("error_code"),
        )
    )


def stop_at_cancel_marker(live_events: DataFrame) -> DataFrame:
    """End each run at its first live event at or after its ``cancel_ms``.

    That event is rewritten as CANCELLED, with a null phase and its own id in ``stop_event_id``. Events that have not
    been processed yet have a null ``stop_event_id``.
    """
    should_cancel = col("stop_event_id").isNull() & (col("ts_ms") >= col("cancel_ms"))
    overrides = {
        "event_type": lit(CANCELLED),
        "phase": lit(None),
        "stop_event_id": col("event_id"),
    }
    return filter_live_events(
        live_events.withColumns(
            {
                name: when(should_cancel, value).otherwise(col(name))
                for name, value in overrides.items()
            }
        )
    )


def get_cancel_outcomes(markers: DataFrame, run_summaries: DataFrame) -> DataFrame:
    """Classify each cancel marker: CANCELLED if it stopped the run, TOO_LATE if the run had ended, else WAITING."""
    outcome = when(col("stop_event_id").isNotNull(), CANCELLED).when(
        is_event_type(*TERMINAL_TYPES), "TOO_LATE"
    )
    joined = markers.select("op_id").join(run_summaries, "op_id", "left")
    return joined.select(
        "op_id", outcome.otherwise("WAITING").alias("outcome"), "stop_event_id", "phase"
    )


def plan_recovery_actions(
    runs: DataFrame, run_summaries: DataFrame, now_ms: int | None
) -> DataFrame:
    """Return unfinished runs with their latest progress and an ``action``: CANCEL, TIMEOUT, FAIL, SUBMIT or WATCH."""
    now, status = lit(now_ms), col("job_status")
    action = (
        when(col("cancel_ms") <= now, "CANCEL")
        .when(due_ms() <= now, "TIMEOUT")
        .when(status.isin(*FINISHED_STATUSES), "FAIL")
        .when(status.isNull(), "SUBMIT")
        .otherwise("WATCH")
    )
    run_actions = runs.select("op_id", "op_type", "job_status", action.alias("action"))
    return run_actions.join(run_summaries.drop("op_type"), "op_id", "left").filter(
        ~holds(is_event_type(*TERMINAL_TYPES))
    )
