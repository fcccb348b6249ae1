"""Idempotent jobs that recover runs after a service interruption."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from coppice.events.control import plan_recovery_actions
from coppice.events.lifecycle import (
    CANCELLED,
    FAILED,
    PROGRESS_FIELDS,
    aggregate_run_events,
    filter_live_events,
    progress_fields,
    progress_payload_fields,
    parse_events,
)
from coppice.events.writing import (
    build_events,
    build_payload,
    build_scoring_terminal_events,
)
from coppice.functions.columns import translate
from coppice.models.model import Model
from coppice.models.results import due_rows, result_rows
from coppice.models.runs import (
    INPUT_KEY,
    local_runs,
    model_inputs,
    with_input_counts,
    with_row_counts,
)
from coppice.operators.skew import salted_join
from coppice.plans.service import Service
from coppice.session import checkpoint
from coppice.sources.sinks import AppendTable

# Maps job status to the internal error code for a run whose job finished without a terminal event.
_CODE_BY_STATUS = {
    "FAILED": "JOB_FAILED",
    "STOPPED": "JOB_STOPPED",
    "SUCCEEDED": "TERMINAL_EVENT_MISSING",
}


def follow_ups(service: Service) -> AppendTable:
    """Return the table of runs to submit or monitor, with one batch per recovery keyed by its latest event time."""
    return AppendTable(
        service.workspace / "follow_ups", "op_id string, op_type string, action string"
    )


def _build_terminal_events(actions_df: DataFrame) -> DataFrame:
    """Build a terminal event for each run to cancel, time out or fail.

    Each event is ordered after the run's last event and carries its latest progress.
    """
    action = col("action")
    status_error_code = translate(col("job_status"), _CODE_BY_STATUS)
    error_code = when(action == "TIMEOUT", "EXECUTION_TIMEOUT").when(
        action == "FAIL", status_error_code
    )
    return build_events(
        actions_df,
        when(action == "CANCEL", CANCELLED).otherwise(FAILED),
        col("phase"),
        build_payload(error_code=error_code, **progress_payload_fields()),
        event_id=greatest(col("event_id") + 1, lit(time.time_ns())),
    )


def recover_runs(
    service: Service, runs_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Choose a recovery action for each run without a terminal event, as of the latest timestamp in ``events_df``.

    Runs to cancel, time out or fail get a terminal event; the rest are appended to the follow-up table.
    """
    now_ms = events_df.agg(F.max("ts_ms")).first()[0]
    run_summaries_df = aggregate_run_events(
        filter_live_events(parse_events(events_df, progress_fields), headers=events_df),
        PROGRESS_FIELDS,
    )
    actions_df = checkpoint(plan_recovery_actions(runs_df, run_summaries_df, now_ms))
    needs_follow_up = col("action").isin("SUBMIT", "WATCH")
    service.end_runs(
        _build_terminal_events(service.unended(actions_df.filter(~needs_follow_up)))
    )
    follow_ups(service).append(actions_df.filter(needs_follow_up), now_ms or 0)
    return actions_df


def resume_scoring_runs(
    service: Service,
    runs_df: DataFrame,
    source_df: DataFrame,
    result_table: AppendTable,
) -> DataFrame:
    """Finish all pending and interrupted local runs in one pass and return the rows appended to ``result_table``.

    Entities a run has already written are skipped before scoring. Results are appended before the terminal events
    are written, so a crash between the two steps loses no data.
    """
    is_active = col("job_status").isin("PENDING", "RUNNING") & col("cancel_ms").isNull()
    pending_df = local_runs(
        runs_df.filter(is_active).drop("driver_log"), service.registry.versions
    )
    pending_df = checkpoint(service.unended(pending_df))
    run_ids_df = pending_df.selectExpr("op_id AS execution_id")
    result_keys_df = result_table.read().select("execution_id", "entity_id")
    existing_df = checkpoint(
        salted_join(
            result_keys_df,
            run_ids_df,
            ["execution_id"],
            "left_semi",
            spread_by="entity_id",
        )
    )
    scored_keys_df = existing_df.distinct()

    def score_remaining(models: Sequence[Model]) -> DataFrame:
        inputs_df = model_inputs(pending_df, source_df, models)
        unscored_df = salted_join(
            inputs_df,
            scored_keys_df,
            scored_keys_df.columns,
            "left_anti",
            spread_by="row_id",
        )
        return result_rows(
            due_rows(unscored_df, models), models, col("entity_id"), explained=True
        )

    appended_df = result_table.append(
        service.registry.in_passes(pending_df, score_remaining), uuid.uuid4().hex
    )
    run_counts_df = with_input_counts(
        pending_df.select("op_id", "op_type", *INPUT_KEY), source_df
    )
    written_df = existing_df.union(appended_df.select(*existing_df.columns))
    run_counts_df = with_row_counts(
        run_counts_df.withColumnRenamed("input_rows", "total_rows"),
        written_df,
        "result_rows",
    )
    service.end_runs(build_scoring_terminal_events(run_counts_df))
    return appended_df
