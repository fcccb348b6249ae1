"""Batch views and streaming tables over the raw run events.

Each streaming job processes all available events and returns its output table. Rerunning it with the same
``output_dir`` resumes from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.events import outcomes
from coppice.events.lifecycle import count_stages, filter_live_events, parse_events
from coppice.events.public_log import with_public_phases
from coppice.plans.recovery import recover_runs
from coppice.queries.tables import build_local_service
from coppice.session import resolve_output_folder
from coppice.sources import schemas
from coppice.sources.catalog import read_table, stream_table
from coppice.streaming import run_events
from coppice.streaming.runner import StreamingTable


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def _run_event_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    build_table: Callable[..., StreamingTable],
) -> DataFrame:
    root = resolve_output_folder(spark, output_dir)
    events = stream_table(spark, data_dir, "run_events", schemas.RUN_EVENTS_SCHEMA)
    return build_table(events, folder=root / "table", state=root / "state").caught_up()


def event_publish_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each run's public event log, with at most one terminal event and no late admission events."""
    return _run_event_stream(
        spark, data_dir, output_dir, run_events.follow_public_log
    ).drop("envelope")


def event_fields_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate LOG, METRICS, STARTED and PROGRESS events and extract typed fields with protocol defaults."""
    return _run_event_stream(
        spark, data_dir, output_dir, run_events.follow_reported_fields
    )


def run_snapshot_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's state and the latest non-null value of every progress field."""
    return _run_event_stream(spark, data_dir, output_dir, run_events.follow_run_status)


def round_metrics_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the train and validation metrics per training run and boosting round."""
    return _run_event_stream(
        spark, data_dir, output_dir, run_events.follow_round_metrics
    )


def progress_rollup_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a progress report whenever a run's workers have processed at least 5,000 rows since the last report."""
    return _run_event_stream(spark, data_dir, output_dir, run_events.follow_progress)


def run_deadline_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect runs that did not finish before their deadline, including runs that emit no events."""
    read_runs = partial(read_table, spark, data_dir, "runs")
    return _run_event_stream(
        spark,
        data_dir,
        output_dir,
        partial(run_events.follow_timeouts, read_runs=read_runs),
    )


def run_cancel_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the event and phase at which each cancellation request takes effect."""
    read_runs = partial(read_table, spark, data_dir, "runs")
    return _run_event_stream(
        spark,
        data_dir,
        output_dir,
        partial(run_events.follow_cancellations, read_runs=read_runs),
    )


def event_public_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each live event to its public phase, forward-filling missing phases within each run."""
    live_events = filter_live_events(
        parse_events(_events(spark, data_dir)).drop("ts_ms")
    )
    return with_public_phases(live_events).select("event_id", "op_id", "public_phase")


def event_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protocol error code for each failed run."""
    return outcomes.get_public_failure_codes(_events(spark, data_dir))


def classify_training_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure category and phase of each failed training run."""
    return outcomes.training_failure_classes(_events(spark, data_dir))


def training_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the split count check, finite metrics and primary metric of each completed training run."""
    return outcomes.build_completed_training_reports(_events(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by run, phase and type to show which phases each run went through."""
    return count_stages(_events(spark, data_dir))


def recover_runs_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover unfinished runs after a restart.

    Return each run's recovery action (cancel, time out, fail, submit or watch) and its latest progress.
    """
    service = build_local_service(spark, data_dir, output_dir)
    actions = recover_runs(
        service, read_table(spark, data_dir, "runs"), _events(spark, data_dir)
    )
    return actions.select("op_id", "action", "phase", "processed_rows", "current_round")
