"""Audit runs against their run records, events and driver logs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

from coppice.events.lifecycle import COMPLETED, FAILED, endings, is_event_type
from coppice.functions.columns import any_of, true_flag_names, holds, total
from coppice.functions.json_values import Json, with_parsed_json

# Log markers for each stage of the run lifecycle. The first three confirm startup.
LOG_MARKERS = {
    "module_lines": "module ready:",
    "input_lines": "input decoded:",
    "cluster_lines": "cluster joined:",
    "abort_lines": "run aborted:",
    "notice_lines": "failure notice sent:",
    "finish_lines": "run finished:",
}
_INPUT_BYTES_PATTERN = r"(?<![A-Za-z0-9_])input_bytes=([0-9]{1,18})(?![A-Za-z0-9_])"

# Canary values that test deployments embed in their secrets to detect leaks.
SECRET_PREFIX = "canary-"
SECRET_MARKERS = ("canary-db-pass", "canary-store-key", "canary-queue-token")


def _with_terminal_checks(runs: DataFrame, events: DataFrame) -> DataFrame:
    expected_status = when(is_event_type(COMPLETED), "SUCCEEDED").when(
        is_event_type(FAILED), "FAILED"
    )
    joined = runs.join(endings(events).drop("op_type"), "op_id", "left").fillna(
        0, ["terminal_count"]
    )
    return joined.withColumns(
        {
            "count_mismatch": col("terminal_count") != 1,
            "status_mismatch": expected_status.isNotNull()
            & ~expected_status.eqNullSafe(col("job_status")),
        }
    )


def check_terminal_events(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's terminal event type and duration.

    Flags runs that do not have exactly one terminal event or whose job status contradicts it.
    """
    elapsed_ms = col("ts_ms") - col("received_ms")
    return _with_terminal_checks(runs, events.drop("payload", "phase")).select(
        "op_id",
        "terminal_count",
        col("event_type").alias("end_type"),
        (when(elapsed_ms < 0, 0).otherwise(elapsed_ms) / 1000).alias(
            "duration_seconds"
        ),
        "count_mismatch",
        "status_mismatch",
    )


def extract_log_evidence(runs: DataFrame) -> DataFrame:
    """Extract marker line numbers and input sizes from each run's log, and flag missing startup markers."""
    log = coalesce("driver_log", lit(""))

    def find_line_numbers(marker: str) -> Column:
        return array_compact(
            transform(
                "lines", lambda line, index: when(line.contains(marker), index + 1)
            )
        )

    parsed_logs = runs.withColumn("lines", split(log, "\n")).select(
        "op_id",
        "job_status",
        *(
            find_line_numbers(marker).alias(name)
            for name, marker in LOG_MARKERS.items()
        ),
        regexp_extract_all(log, lit(_INPUT_BYTES_PATTERN))
        .cast("array<bigint>")
        .alias("input_bytes"),
    )
    is_missing_startup_marker = any_of(
        array_size(name) == 0 for name in list(LOG_MARKERS)[:3]
    )
    has_started = holds(col("job_status") != "PENDING")
    return parsed_logs.withColumn(
        "evidence_missing", has_started & is_missing_startup_marker
    ).drop("job_status")


def find_secret_leaks(
    runs: DataFrame, events: DataFrame, markers: Sequence[str] = SECRET_MARKERS
) -> DataFrame:
    """For each run and leaked marker (numbered from 1), report whether it is in the log and in how many events."""

    def explode_marker_matches(text_col: str) -> Column:
        marker_numbers = (
            when(col(text_col).contains(marker), number)
            for number, marker in enumerate(markers, start=1)
        )
        return explode(array_compact(array(*marker_numbers))).alias("marker_no")

    matches = events.select(
        "op_id", "event_id", explode_marker_matches("payload")
    ).union(runs.select("op_id", lit(None), explode_marker_matches("driver_log")))
    return matches.groupBy("op_id", "marker_no").agg(
        bool_or(col("event_id").isNull()).alias("in_log"),
        count_distinct("event_id").alias("event_hits"),
    )


def assess_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's acceptance failure ``reasons`` and, for completed runs that pass, the reported row counts."""
    flagged_runs = runs.withColumn(
        "log_leaks", col("driver_log").contains(SECRET_PREFIX)
    ).drop("driver_log")
    event_leaks = events.filter(col("payload").contains(SECRET_PREFIX)).select(
        "op_id", lit(True).alias("events_leak")
    )
    reasons = {
        "terminal_count": col("count_mismatch"),
        "unplanned_end": col("planned_end") != col("event_type"),
        "job_status": col("status_mismatch"),
        "secret_in_log": col("log_leaks"),
        "secret_in_events": col("events_leak"),
    }
    assessed_runs = _with_terminal_checks(flagged_runs, events).join(
        event_leaks.distinct(), "op_id", "left"
    )
    assessed_runs = assessed_runs.withColumn("reasons", true_flag_names(reasons))
    count_fields = {
        "trained_rows": "sample_rows.total",
        "processed_rows": "processed_rows",
        "written_rows": "result_rows",
    }
    passed = array_size("reasons") == 0
    return with_parsed_json(assessed_runs, "payload").select(
        *("op_id", "tenant_id", "op_type", "job_status", "reasons"),
        passed.alias("passed"),
        *(
            when(passed & is_event_type(COMPLETED), Json()[field].integer).alias(name)
            for name, field in count_fields.items()
        ),
    )


def aggregate_acceptance_totals(
    assessed_runs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate run counts, pass counts and reported row counts by ``group_cols``."""
    return assessed_runs.groupBy(*group_cols).agg(
        count("*").alias("run_count"),
        count_if("passed").alias("passed_runs"),
        count_if(col("job_status").isNull()).alias("unsubmitted_runs"),
        *(
            total(name).alias(name)
            for name in ("trained_rows", "processed_rows", "written_rows")
        ),
        bool_and("passed").alias("passed"),
    )


def summarize_acceptance(assessed_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return overall totals and run counts by job status and by phase as ``section``, ``name``, ``count`` rows."""
    totals = aggregate_acceptance_totals(assessed_runs).drop("passed")
    sections = {
        "totals": totals.unpivot([], totals.columns, "name", "count"),
        "job_status": assessed_runs.groupBy("job_status").count(),
        "phase": events.filter(col("phase") != "")
        .select("phase", "op_id")
        .distinct()
        .groupBy("phase")
        .count(),
    }
    section_dfs = (
        df.toDF("name", "count").select(lit(name).alias("section"), "*")
        for name, df in sections.items()
    )
    return reduce(DataFrame.union, section_dfs).hint("rebalance")
