"""Build raw events for runs in bulk. ``runs`` is any DataFrame with ``op_id`` and ``op_type`` columns."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from coppice.events.lifecycle import COMPLETED, FAILED
from coppice.sources.location import to_strict_json


def build_event_record(
    event_id: int, op_type: str, op_id: str, event_type: str, phase: str, payload: dict
) -> dict:
    """Build one row of the raw event table. ``event_id`` is the event's timestamp in nanoseconds."""
    header = {
        "event_id": event_id,
        "op_id": op_id,
        "op_type": op_type,
        "ts_ms": event_id // 1_000_000,
    }
    return header | {
        "event_type": event_type,
        "phase": phase,
        "payload": to_strict_json(payload),
    }


def build_payload(**members: Column) -> Column:
    """Serialize ``members`` as a JSON object, omitting null values."""
    return to_json(
        struct(*(value.alias(name) for name, value in members.items())),
        {"ignoreNullFields": "true"},
    )


def build_events(
    runs: DataFrame,
    event_type: Column | str,
    phase: Column | str,
    payload: Column,
    event_id: Column | None = None,
) -> DataFrame:
    """Build one event per run in the raw event schema. ``event_id`` defaults to the current time in nanoseconds."""
    now_ns = time.time_ns()
    return runs.select(
        (lit(now_ns) if event_id is None else event_id).alias("event_id"),
        "op_id",
        "op_type",
        lit(now_ns // 1_000_000).alias("ts_ms"),
        lit(event_type).alias("event_type"),
        lit(phase).alias("phase"),
        payload.alias("payload"),
    )


def build_accepted_events(runs: DataFrame) -> DataFrame:
    return build_events(runs, "ACCEPTED", "ADMITTED", lit("{}"))


def build_failure_events(
    runs: DataFrame,
    phase: str,
    code: Column | str,
    message: Column | str,
    event_id: Column | None = None,
    **members: Column,
) -> DataFrame:
    """Build one FAILED event per run, adding ``members`` to its payload."""
    payload = build_payload(
        error_code=lit(code), sanitized_message=lit(message), **members
    )
    return build_events(runs, FAILED, phase, payload, event_id)


def build_scoring_terminal_events(runs: DataFrame, **members: Column) -> DataFrame:
    """Build a COMPLETED event with each run's row counts, or a FAILED event with EMPTY_INPUT if it had no input."""
    total_rows = col("total_rows")
    result_rows = col("result_rows")
    members = {
        "processed_rows": total_rows,
        "result_rows": result_rows,
        "total_rows": total_rows,
        **members,
    }
    completed_payload = build_payload(**members, percent=lit(100.0))
    completed_events = build_events(
        runs.filter(total_rows > 0), COMPLETED, "WRITE_RESULT", completed_payload
    )
    failed_events = build_failure_events(
        runs.filter(total_rows == 0),
        "READ_INPUT",
        "EMPTY_INPUT",
        "the query returns no rows",
        **members,
    )
    return completed_events.union(failed_events)
