"""Filter each run's events and aggregate them into its current state.

A run's *ending* is its first terminal event by ``event_id``. Its *live events* are those up to and including the
ending, excluding any ACCEPTED that isn't the run's first event. Events can be heavily skewed towards one run, so both
are computed with aggregations and a salted join rather than a window partitioned by run.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from coppice.functions.columns import last_non_null
from coppice.functions.json_values import Json, with_parsed_json
from coppice.operators.skew import salted_join

TRAINING, SCORING = "training", "batch_inference"
TERMINAL_TYPES = COMPLETED, FAILED, CANCELLED = ("COMPLETED", "FAILED", "CANCELLED")
RUN_KEY = ("op_type", "op_id")
EVENT_KEY = ("event_id", "op_id")
HEADER_COLUMNS = (*EVENT_KEY, "op_type", "ts_ms", "event_type", "phase")

_COUNTER_FIELDS = (
    "processed_rows",
    "result_rows",
    "total_rows",
    "current_round",
    "total_rounds",
)
_PERCENT_FIELDS = {"row_percent": "percent", "round_percent": "progress_percent"}
PROGRESS_FIELDS = (*_COUNTER_FIELDS, *_PERCENT_FIELDS)

PayloadFields = Callable[[Json], Mapping[str, Column]]


def is_training() -> Column:
    return col("op_type") == TRAINING


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def progress_fields(payload: Json) -> dict[str, Column]:
    """Extract the progress fields from a payload. Missing or incorrectly typed fields are null."""
    counters = {name: payload[name].integer for name in _COUNTER_FIELDS}
    return counters | {
        name: payload[field].number for name, field in _PERCENT_FIELDS.items()
    }


def progress_payload_fields() -> dict[str, Column]:
    """Return the progress columns keyed by their payload field names."""
    return {_PERCENT_FIELDS.get(name, name): col(name) for name in PROGRESS_FIELDS}


def parse_events(
    events: DataFrame, extract_fields: PayloadFields | None = None
) -> DataFrame:
    """Replace the JSON payload with the typed columns from ``extract_fields`` and convert empty phases to null."""
    if extract_fields:
        columns = (
            column.alias(name) for name, column in extract_fields(Json()).items()
        )
        events = with_parsed_json(events, "payload").select(*HEADER_COLUMNS, *columns)
    return events.drop("payload").withColumn("phase", nullif("phase", lit("")))


def ending(*columns: str) -> Column:
    """Aggregate to a struct of the first terminal event's ``event_id`` and ``columns``, or null if there is none."""
    return F.min(when(is_event_type(*TERMINAL_TYPES), struct("event_id", *columns)))


def endings(events: DataFrame, group_keys: Sequence[str] = ("op_id",)) -> DataFrame:
    """Return each run's first terminal event with ``terminal_count``, the run's number of distinct terminal events."""
    value_columns = [name for name in events.columns if name not in group_keys]
    return (
        events.filter(is_event_type(*TERMINAL_TYPES))
        .groupBy(*group_keys)
        .agg(
            min_by(struct(*value_columns), "event_id").alias("first"),
            count_distinct("event_id").alias("count"),
        )
        .select(*group_keys, "first.*", col("count").alias("terminal_count"))
    )


def filter_live_events(
    events: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Filter to live events without removing duplicates.

    ``headers`` can provide the same events in a form that is cheaper to scan, such as the unparsed table.
    """
    bounds = (events if headers is None else headers).groupBy("op_id")
    first_terminal_id = F.min(when(is_event_type(*TERMINAL_TYPES), col("event_id")))
    bounds = bounds.agg(
        F.min("event_id").alias("_first"),
        coalesce(first_terminal_id, F.max("event_id")).alias("_last"),
    )
    with_bounds = salted_join(
        events, bounds, ["op_id"], "inner", spread_by="event_id", keys_from=headers
    )
    is_late_admission = is_event_type("ACCEPTED") & (col("event_id") != col("_first"))
    return with_bounds.filter(
        (col("event_id") <= col("_last")) & ~is_late_admission
    ).select(*events.columns)


def aggregate_run_events(
    live_events: DataFrame,
    latest_columns: Iterable[str] = (),
    sum_columns: Iterable[str] = (),
) -> DataFrame:
    """Aggregate live events into one summary event per run.

    The summary is the latest event, with the last non-null values of ``phase`` and ``latest_columns`` and the totals
    of ``sum_columns``. Aggregating it incrementally with later events gives the same result as a full recompute.
    """
    order = col("event_id")
    return live_events.groupBy("op_id").agg(
        F.max(order).alias("event_id"),
        *(
            max_by(name, order).alias(name)
            for name in ("op_type", "ts_ms", "event_type")
        ),
        *(
            last_non_null(col(name), order).alias(name)
            for name in ("phase", *latest_columns)
        ),
        *(F.sum(name).alias(name) for name in sum_columns),
    )


def get_run_status(run_summaries: DataFrame) -> DataFrame:
    """Return each run's state (its terminal event type or OPEN), phase and latest progress."""
    state = when(is_event_type(*TERMINAL_TYPES), col("event_type")).otherwise("OPEN")
    last_event_id = col("event_id").alias("last_event_id")
    return run_summaries.select(
        "op_id", state.alias("state"), last_event_id, "phase", *PROGRESS_FIELDS
    )


def count_stages(events: DataFrame) -> DataFrame:
    """Count distinct events by run, raw phase and raw event type, with their first and last timestamps."""
    return events.groupBy(
        "op_id", coalesce("phase", lit("")).alias("phase"), "event_type"
    ).agg(
        count_distinct("event_id").alias("event_count"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
