"""Convert live events to the public event log: JSON envelopes with public event types, phases and error codes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    lower,
    parse_json,
    struct,
    substring,
    to_json,
    when,
)

from coppice.events.lifecycle import (
    CANCELLED,
    COMPLETED,
    FAILED,
    PROGRESS_FIELDS,
    TERMINAL_TYPES,
    is_training,
    is_event_type,
    progress_fields,
    parse_events,
)
from coppice.events.vocabulary import (
    GENERIC_FAILURE_CODES,
    SCORING_VOCABULARY,
    TRAINING_VOCABULARY,
    UNKNOWN_CODE,
    Vocabulary,
)
from coppice.functions.columns import translate
from coppice.functions.json_values import Json
from coppice.operators.ordered import (
    SLICE_COLUMN,
    CumulativeAggregate,
    assign_range_slices,
    with_cumulative_aggregates,
)

PROTOCOL_VERSION = "2.0"
MAX_MESSAGE_LENGTH = 4096
_RESULT_FIELDS = ("result_summary", "training_result", "artifact_manifest")


def lookup_by_op_type(selector: Callable[[Vocabulary], Column | str]) -> Column:
    """Apply ``selector`` to the vocabulary for each row's ``op_type``."""
    return when(is_training(), selector(TRAINING_VOCABULARY)).otherwise(
        selector(SCORING_VOCABULARY)
    )


def public_type() -> Column:
    mapped_type = lookup_by_op_type(
        lambda vocab: translate(col("event_type"), vocab.event_types)
    )
    return coalesce(
        when(is_event_type(*TERMINAL_TYPES), col("event_type")), mapped_type, lit("LOG")
    )


def event_public_phase() -> Column:
    """Return the public phase set by an event, or null if it leaves the run's phase unchanged."""
    phase = col("phase")
    ignore_phase = is_event_type("BATCH") | (
        is_event_type(FAILED, CANCELLED) & phase.isin(FAILED, CANCELLED, "EXECUTING")
    )
    return (
        when(
            is_event_type(COMPLETED), lookup_by_op_type(lambda vocab: vocab.last_phase)
        )
        .when(
            is_training() & is_event_type("ACCEPTED"), TRAINING_VOCABULARY.first_phase
        )
        .when(ignore_phase, None)
        .otherwise(
            coalesce(
                lookup_by_op_type(lambda vocab: translate(phase, vocab.phases)), phase
            )
        )
    )


def phase_or_default(phase: Column | str) -> Column:
    return coalesce(phase, lookup_by_op_type(lambda vocab: vocab.first_phase))


def public_error_code(code: Column, public_phase: Column) -> Column:
    """Map an internal error code to the protocol's public error code."""

    def map_code(vocab: Vocabulary) -> Column:
        code_by_phase = coalesce(
            translate(public_phase, vocab.code_by_phase), lit(vocab.other_failure)
        )
        return when(code.isin(*GENERIC_FAILURE_CODES), code_by_phase).otherwise(
            translate(code, vocab.codes)
        )

    return coalesce(lookup_by_op_type(map_code), lit(UNKNOWN_CODE))


def accumulate_by_run(
    events: DataFrame, aggregates: dict[str, CumulativeAggregate]
) -> DataFrame:
    """Deduplicate events and compute cumulative ``aggregates`` per run, ordered by ``event_id``."""
    return with_cumulative_aggregates(
        assign_range_slices(events.distinct(), ["op_id", "event_id"]),
        ["op_id"],
        ["event_id"],
        aggregates,
    )


def with_public_phases(live_events: DataFrame) -> DataFrame:
    """Return the distinct non-BATCH live events with ``public_phase`` forward-filled within each run."""
    forward_filled = accumulate_by_run(
        live_events.filter(~is_event_type("BATCH")),
        {"public_phase": CumulativeAggregate("last", event_public_phase())},
    )
    return forward_filled.withColumn(
        "public_phase", phase_or_default("public_phase")
    ).drop(SLICE_COLUMN)


def _log_fields(payload: Json) -> dict[str, Column]:
    message = coalesce(
        when(is_event_type(FAILED), payload["sanitized_message"].string),
        payload["message"].string,
    )
    return {
        "level": coalesce(lower(payload["level"].string), lit("info")),
        "message": coalesce(substring(message, 1, MAX_MESSAGE_LENGTH), lit("")),
    }


def extract_reported_fields(events: DataFrame) -> DataFrame:
    """Extract the fields of LOG, METRICS, STARTED and PROGRESS events into columns, applying protocol defaults."""
    event_types_by_field = {
        "level": ["LOG"],
        "message": ["LOG"],
        "current_round": ["METRICS"],
        "total_rounds": ["METRICS"],
        "processed_rows": ["PROGRESS"],
        "result_rows": ["PROGRESS"],
        "total_rows": ["STARTED", "PROGRESS"],
        "progress_percent": ["METRICS", "PROGRESS"],
    }

    def extract_fields(payload: Json) -> dict[str, Column]:
        values = {
            name: coalesce(value, lit(0))
            for name, value in progress_fields(payload).items()
        }
        percent = when(is_event_type("METRICS"), values["round_percent"]).otherwise(
            values["row_percent"]
        )
        values |= _log_fields(payload) | {"progress_percent": percent}
        return {
            name: when(is_event_type(*types), values[name])
            for name, types in event_types_by_field.items()
        }

    reporting_events = events.filter(
        is_event_type("LOG", "METRICS", "STARTED", "PROGRESS")
    )
    return parse_events(reporting_events, extract_fields).select(
        "event_id", "op_id", "event_type", *event_types_by_field
    )


# Columns that ``assign_sequence_numbers`` accumulates per run: the first is a running sum, the rest are forward-filled.
SEQUENCE_COLUMN = "seq_no"
FORWARD_FILL_COLUMNS = ("public_phase", "accepted_ms", *PROGRESS_FIELDS)


def prepare_publishable_events(events: DataFrame) -> DataFrame:
    """Parse each raw event into its envelope fields, sequence increment, and phase and progress updates."""

    def extract_fields(payload: Json) -> dict[str, Column]:
        nested_fields = {
            name: to_json(payload[name].value) for name in ("metrics", *_RESULT_FIELDS)
        }
        return (
            progress_fields(payload)
            | _log_fields(payload)
            | nested_fields
            | {"error_code": payload["error_code"].string}
        )

    return parse_events(events, extract_fields).withColumns(
        {
            SEQUENCE_COLUMN: (~is_event_type("BATCH")).cast("bigint"),
            "public_phase": event_public_phase(),
            "accepted_ms": when(is_event_type("ACCEPTED"), col("ts_ms")),
        }
    )


def assign_sequence_numbers(live_events: DataFrame) -> DataFrame:
    """Assign a 1-based ``seq_no`` to each run's live publishable events and forward-fill phase and progress."""
    aggregates = {SEQUENCE_COLUMN: CumulativeAggregate("sum", col(SEQUENCE_COLUMN))} | {
        name: CumulativeAggregate("last", col(name)) for name in FORWARD_FILL_COLUMNS
    }
    numbered = (
        accumulate_by_run(live_events, aggregates)
        .filter(~is_event_type("BATCH"))
        .drop(SLICE_COLUMN)
    )
    return numbered.withColumns(
        {"public_type": public_type(), "public_phase": phase_or_default("public_phase")}
    )


def envelope() -> Column:
    """Build the JSON envelope of a numbered event, including only the fields that apply to its public type."""

    def include_if(condition: Column, **fields: Column) -> list[Column]:
        return [when(condition, value).alias(name) for name, value in fields.items()]

    def is_public_type(*types: str) -> Column:
        return col("public_type").isin(*types)

    progress = {name: coalesce(name, lit(0)) for name in PROGRESS_FIELDS}
    elapsed_seconds = greatest(col("ts_ms") - col("accepted_ms"), lit(0)) / 1000
    envelope_struct = struct(
        lit(PROTOCOL_VERSION).alias("protocol_version"),
        *include_if(is_training(), job_id=col("op_id")),
        *include_if(~is_training(), execution_id=col("op_id")),
        col("ts_ms").alias("timestamp"),
        col("public_type").alias("event_type"),
        col("public_phase").alias("phase"),
        *include_if(is_public_type("LOG"), level=col("level")),
        *include_if(
            is_public_type("LOG", "PHASE", "STARTED", CANCELLED), message=col("message")
        ),
        *include_if(
            is_public_type("METRICS"),
            current_round=progress["current_round"],
            total_rounds=progress["total_rounds"],
            metrics=parse_json(coalesce("metrics", lit("[]"))),
        ),
        *include_if(
            is_training() & is_public_type("METRICS", COMPLETED),
            progress_percent=when(is_public_type(COMPLETED), 100.0).otherwise(
                progress["round_percent"]
            ),
        ),
        *include_if(
            ~is_training() & ~is_public_type("LOG"), total_rows=progress["total_rows"]
        ),
        *include_if(
            ~is_training() & is_public_type("PROGRESS", *TERMINAL_TYPES),
            processed_rows=progress["processed_rows"],
            result_rows=progress["result_rows"],
            percent=when(is_public_type(COMPLETED), 100.0).otherwise(
                progress["row_percent"]
            ),
        ),
        *include_if(
            is_public_type(FAILED),
            error_code=public_error_code(col("error_code"), col("public_phase")),
            error_message=col("message"),
        ),
        *include_if(
            is_public_type(COMPLETED),
            **{name: parse_json(name) for name in _RESULT_FIELDS},
        ),
        *include_if(is_public_type(*TERMINAL_TYPES), duration_seconds=elapsed_seconds),
    )
    return to_json(envelope_struct, {"ignoreNullFields": "true"})
