"""Derive public error codes, training failure classes and training reports from terminal events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    lower,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
)

from coppice.events.lifecycle import (
    COMPLETED,
    FAILED,
    TERMINAL_TYPES,
    endings,
    is_training,
    is_event_type,
    filter_live_events,
    parse_events,
)
from coppice.events.public_log import (
    phase_or_default,
    event_public_phase,
    public_error_code,
)
from coppice.events.vocabulary import TRAINING_VOCABULARY
from coppice.functions.columns import all_of, holds, is_finite, last_non_null, translate
from coppice.functions.json_values import Json, with_parsed_json
from coppice.operators.splitting import SPLIT_NAMES

# Training failures with a known origin map to an (error code, phase) pair; others fall back to a code by phase.
FAILURE_BY_ORIGIN = {
    "export": ("MODEL_EXPORT_FAILED", "EVALUATING"),
    "ingestion": ("DATA_QUERY_FAILED", "LOADING_DATA"),
}
FAILURE_BY_PHASE = {
    "LOADING_DATA": "DATA_QUERY_FAILED",
    "DATA_SPLITTING": "DATA_QUERY_FAILED",
    "FEATURE_ENGINEERING": "FEATURE_ENGINEERING_FAILED",
    "EVALUATING": "EVALUATION_FAILED",
}
UNREACHABLE_ERROR_KINDS = ("connection", "timeout")


def _get_failed_events(events: DataFrame, phase: Column) -> DataFrame:
    """Return failed runs' parsed terminal events with ``last_phase``, the last non-null ``phase`` of a live event."""
    last_phase = last_non_null(phase, col("event_id")).alias("last_phase")
    phases = filter_live_events(parse_events(events)).groupBy("op_id").agg(last_phase)
    return with_parsed_json(
        endings(events).filter(is_event_type(FAILED)).join(phases, "op_id"), "payload"
    )


def get_public_failure_codes(events: DataFrame) -> DataFrame:
    """Return the ``public_code`` of each run that ended in FAILED."""
    code = public_error_code(
        Json()["error_code"].string, phase_or_default("last_phase")
    )
    return _get_failed_events(events, event_public_phase()).select(
        "op_id", code.alias("public_code")
    )


def training_failure_classes(events: DataFrame) -> DataFrame:
    """Classify each failed training run by failure origin and preceding phase, ignoring the error message."""
    failures = _get_failed_events(
        events, when(~is_event_type(*TERMINAL_TYPES), col("phase"))
    ).filter(is_training())
    origin = Json()["origin"].string
    error_kind = Json()["error_kind"]
    phase = coalesce(
        translate(col("last_phase"), TRAINING_VOCABULARY.phases),
        "last_phase",
        lit("LOADING_DATA"),
    )
    code_by_phase = coalesce(
        translate(phase, FAILURE_BY_PHASE), lit(TRAINING_VOCABULARY.other_failure)
    )
    is_unreachable = (code_by_phase == "DATA_QUERY_FAILED") & error_kind.is_one_of(
        UNREACHABLE_ERROR_KINDS
    )
    failure_by_origin = translate(
        origin, {name: list(pair) for name, pair in FAILURE_BY_ORIGIN.items()}
    )
    return failures.select(
        "op_id",
        coalesce(
            failure_by_origin[0],
            when(is_unreachable, "DATA_SOURCE_UNREACHABLE"),
            code_by_phase,
        ).alias("failure_code"),
        coalesce(failure_by_origin[1], phase).alias("failure_phase"),
    )


def build_completed_training_reports(events: DataFrame) -> DataFrame:
    """Report the split count validity, finite metrics sorted by name and primary metric per completed training run."""
    payload = Json()
    total, *split_sizes = (
        payload["sample_rows"][name].integer for name in ("total", *SPLIT_NAMES)
    )
    matches_total = sum(size.cast("decimal(20,0)") for size in split_sizes) == total

    def parse_metric(entry: Column) -> Column:
        return struct(
            lower(entry["key"]).alias("name"),
            Json(entry["value"]).number.alias("value"),
        )

    reported_metrics = transform(
        map_entries(payload["evaluation"].members), parse_metric
    )
    finite_metrics = coalesce(
        sort_array(F.filter(reported_metrics, lambda entry: is_finite(entry["value"]))),
        array(),
    )
    primary_matches = F.filter(
        "metrics",
        lambda entry: entry["name"] == lower(payload["primary_metric"].string),
    )
    completed = with_parsed_json(
        endings(events).filter(is_event_type(COMPLETED) & is_training()), "payload"
    )
    return completed.withColumn("metrics", finite_metrics).select(
        "op_id",
        total.alias("total_rows"),
        holds(all_of(size >= 0 for size in split_sizes) & matches_total).alias(
            "counts_ok"
        ),
        col("metrics.name").alias("metric_names"),
        col("metrics.value").alias("metric_values"),
        get(primary_matches, 0)["value"].alias("primary_value"),
    )
