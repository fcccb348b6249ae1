"""Validate request envelopes, compute payload digests, and deduplicate queue entries by run."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_variant_null,
    length,
    lit,
    map_filter,
    min_by,
    sha2,
    struct,
    to_json,
    when,
)

from coppice.errors import INVALID_PAYLOAD, UNSUPPORTED_PROTOCOL_VERSION
from coppice.events.lifecycle import RUN_KEY, is_training
from coppice.events.writing import build_failure_events
from coppice.functions.json_values import DOCUMENT_COLUMN, Json, with_parsed_json
from coppice.operators.skew import salted_join
from coppice.protocol.rules import Rule, first_violation, parse_requests
from coppice.session import checkpoint

PROTOCOL_VIOLATION_SUFFIX = ": breaks the protocol"

# ID fields for each request type; the first is the run ID.
TRAINING_ID_FIELDS = ("job_id", "tenant_id", "model_id", "version_id")
SCORING_ID_FIELDS = ("execution_id", "tenant_id", "task_id")
MAX_ID_LENGTH = 256


def envelope_rules(id_fields: Sequence[str]) -> list[Rule]:
    request = Json()
    run_id = request[id_fields[0]].string
    return [
        Rule("envelope", "payload", request.is_object),
        Rule(
            "version",
            "protocol_version",
            request["protocol_version"].string.rlike(r"\A2\.[0-9]+\z"),
        ),
        *(
            Rule(
                "envelope", name, length(request[name].string).between(1, MAX_ID_LENGTH)
            )
            for name in id_fields
        ),
        Rule(
            "envelope",
            id_fields[0],
            (run_id == col("op_id")) & ~run_id.rlike(r"(?U)\A\s|\s\z"),
        ),
    ]


@cache
def broken_envelope_field() -> Column:
    violations = (
        first_violation(envelope_rules(id_fields), "field")
        for id_fields in (TRAINING_ID_FIELDS, SCORING_ID_FIELDS)
    )
    return when(is_training(), next(violations)).otherwise(next(violations))


def rejection_code() -> Column:
    """Return the error code for the ``field`` column, or null if ``field`` is null."""
    field = col("field")
    return when(field == "protocol_version", UNSUPPORTED_PROTOCOL_VERSION).when(
        field.isNotNull(), INVALID_PAYLOAD
    )


def validate_envelopes(entries_df: DataFrame) -> DataFrame:
    """Add the rejection ``code`` and invalid ``field`` to each entry; both are null if its envelope is valid."""
    validated_df = (
        with_parsed_json(entries_df, "payload")
        .withColumn("field", broken_envelope_field())
        .drop(DOCUMENT_COLUMN)
    )
    return validated_df.withColumn("code", rejection_code())


def rejection_message() -> Column:
    return concat("field", lit(PROTOCOL_VIOLATION_SUFFIX))


def build_rejection_events(rejected_df: DataFrame) -> DataFrame:
    """Build a FAILED event for each rejected entry that has a run ID."""
    run_entries_df = rejected_df.filter(col("op_id").isNotNull())
    return build_failure_events(
        run_entries_df,
        "ADMISSION",
        col("code"),
        rejection_message(),
        event_id=col("entry_id"),
    )


def get_first_entries(
    entries_df: DataFrame,
    key_columns: Sequence[str] = RUN_KEY,
    order_by: Column | str = "entry_id",
) -> DataFrame:
    """Return the first entry for each key (the run key by default), keeping all columns."""
    return (
        entries_df.groupBy(*key_columns)
        .agg(min_by(struct(*entries_df.columns), order_by).alias("first"))
        .select("first.*")
    )


def digest() -> Column:
    """Return the SHA-256 of the parsed request, ignoring top-level nulls. Variants keep keys sorted at every depth."""
    non_null_fields = map_filter(
        Json().members, lambda name, value: ~is_variant_null(value)
    )
    return sha2(to_json(non_null_fields), 256)


def classify_replays(entries_df: DataFrame) -> DataFrame:
    """Classify each entry by ``digest`` as its run's FIRST entry, a REPLAY of that entry, or a CONFLICT with it."""
    requests_df = parse_requests(entries_df.filter(col("op_id").isNotNull()))
    digests_df = checkpoint(
        requests_df.select("entry_id", *RUN_KEY, digest().alias("digest")).distinct()
    )
    first_entries_df = get_first_entries(digests_df).withColumnsRenamed(
        {"entry_id": "first_entry_id", "digest": "first_digest"}
    )
    status = (
        when(col("entry_id") == col("first_entry_id"), "FIRST")
        .when(col("digest") == col("first_digest"), "REPLAY")
        .otherwise("CONFLICT")
    )
    joined_df = salted_join(
        digests_df, first_entries_df, RUN_KEY, "inner", spread_by="entry_id"
    )
    return joined_df.select(
        "entry_id", "digest", "first_entry_id", status.alias("verdict")
    )
