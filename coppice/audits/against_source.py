"""Reconcile the stored output of local runs with their expected source rows.

Both sides are aggregated by run and entity before comparison. This avoids a many-to-many join on skewed entity keys,
such as the empty string used for null IDs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    transform,
    when,
)

from coppice.audits.stored_rows import (
    RUN_ENTITY_KEY,
    hash_model_feature_names,
    hash_feature_names,
    stored_rows,
)
from coppice.events.lifecycle import COMPLETED, FAILED, endings, is_event_type
from coppice.functions.columns import feature_vector, finite, holds, total
from coppice.functions.json_values import Json, with_parsed_json
from coppice.models.model import Model
from coppice.models.registry import Registry
from coppice.models.runs import INPUT_KEY, model_inputs, run_inputs, with_input_counts
from coppice.models.scoring import per_model_value


def reconcile_counts(
    runs: DataFrame, events: DataFrame, predictions: DataFrame, source: DataFrame
) -> DataFrame:
    """Compare the row counts in each finished run's terminal event with its actual input and stored row counts."""
    payload = Json()
    reported_counts = with_parsed_json(endings(events), "payload").select(
        "op_id",
        "event_type",
        payload["processed_rows"].integer.alias("reported_processed"),
        payload["total_rows"].integer.alias("reported_total"),
        payload["result_rows"].integer.alias("reported_written"),
    )
    stored_counts = predictions.groupBy(col("execution_id").alias("op_id")).agg(
        count("*").alias("stored_rows"),
        count_distinct("entity_id").alias("stored_entities"),
    )
    run_counts = with_input_counts(runs.select("op_id", *INPUT_KEY), source).join(
        reported_counts, "op_id"
    )
    counts_match = expr(
        "reported_processed = input_rows AND reported_total = input_rows AND reported_written = stored_rows"
    )
    is_ok = (
        when(is_event_type(COMPLETED), holds(counts_match))
        .when(is_event_type(FAILED), col("stored_rows") == 0)
        .otherwise(True)
    )
    return (
        run_counts.join(stored_counts, "op_id", "left")
        .fillna(0, stored_counts.columns[1:])
        .select(
            "op_id",
            col("event_type").alias("end_type"),
            "input_rows",
            *stored_counts.columns[1:],
            *reported_counts.columns[2:],
            is_ok.alias("counts_ok"),
        )
    )


def find_entity_count_mismatches(
    runs: DataFrame, predictions: DataFrame, source: DataFrame
) -> DataFrame:
    """Return entities whose stored and input row counts differ in unfiltered runs."""
    runs = runs.filter(col("filter_mode").isNull()).select("op_id", *INPUT_KEY)
    input_df = run_inputs(runs, source).select(
        *RUN_ENTITY_KEY, lit(True).alias("is_input")
    )
    stored_df = stored_rows(predictions, runs).select(
        *RUN_ENTITY_KEY, lit(False).alias("is_input")
    )
    input_count = count_if("is_input")
    stored_count = count_if(~col("is_input"))
    mismatch_type = (
        when(input_count == 0, "unexpected")
        .when(stored_count < input_count, "missing")
        .otherwise("duplicate")
    )
    return (
        input_df.union(stored_df)
        .groupBy(*RUN_ENTITY_KEY)
        .agg(
            mismatch_type.alias("kind"),
            input_count.alias("input_rows"),
            stored_count.alias("stored_rows"),
        )
        .filter("input_rows != stored_rows")
    )


def _parse_echoed_values(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Parse each stored row's echoed feature ``values``, setting ``fault`` if features are unreadable or misnamed."""

    def parse_value(entry: Json) -> Column:
        # NaN is a sentinel for non-numeric values; it never occurs on the source side.
        return when(
            ~entry["value"].absent, coalesce(entry["value"].number, lit(float("nan")))
        ).cast("float")

    echoed_features = Json()["inference_feature_values"]
    runs = runs.withColumn("due_names", hash_model_feature_names())
    parsed_columns = {
        "names": hash_feature_names(echoed_features),
        "values": echoed_features.each(parse_value),
    }
    return stored_rows(
        predictions, runs, "due_names", from_extra=parsed_columns
    ).selectExpr(
        *RUN_ENTITY_KEY,
        "values",
        "CASE WHEN names IS NULL THEN 'unreadable' WHEN names != due_names THEN 'misnamed' END AS fault",
        "1 AS rows",
    )


def check_echoed_features(
    runs: DataFrame, predictions: DataFrame, source: DataFrame, registry: Registry
) -> DataFrame:
    """Per run: stored rows whose echo is unreadable, names other features, or has the values of no source row."""

    def get_source_features(models: Sequence[Model]) -> DataFrame:
        values = per_model_value(
            models, lambda model: feature_vector(model.input_names), "array<float>"
        )
        inputs = model_inputs(runs, source, models).withColumnRenamed(
            "execution_id", "op_id"
        )
        return inputs.select(
            *RUN_ENTITY_KEY,
            transform(values, finite).alias("values"),
            lit(True).alias("in_source"),
        )

    source_features = registry.in_passes(runs, get_source_features)
    row_count = total("rows").alias("rows")
    in_source = holds(bool_or("in_source")).alias("in_source")
    return (
        _parse_echoed_values(runs, predictions)
        .unionByName(source_features, allowMissingColumns=True)
        .groupBy(*RUN_ENTITY_KEY, "fault", "values")
        .agg(row_count, in_source)
        .groupBy(*RUN_ENTITY_KEY, "fault")
        .agg(row_count, in_source, expr("sum(IF(in_source, rows, 0)) AS agreeing"))
        .filter("rows > 0")
        .groupBy("op_id")
        .agg(
            expr("sum(IF(fault = 'unreadable', rows, 0)) AS unreadable_rows"),
            expr("sum(IF(fault = 'misnamed', rows, 0)) AS misnamed_rows"),
            expr("sum(IF(fault IS NULL AND NOT in_source, rows, 0)) AS unmatched_rows"),
            expr("sum(IF(in_source, rows - agreeing, 0)) AS differing_rows"),
            expr("sum(agreeing) AS good_rows"),
        )
    )
