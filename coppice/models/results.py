"""Build the result table: score source rows, apply a threshold and label filter, and attach inputs and explanations.

Run options are passed as columns, so one pass can process a single run (using literals) or many runs at once:
``execution_id``, ``threshold``, ``filter_mode``, ``filter_labels`` and ``explain_mode``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    convert_timezone,
    current_timezone,
    lit,
    localtimestamp,
    struct,
    substr,
    to_json,
    when,
)

from coppice.functions.columns import holds, string_array_literal
from coppice.functions.echo import echo_json
from coppice.models.model import Model
from coppice.models.scoring import (
    APPROXIMATE,
    RowCounter,
    explain,
    decode_label,
    per_model_value,
    positive_code,
    positive_probability,
    predict,
)
from coppice.models.tasks import BINARY, MULTICLASS, REGRESSION

FILTER_MODES = INCLUDE, EXCLUDE = ("INCLUDE", "EXCLUDE")


@dataclass(frozen=True)
class RunOptions:
    """Options for a single scoring run."""

    threshold: float | None = None
    filter_mode: str | None = None
    filter_labels: tuple[str, ...] = ()
    explain_mode: str | None = None

    def columns(self) -> dict[str, Column]:
        return {
            "threshold": lit(self.threshold).cast("double"),
            "filter_mode": lit(self.filter_mode).cast("string"),
            "filter_labels": string_array_literal(self.filter_labels),
            "explain_mode": lit(self.explain_mode).cast("string"),
        }


def effective_threshold(task_type: Column) -> Column:
    """Return the run's ``threshold`` if the model is binary and the value is in [0, 1], otherwise null."""
    return when(
        (task_type == BINARY) & col("threshold").between(0, 1), col("threshold")
    )


def apply_threshold(
    probability: Column, threshold: Column, positive_class: Column
) -> Column:
    """Return the positive class code if ``probability >= threshold``, otherwise the negative class code.

    The result is null if the probability or threshold is null.
    """
    return when(probability >= threshold, positive_class).when(
        probability < threshold, 1 - positive_class
    )


def passes_label_filter(label: Column) -> Column:
    """Check whether ``label`` passes the run's label filter.

    A null label never matches the list, and a null list is treated as empty.
    """
    is_listed = holds(array_contains("filter_labels", label))
    mode = col("filter_mode")
    return (
        when(mode == INCLUDE, is_listed)
        .when(mode == EXCLUDE, ~is_listed)
        .otherwise(True)
    )


def due_rows(
    df: DataFrame, models: Sequence[Model], counter: RowCounter | None = None
) -> DataFrame:
    """Score ``df``, add ``pred_label``, ``pred_probability`` and ``pred_value``, and apply the label filter."""
    task_type = per_model_value(models, lambda model: lit(model.task.kind), "string")
    probability = when(task_type == BINARY, positive_probability(models))
    threshold = effective_threshold(task_type)
    class_code = coalesce(
        apply_threshold(probability, threshold, positive_code(models)), "pred_code"
    )
    predictions_df = predict(df, models, counter).withColumns(
        {
            "task_type": task_type,
            "threshold": threshold,
            "pred_label": decode_label(class_code, models),
            "pred_probability": probability,
            "pred_value": when(task_type == REGRESSION, col("margin")),
        }
    )
    return predictions_df.filter(
        (task_type == REGRESSION) | passes_label_filter(col("pred_label"))
    )


def _build_explanation(models: Sequence[Model]) -> Column:
    feature_names = per_model_value(
        models, lambda model: string_array_literal(model.feature_names), "array<string>"
    )
    explanation = col("explanation")
    contributions = arrays_zip(
        feature_names.alias("feature_name"),
        explanation["shap_values"].alias("shap_value"),
    )
    return struct(
        lit("TREE_SHAP").alias("method"),
        lit("RAW_MARGIN").alias("output_space"),
        col("explain_mode").alias("exactness"),
        (col("explain_mode") == APPROXIMATE).alias("approximate"),
        explanation["base_value"].alias("base_value"),
        contributions.alias("feature_contributions"),
        explanation["class_code"].alias("explained_class_index"),
        decode_label(explanation["class_code"], models).alias("explained_class_label"),
    )


def result_rows(
    scored_df: DataFrame, models: Sequence[Model], entity_id: Column, explained: bool
) -> DataFrame:
    """Project the output of ``due_rows`` onto the result schema.

    Explanations are computed only for rows that passed the label filter.
    """
    optional_fields = [col("threshold").alias("decision_threshold")]
    if explained:
        scored_df = explain(scored_df, models, col("explain_mode"))
        optional_fields.append(
            when(col("explanation").isNotNull(), _build_explanation(models)).alias(
                "explanation"
            )
        )
    inputs_json = per_model_value(
        models,
        lambda model: echo_json(scored_df.schema[name] for name in model.input_names),
        "string",
    )
    # Null inputs must be preserved while null optional fields are omitted, so the inputs are serialised separately
    # and replace a placeholder in the outer JSON object.
    json_prefix = '{"inference_feature_values":'
    outer_json = to_json(
        struct(lit(0).alias("inference_feature_values"), *optional_fields),
        {"ignoreNullFields": "true"},
    )
    tenant_id = per_model_value(models, lambda model: lit(model.tenant_id), "string")
    return scored_df.select(
        entity_id.alias("entity_id"),
        "pred_label",
        "pred_probability",
        when(col("task_type") == MULTICLASS, to_json("probabilities")).alias(
            "pred_probabilities"
        ),
        "pred_value",
        concat(
            lit(json_prefix), inputs_json, substr(outer_json, lit(len(json_prefix) + 2))
        ).alias("pred_extra"),
        "execution_id",
        per_model_value(models, lambda model: lit(model.model_id), "string").alias(
            "model_id"
        ),
        per_model_value(models, lambda model: lit(model.version_id), "string").alias(
            "version_id"
        ),
        (
            "tenant_id"
            if "tenant_id" in scored_df.columns
            else tenant_id.alias("tenant_id")
        ),
        convert_timezone(current_timezone(), lit("UTC"), localtimestamp()).alias(
            "inferred_at"
        ),
    )
