"""Validate published models against their trees, and stored explanations against the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_prepend,
    array_size,
    bit_xor,
    bool_and,
    col,
    count,
    count_if,
    exists,
    forall,
    when,
    xxhash64,
    zip_with,
)

from coppice.audits.stored_rows import (
    VALUE_TOLERANCE,
    is_task,
    hash_model_feature_names,
    hash_feature_names,
    stored_rows,
)
from coppice.functions.columns import (
    true_flag_names,
    holds,
    has_unique_elements,
    is_finite,
    translate,
)
from coppice.functions.json_values import Json
from coppice.models.model import FEATURES, Model
from coppice.models.registry import Registry, build_model_headers
from coppice.models.scoring import EXPLAIN_MODES, explain
from coppice.models.tasks import BINARY, MULTICLASS, OBJECTIVES


def validate_models(versions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each published model's tree and node counts, and the sorted ``problems`` that would prevent scoring."""
    is_internal_node = col("feature_index") >= 0
    # In a well-formed tree, the children of all splits are exactly the non-root nodes, so these hashes XOR to zero.
    children_hash = when(
        is_internal_node, xxhash64("left_node").bitwiseXOR(xxhash64("right_node"))
    ).otherwise(0)
    node_checksum = bit_xor(
        children_hash.bitwiseXOR(
            when(col("node_no") != 0, xxhash64("node_no")).otherwise(0)
        )
    )
    tree_stats = nodes.groupBy("model_ref", "tree_no").agg(
        count("*").alias("node_count"),
        (
            (node_checksum == 0) & (count("*") == 2 * count_if(is_internal_node) + 1)
        ).alias("is_whole"),
        bool_and(is_finite(col("leaf_value")) & (col("cover") > 0)).alias(
            "has_numbers"
        ),
        F.max("class_no").alias("class_no"),
        F.max("feature_index").alias("feature_index"),
    )
    model_stats = tree_stats.groupBy("model_ref").agg(
        count("*").alias("tree_count"),
        F.sum("node_count").alias("node_count"),
        bool_and(col("is_whole") & col("has_numbers")).alias("has_sound_trees"),
        F.max("class_no").alias("highest_class"),
        F.max("feature_index").alias("highest_feature"),
    )
    class_count, output_count, feature_count = (
        array_size(name) for name in ("labels", "base_margins", "feature_names")
    )
    shape_matches_task = (
        when(is_task(MULTICLASS), (output_count == class_count) & (class_count >= 2))
        .when(is_task(BINARY), (output_count == 1) & (class_count == 2))
        .otherwise((output_count == 1) & (class_count == 0))
    )
    problems = {
        "objective": ~holds(
            array_contains(translate(col("task_type"), OBJECTIVES), col("objective"))
        ),
        "classes": ~shape_matches_task
        | (col("highest_class") >= output_count)
        | ~has_unique_elements(col("labels")),
        "positive_label": ~array_contains("labels", col("positive_label")),
        "features": (feature_count == 0)
        | ~has_unique_elements(col("feature_names"))
        | (col("highest_feature") >= feature_count),
        "trees": ~holds(col("has_sound_trees")),
    }
    checked = (
        build_model_headers(versions)
        .join(model_stats, "model_ref", "left")
        .fillna(0, ["tree_count", "node_count"])
    )
    return checked.select(
        "model_ref",
        "tree_count",
        "node_count",
        true_flag_names(problems).alias("problems"),
    )


def compute_contribution_errors(
    runs: DataFrame, predictions: DataFrame, registry: Registry
) -> DataFrame:
    """Compare stored SHAP values with those recomputed from echoed features, for each local run with explanations.

    Infinite feature values are echoed as null, which trees treat as missing. A mismatched row with a null feature
    therefore counts as undecided rather than differing.
    """
    echoed_features = Json()["inference_feature_values"]
    contributions = Json()["explanation.feature_contributions"]
    stored_shap_values = contributions.each(lambda entry: entry["shap_value"].number)
    parsed_columns = {
        FEATURES: echoed_features.each(
            lambda entry: entry["value"].number.cast("float")
        ),
        "names": when(
            hash_feature_names(echoed_features) == hash_feature_names(contributions),
            hash_feature_names(echoed_features),
        ),
        "stored": array_prepend(
            stored_shap_values, Json()["explanation.base_value"].number
        ),
    }
    explanation_runs = runs.filter(col("explain_mode").isin(*EXPLAIN_MODES)).withColumn(
        "due_names", hash_model_feature_names()
    )
    stored_df = stored_rows(
        predictions,
        explanation_runs,
        "model_ref",
        "explain_mode",
        "due_names",
        from_extra=parsed_columns,
    )
    is_valid = (col("names") == col("due_names")) & forall(
        "stored", lambda value: value.isNotNull()
    )
    stored_df = stored_df.filter(is_valid).withColumn(
        "has_nulls", exists(FEATURES, lambda value: value.isNull())
    )

    def compute_errors(models: Sequence[Model]) -> DataFrame:
        batch_df = stored_df.filter(
            col("model_ref").isin([model.ref for model in models])
        )
        expected_values = array_prepend(
            "explanation.shap_values", col("explanation.base_value")
        )
        error = array_max(
            zip_with(
                "stored",
                expected_values,
                lambda stored, computed: F.abs(stored - computed),
            )
        )
        return explain(batch_df, models, col("explain_mode")).select(
            "op_id", "has_nulls", error.alias("error")
        )

    is_within_tolerance = col("error") <= VALUE_TOLERANCE
    return (
        registry.in_passes(explanation_runs, compute_errors)
        .groupBy("op_id")
        .agg(
            count_if(is_within_tolerance).alias("agreeing_rows"),
            count_if(~is_within_tolerance & ~col("has_nulls")).alias("differing_rows"),
            count_if(~is_within_tolerance & col("has_nulls")).alias("undecided_rows"),
            F.max(when(is_within_tolerance | ~col("has_nulls"), col("error"))).alias(
                "largest_error"
            ),
        )
    )
