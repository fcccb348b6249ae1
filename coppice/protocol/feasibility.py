"""Preflight checks that validate queued requests against the data and models they reference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    forall,
    get,
    least,
    lit,
    sort_array,
    transform,
    when,
)

from coppice.functions.columns import holds
from coppice.functions.json_values import Json
from coppice.models.registry import build_model_headers
from coppice.operators.sampling import is_below_quota
from coppice.operators.skew import salted_join
from coppice.protocol.source_rules import result_columns
from coppice.protocol.training_rules import (
    class_amounts,
    has_quotas,
    is_valid_label_mapping,
)
from coppice.session import checkpoint


def compute_quota_shortfalls(
    requests_df: DataFrame, entities_df: DataFrame, target_columns: Sequence[str]
) -> DataFrame:
    """Compare each training request's class quotas on ``target_columns`` with the number of available entities."""
    request = Json()
    target = request["target.origin.column_name"].string
    raw_quotas_df = requests_df.filter(
        has_quotas(request) & target.isin(*target_columns)
    ).select(
        "entry_id",
        target.alias("target"),
        explode(class_amounts(request)).alias("class_label", "amount"),
    )
    quotas_df = raw_quotas_df.withColumn("expected_rows", Json("amount").integer).drop(
        "amount"
    )
    quotas_df = checkpoint(quotas_df.filter(col("expected_rows") >= 1).distinct())
    labels_df = entities_df.select(
        *(col(name).cast("string") for name in target_columns)
    )
    class_counts_df = (
        labels_df.unpivot([], target_columns, "target", "class_label")
        .groupBy("target", "class_label")
        .count()
    )
    joined_df = salted_join(
        quotas_df,
        class_counts_df,
        ["target", "class_label"],
        "left",
        spread_by="entry_id",
    )
    actual_rows = least("expected_rows", coalesce("count", lit(0)))
    has_shortfall = is_below_quota(
        col("expected_rows").cast("decimal(20,0)"), actual_rows
    )
    return joined_df.select(
        "entry_id",
        "class_label",
        "expected_rows",
        actual_rows.alias("actual_rows"),
        has_shortfall.alias("drifted"),
    )


def check_model_compatibility(
    requests_df: DataFrame, versions_df: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    """Check each scoring request against its model and source. If compatible, list its source columns in model order."""
    model = Json()["model"]
    features = Json()["input.features"]
    request_fields_df = requests_df.select(
        "entry_id",
        model["model_id"].string.alias("model_id"),
        model["version_id"].string.alias("version_id"),
        model["task_type"].string.alias("asked_task"),
        model["label_mapping"].member_count.alias("asked_classes"),
        is_valid_label_mapping(model["label_mapping"]).alias("has_codes"),
        result_columns(features).alias("results"),
        features.each(lambda feature: feature["origin.column_name"].string).alias(
            "origins"
        ),
        Json()["input.entity_key.origin.column_name"].string.alias("entity"),
    )
    num_classes = array_size("labels")
    mapping_matches_model = col("has_codes") & (col("asked_classes") == num_classes)
    all_columns_exist = forall(
        array_append("origins", col("entity")), lambda name: name.isin(*source_columns)
    )
    status = (
        when(col("model_ref").isNull(), "NO_MODEL")
        .when(~col("asked_task").eqNullSafe(col("task_type")), "TASK")
        .when(
            (num_classes > 0) & (col("asked_classes") > 0) & ~mapping_matches_model,
            "CLASSES",
        )
        .when(
            ~sort_array("results").eqNullSafe(sort_array("feature_names")), "FEATURES"
        )
        .when(~holds(all_columns_exist), "COLUMNS")
        .otherwise("OK")
    )
    ordered_columns = transform(
        "feature_names",
        lambda name: get("origins", array_position("results", name) - 1),
    )
    joined_df = salted_join(
        request_fields_df.distinct(),
        build_model_headers(versions_df),
        ["model_id", "version_id"],
        "left",
        "entry_id",
    )
    result_df = joined_df.withColumn("verdict", status)
    return result_df.select(
        "entry_id",
        "verdict",
        when(col("verdict") == "OK", ordered_columns).alias("source_columns"),
    )
