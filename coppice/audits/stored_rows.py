"""Data quality checks on stored predictions that need only the row, its run and its model header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    md5,
    nanvl,
    to_json,
    when,
)

from coppice.functions.columns import holds, is_finite
from coppice.functions.json_values import Json, optimization_barrier, with_parsed_json
from coppice.models.registry import build_model_headers
from coppice.models.results import (
    passes_label_filter,
    apply_threshold,
    effective_threshold,
)
from coppice.models.runs import INPUT_KEY
from coppice.models.scoring import EXPLAIN_MODES
from coppice.models.tasks import BINARY, MULTICLASS, REGRESSION
from coppice.operators.ordered import (
    CumulativeAggregate,
    assign_range_slices,
    with_cumulative_aggregates,
)
from coppice.operators.skew import salted_join, spread
from coppice.session import checkpoint

RUN_ENTITY_KEY = ("op_id", "entity_id")
PROBABILITY_TOLERANCE = 1e-5
VALUE_TOLERANCE = 1e-4
_EXPLAINED_CLASS_FIELDS = ("explained_class_index", "explained_class_label")


def is_task(task_type: str) -> Column:
    return col("task_type") == task_type


def stored_rows(
    predictions: DataFrame,
    runs: DataFrame,
    *run_columns: str,
    from_extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Inner join stored predictions to ``runs`` on ``op_id``, adding the given ``run_columns``.

    ``from_extra`` extracts columns from ``pred_extra`` before the join, to avoid shuffling the large JSON string.
    """
    stored = parsed = predictions.withColumnRenamed("execution_id", "op_id")
    if from_extra:
        parsed = with_parsed_json(spread(stored), "pred_extra").withColumns(from_extra)
    return salted_join(
        parsed,
        runs.select("op_id", *run_columns),
        ["op_id"],
        "inner",
        "entity_id",
        keys_from=stored,
    )


def hash_feature_names(entries: Json) -> Column:
    """Hash the ``feature_name`` values in a JSON array for comparison with ``hash_model_feature_names``."""
    return md5(to_json(entries.each(lambda entry: entry["feature_name"].string)))


def hash_model_feature_names() -> Column:
    return md5(to_json("feature_names"))


def with_stored_probabilities(predictions: DataFrame) -> DataFrame:
    """Add ``stored_probabilities``, null unless ``pred_probabilities`` is a JSON array of one number per label."""
    probabilities = Json().each(lambda item: item.number)
    is_valid = (array_size(probabilities) == array_size("labels")) & forall(
        probabilities, isnotnull
    )
    return with_parsed_json(predictions, "pred_probabilities").withColumn(
        "stored_probabilities", when(is_valid, probabilities)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _count_first_faults(
    df: DataFrame, key: str, violations: Mapping[str, Column]
) -> DataFrame:
    """Count rows per key by their first violation. Rows with no violations are counted as ``good_rows``."""
    first_violation = coalesce(
        *(when(condition, name) for name, condition in violations.items()),
        lit("good_rows")
    )
    counts = (
        count_if(col("fault") == name).alias(name)
        for name in [*violations, "good_rows"]
    )
    return (
        df.select(key, optimization_barrier(first_violation).alias("fault"))
        .groupBy(key)
        .agg(*counts)
    )


def validate_prediction_rows(predictions: DataFrame, versions: DataFrame) -> DataFrame:
    """Count rows per run with an unknown model, an invalid null pattern, an unknown label or invalid numbers."""
    headers = build_model_headers(versions).select(
        "model_id", "version_id", "model_ref", "task_type", "labels"
    )
    joined = with_stored_probabilities(
        salted_join(
            predictions, headers, ["model_id", "version_id"], "left", "entity_id"
        )
    )
    expected_non_null = {
        "pred_label": ~is_task(REGRESSION),
        "pred_probability": is_task(BINARY),
        "pred_probabilities": is_task(MULTICLASS),
        "pred_value": is_task(REGRESSION),
    }
    probabilities = col("stored_probabilities")
    is_distribution = forall(probabilities, lambda p: p.between(0, 1)) & (
        F.abs(_array_sum(probabilities) - 1) <= PROBABILITY_TOLERANCE
    )
    has_valid_numbers = coalesce(
        col("pred_probability").between(0, 1),
        is_finite(col("pred_value")),
        is_distribution,
    )
    violations = {
        "unknown_model_rows": col("model_ref").isNull(),
        "bad_pattern_rows": array(
            *(col(name).isNotNull() for name in expected_non_null)
        )
        != array(*expected_non_null.values()),
        "bad_label_rows": ~array_contains("labels", col("pred_label")),
        "bad_number_rows": ~holds(has_valid_numbers),
    }
    return _count_first_faults(joined, "execution_id", violations)


def check_label_consistency(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Count labels that contradict their probabilities or violate the label filter, per local classification run."""
    run_columns = [
        "task_type",
        "labels",
        "positive_code",
        "threshold",
        "filter_mode",
        "filter_labels",
    ]
    joined = with_stored_probabilities(
        stored_rows(predictions, runs.filter(~is_task(REGRESSION)), *run_columns)
    )
    threshold = coalesce(effective_threshold(col("task_type")), lit(0.5))
    binary_code = apply_threshold(
        nanvl("pred_probability", lit(None)), threshold, col("positive_code")
    )
    argmax_code = (
        array_position("stored_probabilities", array_max("stored_probabilities")) - 1
    )
    expected_label = get(
        "labels", when(is_task(BINARY), binary_code).otherwise(argmax_code)
    )
    return joined.groupBy("op_id").agg(
        count("*").alias("stored_rows"),
        count_if(expected_label.isNull()).alias("unchecked_rows"),
        count_if(
            expected_label.isNotNull() & ~expected_label.eqNullSafe(col("pred_label"))
        ).alias("mislabelled_rows"),
        count_if(~passes_label_filter(col("pred_label"))).alias("filter_breaks"),
    )


def _explanation_columns() -> dict[str, Column]:
    explanation = Json()["explanation"]
    contributions, index, label = (
        explanation[name]
        for name in ("feature_contributions", *_EXPLAINED_CLASS_FIELDS)
    )
    return {
        "has_explanation": explanation.is_object,
        "exactness": when(
            explanation["method"].string == "TREE_SHAP", explanation["exactness"].string
        ),
        "explained_names": hash_feature_names(contributions),
        "margin": explanation["base_value"].number
        + _array_sum(contributions.each(lambda entry: entry["shap_value"].number)),
        "names_no_class": index.absent & label.absent,
        "explained_code": index.integer,
        "explained_label": label.string,
    }


def validate_explanations(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Count missing, malformed, wrong-class and non-additive SHAP explanations per local run that requests them."""
    explained_runs = runs.filter(col("explain_mode").isin(*EXPLAIN_MODES)).withColumn(
        "model_names", hash_model_feature_names()
    )
    run_columns = [
        "explain_mode",
        "task_type",
        "labels",
        "positive_code",
        "model_names",
    ]
    joined = stored_rows(
        predictions, explained_runs, *run_columns, from_extra=_explanation_columns()
    )

    margin = col("margin")
    predicted_code = array_position("labels", col("pred_label")) - 1
    expected_code = when(is_task(BINARY), col("positive_code")).otherwise(
        predicted_code
    )
    class_matches = (col("explained_code") == expected_code) & (
        col("explained_label") == get("labels", expected_code)
    )
    is_additive = (
        when(
            is_task(BINARY),
            F.abs(1 / (1 + exp(-margin)) - col("pred_probability"))
            <= PROBABILITY_TOLERANCE,
        )
        .when(is_task(REGRESSION), F.abs(margin - col("pred_value")) <= VALUE_TOLERANCE)
        .otherwise(True)
    )
    violations = {
        "absent_rows": ~col("has_explanation"),
        "malformed_rows": margin.isNull()
        | ~holds(expr("exactness = explain_mode AND explained_names = model_names")),
        "wrong_class_rows": ~holds(
            when(is_task(REGRESSION), col("names_no_class")).otherwise(class_matches)
        ),
        "unbalanced_rows": ~holds(is_additive),
    }
    return _count_first_faults(joined, "op_id", violations)


def _count_positives_per_run(
    predictions: DataFrame, runs: DataFrame, *columns: str
) -> DataFrame:
    """Return each binary run with ``positive_rows``, its number of stored predictions with the positive label."""
    positive_labels = runs.select(
        "op_id", *columns, get("labels", "positive_code").alias("pred_label")
    )
    label_counts = predictions.groupBy(
        col("execution_id").alias("op_id"), "pred_label"
    ).count()
    positive_counts = positive_labels.join(
        label_counts, ["op_id", "pred_label"], "left"
    )
    return positive_counts.select(
        "op_id", *columns, coalesce("count", lit(0)).alias("positive_rows")
    )


def check_threshold_monotonicity(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Check that positives never increase with the threshold in unfiltered binary runs on the same input and model."""
    group_keys = ["model_ref", *INPUT_KEY]
    unfiltered_runs = runs.filter(
        col("filter_mode").isNull() & col("stat_month").isNotNull()
    )
    comparable_runs = unfiltered_runs.filter(
        effective_threshold(col("task_type")).isNotNull()
    )
    positive_counts = checkpoint(
        _count_positives_per_run(predictions, comparable_runs, *group_keys, "threshold")
    )

    thresholds = positive_counts.groupBy(*group_keys, "threshold").agg(
        F.min("positive_rows").alias("fewest")
    )
    preceding_min = CumulativeAggregate("min", col("fewest"), include_current=False)
    thresholds = with_cumulative_aggregates(
        assign_range_slices(thresholds, [*group_keys, "threshold"]),
        group_keys,
        ["threshold"],
        {"lower_positive_rows": preceding_min},
    )
    multi_threshold_groups = (
        positive_counts.groupBy(*group_keys)
        .agg((F.min("threshold") < F.max("threshold")).alias("varies"))
        .filter("varies")
    )
    compared = salted_join(
        positive_counts,
        multi_threshold_groups,
        group_keys,
        "left_semi",
        spread_by="op_id",
    )
    compared = salted_join(
        compared,
        thresholds,
        [*group_keys, "threshold"],
        "inner",
        spread_by="op_id",
        keys_from=positive_counts,
    )
    is_monotonic = ~holds(col("positive_rows") > col("lower_positive_rows"))
    return compared.select(
        "op_id",
        "threshold",
        "positive_rows",
        "lower_positive_rows",
        is_monotonic.alias("monotone"),
    )
