"""Rescore each run's input and compare expected and stored predictions within numeric tolerances.

An entity may have many rows on both sides, so joining on entity alone could explode the row count. Identical rows are
aggregated into counts, then joined only within neighboring cells of a grid whose cell width equals the tolerance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    rint,
    struct,
    transform,
    when,
    zip_with,
)

from coppice.audits.stored_rows import (
    PROBABILITY_TOLERANCE,
    RUN_ENTITY_KEY,
    VALUE_TOLERANCE,
    is_task,
    stored_rows,
    with_stored_probabilities,
)
from coppice.functions.columns import finite, total
from coppice.models.model import Model
from coppice.models.registry import Registry
from coppice.models.results import due_rows
from coppice.models.runs import model_inputs
from coppice.models.tasks import BINARY, MULTICLASS, REGRESSION
from coppice.session import checkpoint

_ENTITY_LABEL_KEY = [*RUN_ENTITY_KEY, "task_type", "pred_label"]


def _tolerance() -> Column:
    return when(is_task(REGRESSION), VALUE_TOLERANCE).otherwise(PROBABILITY_TOLERANCE)


def _max_abs_difference(left: Column | str, right: Column | str) -> Column:
    return array_max(zip_with(left, right, lambda x, y: F.abs(x - y)))


def _count_distinct_predictions(
    df: DataFrame, probabilities_col: str, count_col: str
) -> DataFrame:
    """Count rows per entity and distinct prediction. The ``numbers`` array is null unless all its values are valid."""
    scalar_value = finite(
        when(is_task(BINARY), col("pred_probability")).otherwise(col("pred_value"))
    )
    values = when(is_task(MULTICLASS), col(probabilities_col)).when(
        scalar_value.isNotNull(), array(scalar_value)
    )
    return checkpoint(
        df.groupBy(*_ENTITY_LABEL_KEY, values.alias("numbers")).agg(
            count("*").alias(count_col)
        )
    )


def _grid_cell_index(axis: int) -> Column:
    return coalesce(rint(get("numbers", axis) / _tolerance()), lit(0.0))


def _grid_join_key(
    first_offset: Column | int = 0, second_offset: Column | int = 0
) -> Column:
    """Build a join key from the label and the grid cell of the first two prediction values, with optional offsets."""
    return struct(
        "pred_label",
        (_grid_cell_index(0) + first_offset).alias("first"),
        (_grid_cell_index(1) + second_offset).alias("second"),
    )


def _build_match_candidates(expected: DataFrame) -> DataFrame:
    """Replicate expected values across every join key (``place``) that a matching stored row could have.

    Among expected rows that differ only in their first value, each cell's minimum and maximum suffice to find a match.
    """
    remaining_values = F.slice("numbers", 2, array_size("numbers"))
    cell_bounds = explode(array_distinct(array(F.min("numbers"), F.max("numbers"))))
    pruned = expected.groupBy(
        *_ENTITY_LABEL_KEY, _grid_cell_index(0), remaining_values
    ).agg(cell_bounds.alias("numbers"))
    candidates = pruned.withColumn("first_step", expr("explode(array(-1, 0, 1))"))
    candidates = candidates.withColumn(
        "second_step", expr("explode(IF(size(numbers) > 1, array(-1, 0, 1), array(0)))")
    )
    join_key = _grid_join_key(col("first_step"), col("second_step"))
    return candidates.select(
        *RUN_ENTITY_KEY, join_key.alias("place"), col("numbers").alias("due_numbers")
    )


def _with_prediction_errors(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Add ``error``, the distance to an expected row with the same entity and label; null if none is in tolerance."""
    joined = stored.withColumn("place", _grid_join_key()).join(
        _build_match_candidates(expected), [*RUN_ENTITY_KEY, "place"], "left"
    )
    min_distance = F.min(_max_abs_difference("numbers", "due_numbers"))
    return joined.groupBy(*stored.columns, "place").agg(
        when(min_distance <= _tolerance(), min_distance).alias("error")
    )


def _compare_by_entity(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each entity's expected, stored and mismatched row counts, and the maximum ``error`` of its stored rows."""

    def get_bounds(condition: Column) -> Column:
        values = when(condition, col("numbers"))
        return array(F.min(values), F.max(values))

    def get_distance_to_nearest_bound(values: Column) -> Column:
        return array_min(
            transform("due_ends", lambda bound: _max_abs_difference(values, bound))
        )

    is_mismatch = col("stored_rows").isNotNull() & col("error").isNull()
    combined = _with_prediction_errors(stored, expected).unionByName(
        expected, allowMissingColumns=True
    )
    entity_stats = combined.groupBy(*RUN_ENTITY_KEY).agg(
        total("due_rows").alias("due"),
        total("stored_rows").alias("stored"),
        total(when(is_mismatch, col("stored_rows"))).alias("wrong"),
        F.max("error").alias("error"),
        get_bounds(is_mismatch).alias("wrong_ends"),
        get_bounds(col("due_rows").isNotNull()).alias("due_ends"),
    )
    max_mismatch_error = array_max(
        transform("wrong_ends", get_distance_to_nearest_bound)
    )
    return entity_stats.withColumn("error", greatest("error", max_mismatch_error))


def verify_predictions(
    runs: DataFrame, predictions: DataFrame, source: DataFrame, registry: Registry
) -> DataFrame:
    """Return each run's expected, stored, missing, surplus and mismatched row counts, and whether it ``passed``.

    ``largest_error`` is the maximum distance between stored and expected values for the same entity. Mismatched rows
    are measured against the entity's minimum or maximum expected values, whichever is closer.
    """

    def rescore(models: Sequence[Model]) -> DataFrame:
        scored_df = due_rows(
            model_inputs(runs, source, models), models
        ).withColumnRenamed("execution_id", "op_id")
        return scored_df.select(
            *_ENTITY_LABEL_KEY, "pred_probability", "pred_value", "probabilities"
        )

    expected_counts = _count_distinct_predictions(
        registry.in_passes(runs, rescore), "probabilities", "due_rows"
    )
    stored_df = with_stored_probabilities(
        stored_rows(predictions, runs, "task_type", "labels")
    )
    stored_counts = _count_distinct_predictions(
        stored_df, "stored_probabilities", "stored_rows"
    )
    entity_stats = _compare_by_entity(stored_counts, expected_counts).unionByName(
        runs.select("op_id"), allowMissingColumns=True
    )
    run_stats = entity_stats.groupBy("op_id").agg(
        total("due").alias("due_rows"),
        total("stored").alias("stored_rows"),
        total(expr("greatest(due - stored, 0)")).alias("missing_rows"),
        total(expr("greatest(stored - due, 0)")).alias("surplus_rows"),
        total(expr("IF(due > 0, wrong, 0)")).alias("wrong_rows"),
        F.max("error").alias("largest_error"),
    )
    return run_stats.withColumn(
        "passed", expr("missing_rows + surplus_rows + wrong_rows = 0")
    )
