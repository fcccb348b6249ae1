"""Compute predictions and explanations without a shuffle. Trees are broadcast once and evaluated on Arrow batches.

The scoring functions take a sequence of models. With more than one, the ``model_ref`` column selects each row's model.
A model with too many nodes for one broadcast is applied in groups of trees, with a checkpoint between groups.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    when,
)

from coppice.errors import require
from coppice.functions.arrow import from_columns, to_columns
from coppice.functions.columns import feature_vector, string_array_literal
from coppice.models.contributions import compute_contributions
from coppice.models.mllib import predict_with_mllib
from coppice.models.model import FEATURES, Model, with_features
from coppice.models.registry import NODES_PER_PASS
from coppice.models.tasks import BINARY, MULTICLASS, Task
from coppice.models.trees import Ensemble
from coppice.operators.selection import require_columns
from coppice.session import checkpoint, ship_package

PREDICTION_SCHEMA = "struct<margin:double,probabilities:array<double>,pred_code:int>"
EXPLANATION_SCHEMA = (
    "struct<class_code:int,base_value:double,shap_values:array<double>>"
)
EXPLAIN_MODES = EXACT, APPROXIMATE = ("exact", "approximate")
_PARTIAL_SUMS_COLUMN = "_earlier_sums"


class _CounterAccumulatorParam(AccumulatorParam):
    def zero(self, value: Counter) -> Counter:
        return Counter()

    def addInPlace(self, acc: Counter, other: Counter) -> Counter:
        acc.update(other)
        return acc


class RowCounter:
    """Counts scored rows per non-null ``key``. Task retries can overcount, so use it only for progress reporting."""

    def __init__(self, spark: SparkSession, key: Column):
        self.key = key
        self.counts = spark.sparkContext.accumulator(
            Counter(), _CounterAccumulatorParam()
        )


class _TreeScorer(NamedTuple):
    """Executor-side scorer for a boosted model. Its methods map a batch of rows to the fields of a result struct.

    ``partial_sums`` holds the totals from the model's previous tree groups, if any. Its axes are (output, component,
    row), where the components are the margin, the base value and each feature's contribution.
    """

    ensemble: Ensemble
    task: Task
    positive_code: int
    width: int

    def _margins(self, columns: np.ndarray, partial_sums: np.ndarray) -> np.ndarray:
        return self.ensemble.margins(columns) + (
            partial_sums[:, 0] if partial_sums.size else 0
        )

    def carry(
        self, columns: np.ndarray, partial_sums: np.ndarray, mode: str | None
    ) -> dict:
        sums = np.zeros(
            (self.task.outputs, 2 + self.width if mode else 1, columns.shape[1])
        )
        sums[:, 0] = self.ensemble.margins(columns)
        for output in range(self.task.outputs) if mode else ():
            sums[output, 1], sums[output, 2:] = compute_contributions(
                self.ensemble, output, columns, exact=mode == EXACT
            )
        return {
            "sums": from_columns(
                (sums + (partial_sums if partial_sums.size else 0)).reshape(
                    -1, columns.shape[1]
                )
            )
        }

    def predict(
        self, columns: np.ndarray, partial_sums: np.ndarray, mode: None
    ) -> dict:
        margins = self._margins(columns, partial_sums)
        probabilities = self.task.probabilities(margins)
        class_codes = probabilities.argmax(axis=0) if self.task.classifies else None
        return {
            "margin": self.task.loss.value(margins.max(axis=0)),
            "probabilities": from_columns(probabilities),
            "pred_code": _class_codes_to_arrow(class_codes, columns.shape[1]),
        }

    def explain(
        self, columns: np.ndarray, partial_sums: np.ndarray, mode: str | None
    ) -> dict:
        num_rows = columns.shape[1]
        class_codes = None
        output_indices = np.zeros(num_rows, int)
        if self.task.kind == BINARY:
            class_codes = np.full(num_rows, self.positive_code)
        elif self.task.kind == MULTICLASS and mode:
            class_codes = output_indices = self.task.probabilities(
                self._margins(columns, partial_sums)
            ).argmax(axis=0)

        base_values = np.zeros(num_rows)
        shap_values = np.zeros((self.width if mode else 0, num_rows))
        for output in np.unique(output_indices) if mode else ():
            mask = output_indices == output
            base_values[mask], shap_values[:, mask] = compute_contributions(
                self.ensemble,
                output,
                columns.compress(mask, axis=1),
                exact=mode == EXACT,
            )
            if partial_sums.size:
                base_values[mask] += partial_sums[output, 1, mask]
                shap_values[:, mask] += partial_sums[output, 2:][:, mask]
        if self.task.kind == BINARY and self.positive_code == 0:
            # Subtract from zero instead of negating to avoid producing -0.0.
            base_values = 0 - base_values
            shap_values = 0 - shap_values
        return {
            "class_code": _class_codes_to_arrow(class_codes, num_rows),
            "base_value": base_values,
            "shap_values": from_columns(shap_values),
        }


def _class_codes_to_arrow(class_codes: np.ndarray | None, num_rows: int) -> pa.Array:
    return (
        pa.nulls(num_rows, pa.int32())
        if class_codes is None
        else pa.array(class_codes, pa.int32())
    )


def per_model_value(
    models: Sequence[Model], value_fn: Callable[[Model], Column], data_type: str
) -> Column:
    """Build a column that evaluates to ``value_fn(model)`` for each row's model."""
    if len(models) == 1:
        return value_fn(models[0]).cast(data_type)
    case_expr = when(lit(False), None)
    for model in models:
        case_expr = case_expr.when(col("model_ref") == model.ref, value_fn(model))
    return case_expr.cast(data_type)


def explode_by_model(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Explode each row into one per model, adding ``model_ref`` and the feature vector, so models share one scan."""
    require_columns(df, (name for model in models for name in model.input_names))
    model_inputs = array(
        *(struct(lit(model.ref), feature_vector(model.input_names)) for model in models)
    )
    return df.select(
        "*",
        inline(
            model_inputs.cast(
                f"array<struct<model_ref:string,{FEATURES}:array<float>>>"
            )
        ),
    )


def _with_model_features(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    if FEATURES in df.columns:
        return df
    if len(models) == 1:
        return with_features(df, models[0].input_names, models[0].preprocessor)
    require(
        not any(model.preprocessor for model in models),
        "model: a model with a preprocessor is scored alone",
    )
    require_columns(df, (name for model in models for name in model.input_names))
    return df.withColumn(
        FEATURES,
        per_model_value(
            models, lambda model: feature_vector(model.input_names), "array<float>"
        ),
    )


def _apply_tree_udf(
    spark: SparkSession,
    models: Sequence[Model],
    method: Callable[..., dict],
    mode_index: Column,
    partial_sums: Column,
    data_type: str,
    counter: RowCounter | None = None,
) -> Column:
    """Build a struct column by applying a ``_TreeScorer`` method with each row's model and explanation mode."""
    num_nodes = sum(len(tree.nodes) for model in models for tree in model.learner.trees)
    require(
        len(models) == 1 or num_nodes <= NODES_PER_PASS,
        "models: too many nodes to broadcast",
        "MODEL_LOAD_FAILED",
    )
    ship_package(spark)
    broadcast_scorers = spark.sparkContext.broadcast(
        [
            _TreeScorer(
                model.learner, model.task, model.positive_code, len(model.feature_names)
            )
            for model in models
        ]
    )
    modes = (None, *EXPLAIN_MODES)
    row_counts = counter and counter.counts

    def evaluate_batch(
        group_ids: pa.Array, vectors: pa.Array, sums: pa.Array, counter_keys: pa.Array
    ) -> pa.Array:
        group_ids = group_ids.to_numpy()
        results = []
        for group_id in np.unique(group_ids).tolist():
            scorer = broadcast_scorers.value[group_id // len(modes)]
            mask = group_ids == group_id
            columns = to_columns(vectors.filter(mask), scorer.width)
            group_sums = sums.filter(mask)
            sums_by_output = to_columns(group_sums, len(group_sums[0])).reshape(
                scorer.task.outputs, -1, len(group_sums)
            )
            fields = method(
                scorer, columns, sums_by_output, modes[group_id % len(modes)]
            )
            results.append(
                pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
        if row_counts is not None:
            row_counts.add(
                Counter(
                    dict(
                        map(
                            dict.values,
                            counter_keys.drop_null().value_counts().to_pylist(),
                        )
                    )
                )
            )
        inverse_permutation = np.argsort(np.argsort(group_ids, kind="stable"))
        return pa.concat_arrays(results).take(inverse_permutation)

    model_refs = [model.ref for model in models]
    group_id_col = (
        per_model_value(models, lambda model: lit(model_refs.index(model.ref)), "int")
        * len(modes)
        + mode_index
    )
    key = counter.key if counter else lit(None)
    # Mark the UDF as nondeterministic to prevent filter pushdown on its result, which would evaluate the trees twice.
    return arrow_udf(evaluate_batch, data_type).asNondeterministic()(
        group_id_col, FEATURES, partial_sums, key.cast("string")
    )


def _with_tree_results(
    df: DataFrame,
    output_column: str,
    models: Sequence[Model],
    method: Callable[..., dict],
    mode_index: Column,
    data_type: str,
    counter: RowCounter | None = None,
) -> DataFrame:
    """Add the struct from ``_apply_tree_udf`` as ``output_column`` and drop the feature vector."""
    spark = df.sparkSession
    partial_sums = array().cast("array<double>")
    if len(models) == 1:
        *leading_groups, last_group = models[0].learner.in_groups(NODES_PER_PASS)
        for group in leading_groups:
            partial_models = [replace(models[0], learner=group)]
            sums = _apply_tree_udf(
                spark,
                partial_models,
                _TreeScorer.carry,
                mode_index,
                partial_sums,
                "struct<sums:array<double>>",
            )["sums"]
            df = df.withColumn(_PARTIAL_SUMS_COLUMN, sums)
            partial_sums = col(_PARTIAL_SUMS_COLUMN)
            df = df if df.isStreaming else checkpoint(df)
        models = [replace(models[0], learner=last_group)]
    results = _apply_tree_udf(
        spark, models, method, mode_index, partial_sums, data_type, counter
    )
    return df.withColumn(output_column, results).drop(FEATURES, _PARTIAL_SUMS_COLUMN)


def predict(
    df: DataFrame, models: Sequence[Model], counter: RowCounter | None = None
) -> DataFrame:
    """Add ``margin``, ``probabilities`` (indexed by class code) and ``pred_code``.

    ``pred_code`` is the most probable class, with ties broken by the lowest code. For regression, ``margin`` is the
    predicted value on the label's scale, ``probabilities`` is empty and ``pred_code`` is null. Only rows scored by
    boosted trees are added to ``counter``.
    """
    df = _with_model_features(df, models)
    if len(models) == 1 and not models[0].is_boosted:
        return predict_with_mllib(df, models[0]).drop(FEATURES)
    predictions_df = _with_tree_results(
        df,
        "_prediction",
        models,
        _TreeScorer.predict,
        lit(0),
        PREDICTION_SCHEMA,
        counter,
    )
    return predictions_df.select("*", "_prediction.*").drop("_prediction")


def explain(df: DataFrame, models: Sequence[Model], mode: Column) -> DataFrame:
    """Add an ``explanation`` struct column, which is null unless ``mode`` is 'exact' or 'approximate'.

    Its ``base_value`` and ``shap_values`` (in model feature order) sum to the raw margin of ``class_code``, which is
    the positive class for binary models, the predicted class for multiclass models, and null for regression.
    """
    mode_index = coalesce(
        array_position(string_array_literal(EXPLAIN_MODES), mode.cast("string")), lit(0)
    )
    df = _with_model_features(df, models)
    explained_df = _with_tree_results(
        df, "explanation", models, _TreeScorer.explain, mode_index, EXPLANATION_SCHEMA
    )
    return explained_df.withColumn(
        "explanation", when(mode_index > 0, col("explanation"))
    )


def positive_code(models: Sequence[Model]) -> Column:
    return per_model_value(models, lambda model: lit(model.positive_code), "int")


def positive_probability(models: Sequence[Model]) -> Column:
    """Return the positive class probability from the output of ``predict``."""
    return get("probabilities", positive_code(models))


def decode_label(class_code: Column, models: Sequence[Model]) -> Column:
    """Return the label for a class code, falling back to the code as a string."""
    labels = per_model_value(
        models, lambda model: string_array_literal(model.class_labels), "array<string>"
    )
    return coalesce(get(labels, class_code), class_code.cast("string"))


def with_binary_metric_inputs(
    predictions_df: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Add the input columns for binary classification metrics. ``predictions_df`` must include ``label_code``."""
    return predictions_df.withColumns(
        {
            "score": positive_probability(models),
            "is_positive": col("label_code") == positive_code(models),
            "predicted_positive": col("pred_code") == positive_code(models),
        }
    )
