"""Build the training job report. Its size is bounded regardless of the input data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from coppice.models.model import FEATURES, Model, with_features
from coppice.models.scoring import with_binary_metric_inputs
from coppice.models.tasks import CLUSTERING, MULTICLASS
from coppice.operators import evaluation
from coppice.operators.correlation import pairwise_correlation
from coppice.operators.treatments import FeatureTransform
from coppice.plans.settings import LABEL
from coppice.plans.training_spec import TrainingSpec

# Maps evaluation column names to the metric names used in requests, where they differ.
_METRIC_NAMES = {
    "f1_score": "f1",
    "macro_f1": "f1",
    "macro_auc": "auc",
    "precision_score": "precision",
    "recall_score": "recall",
    "log_loss": "loss",
}
_CONFUSION_CELLS = ("tp", "fp", "tn", "fn")


def _extract_metrics(row: Row) -> dict[str, float]:
    """Return the row's non-null float metrics, sorted by name."""
    values = {
        _METRIC_NAMES.get(name, name): value
        for name, value in row.asDict().items()
        if isinstance(value, float)
    }
    return dict(sorted(values.items()))


def _to_column_lists(rows: Sequence[Row], *columns: str) -> dict[str, list]:
    return {name: [row[name] for row in rows] for name in columns}


def evaluate(
    scored_df: DataFrame, model: Model, artifacts: frozenset[str] = frozenset()
) -> tuple[dict[str, float], dict]:
    """Return metrics and details, such as the confusion matrix and curves, for predictions with a ``label`` column."""
    if model.task.kind == CLUSTERING:
        return {}, {
            "cluster_sizes": _to_column_lists(
                sorted(scored_df.groupBy("pred_code").count().collect()),
                "pred_code",
                "count",
            )
        }
    if not model.task.classifies:
        metrics = evaluation.regression_metrics(
            scored_df.withColumnRenamed("margin", "prediction")
        ).first()
        return _extract_metrics(metrics), {}

    scored_df = scored_df.withColumnRenamed(LABEL, "label_code")
    details = {"confusion_matrix": None, "roc_curve": None, "threshold_analysis": None}
    if model.task.kind == MULTICLASS:
        counts = [
            row.row_count
            for row in sorted(
                evaluation.confusion_counts(scored_df, model.class_labels).collect()
            )
        ]
        matrix = [
            counts[start : start + model.task.classes]
            for start in range(0, len(counts), model.task.classes)
        ]
        details["confusion_matrix"] = {"labels": model.class_labels, "matrix": matrix}
        return (
            _extract_metrics(evaluation.multiclass_metrics(scored_df).first()),
            details,
        )

    scored_df = with_binary_metric_inputs(scored_df, [model])
    metrics = evaluation.binary_metrics(scored_df).first()
    details["confusion_matrix"] = {cell: metrics[cell] for cell in _CONFUSION_CELLS}
    if "roc_curve" in artifacts:
        points = sorted(
            evaluation.downsample_roc_curve(evaluation.roc_points(scored_df)).collect()
        )
        details["roc_curve"] = _to_column_lists(points, "fpr", "tpr", "threshold")
    if "threshold_analysis" in artifacts:
        details["threshold_analysis"] = [
            row.asDict()
            for row in evaluation.threshold_sweep(scored_df).drop("step_no").collect()
        ]
    return _extract_metrics(metrics), details


def model_features(spec: TrainingSpec, model: Model) -> list[dict]:
    """List the model's features in model order, each with its source feature ID and transformation."""
    if model.preprocessor:
        lineage = [
            (feature.name, feature.treatment)
            for feature in model.preprocessor.features
            for _ in feature.output_names
        ]
    else:
        lineage = [(name, FeatureTransform()) for name in model.input_names]
    return [
        {
            "model_feature_index": index,
            "model_feature_name": name,
            "feature_id": spec.feature_ids[input_name],
            "transformation": "+".join(transform.methods) or "PASSTHROUGH",
        }
        for index, (name, (input_name, transform)) in enumerate(
            zip(model.feature_names, lineage)
        )
    ]


def _feature_importances(model: Model) -> list[float] | None:
    if not model.is_boosted:
        importances = getattr(model.learner.stages[0], "featureImportances", None)
        return None if importances is None else importances.toArray().tolist()
    return model.learner.gain_shares(len(model.feature_names)).tolist()


def feature_analysis(entities_df: DataFrame, spec: TrainingSpec, model: Model) -> dict:
    """Compute the feature importance ranking and the correlation matrix, each only if requested."""
    features = model_features(spec, model)
    analysis = {"importance_ranking": [], "correlation_matrix": None}
    if "feature_importance" in spec.evaluation.parts and (
        scores := _feature_importances(model)
    ):
        ranked = sorted(zip(scores, features), key=lambda pair: -pair[0])
        analysis["importance_ranking"] = [
            {
                "rank": rank,
                "feature_id": feature["feature_id"],
                "model_feature_name": feature["model_feature_name"],
                "importance_score": score,
            }
            for rank, (score, feature) in enumerate(ranked, start=1)
        ]
    if "correlation_matrix" in spec.evaluation.parts:
        indices = [str(index) for index in range(len(features))]
        vectors_df = with_features(entities_df, model.input_names, model.preprocessor)
        values_df = vectors_df.selectExpr(
            *(f"{FEATURES}[{index}] AS `{index}`" for index in indices)
        )
        matrix = [[None] * len(features) for _ in features]
        for i, j, _, correlation in pairwise_correlation(values_df, indices).collect():
            matrix[int(i)][int(j)] = matrix[int(j)][int(i)] = correlation
        analysis["correlation_matrix"] = {
            "features": model.feature_names,
            "matrix": matrix,
        }
    return analysis


def build_report(
    row_counts: dict[str, int], primary_name: str | None, result: dict, manifest: dict
) -> dict:
    """Assemble the full report. The summary's primary metric is ``None`` unless it was computed."""
    metrics = {
        entry["metric_name"]: entry["value"]
        for entry in result["evaluation"]["metrics"]
    }
    primary_metric = (
        {"name": primary_name, "value": metrics[primary_name]}
        if primary_name in metrics
        else None
    )
    return {
        "sample_rows": row_counts,
        "evaluation": metrics,
        "primary_metric": primary_name,
        "result_summary": {"primary_metric": primary_metric, "sample_rows": row_counts},
        "training_result": result,
        "artifact_manifest": manifest,
    }
