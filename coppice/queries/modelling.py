"""Training jobs for early stopping, checkpoint resume, hyperparameter tuning, cross-validation and MLlib models."""

from collections.abc import Iterable, Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    map_from_arrays,
    zip_with,
)

from coppice.functions.columns import is_finite
from coppice.functions.draws import DEFAULT_SEED
from coppice.models.binning import PART_COLUMN, TrainingSet, build_training_set
from coppice.models.booster import BoostingState, FitSpec
from coppice.models.boosting import boost
from coppice.models.bundle import publish_model
from coppice.models.checkpoints import load_checkpoint, save_checkpoint
from coppice.models.folds import build_fold_fit_specs
from coppice.models.mllib import MllibParams, fit_with_mllib
from coppice.models.model import FEATURES, Model, with_features
from coppice.models.params import BoostingParams
from coppice.models.scoring import with_binary_metric_inputs, predict
from coppice.models.tasks import BINARY, CLUSTERING, REGRESSION, Task
from coppice.models.tuning import (
    SearchBudget,
    ParamRange,
    Point,
    grid_points,
    random_points,
    search,
)
from coppice.operators.evaluation import binary_metrics
from coppice.operators.splitting import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    assign_folds,
    random_split,
    split_number,
)
from coppice.operators.treatments import FeatureTransform, fit_preprocessor
from coppice.plans.training_report import evaluate
from coppice.queries.tables import (
    CHURN_LABELS,
    COORDINATE_COLUMNS,
    MEASURE_COLUMNS,
    read_churn_entities,
    entities,
    has_finite_coordinates,
)
from coppice.session import resolve_output_folder
from coppice.sources.sinks import AppendTable

_CHURN_TASK = Task(BINARY, len(CHURN_LABELS))
_ROUND_METRICS_SCHEMA = (
    "round_no int, train_rows bigint, validation_rows bigint, progress_percent double, train_loss double, "
    "validation_loss double, validation_auc double"
)
_TRIAL_RESULT_SCHEMA = (
    "train_rows bigint, validation_rows bigint, validation_loss double, is_best boolean"
)


def _build_churn_model(state: BoostingState, version_id: str) -> Model:
    return Model(
        _CHURN_TASK,
        MEASURE_COLUMNS,
        state.ensemble,
        CHURN_LABELS,
        model_id="churn",
        version_id=version_id,
    )


def _build_churn_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build a training set with the train split as part 0 and validation as part 1, excluding the test split."""
    split_df = random_split(read_churn_entities(spark, data_dir), "entity_id").filter(
        col(SPLIT_COLUMN) != TEST
    )
    examples = with_features(split_df, MEASURE_COLUMNS).withColumn(
        PART_COLUMN, split_number()
    )
    return build_training_set(examples, "entity_id", _CHURN_TASK, len(MEASURE_COLUMNS))


def boosting_early_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train for up to 30 boosting rounds, stopping early if validation loss does not improve for three rounds.

    Metrics are appended to ``round_metrics`` after each round, and the best round's model is saved to ``model``.
    """
    folder = resolve_output_folder(spark, output_dir)
    training_set = _build_churn_training_set(spark, data_dir)
    params = BoostingParams(
        100, max_depth=4, learning_rate=0.5, early_stopping_rounds=3
    ).limited_to(30)
    table = AppendTable(folder / "round_metrics", _ROUND_METRICS_SCHEMA, "json")

    def append_metrics(model_index: int, state: BoostingState) -> None:
        latest_round = state.history[-1]
        record = {
            "round_no": latest_round.round_no,
            "train_rows": training_set.rows_in([0]),
            "validation_rows": training_set.rows_in([1]),
            "progress_percent": round(
                100 * latest_round.round_no / params.n_estimators, 1
            ),
            "train_loss": latest_round.train["loss"],
            "validation_loss": latest_round.validation["loss"],
            "validation_auc": latest_round.validation.get("auc"),
        }
        table.append_record(record, "metrics", str(latest_round.round_no))

    (final_state,) = boost(
        training_set, [FitSpec(params)], append_metrics, with_auc=True
    )
    publish_model(
        _build_churn_model(final_state.as_of_best_round(), "stopped"), folder / "model"
    )
    return table.read().withColumn(
        "is_best", col("round_no") == final_state.best.round_no
    )


def boosting_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train four of eight trees, then resume in a new run from the checkpoint saved in ``checkpoints``."""
    folder = resolve_output_folder(spark, output_dir) / "checkpoints"
    df = read_churn_entities(spark, data_dir)
    examples = with_features(df, MEASURE_COLUMNS).withColumn(PART_COLUMN, lit(0))

    def train_or_resume(n_estimators: int) -> Model:
        params = BoostingParams(n_estimators, max_depth=3, learning_rate=0.3)
        bins, initial_state = load_checkpoint(folder, MEASURE_COLUMNS) or (
            params.max_bin,
            None,
        )
        training_set = build_training_set(
            examples, "entity_id", _CHURN_TASK, len(MEASURE_COLUMNS), bins
        )
        (final_state,) = boost(
            training_set, [FitSpec(params, validation_parts=(), start=initial_state)]
        )
        save_checkpoint(folder, MEASURE_COLUMNS, training_set.bins, final_state)
        return _build_churn_model(final_state, f"after-{n_estimators}")

    for name, model in {
        "checkpoint_probability": train_or_resume(4),
        "probability": train_or_resume(8),
    }.items():
        df = predict(df, [model]).select(
            *df.columns, col("probabilities")[1].alias(name)
        )
    return df.selectExpr(
        "entity_id", "label AS label_code", "checkpoint_probability", "probability"
    )


def _tune(
    spark: SparkSession,
    data_dir: str,
    candidates: Iterable[Point],
    budget: SearchBudget,
    output_dir: str | None,
) -> DataFrame:
    """Run a hyperparameter search with six trees per trial; write ``trials`` and the best trial's ``model``."""
    folder = resolve_output_folder(spark, output_dir)
    training_set = _build_churn_training_set(spark, data_dir)
    result = search(
        partial(boost, training_set), BoostingParams(n_estimators=6), candidates, budget
    )
    publish_model(_build_churn_model(result.model, "tuned"), folder / "model")
    param_schema = ", ".join(
        f"{name} {'int' if type(value) is int else 'double'}"
        for name, value in result.best.point.items()
    )
    table = AppendTable(
        folder / "trials",
        f"trial_no int, {param_schema}, {_TRIAL_RESULT_SCHEMA}",
        "json",
    )
    for trial in result.trials:
        split_sizes = training_set.rows_in([0]), training_set.rows_in([1])
        values = (
            trial.trial_no,
            *trial.point.values(),
            *split_sizes,
            trial.validation_loss,
            trial is result.best,
        )
        table.append_record(
            dict(zip(table.schema.names, values)), "search", str(trial.trial_no)
        )
    return table.read()


def tune_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search three depths and two learning rates on one split; ``is_best`` marks the lowest validation loss."""
    search_space = [
        ParamRange("max_depth", 1, 3, step=1),
        ParamRange("learning_rate", 0.1, 0.5, step=0.4),
    ]
    return _tune(spark, data_dir, grid_points(search_space), SearchBudget(), output_dir)


def tune_random(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a seeded random search over four hyperparameters.

    The search stops after eight trials, or after three consecutive trials without improvement.
    """
    search_space = [
        ParamRange("max_depth", 2, 4),
        ParamRange("learning_rate", 0.2, 0.8, log_scale=True),
        ParamRange("subsample", 0.5, 1),
        ParamRange("reg_lambda", 0, 10),
    ]
    budget = SearchBudget(max_trials=8, patience=3)
    return _tune(
        spark, data_dir, random_points(search_space, DEFAULT_SEED), budget, output_dir
    ).drop("train_rows")


def cross_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Return each entity's out-of-fold churn probability and write per-fold and mean metrics to ``folds.json``."""
    folder = resolve_output_folder(spark, output_dir)
    folds_df = assign_folds(read_churn_entities(spark, data_dir), "entity_id", folds)
    params = BoostingParams(5, max_depth=3, learning_rate=0.3)
    fold_states = boost(
        *build_fold_fit_specs(
            with_features(folds_df, MEASURE_COLUMNS),
            "entity_id",
            _CHURN_TASK,
            len(MEASURE_COLUMNS),
            folds,
            params,
        )
    )
    models = [
        _build_churn_model(state, f"fold-{fold}")
        for fold, state in enumerate(fold_states)
    ]
    fold_model_ref = lit([model.ref for model in models])[col("fold_no")]
    predictions_df = predict(
        folds_df.withColumns({"model_ref": fold_model_ref, "label_code": col("label")}),
        models,
    )
    output_columns = [
        "entity_id",
        "fold_no",
        "label_code",
        "score",
        "is_positive",
        "predicted_positive",
    ]
    scored_df = (folder / "out_of_fold").save(
        with_binary_metric_inputs(predictions_df, models).select(*output_columns)
    )

    per_fold = sorted(
        binary_metrics(scored_df, ["fold_no"])
        .select("fold_no", "auc", "log_loss")
        .collect()
    )
    non_null_metrics = {
        name: [row[name] for row in per_fold if row[name] is not None]
        for name in ("auc", "log_loss")
    }
    means = {
        f"mean_{name}": fmean(values) if values else None
        for name, values in non_null_metrics.items()
    }
    (folder / "folds.json").create_json(
        {"folds": [row.asDict() for row in per_fold], **means}
    )
    return scored_df.selectExpr(
        "entity_id", "fold_no", "label_code", "score AS probability"
    )


def _fit_mllib(
    train_df: DataFrame,
    task: Task,
    features: Sequence[str],
    transform: FeatureTransform | None,
    params: MllibParams,
) -> Model:
    preprocessor = transform and fit_preprocessor(
        train_df, dict.fromkeys(features, transform)
    )
    examples = with_features(train_df, features, preprocessor)
    learner = fit_with_mllib(examples, "entity_id", task, len(features), params)
    labels = CHURN_LABELS if task == _CHURN_TASK else ()
    metadata = {"model_id": params.algorithm, "algorithm_key": params.algorithm}
    return Model(
        task, tuple(features), learner, labels, preprocessor=preprocessor, **metadata
    )


def _train_random_forest(
    df: DataFrame, task: Task, algorithm: str, output_dir: str | None
) -> DataFrame:
    """Fit 20 trees on the train split with means for missing values; write ``model`` and ``test_metrics.json``."""
    folder = resolve_output_folder(df.sparkSession, output_dir)
    split_df = random_split(df, "entity_id")
    params = MllibParams(
        algorithm, {"n_estimators": 20, "max_depth": 6, "max_features": "0.5"}
    )
    model = _fit_mllib(
        split_df.filter(col(SPLIT_COLUMN) == TRAIN),
        task,
        MEASURE_COLUMNS,
        FeatureTransform(fill=True),
        params,
    )
    publish_model(model, folder / "model")
    scored_df = (folder / "scored").save(
        predict(split_df, [model]).drop(*MEASURE_COLUMNS)
    )
    metrics, _ = evaluate(scored_df.filter(col(SPLIT_COLUMN) == TEST), model)
    (folder / "test_metrics.json").create_json(metrics)
    return scored_df


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest classifier and return each entity's split, label and churn probability."""
    scored_df = _train_random_forest(
        read_churn_entities(spark, data_dir), _CHURN_TASK, "random_forest", output_dir
    )
    return scored_df.selectExpr(
        "entity_id",
        SPLIT_COLUMN,
        "label AS label_code",
        "probabilities[1] AS probability",
    )


def train_random_forest_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest on next month's spend and return each entity's split, actual spend and prediction."""
    df = entities(
        spark, data_dir, [*MEASURE_COLUMNS, "next_spend"], is_finite(col("next_spend"))
    )
    scored_df = _train_random_forest(
        df.withColumn("label", col("next_spend")),
        Task(REGRESSION),
        "random_forest_reg",
        output_dir,
    )
    return scored_df.selectExpr(
        "entity_id", SPLIT_COLUMN, "next_spend", "margin AS prediction"
    )


def train_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge logistic regression for churn on eleven standardised features and return its coefficients."""
    features = MEASURE_COLUMNS[:11]
    transform = FeatureTransform(fill=True, scale=True)
    df = read_churn_entities(spark, data_dir, features)
    model = _fit_mllib(
        df,
        _CHURN_TASK,
        features,
        transform,
        MllibParams("logistic_regression", {"reg_lambda": 0.01}),
    )
    publish_model(model, resolve_output_folder(spark, output_dir) / "model")
    (lr_model,) = model.learner.stages
    coefficients = map_from_arrays(
        lit(["intercept", *features]),
        lit([lr_model.intercept, *lr_model.coefficients.toArray().tolist()]),
    )
    return spark.range(1).select(explode(coefficients).alias("term", "coefficient"))


def train_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Fit k-means on the first eight measures; return each entity's cluster and squared distance to its centroid."""
    points_df = entities(spark, data_dir, COORDINATE_COLUMNS).filter(
        has_finite_coordinates()
    )
    model = _fit_mllib(
        points_df,
        Task(CLUSTERING),
        COORDINATE_COLUMNS,
        None,
        MllibParams("kmeans", {"n_clusters": clusters}),
    )
    publish_model(model, resolve_output_folder(spark, output_dir) / "model")
    centroids = lit(
        [centroid.tolist() for centroid in model.learner.stages[0].clusterCenters()]
    )
    deltas = zip_with(
        FEATURES, centroids[col("pred_code")], lambda value, centroid: value - centroid
    )
    squared_dist = aggregate(deltas, lit(0.0), lambda acc, delta: acc + delta * delta)
    scored_df = with_features(predict(points_df, [model]), COORDINATE_COLUMNS)
    return scored_df.select(
        "entity_id",
        col("pred_code").alias("cluster_no"),
        squared_dist.alias("squared_distance"),
    )
