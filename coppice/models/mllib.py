"""Train and apply MLlib random forest, logistic regression and k-means models on imputed features."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform, when

from coppice.errors import require
from coppice.functions.draws import DEFAULT_SEED
from coppice.models.model import FEATURES, Model
from coppice.models.tasks import CLUSTERING, REGRESSION, Task
from coppice.operators.skew import min_shuffle_partitions
from coppice.session import checkpoint

_VECTOR_COLUMN = "_vector"
_PREDICTION_COLUMN = "_output"
_PROBABILITY_COLUMN = "_chances"
_RAW_PREDICTION_COLUMN = "_raw_output"
_MAX_CONCURRENT_KMEANS_RUNS = 8

# For each algorithm key, maps request hyperparameter names to (MLlib parameter name, default value).
_RANDOM_FOREST_PARAMS = {
    "n_estimators": ("numTrees", 100),
    "max_depth": ("maxDepth", 6),
    "subsample": ("subsamplingRate", 1.0),
    "min_samples_leaf": ("minInstancesPerNode", 1),
    "max_features": ("featureSubsetStrategy", "auto"),
}
HYPER_PARAMETERS = {
    "random_forest": _RANDOM_FOREST_PARAMS,
    "random_forest_reg": _RANDOM_FOREST_PARAMS,
    "logistic_regression": {
        "reg_lambda": ("regParam", 0.01),
        "max_iter": ("maxIter", 100),
    },
    "kmeans": {
        "n_clusters": ("k", 8),
        "max_iter": ("maxIter", 50),
        "n_init": ("starts", 4),
    },
}


@dataclass(frozen=True)
class MllibParams:
    """An algorithm key and its hyperparameters. Unknown hyperparameters raise an error."""

    algorithm: str
    values: Mapping[str, object]
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        param_specs = HYPER_PARAMETERS[self.algorithm]
        require(
            self.values.keys() <= param_specs.keys(),
            "algorithm.hyper_params: unknown parameter",
        )

    @property
    def settings(self) -> dict[str, object]:
        """The estimator's keyword arguments, using MLlib parameter names."""
        param_specs = HYPER_PARAMETERS[self.algorithm].items()
        resolved = {
            mllib_name: self.values.get(name, default)
            for name, (mllib_name, default) in param_specs
        }
        return resolved | {
            "featuresCol": _VECTOR_COLUMN,
            "predictionCol": _PREDICTION_COLUMN,
        }


def _dense_vector() -> Column:
    """Convert the feature array to a dense vector, replacing nulls with zero.

    A feature is still null only if it had no value to impute with. As a constant, it doesn't affect the model.
    """
    return array_to_vector(transform(FEATURES, lambda value: coalesce(value, lit(0.0))))


def _fit_best_kmeans(
    train_df: DataFrame, seed: int, starts: int, **settings
) -> KMeansModel:
    """Return the lowest-cost model of several k-means runs, since one run can converge to a poor local optimum."""
    estimators = [
        KMeans(seed=seed + run_index, initSteps=3, **settings)
        for run_index in range(starts)
    ]
    fit_fns = [
        inheritable_thread_target(train_df.sparkSession)(estimator.fit)
        for estimator in estimators
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_KMEANS_RUNS) as pool:
        futures = [pool.submit(fit_fn, train_df) for fit_fn in fit_fns]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )


def _build_supervised_estimator(params: MllibParams) -> Estimator:
    if params.algorithm == "random_forest_reg":
        return RandomForestRegressor(seed=params.seed, **params.settings)
    settings = params.settings | {
        "probabilityCol": _PROBABILITY_COLUMN,
        "rawPredictionCol": _RAW_PREDICTION_COLUMN,
    }
    if params.algorithm == "random_forest":
        return RandomForestClassifier(seed=params.seed, **settings)
    return LogisticRegression(standardization=False, tol=1e-7, **settings)


def fit_with_mllib(
    df: DataFrame, key: str, task: Task, num_features: int, params: MllibParams
) -> PipelineModel:
    """Fit an MLlib model on the feature vectors in ``df``. Supervised tasks also use the ``label`` column."""
    required_columns = [FEATURES] if task.kind == CLUSTERING else [FEATURES, "label"]
    # MLlib samples by row position, so partition and sort by key to make sampling deterministic.
    df = checkpoint(
        df.repartition(min_shuffle_partitions(df.sparkSession), key)
        .sortWithinPartitions(key)
        .select(*required_columns)
    )

    # Feature and class counts in the metadata save MLlib two passes and preserve classes absent from the data.
    vector = _dense_vector().alias(
        _VECTOR_COLUMN, metadata={"ml_attr": {"num_attrs": num_features}}
    )
    if task.kind == CLUSTERING:
        return PipelineModel(
            [_fit_best_kmeans(df.select(vector), params.seed, **params.settings)]
        )
    label_metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": task.classes}}
        if task.classifies
        else {}
    )
    train_df = df.select(vector, col("label").alias("label", metadata=label_metadata))
    return PipelineModel([_build_supervised_estimator(params).fit(train_df)])


def predict_with_mllib(df: DataFrame, model: Model) -> DataFrame:
    """Add ``margin``, ``probabilities`` and ``pred_code``. For clustering, the code is the nearest centroid's index."""
    transformed_df = model.learner.transform(
        df.withColumn(_VECTOR_COLUMN, _dense_vector())
    )
    is_regression = lit(model.task.kind == REGRESSION)
    output_columns = {
        "margin": when(is_regression, col(_PREDICTION_COLUMN).cast("double")),
        "probabilities": (
            vector_to_array(_PROBABILITY_COLUMN)
            if model.task.classifies
            else array().cast("array<double>")
        ),
        "pred_code": when(~is_regression, col(_PREDICTION_COLUMN).cast("int")),
    }
    return transformed_df.withColumns(output_columns).drop(
        _VECTOR_COLUMN, _PREDICTION_COLUMN, _PROBABILITY_COLUMN, _RAW_PREDICTION_COLUMN
    )
