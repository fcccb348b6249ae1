"""End-to-end training jobs. Each writes a published model, a report and events to its workspace."""

import json
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coppice.events.lifecycle import TRAINING
from coppice.functions.columns import feature_vector, string_array_literal
from coppice.models.bundle import TREES_FILE
from coppice.models.tasks import BINARY, MULTICLASS, REGRESSION
from coppice.operators.joins import Relation
from coppice.operators.selection import Filter
from coppice.operators.splitting import SPLIT_COLUMN
from coppice.plans.execution import run_request
from coppice.plans.pivot import PivotReadSpec
from coppice.plans.service import Service
from coppice.plans.settings import ENTITY
from coppice.plans.side_by_side import side_by_side
from coppice.plans.training import load_scored_entities
from coppice.protocol.composing import (
    Pivot,
    Source,
    Target,
    build_scoring_request,
    build_training_request,
)
from coppice.queries.preparation import JOINED_SOURCE
from coppice.queries.scoring import run_scoring_request
from coppice.queries.tables import (
    CHURN_LABELS,
    MEASURE_COLUMNS,
    RESULT_TABLE,
    SOURCE_TABLE,
    TIER_LABELS,
    read_first_source_rows,
    build_local_service,
)
from coppice.sources.schemas import FEATURES

CHURN_TARGET = Target("churn", BINARY, CHURN_LABELS, positive_label="leave")
HAS_CHURN_LABEL = Filter("churn", "IN", CHURN_LABELS)
_BINARY_EVALUATION_CONFIG = {
    "primary_metric": "auc",
    "artifacts": {"roc_curve": True, "threshold_analysis": True},
}


def _build_source(*filters: Filter) -> Source:
    return Source([SOURCE_TABLE], "entity_id", filters)


def _shallow_tree_params(rounds: int) -> dict:
    return {"n_estimators": rounds, "max_depth": 3, "learning_rate": 0.3}


def _train_and_publish(service: Service, request: dict) -> dict:
    """Run a training request and return the model manifest."""
    return run_request(
        service, TRAINING, request["job_id"], json.dumps(request)
    ).result()["artifact_manifest"]


def _train(service: Service, request: dict) -> DataFrame:
    _train_and_publish(service, request)
    return load_scored_entities(service, request["job_id"]).withColumnRenamed(
        ENTITY, "entity_id"
    )


def _select_class_probability(class_index: int, scored_df: DataFrame) -> DataFrame:
    return scored_df.selectExpr(
        "entity_id",
        SPLIT_COLUMN,
        "label AS label_code",
        f"probabilities[{class_index}] AS probability",
    )


def _build_churn_request(
    job_id: str, source: Source, features: Sequence[str], rounds: int, **kwargs
) -> dict:
    tree_params = _shallow_tree_params(rounds)
    return build_training_request(
        job_id,
        ("churn", "v4"),
        source,
        features,
        CHURN_TARGET,
        tree_params,
        evaluation=_BINARY_EVALUATION_CONFIG,
        **kwargs,
    )


def train_binary_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a churn model on all features since February. Return each entity's split, label and churn probability."""
    source = _build_source(Filter("stat_month", ">=", ("202502",)), HAS_CHURN_LABEL)
    request = _build_churn_request("train-binary", source, FEATURES, rounds=20)
    return _select_class_probability(
        1, _train(build_local_service(spark, data_dir, output_dir), request)
    )


def train_multiclass_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tier model on the measure columns. Return each entity's split, label, probabilities and prediction."""
    source = _build_source(Filter("tier", "IN", TIER_LABELS))
    target = Target("tier", MULTICLASS, TIER_LABELS)
    eval_config = {"primary_metric": "accuracy"}
    request = build_training_request(
        "train-multiclass",
        ("tier", "v3"),
        source,
        MEASURE_COLUMNS,
        target,
        _shallow_tree_params(10),
        evaluation=eval_config,
    )
    pred_label = string_array_literal(TIER_LABELS)[col("pred_code")].alias("pred_label")
    scored_df = _train(build_local_service(spark, data_dir, output_dir), request)
    return scored_df.select(
        "entity_id",
        SPLIT_COLUMN,
        col("label").alias("label_code"),
        "probabilities",
        pred_label,
    )


def train_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a spend model with a time-ordered split. Return each entity's split, actual spend and predicted spend."""
    source = _build_source(
        Filter("next_spend", ">=", (-sys.float_info.max,)),
        Filter("next_spend", "<=", (sys.float_info.max,)),
        Filter("observed_at", "IS NOT NULL"),
    )
    sections = {
        "data_split": {"strategy": "TIME_ORDERED"},
        "evaluation": {"primary_metric": "rmse"},
    }
    target = Target("next_spend", REGRESSION)
    request = build_training_request(
        "train-regression",
        ("spend", "v3"),
        source,
        FEATURES,
        target,
        _shallow_tree_params(20),
        **sections,
    )
    scored_df = _train(build_local_service(spark, data_dir, output_dir), request)
    return scored_df.selectExpr(
        "entity_id", SPLIT_COLUMN, "label AS next_spend", "margin AS prediction"
    )


def train_balanced_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all fraud cases, undersampling non-fraud entities to a 4:1 ratio. Return the non-fraud probability."""
    fraud_count = (
        read_first_source_rows(spark, data_dir, ["fraud"])
        .filter(col("fraud") == 1)
        .count()
    )
    request = build_training_request(
        "train-balanced",
        ("fraud", "v2"),
        _build_source(),
        MEASURE_COLUMNS,
        Target("fraud", BINARY, positive_label=0),
        _shallow_tree_params(10),
        quotas={0: 4 * fraud_count, 1: fraud_count},
        evaluation=_BINARY_EVALUATION_CONFIG,
    )
    return _select_class_probability(
        0, _train(build_local_service(spark, data_dir, output_dir), request)
    )


def train_oversampled_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fraud model on a SMOTE-balanced training split. Synthetic rows are not evaluated or returned."""
    request = build_training_request(
        "train-oversampled",
        ("fraud", "v3"),
        _build_source(Filter("fraud", "IN", (0, 1))),
        MEASURE_COLUMNS,
        Target("fraud", BINARY),
        _shallow_tree_params(10),
        data_sampling={
            "class_balance": {
                "strategy": "OVERSAMPLE_SMOTE",
                "oversample_config": {"method": "SMOTE"},
            }
        },
        data_split={"stratify": True},
        evaluation={"primary_metric": "recall"},
    )
    return _select_class_probability(
        1, _train(build_local_service(spark, data_dir, output_dir), request)
    )


def train_joined_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a churn model on preprocessed features from three joined tables, using a stratified split."""
    categorical_columns = ["tariff", "t1.segment"]
    request = _build_churn_request(
        "train-joined",
        replace(JOINED_SOURCE, filters=[HAS_CHURN_LABEL]),
        [*FEATURES[:12], "t1.seats", "t2.unit_price", *categorical_columns],
        rounds=10,
        treatments=dict.fromkeys(categorical_columns, {"encoding_method": "ONE_HOT"}),
        feature_engineering={
            "default_missing_value_strategy": "MEAN",
            "default_scaling_method": "STANDARD",
        },
        data_split={"stratify": True},
    )
    return _select_class_probability(
        1, _train(build_local_service(spark, data_dir, output_dir), request)
    )


def train_publish_score_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = "202506",
) -> DataFrame:
    """Train and publish a churn model on earlier months, then score ``month`` using only the published artifacts."""
    service = build_local_service(spark, data_dir, output_dir)
    training_source = _build_source(
        Filter("stat_month", "<", (month,)), HAS_CHURN_LABEL
    )
    manifest = _train_and_publish(
        service,
        _build_churn_request("train-past", training_source, MEASURE_COLUMNS, 10),
    )
    scoring_source = _build_source(Filter("stat_month", "=", (month,)))
    request = build_scoring_request(
        "train-then-score",
        manifest,
        BINARY,
        scoring_source,
        MEASURE_COLUMNS,
        RESULT_TABLE,
        decision_threshold=0.5,
    )
    results_df = run_scoring_request(service, request)
    return results_df.select(
        "entity_id",
        "pred_label",
        "pred_probability",
        "execution_id",
        "model_id",
        "version_id",
    )


def train_pivot_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on five months of usage to predict a large data reading in June, then score the window one month later.

    Return each account's split and label, plus its monthly totals and predicted probability for both windows.
    """
    service = build_local_service(spark, data_dir, output_dir)
    amount_column = "t1.amount"
    relations = [Relation("t0", "t1", "LEFT", (("account_id", "account_id"),))]
    source = Source(["accounts", "meter_readings"], "account_id", relations=relations)
    is_finite = Filter(amount_column, "<=", (sys.float_info.max,))
    training_window = Pivot(
        "t1.read_at",
        date(2025, 1, 1),
        "MONTH",
        periods=5,
        series="t1.metric",
        series_values=["data", "calls", "texts"],
        filters=[Filter(amount_column, ">=", (0.0,)), is_finite],
        target_filters=[
            Filter("t1.metric", "=", ("data",)),
            Filter(amount_column, ">=", (20.0,)),
            is_finite,
        ],
        target_aggregation="ANY",
    )
    target = Target(f"{amount_column} AS large_reading", BINARY)
    tree_params = _shallow_tree_params(10)
    training_request = build_training_request(
        "train-pivot",
        ("usage", "v1"),
        source,
        [amount_column],
        target,
        tree_params,
        pivot=training_window,
        evaluation=_BINARY_EVALUATION_CONFIG,
    )
    manifest = _train_and_publish(service, training_request)
    scoring_window = replace(training_window, start=date(2025, 2, 1))
    scoring_request = build_scoring_request(
        "score-pivot",
        manifest,
        BINARY,
        source,
        [amount_column],
        RESULT_TABLE,
        pivot=scoring_window,
    )
    next_scores_df = run_scoring_request(service, scoring_request).selectExpr(
        f"bigint(entity_id) AS {ENTITY}", "pred_probability"
    )

    def read_monthly_totals(start: date, output_column: str) -> DataFrame:
        read_spec = replace(
            PivotReadSpec.from_request(
                scoring_request["input"], scoring_request["input"], "query"
            ),
            start=start,
        )
        pivoted_df = read_spec.rows(
            service.catalog,
            {column: column for column in (ENTITY, *read_spec.layout.names)},
        )
        return pivoted_df.select(
            ENTITY,
            feature_vector(read_spec.layout.names, "double").alias(output_column),
        )

    dfs_to_join = (
        read_monthly_totals(training_window.start, "features"),
        read_monthly_totals(scoring_window.start, "next_features"),
        next_scores_df,
    )
    joined_df = reduce(
        lambda acc, df: acc.join(df, ENTITY),
        dfs_to_join,
        load_scored_entities(service, "train-pivot"),
    )
    return joined_df.selectExpr(
        f"{ENTITY} AS account_id",
        SPLIT_COLUMN,
        "label AS label_code",
        "features",
        "next_features",
        "probabilities[1] AS probability",
        "pred_probability AS next_probability",
    )


def boosting_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a churn model with a base score, leaf and step limits, and column subsampling. Return its tree nodes."""
    tree_params = {
        "n_estimators": 10,
        "max_depth": 6,
        "max_leaves": 24,
        "grow_policy": "lossguide",
        "base_score": 0.2,
        "max_delta_step": 0.7,
        "colsample_bylevel": 0.25,
        "colsample_bynode": 0.75,
    }
    train_only_split = {"train_ratio": 1, "validation_ratio": 0, "test_ratio": 0}
    request = build_training_request(
        "train-limited",
        ("churn", "limited"),
        _build_source(HAS_CHURN_LABEL),
        MEASURE_COLUMNS,
        CHURN_TARGET,
        tree_params,
        data_split=train_only_split,
    )
    storage = _train_and_publish(
        build_local_service(spark, data_dir, output_dir), request
    )["storage"]
    node_split_columns = [
        "feature_index",
        "split_value",
        "default_left",
        "left_node",
        "right_node",
    ]
    nodes_df = spark.read.parquet(
        f"{storage['bucket']}/{storage['prefix']}{TREES_FILE}"
    )
    return nodes_df.select(
        "tree_no", "node_no", *node_split_columns, "leaf_value", "cover"
    )


def boosting_objectives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train spend models with median, 0.9 quantile and Tweedie objectives, and score every entity with each."""
    service = build_local_service(spark, data_dir, output_dir)
    target = Target("next_spend", REGRESSION)
    source = _build_source(
        Filter("next_spend", ">=", (0.0,)),
        Filter("next_spend", "<=", (sys.float_info.max,)),
    )
    objectives = {
        "median": {"objective": "reg:absoluteerror"},
        "upper": {"objective": "reg:quantileerror", "quantile_alpha": 0.9},
        "tweedie": {"objective": "reg:tweedie", "tweedie_variance_power": 1.5},
    }
    requests = (
        build_training_request(
            name,
            ("spend", name),
            source,
            MEASURE_COLUMNS,
            target,
            _shallow_tree_params(20) | params,
        )
        for name, params in objectives.items()
    )
    side_by_side(
        spark, (partial(_train_and_publish, service, request) for request in requests)
    )
    scored_dfs = (
        load_scored_entities(service, name).withColumn(
            "objective", lit(params["objective"])
        )
        for name, params in objectives.items()
    )
    return reduce(DataFrame.union, scored_dfs).selectExpr(
        "objective",
        f"{ENTITY} AS entity_id",
        SPLIT_COLUMN,
        "label AS next_spend",
        "margin AS prediction",
    )
