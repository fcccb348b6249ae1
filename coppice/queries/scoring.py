"""Score source rows with published models and explain the predictions."""

import json
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    from_json,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from coppice.events.lifecycle import SCORING, ending
from coppice.functions.columns import string_array_literal
from coppice.functions.json_values import Json, with_parsed_json
from coppice.models.bundle import publish_model
from coppice.models.model import Model
from coppice.models.registry import Registry, gain_importance
from coppice.models.results import RunOptions
from coppice.models.runs import (
    INPUT_KEY,
    local_runs,
    with_input_counts,
    with_row_counts,
)
from coppice.models.scoring import APPROXIMATE, EXACT, explain, decode_label
from coppice.operators.selection import Filter
from coppice.operators.skew import spread
from coppice.plans.current_scores import CurrentScores
from coppice.plans.execution import run_request
from coppice.plans.recovery import resume_scoring_runs
from coppice.plans.run_queue import process_pending_runs
from coppice.plans.scoring_sets import APPEND, START
from coppice.plans.service import Service, safe_folder_name
from coppice.plans.side_by_side import side_by_side
from coppice.protocol.composing import (
    Source,
    build_registry_manifest,
    build_scoring_request,
)
from coppice.queries.tables import (
    RESULT_TABLE,
    SOURCE_TABLE,
    build_local_service,
    source_rows,
)
from coppice.session import resolve_output_folder
from coppice.sources import schemas
from coppice.sources.catalog import read_table, stream_table
from coppice.sources.sinks import AppendTable
from coppice.streaming.runner import run_available_now
from coppice.streaming.scoring import append_scores

_PUBLISHED_MODEL_SCHEMA = (
    "execution_id string, model_ref string, manifest string, positive_code int"
)


def run_scoring_request(service: Service, request: dict) -> DataFrame:
    """Run a scoring request and return the rows that it appended to its result table."""
    receipt = run_request(
        service, SCORING, request["execution_id"], json.dumps(request)
    ).result()
    return service.results(request["output"]["table_name"]).read([receipt["result_id"]])


def _score(
    service: Service, execution_id: str, model_ref: str, *filters: Filter, **options
) -> DataFrame:
    """Score the filtered source with a registered model, using the model's tenant ID."""
    model_version = service.registry.versions.filter(
        col("model_ref") == model_ref
    ).first()
    source = Source([SOURCE_TABLE], "entity_id", filters)
    request = build_scoring_request(
        execution_id,
        build_registry_manifest(model_version.model_id, model_version.version_id),
        model_version.task_type,
        source,
        model_version.feature_names,
        RESULT_TABLE,
        tenant_id=model_version.tenant_id,
        **options,
    )
    return run_scoring_request(service, request)


def score_binary_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score rows from February 2025 onward and append those with churn probability >= 0.35 to the result table."""
    options = {
        "decision_threshold": 0.35,
        "result_filter": {"mode": "INCLUDE", "labels": ["leave"]},
    }
    month_filter = Filter("stat_month", ">=", ("202502",))
    return _score(
        build_local_service(spark, data_dir, output_dir),
        "score-binary",
        "churn-v3",
        month_filter,
        **options,
    )


def score_multiclass_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each row's predicted tier and class probabilities, excluding ``basic`` predictions."""
    exclude_basic = {"mode": "EXCLUDE", "labels": ["basic"]}
    return _score(
        build_local_service(spark, data_dir, output_dir),
        "score-multiclass",
        "tier-v2",
        result_filter=exclude_basic,
    )


def score_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append spend predictions for rows with a non-legacy tariff and a balance of at least -100."""
    filters = Filter("tariff", "!=", ("legacy",)), Filter("balance", ">=", (-100,))
    return _score(
        build_local_service(spark, data_dir, output_dir),
        "score-regression",
        "spend-v2",
        *filters,
    )


def score_explained_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append retention probabilities with exact SHAP explanations, returning the stored values parsed into columns."""
    service = build_local_service(spark, data_dir, output_dir)
    results_df = _score(
        service, "score-explained", "loyal-v2", explanation={"enabled": True}
    )
    schema = "explanation struct<base_value:double,feature_contributions:array<struct<shap_value:double>>>"
    return results_df.withColumn(
        "stored", from_json("pred_extra", schema)["explanation"]
    ).selectExpr(
        "entity_id",
        "pred_label",
        "pred_probability",
        "stored.base_value",
        "stored.feature_contributions.shap_value AS shap_values",
        "pred_extra",
    )


def score_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream source files through the churn model. Reusing ``output_dir`` resumes from the last checkpoint."""
    output_folder = resolve_output_folder(spark, output_dir)
    model = Registry.in_folder(spark, data_dir).load("churn", "v3")
    stream_df = stream_table(spark, data_dir, SOURCE_TABLE, schemas.FEATURE_ROWS_SCHEMA)
    scores_folder = output_folder / "scores"
    run_available_now(
        append_scores(
            stream_df,
            "row_id",
            "entity_id",
            model,
            RunOptions(threshold=0.5),
            scores_folder,
            output_folder / "state",
        )
    )
    return spark.read.parquet(scores_folder.path).select(
        "row_id", "entity_id", "pred_label", "pred_probability"
    )


def measure_pending_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input row count and outcome (STARTED or EMPTY_INPUT) for each pending local run."""
    pending_df = read_table(spark, data_dir, "runs").filter(
        col("job_status") == "PENDING"
    )
    local_runs_df = local_runs(
        pending_df, read_table(spark, data_dir, "model_versions")
    ).select("op_id", *INPUT_KEY)
    return with_input_counts(local_runs_df, source_rows(spark, data_dir)).selectExpr(
        "op_id",
        "input_rows AS total_rows",
        "IF(input_rows = 0, 'EMPTY_INPUT', 'STARTED') AS outcome",
    )


def resume_scoring_runs_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Complete pending and interrupted runs in a writable copy of the result table and return the appended rows."""
    service = build_local_service(spark, data_dir, output_dir)
    result_table = service.results(RESULT_TABLE)
    result_table.append(read_table(spark, data_dir, RESULT_TABLE), "stored")
    appended_df = resume_scoring_runs(
        service,
        read_table(spark, data_dir, "runs"),
        source_rows(spark, data_dir),
        result_table,
    )
    model_ref = concat_ws("-", "model_id", "version_id").alias("model_ref")
    return appended_df.select(
        "execution_id",
        "entity_id",
        model_ref,
        "pred_label",
        "pred_probability",
        "pred_value",
    )


def _simulated_time_ms(phase: str) -> Column:
    return col("received_ms") + {START: 300_000, APPEND: 600_000}[phase]


def scoring_queue_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all local runs on a simulated clock: each starts five minutes after receipt and appends after ten.

    Return each run's ordered event types, error code, input row count and appended row count.
    """
    service = build_local_service(spark, data_dir, output_dir)
    read_runs = partial(read_table, spark, data_dir, "runs")
    process_pending_runs(
        service,
        read_runs,
        source_rows(spark, data_dir),
        RESULT_TABLE,
        clock=_simulated_time_ms,
    )
    events_by_type = service.events.read().groupBy("op_id", "event_type")
    first_events_df = events_by_type.agg(
        F.min("event_id").alias("event_id"),
        min_by("payload", "event_id").alias("payload"),
    )
    runs_df = first_events_df.groupBy("op_id").agg(
        sort_array(collect_list(struct("event_id", "event_type")))["event_type"].alias(
            "event_types"
        ),
        ending("payload")["payload"].alias("payload"),
    )
    payload_columns = Json()["error_code"].string.alias("error_code"), Json()[
        "total_rows"
    ].integer.alias("total_rows")
    outcomes_df = with_parsed_json(runs_df, "payload").select(
        "op_id", "event_types", *payload_columns
    )
    return with_row_counts(
        outcomes_df, service.results(RESULT_TABLE).read(), "result_rows"
    )


def publish_models_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each registered model as files, then score the full source using its manifest without the registry.

    Return each model's manifest, scored row count, and mean class probabilities or mean predicted value.
    """
    service_with_registry = build_local_service(spark, data_dir, output_dir)
    service = replace(service_with_registry, registry=None)
    published_table = AppendTable(
        service.workspace / "published", _PUBLISHED_MODEL_SCHEMA, "json"
    )

    def publish_and_score(model: Model) -> None:
        run_id = safe_folder_name(model.ref)
        manifest = publish_model(model, service.model_folder("models", run_id), run_id)
        request_args = (
            manifest["task_type"],
            Source([SOURCE_TABLE], "entity_id"),
            manifest["input_names"],
        )
        request = build_scoring_request(
            run_id,
            manifest,
            *request_args,
            RESULT_TABLE,
            tenant_id=manifest["tenant_id"],
        )
        run_scoring_request(service, request)
        values = run_id, model.ref, json.dumps(manifest), manifest["positive_code"]
        published_table.append_record(
            dict(zip(published_table.schema.names, values)), run_id
        )

    side_by_side(
        spark,
        (partial(publish_and_score, model) for model in service_with_registry.registry),
    )
    scores = expr(
        """CASE WHEN pred_probability IS NOT NULL THEN array(1 - pred_probability, pred_probability)
                ELSE coalesce(from_json(pred_probabilities, 'array<double>'), array(pred_value)) END"""
    )
    mean_scores_df = (
        service.results(RESULT_TABLE)
        .read()
        .select("execution_id", posexplode(scores).alias("position", "score"))
        .groupBy("execution_id", "position")
        .agg(count("*").alias("rows"), avg("score").alias("mean"))
        .groupBy("execution_id")
        .agg(
            F.max("rows").alias("rows"),
            sort_array(collect_list(struct("position", "mean"))).alias("means"),
        )
    )
    return (
        published_table.read()
        .join(mean_scores_df, "execution_id")
        .selectExpr(
            "model_ref",
            "manifest",
            "rows AS scored_rows",
            "IF(positive_code = 0, reverse(means.mean), means.mean) AS mean_scores",
        )
    )


def current_scores_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest score per tenant, model and entity, from completed runs only.

    Reusing ``output_dir`` updates incrementally, processing only runs completed since the previous call.
    """
    results_df, events_df = (
        read_table(spark, data_dir, name) for name in (RESULT_TABLE, "run_events")
    )
    return CurrentScores(resolve_output_folder(spark, output_dir)).update(
        results_df, events_df
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each published model's features by their share of its total split gain."""
    registry = Registry.in_folder(spark, data_dir)
    return gain_importance(registry.versions, registry.nodes)


def _compute_contributions(
    spark: SparkSession, data_dir: str, model_key: tuple[str, str], mode: str
) -> DataFrame:
    """Return feature contributions, with one row per source row and model feature."""
    model = Registry.in_folder(spark, data_dir).load(*model_key)
    explained_df = explain(
        spread(source_rows(spark, data_dir).select("row_id", *model.input_names)),
        [model],
        lit(mode),
    )
    flattened_df = explained_df.select("row_id", "explanation.*").withColumn(
        "class_label", decode_label(col("class_code"), [model])
    )
    return flattened_df.select(
        "*", posexplode("shap_values").alias("position", "shap_value")
    ).select(
        "row_id",
        string_array_literal(model.feature_names)[col("position")].alias(
            "feature_name"
        ),
        "class_code",
        "class_label",
        "shap_value",
        "base_value",
    )


def shap_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for each row's predicted spend."""
    return _compute_contributions(spark, data_dir, ("spend", "v2"), EXACT).drop(
        "class_code", "class_label"
    )


def shap_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate SHAP values for each row's retention log odds using decision path contributions."""
    return _compute_contributions(spark, data_dir, ("loyal", "v2"), APPROXIMATE).drop(
        "class_code", "class_label"
    )


def shap_predicted_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for the margin of each row's predicted tier."""
    return _compute_contributions(spark, data_dir, ("tier", "v2"), EXACT)
