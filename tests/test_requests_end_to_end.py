"""End-to-end request tests on a small generated table: validation, cancellation, timeouts, options and queueing."""

import json
import math
import subprocess
import sys
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coppice.errors import JobError
from coppice.events.lifecycle import SCORING, TRAINING
from coppice.models.bundle import MANIFEST_FILE
from coppice.models.tasks import BINARY, CLUSTERING, MULTICLASS, REGRESSION
from coppice.operators.selection import Filter
from coppice.plans import run as run_module
from coppice.plans.execution import run_request
from coppice.plans.service import Service
from coppice.protocol.composing import (
    Source,
    Target,
    build_registry_manifest,
    build_scoring_request,
    build_training_request,
)
from coppice.protocol.triage import Request
from coppice.queries.tables import build_local_service
from coppice.sources import schemas
from coppice.sources.catalog import FolderCatalog, SessionCatalog, TableOrder
from coppice.sources.location import Location
from tests.helpers import assert_same_rows, records

UNFILTERED_SOURCE = Source(["members"], "id")
ANSWER_TARGET = Target("answer", BINARY, ("否", "是"), "是")
PUBLISHED_MODEL = ("answers", "v1")


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("service")
    spark.range(300).selectExpr(
        "id",
        "float(id % 17) AS a",
        "IF(id % 29 = 0, NULL, id * 3 % 23) AS b",
        "element_at(array('x', 'y', NULL), int(id % 3) + 1) AS kind",
        "IF(id % 17 + id * 3 % 23 > 26, '是', '否') AS answer",
        "IF(id = 7, 'unlisted', answer) AS dirty_answer",
        "id % 17 / 2 AS amount",
        "string(202601 + id % 2) AS month",
    ).write.parquet(str(root / "members.parquet"))
    catalog = FolderCatalog(spark, str(root), {"members": TableOrder("id")})
    service = Service(catalog, Location(spark, str(root / "workspace")))
    submit(
        service,
        build_training_request(
            "first",
            PUBLISHED_MODEL,
            UNFILTERED_SOURCE,
            ["a", "b"],
            ANSWER_TARGET,
            {"n_estimators": 5},
        ),
    ).result()
    return service


def build_queue_entry(service, request):
    """Return (op_type, op_id, payload). Scoring requests without artifacts default to the model's published ones."""
    if "job_id" in request:
        return TRAINING, request["job_id"], json.dumps(request)
    if (model := request["model"])["model_artifacts"] is None:
        manifest = (
            service.model_folder("models", model["storage"]["prefix"]) / MANIFEST_FILE
        ).read_json()
        request = request | {
            "model": model | {"model_artifacts": manifest["model_artifacts"]}
        }
    return SCORING, request["execution_id"], json.dumps(request)


def submit(service, request, **kwargs):
    return run_request(service, *build_queue_entry(service, request), **kwargs)


def create_requests_df(service, requests):
    entries = (build_queue_entry(service, request) for request in requests)
    rows = [
        (seq_no, op_type, op_id, 0, payload)
        for seq_no, (op_type, op_id, payload) in enumerate(entries, 1)
    ]
    return service.workspace.spark.createDataFrame(rows, schemas.TASK_REQUESTS_SCHEMA)


def create_isolated_service(service, workspace_dir):
    """Return a copy of the service that uses a separate workspace but shares the published models."""
    buckets = {"models": service.model_folder("models", "").path}
    return replace(
        service,
        workspace=Location(service.workspace.spark, str(workspace_dir)),
        buckets=buckets,
    )


def part(path, file_format="checkpoint", required=True):
    """Build a single-file artifact entry with a dummy size and hash."""
    files = [{"path": path, "size": 1, "hash": "sha256:" + 64 * "0"}]
    return {
        "required_for_inference": required,
        "alternatives": [{"format": file_format, "files": files}],
    }


def training(
    name,
    source=UNFILTERED_SOURCE,
    features=("a", "b"),
    target=ANSWER_TARGET,
    settings=None,
    **kwargs,
):
    return build_training_request(
        name,
        (name, "v1"),
        source,
        features,
        target,
        {"n_estimators": 3} if settings is None else settings,
        **kwargs,
    )


def scoring(
    name,
    *filters,
    version=PUBLISHED_MODEL,
    task=BINARY,
    features=("a", "b"),
    table=None,
    limit=None,
    **kwargs,
):
    storage = {"bucket": "models", "prefix": f"{'/'.join(version)}/"}
    manifest = build_registry_manifest(*version) | {
        "storage": storage,
        "model_artifacts": kwargs.pop("artifacts", None),
    }
    source = Source(["members"], "id", filters, limit=limit)
    return build_scoring_request(
        name,
        kwargs.pop("manifest", manifest),
        task,
        source,
        features,
        table or name,
        **kwargs,
    )


def collect_events(service, op_id):
    return (
        service.events.read()
        .filter(col("op_id") == op_id)
        .orderBy("event_id")
        .collect()
    )


ALTERNATE_ARTIFACTS = {"model_weights": part("model.json")}
CHOICE_SEARCH = {
    "mode": "AUTO",
    "auto_config": {
        "sampler": {"type": "RANDOM"},
        "budget": {"max_trials": 2},
        "search_space": {"max_depth": {"type": "ENUM", "choices": [2, 3]}},
    },
}


@pytest.mark.parametrize(
    ("asked", "code"),
    [
        (
            training("no-rows", Source(["members"], "id", [Filter("id", "<", (0,))])),
            "EMPTY_DATASET",
        ),
        (training("one-row", Source(["members"], "id", limit=1)), "EMPTY_DATASET"),
        (training("no-table", Source(["strangers"], "id")), "DATA_SOURCE_UNREACHABLE"),
        (training("no-column", features=["a", "c"]), "DATA_QUERY_FAILED"),
        (
            training("bad-label", target=replace(ANSWER_TARGET, column="dirty_answer")),
            "DATA_QUERY_FAILED",
        ),
        (training("text-feature", features=["kind"]), "FEATURE_ENGINEERING_FAILED"),
        (
            training(
                "bad-treatment",
                feature_engineering={"default_scaling_method": "ROBUST"},
            ),
            "INVALID_PAYLOAD",
        ),
        (
            training("no-time", data_split={"strategy": "TIME_ORDERED"}),
            "INVALID_PAYLOAD",
        ),
        (training("old") | {"protocol_version": "1.0"}, "UNSUPPORTED_PROTOCOL_VERSION"),
        (training("{../..,pattern}"), "INVALID_PAYLOAD"),
        (training("answers"), "MODEL_EXPORT_FAILED"),
        (scoring("no_input", Filter("month", "=", ("1999",))), "EMPTY_INPUT"),
        (scoring("mistyped", Filter("month", "=", (202601,))), "INVALID_PAYLOAD"),
        (scoring("no_filter_column", Filter("c", "=", (1,))), "INPUT_COLUMN_MISSING"),
        (
            training("other-family", settings={"objective": "reg:tweedie"}),
            "INVALID_PAYLOAD",
        ),
        (
            training("aliased", algorithm="XGBoost", tuning=CHOICE_SEARCH),
            "INVALID_PAYLOAD",
        ),
        (
            scoring(
                "no_model", version=("answers", "v9"), artifacts=ALTERNATE_ARTIFACTS
            ),
            "MODEL_ARTIFACT_NOT_FOUND",
        ),
        (
            scoring("other_files", artifacts=ALTERNATE_ARTIFACTS),
            "MODEL_ARTIFACT_CORRUPTED",
        ),
        (
            scoring("unsafe_path", artifacts={"model_weights": part("../model.json")}),
            "INVALID_PAYLOAD",
        ),
        (
            scoring(
                "no_files", artifacts=build_registry_manifest("", "")["model_artifacts"]
            ),
            "INVALID_PAYLOAD",
        ),
        (
            scoring("pickled", artifacts={"model_weights": part("m.pickle", "pickle")}),
            "MODEL_FORMAT_UNSUPPORTED",
        ),
        (
            scoring(
                "needs_more",
                artifacts=ALTERNATE_ARTIFACTS | {"preprocessor": part("p")},
            ),
            "MODEL_FORMAT_UNSUPPORTED",
        ),
        (scoring("other_task", task=MULTICLASS), "MODEL_SCHEMA_MISMATCH"),
        (scoring("other_features", features=["a"]), "MODEL_SCHEMA_MISMATCH"),
        (
            scoring(
                "other_label", result_filter={"mode": "INCLUDE", "labels": ["unlisted"]}
            ),
            "INVALID_PAYLOAD",
        ),
    ],
    ids=lambda value: (
        value.get("job_id") or value["execution_id"] if isinstance(value, dict) else ""
    ),
)
def test_failed_request_emits_one_terminal_event_without_leaking_data(
    service, asked, code
):
    terminal_event = submit(service, asked)
    op_id = asked.get("job_id") or asked["execution_id"]
    assert (terminal_event.event_type, terminal_event.payload["error_code"]) == (
        "FAILED",
        code,
    )
    assert submit(service, asked) == terminal_event
    events = collect_events(service, op_id)
    assert [event.event_type for event in events].index("FAILED") == len(events) - 1
    assert not any(
        "unlisted" in event.payload or "unexpected" in event.payload for event in events
    )
    assert not (service.workspace / "results" / op_id).exists()


def test_modified_request_cannot_reuse_run_id(service):
    with pytest.raises(JobError, match="already used"):
        submit(service, training("first"))


def test_cancel_markers_and_deadlines_stop_a_run(service):
    service.cancel(TRAINING, "cancelled")
    assert submit(service, training("cancelled")).event_type == "CANCELLED"
    timeout_event = submit(
        service,
        training("late", resource_limits={"max_training_time_seconds": 60}),
        received_ms=0,
    )
    assert timeout_event.payload["error_code"] == "TRAINING_TIMEOUT"


def test_timeout_or_cancellation_in_final_phase_prevents_completion_and_publishing(
    service, monkeypatch
):
    def exceed_deadline(run):
        run.limit_time(1)
        time.sleep(1.1)
        return {}

    terminal_event = run_module.Run(
        service, Request(SCORING, "slow", "digest")
    ).execute(exceed_deadline)
    assert terminal_event.payload["error_code"] == "EXECUTION_TIMEOUT"
    monkeypatch.setattr(
        "coppice.models.bundle.write_trees",
        lambda *_: service.cancel(TRAINING, "withheld"),
    )
    assert submit(service, training("withheld")).event_type == "CANCELLED"
    assert not service.model_folder("models", "withheld/v1/").exists()


def test_missing_model_folder_does_not_fall_back_to_registry(spark, small_data_dir):
    manifest = build_registry_manifest("spend", "v1", ("models", "spend/v1/")) | {
        "model_artifacts": ALTERNATE_ARTIFACTS
    }
    request = build_scoring_request(
        "lost",
        manifest,
        REGRESSION,
        Source(["feature_rows"], "entity_id"),
        ["f1"],
        "lost",
    )
    assert (
        submit(build_local_service(spark, small_data_dir), request).payload[
            "error_code"
        ]
        == "MODEL_ARTIFACT_NOT_FOUND"
    )


def test_scoring_from_report_manifest_in_new_session_requires_model_folder_access(
    service, tmp_path
):
    manifest = (service.run_folder(TRAINING, "first") / "report.json").read_json()[
        "artifact_manifest"
    ]
    request = scoring("anew", manifest=manifest)
    no_access_service = replace(
        service, workspace=Location(service.workspace.spark, str(tmp_path / "stranger"))
    )
    assert (
        submit(no_access_service, request).payload["error_code"]
        == "MODEL_ARTIFACT_NOT_FOUND"
    )
    (tmp_path / "request.json").write_text(json.dumps(request))
    path_args = [
        "--data",
        Path(service.workspace.path).parent,
        "--output",
        tmp_path / "workspace",
    ]
    command = [
        sys.executable,
        "-m",
        "coppice",
        "request",
        *path_args,
        SCORING,
        "anew",
        tmp_path / "request.json",
    ]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert json.loads(process.stdout.splitlines()[-1])["result_rows"] == 300


@pytest.mark.parametrize(
    "query",
    [
        {"source": replace(UNFILTERED_SOURCE, limit=200)},
        {"quotas": {"否": 40, "是": 40}},
    ],
)
def test_sample_limit_applies_in_addition_to_query_limits(service, query):
    request = training(f"sampled-{next(iter(query))}", **query)
    request["data_sampling"] = request.get("data_sampling", {}) | {"sample_limit": 50}
    assert submit(service, request).result()["sample_rows"]["total"] == 50


def test_early_stopping_reports_final_round_metrics(service):
    request = training(
        "stopped",
        settings={"n_estimators": 1000, "eta": 1, "early_stopping_rounds": 2},
        features=["b"],
    )
    submit(service, request).result()
    metric_events = [
        event
        for event in collect_events(service, "stopped")
        if event.event_type == "METRICS"
    ]
    first_round, *_, last_round = (
        json.loads(event.payload)["current_round"] for event in metric_events
    )
    assert first_round == 1 and last_round % 10


def test_deadline_interrupts_running_spark_job(spark, service, monkeypatch):
    def run_long_job(run):
        run.limit_time(1)
        return {
            "sum": spark.range(10**15, numPartitions=2)
            .agg(F.max(F.hash("id")))
            .first()[0]
        }

    monkeypatch.setattr(run_module, "WATCH_INTERVAL_SECONDS", 0.2)
    start_time = time.monotonic()
    terminal_event = run_module.Run(
        service, Request(SCORING, "endless", "digest", {}, {})
    ).execute(run_long_job)
    assert (
        terminal_event.payload["error_code"] == "EXECUTION_TIMEOUT"
        and time.monotonic() - start_time < 30
    )


def test_scoring_is_idempotent_and_independent_of_feature_order(service):
    january_filter = Filter("month", "=", ("202601",))
    for request in (
        scoring("plain", january_filter),
        scoring("plain", january_filter),
        scoring("turned", january_filter, features=["b", "a"]),
    ):
        assert submit(service, request).result()["result_rows"] == 150
    baseline_df, reordered_df = (
        service.results(name).read().drop("execution_id", "inferred_at")
        for name in ("plain", "turned")
    )
    assert_same_rows(records(baseline_df), records(reordered_df))
    assert service.receipts.read().filter("op_id = 'plain'").count() == 1


def test_scoring_progress_is_monotonic_and_reaches_100_only_after_append(
    service, monkeypatch
):
    monkeypatch.setattr(run_module, "WATCH_INTERVAL_SECONDS", 0.01)
    submit(
        service,
        scoring("watched") | {"execution": {"progress_report_interval_rows": 10}},
    ).result()
    events = collect_events(service, "watched")
    percents = [
        json.loads(event.payload)["percent"]
        for event in events
        if event.event_type == "PROGRESS"
    ]
    assert (
        len(percents) > 2
        and percents == sorted(percents)
        and (percents[0], *percents[-2:]) == (0, 99.9, 100)
    )
    assert [event.phase for event in events[-4:]] == [
        "PREDICT",
        "WRITE_RESULT",
        "WRITE_RESULT",
        "WRITE_RESULT",
    ]
    assert json.loads(events[-1].payload)["percent"] == 100


def test_interrupted_training_resumes_from_checkpoint(service, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    request = training("interrupted", settings={"n_estimators": 27, "max_depth": 2})
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr("coppice.plans.training.publish_model", raise_interrupt)
        submit(service, request)
    submit(service, request).result()
    metric_events = [
        event
        for event in collect_events(service, "interrupted")
        if event.event_type == "METRICS"
    ]
    assert [json.loads(event.payload)["current_round"] for event in metric_events] == [
        *range(1, 28),
        26,
        27,
    ]
    assert metric_events[26].payload == metric_events[28].payload


def test_training_without_entity_key_skips_deduplication_and_applies_boolean_label_quotas(
    spark, service
):
    df = spark.range(90).selectExpr(
        "0 AS id", "float(id % 6) AS a", "id % 3 = 0 AS flag"
    )
    df.createOrReplaceGlobalTempView("copies")
    source = Source(["copies"], "id", database="global_temp")
    request = training(
        "keyless",
        source,
        ["a"],
        Target("flag", BINARY),
        algorithm="xgboost",
        quotas={0: 40, 1: 30},
    )
    del request["data_query"]["entity_key"]
    request["data_query"]["query"]["sql"] = request["data_query"]["query"][
        "sql"
    ].replace("t0.id, ", "")
    report = submit(replace(service, catalog=SessionCatalog(spark)), request).result()
    assert report["sample_rows"] == {
        "total": 70,
        "train": 49,
        "validation": 10,
        "test": 11,
    }
    assert report["evaluation"]["accuracy"] == 1


def test_forwarding_results_to_session_table_is_idempotent(spark, service, tmp_path):
    service.catalog.table("any", "members").write.saveAsTable(
        "members", path=str(tmp_path / "members")
    )
    spark.sql(
        f"CREATE TABLE forwarded ({schemas.RESULTS_SCHEMA}) USING parquet LOCATION '{tmp_path / 'forwarded'}'"
    )
    catalog = SessionCatalog(spark)
    submit(replace(service, catalog=catalog), scoring("forwarded")).result()
    catalog.forward_results("default", "forwarded", service.results("forwarded").read())
    assert_same_rows(
        records(spark.table("forwarded")), records(service.results("forwarded").read())
    )


def test_scoring_succeeds_when_result_filter_excludes_all_rows(service):
    request = scoring(
        "nothing",
        decision_threshold=0,
        result_filter={"mode": "EXCLUDE", "labels": ["是"]},
    )
    result = submit(service, request).result()
    assert (result["processed_rows"], result["result_rows"]) == (300, 0)


def test_malformed_extensions_are_ignored(service):
    request = scoring(
        "odd_options",
        limit=5,
        decision_threshold=True,
        explanation={"enabled": True, "approximate": "yes"},
    )
    submit(service, request).result()
    extras = [
        json.loads(row.pred_extra)
        for row in service.results("odd_options").read().collect()
    ]
    assert [list(extra) for extra in extras] == [["inference_feature_values"]] * 5


def test_scoring_fails_on_corrupted_or_missing_model_file(service):
    submit(service, training("fragile")).result()
    model_folder = Path(service.model_folder("models", "fragile/v1/").path)
    # Flip one bit to simulate file corruption.
    content = bytearray((model_folder / "trees.parquet").read_bytes())
    content[40] ^= 1
    (model_folder / "trees.parquet").write_bytes(content)
    assert (
        submit(service, scoring("changed", version=("fragile", "v1"))).payload[
            "error_code"
        ]
        == "MODEL_ARTIFACT_CORRUPTED"
    )
    (model_folder / "trees.parquet").unlink()
    assert (
        submit(service, scoring("missing", version=("fragile", "v1"))).payload[
            "error_code"
        ]
        == "MODEL_ARTIFACT_NOT_FOUND"
    )


@pytest.mark.parametrize(
    ("algorithm", "target", "settings"),
    [
        ("boosted_trees", ANSWER_TARGET, {"n_estimators": 3}),
        (
            "boosted_trees_reg",
            Target("amount", REGRESSION),
            {"n_estimators": 3, "objective": "reg:tweedie"},
        ),
        ("logistic_regression", ANSWER_TARGET, {}),
        ("random_forest_reg", Target("amount", REGRESSION), {"n_estimators": 3}),
        ("kmeans", None, {"n_clusters": 3, "n_init": 1}),
    ],
)
def test_published_model_with_preprocessing_reproduces_training_predictions(
    spark, service, algorithm, target, settings
):
    features = ["a", "b", "kind"]
    preprocessing = {
        "kind": {"encoding_method": "ONE_HOT"},
        "a": {"outlier_strategy": "CLIP"},
    }
    request = training(
        algorithm,
        UNFILTERED_SOURCE,
        features,
        target,
        settings,
        algorithm=algorithm,
        treatments=preprocessing,
    )
    manifest = submit(service, request).result()["artifact_manifest"]
    model_kwargs = {
        "manifest": manifest,
        "task": target.task_type if target else CLUSTERING,
    }
    submit(
        service,
        scoring(
            f"by_{algorithm}",
            **model_kwargs,
            features=features,
            explanation={"enabled": True},
        ),
    ).result()
    expected_df = spark.read.parquet(
        (service.run_folder(TRAINING, algorithm) / "scored").path
    )
    expected_df = expected_df.selectExpr(
        "string(entity) AS id",
        "coalesce(get(probabilities, 1), margin, pred_code) AS result",
    )
    results_df = service.results(f"by_{algorithm}").read()
    actual_df = results_df.selectExpr(
        "entity_id AS id",
        "coalesce(pred_probability, pred_value, double(pred_label)) AS result",
    )
    assert_same_rows(records(actual_df), records(expected_df))
    assert ("explanation" in results_df.first().pred_extra) == algorithm.startswith(
        "boosted_trees"
    )


@pytest.mark.parametrize("method", ["RANDOM_OVERSAMPLE", "SMOTE", None])
def test_class_balancing_yields_equal_class_priors(service, method):
    balance_config = (
        {"strategy": "OVERSAMPLE_SMOTE", "oversample_config": {"method": method}}
        if method
        else {"strategy": "UNDERSAMPLE"}
    )
    name = f"balanced-{method}"
    request = training(
        name,
        data_sampling={"class_balance": balance_config},
        data_split={"stratify": True},
    )
    report = submit(service, request).result()
    assert (service.model_folder("models", f"{name}/v1/") / "model.json").read_json()[
        "base_margins"
    ] == [0]
    assert (report["sample_rows"]["total"] == 300) == bool(method)


def test_unmet_class_quota_logs_warning(service):
    report = submit(
        service, training("quotas", quotas={"否": 40, "是": 1_000})
    ).result()
    (warning,) = (
        json.loads(event.payload)
        for event in collect_events(service, "quotas")
        if event.event_type == "LOG"
    )
    assert (
        warning["level"] == "warning"
        and f"has {report['sample_rows']['total'] - 40}" in warning["message"]
    )


def test_training_supports_grid_search_cross_validation_and_correlation_matrix(service):
    search_config = {
        "sampler": {"type": "GRID"},
        "budget": {"max_trials": 3},
        "search_space": {"max_depth": {"type": "INT", "min": 1, "max": 6, "step": 1}},
    }
    request = training(
        "thorough",
        tuning={"mode": "AUTO", "auto_config": search_config},
        data_split={"cross_validation": {"enabled": True, "folds": 3}},
        evaluation={
            "primary_metric": "lift",
            "realtime_metrics": ["AUC"],
            "artifacts": {"correlation_matrix": True},
        },
        resource_limits={"max_epochs": 2},
    )
    report = submit(service, request).result()
    result = report["training_result"]
    trial_params = [trial["point"] for trial in result["tuning_result"]["trials"]]
    assert trial_params == [{"max_depth": depth} for depth in (1, 2, 3)]
    assert [fold["auc"] > 0.8 for fold in result["cross_validation"]] == [True] * 3
    assert math.isclose(
        result["feature_analysis"]["correlation_matrix"]["matrix"][1][1], 1
    )
    assert report["result_summary"]["primary_metric"] is None
    assert [event.event_type for event in collect_events(service, "thorough")].count(
        "METRICS"
    ) == 2
