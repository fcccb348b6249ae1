"""Test stored results and explanations against SQL scoring and brute-force Shapley values."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from coppice.models.bundle import published_files
from coppice.models.registry import Registry
from coppice.models.results import RunOptions, due_rows
from coppice.models.scoring import explain, predict
from coppice.plans.current_scores import CurrentScores
from coppice.queries import audits, scoring
from coppice.queries.shared_sql import scored
from coppice.queries.tables import RESULT_TABLE, build_local_service, source_rows
from coppice.sources import schemas
from tests.helpers import assert_same_rows, physical_plan, read_rows, records, run_sql


def header(data_dir, model_ref):
    return next(
        row
        for row in read_rows(data_dir, "model_versions")
        if row["model_ref"] == model_ref
    )


def compute_expected_results(data_dir, model_ref, label, condition):
    feature_values_sql = ", ".join(
        f"if(isfinite({name}), {name}::DOUBLE, NULL)"
        for name in header(data_dir, model_ref)["feature_names"]
    )
    sql = f"""WITH RECURSIVE {scored(f"model_ref = '{model_ref}'")}
        SELECT coalesce(entity_id::VARCHAR, '') AS entity_id, [{feature_values_sql}] AS echo, {label} AS pred_label,
            CASE WHEN is_binary THEN [score] WHEN is_regression THEN [margin] ELSE probabilities END AS numbers
        FROM feature_rows JOIN scored USING (row_id) WHERE {condition}"""
    return run_sql(sql, data_dir)


@pytest.mark.parametrize(
    ("job", "model_ref", "label", "condition", "options"),
    [
        (
            scoring.score_binary_job,
            "churn-v3",
            "'leave'",
            "stat_month >= '202502' AND score >= 0.35",
            {"decision_threshold": 0.35},
        ),
        (
            scoring.score_multiclass_job,
            "tier-v2",
            "labels[pred_code + 1]",
            "pred_code != 0",
            {},
        ),
        (
            scoring.score_regression_job,
            "spend-v2",
            "NULL",
            "tariff != 'legacy' AND balance >= -100",
            {},
        ),
    ],
)
def test_scoring_jobs_store_expected_rows(
    spark, data_dir, job, model_ref, label, condition, options
):
    stored_df = job(spark, data_dir)
    metadata = header(data_dir, model_ref)
    actual = []
    assert (
        ", ".join(" ".join(column) for column in stored_df.dtypes)
        == schemas.RESULTS_SCHEMA
    )
    for row in records(stored_df):
        extra = json.loads(row["pred_extra"])
        features = extra.pop("inference_feature_values")
        assert (
            extra == options
            and [entry["feature_name"] for entry in features]
            == metadata["feature_names"]
        )
        assert row["inferred_at"] and all(
            row[key] == metadata[key] for key in ("model_id", "version_id", "tenant_id")
        )
        (prediction,) = (
            row[name]
            for name in ("pred_probability", "pred_probabilities", "pred_value")
            if row[name] is not None
        )
        scores = json.loads(prediction) if isinstance(prediction, str) else [prediction]
        values = [entry["value"] for entry in features]
        actual.append(
            {
                "entity_id": row["entity_id"],
                "echo": values,
                "pred_label": row["pred_label"],
                "numbers": scores,
            }
        )
    assert_same_rows(
        actual, compute_expected_results(data_dir, model_ref, label, condition)
    )


def brute_force_shapley_values(data_dir, model_ref, class_no, rows):
    """Yield each row's base value and per-feature Shapley values by evaluating every feature subset."""
    metadata = header(data_dir, model_ref)
    feature_names = metadata["feature_names"]
    n_features = len(metadata["feature_names"])
    nodes = {
        (node["tree_no"], node["node_no"]): node
        for node in read_rows(data_dir, "model_nodes")
        if (node["model_ref"], node["class_no"]) == (model_ref, class_no)
    }
    subsets = np.arange(2**n_features)
    weights = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )

    def evaluate_subsets(row, node):
        if node["feature_index"] < 0:
            return np.full(len(subsets), node["leaf_value"])
        left, right = (
            nodes[node["tree_no"], node[side]] for side in ("left_node", "right_node")
        )
        value = row[feature_names[node["feature_index"]]]
        goes_left = (
            node["default_left"]
            if value is None or math.isnan(value)
            else value < node["split_value"]
        )
        left_weight = np.where(
            subsets >> node["feature_index"] & 1,
            goes_left,
            left["cover"] / node["cover"],
        )
        return left_weight * evaluate_subsets(row, left) + (
            1 - left_weight
        ) * evaluate_subsets(row, right)

    for row in rows:
        margins = metadata["base_margins"][class_no] + sum(
            evaluate_subsets(row, node)
            for node in nodes.values()
            if node["node_no"] == 0
        )
        subsets_without = [
            subsets[subsets >> feature & 1 == 0] for feature in range(n_features)
        ]
        shap_values = (
            weights[np.bitwise_count(s)] @ (margins[s | 1 << i] - margins[s])
            for i, s in enumerate(subsets_without)
        )
        yield margins[0], list(shap_values)


@pytest.fixture(scope="module")
def odd_rows(small_data_dir):
    """Return the 12 source rows with the most null, zero or non-finite features among entities that occur once."""
    rows = read_rows(small_data_dir, "feature_rows")
    entity_counts = Counter(row["entity_id"] for row in rows)
    unique_rows = [
        row for row in rows if row["entity_id"] and entity_counts[row["entity_id"]] == 1
    ]
    return sorted(
        unique_rows,
        key=lambda row: sum(
            math.isfinite(row[f"f{n}"] or math.nan) for n in range(1, 13)
        ),
    )[:12]


@pytest.mark.parametrize(
    ("query", "model_ref"),
    [(scoring.shap_exact, "spend-v2"), (scoring.shap_predicted_class, "tier-v2")],
)
def test_exact_explanations_match_brute_force_shapley_values(
    spark, small_data_dir, odd_rows, query, model_ref
):
    feature_names = header(small_data_dir, model_ref)["feature_names"]
    shap_by_row_id = defaultdict(dict)
    for row in records(query(spark, small_data_dir)):
        shap_by_row_id[row["row_id"]][row["feature_name"]] = row
    sql = f"""WITH RECURSIVE {scored(f"model_ref = '{model_ref}'")}
        SELECT row_id, list_max(margins) AS margin FROM scored"""
    for expected in run_sql(sql, small_data_dir):
        actual = list(shap_by_row_id[expected["row_id"]].values())
        assert actual[0]["base_value"] + sum(
            row["shap_value"] for row in actual
        ) == pytest.approx(expected["margin"])
    for row in odd_rows:
        actual = [shap_by_row_id[row["row_id"]][name] for name in feature_names]
        ((base, values),) = brute_force_shapley_values(
            small_data_dir, model_ref, actual[0].get("class_code", 0), [row]
        )
        assert actual[0]["base_value"] == pytest.approx(base, abs=1e-9)
        assert [entry["shap_value"] for entry in actual] == pytest.approx(
            values, abs=1e-9
        )


def test_stored_explanations_are_negated_when_positive_class_is_zero(
    spark, small_data_dir, odd_rows
):
    results_by_entity = {
        row["entity_id"]: row
        for row in records(scoring.score_explained_job(spark, small_data_dir))
    }
    for row in results_by_entity.values():
        explanation = json.loads(row["pred_extra"])["explanation"]
        assert [
            explanation[name]
            for name in ("explained_class_index", "explained_class_label")
        ] == [0, "stay"]
        assert [explanation[name] for name in ("exactness", "approximate")] == [
            "exact",
            False,
        ]
        margin = row["base_value"] + sum(row["shap_values"])
        assert 1 / (1 + math.exp(-margin)) == pytest.approx(row["pred_probability"])
    for row, (base, values) in zip(
        odd_rows, brute_force_shapley_values(small_data_dir, "loyal-v2", 0, odd_rows)
    ):
        actual = results_by_entity[str(row["entity_id"])]
        assert [actual["base_value"], *actual["shap_values"]] == pytest.approx(
            -np.array([base, *values]), abs=1e-9
        )


def test_label_filter_scores_once_without_shuffle(spark, data_dir):
    options = RunOptions(0.3, "INCLUDE", ("leave",))
    model = Registry.in_folder(spark, data_dir).load("churn", "v1")
    plan = physical_plan(
        due_rows(source_rows(spark, data_dir).withColumns(options.columns()), [model])
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_models_exceeding_combined_node_limit_use_multiple_passes(spark, data_dir):
    registry = Registry.in_folder(spark, data_dir)
    node_counts = []

    def record_pass(models):
        node_counts.append(
            sum(len(tree.nodes) for model in models for tree in model.learner.trees)
        )
        return spark.createDataFrame(
            [(model.ref,) for model in models], "model_ref string"
        )

    actual = Registry(
        registry.versions, registry.nodes, nodes_per_pass=2_500
    ).in_passes(registry.versions, record_pass)
    assert sorted(actual.collect()) == sorted(
        registry.versions.select("model_ref").collect()
    )
    assert len(node_counts) > 1 and max(node_counts) <= 2_500


@pytest.mark.parametrize("version", [("tier", "v2"), ("loyal", "v2")])
def test_model_exceeding_node_limit_is_scored_in_tree_groups(
    spark, small_data_dir, monkeypatch, version
):
    registry = Registry.in_folder(spark, small_data_dir)
    source_df = source_rows(spark, small_data_dir)

    def score_and_explain(model):
        mode = expr(
            "element_at(array('exact', 'approximate', NULL), int(row_id % 3) + 1)"
        )
        explained_df = explain(predict(source_df, [model]), [model], mode)
        return records(
            explained_df.select("row_id", "probabilities", "pred_code", "explanation.*")
        )

    full_model = registry.load(*version)
    expected = score_and_explain(full_model)
    max_nodes = sum(len(tree.nodes) for tree in full_model.learner.trees) // 3
    monkeypatch.setattr("coppice.models.scoring.NODES_PER_PASS", max_nodes)
    groups = full_model.learner.in_groups(max_nodes)
    assert len(groups) >= 3 and all(
        sum(len(tree.nodes) for tree in group.trees) <= max_nodes for group in groups
    )
    assert_same_rows(
        score_and_explain(
            Registry(registry.versions, registry.nodes, max_nodes).load(*version)
        ),
        expected,
    )


def test_published_model_scores_match_registry_scores(spark, small_data_dir):
    sql = f"""WITH RECURSIVE {scored("true")}
        SELECT model_ref, list(coalesce(probabilities, [margin])) AS scores FROM feature_rows JOIN scored USING (row_id)
        GROUP BY ALL"""
    expected = {row["model_ref"]: row["scores"] for row in run_sql(sql, small_data_dir)}
    published = scoring.publish_models_job(spark, small_data_dir).collect()
    assert sorted(row.model_ref for row in published) == sorted(expected)
    for row in published:
        assert row.scored_rows == len(expected[row.model_ref])
        assert row.mean_scores == pytest.approx(
            np.mean(expected[row.model_ref], axis=0)
        )
        manifest = json.loads(row.manifest)
        folder, files = Path(
            manifest["storage"]["bucket"], manifest["storage"]["prefix"]
        ), published_files(manifest)
        assert folder.is_absolute() and manifest["total_size_bytes"] == sum(
            file.size for file in files
        )
        assert all(
            file.hash
            == f"sha256:{sha256((folder / file.path).read_bytes()).hexdigest()}"
            for file in files
        )


def test_run_queue_reports_progress_and_is_idempotent(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("coppice.plans.run_queue.REPORT_INTERVAL_ROWS", 50)
    first_result = scoring.scoring_queue_job(spark, data_dir, str(tmp_path)).collect()
    events = build_local_service(spark, data_dir, str(tmp_path)).events
    written_events = events.read().orderBy("event_id", "op_id").collect()
    assert sorted(
        scoring.scoring_queue_job(spark, data_dir, str(tmp_path)).collect()
    ) == sorted(first_result)
    assert events.read().orderBy("event_id", "op_id").collect() == written_events

    percents_by_run = defaultdict(list)
    for event in (event for event in written_events if event.event_type == "PROGRESS"):
        percents_by_run[event.op_id].append(json.loads(event.payload)["percent"])
    assert any(len(percents) > 2 for percents in percents_by_run.values())
    for run in (run for run in first_result if run.total_rows):
        percents, is_complete = (
            percents_by_run[run.op_id],
            run.event_types[-1] == "COMPLETED",
        )
        intermediate = percents[1 : len(percents) - is_complete]
        assert (
            percents[0] == 0
            and percents == sorted(percents)
            and (percents[-1] == 100) == is_complete
        )
        assert (
            bool(intermediate) == (run.total_rows >= 50)
            and max(intermediate, default=0) <= 99.9
        )


def test_current_scores_reflect_new_and_revoked_completions(spark, folder):
    def make_result(entity_id, run_id, day):
        return (
            entity_id,
            None,
            None,
            None,
            1.0,
            "{}",
            run_id,
            "model",
            "v1",
            "tenant",
            datetime(2025, 7, day),
        )

    rows = [
        ("1", "a", 1),
        ("1", "b", 2),
        ("2", "b", 2),
        ("", "b", 2),
        ("3", "a", 3),
        ("3", "c", 3),
    ]
    stored_df = spark.createDataFrame(
        [make_result(*row) for row in rows], schemas.RESULTS_SCHEMA
    )
    terminal_events = [
        (10, "a", "COMPLETED"),
        (20, "b", "COMPLETED"),
        (30, "c", "COMPLETED"),
        (15, "b", "FAILED"),
    ]
    expected_by_step = [
        ["1a", "3a"],
        ["1b", "2b", "3a"],
        ["1b", "2b", "3c"],
        ["1a", "3c"],
    ]
    for step, expected in enumerate(expected_by_step, start=1):
        events = [
            (seq, run, "batch_inference", 0, status, None, None)
            for seq, run, status in terminal_events[:step]
        ]
        scores_df = CurrentScores(folder).update(
            stored_df, spark.createDataFrame(events, schemas.RUN_EVENTS_SCHEMA)
        )
        assert (
            sorted(row.entity_id + row.execution_id for row in scores_df.collect())
            == expected
        )


def test_resumed_runs_pass_audits_and_restart_is_idempotent(spark, data_dir, tmp_path):
    workspace = tmp_path / "workspace"
    audit_dir = tmp_path / "audited"
    added_count = scoring.resume_scoring_runs_job(
        spark, data_dir, str(workspace)
    ).count()
    assert (
        added_count
        and scoring.resume_scoring_runs_job(spark, data_dir, str(workspace)).isEmpty()
    )
    service = build_local_service(spark, data_dir, str(workspace))
    table = service.results(RESULT_TABLE)
    events_df = service.events.read()
    assert table.read().count() == len(read_rows(data_dir, RESULT_TABLE)) + added_count
    assert events_df.count() == events_df.select("op_id").distinct().count() > 0

    resumed_df = table.read([batch for batch in table.batches() if batch != "stored"])
    resumed_df.write.parquet(str(audit_dir / "predictions.parquet"))
    for name in ("runs", "feature_rows", "model_versions", "model_nodes"):
        (audit_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    for audit in (
        audits.audit_feature_echo,
        audits.audit_explanations,
        audits.audit_row_shape,
    ):
        *error_counts, valid_count = (
            audit(spark, str(audit_dir)).groupBy().sum().first()
        )
        assert valid_count and not any(error_counts)
