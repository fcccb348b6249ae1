"""Test audits, metrics and request validation on small tables with hand-computed expected results.

Each tree has a single split on f1 at 0, with one tree per class for the multiclass model. For f1 < 0 and f1 >= 0
respectively, the churn models predict "leave" probabilities of 1/4 and 3/4, the spend model predicts 10 and 20, and
the tier model predicts class probabilities of (1/2, 1/4, 1/4) and (1/4, 1/2, 1/4). All stored results, logs and
secrets are synthetic, and many are intentionally invalid.
"""

import json
from math import log, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coppice.events.lifecycle import SCORING, TRAINING
from coppice.models.tasks import BINARY, MULTICLASS, REGRESSION
from coppice.protocol.composing import Source, Target, build_training_request
from coppice.queries import artifacts, audits
from tests.helpers import assert_same_rows, records

MODELS = {
    "churn-v3": (
        BINARY,
        "binary:logistic",
        ["stay", "leave"],
        None,
        [(-log(3), log(3))],
    ),
    "loyal-v2": (
        BINARY,
        "binary:logistic",
        ["stay", "leave"],
        "stay",
        [(-log(3), log(3))],
    ),
    "tier-v2": (
        MULTICLASS,
        "multi:softprob",
        ["a", "b", "c"],
        None,
        [(log(2), 0), (0, log(2)), (0, 0)],
    ),
    "spend-v2": (REGRESSION, "reg:squarederror", [], None, [(10, 20)]),
}
SOURCE_COLUMNS = ("entity_id", "f1", "churn", "tier", "next_spend")
SOURCE_ROWS = [
    (1, -1.0, "stay", "a", 10.0),
    (2, -1.0, "leave", "c", 0.0),
    (3, 1.0, "leave", "b", 25.0),
    (3, 2.0, "leave", "a", 25.0),
    (None, None, "Stay", None, nan),
]


def run(op_id, model_ref="churn-v3", **fields):
    defaults = {
        "op_type": SCORING,
        "account_id": 1,
        "stat_month": "202501",
        "received_ms": 1000,
    }
    return {
        "op_id": op_id,
        "model_ref": model_ref,
        "job_status": "SUCCEEDED",
        **defaults,
        **fields,
    }


def stored(
    op_id,
    entity_id="1",
    label="stay",
    probability=0.25,
    extra=None,
    model="churn-v3",
    **fields,
):
    model_id, version_id = model.split("-")
    row = {
        "execution_id": op_id,
        "entity_id": entity_id,
        "model_id": model_id,
        "version_id": version_id,
    }
    return row | {
        "pred_label": label,
        "pred_probability": probability,
        "pred_extra": json.dumps(extra or {}),
        **fields,
    }


def make_event(event_id, op_id, event_type, ts_ms=0, **payload):
    header = {
        "event_id": event_id,
        "op_id": op_id,
        "op_type": SCORING,
        "ts_ms": ts_ms,
        "event_type": event_type,
    }
    return header | {"payload": json.dumps(payload)}


def build_registry_tables():
    versions, nodes = [], []
    for ref, (task, objective, labels, positive_label, trees) in MODELS.items():
        ids = dict(
            zip(("model_id", "version_id"), ref.split("-")),
            model_ref=ref,
            tenant_id="t",
        )
        class_info = {
            "class_labels": labels,
            "positive_label": positive_label,
            "base_margins": [0.0] * len(trees),
        }
        versions.append(
            {
                **ids,
                "task_type": task,
                "objective": objective,
                "feature_names": ["f1"],
                **class_info,
            }
        )
        for tree_no, leaves in enumerate(trees):
            tree = {
                "model_ref": ref,
                "tree_no": tree_no,
                "class_no": tree_no,
                "split_value": 0,
                "default_left": True,
            }
            node_rows = [
                (0, 0, 1, 2, 0, 2, 1),
                (1, -1, -1, -1, leaves[0], 1, 0),
                (2, -1, -1, -1, leaves[1], 1, 0),
            ]
            fields = (
                "node_no",
                "feature_index",
                "left_node",
                "right_node",
                "leaf_value",
                "cover",
                "gain",
            )
            nodes += [tree | dict(zip(fields, row)) for row in node_rows]
    return {"model_versions": versions, "model_nodes": nodes}


@pytest.fixture
def expect(spark, small_data_dir, tmp_path):
    """Return a helper that writes source, model and given tables, runs a job and checks it against expected tuples."""

    def assert_job_output(job, expected, **tables):
        defaults = {"account_id": 1, "stat_month": "202501"}
        source = [
            {"row_id": i, **defaults, **dict(zip(SOURCE_COLUMNS, row))}
            for i, row in enumerate(SOURCE_ROWS)
        ]
        for name, rows in {
            "feature_rows": source,
            **build_registry_tables(),
            **tables,
        }.items():
            schema = pq.read_schema(f"{small_data_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        result_df = job(spark, str(tmp_path))
        assert_same_rows(
            records(result_df),
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
            1e-6,
        )

    return assert_job_output


def test_audits_reconcile_stored_and_expected_rows(expect):
    rows = [
        stored("r"),
        stored("r"),
        stored("r", "2", probability=0.3),
        stored("r", "3", "leave", 0.75),
    ]
    tables = {"runs": [run("r")], "predictions": [*rows, stored("r", "03")]}
    expect(audits.audit_results_job, [("r", 5, 5, 2, 2, 1, False)], **tables)
    differences = [
        ("1", "duplicate", 1, 2),
        ("3", "missing", 2, 1),
        ("", "missing", 1, 0),
        ("03", "unexpected", 0, 1),
    ]
    expect(audits.entity_set_diff, [("r", *row) for row in differences], **tables)


def test_audit_checks_stored_feature_values(expect):
    def make_row(entity_id, value, name="f1"):
        return stored(
            "r",
            entity_id,
            extra={
                "inference_feature_values": [{"feature_name": name, "value": value}]
            },
        )

    invalid_rows = [
        stored("r"),
        make_row("1", -1, "f2"),
        make_row("01", -1),
        make_row("1", "-1"),
        make_row("1", None),
    ]
    valid_rows = [make_row("1", -1), make_row("3", 2), make_row("", None)]
    expect(
        audits.audit_feature_echo,
        [("r", 1, 1, 1, 2, 3)],
        runs=[run("r")],
        predictions=invalid_rows + valid_rows,
    )


def test_audit_checks_explanations(expect):
    def make_row(**overrides):
        explanation = {"method": "TREE_SHAP", "exactness": "exact", "base_value": 0.0}
        explanation["feature_contributions"] = [
            {"feature_name": "f1", "shap_value": -log(3)}
        ]
        explanation |= {"explained_class_index": 1, "explained_class_label": "leave"}
        return stored("r", extra={"explanation": explanation | overrides})

    malformed = [make_row(exactness="approximate"), make_row(base_value="0")]
    rows = [
        stored("r"),
        *malformed,
        make_row(explained_class_index=0),
        make_row(base_value=0.01),
        make_row(),
    ]
    runs = [run("r", explain_mode="exact"), run("plain")]
    expect(
        audits.audit_explanations,
        [("r", 1, 2, 1, 1, 1)],
        runs=runs,
        predictions=[*rows, stored("plain")],
    )


def test_audits_check_row_shapes_and_labels(expect):
    def tier_row(label, probabilities_json):
        return stored(
            "t",
            label=label,
            probability=None,
            model="tier-v2",
            pred_probabilities=probabilities_json,
        )

    binary_rows = [
        stored("b", model="churn-v9"),
        stored("b", pred_value=1.0),
        stored("b", label="Stay"),
    ]
    binary_rows += [stored("b", probability=nan), stored("b", label="leave")]
    rows = [
        *binary_rows,
        tier_row("b", "[0.4,0.4,0.2]"),
        tier_row("a", "[0.5,0.5]"),
        tier_row("a", "[0.5,0.3,0.3]"),
    ]
    expect(
        audits.audit_row_shape,
        [("b", 1, 1, 1, 1, 1), ("t", 0, 0, 0, 2, 1)],
        predictions=rows,
    )
    runs = [
        run("b", threshold=0.25, filter_mode="EXCLUDE", filter_labels=["stay"]),
        run("t", "tier-v2"),
    ]
    expect(
        audits.audit_labels,
        [("b", 5, 1, 3, 3), ("t", 3, 1, 1, 0)],
        runs=runs,
        predictions=rows,
    )


def test_audit_flags_higher_threshold_with_more_positives(expect):
    runs = [
        run("low", threshold=0.1),
        run("middle", threshold=0.5),
        run("high", threshold=0.9),
        run("no", threshold=2),
    ]
    rows = [
        stored(op_id, label="leave") for op_id in ("low", "middle", "middle", "high")
    ]
    expected = [
        ("low", 0.1, 1, None, True),
        ("middle", 0.5, 2, 1, False),
        ("high", 0.9, 1, 1, True),
    ]
    expect(
        audits.audit_threshold_monotone,
        expected,
        runs=runs,
        predictions=[*rows, stored("low")],
    )


def test_audits_check_row_counts_and_terminal_events(expect):
    completed = make_event(
        1, "done", "COMPLETED", 3500, processed_rows=5, total_rows=5, result_rows=2
    )
    events = [
        completed,
        completed,
        make_event(2, "failed", "FAILED", total_rows="5"),
        make_event(3, "failed", "COMPLETED"),
    ]
    runs = [run("done"), run("failed"), run("silent")]
    rows = [stored("done"), stored("done"), stored("failed")]
    counts = [
        ("done", "COMPLETED", 5, 2, 1, 5, 5, 2, True),
        ("failed", "FAILED", 5, 1, 1, None, None, None, False),
    ]
    expect(audits.audit_counts, counts, runs=runs, run_events=events, predictions=rows)
    outcomes = [
        ("done", 1, "COMPLETED", 2.5, False, False),
        ("failed", 2, "FAILED", 0.0, True, True),
    ]
    expect(
        audits.audit_terminals,
        [*outcomes, ("silent", 0, None, None, True, False)],
        runs=runs,
        run_events=events,
    )


def test_audits_detect_log_markers_and_leaked_secrets(expect):
    log_text = "module ready: x\n\ninput decoded: input_bytes=12 xinput_bytes=3 input_bytes=4x\nmodule ready:"
    runs = [
        run("r", driver_log=f"{log_text} canary-db-pass"),
        run("waiting", job_status="PENDING"),
    ]
    markers = [
        ("r", [1, 4], [3], [], [], [], [], [12], True),
        ("waiting", *[[]] * 7, False),
    ]
    expect(audits.audit_log_markers, markers, runs=runs)
    leak = make_event(
        1, "other", "LOG", message="canary-store-key canary-store-key CANARY-DB-PASS"
    )
    expect(
        audits.audit_secret_scan,
        [("r", 1, True, 0), ("other", 2, False, 1)],
        runs=runs,
        run_events=[leak, leak],
    )


def test_manifest_and_artifact_validation(expect):
    def make_bundle(bundle_id, path="m.onnx", size=0, name="model_weights"):
        files = [{"path": path, "size": size, "hash": "sha256:" + 64 * "A"}]
        artifact = {
            "name": name,
            "required": True,
            "alternatives": [{"format": "onnx", "files": files}],
        }
        return {
            "bundle_id": bundle_id,
            "storage_prefix": f"{bundle_id}/",
            "artifacts": [artifact],
        }

    bundles = [
        make_bundle("ok"),
        make_bundle("lost"),
        make_bundle("bad", "a//b", -1),
        make_bundle("other", name="pipeline"),
    ]
    manifest_errors = [
        ("bad", ["path", "size"], "INVALID_PAYLOAD"),
        ("other", [], "MODEL_FORMAT_UNSUPPORTED"),
    ]
    expect(
        artifacts.check_manifest,
        [("ok", [], "OK"), ("lost", [], "OK"), *manifest_errors],
        bundles=bundles,
    )
    artifact_errors = [
        ("ok", "MODEL_ARTIFACT_CORRUPTED", "m.onnx"),
        ("lost", "MODEL_ARTIFACT_NOT_FOUND", "m.onnx"),
    ]
    outcomes = artifact_errors + [
        (bundle_id, error_code, None) for bundle_id, _, error_code in manifest_errors
    ]
    files = [{"file_path": "ok/m.onnx", "content": b""}]
    expect(artifacts.admit_models_job, outcomes, bundles=bundles, stored_files=files)


def entries(payloads, op_type=TRAINING):
    return [
        {"entry_id": i, "op_type": op_type, "payload": json.dumps(payload)}
        for i, payload in enumerate(payloads)
    ]


def training(**sections):
    target = Target("churn", BINARY, ["stay", "leave"], "leave")
    return build_training_request(
        "j",
        ("m", "v"),
        Source(["feature_rows"], "entity_id"),
        ["f1"],
        target,
        {},
        **sections,
    )


def search(sampler="GRID", max_trials=1, **overrides):
    search_space = {
        "max_depth": {"type": "INT", "min": 1, "max": 3, "step": 1} | overrides
    }
    config = {
        "sampler": {"type": sampler},
        "budget": {"max_trials": max_trials},
        "search_space": search_space,
    }
    return {"tuning": {"mode": "AUTO", "auto_config": config}}


VALID_TRAINING_REQUEST = training()
JOINED = VALID_TRAINING_REQUEST["tables"][0] | {"table_alias": "t1", "role": "JOINED"}
