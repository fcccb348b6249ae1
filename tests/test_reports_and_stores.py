"""Tests for job side outputs (reports, manifests and events) and folder-backed file stores."""

import json

from coppice.artifacts.files import STAGING_DIR, list_export_files, verify_files
from coppice.artifacts.stores import FolderStore, TableStore
from coppice.plans.recovery import follow_ups
from coppice.queries import artifacts, audits, events
from coppice.queries.tables import build_local_service
from tests.helpers import assert_same_rows, read_rows, records


def test_folder_store_matches_table_store(spark, data_dir, tmp_path):
    store_dir = tmp_path / "a store"
    for row in read_rows(data_dir, "stored_files"):
        (store_dir / row["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (store_dir / row["file_path"]).write_bytes(row["content"])
    for query in (
        artifacts.verify_artifacts,
        artifacts.build_manifest,
        artifacts.admit_models_job,
    ):
        assert_same_rows(
            records(query(spark, data_dir, store_dir=str(store_dir))),
            records(query(spark, data_dir)),
        )


def test_folder_store_lists_hidden_files_and_reads_only_declared_files_under_root(
    spark, folder, tmp_path
):
    paths = [
        "staging/x/onnx/m.onnx",
        "staging/x/onnx/.meta",
        "staging/x/ubj/_m.ubj",
        "models/a/w.gz",
        "models/b/w",
    ]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    files_df = spark.createDataFrame(
        [(path, path.encode()) for path in paths], "file_path string, content binary"
    )
    stores = FolderStore(folder), TableStore(files_df)
    export_listings = [
        records(list_export_files(store.listing(STAGING_DIR), store))
        for store in stores
    ]
    assert_same_rows(*export_listings)
    assert [row["publishable"] for row in export_listings[0]] == [True] * 3

    declared_paths = [
        "models/a/w.gz",
        "models/a/../b/w",
        "models/a",
        "models/a/w.gz/x",
        f"models/{'x' * 300}",
        None,
    ]
    declared_df = spark.createDataFrame(
        [(path, 0, "") for path in declared_paths],
        "file_path string, size bigint, hash string",
    )
    assert [row.file_path for row in stores[0].digests(declared_df).collect()] == [
        "models/a/w.gz"
    ]
    assert_same_rows(*(records(verify_files(declared_df, store)) for store in stores))


def test_each_export_has_manifest_or_failure_record(spark, data_dir, tmp_path):
    staged_files = records(artifacts.build_manifest(spark, data_dir, str(tmp_path)))
    manifests, failures = (
        records(spark.read.parquet(str(tmp_path / name)))
        for name in ("manifests", "failed")
    )
    assert sorted(row["export_id"] for row in manifests) == sorted(
        {r["export_id"] for r in staged_files if r["publishable"]}
    )
    assert {row["export_id"] for row in failures} >= {
        row["export_id"] for row in staged_files if not row["publishable"]
    }
    for manifest in manifests:
        assert [entry["format"] for entry in manifest["alternatives"]] == [
            "onnx",
            "ubj",
        ]
        sizes = [
            file["size"]
            for entry in manifest["alternatives"]
            for file in entry["files"]
        ]
        assert sum(sizes) == manifest["total_size_bytes"]


def test_recovery_is_idempotent_and_preserves_latest_progress(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        actions = {
            row.op_id: row
            for row in events.recover_runs_job(spark, data_dir, str(tmp_path)).collect()
        }
    service = build_local_service(spark, data_dir, str(tmp_path))
    terminal_events = service.events.read().collect()
    follow_up_rows = follow_ups(service).read().collect()
    assert sorted(row.op_id for row in terminal_events + follow_up_rows) == sorted(
        actions
    )
    assert {row.action for row in follow_up_rows} <= {"SUBMIT", "WATCH"}
    for event in terminal_events:
        run = actions[event.op_id]
        assert (
            event.event_type
            == {"CANCEL": "CANCELLED", "TIMEOUT": "FAILED", "FAIL": "FAILED"}[
                run.action
            ]
        )
        assert (event.phase, json.loads(event.payload).get("processed_rows")) == (
            run.phase,
            run.processed_rows,
        )


def test_acceptance_report_lists_reasons_for_each_failing_run(
    spark, data_dir, tmp_path
):
    totals_df = audits.acceptance_report_job(spark, data_dir, str(tmp_path))
    run_count, passed_count = (
        totals_df.groupBy().sum("run_count", "passed_runs").first()
    )
    failing_runs = records(spark.read.parquet(str(tmp_path / "failing_runs")))
    assert len(failing_runs) == run_count - passed_count and all(
        row["reasons"] for row in failing_runs
    )
    summary = {
        (row.section, row.name): row["count"]
        for row in spark.read.json(str(tmp_path / "summary")).collect()
    }
    assert (
        summary["totals", "passed_runs"] == passed_count
        and ("phase", "EXECUTING") in summary
    )
    assert (
        sum(count for (section, _), count in summary.items() if section == "job_status")
        == run_count
    )


def test_audit_report_includes_max_error_per_run(spark, data_dir, tmp_path):
    audits.audit_results_job(spark, data_dir, str(tmp_path))
    report = records(spark.read.parquet(str(tmp_path / "audit_report")))
    assert all(
        row["largest_error"] <= 1e-4
        for row in report
        if row["passed"] and row["stored_rows"]
    )
    assert any(
        (row["largest_error"] or 0) > 1e-5 for row in report if row["wrong_rows"]
    )
