"""Tests for the CLI and the session's shared folder."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from coppice.__main__ import main
from coppice.models.tasks import REGRESSION
from coppice.protocol.composing import (
    Source,
    build_registry_manifest,
    build_scoring_request,
)
from coppice.session import scratch_folder, get_shared_folder


def test_request_prints_terminal_event_and_fails_when_cancelled(
    spark, small_data_dir, tmp_path, capsys
):
    path_args = ["--data", small_data_dir, "--output", str(tmp_path / "workspace")]
    source = Source(["feature_rows"], "entity_id", limit=9)
    features = ["f1", "f2", "f3", "f6", "f9", "f17"]
    assert main(["cancel", *path_args, "batch_inference", "second"]) == 0
    for op_id, exit_code, event_type in (
        ("first", 0, "COMPLETED"),
        ("second", 1, "CANCELLED"),
    ):
        request_path = tmp_path / f"{op_id}.json"
        request = build_scoring_request(
            op_id,
            build_registry_manifest("spend", "v1"),
            REGRESSION,
            source,
            features,
            "spend",
        )
        request_path.write_text(json.dumps(request))
        assert (
            main(["request", *path_args, "batch_inference", op_id, str(request_path)])
            == exit_code
        )
        assert json.loads(capsys.readouterr().out)["event_type"] == event_type
    assert (
        spark.read.parquet(str(tmp_path / "workspace" / "results" / "spend")).count()
        == 9
    )


def test_builtin_job_writes_result(spark, small_data_dir, tmp_path):
    path_args = ["--data", small_data_dir, "--output", str(tmp_path / "result")]
    assert main(["job", *path_args, "audits.audit_published_models"]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
    with pytest.raises(SystemExit):
        main(["job", *path_args, "audits.unheard_of"])


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_folder_cleanup_preserves_sibling_folders(spark):
    with scratch_folder(spark) as outer:
        with scratch_folder(spark) as inner:
            (inner / "table").save(spark.range(1))
        assert (
            Path(inner.path).parent
            == Path(outer.path).parent
            == Path(get_shared_folder(spark).path)
        )
        assert outer.exists() and not inner.exists()
