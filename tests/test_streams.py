"""Test that streams match batch results regardless of event order, duplicates, batch boundaries or restarts."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coppice.errors import JobError
from coppice.events.lifecycle import filter_live_events, parse_events
from coppice.events.progress import counter_fields, build_progress_reports
from coppice.models.registry import Registry
from coppice.models.results import RunOptions
from coppice.protocol.triage import validate_entries
from coppice.queries import events
from coppice.sources import schemas
from coppice.sources.catalog import read_table, stream_table
from coppice.sources.sinks import AppendTable, UpsertTable
from coppice.streaming.history import RunHistory
from coppice.streaming.run_events import follow_public_log
from coppice.streaming.runner import run_available_now
from coppice.streaming.scoring import append_scores
from tests.helpers import assert_same_rows, records


def split_into_out_of_order_files(table, n_files=3):
    """Split a table into one chunk per file in per-run order, assigning about 5% of rows to a random chunk."""
    pdf, rng = table.to_pandas(), random.Random(11)
    ranks = pdf.groupby(pdf.get("op_id", pdf.index * 0), dropna=False)[
        table.column_names[0]
    ].rank(pct=True)
    file_indices = [
        (
            rng.randrange(n_files)
            if rng.random() < 0.05
            else min(int(rank * n_files), n_files - 1)
        )
        for rank in ranks
    ]
    return [
        table.filter(pa.array([file_index == i for file_index in file_indices]))
        for i in range(n_files)
    ]


def simulate_crash_before_commit(output_dir):
    """Simulate a crash after a micro-batch is written but before Spark commits it to the checkpoint."""
    for file in (output_dir / "state" / "progress" / "commits").glob("*1*"):
        file.unlink()


def test_late_event_reads_only_batches_that_may_contain_its_run(
    spark, folder, monkeypatch
):
    def event_df(event_id, op_id):
        columns = f"{event_id}L AS event_id, '{op_id}' AS op_id, '' AS op_type, 0L AS ts_ms, 'LOG' AS event_type"
        return spark.sql(f"SELECT {columns}, '' AS phase")

    history = RunHistory(folder, event_df(0, ""))
    scanned_batches = set()
    read_batches = AppendTable.read_batches
    for batch in range(12):
        history.carry(
            history.receive(
                event_df(10 * batch, "late" if batch in (2, 10) else batch), batch
            ).live,
            batch,
        )

    def read_batches_spy(table, batches):
        scanned_batches.update(
            batches if table.location.path.endswith("journal") else ()
        )
        return read_batches(table, batches)

    monkeypatch.setattr(AppendTable, "read_batches", read_batches_spy)
    monkeypatch.delattr(AppendTable, "batches")
    assert sorted(
        row.event_id for row in history.receive(event_df(95, "late"), 12).live.collect()
    ) == [20, 95, 100]
    assert scanned_batches == {2, 10, 11, 12}


def test_envelopes_include_public_phases_error_codes_and_latest_progress(spark, folder):
    raw_events = [
        ("ACCEPTED", "ADMITTED", None),
        ("STARTED", "READ_INPUT", '{"total_rows":9}'),
        ("BATCH", "EXECUTING", '{"rows":4}'),
        ("ACCEPTED", "ADMITTED", None),
        ("LOG", "", json.dumps({"level": "WARN", "message": "é" * 5_000})),
        ("FAILED", "FAILED", '{"error_code":"JOB_FAILED"}'),
        ("COMPLETED", None, "{}"),
    ]
    rows = [
        (event_id, "run", "batch_inference", 500 * event_id, *event)
        for event_id, event in enumerate(raw_events)
    ]
    (folder / "run_events.parquet").save(
        spark.createDataFrame(rows, schemas.RUN_EVENTS_SCHEMA)
    )
    stream_df = stream_table(
        spark, folder.path, "run_events", schemas.RUN_EVENTS_SCHEMA
    )
    log_df = (
        follow_public_log(stream_df, folder / "log", folder / "state")
        .caught_up()
        .orderBy("seq_no")
    )
    admitted, started, logged, failed = (
        json.loads(row.envelope) for row in log_df.collect()
    )
    assert (admitted["event_type"], admitted["phase"], started["total_rows"]) == (
        "LOG",
        "INIT",
        9,
    )
    assert (logged["level"], logged["message"], logged["phase"]) == (
        "warn",
        "é" * 4_096,
        "READ_INPUT",
    )
    assert failed == {
        "protocol_version": "2.0",
        "execution_id": "run",
        "timestamp": 2_500,
        "event_type": "FAILED",
        "phase": "READ_INPUT",
        "total_rows": 9,
        "processed_rows": 0,
        "result_rows": 0,
        "percent": 0,
        "error_code": "INPUT_QUERY_FAILED",
        "error_message": "",
        "duration_seconds": 2.5,
    }


@pytest.mark.parametrize("largest", [3, 70, 400])
def test_progress_reports_across_slices_match_sequential_scan(
    spark, as_on_a_cluster, monkeypatch, largest
):
    monkeypatch.setattr("coppice.events.progress.EVENTS_PER_SLICE", 90)
    rng = random.Random(largest)
    batch_sizes = [rng.randint(-1, largest) for _ in range(2_000)]
    rows = [
        (i, "long", "batch_inference", 0, "BATCH", None, f'{{"rows":{size}}}')
        for i, size in enumerate(batch_sizes)
    ]
    expected, processed_rows, last_reported = {}, 0, 0
    for event_id, size in enumerate(batch_sizes):
        processed_rows += max(size, 0)
        if processed_rows - last_reported >= 350:
            expected[event_id] = last_reported = processed_rows
    live_df = filter_live_events(
        parse_events(
            spark.createDataFrame(rows + rows[::9], schemas.RUN_EVENTS_SCHEMA),
            counter_fields,
        )
    )
    assert (
        dict(
            build_progress_reports(live_df, interval=350)
            .select("event_id", "processed_rows")
            .collect()
        )
        == expected
    )


def test_streaming_validation_matches_batch_codes_and_digests(spark, small_data_dir):
    columns = ["entry_id", "code", "field", "digest"]
    stream_df = validate_entries(
        stream_table(
            spark, small_data_dir, "task_requests", schemas.TASK_REQUESTS_SCHEMA
        )
    ).select(*columns)
    run_available_now(stream_df.writeStream.format("memory").queryName("triaged"))
    expected_df = validate_entries(
        read_table(spark, small_data_dir, "task_requests")
    ).select(*columns)
    assert_same_rows(records(spark.table("triaged")), records(expected_df))


def test_scoring_stream_fails_to_start_with_missing_features(spark, data_dir, folder):
    stream_df = stream_table(
        spark, data_dir, "feature_rows", "row_id bigint, entity_id bigint, f1 float"
    )
    model = Registry.in_folder(spark, data_dir).load("churn", "v1")
    with pytest.raises(JobError, match="missing"):
        append_scores(
            stream_df,
            "row_id",
            "entity_id",
            model,
            RunOptions(),
            folder / "scores",
            folder / "state",
        )


def test_upsert_table_merges_deletes_and_snapshots(spark, folder):
    schema = "run int, no int, value int"
    table = UpsertTable(folder, schema, ["run", "no"], snapshot_every=2)
    expected = {}
    for batch in range(6):
        rows = {(batch % 3, row_no): batch for row_no in range(6 - batch)}
        expected = {
            key: value for key, value in expected.items() if key[0] != batch % 3
        } | rows
        changes_df = spark.createDataFrame(
            [(*key, value) for key, value in rows.items()], schema
        )
        table.upsert(changes_df, batch, replacing=changes_df.select("run"))
        table.upsert(changes_df.limit(0), batch, replacing=changes_df.select("run"))
        assert sorted(map(tuple, table.read().collect())) == sorted(
            (*key, value) for key, value in expected.items()
        )


def test_failed_append_leaves_no_rows(spark, folder):
    def fail():
        raise OSError

    table = AppendTable(folder / "table", "id bigint")
    with pytest.raises(OSError):
        table.append(spark.range(5), "first", before_commit=fail)
    assert table.read().isEmpty() and not any(Path(table.location.path).iterdir())
    assert (
        table.append(spark.range(3), "first").count()
        == table.append(spark.range(9), "first").count()
        == 3
    )
