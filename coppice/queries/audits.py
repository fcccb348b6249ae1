"""Jobs that audit stored predictions and run records. None of these jobs modifies its input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.audits import against_source, models, rescoring, run_records, stored_rows
from coppice.models.registry import Registry
from coppice.models.runs import local_runs
from coppice.queries.tables import RESULT_TABLE, source_rows
from coppice.session import checkpoint, resolve_output_folder
from coppice.sources.catalog import read_table


def _read_local_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_runs(
        read_table(spark, data_dir, "runs"),
        read_table(spark, data_dir, "model_versions"),
    )


def _read_successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_local_runs(spark, data_dir).filter(col("job_status") == "SUCCEEDED")


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESULT_TABLE)


def audit_results_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore every successful run and compare the results with its stored predictions.

    Writes ``audit_report``, which also includes each run's maximum error.
    """
    audit_df = rescoring.verify_predictions(
        _read_successful_runs(spark, data_dir),
        _read_results(spark, data_dir),
        source_rows(spark, data_dir),
        Registry.in_folder(spark, data_dir),
    )
    return (
        (resolve_output_folder(spark, output_dir) / "audit_report")
        .save(audit_df)
        .drop("largest_error")
    )


def audit_feature_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored feature values with each entity's source row, counting matches and errors by type per run."""
    runs_df = _read_local_runs(spark, data_dir)
    registry = Registry.in_folder(spark, data_dir)
    return against_source.check_echoed_features(
        runs_df, _read_results(spark, data_dir), source_rows(spark, data_dir), registry
    )


def audit_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid stored explanations and errors by type for each run with explanations enabled."""
    return stored_rows.validate_explanations(
        _read_results(spark, data_dir), _read_local_runs(spark, data_dir)
    )


def audit_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parseable explanations that match recomputed contributions, per run with explanations enabled."""
    registry = Registry.in_folder(spark, data_dir)
    return models.compute_contribution_errors(
        _read_local_runs(spark, data_dir), _read_results(spark, data_dir), registry
    )


def audit_published_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each published model's objective, classes and feature names against its task type and trees."""
    registry = Registry.in_folder(spark, data_dir)
    return models.validate_models(registry.versions, registry.nodes)


def audit_row_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's stored rows with the expected columns for the task type, a known label and valid numbers."""
    return stored_rows.validate_prediction_rows(
        _read_results(spark, data_dir), read_table(spark, data_dir, "model_versions")
    )


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored labels inconsistent with the probabilities, threshold or result filter, per classification run."""
    return stored_rows.check_label_consistency(
        _read_results(spark, data_dir), _read_local_runs(spark, data_dir)
    )


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each finished run's reported row counts with its input and stored row counts."""
    runs_df = _read_local_runs(spark, data_dir)
    events_df = read_table(spark, data_dir, "run_events")
    return against_source.reconcile_counts(
        runs_df, events_df, _read_results(spark, data_dir), source_rows(spark, data_dir)
    )


def entity_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and unexpected entities in the output of successful, unfiltered runs."""
    runs_df = _read_successful_runs(spark, data_dir)
    return against_source.find_entity_count_mismatches(
        runs_df, _read_results(spark, data_dir), source_rows(spark, data_dir)
    )


def audit_threshold_monotone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each successful run wrote no more positive predictions than comparable runs with a lower threshold."""
    return stored_rows.check_threshold_monotonicity(
        _read_results(spark, data_dir), _read_successful_runs(spark, data_dir)
    )


def audit_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome and duration, flagging status mismatches and terminal event counts other than one."""
    return run_records.check_terminal_events(
        read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "run_events")
    )


def audit_log_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract marker line numbers and input sizes from each run's log, flagging started runs missing startup markers."""
    return run_records.extract_log_evidence(read_table(spark, data_dir, "runs"))


def audit_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose log or events contain a secret marker. Markers are reported by number, never by value."""
    return run_records.find_secret_leaks(
        read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "run_events")
    )


def acceptance_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply acceptance checks to every run and aggregate pass and row counts by tenant and operation type.

    Writes failure reasons to ``failing_runs``. Overall totals, job status counts and observed phases are written to
    ``summary`` as JSON.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    events_df = read_table(spark, data_dir, "run_events")
    assessed_df = checkpoint(
        run_records.assess_runs(read_table(spark, data_dir, "runs"), events_df)
    )
    (output_folder / "failing_runs").save(
        assessed_df.filter("NOT passed").select(
            "op_id", "tenant_id", "op_type", "reasons"
        )
    )
    run_records.summarize_acceptance(assessed_df, events_df).write.json(
        (output_folder / "summary").path
    )
    return run_records.aggregate_acceptance_totals(
        assessed_df, ["tenant_id", "op_type"]
    )
