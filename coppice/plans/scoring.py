"""Scoring job: apply a published model to a request's source rows and append the output to a result table."""

from dataclasses import replace
from hashlib import sha256

from pyspark.sql.functions import col, lit

from coppice.artifacts.admission import (
    EMPTY_MODEL_ARTIFACTS,
    resolve_weights,
    serialize_artifacts,
)
from coppice.errors import require
from coppice.events.progress import build_progress_payload
from coppice.functions.columns import entity_key_string
from coppice.models.bundle import load_model
from coppice.models.model import Model
from coppice.models.results import due_rows, result_rows
from coppice.models.scoring import RowCounter
from coppice.models.tasks import BINARY
from coppice.operators.skew import spread
from coppice.plans.pivot import PivotReadSpec
from coppice.plans.run import Run, periodically
from coppice.plans.scoring_spec import RequestedModel, ScoringSpec
from coppice.plans.service import Service
from coppice.plans.settings import ENTITY, resolve_positive_code

UNKNOWN_FILTER_LABELS_MESSAGE = (
    "output.result_filter: needs a classifier and some of its labels"
)


def _load_published_model(service: Service, requested: RequestedModel) -> Model:
    """Load the model from the requested storage: either verified artifacts or a registry entry, which has no files."""
    spark = service.workspace.spark
    is_registered = service.is_in_registry(requested.storage)
    skip_artifacts = is_registered and requested.artifacts == serialize_artifacts(
        EMPTY_MODEL_ARTIFACTS
    )
    weights = (
        None
        if skip_artifacts
        else resolve_weights(spark, requested.artifacts, requested.storage.prefix)
    )
    if is_registered:
        return service.registry.load(requested.model_id, requested.version_id)
    return load_model(service.published_folder(requested.storage), weights)


def resolve_model(service: Service, spec: ScoringSpec) -> Model:
    """Load the model and validate it against the request, which may rename classes and choose the positive class."""
    requested = spec.model
    model = _load_published_model(service, requested)
    labels = requested.class_labels or model.class_labels
    checks = {
        "model.version_id": (requested.model_id, requested.version_id)
        == (model.model_id, model.version_id),
        "model.task_type": requested.task_type == model.task.kind,
        "model.label_mapping": len(labels) == model.task.classes
        and all(
            new == old or new not in model.class_labels
            for new, old in zip(labels, model.class_labels)
        ),
        "input.timeseries_pivot": not isinstance(spec.read, PivotReadSpec)
        or spec.read.layout == model.pivot,
        "input.features": {feature.result for feature in spec.features}
        == set(model.input_names),
    }
    for field, matches in checks.items():
        require(
            matches,
            f"{field}: doesn't match the published model",
            "MODEL_SCHEMA_MISMATCH",
        )
    if model.task.kind == BINARY:
        model = replace(
            model,
            positive_code=resolve_positive_code(
                labels, requested.positive_label, model.positive_code
            ),
        )
    return replace(model, class_labels=labels)


class _ProgressReporter:
    """Emits PROGRESS events based on the number of rows scored by completed tasks."""

    def __init__(self, run: Run, total: int, interval: int):
        self._run = run
        self._total = total
        self._interval = interval
        self.counter = RowCounter(run.folder.spark, lit(""))
        run.report("PROGRESS", **build_progress_payload(0, total))

    def report_if_due(self) -> None:
        processed_rows = min(self.counter.counts.value[""], self._total)
        if processed_rows - self._run.row_counts["processed_rows"] >= self._interval:
            self._run.report(
                "PROGRESS", **build_progress_payload(processed_rows, self._total)
            )


def score(run: Run) -> dict:
    """Execute a scoring request. Results are appended atomically, so a failure leaves no partial output."""
    spec = ScoringSpec.from_request(run.request)
    request = run.request
    run.limit_time(spec.time_limit_seconds)
    table = run.service.results(spec.table)

    run.enter("LOAD_MODEL")
    model = resolve_model(run.service, spec)
    options = spec.options
    is_valid_filter = model.task.classifies and set(options.filter_labels) <= set(
        model.class_labels
    )
    require(not options.filter_mode or is_valid_filter, UNKNOWN_FILTER_LABELS_MESSAGE)

    run.enter("READ_INPUT")
    input_df = spec.read.rows(run.service.catalog, spec.sources)
    total = input_df.count()
    run.row_counts = {"processed_rows": 0, "result_rows": 0, "total_rows": total}
    require(total, "the query returns no rows", "EMPTY_INPUT")
    run.report("STARTED", total_rows=total)

    run.enter("PREDICT")
    progress = _ProgressReporter(run, total, spec.progress_interval_rows)
    run_columns = {
        **options.columns(),
        "execution_id": lit(request.op_id),
        "tenant_id": lit(spec.tenant_id),
    }
    scored_df = due_rows(
        spread(input_df).withColumns(run_columns), [model], progress.counter
    )
    results_df = result_rows(
        scored_df,
        [model],
        entity_key_string(col(ENTITY)),
        bool(options.explain_mode) and model.is_boosted,
    )
    result_id = sha256(
        f"{request.op_id}|{request.digest}|{spec.table}".encode()
    ).hexdigest()

    def before_commit() -> None:
        progress.report_if_due()
        run.enter("WRITE_RESULT")

    with periodically(progress.report_if_due):
        written_df = table.append(results_df, result_id, before_commit)
    run.service.catalog.forward_results(spec.database, spec.table, written_df)
    written_count = written_df.count()
    final_progress = {
        "processed_rows": total,
        "result_rows": written_count,
        "total_rows": total,
        "percent": 100.0,
    }
    run.report("PROGRESS", **final_progress)

    receipt = {
        "result_id": result_id,
        "op_id": request.op_id,
        "digest": request.digest,
        "target": spec.table,
    }
    run.service.receipts.append_record(
        {**receipt, "result_rows": written_count}, result_id
    )
    return {**final_progress, "result_id": result_id}
