"""Training job: fit a model on a request's source tables, publish it, and write its report and events."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.events.lifecycle import TRAINING
from coppice.models.boosting import BoostingOutcome, run_boosting_jobs
from coppice.models.bundle import publish_model
from coppice.models.model import Model
from coppice.models.scoring import predict
from coppice.operators.splitting import SPLIT_COLUMN, SPLIT_NAMES
from coppice.plans import training_data, training_report
from coppice.plans.fitting import Fitter
from coppice.plans.pivot import PivotReadSpec
from coppice.plans.run import Run
from coppice.plans.service import Service
from coppice.plans.settings import ENTITY, LABEL
from coppice.plans.side_by_side import side_by_side
from coppice.plans.training_data import EntityTables
from coppice.plans.training_spec import TrainingSpec
from coppice.session import scratch_folder


def load_scored_entities(service: Service, job_id: str) -> DataFrame:
    """Load all entities of a finished job with their ``split_name``, ``label`` and the published model's prediction."""
    return service.workspace.spark.read.parquet(
        (service.run_folder(TRAINING, job_id) / "scored").path
    )


class _TrainingJob:
    """One request's training job, split into construction and ``finish`` so boosting can be batched across jobs."""

    def __init__(self, run: Run, spec: TrainingSpec, tables: EntityTables):
        self._run, self._spec = run, spec
        run.limit_time(spec.time_limit_seconds)
        run.enter("LOADING_DATA")
        entities_df = training_data.load_entities(run, spec, tables)

        run.enter("DATA_SPLITTING")
        self._split, self._counts = training_data.split_entities(entities_df, spec)

        run.enter("FEATURE_ENGINEERING")
        self._preprocessor = training_data.fit_feature_transforms(
            self._split, spec, tables.new_folder()
        )
        examples = training_data.build_training_examples(
            run, self._split, spec, self._preprocessor
        )

        run.enter("TRAINING")
        self.fitter = Fitter(run, spec, examples)

    def finish(self, outcomes: Mapping[int, BoostingOutcome]) -> dict:
        """Evaluate and publish the model, and return the report. ``outcomes`` is keyed by ``fitter.courses`` index."""
        run = self._run
        spec = self._spec
        fit_result = self.fitter.fitted(outcomes)
        model = Model(
            spec.task,
            spec.features,
            fit_result.learner,
            spec.class_labels,
            spec.positive_code,
            self._preprocessor,
            algorithm_key=spec.algorithm,
            pivot=spec.read.layout if isinstance(spec.read, PivotReadSpec) else None,
            **spec.identity,
        )

        run.enter("EVALUATING")
        result = {
            "algorithm_key": spec.algorithm,
            "task_type": spec.task.kind,
            "model_features": training_report.model_features(spec, model),
            "evaluation": self._evaluate(model),
            "feature_analysis": training_report.feature_analysis(
                self._split, spec, model
            ),
            "tuning_result": fit_result.tuning_result,
            "cross_validation": fit_result.fold_metrics,
        }

        run.enter("EXPORTING")
        destination = run.service.model_folder(spec.storage.bucket, spec.storage.prefix)
        manifest = publish_model(
            model, destination, run.request.op_id, spec.storage.prefix, run.stop_if_due
        )
        report = training_report.build_report(
            self._counts, spec.evaluation.primary_metric, result, manifest
        )
        (run.folder / "report.json").create_json(report)
        return report

    def _evaluate(self, model: Model) -> dict:
        """Score all entities and evaluate on the test split, falling back to the last non-empty split."""
        run = self._run
        scored_df = predict(self._split, [model]).select(
            ENTITY, SPLIT_COLUMN, LABEL, "margin", "probabilities", "pred_code"
        )
        (run.folder / "scored").publish(lambda staging_dir: staging_dir.save(scored_df))
        eval_split = next(name for name in reversed(SPLIT_NAMES) if self._counts[name])
        eval_df = load_scored_entities(run.service, run.request.op_id).filter(
            col(SPLIT_COLUMN) == eval_split
        )
        metrics, details = training_report.evaluate(
            eval_df, model, self._spec.evaluation.parts
        )
        return {
            "eval_type": model.task.kind,
            "split_name": eval_split,
            "sample_rows": self._counts[eval_split],
            "metrics": [
                {"metric_name": name, "value": value} for name, value in metrics.items()
            ],
            "details": details,
        }


def train(run: Run) -> dict:
    """Execute a training request and return its report, which is also the payload of its COMPLETED event."""
    spec = TrainingSpec.from_request(run.request, run.service.limits)
    with scratch_folder(run.folder.spark) as scratch_dir:
        job = _TrainingJob(
            run, spec, EntityTables(run.service.catalog, [spec], scratch_dir)
        )
        return job.finish(dict(run_boosting_jobs(job.fitter.courses)))


def _boost_and_yield_finalizers(
    jobs: Mapping[Run, _TrainingJob],
) -> Iterator[Callable[[], object]]:
    """Run all boosting jobs, yielding each run's finalizer as soon as its own models are trained."""
    job_keys = [
        (run, index)
        for run, job in jobs.items()
        for index in range(len(job.fitter.courses))
    ]
    outcomes: dict[Run, dict[int, BoostingOutcome]] = {run: {} for run in jobs}

    def get_ready_finalizers(run: Run) -> list[Callable[[], object]]:
        is_ready = len(outcomes[run]) == len(jobs[run].fitter.courses)
        return (
            [partial(run.complete, partial(jobs[run].finish, outcomes[run]))]
            if is_ready
            else []
        )

    for run in jobs:
        yield from get_ready_finalizers(run)
    for flat_index, outcome in run_boosting_jobs(
        [jobs[run].fitter.courses[index] for run, index in job_keys]
    ):
        run, index = job_keys[flat_index]
        outcomes[run][index] = outcome
        yield from get_ready_finalizers(run)


def run_training_batch(
    service: Service, specs: Mapping[Run, TrainingSpec], max_concurrency: int
) -> None:
    """Execute a batch of accepted runs. Identical reads are deduplicated, and all models share boosting passes."""
    spark, jobs = service.workspace.spark, {}

    def prepare_job(run: Run) -> None:
        run.restart_clock()
        if job := run.attempt(partial(_TrainingJob, run, specs[run], tables)):
            jobs[run] = job

    with scratch_folder(spark) as scratch_dir:
        tables = EntityTables(service.catalog, specs.values(), scratch_dir)
        side_by_side(
            spark, (partial(prepare_job, run) for run in specs), max_concurrency
        )
        side_by_side(spark, _boost_and_yield_finalizers(jobs), max_concurrency)
