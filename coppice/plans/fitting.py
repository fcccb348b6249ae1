"""Model fitting: a single fit or a hyperparameter search, with progress events, checkpoints and cross-validation."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel

from coppice.errors import require
from coppice.models.binning import Bins, TrainingSet, build_training_set
from coppice.models.booster import BoostingState, FitSpec, RoundMetrics
from coppice.models.boosting import (
    ROUNDS_PER_CHECKPOINT,
    BoostingJob,
    BoostingOutcome,
    boost,
    unwrap_outcome,
)
from coppice.models.checkpoints import load_checkpoint, save_checkpoint
from coppice.models.folds import build_fold_fit_specs
from coppice.models.mllib import fit_with_mllib
from coppice.models.trees import Ensemble
from coppice.models.tuning import (
    Point,
    grid_points,
    random_points,
    search,
    trial_batches,
)
from coppice.operators.splitting import assign_folds
from coppice.plans.run import Run
from coppice.plans.settings import ENTITY
from coppice.plans.training_data import TrainingExamples
from coppice.plans.training_spec import TrainingSpec

MAX_ROUND_EVENTS = 100


@dataclass(frozen=True)
class FitResult:
    """A fitted model, plus tuning trials and per-fold metrics if requested."""

    learner: Ensemble | PipelineModel
    tuning_result: dict | None = None
    fold_metrics: list[dict[str, float]] | None = None


class Fitter:
    """Fits on the training split and uses the validation split for model selection. The test split is never used.

    ``courses`` lists the boosting jobs to run first: the single fit or initial tuning trials, then any folds.
    """

    def __init__(self, run: Run, spec: TrainingSpec, examples: TrainingExamples):
        self._run = run
        self._spec = spec
        self._examples = examples
        self._searches = bool(spec.tuning and spec.tuning.domains)
        self._last_reported = 0
        if spec.tuning and not self._searches:
            run.warn(
                "tuning: this search isn't offered; the given hyper-parameters are used as they are"
            )
        if self._searches and spec.tuning.scheduler != "NONE":
            run.warn(
                "tuning: no trial is cut short by a scheduler; each runs to its end"
            )
        self.courses: list[BoostingJob] = []
        if spec.is_boosted:
            self.courses.append(
                self._first_trials() if self._searches else self._single_fit()
            )
        if spec.splitting.folds:
            self.courses.append(self._folds())

    def fitted(self, outcomes: Mapping[int, BoostingOutcome]) -> FitResult:
        """Finish fitting from the boosting ``outcomes``, which are keyed by each job's index in ``courses``."""
        spec = self._spec
        if not spec.is_boosted:
            return FitResult(
                fit_with_mllib(
                    self._examples.train,
                    ENTITY,
                    spec.task,
                    self._examples.width,
                    spec.params,
                )
            )
        result = (
            self._best_trial(unwrap_outcome(outcomes[0]))
            if self._searches
            else self._only_fit(*unwrap_outcome(outcomes[0]))
        )
        if not spec.splitting.folds:
            return result
        return replace(
            result,
            fold_metrics=[
                model.history[-1].validation for model in unwrap_outcome(outcomes[1])
            ],
        )

    def _single_fit(self) -> BoostingJob:
        """Build a boosting job with the request's hyperparameters, resuming from a checkpoint if one exists."""
        params = self._spec.params.limited_to(self._spec.max_rounds)
        feature_names = self._examples.feature_names
        checkpoint_dir = self._run.folder / "checkpoints" / self._run.request.digest
        bins, initial_state = load_checkpoint(checkpoint_dir, feature_names) or (
            params.max_bin,
            None,
        )
        training_set = self._training_set(bins)

        def on_round(model_index: int, state: BoostingState) -> None:
            self._report_round(state.history[-1], params.n_estimators)
            if len(state.history) % ROUNDS_PER_CHECKPOINT == 0:
                save_checkpoint(checkpoint_dir, feature_names, training_set.bins, state)
            self._run.stop_if_due()

        return replace(
            self._course(training_set, [FitSpec(params, start=initial_state)]),
            on_round=on_round,
        )

    def _only_fit(self, state: BoostingState) -> FitResult:
        params = self.courses[0].fits[0].params
        self._report_round(state.history[-1], params.n_estimators, is_last=True)
        return FitResult(
            (
                state.as_of_best_round() if params.early_stopping_rounds else state
            ).ensemble
        )

    def _points(self) -> Iterator[Point]:
        tuning = self._spec.tuning
        seed = self._spec.params.seed
        return (
            grid_points(tuning.domains)
            if tuning.sampler == "GRID"
            else random_points(tuning.domains, seed)
        )

    def _first_trials(self) -> BoostingJob:
        require(self._spec.splitting.ratios.validation, "tuning needs validation rows")
        params = self._spec.params
        points = next(trial_batches(self._points(), self._spec.tuning.budget))
        return self._course(
            self._training_set(params.max_bin),
            [FitSpec(params.updated(point)) for point in points],
        )

    def _best_trial(self, first_trials: list[BoostingState]) -> FitResult:
        precomputed_batches = [first_trials]

        def fit_batch(fit_specs: Sequence[FitSpec]) -> list[BoostingState]:
            job = self._course(self.courses[0].data, fit_specs)
            return (
                precomputed_batches.pop()
                if precomputed_batches
                else boost(job.data, job.fits, job.on_round, job.with_auc)
            )

        search_result = search(
            fit_batch, self._spec.params, self._points(), self._spec.tuning.budget
        )
        for metrics in search_result.model.history:
            self._report_round(metrics, len(search_result.model.history))
        trials = [asdict(trial) for trial in search_result.trials]
        return FitResult(
            search_result.model.ensemble,
            {"best_trial": search_result.best.trial_no, "trials": trials},
        )

    def _folds(self) -> BoostingJob:
        """Build the cross-validation job from original training rows only, as copies would leak across folds."""
        spec = self._spec
        num_folds = self._spec.splitting.folds
        folds_df = assign_folds(
            self._examples.real_train, ENTITY, num_folds, spec.splitting.seed
        )
        return self._course(
            *build_fold_fit_specs(
                folds_df,
                ENTITY,
                spec.task,
                self._examples.width,
                num_folds,
                spec.params,
            )
        )

    def _training_set(self, bins: Bins | int) -> TrainingSet:
        return build_training_set(
            self._examples.rows, ENTITY, self._spec.task, self._examples.width, bins
        )

    def _course(
        self, training_set: TrainingSet, fit_specs: Sequence[FitSpec]
    ) -> BoostingJob:
        capped_specs = [
            replace(fit, params=fit.params.limited_to(self._spec.max_rounds))
            for fit in fit_specs
        ]
        return BoostingJob(
            training_set,
            capped_specs,
            lambda *_: self._run.stop_if_due(),
            "auc" in self._spec.evaluation.round_metrics,
        )

    def _report_round(
        self, metrics: RoundMetrics, total_rounds: int, is_last: bool = False
    ) -> None:
        """Emit one metrics event each for the first, last and evenly spaced intermediate boosting rounds."""
        interval = math.ceil(total_rounds / MAX_ROUND_EVENTS)
        should_report = (
            is_last
            or metrics.round_no in (1, total_rounds)
            or metrics.round_no % interval == 0
        )
        if not should_report or metrics.round_no == self._last_reported:
            return
        self._last_reported = metrics.round_no
        self._run.report(
            "METRICS",
            current_round=metrics.round_no,
            total_rounds=total_rounds,
            progress_percent=round(100 * metrics.round_no / total_rounds, 1),
            metrics=[
                {
                    "metric_name": name,
                    "train": value,
                    "eval": metrics.validation.get(name),
                }
                for name, value in metrics.train.items()
                if name in self._spec.evaluation.round_metrics
            ],
        )
