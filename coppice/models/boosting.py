"""Data-parallel gradient boosting.

Each pass over the cached blocks adds one level to the current trees. Executors return histograms whose size depends
on the number of nodes and bins, not on the row count. Multiple models, such as search trials, cross-validation folds
or queued requests, are trained in the same passes. The blocks are checkpointed, so recovering from a lost executor
only requires re-reading its partitions.
"""

import gc
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from coppice.errors import require
from coppice.models.binning import BLOCK_SCHEMA, Block, TrainingSet
from coppice.models.booster import BoostingState, Booster, FitSpec, RoundListener
from coppice.models.passes import BoostingPass
from coppice.operators.evaluation import mean_auc
from coppice.operators.vector_sum import sum_over_partitions
from coppice.session import checkpoint

# Approximate cap on the histogram bytes per pass; wider tree levels take multiple passes.
HISTOGRAM_BYTES_PER_PASS = 64 << 20
# Boosting rounds between updates of the blocks' cached margins. A pass only evaluates trees added since the last one.
ROUNDS_PER_STORE = 5
# Boosting rounds between checkpoints of the margins to the shared folder.
ROUNDS_PER_CHECKPOINT = 25

BoostingOutcome = list[BoostingState] | Exception

_JOB_COLUMN = "course"
_SCORES_SCHEMA = "course bigint, model_no bigint, part_no bigint, code bigint, score double, is_positive boolean"


def _noop_round_listener(model_no: int, progress: BoostingState) -> None:
    pass


@dataclass(frozen=True)
class BoostingJob:
    """Models to fit on one training set. ``on_round(model_no, progress)`` is called after each round is evaluated.

    ``with_auc`` adds the exact AUC to each round's metrics, at the cost of ranking all rows by score every round.
    """

    data: TrainingSet
    fits: Sequence[FitSpec]
    on_round: RoundListener = _noop_round_listener
    with_auc: bool = False

    def __post_init__(self):
        for fit in self.fits:
            require(
                self.data.rows_in(fit.train_parts),
                "the train split is empty",
                "EMPTY_DATASET",
            )
            is_valid = not fit.params.early_stopping_rounds or self.data.rows_in(
                fit.validation_parts
            )
            require(is_valid, "early stopping needs validation rows")


@cache
def _freeze_gc_once() -> None:
    """Exclude loaded modules from the full garbage collection that follows every task. Runs once per Python worker."""
    gc.collect()
    gc.freeze()


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    _freeze_gc_once()
    for batch in batches:
        yield from zip(batch[_JOB_COLUMN].to_pylist(), Block.decode([batch]))


class _CachedBlocks:
    """The blocks of all jobs, cached across the executors. Each ``passes`` argument is keyed by job index."""

    def __init__(self, datasets: Sequence[TrainingSet]):
        job_dfs = [
            data.blocks.withColumn(_JOB_COLUMN, lit(job_no).cast("bigint"))
            for job_no, data in enumerate(datasets)
        ]
        cores = datasets[0].blocks.sparkSession.sparkContext.defaultParallelism
        self._partitions = [data.partitions for data in datasets]
        self._tasks = min(
            sum(self._partitions),
            sum(count for count in self._partitions if count >= cores) + cores,
        )
        if self._tasks < sum(self._partitions):
            # Datasets sharing tasks differ in size and finish at different times, so repartition them to avoid skew.
            small_dfs = [
                df for df, data in zip(job_dfs, datasets) if data.partitions < cores
            ]
            large_dfs = [
                df for df, data in zip(job_dfs, datasets) if data.partitions >= cores
            ]
            job_dfs = [
                reduce(DataFrame.union, small_dfs).repartition(cores),
                *large_dfs,
            ]
            self._partitions = [max(count, cores) for count in self._partitions]
        self._cached = [
            reduce(DataFrame.union, job_dfs).coalesce(self._tasks).persist()
        ]
        self._stores = 0

    def _of(self, passes: Mapping[int, BoostingPass]) -> DataFrame:
        if len(passes) == len(self._partitions):
            return self._cached[-1]
        return self._cached[-1].filter(
            f"{_JOB_COLUMN} IN ({', '.join(map(str, passes))})"
        )

    def sums(self, passes: Mapping[int, BoostingPass]) -> list[np.ndarray]:
        *offsets, length = accumulate(
            (job_pass.length for job_pass in passes.values()), initial=0
        )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            partial_sums = {}
            for job_no, block in _decode_blocks(batches):
                if job_no not in partial_sums:
                    partial_sums[job_no] = np.zeros(passes[job_no].length)
                passes[job_no].add(block, partial_sums[job_no])
            return (
                (offset, partial_sums[job_no])
                for job_no, offset in zip(passes, offsets)
                if job_no in partial_sums
            )

        overlap = max(self._partitions[job_no] for job_no in passes)
        sums = sum_over_partitions(
            self._of(passes), self._tasks, aggregate_partition, length, overlap
        )
        self._release_all_but(1)
        return np.split(sums, offsets[1:])

    def areas(
        self, passes: Mapping[int, BoostingPass]
    ) -> dict[tuple[int, int, int], float]:
        """Return the AUC keyed by job, model and evaluated part, omitting groups where it is undefined."""

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for job_no, block in _decode_blocks(batches):
                for *key, score, is_positive in passes[job_no].scores(block):
                    key_columns = (
                        np.full(len(score), value) for value in (job_no, *key)
                    )
                    yield pa.record_batch([*key_columns, score, is_positive], names)

        names = [field.split()[0] for field in _SCORES_SCHEMA.split(",")]
        rows = (
            mean_auc(
                self._of(passes).mapInArrow(score_partition, _SCORES_SCHEMA),
                names[:3],
                "code",
            )
            .dropna()
            .collect()
        )
        return {tuple(key): auc for *key, auc in rows}

    def store_margins(self, passes: Mapping[int, BoostingPass]) -> None:
        """Lazily add the recent trees to the cached margins, dropping the blocks of jobs not in ``passes``."""

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for job_no, block in _decode_blocks(batches):
                yield passes[job_no].with_margins(block).encode().append_column(
                    _JOB_COLUMN, pa.array([job_no])
                )

        updated_df = self._of(passes).mapInArrow(
            update_margins, f"{BLOCK_SCHEMA}, {_JOB_COLUMN} bigint"
        )
        self._stores += 1
        if self._stores % (ROUNDS_PER_CHECKPOINT // ROUNDS_PER_STORE) == 0:
            updated_df = checkpoint(updated_df)
        self._cached.append(updated_df.persist())

    def _release_all_but(self, count: int) -> None:
        while len(self._cached) > count:
            self._cached.pop(0).unpersist()

    def release(self) -> None:
        self._release_all_but(0)


def _build_pass(
    job: BoostingJob, models: Sequence[Booster], bytes_per_model: int | None
) -> BoostingPass:
    """Build a pass from each model's next step. Without ``bytes_per_model``, the steps only update margins."""
    node_limits = (
        max(1, bytes_per_model // model.bytes_per_node) if bytes_per_model else 0
        for model in models
    )
    return BoostingPass(
        job.data.task, job.data.bins, tuple(map(Booster.step, models, node_limits))
    )


def _select_next_models(
    running: Mapping[int, list[Booster]],
) -> dict[int, list[Booster]]:
    """Select the unfinished models that fit in a pass with at least one node per tree, grouped by job."""
    selected = {}
    remaining_bytes = HISTOGRAM_BYTES_PER_PASS
    for job_no, models in running.items():
        for model in models:
            if not model.is_done and (
                model.bytes_per_node <= remaining_bytes or not selected
            ):
                selected.setdefault(job_no, []).append(model)
                remaining_bytes -= model.bytes_per_node
    return selected


def _run_pass(
    jobs: Sequence[BoostingJob],
    running: Mapping[int, list[Booster]],
    blocks: _CachedBlocks,
) -> Iterator[tuple[int, Exception]]:
    """Run one pass, yielding the index and exception of each job that fails."""
    selected = _select_next_models(running)
    if any(
        model.rounds - model.stored_rounds >= ROUNDS_PER_STORE
        for models in selected.values()
        for model in models
    ):
        blocks.store_margins(
            {
                job_no: _build_pass(jobs[job_no], models, None)
                for job_no, models in running.items()
            }
        )
        for models in running.values():
            for model in models:
                model.stored_rounds = model.rounds
    bytes_per_model = max(
        1, HISTOGRAM_BYTES_PER_PASS // sum(map(len, selected.values()))
    )
    passes = {
        job_no: _build_pass(jobs[job_no], models, bytes_per_model)
        for job_no, models in selected.items()
    }
    all_sums = blocks.sums(passes)
    auc_passes = {
        job_no: job_pass
        for job_no, job_pass in passes.items()
        if jobs[job_no].with_auc and job_pass.has_scores
    }
    aucs = blocks.areas(auc_passes) if auc_passes else {}
    for (job_no, job_pass), sums in zip(passes.items(), all_sums):
        try:
            for model, step, (metric_sums, histograms) in zip(
                selected[job_no], job_pass.steps, job_pass.unpack(sums)
            ):
                metrics = [
                    job_pass.task.metrics(part_sums) for part_sums in metric_sums
                ]
                for part_no, part_metrics in enumerate(metrics):
                    if (auc := aucs.get((job_no, step.model_no, part_no))) is not None:
                        part_metrics["auc"] = auc
                model.absorb(step, metrics, histograms, jobs[job_no].on_round)
        except Exception as error:
            yield job_no, error


def run_boosting_jobs(
    jobs: Sequence[BoostingJob],
) -> Iterator[tuple[int, BoostingOutcome]]:
    """Fit the models of all jobs in shared passes, yielding each job's index and outcome as it finishes.

    An exception fails only the affected jobs, such as the one whose listener raised it.
    """
    running = {}
    for job_no, job in enumerate(jobs):
        try:
            running[job_no] = [
                Booster(model_no, fit, job.data)
                for model_no, fit in enumerate(job.fits)
            ]
        except Exception as error:
            yield job_no, error
    if not running:
        return
    blocks = _CachedBlocks([job.data for job in jobs])
    try:
        while running:
            finished = (
                job_no
                for job_no, models in running.items()
                if all(model.is_done for model in models)
            )
            outcomes = {
                job_no: [model.result for model in running[job_no]]
                for job_no in finished
            }
            try:
                outcomes = outcomes or dict(_run_pass(jobs, running, blocks))
            except Exception as error:
                outcomes = dict.fromkeys(running, error)
            running = {
                job_no: models
                for job_no, models in running.items()
                if job_no not in outcomes
            }
            yield from outcomes.items()
    finally:
        blocks.release()


def unwrap_outcome(outcome: BoostingOutcome) -> list[BoostingState]:
    if isinstance(outcome, Exception):
        raise outcome
    return outcome


def boost(
    data: TrainingSet,
    fits: Sequence[FitSpec],
    on_round: RoundListener = _noop_round_listener,
    with_auc: bool = False,
) -> list[BoostingState]:
    """Fit one model on ``data`` for each spec in ``fits``; see ``BoostingJob``."""
    ((_, outcome),) = run_boosting_jobs([BoostingJob(data, fits, on_round, with_auc)])
    return unwrap_outcome(outcome)
