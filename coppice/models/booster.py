"""Per-model boosting state: builds the request for each data pass and applies its results."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from coppice.errors import require
from coppice.models.binning import LabelSummary, TrainingSet
from coppice.models.growth import RESIDUAL_BITS, TreeBuilder, RefittedTree
from coppice.models.params import BoostingParams
from coppice.models.passes import HistogramRequest, ModelStep
from coppice.models.tasks import BINARY, Task
from coppice.models.trees import Ensemble

# Integer sums are exact in float64 up to 2^53; leave two bits of headroom.
_EXACT_BITS = 51
# Each pass over the residuals resolves four more bits of the label quantile, and float32 has 24 bits of precision.
_BASE_MARGIN_PASSES = 6


@dataclass(frozen=True)
class RoundMetrics:
    """The metrics by name after a boosting round; ``validation`` is empty without validation rows."""

    round_no: int
    train: dict[str, float]
    validation: dict[str, float]


@dataclass(frozen=True)
class BoostingState:
    """All trees grown so far, and the metrics after each boosting round."""

    ensemble: Ensemble
    history: tuple[RoundMetrics, ...] = ()

    @property
    def best(self) -> RoundMetrics:
        """Metrics for the round with the lowest validation loss. Ties go to the earliest round."""
        return min(self.history, key=lambda metrics: metrics.validation["loss"])

    def as_of(self, round_no: int) -> BoostingState:
        return BoostingState(
            self.ensemble.after_rounds(round_no), self.history[:round_no]
        )

    def as_of_best_round(self) -> BoostingState:
        return self.as_of(self.best.round_no)


@dataclass(frozen=True)
class FitSpec:
    """Configuration for fitting a model on selected parts of a training set, optionally resuming from ``start``."""

    params: BoostingParams
    train_parts: tuple[int, ...] = (0,)
    validation_parts: tuple[int, ...] = (1,)
    start: BoostingState | None = None


RoundListener = Callable[[int, BoostingState], None]


def _mean_label(labels: Sequence[LabelSummary]) -> float:
    return float(
        np.average(
            [summary.mean for summary in labels],
            weights=[summary.rows for summary in labels],
        )
    )


def _compute_base_margins(
    task: Task, labels: Sequence[LabelSummary], base_score: float | None
) -> tuple[float, ...]:
    """Compute initial margins from ``base_score``, falling back to the mean label or class priors.

    A class with no rows gets a pseudocount of 0.5.
    """
    if not task.classifies:
        margins = [
            task.loss.margin(_mean_label(labels) if base_score is None else base_score)
        ]
    elif base_score is None:
        class_ids = np.rint([summary.mean for summary in labels]).astype(int)
        class_counts = np.bincount(
            class_ids, [summary.rows for summary in labels], minlength=task.classes
        )
        log_priors = np.log(np.maximum(class_counts, 0.5) / class_counts.sum())
        margins = np.diff(log_priors) if task.kind == BINARY else log_priors
    elif task.kind == BINARY:
        require(
            0 < base_score < 1, "algorithm.hyper_params.base_score: must lie in (0, 1)"
        )
        margins = [math.log(base_score / (1 - base_score))]
    else:
        margins = np.zeros(task.outputs)
    return tuple(np.float32(margins).tolist())


def _compute_quantization_steps(
    task: Task, labels: Sequence[LabelSummary], params: BoostingParams
) -> tuple[float, float]:
    """Return the smallest gradient and Hessian quantization steps that keep sums over all training rows exact."""
    weight = sum(summary.rows for summary in labels) * max(params.scale_pos_weight, 1)
    deviation = max(summary.deviation for summary in labels) + np.ptp(
        [summary.mean for summary in labels]
    )
    bounds = (
        (1, 1)
        if task.classifies
        else task.loss.gradient_bounds(_mean_label(labels), deviation)
    )
    return tuple(
        2.0 ** (math.ceil(math.log2(weight * bound)) - _EXACT_BITS) for bound in bounds
    )


class Booster:
    """Trainer for one model. ``stored_rounds`` counts the boosting rounds already included in the blocks' margins."""

    def __init__(self, model_no: int, spec: FitSpec, data: TrainingSet):
        task, params = data.task, spec.params
        labels = [
            summary for summary in data.labels if summary.part in spec.train_parts
        ]
        label_range = min(summary.lowest for summary in labels), max(
            summary.highest for summary in labels
        )
        require(
            task.loss.accepts(*label_range),
            "target: some labels don't fit the objective",
            "DATA_QUERY_FAILED",
        )
        self.result = spec.start or BoostingState(
            Ensemble(_compute_base_margins(task, labels, params.base_score))
        )
        self.stored_rounds = 0
        doubles_per_node = max(
            2 * data.bins.slot_count, 1 << RESIDUAL_BITS if task.loss.quantile else 0
        )
        self.bytes_per_node = 8 * doubles_per_node * task.outputs
        self._model_no = model_no
        self._fit = spec
        self._task = task
        self._bins = data.bins
        self._grid = _compute_quantization_steps(task, labels, params)
        init_from_quantile = (
            task.loss.quantile and spec.start is None and params.base_score is None
        )
        self._start_passes = _BASE_MARGIN_PASSES if init_from_quantile else 0
        self._growing = self._next_trees()

    @property
    def rounds(self) -> int:
        return len(self.result.ensemble.trees) // self._task.outputs

    @property
    def is_done(self) -> bool:
        return not self._growing and self._is_measured

    @property
    def _is_measured(self) -> bool:
        return len(self.result.history) == self.rounds

    @property
    def _has_stalled(self) -> bool:
        patience = self._fit.params.early_stopping_rounds
        history = self.result.history
        return (
            bool(patience and history)
            and len(history) - self.result.best.round_no >= patience
        )

    def _next_trees(self) -> list[TreeBuilder | RefittedTree]:
        """Return one tree builder per output, or an empty list if boosting has finished.

        During initialization, return a single leaf that moves the base margin toward the label quantile instead.
        """
        params = self._fit.params
        if self._start_passes:
            return [RefittedTree.single_leaf(self._task.loss.quantile)]
        if self.rounds >= params.n_estimators or self._has_stalled:
            return []
        return [
            TreeBuilder(output, self._bins, params, self.rounds)
            for output in range(self._task.outputs)
        ]

    def step(self, nodes_per_tree: int) -> ModelStep:
        """Build the request for the next histograms and any pending metrics for the last completed round.

        Both use the same margins, so they share one pass.
        """
        spec, ensemble = self._fit, self.result.ensemble
        requests = (
            HistogramRequest(
                tree.so_far(), tree.wanted_nodes(nodes_per_tree), tree.features
            )
            for tree in self._growing
        )
        return ModelStep(
            model_no=self._model_no,
            params=spec.params,
            train_parts=spec.train_parts,
            measured_parts=(
                () if self._is_measured else (spec.train_parts, spec.validation_parts)
            ),
            base_margins=ensemble.base_margins,
            recent=ensemble.trees[self.stored_rounds * self._task.outputs :],
            round_no=self.rounds,
            grid=self._grid,
            requests=tuple(request for request in requests if request.nodes),
        )

    def absorb(
        self,
        step: ModelStep,
        metrics: Sequence[dict[str, float]],
        histograms: list[np.ndarray],
        on_round: RoundListener,
    ) -> None:
        """Apply the results of the pass for ``step``: metrics per evaluation set and histograms per request."""
        if step.measured_parts:
            self.result = replace(
                self.result,
                history=(*self.result.history, RoundMetrics(self.rounds, *metrics)),
            )
            on_round(self._model_no, self.result)
            if self._has_stalled:
                self._growing = []
                return
        for request, node_histograms in zip(step.requests, histograms):
            self._growing[request.tree.output].absorb(node_histograms)
        if self._growing and all(tree.is_done for tree in self._growing):
            self._take_finished_trees()

    def _take_finished_trees(self) -> None:
        trees = [tree.finished() for tree in self._growing]
        ensemble = self.result.ensemble
        if (quantile := self._task.loss.quantile) and isinstance(
            self._growing[0], TreeBuilder
        ):
            self._growing = [
                RefittedTree(tree, quantile, self._fit.params.learning_rate)
                for tree in trees
            ]
            return
        if self._start_passes:
            self._start_passes -= 1
            base_margin = (
                np.float32(ensemble.base_margins[0]) + trees[0].nodes["leaf_value"][0]
            )
            ensemble = Ensemble((float(base_margin),))
        else:
            ensemble = replace(ensemble, trees=(*ensemble.trees, *trees))
        self.result = replace(self.result, ensemble=ensemble)
        self._growing = self._next_trees()
