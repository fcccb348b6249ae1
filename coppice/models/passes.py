"""Compute progress metrics and gradient histograms on executors in one pass over the training blocks.

Gradients are quantised so that every sum over the training rows is exact in double precision. This makes the
histograms and resulting trees deterministic regardless of row order, partitioning or recomputation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from coppice.functions.float_keys import KEY_BITS, to_sortable_keys
from coppice.models.binning import Bins, Block
from coppice.models.growth import RESIDUAL_BITS
from coppice.models.params import BoostingParams
from coppice.models.tasks import BINARY, NUM_METRIC_SUMS, Task
from coppice.models.trees import Ensemble, Tree

_LARGEST_RESIDUAL = float(np.finfo(np.float32).max)


class HistogramRequest(NamedTuple):
    """A request for histograms at selected nodes of a partially built tree.

    Requests gradient histograms over ``features``, or residual histograms if ``features`` is None.
    """

    tree: Tree
    nodes: list[int]
    features: np.ndarray | None

    def rows_and_numbers(
        self, columns: np.ndarray, is_sampled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of sampled rows that reach a requested node, and that node's position in ``nodes``."""
        position_by_node = np.full(len(self.tree.nodes), -1)
        position_by_node[self.nodes] = np.arange(len(self.nodes))
        node_positions = position_by_node.take(self.tree.leaves(columns))
        row_indices = np.flatnonzero(is_sampled & (node_positions >= 0))
        return row_indices, node_positions[row_indices]


@dataclass(frozen=True)
class ModelStep:
    """The work for one model in a pass. ``recent`` holds completed trees not yet added to the blocks' margins."""

    model_no: int
    params: BoostingParams
    train_parts: tuple[int, ...]
    measured_parts: tuple[tuple[int, ...], ...]
    base_margins: tuple[float, ...]
    recent: tuple[Tree, ...]
    round_no: int
    grid: tuple[float, float]
    requests: tuple[HistogramRequest, ...]

    def margins(self, block: Block, columns: np.ndarray) -> np.ndarray:
        """Return the raw margins for a block's rows, including all of the model's completed trees."""
        num_outputs = len(self.base_margins)
        cached_margins = block.margins[
            self.model_no * num_outputs : (self.model_no + 1) * num_outputs
        ]
        margins = (
            cached_margins.copy()
            if len(cached_margins)
            else Ensemble(self.base_margins).margins(columns)
        )
        for tree in self.recent:
            margins[tree.output] += tree.values(columns)
        return margins

    def sampled_rows(self, block: Block) -> np.ndarray:
        """Return a mask of the training rows sampled for this boosting round.

        Each round permutes the per-row random values with a new odd multiplier to get a different sample.
        """
        mask = _part_mask(block, self.train_parts)
        if self.params.subsample < 1:
            multiplier = (
                np.random.default_rng([self.params.seed, self.round_no]).integers(
                    2**64, dtype=np.uint64
                )
                | 1
            )
            mask &= block.draws * multiplier < self.params.subsample * 2.0**64
        return mask


def _part_mask(block: Block, parts: tuple[int, ...]) -> np.ndarray:
    is_selected = np.zeros(256, bool)
    is_selected[list(parts)] = True
    return is_selected.take(block.parts)


@dataclass(frozen=True)
class BoostingPass:
    """One pass for all models that share a training set. Results are aggregated into a flat vector of sums."""

    task: Task
    bins: Bins
    steps: tuple[ModelStep, ...]

    def _sizes(self, step: ModelStep) -> list[int]:
        def get_node_histogram_size(request: HistogramRequest) -> int:
            return (
                1 << RESIDUAL_BITS
                if request.features is None
                else 2 * self.bins.slot_count
            )

        metrics_size = len(step.measured_parts) * NUM_METRIC_SUMS
        return [
            metrics_size,
            *(
                len(request.nodes) * get_node_histogram_size(request)
                for request in step.requests
            ),
        ]

    @property
    def length(self) -> int:
        return sum(sum(self._sizes(step)) for step in self.steps)

    @property
    def has_scores(self) -> bool:
        return self.task.classifies and any(step.measured_parts for step in self.steps)

    def unpack(self, sums: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield views into ``sums`` for each step: metric sums by evaluation set and histograms by request and node."""
        for step in self.steps:
            metrics, *histograms, sums = np.split(sums, np.cumsum(self._sizes(step)))
            node_histograms = [
                (
                    flat if request.features is None else flat.view(np.complex128)
                ).reshape(len(request.nodes), -1)
                for request, flat in zip(step.requests, histograms)
            ]
            yield metrics.reshape(-1, NUM_METRIC_SUMS), node_histograms

    def _columns(self, block: Block) -> np.ndarray:
        trees = [
            tree
            for step in self.steps
            for tree in (*step.recent, *(request.tree for request in step.requests))
        ]
        split_features = {
            feature
            for tree in trees
            for feature in tree.nodes["feature_index"].tolist()
        }
        return self.bins.lower_edges(block.bins, split_features - {-1})

    def add(self, block: Block, sums: np.ndarray) -> None:
        """Accumulate a block's metrics and histograms into ``sums`` in place."""
        columns = self._columns(block)
        for step, (metrics, histograms) in zip(self.steps, self.unpack(sums)):
            margins = step.margins(block, columns)
            for metric_sums, parts in zip(metrics, step.measured_parts):
                mask = _part_mask(block, parts)
                metric_sums += self.task.metric_sums(
                    margins.compress(mask, axis=1), block.labels[mask]
                )
            if step.requests:
                accumulate = (
                    self._add_residuals
                    if step.requests[0].features is None
                    else self._add_histograms
                )
                accumulate(step, block, columns, margins, histograms)

    def scores(
        self, block: Block
    ) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
        """Yield probabilities and one-vs-rest labels for each model, evaluation set and class that has a margin."""
        columns = self._columns(block)
        for step in (step for step in self.steps if step.measured_parts):
            probabilities = self.task.probabilities(step.margins(block, columns))
            for eval_index, parts in enumerate(step.measured_parts):
                mask = _part_mask(block, parts)
                for code in range(self.task.classes)[-self.task.outputs :]:
                    yield step.model_no, eval_index, code, probabilities[
                        code, mask
                    ], block.labels[mask] == code

    def _add_residuals(
        self,
        step: ModelStep,
        block: Block,
        columns: np.ndarray,
        margins: np.ndarray,
        histograms: list[np.ndarray],
    ) -> None:
        """Count the residuals of sampled rows in each requested leaf, binned by their leading bits."""
        for request, counts in zip(step.requests, histograms):
            row_indices, node_positions = request.rows_and_numbers(
                columns, step.sampled_rows(block)
            )
            residuals = (block.labels[row_indices] - margins[0, row_indices]).clip(
                -_LARGEST_RESIDUAL, _LARGEST_RESIDUAL
            )
            np.add.at(
                counts.ravel(),
                node_positions << RESIDUAL_BITS
                | to_sortable_keys(residuals) >> KEY_BITS - RESIDUAL_BITS,
                1.0,
            )

    def _add_histograms(
        self,
        step: ModelStep,
        block: Block,
        columns: np.ndarray,
        margins: np.ndarray,
        histograms: list[np.ndarray],
    ) -> None:
        """Accumulate the gradients and Hessians of sampled rows into each requested node's feature bins."""
        gradients, hessians = self.task.gradients(margins, block.labels)
        if self.task.kind == BINARY and step.params.scale_pos_weight != 1:
            weights = np.where(block.labels == 1, step.params.scale_pos_weight, 1)
            gradients = gradients * weights
            hessians = hessians * weights
        is_sampled = step.sampled_rows(block)
        feature_offsets = self.bins.first_slots
        for request, histogram in zip(step.requests, histograms):
            row_indices, node_positions = request.rows_and_numbers(columns, is_sampled)
            node_offsets = node_positions * self.bins.slot_count
            output = request.tree.output
            gradient_pairs = np.empty(len(row_indices), np.complex128)
            gradient_pairs.real = (
                np.rint(gradients[output].take(row_indices) / step.grid[0])
                * step.grid[0]
            )
            gradient_pairs.imag = (
                np.maximum(
                    np.rint(hessians[output].take(row_indices) / step.grid[1]), 1
                )
                * step.grid[1]
            )
            for feature in request.features.tolist():
                np.add.at(
                    histogram.ravel()[feature_offsets[feature] :],
                    block.bins[feature].take(row_indices) + node_offsets,
                    gradient_pairs,
                )

    def with_margins(self, block: Block) -> Block:
        """Return a copy of the block with its cached margins updated to include each model's recent trees."""
        columns = self._columns(block)
        return block._replace(
            margins=np.vstack([step.margins(block, columns) for step in self.steps])
        )
