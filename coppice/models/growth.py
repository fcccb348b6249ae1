"""Grow one tree from gradient or residual histograms, the only data collected from the executors."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from coppice.functions.float_keys import KEY_BITS, from_sortable_keys
from coppice.models.binning import Bins
from coppice.models.params import LOSS_GUIDED, BoostingParams
from coppice.models.trees import NODE_DTYPE, Tree

# Residuals are bucketed by sign, exponent and the top four mantissa bits.
RESIDUAL_BITS = 13
_MIN_SPLIT_GAIN = 1e-6
# The split search processes nodes in batches of up to about this many histogram slots.
_SLOTS_PER_SEARCH = 1 << 14


class _Node(NamedTuple):
    """The fields of ``NODE_DTYPE``. Internal nodes keep their leaf value until the tree is finalized."""

    feature_index: int
    split_value: float
    default_left: bool
    left_node: int
    leaf_value: float
    cover: float
    gain: float


class _PendingNode(NamedTuple):
    """A node awaiting its histogram, which is subtracted from the parent's to get the larger sibling's."""

    node: int
    sibling: int | None = None
    parent: int | None = None
    parent_histogram: np.ndarray | None = None


class _Split(NamedTuple):
    """A node split. ``slot`` is the left child's last slot, and ``left`` holds its gradient and Hessian sums."""

    slot: int
    default_left: bool
    left: complex
    gain: float


def sample_features(
    features: np.ndarray, fraction: float, seed: Sequence[int]
) -> np.ndarray:
    if fraction == 1:
        return features
    return np.sort(
        np.random.default_rng(seed).choice(
            features, max(1, int(len(features) * fraction)), replace=False
        )
    )


class TreeBuilder:
    """Builds a tree from histograms with one complex number per slot: the gradient sum plus i times the Hessian sum.

    Feature sampling and tie-breaking depend on a node's path from the root, not on the order in which nodes are split.
    """

    def __init__(self, output: int, bins: Bins, params: BoostingParams, round_no: int):
        self._output = output
        self._bins = bins
        self._params = params
        self._seed = params.seed, round_no, output
        self.features = sample_features(
            np.arange(len(bins.edges)), params.colsample_bytree, (*self._seed, 1)
        )
        self._nodes, self._paths = [self._leaf(0j)], [1]
        self._pending = [_PendingNode(0)]

    def so_far(self) -> Tree:
        """Return the partially grown tree, with pending nodes as leaves."""
        return Tree(self._output, np.array(self._nodes, NODE_DTYPE))

    def finished(self) -> Tree:
        """Return the tree pruned to ``max_leaves``, with node indices that are independent of growth order."""
        nodes = self.so_far().nodes
        retained = sorted(self._kept_splits())
        is_leaf = np.ones(len(nodes), bool)
        is_leaf[retained] = False
        for name, value in self._leaf(0j)._asdict().items():
            if name not in ("leaf_value", "cover"):
                nodes[name][is_leaf] = value
        nodes["leaf_value"][retained] = 0
        reachable = np.sort(
            np.concatenate(
                [[0], nodes["left_node"][retained], nodes["left_node"][retained] + 1]
            )
        )
        left = reachable.searchsorted(nodes["left_node"][reachable])
        return Tree.breadth_first(self._output, nodes[reachable], left, left + 1)

    @property
    def is_done(self) -> bool:
        return not self._pending

    def wanted_nodes(self, limit: int) -> list[int]:
        """Return up to ``limit`` nodes that need histograms, prioritizing the deepest to free parent histograms."""
        return [
            pending.node
            for pending in self._pending[max(len(self._pending) - limit, 0) :]
        ]

    def absorb(self, histograms: Sequence[np.ndarray]) -> None:
        """Split the nodes last returned by ``wanted_nodes``, and their siblings, where the gain is high enough."""
        ready = []
        for histogram in reversed(histograms):
            pending = self._pending.pop()
            ready.append((pending.node, histogram))
            if pending.sibling is not None:
                ready.append((pending.sibling, pending.parent_histogram - histogram))
        for batch in batched(ready, max(1, _SLOTS_PER_SEARCH // self._bins.slot_count)):
            self._split_nodes(*zip(*batch))
        if self._params.max_leaves:
            # Later splits can only lower a split's rank, so the descendants of a pruned split are never needed.
            retained = self._kept_splits()
            self._pending = [
                pending for pending in self._pending if pending.parent in retained
            ]

    def _kept_splits(self) -> set[int]:
        """Select the splits allowed by ``max_leaves``, highest gain first, level by level unless loss-guided."""
        if not self._params.max_leaves:
            return {
                index
                for index, node in enumerate(self._nodes)
                if node.feature_index >= 0
            }

        def priority_key(node: int) -> tuple:
            level = (
                0
                if self._params.grow_policy == LOSS_GUIDED
                else self._paths[node].bit_length()
            )
            return level, -self._nodes[node].gain, self._paths[node], node

        retained, heap = set(), [priority_key(0)]
        while heap and len(retained) + 1 < self._params.max_leaves:
            node = heapq.heappop(heap)[-1]
            if (left := self._nodes[node].left_node) >= 0:
                retained.add(node)
                for child in (left, left + 1):
                    heapq.heappush(heap, priority_key(child))
        return retained

    def _shrunk(self, gradient):
        alpha = self._params.reg_alpha
        return gradient - np.clip(gradient, -alpha, alpha) if alpha else gradient

    def _step(self, sums):
        step = -self._shrunk(sums.real) / (sums.imag + self._params.reg_lambda)
        limit = self._params.max_delta_step
        return np.clip(step, -limit, limit) if limit else step

    def _merit(self, sums):
        """Return twice the loss reduction from a leaf's Newton step."""
        gradient = self._shrunk(sums.real)
        hessian = sums.imag + self._params.reg_lambda
        if not self._params.max_delta_step:
            return gradient**2 / hessian
        step = self._step(sums)
        return -step * (2 * gradient + hessian * step)

    def _leaf(self, sums: complex) -> _Node:
        value = self._params.learning_rate * self._step(sums) if sums.imag else 0.0
        return _Node(-1, 0.0, False, -1, value, sums.imag, 0.0)

    def _node_features(self, path: int) -> np.ndarray:
        level_features = sample_features(
            self.features,
            self._params.colsample_bylevel,
            (*self._seed, 2, path.bit_length()),
        )
        return sample_features(
            level_features, self._params.colsample_bynode, (*self._seed, 3, path)
        )

    def _filled_slots(self, nodes: Sequence[int], histograms: np.ndarray) -> np.ndarray:
        """Return the flat indices of non-empty slots in ``histograms``, limited to each node's sampled features."""
        is_nonempty = histograms.imag != 0
        for node, node_mask in zip(nodes, is_nonempty):
            if len(features := self._node_features(self._paths[node])) < len(
                self.features
            ):
                node_mask &= np.isin(self._bins.feature_of_slot, features)
        return np.flatnonzero(is_nonempty)

    def _best_splits(
        self, nodes: Sequence[int], histograms: np.ndarray, totals: np.ndarray
    ) -> Iterator[_Split | None]:
        """Yield each node's highest-gain valid split (the first on ties), or None if the gain is too low."""
        bins = self._bins
        flat_indices = self._filled_slots(nodes, histograms)
        node_indices = flat_indices // bins.slot_count
        slots = flat_indices - node_indices * bins.slot_count
        missing_indices = (
            flat_indices
            - slots
            + bins.first_slots.take(bins.feature_of_slot.take(slots))
        )
        # Each feature's slots sum to the node total, so subtracting it at the last slot resets the cumulative sum.
        is_last = missing_indices != np.append(missing_indices[1:], -1)
        total = totals.take(node_indices)
        left_with_missing = np.cumsum(histograms.take(flat_indices) - total * is_last)
        left = np.array(
            [left_with_missing - histograms.take(missing_indices), left_with_missing]
        )
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                self._merit(left)
                + self._merit(right)
                - np.take([self._merit(sums) for sums in totals], node_indices)
            )
        min_hessian = np.minimum(left.imag, right.imag)
        gains = np.where(
            (min_hessian > 0)
            & (min_hessian >= self._params.min_child_weight)
            & ~is_last,
            gains,
            -np.inf,
        )
        slot_gains = gains.max(axis=0)
        for start, end in pairwise(
            node_indices.searchsorted(np.arange(len(nodes) + 1)).tolist()
        ):
            best = start + slot_gains[start:end].argmax() if start < end else None
            if best is None or slot_gains[best] <= max(
                self._params.gamma, _MIN_SPLIT_GAIN
            ):
                yield None
            else:
                missing_side = gains[:, best].argmax()
                yield _Split(
                    slots[best],
                    bool(missing_side),
                    left[missing_side, best],
                    slot_gains[best],
                )

    def _split_nodes(
        self, nodes: Sequence[int], histograms: Sequence[np.ndarray]
    ) -> None:
        first_feature_slots = slice(*self._bins.first_slots[self.features[0] :][:2])
        totals = np.array(
            [histogram[first_feature_slots].sum() for histogram in histograms]
        )
        splits = self._best_splits(nodes, np.array(histograms), totals)
        for node, histogram, total, split in zip(nodes, histograms, totals, splits):
            self._nodes[node] = self._leaf(total)
            if split:
                self._split_node(node, histogram, total, split)

    def _split_node(
        self, node: int, histogram: np.ndarray, total: complex, split: _Split
    ) -> None:
        path, child = self._paths[node], len(self._nodes)
        feature = self._bins.feature_of_slot[split.slot]
        threshold = self._bins.edges[feature][
            split.slot - self._bins.first_slots[feature]
        ]
        self._nodes[node] = _Node(
            feature,
            threshold,
            split.default_left,
            child,
            self._nodes[node].leaf_value,
            total.imag,
            split.gain,
        )
        self._nodes += [self._leaf(split.left), self._leaf(total - split.left)]
        self._paths += [2 * path, 2 * path + 1]
        max_hessian = max(split.left.imag, total.imag - split.left.imag)
        if (
            path.bit_length() < self._params.max_depth
            and max_hessian >= 2 * self._params.min_child_weight
        ):
            smaller, larger = (
                (child + 1, child)
                if split.left.imag == max_hessian
                else (child, child + 1)
            )
            self._pending.append(_PendingNode(smaller, larger, node, histogram))


def _residual_quantile(counts: np.ndarray, quantile: float) -> float:
    """Estimate a quantile from residual counts bucketed by leading bits, interpolating within the bucket."""
    cumulative_counts = np.cumsum(counts)
    if not cumulative_counts[-1]:
        return 0.0
    rank = quantile * cumulative_counts[-1]
    slot = int(cumulative_counts.searchsorted(rank))
    position = slot + min(
        (rank - cumulative_counts[slot] + counts[slot]) / counts[slot], 0.999
    )
    return float(
        from_sortable_keys(np.array([position * 2 ** (KEY_BITS - RESIDUAL_BITS)]))[0]
    )


class RefittedTree:
    """Refits each leaf of a grown tree to ``rate`` times a quantile of its rows' residuals.

    For a loss with a zero Hessian, gradients give the direction of a leaf update but not its magnitude.
    """

    features = None

    def __init__(self, tree: Tree, quantile: float, rate: float):
        self._tree = Tree(tree.output, tree.nodes.copy())
        self._quantile = quantile
        self._rate = rate
        self._pending = np.flatnonzero(tree.nodes["feature_index"] < 0).tolist()

    @classmethod
    def single_leaf(cls, quantile: float) -> "RefittedTree":
        return cls(
            Tree(0, np.array([_Node(-1, 0.0, False, -1, 0.0, 0.0, 0.0)], NODE_DTYPE)),
            quantile,
            rate=1,
        )

    def so_far(self) -> Tree:
        return self._tree

    finished = so_far

    @property
    def is_done(self) -> bool:
        return not self._pending

    def wanted_nodes(self, limit: int) -> list[int]:
        return self._pending[:limit]

    def absorb(self, histograms: Sequence[np.ndarray]) -> None:
        for leaf, counts in zip(self._pending, histograms):
            self._tree.nodes["leaf_value"][leaf] = self._rate * _residual_quantile(
                counts, self._quantile
            )
        del self._pending[: len(histograms)]
