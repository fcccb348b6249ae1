"""Decision trees stored as NumPy arrays for vectorised batch inference.

A batch is a float32 matrix with one row per feature. Values below a node's threshold go left. Missing values
(NaN, which also represents null) follow the node's default direction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coppice.errors import require

# Children are stored after their parent, with the right child directly after the left. Leaves have feature index -1.
NODE_DTYPE = np.dtype(
    [
        ("feature_index", np.int32),
        ("split_value", np.float32),
        ("default_left", np.bool_),
        ("left_node", np.int32),
        ("leaf_value", np.float32),
        ("cover", np.float64),
        ("gain", np.float64),
    ]
)
_TOP_NODES = 31


@dataclass(frozen=True)
class Tree:
    """A decision tree whose leaf values are added to the margin at index ``output``."""

    output: int
    nodes: np.ndarray

    @classmethod
    def breadth_first(
        cls, output: int, nodes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Tree:
        """Build a tree in breadth-first order from root ``nodes[0]`` and child indices ``left`` and ``right``."""
        order, left_children = [0], []
        is_internal = (nodes["feature_index"] >= 0).tolist()
        children = list(zip(left.tolist(), right.tolist()))
        while len(left_children) < len(order) <= len(nodes):
            node_id = order[len(left_children)]
            left_children.append(len(order) if is_internal[node_id] else -1)
            order.extend(children[node_id] if is_internal[node_id] else ())
        require(
            sorted(order) == list(range(len(nodes))),
            "model: some nodes don't form a tree",
            "MODEL_LOAD_FAILED",
        )
        ordered_nodes = nodes[order]
        ordered_nodes["left_node"] = left_children
        return cls(output, ordered_nodes)

    @property
    def splits(self) -> list[tuple[int, int, float, bool, int]]:
        """Node ID, feature, threshold, default direction and left child of each internal node, parents first."""
        return [
            (node_id, *node[:4])
            for node_id, node in enumerate(self.nodes.tolist())
            if node[0] >= 0
        ]

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each row."""
        # Evaluating splits on whole columns is faster than a per-row gather only near the root, where levels are small.
        node_ids = self._walk_by_node(features)
        return (
            node_ids
            if len(self.nodes) <= _TOP_NODES
            else self._walk_by_level(features, node_ids.astype(np.intp))
        )

    def _walk_by_node(self, features: np.ndarray) -> np.ndarray:
        """Traverse the top of the tree node by node and return the deepest node each row reaches."""
        node_ids = np.zeros(features.shape[1], np.uint8)
        for node_id, (feature, threshold, default_left, left, *_) in enumerate(
            self.nodes[:_TOP_NODES].tolist()
        ):
            if feature >= 0 and left < _TOP_NODES:
                child_offset = goes_right(
                    features[feature], threshold, default_left
                ).view(np.uint8) + (left - node_id)
                node_ids += (node_ids == node_id).view(np.uint8) * child_offset
        return node_ids

    def _walk_by_level(self, features: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Advance all rows from ``node_ids`` to their leaves, level by level. Leaves loop back to themselves."""
        is_internal = self.nodes["feature_index"] >= 0
        feature_offsets = self.nodes["feature_index"].astype(np.intp) * len(node_ids)
        threshold = np.where(is_internal, self.nodes["split_value"], np.nan)
        left = np.where(
            is_internal, self.nodes["left_node"], np.arange(len(self.nodes))
        )
        default_right = is_internal & ~self.nodes["default_left"]
        flat_features = features.ravel()
        row_indices = np.arange(len(node_ids))
        while (offsets := feature_offsets.take(node_ids, mode="clip")).max(
            initial=-1
        ) >= 0:
            values = flat_features.take(offsets + row_indices, mode="clip")
            is_right = values >= threshold.take(node_ids, mode="clip")
            missing = np.flatnonzero(np.isnan(values))
            is_right[missing] = default_right.take(node_ids.take(missing))
            node_ids = left.take(node_ids, mode="clip") + is_right
        return node_ids

    def values(self, features: np.ndarray) -> np.ndarray:
        return self.nodes["leaf_value"].astype(np.float64).take(self.leaves(features))


def goes_right(values: np.ndarray, threshold: float, default_left: bool) -> np.ndarray:
    return values >= threshold if default_left else ~(values < threshold)


@dataclass(frozen=True)
class Ensemble:
    """A boosted-tree ensemble. Each margin is its base margin plus its trees' predictions, in double precision."""

    base_margins: tuple[float, ...]
    trees: tuple[Tree, ...] = ()

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict raw margins, with one row per output."""
        margins = np.repeat(
            np.array(self.base_margins)[:, None], features.shape[1], axis=1
        )
        for tree in self.trees:
            margins[tree.output] += tree.values(features)
        return margins

    def after_rounds(self, num_rounds: int) -> Ensemble:
        """Return the ensemble truncated to ``num_rounds`` boosting rounds. Each round has one tree per output."""
        return Ensemble(
            self.base_margins, self.trees[: num_rounds * len(self.base_margins)]
        )

    def in_groups(self, max_nodes: int) -> list[Ensemble]:
        """Split into ensembles of at most ``max_nodes`` nodes (or a single tree) whose margins sum to the original."""
        groups, remaining_capacity = [[]], max_nodes
        for tree in self.trees:
            if len(tree.nodes) > remaining_capacity and groups[-1]:
                groups.append([])
                remaining_capacity = max_nodes
            groups[-1].append(tree)
            remaining_capacity -= len(tree.nodes)
        base_margins = [self.base_margins] + [(0.0,) * len(self.base_margins)] * (
            len(groups) - 1
        )
        return [
            Ensemble(base, tuple(trees)) for base, trees in zip(base_margins, groups)
        ]

    def gain_shares(self, num_features: int) -> np.ndarray:
        """Return each feature's importance as a fraction of the total split gain."""
        gains = np.zeros(num_features + 1)
        for tree in self.trees:
            np.add.at(gains, tree.nodes["feature_index"], tree.nodes["gain"])
        return gains[:num_features] / (gains[:num_features].sum() or 1)

    def to_table(self) -> pa.Table:
        """Serialise to the registry's node table schema, with one row per node."""
        nodes = np.concatenate(
            [np.empty(0, NODE_DTYPE), *(tree.nodes for tree in self.trees)]
        )
        sizes = np.array([len(tree.nodes) for tree in self.trees], int)
        index_columns = {
            "tree_no": np.repeat(np.arange(len(sizes)), sizes),
            "node_no": np.arange(len(nodes))
            - np.repeat(np.cumsum(sizes) - sizes, sizes),
            "class_no": np.repeat([tree.output for tree in self.trees], sizes),
            "right_node": np.where(nodes["left_node"] < 0, -1, nodes["left_node"] + 1),
        }
        columns = {
            name: values.astype(np.int32) for name, values in index_columns.items()
        }
        return pa.table(
            columns
            | {name: np.ascontiguousarray(nodes[name]) for name in NODE_DTYPE.names}
        )

    @classmethod
    def from_table(cls, table: pa.Table, base_margins: list[float]) -> Ensemble:
        """Load an ensemble from a node table. Node IDs can be arbitrary as long as each root is 0."""
        table = table.sort_by(
            [
                ("class_no", "ascending"),
                ("tree_no", "ascending"),
                ("node_no", "ascending"),
            ]
        )
        nodes = np.empty(len(table), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = table[name].to_numpy()
        node_ids = table["node_no"].to_numpy()
        right_nodes = table["right_node"].to_numpy()
        roots = np.flatnonzero(node_ids == 0).tolist()
        trees = {}
        for start, end in zip(roots, [*roots[1:], len(table)]):
            children = node_ids[start:end].searchsorted(
                [nodes["left_node"][start:end], right_nodes[start:end]]
            )
            output = table["class_no"][start].as_py()
            trees[table["tree_no"][start].as_py(), output] = Tree.breadth_first(
                output, nodes[start:end], *children
            )
        return cls(tuple(base_margins), tuple(trees[key] for key in sorted(trees)))
