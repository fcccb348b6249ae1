"""Compute per-feature contributions to a tree ensemble's margin for a batch of rows.

The exact method computes path-dependent TreeSHAP values (Lundberg et al., arXiv:1802.03888). The approximate method
attributes the change in expected leaf value at each split on a row's decision path to the split feature.
"""

from functools import cache

import numpy as np

from coppice.models.trees import Ensemble, Tree, goes_right


def _compute_node_means(tree: Tree) -> np.ndarray:
    """Return the cover-weighted mean leaf value of each node's subtree."""
    means = tree.nodes["leaf_value"].astype(np.float64)
    cover = tree.nodes["cover"]
    for node, *_, left in reversed(tree.splits):
        means[node] = (
            means[left : left + 2]
            @ cover[left : left + 2]
            / cover[left : left + 2].sum()
        )
    return means


@cache
def _gauss_legendre_quadrature(degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1] that are exact for polynomials of the given degree."""
    points, weights = np.polynomial.legendre.leggauss(degree // 2 + 1)
    return (points + 1) / 2, weights / 2


def _leaf_shapley_weights(
    cover_fractions: np.ndarray, off_path_masks: np.ndarray
) -> np.ndarray:
    """Return the Shapley value of each feature on a leaf's path, per unit of leaf value, for each bitmask.

    Bit i is set if the row leaves the path at a split on feature i. The Shapley weights of all feature subsets sum to
    the integral over t of the product of ``t * on_path + (1 - t) * cover_fraction`` over the other features.
    """
    on_path = 1.0 - (off_path_masks >> np.arange(len(cover_fractions))[:, None] & 1)
    points, weights = _gauss_legendre_quadrature(len(cover_fractions) - 1)
    factors = on_path[:, :, None] * points + cover_fractions[:, None, None] * (
        1 - points
    )
    return (on_path - cover_fractions[:, None]) * (
        factors.prod(axis=0) / factors * weights
    ).sum(axis=2)


def _add_exact_contributions(tree: Tree, columns: np.ndarray, out: np.ndarray) -> None:
    num_rows = columns.shape[1]
    cover = tree.nodes["cover"]
    stack = [(0, {}, np.zeros(num_rows, np.int64))]
    while stack:
        node, fractions, row_masks = stack.pop()
        feature, threshold, default_left, left, value, *_ = tree.nodes[node].item()
        if feature >= 0:
            is_right = goes_right(columns[feature], threshold, default_left)
            for child, off_path in ((left, is_right), (left + 1, ~is_right)):
                child_fractions = fractions | {
                    feature: fractions.get(feature, 1.0)
                    * cover[child]
                    / (cover[left] + cover[left + 1])
                }
                stack.append(
                    (
                        child,
                        child_fractions,
                        row_masks
                        | off_path.astype(np.int64)
                        << list(child_fractions).index(feature),
                    )
                )
        elif fractions:
            if 2 ** len(fractions) <= num_rows:
                masks = np.arange(2 ** len(fractions))
            else:
                masks, row_masks = np.unique(row_masks, return_inverse=True)
            for path_feature, shap_values in zip(
                fractions,
                value
                * _leaf_shapley_weights(np.array(list(fractions.values())), masks),
            ):
                out[path_feature] += shap_values.take(row_masks)


def _add_approximate_contributions(
    tree: Tree, columns: np.ndarray, out: np.ndarray
) -> None:
    means = _compute_node_means(tree)
    features = tree.nodes["feature_index"]
    split_features = np.unique(features[features >= 0])
    contributions = np.zeros((len(split_features), len(means)))
    for node, feature, *_, left in tree.splits:
        contributions[:, left : left + 2] = contributions[:, [node]]
        contributions[np.searchsorted(split_features, feature), left : left + 2] += (
            means[left : left + 2] - means[node]
        )
    out[split_features] += contributions.take(tree.leaves(columns), axis=1)


def compute_contributions(
    ensemble: Ensemble, output: int, columns: np.ndarray, exact: bool
) -> tuple[float, np.ndarray]:
    """Return one output's base value and per-row feature contributions, which together sum to its margin."""
    base_value = ensemble.base_margins[output]
    contributions = np.zeros(columns.shape)
    for tree in ensemble.trees:
        if tree.output == output:
            base_value += _compute_node_means(tree)[0]
            (_add_exact_contributions if exact else _add_approximate_contributions)(
                tree, columns, contributions
            )
    return base_value, contributions
