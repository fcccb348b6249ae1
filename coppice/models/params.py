"""Gradient boosting hyperparameters."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace

from coppice.errors import require
from coppice.functions.draws import DEFAULT_SEED

# Tunable hyperparameters, mapped to (type, minimum, maximum).
SEARCH_CATALOGUE = {
    "n_estimators": ("INT", 10, 1000),
    "max_depth": ("INT", 1, 15),
    "min_child_weight": ("INT", 0, 10),
    "learning_rate": ("FLOAT", 0.001, 1),
    "subsample": ("FLOAT", 0.1, 1),
    "colsample_bytree": ("FLOAT", 0.1, 1),
    "gamma": ("FLOAT", 0, 5),
    "reg_alpha": ("FLOAT", 0, 10),
    "reg_lambda": ("FLOAT", 0, 10),
}

# Common parameter aliases, mapped to their canonical names.
ALIASES = {
    "num_rounds": "n_estimators",
    "eta": "learning_rate",
    "alpha": "reg_alpha",
    "lambda": "reg_lambda",
    "min_split_loss": "gamma",
    "random_state": "seed",
}

# These settings only control execution in other boosting libraries, so they are accepted but ignored.
EXECUTION_HINTS = ("device", "n_jobs", "nthread", "tree_method", "verbosity")

GROW_POLICIES = DEPTH_WISE, LOSS_GUIDED = ("depthwise", "lossguide")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for Chen and Guestrin's regularised boosting (arXiv:1603.02754), using the standard names.

    0 means no limit for ``max_leaves`` and ``max_delta_step``. ``base_score`` is the initial prediction before any
    tree is added: the probability of class code 1, or the predicted value for regression. If it is set, a multiclass
    model starts from uniform probabilities. If unset, the initial prediction is estimated from the training labels.
    """

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    colsample_bylevel: float = 1.0
    colsample_bynode: float = 1.0
    max_leaves: int = 0
    grow_policy: str = DEPTH_WISE
    max_delta_step: float = 0.0
    base_score: float | None = None
    min_child_weight: float = 1.0
    gamma: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    scale_pos_weight: float = 1.0
    max_bin: int = 256
    early_stopping_rounds: int | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        require(
            self.grow_policy in GROW_POLICIES,
            "algorithm.hyper_params.grow_policy: unsupported",
        )
        is_valid_base_score = self.base_score is None or (
            type(self.base_score) in (int, float) and abs(self.base_score) < 1e38
        )
        require(
            is_valid_base_score,
            "algorithm.hyper_params.base_score: must be a finite number",
        )
        for field in (
            field
            for field in fields(self)
            if field.name not in ("grow_policy", "base_score")
        ):
            value = getattr(self, field.name)
            is_number = type(value) is int or (
                field.type == "float" and type(value) is float
            )
            is_valid = value is field.default or (is_number and 0 <= value < math.inf)
            require(
                is_valid,
                f"algorithm.hyper_params.{field.name}: must be a non-negative number of its type",
            )
        positive_params = (
            self.n_estimators,
            self.max_depth,
            self.learning_rate,
            self.scale_pos_weight,
        )
        require(
            all(positive_params) and self.early_stopping_rounds != 0,
            "algorithm.hyper_params: a value must be positive",
        )
        sampling_rates = (
            self.subsample,
            self.colsample_bytree,
            self.colsample_bylevel,
            self.colsample_bynode,
        )
        require(
            all(0 < rate <= 1 for rate in sampling_rates),
            "algorithm.hyper_params: a share must lie in (0, 1]",
        )
        require(
            self.max_depth <= 30 and 3 <= self.max_bin <= 256,
            "algorithm.hyper_params: a size is out of range",
        )

    def limited_to(self, max_rounds: int) -> BoostingParams:
        """Return a copy with ``n_estimators`` capped at the resource limit ``max_rounds``."""
        return replace(self, n_estimators=min(self.n_estimators, max_rounds))

    def updated(self, overrides: Mapping[str, object]) -> BoostingParams:
        """Return a copy with ``overrides`` applied. Unknown parameter names raise an error."""
        override_names = (
            name
            for name, value in overrides.items()
            if value is not None and name not in EXECUTION_HINTS
        )
        overrides = {
            ALIASES.get(name, name): overrides[name] for name in override_names
        }
        require(
            overrides.keys() <= {field.name for field in fields(self)},
            "algorithm.hyper_params: unknown parameter",
        )
        return replace(self, **overrides)
