"""Loss functions for boosted regression models. Field names match the request's hyperparameter names."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import ClassVar

import numpy as np

from coppice.errors import require

# Per-row derivatives are unbounded under a log link; their mean may grow to this multiple of its initial value.
_LOG_LINK_HEADROOM = 256


@dataclass(frozen=True)
class Loss:
    """Squared error loss, and the base class that provides defaults for the other losses."""

    name: ClassVar[str] = "reg:squarederror"

    @property
    def quantile(self) -> float | None:
        """The residual quantile used to refit leaves if the loss has a zero Hessian, otherwise None."""
        return None

    def accepts(self, min_label: float, max_label: float) -> bool:
        """Return whether the loss supports labels in this range."""
        return True

    def value(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to predictions with the inverse link function."""
        return margins

    def margin(self, prediction: float) -> float:
        return prediction

    def of_rows(self, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.square(margins - labels)

    def reported(self, mean_loss: float) -> float:
        """Convert the mean loss to the reported metric (RMSE for squared error)."""
        return math.sqrt(mean_loss) if type(self) is Loss else mean_loss

    def gradients(
        self, margins: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return margins - labels, np.ones_like(margins)

    def gradient_bounds(self, mean: float, deviation: float) -> tuple[float, float]:
        """Return bounds on the mean absolute gradient and Hessian.

        Boosting only reduces the error, so the label deviation bounds the gradient.
        """
        return deviation or 1, 1


@dataclass(frozen=True)
class AbsoluteError(Loss):
    name: ClassVar[str] = "reg:absoluteerror"

    @property
    def quantile(self) -> float:
        return 0.5

    def of_rows(self, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.abs(margins - labels)

    def gradients(
        self, margins: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (margins >= labels) - self.quantile, np.ones_like(margins)

    def gradient_bounds(self, mean: float, deviation: float) -> tuple[float, float]:
        return 1, 1


@dataclass(frozen=True)
class QuantileError(AbsoluteError):
    name: ClassVar[str] = "reg:quantileerror"
    quantile_alpha: float = 0.5

    def __post_init__(self):
        require(
            0 < self.quantile_alpha < 1,
            "algorithm.hyper_params.quantile_alpha: must lie in (0, 1)",
        )

    @property
    def quantile(self) -> float:
        return self.quantile_alpha

    def of_rows(self, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self.gradients(margins, labels)[0] * (margins - labels)


@dataclass(frozen=True)
class Gamma(Loss):
    """Gamma loss for positive labels. Uses a log link, so the margin is the log of the prediction."""

    name: ClassVar[str] = "reg:gamma"

    @property
    def power(self) -> float:
        return 2.0

    def accepts(self, min_label: float, max_label: float) -> bool:
        return min_label > 0

    def value(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(margins)

    def margin(self, prediction: float) -> float:
        require(
            prediction > 0,
            "algorithm.hyper_params.base_score: must be positive for this objective",
        )
        return math.log(prediction)

    def of_rows(self, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        def integrate_exp(rate: float) -> np.ndarray:
            return np.exp(rate * margins) / rate if rate else margins

        return integrate_exp(2 - self.power) - labels * integrate_exp(1 - self.power)

    def gradients(
        self, margins: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        predicted = np.exp((2 - self.power) * margins)
        observed = labels * np.exp((1 - self.power) * margins)
        return (
            predicted - observed,
            (2 - self.power) * predicted + (self.power - 1) * observed,
        )

    def gradient_bounds(self, mean: float, deviation: float) -> tuple[float, float]:
        bound = _LOG_LINK_HEADROOM * mean ** (2 - self.power)
        return bound, bound


@dataclass(frozen=True)
class Tweedie(Gamma):
    """Tweedie loss for non-negative labels."""

    name: ClassVar[str] = "reg:tweedie"
    tweedie_variance_power: float = 1.5

    def __post_init__(self):
        require(
            1 <= self.power < 2,
            "algorithm.hyper_params.tweedie_variance_power: must lie in [1, 2)",
        )

    @property
    def power(self) -> float:
        return self.tweedie_variance_power

    def accepts(self, min_label: float, max_label: float) -> bool:
        return min_label >= 0 and max_label > 0


LOSSES = {
    loss_cls.name: loss_cls
    for loss_cls in (Loss, AbsoluteError, QuantileError, Gamma, Tweedie)
}
LOSS_SETTINGS = frozenset(
    field.name for loss_cls in LOSSES.values() for field in fields(loss_cls)
)


def get_loss(name: str, settings: Mapping[str, object]) -> Loss:
    """Create the loss for an objective. Ignore non-loss ``settings`` and reject those that belong to another loss."""
    loss_params = {
        key: settings[key] for key in LOSS_SETTINGS if settings.get(key) is not None
    }
    is_valid = loss_params.keys() <= {field.name for field in fields(LOSSES[name])}
    is_valid &= all(type(value) in (int, float) for value in loss_params.values())
    require(is_valid, "algorithm.hyper_params: a setting doesn't fit the objective")
    return LOSSES[name](**loss_params)
