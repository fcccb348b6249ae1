"""Task-specific link functions, gradients and training metrics for binary, multiclass and regression models."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np

from coppice.errors import require
from coppice.models.losses import LOSSES, Loss, get_loss
from coppice.operators.evaluation import MIN_PROBABILITY

BINARY = "BINARY_CLASSIFICATION"
MULTICLASS = "MULTICLASS_CLASSIFICATION"
REGRESSION = "REGRESSION"
CLUSTERING = "CLUSTERING"

# Supported boosted-tree objectives per task, with the default first. Objectives for the same classification task
# minimise the same loss, and predictions always include both the label and the probabilities.
OBJECTIVES = {
    BINARY: ["binary:logistic", "binary:logitraw"],
    MULTICLASS: ["multi:softprob", "multi:softmax"],
    REGRESSION: list(LOSSES),
}

NUM_METRIC_SUMS = 6


@dataclass(frozen=True)
class Task:
    """A task type with its number of classes or clusters, or its loss function for regression.

    Margins and probabilities have one row per output.
    """

    kind: str
    classes: int = 0
    loss: Loss = Loss()

    @property
    def classifies(self) -> bool:
        return self.kind in (BINARY, MULTICLASS)

    @property
    def outputs(self) -> int:
        return self.classes if self.kind == MULTICLASS else 1

    @property
    def objective(self) -> str:
        return OBJECTIVES[self.kind][0] if self.classifies else self.loss.name

    def with_objective(self, name: object, params: Mapping[str, object]) -> "Task":
        """Return a copy configured for an objective this task supports. None selects the default."""
        require(
            name is None or name in OBJECTIVES[self.kind],
            "algorithm.hyper_params.objective: doesn't fit the task",
        )
        return replace(
            self,
            loss=get_loss(Loss.name if self.classifies else name or Loss.name, params),
        )

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to probabilities, one row per class. The result is empty for regression."""
        if self.kind == BINARY:
            with np.errstate(over="ignore"):
                sigmoid = 1 / (1 + np.exp(-margins[0]))
            return np.stack([1 - sigmoid, sigmoid])
        if self.kind == MULTICLASS:
            exp_margins = np.exp(margins - margins.max(axis=0))
            return exp_margins / sum(exp_margins)
        return margins[:0]

    def gradients(
        self, margins: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian of the loss with respect to each margin."""
        if not self.classifies:
            return self.loss.gradients(margins, labels)
        probabilities = self.probabilities(margins)[-self.outputs :]
        one_hot_labels = labels == np.arange(self.classes)[-self.outputs :, None]
        # The softmax loss's Hessian is bounded by twice its diagonal, so all classes can be updated at once.
        hessians = (
            probabilities * (1 - probabilities) * (2 if self.kind == MULTICLASS else 1)
        )
        return probabilities - one_hot_labels, hessians

    def metric_sums(self, margins: np.ndarray, labels: np.ndarray) -> list[float]:
        """Return partial aggregates that can be summed across partitions and passed to ``metrics``."""
        if not self.classifies:
            errors = np.abs(self.loss.value(margins[0]) - labels)
            nonzero = labels != 0
            loss = self.loss.of_rows(margins[0], labels).sum()
            rel_errors = errors[nonzero] / np.abs(labels[nonzero])
            return [
                len(labels),
                loss,
                errors.sum(),
                np.square(errors).sum(),
                rel_errors.sum(),
                len(rel_errors),
            ]
        probabilities = self.probabilities(margins)
        codes = labels.astype(np.intp)
        true_class_probs = np.maximum(
            probabilities[codes, np.arange(len(codes))], MIN_PROBABILITY
        )
        return [
            len(labels),
            -np.log(true_class_probs).sum(),
            (probabilities.argmax(axis=0) != codes).sum(),
            0,
            0,
            0,
        ]

    def metrics(self, sums: np.ndarray) -> dict[str, float]:
        """Compute ``loss`` and the task's other metrics from aggregated sums, omitting any that are undefined."""
        count, loss, errors, sse, rel_error_sum, mape_count = sums.tolist()
        if not count:
            return {}
        if self.classifies:
            return {"loss": loss / count, "accuracy": (count - errors) / count}
        metrics = {
            "loss": self.loss.reported(loss / count),
            "rmse": (sse / count) ** 0.5,
            "mae": errors / count,
        }
        return metrics | ({"mape": rel_error_sum / mape_count} if mape_count else {})
