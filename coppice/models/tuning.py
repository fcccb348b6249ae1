"""Tune boosting hyperparameters on validation loss. Trials in the same batch share passes over the data."""

import itertools
import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from coppice.errors import require
from coppice.models.booster import BoostingState, FitSpec
from coppice.models.params import SEARCH_CATALOGUE, BoostingParams

TRIAL_BATCH_SIZE = 8
_MAX_TRIAL_BATCH_SIZE = 32
_MAX_SAMPLING_ATTEMPTS = 1_000

Point = dict[str, int | float]


@dataclass(frozen=True)
class ParamRange:
    """An inclusive search range for one hyperparameter. It must lie within the ``SEARCH_CATALOGUE`` bounds."""

    name: str
    low: float
    high: float
    step: float | None = None
    log_scale: bool = False

    def __post_init__(self):
        require(
            self.name in SEARCH_CATALOGUE,
            "search_space: a parameter isn't in the catalogue",
        )
        _, min_value, max_value = SEARCH_CATALOGUE[self.name]
        require(
            min_value <= self.low <= self.high <= max_value,
            "search_space: a range lies outside the catalogue's",
        )
        require(
            not self.is_whole or self.low % 1 == self.high % 1 == 0,
            "search_space: INT bounds must be whole",
        )
        require(
            self.step is None or self.step > 0, "search_space: a step must be positive"
        )
        require(
            self.low > 0 or not self.log_scale,
            "search_space: a LOG range must be positive",
        )

    @property
    def is_whole(self) -> bool:
        return SEARCH_CATALOGUE[self.name][0] == "INT"

    def grid(self) -> Iterator[int | float]:
        require(self.step, "search_space: a grid needs steps")
        step = max(round(self.step), 1) if self.is_whole else self.step
        for index in range(math.floor((self.high - self.low) / step + 1e-9) + 1):
            yield round(self.low + index * step, None if self.is_whole else 12)

    def draw(self, rng: random.Random) -> int | float:
        low, high = self.low, self.high + self.is_whole
        value = (
            low * (high / low) ** rng.random()
            if self.log_scale
            else low + (high - low) * rng.random()
        )
        return math.floor(value) if self.is_whole else value


def grid_points(param_ranges: Sequence[ParamRange]) -> Iterator[Point]:
    """Yield every parameter combination in the grid, with the last parameter varying fastest."""
    if not param_ranges:
        yield {}
        return
    for value in param_ranges[0].grid():
        yield from (
            {param_ranges[0].name: value, **rest}
            for rest in grid_points(param_ranges[1:])
        )


def random_points(param_ranges: Sequence[ParamRange], seed: int) -> Iterator[Point]:
    """Yield distinct, seeded random parameter combinations until sampling stops finding new ones."""
    rng, seen = random.Random(seed), []
    while True:
        samples = (
            {param.name: param.draw(rng) for param in param_ranges}
            for _ in range(_MAX_SAMPLING_ATTEMPTS)
        )
        if (
            candidate := next(
                (sample for sample in samples if sample not in seen), None
            )
        ) is None:
            return
        seen.append(candidate)
        yield candidate


@dataclass(frozen=True)
class Trial:
    trial_no: int
    point: Point
    validation_loss: float


@dataclass(frozen=True)
class SearchResult:
    """The trials up to the stopping point, the lowest-loss trial (earliest on ties), and its model."""

    trials: tuple[Trial, ...]
    best: Trial
    model: BoostingState


@dataclass(frozen=True)
class SearchBudget:
    """Search limits: run up to ``max_trials``, stopping after ``patience`` consecutive trials without improvement."""

    max_trials: int | None = None
    patience: int | None = None
    parallelism: int = TRIAL_BATCH_SIZE


def trial_batches(
    candidates: Iterable[Point], budget: SearchBudget
) -> Iterator[tuple[Point, ...]]:
    """Group candidates into batches that are trained together.

    Without early stopping every trial must run, so the maximum batch size is used to reduce passes over the data.
    """
    batch_size = budget.parallelism if budget.patience else _MAX_TRIAL_BATCH_SIZE
    return itertools.batched(
        itertools.islice(candidates, budget.max_trials),
        min(batch_size, _MAX_TRIAL_BATCH_SIZE),
    )


def search(
    fit_all: Callable[[Sequence[FitSpec]], Sequence[BoostingState]],
    params: BoostingParams,
    candidates: Iterable[Point],
    budget: SearchBudget,
) -> SearchResult:
    """Evaluate ``candidates`` as overrides of ``params``. Results match a sequential search at any parallelism."""

    def fit_candidates() -> Iterator[tuple[Point, BoostingState]]:
        for batch in trial_batches(candidates, budget):
            yield from zip(
                batch,
                fit_all([FitSpec(params.updated(candidate)) for candidate in batch]),
            )

    trials, best_trial, best_model = [], None, None
    for candidate, model in fit_candidates():
        require(model.history[-1].validation, "tuning needs validation rows")
        model = model.as_of_best_round() if params.early_stopping_rounds else model
        trials.append(
            Trial(len(trials) + 1, candidate, model.history[-1].validation["loss"])
        )
        if (
            best_trial is None
            or trials[-1].validation_loss < best_trial.validation_loss
        ):
            best_trial, best_model = trials[-1], model
        if budget.patience and len(trials) - best_trial.trial_no >= budget.patience:
            break
    return SearchResult(tuple(trials), best_trial, best_model)
