"""Grid search: evaluate candidates on validation splits, then refit the best on all training data."""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from txnrisk.concurrency import run_concurrently
from txnrisk.models.examples import Examples
from txnrisk.models.family import HOLDOUT, ModelFamily, Settings, ValidationScheme
from txnrisk.models.metrics import SCORE_AUC, Metric
from txnrisk.models.model import RiskModel


@dataclass(frozen=True)
class GridSearch:
    """Grid search configuration. An empty `grid` evaluates only the family's default settings."""

    family: ModelFamily
    grid: Mapping[str, Sequence] = field(default_factory=dict)
    validation: ValidationScheme = HOLDOUT
    metric: Metric = SCORE_AUC

    def candidates(self) -> list[Settings]:
        """Return all hyperparameter combinations in ascending order."""
        combinations = sorted(itertools.product(*self.grid.values()))
        return [dict(zip(self.grid, values, strict=True)) for values in combinations]


@dataclass(frozen=True)
class TuningResult:
    """The candidates, their validation metrics, and the best one's index and refitted model."""

    candidates: list[Settings]
    results: list[float | None]
    winner: int
    model: RiskModel


def tune(train: Examples, search: GridSearch) -> TuningResult:
    """Run a grid search. Ties go to the lowest settings, and undefined metrics rank last.

    Each candidate's metric is the mean across folds, or None if it is undefined for any fold.
    """
    family = search.family
    candidates = search.candidates()
    if len(candidates) == 1:
        mean_metrics, model = run_concurrently(
            train.spark,
            lambda: _mean_validation_metrics(train, search),
            lambda: family.fit(train, **candidates[0]),
        )
        return TuningResult(candidates, mean_metrics, 0, model)
    mean_metrics = _mean_validation_metrics(train, search)
    best_idx = search.metric.best(mean_metrics)
    return TuningResult(
        candidates, mean_metrics, best_idx, family.fit(train, **candidates[best_idx])
    )


def select_best_candidate(
    train: Examples, search: GridSearch
) -> tuple[Settings, float | None]:
    """Return the settings `tune` would select and their validation metric, without refitting."""
    mean_metrics = _mean_validation_metrics(train, search)
    best_idx = search.metric.best(mean_metrics)
    return search.candidates()[best_idx], mean_metrics[best_idx]


def _mean_validation_metrics(train: Examples, search: GridSearch) -> list[float | None]:
    fold_metrics = search.family.validate(
        train, search.candidates(), search.validation, search.metric
    )
    return [
        None if None in values else math.fsum(values) / len(values)
        for values in zip(*fold_metrics, strict=True)
    ]
