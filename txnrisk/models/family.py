"""Shared model family logic: fitting, and evaluating candidates on held-out data."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.concurrency import parallel_map
from txnrisk.functions.hashing import hash_bucket
from txnrisk.models.examples import Examples
from txnrisk.models.metrics import Metric
from txnrisk.models.model import RiskModel, with_model_outputs

Settings = Mapping[str, Any]

_SCORED_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class ValidationScheme:
    """Hashes training rows into `parts` buckets and holds out each of the first `folds` once."""

    parts: int
    folds: int

    def part_of_row(self) -> Column:
        """Return each row's hash bucket, which is the same for every candidate."""
        return hash_bucket("fold", ["row_key"], self.parts)


HOLDOUT = ValidationScheme(parts=5, folds=1)
THREE_FOLDS = ValidationScheme(parts=3, folds=3)


@dataclass(frozen=True)
class ModelFamily(ABC):
    """Base class for model families. `defaults` defines the tunable hyperparameters."""

    name: str
    defaults: Settings

    def fit(self, examples: Examples, **settings) -> RiskModel:
        """Fit one model to all the examples."""
        if examples.count == 0:
            raise ValueError(f"cannot fit {self.name}: there are no training rows")
        return self._fit_all(examples, [self._complete(settings)])[0]

    def validate(
        self,
        train: Examples,
        candidates: Sequence[Settings],
        validation: ValidationScheme,
        metric: Metric,
    ) -> list[list[float | None]]:
        """Cross-validate the candidates and return held-out metrics by fold, then by candidate."""
        candidates = [self._complete(settings) for settings in candidates]

        def evaluate_fold(fold: tuple[Examples, Examples]) -> list[float | None]:
            held_out, fold_train = fold
            if held_out.count == 0 or fold_train.count == 0:
                return [None] * len(candidates)
            held_out_df = held_out.in_tasks_of(_SCORED_ROWS_PER_TASK)
            results = self._judge(fold_train, held_out_df, candidates, metric)
            return [results[i] for i in range(len(candidates))]

        fold_conditions = [
            validation.part_of_row() == i for i in range(validation.folds)
        ]
        folds = train.once(validation, lambda: train.divide(fold_conditions))
        return parallel_map(train.spark, evaluate_fold, folds)

    @abstractmethod
    def _fit_all(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> list[RiskModel]:
        """Fit every candidate to the same examples."""

    def _judge(
        self,
        train: Examples,
        held_out_df: DataFrame,
        candidates: Sequence[Settings],
        metric: Metric,
    ) -> dict[int, float | None]:
        """Return each candidate's metric on one fold, keyed by candidate index."""
        outputs_df = with_model_outputs(held_out_df, self._fit_all(train, candidates))
        scored_df = outputs_df.select(
            "label", F.posexplode("outcomes").alias("candidate", "outcome")
        )
        return metric.per(
            "candidate", scored_df.select("candidate", "label", "outcome.*")
        )

    def _complete(self, settings: Settings) -> Settings:
        if unknown := sorted(set(settings) - set(self.defaults)):
            raise ValueError(
                f"{self.name} has no setting {unknown}; it has {list(self.defaults)}"
            )
        return {**self.defaults, **settings}
