"""Stacked ensembles that combine several model families with a logistic meta-model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.concurrency import parallel_map
from txnrisk.models.examples import Examples, cached_examples
from txnrisk.models.family import THREE_FOLDS, ModelFamily
from txnrisk.models.logistic import fit_converged
from txnrisk.models.model import RiskModel, with_model_outputs


@dataclass(frozen=True)
class Stack:
    """Base models fitted on the full training set, and a meta-model that combines their scores."""

    bases: list[RiskModel]
    blend: RiskModel

    @classmethod
    def fit(
        cls, train: Examples, families: Sequence[ModelFamily], penalty: float = 0.01
    ) -> "Stack":
        """Fit untuned base models and the meta-model. Each training set must contain both classes.

        The meta-model is trained only on out-of-fold scores, because in-sample scores would favour
        overfitted base models.
        """
        spark = train.spark
        fold_col = THREE_FOLDS.part_of_row()
        folds = train.divide([fold_col == i for i in range(THREE_FOLDS.folds)])
        training_sets = [
            train,
            *(fold_train.require_both_classes() for _, fold_train in folds),
        ]

        def fit_base_models(examples: Examples) -> list[RiskModel]:
            return parallel_map(spark, lambda family: family.fit(examples), families)

        base_models, *models_by_fold = parallel_map(
            spark, fit_base_models, training_sets
        )
        score_cols = [f"{family.name}_score" for family in families]
        oof_dfs = [
            _with_base_scores(validation.rows, models, score_cols)
            for (validation, _), models in zip(folds, models_by_fold, strict=True)
        ]
        with cached_examples(
            reduce(DataFrame.union, oof_dfs), score_cols, key="row_key"
        ) as meta_train:
            return cls(base_models, fit_converged(meta_train, penalty))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `base_scores`, the blended probability `score` and its 0/1 `prediction`."""
        score_cols = self.blend.features
        return self.blend.score(_with_base_scores(df, self.bases, score_cols)).drop(
            *score_cols
        )


def _with_base_scores(
    df: DataFrame, models: list[RiskModel], score_cols: Sequence[str]
) -> DataFrame:
    scores = F.col("outcomes.score")
    score_exprs = [scores[i].alias(name) for i, name in enumerate(score_cols)]
    return with_model_outputs(df, models).select(
        *df.columns, scores.alias("base_scores"), *score_exprs
    )
