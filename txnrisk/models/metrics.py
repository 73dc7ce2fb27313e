"""Metrics for model selection and evaluation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from txnrisk.concurrency import parallel_map
from txnrisk.operators.confusion import confusion
from txnrisk.operators.curves import roc_auc
from txnrisk.storage.intermediate import cached


@dataclass(frozen=True)
class Metric:
    """A metric computed by applying `operator` to scored rows and reading its output `column`."""

    operator: Callable[..., DataFrame]
    column: str
    higher_is_better: bool

    @property
    def reads_decisions(self) -> bool:
        """Whether the metric uses the binary `prediction` rather than the `score`."""
        return self.operator is confusion

    def of(self, scored_df: DataFrame) -> float | None:
        """Compute the metric over all rows, returning None if it is undefined."""
        return compute_metrics(scored_df, self)[0]

    def per(
        self, group_col: str, scored_df: DataFrame, weight_col: str | None = None
    ) -> dict:
        """Compute the metric for each value of a low-cardinality column, such as a candidate ID."""
        results = _evaluate(self.operator, scored_df, [group_col], weight_col)
        return {row[group_col]: row[self.column] for row in results}

    def best(self, values: Sequence[float | None]) -> int:
        """Return the index of the best value. Ties go to the first, and None ranks last."""
        sign = -1 if self.higher_is_better else 1
        return min(
            range(len(values)),
            key=lambda i: (values[i] is None, sign * (values[i] or 0)),
        )


SCORE_AUC = Metric(roc_auc, "auc", higher_is_better=True)
HARD_AUC = Metric(confusion, "balanced_accuracy", higher_is_better=True)
HARD_RMSE = Metric(confusion, "rmse", higher_is_better=False)


def compute_metrics(scored_df: DataFrame, *metrics: Metric) -> list[float | None]:
    """Compute several metrics on the same rows, running each distinct operator once."""
    operators = list(dict.fromkeys(metric.operator for metric in metrics))
    results = parallel_map(
        scored_df.sparkSession, lambda op: _evaluate(op, scored_df)[0], operators
    )
    return [
        results[operators.index(metric.operator)][metric.column] for metric in metrics
    ]


def _evaluate(
    operator: Callable[..., DataFrame],
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> list[Row]:
    """Run the operator and collect one row per group."""
    if operator is confusion:
        return operator(scored_df, group_cols, weight_col).collect()
    # Ranking reads the scores twice, and caching them is cheaper than rerunning the model.
    with cached(
        scored_df.select(
            *group_cols, "label", "score", *([weight_col] if weight_col else [])
        )
    ) as df:
        return operator(df, group_cols, weight_col).collect()
