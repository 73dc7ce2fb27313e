"""Labelled datasets cached for multi-pass training."""

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.concurrency import Result
from txnrisk.operators.splits import COPY_NO, is_train
from txnrisk.schema import FEATURES
from txnrisk.storage.intermediate import cached

# Tasks beyond this limit only add scheduler overhead.
_MAX_TASKS = 50_000


@dataclass(frozen=True)
class Examples:
    """A DataFrame with `row_key`, a 0/1 `label` and non-null `features`, plus its row counts."""

    rows: DataFrame
    features: tuple[str, ...]
    count: int
    positives: int
    _derived: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str] = FEATURES) -> "Examples":
        """Create an instance by counting `rows`, which should be cached or materialized."""
        count, positives = rows.selectExpr("count(*)", "count_if(label = 1)").first()
        return cls(rows, tuple(features), count, positives)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Memoize the result of `compute` under `key`, sharing it across fits and threads."""
        new_future = Future()
        cached_future = self._derived.setdefault(key, new_future)
        if cached_future is new_future:
            try:
                new_future.set_result(compute())
            except BaseException as error:
                del self._derived[key]
                new_future.set_exception(error)
        return cached_future.result()

    def in_tasks_of(self, rows_per_task: float) -> DataFrame:
        """Coalesce small partitions to about `rows_per_task` rows each.

        A fit can take hundreds of passes, and task overhead dominates on nearly empty partitions.
        """
        return self.rows.coalesce(self.tasks(rows_per_task))

    def in_fixed_order(self, num_partitions: int) -> DataFrame:
        """Repartition and sort the rows deterministically, regardless of the input partitioning.

        Rows with the same key are spread across partitions by `COPY_NO`, if that column exists.
        """
        keys = ["row_key", COPY_NO] if COPY_NO in self.rows.columns else ["row_key"]
        return self.rows.repartition(num_partitions, *keys).sortWithinPartitions(
            *keys, "label"
        )

    def tasks(self, rows_per_task: float) -> int:
        """Return the number of tasks needed for about `rows_per_task` rows each."""
        return min(max(1, math.ceil(self.count / rows_per_task)), _MAX_TASKS)

    def divide(
        self, conditions: Sequence[Column]
    ) -> list[tuple["Examples", "Examples"]]:
        """Return a (matching, non-matching) split per condition, all counted in a single pass."""
        count_exprs = [
            F.array(
                F.count_if(condition), F.count_if(condition & (F.col("label") == 1))
            )
            for condition in conditions
        ]
        return [
            (
                self._part(condition, count, positives),
                self._part(~condition, self.count - count, self.positives - positives),
            )
            for condition, (count, positives) in zip(
                conditions, self.rows.agg(*count_exprs).first(), strict=True
            )
        ]

    def sides(self) -> tuple["Examples", "Examples"]:
        """Split the examples into training and test sets by `data_split`."""
        return self.divide([is_train()])[0]

    def with_features(self, features: Sequence[str]) -> "Examples":
        """Return a copy that uses `features` as its feature columns."""
        return replace(self, features=tuple(features))

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.count

    def require_both_classes(self) -> "Examples":
        """Return the examples, or raise ValueError if a class is missing."""
        if not self.has_both_classes:
            raise ValueError(
                f"training needs both classes, but {self.positives} of {self.count} rows are "
                "labelled as laundering"
            )
        return self

    def _part(self, condition: Column, count: int, positives: int) -> "Examples":
        return Examples(self.rows.filter(condition), self.features, count, positives)


@contextmanager
def cached_examples(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    key: str = "txn_id",
    keep: Sequence[str] = (),
) -> Iterator[Examples]:
    """Cache only the columns needed for training: key, label, features and those in `keep`."""
    feature_cols = [
        F.col(name).cast("double").alias(name, metadata=rows.schema[name].metadata)
        for name in features
    ]
    projected_df = rows.select(
        F.col(key).alias("row_key"), "label", *feature_cols, *keep
    )
    with cached(projected_df):
        yield Examples.of(projected_df, features)
