"""Distributed isotonic calibration of scores, fitted per group.

Uses the pool adjacent violators algorithm (PAVA): adjacent blocks of scores are merged when their
positive rates do not increase. The result is independent of merge order, so each score range is
pooled separately and only the remaining blocks go to the next round. Their rates are distinct
fractions, so n rows produce at most O(n^(2/3)) blocks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.ordered import (
    RANGE_ID_COLUMN,
    compute_range_boundaries,
    aggregate_by_value,
)

# The number of adjacent ranges whose blocks are merged by one task.
_FAN_IN = 512


def fit_isotonic_regression(
    scored: DataFrame, groups: Sequence[str], fan_in: int = _FAN_IN
) -> DataFrame:
    """Fit a non-decreasing least-squares step function from a finite `score` to a 0/1 `label`.

    Returns one row per group and step: `step_no`, `score_from`, `score_to`, `row_count`,
    `positives` and `probability`.
    """
    scored = scored.withColumn("score", F.col("score") + 0.0)
    cuts = compute_range_boundaries(scored, "score")
    measures = {"row_count": F.lit(1), "positives": F.col("label").cast("bigint")}
    blocks = aggregate_by_value(scored, groups, "score", measures, cuts).selectExpr(
        *groups,
        RANGE_ID_COLUMN,
        "score AS score_from",
        "score AS score_to",
        "row_count",
        "positives",
    )
    blocks = _pool_ranges(blocks, groups)
    max_range_id = len(cuts) or 1
    while max_range_id > 0:
        blocks = _pool_ranges(
            blocks.withColumn(
                RANGE_ID_COLUMN, F.expr(f"{RANGE_ID_COLUMN} div {fan_in}")
            ),
            groups,
        )
        max_range_id //= fan_in
    return blocks.select(
        *groups,
        F.row_number()
        .over(Window.partitionBy(*groups).orderBy("score_from"))
        .alias("step_no"),
        "score_from",
        "score_to",
        "row_count",
        "positives",
        (F.col("positives") / F.col("row_count")).alias("probability"),
    )


def _pool_ranges(blocks: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Run PAVA within each group and range. A task retains only the pooled blocks in memory."""
    keys = [*groups, RANGE_ID_COLUMN]

    def pool_zero_rate_blocks(batch: pa.RecordBatch) -> list[list]:
        """Merge each block with no positives into the preceding block with the same keys.

        A rate of 0 is never an increase, so most blocks can be merged without comparing rates.
        """
        row_counts, positives = (
            batch[name].to_numpy() for name in ("row_count", "positives")
        )
        is_block_start = positives[1:] > 0
        for key in keys:
            codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            is_block_start |= codes[1:] != codes[:-1]
        start_indices = np.flatnonzero(np.append(True, is_block_start))
        end_indices = np.flatnonzero(np.append(is_block_start, True))
        return [
            *[
                batch[name].take(start_indices).to_pylist()
                for name in (*keys, "score_from")
            ],
            batch["score_to"].take(end_indices).to_pylist(),
            *[
                np.add.reduceat(counts, start_indices).tolist()
                for counts in (row_counts, positives)
            ],
        ]

    def pool_adjacent_violators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stack, schema = [], None
        for batch in batches:
            schema = batch.schema
            columns = pool_zero_rate_blocks(batch)
            for *key, score_from, score_to, row_count, positives in zip(
                *columns, strict=True
            ):
                while stack:
                    prev_key, prev_score_from, _, prev_row_count, prev_positives = (
                        stack[-1]
                    )
                    # Cross-multiply the integer counts to compare the two rates exactly.
                    if (
                        prev_key != key
                        or prev_positives * row_count < positives * prev_row_count
                    ):
                        break
                    score_from = prev_score_from
                    row_count = row_count + prev_row_count
                    positives = positives + prev_positives
                    stack.pop()
                stack.append((key, score_from, score_to, row_count, positives))
        if stack:
            columns = zip(*[(*key, *block) for key, *block in stack], strict=True)
            yield pa.record_batch([list(column) for column in columns], schema=schema)

    sorted_blocks = blocks.repartition(*keys).sortWithinPartitions(*keys, "score_from")
    return sorted_blocks.mapInArrow(pool_adjacent_violators, blocks.schema)
