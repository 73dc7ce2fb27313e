"""Expanding-window backtest: one logistic model per period, fitted on all earlier periods.

The number of periods can be large, so rows are never duplicated per model. Each window's moments
are accumulated from per-period moments, each Newton step multiplies a batch of rows by the weights
of many models at once, and rows are joined to their period's model for scoring.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txnrisk.models.examples import Examples
from txnrisk.models.logistic import (
    LogisticFit,
    LogisticProblem,
    compute_class_moments,
    run_newton_solver,
)
from txnrisk.operators.joins import lookup_join
from txnrisk.storage.intermediate import create_small_table

_FITS_PER_PASS = 512
_ROW_FITS_PER_TASK = 2_000_000
_ROW_FITS_PER_BATCH = 1 << 16


def fit_on_earlier_periods(
    examples: Examples, period: str, penalty: float
) -> list[LogisticFit]:
    """Return a converged fit for each value of the integer column `period`.

    Periods whose earlier data does not contain both classes are skipped.
    """
    moments = compute_class_moments(
        examples.rows.withColumn("subset", F.col(period)), examples.features
    )
    window_moments, cumulative = {}, {}
    for period_no, class_moments in groupby(sorted(moments), lambda row: row.subset):
        if len(cumulative) == 2:
            window_moments[period_no] = [
                cumulative[label] for label in sorted(cumulative)
            ]
        for row in class_moments:
            cumulative[row.label] = _merge_moments(cumulative.get(row.label), row)

    aggregate_fn = partial(_aggregate_by_class, examples, period)
    fits = []
    for period_batch in batched(window_moments, _FITS_PER_PASS):
        problems = [
            LogisticProblem(penalty, subset=period_no) for period_no in period_batch
        ]
        fits += run_newton_solver(
            problems, examples.features, window_moments, aggregate_fn
        )
    return fits


def with_period_margins(
    df: DataFrame, period: str, fits: Sequence[LogisticFit]
) -> DataFrame:
    """Add the margin of each period's model as `score`, dropping rows whose period has no model."""
    models_df = create_small_table(
        df.sparkSession,
        [
            (fit.subset, fit.intercept, fit.weights, fit.means, fit.scales)
            for fit in fits
        ],
        f"{period} int, intercept double, weights array<double>, means array<double>, "
        "scales array<double>",
    )
    terms = [
        f"weights[{i}] * ((`{name}` - means[{i}]) * scales[{i}])"
        for i, name in enumerate(fits[0].features)
    ]
    margin = F.expr(" + ".join(["intercept", *terms]))
    return lookup_join(df, models_df, period, "inner").select(
        *df.columns, margin.alias("score")
    )


def _merge_moments(earlier: Row | None, later: Row) -> Row:
    """Merge one class's moments from two disjoint sets of rows."""
    parts = [later] if earlier is None else [earlier, later]
    counts = [part.rows for part in parts]
    means = np.array([part.means for part in parts])
    mean = np.average(means, axis=0, weights=counts)
    mean_sq_deviations = [part.variances for part in parts] + (means - mean) ** 2
    return Row(
        label=later.label,
        rows=sum(counts),
        means=mean,
        variances=np.average(mean_sq_deviations, axis=0, weights=counts),
        lows=np.min([part.lows for part in parts], axis=0),
        highs=np.max([part.highs for part in parts], axis=0),
    )


def _aggregate_by_class(
    examples: Examples, period: str, fits: Sequence[LogisticFit]
) -> dict[LogisticFit, list[Row]]:
    """Sum `loss`, `gradient` and `curvature` (the Hessian) per fit and label in a single scan.

    All fits are summed in a shared coordinate system, then mapped to their own standardisation.
    """
    features = examples.features
    dim = len(examples.features) + 1
    origin = np.array(fits[0].means)
    window_ends = np.array([fit.subset for fit in fits])
    transforms = np.array([np.diag([1, *fit.scales]) for fit in fits])
    transforms[:, 1:, 0] = [(origin - fit.means) * fit.scales for fit in fits]
    weights = np.einsum(
        "fij,fi->jf", transforms, [(fit.intercept, *fit.weights) for fit in fits]
    )
    chunk_size = _ROW_FITS_PER_BATCH // len(fits)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(window_ends), 1 + dim + dim**2))
        for batch in batches:
            values = (
                np.column_stack([batch[name].to_numpy() for name in features]) - origin
            )
            design_matrix = np.column_stack([np.ones(len(batch)), values])
            labels = batch["label"].to_numpy()
            periods = batch[period].to_numpy()
            for label, total in enumerate(totals):
                class_indices = np.flatnonzero(labels == label)
                for indices in np.array_split(
                    class_indices, 1 + len(class_indices) // chunk_size
                ):
                    x = design_matrix[indices]
                    in_window = periods[indices, None] < window_ends
                    margin = x @ weights
                    odds = np.exp(-np.abs(margin))
                    p = np.where(margin > 0, 1, odds) / (1 + odds)
                    loss = np.log1p(odds) + np.maximum(margin, 0) - label * margin
                    outer_products = (x[:, :, None] * x[:, None, :]).reshape(
                        len(x), dim**2
                    )
                    total[:, 0] += loss.sum(axis=0, where=in_window)
                    total[:, 1 : 1 + dim] += ((p - label) * in_window).T @ x
                    total[:, 1 + dim :] += (p * (1 - p) * in_window).T @ outer_products
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    df = examples.in_tasks_of(_ROW_FITS_PER_TASK / len(fits)).select(
        period, "label", *features
    )
    partial_sums_df = df.filter(F.col(period) < int(window_ends.max())).mapInArrow(
        aggregate_partition, "cell long, total double"
    )
    flat_totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = flat_totals.sort_by("cell")["total"].to_numpy().reshape(2, len(fits), -1)
    return {
        fit: [
            Row(
                loss=total[0],
                gradient=transform @ total[1 : 1 + dim],
                curvature=(
                    transform @ total[1 + dim :].reshape(dim, dim) @ transform.T
                ).ravel(),
            )
            for total in totals[:, fit_idx]
        ]
        for fit_idx, (fit, transform) in enumerate(zip(fits, transforms, strict=True))
    }
