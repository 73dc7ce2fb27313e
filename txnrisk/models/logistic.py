"""Batched training of elastic-net logistic regressions with shared data scans.

A search of 125 candidates over three folds needs 375 fits, which would scan the data thousands of
times if run separately. Instead, one grouped aggregation sums the loss, gradient and Hessian for
all unconverged fits, and each fit then takes a Newton step on its small coefficient vector. All
fits converge in under ten scans.

The objective matches MLlib's `LogisticRegression`: the mean log loss plus
penalty * (l1_share * sum|w| + (1 - l1_share) / 2 * sum w^2), for weights w of standardised features
and an unpenalised intercept. Each fit standardises using its own training rows, so min-max scaling
or any other linear rescaling needs no separate pass.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txnrisk.functions.literals import double_sql, nested_literal
from txnrisk.models.examples import Examples
from txnrisk.models.family import ModelFamily, Settings, ValidationScheme
from txnrisk.models.metrics import Metric
from txnrisk.models.model import RiskModel, linear_formula

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-10.
_STEP_TOLERANCE = 1e-5

# Class imbalance makes the initial curvature low, so a full first step would overshoot.
_INITIAL_STEP = 0.75

_ROW_FITS_PER_TASK = 200_000

# Intercept magnitude for single-class training data, giving a probability of practically 0 or 1.
_SATURATION_MARGIN = 40.0


@dataclass(frozen=True)
class LogisticProblem:
    """Configuration for one fit. `subset` identifies its training rows; see `fit_logistic`.

    `start` is an optional warm start: the intercept and weights of a similar fit.
    """

    penalty: float
    l1_share: float = 0.0
    max_iter: int = 100
    subset: int = 0
    start: tuple[float, ...] | None = None


@dataclass(frozen=True)
class LogisticFit:
    """Fitted coefficients and standardisation statistics.

    margin = intercept + sum of weight * (feature - mean) * scale. Constant features have scale 0.
    """

    features: tuple[str, ...]
    subset: int
    means: tuple[float, ...]
    scales: tuple[float, ...]
    intercept: float
    weights: tuple[float, ...]
    objective: float
    saw_both_classes: bool

    def as_model(self) -> RiskModel:
        """Convert to a `RiskModel` whose score is the probability of label 1."""
        standardised = [
            f"((double(`{name}`) - {double_sql(mean)}) * {double_sql(scale)})"
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]
        margin = linear_formula(self.intercept, self.weights, standardised)
        return RiskModel.of_formula(
            f"1 / (1 + exp(-({margin})))", self.features, threshold=0.5
        )


class LogisticFamily(ModelFamily):
    """Logistic regression. Fits all candidates and folds as a batch and scores them in one scan."""

    def validate(
        self,
        train: Examples,
        candidates: Sequence[Settings],
        validation: ValidationScheme,
        metric: Metric,
    ) -> list[list[float | None]]:
        is_validation = validation.part_of_row() == F.col("subset")
        problems = [
            LogisticProblem(**self._complete(settings), subset=fold)
            for fold in range(validation.folds)
            for settings in candidates
        ]
        fits = fit_logistic(train, problems, ~is_validation)
        unique_fits = list(dict.fromkeys(fits))
        scored_df = _with_margins(train.rows, unique_fits, is_validation).selectExpr(
            "fit_no", "label", "margin AS score", "double(margin > 0) AS prediction"
        )
        metric_by_fit = metric.per("fit_no", scored_df)
        metric_values = [metric_by_fit.get(unique_fits.index(fit)) for fit in fits]
        return [list(fold) for fold in batched(metric_values, len(candidates))]

    def _fit_all(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> list[RiskModel]:
        fits = fit_logistic(
            examples, [LogisticProblem(**settings) for settings in candidates]
        )
        return [fit.as_model() for fit in fits]


def fit_logistic(
    examples: Examples,
    problems: Sequence[LogisticProblem],
    in_subset: Column | None = None,
    balanced: bool = False,
) -> list[LogisticFit]:
    """Solve all problems as a batch and return their fits in input order.

    `in_subset` is a predicate that selects each problem's training rows; it may reference the input
    columns and `subset`, and defaults to all rows. With `balanced`, each class gets half the total
    weight.
    """
    if not problems:
        return []
    in_subset = F.lit(True) if in_subset is None else in_subset
    subset_ids = sorted({problem.subset for problem in problems})
    subset_col = F.explode(nested_literal(subset_ids, "array<int>")).alias("subset")
    df = examples.in_tasks_of(_ROW_FITS_PER_TASK / len(subset_ids)).select(
        "*", subset_col
    )
    moments = compute_class_moments(df.filter(in_subset), examples.features)
    moments_by_subset = {
        i: [row for row in moments if row.subset == i] for i in subset_ids
    }
    aggregate_fn = partial(_aggregate_loss_terms, examples, in_subset=in_subset)
    return run_newton_solver(
        problems, examples.features, moments_by_subset, aggregate_fn, balanced
    )


def run_newton_solver(
    problems: Sequence[LogisticProblem],
    features: tuple[str, ...],
    moments_by_subset: Mapping[int, list[Row]],
    aggregate_fn: Callable[[Sequence[LogisticFit]], Mapping[LogisticFit, list[Row]]],
    balanced: bool = False,
) -> list[LogisticFit]:
    """Run batched Newton iterations, given the `compute_class_moments` output for each subset.

    `aggregate_fn` sums `loss`, `gradient` and `curvature` (Hessian) per fit and label in one pass.
    """
    # Problems that differ only in `max_iter` share one solver run.
    solvers = {}
    for problem in sorted(problems, key=lambda problem: -problem.max_iter):
        key = replace(problem, max_iter=0)
        if key not in solvers:
            solvers[key] = _NewtonSolver(
                problem, features, moments_by_subset[problem.subset], balanced
            )

    while active_solvers := [solver for solver in solvers.values() if solver.proposal]:
        proposals = list(dict.fromkeys(solver.proposal for solver in active_solvers))
        loss_terms_by_fit = aggregate_fn(proposals)
        for solver in active_solvers:
            solver.advance(loss_terms_by_fit[solver.proposal])
    return [
        solvers[replace(problem, max_iter=0)].after(problem.max_iter)
        for problem in problems
    ]


def fit_converged(
    examples: Examples, penalty: float, balanced: bool = False
) -> RiskModel:
    """Fit one L2-regularised model to convergence. The examples must contain both classes."""
    (fit,) = fit_logistic(
        examples.require_both_classes(), [LogisticProblem(penalty)], balanced=balanced
    )
    return fit.as_model()


def _with_margins(
    df: DataFrame, fits: Sequence[LogisticFit], condition: Column
) -> DataFrame:
    """Explode to one row per input row and fit matching `condition`.

    Adds `fit_no`, `subset`, `margin` and the standardised features `z1`, `z2` and so on. `z0` is the
    constant 1 for the intercept.
    """
    features = fits[0].features
    indices = range(1, len(features) + 1)
    double_cols = [
        "w0",
        *[f"{prefix}{i}" for prefix in ("w", "mean", "scale") for i in indices],
    ]
    columns = ["fit_no", "subset", *double_cols]
    values = [
        (fit_idx, fit.subset, fit.intercept, *fit.weights, *fit.means, *fit.scales)
        for fit_idx, fit in enumerate(fits)
    ]
    fit_records = [dict(zip(columns, row, strict=True)) for row in values]
    fields = ", ".join(
        f"{name} {'double' if name in double_cols else 'int'}" for name in columns
    )
    standardised = [
        f"(`{features[i - 1]}` - mean{i}) * scale{i} AS z{i}" for i in indices
    ]
    return (
        df.select(
            "*", F.inline(nested_literal(fit_records, f"array<struct<{fields}>>"))
        )
        .filter(condition)
        .selectExpr("*", "1D AS z0", *standardised)
        .selectExpr(
            "*", " + ".join(["w0", *[f"w{i} * z{i}" for i in indices]]) + " AS margin"
        )
    )


def compute_class_moments(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect the row count and each feature's mean, variance, min and max by subset and label."""

    def feature_agg_sql(agg_name: str) -> str:
        return f"array({', '.join(f'{agg_name}(`{name}`)' for name in features)})"

    return (
        df.groupBy("subset", "label")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"{feature_agg_sql('avg')} AS means"),
            F.expr(f"{feature_agg_sql('var_pop')} AS variances"),
            F.expr(f"{feature_agg_sql('min')} AS lows"),
            F.expr(f"{feature_agg_sql('max')} AS highs"),
        )
        .collect()
    )


def _aggregate_loss_terms(
    examples: Examples, fits: Sequence[LogisticFit], in_subset: Column
) -> dict[LogisticFit, list[Row]]:
    """Sum the `loss`, `gradient` and `curvature` (Hessian) per fit and label in one scan."""
    indices = range(len(examples.features) + 1)
    gradient_sql = ", ".join(f"sum((p - label) * z{i})" for i in indices)
    # Spark deduplicates identical aggregates, so symmetric Hessian entries are computed once.
    hessian_sql = ", ".join(
        f"sum(p * (1 - p) * z{min(i, j)} * z{max(i, j)})"
        for i in indices
        for j in indices
    )
    df = examples.in_tasks_of(_ROW_FITS_PER_TASK / len(fits))
    loss_terms_df = (
        _with_margins(df, fits, in_subset)
        .selectExpr("*", "exp(-abs(margin)) AS odds")
        .selectExpr("*", "IF(margin > 0, 1, odds) / (1 + odds) AS p")
        .groupBy("fit_no", "label")
        .agg(
            F.expr("sum(log1p(odds) + greatest(margin, 0D) - label * margin) AS loss"),
            F.expr(f"array({gradient_sql}) AS gradient"),
            F.expr(f"array({hessian_sql}) AS curvature"),
        )
    )
    loss_terms_by_fit = {fit: [] for fit in fits}
    for row in sorted(loss_terms_df.collect()):
        loss_terms_by_fit[fits[row.fit_no]].append(row)
    return loss_terms_by_fit


class _NewtonSolver:
    """Newton solver for one problem. `proposal` is the next fit to evaluate, or None when done."""

    def __init__(
        self,
        problem: LogisticProblem,
        features: tuple[str, ...],
        moments: list[Row],
        balanced: bool,
    ):
        self.problem = problem
        zeros = (0.0,) * len(features)
        initial_fit = LogisticFit(
            features, problem.subset, zeros, zeros, 0.0, zeros, 0.0, False
        )
        if len(moments) < 2:
            sign = 1 if moments and moments[0].label == 1 else -1
            self.accepted = [replace(initial_fit, intercept=sign * _SATURATION_MARGIN)]
            self.proposal = None
            return

        moments = sorted(moments)
        counts = np.array([row.rows for row in moments], dtype=float)
        priors = np.array([0.5, 0.5]) if balanced else counts / counts.sum()
        self.row_weights = priors / counts
        variance_correction = 1.0 if balanced else counts.sum() / (counts.sum() - 1)
        means, scales = _compute_standardisation(moments, priors, variance_correction)
        intercept, *weights = problem.start or (math.log(priors[1] / priors[0]), *zeros)
        self.accepted = []
        self.proposal = replace(
            initial_fit,
            means=tuple(means.tolist()),
            scales=tuple(scales.tolist()),
            intercept=intercept,
            weights=tuple(np.where(scales > 0, weights, 0.0).tolist()),
            saw_both_classes=True,
        )

    def after(self, iterations: int) -> LogisticFit:
        return self.accepted[min(iterations, len(self.accepted) - 1)]

    def advance(self, loss_terms: list[Row]) -> None:
        """Accept the proposal and compute the next step, or halve the step if the objective rose."""
        coefs = _coefficient_vector(self.proposal)
        is_penalised = np.arange(len(coefs)) > 0
        l1 = self.problem.penalty * self.problem.l1_share * is_penalised
        l2 = self.problem.penalty * (1 - self.problem.l1_share) * is_penalised
        loss = self.row_weights @ [row.loss for row in loss_terms]
        objective = float(loss + l1 @ np.abs(coefs) + l2 @ coefs**2 / 2)

        if self.accepted and objective > self.accepted[-1].objective + 1e-12:
            self._propose(
                _coefficient_vector(self.accepted[-1]),
                (coefs + _coefficient_vector(self.accepted[-1])) / 2,
            )
            return
        self.accepted.append(replace(self.proposal, objective=objective))
        if len(self.accepted) > self.problem.max_iter:
            self.proposal = None
            return
        gradient = self.row_weights @ [row.gradient for row in loss_terms] + l2 * coefs
        hessian = (self.row_weights @ [row.curvature for row in loss_terms]).reshape(
            len(coefs), -1
        )
        new_coefs = _proximal_newton_step(coefs, gradient, hessian + np.diag(l2), l1)
        step_size = np.abs(new_coefs - coefs).max()
        if len(self.accepted) == 1 and step_size > _INITIAL_STEP:
            new_coefs = coefs + (new_coefs - coefs) * _INITIAL_STEP / step_size
        self._propose(coefs, new_coefs)

    def _propose(self, coefs: np.ndarray, new_coefs: np.ndarray) -> None:
        intercept, *weights = new_coefs.tolist()
        self.proposal = replace(
            self.accepted[-1], intercept=intercept, weights=tuple(weights)
        )
        if np.abs(new_coefs - coefs).max() < _STEP_TOLERANCE:
            self.accepted.append(self.proposal)
            self.proposal = None


def _compute_standardisation(
    moments: list[Row], priors: np.ndarray, variance_correction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature means and inverse standard deviations, weighting the classes by `priors`."""
    class_means = np.array([row.means for row in moments])
    means = priors @ class_means
    variances = priors @ (
        [row.variances for row in moments] + (class_means - means) ** 2
    )
    # Detect constant features from min and max, since rounding can leave a tiny non-zero variance.
    non_constant = (
        np.ptp([bounds for row in moments for bounds in (row.lows, row.highs)], axis=0)
        > 0
    )
    stddevs = np.sqrt(variances * variance_correction)
    return means, np.divide(1, stddevs, out=np.zeros_like(means), where=non_constant)


def _coefficient_vector(fit: LogisticFit) -> np.ndarray:
    return np.array([fit.intercept, *fit.weights])


def _proximal_newton_step(
    coefs: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the local quadratic plus L1 penalty by coordinate descent with soft-thresholding."""
    new_coefs = coefs.copy()
    for _ in range(1000):
        prev_coefs = new_coefs.copy()
        for i in np.flatnonzero(hessian.diagonal() > 0):
            rho = (
                hessian[i, i] * new_coefs[i]
                - gradient[i]
                - hessian[i] @ (new_coefs - coefs)
            )
            new_coefs[i] = (rho - min(max(rho, -l1[i]), l1[i])) / hessian[i, i]
        if np.abs(new_coefs - prev_coefs).max() < 1e-13:
            break
    return new_coefs
