"""Factorization machines (FMs) fitted in two scans, for any number of candidates and iterations.

An FM's prediction is linear in its terms: the intercept, the features and their pairwise
interactions. Under squared loss, the gradient therefore depends on the data only through the mean
products of those terms with each other and with the label. A single aggregation computes these
sufficient statistics, so each gradient descent step only operates on a few dozen numbers. The
initialisation, updates, stopping criterion and resulting model match MLlib's `FMRegressor` with the
"gd" solver.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.regression import FMRegressor
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.literals import double_sql
from txnrisk.models.examples import Examples
from txnrisk.models.family import Settings
from txnrisk.models.mllib import ScaledFamily
from txnrisk.models.model import RiskModel, linear_formula
from txnrisk.operators.scaling import FeatureRanges

# The number of mean products grows with the fourth power of the number of features.
_MAX_FEATURES = 6

_SUMMED_ROWS_PER_TASK = 250_000

_FULL_BATCH_GD_PARAMS = {
    "solver": "gd",
    "miniBatchFraction": 1,
    "fitIntercept": True,
    "fitLinear": True,
}

Term = tuple[int, ...]


class FactorizationFamily(ScaledFamily):
    """FM regressor. Falls back to one scan per iteration for many features or other solvers."""

    def _fit_all(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> list[RiskModel]:
        features = examples.features
        machines = list(map(self._estimator_of, candidates))
        if len(features) > _MAX_FEATURES or not all(map(_uses_full_batch_gd, machines)):
            return super()._fit_all(examples, candidates)
        ranges = FeatureRanges.fit(examples.rows, features)
        scaled_exprs = [
            _min_max_scale_sql(name, *map(float, ranges.bounds(name)))
            for name in features
        ]
        terms = [
            term
            for degree in (0, 1, 2)
            for term in combinations(range(len(features)), degree)
        ]
        num_partitions = self.partitions or examples.tasks(_SUMMED_ROWS_PER_TASK)
        mean_products = _mean_products(examples, num_partitions, scaled_exprs, terms)
        term_exprs = [" * ".join(scaled_exprs[i] for i in term) for term in terms[1:]]

        def fit(machine: FMRegressor) -> RiskModel:
            factors = _init_factors(examples.spark, machine, len(features))
            intercept, *weights = _run_gradient_descent(machine, factors, mean_products)
            score = linear_formula(intercept, weights, term_exprs)
            return RiskModel.of_formula(score, features, threshold=0.5)

        return list(map(fit, machines))


def _uses_full_batch_gd(machine: FMRegressor) -> bool:
    return all(
        machine.getOrDefault(name) == value
        for name, value in _FULL_BATCH_GD_PARAMS.items()
    )


def _min_max_scale_sql(feature: str, low: float, high: float) -> str:
    """Return SQL for (x - low) / (high - low), or for 0.5 if the feature is constant."""
    if low == high:
        return double_sql(0.5)
    return (
        f"((double(`{feature}`) - {double_sql(low)}) * {double_sql(1 / (high - low))})"
    )


def _mean_products(
    examples: Examples, num_partitions: int, scaled_exprs: list[str], terms: list[Term]
) -> np.ndarray:
    """Compute each term's mean product with every term and the label (last column) in one scan.

    Rows are summed in a deterministic order, so even rounding is independent of input partitioning.
    """
    columns = [f"{sql} AS z{i}" for i, sql in enumerate([*scaled_exprs, "label"])]
    label_term = (len(scaled_exprs),)
    product_matrix = [
        [tuple(sorted(term + other)) for other in [*terms, label_term]]
        for term in terms
    ]
    distinct_products = sorted(
        {product for row in product_matrix for product in row} - {()}
    )
    sum_exprs = [
        f"sum({' * '.join(f'z{i}' for i in product)})" for product in distinct_products
    ]
    df = examples.in_fixed_order(num_partitions).selectExpr(
        *columns, "spark_partition_id() AS part"
    )
    partition_sums = (
        df.groupBy("part").agg(*map(F.expr, sum_exprs)).drop("part").toArrow()
    )
    sums = [math.fsum(values.to_numpy()) for values in partition_sums.columns]
    totals = {(): examples.count, **dict(zip(distinct_products, sums, strict=True))}
    return (
        np.array([[totals[product] for product in row] for row in product_matrix])
        / examples.count
    )


def _init_factors(
    spark: SparkSession, machine: FMRegressor, num_features: int
) -> np.ndarray:
    """Draw one row of random factors per feature, using the JVM's RNG to match MLlib's seeding."""
    rng = spark._jvm.java.util.Random(machine.getSeed())
    samples = [
        rng.nextGaussian() for _ in range(num_features * machine.getFactorSize())
    ]
    return np.reshape(samples, (num_features, -1)) * machine.getInitStd()


def _run_gradient_descent(
    machine: FMRegressor, factors: np.ndarray, mean_products: np.ndarray
) -> np.ndarray:
    """Run gradient descent with `machine`'s hyperparameters and return each term's weight."""
    num_features = len(factors)
    pair_indices = np.triu_indices(num_features, 1)
    params = np.concatenate([np.zeros(1 + num_features), factors.ravel()])
    # Both are views of `params`, so they reflect its in-place updates.
    linear, factors = params[: 1 + num_features], params[1 + num_features :].reshape(
        factors.shape
    )

    def compute_weights() -> np.ndarray:
        return np.concatenate([linear, (factors @ factors.T)[pair_indices]])

    for iteration in range(1, machine.getMaxIter() + 1):
        term_grads = 2 * mean_products @ [*compute_weights(), -1]
        pair_grads = np.zeros((num_features, num_features))
        pair_grads[pair_indices] = term_grads[len(linear) :]
        gradient = np.append(
            term_grads[: len(linear)], (pair_grads + pair_grads.T) @ factors
        )
        gradient += machine.getRegParam() * params
        step = machine.getStepSize() / math.sqrt(iteration) * gradient
        params -= step
        tolerance = machine.getTol() * max(np.linalg.norm(params), 1)
        if iteration > 1 and np.linalg.norm(step) < tolerance:
            break
    return compute_weights()
