"""Tests that factorization machines fitted from moments match MLlib's multi-pass fit."""

import pytest

from tests.effort import effort_of
from tests.test_models import column, generate_examples
from txnrisk.models.families import FACTORIZATION
from txnrisk.models.mllib import ScaledFamily

COLUMNS = {
    "from_bank": "id % 97",
    "to_bank": "id * 7 % 13 - 5",
    "amount_received": "exp(id % 11)",
    "amount_paid": "id",
    "label": "id % 97 > 70 AND id % 3 > 0",
}


@pytest.mark.parametrize(
    ("columns", "settings"),
    [
        ({}, {}),
        ({"to_bank": "3"}, {"max_iter": 5, "factor_size": 3}),
        ({}, {"step_size": 1e-7}),
    ],
    ids=["defaults", "a constant feature", "stops early"],
)
def test_factorization_machine_scores_match_mllib(spark, columns, settings):
    examples = generate_examples(spark, 500, **COLUMNS | columns)
    actual, expected = (
        column(family.fit(examples, **settings).score(examples.rows), "score")
        for family in (FACTORIZATION, ScaledFamily(**vars(FACTORIZATION)))
    )
    assert actual == pytest.approx(expected, rel=1e-10, abs=1e-14)


def test_spark_job_count_is_independent_of_max_iter(spark):
    examples = generate_examples(spark, 500, **COLUMNS)
    with effort_of(spark) as short_fit_metrics:
        FACTORIZATION.fit(examples, max_iter=2)
    with effort_of(spark) as long_fit_metrics:
        FACTORIZATION.fit(examples, max_iter=10)
    assert long_fit_metrics.jobs == short_fit_metrics.jobs
