"""Tests that the distributed tree search gives exactly the same predictions as MLlib."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests.test_models import generate_examples
from txnrisk.models import tree_search
from txnrisk.models.families import DECISION_TREE
from txnrisk.models.family import HOLDOUT
from txnrisk.models.metrics import HARD_RMSE
from txnrisk.models.mllib import BinnedFamily

CANDIDATES = [
    {"max_depth": 2},
    {"max_depth": 14},
    {"max_depth": 14, "min_info_gain": 0.002, "min_weight_fraction_per_node": 0.001},
]


@pytest.fixture(scope="module")
def examples(spark):
    """Generate enough cells that MLlib samples for split thresholds and misses some rare banks."""
    return generate_examples(
        spark,
        50_000,
        from_bank="id % 97",
        to_bank="IF(id < 84, id % 28 + 2, id % 2)",
        amount_received="hash(id, 2)",
        amount_paid="hash(id)",
        label="IF(id < 84, id % 4 < 2, id % 97 + hash(id) / 1e8 + pmod(hash(id, 1), 60) > 110)",
    )


@pytest.fixture(scope="module")
def expected(examples):
    return BinnedFamily(**vars(DECISION_TREE)).validate(
        examples, CANDIDATES, HOLDOUT, HARD_RMSE
    )


@pytest.mark.parametrize(
    "cells", [1_000_000, 12_000], ids=["whole trees", "large nodes"]
)
def test_search_matches_mllib_metrics_without_calling_fit(
    examples, expected, monkeypatch, cells
):
    monkeypatch.setattr(tree_search, "_CELLS_PER_TASK", cells)
    monkeypatch.setattr(DecisionTreeClassifier, "fit", None)
    assert DECISION_TREE.validate(examples, CANDIDATES, HOLDOUT, HARD_RMSE) == expected
