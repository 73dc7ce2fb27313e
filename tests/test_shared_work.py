"""Check that computations on the training data run once and are reused across steps."""

from dataclasses import replace
from unittest.mock import Mock

from pyspark.sql import functions as F

from tests.test_models import generate_examples
from txnrisk.concurrency import run_concurrently
from txnrisk.models import binning
from txnrisk.models.binning import fit_bucketizers
from txnrisk.models.families import BOOSTED_TREES, DECISION_TREE
from txnrisk.models.family import HOLDOUT
from txnrisk.models.metrics import HARD_RMSE
from txnrisk.schema import FEATURES

NUM_ROWS = 400


def examples_with_read_counter(spark):
    """Return examples with high-cardinality features and an accumulator that counts row reads."""
    read_counter = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_read(value):
        read_counter.add(1)
        return value

    examples = generate_examples(
        spark, NUM_ROWS, label="id > 300", **dict.fromkeys(FEATURES, "id")
    )
    return (
        replace(
            examples, rows=examples.rows.withColumn("to_bank", count_read("to_bank"))
        ),
        read_counter,
    )


def test_exact_bin_edges_take_two_scans(spark):
    examples, read_counter = examples_with_read_counter(spark)
    splits = fit_bucketizers(examples, [4])[4].getSplitsArray()[1]
    assert list(map(round, splits[2:-1])) == [99, 199, 299]
    assert read_counter.value == 2 * NUM_ROWS


def test_tree_families_reuse_bin_aggregation_for_same_examples(spark):
    baseline_examples, baseline_reads = examples_with_read_counter(spark)
    DECISION_TREE.fit(baseline_examples, max_depth=1)
    shared_examples, shared_reads = examples_with_read_counter(spark)
    run_concurrently(
        spark,
        lambda: DECISION_TREE.fit(shared_examples, max_depth=1),
        lambda: BOOSTED_TREES.fit(shared_examples, max_depth=1, max_iter=1),
    )
    assert shared_reads.value == baseline_reads.value


def test_searches_with_different_max_bins_reuse_fold_value_counts(spark, monkeypatch):
    examples = generate_examples(spark, NUM_ROWS, label="id > 300", to_bank="id")
    monkeypatch.setattr(binning, "_count_values", Mock(wraps=binning._count_values))
    DECISION_TREE.validate(
        examples, [{"max_depth": 1, "max_bins": 4}], HOLDOUT, HARD_RMSE
    )
    BOOSTED_TREES.validate(
        examples, [{"max_depth": 1, "max_iter": 1}], HOLDOUT, HARD_RMSE
    )
    assert binning._count_values.call_count == 1
