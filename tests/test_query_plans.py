"""Check the query plan properties that jobs need to scale to large datasets."""

import contextlib
import io
import re

import pytest

from txnrisk.operators import ordered, partitioning
from txnrisk.plans import encoding, ingest, investigation, profiling, scoring, screening
from txnrisk.sources.tables import read_table


@pytest.fixture
def as_if_large(like_a_cluster, monkeypatch):
    monkeypatch.setattr(partitioning, "_SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(ordered, "_UNSAMPLED_BYTES", 0)


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_payment_files,
        ingest.csv_schema_inference,
        encoding.category_vocabulary,
        encoding.combined_feature_vectors,
        profiling.single_feature_auc,
        screening.roc_auc,
        screening.roc_curve_points,
        screening.auc_by_payment_format,
        screening.approx_roc_auc,
        screening.screener_pair_comparison,
        investigation.account_alert_summary,
    ],
)
def test_plan_has_no_broadcast_single_partition_cartesian_join_or_python_udf(
    spark, small_tables, as_if_large, job
):
    plan = get_query_plan(job(spark, small_tables))
    assert re.findall("Broadcast|SinglePartition|Cartesian|EvalPython", plan) == []


@pytest.mark.parametrize(
    "job",
    [
        ingest.wrapped_csv_load,
        ingest.rejected_line_report,
        encoding.minmax_scaled_vectors,
        scoring.decision_tree_scores,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, small_tables, as_if_large, job):
    assert "Exchange" not in get_query_plan(job(spark, small_tables))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    plan = get_query_plan(screening.roc_auc(spark, small_tables))
    assert "ReadSchema: struct<screener:string,score:double,true_label:int>" in plan
    assert "In(true_label, [0,1])" in plan and "LessThan(score,Infinity)" in plan


def test_line_is_split_once_when_filtering_on_multiple_fields(spark, small_tables):
    df = ingest.load_payment_files(spark, small_tables)
    assert (
        get_query_plan(df.filter("from_bank < to_bank AND amount_paid > 0")).count(
            "split("
        )
        == 1
    )


def test_sampled_range_boundaries_split_large_input_evenly(spark, as_if_large):
    boundaries = ordered.compute_range_boundaries(
        spark.range(1_000_000), "id", ranges=4
    )
    assert boundaries == pytest.approx([250_000, 500_000, 750_000], abs=100_000)


def test_only_small_inputs_are_repartitioned(spark, medium_tables, monkeypatch):
    payments = read_table(spark, medium_tables, "payments")
    monkeypatch.setattr(partitioning, "_TINY_INPUT_BYTES", 0)
    assert "Exchange" in get_query_plan(partitioning.spread(payments))
    monkeypatch.setattr(partitioning, "_SMALL_INPUT_BYTES", 1000)
    assert partitioning.spread(payments) is payments


def test_training_does_not_leak_cached_rdds(spark, small_tables):
    def get_cached_rdd_ids() -> set:
        return set(spark.sparkContext._jsc.getPersistentRDDs().keys())

    cached_before = get_cached_rdd_ids()
    scoring.forest_scores(spark, small_tables).count()
    assert get_cached_rdd_ids() <= cached_before
