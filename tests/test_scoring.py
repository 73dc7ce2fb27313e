"""Test scoring jobs against brute-force references and for accuracy on held-out payments."""

import itertools
import logging
from decimal import Decimal

import numpy as np
import pytest

from tests import made_up
from tests.compare import (
    best_single_feature_auc,
    to_pandas_by_txn_id,
    logistic_probabilities,
    pairwise_auc,
    run_jobs,
    run_sql,
    sides,
)
from txnrisk.plans import explanation, scoring
from txnrisk.plans.inputs_sql import FEED, LATEST_VERDICTS
from txnrisk.schema import FEATURES
from txnrisk.storage.batches import read_latest
from txnrisk.streaming.live_scoring import stream_score_feed


@pytest.fixture(scope="module")
def held_out(medium_tables):
    return sides(medium_tables)[1]


@pytest.fixture(scope="module")
def scores_of(spark, medium_tables):
    jobs = [
        scoring.boosted_trees_scores,
        scoring.svm_scores,
        scoring.factorization_scores,
        scoring.decision_tree_scores,
        scoring.forest_scores,
        scoring.batch_score_feed,
    ]
    futures = run_jobs(spark, jobs, medium_tables)
    return lambda job: to_pandas_by_txn_id(futures[job].result())


def assert_beats_single_feature_auc(scored, held_out, score_col="score"):
    assert scored.index.equals(held_out.index)
    assert scored.true_label.equals(held_out.label)
    assert np.isfinite(scored[score_col]).all()
    assert pairwise_auc(scored[score_col], scored.true_label) > best_single_feature_auc(
        held_out
    )


def assert_linear_in(terms: np.ndarray, scores):
    design_matrix = np.column_stack([np.ones(len(terms)), terms / terms.std(axis=0)])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, scores, rcond=None)[0]
    np.testing.assert_allclose(fitted, scores, atol=1e-8)


def test_forest_beats_baseline_and_logs_auc(
    spark, medium_tables, scores_of, held_out, caplog
):
    with caplog.at_level(logging.INFO, "txnrisk"):
        scored = to_pandas_by_txn_id(scoring.forest_scores(spark, medium_tables))
    assert_beats_single_feature_auc(scored, held_out)
    assert scored.score.between(0, 1).all()
    (logged_auc,) = [record.args[0] for record in caplog.records if "AUC" in record.msg]
    assert logged_auc == pytest.approx(pairwise_auc(scored.score, scored.true_label))
    assert scores_of(scoring.forest_scores).equals(scored)


def test_boosted_trees_beat_baseline(scores_of, held_out):
    assert_beats_single_feature_auc(scores_of(scoring.boosted_trees_scores), held_out)


def test_factorization_scores_are_linear_in_features_and_interactions(
    scores_of, held_out
):
    scored = scores_of(scoring.factorization_scores)
    assert_beats_single_feature_auc(scored, held_out)
    interactions = [
        held_out[a] * held_out[b] for a, b in itertools.combinations(FEATURES, 2)
    ]
    assert_linear_in(
        np.column_stack([held_out[list(FEATURES)], *interactions]), scored.score
    )


def test_svm_margins_are_linear_and_thresholded_at_zero(scores_of, held_out):
    scored = scores_of(scoring.svm_scores)
    assert_beats_single_feature_auc(scored, held_out, "margin")
    assert_linear_in(held_out[list(FEATURES)].to_numpy(), scored.margin)
    assert (scored.prediction == (scored.margin > 0)).all()


def test_decision_tree_beats_all_negative_baseline(scores_of, held_out):
    scored = scores_of(scoring.decision_tree_scores)
    assert scored.index.equals(held_out.index)
    assert scored.score.between(0, 1).all() and scored.score.nunique() <= 32
    assert (scored.prediction == (scored.score > 0.5)).all()
    assert (scored.prediction != scored.true_label).sum() < held_out.label.sum()


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize(
    ("job", "balanced"),
    [(scoring.logistic_scores, False), (scoring.balanced_logistic_scores, True)],
)
def test_logistic_scores_match_exact_solution(spark, request, tables, job, balanced):
    tables = request.getfixturevalue(tables)
    train, test = sides(tables)
    scored = to_pandas_by_txn_id(job(spark, tables))
    assert scored.index.equals(test.index)
    np.testing.assert_allclose(
        scored.score, logistic_probabilities(train, test, 0.3, balanced)
    )
    assert (scored.prediction == (scored.score > 0.5)).all()


def test_top_suspicious_payments_breaks_ties_by_id(spark, tmp_path):
    tied_payments = [
        made_up.make_payment(txn_id, from_bank=5000) for txn_id in range(900, 930)
    ]
    tables = made_up.write_tables(
        tmp_path, payments=made_up.generate_learnable_payments(600) + tied_payments
    )
    train, test = sides(tables)
    expected = test.assign(score=logistic_probabilities(train, test, 0.3).round(12))
    expected = expected.sort_values(["score", "txn_id"], ascending=[False, True]).head(
        20
    )
    top_rows = scoring.top_suspicious_payments(spark, tables).collect()
    assert [(row.risk_rank, row.txn_id) for row in top_rows] == list(
        enumerate(expected.index, 1)
    )


def test_models_are_independent_of_held_out_rows_and_file_layout(spark, tmp_path):
    payments = made_up.generate_learnable_payments(400)
    tables = made_up.write_tables(tmp_path / "before", payments=payments)
    changed_id = sides(tables)[1].index[0]
    payments[changed_id] = made_up.make_payment(
        changed_id, amount_paid=Decimal(10**12), is_laundering=1
    )
    changed_tables = made_up.write_tables(tmp_path / "after", payments=payments[::-2])
    made_up.append_to_table(changed_tables, "payments", payments[::2])

    jobs = [
        scoring.forest_scores,
        scoring.decision_tree_scores,
        scoring.factorization_scores,
        scoring.svm_scores,
    ]
    before, after = (
        run_jobs(spark, jobs, data_dir) for data_dir in (tables, changed_tables)
    )
    for job in jobs:
        expected, actual = (
            to_pandas_by_txn_id(run[job].result()).drop(changed_id)
            for run in (before, after)
        )
        assert expected.equals(actual), job.__name__


@pytest.mark.parametrize(
    "job",
    [
        scoring.logistic_scores,
        scoring.balanced_logistic_scores,
        scoring.top_suspicious_payments,
        explanation.elastic_net_path,
        stream_score_feed,
    ],
)
def test_logistic_jobs_reject_single_class_training_data(spark, tmp_path, job):
    tables = made_up.write_tables(
        tmp_path, payments=[made_up.make_payment(i) for i in range(30)]
    )
    with pytest.raises(ValueError, match="both classes"):
        job(spark, tables)


def test_no_alerts_when_training_data_has_no_positives(spark, tmp_path):
    tables = made_up.write_tables(
        tmp_path, payments=[made_up.make_payment(i) for i in range(30)]
    )
    tree_jobs = [
        scoring.forest_scores,
        scoring.decision_tree_scores,
        scoring.boosted_trees_scores,
    ]
    futures = run_jobs(
        spark, [*tree_jobs, scoring.svm_scores, scoring.factorization_scores], tables
    )
    scored = {
        job: to_pandas_by_txn_id(future.result()) for job, future in futures.items()
    }
    assert all(set(scored[job].score) == {0.0} for job in tree_jobs)
    assert set(scored[scoring.svm_scores].prediction) == {0.0}
    assert scored[scoring.factorization_scores].score.abs().max() < 0.01


def test_empty_training_data_raises_descriptive_error(spark, empty_tables):
    with pytest.raises(ValueError, match="no training rows"):
        scoring.forest_scores(spark, empty_tables)


def test_batch_scores_beat_baseline_on_delayed_labels(scores_of, medium_tables):
    scored = scores_of(scoring.batch_score_feed)
    sql = f"SELECT *, is_laundering AS label FROM {FEED} JOIN {LATEST_VERDICTS} USING (txn_id)"
    labelled = run_sql(medium_tables, sql).to_pandas().dropna(subset=list(FEATURES))
    auc = pairwise_auc(scored.score[labelled.txn_id], labelled.label)
    assert auc > best_single_feature_auc(labelled)


def test_batch_scoring_keeps_unscorable_payments_and_overwrites_output(
    spark, odd_tables, tmp_path
):
    for _ in range(2):
        scoring.batch_score_feed(spark, odd_tables, str(tmp_path))
    scored = to_pandas_by_txn_id(read_latest(spark, f"{tmp_path}/scores"))
    feed = (
        run_sql(odd_tables, f"FROM {FEED} ORDER BY txn_id")
        .to_pandas()
        .set_index("txn_id")
    )
    assert scored.scorable.equals(feed[list(FEATURES)].notna().all(axis=1))
    assert scored.score.notna().equals(scored.scorable)
    assert scored.prediction.notna().equals(scored.scorable)
