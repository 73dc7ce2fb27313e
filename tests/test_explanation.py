"""Tests for model explainability jobs against values recomputed from the input rows."""

from decimal import Decimal

import numpy as np
import pytest

from tests import made_up
from tests.compare import (
    to_pandas_by_txn_id,
    pairwise_auc,
    run_jobs,
    sides,
    within_bounds,
)
from txnrisk.plans import explanation, scoring
from txnrisk.schema import BANKS, FEATURES, INPUT_COLUMNS


def test_predictive_feature_has_highest_importance(spark, tmp_path):
    payments = [
        row | {"to_bank": 7, "is_laundering": int(row["amount_paid"] > 8000)}
        for row in made_up.generate_learnable_payments(600)
    ]
    payments = [
        row | {"amount_received": Decimal(row["txn_id"] % 9)} for row in payments
    ]
    tables = made_up.write_tables(tmp_path, payments=payments)
    rows = explanation.forest_feature_importance(spark, tables).collect()
    assert [row.importance_rank for row in rows] == [1, 2, 3, 4]
    assert rows[0].feature == "amount_paid"
    assert rows[-1][:2] == ("to_bank", 0.0)
    assert sum(row.importance for row in rows) == pytest.approx(1)


def test_bank_features_are_most_important_in_sample_payments(spark, medium_tables):
    importances = explanation.forest_feature_importance(spark, medium_tables).collect()
    assert sum(row.importance for row in importances if row.feature in BANKS) > 0.5
    assert (
        explanation.all_column_importance(spark, medium_tables).first().feature in BANKS
    )


def test_importances_are_zero_and_alphabetical_if_no_tree_splits(spark, tmp_path):
    payments = [made_up.make_payment(i, ts_text=f"minute {i}") for i in range(12)]
    tables = made_up.write_tables(tmp_path, payments=payments)
    rows = explanation.all_column_importance(spark, tables).collect()
    assert rows == [
        (name, 0.0, rank) for rank, name in enumerate(sorted(INPUT_COLUMNS), 1)
    ]


def test_all_column_importance_ranks_predictive_string_column_first(spark, tmp_path):
    payments = [
        row | {"payment_format": "ABCDE"[i % 5], "is_laundering": int(i % 5 in (1, 3))}
        for i, row in enumerate(made_up.generate_learnable_payments(600))
    ]
    tables = made_up.write_tables(tmp_path, payments=payments)
    assert (
        explanation.all_column_importance(spark, tables).first().feature
        == "payment_format"
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_leaf_rules_reproduce_counts_and_forest_scores(spark, request, tables):
    tables = request.getfixturevalue(tables)
    test_pdf = sides(tables)[1]
    features = test_pdf[list(FEATURES)].to_numpy()
    leaf_counts = 0
    scores = 0
    for leaf in explanation.forest_leaf_profile(spark, tables).collect():
        in_leaf = within_bounds(features, leaf)
        assert (leaf.test_rows, leaf.positives) == (
            in_leaf.sum(),
            test_pdf.label[in_leaf].sum(),
        )
        assert (leaf.positive_rate is None) == (leaf.test_rows == 0)
        leaf_counts = leaf_counts + in_leaf
        scores = scores + in_leaf * leaf.leaf_value / 20
    assert (leaf_counts == 20).all()
    np.testing.assert_allclose(
        scores, to_pandas_by_txn_id(scoring.forest_scores(spark, tables)).score
    )


def test_contributions_and_baseline_sum_to_score_of_each_flagged_payment(
    spark, tmp_path
):
    tables = made_up.write_tables(
        tmp_path, payments=made_up.generate_learnable_payments(1000)
    )
    contributions_pdf = (
        explanation.payment_score_reasons(spark, tables).toArrow().to_pandas()
    )
    flagged_pdf = to_pandas_by_txn_id(scoring.forest_scores(spark, tables)).query(
        "score > 0.5"
    )
    per_payment = contributions_pdf.sort_values("reason_rank").groupby("txn_id")
    assert len(flagged_pdf) > 20 and list(per_payment.size().items()) == [
        (i, 4) for i in flagged_pdf.index
    ]
    np.testing.assert_allclose(
        per_payment.contribution.sum() + per_payment.baseline.first(), flagged_pdf.score
    )
    assert per_payment.contribution.is_monotonic_decreasing.all()
    assert set(per_payment.feature.first()) == {"from_bank"}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_elastic_net_path_satisfies_optimality_conditions(spark, request, tables):
    tables = request.getfixturevalue(tables)
    train_pdf = sides(tables)[0]
    x = train_pdf[list(FEATURES)]
    y = train_pdf.label.to_numpy()
    z = ((x - x.mean()) / x.std()).to_numpy()
    rows = explanation.elastic_net_path(spark, tables).collect()
    assert len({row[:2] for row in rows}) == 25
    for row in rows:
        w = np.array(row.weights)
        l1 = row.penalty * row.l1_share
        l2 = row.penalty * (1 - row.l1_share)
        margin = row.intercept + z @ w
        loss = np.mean(np.logaddexp(0, margin) - y * margin)
        assert row.objective == pytest.approx(
            loss + l1 * abs(w).sum() + l2 * w @ w / 2, abs=1e-9
        )
        residual = 1 / (1 + np.exp(-margin)) - y
        gradient = z.T @ residual / len(y) + l2 * w
        assert abs(residual.mean()) < 1e-8
        assert (abs(gradient + l1 * np.sign(w)) <= l1 * (w == 0) + 1e-8).all()
        assert row.nonzero_weights == np.count_nonzero(w)


def test_boosting_train_rmse_decreases_and_last_round_matches_full_model(
    spark, small_tables
):
    train_pdf, test_pdf = sides(small_tables)
    jobs = [explanation.boosting_round_curve, scoring.boosted_trees_scores]
    curve_run, scores_run = run_jobs(spark, jobs, small_tables).values()
    curve = sorted(curve_run.result().collect())
    assert [row.round_no for row in curve] == list(range(1, 21))
    assert np.all(
        np.diff([train_pdf.label.std(ddof=0), *[row.train_rmse for row in curve]]) < 0
    )
    scored_pdf = to_pandas_by_txn_id(scores_run.result())
    assert curve[-1].test_rmse == pytest.approx(
        np.sqrt(((scored_pdf.score - test_pdf.label) ** 2).mean())
    )
    assert curve[-1].test_auc == pytest.approx(
        pairwise_auc(scored_pdf.score, test_pdf.label)
    )
    assert curve[-1][-2:] == (len(train_pdf), len(test_pdf))
