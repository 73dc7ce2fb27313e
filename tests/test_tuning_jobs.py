"""Tests for the tuning jobs using their full hyperparameter grids."""

import itertools
import math

import pytest

from tests import made_up
from tests.compare import best_single_feature_auc, run_jobs, sides
from txnrisk.plans import tuning

ENSEMBLE_GRID = [(3, 5), (10, 15)]
LOGISTIC_GRID = [(0.01, 0.1, 0.5, 1, 2), (0, 0.25, 0.5, 0.75, 1), (1, 5, 10, 20, 50)]
TREE_GRID = [(2, 5, 10, 20, 30), (10, 20, 40, 80, 100)]

SEARCHES_BY_AUC = {
    tuning.boosted_trees_kfold_tuning: ENSEMBLE_GRID,
    tuning.boosted_trees_holdout_tuning: ENSEMBLE_GRID,
    tuning.forest_holdout_tuning: ENSEMBLE_GRID,
    tuning.forest_kfold_tuning: [(2, 3), (5, 10)],
    tuning.factorization_holdout_tuning: [(5, 10)],
    tuning.factorization_kfold_tuning: [(5, 10)],
}
SEARCHES_BY_RMSE = {
    tuning.decision_tree_kfold_tuning: TREE_GRID,
    tuning.decision_tree_holdout_tuning: TREE_GRID,
    tuning.logistic_holdout_tuning: LOGISTIC_GRID,
    tuning.logistic_kfold_tuning: LOGISTIC_GRID,
}
VALIDATIONS = [tuning.svm_holdout_validation, tuning.svm_kfold_validation]


@pytest.fixture(scope="module")
def reports(spark, medium_tables):
    return run_jobs(
        spark, [*VALIDATIONS, *SEARCHES_BY_AUC, *SEARCHES_BY_RMSE], medium_tables
    )


def validate_and_get_best_row(report, grid, tables, loss_fn):
    """Assert the invariants shared by all tuning reports and return the best candidate's row."""
    rows = sorted(report.result().collect())
    assert [row[: len(grid)] for row in rows] == list(itertools.product(*grid))
    assert {(row.train_rows, row.test_rows) for row in rows} == {
        tuple(map(len, sides(tables)))
    }
    (best_row,) = [row for row in rows if row.chosen]
    assert best_row == min(rows, key=loss_fn)
    assert all(row.test_auc is None for row in rows if not row.chosen)
    return best_row


@pytest.mark.parametrize(("job", "grid"), SEARCHES_BY_AUC.items())
def test_auc_tuning_beats_single_feature_baseline(reports, medium_tables, job, grid):
    best_row = validate_and_get_best_row(
        reports[job], grid, medium_tables, lambda r: -r.validation_auc
    )
    assert best_row.test_auc > best_single_feature_auc(sides(medium_tables)[1])


@pytest.mark.parametrize(("job", "grid"), SEARCHES_BY_RMSE.items())
def test_rmse_tuning_beats_all_negative_baseline(reports, medium_tables, job, grid):
    best_row = validate_and_get_best_row(
        reports[job], grid, medium_tables, lambda r: r.validation_rmse
    )
    assert best_row.test_rmse < math.sqrt(sides(medium_tables)[1].label.mean())
    assert best_row.test_auc > 0.5


@pytest.mark.parametrize("job", VALIDATIONS)
def test_svm_validation_auc_is_close_to_test_auc(reports, medium_tables, job):
    (row,) = reports[job].result().collect()
    assert row.test_margin_auc > best_single_feature_auc(sides(medium_tables)[1])
    assert row.validation_auc == pytest.approx(row.test_auc, abs=0.1)


def test_tuned_logistic_confusion_matrix_covers_all_test_rows(spark, small_tables):
    metrics = dict(tuning.tuned_logistic_confusion(spark, small_tables).collect())
    labels = sides(small_tables)[1].label
    assert metrics["TP"] + metrics["FN"] == labels.sum()
    assert metrics["FP"] + metrics["TN"] == (1 - labels).sum()
    assert metrics["Precision"] == metrics["TP"] / (metrics["TP"] + metrics["FP"])
    assert metrics["Recall"] == metrics["TP"] / labels.sum()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (tuning.forest_holdout_tuning, (3, 10, None, True, None)),
        (tuning.logistic_kfold_tuning, (0.01, 0.0, 1, 0.0, True, 0.0, None)),
    ],
)
def test_selects_smallest_params_without_positive_labels(
    spark, tmp_path, job, expected
):
    payments = [made_up.make_payment(i, from_bank=i) for i in range(60)]
    first_candidate = min(
        job(spark, made_up.write_tables(tmp_path, payments=payments)).collect()
    )
    assert first_candidate[:-2] == expected
