"""Tests for comparisons across model families, feature sets and weeks, and the end-to-end study."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.compare import to_pandas_by_txn_id, pairwise_auc, sides
from txnrisk.models.families import DECISION_TREE, LOGISTIC
from txnrisk.models.metrics import SCORE_AUC
from txnrisk.models.stacking import Stack
from txnrisk.plans import scoring, study
from txnrisk.plans.ingest import PAYMENTS_VIEW
from txnrisk.plans.inputs import split_examples
from txnrisk.storage.batches import read_latest


def test_study_reads_multiple_files_and_reports_all_aucs(spark, tmp_path):
    records = [
        made_up.make_csv_line(**row) for row in made_up.generate_learnable_payments(900)
    ]
    # Synthetic bad data: an amount that overflows, and invalid lines that the study must drop.
    records.append(made_up.make_csv_line(amount_paid="1e999"))
    invalid_lines = [
        *(made_up.make_csv_line(is_laundering=label) for label in ("0}", "01", "00")),
        "cut,of",
    ]
    files = {"a.csv": records[:500] + invalid_lines, "b.csv": records[500:]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join([made_up.HEADER, *lines]), newline="")

    result = study.run_study(spark, [str(tmp_path / name) for name in files])

    aucs = dict(result.test_aucs.collect())
    families = ("rf", "gbt", "fm", "svm", "lr", "dt")
    tuned_runs = {
        f"auc_{method}_{family}" for method in ("tvs", "cv") for family in families
    }
    assert set(aucs) == tuned_runs | {"auc_tvs1_rf", "auc_lr"}
    assert {name: aucs[name] for name in tuned_runs if not aucs[name] > 0.75} == {}
    assert result.train_rows + result.test_rows == len(records)
    assert result.train_rows == pytest.approx(0.7 * len(records), rel=0.1)
    assert result.importances.first().feature == "from_bank"
    confusion = dict(result.logistic_confusion.collect())
    assert (
        confusion["TP"] + confusion["FP"] + confusion["TN"] + confusion["FN"]
        == result.test_rows
    )
    sender_codes_df = result.encoder.index.vocabularies["from_account"].codes
    assert sender_codes_df.collect() == [("161", 0, result.train_rows)]
    assert spark.table(PAYMENTS_VIEW).count() == len(records) + 3
    validations = {row.metric: row for row in result.validations.collect()}
    assert set(validations) == tuned_runs
    assert min(validations[name].value for name in ("auc_tvs_svm", "auc_cv_svm")) > 0.75


def test_study_tree_ensembles_exceed_min_auc_on_sample_exports(spark, medium_tables):
    aucs = dict(study.laundering_model_study(spark, medium_tables).collect())
    assert spark.table(PAYMENTS_VIEW).where("is_laundering = 1").count() >= 200
    assert min(auc for name, auc in aucs.items() if name.endswith(("rf", "gbt"))) > 0.7


def test_auxiliary_reports_use_the_same_split_and_are_saved(
    spark, large_tables, tmp_path
):
    rows = study.study_report_tables(spark, large_tables, str(tmp_path)).collect()
    split_sizes, importances, confusion = (
        dict(read_latest(spark, f"{tmp_path}/{name}").collect())
        for name in ("split", "importance", "confusion")
    )
    assert (
        len(rows) == 12
        and dict(row[1:] for row in rows) == split_sizes | importances | confusion
    )
    assert split_sizes["train_rows"] / sum(split_sizes.values()) == pytest.approx(
        0.7, abs=0.05
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["from_bank"] + importances["to_bank"] > 0.5
    assert (
        sum(confusion[cell] for cell in ("TP", "FP", "TN", "FN"))
        == split_sizes["test_rows"]
    )
    assert confusion["TP"] > confusion["FP"]


def test_stacked_ensemble_auc_is_comparable_to_best_base_model(spark, medium_tables):
    scored_pdf = to_pandas_by_txn_id(
        scoring.stacked_ensemble_scores(spark, medium_tables)
    )
    base_scores = np.stack(scored_pdf.base_scores)
    assert (
        scored_pdf.index.equals(sides(medium_tables)[1].index)
        and np.isfinite(base_scores).all()
    )
    assert list(base_scores[:, 0]) == list(
        to_pandas_by_txn_id(scoring.forest_scores(spark, medium_tables)).score
    )
    best_base_auc = max(
        pairwise_auc(scores, scored_pdf.true_label) for scores in base_scores.T
    )
    assert pairwise_auc(scored_pdf.score, scored_pdf.true_label) > max(
        0.8, best_base_auc - 0.03
    )


def test_meta_learner_is_robust_to_overfit_base_model(spark, tmp_path):
    tables = made_up.write_tables(
        tmp_path, payments=made_up.generate_learnable_payments(1500)
    )
    overfit_tree = replace(DECISION_TREE, defaults={"max_depth": 30, "max_bins": 100})
    with split_examples(spark, tables) as (train, _):
        ensemble = Stack.fit(train, [overfit_tree, LOGISTIC], penalty=1e-4)
        assert SCORE_AUC.of(ensemble.bases[0].score(train.rows)) > 0.999
        assert (
            ensemble.score(train.rows).where("label = 1 AND score < 0.5").count() > 10
        )
