"""Tests that compare job output on small synthetic inputs with hand-computed results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import made_up
from tests.made_up import NOON, make_payment
from txnrisk.plans import activity, ingest, investigation, profiling, screening


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a job on the given rows and collects its output as sorted tuples."""

    def run_job(job, **rows):
        return sorted(
            map(tuple, job(spark, made_up.write_tables(tmp_path, **rows)).collect())
        )

    return run_job


def make_scored_payment(
    txn_id, score=0.0, prediction=0, label=0, screener="a", hours=0
):
    return {
        "txn_id": txn_id,
        "screener": screener,
        "scored_at": NOON + timedelta(hours=hours),
        "score": score,
        "prediction": prediction,
        "true_label": label,
    }


# By descending score: a positive, a negative, a positive/negative tie, two positives, a negative.
LABELLED_SCORES = [
    (9, 1),
    (8, 0),
    (7, 1),
    (7, 0),
    (0.0, 1),
    (-0.0, 1),
    (-1, 0),
    (math.nan, 1),
]
RANKED = [
    make_scored_payment(0, score, label=label) for score, label in LABELLED_SCORES
]


def test_average_precision(result):
    rows = result(screening.average_precision, screening_scores=RANKED)
    assert rows == [pytest.approx(("a", 4, 4 / 7, (1 / 1 + 2 / 4 + 4 / 6 + 4 / 6) / 4))]


def test_threshold_for_recall(result):
    assert result(screening.threshold_for_recall, screening_scores=RANKED) == [
        ("a", 50, 7.0, 4, 2, 0.5, 0.5),
        *[("a", percent, 0.0, 6, 4, 1.0, 4 / 6) for percent in (80, 90, 95)],
    ]


def test_prediction_rmse_does_not_overflow(result):
    scores = [
        make_scored_payment(1, 3e200, prediction=1),
        *[make_scored_payment(2)] * 3,
    ]
    rows = result(screening.prediction_rmse, screening_scores=scores)
    assert rows == [pytest.approx(("a", 4, 1.5e200, 4, 0.5))]


def test_screener_pair_comparison(result):
    # All labels are 0, so predicting 1 is a false positive. Screener "a" later corrects payment 1.
    predictions_by_screener = {"a": [0, 1, 0, 0, 1, 1, 0], "b": [0, 1, 1, 1, 0, 1]}
    scores = [
        make_scored_payment(txn_id, prediction=prediction, screener=screener)
        for screener, predictions in predictions_by_screener.items()
        for txn_id, prediction in enumerate(predictions)
    ]
    scores.append(make_scored_payment(1, prediction=0, hours=1))
    rows = result(screening.screener_pair_comparison, screening_scores=scores)
    assert rows == [("a", "b", 1, 3, 1, 1, (3 - 1) ** 2 / 4)]


def test_daily_alert_queue(result):
    scores = [make_scored_payment(txn_id, 0.5) for txn_id in range(25)]
    scores += [
        make_scored_payment(24, 0.9),
        make_scored_payment(23, math.inf),
        make_scored_payment(3, 0.1, hours=12),
    ]
    rows = result(
        investigation.daily_alert_queue,
        screening_scores=scores,
        payments=[make_payment(24)],
    )
    monday = date(2025, 3, 3)
    null_payment_fields = (None,) * 4
    assert rows == [
        ("a", monday, 1, 24, 0.9, "A1", "B2", Decimal(5), "Crown"),
        *[
            ("a", monday, txn_id + 2, txn_id, 0.5, *null_payment_fields)
            for txn_id in range(19)
        ],
        ("a", date(2025, 3, 4), 1, 3, 0.1, *null_payment_fields),
    ]


def test_account_alert_summary(result):
    senders = ["A", "a", "00A", "0a", "B", "no hex"]
    payments = [
        make_payment(i, from_account=x, is_laundering=i % 2)
        for i, x in enumerate(senders)
    ]
    alerts = [make_scored_payment(txn_id, prediction=1) for txn_id in (0, 0, 1, 5, 99)]
    scores = [
        *alerts,
        make_scored_payment(1),
        make_scored_payment(2, prediction=None),
        make_scored_payment(4),
    ]
    rows = result(
        investigation.account_alert_summary, payments=payments, screening_scores=scores
    )
    assert rows == [("10", 4, 3, 2, 1, 2 / 3)]


def test_misjudged_payments(result):
    misclassified = [
        make_scored_payment(1, prediction=1),
        make_scored_payment(1, prediction=1),
        make_scored_payment(2, label=1),
    ]
    scores = [
        *misclassified,
        make_scored_payment(1),
        make_scored_payment(1, prediction=1, label=None),
    ]
    rows = result(
        investigation.misjudged_payments,
        screening_scores=scores,
        payments=[make_payment(1)],
    )
    assert rows == [
        ("a", 1, "FP", 2, 10, 20, Decimal(5), "Crown", "Draft"),
        ("a", 2, "FN", 1, None, None, None, None, None),
    ]


def test_unseen_category_rates(result):
    history = [
        make_payment(1),
        make_payment(2, payment_format="Cash", is_laundering=None),
    ]
    feed = [
        *[make_payment(3, from_account="00a1", payment_format="Cash")] * 2,
        make_payment(4, from_account="?", payment_format="Cash"),
        make_payment(5, to_account="C3", payment_format=""),
        make_payment(6, ts_text=None, payment_currency="crown"),
    ]
    assert result(
        profiling.unseen_category_rates, payments=history, payment_feed=feed
    ) == [
        ("from_account", 4, 1, 0, 0, 0.0),
        ("payment_currency", 4, 0, 1, 1, 0.25),
        ("payment_format", 4, 0, 3, 2, 0.75),
        ("receiving_currency", 4, 0, 0, 0, 0.0),
        ("to_account", 4, 0, 1, 1, 0.25),
        ("ts_text", 4, 1, 0, 0, 0.0),
    ]


def test_feature_drift_report(result):
    # Five values produce nine bin edges: 10, 10, 20, 20, 30, 30, 40, 40 and 50.
    history = [make_payment(i, from_bank=10 * i) for i in range(1, 6)]
    feed = [
        make_payment(i, from_bank=bank)
        for i, bank in [(7, 10), (7, 10), (8, 11), (9, 99)]
    ]
    rows = result(profiling.feature_drift_report, payments=history, payment_feed=feed)
    _, bins, edges, history_counts, feed_counts, psi_terms = zip(
        *[r for r in rows if r[0] == "from_bank"], strict=True
    )
    assert bins == tuple(range(10)) and edges == (
        10,
        10,
        20,
        20,
        30,
        30,
        40,
        40,
        50,
        None,
    )
    assert history_counts == (1, 0, 1, 0, 1, 0, 1, 0, 1, 0) and feed_counts == (
        1,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    )
    assert psi_terms[9] == pytest.approx((1.5 / 8 - 0.5 / 10) * math.log(3.75))


def test_csv_schema_inference(result):
    lines = [
        "",
        "n,N,x,y,z\r",
        "1,2147483648,1,7,",
        "-2,3,1e3,seven,",
        "too,few",
        "n,N,x,y,z",
    ]
    assert result(
        ingest.csv_schema_inference, csv_lines=made_up.make_file_lines("f", lines)
    ) == [
        ("f", 0, "n0", "int", 0),
        ("f", 1, "N1", "bigint", 0),
        ("f", 2, "x", "double", 0),
        ("f", 3, "y", "string", 0),
        ("f", 4, "z", "string", 2),
    ]


def test_account_activity_features(result):
    def make_payment_at(txn_id, day_and_time, **overrides):
        return make_payment(txn_id, ts_text=f"2025/02/{day_and_time}", **overrides)

    history = [
        make_payment_at(1, "03 00:00"),
        make_payment_at(2, "03 00:00", to_account="C3", amount_paid=Decimal(7)),
        make_payment_at(
            3, "03 00:01", from_account="0a1", to_account="?", payment_currency="Mark"
        ),
        make_payment_at(4, "10 00:00"),
        make_payment_at(5, "30 00:00"),
    ]
    feed = [
        make_payment_at(6, "10 00:01"),
        make_payment_at(6, "10 00:01"),
        make_payment_at(1, "09 00:00"),
    ]
    assert result(
        activity.account_activity_features, payments=history, payment_feed=feed
    ) == [
        (1, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0),
        (3, 2, 2, 0, None, None),
        (4, 3, 2, 12, 1, 1),
        (5, None, None, None, None, None),
        (6, 2, 1, 5, 1, 1),
    ]
