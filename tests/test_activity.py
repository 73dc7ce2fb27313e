"""Tests for shuffle volume and hot-key handling in trailing account activity features."""

import random
from decimal import Decimal

import pytest

from tests import made_up
from tests.compare import assert_matches_sql
from tests.effort import effort_of
from txnrisk.operators.activity import account_activity
from txnrisk.plans.activity_sql import ACCOUNT_ACTIVITY_FEATURES
from txnrisk.sources.tables import read_table

NUM_PAYMENTS = 1500


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write synthetic payments about a week apart, with one hot account and some malformed fields."""
    choice = random.Random(0).choice
    accounts = [*(f"{i:X}" for i in range(40)), *["F" * 16] * 15, "?", None]
    timestamps = [
        f"2025/02/{day:02} 00:0{minute}"
        for day in (1, 5, 8, 15, 27, 30)
        for minute in range(3)
    ]
    payments = [
        made_up.make_payment(
            txn_id,
            ts_text=choice(timestamps),
            from_account=choice(accounts),
            to_account=choice(accounts),
            amount_paid=choice(
                [None, Decimal("-0.07"), Decimal(txn_id), Decimal("9" * 16)]
            ),
            payment_currency=choice([None, "Mark", "Crown"]),
        )
        for txn_id in range(NUM_PAYMENTS)
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("activity"), payments=payments)


def test_shuffles_each_payment_at_most_once_per_account(spark, tables):
    with effort_of(spark) as metrics:
        activity_df = account_activity(read_table(spark, tables, "payments"))
        assert_matches_sql(activity_df, tables, ACCOUNT_ACTIVITY_FEATURES)
    assert metrics.shuffled_rows <= 2 * NUM_PAYMENTS


@pytest.mark.parametrize("hot_rows", [1, 200], ids=["all accounts", "one account"])
def test_hot_account_activity_matches_reference_sql(
    spark, tables, like_a_cluster, hot_rows
):
    activity_df = account_activity(
        read_table(spark, tables, "payments"), hot_account_rows=hot_rows
    )
    assert_matches_sql(activity_df, tables, ACCOUNT_ACTIVITY_FEATURES)
