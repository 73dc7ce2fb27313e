"""Test merging a batch's label updates into the training labels for challenger models."""

import re
from unittest.mock import DEFAULT, Mock

from tests import made_up
from txnrisk.sources.tables import read_table
from txnrisk.streaming.labels import ArrivalStore
from txnrisk.streaming.refresh import ModelRefresh


def test_relabelling_uses_one_join_and_prefers_history_over_feed(
    spark, tmp_path, like_a_cluster
):
    tables = made_up.write_tables(
        tmp_path / "tables",
        payments=[
            made_up.make_payment(i, to_bank=1, is_laundering=0) for i in range(200)
        ],
        payment_feed=[made_up.make_payment(i, to_bank=2) for i in range(150, 400)],
        label_updates=[
            made_up.make_label_update(i, i, 1) for i in [*range(100, 300), 900]
        ],
    )
    history, feed, updates = (
        read_table(spark, tables, name)
        for name in ("payments", "payment_feed", "label_updates")
    )
    refresh = ModelRefresh(spark, str(tmp_path / "output"), history)
    refresh.labels.write(history, batch_no=0)
    payments, label_updates = refresh.arrivals.store(
        ArrivalStore.interleave(feed, updates), 0
    )

    plans = []

    def capture_plan(rows, batch_no):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return DEFAULT

    refresh.labels.write = Mock(wraps=refresh.labels.write, side_effect=capture_plan)
    refresh._relabel(payments.select("txn_id").union(label_updates.select("txn_id")), 0)

    assert [len(re.findall(r"\bJoin ", plan)) for plan in plans] == [1]
    labels = (
        refresh.labels.read().select("txn_id", "to_bank", "is_laundering").collect()
    )
    assert sorted(labels) == [
        (i, 1 if i < 200 else 2, int(i >= 100)) for i in range(300)
    ]
