"""Tests for the streaming jobs across multiple micro-batches, failures and restarts."""

import os
import random

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.compare import (
    assert_matches_sql,
    to_pandas_by_txn_id,
    logistic_probabilities,
    run_jobs,
    run_sql,
    sides,
)
from txnrisk.plans.inputs_sql import FEED
from txnrisk.sources import tables as table_sources
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.storage.batches import AppendTable
from txnrisk.streaming import results_sql
from txnrisk.streaming.file_ingest import FileIngest, stream_file_ingest
from txnrisk.streaming.labels import stream_label_join
from txnrisk.streaming.live_scoring import stream_score_feed
from txnrisk.streaming.micro_batches import build_key_filter
from txnrisk.streaming.monitoring import stream_confusion_counts, stream_input_monitor
from txnrisk.streaming.refresh import ModelRefresh, stream_model_refresh


def run_in_three_batches(spark, base_dir, job, injected_failure):
    """Run the job on shuffled edge-case rows in three batches, failing the second run."""
    rows_by_table = made_up.edge_case_rows()
    tables = made_up.write_tables(
        base_dir / "tables", payments=rows_by_table.pop("payments")
    )
    for rows in rows_by_table.values():
        random.Random(11).shuffle(rows)

    def append_and_run(batch_index: int):
        for name, rows in rows_by_table.items():
            made_up.append_to_table(tables, name, rows[batch_index::3])
        return job(spark, tables, str(base_dir / "output"))

    append_and_run(0)
    with injected_failure:
        append_and_run(1)
    return tables, append_and_run(2)


@pytest.mark.parametrize(
    ("job", "sql", "table", "committed"),
    [
        (stream_file_ingest, results_sql.DAILY_CURRENCY_TOTALS, "records", True),
        (stream_confusion_counts, results_sql.DAILY_CONFUSION_COUNTS, "daily", False),
        (stream_confusion_counts, results_sql.DAILY_CONFUSION_COUNTS, "daily", True),
        (stream_input_monitor, results_sql.HOURLY_INPUT_PROBLEMS, "hourly", False),
        (stream_input_monitor, results_sql.HOURLY_INPUT_PROBLEMS, "hourly", True),
        (stream_label_join, results_sql.LABELLED_FEED, "labelled", False),
    ],
    ids=lambda value: "sql" if "SELECT" in str(value) else None,
)
def test_output_is_exactly_once_on_restart(
    spark, tmp_path, stop_at, job, sql, table, committed
):
    tables, result = run_in_three_batches(
        spark, tmp_path, job, stop_at(table, committed)
    )
    assert_matches_sql(result, tables, sql)


def test_streaming_scores_match_deduplicated_batch_scores(spark, tmp_path, stop_at):
    injected_failure = stop_at("scores", committed=True)
    tables, result = run_in_three_batches(
        spark, tmp_path, stream_score_feed, injected_failure
    )
    feed = (
        run_sql(tables, f"FROM {FEED} ORDER BY txn_id").to_pandas().set_index("txn_id")
    )
    scored = to_pandas_by_txn_id(result)
    assert scored.received_at.equals(feed.received_at)
    expected = logistic_probabilities(pd.concat(sides(tables)), feed, 0.01)
    np.testing.assert_allclose(scored.score, expected, atol=1e-9)
    assert scored.prediction.isna().equals(scored.score.isna())


def test_micro_batches_with_late_data_match_batch_result_with_bounded_scans(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    tables = made_up.write_tables(
        tmp_path, payments=made_up.generate_learnable_payments(200)
    )
    for end_id in range(5, 205, 5):
        ids = [*range(end_id - 5, end_id), *rng.sample(range(end_id), 3)]
        made_up.append_to_table(
            tables, "payment_feed", [made_up.make_payment(i, from_bank=i) for i in ids]
        )
        label_updates = [
            made_up.make_label_update(i, i * 37 % 150, i % 2, day=i % 7) for i in ids
        ]
        made_up.append_to_table(tables, "label_updates", label_updates)

    dirs_per_scan, scan = [], AppendTable._scan
    monkeypatch.setattr(
        AppendTable,
        "_scan",
        lambda *args: dirs_per_scan.append(len(args[1])) or scan(*args),
    )
    monkeypatch.setattr(table_sources, "BATCH_BYTES", 1)
    jobs = [stream_label_join, stream_input_monitor, stream_score_feed]
    labelled, hourly, scores = (
        run.result() for run in run_jobs(spark, jobs, tables).values()
    )

    assert_matches_sql(labelled, tables, results_sql.LABELLED_FEED)
    assert_matches_sql(hourly, tables, results_sql.HOURLY_INPUT_PROBLEMS)
    assert list(to_pandas_by_txn_id(scores).index) == list(range(200))
    assert len(dirs_per_scan) > 3 * 40 and max(dirs_per_scan) <= 16


def test_key_filter_uses_separate_range_for_late_key(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", ranged_by="id")
    batch = spark.range(999_990, 1_000_000).union(spark.range(3, 4))
    filtered = build_key_filter(batch, "id")(table.write(spark.range(1_000_000)))
    assert len(filtered.collect()) == 11
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert "<= 3)" in plan and ">= 999990)" in plan


def test_running_query_ingests_new_files_regardless_of_mtime(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    ingest = FileIngest(spark, str(tmp_path / "output"))
    query = ingest.start(str(inbox), every="100 milliseconds")
    try:
        for name, mtime in (("new.csv", 1_700_000_000), ("old.csv", 1_600_000_000)):
            file = tmp_path / name
            # The last line is deliberately malformed.
            file.write_text(f"{made_up.HEADER}\n{made_up.make_csv_line()}\ncut,of")
            os.utime(file, (mtime, mtime))
            os.link(file, inbox / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row.payment_count for row in ingest.daily_totals.read().collect()] == [2]
    assert {row.file_name for row in ingest.quarantine.read().collect()} == {
        "new.csv",
        "old.csv",
    }


def test_refresh_promotes_challenger_only_if_auc_improves(spark, tmp_path, stop_at):
    history = made_up.generate_learnable_payments(600)
    tables = made_up.write_tables(tmp_path / "tables", payments=history)
    payments = read_table(spark, tables, "payments")
    refresh = ModelRefresh(spark, str(tmp_path / "output"), payments, min_verdicts=2)

    def run_refresh() -> None:
        streams = [
            stream_table(spark, tables, name)
            for name in ("payment_feed", "label_updates")
        ]
        refresh.start(*streams).awaitTermination()

    def append_batch(txn_id: int, label_updates: list[dict]) -> None:
        made_up.append_to_table(
            tables, "payment_feed", [made_up.make_payment(txn_id, to_bank=990)] * 2
        )
        made_up.append_to_table(tables, "label_updates", label_updates)

    # Simulate concept drift: the updated labels depend on the receiving bank, not the sending bank.
    append_batch(
        1000,
        [
            made_up.make_label_update(i, i, int(p["to_bank"] > 800))
            for i, p in enumerate(history)
        ],
    )
    with stop_at("log"):
        run_refresh()
    assert refresh.live_version() == 0
    run_refresh()
    # Updates for an unknown payment change no labels, so the next challenger does not improve.
    for txn_id in (1001, 1002):
        append_batch(txn_id, [made_up.make_label_update(txn_id, 5000, 1)])
        run_refresh()

    first, second, third = sorted(refresh.log.read().collect())
    assert first.promoted and first.champion_auc < 0.7 and first.challenger_auc > 0.95
    assert (
        second.challenger_version,
        second.waiting_verdicts,
        second.live_version,
    ) == (None, 1, 1)
    assert (third.challenger_version, third.promoted, third.live_version) == (
        3,
        False,
        1,
    )
    scores = to_pandas_by_txn_id(refresh.scores.read())
    assert list(scores.model_version) == [0, 1, 1] and list(scores.prediction) == [
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("table", ["label_updates", "verdict_feed"])
def test_refresh_replay_processes_each_payment_and_label_update_once(
    spark, odd_tables, table
):
    replayed = stream_model_refresh(
        spark, odd_tables, periods=2, min_verdicts=1, verdicts=table
    )
    log = sorted(replayed.collect())
    rows = made_up.edge_case_rows()
    txn_ids = {row["txn_id"] for row in rows["payment_feed"]}
    update_ids = {
        row["update_id"]
        for row in rows["label_updates"]
        if row["is_laundering"] in (0, 1)
    }
    assert sum(row.scored_payments for row in log) == len(txn_ids)
    assert sum(row.new_verdicts for row in log) == len(update_ids)
    assert [row.champion_version for row in log] == [0, log[0].live_version]
    assert all(row.promoted == (row.challenger_auc > row.champion_auc) for row in log)


def test_refresh_log_is_stable_across_reruns_restarts_and_file_layouts(
    spark, odd_tables, tmp_path, stop_at
):
    def run_refresh(tables: str, output: str) -> list:
        result = stream_model_refresh(
            spark, tables, str(tmp_path / output), 2, min_verdicts=20
        )
        return [pytest.approx(tuple(row)) for row in sorted(result.collect())]

    multi_file_tables = str(tmp_path / "tables")
    for name, rows in made_up.edge_case_rows().items():
        for part in range(3):
            made_up.append_to_table(multi_file_tables, name, rows[::-1][part::3])
    for failure_point in ("periods", "labels/batches/_committed/000000000002"):
        with stop_at(failure_point):
            run_refresh(multi_file_tables, "stopped")

    expected = [row.expected for row in run_refresh(odd_tables, "plain")]
    inbox_paths = sorted((tmp_path / "plain" / "inbox").rglob("*"))
    assert len(expected) == 2
    assert expected == run_refresh(
        multi_file_tables, "stopped"
    ) and expected == run_refresh(odd_tables, "plain")
    assert sorted((tmp_path / "plain" / "inbox").rglob("*")) == inbox_paths
