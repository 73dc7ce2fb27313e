"""Tests for field parsing and deterministic train/test splits. Malformed values are synthetic."""

import hashlib
import math
import re
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import made_up
from txnrisk.functions.fields import decode_account, is_finite, parse_minute
from txnrisk.functions.literals import double_array_sql
from txnrisk.operators.splits import (
    count_split_rows,
    split_train_test,
    with_content_hash_split,
    with_split,
)
from txnrisk.plans import preparation
from txnrisk.storage.batches import read_latest
from txnrisk.storage.intermediate import create_small_table


def apply(spark, column_fn, texts) -> list:
    df = create_small_table(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789abcdefABCDEFG -\nＡ", max_size=18), min_size=30))
@example(["F" * 16, "0" * 17, "8000000A0", "00a", "12G4", "A\n", ""])
def test_decode_account_matches_python_hex_parsing(spark, texts):
    expected = [
        str(int(t, 16)) if re.fullmatch("[0-9a-fA-F]{1,16}", t) else None for t in texts
    ]
    assert apply(spark, decode_account, texts) == expected


def test_parse_minute_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2024/02/29 23:59": datetime(2024, 2, 29, 23, 59),
        # Falls in a DST gap in the session time zone, but must still parse.
        "2025/03/09 02:30": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2025/02/29 00:00",
        "2025/01/01 24:00",
        "2025/13/01 00:00",
        "2025/1/01 00:00",
    ]
    invalid += ["2025-01-01 00:00", "2025/01/01 00:00\n", "0000/01/01 00:00", "", None]
    assert apply(spark, parse_minute, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_doubles_round_trip_through_sql_literals(spark):
    values = [0.1 + 0.2, -5e-324, 1e308, math.nan, math.inf, -math.inf]
    (parsed,) = spark.sql(f"SELECT {double_array_sql(values)}").first()
    assert list(map(repr, parsed)) == list(map(repr, values))


def test_is_finite_excludes_nan_and_infinities(spark):
    values = [(value,) for value in (math.nan, math.inf, -math.inf, None, -1e308, 0.0)]
    finite_df = create_small_table(spark, values, "score double").filter(
        is_finite("score")
    )
    assert finite_df.collect() == [(-1e308,), (0.0,)]


@settings(max_examples=5, deadline=None, database=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=20), st.integers(1, 5))
def test_split_assignment_depends_only_on_txn_id(spark, txn_ids, num_partitions):
    def expected_split(txn_id: int) -> str:
        digest = hashlib.md5(f"split:{txn_id}".encode()).hexdigest()
        return "train" if int(digest[:8], 16) % 100 < 70 else "test"

    df = create_small_table(
        spark, [(i,) for i in txn_ids], "txn_id bigint"
    ).repartition(num_partitions)
    assert dict(with_split(df).collect()) == {i: expected_split(i) for i in txn_ids}


def test_different_salt_produces_independent_split(spark):
    train_df, _ = split_train_test(with_split(spark.range(20_000).toDF("txn_id")))
    assert count_split_rows(with_split(train_df, 50, "again")) == pytest.approx(
        (7000, 7000), rel=0.03
    )


def test_content_hash_split_assigns_seventy_percent_of_each_group_to_train(spark):
    records_df = spark.range(40_000).selectExpr(
        "id % 8 AS sender", "concat(id % 8, ',', id) AS text"
    )
    train_df = with_content_hash_split(records_df, ["text"]).filter(
        "data_split = 'train'"
    )
    for _, train_count in train_df.groupBy("sender").count().collect():
        assert abs(train_count - 0.7 * 5000) <= 2.5 * math.sqrt(5000)


def test_content_hash_split_keeps_duplicates_together_regardless_of_file_layout(
    spark, tmp_path
):
    records = [made_up.make_csv_line(from_bank=bank) for bank in range(50)]
    lines = [made_up.HEADER, *records, records[0] + "\r", "too,short", ""]
    one_file = made_up.make_file_lines("a", lines)
    two_files = made_up.make_file_lines("b", lines[:19:-1]) + made_up.make_file_lines(
        "c", lines[:20]
    )
    one_file_result, two_file_result = (
        sorted(preparation.keyless_random_split(spark, tables).collect())
        for tables in (
            made_up.write_tables(tmp_path / "one", csv_lines=one_file),
            made_up.write_tables(tmp_path / "two", csv_lines=two_files),
        )
    )
    assert one_file_result == two_file_result
    assert {row[:2] for row in one_file_result} == {
        (text, 1 + (text == records[0])) for text in records
    }


def test_train_and_test_splits_are_saved_with_different_label_column_names(
    spark, odd_tables, tmp_path
):
    prepared_df = preparation.prepare_train_test(spark, odd_tables, str(tmp_path))
    train_df, test_df = (
        read_latest(spark, f"{tmp_path}/{split}") for split in ("train", "test")
    )
    assert (train_df.columns[-1], test_df.columns[-1]) == ("label", "trueLabel")
    assert train_df.count() + test_df.count() == prepared_df.count()
