"""Helpers for running jobs and comparing results with DuckDB and brute-force references."""

import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from txnrisk.plans.inputs_sql import TRAINABLE
from txnrisk.schema import FEATURES, TABLE_SCHEMAS
from txnrisk.storage.intermediate import materialize_small


@contextmanager
def planning_for_large_data(spark: SparkSession):
    """Disable automatic broadcast joins and partition coalescing to mimic large-data plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def run_jobs(
    spark: SparkSession, jobs: Iterable[Callable], tables_dir: str
) -> dict[Callable, Future]:
    """Run jobs concurrently, since small jobs mostly wait. Return a completed future per job."""
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job: materialize_small(job(spark, tables_dir)), job)
            for job in jobs
        }


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{tables_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and float rounding."""
    actual = result_df.toArrow()
    expected = run_sql(tables_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def sides(tables_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train and test splits, indexed by `txn_id`, with features cast to float."""
    pdf = run_sql(tables_dir, f"SELECT * FROM {TRAINABLE} ORDER BY txn_id").to_pandas()
    pdf = pdf.astype(dict.fromkeys(FEATURES, float)).set_index("txn_id")
    return pdf[pdf.data_split == "train"], pdf[pdf.data_split == "test"]


def to_pandas_by_txn_id(df: DataFrame) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().set_index("txn_id", verify_integrity=True).sort_index()
    )


def pairwise_auc(scores, labels) -> float | None:
    """Compute ROC AUC by comparing every positive with every negative."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return float((signs.mean() + 1) / 2) if signs.size else None


def best_single_feature_auc(pdf: pd.DataFrame) -> float:
    return max(pairwise_auc(pdf[name], pdf.label) for name in FEATURES)


def within_bounds(features: np.ndarray, leaf: Row) -> np.ndarray:
    """Return a boolean mask of the feature rows that fall within the leaf's bounds."""
    lower = [-np.inf if bound is None else bound for bound in leaf.lower_bounds]
    upper = [np.inf if bound is None else bound for bound in leaf.upper_bounds]
    return ((lower < features) & (features <= upper)).all(axis=1)


def logistic_probabilities(
    train_pdf: pd.DataFrame,
    scoring_pdf: pd.DataFrame,
    penalty: float,
    balanced: bool = False,
) -> np.ndarray:
    """Fit L2-regularized logistic regression by gradient descent and score `scoring_pdf`."""
    x = train_pdf[list(FEATURES)].to_numpy()
    y = train_pdf.label.to_numpy()
    positive_rate = 0.5 if balanced else y.mean()
    weights = np.where(
        y == 1, positive_rate / y.sum(), (1 - positive_rate) / (1 - y).sum()
    )
    mean = weights @ x
    std = np.sqrt(weights @ (x - mean) ** 2) if balanced else x.std(axis=0, ddof=1)
    std = np.where(x.min(axis=0) < x.max(axis=0), std, np.inf)

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), (features - mean) / std])

    z = build_design_matrix(x)
    coefs = np.zeros(len(FEATURES) + 1)
    penalties = penalty * (np.arange(len(coefs)) > 0)
    gradient = np.ones_like(coefs)
    while np.abs(gradient).max() > 1e-13:
        gradient = (
            z.T @ (weights * (1 / (1 + np.exp(-z @ coefs)) - y)) + penalties * coefs
        )
        coefs -= gradient
    return 1 / (
        1
        + np.exp(
            -build_design_matrix(scoring_pdf[list(FEATURES)].to_numpy(dtype=float))
            @ coefs
        )
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
