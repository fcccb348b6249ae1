"""Shared test assertions and simple, unoptimised reference implementations of metrics and models."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def read_rows(data_dir, table, columns=None):
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=columns).to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def _sort_key(value):
    if value is None or value != value:
        return (value is None, 0)
    if isinstance(value, list):
        return (2, [_sort_key(item) for item in value])
    return (2, float(f"{value:.6g}") if isinstance(value, float) else value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that two lists of row dictionaries match within ``tolerance``. Key order matters; row order does not."""
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key(list(row.values())))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), (actual_row, expected_row)


def auc(is_positive, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    differences = scores[is_positive][:, None] - scores[~is_positive]
    return (differences > 0).mean() + (differences == 0).mean() / 2


def log_loss(labels, probabilities):
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities))
    ).mean()


def r_squared(labels, predictions):
    return 1 - np.square(np.asarray(labels) - np.asarray(predictions)).mean() / np.var(
        labels
    )


def assert_split_sizes(split_names):
    names, size = list(split_names), len(split_names)
    assert (names.count("train"), names.count("validation")) == (
        size * 70 // 100,
        size * 15 // 100,
    )
    assert names.count("test") == size - size * 70 // 100 - size * 15 // 100


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
