"""Helpers for building small test tables and comparing results."""

import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from creditloom.sources.schemas import TABLE_SCHEMAS

# Force cluster-scale query plans on small inputs, with a session time zone far from UTC.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

BASE_LOAN = {
    "emp_title": "Teacher",
    "emp_length": 5.0,
    "state": "QA",
    "homeownership": "RENT",
    "annual_income": 50_000.0,
    "verified_income": "Verified",
    "debt_to_income": 15.0,
    "delinq_2y": 0,
    "inquiries_last_12m": 1,
    "total_credit_limit": 90_000,
    "total_credit_utilized": 20_000,
    "num_accounts_120d_past_due": 0.0,
    "num_accounts_30d_past_due": 0,
    "loan_purpose": "car",
    "application_type": "individual",
    "loan_amount": 10_000,
    "term": 36,
    "interest_rate": 9.5,
    "installment": 320.33,
    "grade": "B",
    "sub_grade": "B2",
    "issue_month": "Feb-2022",
    "loan_status": "Fully Paid",
    "initial_listing_status": "whole",
    "disbursement_method": "Cash",
    "balance": 0.0,
    "paid_total": 11_000.0,
    "paid_principal": 10_000.0,
    "paid_interest": 1_000.0,
    "paid_late_fees": 0.0,
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the named source table's schema; omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_loans(spark, *overrides: dict):
    """Create one loan per dict of ``BASE_LOAN`` overrides, with IDs starting at 1."""
    rows = [
        {"loan_id": loan_id, **BASE_LOAN, **fields}
        for loan_id, fields in enumerate(overrides, 1)
    ]
    return table(spark, "loans", rows)


def land_file(data_dir: Path, name: str, rows: list[dict]) -> Path:
    """Append one Parquet file to a table."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(name, rows), path)
    return path


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write all source tables to ``data_dir``; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        for part in range(files):
            land_file(data_dir, name, tables.get(name, [])[part::files])
    return str(data_dir)


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_column(rows, name: str, order_by: str = "loan_id") -> list:
    """Collect one DataFrame column as a list, sorted by the ``order_by`` column."""
    return rows.toArrow().sort_by(order_by)[name].to_pylist()


def _sort_key(row: dict) -> tuple:
    """Return a key that sorts on non-float values first, so rounding error cannot reorder rows."""
    values = [
        v.timestamp().hex() if isinstance(v, datetime) else v for v in row.values()
    ]
    exact_values = [repr(None if isinstance(v, float) else v) for v in values]
    return exact_values, [f"{v + 0.0:.9e}" for v in values if isinstance(v, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sorted_rows = (sorted(t.to_pylist(), key=_sort_key) for t in (actual, expected))
    for actual_row, expected_row in zip(*sorted_rows):
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def delete_batch_commit(output_dir: Path, batch_id: int) -> None:
    """Simulate a stream failing after writing a batch but before committing its checkpoint."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / filename).unlink()


def run_incrementally(
    spark,
    query,
    tables: dict[str, list[dict]],
    streaming_tables: list[str],
    base_dir: Path,
):
    """Run a streaming query after each of three input batches and return the final result.

    Each batch's files are dated a year before the previous batch's, and the third run has to
    replay the second batch.
    """
    data_dir = base_dir / "data"
    output_dir = base_dir / "output"
    for name in tables.keys() - set(streaming_tables):
        land_file(data_dir, name, tables[name])
    for batch_id in range(3):
        for name in streaming_tables:
            mtime = utc(f"{2025 - batch_id}-01-01").timestamp()
            os.utime(
                land_file(data_dir, name, tables[name][batch_id::3]), (mtime, mtime)
            )
        result = query(spark, str(data_dir), str(output_dir))
        if batch_id == 1:
            delete_batch_commit(output_dir, 1)
    return result


def pairwise_auc(scored, score_col: str = "probability") -> float:
    """Compute ROC AUC for a pandas DataFrame by comparing every default with every non-default."""
    positives, negatives = (
        scored.loc[scored["default"] == label, score_col].to_numpy() for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
