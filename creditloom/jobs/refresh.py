"""Refresh stored tables from the loan book and servicer updates.

Each job persists the latest update per account, even if it matches no loan, and reconciles its
table against the full book. The jobs are therefore idempotent: loans and updates may arrive in any
batches, out of order or more than once, and the result is the same as that of a single run.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import run_concurrently
from creditloom.operators.encoder import FeatureEncoder, build_features
from creditloom.operators.features import prepare_cohort
from creditloom.operators.joins import lookup_join
from creditloom.operators.selection import select_columns
from creditloom.operators.servicing import REPORT_ORDER, apply_updates, latest_updates
from creditloom.policy import LOAN_KEY, STATUS
from creditloom.sources.files import join_path
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.workspace import materialize


def get_book_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the merged loan book table, with each row's ``update_id`` and ``effective_at``."""
    return KeyedTable(spark, join_path(base_dir, "loan_book"), [LOAN_KEY])


def get_unmatched_updates_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of updates that match no loan in the book."""
    return KeyedTable(spark, join_path(base_dir, "unmatched_updates"), ["update_id"])


def get_feature_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the feature table for currently resolved loans."""
    return KeyedTable(spark, join_path(base_dir, "feature_table"), [LOAN_KEY])


def _union_with_stored(table: KeyedTable, df: DataFrame) -> DataFrame:
    return df.unionByName(table.read()) if table.exists() else df


def _upsert_latest_updates(
    updates: DataFrame, base_dir: str, table_name: str
) -> DataFrame:
    """Upsert updates into ``table_name``, keeping the latest per account, and return its rows."""
    table = KeyedTable(
        updates.sparkSession, join_path(base_dir, table_name), [LOAN_KEY]
    )
    table.reconcile(latest_updates(_union_with_stored(table, latest_updates(updates))))
    return table.read()


def merge_updates(loans: DataFrame, updates: DataFrame, base_dir: str) -> DataFrame:
    """Merge updates into the stored copy of ``loans``, writing only changed rows, and return it.

    Unmatched updates are stored separately and take effect if their loan is added later.
    """
    spark = loans.sparkSession
    book_table = get_book_table(spark, base_dir)
    unmatched_table = get_unmatched_updates_table(spark, base_dir)
    latest = _upsert_latest_updates(updates, base_dir, "winning_reports")

    def reconcile_book() -> None:
        book_table.reconcile(apply_updates(loans, latest))

    def reconcile_unmatched() -> None:
        unmatched_keys = materialize(
            latest.select(LOAN_KEY).join(loans, LOAN_KEY, "left_anti")
        )
        unmatched = lookup_join(
            _union_with_stored(unmatched_table, updates),
            unmatched_keys,
            [LOAN_KEY],
            "left_semi",
        )
        unmatched_table.reconcile(unmatched.distinct())

    run_concurrently(spark, [reconcile_book, reconcile_unmatched])
    return book_table.read()


def refresh_features(loans: DataFrame, updates: DataFrame, base_dir: str) -> DataFrame:
    """Insert, relabel and delete rows in the stored feature table, and return it.

    The table is initialized from the loan book snapshot, before any updates. Later refreshes reuse
    that snapshot's imputation medians and category levels.
    """
    spark = loans.sparkSession
    table = get_feature_table(spark, base_dir)
    if not table.exists():
        features, encoder = build_features(loans)
        encoder.save(spark, base_dir)
        table.replace(features)

    statuses = updates.select(LOAN_KEY, *REPORT_ORDER, STATUS)
    latest_statuses = _upsert_latest_updates(statuses, base_dir, "winning_statuses")
    current_loans = select_columns(apply_updates(loans, latest_statuses), loans.columns)
    table.reconcile(
        FeatureEncoder.load(spark, base_dir).encode(prepare_cohort(current_loans))
    )
    return table.read()
