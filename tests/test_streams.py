"""Tests that streaming results are independent of input batching and restarts."""

from datetime import timedelta
from functools import partial
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.functions.kernels import first_of_each
from creditloom.jobs.ingest import to_loan_book
from creditloom.operators.joins import lookup_join
from creditloom.plans import streams
from creditloom.plans.sql import render_statement
from creditloom.sources.schemas import TABLE_SCHEMAS
from creditloom.sources.tables import stream_table
from creditloom.streaming import applications, estimates, ingest
from tests.awkward_book import HEADER, make_edge_case_tables, csv_line
from tests.support import (
    assert_same_rows,
    collect_column,
    delete_batch_commit,
    land_file,
    run_incrementally,
    run_sql,
    table,
    utc,
)

_STREAMED_TABLES = {
    streams.stream_application_monitor: ["loan_applications"],
    streams.stream_unseen_levels: ["loan_applications"],
    streams.stream_loan_labels: ["loan_updates"],
    streams.stream_expected_loss: ["pd_estimates"],
    streams.stream_estimate_outcomes: ["pd_estimates", "loan_updates"],
}


@pytest.mark.parametrize("query", _STREAMED_TABLES, ids=lambda query: query.__name__)
def test_restarts_and_replays_do_not_change_the_result(spark, tmp_path, query):
    result = run_incrementally(
        spark, query, make_edge_case_tables(), _STREAMED_TABLES[query], tmp_path
    )
    assert_same_rows(
        result, run_sql(tmp_path / "data", render_statement(query.__name__))
    )


def test_streamed_lines_are_ingested_exactly_once(spark, tmp_path):
    query = streams.stream_ingest_loan_csv
    ledger = run_incrementally(
        spark, query, make_edge_case_tables(), ["loan_csv_lines"], tmp_path
    )
    assert_same_rows(
        ledger, run_sql(tmp_path / "data", render_statement(query.__name__))
    )
    batch_queries = {"loans": "ingest_loan_csv", "rejected_lines": "rejected_csv_lines"}
    for name, batch_query in batch_queries.items():
        written = spark.read.parquet(str(tmp_path / "output" / name)).drop("batch")
        assert_same_rows(
            written, run_sql(tmp_path / "data", render_statement(batch_query))
        )


def test_folder_ingestion_loads_each_file_once_with_unique_keys(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    for batch_id in range(3):
        # The last line of each file is deliberately malformed so that it is rejected.
        lines = [
            HEADER,
            csv_line(term=str(batch_id)),
            csv_line(term=str(batch_id)),
            HEADER[:-40],
        ]
        (landing_dir / f"{batch_id}.csv").write_text("\n".join(lines))
        ingest.start_folder_ingestion(
            spark, str(landing_dir), str(output_dir)
        ).awaitTermination()
        if batch_id == 1:
            delete_batch_commit(output_dir, 1)

    loan_book = to_loan_book(spark.read.parquet(str(output_dir / "loans")))
    assert loan_book.schema == TABLE_SCHEMAS["loans"]
    assert collect_column(loan_book, "term") == [0, 0, 1, 1, 2, 2]
    assert len(set(collect_column(loan_book, "loan_id"))) == 6
    ledger = ingest.read_file_ledger(spark, str(output_dir))
    assert (
        ledger.select("lines", "skipped", "rejected", "accepted").collect()
        == [(4, 1, 1, 2)] * 3
    )


def test_running_stream_ingests_new_files_and_fails_on_header_mismatch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    query = ingest.start_folder_ingestion(
        spark, str(landing_dir), output_dir, every="1 second"
    )

    def ingest_file(name, header):
        (tmp_path / name).write_text(f"{header}\n{csv_line()}\n")
        (tmp_path / name).rename(landing_dir / name)
        # The first call may return after a trigger that listed the folder before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        ingest_file("usual.csv", HEADER)
        assert query.isActive
        with pytest.raises(StreamingQueryException, match="declared header"):
            ingest_file(
                "swapped.csv", HEADER.replace("loan_amount,term", "term,loan_amount")
            )
    finally:
        query.stop()
    assert collect_column(
        spark.read.parquet(f"{output_dir}/loans"), "term", "line_id"
    ) == [36]


def test_unseen_level_alerts_are_unchanged_above_broadcast_limit(
    spark, like_a_cluster, awkward_book, monkeypatch
):
    monkeypatch.setattr(
        applications, "lookup_join", partial(lookup_join, broadcast_limit=0)
    )
    expected = run_sql(awkward_book, render_statement("stream_unseen_levels"))
    assert_same_rows(streams.stream_unseen_levels(spark, awkward_book), expected)


def test_late_correction_retracts_first_default(spark, tmp_path):
    late, current = "Late (16-30 days)", "Current"
    batches = [
        [("02", late), ("03", late), ("04", late)],
        [("03", current)],
        [("02", None)],
    ]
    for batch_id, updates in enumerate(batches):
        rows = [
            {"update_id": 10 * batch_id + i, "loan_id": 1, "loan_status": status}
            | {"effective_at": utc(f"2024-{month}-01")}
            for i, (month, status) in enumerate(updates)
        ]
        land_file(tmp_path, "loan_updates", rows)
        labels = streams.stream_loan_labels(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert collect_column(labels, "updates") == [3]
    assert collect_column(labels, "first_default_at") == [utc("2024-04-01")]


def test_sharding_does_not_change_outcome_matches(spark, awkward_book, tmp_path):
    files_per_trigger = {"pd_estimates": 2, "loan_updates": 1}
    sources = (
        stream_table(spark, awkward_book, *args) for args in files_per_trigger.items()
    )
    estimates.start_outcome_matching(
        *sources, str(tmp_path), shard_rows=3
    ).awaitTermination()
    expected = run_sql(awkward_book, render_statement("stream_estimate_outcomes"))
    assert_same_rows(estimates.read_outcomes(spark, str(tmp_path)), expected)


def test_key_that_becomes_hot_mid_stream_is_sharded(spark, like_a_cluster, tmp_path):
    update = {
        "update_id": 1,
        "effective_at": utc("2024-06-01"),
        "loan_status": "Charged Off",
    }
    land_file(tmp_path, "loan_updates", [update | {"loan_id": 7}])
    estimate = {"loan_id": 7, "estimated_at": utc("2024-05-01"), "pd": 0.5}
    for keys in (range(10), range(10, 30_000)):
        land_file(
            tmp_path, "pd_estimates", [estimate | {"estimate_id": key} for key in keys]
        )
        matches = streams.stream_estimate_outcomes(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    rows_per_task = [
        row["count"] for row in matches.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_task) == 30_000 and max(rows_per_task) < 15_000


def test_horizon_boundaries_are_exact_for_any_start_time(spark):
    horizon = timedelta(days=estimates.HORIZON_DAYS)
    epsilon = timedelta(microseconds=1)
    boundaries = [utc("1970-01-01") + n * horizon / 2 for n in range(-3, 4)]
    timestamps = [*boundaries, *(boundary - epsilon for boundary in boundaries)]
    estimate_rows = [
        {"estimate_id": key, "loan_id": 1, "estimated_at": timestamp, "pd": 0.5}
        for key, timestamp in enumerate(timestamps)
    ]
    update_rows = [
        {
            "update_id": key,
            "loan_id": 1,
            "effective_at": timestamp,
            "loan_status": "Charged Off",
        }
        for key, timestamp in enumerate(timestamps)
    ]
    events = estimates.build_loan_events(
        table(spark, "pd_estimates", estimate_rows),
        table(spark, "loan_updates", update_rows),
    )
    matches = estimates.find_new_matches(events, events.limit(0))
    pairs = product(range(len(timestamps)), repeat=2)
    expected = [
        (i, j) for i, j in pairs if epsilon <= timestamps[j] - timestamps[i] <= horizon
    ]
    assert sorted(matches.select("estimate_id", "update_id").collect()) == expected


def test_stream_leaves_session_config_unchanged(spark, empty_book):
    original_conf = spark.conf.getAll
    streams.stream_application_monitor(spark, empty_book)
    assert spark.conf.getAll == original_conf


def test_deduplicates_within_batch():
    batch = pa.record_batch(
        {"key": [2**60, 2**60 + 1, 2**60, 2**60], "value": list("abaa")}
    )
    is_first = first_of_each(batch.select(["key"]).to_struct_array())
    assert batch.filter(is_first)["value"].to_pylist() == ["a", "b"]


def test_large_integer_keys_stay_distinct_when_nulls_are_present():
    keys = [
        (2**60, "a"),
        (None, "a"),
        (2**60 + 1, "a"),
        (None, "a"),
        (2**60, "b"),
        (2**60, "a"),
    ]
    structs = pa.array(keys, pa.struct({"id": pa.int64(), "name": pa.string()}))
    assert first_of_each(structs).to_pylist() == [True, True, True, False, True, False]
