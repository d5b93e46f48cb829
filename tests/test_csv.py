"""Tests for reading CSV lines and files. The malformed lines are synthetic test data."""

import csv
import io
import math
from itertools import product

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from creditloom import cli
from creditloom.functions.csv_text import MISSING_MARKERS
from creditloom.jobs.ingest import (
    to_loan_book,
    ingest_exports,
    ingest_lines,
    read_exports,
)
from creditloom.operators.csv_lines import accepted_records, rejected_lines
from creditloom.operators.csv_tables import read_by_header
from creditloom.plans.ingestion import load_csv_by_header
from creditloom.sources.csv_files import read_csv, read_lines
from creditloom.sources.feature_file import read_feature_file
from tests.awkward_book import HEADER, csv_line
from tests.support import collect_column, session_settings, table, write_tables


def make_csv_lines(spark, texts):
    rows = [
        {"line_id": i, "file_name": "f", "line_text": text}
        for i, text in enumerate(texts)
    ]
    return table(spark, "loan_csv_lines", rows)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_round_trip(spark, quoting):
    special_chars = ['"', ",", "\\", " ", "#", "\n", "\0", "\uffff", "é"]
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(special_chars, repeat=size)
    ]
    records = list(zip(texts, reversed(texts)))

    def serialize_record(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = make_csv_lines(spark, map(serialize_record, records))
    parsed_df = accepted_records(
        lines, StructType.fromDDL("a string, b string")
    ).orderBy("line_id")
    assert parsed_df.select("a", "b").collect() == records


def test_quoted_and_unquoted_missing_markers_parse_as_null(spark):
    fields = [
        variant for marker in MISSING_MARKERS for variant in (marker, f'"{marker}"')
    ]
    lines = make_csv_lines(
        spark, (csv_line(emp_title=f, term=f, balance=f) for f in fields)
    )
    values = accepted_records(lines).select("emp_title", "term", "balance").collect()
    assert values == [(None, None, None)] * len(fields)


def test_rejected_line_reports_first_error(spark):
    errors_by_line = {
        csv_line(emp_title='"open', term="x") + ",": ("bad_quoting", None, None),
        csv_line(term="x") + ",": ("field_count", 37, None),
        csv_line(term="36.0", balance="x"): ("bad_number", 36, "term"),
        csv_line(balance="1e999"): ("bad_number", 36, "balance"),
        csv_line(term=str(2**63)): ("bad_number", 36, "term"),
    }
    valid_edge_case = csv_line(term=f"+{2**63 - 1}", balance=".5E-300")
    lines = make_csv_lines(spark, [*errors_by_line, HEADER, "", valid_edge_case])
    rejected_df = rejected_lines(lines).orderBy("line_id")
    assert rejected_df.select("reason", "field_count", "column_name").collect() == list(
        errors_by_line.values()
    )
    assert accepted_records(lines).select("term", "balance").collect() == [
        (2**63 - 1, 5e-301)
    ]


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path):
    texts = [f"line {i}" for i in range(300)]
    (tmp_path / "a 1+1%.csv").write_text(
        "\ufeff" + "\r\n".join(texts[:200]), encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("\n".join(texts[200:]) + "\n")
    for partition_bytes in ("300", "1000000"):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": partition_bytes}
        ):
            lines = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
        assert [(line.line_id, line.line_text) for line in lines] == list(
            enumerate(texts, 1)
        )
        assert [line.file_name for line in lines] == ["a 1+1%.csv"] * 200 + [
            "b.csv"
        ] * 100


def test_rejects_exports_with_mismatched_column_order(spark, tmp_path):
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    (tmp_path / "plain.csv").write_text(f"{HEADER}\n{csv_line()}\n")
    (tmp_path / "quoted.csv").write_text(f"{quoted_header}\n{csv_line()}\n")
    assert read_exports(spark, str(tmp_path)).lines.count() == 4

    swapped_header = HEADER.replace("loan_amount,term", "term,loan_amount")
    (tmp_path / "swapped.csv").write_text(f"{swapped_header}\n{csv_line()}\n")
    with pytest.raises(ValueError, match="swapped.csv"):
        read_exports(spark, str(tmp_path))


def test_export_schema_follows_file_header(spark, tmp_path):
    header = HEADER.replace("loan_amount,term", "term,loan_amount")
    extra_fields = ["7,2,1010", "8,NA,12", "9,3.5,8000", "10,4,SW1A"]
    lines = [
        f"{header},loan_id,tax.liens,postcode",
        *(f"{csv_line()},{suffix}" for suffix in extra_fields),
    ]
    (tmp_path / "wide.csv").write_text("\n".join(lines))
    ingested = ingest_exports(spark, str(tmp_path / "wide.csv"), str(tmp_path))

    loans = to_loan_book(ingested.records)
    assert loans.columns == lines[0].split(",")
    assert collect_column(loans, "loan_id") == [7, 8, 9, 10]
    assert collect_column(loans, "loan_amount") == [36] * 4
    assert collect_column(loans, "tax.liens") == [2.0, None, 3.5, 4.0]
    assert collect_column(loans, "postcode") == ["1010", "12", "8000", "SW1A"]
    assert ingested.rejected.isEmpty()


@pytest.mark.parametrize(
    "limit", [2**20, 0], ids=["few rejects", "too many to broadcast"]
)
def test_rejects_truncated_repeated_header(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr("creditloom.jobs.ingest.BROADCAST_LIMIT_BYTES", limit)
    lines = ["", HEADER, csv_line(), HEADER[:-40], HEADER, csv_line()]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    ingested = ingest_exports(spark, str(tmp_path / "a.csv"), str(tmp_path))
    assert ingested.rejected.select("line_id", "reason").collect() == [
        (4, "field_count")
    ]
    assert collect_column(ingested.records, "line_id", "line_id") == [3, 6]
    assert (ingested.lines, ingested.skipped) == (6, 3)


def test_schemaless_files_are_unioned_by_exact_column_name(spark, tmp_path):
    files = {
        "a": [
            "",
            "n,x,Note",
            " 1 ,-Infinity, hi",
            "n,x,Note",
            "2",
            '3,4,"x",',
            '4,"open',
        ],
        "b": ['"note",n,"x"', '"say ""NA""",+5,7', "NA,6,1e2"],
        "twice": ["n,n,lost", "1,2,3"],
        "broken": ['n,"x', "1,2"],
    }
    texts = [(name, text) for name, lines in files.items() for text in lines]
    rows = [
        {"line_id": i, "file_name": f, "line_text": text}
        for i, (f, text) in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "data", {"loan_csv_lines": rows}, files=3)
    assert sorted(load_csv_by_header(spark, data_dir, str(tmp_path)).collect()) == [
        (2, "a", [1], [-math.inf], [" hi", None]),
        (4, "a", [2], [None], [None, None]),
        (8, "b", [5], [7.0], [None, 'say "NA"']),
        (9, "b", [6], [100.0], [None, None]),
    ]
    assert spark.read.parquet(f"{tmp_path}/loans").columns[2:] == [
        "Note",
        "n",
        "note__2",
        "x",
    ]
    reasons = collect_column(
        spark.read.parquet(f"{tmp_path}/rejected_lines"), "reason", "line_id"
    )
    assert reasons == ["too_many_fields", "bad_quoting", "bad_header", "bad_header"]


def test_empty_input_loads_no_rows(spark, empty_book):
    assert load_csv_by_header(spark, empty_book).collect() == []


def test_preserves_quoted_newlines_across_input_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    notes = ["plain", 'two\n"lines"', "\r\n\nthree,"] * 20
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("loan_id", "note"), *enumerate(notes)])
    command = f"load --multi-line --input {tmp_path}/notes.csv --output {tmp_path}"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert cli.main(command.split()) == 0
    assert collect_column(spark.read.parquet(f"{tmp_path}/loans"), "note") == notes
    unsplit_df = read_csv(spark, f"{tmp_path}/notes.csv", multi_line=True)
    assert collect_column(unsplit_df, "note")[:2] == notes[:2]


def test_read_by_header_tokenizes_each_record_once(spark):
    result = read_by_header(make_csv_lines(spark, ["a,b", '1,"x"', "2,y,z"]))
    for df in (result.table, result.rejected):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        (plan_node,) = (
            line for line in plan.splitlines() if "regexp_extract_all" in line
        )
        assert plan_node.count("regexp_extract_all") == 1 and "lambda" not in plan_node
    assert result.table.collect() == [(1, "f", 1, "x")]
    assert result.rejected.collect() == [(2, "f", "too_many_fields", "2,y,z")]


def test_header_only_export_loads_as_empty_table(spark, tmp_path):
    (tmp_path / "empty.csv").write_text(f"{HEADER},region\n")
    ingested = ingest_exports(spark, str(tmp_path / "empty.csv"), str(tmp_path))
    assert ingested.records.columns[-1] == "region"
    assert ingested.records.isEmpty() and ingested.rejected.isEmpty()


def test_reingestion_overwrites_previous_output(spark, tmp_path):
    ingest_lines(make_csv_lines(spark, [csv_line()] * 3 + ["junk"] * 2), str(tmp_path))
    ingest_lines(make_csv_lines(spark, [HEADER, csv_line()]), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "loans")).count() == 1
    assert spark.read.parquet(str(tmp_path / "rejected_lines")).isEmpty()


def test_does_not_overwrite_user_created_directory(spark, tmp_path):
    export_path = tmp_path / "loans" / "export.csv"
    export_path.parent.mkdir()
    export_path.write_text(csv_line())
    with pytest.raises(FileExistsError):
        ingest_lines(read_lines(spark, str(export_path)), str(tmp_path))
    assert export_path.read_text() == csv_line()


def test_inferred_types_and_values_match_pandas(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text(
        "whole,gappy,real,a.word,flag,void\n"
        '1,5,1e+05,"say ""hi"", ok\\",True,NA\n'
        '-2,N/A,2.5, NA,False,""\n'
        "3,7,4,36 months,True,\n"
        " 7,8 ,-inf,a short row,False\n"
    )
    df = read_csv(spark, str(path), key="row")
    expected_dtypes = [
        "bigint",
        "bigint",
        "double",
        "double",
        "string",
        "boolean",
        "double",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_dtypes
    actual = df.orderBy("row").drop("row").toArrow().to_pandas()
    pd.testing.assert_frame_equal(actual, pd.read_csv(path))


def test_schema_inference_raises_on_malformed_file(spark, tmp_path):
    (tmp_path / "ragged.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(
        PySparkException, match="More fields than the header has: 1,2,3"
    ):
        read_csv(spark, str(tmp_path))


def test_large_file_is_read_into_multiple_partitions(spark, tmp_path):
    lines = ["n,half", *(f"{n},{n / 2}" for n in range(500))]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_csv(spark, str(tmp_path), key="row")
    assert df.rdd.getNumPartitions() > 8
    assert collect_column(df, "n", "row") == list(range(500))


def test_large_multi_line_file_is_read_into_multiple_partitions(spark, tmp_path):
    notes = ["plain", 'two\n"lines"', "\r\n\nthree,", "a\rb\\", None] * 40
    rows = [(note, n, n % 2 == 0) for n, note in enumerate(notes)]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file).writerows([("the.note", "n", "even"), *rows, (), ("short",)])
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        df = read_csv(spark, str(tmp_path), key="row", multi_line=True)
        partitions = df.rdd.glom().collect()
    assert max(map(len, partitions)) < len(rows) / 2
    assert df.columns == ["row", "the.note", "n", "even"]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "double",
        "boolean",
    ]
    expected = [(i, *row) for i, row in enumerate([*rows, ("short", None, None)], 1)]
    assert sorted(row for partition in partitions for row in partition) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ('note\n"a\nb"\nnote\n', ["a\nb", "note"]),
        ('note\n5" disk\n"a\nb"\n3" disk\n', ['3" disk', '5" disk', "a\nb"]),
    ],
    ids=["row like the header", "stray quotes"],
)
def test_multi_line_read_preserves_all_rows(spark, tmp_path, text, expected):
    (tmp_path / "notes.csv").write_text(text)
    df = read_csv(spark, str(tmp_path), multi_line=True)
    assert sorted(row.note for row in df.collect()) == expected


def test_multi_line_read_raises_on_extra_fields(spark, tmp_path):
    (tmp_path / "ragged.csv").write_text('a,b\n"x\ny",2\n1,2,3\n')
    with pytest.raises(
        PySparkException, match="More fields than the header has: 1,2,3"
    ):
        read_csv(spark, str(tmp_path), multi_line=True)


def test_generates_loan_id_for_feature_csv_without_key(spark, tmp_path):
    (tmp_path / "features.csv").write_text(
        "income,default,owns\n10.5,0,True\n20,1,False\n"
    )
    features = read_feature_file(spark, str(tmp_path / "features.csv"))
    assert collect_column(features, "loan_id") == [1, 2]
    assert collect_column(features, "owns") == [True, False]
