"""Unit and end-to-end tests for feature engineering."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, when

from creditloom.functions.columns import MissingColumnsError, text_columns
from creditloom.jobs.features import (
    build_feature_file,
    build_split_features,
    encode_applications,
)
from creditloom.models.vectors import assemble_vectors, model_features, with_vector
from creditloom.operators import features
from creditloom.operators.audit import readiness_report
from creditloom.operators.encoder import FeatureEncoder, build_features
from creditloom.operators.indicators import (
    describe_features,
    to_coded_layout,
    to_wide_layout,
)
from creditloom.operators.selection import with_label
from creditloom.operators.validation import (
    TrainingInputError,
    require_trainable,
    split_by_completeness,
)
from creditloom.plans.features import build_feature_table, fit_feature_encoder
from creditloom.plans.steps import medians_filled
from creditloom.policy import LEAKAGE_COLUMNS, NONPREDICTIVE_COLUMNS
from creditloom.sources.feature_file import read_feature_file
from creditloom.sources.tables import read_loans, read_table
from tests.support import assert_same_rows, collect_column, make_loans

NAN = float("nan")


@pytest.fixture(scope="module")
def book(spark):
    columns = (
        "loan_status",
        "application_type",
        "grade",
        "homeownership",
        "verification_income_joint",
        "emp_length",
        "months_since_last_delinq",
    )
    rows = [
        ("Fully Paid", "individual", "A", "RENT", None, 1.0, None),
        ("Fully Paid", "joint", "G", "OWN", "Verified", 2.0, 0.0),
        ("Charged Off", "joint", "C", "MORTGAGE", None, 3.0, 12.0),
        ("Late (16-30 days)", "individual", "H", None, "Not Verified", 4.0, 999.0),
        ("Late (31-120 days)", None, "B", "RENT", None, None, NAN),
        ("Current", "individual", "A", "ANY", None, 10.0, 5.0),
        ("In Grace Period", "joint", "D", "RENT", None, 10.0, None),
        (None, "individual", "E", "OWN", None, 10.0, None),
    ]
    return make_loans(spark, *(dict(zip(columns, row)) for row in rows))


@pytest.fixture(scope="module")
def built(book):
    return build_features(book)


def test_only_late_and_charged_off_loans_are_labelled_default(book):
    assert collect_column(with_label(book), "default") == [0, 0, 1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("loan_id", [1, 2, 3, 4, 5]),
        ("is_joint_app", [0, 1, 1, 0, 0]),
        ("ever_delinquent", [0, 1, 1, 1, 0]),
        ("months_since_last_delinq", [999, 0, 12, 999, 999]),
        ("annual_income_joint", [0, 0, 0, 0, 0]),
        ("grade", [1, 7, 3, None, 2]),
        ("emp_length", [1, 2, 3, 4, 2.5]),
        ("homeownership_RENT", [True, False, False, False, True]),
    ],
)
def test_feature_values(built, name, expected):
    assert collect_column(built[0], name) == expected


def test_one_hot_encoding_uses_cohort_levels_and_drops_first(built):
    assert [
        feature.name for feature in describe_features(built[0]) if feature.is_indicator
    ] == [
        "homeownership_OWN",
        "homeownership_RENT",
        "application_type_joint",
        "verification_income_joint_Not Verified",
        "verification_income_joint_Verified",
    ]


def test_features_exclude_string_and_leakage_columns(built):
    assert not text_columns(built[0])
    assert not {*LEAKAGE_COLUMNS, "loan_status"} & set(built[0].columns)


def test_dropped_columns_are_optional_and_extra_columns_pass_through(book, built):
    pruned_df = book.drop(*LEAKAGE_COLUMNS, *NONPREDICTIVE_COLUMNS)
    features_df, _ = build_features(pruned_df.withColumn("bureau.score", lit(7)))
    assert collect_column(features_df, "bureau.score") == [7] * 5
    assert_same_rows(features_df.drop("bureau.score"), built[0])


def test_error_lists_missing_columns(book):
    with pytest.raises(MissingColumnsError, match="grade, emp_length"):
        build_features(book.drop("emp_length", "grade"))


def test_unseen_level_sets_no_indicator(book, built):
    encoded_df = built[1].encode_listed(features.prepare(book.filter("loan_id = 6")))
    assert collect_column(encoded_df, "indicators") == [[]]


def test_all_missing_categorical_column_accepts_numeric_dtype(book):
    _, encoder = build_features(book)

    def encode(missing_expr):
        return encoder.transform(
            book.withColumn("verification_income_joint", expr(missing_expr))
        )

    assert_same_rows(encode("double(NULL)"), encode("string(NULL)"))
    assert_same_rows(encode("double('NaN')"), encode("string(NULL)"))


def test_integer_column_is_imputed_with_unrounded_median(book):
    features_df, _ = build_features(
        book.withColumn("emp_length", col("emp_length").cast("bigint"))
    )
    assert collect_column(features_df, "emp_length")[-1] == 2.5


def test_median_imputation_leaves_all_missing_column_null(spark):
    features_df, _ = build_features(
        make_loans(spark, {"emp_length": None}, {"emp_length": NAN})
    )
    assert collect_column(features_df, "emp_length") == [None, None]


def test_fill_missing_casts_numeric_value_for_string_column(book):
    filled_df = features.fill_missing(book, {"homeownership": 0})
    assert collect_column(filled_df, "homeownership")[3] == "0"


def test_high_cardinality_column_keeps_all_levels(spark, tmp_path):
    purposes = [f"p{i:05d}" for i in range(10_001)]
    loans = make_loans(spark, *({"loan_purpose": purpose} for purpose in purposes))
    loans.write.parquet(f"{tmp_path}/loans.parquet")
    encoder_summary_df = fit_feature_encoder(spark, str(tmp_path), str(tmp_path))
    levels = encoder_summary_df.filter("column_name = 'loan_purpose'").select(
        "position", "level"
    )
    assert sorted(levels.collect()) == list(enumerate(purposes))
    assert medians_filled(spark, str(tmp_path)).count() == len(purposes)

    encoder = FeatureEncoder.load(spark, str(tmp_path))
    cohort = features.prepare_cohort(read_loans(spark, str(tmp_path)))
    indicator_lists = collect_column(encoder.encode_listed(cohort), "indicators")
    assert indicator_lists == [
        [],
        *([f"loan_purpose_{purpose}"] for purpose in purposes[1:]),
    ]

    coded_df = encoder.encode_coded(cohort)
    vectors = with_vector(coded_df, model_features(coded_df), "vector").filter(
        "loan_id IN (1, 10001)"
    )
    first, last = (row.vector for row in vectors.orderBy("loan_id").collect())
    assert first.size == 22 + 10_000
    assert last.indices.tolist() == [*first.indices, last.size - 1]


def test_extra_string_column_is_returned_but_not_written(spark, book, tmp_path, caplog):
    book.withColumn("note", lit("two\nlines")).write.parquet(
        f"{tmp_path}/loans.parquet"
    )
    returned_df = build_feature_table(spark, str(tmp_path), str(tmp_path))
    assert collect_column(returned_df, "note") == ["two\nlines"] * 5
    written_df = read_feature_file(spark, str(tmp_path))
    assert not text_columns(written_df) and len(written_df.collect()) == 5
    assert "note" in caplog.text


def test_require_trainable_checks_label_then_rejects_nulls_and_strings(built):
    features_df, _ = built
    complete_df, incomplete_df = split_by_completeness(features_df)
    assert collect_column(incomplete_df, "loan_id") == [4]
    require_trainable(complete_df)
    with pytest.raises(MissingColumnsError, match="default"):
        require_trainable(features_df.drop("default"))
    with pytest.raises(TrainingInputError, match=r"grade \(1\)"):
        require_trainable(features_df)
    with pytest.raises(TrainingInputError, match=r"ratio \(4\)"):
        require_trainable(complete_df.withColumn("ratio", lit(NAN)))
    with pytest.raises(TrainingInputError, match="text in: note"):
        require_trainable(complete_df.withColumn("note", lit("x")))


def test_readiness_report(book, built):
    def collect_report(features_df):
        return {
            row.table_name: row for row in readiness_report(book, features_df).collect()
        }

    report = collect_report(built[0])
    assert report["raw"][1:3] == (8, 36) and not report["raw"].ready
    assert report["features"][1:] == (5, 28, 1, 0, 0, False, 3, 2, False)
    assert collect_report(split_by_completeness(built[0])[0])["features"].ready


def test_vector_metadata_contains_feature_names(built):
    names = assemble_vectors(built[0]).schema["features"].metadata["names"]
    assert names == [
        name for name in built[0].columns if name not in ("loan_id", "default")
    ]


def test_feature_file_and_encoder_round_trip(spark, awkward_book, tmp_path):
    loans = read_loans(spark, awkward_book)
    features_df, encoder = build_features(loans)
    written_df = build_feature_file(loans, str(tmp_path))
    assert written_df.toArrow().sort_by("loan_id").to_pylist() == (
        features_df.toArrow().sort_by("loan_id").to_pylist()
    )
    assert describe_features(written_df) == describe_features(features_df)
    assert_same_rows(to_wide_layout(to_coded_layout(written_df)), features_df)
    loaded_encoder = FeatureEncoder.load(spark, str(tmp_path))
    assert loaded_encoder.medians == encoder.medians
    assert_same_rows(loaded_encoder.levels, encoder.levels)


def test_rebuild_overwrites_file_and_resolves_case_collisions(spark, book, tmp_path):
    output_dir = tmp_path / "not" / "there" / "yet"
    build_feature_file(book, str(output_dir))
    Path(output_dir, "notes.txt").write_text("not the job's")
    mixed_case_df = make_loans(
        spark, *({"homeownership": level} for level in ("OWN", "RENT", "rent"))
    )
    build_feature_file(mixed_case_df, str(output_dir))

    part_files = Path(output_dir, "features").glob("*.csv")
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    columns = ("loan_id", "homeownership_RENT", "homeownership_rent__2")
    assert sorted(tuple(row[name] for name in columns) for row in rows) == [
        ("1", "false", "false"),
        ("2", "true", "false"),
        ("3", "false", "true"),
    ]
    assert Path(output_dir, "notes.txt").exists()


def test_encoded_applications_match_training_schema(spark, small_book, tmp_path):
    training_df = build_feature_file(read_loans(spark, small_book), str(tmp_path))
    applications = read_table(spark, small_book, "loan_applications")
    encode_applications(applications, str(tmp_path), str(tmp_path))
    encoded_df = spark.read.parquet(f"{tmp_path}/encoded_applications")
    assert (
        encoded_df.drop("application_id").dtypes
        == training_df.drop("loan_id", "default").dtypes
    )


def test_holdout_does_not_leak_into_training_features(spark, small_book, tmp_path):
    loans = read_loans(spark, small_book)
    before_df = build_split_features(loans, str(tmp_path / "before"))
    is_test = col("loan_id").isin(
        collect_column(before_df.filter("split = 'test'"), "loan_id")
    )
    perturbed_df = loans.withColumns(
        {
            "debt_to_income": when(is_test, 1e6).otherwise(col("debt_to_income")),
            "loan_purpose": when(is_test, "aardvark").otherwise(col("loan_purpose")),
        }
    )
    after_df = build_split_features(perturbed_df, str(tmp_path / "after"))
    assert_same_rows(
        after_df.filter("split = 'train'"), before_df.filter("split = 'train'")
    )

    training_loans = loans.join(
        before_df.filter("split = 'train'"), "loan_id", "left_semi"
    ).toPandas()
    median = FeatureEncoder.load(spark, str(tmp_path / "before")).medians[
        "debt_to_income"
    ]
    assert median.value == training_loans["debt_to_income"].median()
