"""Stateless feature transformations. Each is a projection or a filter."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, nanvl, nullifzero

from creditloom.functions.columns import column, numeric_columns, require_columns
from creditloom.functions.numbers import to_indicator
from creditloom.operators.selection import (
    FLOATING_TYPES,
    is_complete,
    nan_to_null,
    resolved_loans,
    with_label,
)
from creditloom.policy import (
    CATEGORY_COLUMNS,
    EVENT_FLAGS,
    GRADES,
    JOINT,
    JOINT_COLUMNS,
    JOINT_FLAG,
    LEAKAGE_COLUMNS,
    MEDIAN_FILLED_COLUMNS,
    NO_EVENT_SENTINEL,
    NO_JOINT_BORROWER,
    NONPREDICTIVE_COLUMNS,
    RECENCY_COLUMNS,
    STATUS,
    ZERO_FILLED_COLUMNS,
)

# Raw columns required for encoding. Columns that are only dropped are optional, and any
# extra column passes through and becomes a feature.
ENCODED_INPUTS = (
    "grade",
    *CATEGORY_COLUMNS,
    *JOINT_COLUMNS,
    *RECENCY_COLUMNS,
    *MEDIAN_FILLED_COLUMNS,
    *ZERO_FILLED_COLUMNS,
)


def require_feature_inputs(loans: DataFrame) -> None:
    """Raise an error listing any missing columns that the feature build requires."""
    require_columns(loans, [STATUS, *ENCODED_INPUTS], "The feature build")


def drop_leakage(loans: DataFrame) -> DataFrame:
    """Drop columns known only after origination, to prevent target leakage."""
    return loans.drop(*LEAKAGE_COLUMNS)


def drop_nonpredictive(loans: DataFrame) -> DataFrame:
    """Drop the text columns that are not encoded."""
    return loans.drop(*NONPREDICTIVE_COLUMNS)


def keep_resolved(loans: DataFrame) -> DataFrame:
    """Keep loans with a known outcome and drop the status column, which would leak the label."""
    return resolved_loans(loans).drop(STATUS)


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls and NaN with a per-column fill value, cast to the column's type.

    Unlike ``fillna``, this also applies numeric fill values to string columns.
    """
    types = dict(df.dtypes)

    def fill_column(name: str, value: float | None) -> Column:
        fill_value = lit(value).cast(types[name])
        nan_filled = (
            nanvl(column(name), fill_value)
            if types[name] in FLOATING_TYPES
            else column(name)
        )
        return coalesce(nan_filled, fill_value)

    return df.withColumns(
        {name: fill_column(name, value) for name, value in fill_values.items()}
    )


def flag_joint_application(loans: DataFrame) -> DataFrame:
    """Add the ``is_joint_app`` flag."""
    return loans.withColumn(JOINT_FLAG, to_indicator(col("application_type") == JOINT))


def flag_past_events(loans: DataFrame) -> DataFrame:
    """Add ``ever_delinquent`` and ``ever_90d_late``. Zero months ago counts as an event."""
    return loans.withColumns(
        {
            name: to_indicator(is_complete(loans, [source]))
            for name, source in EVENT_FLAGS.items()
        }
    )


def joint_features(loans: DataFrame) -> DataFrame:
    """Flag joint applications and fill missing joint-borrower values with 0 for all loans."""
    fill_values = dict.fromkeys(JOINT_COLUMNS, NO_JOINT_BORROWER)
    return fill_missing(flag_joint_application(loans), fill_values)


def delinquency_features(loans: DataFrame) -> DataFrame:
    """Flag past credit events, then fill missing recency values with the 999-month sentinel.

    Not idempotent: after the fill, a second call would flag every loan as having had an event.
    """
    return fill_missing(
        flag_past_events(loans), dict.fromkeys(RECENCY_COLUMNS, NO_EVENT_SENTINEL)
    )


def encode_ordinal(
    df: DataFrame, name: str = "grade", levels: Sequence[str] = GRADES
) -> DataFrame:
    """Encode a column as its one-based position in ``levels``; unknown values become null."""
    return df.withColumn(
        name, nullifzero(array_position(lit(list(levels)), column(name)))
    )


def prepare(loans: DataFrame) -> DataFrame:
    """Preprocess raw loans or applications for the encoder, without dropping or labelling rows."""
    require_columns(loans, ENCODED_INPUTS, "Encoding")
    # Schema inference types an all-null categorical column as numeric, so cast it back to string.
    for name in set(numeric_columns(loans)) & {"grade", *CATEGORY_COLUMNS}:
        loans = nan_to_null(loans).withColumn(name, column(name).cast("string"))
    return delinquency_features(joint_features(nan_to_null(drop_leakage(loans))))


def prepare_cohort(loans: DataFrame) -> DataFrame:
    """Build the training cohort: resolved loans, labelled and preprocessed for the encoder."""
    require_feature_inputs(loans)
    return prepare(keep_resolved(with_label(loans)))
