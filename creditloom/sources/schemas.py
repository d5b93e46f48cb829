"""Declared schemas of the lender's tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from creditloom.policy import LEAKAGE_COLUMNS, STATUS

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_INSTANT = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


_LOAN_FIELDS = {
    "emp_title": _TEXT,
    "emp_length": _REAL,
    "state": _TEXT,
    "homeownership": _TEXT,
    "annual_income": _REAL,
    "verified_income": _TEXT,
    "debt_to_income": _REAL,
    "annual_income_joint": _REAL,
    "verification_income_joint": _TEXT,
    "debt_to_income_joint": _REAL,
    "delinq_2y": _WHOLE,
    "months_since_last_delinq": _REAL,
    "inquiries_last_12m": _WHOLE,
    "total_credit_limit": _WHOLE,
    "total_credit_utilized": _WHOLE,
    "months_since_90d_late": _REAL,
    "months_since_last_credit_inquiry": _REAL,
    "num_accounts_120d_past_due": _REAL,
    "num_accounts_30d_past_due": _WHOLE,
    "loan_purpose": _TEXT,
    "application_type": _TEXT,
    "loan_amount": _WHOLE,
    "term": _WHOLE,
    "interest_rate": _REAL,
    "installment": _REAL,
    "grade": _TEXT,
    "sub_grade": _TEXT,
    "issue_month": _TEXT,
    "loan_status": _TEXT,
    "initial_listing_status": _TEXT,
    "disbursement_method": _TEXT,
    "balance": _REAL,
    "paid_total": _REAL,
    "paid_principal": _REAL,
    "paid_interest": _REAL,
    "paid_late_fees": _REAL,
}

# Columns that the servicer reports after a loan is issued.
SERVICED_COLUMNS = (STATUS, *LEAKAGE_COLUMNS)

_SERVICED_FIELDS = {name: _LOAN_FIELDS[name] for name in SERVICED_COLUMNS}
_APPLICATION_FIELDS = {
    name: dtype
    for name, dtype in _LOAN_FIELDS.items()
    if name not in (*SERVICED_COLUMNS, "issue_month")
}

# Schema of a record in a raw CSV export.
LOAN_RECORD = build_schema(**_LOAN_FIELDS)

TABLE_SCHEMAS = {
    "loans": build_schema(loan_id=_WHOLE, **_LOAN_FIELDS),
    "loan_csv_lines": build_schema(
        line_id=_WHOLE, file_name=_TEXT, landed_at=_INSTANT, line_text=_TEXT
    ),
    "loan_applications": build_schema(
        application_id=_WHOLE,
        submitted_at=_INSTANT,
        received_at=_INSTANT,
        **_APPLICATION_FIELDS,
    ),
    "loan_updates": build_schema(
        update_id=_WHOLE,
        loan_id=_WHOLE,
        effective_at=_INSTANT,
        received_at=_INSTANT,
        **_SERVICED_FIELDS,
    ),
    "pd_estimates": build_schema(
        estimate_id=_WHOLE,
        loan_id=_WHOLE,
        scorecard=_TEXT,
        estimated_at=_INSTANT,
        pd=_REAL,
    ),
    "lgd_rates": build_schema(sub_grade=_TEXT, lgd=_REAL),
}
