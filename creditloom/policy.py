"""The lender's business rules: loan status definitions and column roles."""

from datetime import date

LOAN_KEY = "loan_id"
APPLICATION_KEY = "application_id"
APPLICATION_TIMES = ("submitted_at", "received_at")
STATUS = "loan_status"
LABEL = "default"

# Loan statuses, spelled as in the loan book. Any other spelling is an unknown status.
FULLY_PAID = "Fully Paid"
CHARGED_OFF = "Charged Off"
OPEN_STATUSES = ("Current", "In Grace Period")
DEFAULT_STATUSES = ("Late (16-30 days)", "Late (31-120 days)", CHARGED_OFF)
RESOLVED_STATUSES = (*DEFAULT_STATUSES, FULLY_PAID)
KNOWN_STATUSES = (*OPEN_STATUSES, *RESOLVED_STATUSES)

# Credit grades, best first.
GRADES = ("A", "B", "C", "D", "E", "F", "G")

# The values of application_type.
JOINT = "joint"
INDIVIDUAL = "individual"

# Only known after origination, so using them as features would leak the target.
LEAKAGE_COLUMNS = (
    "balance",
    "paid_total",
    "paid_principal",
    "paid_interest",
    "paid_late_fees",
)

# Free text entered by borrowers, so nearly every value is distinct.
FREE_TEXT_COLUMNS = ("emp_title",)

# String columns excluded from encoding due to high cardinality or low predictive value.
NONPREDICTIVE_COLUMNS = ("emp_title", "state", "sub_grade", "issue_month")

# Combined values for both borrowers; null means there is no co-borrower.
JOINT_SUFFIX = "_joint"
JOINT_COLUMNS = (
    "annual_income_joint",
    "verification_income_joint",
    "debt_to_income_joint",
)
JOINT_FLAG = "is_joint_app"
NO_JOINT_BORROWER = 0

# Months since a credit event; null means it never occurred and is filled with NO_EVENT_SENTINEL.
RECENCY_COLUMNS = (
    "months_since_last_delinq",
    "months_since_90d_late",
    "months_since_last_credit_inquiry",
)
NO_EVENT_SENTINEL = 999

# Flags indicating whether a recency column had a value before imputation.
EVENT_FLAGS = {
    "ever_delinquent": "months_since_last_delinq",
    "ever_90d_late": "months_since_90d_late",
}

# Null means a count of zero.
ZERO_FILLED_COLUMNS = ("num_accounts_120d_past_due",)

# Null means unknown; imputed with the median of the training data.
MEDIAN_FILLED_COLUMNS = ("emp_length", "debt_to_income")

# Nominal categorical columns, in the order their one-hot indicators appear among the features.
CATEGORY_COLUMNS = (
    "homeownership",
    "verified_income",
    "loan_purpose",
    "application_type",
    "verification_income_joint",
    "initial_listing_status",
    "disbursement_method",
)

# A loan is predicted to default when its probability exceeds this threshold.
DECISION_THRESHOLD = 0.5

# Random seed for every split, shuffle and model fit.
SEED = 42

# The loan book is a snapshot as of just before this date (UTC); servicer updates start from it.
BOOK_CUTOFF_DATE = date(2024, 1, 1)
