"""Small loan datasets covering the edge cases that the input tables allow.

All data is synthetic, including the deliberately corrupted CSV lines. It covers nulls, NaN and
-0.0, integers that collide when cast to double, frequent ties, strings that differ only in case,
padding or Unicode form, duplicates, corrections, timestamps on calendar boundaries, and one hot
account that holds a third of the reports and estimates.
"""

from datetime import timedelta
from random import Random

from creditloom.policy import GRADES, KNOWN_STATUSES
from creditloom.sources.schemas import LOAN_RECORD
from tests.support import BASE_LOAN, utc

NAN = float("nan")
HOT_LOAN = 7
SUSPENSE_ACCOUNT = 9_999
HEADER = ",".join(LOAN_RECORD.names)

_ODD_STATUSES = [None, "Charged Off ", "current", ""]
_STATUSES = [*KNOWN_STATUSES * 3, *["Current", "Fully Paid"] * 6, *_ODD_STATUSES]
_AMOUNTS = [0.0, -0.0, 250.5, 1_000.0, 1_000.0, 7_300.25, 12_000.0, -5.0, None, NAN]
_MONTHS_SINCE = [None, None, None, NAN, 0.0, 3.0, 12.0, 40.0, 999.0]
_BOUNDARIES = [
    *("2023-01-01", "2023-11-01"),
    *("2024-01-01", "2024-02-01", "2024-02-29T13:00", "2024-07-01", "2024-12-31"),
    *("2025-01-01", "2025-04-01"),
]
_INSTANTS = [
    utc(day) + timedelta(microseconds=n) for day in _BOUNDARIES for n in (-1, 0, 1)
]
_SIMILAR_TITLES = ["Nurse", " nurse ", "NURSE", "Nurse\t", "Ärztin", "ärztin"]

# NFC and NFD forms of one word, and two characters whose UTF-16 and code point orders differ.
_UNICODE_LEVELS = ["caf\u00e9", "cafe\u0301", "\uffee", "\U0001f697"]

_CHOICES = {
    "emp_title": [*_SIMILAR_TITLES, 'a "b", c\\', "", " ", None],
    "emp_length": [0.0, -0.0, 1.0, 2.0, 7.0, 10.0, None, NAN],
    "state": ["QA", "QA", "QA", "XB", "qa", "", None],
    "homeownership": ["RENT", "RENT", "rent", "Rent", "OWN", "MORTGAGE", None],
    "verified_income": ["Verified", "Source Verified", "", " ", "0", None],
    "debt_to_income": [0.125, 1.015, 18.5, 18.5, 33.0, 41.75, None, NAN],
    "annual_income_joint": [None, None, None, NAN, 0.0, 90_000.0, 90_000.0, 120_000.0],
    "verification_income_joint": [None, None, None, "Verified", "0", "!early", ""],
    "debt_to_income_joint": [None, None, None, NAN, 0.0, 12.5],
    "delinq_2y": [*[0, 1, 2] * 10, None],
    "months_since_last_delinq": _MONTHS_SINCE,
    "total_credit_limit": [2**53, 2**53 + 1, 2**53 + 2, 50_000, 0, -1],
    "months_since_90d_late": _MONTHS_SINCE,
    "months_since_last_credit_inquiry": _MONTHS_SINCE,
    "num_accounts_120d_past_due": [None, NAN],
    "num_accounts_30d_past_due": [0, 0, 0, 1],
    "loan_purpose": [
        "car",
        "misc. fees",
        "a`b",
        'x,"y"\nz',
        "${p}",
        *_UNICODE_LEVELS,
        None,
    ],
    "application_type": ["individual", "individual", "joint", "joint", "Joint", None],
    "loan_amount": [*[1_000, 5_000, 20_000] * 10, None],
    "installment": [0.1],
    "grade": [*GRADES[:3] * 8, "G", "H", "b", "C ", None],
    "sub_grade": ["A1", "B2", "C3", "G5", "b2", None],
    "issue_month": [
        "Jan-2021",
        "Feb-2022",
        "Dec-2023",
        "dec-2024",
        "Mar-2025\n",
        "2023-03",
        None,
    ],
    "loan_status": _STATUSES,
    "disbursement_method": ["Cash", "DirectPay", None],
    "balance": _AMOUNTS,
    "paid_principal": _AMOUNTS,
}

_ODD_NUMBERS = [
    *(
        "+7",
        "007",
        "1e+05",
        ".5",
        "5.",
        "-0",
        "1e999",
        "Infinity",
        "1d",
        "0x10",
        " 7",
        "7 ",
    ),
    *(
        "1_000",
        "\u0663",
        "36 months",
        "11.9%",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ),
    *('"12"', '"1,200"', "7\n", ".", "-"),
]
_ODD_TITLES = [
    *(
        '"a ""b"", c"',
        '""',
        '""""',
        '"NA"',
        "#1 \\",
        '"back\\"',
        " NA",
        "#N/A N/A",
        '"open',
    ),
    *('in"side', '"shut"x', ' "late"', '"two\nlines"', '"' + 'long "" ' * 3_000 + '"'),
]


def csv_line(**overrides: str) -> str:
    """Format the base loan as a CSV line, overriding the given fields with raw text."""
    return ",".join(
        overrides.get(name, str(BASE_LOAN.get(name, "NA")))
        for name in LOAN_RECORD.names
    )


def _random_borrower(rng: Random) -> dict:
    income = rng.choice(
        [0.0, 40_000.0, *[round(rng.uniform(1e4, 2e5), 2)] * 20, None, NAN]
    )
    overrides = {name: rng.choice(values) for name, values in _CHOICES.items()}
    rate = rng.randint(10, 60) / 2
    return BASE_LOAN | overrides | {"annual_income": income, "interest_rate": rate}


def _loans(rng: Random) -> list[dict]:
    loans = [_random_borrower(rng) for _ in range(280)]
    loans += loans[:10] + [BASE_LOAN] * 6
    loans += [BASE_LOAN | {"balance": -0.0}, BASE_LOAN | {"months_since_90d_late": NAN}]
    return [loan | {"loan_id": loan_id} for loan_id, loan in enumerate(loans, -5)]


def _generate_csv_lines(rng: Random) -> list[dict]:
    lines = [HEADER, HEADER, HEADER.upper(), "", " ", "junk"]
    lines += [csv_line() + ",", csv_line()[:50], "," * 35]
    # These loans are open, so they are parsed but not averaged: a floating-point mean over both
    # 64-bit extremes is dominated by rounding error in any engine.
    lines += [
        csv_line(loan_status="Current", **{name: raw_value})
        for raw_value in _ODD_NUMBERS
        for name in ("term", "interest_rate")
    ]
    lines += [csv_line(emp_title=title) for title in _ODD_TITLES]
    lines += [csv_line(emp_length="ten", term="long"), csv_line(paid_late_fees='"0')]
    lines += [
        csv_line(
            loan_status=rng.choice(KNOWN_STATUSES),
            grade=rng.choice("ABCH"),
            homeownership=rng.choice(["RENT", "rent", '"OWN"', "NULL"]),
            annual_income=str(rng.randrange(10_000, 90_000)),
            annual_income_joint=rng.choice(["", "nan", "95000"]),
        )
        for _ in range(80)
    ]
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(["a.csv", "a.csv", "b.csv", ""]),
            "landed_at": rng.choice(_INSTANTS),
            "line_text": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _generate_applications(rng: Random) -> list[dict]:
    applications = []
    for app_id in range(120):
        submitted = rng.choice(_INSTANTS)
        delay = timedelta(
            days=rng.choice([0, 1, 1, 9]), microseconds=rng.choice([0, 1])
        )
        unseen_levels = rng.choice(
            [{}, {}, {"loan_purpose": "boat"}, {"homeownership": "RENT "}]
        )
        times = {
            "submitted_at": submitted if app_id % 15 else None,
            "received_at": submitted + delay,
        }
        applications.append(
            _random_borrower(rng) | unseen_levels | times | {"application_id": app_id}
        )
    return applications + applications[:20] + [applications[1]] * 70


def _random_loan_id(rng: Random) -> int:
    return rng.choice(
        [HOT_LOAN, HOT_LOAN, SUSPENSE_ACCOUNT, *rng.sample(range(300), 3)]
    )


def _generate_updates(rng: Random) -> list[dict]:
    updates = [
        {
            "update_id": update_id,
            "loan_id": _random_loan_id(rng),
            "effective_at": rng.choice(_INSTANTS),
            "received_at": rng.choice(_INSTANTS),
            "loan_status": rng.choice(_STATUSES),
            "balance": rng.choice(_AMOUNTS),
            "paid_total": rng.choice(_AMOUNTS),
            "paid_principal": rng.choice(_AMOUNTS),
        }
        for update_id in range(900)
    ]
    return updates + updates[:100]


def _generate_estimates(rng: Random) -> list[dict]:
    estimates = []
    for estimate_id in range(1_200):
        scorecard = rng.choice(["bureau", "bureau", "legacy", "Legacy", "flat"])
        valid_pd = {"bureau": rng.random(), "flat": 0.25}.get(
            scorecard, rng.randint(0, 10) / 10
        )
        estimates.append(
            {
                "estimate_id": estimate_id,
                "loan_id": (
                    _random_loan_id(rng) if estimate_id % 4 == 0 else rng.randrange(300)
                ),
                "scorecard": scorecard,
                "estimated_at": rng.choice(_INSTANTS),
                "pd": rng.choice([*[valid_pd] * 12, None, NAN, -1.0, 12.5]),
            }
        )
    base_estimate = {"loan_id": 290, "estimated_at": _INSTANTS[0]}
    return [
        *estimates,
        base_estimate | {"estimate_id": -1, "scorecard": "single", "pd": 0.5},
        base_estimate | {"estimate_id": -2, "scorecard": "broken", "pd": NAN},
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        "loans": _loans(rng),
        "loan_csv_lines": _generate_csv_lines(rng),
        "loan_applications": _generate_applications(rng),
        "loan_updates": _generate_updates(rng),
        "pd_estimates": _generate_estimates(rng),
        "lgd_rates": [
            {"sub_grade": "A1", "lgd": 0.0},
            {"sub_grade": "B2", "lgd": 0.45},
            {"sub_grade": "C3", "lgd": 0.6},
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_blank_tables() -> dict[str, list[dict]]:
    """Build tables with null loan attributes, keeping keys, timestamps, statuses and scores."""
    borrower_columns = set(LOAN_RECORD.names) - {"loan_status"}
    tables = make_edge_case_tables(seed=2)
    for name in ("loans", "loan_applications", "loan_updates"):
        tables[name] = [row | dict.fromkeys(borrower_columns) for row in tables[name]]
    return tables


def make_uniform_tables() -> dict[str, list[dict]]:
    """Build tables with three large groups of duplicate loans that differ only in ID and status."""
    statuses = ["Current", "Fully Paid", "Charged Off"]
    loan = BASE_LOAN | {"balance": 0.9, "emp_length": 0.9}
    loans = [
        loan | {"loan_id": i, "loan_status": statuses[i // 147]} for i in range(441)
    ]
    return make_edge_case_tables(seed=3) | {"loans": loans}
