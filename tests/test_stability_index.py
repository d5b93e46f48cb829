"""Tests for the monthly PSI against a pure Python reference, which keeps large integers exact."""

import math
from collections import Counter, defaultdict

import pytest

from creditloom.plans.monitoring import monthly_stability_index
from creditloom.policy import RESOLVED_STATUSES
from tests.awkward_book import make_edge_case_tables


def reference_psi(baseline: list, current: list) -> float:
    numbers = sorted(value for value in baseline if isinstance(value, int | float))
    edges = {
        numbers[math.ceil(k * len(numbers) / 10) - 1] for k in range(1, 10) if numbers
    }

    def compute_distribution(values: list) -> dict:
        bins = (
            sum(e < v for e in edges) if isinstance(v, int | float) else v
            for v in values
        )
        return {key: count / len(values) for key, count in Counter(bins).items()}

    dists = compute_distribution(baseline), compute_distribution(current)
    pairs = (
        [max(dist.get(key, 0), 0.0001) for dist in dists] for key in dists[0] | dists[1]
    )
    return sum(
        (actual - expected) * math.log(actual / expected) for expected, actual in pairs
    )


def test_psi_matches_python_reference_for_every_month_and_column(spark, awkward_book):
    tables = make_edge_case_tables()
    cohort = [
        loan for loan in tables["loans"] if loan.get("loan_status") in RESOLVED_STATUSES
    ]
    by_month = defaultdict(list)
    for application in {
        row["application_id"]: row for row in tables["loan_applications"]
    }.values():
        if submitted_at := application.get("submitted_at"):
            by_month[submitted_at.date().replace(day=1)].append(application)

    def get_values(rows: list[dict], name: str) -> list:
        return [
            value if value == value else None
            for value in (row.get(name) for row in rows)
        ]

    report = monthly_stability_index(spark, awkward_book).collect()
    assert len(report) == 28 * len(by_month)
    assert max(limit or 0 for limit in get_values(cohort, "total_credit_limit")) > 2**53
    for month, name, application_count, psi in report:
        assert application_count == len(by_month[month])
        assert psi == pytest.approx(
            reference_psi(get_values(cohort, name), get_values(by_month[month], name))
        )
