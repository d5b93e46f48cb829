"""Tests for distributed running totals and the exact statistics built on them."""

import statistics
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from creditloom.operators.ordering import running_totals, with_position
from creditloom.operators.quantiles import (
    Median,
    exact_medians,
    quantile,
    ranked_values,
)
from creditloom.sources.tables import create_small_dataframe

pytestmark = pytest.mark.usefixtures("like_a_cluster")

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
groups = st.sampled_from(["hot", "hot", "hot", "cold", None])


@few_examples
@given(
    st.dictionaries(
        st.tuples(groups, st.integers(-50, 50)), st.integers(-9, 9), min_size=30
    )
)
def test_running_totals_match_python_reference(spark, amounts):
    rows = [(*key, n) for key, n in amounts.items()]
    df = create_small_dataframe(spark, rows, "g string, k bigint, n bigint")
    result = running_totals(df, ["g"], [desc("k")], ["n"]).collect()
    assert len(result) == len(amounts)
    for row in result:
        assert row.n_total == sum(n for (g, _), n in amounts.items() if g == row.g)
        assert row.n_through == sum(
            n for (g, k), n in amounts.items() if g == row.g and k >= row.k
        )


@few_examples
@given(st.lists(st.integers(-8, 8).map(lambda n: n / 4), min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, values):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    ranked = ranked_values(
        create_small_dataframe(spark, zip(values), "x double"), ["x"]
    )
    actual = ranked.agg(*map(quantile, probabilities)).first()
    assert list(actual) == pytest.approx(np.quantile(values, probabilities))


def test_with_position_numbers_large_group_consecutively_across_partitions(spark):
    numbered = with_position(spark.range(20_000, numPartitions=3), [], [desc("id")])
    rows = numbered.withColumn("task", spark_partition_id()).collect()
    assert all(
        row.position == 20_000 - row.id and row.positions == 20_000 for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 20_000 / 4


def test_medians_are_exact(spark):
    even = [0.1, 0.7, 0.2, 9.0, 0.1, 3.0]
    odd = [5.0, 1.0, 5.0, -2.0, 4.0]
    rows = zip(even, [*odd, float("nan")], [None] * 6)
    df = create_small_dataframe(spark, rows, "even double, odd double, empty double")
    assert exact_medians(df, df.columns) == {
        "even": Median(statistics.median(even), 6),
        "odd": Median(4.0, 5),
        "empty": Median(None, 0),
    }
