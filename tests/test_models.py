"""Tests for training, saving, scoring, evaluating and explaining the default random forest."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from creditloom.models.importance import (
    impurity_importance,
    permutation_importance,
    with_permuted_values,
)
from creditloom.plans import scoring
from creditloom.sources.tables import read_table


@pytest.fixture(scope="module")
def run_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("forest")


def test_permutation_preserves_values_and_is_partition_independent(
    spark, like_a_cluster
):
    def collect_permuted_values(num_partitions):
        df = spark.range(500, numPartitions=num_partitions).selectExpr(
            "id AS loan_id", "id AS own"
        )
        return [
            row.donor
            for row in with_permuted_values(df, "own").orderBy("loan_id").collect()
        ]

    permutation = collect_permuted_values(1)
    assert sorted(permutation) == list(
        range(500)
    ) and permutation == collect_permuted_values(7)
    assert abs(np.corrcoef(permutation, range(500))[0, 1]) < 0.15
