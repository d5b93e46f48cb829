"""Tests for query plan and join properties that only matter at scale."""

import re
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr, lit, spark_partition_id

from creditloom.operators.joins import (
    salt_join_sides,
    lookup_join,
    shards_per_key,
    repartition_if_needed,
)
from creditloom.operators.selection import distinct_applications
from creditloom.plans.catalog import QUERIES
from creditloom.sources.schemas import TABLE_SCHEMAS
from creditloom.sources.tables import read_table, create_small_dataframe
from creditloom.sources.workspace import get_shared_folder
from tests.support import assert_same_rows, session_settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(spark, small_book, capsys):
    def explain(name):
        QUERIES[name](spark, small_book).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    df = spark.range(6_000).selectExpr(
        "id", "array('hot', 'hot', 'stray', NULL)[id % 4] AS key"
    )
    return df, create_small_dataframe(
        spark, [("hot", 1), ("unused", 2)], "key string, rate bigint"
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("cohort_signals")
    assert "PushedFilters: [In(loan_status" in plan
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 5


def test_time_and_range_filters_are_pushed_down(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", plan_of("expected_loss_backtest"))
    )
    assert (
        "LessThan(effective_at" in pushed_filters
        and "LessThan(estimated_at" in pushed_filters
    )
    assert (
        "LessThanOrEqual(pd" in pushed_filters
        and "GreaterThan(balance" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["feature_table", "assemble_feature_vectors", "balanced_weights"]
)
def test_encoding_and_splitting_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_applications_are_deduplicated_without_sorting(spark, small_book, capsys):
    distinct_applications(read_table(spark, small_book, "loan_applications")).explain()
    assert "Sort" not in capsys.readouterr().out


def count_scanned_rows(spark, action) -> int:
    """Return the total rows output by Parquet scans across all queries triggered by `action`."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    previous_id = get_latest_execution_id()
    action()
    scan_counts = {}
    for execution_id in range(previous_id + 1, get_latest_execution_id() + 1):
        metric_entries = (
            status_store.executionMetrics(execution_id).mkString("\0").split("\0")
        )
        metric_values = dict(entry.split(" -> ") for entry in metric_entries if entry)
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            for metric in (
                as_java(node.metrics()) if "Scan parquet" in node.name() else ()
            ):
                accumulator_id = str(metric.accumulatorId())
                if (
                    metric.name() == "number of output rows"
                    and accumulator_id in metric_values
                ):
                    scan_counts[accumulator_id] = metric_values[accumulator_id]
    return sum(int(count.replace(",", "")) for count in scan_counts.values())


@pytest.mark.parametrize(
    "name", ["stream_loan_labels", "stream_expected_loss", "stream_estimate_outcomes"]
)
def test_small_batch_scan_does_not_scale_with_history_size(spark, tmp_path, name):
    def append_batch(
        data_dir, num_loans: int, first_id: int, status: str, tables: list[str]
    ) -> None:
        column_exprs = {
            **dict.fromkeys(["update_id", "estimate_id"], f"id + {first_id}"),
            **dict.fromkeys(["state", "sub_grade"], "'A'"),
            **dict.fromkeys(["pd", "lgd", "balance"], "0.5"),
            "loan_id": "id * 50",
            "estimated_at": "'2024-01-01'",
            "effective_at": "'2024-02-01'",
            "loan_status": f"'{status}'",
        }
        for table in tables:
            schema = TABLE_SCHEMAS[table]
            columns = (
                expr(column_exprs.get(f.name, "NULL")).cast(f.dataType) for f in schema
            )
            df = spark.range(
                1 if table == "lgd_rates" else num_loans, numPartitions=1
            ).select(*columns)
            df.toDF(*schema.names).write.mode("append").parquet(
                f"{data_dir}/{table}.parquet"
            )

    def measure_small_batch_scan(num_loans: int) -> int:
        data_dir = tmp_path / str(num_loans)
        streamed_tables = ["loan_updates", "pd_estimates"]
        run_stream = partial(
            QUERIES[name], spark, str(data_dir), str(data_dir / "output")
        )
        append_batch(
            data_dir,
            num_loans,
            0,
            "Charged Off",
            ["loans", "lgd_rates", *streamed_tables],
        )
        run_stream()
        append_batch(data_dir, 10, num_loans, "Current", streamed_tables)
        return count_scanned_rows(spark, run_stream)

    assert (
        100 < measure_small_batch_scan(200_000) < 1.5 * measure_small_batch_scan(20_000)
    )


@pytest.mark.parametrize("partitions", ["2", "40"])
def test_key_is_salted_by_row_count_regardless_of_relative_frequency(spark, partitions):
    left = spark.range(20_000).selectExpr("id AS left_id", "IF(id < 100, 0, id) AS key")
    right = spark.range(200).selectExpr("id AS right_id", "id AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        salted, replicated = salt_join_sides(
            left, right, ["key"], ["left_id", "right_id"], shard_rows=20
        )
        assert salted.filter("key = 0").drop("left_id").distinct().count() == 5
        replica_counts = Counter(row.key for row in replicated.collect())
    assert replica_counts == {0: 5} | dict.fromkeys(range(100, 200), 1)


def test_top_expected_losses_applies_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_expected_losses"))


@pytest.mark.parametrize(
    "name", ["realized_default_losses", "confusion_metrics", "null_profile"]
)
def test_plan_has_no_window_operator(plan_of, name):
    assert "Window" not in plan_of(name)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookups_match_plain_join(skewed, how):
    df, rates = skewed
    expected = df.join(rates, "key", how).toArrow()
    assert_same_rows(lookup_join(df, rates, ["key"], how), expected)
    assert_same_rows(lookup_join(df, rates, ["key"], how, broadcast_limit=0), expected)


def test_lookup_join_salts_hot_key_above_broadcast_limit(skewed):
    joined = lookup_join(*skewed, ["key"], broadcast_limit=0)
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < partition_sizes.total() / 3
    )


def test_salting_one_hot_key_does_not_replicate_entire_lookup(spark):
    df = spark.range(300_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    shards = (
        df.select("key").distinct().withColumn("shards", shards_per_key(df, ["key"]))
    )
    assert shards.filter("key = 0").first()["shards"] > 1_000
    assert shards.agg(avg("shards")).first()[0] < 1.5


def test_salting_distributes_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(3_200, numPartitions=32).select(lit("hot").alias("key"))
    rates = create_small_dataframe(spark, [("hot", 1)], "key string, rate bigint")
    joined = lookup_join(duplicates, rates, ["key"], broadcast_limit=0)
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == 3_200
        and max(partition_sizes.values()) < partition_sizes.total() / 3
    )


def test_repartitions_only_when_file_has_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism

    def write_and_repartition(row_groups):
        path = tmp_path / f"{row_groups}.parquet"
        keys = pa.table({"key": range(1_000 * cores)})
        pq.write_table(keys, path, row_group_size=len(keys) // row_groups)
        split_bytes = str(path.stat().st_size // cores + 1)
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            scan = spark.read.parquet(str(path))
            result = repartition_if_needed(scan, "key")
            return (
                result is not scan,
                result.select(spark_partition_id()).distinct().count(),
            )

    assert write_and_repartition(row_groups=1) == (cores > 1, cores)
    assert write_and_repartition(row_groups=cores) == (False, cores)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
