"""Properties of the physical plans that matter on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from cartlens.operators import joins
from cartlens.operators.cleaning import flag_duplicates
from cartlens.operators.ordering import by_sorting, number_rows
from cartlens.operators.series import fill_gaps
from cartlens.plans import ingestion, reduction, series, serving
from cartlens.schema import LOG_COLUMNS
from cartlens.sources.tables import read_table
from cartlens.workspace import create_small_dataframe
from tests.support import at, session_settings, get_data_dir

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


def test_event_counts_use_column_pruning_pushdown_and_partial_aggregation(
    spark, plan_of
):
    plan = plan_of(reduction.event_counts_5min(spark, get_data_dir("0.001")))
    assert "ReadSchema: struct<event_time:timestamp,event_type:string>" in plan
    assert (
        "PushedFilters: [IsNotNull(event_time), IsNotNull(event_type)]" in plan
        and "partial_count" in plan
    )


def test_scan_first_prices_pushes_down_filter_without_shuffle(spark, plan_of):
    plan = plan_of(ingestion.scan_first_prices(spark, get_data_dir("0.001"), count=100))
    assert "LessThanOrEqual(line_no" in plan and "Exchange" not in plan


def test_sliding_sequences_avoid_python_udfs_and_single_partition(spark, plan_of):
    plan = plan_of(series.sliding_sequences(spark, get_data_dir("0.001")))
    assert "Python" not in plan and "SinglePartition" not in plan


def _count_plan_nodes(plan: str, node_name: str) -> int:
    return plan.partition("== Initial Plan ==")[0].count(node_name)


def test_series_tail_scans_once_and_limits_before_shuffle(spark, plan_of):
    plan = plan_of(series.series_tail(spark, get_data_dir("0.001")))
    assert (
        _count_plan_nodes(plan, "Scan parquet"),
        _count_plan_nodes(plan, "WindowGroupLimit"),
        _count_plan_nodes(plan, "Join"),
    ) == (1, 2, 0)


def test_fill_gaps_scales_partition_count_with_generated_rows(spark, plan_of):
    rows = [(key, at(minutes=5 * i), 1) for key in range(20) for i in (0, 99_999)]
    filled = fill_gaps(
        create_small_dataframe(spark, rows, "key int, time timestamp, n bigint"),
        ["key"],
        "time",
        ["n"],
    )
    partition_counts = filled.groupBy(F.spark_partition_id()).count()
    assert set(
        re.findall(
            r"hashpartitioning\(key#\d+, _start#\d+L, (\d+)\)",
            plan_of(partition_counts),
        )
    ) == {"8"}
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 2_000_000 and max(sizes) < 260_000


def test_quality_by_category_aggregates_in_one_scan_before_scoring(spark, plan_of):
    plan = plan_of(serving.stored_svm_quality_by_category(spark, get_data_dir("0.001")))
    assert (
        _count_plan_nodes(plan, "Scan parquet"),
        _count_plan_nodes(plan, "ArrowEvalPython"),
    ) == (1, 1)


@pytest.mark.parametrize(
    ("max_bytes", "n_scans", "n_joins_by_shuffle"), [(10**6, 2, 1), (0, 1, 3)]
)
def test_flag_duplicates_shuffles_log_at_most_once(
    spark, plan_of, monkeypatch, max_bytes, n_scans, n_joins_by_shuffle
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = plan_of(
            flag_duplicates(
                read_table(spark, get_data_dir("0.001"), "shop_events"),
                LOG_COLUMNS,
                "event_no",
            )
        )
    assert (
        _count_plan_nodes(plan, "Scan parquet"),
        _count_plan_nodes(plan, "SortMergeJoin"),
    ) == (n_scans, n_joins_by_shuffle)


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(1, True), (1000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, plan_of, monkeypatch, text_length, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), text_length))
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        assert (
            "BroadcastHashJoin"
            in plan_of(joins.join_lookup(spark.range(100), lookup_df, ["id"]))
        ) == is_broadcast


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark, plan_of):
    df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | skew_settings):
        assert "skew=true" in plan_of(
            joins.null_safe_join(df, df.groupBy("key").count(), ["key"])
        )


def test_sorting_spreads_large_group_across_all_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ordered = by_sorting(
            spark.range(40_000).withColumn("key", F.col("id") < 0), ["key"], "id"
        )
    assert (
        ordered.rows.groupBy(ordered.block).count().agg(F.max("count")).first()[0]
        < 14_000
    )


def test_row_numbers_are_stable_after_shuffle_file_loss(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = number_rows(spark.range(50_000).repartition(7), [], "id")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered.where("pos = id").count() == 50_000
