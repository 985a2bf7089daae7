import pytest
from pyspark.sql import functions as F

from cartlens.operators import sampling, selection
from cartlens.workspace import create_small_dataframe
from tests.support import assert_rows, to_sorted_rows


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("count", [0, 1, 40, 1000])
def test_take_first_rows_handles_clustered_values(spark, count):
    values = [-(2**63), *range(-30, 30), *range(2**40, 2**40 + 30), 2**63 - 1]
    df = create_small_dataframe(spark, zip(values), "id bigint")
    assert_rows(selection.take_first_rows(df, "id", count), zip(values[:count]))


@pytest.mark.parametrize("first_kept", [0, 100, 995])
def test_take_first_filtered_rows_finds_matches_at_any_offset(spark, first_kept):
    result = selection.take_first_filtered_rows(
        spark.range(1000), "id", 10, lambda df: df.where(F.col("id") >= first_kept)
    )
    assert_rows(result, zip(range(1000)[first_kept:][:10]))


def test_stratum_quotas_round_half_to_even(spark):
    quota_by_size = {49: 0, 50: 0, 51: 1, 150: 2, 250: 2, None: 0}
    strata = [size for size in quota_by_size for _ in range(size or 200)]
    df = create_small_dataframe(spark, enumerate(strata), "id bigint, size int")
    sample = sampling.stratified_sample(df, "id", ["size"], 0.01, seed=1)
    assert_rows(
        sample.groupBy("size").count(),
        [(size, quota) for size, quota in quota_by_size.items() if quota],
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    sample = to_sorted_rows(sampling.exact_sample(df, "id", 100, seed=1))
    assert (
        to_sorted_rows(
            sampling.exact_sample(
                df.orderBy(F.desc("id")).repartition(7), "id", 100, seed=1
            )
        )
        == sample
    )
    assert (
        len(
            set(sample)
            & set(to_sorted_rows(sampling.exact_sample(df, "id", 100, seed=2)))
        )
        < 15
    )


def test_random_split_is_uniform(spark):
    split = sampling.random_split(spark.range(0, 10_000_000, 100), "id", 0.3, seed=42)
    for group_key in (F.floor(F.col("id") / 1_000_000), F.col("id") % 1000):
        test_counts = [
            row["count"]
            for row in split.where("split = 'test'")
            .groupBy(group_key)
            .count()
            .collect()
        ]
        assert sum(test_counts) == 30_000 and all(
            abs(count - 3000) < 200 for count in test_counts
        )


def test_random_split_holds_out_three_of_seven_rows_and_sequential_split_two(spark):
    sequential_split = sampling.assign_sequential_split("id", F.lit(7))
    df = sampling.random_split(spark.range(7), "id", 0.3, seed=42).withColumn(
        "timely", sequential_split
    )
    assert df.where("split = 'test'").count() == 3
    assert_rows(df.where("timely = 'test'").select("id"), [(5,), (6,)])


@pytest.mark.parametrize(
    ("first_timed", "used_blocks"), [(0, {0, 1, 2}), (5000, {5, 6, 7})]
)
def test_block_sampling_stops_at_target_size(spark, first_timed, used_blocks):
    hour = F.when(F.col("id") >= first_timed, F.col("id") % 2)
    df = spark.range(20_000).select(
        (F.col("id") * 3).alias("event_no"), hour.alias("hour")
    )
    sample = sampling.block_sample(
        df, "event_no", ["hour"], 0.1, size=250, block_rows=1000, seed=1
    ).collect()
    assert len(sample) == 250 and {row.block_no for row in sample} == used_blocks
    assert all(row.block_no == row.event_no // 3000 for row in sample)
