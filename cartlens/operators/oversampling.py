"""Minority class oversampling for binary labels with SMOTE (Chawla et al., 2002)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.arrays import sorted_without_nulls
from cartlens.functions.draws import seeded_randint, seeded_uniform
from cartlens.operators.neighbours import nearest_neighbours
from cartlens.operators.ordering import number_rows

K_NEIGHBOURS = 5
_SYNTHETIC_ROWS_PER_TASK = 2_000_000


def class_sizes(df: DataFrame, weight_col: str | None = None) -> tuple[int, int]:
    """Return the row counts for ``label`` 0 and ``label`` 1, optionally weighted by ``weight_col``."""
    count_aggs = [
        F.sum(
            F.when(
                F.col("label") == label, F.col(weight_col) if weight_col else F.lit(1)
            )
        )
        for label in (0, 1)
    ]
    return tuple(count or 0 for count in df.agg(*count_aggs).first())


def can_oversample(class_counts: Sequence[int]) -> bool:
    """Return whether every minority class row has enough neighbours for SMOTE."""
    return min(class_counts) > K_NEIGHBOURS


def count_synthetic_rows(class_counts: Sequence[int]) -> int:
    """Return the number of rows ``smote`` generates. Synthetic rows are numbered from 0."""
    return max(class_counts) - min(class_counts) if can_oversample(class_counts) else 0


def smote(
    df: DataFrame,
    class_counts: Sequence[int],
    id_col: str,
    value_col: str,
    flag_cols: Sequence[str],
    scale: float,
    seed: int,
) -> DataFrame:
    """Generate the synthetic rows that balance the two ``class_sizes``, or none if ``can_oversample`` is false.

    Each row ``new_no`` is interpolated with a random ``weight`` between a random minority row, ``base_no``,
    and one of its nearest neighbours, ``neighbour_no``. One-hot features stay fractional: ``flags`` lists
    the non-zero features in sorted order, and ``amounts`` holds their values.
    """
    spark = df.sparkSession
    n_minority = min(class_counts)
    n_synthetic = count_synthetic_rows(class_counts)
    minority = df.where(
        (F.col("label") == class_counts.index(n_minority)) & F.lit(n_synthetic > 0)
    )
    numbered = number_rows(
        minority.select(id_col, "label", value_col, *flag_cols), [], id_col
    )
    neighbours = nearest_neighbours(
        numbered, id_col, value_col, flag_cols, K_NEIGHBOURS, scale
    )

    # If a row and its neighbour match on all flags, interpolation leaves the flags unchanged for any weight.
    flag_pairs = [(F.col(flag), F.col(f"neighbour.point.{flag}")) for flag in flag_cols]
    flags_match = reduce(
        Column.__and__, [base.eqNullSafe(neighbour) for base, neighbour in flag_pairs]
    )
    pairs = neighbours.withColumns(
        {
            "pair_no": F.col("pos") * K_NEIGHBOURS + F.col("place"),
            "kept": F.when(flags_match, sorted_without_nulls(*flag_cols)),
        }
    )

    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_synthetic // _SYNTHETIC_ROWS_PER_TASK
    )
    base_pos = seeded_randint(max(n_minority, 1), seed, "base", "id")
    neighbour_rank = seeded_randint(K_NEIGHBOURS, seed, "neighbour", "id") + 1
    sampled_ids = (
        spark.range(0, n_synthetic, 1, n_partitions)
        .select("id", base_pos * K_NEIGHBOURS + neighbour_rank)
        .toDF("new_no", "pair_no")
    )
    sampled_pairs = sampled_ids.join(pairs, "pair_no").withColumn(
        "weight", seeded_uniform(seed, "weight", "new_no")
    )
    sparse_entries = [
        entry
        for base, neighbour in flag_pairs
        for entry in _interpolate_one_hot(base, neighbour)
    ]
    interpolated = sampled_pairs.withColumn(
        "mixed", F.when(F.isnull("kept"), sorted_without_nulls(*sparse_entries))
    )
    return interpolated.select(
        "new_no",
        "label",
        F.col(id_col).alias("base_no"),
        F.col("neighbour.id").alias("neighbour_no"),
        "weight",
        (
            F.col(value_col)
            + F.col("weight") * (F.col("neighbour.point.value") - F.col(value_col))
        ).alias(value_col),
        F.coalesce("mixed.flag", "kept").alias("flags"),
        F.coalesce("mixed.amount", F.array_repeat(F.lit(1.0), F.size("kept"))).alias(
            "amounts"
        ),
    )


def _interpolate_one_hot(base: Column, neighbour: Column) -> list[Column]:
    """Return interpolated (flag, amount) structs for the base and neighbour; null for a null flag or zero amount."""
    neighbour_weight = F.when(base.eqNullSafe(neighbour), 0.0).otherwise(
        F.col("weight")
    )
    return [
        F.when(
            flag.isNotNull() & (amount > 0),
            F.struct(flag.alias("flag"), amount.alias("amount")),
        )
        for flag, amount in [
            (base, 1 - neighbour_weight),
            (neighbour, neighbour_weight),
        ]
    ]
