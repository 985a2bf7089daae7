"""Exact-size sampling without replacement, and train/test splits.

Rows are selected in order of a seeded hash of their ID, so results are deterministic regardless of
partitioning. Spark's built-in ``sample`` and ``randomSplit`` only approximate the requested size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.draws import draw
from cartlens.functions.values import ColumnLike, as_column, multiply_as_decimal
from cartlens.operators.ordering import number_rows
from cartlens.operators.selection import (
    take_first_rows,
    take_lowest_per_stratum,
    within_quota,
)
from cartlens.workspace import materialize

# Leading fraction of a time series used to train a forecaster.
TRAIN_SHARE = 0.8


def _stratum_sample_size(size: ColumnLike, fraction: float) -> Column:
    return F.bround(multiply_as_decimal(size, fraction)).cast("bigint")


def stratified_sample(
    df: DataFrame, id_col: str, strata: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounding half to even. Rows with a null stratum are excluded."""
    candidates = df.dropna(subset=list(strata))
    return take_lowest_per_stratum(
        candidates,
        draw(seed, "stratum", id_col),
        lambda size: _stratum_sample_size(size, fraction),
        strata,
    )


def exact_sample(df: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or return all rows if there are fewer."""
    return take_first_rows(df, draw(seed, "size", id_col), size)


def capped_stratified_sample(
    df: DataFrame,
    id_col: str,
    strata: Sequence[str],
    fraction: float,
    size: int,
    seed: int,
) -> DataFrame:
    """Return a stratified sample, randomly downsampled to at most ``size`` rows."""
    return exact_sample(
        materialize(stratified_sample(df, id_col, strata, fraction, seed)),
        id_col,
        size,
        seed,
    )


def block_sample(
    df: DataFrame,
    id_col: str,
    strata: Sequence[str],
    fraction: float,
    size: int,
    block_rows: int,
    seed: int,
) -> DataFrame:
    """Take stratified samples from consecutive blocks until they total ``size`` rows. Adds ``block_no``.

    Only the leading blocks are numbered; if they yield too few rows, the block count is doubled. Standard windows
    and a limit suffice, since the block size bounds each stratum and the excess is less than one block's quota.
    """
    n_blocks = math.ceil(size / (block_rows * fraction))
    stratum_window = Window.partitionBy("block_no", *strata)
    rank = F.row_number().over(stratum_window.orderBy(draw(seed, "stratum", id_col)))
    while True:
        numbered = number_rows(
            take_first_rows(df, id_col, n_blocks * block_rows), [], id_col
        )
        sampled = materialize(
            numbered.select(
                *df.columns, F.floor(F.col("pos") / block_rows).alias("block_no")
            )
            .dropna(subset=list(strata))
            .withColumn(
                "_is_drawn",
                rank
                <= _stratum_sample_size(F.count("*").over(stratum_window), fraction),
            )
            .where("_is_drawn")
            .drop("_is_drawn")
        )
        n_sampled, last_block = (
            sampled.orderBy("block_no")
            .limit(size)
            .agg(F.count("*"), F.max("block_no"))
            .first()
        )
        if n_sampled == size or df.count() <= n_blocks * block_rows:
            return (
                sampled.where(F.col("block_no") <= last_block)
                .orderBy(draw(seed, "size", id_col))
                .limit(size)
            )
        n_blocks *= 2


def random_split(
    df: DataFrame,
    id_col: str,
    test_fraction: float,
    seed: int,
    ids_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``ceil(test_fraction * n)`` random rows and ``train`` for the rest.

    If ``df`` is expensive to compute, pass its ``id_col`` column as ``ids_df``, which is scanned instead.
    """
    ids_df = df if ids_df is None else ids_df
    is_test = within_quota(
        ids_df,
        draw(seed, "split", id_col),
        lambda size: F.ceil(multiply_as_decimal(size, test_fraction)),
    )
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def prefix_size(size: ColumnLike, fraction: float = TRAIN_SHARE) -> Column:
    """Return the row count of the first ``fraction`` of ``size`` ordered rows, rounded down."""
    return F.floor(multiply_as_decimal(size, fraction)).cast("bigint")


def assign_sequential_split(
    pos: ColumnLike, size: ColumnLike, train_fraction: float = TRAIN_SHARE
) -> Column:
    """Label the first ``train_fraction`` of positions as ``train`` and the rest as ``test``."""
    return F.when(
        as_column(pos) < prefix_size(size, train_fraction), "train"
    ).otherwise("test")
