"""Select the k lowest rows per stratum when k is too large for ``orderBy().limit()``.

Radix selection avoids large sorts and shuffles. A histogram of leading bits locates the bucket containing each
stratum's k-th value, which is split recursively until one task can rank it. Rows are then filtered by that cutoff.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.values import ColumnLike, as_column
from cartlens.operators.joins import null_safe_join, broadcast_if_small, join_lookup
from cartlens.operators.ordering import WindowFrames
from cartlens.workspace import materialize

Quota = Callable[[Column], Column]

BUCKET_BITS = 10
MAX_RANKED_ROWS = 1_000_000


class _BoundaryBuckets(NamedTuple):
    """Each stratum's bucket, from ``_low`` to ``_high``, that contains the cutoff at rank ``_wanted``."""

    buckets: DataFrame
    lowest: int | None
    highest: int | None
    rows_to_rank: int | None
    differing_bits: int | None


def _find_boundary_buckets(
    candidates: DataFrame, strata: Sequence[str], quota: Quota, remaining_bits: int
) -> _BoundaryBuckets:
    """Bucket candidates by their highest unresolved bits, and keep the bucket containing each stratum's cutoff."""
    frames = WindowFrames(strata, "_low")
    bucket_size = F.col("_size")
    n_total = F.sum(bucket_size).over(frames.whole())
    n_preceding = F.sum(bucket_size).over(frames.forwards()) - bucket_size
    buckets = materialize(
        candidates.groupBy(
            *candidates.drop("_value").columns,
            F.shiftright("_value", max(remaining_bits - BUCKET_BITS, 0)),
        )
        .agg(
            F.count("*").alias("_size"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .withColumn(
            "_wanted", F.least(quota(n_total).cast("bigint"), n_total) - n_preceding
        )
        .where(F.col("_wanted").between(1, bucket_size))
    )
    stats = buckets.agg(
        F.min("_low"),
        F.max("_high"),
        F.when(F.bool_or(F.col("_wanted") < bucket_size), F.max(bucket_size)),
        F.max(F.col("_low").bitwiseXOR(F.col("_high"))),
    )
    return _BoundaryBuckets(
        buckets.select(*strata, "_wanted", "_low", "_high"), *stats.first()
    )


def _find_cutoffs(
    values: DataFrame, strata: Sequence[str], boundary: _BoundaryBuckets
) -> DataFrame:
    """Split the boundary buckets until they are small enough to rank, and return each stratum's inclusive ``cutoff``."""
    if not boundary.rows_to_rank:
        return boundary.buckets.select(*strata, F.col("_high").alias("cutoff"))
    value = F.col("_value")
    # Filter on literal bounds so the predicate is pushed down to the scan, ahead of any parsing.
    prefiltered = values.where(value.between(boundary.lowest, boundary.highest))
    candidates = null_safe_join(
        prefiltered,
        broadcast_if_small(boundary.buckets) if strata else boundary.buckets,
        strata,
    )
    candidates = candidates.where(value.between(F.col("_low"), F.col("_high"))).select(
        *strata, "_wanted", "_value"
    )
    if boundary.rows_to_rank > MAX_RANKED_ROWS and boundary.differing_bits:
        refined = _find_boundary_buckets(
            candidates,
            strata,
            lambda size: F.col("_wanted"),
            boundary.differing_bits.bit_length(),
        )
        return _find_cutoffs(values, strata, refined)
    ranked = candidates.withColumn(
        "_rank",
        F.row_number().over(WindowFrames([*strata, "_wanted"], "_value").ordered()),
    )
    return ranked.where(F.col("_rank") == F.col("_wanted")).select(
        *strata, value.alias("cutoff")
    )


def within_quota(df: DataFrame, sort_key: ColumnLike, quota: Quota) -> Column:
    """Return a predicate matching the ``quota(n)`` lowest of all n rows. ``sort_key`` must be a unique bigint."""
    values = df.select(as_column(sort_key).alias("_value"))
    cutoff_row = _find_cutoffs(
        values, [], _find_boundary_buckets(values, [], quota, 64)
    ).first()
    return as_column(sort_key) <= cutoff_row.cutoff if cutoff_row else F.lit(False)


def take_lowest_per_stratum(
    df: DataFrame, sort_key: ColumnLike, quota: Quota, strata: Sequence[str]
) -> DataFrame:
    """Keep the ``quota(n)`` lowest rows of each stratum of n rows. The input is scanned twice, regardless of size."""
    keyed = df.withColumn("_value", as_column(sort_key))
    boundary = _find_boundary_buckets(
        keyed.select(*strata, "_value"), strata, quota, 64
    )
    candidates = materialize(keyed.where(F.col("_value") <= boundary.highest))
    with_cutoffs = join_lookup(
        candidates,
        _find_cutoffs(candidates.select(*strata, "_value"), strata, boundary),
        strata,
    )
    return with_cutoffs.where(F.col("_value") <= F.col("cutoff")).select(*df.columns)


def take_first_rows(df: DataFrame, sort_key: ColumnLike, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by a unique bigint ``sort_key``, or all rows if there are fewer."""
    return df.where(within_quota(df, sort_key, lambda size: F.lit(limit)))


def take_first_filtered_rows(
    df: DataFrame,
    sort_key: str,
    limit: int,
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the first ``limit`` rows of ``filter_func(df)``, running the expensive filter on growing prefixes only."""
    n_rows, prefix_size = df.count(), 2 * limit
    if n_rows <= limit:
        return filter_func(df)
    while prefix_size < n_rows:
        filtered = filter_func(take_first_rows(df, sort_key, prefix_size))
        if filtered.count() >= limit:
            return take_first_rows(filtered, sort_key, limit)
        prefix_size *= 4
    return take_first_rows(filter_func(df), sort_key, limit)
