"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cartlens.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_CELL = 16


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size in bytes, erring on the high side."""
    base_size = F.lit(_BYTES_PER_CELL).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        return F.ifnull(
            F.aggregate(
                value,
                base_size,
                lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
            ),
            base_size,
        )
    return (
        F.ifnull(base_size + F.octet_length(value), base_size)
        if isinstance(kind, StringType | BinaryType)
        else base_size
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit. ``df`` should be cheap to read twice."""
    size_bytes = (
        df.agg(F.sum(_estimate_size_bytes(F.struct(*df.columns), df.schema))).first()[0]
        or 0
    )
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table using null-safe key equality. With no keys, the lookup must be a single row.

    Null-safe keys also force a separate shuffle on each side, even when the lookup was just grouped by
    the same keys. AQE needs those shuffles to split a skewed key across tasks.
    """
    if not keys:
        scalar_subquery = lookup_df.select(F.struct(*lookup_df.columns)).scalar()
        return rows.withColumn("_details", scalar_subquery).select(
            *rows.columns, "_details.*"
        )
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``null_safe_join`` with the lookup materialized and, if small, broadcast to avoid shuffling ``rows``."""
    return null_safe_join(
        rows,
        broadcast_if_small(materialize(lookup_df)) if keys else lookup_df,
        keys,
        how,
    )


def apply_to_distinct_values(
    rows: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an expensive column-adding transform to the distinct values of ``columns``, then join the results back."""
    return join_lookup(
        rows, transform(rows.select(*columns).distinct()), columns, "left"
    )
