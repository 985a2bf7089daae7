"""Window functions that scale to groups of any size.

A standard window processes an entire group in one task. This module splits each group into consecutive blocks
of bounded size. Windows run within each block, and state from other blocks (a running count, the latest
values) comes from a second window over one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlens.functions.times import WEEK, floor_time
from cartlens.functions.values import ColumnLike, as_column
from cartlens.operators.joins import join_lookup
from cartlens.workspace import materialize

BLOCK_BITS = 15
BLOCK_SECONDS = WEEK

# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_PARTITION_BITS = 33


@dataclass(frozen=True)
class WindowFrames:
    """Window frames over the rows of one block, or over the blocks of one group."""

    partition: Sequence[str]
    order: str

    def forwards(
        self, start: int = Window.unboundedPreceding, end: int = 0
    ) -> WindowSpec:
        """Return an ascending frame from ``start`` (unbounded by default) to ``end``, relative to the current row."""
        return self.ordered().rowsBetween(start, end)

    def backwards(self, end: int = 0) -> WindowSpec:
        """Return a descending frame from the last row to the current row, which ``end=-1`` excludes."""
        return (
            self.whole()
            .orderBy(F.desc(self.order))
            .rowsBetween(Window.unboundedPreceding, end)
        )

    def ordered(self) -> WindowSpec:
        """Return an ordered window with no explicit frame, for ``lag``, ``lead`` and ranking functions."""
        return self.whole().orderBy(self.order)

    def whole(self) -> WindowSpec:
        """Return a window over the entire partition."""
        return Window.partitionBy(*self.partition)


@dataclass(frozen=True)
class Scan:
    """A window function evaluated block by block in three steps.

    ``summary`` aggregates a block, given the order column. ``carry`` turns a group's summaries into the state
    carried into each block. ``finish`` combines that state with a window within the block.
    """

    summary: Callable[[str], Column]
    carry: Callable[[Column, WindowFrames], Column]
    finish: Callable[[Column, WindowFrames], Column] = lambda carried, rows: carried


@dataclass(frozen=True)
class Ordered:
    """A DataFrame with an ``order`` column that is unique per key, and a ``block`` that is non-decreasing in it."""

    rows: DataFrame
    keys: Sequence[str]
    order: str
    block: Column

    def scan(self, **columns: Scan) -> DataFrame:
        """Evaluate each scan and add its result as a named column."""
        carry_cols = {name: f"_carried_{name}" for name in columns}
        # A single struct key makes the join null-safe and lets the join and the window share a shuffle.
        df = self.rows.withColumn(
            "_block", F.struct(*self.keys, self.block.alias("_no"))
        )
        blocks = WindowFrames([f"_block.{key}" for key in self.keys], "_block._no")
        block_state = (
            df.groupBy("_block")
            .agg(
                *[
                    scan.summary(self.order).alias(name)
                    for name, scan in columns.items()
                ]
            )
            .select(
                "_block",
                *[
                    scan.carry(F.col(name), blocks).alias(carry_cols[name])
                    for name, scan in columns.items()
                ],
            )
        )
        row_frames = WindowFrames(["_block"], self.order)
        output_cols = {
            name: scan.finish(F.col(carry_cols[name]), row_frames)
            for name, scan in columns.items()
        }
        return (
            df.join(block_state, "_block")
            .withColumns(output_cols)
            .drop("_block", *carry_cols.values())
        )

    def over(self, rows: DataFrame) -> "Ordered":
        """Apply the same ordering to a derived DataFrame."""
        return replace(self, rows=rows)


def by_time(series: DataFrame, keys: Sequence[str], time: str) -> Ordered:
    """Order time series on a fixed interval, such as 5 minutes. The interval bounds the size of each weekly block."""
    return Ordered(series, keys, time, floor_time(time, BLOCK_SECONDS))


def by_position(points: DataFrame, keys: Sequence[str], pos_col: str) -> Ordered:
    """Order rows by an existing position column."""
    return Ordered(points, keys, pos_col, F.shiftright(pos_col, BLOCK_BITS))


def by_sorting(rows: DataFrame, keys: Sequence[str], *order: ColumnLike) -> Ordered:
    """Order arbitrary rows with a range-partitioned sort, which stays balanced on skewed data.

    The order must have no ties within a key. The sorted rows are checkpointed, because Spark resamples the
    range boundaries on each evaluation. Adds a monotonically increasing ``_row`` column.
    """
    ranked = rows.orderBy(*keys, *order).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    return Ordered(materialize(ranked), keys, "_row", F.shiftright("_row", BLOCK_BITS))


def number_rows(rows: DataFrame, keys: Sequence[str], *order: ColumnLike) -> DataFrame:
    """Add the zero-based row number ``pos`` and the group size ``n_points``, shuffling the rows once."""
    # No window runs within these blocks, so each can span an entire sort partition.
    ranked = by_sorting(rows, keys, *order).rows.withColumn(
        "_block", F.shiftright("_row", _PARTITION_BITS)
    )
    blocks = WindowFrames(keys, "_block")
    offsets = (
        ranked.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last"))
        .select(
            *keys,
            "_block",
            (F.sum("_size").over(blocks.forwards()) - 1 - F.col("_last")).alias(
                "_offset"
            ),
            F.sum("_size").over(blocks.whole()).alias("n_points"),
        )
    )
    numbered = join_lookup(ranked, offsets, [*keys, "_block"]).withColumn(
        "pos", F.col("_row") + F.col("_offset")
    )
    return numbered.drop("_row", "_block", "_offset")


def running_sum(value: ColumnLike, start: int = 0) -> Scan:
    """Return a scan for the cumulative sum, including the current row."""
    return Scan(
        lambda order: F.sum(value),
        lambda sums, blocks: F.coalesce(
            F.sum(sums).over(blocks.forwards(end=-1)), F.lit(0)
        )
        + start,
        lambda carried, rows: carried + F.sum(value).over(rows.forwards()),
    )


def position(first: int = 0) -> Scan:
    """Return a scan for the row number within each group, starting at ``first``."""
    return running_sum(F.lit(1), start=first - 1)


def group_total(agg_func: Callable[[ColumnLike], Column], value: ColumnLike) -> Scan:
    """Return a scan that applies ``F.sum``, ``F.min`` or ``F.max`` over the entire group."""
    return Scan(
        lambda order: agg_func(value),
        lambda totals, blocks: agg_func(totals).over(blocks.whole()),
    )


def group_size() -> Scan:
    """Return a scan for the row count of each group."""
    return group_total(F.sum, F.lit(1))


def previous_value(value: ColumnLike) -> Scan:
    """Return a scan for the previous row's value (``lag``). Values must not be null."""
    return Scan(
        lambda order: F.max_by(value, order),
        lambda last_values, blocks: F.lag(last_values).over(blocks.ordered()),
        lambda carried, rows: F.coalesce(F.lag(value).over(rows.ordered()), carried),
    )


def next_value(value: ColumnLike) -> Scan:
    """Return a scan for the next row's value (``lead``). Values must not be null."""
    return Scan(
        lambda order: F.min_by(value, order),
        lambda first_values, blocks: F.lead(first_values).over(blocks.ordered()),
        lambda carried, rows: F.coalesce(F.lead(value).over(rows.ordered()), carried),
    )


def forward_fill(value: ColumnLike) -> Scan:
    """Return a scan for the last non-null value at or before the current row."""
    return Scan(
        lambda order: F.max_by(
            value, F.when(as_column(value).isNotNull(), F.col(order))
        ),
        lambda last_values, blocks: F.last(last_values, True).over(
            blocks.forwards(end=-1)
        ),
        lambda carried, rows: F.coalesce(
            F.last(value, True).over(rows.forwards()), carried
        ),
    )


def backward_fill(value: ColumnLike) -> Scan:
    """Return a scan for the first non-null value at or after the current row."""
    return Scan(
        lambda order: F.min_by(
            value, F.when(as_column(value).isNotNull(), F.col(order))
        ),
        lambda first_values, blocks: F.last(first_values, True).over(
            blocks.backwards(end=-1)
        ),
        lambda carried, rows: F.coalesce(
            F.last(value, True).over(rows.backwards()), carried
        ),
    )
