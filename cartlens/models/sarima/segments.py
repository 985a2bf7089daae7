"""Split series into bounded-length arrays, the unit of work for all SARIMA operators."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.arrays import collect_ordered
from cartlens.operators.joins import null_safe_join
from cartlens.workspace import materialize

SEGMENT_POINTS = 6144
# For least squares, series up to this length (2 MB) stay in a single segment to avoid repeated scans.
MAX_WHOLE_POINTS = 1 << 18


@dataclass(frozen=True)
class Segments:
    """Segmented series, stored as rows of key columns, ``segment_no``, ``n_segments`` and ``values``.

    ``values`` holds ``lookback`` preceding points followed by the segment's own ``length`` points. The last
    segment also includes the remainder, so a series shorter than twice ``length`` is a single segment.
    """

    rows: DataFrame
    keys: Sequence[str]
    lookback: int
    length: int

    def extents(self) -> DataFrame:
        """Return each series' length (``n_points``) and value range (``spread``, max minus min)."""
        return self.rows.groupBy(*self.keys).agg(
            F.max(F.col("segment_no") * self.length + F.size("values")).alias(
                "n_points"
            ),
            (F.max(F.array_max("values")) - F.min(F.array_min("values"))).alias(
                "spread"
            ),
        )

    def rescaled(self) -> "Segments":
        """Divide each series by ``unit``, a power of two near its largest magnitude, to avoid overflow when squaring."""
        max_abs = F.max(F.greatest(F.array_max("values"), -F.array_min("values")))
        scale = F.coalesce(
            F.pow(F.lit(2.0), F.rint(F.log2(max_abs)) - 1), F.lit(1.0)
        ).alias("unit")
        joined_df = null_safe_join(
            self.rows, self.rows.groupBy(*self.keys).agg(scale), self.keys
        )
        return replace(
            self,
            rows=joined_df.withColumn(
                "values", F.transform("values", lambda value: value / F.col("unit"))
            ),
        )

    def only(self, series_df: DataFrame) -> "Segments":
        """Filter to the segments whose keys appear in ``series_df``."""
        return replace(
            self,
            rows=null_safe_join(
                self.rows, series_df.select(*self.keys), self.keys, "left_semi"
            ),
        )


def split_into_segments(
    points_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    lookback: int,
    prefer_whole: bool = True,
) -> Segments:
    """Segment each series using its ``pos`` and ``n_points`` columns, dropping rows with ``pos >= n_points``."""
    length = max(SEGMENT_POINTS, lookback)
    pos = F.col("pos")
    n_points = F.col("n_points")
    should_split = n_points > (MAX_WHOLE_POINTS if prefer_whole else 0)
    n_segments = F.greatest(
        F.when(should_split, F.floor((n_points - lookback) / length)), F.lit(1)
    )
    overlap_segment_no = F.least(F.floor(pos / length), n_segments - 1)
    primary_segment_no = F.least(
        F.greatest(F.floor((pos - lookback) / length), F.lit(0)), n_segments - 1
    )
    segments_df = (
        points_df.where(pos < n_points)
        .withColumn(
            "segment_no", F.explode(F.sequence(primary_segment_no, overlap_segment_no))
        )
        .groupBy(*keys, "segment_no", n_segments.alias("n_segments"))
        .agg(collect_ordered(F.col(value_column).cast("double"), "pos").alias("values"))
    )
    return Segments(materialize(segments_df), keys, lookback, length)
