"""Helpers for running NumPy inside Spark tasks: row-wise UDFs and per-partition aggregation."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartlens.functions.values import ColumnLike

FAN_IN = 64
_MAX_TASKS_PER_CORE = 4
_PACKED_COLUMN = "_packed_batch"


def spread(rows: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Repartition small but compute-heavy data across all cores. AQE would otherwise coalesce the partitions."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(n_cores, min(n_partitions, _MAX_TASKS_PER_CORE * n_cores)), *columns
    )


def estimate_task_count(rows: DataFrame, rows_per_task: int) -> int:
    """Return the task count, rounded up to a multiple of the core count. ``rows`` should be cheap to count."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(rows.count() / (n_cores * rows_per_task)), 1)


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_rows(
    rows: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[ColumnLike],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and append the columns declared in ``output_schema``.

    Intended for rows that are each a unit of work, such as one model fit or one segment of a series. Rows are
    transferred in Arrow batches, and numeric lists are passed to ``func`` as NumPy arrays.
    """
    return_type = StructType.fromDDL(output_schema)
    arrow_type = to_arrow_type(return_type)

    def to_python(scalar: pa.Scalar):
        return (
            scalar.values.to_numpy()
            if isinstance(scalar, pa.ListScalar) and scalar.is_valid
            else scalar.as_py()
        )

    @F.arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            return pa.array(
                [tuple(func(*map(to_python, row))) for row in zip(*columns)], arrow_type
            )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each filter on its output.
    return rows.withColumn("_result", apply.asNondeterministic()(*input_cols)).select(
        *rows.columns, "_result.*"
    )


def packed(rows: DataFrame) -> DataFrame:
    """Serialise each Arrow batch to one binary row, so a table that is read repeatedly is converted only once."""

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
            ) as stream:
                stream.write(batch)
            yield pa.record_batch({_PACKED_COLUMN: [sink.getvalue().to_pybytes()]})

    return rows.mapInArrow(serialise_batches, f"{_PACKED_COLUMN} binary")


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise ``packed`` batches inside a task, passing other batches through unchanged."""
    for batch in batches:
        if batch.schema.names == [_PACKED_COLUMN]:
            for payload in batch[_PACKED_COLUMN]:
                yield from pa.ipc.open_stream(
                    payload.as_buffer(),
                    options=pa.ipc.IpcReadOptions(use_threads=False),
                )
        else:
            yield batch


def distributed_sum(
    rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Sum one vector per partition by tree aggregation. Each task and the driver receive at most ``FAN_IN`` vectors.

    Vectors are added in partition order, so the sum does not depend on which task finishes first.
    """

    def to_record_batch(partition_id: int, vector: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"part": [partition_id], "vector": [vector.astype(np.float64).tobytes()]}
        )

    def sum_vectors(partial_sums) -> np.ndarray:
        return sum(np.frombuffer(vector) for _, vector in sorted(partial_sums))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(TaskContext.get().partitionId(), partial(batches))

    def sum_group(group: pa.Table) -> pa.Table:
        total = sum_vectors(zip(group["part"].to_pylist(), group["vector"].to_pylist()))
        return pa.Table.from_batches(
            [to_record_batch(group["parent"][0].as_py(), total)]
        )

    schema = "part bigint, vector binary"
    sums_df = rows.mapInArrow(sum_partition, schema)
    n_sums = rows.rdd.getNumPartitions()
    while n_sums > FAN_IN:
        grouped = sums_df.withColumn("parent", F.floor(F.col("part") / FAN_IN)).groupBy(
            "parent"
        )
        sums_df = grouped.applyInArrow(sum_group, schema)
        n_sums = math.ceil(n_sums / FAN_IN)
    return sum_vectors(sums_df.collect())
