"""Plan how to pack documents into few training sequences using hierarchical residual bin packing.

Each partition packs its chunks with best-fit decreasing and finalizes the nearly full bins. The remaining (residual)
bins become the items of the next level, which merges every ``fan_in`` partitions into one, until a single partition
remains. Planning shuffles only lengths, never text or token IDs.
"""

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.arrays import collect_ordered
from cartlens.llm.best_fit import best_fit_decreasing
from cartlens.llm.text import with_text_columns
from cartlens.llm.tokenizing import Encoder
from cartlens.operators.joins import null_safe_join, broadcast_if_small
from cartlens.workspace import materialize, materialize_columns, release_materialized

_CHUNK_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint, residual bigint"
# A sequence ID is bit-packed from the level, the partition at that level, and the bin index in that partition.
_PARTITION_BITS, _NUMBER_BITS = 32, 24


def chunk_documents(
    documents: DataFrame, encoder: Encoder, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids``.
    """

    def chunk_tokens(ids: np.ndarray) -> list[tuple]:
        chunks = (
            (start, ids[start : start + capacity].astype("<i4"))
            for start in range(0, len(ids), capacity)
        )
        return [
            (
                start // capacity,
                start,
                len(chunk),
                zlib.crc32(chunk),
                *[chunk] * with_ids,
            )
            for start, chunk in chunks
        ]

    def chunk_texts(texts: pa.Array) -> list[list]:
        return [[chunk_tokens(ids) for ids in encoder.encode(texts)]]

    fields = f"{_CHUNK_SCHEMA}, ids array<int>" if with_ids else _CHUNK_SCHEMA
    chunked_df = with_text_columns(
        documents.select("doc_id", "text"),
        chunk_texts,
        f"pieces array<struct<{fields}>>",
    )
    return chunked_df.select("doc_id", F.inline("pieces"))


@dataclass(frozen=True)
class Packer:
    """Pack chunks into bins of ``capacity`` tokens, finalizing bins with a fill ratio of at least ``min_fill``.

    Each partition holds about ``partition_items`` items. To maintain that size at every level, a partition promotes
    at most ``partition_items // fan_in`` of its least-filled bins and finalizes the rest regardless of fill ratio.
    """

    capacity: int = 2048
    min_fill: float = 0.98
    partition_items: int = 1 << 16
    fan_in: int = 16

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.partition_items < 1 << (
            _NUMBER_BITS - 1
        ):
            raise ValueError(
                f"{self} needs a positive capacity and 2 <= fan_in <= partition_items < 8,388,608."
            )

    def _place(self, items: pa.Table, level: int, partition_id: int) -> pa.Table:
        """Assign each item a bin and offset. The first item of a promoted bin stores the bin's load in ``residual``."""
        lengths = items["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, self.capacity)
        loads = np.bincount(bins, lengths).astype(np.int64)
        is_residual = loads < self.min_fill * self.capacity
        is_residual[
            np.argsort(loads, kind="stable")[self.partition_items // self.fan_in :]
        ] = False
        sequence_ids = (
            (level << _PARTITION_BITS | partition_id) << _NUMBER_BITS
        ) + bins
        residuals = pa.array(loads[bins], mask=~is_residual[bins] | (offsets > 0))
        placement_columns = {
            "sequence_id": sequence_ids,
            "offset": offsets,
            "residual": residuals,
        }
        return pa.table(
            dict(zip(items.column_names, items.columns)) | placement_columns
        )

    def _merge_residuals(
        self, placed_df: DataFrame, level: int, n_partitions: int
    ) -> DataFrame:
        """Recursively pack the residual bins of ``n_partitions`` as items of ``level`` and remap their contents."""
        if n_partitions == 1:
            return placed_df.drop("residual")

        def pack_group(group_key: tuple, bins: pa.Table) -> pa.Table:
            return self._place(
                bins.select(["merged_id", "length"]).sort_by("merged_id"),
                level,
                group_key[0].as_py(),
            )

        partition_id = F.shiftright("sequence_id", _NUMBER_BITS) % (
            1 << _PARTITION_BITS
        )
        residual_df = placed_df.where(F.col("residual").isNotNull()).select(
            F.floor(partition_id / self.fan_in).alias("parent"),
            F.col("sequence_id").alias("merged_id"),
            F.col("residual").alias("length"),
        )
        merged_df = residual_df.groupBy("parent").applyInArrow(
            pack_group, f"merged_id bigint, length bigint, {_PLACEMENT_SCHEMA}"
        )
        resolved_df = self._merge_residuals(
            materialize(merged_df), level + 1, math.ceil(n_partitions / self.fan_in)
        )
        mapping_df = resolved_df.select("merged_id", "sequence_id", "offset").toDF(
            "sequence_id", "new_id", "shift"
        )
        remapped_columns = {
            "sequence_id": F.coalesce("new_id", "sequence_id"),
            "offset": F.col("offset") + F.coalesce("shift", F.lit(0)),
        }
        joined_df = placed_df.join(
            broadcast_if_small(mapping_df), "sequence_id", "left"
        )
        return joined_df.withColumns(remapped_columns).select(
            placed_df.drop("residual").columns
        )

    def pack(self, chunks: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to the output of ``chunk_documents``."""

        def pack_partition(batches):
            if batch_list := list(batches):
                items = pa.Table.from_batches(batch_list).sort_by(
                    [("doc_id", "ascending"), ("piece", "ascending")]
                )
                yield from self._place(
                    items, 0, TaskContext.get().partitionId()
                ).to_batches()

        chunks = materialize_columns(chunks)
        n_partitions = max(1, math.ceil(chunks.count() / self.partition_items))
        # Round-robin partitioning gives each partition the same length distribution, regardless of input order or skew.
        repartitioned_df = chunks.repartition(n_partitions)
        placed_df = materialize_columns(
            repartitioned_df.mapInArrow(
                pack_partition, f"{chunks.schema.toDDL()}, {_PLACEMENT_SCHEMA}"
            )
        )
        release_materialized(chunks)
        return self._merge_residuals(placed_df, 1, n_partitions)


def pack_documents(
    documents: DataFrame, encoder: Encoder, packer: Packer = Packer()
) -> DataFrame:
    """Return a packing plan with the ``chunk_documents`` columns plus each chunk's ``sequence_id`` and ``offset``.

    Only documents longer than a sequence are split, and no tokens are dropped. ``start`` is the chunk's token offset
    in its document; the checksum covers its token IDs as little-endian 32-bit integers. Null or empty text encodes to
    just the end token. Every row is packed, including duplicates and rows with a null ``doc_id``. Ties in chunk length
    are broken by ascending ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    return packer.pack(chunk_documents(documents, encoder, packer.capacity))


def assemble_sequences(
    documents: DataFrame, plan: DataFrame, encoder: Encoder, packer: Packer = Packer()
) -> DataFrame:
    """Apply the ``pack_documents`` plan for these documents, returning the token ``ids`` of each ``sequence_id``."""
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    tokens_df = chunk_documents(
        documents, encoder, packer.capacity, with_ids=True
    ).select(*join_keys, "ids")
    placed_df = null_safe_join(plan, tokens_df.dropDuplicates(join_keys), join_keys)
    return placed_df.groupBy("sequence_id").agg(
        F.flatten(collect_ordered("ids", "offset")).alias("ids")
    )
