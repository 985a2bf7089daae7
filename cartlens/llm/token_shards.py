"""Pack tokenized documents into training sequences with best-fit decreasing and write them as binary matrix rows.

Each task tokenizes its documents and packs them one shard at a time, so token ids are never shuffled. Each sequence
is one Parquet row, so files are committed atomically even if executors are lost:

- ``input_ids``: little-endian unsigned token ids, padded to ``capacity``. 2 bytes each if all ids fit, otherwise 4.
- ``position_ids``: token positions, stored likewise, restarting at each segment and at the padding.
- ``cu_seqlens``: 0 followed by each segment's end offset, as variable-length attention kernels expect.
- ``doc_ids``, ``starts``: each segment's source document and its token offset within that document.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens.llm.best_fit import best_fit_decreasing
from cartlens.llm.text import (
    sizes_to_offsets,
    sanitise_text,
    iter_key_runs,
    iter_text_slices,
    limit_arrow_batch_size,
    utf8_bytes,
)
from cartlens.llm.tokenizing import Encoder

SEQUENCE_SCHEMA = (
    "sequence_id bigint, capacity int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, starts array<bigint>"
)
_TOKENS_PER_BATCH = 1 << 20
# Rows rarely repeat, so dictionary encoding would only add overhead. Small row groups suit a shuffling data loader.
_PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
}

Chunk = tuple[int | None, int, np.ndarray]


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[Chunk]:
    """Tokenize documents and yield ``(doc_id, start, ids)`` chunks of at most ``capacity`` tokens."""
    for batch in batches:
        encoded = (
            ids
            for texts in iter_text_slices(batch["text"])
            for ids in encoder.encode(texts)
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            for start in range(0, len(ids), capacity):
                yield doc_id, start, ids[start : start + capacity]


def _build_sequence(segments: list[Chunk], capacity: int, pad_id: int) -> tuple:
    """Build one padded sequence row with every ``SEQUENCE_SCHEMA`` column except ``sequence_id``."""
    doc_ids, starts, token_arrays = zip(*segments)
    cu_seqlens = sizes_to_offsets([len(ids) for ids in token_arrays]).astype(np.int32)
    padded = [
        *token_arrays,
        np.full(capacity - cu_seqlens[-1], pad_id, token_arrays[0].dtype),
    ]
    positions = [
        np.arange(len(ids), dtype="<u2" if capacity <= 1 << 16 else "<u4")
        for ids in padded
    ]
    return capacity, b"".join(padded), b"".join(positions), cu_seqlens, doc_ids, starts


def _pack_shard(shard: Sequence[Chunk], capacity: int, pad_id: int) -> Iterator[tuple]:
    bins, offsets = best_fit_decreasing(
        np.array([len(ids) for _, _, ids in shard], int), capacity
    )
    order = np.lexsort((offsets, bins))
    for start, end in iter_key_runs(bins[order]):
        yield _build_sequence(
            [shard[chunk_index] for chunk_index in order[start:end]], capacity, pad_id
        )


def write_token_shards(
    documents: DataFrame,
    encoder: Encoder,
    output_dir: str,
    capacity: int = 2048,
    shard_pieces: int = 1 << 13,
    pad_id: int | None = None,
) -> DataFrame:
    """Pack all documents, write the sequences to ``output_dir`` (which must not exist), and return the written table.

    Chunks are packed ``shard_pieces`` at a time to bound task memory. Padding uses the end token unless ``pad_id``
    is given. A document longer than ``capacity`` is split without dropping tokens; a null or empty text becomes just
    the end token. Every row is written, including duplicates and rows with null ids. Chunks of equal length are
    packed in input order. Other columns are ignored, and empty input produces an empty table.
    """
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    resolved_pad_id = encoder.end_id if pad_id is None else pad_id

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = batched(_iter_chunks(batches, encoder, capacity), shard_pieces)
        sequences = chain.from_iterable(
            _pack_shard(shard, capacity, resolved_pad_id) for shard in shards
        )
        rows = (
            (sequence_id, *row)
            for sequence_id, row in enumerate(
                sequences, TaskContext.get().partitionId() << 32
            )
        )
        for row_batch in batched(rows, max(1, _TOKENS_PER_BATCH // capacity)):
            yield pa.record_batch(
                [list(column) for column in zip(*row_batch)], schema=schema
            )

    limit_arrow_batch_size(documents.sparkSession)
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    )
    texts_df.mapInArrow(pack_partition, SEQUENCE_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(output_dir)
    return documents.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(output_dir)


def list_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per document segment, with its location in the sequences and the CRC32 of its stored bytes."""
    bytes_per_token = F.octet_length("input_ids") / F.col("capacity")
    segments_df = sequences.select(
        "*",
        bytes_per_token.cast("int").alias("width"),
        F.posexplode("doc_ids").alias("no", "doc_id"),
    )
    segment_index, width = F.col("no"), F.col("width")
    offset = F.col("cu_seqlens")[segment_index]
    length = F.col("cu_seqlens")[segment_index + 1] - offset
    return segments_df.select(
        "doc_id",
        F.col("starts")[segment_index].alias("start"),
        length.alias("length"),
        "sequence_id",
        offset.alias("offset"),
        F.crc32(F.substring("input_ids", offset * width + 1, length * width)).alias(
            "bytes_crc32"
        ),
    )


def as_matrices(sequences: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the input ids and position ids of a non-empty batch as zero-copy matrices, one row per sequence."""
    shape = len(sequences), sequences["capacity"][0].as_py()
    columns = (utf8_bytes(sequences[name])[0] for name in ("input_ids", "position_ids"))
    return tuple(
        data.view(f"<u{data.size // math.prod(shape)}").reshape(shape)
        for data in columns
    )
