"""Vectorised Arrow and NumPy text utilities for operators that process whole texts inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A task processes about this many bytes of text at a time, or a single text if that is larger.
SLICE_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sanitise_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``SLICE_BYTES``, unless the session already sets a limit.

    The default allows 64 MB per batch, and both the JVM and Python hold several off-heap copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def with_text_columns(
    documents: DataFrame, compute: Callable[[pa.Array], Sequence], output_schema: str
) -> DataFrame:
    """Add the columns declared in ``output_schema`` by applying ``compute`` to Arrow arrays of whole texts.

    There is no shuffle, and only the text leaves the JVM. Existing columns with an output's name are overwritten.
    """
    limit_arrow_batch_size(documents.sparkSession)
    struct = StructType.fromDDL(output_schema)
    fields = list(to_arrow_type(struct))

    @F.arrow_udf(struct)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        pa.default_memory_pool().release_unused()

    # The UDF is marked nondeterministic only to stop Spark from re-evaluating it for each filter on its output.
    temp_col = make_temp_column_name()
    result_df = documents.withColumn(
        temp_col, compute_columns.asNondeterministic()(sanitise_text())
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in struct.names}
    ).drop(temp_col)


def make_temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes and the offsets delimiting each string."""
    offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offset_buffer, data_buffer = strings.buffers()
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    start_offset = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, strings.offset + 1
    )[-1]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (texts[start:end] for start, end in iter_key_runs(starts // SLICE_BYTES))


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` indices of each run of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for consecutive groups of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def count_characters(strings: pa.Array, characters: str) -> np.ndarray:
    """Count the occurrences of the given ASCII characters in each string."""
    data, offsets = utf8_bytes(strings)
    is_target = np.zeros(256, bool)
    is_target[list(characters.encode("ascii"))] = True
    return np.diff(sizes_to_offsets(is_target[data])[offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that duplicate an earlier key."""
    # Dictionary codes are assigned in order of first appearance, so a key is new iff its code is a new maximum.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


@dataclass(frozen=True)
class Parts:
    """Dictionary-encoded words or lines, in order. ``ids`` indexes ``distinct``, and ``owners`` indexes the texts."""

    distinct: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Parts":
        """Build parts from texts that are already split."""
        encoded = lists.flatten().dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.intp),
            text_indices,
            len(lists),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Parts":
        """Split texts into non-empty words on ASCII whitespace."""
        parts = cls.of_lists(pc.ascii_split_whitespace(texts))
        return parts.where((pc.binary_length(parts.distinct).to_numpy() > 0)[parts.ids])

    @classmethod
    def lines(cls, texts: pa.Array) -> tuple["Parts", np.ndarray]:
        """Split texts on line feeds, returning the lines and a mask of the non-blank ones."""
        parts = cls.of_lists(pc.split_pattern(texts, "\n"))
        return (
            parts,
            (
                pc.binary_length(pc.ascii_ltrim_whitespace(parts.distinct)).to_numpy()
                > 0
            )[parts.ids],
        )

    def where(self, mask: np.ndarray) -> "Parts":
        """Return the parts selected by ``mask``."""
        return Parts(self.distinct, self.ids[mask], self.owners[mask], self.n_texts)

    def count(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the parts in each text, or sum their integer ``weights`` if given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def total(self, distinct_weights: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the weights of each text's parts, given one integer weight per distinct part."""
        return self.count(np.asarray(distinct_weights, np.float64)[self.ids])

    def repeats(self) -> np.ndarray:
        """Return a boolean mask of the parts that duplicate an earlier part of the same text."""
        return duplicate_mask(self.owners * len(self.distinct) + self.ids)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram of ``width`` parts starting at each part, and a mask of complete n-grams.

        N-grams are truncated at the end of their text. ``hashes`` has one value for each distinct part.
        """
        n_parts = len(self.ids)
        n_remaining = np.cumsum(self.count())[self.owners] - np.arange(n_parts)
        padded = np.concatenate([hashes[self.ids], np.zeros(width, np.uint64)])
        combined = np.zeros(n_parts, np.uint64)
        for offset in range(width):
            combined *= GOLDEN
            np.add(
                combined,
                padded[offset : offset + n_parts],
                out=combined,
                where=n_remaining > offset,
            )
        return combined, n_remaining >= width
