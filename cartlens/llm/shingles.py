"""What makes two texts near duplicates, and the steps of finding them that run inside a task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartlens.llm import set_sketch
from cartlens.llm.components import find_local_components
from cartlens.llm.text import (
    Parts,
    sizes_to_offsets,
    hash_strings,
    positions_within_groups,
    iter_key_runs,
    hash_integers,
    iter_text_slices,
    utf8_bytes,
)

# Eight registers make a band, which is thereby one 64-bit number.
BAND_REGISTERS = 8
_MAX_MATRIX_CELLS = 1 << 21


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct runs of ``width`` words, with A to Z in lower case.

    Fewer words make one shingle, and no words none.
    """
    words = Parts.words(texts)
    hashes, whole = words.windows(hash_strings(pc.ascii_lower(words.distinct)), width)
    counted = whole | (np.diff(words.owners, prepend=-1) > 0)
    hashes = hash_integers(hashes[counted])
    owners = words.owners[counted]
    for start, end in iter_key_runs(owners):
        hashes[start:end].sort()
    first = np.diff(owners, prepend=-1) > 0
    first[1:] |= hashes[1:] != hashes[:-1]
    distinct = hashes[first]
    bounds = sizes_to_offsets(np.bincount(owners[first], minlength=len(texts)))
    return [distinct[start:end] for start, end in pairwise(bounds.tolist())]


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each two sets, above the diagonal, as a product of membership matrices."""
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared = is_shared[codes]
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[shared]
    columns = (np.cumsum(is_shared) - 1)[codes[shared]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = is_shared.sum()
    for first in range(0, n_columns, width := _MAX_MATRIX_CELLS // len(sets)):
        inside = (columns >= first) & (columns < first + width)
        matrix = np.zeros((len(sets), min(width, n_columns - first)), np.float32)
        matrix[rows[inside], columns[inside] - first] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return np.triu(overlaps, 1)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``tile`` anew, so that no tile is divided."""
    held = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        n_continued = (
            np.searchsorted(tiles, held[0]["tile"][0].as_py(), "right") if held else 0
        )
        held += [batch[:n_continued]] * bool(n_continued)
        if n_continued < len(batch):
            last = np.searchsorted(tiles, tiles[-1])
            yield from filter(
                len, [pa.concat_batches(held or [batch[:0]]), batch[n_continued:last]]
            )
            held = [batch[last:]]
    if held:
        yield pa.concat_batches(held)


@dataclass(frozen=True)
class ShingleMatcher:
    """Texts are linked if the Jaccard similarity of their sets of ``width``-word shingles is ``threshold`` or more.

    The bands and the likelihood test each overlook a pair right at the threshold with a chance of at most
    ``miss_rate``, and a more similar one far less often. No link is false, as all are confirmed on the full sets.
    """

    threshold: float = 0.8
    width: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0.6 <= self.threshold <= 1 and self.width > 0 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"{self} needs a threshold from 0.6 to 1, a positive width and a miss rate below 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that a tie with it is decided exactly."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def n_bands(self) -> int:
        """How many bands the miss rate takes, whether two sets are equally large or one holds the other."""
        agreement = set_sketch.compute_outcome_probabilities(
            self.threshold, np.array([0.5, 1 / (1 + self.threshold)])
        )[2].min()
        return math.ceil(
            math.log(self.miss_rate)
            / math.log(max(1 - agreement**BAND_REGISTERS, self.miss_rate))
        )

    def sketch(self, texts: pa.Array) -> list[list]:
        """The size, a 128-bit digest and the registers of each text's set."""
        sets = build_shingle_sets(texts, self.width)
        sizes = [len(members) for members in sets]
        n_registers = self.n_bands * BAND_REGISTERS
        registers = []
        for first in range(
            0, len(sets), stride := max(1, _MAX_MATRIX_CELLS // 8 // n_registers)
        ):
            some = sets[first : first + stride]
            owners = np.repeat(np.arange(len(some)), sizes[first : first + stride])
            registers += map(
                bytes,
                set_sketch.sketch(np.concatenate(some), owners, len(some), n_registers),
            )
        return [sizes, [xxhash.xxh3_128_digest(members) for members in sets], registers]

    def may_link(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> np.ndarray:
        """For pairs of sketches and set sizes: whether the threshold is not far less likely than the joint estimate."""
        outcomes = set_sketch.compare_sketches(left, right)
        share = n_left / (n_left + n_right)
        best = np.minimum(set_sketch.estimate_jaccard(outcomes, share), self.threshold)
        at_best, at_threshold = (
            set_sketch.log_likelihood(value, outcomes, share)
            for value in (best, self.threshold)
        )
        above, below = self.ratio
        sizes_allow = below * np.minimum(n_left, n_right) >= above * np.maximum(
            n_left, n_right
        )
        return sizes_allow & (at_threshold - at_best >= math.log(self.miss_rate))

    def suspects(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The members of sorted tiles whose sketch may link them with another ``side`` and ``component`` there.

        Two members that already agree in a band before the tile's own are left to that band.
        """
        for batch in _rebatch_by_tile(batches):
            names = ("tile", "band", "side", "component", "n_shingles")
            tiles, band, side, component, sizes = (
                batch[name].to_numpy() for name in names
            )
            registers = utf8_bytes(batch["registers"])[0].reshape(len(batch), -1)
            bands = registers.view(np.uint64)
            suspected = np.zeros(len(batch), bool)
            n_later = np.searchsorted(tiles, tiles, "right") - np.arange(len(batch)) - 1
            for start, end in iter_key_runs(
                sizes_to_offsets(n_later)[:-1]
                // (_MAX_MATRIX_CELLS // registers.shape[1])
            ):
                left = np.repeat(np.arange(start, end), n_later[start:end])
                pairs = np.array(
                    [left, left + 1 + positions_within_groups(n_later[start:end])]
                )
                apart = np.not_equal(*side[pairs]) & np.not_equal(*component[pairs])
                pairs = pairs[:, apart & ~suspected[pairs].all(0)]
                pairs = pairs[
                    :, np.equal(*bands[pairs]).argmax(1) >= band[pairs].min(0)
                ]
                suspected[pairs[:, self.may_link(*registers[pairs], *sizes[pairs])]] = (
                    True
                )
            yield batch.select(["tile", "key"]).filter(suspected)

    def confirmed_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare the full sets within sorted tiles. Each linked member gives one row, with the smallest it reaches."""
        above, below = self.ratio
        for batch in _rebatch_by_tile(batches):
            all_sets = (
                members
                for texts in iter_text_slices(batch["text"])
                for members in build_shingle_sets(texts, self.width)
            )
            doc_ids, found = batch["doc_id"].to_numpy(), []
            for start, end in iter_key_runs(batch["tile"].to_numpy()):
                sets = list(islice(all_sets, end - start))
                sizes = np.array([len(members) for members in sets])
                common = _compute_intersection_sizes(sets)
                left, right = np.nonzero(
                    below * common >= above * (sizes[:, None] + sizes - common)
                )
                found.append(
                    find_local_components(doc_ids[start + left], doc_ids[start + right])
                )
            yield pa.record_batch(list(np.concatenate(found, axis=1)), ["node", "root"])
