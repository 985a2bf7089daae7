"""Count tokens under a unigram model, using a trie to share Viterbi computation across pre-tokens.

As in SentencePiece, each text is prefixed with a space and split into pre-tokens before every space. The distinct
pre-tokens of a batch go into one trie. The best segmentation of a prefix does not depend on what follows, so
its forward score is computed once per node, and each pre-token's terminal node holds its token count.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from cartlens.llm.text import (
    Parts,
    sizes_to_offsets,
    positions_within_groups,
    utf8_bytes,
    with_text_columns,
)

# Byte-fallback penalty relative to the least likely piece, in nats.
BYTE_PENALTY = 10.0


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Read the log-probability of each non-special piece in a SentencePiece model, restoring literal spaces.

    Unigram models store log-probabilities. BPE models store integer ranks, which are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece
        for piece in range(len(model))
        if not any(check(piece) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return {
        piece.replace("▁", " "): score
        for piece, score in zip(model.id_to_piece(ids), scores.tolist())
    }


@dataclass(frozen=True)
class Trie:
    """An array-backed trie storing each node's parent and last byte, numbered breadth-first from root 0.

    ``levels`` holds the node offsets of each depth from 1 on, and ``terminals`` the final node of each input string.
    """

    parents: np.ndarray
    last_bytes: np.ndarray
    levels: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Trie":
        """Build a trie of non-empty strings. Once sorted, each adds nodes past its common prefix with the previous."""
        order = pc.sort_indices(strings).to_numpy()
        data, offsets = utf8_bytes(strings.take(order))
        lengths = np.diff(offsets)
        depths = positions_within_groups(lengths)
        previous_length = np.repeat(np.append(0, lengths)[:-1], lengths)
        positions = np.arange(len(data))
        is_mismatch = (depths >= previous_length) | (
            data != data[positions - previous_length]
        )
        is_new = (
            np.maximum.accumulate(np.where(is_mismatch, positions, 0))
            >= positions - depths
        )

        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        nodes = np.empty(len(data), np.intp)
        nodes[depth_order] = np.cumsum(is_new[depth_order])
        node_positions = depth_order[is_new[depth_order]]
        terminals = np.empty(len(strings), np.intp)
        terminals[order] = nodes[offsets[1:] - 1]
        parents = np.where(depths[node_positions] > 0, nodes[node_positions - 1], 0)
        levels = 1 + sizes_to_offsets(np.bincount(depths[node_positions]))
        return cls(
            np.append(0, parents), np.append(0, data[node_positions]), levels, terminals
        )


@dataclass(frozen=True)
class Unigram:
    """A unigram model as an automaton over reversed pieces. Step ``i`` (256 x state + byte) leads to state ``i + 1``.

    A state's cost is the negative log-probability of the matched piece, or infinity if only a suffix has matched.
    """

    steps: pd.Index
    costs: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[str, float]) -> "Unigram":
        """Build a model from piece log-probabilities, with byte fallback for out-of-vocabulary text."""
        byte_cost = BYTE_PENALTY - min(scores.values(), default=0)
        piece_costs = {bytes([byte]): byte_cost for byte in range(256)}
        piece_costs |= {piece.encode(): -score for piece, score in scores.items()}
        transitions, costs = {}, {}
        for piece, cost in piece_costs.items():
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            costs[state] = cost
        return cls(
            pd.Index(list(transitions)),
            np.array(
                [costs.get(state, np.inf) for state in range(len(transitions) + 1)]
            ),
        )

    def _arcs(self, trie: Trie) -> list[np.ndarray]:
        """Return the end node, start node and cost of every piece matched in the trie, sorted by end node."""
        ends = starts = np.arange(1, len(trie.parents))
        states = np.zeros_like(ends)
        arcs = [(ends[:0], ends[:0], self.costs[:0])]
        while len(ends):
            states = self.steps.get_indexer(256 * states + trie.last_bytes[starts]) + 1
            starts = trie.parents[starts]
            costs = self.costs[states]
            matched = np.flatnonzero(costs < np.inf)
            active = np.flatnonzero((states > 0) & (starts > 0))
            arcs.append((ends[matched], starts[matched], costs[matched]))
            ends = ends[active]
            starts = starts[active]
            states = states[active]
        columns = [np.concatenate(column) for column in zip(*arcs)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]

    def terminal_counts(self, trie: Trie) -> np.ndarray:
        """Count the pieces in the most likely segmentation of each string in the trie."""
        ends, starts, costs = self._arcs(trie)
        arc_offsets = sizes_to_offsets(np.bincount(ends, minlength=len(trie.parents)))
        # Complex numbers compare lexicographically: the real part holds the cost and the imaginary part the count.
        forward = np.zeros(len(trie.parents), complex)
        arc_weights = costs + 1j
        for low, high in pairwise(trie.levels):
            level = slice(arc_offsets[low], arc_offsets[high])
            path_costs = forward[starts[level]] + arc_weights[level]
            forward[low:high] = np.minimum.reduceat(
                path_costs, arc_offsets[low:high] - level.start
            )
        return forward.imag[trie.terminals]

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Count the pre-tokens and tokens in each text."""
        parts = Parts.of_lists(pc.split_pattern(texts, " "))
        parts = parts.where((pc.binary_length(texts).to_numpy() > 0)[parts.owners])
        pre_tokens = pc.binary_replace_slice(parts.distinct, 0, 0, " ")
        return [parts.count(), parts.total(self.terminal_counts(Trie.of(pre_tokens)))]


def count_tokens(documents: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` for each full ``text``, given the log-probability of each piece.

    Ties between segmentations are broken by fewest tokens. Texts and pre-tokens may have any length; a null or empty
    text has no tokens, and duplicate rows are counted separately. Other columns pass through unless an output
    column overwrites them. Empty input produces empty output.
    """
    return with_text_columns(
        documents,
        Unigram.of(piece_scores).count,
        "n_pre_tokens bigint, n_tokens bigint",
    )
