"""A semi-Markov conditional random field (CRF) that jointly predicts entity boundaries and types.

See Sarawagi and Cohen, "Semi-Markov conditional random fields for information extraction" (2004). A text is a
sequence of segments: single non-entity tokens, which score 0, and entities of up to ``MAX_TOKENS`` tokens. An entity
is scored by span-level features, such as its shape, checksum and context words, and by the type of any immediately
preceding entity. Every span within a line is a candidate; candidates are pruned only by an upper bound on their score.
"""

import re
import sys
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cartlens.llm.text import (
    GOLDEN,
    sizes_to_offsets,
    positions_within_groups,
    hash_integers,
    utf8_bytes,
)

MAX_TOKENS = 16
# Weights are only valid for the feature set they were trained with.
FEATURE_SET_VERSION = 2

# Trigger words that typically precede a name or a secret.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Monsieur",
    "Madame",
    "Sr",
    "Sra",
    "Dear",
)
SECRET_WORDS = ("password", "passwd", "pwd", "secret", "token", "key")
GIVEN_NAMES = tuple(
    """Ahmed Alice Ana Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel
    David Elena Elizabeth Emily Emma Fatima Francisco François George Hans Isabel Ivan Jacques James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Margaret Maria
    María Marie Mary Matthew Michael Michel Miguel Mohammed Monika Nathalie Nicolas Olga Patricia Paul Pedro Peter
    Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang""".split()
)

# Containing a cue is just another feature, not a requirement for a candidate.
_CUE = re.compile(r"[0-9@]")
_KEY_ID = re.compile("AKIA[A-Z0-9]{16}")
_CUE_WORDS = frozenset(("at", "At", "dot", "Dot", *TITLES))
# Words in the same class share weights.
_WORD_CLASSES = dict.fromkeys(SECRET_WORDS, "<secret>") | dict.fromkeys(
    map(str.lower, GIVEN_NAMES), "<given>"
)
_N_BUCKETS = 1 << 18
_STARTS_PER_BLOCK = 4096
_BOUNDS_PER_BLOCK = 1 << 16
# Floating-point tolerance: upper bounds and scores sum their weights in different orders.
_ROUNDING = 0.01
# Most spans are not entities, so features unseen in training get a negative weight.
_UNSEEN_WEIGHT = -0.5
# The type of separator between a token and the previous one.
_GLUED, _SPACED, _NEW_LINE = range(3)
_BLANK, _MARK, _ALPHANUMERIC = range(3)
# The first template id of each group of feature templates.
_INSIDE, _OPENING, _CLOSING = 0, 100, 200

Span = tuple[str, int, int]


def luhn_sums(digits: str) -> tuple[int, int]:
    """Return the Luhn sums of ``digits`` when followed by an even and by an odd number of digits."""
    doubled = digits.translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled[-2::-2])), sum(
        map(int, doubled[::-2] + digits[-2::-2])
    )


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's fine and coarse shape hashes, digit count, Luhn sums, over-255 flag and cue flag."""
    length_bucket = len(token) if len(token) < 5 else 2 * len(token).bit_length()
    is_number = token.isascii() and token.isdigit()
    if is_number:
        fine = f"9{len(token) if len(token) < 20 else ''}{'z' * (token[0] == '0')}"
        coarse = "9"
    elif _KEY_ID.fullmatch(token):
        fine, coarse = "<key id>", "a"
    elif token.isalpha():
        case = (
            "a"
            if token.islower()
            else "Aa" if token.istitle() else "AA" if token.isupper() else "aA"
        )
        fine, coarse = (
            (token.lower(),) * 2 if token.lower() in ("at", "dot") else (case, "a")
        )
    elif token.isalnum():
        case = (
            "hex"
            if not token.strip("0123456789abcdef")
            else "A9" if token.isupper() else "a9"
        )
        fine = f"{case}{length_bucket}{token[2:].isdigit()}"
        coarse = "a"
    else:
        fine = coarse = token
    hashes = zlib.crc32(fine.encode()), zlib.crc32(coarse.encode())
    exceeds_octet = is_number and (len(token) > 3 or int(token) > 255)
    is_cue = fine in ("at", "dot") or token in TITLES or bool(_CUE.search(token))
    return (
        *hashes,
        len(token) * is_number,
        *(luhn_sums(token) if is_number and len(token) < 20 else (0, 0)),
        exceeds_octet,
        is_cue,
    )


def _canonicalise_token(token: str) -> str:
    """Map ordinary words to one of two tokens with the same features, so fewer tokens need feature extraction."""
    if not token.isalpha() or token in _CUE_WORDS:
        return token
    return "x" if token.islower() else "Xx" if token.istitle() else token


def _hash_words(tokens: Sequence[str]) -> np.ndarray:
    words = list(map(str.lower, tokens))
    return np.fromiter(
        map(zlib.crc32, map(str.encode, map(_WORD_CLASSES.get, words, words))),
        np.uint32,
        len(words),
    )


@cache
def _build_character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    conditions = [np.strings.isspace(characters), np.strings.isalnum(characters)]
    return np.select(conditions, [_BLANK, _ALPHANUMERIC], _MARK).astype(np.uint8)


def _tokenize(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Split text into alphanumeric runs and single symbols. Return starts, ends, token ids and the vocabulary."""
    classes = _build_character_classes().take(code_points)
    in_token = classes != _BLANK
    in_word = classes == _ALPHANUMERIC
    is_boundary = np.pad(~(in_word[1:] & in_word[:-1]), 1, constant_values=True)
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    ends = np.flatnonzero(in_token & is_boundary[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts) * code_points.itemsize),
        pa.py_buffer(code_points[in_token]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    data, offsets = utf8_bytes(encoded.dictionary)
    joined = data.tobytes().decode("utf-32-le")
    vocab = [
        joined[start:end]
        for start, end in pairwise((offsets // code_points.itemsize).tolist())
    ]
    return starts, ends, encoded.indices.to_numpy().astype(np.intp), vocab


def _hash_feature_templates(
    templates: Sequence[tuple], first_template_id: int
) -> list[np.ndarray]:
    columns = []
    for template_id, template in enumerate(templates, first_template_id):
        combined = np.full(len(template[0]), template_id, np.uint64)
        for part in template:
            combined *= GOLDEN
            combined += part
        columns.append((hash_integers(combined) & (_N_BUCKETS - 1)).view(np.int64))
    return columns


def _sum_feature_weights(
    weights: np.ndarray, columns: Sequence[np.ndarray]
) -> np.ndarray:
    total = weights.take(columns[0], 0)
    for buckets in columns[1:]:
        total += weights.take(buckets, 0)
    return total


class Tokens:
    """The tokens of a batch of passages, stored as flat arrays of the attributes used by the feature templates."""

    def __init__(self, passages: Sequence[str]):
        code_points = np.frombuffer(
            "\n".join([*passages, ""]).encode("utf-32-le"), "<u4"
        )
        self.origins = sizes_to_offsets([len(passage) + 1 for passage in passages])
        self.starts, self.ends, ids, vocab = _tokenize(code_points)
        self.owners = np.repeat(
            np.arange(len(passages)),
            np.diff(np.searchsorted(self.starts, self.origins)),
        )
        codes = {}
        canonical_ids = np.array(
            [
                codes.setdefault(token, len(codes))
                for token in map(_canonicalise_token, vocab)
            ],
            np.intp,
        )
        features = np.array(
            [_extract_token_features(token) for token in codes], np.uint32
        ).reshape(-1, 7)
        features, form_ids = np.unique(features, axis=0, return_inverse=True)
        form_ids = form_ids.ravel()[canonical_ids][ids]
        (
            self.fine,
            self.coarse,
            self.n_digits,
            self.even_sum,
            self.odd_sum,
            self.large,
            is_cue,
        ) = features.T.take(form_ids, 1)
        self.word = np.where(self.n_digits, self.fine, _hash_words(vocab)[ids])
        self.cues_before = sizes_to_offsets(is_cue)

        self.gap = np.full(len(ids) + 1, _SPACED, np.uint8)
        self.gap[1:-1][self.starts[1:] == self.ends[:-1]] = _GLUED
        self.gap[0] = self.gap[
            np.searchsorted(self.starts, np.flatnonzero(code_points == ord("\n")))
        ] = _NEW_LINE

        # Tokens with the same form id differ only in their word, which the span-internal features ignore.
        self.form = form_ids * 3 + self.gap[:-1]
        self.n_forms = len(features) * 3

    def _around(
        self, positions: np.ndarray, offset: int, *columns: np.ndarray
    ) -> list[np.ndarray]:
        """Return each column's value ``offset`` tokens away plus 1, or 0 if that is outside the passage."""
        neighbours = positions + offset
        in_passage = (neighbours >= 0) & (neighbours < len(self.owners))
        in_passage &= (
            self.owners.take(neighbours, mode="clip") == self.owners[positions]
        )
        return [
            (values.take(neighbours, mode="clip") + 1) * in_passage
            for values in columns
        ]

    def _grown(self, state: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
        """Return the running state of each span after token ``last`` extends it to ``length`` tokens."""
        (
            fine,
            coarse,
            class_mask,
            n_spaces,
            n_digits,
            even_sum,
            odd_sum,
            exceeds_octet,
        ) = state
        gap = self.gap[last] * (length > 1)
        is_odd = self.n_digits[last] % 2 == 1
        return np.array(
            [
                fine * GOLDEN + self.fine[last] + gap,
                coarse * GOLDEN + self.coarse[last] + gap,
                class_mask | np.uint64(1) << self.coarse[last] % 61,
                n_spaces + gap,
                n_digits + self.n_digits[last],
                np.where(is_odd, odd_sum, even_sum) + self.even_sum[last],
                np.where(is_odd, even_sum, odd_sum) + self.odd_sum[last],
                exceeds_octet | self.large[last],
            ]
        )

    def candidates(
        self, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first token, length and feature buckets of each candidate span starting at the given tokens.

        Candidates never cross a line break. Their running state is updated one token at a time.
        """
        state = np.zeros((8, len(first)), np.uint64)
        start_features = np.column_stack(self._opening(first))
        results = []
        for length in range(1, MAX_TOKENS + 1):
            last = first + length - 1
            state = self._grown(state, last, length)
            features = np.column_stack(
                [
                    start_features,
                    *self._inside(first, last, state),
                    *self._closing(last),
                ]
            )
            results.append(
                (first, np.full(len(first), length), features.astype(np.int32))
            )
            can_extend = self.gap[last + 1] != _NEW_LINE
            first = first[can_extend]
            start_features = start_features[can_extend]
            state = state[:, can_extend]
        return tuple(np.concatenate(column) for column in zip(*results))

    def score_bounds(self, weights: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return an upper bound on candidate scores for each start token in ``[start, stop)`` and each entity type.

        A score is the sum of a start, a span-internal and an end score. The start score does not depend on span
        length, and the other two are maximised over length independently.
        """
        end_scores = _sum_feature_weights(
            weights,
            self._closing(np.arange(start, min(stop + MAX_TOKENS, len(self.starts)))),
        )
        for power in range((MAX_TOKENS - 1).bit_length()):
            end_scores[: -(2**power)] = np.maximum(
                end_scores[: -(2**power)], end_scores[2**power :]
            )
        start_scores = _sum_feature_weights(
            weights, self._opening(np.arange(start, stop))
        )
        return (
            start_scores
            + self._best_insides(weights, start, stop)
            + end_scores[: stop - start]
        )

    def _best_insides(self, weights: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the best span-internal scores per start token, using a trie to score each form sequence once."""
        last, (nodes, leaves) = np.arange(start, stop), np.zeros(
            (2, stop - start), np.int64
        )
        state = np.zeros((8, 1), np.uint64)
        best_scores = [np.full((1, weights.shape[1]), -np.inf, weights.dtype)]
        for length in range(1, MAX_TOKENS + 1):
            edges = pa.array(nodes * self.n_forms + self.form[last]).dictionary_encode()
            nodes = edges.indices.to_numpy().astype(np.int64)
            parents = edges.dictionary.to_numpy() // self.n_forms
            representatives = np.empty(len(parents), np.int64)
            representatives[nodes] = last
            leaves[last - (start + length - 1)] = nodes + sum(map(len, best_scores))
            state = self._grown(state.take(parents, 1), representatives, length)
            scores = _sum_feature_weights(
                weights,
                self._inside(representatives - (length - 1), representatives, state),
            )
            best_scores.append(np.maximum(best_scores[-1].take(parents, 0), scores))
            last += 1
            can_extend = self.gap[last] != _NEW_LINE
            last, nodes = last[can_extend], nodes[can_extend]
        return np.concatenate(best_scores).take(leaves, 0)

    def _inside(
        self, first: np.ndarray, last: np.ndarray, state: np.ndarray
    ) -> list[np.ndarray]:
        """Return the span-internal features, which depend only on the forms of the span's tokens."""
        fine, coarse, class_mask, n_spaces, n_digits, checksum, _, exceeds_octet = state
        has_cue = self.cues_before[last + 1] > self.cues_before[first]
        passes_luhn = checksum % 10 == 0
        templates = [
            (np.zeros_like(fine),),
            (has_cue, n_spaces),
            (fine,),
            (coarse,),
            (coarse, exceeds_octet),
            (class_mask, n_spaces),
            (class_mask, n_digits),
            (n_digits >= 13, n_digits <= 19, passes_luhn),
            (fine, passes_luhn),
            (self.fine[first], self.fine[last]),
        ]
        return _hash_feature_templates(templates, _INSIDE)

    def _opening(self, first: np.ndarray) -> list[np.ndarray]:
        """Return the features that depend only on the span's start position."""
        word = self.word[first]
        fine = self.fine[first]
        joins_prev = self.gap[first] == _GLUED
        word_1, fine_1, coarse_1, gap_1 = self._around(
            first, -1, self.word, self.fine, self.coarse, self.gap
        )
        word_2, fine_2, coarse_2 = self._around(
            first, -2, self.word, self.fine, self.coarse
        )
        (word_3,), (next_fine,) = self._around(first, -3, self.word), self._around(
            first, 1, self.fine
        )
        joins_prev_two = joins_prev & (gap_1 == _GLUED + 1)
        templates = [
            (self.cues_before[first + 1] > self.cues_before[first], fine_2, fine_1),
            (word,),
            (word, fine, next_fine),
            (fine, joins_prev, coarse_1, joins_prev_two),
            (coarse_1 * joins_prev, joins_prev_two),
            (word_1,),
            (word_1, fine),
            (word_2, coarse_1),
            (word_2, word_1, fine),
            (word_3, coarse_2, coarse_1),
        ]
        return _hash_feature_templates(templates, _OPENING)

    def _closing(self, last: np.ndarray) -> list[np.ndarray]:
        """Return the features that depend only on the span's end position."""
        fine = self.fine[last]
        joins_next = self.gap[last + 1] == _GLUED
        (next_fine, next_coarse), (gap,) = self._around(
            last, 1, self.fine, self.coarse
        ), self._around(last, 2, self.gap)
        joins_next_two = joins_next & (gap == _GLUED + 1)
        templates = [
            (self.word[last],),
            (fine, joins_next, next_coarse, joins_next_two),
            (fine, next_fine),
            (next_coarse * joins_next, joins_next_two),
        ]
        return _hash_feature_templates(templates, _CLOSING)


def expectations(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm.

    ``potentials[passage, start, length - 1, label]`` and ``transitions`` are exponentiated scores. Label 0 marks a
    non-entity token and is also the initial state.
    """
    n_passages, n_tokens, max_length, n_labels = potentials.shape
    forward, backward = np.zeros((2, n_passages, n_tokens + max_length, n_labels))
    incoming, outgoing = np.zeros((2, n_passages, n_tokens, n_labels))
    forward[:, 0, 0] = backward[:, n_tokens] = 1
    for start in range(n_tokens):
        incoming[:, start] = forward[:, start] @ transitions
        forward[:, start + 1 : start + 1 + max_length] += (
            incoming[:, start, None] * potentials[:, start]
        )
    backward /= forward[:, n_tokens].sum(1)[:, None, None]
    segment_backward = np.empty_like(potentials)
    for start in reversed(range(n_tokens)):
        segment_backward[:, start] = (
            potentials[:, start] * backward[:, start + 1 : start + 1 + max_length]
        )
        outgoing[:, start] = segment_backward[:, start].sum(1)
        backward[:, start] = outgoing[:, start] @ transitions.T
    n_transitions = transitions * np.tensordot(
        forward[:, :n_tokens], outgoing, ((0, 1), (0, 1))
    )
    return segment_backward * incoming[:, :, None], n_transitions


def viterbi_decode(segments: Sequence[tuple], transitions: np.ndarray) -> list[tuple]:
    """Return the ``(first, end, label, score)`` entities of the highest-scoring segmentation, in order."""
    # A path is (score, last entity, backpointer). Non-entity tokens leave it unchanged.
    best_path = (0.0, None, None)
    paths_by_end = defaultdict(dict)
    segments_by_start = defaultdict(list)
    for segment in segments:
        segments_by_start[segment[0]].append(segment)
    for position in sorted(
        {position for segment in segments for position in segment[:2]}
    ):
        incoming_paths = {0: best_path} | paths_by_end.pop(position, {})
        for segment in segments_by_start.pop(position, []):
            _, end, label, score = segment
            for prev_label, path in incoming_paths.items():
                total = path[0] + transitions[prev_label, label] + score
                if (
                    label not in paths_by_end[end]
                    or total > paths_by_end[end][label][0]
                ):
                    paths_by_end[end][label] = (total, segment, path)
        best_path = max(incoming_paths.values(), key=lambda path: path[0])
    entities = []
    while best_path[1]:
        entities.append(best_path[1])
        best_path = best_path[2]
    return entities[::-1]


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF: entity types (labels 1 and up), their weights per feature bucket, and transition scores."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    feature_set: int = 1

    def __post_init__(self):
        if self.feature_set != FEATURE_SET_VERSION:
            raise ValueError(
                "This tagger was fitted with other features. Fit it again."
            )

    def tag(self, passages: Sequence[str]) -> list[list[Span]]:
        """Return each passage's entities as ``(type, start, end)``, with offsets in code points."""
        tokens, segments = Tokens(passages), []
        # Below this score, labelling the span as non-entity tokens is always better, regardless of its neighbours.
        min_score = -2 * self.transitions.max()
        is_viable_start = np.zeros(len(tokens.starts), bool)
        for start in range(0, len(is_viable_start), _BOUNDS_PER_BLOCK):
            upper_bounds = tokens.score_bounds(
                self.weights,
                start,
                min(start + _BOUNDS_PER_BLOCK, len(is_viable_start)),
            )
            is_viable_start[
                start
                + np.flatnonzero(upper_bounds > min_score - _ROUNDING)
                // len(self.kinds)
            ] = True
        starts = np.flatnonzero(is_viable_start)
        for start in range(0, len(starts), _STARTS_PER_BLOCK):
            first, lengths, features = tokens.candidates(
                starts[start : start + _STARTS_PER_BLOCK]
            )
            scores = _sum_feature_weights(self.weights, features.T)
            rows, type_ids = np.nonzero(scores > min_score)
            columns = (
                first[rows],
                (first + lengths)[rows],
                type_ids + 1,
                scores[rows, type_ids],
            )
            segments += zip(*(column.tolist() for column in columns))
        spans = [[] for _ in passages]
        for first, end, label, _ in viterbi_decode(segments, self.transitions):
            passage_offset = tokens.origins[tokens.owners[first]]
            bounds = int(tokens.starts[first] - passage_offset), int(
                tokens.ends[end - 1] - passage_offset
            )
            spans[tokens.owners[first]].append((self.kinds[label - 1], *bounds))
        return spans


class _TrainingBatch:
    """A mini-batch of annotated passages, with features and targets precomputed for reuse across epochs."""

    def __init__(
        self,
        examples: Sequence[tuple[str, Sequence[Span]]],
        entity_types: Sequence[str],
    ):
        tokens = Tokens([passage for passage, _ in examples])
        first, lengths, features = tokens.candidates(np.arange(len(tokens.starts)))
        self.buckets, self.features = np.unique(features, return_inverse=True)
        sizes = np.bincount(tokens.owners, minlength=len(examples))
        self.cells = (
            tokens.owners[first],
            positions_within_groups(sizes)[first],
            lengths - 1,
        )
        self.shape = len(examples), sizes.max(), MAX_TOKENS, len(entity_types) + 1

        bounds = zip(
            tokens.starts[first].tolist(), tokens.ends[first + lengths - 1].tolist()
        )
        row_by_span = {span: row for row, span in enumerate(bounds)}
        self.truth = np.zeros((len(first), len(entity_types)))
        self.n_transitions = np.zeros((len(entity_types) + 1,) * 2)
        for passage_offset, (passage, spans) in zip(tokens.origins.tolist(), examples):
            label_by_end = {}
            for entity_type, start, end in sorted(spans, key=lambda span: span[1]):
                if (
                    row := row_by_span.get(
                        (passage_offset + start, passage_offset + end)
                    )
                ) is None:
                    raise ValueError(
                        f"{passage[start:end]!r} is too long, cuts a token, or crosses a line end."
                    )
                label = label_by_end[first[row] + lengths[row]] = (
                    entity_types.index(entity_type) + 1
                )
                self.truth[row, label - 1] = 1
                self.n_transitions[label_by_end.get(first[row], 0), label] += 1

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients for the weights of ``buckets`` and entity-to-entity transitions."""
        batch_weights = weights[self.buckets]
        potentials = np.zeros(self.shape)
        potentials[:, :, 0, 0] = 1
        potentials[*self.cells, 1:] = np.exp(
            np.minimum(sum(batch_weights[column] for column in self.features.T), 20)
        )
        marginals, n_transitions = expectations(potentials, np.exp(transitions))
        errors = marginals[*self.cells, 1:] - self.truth
        rows, labels = np.nonzero(np.abs(errors) > 1e-4)
        flat_indices = self.features[rows] * batch_weights.shape[1] + labels[:, None]
        weight_grads = np.bincount(
            flat_indices.ravel(),
            np.repeat(errors[rows, labels], flat_indices.shape[1]),
            batch_weights.size,
        )
        return (
            weight_grads.reshape(batch_weights.shape),
            (n_transitions - self.n_transitions)[1:, 1:],
        )


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    epochs: int = 3,
    batch_size: int = 50,
    learning_rate: float = 0.5,
) -> SpanTagger:
    """Maximise the conditional likelihood of short annotated passages, such as sentences, with AdaGrad."""
    entity_types = tuple(
        sorted({entity_type for _, spans in examples for entity_type, _, _ in spans})
    )
    batches = [
        _TrainingBatch(examples[start : start + batch_size], entity_types)
        for start in range(0, len(examples), batch_size)
    ]
    weights, weight_grad_sq_sum = np.zeros(
        (2, _N_BUCKETS, len(entity_types)), np.float32
    )
    weights += _UNSEEN_WEIGHT
    transitions = np.zeros((len(entity_types) + 1,) * 2)
    transition_grad_sq_sum = np.zeros((len(entity_types),) * 2)
    for batch in batches * epochs:
        weight_grads, transition_grads = batch.gradients(weights, transitions)
        weight_grad_sq_sum[batch.buckets] += weight_grads**2
        weights[batch.buckets] -= (
            learning_rate
            * weight_grads
            / np.sqrt(0.1 + weight_grad_sq_sum[batch.buckets])
        )
        transition_grad_sq_sum += transition_grads**2
        transitions[1:, 1:] -= (
            learning_rate * transition_grads / np.sqrt(0.1 + transition_grad_sq_sum)
        )
    return SpanTagger(entity_types, weights, transitions, FEATURE_SET_VERSION)
