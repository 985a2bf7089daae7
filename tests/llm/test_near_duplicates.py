import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cartlens.llm import near_duplicates, set_sketch
from cartlens.llm.components import connected_components
from cartlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cartlens.llm.shingles import ShingleMatcher
from cartlens.workspace import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_words, words
from tests.support import assert_rows, session_settings


def reference_connected_components(edges) -> dict:
    components = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, {left}) | components.get(right, {right})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows, threshold_percent: int) -> list[tuple]:
    """Group near-duplicates by the exact Jaccard similarity of all document pairs that share a shingle."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_idx, (doc_id, text) in enumerate(rows):
        tokens = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, 1))
                if tokens
            }
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(row_idx)
    pairs = {
        pair
        for row_indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(row_indices, 2)
    }
    similar = [
        (i, j)
        for i, j in pairs
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= threshold_percent * len(shingle_sets[i] | shingle_sets[j])
    ]
    roots = reference_connected_components((rows[i][0], rows[j][0]) for i, j in similar)
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def _apply_random_edits(original: list[str], n_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    edited = list(original)
    for position, word in zip(
        rng.sample(range(len(edited)), n_edits), words(n_edits, seed)
    ):
        edited[position] = word
    return " ".join(edited)


def _make_near_duplicate_rows() -> list[tuple]:
    chain_words = words(400, "chain")
    boundary_words = words(104, "edge")
    texts = [
        *(_apply_random_edits(words(150, "cloud"), 1 + i % 4, i) for i in range(120)),
        *(
            _apply_random_edits(words(200, "twin") + words(25, i % 2), 1, (i, 1))
            for i in range(40)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        # The two slices have Jaccard similarities of exactly 0.85 and 0.84 to the full text.
        *(
            " ".join(part)
            for part in (boundary_words, boundary_words[:89], boundary_words[16:])
        ),
        *[prose(30, "copied")] * 60,
        *["A b", "a  B", "É", "é", prose(30_000, "long") + " more"],
    ]
    random.Random(0).shuffle(texts)
    return EDGE_CASE_ROWS + list(enumerate(texts, 100))


def _build_sketches(*sets: np.ndarray, n_registers: int = 256) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    return set_sketch.sketch(np.concatenate(sets), set_indices, len(sets), n_registers)


def test_sketches_are_mergeable_and_independent_of_batching():
    left, right, union, singleton, empty = _build_sketches(
        *map(np.arange, [0, 600, 0, 7, 0], [1000, 5000, 5000, 8, 0])
    )
    assert_array_equal(set_sketch.merge(left, right), union)
    assert_array_equal(_build_sketches(np.arange(7, 8))[0], singleton)
    assert not empty.any() and 0 < singleton.min() and union.max() < 255


@pytest.mark.parametrize(
    ("n_left", "n_right", "n_both"),
    [(37, 37, 34), (200, 170, 170), (900, 600, 300), (50, 50, 0)],
)
def test_registers_match_at_predicted_rate_and_jaccard_estimate_is_unbiased(
    n_left, n_right, n_both
):
    starts = np.arange(300) * 10_000
    left = _build_sketches(*(start + np.arange(n_left) for start in starts))
    right = _build_sketches(
        *(start + n_left - n_both + np.arange(n_right) for start in starts)
    )
    similarity = n_both / (n_left + n_right - n_both)
    left_fraction = np.full(300, n_left / (n_left + n_right))
    outcomes = set_sketch.compare_sketches(left, right)
    predicted = set_sketch.compute_outcome_probabilities(similarity, left_fraction)[
        :, 0
    ]
    assert_allclose(outcomes.mean(1) / 256, predicted, atol=0.01)
    assert_allclose(
        (left.view(np.uint64) == right.view(np.uint64)).mean(),
        predicted[2] ** 8,
        atol=0.02,
    )
    assert_allclose(
        set_sketch.estimate_jaccard(outcomes, left_fraction).mean(),
        similarity,
        atol=0.01,
    )
    is_candidate = ShingleMatcher(0.85).may_link(
        left, right, np.full(300, n_left), np.full(300, n_right)
    )
    assert (is_candidate == (similarity >= 0.85)).all()


@pytest.mark.parametrize(("percent", "block_slots"), [(85, 8), (80, 256)])
def test_duplicate_groups_match_all_pairs_reference(
    spark, monkeypatch, percent, block_slots
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SLOTS", block_slots)
    rows = _make_near_duplicate_rows()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        groups_df = find_near_duplicates(
            documents(spark, rows, "key", "kept", "_root"),
            ShingleMatcher(percent / 100),
        )
        assert_rows(groups_df, reference_duplicate_groups(rows, percent))


def test_large_duplicate_group_and_shared_template_scale_linearly(spark, monkeypatch):
    original_links_within = near_duplicates._links_within
    tile_row_counts = []

    def links_within_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links_within(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "BLOCK_SLOTS", 8)
    monkeypatch.setattr(near_duplicates, "_links_within", links_within_spy)
    duplicates = [_apply_random_edits(words(300, "original"), 1, i) for i in range(500)]
    pages = [" ".join(words(88, "template") + words(12, i)) for i in range(500)]
    groups_df = find_near_duplicates(
        documents(spark, enumerate(duplicates + pages)), ShingleMatcher(0.85)
    )
    # Tiling either group in full would take over 100 rows per document.
    assert groups_df.where("kept").count() == 501 and sum(tile_row_counts) < 15 * len(
        duplicates + pages
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(100, "kept")
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (4, None),
        (5, ""),
        (None, text),
        (6, prose(100, "other")),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "kept", "count").select(
            "kept", "count", "doc_id", "text"
        )
    )
    assert_rows(
        deduplicated_df, [("kept", "count", *row) for row in [rows[0], *rows[3:]]]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("cartlens.llm.components.LINKS_PER_TASK", 150)
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        *random_edges,
        (5000, 5000),
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert_rows(
        connected_components(
            create_small_dataframe(spark, edges, "one bigint, other bigint")
        ),
        expected,
    )
