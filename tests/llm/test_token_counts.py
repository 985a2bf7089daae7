import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers.models import Unigram as LibraryUnigram

from cartlens.llm.token_counts import (
    BYTE_PENALTY,
    Trie,
    Unigram,
    count_tokens,
    read_piece_scores,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model_file():
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def reference_token_count(text: str | None, scores: dict[str, float]) -> int:
    """Count tokens by running Viterbi segmentation on each pre-token independently."""
    byte_cost = BYTE_PENALTY - min(scores.values())
    max_piece_len = max(map(len, scores))
    total = 0
    for word in [f" {part}" for part in text.split(" ")] if text else []:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n_bytes = len(word[end - 1].encode())
            starts = [
                start
                for start in range(max(0, end - max_piece_len), end)
                if word[start:end] in scores
            ]
            candidates = [
                (best[start][0] - scores[word[start:end]], best[start][1] + 1)
                for start in starts
            ]
            best.append(
                min(
                    [
                        (best[-1][0] + n_bytes * byte_cost, best[-1][1] + n_bytes),
                        *candidates,
                    ]
                )
            )
        total += best[-1][1]
    return total


def test_trie_has_one_node_per_distinct_prefix():
    strings = ["tea", "to", "team", "ten", "a", "tean", "eam", "to"]
    trie = Trie.of(pa.array(strings))

    def get_prefix(node):
        return (
            get_prefix(trie.parents[node]) + chr(trie.last_bytes[node]) if node else ""
        )

    assert [get_prefix(node) for node in trie.terminals] == strings
    assert sorted(map(get_prefix, range(len(trie.parents)))) == sorted(
        {text[:end] for text in strings for end in range(5)}
    )


@pytest.mark.parametrize("seed", range(5))
def test_counts_match_reference_viterbi_with_tied_scores(seed):
    rng = random.Random(seed)
    scores = {
        "".join(rng.choices(" abé", k=rng.randint(1, 4))): -float(rng.randint(1, 3))
        for _ in range(40)
    }
    texts = [
        "".join(rng.choices("aaabbé 🌿\n", k=rng.randrange(30))) for _ in range(200)
    ]
    assert Unigram.of(scores).count(pa.array(texts))[1].tolist() == [
        reference_token_count(text, scores) for text in texts
    ]


def test_counts_match_reference_on_edge_case_rows(spark, model_file):
    scores = read_piece_scores(model_file)
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS, "n_tokens"), scores
    ).select("doc_id", "n_pre_tokens", "n_tokens")
    assert_rows(
        counts_df,
        [
            (
                doc_id,
                text.count(" ") + 1 if text else 0,
                reference_token_count(text, scores),
            )
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    for rows in ([], [(1, None)]):
        assert_rows(
            count_tokens(documents(spark, rows), scores), [(*row, 0, 0) for row in rows]
        )


def test_counts_match_library_unigram_and_approximate_bpe(model_file):
    text = "Tokenizers disagree about unpronounceable words, but über 1234 ordinary sentences they hardly differ."
    scores = read_piece_scores(model_file)
    reference_tokenizer = LibraryUnigram([("<unk>", 0.0), *scores.items()], 0, False)
    (count,) = Unigram.of(scores).count(pa.array([text]))[1]
    assert count == sum(
        len(reference_tokenizer.tokenize(f" {word}")) for word in text.split(" ")
    )
    assert (
        abs(
            count
            - len(
                sentencepiece.SentencePieceProcessor(model_file=model_file).encode(text)
            )
        )
        <= 2
    )
