import os
import random
import zlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from cartlens.llm.best_fit import best_fit_decreasing
from cartlens.llm.packing import Packer, assemble_sequences, pack_documents
from cartlens.llm.token_shards import as_matrices, list_segments, write_token_shards
from cartlens.llm.tokenizing import Encoder
from cartlens.workspace import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows, frame_of

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def _get_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(_get_tokenizer_path(name))


def reference_packed_pieces(
    rows, name: str, eos_id: int, capacity: int, dtype: str = "<u4"
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [
                *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
                eos_id,
            ],
            dtype,
        )
        for piece_idx, piece in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            pieces.append(
                (doc_id, piece_idx, piece_idx * capacity, len(piece), zlib.crc32(piece))
            )
    return pieces


def count_gapless_sequences(placements: pd.DataFrame, capacity: int) -> int:
    placements = placements.sort_values(["sequence_id", "offset"])
    end_offsets = placements.groupby("sequence_id").length.cumsum()
    assert (end_offsets == placements.offset + placements.length).all() and (
        end_offsets <= capacity
    ).all()
    return placements.sequence_id.nunique()


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("cartlens.llm.tokenizing.MAX_MEMO_BYTES", 1000)
    rng, fragments = random.Random(0), [
        *"ab Z  .,!?#'s1\n\téß́  \x85\x1cΣİ日",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    encoder = Encoder(_get_tokenizer_path(name), 7)
    for batch in (texts, EDGE_CASE_TEXTS[1:], [""]):
        expected = [
            [*_tokenizer(name).encode(text, add_special_tokens=False).ids, 7]
            for text in batch
        ]
        assert (
            encoder.works_by_word
            and [ids.tolist() for ids in encoder.encode(pa.array(batch))] == expected
        )


def test_cross_word_merges_fall_back_to_full_text_encoding(tmp_path):
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 70_000}, [("e", " ")])).save(
        str(tmp_path / "across.json")
    )
    encoder = Encoder(tmp_path / "across.json", 5)
    assert not encoder.works_by_word and encoder.encode(pa.array(["e e"]))[
        0
    ].tolist() == [70_000, 0, 5]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    sizes, loads = np.random.default_rng(capacity).integers(1, capacity + 1, 400), []
    bins, offsets = best_fit_decreasing(sizes, capacity)
    for item in np.argsort(-sizes, kind="stable"):
        assert offsets[item] == max(
            (load for load in loads if load + sizes[item] <= capacity), default=0
        )
        loads += [0] * int(offsets[item] == 0)
        assert loads[bins[item]] == offsets[item]
        loads[bins[item]] += sizes[item]


@pytest.mark.parametrize(
    ("lengths", "at_most"),
    [
        ([1] * 300, 4),
        ([30] * 300, 101),
        ([60] * 300, 300),
        ([1 + i % 40 for i in range(400)], 85),
    ],
    ids=["crumbs", "thirds", "nothing fits together", "mixed"],
)
def test_underfull_bins_are_merged_hierarchically(spark, lengths, at_most):
    pieces_df = create_small_dataframe(
        spark,
        [(7, 0, length) for length in lengths],
        "doc_id bigint, piece int, length bigint",
    )
    placements = frame_of(
        Packer(capacity=100, partition_items=24, fan_in=3).pack(pieces_df)
    )
    assert (
        sorted(placements.length) == sorted(lengths)
        and count_gapless_sequences(placements, 100) <= at_most
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + [(60, "a " * 63), (61, "a " * 64)], []],
    ids=["odd rows", "no rows"],
)
def test_every_piece_is_packed_exactly_once(spark, rows):
    docs_df = documents(spark, rows, "length", "pieces", "sequence_id")
    packing_args = Encoder(_get_tokenizer_path(WORD_LEVEL), 0), Packer(
        64, partition_items=500
    )
    plan_df = pack_documents(docs_df, *packing_args)
    assert_rows(
        plan_df.drop("sequence_id", "offset"),
        reference_packed_pieces(rows, WORD_LEVEL, 0, 64),
    )
    placements = frame_of(plan_df)
    sequences = dict(assemble_sequences(docs_df, plan_df, *packing_args).collect())
    assert count_gapless_sequences(placements, 64) == len(sequences)
    for row in placements.itertuples():
        assert (
            zlib.crc32(
                np.array(sequences[row.sequence_id][row.offset :][: row.length], "<u4")
            )
            == row.ids_crc32
        )


def test_token_shards_decode_to_original_texts(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + [prose(i, i) for i in range(60)]
    encoder = Encoder(_get_tokenizer_path(BYTE_LEVEL), 50256)
    output_dir = f"{tmp_path}/shards"
    shards_df = write_token_shards(
        documents(spark, enumerate(texts)),
        encoder,
        output_dir,
        128,
        shard_pieces=200,
        pad_id=9,
    )
    (batch,), pieces_by_doc = shards_df.toArrow().combine_chunks().to_batches(), [
        {} for _ in texts
    ]
    for row, ids, positions in zip(batch.to_pylist(), *as_matrices(batch), strict=True):
        *segments, padding = np.split(ids, row["cu_seqlens"][1:])
        assert len(ids) == 128 and row["cu_seqlens"][0] == 0 and (padding == 9).all()
        assert positions.tolist() == [
            position for part in (*segments, padding) for position in range(len(part))
        ]
        for doc_id, start, segment in zip(
            row["doc_ids"], row["starts"], segments, strict=True
        ):
            pieces_by_doc[doc_id][start] = segment.tolist()
    for text, pieces in zip(texts, pieces_by_doc):
        *ids, eos_id = (token for start in sorted(pieces) for token in pieces[start])
        assert (
            _tokenizer(BYTE_LEVEL).decode(ids, skip_special_tokens=False),
            eos_id,
        ) == (text or "", 50256)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, []), encoder, output_dir)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_segment_index_lists_every_written_piece(spark, tmp_path, rows):
    docs_df = documents(spark, rows, "input_ids", "starts")
    encoder = Encoder(_get_tokenizer_path(BYTE_LEVEL), 50256)
    segments = list_segments(
        write_token_shards(docs_df, encoder, f"{tmp_path}/shards", 256)
    ).toArrow()
    expected = [
        (doc_id, *rest)
        for doc_id, _, *rest in reference_packed_pieces(
            rows, BYTE_LEVEL, 50256, 256, "<u2"
        )
    ]
    assert_rows(segments.drop_columns(["sequence_id", "offset"]), expected)
    count_gapless_sequences(frame_of(segments), 256)
