"""Validate each job on the sample corpus against a reference implementation or held-out labels."""

import hashlib
import math
import os
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from cartlens.llm import jobs, jobs_sql
from cartlens.llm.token_counts import read_piece_scores
from cartlens.llm.token_shards import as_matrices
from tests.llm.test_curve_search import validate_and_compute_recall
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_packing import (
    BYTE_LEVEL,
    WORD_LEVEL,
    count_gapless_sequences,
    reference_packed_pieces,
)
from tests.llm.test_quality_rules import reference_quality_counts
from tests.llm.test_token_counts import reference_token_count
from tests.support import assert_rows, frame_of, get_data_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("0.01")


@pytest.fixture(scope="module")
def rows(data_dir):
    return list(
        pd.read_parquet(f"{data_dir}/documents.parquet")[["doc_id", "text"]].itertuples(
            index=False
        )
    )


@pytest.mark.parametrize(
    ("job", "label", "fold", "threshold", "min_recalls"),
    [
        (jobs.quality_scores, "quality", (3, 1), 0.5, (0.95, 0.98)),
        (jobs.toxicity_scores, "toxic", (4, 2), 0.3, (0.95, 0.5)),
    ],
    ids=["quality", "toxicity"],
)
def test_scores_predict_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, job, label, fold, threshold, min_recalls
):
    documents, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored = frame_of(job(spark, data_dir), "doc_id")
    assert scored.doc_id.tolist() == sorted(documents.doc_id)
    assert (scored.predicted == (scored.score >= threshold)).all()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1] for doc_id in scored.doc_id
    ]
    holdout_df = scored[scored.held_out].merge(labels)
    assert (
        (holdout_df.predicted == holdout_df[label]).groupby(holdout_df[label]).mean()
        >= min_recalls
    ).all()

    documents.assign(lang="other", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    labels[label] = labels[label].mask(
        labels.doc_id.isin(holdout_df.doc_id), 1 - labels[label]
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    assert_rows(job(spark, str(tmp_path)), scored.itertuples(index=False))


def test_token_counts(spark, data_dir, rows):
    scores = read_piece_scores(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    counts = frame_of(jobs.token_counts(spark, data_dir)).set_index("doc_id").n_tokens
    assert len(counts) == len(rows) and all(
        counts[doc_id] == reference_token_count(text, scores)
        for doc_id, text in rows[::10]
    )


def test_nearest_embeddings(spark, data_dir):
    matrix = np.stack(
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    assert (
        validate_and_compute_recall(
            jobs.nearest_embeddings(spark, data_dir),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        >= 0.9
    )


def test_mixing_rates(spark, data_dir):
    documents = pd.read_parquet(f"{data_dir}/documents.parquet")
    rates_df = frame_of(jobs.mixing_rates(spark, data_dir)).merge(documents)
    assert (
        len(rates_df) == len(documents)
        and (rates_df.domain == rates_df.lang).mean() > 0.97
    )
    tokens = rates_df.rate * rates_df.text.str.split().str.len()
    for column in ("lang", "source"):
        weights = rates_df[column].value_counts() ** 0.7
        assert (
            tokens.groupby(rates_df[column]).sum() / tokens.sum()
            - weights / weights.sum()
        ).abs().max() < 0.005


def test_packed_pieces(spark, data_dir, rows):
    packed = jobs.packed_pieces(spark, data_dir).toArrow()
    assert_rows(
        packed.drop_columns(["sequence_id", "offset"]),
        reference_packed_pieces(rows, WORD_LEVEL, 0, 2048),
    )
    assert count_gapless_sequences(frame_of(packed), 2048) <= 1.01 * math.ceil(
        frame_of(packed).length.sum() / 2048
    )


def test_token_shards(spark, data_dir, rows):
    manifest = jobs.token_shards(spark, data_dir).toArrow()
    expected = [
        (doc_id, *rest)
        for doc_id, _, *rest in reference_packed_pieces(
            rows, BYTE_LEVEL, 50256, 2048, "<u2"
        )
    ]
    assert_rows(manifest.drop_columns(["sequence_id", "offset"]), expected)
    assert count_gapless_sequences(frame_of(manifest), 2048) <= 1.01 * math.ceil(
        frame_of(manifest).length.sum() / 2048
    )


def test_literal_eos_token_is_encoded_as_plain_text(spark, tmp_path):
    text = "Models stop at <|endoftext|>, or at<|endoftext|>."
    pd.DataFrame({"doc_id": [1], "text": [text]}).to_parquet(
        tmp_path / "documents.parquet"
    )
    length = (
        jobs.token_shards(spark, str(tmp_path), f"{tmp_path}/shards").first().length
    )
    (batch,) = spark.read.parquet(f"{tmp_path}/shards").toArrow().to_batches()
    *ids, eos_id = as_matrices(batch)[0][0, :length].tolist()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert (
        eos_id == tokenizer.token_to_id("<|endoftext|>")
        and eos_id not in ids
        and tokenizer.decode(ids) == text
    )


def test_near_duplicate_groups(spark, data_dir, rows):
    groups = jobs.near_duplicate_groups(spark, data_dir).toArrow()
    assert_rows(groups, reference_duplicate_groups(rows, 85))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows(
            groups, connection.sql(jobs_sql.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
        )


def test_rule_verdicts(spark, data_dir, rows):
    result = jobs.rule_verdicts(spark, data_dir).toArrow()
    assert_rows(
        result.select(range(7)),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows],
    )
    holdout_df = (
        frame_of(result)
        .query("held_out and not base_failed")
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    assert (holdout_df.kept == holdout_df.quality).mean() >= 0.98
