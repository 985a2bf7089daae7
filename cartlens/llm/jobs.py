"""Entry points that run each corpus operator with production settings, given a SparkSession and a data directory.

When ``model_dir`` is set, supervised jobs save their model there and reuse it for scoring on later runs.
"""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.boosting import Forest
from cartlens.llm.curve_search import nearest_neighbours
from cartlens.llm.line_quality import LineModel, fit_line_model, score_quality
from cartlens.llm.mixing import (
    Mixture,
    fit_mixture,
    compute_temperature_weights,
    with_sampling_rates,
)
from cartlens.llm.model_files import load_or_fit_model
from cartlens.llm.near_duplicates import find_near_duplicates
from cartlens.llm.packing import pack_documents
from cartlens.llm.personal_data import BASE_KINDS, find_personal_data
from cartlens.llm.quality_rules import COUNT_COLUMNS, apply_rules, fit_rules
from cartlens.llm.shingles import ShingleMatcher
from cartlens.llm.span_examples import standard_tagger
from cartlens.llm.tables import in_fold, read_corpus_table
from cartlens.llm.token_counts import count_tokens, read_piece_scores
from cartlens.llm.token_shards import list_segments, write_token_shards
from cartlens.llm.tokenizing import Encoder
from cartlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cartlens.workspace import new_scratch_path

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.3


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the tokenizer used for sequence packing, with id 0 as the end-of-document token."""
    return Encoder(_get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=0)


def fit_balanced_mixture(documents: DataFrame) -> Mixture:
    """Fit sampling rates that upweight rare languages and sources without repeating documents.

    Languages are predicted from the text.
    """
    language_weights = compute_temperature_weights(documents, "lang")
    source_weights = compute_temperature_weights(documents, "source")
    return fit_mixture(documents, documents, "lang", language_weights, source_weights)


def _fit_on_training_split[Model](
    spark: SparkSession, data_dir: str, fit: Callable[..., Model], held_out: Column
) -> Model:
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit(documents, labels.where(~held_out))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score document quality with the line-level model, holding out a third of the labels for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = load_or_fit_model(
        spark,
        LineModel,
        model_dir,
        lambda: _fit_on_training_split(spark, data_dir, fit_line_model, held_out),
    )
    return _select_predictions(score_quality(documents, model), held_out, MIN_QUALITY)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document with a unigram model, for budgeting a training run."""
    piece_scores = read_piece_scores(
        _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), piece_scores)
    return counts.select("doc_id", "n_pre_tokens", "n_tokens")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, using every 20th embedding as a query."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    ).neighbours


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and sampled copy count to balance languages and sources."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixture = fit_balanced_mixture(documents)
    languages = F.array(*(F.lit(value).cast("string") for value in mixture.domains))
    max_posterior = F.array_max("posteriors")
    domain = F.element_at(
        languages, F.array_position("posteriors", max_posterior).cast("int")
    )
    document_rates = with_sampling_rates(documents, mixture)
    return document_rates.select(
        "doc_id",
        "source",
        domain.alias("domain"),
        max_posterior.alias("posterior"),
        "rate",
        "n_copies",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the exact pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    detections = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), standard_tagger()
    )
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a packing plan that fits all documents into as few 2,048-token sequences as possible."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        load_word_encoder(tokenizer_dir),
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed matrices of byte-level token ids and return a segment index read from the shards."""
    encoder = Encoder(
        _get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=50256,
        spell_out_specials=True,
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    return list_segments(
        write_token_shards(
            documents, encoder, output_dir or new_scratch_path(spark, "token-shards")
        )
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score document toxicity, holding out a quarter of the labels for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = load_or_fit_model(
        spark,
        ToxicityModel,
        model_dir,
        lambda: _fit_on_training_split(spark, data_dir, fit_toxicity, held_out),
    )
    return _select_predictions(score_toxicity(documents, model), held_out, MIN_TOXICITY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on five-word shingles and flag one per group to keep."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), ShingleMatcher(threshold=0.85)
    )


def rule_verdicts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute quality metrics and flag documents that pass two fixed rules and a tree ensemble trained on the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    forest = load_or_fit_model(
        spark,
        Forest,
        model_dir,
        lambda: _fit_on_training_split(spark, data_dir, fit_rules, held_out),
    )
    scored = apply_rules(documents, forest)
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "score",
        held_out.alias("held_out"),
    )
