import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from cartlens.llm.domains import fit_domain_model
from cartlens.llm.jobs import fit_balanced_mixture
from cartlens.llm.mixing import (
    MixtureOptimiser,
    fit_mixture,
    resample,
    compute_temperature_weights,
    with_sampling_rates,
)
from cartlens.workspace import create_small_dataframe
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, prose, split_words
from tests.support import assert_rows, frame_of

CORPUS_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string, source string"
ALPHABETS = {"big": "abc", "small": "xyz"}


def _row(number: int) -> tuple:
    lang = "big" if number % 4 else "small"
    return (
        number,
        prose(20 + number % 30, number, ALPHABETS[lang]),
        lang,
        "hot" if number % 3 else f"cold{number % 5}",
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return create_small_dataframe(spark, map(_row, range(3000)), CORPUS_SCHEMA)


def _with_token_counts(df):
    return frame_of(df).assign(
        tokens=lambda pdf: pdf.text.map(lambda text: len(split_words(text)))
    )


def test_domain_membership_is_soft_and_depends_only_on_text(spark, corpus, capsys):
    texts = [prose(50, "new", "abc"), prose(50, "new", "xyz"), "ab xy " * 20, None]
    input_df = create_small_dataframe(
        spark, [(i, text, "big", str(i)) for i, text in enumerate(texts)], CORPUS_SCHEMA
    )
    posteriors = fit_domain_model(corpus, "lang", ["big", "small"]).posteriors(input_df)
    big, small, mixed, empty = frame_of(posteriors, "source").posteriors
    assert big[0] > 0.99 and small[1] > 0.99 and 0.05 < mixed[0] < 0.95
    assert_allclose(empty, [0.75, 0.25], atol=0.001)
    posteriors.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_expected_and_sampled_tokens_match_domain_and_source_targets(corpus):
    weights = {"big": 1, "small": 1}, {"hot": 2, "cold0": 1, None: 2}
    mixture = fit_mixture(
        corpus,
        corpus,
        "lang",
        *weights,
        total_tokens=80_000,
        descent=MixtureOptimiser(max_rate=4),
    )
    rates_df = _with_token_counts(with_sampling_rates(corpus, mixture))
    source_masks = [
        rates_df.source.str.match(pattern) for pattern in ("cold[1-4]", "hot", "cold0")
    ]
    totals = (rates_df.rate * rates_df.tokens) @ np.column_stack(
        [np.stack(rates_df.posteriors), *source_masks]
    )
    assert (
        mixture.settled
        and rates_df.rate.between(0, 4).all()
        and rates_df.n_copies.max() > 1
    )
    tokens_by_source = dict(mixture.sources.select("source", "expected").collect())
    assert_allclose(
        totals,
        [
            *mixture.expected,
            *(tokens_by_source[source] for source in (None, "hot", "cold0")),
        ],
    )
    assert_allclose(totals, [40_000, 40_000, 32_000, 32_000, 16_000], rtol=0.003)

    sampled_df = _with_token_counts(resample(corpus.repartition(5), mixture))
    assert sorted(sampled_df.doc_id) == sorted(
        rates_df.doc_id.repeat(rates_df.n_copies)
    )
    assert_allclose(sampled_df.groupby("lang").tokens.sum(), 40_000, rtol=0.06)


def test_rates_are_clipped_when_targets_are_infeasible(corpus):
    mixture = fit_mixture(
        corpus, corpus, "lang", {"big": 0, "small": 1}, total_tokens=10**6
    )
    rates = frame_of(with_sampling_rates(corpus, mixture)).groupby("lang").rate
    assert (
        mixture.settled
        and rates.min()["small"] == 1
        and 0 <= rates.min()["big"] <= rates.max()["big"] < 0.01
    )


def test_slow_optimisation_runs_to_convergence_and_reports_gap(spark):
    # Source and language coincide in all but four rows.
    rows = [
        (i, ("aa ", "zz ")[i % 2] * 200, "ab"[i % 2], "xy"[(i + (i < 4)) % 2])
        for i in range(200)
    ]
    df = create_small_dataframe(spark, rows, CORPUS_SCHEMA)
    fit_args = df, df, "lang", {"a": 52, "b": 48}, {"x": 1, "y": 1}, 20_000
    with pytest.warns(UserWarning, match="came to rest"):
        mixture = fit_mixture(*fit_args, MixtureOptimiser(tolerance=0.001))
    assert mixture.settled and mixture.gap < 0.004
    assert_allclose(mixture.gap, 1 - 9600 / mixture.expected[1])
    with pytest.warns(UserWarning, match="was stopped after 1 steps"):
        assert not fit_mixture(*fit_args, MixtureOptimiser(max_steps=1)).settled


def test_single_document_group_does_not_shrink_corpus(spark, corpus):
    def compute_expected_tokens(df):
        return sum(
            fit_mixture(
                df,
                df,
                "lang",
                *(
                    compute_temperature_weights(df, column)
                    for column in ("lang", "source")
                ),
            ).expected
        )

    outlier_df = create_small_dataframe(
        spark, [(-1, "qq", "rare", "rare")], CORPUS_SCHEMA
    )
    assert_allclose(
        compute_expected_tokens(corpus.union(outlier_df)),
        compute_expected_tokens(corpus),
        rtol=0.02,
    )


def test_temperature_weights_are_computed_per_group(corpus):
    expected = {"hot": 2000**0.5} | {f"cold{i}": 200**0.5 for i in range(5)}
    assert (
        dict(compute_temperature_weights(corpus, "source", 0.5).collect()) == expected
    )


@pytest.mark.parametrize(
    ("n_hot", "broadcast"), [(495, True), (495, False), (10, True)]
)
def test_rates_match_target_shares_for_100_sources(
    spark, monkeypatch, n_hot, broadcast
):
    if not broadcast:
        monkeypatch.setattr("cartlens.operators.joins.MAX_BROADCAST_BYTES", 0)
    sources = ["hot"] * n_hot + [f"small{i:02}" for i in range(99)] * 10
    df = create_small_dataframe(
        spark,
        [(i, prose(20, i), "big", source) for i, source in enumerate(sources)],
        CORPUS_SCHEMA,
    )
    rate_sums = (
        frame_of(with_sampling_rates(df, fit_balanced_mixture(df)))
        .groupby("source")
        .rate.sum()
    )
    assert_allclose(rate_sums, [10 * (n_hot / 10) ** 0.7, *[10] * 99], rtol=0.005)


def test_40_languages_map_to_distinct_domains(spark):
    rows = [(i, f"word{i % 40} " * 30, f"lang{i % 40:02}", "only") for i in range(200)]
    df = create_small_dataframe(spark, rows, CORPUS_SCHEMA)
    rates_df = frame_of(with_sampling_rates(df, fit_balanced_mixture(df)))
    assert (np.stack(rates_df.posteriors).argmax(1) == rates_df.doc_id % 40).all()
    assert_allclose(rates_df.rate, 1, rtol=0.005)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd rows", "no tokens", "no rows"]
)
def test_assigns_sampling_rate_to_every_edge_case_row(spark, rows):
    corpus_rows = [
        (
            *row,
            ("a", None)[len(row[1] or "") % 2],
            (None, "s")[len(row[1] or "") % 3 > 0],
        )
        for row in rows
    ]
    df = create_small_dataframe(spark, corpus_rows, CORPUS_SCHEMA).withColumns(
        {name: F.lit(name) for name in ("key", "rate", "bucket")}
    )
    mixture = fit_mixture(
        df,
        df,
        "lang",
        compute_temperature_weights(df, "lang"),
        compute_temperature_weights(df, "source"),
    )
    rate_rows = with_sampling_rates(df, mixture).collect()
    assert len(rate_rows) == len(rows) and all(0 <= row.rate <= 1 for row in rate_rows)
    assert_allclose(
        sum(row.rate * len(split_words(row.text)) for row in rate_rows),
        mixture.expected[0],
    )
    expected = [
        (*row[:4], "key", "rate", "bucket")
        for row in rate_rows
        for _ in range(row.n_copies)
    ]
    assert_rows(resample(df, mixture), expected)
