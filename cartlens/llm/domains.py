"""Probabilistic domain classification of documents: naive Bayes over hashed words, using only the DataFrame API."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.draws import seeded_uniform
from cartlens.operators.joins import broadcast_if_small
from cartlens.workspace import materialize

# The model table has at most one row per hash bucket and one column per domain.
N_BUCKETS = 1 << 16
_SMOOTHING = 0.1


def row_key() -> Column:
    """Return the hash key that identifies a document in the narrow tables. Duplicate rows share the same key."""
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text")


def _explode_words(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per word with ``columns``, its position ``place`` and hash ``bucket``. Place 0 always exists."""
    tokenized_df = df.select(
        *columns, F.split(F.coalesce("text", F.lit("")), r"\s+").alias("words")
    )
    words_df = tokenized_df.select(
        "*", F.posexplode("words").alias("place", "word")
    ).drop("words")
    return words_df.withColumn(
        "bucket", F.when(F.col("word") != "", F.pmod(F.hash("word"), N_BUCKETS))
    ).drop("word")


@dataclass(frozen=True)
class DomainModel:
    """Per-domain log priors and a table of log-likelihoods by word ``bucket``, with one ``evidence_<i>`` per domain."""

    log_priors: Sequence[float]
    table: DataFrame

    def posteriors(self, documents_df: DataFrame) -> DataFrame:
        """Return ``key``, ``source``, ``n_tokens`` (summed over duplicates) and ``posteriors`` per distinct document.

        Words are not independent, so the log-likelihood is scaled to grow with the square root of the word count.
        Short or mixed texts are therefore spread over several domains, and empty texts get the prior.
        """
        columns = [f"evidence_{i}" for i in range(len(self.log_priors))]
        model_df = broadcast_if_small(self.table)
        words_df = _explode_words(documents_df, row_key().alias("key"), "source").join(
            model_df, "bucket", "left"
        )
        totals_df = words_df.groupBy("key", "source").agg(
            F.count("bucket").alias("n_tokens"),
            F.count_if(F.col("place") == 0).alias("n_rows"),
            *(F.sum(F.coalesce(name, F.lit(0.0))).alias(name) for name in columns),
        )
        damping = F.sqrt(
            F.greatest(F.col("n_tokens").cast("double") * F.col("n_rows"), F.lit(1))
        )
        logits = F.array(
            *(
                prior + F.col(name) / damping
                for prior, name in zip(self.log_priors, columns)
            )
        )
        exp_logits = F.transform(
            "logits", lambda logit: F.exp(logit - F.array_max("logits"))
        )
        probabilities = F.transform(
            "odds",
            lambda value: value
            / F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x),
        )
        scored_df = totals_df.withColumn("logits", logits).withColumn(
            "odds", exp_logits
        )
        return scored_df.select(
            "key", "source", "n_tokens", probabilities.alias("posteriors")
        )


def fit_domain_model(
    examples_df: DataFrame,
    label_col: str,
    domains: Sequence,
    examples_per_domain: int = 2000,
    seed: int = 42,
) -> DomainModel:
    """Fit the model on word counts from a stratified sample of about ``examples_per_domain`` rows per domain.

    Rows whose label is null or not in ``domains`` are ignored. With no examples, all domains are equally likely.
    """
    domain_ids = range(len(domains))
    domain_id = F.coalesce(
        *(
            F.when(F.col(label_col) == F.lit(domain), i)
            for i, domain in enumerate(domains)
        )
    )
    labelled_df = examples_df.select(
        "doc_id", "text", domain_id.alias("domain")
    ).dropna(subset="domain")
    is_domain = [F.col("domain") == i for i in domain_ids]
    n_examples = labelled_df.agg(*map(F.count_if, is_domain)).first()
    sample_fractions = F.lit(
        [examples_per_domain / max(count, 1) for count in n_examples]
    )
    sample_df = labelled_df.where(
        seeded_uniform(seed, "domains", "doc_id") < sample_fractions[F.col("domain")]
    )

    by_bucket = (
        _explode_words(sample_df, "domain").dropna(subset="bucket").groupBy("bucket")
    )
    counts_df = materialize(
        by_bucket.agg(*(F.count_if(is_domain[i]).alias(f"n_{i}") for i in domain_ids))
    )
    n_buckets, *n_words = counts_df.agg(
        F.count("*"), *(F.sum(f"n_{i}") for i in domain_ids)
    ).first()
    log_likelihoods = [
        F.log(
            (F.col(f"n_{i}") + _SMOOTHING) / ((total or 0) + _SMOOTHING * n_buckets)
        ).alias(f"evidence_{i}")
        for i, total in enumerate(n_words)
    ]
    return DomainModel(
        [math.log1p(count) for count in n_examples],
        counts_df.select("bucket", *log_likelihoods),
    )
