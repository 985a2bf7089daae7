"""Fit sampling rates that rebalance a corpus to target mixture weights, using only DataFrame functions.

A document has hard membership in its source and soft membership in each domain, given by a classifier's posteriors.
With rate ``r`` and ``t`` tokens, its expected contribution to a group is ``r x t x membership`` tokens. Projected
gradient descent finds per-document rates between 0 and ``max_rate`` that minimise the squared error between the group
totals and their targets. Each iteration aggregates a narrow table by source and joins the residuals back, so it scales
to any number of sources; only the per-domain totals are collected to the driver.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.draws import seeded_uniform
from cartlens.llm.domains import fit_domain_model, row_key
from cartlens.llm.text import make_temp_column_name
from cartlens.operators.joins import null_safe_join, broadcast_if_small
from cartlens.workspace import (
    materialize,
    pin_partitions,
    release_materialized,
    create_small_dataframe,
)

# The narrow tables are scanned every iteration, so coalesce small partitions to about this many values each.
_CELLS_PER_TASK = 1 << 19
# When no token total is given, the scarcest groups may miss their targets if their combined weight is at most
# SHORT_WEIGHT. However scarce the other groups are, the total is at least MIN_SHARE of the tokens at the maximum rate.
SHORT_WEIGHT, MIN_SHARE = 0.02, 0.25

# Per-value weights, as a mapping or a DataFrame with ``value`` and ``weight`` columns.
Weights = Mapping | DataFrame


def compute_temperature_weights(
    documents: DataFrame, column: str, exponent: float = 0.7
) -> DataFrame:
    """Compute target weights that upweight small groups: each value's document count raised to ``exponent``.

    Returns one ``weight`` per distinct ``value``, including null.
    """
    return documents.groupBy(F.col(column).alias("value")).agg(
        F.pow(F.count("*"), exponent).alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: the sampling ``rate`` per document ``key``, token totals per group, and convergence status.

    ``domains`` gives the order of the posteriors, ``targets`` and ``expected``. The ``sources`` DataFrame holds the
    ``target`` and ``expected`` tokens per ``source``. Infeasible targets are approximated as closely as possible.
    ``gap`` is the largest remaining difference between the two in any group, relative to the larger value.
    """

    rates: DataFrame
    domains: Sequence
    targets: Sequence[float]
    expected: Sequence[float]
    sources: DataFrame
    settled: bool
    gap: float


def _weighted_array_sum(array_col: str, length: int, weight_expr: str = "1") -> Column:
    return F.expr(
        f"array({', '.join(f'ifnull(sum({weight_expr} * {array_col}[{index}]), 0)' for index in range(length))})"
    )


def _relative_difference(one: Column, other: Column) -> Column:
    return F.abs(one - other) / F.greatest(one, other, F.lit(1.0))


def _estimate_task_count(df: DataFrame, n_domains: int) -> int:
    return df.count() * (len(df.columns) + n_domains) // _CELLS_PER_TASK + 1


@dataclass(frozen=True)
class MixtureOptimiser:
    """Projected gradient descent over sampling rates capped at ``max_rate``.

    A target is met when the total is within the relative ``tolerance``. Runs until convergence, or for at most
    ``max_steps`` iterations if set, and warns if any target is missed.
    """

    max_rate: float = 1.0
    max_steps: int | None = None
    tolerance: float = 0.002

    def _all_close(
        self,
        source_reference_col: str,
        domain_reference: Column,
        n_domains: int,
        tolerance_divisor: int = 1,
    ) -> Column:
        """Build an aggregate over sources that checks all source and domain token totals against reference values."""

        def is_close(one: Column, other: Column) -> Column:
            return F.abs(one - other) <= F.greatest(
                F.greatest(one, other) * (self.tolerance / tolerance_divisor),
                F.lit(0.5),
            )

        domains_close = F.array_min(
            F.zip_with(
                _weighted_array_sum("by_domain", n_domains), domain_reference, is_close
            )
        )
        return domains_close & (
            F.count_if(~is_close(F.col("expected"), F.col(source_reference_col))) == 0
        )

    def run(
        self,
        rows: DataFrame,
        sources: DataFrame,
        domains: Sequence,
        targets: Sequence[float],
        scales: Sequence[float],
    ) -> Mixture:
        """Apply gradient steps to each ``rate`` and clip it, until the totals meet their targets or stop changing.

        ``targets`` and ``scales`` are per domain. ``sources`` provides a ``target`` and a ``scale`` per source.
        """
        n_domains = len(domains)
        should_broadcast = broadcast_if_small(sources) is not sources
        row_tasks = _estimate_task_count(rows, n_domains)
        source_tasks = _estimate_task_count(sources, 2 * n_domains)

        def join_on_source(rows: DataFrame, lookup: DataFrame) -> DataFrame:
            return null_safe_join(
                rows, F.broadcast(lookup) if should_broadcast else lookup, ["source"]
            ).coalesce(row_tasks)

        token_aggs = (
            F.expr("sum(rate * n_tokens)").alias("expected"),
            F.expr("sum(last_rate * n_tokens)").alias("last_expected"),
            _weighted_array_sum("posteriors", n_domains, "rate * n_tokens").alias(
                "by_domain"
            ),
            _weighted_array_sum("posteriors", n_domains, "last_rate * n_tokens").alias(
                "last_by_domain"
            ),
        )
        domain_gaps = F.zip_with(
            _weighted_array_sum("by_domain", n_domains),
            F.lit(list(targets)),
            _relative_difference,
        )
        convergence_aggs = (
            _weighted_array_sum("by_domain", n_domains).alias("expected"),
            self._all_close("target", F.lit(list(targets)), n_domains).alias("met"),
            self._all_close(
                "last_expected",
                _weighted_array_sum("last_by_domain", n_domains),
                n_domains,
                10,
            ).alias("at_rest"),
            F.greatest(
                F.array_max(domain_gaps),
                F.max(_relative_difference(F.col("expected"), F.col("target"))),
            ).alias("gap"),
        )
        rows = materialize(
            join_on_source(rows, sources).withColumn("last_rate", F.col("rate"))
        )
        for step in count():
            totals = materialize(
                rows.groupBy("source", "target", "scale")
                .agg(*token_aggs)
                .coalesce(source_tasks)
            )
            expected, targets_met, is_stationary, gap = totals.agg(
                *convergence_aggs
            ).first()
            converged = targets_met or (is_stationary and step > 0)
            if converged or step == self.max_steps:
                break
            domain_updates = (
                scale * (target - current)
                for scale, target, current in zip(scales, targets, expected)
            )
            terms = (
                f"{update:.17e} * posteriors[{index}]"
                for index, update in enumerate(domain_updates)
            )
            rate = F.expr(
                f"least(greatest(rate + pull + {' + '.join(terms)}, 0), {self.max_rate:.17e})"
            )
            with_source_updates = join_on_source(
                rows,
                totals.selectExpr(
                    "source", "ifnull(scale * (target - expected), 0) AS pull"
                ),
            )
            updated = with_source_updates.withColumns(
                {"rate": rate, "last_rate": F.col("rate")}
            ).drop("pull")
            # Pinning discards Spark's size estimate, which each join would otherwise square until query planning stalls.
            next_rows = materialize(pin_partitions(updated))
            release_materialized(rows, totals)
            rows = next_rows
        rates = materialize(rows.select("key", "posteriors", "rate"))
        release_materialized(rows)
        if not targets_met:
            stop_reason = "came to rest" if converged else "was stopped"
            warnings.warn(
                f"The mix {stop_reason} after {step} steps with a group {gap:.2%} off its target.",
                stacklevel=3,
            )
        return Mixture(
            rates,
            domains,
            targets,
            expected,
            totals.select("source", "target", "expected"),
            converged,
            gap,
        )


def _compute_mixture_capacity(groups: DataFrame) -> tuple[float, float]:
    """Return the total ``weight`` of groups with ``tokens`` and the fraction of the corpus that mixture can retain."""
    weighted = groups.withColumn(
        "weight", F.when(F.col("tokens") >= 1, F.col("weight")).otherwise(0.0)
    )
    total_weight, n_tokens = weighted.agg(F.sum("weight"), F.sum("tokens")).first()
    if not total_weight:
        return 1.0, 1.0
    max_total = (F.col("tokens") * total_weight / F.col("weight")).alias("total")
    weight_fractions = (
        weighted.where("weight > 0")
        .groupBy(max_total)
        .agg((F.sum("weight") / total_weight).alias("share"))
    )
    cumulative_weights = weight_fractions.withColumn(
        "short", F.sum("share").over(Window.orderBy("total"))
    )
    return total_weight, min(
        cumulative_weights.where(F.col("short") > SHORT_WEIGHT)
        .agg(F.min("total"))
        .first()[0]
        / n_tokens,
        1.0,
    )


def fit_mixture(
    documents: DataFrame,
    examples: DataFrame,
    label: str,
    domain_weights: Weights,
    source_weights: Weights | None = None,
    total_tokens: float | None = None,
    descent: MixtureOptimiser = MixtureOptimiser(),
) -> Mixture:
    """Fit sampling rates that allocate ``total_tokens`` words to domains and sources in proportion to their weights.

    Domains are the values of the ``label`` column in ``examples``. The source ``None`` covers null and all unlisted
    sources; if it is omitted, they get weight 0. The weight of groups with no tokens is redistributed to the others.
    The total defaults to roughly the largest feasible one, ignoring a few documents in very rare groups.
    """
    spark = documents.sparkSession
    if isinstance(domain_weights, DataFrame):
        domain_weights = dict(
            domain_weights.select("value", "weight")
            .orderBy(F.desc("weight"), "value")
            .collect()
        )
    if not isinstance(source_weights, DataFrame):
        weight_rows = [
            (source, float(weight)) for source, weight in (source_weights or {}).items()
        ]
        source_weights = create_small_dataframe(
            spark,
            weight_rows,
            f"value {dict(documents.dtypes)['source']}, weight double",
        )
    domains = {
        domain: weight
        for domain, weight in domain_weights.items()
        if domain is not None
    } or {None: 1.0}
    weights = materialize(
        source_weights.select(
            F.col("value").alias("source"), F.col("weight").cast("double")
        )
    )
    n_weights, min_weight = weights.agg(F.count("*"), F.min("weight")).first()
    if min(*domains.values(), min_weight or 0) < 0 or descent.max_rate <= 0:
        raise ValueError(
            "Weights must not be negative, and the largest rate must be positive."
        )

    scored = materialize(
        fit_domain_model(examples, label, list(domains)).posteriors(documents)
    )
    weighted = null_safe_join(scored, broadcast_if_small(weights), ["source"], "left")
    rows = weighted.withColumn(
        "source", F.when(F.isnotnull("weight"), F.col("source"))
    ).drop("weight")
    source_tokens = rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    sources = null_safe_join(source_tokens, weights, ["source"], "left").fillna(
        {"weight": 0.0}
    )
    sources = materialize(
        sources.coalesce(n_weights * len(sources.columns) // _CELLS_PER_TASK + 1)
    )
    (domain_tokens,) = scored.agg(
        _weighted_array_sum("posteriors", len(domains), "n_tokens")
    ).first()
    n_tokens = sum(domain_tokens)

    domain_stats = [
        (float(weight), tokens)
        for weight, tokens in zip(domains.values(), domain_tokens)
    ]
    total_domain_weight, domain_capacity = _compute_mixture_capacity(
        create_small_dataframe(spark, domain_stats, "weight double, tokens double")
    )
    total_source_weight, source_capacity = _compute_mixture_capacity(sources)
    feasible_tokens = (
        descent.max_rate * n_tokens * max(domain_capacity * source_capacity, MIN_SHARE)
    )
    token_budget = feasible_tokens if total_tokens is None else total_tokens
    domain_targets = [
        weight * (tokens >= 1) * token_budget / total_domain_weight
        for weight, tokens in domain_stats
    ]
    target_expr = F.expr(
        "if(tokens >= 1, weight, 0)" if n_weights else "double(NULL)"
    ) * (token_budget / total_source_weight)

    # Normalising residuals by each group's token count bounds the curvature at 1 for domains alone and 2 with sources.
    step_size = 0.8 if n_weights else 1.0
    scales = [step_size / max(tokens, 1) for tokens in domain_tokens]
    source_targets = sources.select(
        "source",
        target_expr.alias("target"),
        (step_size / F.greatest("tokens", F.lit(1))).alias("scale"),
    )
    rows = rows.withColumn(
        "rate",
        F.lit(float(min(token_budget / n_tokens if n_tokens else 1, descent.max_rate))),
    )
    mixture = descent.run(rows, source_targets, list(domains), domain_targets, scales)
    release_materialized(scored, weights, sources)
    return mixture


def _sample_copy_count(seed: int) -> Column:
    return F.floor(F.col("rate") + seeded_uniform(seed, "mixing", "key")).cast("int")


def with_sampling_rates(
    documents: DataFrame, mixture: Mixture, seed: int = 42
) -> DataFrame:
    """Add the domain ``posteriors``, the sampling ``rate``, and ``n_copies`` (the rate after seeded stochastic rounding).

    Texts are never truncated. A null or empty text has no tokens, and its rate comes from its source and the domain
    prior. Duplicate rows are all counted and get the same result; a null id or source is treated as a regular value.
    Other columns are preserved unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    key_col = make_temp_column_name()
    sampled_rates = mixture.rates.withColumn(
        "n_copies", _sample_copy_count(seed)
    ).withColumnRenamed("key", key_col)
    return (
        documents.drop(*sampled_rates.columns)
        .withColumn(key_col, row_key())
        .join(sampled_rates, key_col)
        .drop(key_col)
    )


def resample(documents: DataFrame, mixture: Mixture, seed: int = 42) -> DataFrame:
    """Resample the corpus, emitting each row unchanged ``n_copies`` times, as computed by ``with_sampling_rates``."""
    key_col = make_temp_column_name()
    copies_col = make_temp_column_name()
    copy_counts = mixture.rates.select(
        F.col("key").alias(key_col), _sample_copy_count(seed).alias(copies_col)
    ).where(F.col(copies_col) > 0)
    sampled = documents.withColumn(key_col, row_key()).join(
        broadcast_if_small(copy_counts), key_col
    )
    return sampled.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(key_col, copies_col)
