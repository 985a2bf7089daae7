"""Binary classification metrics per key, computed from a ``label`` and a signed ``score``.

Only rows with a label of 0 or 1 and a finite score are included. A score above 0 predicts class 1.
Curves are computed over sorted blocks of distinct scores, so one large group parallelises like many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.values import is_finite, predicted_label, ratio_or_zero
from cartlens.operators.ordering import (
    WindowFrames,
    Ordered,
    by_sorting,
    group_total,
    next_value,
    position,
    running_sum,
)
from cartlens.workspace import materialize

# Maps each confusion matrix cell to its (true label, predicted label).
CONFUSION_CELLS = {
    "true_pos": (1, 1),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_neg": (0, 0),
}

# Quantiles per class and sketch accuracy. Together they bound the approximate AUC error at 0.003.
AUC_QUANTILES = 500
AUC_SKETCH_ACCURACY = 2000


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("label").isin(0, 1) & is_finite("score"))


def _class_sizes() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    ]


def _literal_struct(**fields) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def compute_confusion_counts(
    scores: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per key with a count for each of the ``CONFUSION_CELLS``, optionally weighted by ``weight``."""
    row_weight = F.col(weight) if weight else F.lit(1)
    cells = [
        F.sum(
            F.when(
                (F.col("label") == label) & (predicted_label("score") == pred),
                row_weight,
            ).otherwise(0)
        ).alias(name)
        for name, (label, pred) in CONFUSION_CELLS.items()
    ]
    return (
        _filter_valid_scores(scores)
        .groupBy(*keys)
        .agg(*cells)
        .where(F.greatest(*CONFUSION_CELLS) > 0)
    )


def confusion_matrix(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return four rows per key with ``n_rows`` for each true and predicted label, including zero counts."""
    cells = [
        _literal_struct(label=label, prediction=pred, n_rows=F.col(name))
        for name, (label, pred) in CONFUSION_CELLS.items()
    ]
    return compute_confusion_counts(scores, keys).select(
        *keys, F.inline(F.array(*cells))
    )


def classification_report(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus macro and weighted averages and accuracy."""
    true_pos, false_pos, false_neg, true_neg = map(F.col, CONFUSION_CELLS)
    positives = true_pos + false_neg
    negatives = true_neg + false_pos
    misclassified = false_pos + false_neg
    total = positives + negatives

    def compute_class_metrics(correct: Column, support: Column) -> list[Column]:
        predicted = 2 * correct + misclassified - support
        f1 = ratio_or_zero(2 * correct, predicted + support)
        return [ratio_or_zero(correct, predicted), ratio_or_zero(correct, support), f1]

    def build_entry(
        name: str, values: Sequence[Column | None], support: Column
    ) -> Column:
        precision, recall, f1 = (F.lit(value).cast("double") for value in values)
        return _literal_struct(
            entry=name,
            precision_value=precision,
            recall_value=recall,
            f1_value=f1,
            support=support,
        )

    neg_metrics = compute_class_metrics(true_neg, negatives)
    pos_metrics = compute_class_metrics(true_pos, positives)
    has_negative = true_neg + misclassified > 0
    has_positive = true_pos + misclassified > 0
    n_classes = has_negative.cast("int") + has_positive.cast("int")
    entries = F.array(
        F.when(has_negative, build_entry("0", neg_metrics, negatives)),
        F.when(has_positive, build_entry("1", pos_metrics, positives)),
        build_entry(
            "macro avg",
            [(a + b) / n_classes for a, b in zip(neg_metrics, pos_metrics)],
            total,
        ),
        build_entry(
            "weighted avg",
            [
                (a * negatives + b * positives) / total
                for a, b in zip(neg_metrics, pos_metrics)
            ],
            total,
        ),
        build_entry("accuracy", [None, None, (true_pos + true_neg) / total], total),
    )
    return compute_confusion_counts(scores, keys).select(
        *keys, F.inline(F.array_compact(entries))
    )


def rank_scores(scores: DataFrame | Ordered, keys: Sequence[str] = ()) -> Ordered:
    """Return the distinct scores in descending order with their ``n_positive`` and ``n_negative`` counts.

    Pass the result to the curve functions and ``roc_area`` in place of the raw scores to reuse a single sort.
    """
    if isinstance(scores, Ordered):
        return scores
    counts_df = (
        _filter_valid_scores(scores)
        .groupBy(*keys, F.col("score").alias("threshold"))
        .agg(*_class_sizes())
    )
    return by_sorting(counts_df, keys, F.desc("threshold"))


def roc_curve(scores: DataFrame | Ordered, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ROC curve starting at the origin, dropping intermediate points between identical steps."""
    thresholds = rank_scores(scores, keys)
    points_df = thresholds.scan(
        true_pos=running_sum("n_positive"),
        false_pos=running_sum("n_negative"),
        positives=group_total(F.sum, "n_positive"),
        negatives=group_total(F.sum, "n_negative"),
        next_positive=next_value("n_positive"),
        next_negative=next_value("n_negative"),
    )
    tp_delta = F.col("n_positive")
    fp_delta = F.col("n_negative")
    is_first = (F.col("true_pos") == tp_delta) & (F.col("false_pos") == fp_delta)
    is_intermediate = tp_delta.eqNullSafe(F.col("next_positive")) & fp_delta.eqNullSafe(
        F.col("next_negative")
    )
    vertices_df = thresholds.over(
        materialize(points_df.where(is_first | ~is_intermediate))
    ).scan(point_no=position(first=1))

    vertex = F.struct("point_no", "threshold", "false_pos", "true_pos")
    origin = _literal_struct(point_no=0, threshold=None, false_pos=0, true_pos=0)
    with_origin = F.when(F.col("point_no") == 1, F.array(origin, vertex)).otherwise(
        F.array(vertex)
    )
    rates = {
        "fpr": F.try_divide("false_pos", "negatives"),
        "tpr": F.try_divide("true_pos", "positives"),
    }
    curve_df = vertices_df.select(
        *keys, "positives", "negatives", F.inline(with_origin)
    )
    return curve_df.withColumns(rates).drop("positives", "negatives")


def _auc_aggregate() -> Column:
    """Build the AUC aggregate expression from per-threshold class counts and cumulative ``true_pos``."""
    concordant_pairs = F.sum(
        F.col("n_negative") * (F.col("true_pos") - F.col("n_positive") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("n_positive").cast("double") * F.sum("n_negative")
    )


def roc_area(scores: DataFrame | Ordered, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``auc``: the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    points_df = rank_scores(scores, keys).scan(true_pos=running_sum("n_positive"))
    class_counts = [F.sum(name).alias(name) for name in ("n_positive", "n_negative")]
    return points_df.groupBy(*keys).agg(*class_counts, _auc_aggregate().alias("auc"))


def approx_roc_area(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``approx_auc`` from evenly spaced quantiles of each class, with a single shuffle of quantile sketches."""
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / AUC_QUANTILES}D' for i in range(AUC_QUANTILES))})"
    )
    quantiles = [
        F.percentile_approx(
            F.when(F.col("label") == label, F.col("score")),
            probabilities,
            AUC_SKETCH_ACCURACY,
        )
        for label in (0, 1)
    ]
    return (
        _filter_valid_scores(scores)
        .groupBy(*keys)
        .agg(
            F.struct(*_class_sizes()).alias("sizes"),
            F.array(*quantiles).alias("by_label"),
        )
        .select(*keys, "sizes", F.posexplode("by_label").alias("label", "quantiles"))
        .withColumn("threshold", F.explode("quantiles"))
        .groupBy(*keys, "sizes", "threshold")
        .agg(*_class_sizes())
        .withColumn(
            "true_pos",
            F.sum("n_positive").over(WindowFrames(keys, "threshold").backwards()),
        )
        .groupBy(*keys, "sizes")
        .agg(_auc_aggregate().alias("approx_auc"))
        .select(*keys, "sizes.*", "approx_auc")
    )


def precision_recall_curve(
    scores: DataFrame | Ordered, keys: Sequence[str] = ()
) -> DataFrame:
    """Return precision and recall at each distinct score, numbered lowest first, ending at precision 1, recall 0."""
    points_df = rank_scores(scores, keys).scan(
        from_top=position(first=1),
        n_thresholds=group_total(F.sum, F.lit(1)),
        true_pos=running_sum("n_positive"),
        false_pos=running_sum("n_negative"),
        positives=group_total(F.sum, "n_positive"),
    )
    point = _literal_struct(
        point_no=F.col("n_thresholds") - F.col("from_top"),
        threshold=F.col("threshold"),
        precision_value=F.col("true_pos") / (F.col("true_pos") + F.col("false_pos")),
        recall_value=ratio_or_zero("true_pos", "positives"),
    )
    end = _literal_struct(
        point_no=F.col("n_thresholds"),
        threshold=None,
        precision_value=1.0,
        recall_value=0.0,
    )
    return points_df.select(
        *keys,
        F.inline(
            F.when(F.col("from_top") == 1, F.array(point, end)).otherwise(
                F.array(point)
            )
        ),
    )
