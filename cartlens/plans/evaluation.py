"""Evaluation metrics for previous classifier runs and for forecasts submitted by shops."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.inputs import read_forecasts, read_purchases
from cartlens.operators import classifier_metrics, forecast_metrics
from cartlens.schema import SHOP_KEYS, TIME_COLUMN
from cartlens.sources.tables import read_table

RUN_KEYS = ("run_id",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted label for each classifier run."""
    return classifier_metrics.confusion_matrix(
        read_table(spark, data_dir, "holdout_scores"), RUN_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus averages and accuracy, for each run."""
    return classifier_metrics.classification_report(
        read_table(spark, data_dir, "holdout_scores"), RUN_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's false and true positive rates per threshold, dropping redundant intermediate points."""
    return classifier_metrics.roc_curve(
        read_table(spark, data_dir, "holdout_scores"), RUN_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's ROC curve."""
    return classifier_metrics.roc_area(
        read_table(spark, data_dir, "holdout_scores"), RUN_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC in a single pass, without sorting its scores."""
    return classifier_metrics.approx_roc_area(
        read_table(spark, data_dir, "holdout_scores"), RUN_KEYS
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold for each run."""
    return classifier_metrics.precision_recall_curve(
        read_table(spark, data_dir, "holdout_scores"), RUN_KEYS
    )


def _join_forecasts_to_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    actuals = read_purchases(spark, data_dir).withColumnRenamed("n_purchase", "actual")
    return read_forecasts(spark, data_dir).join(actuals, [*SHOP_KEYS, TIME_COLUMN])


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE, MSE, RMSE and MAPE of each shop's purchase forecast."""
    errors = forecast_metrics.compute_error_metrics(
        _join_forecasts_to_actuals(spark, data_dir), SHOP_KEYS
    )
    return errors.select(
        *SHOP_KEYS, "n_pairs", "mae", "mse", "rmse", "mape", "n_zero_actuals"
    )


def relative_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's forecast errors as percentages of its mean actual value, with a label for reports."""
    errors = forecast_metrics.compute_error_metrics(
        _join_forecasts_to_actuals(spark, data_dir), SHOP_KEYS
    )
    return errors.select(
        *SHOP_KEYS, "mean_actual", "mae_pct", "mse_pct", "rmse_pct", "rmse_label"
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each shop's forecast residuals."""
    return forecast_metrics.residual_histogram(
        _join_forecasts_to_actuals(spark, data_dir), SHOP_KEYS
    )


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each shop's forecast residuals for serial correlation."""
    return forecast_metrics.durbin_watson(
        _join_forecasts_to_actuals(spark, data_dir), SHOP_KEYS, TIME_COLUMN
    )
