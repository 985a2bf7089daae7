"""Readers for the input tables shared by several jobs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cartlens import files
from cartlens.functions.values import finite_or_null
from cartlens.models.classifier import PurchaseClassifier
from cartlens.models.lstm.forecasting import weights_from_table
from cartlens.operators.rollups import aggregate_shop_purchases
from cartlens.schema import FORECAST_COLUMNS, SHOP_KEYS, TIME_COLUMN
from cartlens.sources.feature_list import to_vocabulary
from cartlens.sources.tables import read_table
from cartlens.sources.text_files import read_lines, read_numbered_lines


def find_raw_log_dir(spark: SparkSession, data_dir: str) -> str | None:
    """Return the ``log_lines`` subdirectory of raw CSV files, or None if it does not exist."""
    log_dir = f"{data_dir}/log_lines"
    return log_dir if files.exists(spark, log_dir) else None


def read_log_lines(
    spark: SparkSession, data_dir: str, numbered: bool = True
) -> DataFrame:
    """Read the raw log from the CSV files located by ``find_raw_log_dir``, falling back to the ``log_lines`` table.

    Numbering file lines takes an extra counting pass. Jobs that do not need ``line_no`` can pass ``numbered=False``.
    """
    if not (log_dir := find_raw_log_dir(spark, data_dir)):
        return read_table(spark, data_dir, "log_lines")
    return (
        read_numbered_lines(spark, log_dir) if numbered else read_lines(spark, log_dir)
    )


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``n_purchase`` time series for each shop."""
    return aggregate_shop_purchases(read_table(spark, data_dir, "chunk_counts"))


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shops' submitted forecasts, deduplicated by shop and time, with non-finite values set to null."""
    forecasts_df = read_table(spark, data_dir, "past_forecasts").dropDuplicates(
        [*SHOP_KEYS, TIME_COLUMN]
    )
    return forecasts_df.withColumns(
        {name: finite_or_null(name) for name in FORECAST_COLUMNS}
    )


def read_classifier(spark: SparkSession, data_dir: str) -> PurchaseClassifier:
    """Load the latest version of the purchase classifier with its feature vocabulary."""
    vocabulary = to_vocabulary(read_table(spark, data_dir, "feature_names"))
    return PurchaseClassifier.from_tables(
        read_table(spark, data_dir, "svm_models"), vocabulary
    )


def read_network(spark: SparkSession, data_dir: str) -> np.ndarray | None:
    """Load the stored LSTM weights, or return None if the model had no training data."""
    return weights_from_table(read_table(spark, data_dir, "lstm_weights"))
