"""Resumable end-to-end pipeline from raw CSV lines to the sample, counts, classifier, responses and both forecasts."""

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.inputs import read_log_lines
from cartlens.models.classifier import PurchaseClassifier
from cartlens.plans.demand import store_purchase_forecast
from cartlens.plans.ingestion import (
    ingest_lines,
    read_ingested_events,
    read_rejected_lines,
)
from cartlens.plans.prices import store_price_forecast
from cartlens.plans.reduction import store_counts, store_sample
from cartlens.plans.training import fit_classifier
from cartlens.session import run_concurrently
from cartlens.sources.requests import deduplicate_requests
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table, compute_table_fingerprint


def _run_sampling_stages(events: DataFrame, store: Store) -> dict[str, DataFrame]:
    if "sample" not in store:
        store_sample(events, "line_no", store)
    return {"sample": store.read("sample")}


def _run_classifier_stages(
    events: DataFrame, store: Store, requests: DataFrame
) -> dict[str, DataFrame]:
    if "svm_models" not in store:
        classifier, _ = fit_classifier(events.withColumnRenamed("line_no", "event_no"))
        classifier.save(store)
    if "responses" not in store:
        store.replace(
            "responses",
            PurchaseClassifier.load(store).answer(deduplicate_requests(requests)),
        )
    return {
        "feature_list": store.read("feature_list"),
        "responses": store.read("responses"),
    }


def _run_purchase_forecast_stages(
    events: DataFrame, store: Store
) -> dict[str, DataFrame]:
    if "counts" not in store:
        store_counts(events, store)
    if "forecast" not in store:
        store_purchase_forecast(store.read("counts"), store)
    return {"counts": store.read("counts"), "purchase_forecast": store.read("forecast")}


def _run_price_forecast_stages(events: DataFrame, store: Store) -> dict[str, DataFrame]:
    if "forecast" not in store:
        store_price_forecast(events, store)
    return {"price_forecast": store.read("forecast")}


def _invalidate_stale_tables(
    data_dir: str, output: Store, subdirs: Iterable[str]
) -> None:
    """Withdraw the tables that were made from other input files than are there now."""
    fingerprints = {
        name: compute_table_fingerprint(output.spark, data_dir, name)
        for name in ("log_lines", "predict_requests")
    }
    previous_fingerprints = output.notes.get("input_stamps", fingerprints)
    if previous_fingerprints["log_lines"] != fingerprints["log_lines"]:
        for subdir in subdirs:
            output.child(subdir).withdraw()
    elif previous_fingerprints != fingerprints:
        output.child("classifier").withdraw("responses")
    output.note(input_stamps=fingerprints)


def run_stages(data_dir: str, output: Store) -> dict[str, DataFrame]:
    """Run the stages that have not completed in this output directory, and return the main outputs by name.

    A stage reads only persisted upstream output and commits its tables together at the end, so it is complete if
    and only if its table exists. After ingestion, four branches run concurrently, each in its own directory.
    """
    spark = output.spark
    branches = {
        "sample": _run_sampling_stages,
        "classifier": partial(
            _run_classifier_stages,
            requests=read_table(spark, data_dir, "predict_requests"),
        ),
        "demand": _run_purchase_forecast_stages,
        "prices": _run_price_forecast_stages,
    }
    _invalidate_stale_tables(data_dir, output, ["ingest", *branches])
    ingested = output.child("ingest")
    if "log" not in ingested:
        ingest_lines(read_log_lines(spark, data_dir), ingested)
    events = read_ingested_events(ingested)
    outputs = run_concurrently(
        spark, lambda name: branches[name](events, output.child(name)), branches
    )
    return reduce(
        or_, outputs, {"events": events, "rejected": read_rejected_lines(ingested)}
    )


def run_all_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every job on the raw log and the requests, and return the row count of each output.

    To resume an interrupted run, reuse its output directory. Stages whose input has changed are recomputed.
    """
    outputs = run_stages(data_dir, Store(spark, output_dir))
    row_counts = [
        df.agg(F.lit(name).alias("output_name"), F.count("*").alias("n_rows"))
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.union, row_counts)
