"""Check every query against its reference SQL or expectations on the shop tables, edge-case rows and empty input."""

import importlib
import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cartlens.__main__ import find_jobs
from cartlens.plans import reduction_sql, serving_sql
from cartlens.sources.store import Store
from tests import expectations, stored_outputs
from tests.odd_tables import make_model_tables, write_odd_tables
from tests.support import assert_matches_sql, get_data_dir, write_tables

# The two excluded jobs require a model directory and are covered as the two stages of train_then_serve.
QUERIES = {
    name: job
    for name, job in find_jobs().items()
    if name not in ("save_classifier", "serve_classifier")
}

SHARED_SQL = {
    "reduce_log_in_chunks": reduction_sql.EVENT_COUNTS_5MIN,
    "stream_event_counts": reduction_sql.EVENT_COUNTS_5MIN,
    "stream_score_requests": serving_sql.ANSWER_PREDICTION_REQUESTS,
}

# Evaluating the accuracy of these models requires a larger dataset.
TRAINING_QUERIES = [
    "train_purchase_classifier",
    "svm_holdout_scores",
    "svm_on_components",
]


def get_reference_sql(name: str) -> str:
    return SHARED_SQL.get(name) or getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


def run(query: Callable, spark: SparkSession, data_dir: str) -> tuple[pa.Table, Store]:
    output_dir = Store(spark).folder
    options = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    return query(spark, data_dir, **options).toArrow(), Store(spark, output_dir)


def assert_query_result(
    name: str, data_dir: str, result: pa.Table, store: Store | None = None
) -> None:
    if hasattr(expectations, name):
        getattr(expectations, name)(result, data_dir)
    else:
        assert_matches_sql(result, data_dir, get_reference_sql(name))
    if store and hasattr(stored_outputs, name):
        getattr(stored_outputs, name)(store, result, data_dir)


class ConcurrentQueryBase:
    """Run a subclass's selected queries concurrently, since a single query on small tables leaves cores idle."""

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, spark, tmp_path_factory) -> str:
        return cls.tables(tmp_path_factory.mktemp("tables"))

    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, data_dir) -> Iterator[dict[str, Future]]:
        query_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with ThreadPoolExecutor(6) as pool:
            yield {
                name: pool.submit(run, QUERIES[name], spark, data_dir)
                for name in query_names
            }
            pool.shutdown(cancel_futures=True)


class TestShopTables(ConcurrentQueryBase):
    tables = staticmethod(lambda tmp_dir: get_data_dir("0.001"))

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in TRAINING_QUERIES]
    )
    def test_query(self, name, runs, data_dir):
        assert_query_result(name, data_dir, *runs[name].result())


class TestHeldOutAccuracy(ConcurrentQueryBase):
    tables = staticmethod(lambda tmp_dir: get_data_dir("0.01"))

    @pytest.mark.parametrize("name", TRAINING_QUERIES)
    def test_query(self, name, runs, data_dir):
        assert_query_result(name, data_dir, *runs[name].result())


@pytest.mark.usefixtures("tiny_limits")
class TestOddRows(ConcurrentQueryBase):
    tables = staticmethod(write_odd_tables)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, name, runs, data_dir):
        assert_query_result(name, data_dir, *runs[name].result())


class TestNoRows(ConcurrentQueryBase):
    tables = staticmethod(lambda tmp_dir: write_tables(tmp_dir, **make_model_tables()))

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, name, runs, data_dir):
        result, _ = runs[name].result()
        assert_query_result(name, data_dir, result)
