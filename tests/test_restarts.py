"""Recovery and idempotency of incremental jobs and streams after crashes, restarts and replayed input."""

import gzip
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartlens import files
from cartlens.inputs import read_classifier, read_network
from cartlens.plans import (
    all_jobs,
    all_jobs_sql,
    backfills,
    ingestion,
    ingestion_sql,
    reduction,
    serving_sql,
)
from cartlens.sources.deliveries import LandingZone
from cartlens.sources.event_log import parse_events
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.sources.text_files import stream_lines
from cartlens.streaming.rollups import (
    start_event_count_stream,
    publish_closed_intervals,
)
from cartlens.streaming.scoring import (
    start_response_stream,
    start_purchase_forecast_stream,
)
from cartlens.streaming.sink import write_stream
from cartlens.workspace import create_small_dataframe
from tests import expectations
from tests.odd_tables import make_model_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    at,
    crash_at_call,
    get_data_dir,
    write_tables,
)
from tests.test_queries import QUERIES, assert_query_result

INCREMENTAL_SOURCE_TABLES = {
    "reduce_log_in_chunks": "shop_events",
    "stream_event_counts": "shop_events",
    "stream_closed_intervals": "shop_events",
    "stream_csv_mean_price": "log_lines",
    "stream_score_requests": "predict_requests",
    "stream_next_purchases": "chunk_counts",
}


@pytest.fixture
def data_dir():
    return get_data_dir("0.001")


def _stream_batches(batches, output_dir, start_stream) -> Store:
    spark = batches[0].sparkSession
    landing = LandingZone(spark, f"{output_dir}/landing", batches[0].columns[:1])
    for batch_df in batches:
        landing.land(batch_df)
        start_stream(
            spark.readStream.schema(batch_df.schema).parquet(landing.pattern),
            Store(spark, output_dir),
        ).awaitTermination()
    return Store(spark, output_dir)


def _write_tables_with_slice(
    table: str, row_slice: slice, data_dir: str, output_dir
) -> str:
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in (table, *make_model_tables())
    }
    tables[table].sort(key=lambda row: row.get("event_no", 0))
    return write_tables(output_dir, **tables | {table: tables[table][row_slice]})


class TestSecondRuns:
    """Rerun a job on the output directory of a first run that crashed or read only part of its source table."""

    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        data_dir = get_data_dir("0.001")
        original_create = files.create
        crash_points = {}

        def create_or_crash(spark, path, content):
            crash_point = crash_points.pop(path, None)
            if crash_point != "stopped before publishing":
                original_create(spark, path, content)
            if crash_point:
                raise SimulatedCrash

        def run_twice(output_dir, name, first_run):
            if first_run == "saw part":
                # New events always have a higher event_no. In the other tables, new rows can appear at any position.
                row_slice = (
                    slice(2000)
                    if INCREMENTAL_SOURCE_TABLES[name] == "shop_events"
                    else slice(None, None, 2)
                )
                QUERIES[name](
                    spark,
                    _write_tables_with_slice(
                        INCREMENTAL_SOURCE_TABLES[name],
                        row_slice,
                        data_dir,
                        output_dir / "earlier",
                    ),
                    output_dir,
                )
            else:
                crash_points[f"{output_dir}/_versions/000002.json"] = first_run
                with pytest.raises((SimulatedCrash, StreamingQueryException)):
                    QUERIES[name](spark, data_dir, output_dir)
            return QUERIES[name](spark, data_dir, output_dir).toArrow(), Store(
                spark, output_dir
            )

        cases = {
            item.name: item.callspec.params
            for item in request.session.items
            if item.cls is cls
        }
        with mock.patch.object(files, "create", create_or_crash), ThreadPoolExecutor(
            6
        ) as pool:
            yield {
                test: pool.submit(run_twice, tmp_path_factory.mktemp("out"), **case)
                for test, case in cases.items()
            }

    @pytest.mark.parametrize(
        "first_run", ["stopped before publishing", "stopped after publishing"]
    )
    @pytest.mark.parametrize("name", ["append_new_events", *INCREMENTAL_SOURCE_TABLES])
    def test_crashed_job_resumes_without_data_loss_or_duplicates(
        self, request, runs, data_dir, name, first_run
    ):
        assert_query_result(name, data_dir, *runs[request.node.name].result())

    @pytest.mark.parametrize("first_run", ["saw part"])
    @pytest.mark.parametrize("name", INCREMENTAL_SOURCE_TABLES)
    def test_rerun_processes_new_source_rows(
        self, request, runs, data_dir, name, first_run
    ):
        assert_query_result(name, data_dir, *runs[request.node.name].result())


def test_new_events_within_already_merged_range_raise_error(spark, data_dir, tmp_path):
    partial_data_dir = _write_tables_with_slice(
        "shop_events", slice(None, None, 2), data_dir, tmp_path / "earlier"
    )
    reduction.reduce_log_in_chunks(spark, partial_data_dir, tmp_path / "out", waves=1)
    with pytest.raises(ValueError, match="count it anew"):
        reduction.reduce_log_in_chunks(spark, data_dir, tmp_path / "out", waves=1)


def test_late_file_sorting_first_is_numbered_last_and_ingested_files_are_not_reread(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path / "in")
    line = "2023-04-01 00:00:00 UTC,view,1,2,,,9.5,3,s\n"
    (raw_dir := tmp_path / "in/log_lines").mkdir()
    (raw_dir / "day2.csv.gz").write_bytes(gzip.compress(2 * line.encode()))
    ingestion.append_new_events(spark, input_dir, tmp_path / "out")
    # Deliberately corrupt the ingested file so that rereading it would fail.
    (raw_dir / "day2.csv.gz").write_bytes(b"no longer compressed")
    (raw_dir / "day [1] é.csv").write_text(line)
    for _ in range(2):
        events = ingestion.append_new_events(spark, input_dir, tmp_path / "out")
        assert_rows(
            events.selectExpr("origin_no", "file_name LIKE 'day2%'"),
            [(0, True), (1, True), (2, False)],
        )
    assert_rows(
        read_table(spark, tmp_path / "out", "shop_events").select("event_no"),
        [(1,), (3,), (5,)],
    )


def test_raw_directory_is_streamed_and_counted_in_place(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    (tmp_path / "in/log_lines").mkdir()
    for n_files, (name, price) in enumerate({"day2": 10, "day1": 20}.items(), 1):
        (tmp_path / f"in/log_lines/{name}.csv").write_text(
            f"2023-04-01 00:00:00 UTC,view,1,2,toys,,{price},3,s\n"
        )
        means = backfills.stream_csv_mean_price(spark, input_dir, tmp_path / "means")
        assert_rows(means, [("toys", at(), n_files, 5.0 + 5 * n_files)])
    assert_rows(
        reduction.reduce_log_to_counts(spark, input_dir, tmp_path / "counts"),
        [(at(), 2, 0, 0, 0)],
    )
    assert not list(tmp_path.rglob("*.txt"))


def test_reingestion_overwrites_events_and_quarantine(spark, data_dir, tmp_path):
    ingestion.ingest_event_csv(spark, data_dir, tmp_path)
    outcomes = ingestion.ingest_event_csv(spark, data_dir, tmp_path)
    assert_matches_sql(outcomes.toArrow(), data_dir, ingestion_sql.INGEST_EVENT_CSV)
    rejected = read_table(spark, data_dir, "log_lines").join(
        outcomes.where("status = 'rejected'"), "line_no", "semi"
    )
    assert_rows(ingestion.read_rejected_lines(Store(spark, tmp_path)), rejected)


def test_rerun_skips_completed_stages_and_retries_failed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    with crash_at_call(all_jobs, "store_price_forecast", 1), pytest.raises(
        SimulatedCrash
    ):
        all_jobs.run_all_jobs(spark, data_dir, tmp_path)
    for completed_stage in (
        "ingest_lines",
        "store_sample",
        "store_counts",
        "fit_classifier",
        "store_purchase_forecast",
    ):
        monkeypatch.delattr(all_jobs, completed_stage)
    assert_matches_sql(
        all_jobs.run_all_jobs(spark, data_dir, tmp_path).toArrow(),
        data_dir,
        all_jobs_sql.RUN_ALL_JOBS,
    )
    forecast = spark.read.csv(
        Store(spark, tmp_path / "demand").paths("forecast"), header=True
    )
    assert forecast.columns == ["timestamp", "predicted_purchases"]


def test_completed_stages_rerun_when_input_grows(spark, tmp_path, monkeypatch):
    def run_and_get_row_counts() -> list[int]:
        n_rows = dict(
            all_jobs.run_all_jobs(spark, data_dir, tmp_path / "out").collect()
        )
        return [n_rows[name] for name in ("events", "counts", "responses")]

    data_dir = write_tables(tmp_path / "in")
    (raw_dir := tmp_path / "in/log_lines").mkdir()
    for day in (1, 2):
        (raw_dir / f"{day}.csv").write_text(
            f"2023-04-0{day} 00:00:00 UTC,view,1,2,,,9.5,3,s\n"
        )
        assert run_and_get_row_counts() == [day, day, 0]
    write_tables(
        tmp_path / "new",
        predict_requests=[{"request_id": 1, "received_at": at(), "body": "{}"}],
    )
    (tmp_path / "in/predict_requests.parquet").write_bytes(
        (tmp_path / "new/predict_requests.parquet").read_bytes()
    )
    for unaffected_stage in ("ingest_lines", "fit_classifier"):
        monkeypatch.delattr(all_jobs, unaffected_stage)
    assert run_and_get_row_counts() == [2, 2, 1]


def test_running_stream_processes_new_files(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    events = parse_events(stream_lines(spark, f"{tmp_path}/raw"))
    query = start_event_count_stream(
        events, Store(spark, tmp_path / "out"), every="100 milliseconds"
    )
    try:
        for n_files in (1, 2):
            (tmp_path / "draft").write_text(
                "2023-04-01 00:00:00 UTC,view,1,2,,,9.5,3,s\n"
            )
            (tmp_path / "draft").rename(tmp_path / f"raw/{n_files}.csv")
            # The first call may return based on a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(
                Store(spark, tmp_path / "out").read("counts"),
                [(at(), n_files, 0, 0, 0)],
            )
    finally:
        query.stop()


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.note(batch_no=3)
    with pytest.raises(FileNotFoundError):
        write_stream(spark.readStream.format("rate").load(), "append", store, print)


def test_requests_redelivered_weeks_later_are_deduplicated(spark, data_dir, tmp_path):
    requests = read_table(spark, data_dir, "predict_requests")
    classifier = read_classifier(spark, data_dir)
    batches = [requests.where(F.col("request_id") % 2 == 0), requests]
    store = _stream_batches(
        batches,
        tmp_path,
        lambda stream, store: start_response_stream(stream, classifier, store),
    )
    assert_matches_sql(
        store.read("responses").toArrow(),
        data_dir,
        serving_sql.ANSWER_PREDICTION_REQUESTS,
    )


def test_forecast_stream_handles_out_of_order_and_duplicate_chunks(
    spark, data_dir, tmp_path
):
    chunks = read_table(spark, data_dir, "chunk_counts")
    weights = read_network(spark, data_dir)
    batches = [chunks.where("chunk_no >= 2"), chunks.where("chunk_no <= 3")]
    store = _stream_batches(
        batches,
        tmp_path,
        lambda stream, store: start_purchase_forecast_stream(stream, weights, store),
    )
    expectations.stream_next_purchases(store.read("predictions").toArrow(), data_dir)


def test_intervals_are_published_once_and_late_events_are_quarantined(spark, tmp_path):
    def make_view_events(*minutes):
        rows = [(at(minutes=minute), "view") for minute in minutes]
        return create_small_dataframe(
            spark, rows, "event_time timestamp, event_type string"
        )

    # With a 10-minute watermark delay, the first batch closes all intervals before minute 20, and the third before 50.
    # An event timestamped a year ahead does not advance the watermark, even if it is the only event in its batch.
    batches = [
        make_view_events(1, 2, 7, 30, 525_600),
        make_view_events(525_601),
        make_view_events(3, 19.99, 20, 31, 64),
        make_view_events(49, 50),
    ]
    store = _stream_batches(
        batches,
        tmp_path,
        lambda stream, store: publish_closed_intervals(stream, store, 600),
    )
    published = store.read("closed_intervals").select("interval_start", "n_view")
    assert_rows(
        published,
        [
            (at(minutes=minute), count)
            for minute, count in {0: 2, 5: 1, 20: 1, 30: 2}.items()
        ],
    )
    assert_rows(store.read("late_events"), make_view_events(3, 19.99, 49))
    open_intervals = store.read("open_intervals").select("interval_start", "n_view")
    assert_rows(
        open_intervals,
        [
            (at(minutes=minute), count)
            for minute, count in {50: 1, 60: 1, 525_600: 2}.items()
        ],
    )
