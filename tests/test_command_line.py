import pytest

from cartlens.__main__ import main
from cartlens.plans.ingestion import read_ingested_events, read_rejected_lines
from cartlens.plans.reduction_sql import REDUCE_LOG_TO_COUNTS
from cartlens.schema import LOG_HEADER
from cartlens.sources.store import Store
from tests.support import assert_matches_sql, assert_rows, get_data_dir


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("cartlens.__main__.build_session", lambda: spark)


def test_query_accepts_options_and_writes_result(spark, tmp_path, capsys):
    main(
        [
            "first_events",
            get_data_dir("0.001"),
            "--set",
            "count=2",
            "--output",
            str(tmp_path),
        ]
    )
    assert "user_session" in capsys.readouterr().out
    assert Store(spark, tmp_path).read("first_events").count() == 2


def test_job_reads_raw_csv_files(spark, tmp_path):
    (tmp_path / "log_lines").mkdir()
    (tmp_path / "log_lines/day.csv").write_text(
        f"{LOG_HEADER}\n2023-04-01 00:00:00 UTC,view,1,2,,,9.5,3,s\ncut\n"
    )
    main(["ingest_event_csv", str(tmp_path), "--output", f"{tmp_path}/out"])
    store = Store(spark, tmp_path / "out")
    assert_rows(read_ingested_events(store).select("line_no", "price"), [(1, 9.5)])
    assert_rows(read_rejected_lines(store), [(2, "day.csv", "cut")])


def test_job_reads_upstream_job_output(spark, tmp_path):
    dirs = [
        get_data_dir("0.001"),
        *(f"{tmp_path}/{name}" for name in ("ingested", "cleaned", "counted")),
    ]
    for job, source, target in zip(
        ("ingest_event_csv", "clean_event_log", "event_counts_5min"), dirs, dirs[1:]
    ):
        main([job, source, "--output", target])
    assert_matches_sql(
        Store(spark, dirs[-1]).read("event_counts_5min").toArrow(),
        dirs[0],
        REDUCE_LOG_TO_COUNTS,
    )


def test_forecast_uses_previously_fitted_models(spark, tmp_path):
    main(
        ["sarima_fit_by_category", get_data_dir("0.001"), "--output", f"{tmp_path}/fit"]
    )
    main(
        [
            "stored_sarima_forecast",
            get_data_dir("0.001"),
            "--models",
            f"{tmp_path}/fit",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    n_fitted = (
        Store(spark, tmp_path / "fit").read("fits").where("status = 'fitted'").count()
    )
    assert (
        Store(spark, tmp_path / "out").read("stored_sarima_forecast").count()
        == 24 * n_fitted
        > 0
    )


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job"], ["first_events", "--set", "size=2"], ["serve_classifier"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main([arguments[0], get_data_dir("0.001"), *arguments[1:]])
