"""Parsing of raw text into typed rows. The malformed lines and request bodies are synthetic test data."""

from datetime import datetime
from pathlib import Path

import pytest

from cartlens.functions.times import (
    floor_time,
    hour_of_day,
    parse_instant,
    parse_timestamp_ntz,
)
from cartlens.schema import LOG_HEADER
from cartlens.sources.event_log import validate_lines
from cartlens.sources.feature_list import (
    export_feature_names,
    import_feature_names,
    verify_export,
)
from cartlens.sources.headed_csv import read_by_header
from cartlens.sources.requests import parse_bodies
from cartlens.sources.store import Store
from cartlens.sources.text_files import read_numbered_lines
from cartlens.workspace import create_small_dataframe
from tests.support import assert_rows, at, session_settings


def test_timezone_offset_shifts_instant_but_not_timestamp_ntz(spark):
    texts = [f"2023-04-01 00:04:59{zone}" for zone in (" UTC", "+00:00", "+05:30")] + [
        "2023-04-31 00:00:00 UTC"
    ]
    instant = parse_instant("text")
    parsed = create_small_dataframe(spark, zip(texts), "text string").select(
        instant, parse_timestamp_ntz("text"), hour_of_day(instant), floor_time(instant)
    )
    local_time = datetime(2023, 4, 1, 0, 4, 59)
    expected_utc = (at(seconds=299), local_time, 0, at())
    expected_ist = (at(hours=-5.5, seconds=299), local_time, 18, at(hours=-5.5))
    assert_rows(parsed, [expected_utc, expected_utc, expected_ist, (None,) * 4])


def test_strict_parsing_fails_only_on_malformed_timestamp(spark):
    def parse(*texts):
        return create_small_dataframe(spark, zip(texts), "text string").select(
            parse_instant("text", strict=True)
        )

    assert_rows(parse("2023-04-01 00:00:00 UTC", None), [(at(),), (None,)])
    with pytest.raises(Exception, match="unreadable time: soon"):
        parse("soon").collect()


def test_invalid_fields_become_null_and_malformed_lines_are_rejected(spark):
    lines = [
        LOG_HEADER,
        'x, view,1.5,9007199254740993,,"a, ""b""","12,50",+7,5" disk',
        "a,b",
        "",
    ]
    validated = validate_lines(
        create_small_dataframe(spark, zip(lines), "line string")
    ).drop("line")
    event = (
        "event",
        None,
        " view",
        None,
        9007199254740993,
        None,
        'a, "b"',
        None,
        7,
        '5" disk',
    )
    assert_rows(
        validated,
        [
            event,
            *[(status, *[None] * 9) for status in ("header", "rejected", "rejected")],
        ],
    )


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    files = {
        f"day-{day}.csv": [f"{day},{row}" * (row % 7) for row in range(200)]
        for day in range(3)
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    expected = [(name, line) for name, lines in files.items() for line in lines]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered = read_numbered_lines(spark, str(tmp_path))
    # With the session settings restored, Spark would split the files differently.
    assert_rows(numbered, [(line_no, *row) for line_no, row in enumerate(expected)])


def test_line_numbering_does_not_checkpoint_line_contents(spark, tmp_path):
    def get_checkpoint_bytes():
        return sum(
            path.stat().st_size
            for path in Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*")
        )

    spark.range(0, 20_000, 1, 2).selectExpr("sha2(string(id), 256)").write.text(
        f"{tmp_path}/raw"
    )
    bytes_before = get_checkpoint_bytes()
    assert (
        read_numbered_lines(spark, f"{tmp_path}/raw").count() == 20_000
        and get_checkpoint_bytes() - bytes_before < 10_000
    )


def test_read_by_header_resolves_columns_per_file_and_infers_types_across_files(
    spark, tmp_path
):
    (tmp_path / "one.csv").write_text('\ufeffid,"a.b",size,note\n1,"x, y",2,\nid,cut\n')
    (tmp_path / "two.csv").write_text(
        "size,other,id\r\n2.5,z,9007199254740993\r\nsize,other,id\r\nNaN,z,\r\n"
    )
    loaded = read_by_header(spark, str(tmp_path), ["id", "size", "a.b", "absent"]).drop(
        "file_path"
    )
    assert [dtype for _, dtype in loaded.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_rows(
        loaded,
        [(1, 2.0, "x, y", None), (9007199254740993, 2.5, None, None), (None,) * 4],
    )


def test_request_bodies_are_parsed_into_ordered_items(spark):
    bodies = [
        '{"price": 15, "brand": "A"}',
        '[{"price": "1"}, {"category": 7, "price": 2.5}]',
        '{"price": 1} or so',
    ]
    items = parse_bodies(
        create_small_dataframe(
            spark, enumerate(bodies), "request_id bigint, body string"
        )
    )
    assert_rows(
        items,
        [
            (0, 0, "ok", 15.0, "A", None),
            (1, 0, "bad_price", None, None, None),
            (1, 1, "ok", 2.5, None, "7"),
            (2, 0, "bad_body", None, None, None),
        ],
    )


def test_verify_export_detects_wrong_feature_order(spark, tmp_path):
    store = Store(spark, tmp_path)
    schema = "feature_no bigint, name string"
    export_feature_names(
        create_small_dataframe(spark, enumerate("ab"), schema), store, "names"
    )
    with pytest.raises(ValueError, match="does not read back"):
        verify_export(
            create_small_dataframe(spark, enumerate("ba"), schema), store, "names"
        )


def test_feature_names_round_trip(spark, tmp_path):
    store = Store(spark, tmp_path)
    names = ["brand_ac\\dc", "two\nlines\r", "\\n", "\\\n", "\\\\r\\", " é "]
    export_feature_names(
        create_small_dataframe(
            spark, enumerate(names), "feature_no bigint, name string"
        ),
        store,
        "names",
    )
    assert_rows(import_feature_names(spark, store.paths("names")), enumerate(names))
