"""Fuzz tests comparing the readers with Python's standard parsers on randomly corrupted text. All data is synthetic."""

import csv
import json
import math
import random
import re
from datetime import datetime

from cartlens.sources.event_log import validate_lines
from cartlens.sources.requests import parse_bodies
from cartlens.sources.store import Store
from cartlens.workspace import create_small_dataframe
from tests.support import assert_rows


def _make_corrupted_copies(
    originals: list[str], alphabet: str, count: int
) -> list[str]:
    """Return random copies of ``originals``, each with up to three characters inserted, replaced or removed."""
    rng, texts = random.Random(11), []
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def _reference_parse_items(body: str) -> list[tuple]:
    try:
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        payload = None
    items = payload if isinstance(payload, list) else [payload]
    if not items or not all(isinstance(item, dict) for item in items):
        return [(0, "bad_body", None)]
    prices = [item.get("price") for item in items]
    prices = [
        float(price) if type(price) in (int, float) and math.isfinite(price) else None
        for price in prices
    ]
    return [
        (i, "bad_price" if price is None else "ok", price)
        for i, price in enumerate(prices)
    ]


def test_parsed_bodies_match_stdlib_json(spark):
    originals = [
        '{"price": 10.5, "brand": "a\\u00e9", "category": null}',
        '[{"price": -1e2, "x": [true, {"y": "z"}]}, {"brand": 40, "price": 0}]',
        '[{"price": {"a": 1}}, {}]',
    ]
    bodies = _make_corrupted_copies(originals, "{}[]\",:\\ \n\t\x0b\x00'/-+.0e", 20_000)
    actual_df = parse_bodies(
        create_small_dataframe(spark, zip(bodies, bodies), "text string, body string")
    ).drop("brand", "category")
    assert_rows(
        actual_df,
        [(body, *item) for body in bodies for item in _reference_parse_items(body)],
    )


def _reference_parse_timestamp(text: str) -> datetime | None:
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)", text
    ):
        try:
            return datetime.fromisoformat(text.replace(" UTC", "Z"))
        except ValueError:
            return None
    return None


def _reference_parse_event(line: str) -> tuple:
    fields = next(csv.reader([line]))
    if len(fields) != 9:
        return "rejected", None, None, None, None
    product_id = int(fields[2]) if re.fullmatch(r"[+-]?\d+", fields[2]) else None
    price = (
        float(fields[6])
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", fields[6])
        else math.inf
    )
    return (
        "event",
        _reference_parse_timestamp(fields[0]),
        product_id,
        fields[5] or None,
        price if math.isfinite(price) else None,
    )


def test_parsed_lines_match_stdlib_csv_after_round_trip(spark, tmp_path):
    originals = [
        '2023-04-30 23:59:59 UTC,view,12,34,a.b,"x, ""y""",1.5e1,7,s',
        '"2024-02-29 00:10:00-05:30",,1,,,\\,".5",,',
    ]
    field_pattern = '("([^"]|"")*"|[^,"]*)'
    corrupted_lines = _make_corrupted_copies(originals, '",\\ \t#-+:.0169eé', 20_000)
    well_quoted_lines = [
        line
        for line in corrupted_lines
        if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line)
    ]
    validated_df = validate_lines(
        create_small_dataframe(spark, zip(well_quoted_lines), "line string")
    )
    actual_df = validated_df.select(
        "line", "status", "event_time", "product_id", "brand", "price"
    )
    assert_rows(
        Store(spark, tmp_path).replace("rows", actual_df, "csv"),
        [(line, *_reference_parse_event(line)) for line in well_quoted_lines],
    )
