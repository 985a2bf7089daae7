"""Small input tables of edge-case rows. All data, including the malformed log lines and request bodies, is synthetic."""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from cartlens.schema import LOG_HEADER
from tests.support import at, get_data_dir, write_tables

BRANDS = [
    None,
    "",
    " a",
    "a",
    "A",
    "a ",
    "a.b",
    'q "x", y',
    "back\\slash",
    "two\nlines",
    "desconocido",
    "ｚ",
    "🌿",
    "é",
]
CATEGORIES = [None, "home", "home", "home.bath", "Home", "toys", "toys "]
EVENT_TYPES = ["view"] * 6 + ["purchase"] * 3 + ["cart", "Purchase", "view ", "", None]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]


def _make_events(rng: random.Random) -> list[dict]:
    def randomly_nullify(value):
        return value if rng.random() > 0.05 else None

    events = [
        {
            "event_time": randomly_nullify(
                at(minutes=19 * i, microseconds=rng.choice([0, 0, 250_000]))
            ),
            "event_type": rng.choice(EVENT_TYPES),
            "product_id": randomly_nullify(rng.randrange(40)),
            "category_id": randomly_nullify(2**62 + rng.randrange(9) * 2**55 + 1),
            "category_code": rng.choice(CATEGORIES),
            "brand": rng.choice(BRANDS),
            "price": (
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.1
                else round(rng.lognormvariate(3, 1), 1)
            ),
            "user_id": randomly_nullify(rng.randrange(-5, 50)),
            "user_session": randomly_nullify(rng.choice(["", "s1", "s2", "x" * 3000])),
        }
        for i in range(400)
    ]
    constant_series = [
        events[0]
        | {"category_code": "flat", "price": 0.1, "event_time": at(hours=hour)}
        for hour in range(60, 125)
    ]
    duplicates = [events[-1] | {"event_type": "purchase", "price": 20.0}] * 200
    pre_epoch = [events[1] | {"event_time": at(days=-20_000, seconds=-1)}]
    rows = [*events, *constant_series, {}, {}, *duplicates, *pre_epoch]
    return [row | {"event_no": 7 * i - 50} for i, row in enumerate(rows)]


def _make_log_lines(rng: random.Random) -> list[dict]:
    timestamps = ["", "n/a", "2023-02-30 10:00:00 UTC", "2023-04-01 24:00:00 UTC"]
    timestamps += ["2023-04-01 10:00:00", " 2023-04-01 10:00:00 UTC"]
    ids = [
        "",
        '""',
        "+7",
        "-7",
        "007",
        " 7",
        "7.0",
        "x",
        "9223372036854775807",
        "9223372036854775808",
        "٣",
    ]
    prices = [
        "",
        "NaN",
        "Infinity",
        '"12,50"',
        "1e2",
        "-1.5E-1",
        ".5",
        "5.",
        "1e999",
        "1d",
        "0x10",
        "3 ",
        '"4.25"',
    ]
    texts = [
        "",
        '""',
        "a",
        " a ",
        '"a, ""b"""',
        '""""',
        "back\\",
        '"back\\"',
        "#c",
        "NaN",
        "🌿",
    ]
    lines = [
        ",".join(
            [
                (
                    rng.choice(timestamps)
                    if rng.random() < 0.1
                    else f"{at(days=i // 12, minutes=5 * (i % 12)):%Y-%m-%d %H:%M:%S}"
                    + rng.choice([" UTC", " UTC", "+00:00", "+05:30", "-08:00"])
                ),
                rng.choice(
                    ["view", "view", "purchase", '"purchase"', "cart", "", " view"]
                ),
                rng.choice(ids),
                str(2**60 + i),
                rng.choice(texts),
                rng.choice(texts),
                (
                    rng.choice(prices)
                    if rng.random() < 0.3
                    else f"{rng.uniform(1, 99):.2f}"
                ),
                rng.choice(["", "NaN"] if i < 100 else ["1", "2.5"]),
                rng.choice(texts),
            ]
        )
        for i in range(300)
    ]
    invalid_lines = [
        "",
        " ",
        "," * 8,
        "," * 9,
        "," * 30_000,
        LOG_HEADER,
        LOG_HEADER.upper(),
        lines[0] * 2,
    ]
    lines = [LOG_HEADER, *lines, *invalid_lines, lines[0]]
    lines.append("," * 8 + '"' + 'long ""text"", ' * 20_000 + '"')
    return [
        {"line_no": 3 * i, "file_name": f"log {i // 100}/é.csv", "line": line}
        for i, line in enumerate(lines)
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    def make_offer() -> dict:
        price = rng.choice([5, 19.5, -1, 1e200])
        return {
            "price": price,
            "brand": rng.choice(BRANDS),
            "category": rng.choice(CATEGORIES),
        }

    bodies = [None, "", " ", "null", "7", '"text"', "[]", "{}", "[{}]", "[1]", "[null]"]
    bodies += [
        '[{"price": 1}, 2]',
        '[[{"price": 1}]]',
        '{"price": 1',
        '{"price": 1} x',
        '{"price": 1}]',
    ]
    bodies += [
        '{"price": 1}, {"price": 2}',
        '[{"price": 1}], []',
        "{'price': 1}",
        '{"price": "1"}',
    ]
    bodies += [
        '{"price": true}',
        '{"price": [1]}',
        '{"price": null}',
        '{"Price": 1}',
        '{"price": 1e999}',
    ]
    bodies += [
        '\n {"price": 1E+2, "brand": "\\u00c9", "category": "HOME", "meta": {"brand": "a"}}\n'
    ]
    bodies += [
        '{"price": 1, "brand": 4040, "category": true}',
        '{"price": 1, "brand": ["a"], "category": {"x": 1}}',
    ]
    bodies += [json.dumps(make_offer()) for _ in range(10)]
    bodies += [json.dumps([make_offer() for _ in range(size)]) for size in (1, 2, 150)]
    requests = [
        {"request_id": i, "received_at": at(hours=i), "body": body}
        for i, body in enumerate(bodies)
    ]
    return requests + requests[-3:] * 5


def _make_chunk_counts(rng: random.Random) -> list[dict]:
    intervals_by_shop = {
        1: range(1),
        2: range(11),
        3: range(12),
        4: range(13),
        5: range(0, 390, 3),
        6: range(260),
        -7: range(130),
    }
    intervals_by_shop[8] = range(0, 20 * 288, 288)
    rows = [
        {
            "shop_id": shop_id,
            "chunk_no": interval // 50,
            "interval_start": at(minutes=5 * interval),
            "n_view": rng.choice([None, 3, 8]),
            "n_purchase": (
                None
                if shop_id == -7
                else round(
                    12 + 9 * math.sin(interval * math.pi / 6) + rng.uniform(-2, 2)
                )
            ),
        }
        for shop_id, intervals in intervals_by_shop.items()
        for interval in intervals
    ]
    return rows + [row | {"chunk_no": 9, "n_cart": 1} for row in rng.sample(rows, 40)]


def _make_forecasts(rng: random.Random) -> list[dict]:
    def sample_value(baseline: float):
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.5
            else baseline + rng.random()
        )

    rows = [
        {"shop_id": shop_id, "interval_start": at(minutes=5 * interval)}
        | {
            "forecast": sample_value(12),
            "lower_bound": sample_value(6),
            "upper_bound": sample_value(18),
        }
        for shop_id, intervals in {
            5: range(350, 400),
            6: range(200, 270),
            99: range(3),
        }.items()
        for interval in intervals
    ]
    rows += [
        {"shop_id": -7, "interval_start": at(minutes=5 * interval), "forecast": 0.0}
        for interval in range(4)
    ]
    single_interval_rows = [
        {"shop_id": 1, "interval_start": at(), "forecast": 2.0},
        {"shop_id": 2, "interval_start": at()},
    ]
    return [*rows, *rows[:9], *single_interval_rows]


def _make_scores(rng: random.Random) -> list[dict]:
    labels = [0, 0, 1, 1, None, 2]
    rows = [
        (
            1,
            rng.choice(labels),
            rng.choice(EDGE_CASE_NUMBERS + [round(rng.gauss(), 1)] * 30),
        )
        for _ in range(300)
    ]
    rows += [
        (2, 1, 0.5),
        (3, 0, -1.0),
        (3, 0, 2.0),
        (4, 0, 1.0),
        (4, 1, 1.0),
        (5, None, 1.0),
        (6, 0, -1.0),
    ]
    rows += [(7, label, float(score)) for score in range(30) for label in (0, 1)]
    return [
        dict(zip(("run_id", "label", "score"), row), score_id=i)
        for i, row in enumerate(rows)
    ]


def _make_classifier_tables(rng: random.Random) -> dict[str, list[dict]]:
    lines = [
        "brand_a",
        "price",
        " brand_a\r",
        "",
        "brand_A",
        "brand_é\t",
        "brand_",
        "brand_4040",
        "other",
    ]
    lines += [
        "brand_desconocido",
        "category_code_home",
        "category_code_toys ",
        "brand_back\\slash",
        "brand_two\nlines",
    ]
    support_vectors = [
        {
            "coef": rng.uniform(-1, 1),
            "price": rng.gauss(),
            "feature_nos": rng.sample(range(16), size),
            "amounts": [rng.random()] * size,
        }
        for size in [0, 1, 2, 3, 4] * 4
    ]
    model = {"price_mean": 20.0, "price_scale": 15.0, "gamma": 0.4, "intercept": 0.1}
    return {
        "feature_names": [
            {"feature_no": i, "line": line} for i, line in enumerate(lines)
        ],
        "svm_models": [
            model | {"model_no": 9, "vectors": support_vectors},
            model | {"model_no": 2, "vectors": []},
        ],
    }


def make_model_tables() -> dict[str, list[dict]]:
    sarima_params = {
        "ar1": 0.6,
        "ar2": 0.3,
        "ma1": -0.5,
        "sar1": 0.7,
        "sma1": -0.9,
        "sigma2": 4.0,
    }
    return _make_classifier_tables(random.Random(3)) | {
        "lstm_weights": pq.read_table(
            f"{get_data_dir('0.001')}/lstm_weights.parquet"
        ).to_pylist(),
        "sarima_models": [
            sarima_params | {"category_code": code}
            for code in ("desconocido", "home", "flat", "retired")
        ],
    }


def write_odd_tables(folder: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        folder,
        shop_events=_make_events(rng),
        log_lines=_make_log_lines(rng),
        predict_requests=_make_requests(rng),
        chunk_counts=_make_chunk_counts(rng),
        past_forecasts=_make_forecasts(rng),
        holdout_scores=_make_scores(rng),
        **make_model_tables(),
    )
