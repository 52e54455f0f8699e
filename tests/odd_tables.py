"""Generate small edge-case input tables with nulls, duplicates, ties and malformed records.

All data, including the deliberately malformed JSON, is synthetic test data.
"""

import random
from datetime import datetime, timedelta

from harvestlake.schemas import MEASURES, TABLE_SCHEMAS
from tests.support import to_json

COMMODITY_CODES = [101, 102, 103, 104, 105, 106, 0, -7]
COUNTRY_CODES = [10, 20, 30, 40, 101, 0]
YEARS = [2021, 2022, 2023, 2025]
NAMES = [
    "Wheat",
    "wheat",
    " Wheat",
    'Crème, "fine"\nlot',
    "Oats\r\ncut",
    "",
    None,
    "#1\\",
    "Rye",
]
CATEGORIES = ["Grain", "grain", "Grain ", "Oil", "Oil ", "Meat", "", None]
MARKERS = [None, None, None, "x", "", " "]
# The first timestamp falls in the daylight saving time gap of the test time zone.
RELEASE_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 21, 8),
    datetime(2024, 12, 5, 8),
    None,
]
POLL_TIMES = [datetime(2024, 11, 21, 9) + timedelta(weeks=n) for n in range(5)]
MALFORMED_BODIES = [
    None,
    "",
    "[",
    '{"message": "busy"}',
    "[1]",
    "[null]",
    '[{"surprise": null}]',
    "null",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    tables = _lookups(rng)
    tables["exports"] = [_random_export_record(rng) for _ in range(2500)]
    tables["exports"] += rng.choices(tables["exports"], k=200)
    tables["release_state"] = [
        (*_random_slice_key(rng), rng.choice(RELEASE_TIMES)) for _ in range(30)
    ]
    tables["categories"] = [
        (
            rng.choice([*COMMODITY_CODES, None]),
            *map(rng.choice, (NAMES, CATEGORIES, MARKERS)),
        )
        for _ in range(16)
    ]
    tables["category_sheet"] = [
        (rng.choice(NAMES), rng.choice(CATEGORIES), "n/a", rng.choice(MARKERS))
        for _ in range(10)
    ]
    tables["export_responses"] = [
        _random_export_response(rng, n, tables["exports"]) for n in range(160)
    ]
    tables["lookup_payloads"] = [
        (n, *row) for n, row in enumerate(_random_lookup_payloads(rng))
    ]
    tables["energy_responses"] = [_random_energy_response(rng, n) for n in range(60)]
    return tables


def _maybe_null(rng, value, null_probability=0.06):
    return None if rng.random() < null_probability else value


def _random_slice_key(rng):
    return _maybe_null(rng, rng.choice(COMMODITY_CODES)), _maybe_null(
        rng, rng.choice(YEARS)
    )


def _random_export_record(rng):
    year = rng.choice(YEARS)
    week_ending = datetime(2020, 2, 23, 2, 30) + timedelta(
        weeks=52 * (year - 2020) + rng.randrange(12)
    )
    week_ending += rng.choice(
        [timedelta()] * 12 + [timedelta(microseconds=1), timedelta(days=-364)]
    )
    return {
        "commodityCode": _maybe_null(rng, rng.choice([*COMMODITY_CODES, 999])),
        "countryCode": _maybe_null(
            rng, COUNTRY_CODES[int(rng.random() ** 2 * len(COUNTRY_CODES))]
        ),
        **{
            name: _maybe_null(rng, rng.choice([0, 0, 1, 2, 3, 5, -2, 40]))
            for name in MEASURES
        },
        "weekEndingDate": _maybe_null(rng, week_ending),
        "unitId": rng.choice([1, 1, 2, 3, 4, 5, 77, None]),
        "marketYear": year,
    }


def _lookups(rng):
    def random_catalog_row():
        code, year = _random_slice_key(rng)
        start = datetime(year or 2022, 2, rng.choice([1, 27]), rng.choice([0, 12]))
        end = start + timedelta(days=rng.choice([8, 50]))
        return (
            code,
            year,
            _maybe_null(rng, start),
            _maybe_null(rng, end),
            rng.choice(RELEASE_TIMES),
        )

    country_names = ["JAPAN", "Japan", "JAPAN ", "CHILE", None]
    return {
        "commodities": [
            (
                _maybe_null(rng, rng.choice(COMMODITY_CODES)),
                rng.choice(NAMES),
                rng.choice([1, 2, 9, None]),
            )
            for _ in range(12)
        ],
        "countries": [
            (
                _maybe_null(rng, rng.choice(COUNTRY_CODES)),
                rng.choice(country_names),
                rng.choice([1, 2, 3, None]),
            )
            for _ in range(8)
        ],
        "regions": [(1, "Asia"), (1, "Asia "), (2, None), (None, "Nowhere")],
        "units": [
            (1, "Metric Tons"),
            (2, "POUNDS"),
            (2, "Net Pounds "),
            (3, "Cartons"),
            (4, None),
        ],
        "release_catalog": [random_catalog_row() for _ in range(45)],
    }


def _random_response_body(rng, records, malformed_probability):
    if rng.random() < malformed_probability:
        return rng.choice(
            [*MALFORMED_BODIES, '[{"unitId": 1.5}]', '[{"regionName": 7}]']
        )

    def maybe_stringify_int(value):
        return str(value) if isinstance(value, int) and rng.random() < 0.1 else value

    def to_json_object(row):
        return {
            k: maybe_stringify_int(v)
            for k, v in row.items()
            if v is not None or rng.random() < 0.5
        }

    return to_json([to_json_object(row) for row in records])


def _random_export_response(rng, response_id, exports):
    code = rng.choice(COMMODITY_CODES)
    year = rng.choice(YEARS)
    poll_time = rng.choice(POLL_TIMES[1:3])
    existing_records = [
        row
        for row in exports
        if (row["commodityCode"], row["marketYear"]) == (code, year)
    ]
    records = [row for row in existing_records[:12] if rng.random() < 0.8] + [
        _random_export_record(rng),
        {},
    ]
    release_field = {"dataReleaseDate": rng.choice(RELEASE_TIMES)}
    response_records = [
        {k: v for k, v in row.items() if k != "marketYear"} | release_field
        for row in records
    ]
    body = _random_response_body(
        rng, response_records if rng.random() < 0.85 else [], 0.2
    )
    delay = timedelta(seconds=rng.choice([-1, 0, 0.5, 7200.9, 86400, 86400.1, 900000]))
    status = rng.choice([200, 200, 200, 200, 204, 429, 500, None])
    return (
        response_id,
        code,
        year,
        poll_time,
        rng.choice(RELEASE_TIMES[:3]) + delay,
        status,
        body,
    )


def _random_lookup_payloads(rng):
    endpoints = (
        "commodities",
        "countries",
        "regions",
        "unitsOfMeasure",
        "datareleasedates",
    )
    lookup_tables = _lookups(rng)
    for poll_time in POLL_TIMES:
        yield poll_time, "Commodities", "[]"
        for endpoint, (name, rows) in zip(endpoints, lookup_tables.items()):
            records = [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows]
            for _ in range(2):
                yield poll_time, endpoint, _random_response_body(
                    rng, rng.sample(records, len(records) * 3 // 5), 0.12
                )


def _random_energy_response(rng, response_id):
    values = [1, -2.5, "3e2", "07", " 1", "withheld", None, True, [1], {"a": 1}]

    def random_record():
        return {
            name: rng.choice(values)
            for name in ("period", "area", "price", "a.b", "Price")
        }

    payload = {
        "id": rng.choice(values),
        "name": rng.choice(values),
        "routes": rng.choice(
            [[{"id": "b"}, {"id": 1}, "c", {"id": "b"}, None], {"id": "a"}, []]
        ),
        "data": rng.choice(
            [
                {"z": 1, "é": {}, "B": None},
                [random_record(), 5, None, random_record(), {}],
                "none",
            ]
        ),
    }
    body = rng.choice(
        [to_json({"response": payload})] * 6 + ['{"response": []}', "{", None]
    )
    fields = rng.choice(
        [None, None, [], [None], ["price", None, "a.b", "price"], ["stocks"]]
    )
    status = rng.choice([200, 200, 200, 503, None])
    route = rng.choice(["power", "Power", "gas/sales", "oil"])
    return response_id, POLL_TIMES[0], route, fields, status, body
