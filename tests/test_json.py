"""Strict typing and flattening of JSON. The malformed bodies are synthetic test data."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from harvestlake.operators.flatten import flatten_json
from harvestlake.operators.records import validate_bodies, validate_responses
from harvestlake.plans.payloads import lenient_records
from harvestlake.quality.payloads import (
    payload_violations,
    quarantine_responses,
    detect_schema_drift,
)
from harvestlake.schemas import EXPORT_RESPONSES, declare_schema
from harvestlake.sources import energy_service, queries
from tests.support import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    read_table,
    response,
)

VALID_BODIES = {
    "[]": [],
    " \n[ { } ]\t": [(None, None)],
    '[{"unitId": 7, "weekEndingDate": "2024-02-29T23:59:59"}]': [
        (7, datetime(2024, 2, 29, 23, 59, 59))
    ],
    '[{"weekEndingDate": "2024-03-10T02:30:00"}]': [
        (None, datetime(2024, 3, 10, 2, 30))
    ],
    '[{"unitId": "-007"}, {"unitId": -0}, {"unitId": null}]': [
        (-7, None),
        (0, None),
        (None, None),
    ],
    '[{"unitId": 9223372036854775807}]': [(2**63 - 1, None)],
    '[{"unitId": "-9223372036854775808"}]': [(-(2**63), None)],
    '[{"unitId": "bad", "unitId": 2}]': [(2, None)],
    '[{"unitId": {"a": [1]}, "unitId": 2}, {"unitId": 3}]': [(2, None), (3, None)],
    '[{"unitId": 1, "unitId": null}]': [(None, None)],
    '[{"unit\\u0049d": "\\u0035"}]': [(5, None)],
}
INVALID_INTEGERS = [
    '"1,204"',
    "12.5",
    "12.0",
    "1e2",
    '"+1"',
    '" 1"',
    '"1\\n"',
    '""',
    '"١"',
]
INVALID_INTEGERS += ["true", "[]", "{}", "9223372036854775808", '"9223372036854775808"']
INVALID_TIMESTAMPS = [
    "2023-02-29T00:00:00",
    "2023-01-05",
    "2023-01-05 00:00:00",
    "2023-01-05T00:00:00.5",
]
INVALID_TIMESTAMPS += [
    "2023-01-05T00:00:00Z",
    "2023-01-05T24:00:00",
    "2023-01-05T23:59:60",
]
INVALID_TIMESTAMPS += ["2023-1-5T0:0:0", "0000-01-01T00:00:00"]
NON_ARRAY_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[{}",
    "[{},]",
    "[] x",
    "[]]",
    "[],[]",
    "[{'unitId': 1}]",
]
NON_ARRAY_BODIES += [
    '[{"unitId": NaN}]',
    '[{"unitId": 01}]',
    '"[]"',
    "[{} {}]",
    '[{"unitId": 1,}]',
]
NON_ARRAY_BODIES += [
    '[{"unitId": 1 "countryCode": 2}]',
    '[],"harvestlake: end of document"',
    '[],"0"]',
]
INVALID_BODIES = {
    **dict.fromkeys(NON_ARRAY_BODIES, "not_an_array"),
    **dict.fromkeys(
        ["[null]", "[{}, null]", "[{}, 1]", '["{}"]', "[[]]"], "not_an_object"
    ),
    **dict.fromkeys(
        ['[{"UnitId": 1}]', '[{"marketYear": null}]', '[{"": 1}]'], "undeclared"
    ),
    **{f'[{{"unitId": {text}}}]': "bad_value" for text in INVALID_INTEGERS},
    **{
        f'[{{"unitId": 1}}, {{"unitId": {text}}}]': "bad_value"
        for text in INVALID_INTEGERS
    },
    **{
        f'[{{"dataReleaseDate": "{text}"}}]': "bad_value" for text in INVALID_TIMESTAMPS
    },
    '[{"weekEndingDate": 20230105}]': "bad_value",
    '[{"unitId": 2, "unitId": "bad"}]': "bad_value",
}


def create_responses_df(spark, bodies):
    return create_df(
        spark, "export_responses", [response(i, body) for i, body in enumerate(bodies)]
    )


def test_valid_bodies_parse_to_typed_records(spark):
    validated = (
        validate_responses(create_responses_df(spark, VALID_BODIES))
        .orderBy("responseId")
        .collect()
    )
    assert [row.fault for row in validated] == [None] * len(VALID_BODIES)
    typed_records = [
        [(r.unitId, r.weekEndingDate) for r in row.records] for row in validated
    ]
    assert dict(zip(VALID_BODIES, typed_records)) == VALID_BODIES


def test_single_violation_rejects_entire_body(spark):
    validated = validate_responses(create_responses_df(spark, INVALID_BODIES)).orderBy(
        "responseId"
    )
    assert (
        dict(zip(INVALID_BODIES, (row.fault for row in validated.collect())))
        == INVALID_BODIES
    )


def test_error_status_fails_validation_regardless_of_body(spark):
    rows = [response(1, "[]", status=500), response(2, "[]", status=None)]
    validated = validate_responses(create_df(spark, "export_responses", rows))
    assert_rows_equal(validated.select("fault"), [("bad_status",)] * 2)


def test_reports_violations_for_all_invalid_bodies_only(spark):
    violations = payload_violations(
        create_responses_df(spark, [*INVALID_BODIES, *VALID_BODIES])
    )
    assert_rows_equal(
        violations.select("responseId", "reason"), enumerate(INVALID_BODIES.values())
    )


def test_quarantine_stores_each_rejected_body_once(spark, lake):
    quarantine_responses(lake, create_responses_df(spark, ["[]", "[1, 2]"]))
    quarantined = lake.snapshot("quarantine_responses", EXPORT_RESPONSES).read()
    assert_rows_equal(quarantined.select("responseId", "body"), [(1, "[1, 2]")])


def test_other_declared_types_are_strictly_validated(spark):
    schema = declare_schema(name="str", price="float", final="bool", small="int32")
    valid_body = '[{"name": "12", "price": "2.5", "final": true, "small": 3}]'
    invalid_bodies = [
        '[{"name": 12}]',
        '[{"price": "x"}]',
        '[{"final": 1}]',
        '[{"small": 4294967296}]',
    ]
    validated = validate_bodies(
        create_responses_df(spark, [valid_body, *invalid_bodies]), schema
    )
    records = validated.filter("fault IS NULL").select(F.inline("records"))
    assert_rows_equal(records, [("12", 2.5, True, 3)])


def test_body_is_parsed_once_with_downstream_filter(spark, data_root):
    responses = spark.read.parquet(
        str(data_root / "sf0.001" / "export_responses.parquet")
    )
    records = (
        validate_responses(responses)
        .filter("fault IS NULL")
        .select(F.inline("records"))
    )
    assert get_executed_plan(records).count("parseJson") == 1


def test_lenient_load_preserves_undeclared_fields(spark):
    body = '[{"unitId": "x", "weeklyExports": 4, "z": {"a": 1}, "B": "b"}, 5]'
    row = lenient_records(create_responses_df(spark, [body])).first()
    assert (row.unitId, row.weeklyExports, row.extraMembers) == (None, 4, "B,z")
    assert row.extraValues == {"z": '{"a":1}', "B": '"b"'}


def reference_flatten(value, path):
    if isinstance(value, dict):
        return [
            leaf
            for name, child in value.items()
            for leaf in reference_flatten(child, [*path, name])
        ]
    dotted_path = ".".join(path)
    if isinstance(value, list):
        return [
            (
                dotted_path,
                "array",
                None,
                None,
                len(value),
                json.dumps(value, sort_keys=True),
            )
        ]
    if isinstance(value, bool):
        return [(dotted_path, "boolean", str(value).lower(), None, None, None)]
    if isinstance(value, str):
        return [(dotted_path, "string", value, None, None, None)]
    return [
        (dotted_path, "null" if value is None else "number", None, value, None, None)
    ]


def assert_flattened(result, bodies):
    expected = []
    for response_id, body in bodies:
        try:
            document = json.loads(body or "", parse_int=float)
        except ValueError:
            continue
        if isinstance(document, dict):
            expected += [
                (response_id, *leaf) for leaf in reference_flatten(document, [])
            ]

    def normalize_json(text):
        return text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)

    actual = [(*row[:-1], normalize_json(row.arrayJson)) for row in result.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_flatten_handles_deep_nesting_and_edge_cases(spark):
    nested_body = '{"k": 1.5, "e": {}, "n": ' * 20 + "[1, {}]" + "}" * 20
    edge_case_body = '{"a.b": "1", "a": {"b": null, "": {"": false}}, "r": 1, "r": {"x": "é\\n"}, "": 1e3}'
    bodies = list(
        enumerate([nested_body, edge_case_body, "{}", "[{}]", '{"a": 1} x', None])
    )
    df = spark.createDataFrame(bodies, "responseId long, body string")
    assert_flattened(flatten_json(df, ["responseId"]), bodies)


def test_flatten_matches_reference_on_sample_responses(spark, data_root):
    input_dir = data_root / "sf0.01"
    bodies = [
        (row["responseId"], row["body"])
        for row in read_table(input_dir, "energy_responses")
    ]
    assert_flattened(queries.flatten_payloads(spark, input_dir), bodies)


DEEPLY_NESTED_JSON = '{"a":' * 20_000 + "[[1], 2]" + "}" * 20_000
LONG_NAME = "n" * 60_000
LONG_NUMBER = "1." + "0" * 1100
LONG_TEXT = "é" * 21_000_000


def test_flatten_has_no_depth_or_length_limit(spark):
    bodies = [
        DEEPLY_NESTED_JSON,
        f'{{"{LONG_NAME}": true}}',
        f'{{"": {{"x": {LONG_NUMBER}}}}}',
    ]
    bodies += [
        f'{{"t": "{LONG_TEXT}"}}',
        DEEPLY_NESTED_JSON[:-1],
        f"[{DEEPLY_NESTED_JSON}]",
        f'{{"{LONG_NAME}": NaN}}',
    ]
    df = spark.createDataFrame(enumerate(bodies), "responseId long, body string")
    expected = [
        (0, ".".join("a" * 20_000), "array", None, None, 2, "[[1], 2]"),
        (1, LONG_NAME, "boolean", "true", None, None, None),
        (2, ".x", "number", None, 1.0, None, None),
        (3, "t", "string", LONG_TEXT, None, None, None),
    ]
    matches = sorted(flatten_json(df, ["responseId"]).collect()) == expected
    assert matches


def test_reads_bodies_exceeding_parser_limits(spark):
    members = [
        f'"x": {DEEPLY_NESTED_JSON}',
        f'"{LONG_NAME}": 1',
        f'"x": {LONG_NUMBER}',
        f'"x": "{LONG_TEXT}"',
    ]
    responses = create_responses_df(
        spark, [f'[{{"unitId": 3, {member}}}]' for member in members]
    )
    assert_rows_equal(
        payload_violations(responses).select("reason"), [("undeclared",)] * 4
    )
    kinds = detect_schema_drift(responses).filter("memberName = 'x'").select("kind")
    assert_rows_equal(kinds, [("object",), ("number",), ("string",)])
    assert_rows_equal(
        lenient_records(responses).select("unitId", "extraMembers"), [(3, "x")]
    )

    metadata_responses = [
        (1, None, "gas", None, 200, f'{{"response": {{"id": "g", {members[0]}}}}}')
    ]
    routes = energy_service.route_metadata(
        create_df(spark, "energy_responses", metadata_responses)
    )
    assert routes.first().routeId == "g"
