# All credentials in this file are synthetic test data.
import hashlib
import random
import re

from harvestlake.llm import queries
from harvestlake.llm.secret_scan import find_secrets
from tests.llm.corpus import documents, write_corpus
from tests.support import assert_rows_equal, get_executed_plan

ACCESS = "AKIA" + "X7" * 8
HEX = "0a" * 12
KEY = "Zz9/" * 10
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_CONFIDENCE_KINDS = ("assign", "access", "hex")


def reference_spans(text):
    matches = (
        [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    )
    spans = [
        (kind, *m.span())
        for kind, kind_matches in zip(HIGH_CONFIDENCE_KINDS, matches)
        for m in kind_matches
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts, **options):
    spans_by_doc = dict(
        find_secrets(documents(spark, list(enumerate(texts))), **options).collect()
    )
    return [spans_by_doc[doc_id] for doc_id in range(len(texts))]


def test_high_confidence_spans_match_reference_patterns(spark, rows):
    if rows:
        rng = random.Random(1)
        fragments = [
            *"= :\"'\n🙂é",
            "Token",
            "API_KEY=",
            "toKen=",
            "abcde",
            "AKIA",
            ACCESS,
            HEX,
            "0a",
        ]
        rows += [(1000 + n, "".join(rng.choices(fragments, k=30))) for n in range(400)]
        rows += [(None, f"{HEX} " * 20_000)] * 2 + [(0, "token=token = abcdefgh")]
    detections = find_secrets(documents(spark, rows)).collect()
    actual = [
        (r.doc_id, [tuple(s)[:3] for s in r.spans if s.kind in HIGH_CONFIDENCE_KINDS])
        for r in detections
    ]
    expected = [(doc_id, reference_spans(text or "")) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_low_confidence_spans_require_complementary_match(spark):
    cases = {
        "user=ann host=db.example": [],
        f"pwd=x1 and {KEY}": [],
        "user=ann\n\npwd=x1": [],
        "user=ann\n[other]\npwd=x1": [],
        "user=ann" + " " * 201 + "pwd=x1": ["identifier user=ann", "secret pwd=x1"],
        "user=ann" + " " * 200 + "pwd=x1": ["identifier user=ann", "secret pwd=x1"],
        f"{ACCESS}\n{KEY}": [f"access {ACCESS}", f"secret {KEY}"],
        "token=abcdef at https://api.example/v1": [
            "assign token=abcdef",
            "endpoint https://api.example",
        ],
        "postgres://ann:x1@db.example:5432/main": [
            "identifier ann",
            "secret x1",
            "endpoint db.example:5432",
        ],
    }
    for (text, expected), spans in zip(cases.items(), scan_texts(spark, cases)):
        assert [
            f"{span.kind} {text[span.start : span.end]}" for span in spans
        ] == expected


def test_credential_parts_link_at_any_distance_within_same_scope_only(spark):
    access_key_line = f"aws_access_key_id={ACCESS}\n"
    secret_key_line = f"aws_secret_access_key={KEY}"
    separators = [
        f"aws_session_token={'Qx' * 200}\n",
        "# a remark\n" * 5000,
        "\n",
        "[other]\n",
    ]
    texts = [access_key_line + separator + secret_key_line for separator in separators]
    secrets = [
        [text[span.start : span.end] for span in spans if span.kind == "secret"]
        for text, spans in zip(texts, scan_texts(spark, texts))
    ]
    assert secrets == [[f"key={KEY}"], [f"key={KEY}"], [], []]


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(2)
    max_gap = 12
    texts = []
    expected = []
    for _ in range(150):
        text, scope, parts = "", 0, []
        for _ in range(8):
            is_secret = rng.random() < 0.5
            part = ("pwd=" if is_secret else "uid=") + "x" * rng.randint(1, 30)
            parts.append((is_secret, scope, len(text), len(text) + len(part)))
            ends_scope = rng.random() < 0.2
            text, scope = (
                text + part + "\n\n" * ends_scope + " " * rng.randint(1, 20),
                scope + ends_scope,
            )
        texts.append(text)
        expected.append(
            [
                (start, end)
                for role, scope, start, end in parts
                if any(
                    (other_role, other_scope) == (not role, scope)
                    and other_start <= end + max_gap
                    and other_end >= start - max_gap
                    for other_role, other_scope, other_start, other_end in parts
                )
            ]
        )
    actual = scan_texts(spark, texts, max_gap=max_gap)
    assert [[(span.start, span.end) for span in spans] for spans in actual] == expected


def test_query_hashes_high_confidence_spans_without_python_udfs(spark, tmp_path):
    rows = [(1, f"🙂 token={HEX} uid=7"), (2, None)]
    result_df = queries.secret_spans(spark, write_corpus(tmp_path, rows))
    base_spans = "assign:2:32,hex:8:32"
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )
    assert_rows_equal(
        result_df,
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                base_spans + ",identifier:33:38",
            ),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ],
    )
