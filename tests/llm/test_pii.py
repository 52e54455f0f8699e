# All addresses and numbers in this file are synthetic test data.
import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from harvestlake.llm import queries
from harvestlake.llm.pii import detect_pii, redact_pii, find_pii_spans
from tests.llm.corpus import documents, write_corpus
from tests.support import assert_rows_equal, get_executed_plan


def luhn(match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(re.findall("[0-9]", m)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def filter_to_reference_kinds(spans):
    return [tuple(span)[:3] for span in spans if span.kind in REFERENCE_RULES]


def detect_pii_matches(text):
    return [
        (span.kind, text[span.start : span.end], span.score)
        for span in find_pii_spans(text)
    ]


FRAGMENTS = [*"@@..-_+ (a09é🙂\n", "a@b.c", "1.2", "256", "007", "+1 555", " test "]
FRAGMENTS += ["4111111111111111"]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert filter_to_reference_kinds(find_pii_spans(text)) == reference_spans(text)


def test_detects_spans_for_every_row(spark, rows):
    detections = detect_pii(documents(spark, rows)).collect()
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    actual = [(row.doc_id, filter_to_reference_kinds(row.spans)) for row in detections]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_candidates_are_validated_by_checksum_or_format():
    assert (
        detect_pii_matches(
            "4111 1111 1111 1112 or GB82 WEST 1234 5698 7654 33 or 1.2.3.256"
        )
        == []
    )
    assert detect_pii_matches("to GB82WEST12345698765432.") == [
        ("iban", "GB82WEST12345698765432", 0.7)
    ]
    assert detect_pii_matches("at 2001:db8::1f, 12:30:45") == [
        ("ipv6", "2001:db8::1f", 0.5)
    ]


def test_adjacent_numbers_are_both_detected():
    card = "4111111111111111"
    phone = "+1 (555) 010-2030"
    address = "198.51.100.7"
    for pair in [
        (phone, card),
        (card, address),
        (phone, address),
        (address, card),
        (card, card),
    ]:
        assert sorted(
            text for _, text, _ in detect_pii_matches(" ".join(pair))
        ) == sorted(pair)


@pytest.mark.parametrize("after", ["", " BIC ABCDBEBB", " 1500 EUR", " BANK CODE 12"])
@pytest.mark.parametrize("account", ["BE68 5390 0754 7034", "GB82WEST12345698765432"])
def test_iban_span_ends_where_checksum_is_valid(account, after):
    assert detect_pii_matches(f"IBAN {account}{after}") == [("iban", account, 1.0)]


def test_detects_unevenly_grouped_card_number_followed_by_expiry_date():
    assert detect_pii_matches("3782 822463 10005 12 28") == [
        ("inner_card", "3782 822463 10005", 0.5)
    ]


def test_context_words_adjust_score():
    scores = [
        detect_pii_matches(f"{word} 10.0.0.1")[0][2]
        for word in ("IP", "see", "version")
    ]
    assert scores == [0.9, 0.6, 0.5]
    assert (
        detect_pii_matches("123-45-6789") == detect_pii_matches("SSN 000-45-6789") == []
    )
    assert detect_pii_matches("SSN: 123-45-6789") == [("ssn", "123-45-6789", 0.6)]
    assert detect_pii_matches("call (555) 010-2030") == [
        ("local_phone", "(555) 010-2030", 0.6)
    ]
    assert detect_pii_matches("call +1 (555) 010-2030") == [
        ("phone", "+1 (555) 010-2030", 1.0)
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a.", "a@", "+1", "(", "a:", "AB12"]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans("@ +1 : - " + unit * 200_000)
    assert time.process_time() - start_time < 10


def test_redaction_replaces_only_pii_spans(spark):
    rows = [(1, "🙂 a@b.example, +4111111111111111 x"), (2, "1.2.3.4@b.example!")]
    rows += [(3, None), (4, "a")]
    docs = documents(spark, rows).selectExpr("*", "0L AS n_chars")
    redacted_df = redact_pii(docs)
    expected = [
        (1, "🙂 <EMAIL>, +<CARD> x", 20),
        (2, "<EMAIL>!", 8),
        (3, None, None),
        (4, "a", 1),
    ]
    assert (
        redacted_df.dtypes == docs.dtypes
        and get_executed_plan(redacted_df).count("ArrowEvalPython") == 1
    )
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_query_lists_spans_by_kind_and_hashes_four_main_kinds(spark, tmp_path):
    rows = [(1, "🙂 1.2.3.4 a@b.example ssn 123-45-6789"), (2, None)]
    base_spans = "email:10:21,ip:2:9"
    assert_rows_equal(
        queries.personal_data_spans(spark, write_corpus(tmp_path, rows)),
        [
            (
                1,
                1,
                1,
                0,
                0,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                base_spans + ",ssn:26:37",
            ),
            (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ],
    )
