"""PII detection and redaction using regex patterns, validators and context-word scoring."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.llm.batches import batch_udf, text_bytes

MIN_SCORE = 0.5
CONTEXT_CHARS = 40

_SUPPORT, _DOUBT = 0.3, 0.1
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"
# Context words suggesting that a nearby number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy invoice isbn order sample serial sku test version".split()
)
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recogniser(NamedTuple):
    """A detection rule for one kind of PII. Every match must contain a character from ``signs``.

    If ``gives_way`` is set, spans fully covered by earlier recognisers are suppressed.
    ``may_overrun`` marks a pattern that can over-match into the following words; its matches are
    trimmed until they pass the ``confirms`` validator.
    """

    kind: str
    signs: str
    pattern: regex.Pattern
    confirms: Callable[[str], bool]
    score: float
    supporting_words: str
    gives_way: bool = False
    may_overrun: bool = False


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _NON_DIGIT_PATTERN.sub("", text)
    if not 13 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether the text is an IBAN with a valid mod-97 checksum."""
    compact = text.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", text)) <= 15


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_DIGITS = "0123456789"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_CARD_CONTEXT_WORDS = (
    "amex card carte credit cvv debit karte kreditkarte mastercard payment tarjeta visa"
)
_IP_CONTEXT_WORDS = "address client host ip login"

# The lookbehinds in the first two patterns do not affect the matches. They prevent a long run of
# letters or digits from being rescanned at every position. Recognisers with a base score of 0.6 or
# more are reported regardless of context; those below 0.5 need a supporting context word.
RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
        0.8,
        "contact correo courriel email mail mailto write",
    ),
    Recogniser(
        "ip",
        _DIGITS,
        regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recogniser(
        "card",
        _DIGITS,
        regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"),
        is_card_number,
        0.7,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "phone",
        "+",
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        _is_phone_number,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "iban",
        _DIGITS,
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"
        ),
        is_iban,
        0.7,
        "account bank compte cuenta iban konto transfer",
        may_overrun=True,
    ),
    Recogniser(
        "ipv6",
        ":",
        regex.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        _is_ipv6,
        0.5,
        _IP_CONTEXT_WORDS,
    ),
    # Fallbacks: the patterns above merge adjacent numbers into one match, which fails validation.
    Recogniser(
        "inner_card",
        _DIGITS,
        regex.compile(
            r"(?<![0-9])[0-9]{4}"
            r"(?:[0-9]{9,15}|(?:[\x20-][0-9]{4}){3}|[\x20-][0-9]{6}[\x20-][0-9]{4,5})(?![0-9])"
        ),
        is_card_number,
        0.5,
        _CARD_CONTEXT_WORDS,
        gives_way=True,
    ),
    Recogniser(
        "inner_phone",
        "+",
        regex.compile(r"\+[0-9](?:[\x20().-]{0,2}[0-9]){9,14}?(?![0-9])"),
        _is_phone_number,
        0.5,
        _PHONE_CONTEXT_WORDS,
        gives_way=True,
    ),
    Recogniser(
        "ssn",
        "-",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.3,
        "security social ssn taxpayer",
        gives_way=True,
    ),
    Recogniser(
        "local_phone",
        _DIGITS,
        regex.compile(r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,8}){1,4}(?!\w)"),
        _is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
        gives_way=True,
    ),
)


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, in ``RECOGNISERS`` order and then by start.

    Each recogniser finds leftmost non-overlapping matches and drops those that fail validation.
    Only IBANs are retried, with trailing groups removed. Spans of different kinds may overlap.

    Texts of any length are scanned in full, in linear time; null and empty texts have no spans.
    Null ids and duplicate rows each produce an output row. Empty input produces empty output;
    other columns are ignored.
    """

    def detect_batch(texts):
        return [
            find_pii_spans(text.decode(errors="replace"), min_score)
            for text in texts.to_pylist()
        ]

    return docs.select(
        "doc_id", batch_udf(detect_batch, _SPANS_TYPE)(text_bytes()).alias("spans")
    )


def redact_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    All rows and columns are preserved. Overlapping spans are merged into one placeholder, named
    after the first. Texts without spans, including nulls, are unchanged. If an ``n_chars`` column
    exists, it is updated to the length of the redacted text.
    """

    def redact_batch(texts):
        return [
            _redact_text(text.decode(errors="replace"), min_score)
            for text in texts.to_pylist()
        ]

    text = F.coalesce(batch_udf(redact_batch, "string")(text_bytes()), "text")
    redacted_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the validated PII spans in a text that score at least ``min_score``."""
    spans, coverage_mask = [], bytearray(len(text))
    for recogniser in RECOGNISERS:
        for span in _iter_validated_spans(text, recogniser):
            is_suppressed = recogniser.gives_way and all(
                coverage_mask[span.start : span.end]
            )
            if span.score >= min_score and not is_suppressed:
                spans.append(span)
                coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def _iter_validated_spans(text: str, recogniser: Recogniser) -> Iterator[Span]:
    if not any(char in text for char in recogniser.signs):
        return
    for match in recogniser.pattern.finditer(text):
        candidate = match.group()
        while candidate and not recogniser.confirms(candidate):
            candidate = candidate.rpartition(" ")[0] if recogniser.may_overrun else ""
        if candidate:
            start = match.start()
            end = match.start() + len(candidate)
            left_context = text[max(start - CONTEXT_CHARS, 0) : start]
            right_context = text[end : end + CONTEXT_CHARS]
            context_words = set(
                _CONTEXT_WORD_PATTERN.findall(f"{left_context} {right_context}".lower())
            )
            has_positive_context = not context_words.isdisjoint(
                recogniser.supporting_words.split()
            )
            has_negative_context = not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
            score = min(
                recogniser.score
                + _SUPPORT * has_positive_context
                - _DOUBT * has_negative_context,
                1.0,
            )
            yield Span(recogniser.kind, start, end, round(score, 2))


def _redact_text(text: str, min_score: float) -> str | None:
    """Return the text with PII spans replaced by placeholders, or None if it has no spans."""
    parts, cursor = [], 0
    for span in sorted(
        find_pii_spans(text, min_score), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if parts else None
