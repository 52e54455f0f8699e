"""Detect secrets and related credential parts using only Spark SQL.

A credential is a secret paired with a complementary part: an access identifier or an endpoint.
Strong matches are high-confidence and always reported. A weak match, such as a username, a host
or a short password, is reported only if a complementary part appears in the same scope.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import materialize
from harvestlake.llm.documents import text_or_empty


class CredentialRule(NamedTuple):
    """A regex rule for one credential part. Secret and non-secret parts are complementary.

    If ``min_value`` is set, it is the minimum length of a valid match's second capture group.
    """

    name: str
    is_secret: bool
    is_strong: bool
    pattern: str
    min_value: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START_PATTERN = r"(?<![A-Za-z0-9])"
_SCHEME_PATTERN = r"[a-z][a-z0-9+]{1,15}://"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]{0,251}[A-Za-z0-9](?::[0-9]{1,5})?"

CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        is_secret=True,
        is_strong=True,
        pattern=rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_value=6,
    ),
    CredentialRule(
        "access", is_secret=False, is_strong=True, pattern=r"AKIA[A-Z0-9]{16,}"
    ),
    CredentialRule("hex", is_secret=True, is_strong=True, pattern=r"[0-9a-f]{24,}"),
    # An account name assignment, or the username in a URL.
    CredentialRule(
        "identifier",
        is_secret=False,
        is_strong=False,
        pattern=(
            rf"{_NAME_START_PATTERN}(?i:user(?:_?name)?|uid|login|(?:user|client|account|key)_?id)"
            rf"{_ASSIGNMENT_PATTERN}[\w.@-]*\w"
            r"|(?<=://)[^\s:/@]{1,64}(?=:[^\s/@]{1,128}@)"
        ),
    ),
    # Any password or key assignment, a bare 40-character Base64 key, or the password in a URL.
    CredentialRule(
        "secret",
        is_secret=True,
        is_strong=False,
        pattern=(
            rf"{_NAME_START_PATTERN}(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api)?key)"
            rf"""{_ASSIGNMENT_PATTERN}[^\s"',;]+"""
            r"|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"
            r"|(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{1,128}(?=@)"
        ),
    ),
    # A host assignment, a URL up to its path, or the host after a URL's username and password.
    CredentialRule(
        "endpoint",
        is_secret=False,
        is_strong=False,
        pattern=(
            rf"{_NAME_START_PATTERN}(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!{_SCHEME_PATTERN}){_HOST_PATTERN}"
            rf"|{_NAME_START_PATTERN}{_SCHEME_PATTERN}(?![^\s/@]{{1,193}}@){_HOST_PATTERN}"
            rf"|(?<=@)(?<=://[^\s/@]{{1,193}}@){_HOST_PATTERN}"
        ),
    ),
)

# A scope ends at a blank line or before an INI-style section header.
_SCOPE_BREAK_PATTERN = r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}\][\x20\t\r]*+\n)"
_SCOPE_BREAK_KIND = -1
# Every non-hex match contains one of these, or is weak and requires another part that does.
_PREFILTER_SUBSTRINGS = (":", "=", "AKIA")


def find_secrets(docs: DataFrame, max_gap: int | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and detected credential ``spans``.

    Spans are sorted by start offset, then in ``CREDENTIAL_RULES`` order. Each has a ``kind``,
    ``start`` and ``end`` offsets in code points (end exclusive), and a ``linked`` flag that is true
    if its scope contains a complementary part. Set ``max_gap`` to link only parts within that many
    characters; by default there is no limit. Each rule yields its leftmost non-overlapping matches.
    Weak matches contained in strong ones are omitted.

    Texts are scanned in full and never shuffled; null and empty texts have no spans. Rows with null
    ids and duplicate rows are preserved. Empty input gives empty output. Other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    passes_prefilter = F.greatest(
        *(F.col("text").contains(substring) for substring in _PREFILTER_SUBSTRINGS)
    )
    matches_by_kind = {
        rule.name: _extract_match_lengths(index, rule.pattern, rule.min_value)
        for index, rule in enumerate(CREDENTIAL_RULES)
    }
    all_matches = F.concat(*matches_by_kind.values())
    with_matches = texts.withColumn(
        "matches",
        F.when(passes_prefilter, all_matches).otherwise(matches_by_kind["hex"]),
    )
    matches_and_breaks = F.concat(
        "matches", _extract_match_lengths(_SCOPE_BREAK_KIND, _SCOPE_BREAK_PATTERN)
    )
    scanned = with_matches.select(
        "doc_id", F.when(F.size("matches") > 0, matches_and_breaks).alias("matches")
    )
    rows = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))

    parts = _mark_linked_parts(
        _locate_matches(rows.filter(F.col("matches").isNotNull())), max_gap
    )
    should_report = F.col("counts") & (F.col("is_strong") | F.col("linked"))
    sorted_spans = F.sort_array(
        F.collect_list(
            F.when(should_report, F.struct("start", "kind", "end", "linked"))
        )
    )
    spans = parts.groupBy("row", "doc_id").agg(
        F.transform(sorted_spans, _with_kind_name).alias("spans")
    )
    unmatched_docs = rows.filter(F.col("matches").isNull()).select(
        "doc_id", F.array().alias("spans")
    )
    return spans.select("doc_id", "spans").union(unmatched_docs)


def _extract_match_lengths(
    kind: int, pattern: str, min_value_length: int = 0
) -> Column:
    """Return the length of each match and of the gap preceding it.

    Spark has no function for the offsets of all matches, so they are derived from a running sum
    of these lengths.
    """
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)

    def to_match_struct(pair: Column, ordinal: Column) -> Column:
        is_valid = F.lit(kind != _SCOPE_BREAK_KIND)
        if min_value_length:
            is_valid = (
                F.length(F.regexp_extract(pair["match"], pattern, 2))
                >= min_value_length
            )
        return F.struct(
            F.lit(kind).alias("kind"),
            ordinal.alias("ordinal"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            is_valid.alias("valid"),
        )

    pairs = F.arrays_zip(F.split("text", pattern).alias("gap"), matches.alias("match"))
    match_structs = F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), to_match_struct
    )
    return F.when(F.col("text").rlike(pattern), match_structs).otherwise(F.array())


def _rule_has_flag(flag: str) -> Column:
    return F.col("kind").isin(
        [i for i, rule in enumerate(CREDENTIAL_RULES) if getattr(rule, flag)]
    )


def _locate_matches(rows: DataFrame) -> DataFrame:
    """Return one row per match, with its offsets and ``scope``.

    ``counts`` flags valid credential parts, excluding weak matches contained in strong ones.
    """
    matches = rows.repartition("row").select("row", "doc_id", F.inline("matches"))
    kind_window = Window.partitionBy("row", "kind").orderBy("ordinal")
    doc_window = Window.partitionBy("row").orderBy("start", "kind")
    max_strong_end = F.max(
        F.when(F.col("is_strong") & F.col("valid"), F.col("end"))
    ).over(doc_window)
    is_standalone = F.col("is_strong") | (F.col("end") > F.zeroifnull(max_strong_end))
    return (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(kind_window)
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumns(
            {flag: _rule_has_flag(flag) for flag in ("is_secret", "is_strong")}
        )
        .withColumn(
            "scope", F.count_if(F.col("kind") == _SCOPE_BREAK_KIND).over(doc_window)
        )
        .withColumn("counts", F.col("valid") & is_standalone)
    )


def _mark_linked_parts(parts: DataFrame, max_gap: int | None) -> DataFrame:
    """Flag parts within ``max_gap`` of a complementary part, using a binned interval join.

    Parts that overlap a bin are first merged into one interval. A search range is wider than a bin,
    so it cannot fall between them. The result is exact and avoids an all-pairs join in dense scopes.
    Without ``max_gap``, the search range is the whole scope, which is treated as a single bin.
    """

    def assign_bins(start: Column, end: Column) -> Column:
        if max_gap is None:
            return F.col("scope")
        bin_width = max(max_gap, 1)
        return F.explode(
            F.sequence(F.floor(start / bin_width), F.floor(end / bin_width))
        )

    start, end = F.col("start"), F.col("end")
    join_keys = ["row", "scope", "cell", "is_secret"]
    complements = (
        parts.filter("counts")
        .withColumns(
            {"cell": assign_bins(start, end), "is_secret": ~F.col("is_secret")}
        )
        .groupBy(*join_keys)
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    gap_limit = math.inf if max_gap is None else max_gap
    in_range = (F.col("first") <= end + gap_limit) & (
        F.col("last") >= start - gap_limit
    )
    return (
        parts.withColumn("cell", assign_bins(start - gap_limit, end + gap_limit))
        .join(complements, join_keys, "left")
        .groupBy("row", "doc_id", "kind", "start", "end", "is_strong", "counts")
        .agg((F.count_if(in_range) > 0).alias("linked"))
    )


def _with_kind_name(span: Column) -> Column:
    name = F.lit([rule.name for rule in CREDENTIAL_RULES])[span["kind"]].alias("kind")
    return F.struct(
        name, *(span[field].alias(field) for field in ("start", "end", "linked"))
    )
