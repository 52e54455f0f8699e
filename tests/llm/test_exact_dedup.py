import duckdb
import pytest

from harvestlake.llm import exact_dedup, queries
from harvestlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    find_first_occurrences,
)
from harvestlake.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.corpus import CLASHING_NAMES, documents, generate_text
from tests.support import assert_matches_sql, assert_rows_equal


def over(table):
    connection = duckdb.connect()
    connection.register("documents", table)
    return connection


def test_query_matches_reference_sql(spark, given):
    table = spark.read.parquet(f"{given}/documents.parquet").toArrow()
    assert_matches_sql(
        queries.exact_duplicates(spark, given), over(table), EXACT_DUPLICATES_SQL
    )


def test_edge_case_rows_match_reference_sql(spark, rows):
    docs = documents(spark, rows)
    groups_df = find_duplicate_groups(docs).drop("text_hash")
    assert_matches_sql(groups_df, over(docs.toArrow()), EXACT_DUPLICATES_SQL)


def test_oversized_buckets_are_respilled_until_they_fit(spark, monkeypatch):
    duplicate_rows = [(n, generate_text(0) + " " * (n % 7)) for n in range(100)]
    other_rows = [(n, generate_text(n % 150)) for n in range(100, 300)]
    docs = documents(spark, duplicate_rows + other_rows, partitions=24)
    calls = []
    collapse_buckets = exact_dedup._collapse_buckets
    monkeypatch.setattr(
        exact_dedup,
        "_collapse_buckets",
        lambda *args: calls.append(1) or collapse_buckets(*args),
    )

    groups_df = find_duplicate_groups(docs, bucket_bytes=2000).drop("text_hash")

    assert len(calls) > 1
    assert_matches_sql(groups_df, over(docs.toArrow()), EXACT_DUPLICATES_SQL)


@pytest.mark.parametrize("hash_of", [hash, len, lambda content: 10])
def test_hash_collisions_are_resolved_by_content(hash_of):
    assert find_first_occurrences([b"a", b"b", b"", b"b", b"a"], hash_of).tolist() == [
        0,
        1,
        2,
        1,
        0,
    ]


def test_deduplication_keeps_longest_duplicate_with_all_columns(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\tb"),
        (4, "a b"),
        (5, "c"),
        (5, "c"),
        (None, None),
    ]
    deduplicated_df = drop_exact_duplicates(documents(spark, rows))
    extra_values = ("extra",) * len(CLASHING_NAMES)
    assert_rows_equal(
        deduplicated_df,
        [row + extra_values for row in (rows[2], rows[3], rows[4], rows[6])],
    )
