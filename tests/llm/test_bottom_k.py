import re

import pytest
from pyspark.sql import functions as F

from harvestlake.llm import bottom_k
from tests.llm.corpus import documents, generate_text
from tests.support import get_executed_plan


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def compare_sketches(spark, pairs):
    sketches_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(bottom_k.sketch(F.col(col_name)).alias(col_name) for col_name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    return sketches_df.select(
        bottom_k.estimate_jaccard(a, b), bottom_k.estimate_containment(a, b)
    ).collect()


def test_sketch_contains_k_smallest_shingle_hashes(spark, rows):
    rows = rows[:40]
    shingle_rows = [
        (list(shingle),)
        for shingle in set().union(*(shingles(text) for _, text in rows))
    ]
    hashed_df = spark.createDataFrame(shingle_rows, "words array<string>").select(
        "*", F.xxhash64("words")
    )
    hash_by_shingle = {
        tuple(words): hash_value for words, hash_value in hashed_df.collect()
    }

    result_df = bottom_k.fingerprint_documents(documents(spark, rows))

    expected = [
        (doc_id, sorted(map(hash_by_shingle.get, shingles(text)))[: bottom_k.K])
        for doc_id, text in rows
    ]
    actual = [(row.doc_id, row.sketch) for row in result_df.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


@pytest.mark.parametrize("words, tolerance", [(100, 1e-12), (3000, 0.15)])
def test_jaccard_and_containment_estimates_are_within_tolerance(
    spark, words, tolerance
):
    base_words = generate_text(1, words).split()
    other_words = generate_text(2, words).split()
    prefix_lengths = range(0, words + 1, words // 5)
    pairs = [
        (
            " ".join(base_words),
            " ".join(base_words[:n] + other_words[n : words * 4 // 5]),
        )
        for n in prefix_lengths
    ]
    for pair, estimates in zip(pairs, compare_sketches(spark, pairs)):
        a, b = map(shingles, pair)
        assert estimates == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=tolerance
        )


def test_empty_texts_match_each_other_and_are_contained_in_any_text(spark):
    assert compare_sketches(spark, [(None, " "), ("", "a"), ("a", "")]) == [
        (1, 1),
        (0, 1),
        (0, 0),
    ]


def test_distinct_shingle_count_is_exact_below_k_and_approximate_above(spark):
    rows = [
        (0, None),
        (1, generate_text(1, 50) + " " + generate_text(1, 50)),
        (2, generate_text(2, 10_000)),
    ]
    result_rows = (
        bottom_k.fingerprint_documents(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    exact_counts = [len(shingles(text)) for _, text in rows]
    assert [row.distinct_shingles for row in result_rows] == [
        0,
        exact_counts[1],
        pytest.approx(exact_counts[2], 0.25),
    ]


def test_merged_chunk_sketches_equal_full_document_sketch(spark):
    words = generate_text(3, 1000).split()
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ]
    texts = chunks + [("whole", " ".join(words)), ("empty", None)]
    sketches_df = spark.createDataFrame(texts, "hash string, text string").withColumn(
        "sketch", bottom_k.sketch(F.col("text"))
    )
    merged = dict(bottom_k.merge_sketches_by_group(sketches_df, ["hash"]).collect())
    assert merged[None] == merged["whole"] and len(merged[None]) == bottom_k.K
    assert merged["empty"] == []
