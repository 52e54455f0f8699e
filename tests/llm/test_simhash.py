import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from harvestlake.llm import queries
from harvestlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    nulls_last_key,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value, bits):
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def test_groups_match_brute_force(spark, rows):
    if rows:
        rows += [
            (1000 + n, generate_text(99, words=900) + " more" * n) for n in range(40)
        ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(
        fingerprints, brute_force_close_pairs(set(fingerprints))
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        zip((r[0] for r in rows), fingerprints), key=lambda r: nulls_last_key(r[0])
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)

    groups_df = find_near_duplicate_groups(documents(spark, rows))

    expected = [
        (row[0], to_signed_int64(fp), min_doc_ids[components[fp]])
        for row, fp in zip(rows, fingerprints)
    ]
    assert_rows_equal(
        groups_df.select("doc_id", "fingerprint", "component_id"), expected
    )
    assert_rows_equal(
        groups_df.filter("kept").select("doc_id"), [(i,) for i in min_doc_ids.values()]
    )


@pytest.mark.parametrize("distance, max_list", [(3, 2048), (3, 16), (6, 16)])
def test_splitting_posting_lists_preserves_connected_components(
    spark, tmp_path, distance, max_list
):
    rng, fingerprints = random.Random(1), set()
    for _ in range(150):
        fingerprint = to_signed_int64(rng.getrandbits(64))
        for _ in range(3):
            fingerprints.add(fingerprint)
            differing_bytes = rng.sample(range(8), rng.choice([distance, distance + 1]))
            fingerprint = flip_bits(
                fingerprint, [8 * byte + rng.randrange(8) for byte in differing_bytes]
            )
    dense_cluster = {
        flip_bits(-1, rng.sample(range(40, 64), rng.randint(2, 9))) for _ in range(300)
    }
    fingerprints |= dense_cluster
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )

    edges = build_fingerprint_edges(
        fingerprints_df, str(tmp_path), distance, max_list
    ).collect()

    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark, tmp_path):
    fingerprints_df = spark.range(1024).toDF("fingerprint")
    assert build_fingerprint_edges(fingerprints_df, str(tmp_path)).count() < 4 * 1024


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.exceptAll(docs).isEmpty()
    )
    fingerprint_counts = Counter(
        reference_simhash(row.text) for row in deduplicated_df.collect()
    )
    assert fingerprint_counts == Counter(
        {reference_simhash(text) for _, text in edge_case_rows()}
    )


def test_query_formats_fingerprints_as_sixteen_hex_digits(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(8)] + [(8, None)]
    result_df = queries.near_duplicates(spark, write_corpus(tmp_path, rows))
    assert_rows_equal(
        result_df, [(n, f"{reference_simhash(text):016x}", n, True) for n, text in rows]
    )
