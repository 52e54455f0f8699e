"""Candidate pair generation for Jaccard set similarity."""

import random
from itertools import combinations

import pytest

from harvestlake.analytics.overlap import generate_candidate_pairs


def test_prunes_dissimilar_pairs_sharing_one_element(spark, tmp_path):
    indexed_pairs = enumerate(combinations(range(60), 2))
    rows = [(set_id, element) for element, pair in indexed_pairs for set_id in pair]
    elements = spark.createDataFrame(rows, "setId long, element long")
    assert generate_candidate_pairs(elements, 0.2, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("max_rows", [20, 1000])
def test_candidates_include_each_pair_meeting_threshold_once(spark, tmp_path, max_rows):
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(n), rng.randint(1, n // 2))) for n in (12, 60, 300) * 40
    ]
    sets += [set(range(1000, 1100)), set(range(1000, 1500))]
    rows = [
        (set_id, element) for set_id, members in enumerate(sets) for element in members
    ]
    elements = spark.createDataFrame(rows, "setId long, element long")
    candidates = list(
        map(
            frozenset,
            generate_candidate_pairs(elements, 0.2, str(tmp_path), max_rows).collect(),
        )
    )
    pairs = combinations(enumerate(sets), 2)
    expected = {
        frozenset((i, j)) for (i, a), (j, b) in pairs if 5 * len(a & b) >= len(a | b)
    }
    assert expected <= set(candidates) and len(candidates) == len(set(candidates))
