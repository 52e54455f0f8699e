import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from harvestlake.llm import queries
from harvestlake.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_layouts,
)
from harvestlake.llm.token_ids import pack_ids, resolve_tokenizer_path
from harvestlake.llm.word_tokens import text_encoder
from tests.llm.corpus import documents, edge_case_rows, write_corpus
from tests.support import assert_rows_equal


def reference_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), pack_ids(piece)


def best_fit_remaining_capacities(lengths, capacity):
    remaining = []
    for length in sorted(lengths, reverse=True):
        remaining.append(capacity)
        remaining[
            remaining.index(
                min(free_space for free_space in remaining if free_space >= length)
            )
        ] -= length
        remaining = [free_space for free_space in remaining if free_space < capacity]
    return sorted(remaining)


def assert_best_fit(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    remaining = sorted(capacity - used for used in sequence_lengths.values())
    assert remaining == best_fit_remaining_capacities(
        [row.length for row in packed_rows], capacity
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    layouts = plan_layouts(histogram, 30)
    remaining = sorted(
        layout.room for layout in layouts for _ in range(layout.sequences)
    )
    assert remaining == best_fit_remaining_capacities(Counter(histogram).elements(), 30)
    assert len(layouts) <= 2 * len(histogram)


def test_cached_and_uncached_words_match_reference_tokenizer():
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    encode = text_encoder(tokenizer_path.read_bytes())
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    rng = random.Random(1)
    characters = [chr(code) for code in range(0x600)]
    common_fragments = [*"aeTSΣİJé  ..,!'<|1\u030c\u00a0", "'s", "'LL", "<|endoftext|>"]
    for fragments in (characters, common_fragments, common_fragments * 60 + characters):
        for _ in range(4000):
            text = "".join(rng.choices(fragments, k=rng.randint(1, 8)))
            expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
            assert encode(text.encode()) == pack_ids(expected)


def test_plan_size_is_bounded_regardless_of_piece_counts():
    assert (
        len(plan_layouts({n: 10**12 + n**3 for n in range(1, 4097)}, 4096)) <= 2 * 4096
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once(spark, rows, name):
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), resolve_tokenizer_path(name), 512),
        512,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_pieces(rows, name, 512)
    )
    packed_rows = packed_df.collect()
    assert_best_fit(packed_rows, 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_handles_skewed_lengths_and_column_name_collisions(spark):
    pieces_df = spark.range(900).selectExpr(
        "id % 2 doc_id",
        "0 piece",
        "if(id < 600, 7, id % 50 + 1) length",
        "id rank",
        "-1 offset",
    )
    packed_rows = pack_pieces(pieces_df, 50).collect()
    assert sorted(row.rank for row in packed_rows) == list(range(900))
    assert_best_fit(packed_rows, 50)
    with pytest.raises(ValueError, match="6 pieces have no length between 1 and 49"):
        pack_pieces(pieces_df, 49)


def test_query_returns_checksum_per_piece(spark, tmp_path):
    packed_df = queries.packed_pieces(spark, write_corpus(tmp_path, edge_case_rows()))
    pieces = reference_pieces(edge_case_rows(), queries.WORD_TOKENIZER, 4096)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert_best_fit(packed_df.collect(), 4096)
