import hashlib
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from harvestlake.llm import queries
from harvestlake.llm.sentence_pieces import PieceModel, decode_ids, encode_texts
from harvestlake.llm.token_ids import ChunkTokenCache, pack_ids, resolve_tokenizer_path
from tests.llm.corpus import documents, read_corpus_rows
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(
        model_file=str(model_file), add_bos=True, add_eos=True
    )


@pytest.mark.parametrize("shared_chunks", [0, 100])
def test_token_ids_match_sentencepiece(spark, rows, model_file, library, shared_chunks):
    if rows:
        rng = random.Random(1)
        fragments = [*"   ▁\n\tae.🙂　", "the", " " * 17]
        rows += [
            (1000 + n, "".join(rng.choices(fragments, k=n % 12))) for n in range(600)
        ]
    encoded_df = encode_texts(
        documents(spark, rows), model_file, shared_chunks=shared_chunks
    )
    ids_per_row = [library.encode(text or "") for _, text in rows]
    expected = [
        (row[0], pack_ids(ids), library.decode(ids))
        for row, ids in zip(rows, ids_per_row)
    ]
    assert_rows_equal(
        encoded_df.select("*", decode_ids(encoded_df["ids"], model_file)), expected
    )


def test_text_is_not_split_when_pieces_span_word_boundaries(
    spark, model_file, tmp_path
):
    # Append a protobuf-encoded vocabulary entry: the piece text followed by its score.
    text = "▁of▁the".encode()
    piece = bytes([0x0A, len(text)]) + text + b"\x15" + struct.pack("<f", -1.0)
    proto = model_file.read_bytes() + bytes([0x0A, len(piece)]) + piece
    (tmp_path / "crossing.model").write_bytes(proto)
    expected = SentencePieceProcessor(model_proto=proto).encode("one of the few")
    assert 32_000 in expected and not PieceModel(proto).splits

    docs = documents(spark, [(1, "one of the few")])
    encoded_df = encode_texts(docs, tmp_path / "crossing.model", begin_and_end=False)
    assert_rows_equal(encoded_df, [(1, pack_ids(expected))])


def test_chunk_cache_is_bounded_and_retains_earliest_entries():
    cache = ChunkTokenCache(lambda chunk: [int(chunk)], room=10)
    assert cache.joined(b"%d" % n for n in range(100)) == pack_ids(range(100))
    assert len(cache) <= 10 and b"0" in cache
    assert cache[b"0" * 99] == pack_ids([0]) and b"0" * 99 not in cache


def test_query_hashes_token_ids_and_decoded_texts(spark, given, library):
    def compute_count_and_digests(ids):
        payloads = pack_ids(ids), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_count_and_digests(library.encode(text)))
        for doc_id, text in read_corpus_rows(given)
    ]
    assert_rows_equal(queries.sentence_piece_round_trip(spark, given), expected)
