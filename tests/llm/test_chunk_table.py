import pyarrow as pa
import pyarrow.compute as pc
import pytest

from harvestlake.llm.chunk_table import encode_by_chunks
from harvestlake.llm.token_ids import pack_ids
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal


def encode_bytes(docs_df, chunk_counter, shared_chunks):
    """Encode each non-space byte as a token ID, counting segmented chunks in ``chunk_counter``."""

    def segment(chunks):
        chunk_counter.add(len(chunks))
        return list(map(pack_ids, chunks))

    return encode_by_chunks(
        docs_df,
        split=lambda texts: pc.split_pattern(
            pa.array(texts.to_pylist(), pa.binary()), " "
        ),
        segment=segment,
        finish=lambda encoded: {"ids": pa.array(encoded, pa.binary())},
        columns="ids binary",
        shared_chunks=shared_chunks,
    )


@pytest.mark.parametrize("shared_chunks", [0, 50, 100_000])
def test_each_distinct_chunk_is_segmented_once(spark, shared_chunks):
    oversized_chunk = "y" * 500
    rows = edge_case_rows() + [
        (100 + n, f"{generate_text(n % 40)} {oversized_chunk} {n}") for n in range(120)
    ]
    utf8_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    chunk_counter = spark.sparkContext.accumulator(0)

    encoded_df = encode_bytes(
        documents(spark, rows, partitions=5), chunk_counter, shared_chunks
    )

    assert_rows_equal(
        encoded_df,
        [(doc_id, pack_ids(text.replace(b" ", b""))) for doc_id, text in utf8_rows],
    )
    assert chunk_counter.value == len(
        {chunk for _, text in utf8_rows for chunk in text.split(b" ")}
    )


def test_encodes_block_with_only_shared_chunks_and_preserves_doc_id_type(spark):
    docs_df = spark.createDataFrame(
        [("one", "a b"), ("two", "b a")], "doc_id string, text string"
    )
    encoded_df = encode_bytes(
        docs_df.coalesce(1), spark.sparkContext.accumulator(0), shared_chunks=2
    )
    assert_rows_equal(encoded_df, [("one", pack_ids(b"ab")), ("two", pack_ids(b"ba"))])
