"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks.

SentencePiece represents a space with the marker ``▁``. If no piece has a marker after a non-marker
character, pieces never cross word boundaries and a word's ids are independent of its context.
Each distinct word in the corpus is therefore segmented once, and its ids are joined back to the
texts by position. See :mod:`harvestlake.llm.chunk_table`.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from harvestlake.llm.batches import batch_udf, cache_per_worker
from harvestlake.llm.chunk_table import MAX_BROADCAST_CHUNKS, encode_by_chunks
from harvestlake.llm.token_ids import ID_TYPE, pack_ids

_WORD_BOUNDARY_MARKER = "▁".encode()
# Serialized protobuf normaliser spec: no character map, no dummy prefix, whitespace preserved.
# Appending it to a model overrides the model's own spec, so text is not normalised twice.
_IDENTITY_NORMALISER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


class PieceModel:
    """A SentencePiece model that normalises and segments in separate steps."""

    def __init__(self, proto: bytes) -> None:
        self._whole = SentencePieceProcessor(model_proto=proto)
        self._as_is = SentencePieceProcessor(
            model_proto=proto + _IDENTITY_NORMALISER_SPEC
        )
        self.begin, self.end = (
            pack_ids([token_id] if token_id >= 0 else [])
            for token_id in (self._whole.bos_id(), self._whole.eos_id())
        )
        pieces = self._whole.id_to_piece(list(range(self._whole.vocab_size())))
        self.splits = "▁" in pieces and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it into chunks.

        A chunk is a run of markers and the word after it. If pieces can cross word boundaries, the
        whole text is one chunk.
        """
        return pc.split_pattern(
            pa.array(map(self._spaced, texts.to_pylist()), pa.binary()), " "
        )

    def segment(self, chunks: list[bytes]) -> list[bytes]:
        """Encode each chunk as packed token ids."""
        return list(map(pack_ids, self._as_is.encode(chunks, num_threads=1)))

    def decode(self, ids: bytes | None) -> str | None:
        """Decode packed token ids to text."""
        return (
            None
            if ids is None
            else self._whole.decode(np.frombuffer(ids, ID_TYPE).tolist())
        )

    def _spaced(self, text: bytes) -> bytes:
        """Normalise text and delimit its chunks with spaces, which normalised text never contains."""
        normalised = self._whole.normalize(text) or b""
        if not self.splits:
            return normalised
        delimited = normalised.replace(
            _WORD_BOUNDARY_MARKER, b" " + _WORD_BOUNDARY_MARKER
        ).replace(_WORD_BOUNDARY_MARKER + b" ", _WORD_BOUNDARY_MARKER)
        return delimited.lstrip(b" ")


def encode_texts(
    docs: DataFrame,
    model_file: str | Path,
    begin_and_end: bool = True,
    round_trip: bool = False,
    shared_chunks: int = MAX_BROADCAST_CHUNKS,
) -> DataFrame:
    """Return each row's ``doc_id`` and packed ``ids``, identical to encoding its full text at once.

    ``round_trip`` adds a ``decoded`` column with the ids decoded back to text. ``shared_chunks``
    limits the number of broadcast chunks (up to 48 bytes of text each) and does not affect results.

    Null text is treated as empty and yields only the BOS and EOS ids. Texts are not truncated.
    Rows with null ids and duplicate rows are preserved. Empty input gives empty output. Other
    columns are ignored.
    """
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    def build_output_columns(encoded: list[bytes]) -> dict[str, pa.Array]:
        if begin_and_end:
            encoded = [get_model().begin + ids + get_model().end for ids in encoded]
        columns = {"ids": pa.array(encoded, pa.binary())}
        if round_trip:
            columns["decoded"] = pa.array(map(get_model().decode, encoded), pa.string())
        return columns

    return encode_by_chunks(
        docs,
        split=lambda texts: get_model().split(texts),
        segment=lambda chunks: get_model().segment(chunks),
        finish=build_output_columns,
        columns="ids binary, decoded string" if round_trip else "ids binary",
        shared_chunks=shared_chunks,
    )


def decode_ids(ids: Column, model_file: str | Path) -> Column:
    """Decode a column of packed token ids to text, skipping control ids and preserving nulls."""
    get_model = cache_per_worker(
        SparkSession.active(), PieceModel, Path(model_file).read_bytes()
    )
    return batch_udf(
        lambda batch: list(map(get_model().decode, batch.to_pylist())), "string"
    )(ids)
