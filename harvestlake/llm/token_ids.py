"""Binary packing of token ids, and a cache from text chunks to their ids.

Ids are stored as little-endian unsigned 32-bit integers in a binary column. Training jobs
memory-map this format, and Spark transfers it much faster than an array of integers.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

ID_TYPE = "<u4"
ID_BYTES = 4
# Longer chunks, such as whole lines in languages without spaces, rarely repeat and are not cached.
MAX_CACHED_CHUNK_LENGTH = 48


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is only needed on the driver. Its contents are broadcast to the executors.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


class ChunkTokenCache(dict):
    """A cache of packed token ids for up to ``room`` chunks, each tokenised on first access.

    When the cache is full, the newest half is evicted, since frequent chunks tend to appear early.
    """

    def __init__(self, segment: Callable[[bytes], Sequence[int]], room: int) -> None:
        super().__init__()
        self._segment, self._room = segment, room

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= self._room:
            while len(self) > self._room // 2:
                self.popitem()
        ids = pack_ids(self._segment(chunk))
        if len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = ids
        return ids

    def joined(self, chunks: Iterable[bytes]) -> bytes:
        """Return the concatenated packed ids of ``chunks``."""
        return b"".join(map(self.__getitem__, chunks))
