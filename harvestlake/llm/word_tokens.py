"""Text encoding with the ``tokenizers`` library, using a per-word cache where possible."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from tokenizers import Tokenizer

from harvestlake.llm.token_ids import ChunkTokenCache, pack_ids

_WORD_CACHE_SIZE = 1_000_000
# Latin, Greek and Cyrillic letters, and the punctuation that may follow them in a plain word.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = string.punctuation.replace("'", "")


def text_encoder(definition: bytes) -> Callable[[bytes], bytes]:
    """Return a function that encodes text as packed token ids, without adding special tokens.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's ids are independent
    of its context, so words are tokenised once and cached. Otherwise each text is encoded in full.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> list[int]:
        return tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    if not getattr(tokenizer.model, "end_of_word_suffix", None) or encode(b" \n"):
        return lambda text: pack_ids(encode(text))
    word_cache = ChunkTokenCache(
        _with_bpe_fast_path(tokenizer, encode), _WORD_CACHE_SIZE
    )
    return lambda text: word_cache.joined(text.split())


def _with_bpe_fast_path(
    tokenizer: Tokenizer, encode: Callable[[bytes], list[int]]
) -> Callable[[bytes], list[int]]:
    """Pass plain words (letters with optional trailing punctuation) directly to the BPE model.

    Normalisation and pre-tokenisation dominate the cost per word. If the tokenizer normalises such
    words character by character and splits them only before the punctuation, a regex and a
    translation table replace both steps. Otherwise, fall back to ``encode``.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if normalizer is None or pre_tokenizer is None:
        return encode

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    letters = "".join(
        letter for letter in _LETTERS if len(pre_tokenize(f"a{letter}a")) == 1
    )
    char_map = {
        ord(character): "".join(pre_tokenize(character))
        for character in letters + _PUNCTUATION
    }
    match_plain_word = re.compile(
        f"([a{letters}]*)([{re.escape(_PUNCTUATION)}]*)"
    ).fullmatch
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    translated_parts = [letters.translate(char_map), _PUNCTUATION.translate(char_map)]
    if pre_tokenize(letters + _PUNCTUATION) != translated_parts or any(
        map(match_plain_word, added_tokens)
    ):
        return encode

    def encode_word(word: bytes) -> list[int]:
        if not (match := match_plain_word(word.decode(errors="replace"))):
            return encode(word)
        parts = filter(None, match.groups())
        return [
            token.id
            for part in parts
            for token in model.tokenize(part.translate(char_map))
        ]

    return encode_word
