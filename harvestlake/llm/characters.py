"""Unicode code point conversion and character classification."""

from __future__ import annotations

import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np


class CharClass(IntEnum):
    """Character classes, ordered letters first, then combining marks. Caseless letters are LOWER."""

    LOWER, UPPER, MARK, DIGIT, SPACE, STOP, PUNCTUATION, SYMBOL = range(8)


# Unicode has no letters or digits beyond its first four planes.
_NUM_CODE_POINTS = 0x40000
# Sentence terminators and other punctuation common in prose.
_SENTENCE_TERMINATORS = ".!?。！？؟।"
_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡…、，；：（）「」،"
_CHAR_CLASS_BY_CATEGORY = {
    "L": CharClass.LOWER,
    "M": CharClass.MARK,
    "N": CharClass.DIGIT,
}


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Return a code point to ``CharClass`` lookup table; use ``take(points, mode="clip")`` on it."""
    return np.fromiter(
        map(_classify_character, map(chr, range(_NUM_CODE_POINTS))), np.uint8
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CharClass.UPPER
    if character.isspace():
        return CharClass.SPACE
    if character in _SENTENCE_TERMINATORS:
        return CharClass.STOP
    if character in _PUNCTUATION:
        return CharClass.PUNCTUATION
    return _CHAR_CLASS_BY_CATEGORY.get(category[0], CharClass.SYMBOL)
