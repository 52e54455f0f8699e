"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored with one bit per language in each cell, so the bitwise AND of an n-gram's cells is the set
of all languages that contain it. A text is assigned to the language that matches the most of its
n-grams, after subtracting the expected false positives of that language's filter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.llm.batches import batch_udf, map_batches, cache_per_worker, text_bytes
from harvestlake.llm.characters import CharClass, character_kinds, code_points

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
MIN_SHARE = 5e-6
FILTER_INDEX_BITS = 21

_NUM_HASH_PROBES = 3
_MAX_FILTER_BYTES = 512 << 20
# An n-gram below this fraction of its frequency in another language is treated as quoted text.
_QUOTED_RATIO = 0.1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


class LanguageFilters(NamedTuple):
    """Per-language Bloom filters over n-grams of the given ``orders``.

    ``languages`` is sorted by amount of training text, descending. The filter for language ``i``
    is stored in bit ``i % 8`` of each byte in ``cells[i // 8]``.
    """

    languages: Sequence[str]
    orders: Sequence[int]
    cells: np.ndarray


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = NGRAM_ORDERS,
    min_share: float = MIN_SHARE,
    cell_bits: int = FILTER_INDEX_BITS,
) -> LanguageFilters:
    """Fit Bloom filters on the ``text`` of all rows with a non-null ``lang``.

    Each filter has ``2 ** cell_bits`` cells and includes only n-grams whose relative frequency in
    that language is at least ``min_share``. This caps it at ``1 / min_share`` entries, so typos do
    not saturate it as the corpus grows. Duplicate rows all count; texts without letters are ignored.
    """
    if _NUM_HASH_PROBES * cell_bits > 64:
        raise ValueError("The probes of an n-gram must fit in its 64-bit hash")
    with staging_area(docs.sparkSession) as staging:
        counts_df = materialize(_count_ngrams(docs, orders), staging)
        totals_df = materialize(
            counts_df.groupBy("lang").agg(F.sum("count").alias("total")), staging
        )
        num_slices = -(-totals_df.count() // 8)
        if num_slices << cell_bits > _MAX_FILTER_BYTES:
            raise ValueError("The filters of so many languages need a lower cell_bits")
        languages = [
            row.lang for row in totals_df.orderBy(F.desc("total"), "lang").collect()
        ]
        max_share = F.max("share").over(Window.partitionBy("ngram"))
        profiles_df = (
            counts_df.join(F.broadcast(totals_df), "lang")
            .withColumn("share", F.col("count") / F.col("total"))
            .filter(F.col("share") >= min_share)
            .withColumn("highest", max_share)
            .filter(F.col("share") >= _QUOTED_RATIO * F.col("highest"))
        )
        nonzero_cells = _build_filter_cells(profiles_df, languages, cell_bits).toArrow()
    cells = np.zeros((num_slices, 1 << cell_bits), np.uint8)
    cells.put(nonzero_cells["cell"].to_numpy(), nonzero_cells["bits"].to_numpy())
    return LanguageFilters(languages, tuple(orders), cells)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``, based only on its full text.

    The score is the top language's margin over the runner-up, relative to the number of n-grams
    the runner-up does not match. It is near 1 for an unambiguous text and 0 for a tie. Ties go to
    the language with more training text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if no language was
    fitted. Null ids and duplicate rows each produce an output row. Empty input produces empty
    output; other columns are ignored.
    """
    get_identifier = cache_per_worker(
        docs.sparkSession, _LanguageIdentifier, *filters, character_kinds()
    )
    identify_udf = batch_udf(
        lambda texts: list(map(get_identifier().identify, texts.to_pylist())),
        "struct<lang_pred: string, score: double>",
    )
    return docs.select("doc_id", identify_udf(text_bytes()).alias("found")).select(
        "doc_id", "found.*"
    )


class _LanguageIdentifier:
    def __init__(
        self,
        languages: Sequence[str],
        orders: Sequence[int],
        cells: np.ndarray,
        char_classes: np.ndarray,
    ) -> None:
        self.languages = languages
        self.orders = orders
        self.cells = cells
        self.kinds = char_classes
        self.cell_bits = cells.shape[1].bit_length() - 1
        self.false_positive_rates = (
            self._popcounts(cells) / (cells.shape[1] + 1)
        ) ** _NUM_HASH_PROBES

    def _popcounts(self, masks: np.ndarray) -> np.ndarray:
        """Count the masks that have each language's bit set."""
        counts = [
            np.bincount(mask_slice, minlength=256) @ _BYTE_TO_BITS
            for mask_slice in masks
        ]
        return np.ravel(counts)[: len(self.languages)]

    def identify(self, text: bytes) -> tuple[str, float]:
        ngrams = _hash_ngrams(text, self.orders, self.kinds)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        masks = np.uint8(255)
        for probe in range(_NUM_HASH_PROBES):
            cell_indices = (ngrams >> probe * self.cell_bits) & (
                self.cells.shape[1] - 1
            )
            masks = masks & self.cells.take(cell_indices, axis=1)
        fp_rates = self.false_positive_rates
        hits = np.maximum(
            (self._popcounts(masks) - len(ngrams) * fp_rates) / (1 - fp_rates), 0
        )
        runner_up_hits, top_hits = sorted([0.0, *hits])[-2:]
        return self.languages[hits.argmax()], (top_hits - runner_up_hits) / (
            len(ngrams) - runner_up_hits + 1
        )


def _hash_ngrams(
    text: bytes, orders: Sequence[int], char_classes: np.ndarray
) -> np.ndarray:
    """Hash the n-grams of the lower-cased, space-padded words. Empty if the text has no letters."""
    codepoints = code_points(f" {text.decode(errors='replace').lower()} ")
    classes = char_classes.take(codepoints, mode="clip")
    if classes.min() > CharClass.UPPER:
        return np.empty(0, np.int64)
    is_word_char = classes <= CharClass.MARK.value
    keep_mask = is_word_char | np.concatenate([[True], is_word_char[:-1]])
    codepoints = np.where(is_word_char, codepoints, ord(" "))[keep_mask].astype(
        np.uint64
    )
    hashes_by_order = {1: codepoints * _HASH_MULTIPLIER}
    for order in range(2, max(orders) + 1):
        hashes_by_order[order] = (
            hashes_by_order[order - 1][:-1] + codepoints[order - 1 :]
        ) * _HASH_MULTIPLIER
    hashes = np.concatenate(
        [hashes_by_order[min(order, len(codepoints))] for order in orders]
    )
    hashes ^= hashes >> 32
    hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _count_ngrams(docs: DataFrame, orders: Sequence[int]) -> DataFrame:
    char_classes = character_kinds()

    def count_batch(batch: pa.Table) -> pa.Table:
        texts_by_language, tables = defaultdict(list), []
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            hashes = pa.chunked_array(
                [_hash_ngrams(text, orders, char_classes) for text in texts]
            )
            ngrams, counts = hashes.value_counts().flatten()
            languages = pa.repeat(language, len(ngrams))
            tables.append(
                pa.table({"lang": languages, "ngram": ngrams, "count": counts})
            )
        return pa.concat_tables(tables)

    labelled_df = docs.filter(F.col("lang").isNotNull())
    texts_df = labelled_df.select(F.col("lang").cast("string"), text_bytes())
    counts_df = map_batches(
        texts_df, count_batch, "lang string, ngram long, count long"
    )
    return counts_df.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))


def _build_filter_cells(
    profiles_df: DataFrame, languages: Sequence[str], cell_bits: int
) -> DataFrame:
    """Compute the ``bits`` of each non-zero ``cell`` in the flattened filters."""
    language_indices = pa.table(
        {"lang": pa.array(languages, pa.string()), "number": np.arange(len(languages))}
    )
    probes = (
        F.shiftright("ngram", probe * cell_bits).bitwiseAND((1 << cell_bits) - 1)
        for probe in range(_NUM_HASH_PROBES)
    )
    return (
        profiles_df.join(
            F.broadcast(profiles_df.sparkSession.createDataFrame(language_indices)),
            "lang",
        )
        .select("number", F.explode(F.array(*probes)).alias("probe"))
        .groupBy(
            F.expr(f"int(shiftleft(number div 8, {cell_bits}) + probe)").alias("cell")
        )
        .agg(F.expr("smallint(bit_or(shiftleft(1, int(number % 8))))").alias("bits"))
    )
