"""A class-based bigram language model, based on Brown et al. (1992).

``P(word | previous) = P(class of word | class of previous) * P(word | its class)``. Texts are split
on ASCII whitespace with A-Z lowercased, and an end token is appended. The end token also serves as
the context for a text's first word.

Exchange clustering assigns a class to each word that meets the minimum count, with no cap on
vocabulary size. Infrequent words have too little context to cluster individually, so they are
clustered by suffix bucket, which also covers out-of-vocabulary words. Each word's class and exact
count are stored in a vocabulary table that grows with the corpus.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.llm.batches import batch_udf, count_values, map_batches, text_bytes
from harvestlake.llm.hot_keys import filter_most_frequent
from harvestlake.llm.word_classes import exchange_classes

NUM_CLASSES = 64
MIN_COUNT = 10
NUM_SUFFIX_BUCKETS = 1024
MAX_BROADCAST_WORDS = 500_000
SMOOTHING = 0.1

_SUFFIX_BYTES = 3
_MAX_BROADCAST_WORD_BYTES = 64
_RARE_WORD_FIELDS = "rare: array<struct<word: binary, times: long>>, by_ending: array<int>, pairs: array<int>"
_PARTIAL_SCORES_TYPE = f"struct<n_tokens: long, n_known: long, log_counts: double, log_classes: double, {_RARE_WORD_FIELDS}>"
_BIGRAMS_SCHEMA = "before int, after int, count long"


class ClassModel(NamedTuple):
    """A trained model. ``vocabulary`` holds each training ``word`` with its ``count`` and ``class``.

    ``class`` is null for infrequent words which, like unseen words, fall back to the class of their
    suffix bucket. A word with count ``c`` in class ``k`` has emission probability
    ``(c + 0.1) / masses[k]``. Each class reserves smoothing mass for one unknown word.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    class_of_ending: np.ndarray
    transitions: np.ndarray
    masses: np.ndarray


def assign_suffix_buckets(words: pa.Array, endings: int) -> np.ndarray:
    """Hash each word's suffix into one of ``endings`` buckets."""
    suffixes = pc.binary_slice(
        pc.binary_reverse(words), 0, _SUFFIX_BYTES
    ).dictionary_encode()
    buckets = np.array(
        [crc32(suffix) % endings for suffix in suffixes.dictionary.to_pylist()],
        np.int32,
    )
    return buckets[suffixes.indices.to_numpy()]


def fit_class_model(
    docs: DataFrame,
    classes: int = NUM_CLASSES,
    min_count: int = MIN_COUNT,
    endings: int = NUM_SUFFIX_BUCKETS,
    shared_counts: int = MAX_BROADCAST_WORDS,
) -> ClassModel:
    """Fit word classes and probabilities from the unigram and bigram counts of the full corpus.

    Words with at least ``min_count`` occurrences are clustered individually, and the rest in
    ``endings`` suffix buckets. Up to ``shared_counts`` words are broadcast and the rest are joined;
    this limit does not affect the result. Null text is treated as empty and duplicate rows are
    counted each time. Empty input gives the same probabilities for every class.
    """
    with staging_area(docs.sparkSession) as staging:
        word_counts = count_values(
            docs, lambda texts: _tokenize(texts).flatten(), "word", "binary"
        )
        word_counts, is_frequent = (
            materialize(word_counts, staging),
            F.col("count") >= min_count,
        )
        indexed_words = _index_by_frequency(
            word_counts.filter(is_frequent), endings, staging
        )
        bigrams = _count_unit_bigrams(
            docs, indexed_words, endings, shared_counts, staging
        )
        class_by_unit, transition_counts = exchange_classes(
            bigrams, endings + indexed_words.count(), classes
        )
        broadcast_classes = docs.sparkSession.sparkContext.broadcast(class_by_unit)
        lookup_class = batch_udf(
            lambda units: broadcast_classes.value[units.to_numpy()], "int"
        )
        clustered_words = indexed_words.withColumn("class", lookup_class("label")).drop(
            "label"
        )
        vocabulary = materialize(
            clustered_words.unionByName(
                word_counts.filter(~is_frequent), allowMissingColumns=True
            )
        )
    class_by_suffix = class_by_unit[:endings].astype(np.int32)
    token_counts, distinct_counts = _compute_class_totals(
        vocabulary, class_by_suffix, classes
    )
    masses = token_counts + SMOOTHING * (distinct_counts + 1)
    totals = int(token_counts.sum()), int(distinct_counts.sum())
    return ClassModel(
        vocabulary,
        *totals,
        class_by_suffix,
        _witten_bell_probabilities(transition_counts),
        masses,
    )


def score_texts(
    docs: DataFrame, model: ClassModel, shared_counts: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score each text with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the
    same under an add-0.1 unigram baseline. ``n_known`` counts the tokens seen in training.

    To avoid hot keys, the counts and classes of up to ``shared_counts`` frequent words are broadcast
    and only the rest are joined. This limit does not affect the result.

    Null and empty texts are scored as a single end token. Null ids and duplicate rows are
    preserved. Empty input gives empty output, and other columns are ignored.
    """
    log_transitions = np.log10(model.transitions / model.masses)

    def score_rare_transitions(rare_fields: pa.StructArray) -> np.ndarray:
        text_indices, prev_classes, next_classes = _resolve_rare_word_pairs(rare_fields)
        return np.bincount(
            text_indices, log_transitions[prev_classes, next_classes], len(rare_fields)
        )

    with staging_area(docs.sparkSession) as staging:
        partial_scores = materialize(
            _compute_partial_scores(docs, model, shared_counts), staging
        )
        train_count = F.coalesce("count", F.lit(0))
        occurrences = F.col("times")
        rare_word_stats = (
            _explode_rare_words(partial_scores)
            .join(model.vocabulary, "word", "left")
            .groupBy("row")
            .agg(
                F.sum(F.when(train_count > 0, occurrences)).alias("rare_known"),
                F.sum(occurrences * F.log10(train_count + SMOOTHING)).alias(
                    "rare_log_counts"
                ),
                _collect_rare_word_labels(F.col("class")),
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
        log_mass = float(
            np.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
        )
        rare_transition_score = batch_udf(score_rare_transitions, "double")(
            F.struct("by_ending", "pairs", "joined")
        )
        score = log_counts + F.col("log_classes") + rare_transition_score
        scores = partial_scores.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_mass).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )
        return materialize(scores)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. Appending a space yields a final empty string, used as the end token."""
    normalized = (text.lower().strip() for text in texts.to_pylist())
    terminated = pa.array([text and text + b" " for text in normalized], pa.binary())
    return pc.ascii_split_whitespace(terminated.view(pa.string())).cast(
        pa.list_(pa.binary())
    )


def _collect_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the rows for up to ``limit`` of the most frequent words short enough to broadcast."""
    short_words = vocabulary.filter(F.length("word") <= _MAX_BROADCAST_WORD_BYTES)
    return filter_most_frequent(short_words, limit).toArrow().combine_chunks()


def _index_by_frequency(words: DataFrame, start_index: int, staging: str) -> DataFrame:
    """Assign each word a sequential ``label`` from ``start_index``, most frequent first."""
    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_words = materialize(
        words.orderBy(F.desc("count"), "word").withColumns(position_cols), staging
    )
    partition_stats = sorted_words.groupBy("part").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    offset = (
        start_index + F.sum("size").over(Window.orderBy("part")) - 1 - F.col("last")
    )
    with_offsets = sorted_words.join(
        F.broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    return materialize(
        with_offsets.selectExpr("word", "count", "int(place + shift) AS label"), staging
    )


def _compute_class_totals(
    vocabulary: DataFrame, class_by_suffix: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and distinct word count for each class."""
    lookup_suffix_class = batch_udf(
        lambda words: class_by_suffix[
            assign_suffix_buckets(words, len(class_by_suffix))
        ],
        "int",
    )
    totals = (
        vocabulary.withColumn("class", F.coalesce("class", lookup_suffix_class("word")))
        .groupBy("class")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .toArrow()
    )
    token_counts, distinct_counts = np.zeros((2, classes), np.int64)
    token_counts[totals["class"].to_numpy()] = totals["tokens"].to_numpy()
    distinct_counts[totals["class"].to_numpy()] = totals["words"].to_numpy()
    return token_counts, distinct_counts


def _count_unit_bigrams(
    docs: DataFrame,
    indexed_words: DataFrame,
    endings: int,
    shared_counts: int,
    staging: str,
) -> DataFrame:
    """Count bigrams of clustering units (individual words or suffix buckets) per batch.

    Bigrams of two broadcast words are counted directly; the rest are resolved with a join.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(indexed_words, shared_counts)
    )
    min_broadcast_count = F.lit(pc.min(broadcast_vocab.value["count"]).as_py())
    is_broadcast = (F.col("count") >= min_broadcast_count) & (
        F.length("word") <= _MAX_BROADCAST_WORD_BYTES
    )
    non_broadcast_words = materialize(
        indexed_words.filter(~is_broadcast.eqNullSafe(True)), staging
    )

    def encode(texts: pa.Table) -> _TokenizedBatch:
        return _encode_batch(
            texts["text"].combine_chunks(), broadcast_vocab.value, np.arange(endings)
        )

    def count_broadcast_bigrams(texts: pa.Table) -> pa.Table:
        batch = encode(texts)
        units = batch.labels[batch.tokens]
        is_known = batch.counts[batch.tokens] > 0
        # Every text ends with the end token, so rolling by one puts an end token before each text.
        both_known = np.roll(is_known, 1) & is_known
        return _count_pairs(np.roll(units, 1)[both_known], units[both_known])

    def extract_rare_fields(texts: pa.Table) -> pa.Table:
        batch = encode(texts)
        return pa.table(
            _build_rare_word_fields(batch._replace(offsets=batch.offsets[[0, -1]]))
        )

    def count_rare_bigrams(rare_fields: pa.Table) -> pa.Table:
        return _count_pairs(
            *_resolve_rare_word_pairs(rare_fields.to_struct_array().combine_chunks())[
                1:
            ]
        )

    texts = docs.select(text_bytes())
    rare_df = map_batches(texts, extract_rare_fields, f"struct<{_RARE_WORD_FIELDS}>")
    rare_df = materialize(
        rare_df.withColumn("row", F.monotonically_increasing_id()), staging
    )
    matched_words = _explode_rare_words(rare_df).join(non_broadcast_words, "word")
    joined_labels = matched_words.groupBy("row").agg(
        _collect_rare_word_labels(F.col("label"))
    )
    rare_fields = rare_df.join(joined_labels, "row", "left").select(
        "by_ending", "pairs", "joined"
    )
    return map_batches(texts, count_broadcast_bigrams, _BIGRAMS_SCHEMA).union(
        map_batches(rare_fields, count_rare_bigrams, _BIGRAMS_SCHEMA)
    )


def _count_pairs(prev_labels: np.ndarray, next_labels: np.ndarray) -> pa.Table:
    packed_pairs, counts = np.unique(
        prev_labels.astype(np.int64) << 32 | next_labels, return_counts=True
    )
    pair_cols = {
        "before": (packed_pairs >> 32).astype(np.int32),
        "after": packed_pairs.astype(np.int32),
    }
    return pa.table({**pair_cols, "count": counts})


def _witten_bell_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute class transition probabilities with Witten-Bell smoothing.

    The more distinct successors a class has, the more weight the unigram distribution gets.
    """
    unigram_counts = counts.sum(axis=0) + SMOOTHING
    num_successors = np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1)
    smoothed = counts + num_successors * unigram_counts / unigram_counts.sum()
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _compute_partial_scores(
    docs: DataFrame, model: ClassModel, shared_counts: int
) -> DataFrame:
    """Score each text using only broadcast words, and list its rare words for a later join."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(
            model.vocabulary.withColumnRenamed("class", "label"), shared_counts
        )
    )
    class_by_suffix = model.class_of_ending
    log_transitions = np.log10(model.transitions / model.masses)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        batch = _encode_batch(texts, broadcast_vocab.value, class_by_suffix)
        classes = batch.labels[batch.tokens]
        is_known = batch.counts[batch.tokens] > 0
        per_token = {
            "n_tokens": np.ones(len(is_known), np.int64),
            "n_known": is_known.astype(np.int64),
            "log_counts": is_known * np.log10(batch.counts + SMOOTHING)[batch.tokens],
            "log_classes": (np.roll(is_known, 1) & is_known)
            * log_transitions[np.roll(classes, 1), classes],
        }
        sums = [
            np.add.reduceat(values, batch.offsets[:-1]) for values in per_token.values()
        ]
        rare_fields = _build_rare_word_fields(batch)
        return pa.StructArray.from_arrays(
            [*sums, *rare_fields.values()], [*per_token, *rare_fields]
        )

    partial_scores = docs.select(
        "doc_id",
        batch_udf(score_batch, _PARTIAL_SCORES_TYPE)(text_bytes()).alias("parts"),
    )
    return partial_scores.select(
        "doc_id", "parts.*", F.monotonically_increasing_id().alias("row")
    )


class _TokenizedBatch(NamedTuple):
    """Dictionary-encoded texts: ``tokens`` index into ``words`` and ``offsets`` delimit each text.

    ``labels`` holds each word's clustering unit or class. Here, "rare" means not broadcast: a rare
    word has 0 in ``counts`` and uses its suffix bucket's label unless a join finds its own.
    """

    words: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    labels: np.ndarray


def _encode_batch(
    texts: pa.Array, broadcast_vocab: pa.Table, label_by_suffix: np.ndarray
) -> _TokenizedBatch:
    tokens_by_text = _tokenize(texts)
    encoded = tokens_by_text.flatten().dictionary_encode()
    words = encoded.dictionary
    match_indices = pc.index_in(broadcast_vocab["word"], words)
    word_indices = match_indices.drop_null().to_numpy()
    entries = broadcast_vocab.drop("word").filter(match_indices.is_valid())
    counts = np.zeros(len(words))
    labels = np.full(len(words), -1, np.int32)
    counts[word_indices] = entries["count"].to_numpy()
    labels[word_indices] = entries["label"].fill_null(-1).to_numpy()
    unlabeled = np.flatnonzero(labels < 0)
    labels[unlabeled] = label_by_suffix[
        assign_suffix_buckets(words.take(unlabeled), len(label_by_suffix))
    ]
    return _TokenizedBatch(
        words,
        encoded.indices.to_numpy(),
        tokens_by_text.offsets.to_numpy(),
        counts,
        labels,
    )


def _build_rare_word_fields(batch: _TokenizedBatch) -> dict[str, pa.ListArray]:
    """Build the per-text fields needed to resolve rare words with a join.

    ``rare`` lists the distinct rare words, ``by_ending`` their suffix fallback labels, and ``pairs``
    the flattened bigrams that contain a rare word. Each element of ``pairs`` is either a label or
    ``~index``, a placeholder for the word at that index in ``rare``.
    """
    words, tokens, offsets, counts, labels = batch
    rare_positions = np.flatnonzero((counts == 0)[tokens])
    text_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
    keys, entry_indices, occurrences = np.unique(
        text_indices * len(words) + tokens[rare_positions],
        return_inverse=True,
        return_counts=True,
    )
    entry_text_indices, word_indices = np.divmod(keys, len(words))
    entry_offsets = np.searchsorted(entry_text_indices, np.arange(len(offsets)))
    next_labels = labels[tokens]
    next_labels[rare_positions] = ~(entry_indices - entry_offsets[text_indices])
    prev_labels = np.roll(next_labels, 1)
    prev_labels[offsets[:-1]] = next_labels[offsets[1:] - 1]
    unresolved = np.flatnonzero((prev_labels < 0) | (next_labels < 0))
    pairs = np.column_stack([prev_labels[unresolved], next_labels[unresolved]]).ravel()
    entries = pa.StructArray.from_arrays(
        [words.take(word_indices), occurrences], ["word", "times"]
    )
    return {
        "rare": pa.ListArray.from_arrays(entry_offsets, entries),
        "by_ending": pa.ListArray.from_arrays(entry_offsets, labels[word_indices]),
        "pairs": pa.ListArray.from_arrays(
            2 * np.searchsorted(unresolved, offsets), pairs
        ),
    }


def _explode_rare_words(df: DataFrame) -> DataFrame:
    entries = df.select("row", F.posexplode("rare").alias("place", "entry"))
    return entries.select("row", "place", "entry.*")


def _collect_rare_word_labels(label: Column) -> Column:
    """Aggregate the index and label of each of a row's rare words that has a non-null label."""
    return F.collect_list(F.when(label.isNotNull(), F.struct("place", label))).alias(
        "joined"
    )


def _resolve_rare_word_pairs(
    rare_fields: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and both labels of each bigram that contains a rare word.

    Placeholders resolve to their ``joined`` label, falling back to the suffix label.
    """
    suffix_labels, pairs, joined = rare_fields.flatten()
    entry_offsets = suffix_labels.offsets.to_numpy() - suffix_labels.offsets[0].as_py()
    labels = suffix_labels.flatten().to_numpy().copy()
    entry_indices, joined_labels = (
        field.to_numpy() for field in joined.flatten().flatten()
    )
    labels[entry_offsets[joined.value_parent_indices().to_numpy()] + entry_indices] = (
        joined_labels
    )
    row_indices = pairs.value_parent_indices().to_numpy()
    pair_labels = pairs.flatten().to_numpy().copy()
    is_unresolved = pair_labels < 0
    pair_labels[is_unresolved] = labels[
        entry_offsets[row_indices[is_unresolved]] + ~pair_labels[is_unresolved]
    ]
    return row_indices[::2], pair_labels[::2], pair_labels[1::2]
