"""Text quality scoring with an additive model over language-agnostic features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.llm.additive_model import AdditiveModel, fit_additive_model
from harvestlake.llm.batches import batch_udf, text_bytes
from harvestlake.llm.characters import CharClass, character_kinds, code_points

SAMPLE_ROWS = 40_000
THRESHOLD = 0.7

FEATURE_NAMES = (
    "log_words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_triple_share",
    "log_words_per_line",
    "repeated_line_share",
    "stops_per_word",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` on at most ``sample_rows`` labelled documents.

    Sampling uses a hash of ``doc_id``, so it is deterministic. Features are extracted on the
    executors, so no text is collected to the driver. Null labels and labels with no matching
    document are ignored, and multiple labels for a document are averaged. With no usable labels,
    the model has no tables and scores every text 0.5.
    """
    labelled_df = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    extract_features = _make_feature_extractor()
    features_col = batch_udf(
        lambda texts: list(extract_features(texts)), "array<double>"
    )(text_bytes())
    with staging_area(docs.sparkSession) as staging:
        sampled_labels_df = _hash_sample(
            materialize(labelled_df, staging), sample_rows, "doc_id"
        )
        texts_df = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels_df), "doc_id"
        )
        examples_df = texts_df.select(
            "doc_id", "label", features_col.alias("signals")
        ).distinct()
        sample_df = _hash_sample(
            materialize(examples_df, staging), sample_rows, "doc_id", "signals"
        )
        train_table = sample_df.toArrow()
    features = (
        train_table["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_additive_model(features, train_table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` (0 to 1) and ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. The score depends only
    on the full text, regardless of length; null text is treated as empty. Null ids and duplicate
    rows each produce an output row. Empty input produces empty output; other columns are ignored.
    """
    scored_df = docs.select("doc_id", _quality_score_column(model).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows scoring below ``threshold``, keeping all columns. An empty model drops nothing."""
    return (
        docs.filter(_quality_score_column(model) >= threshold) if model.tables else docs
    )


def extract_text_features(text: str, char_classes: np.ndarray) -> dict[str, float]:
    """Compute the features listed in ``FEATURE_NAMES`` for one text.

    ``char_classes`` is the lookup table from :func:`character_kinds`. Ratios with a zero
    denominator are 0.
    """
    class_counts = np.bincount(
        char_classes.take(code_points(text), mode="clip"), minlength=len(CharClass)
    )
    num_letters = (
        class_counts[CharClass.LOWER]
        + class_counts[CharClass.UPPER]
        + class_counts[CharClass.MARK]
    )
    num_non_space = max(len(text) - class_counts[CharClass.SPACE], 1)
    lines = [line for line in map(str.strip, text.split("\n")) if line]

    words = text.lower().split()
    word_counts = Counter(words)
    num_words = max(len(words), 1)
    frequencies = np.fromiter(word_counts.values(), np.int64, len(word_counts))
    lengths = np.fromiter(map(len, word_counts), np.int64, len(word_counts))
    word_to_id = dict(zip(word_counts, range(len(word_counts))))
    word_ids = np.fromiter(map(word_to_id.__getitem__, words), np.int64, len(words))
    bigrams = word_ids[:-1] * len(word_counts) + word_ids[1:]
    trigrams = bigrams[:-1] * len(word_counts) + word_ids[2:]
    return {
        "log_words": log1p(len(words)),
        "word_length": frequencies @ lengths / num_words,
        "short_word_share": frequencies @ (lengths <= 3) / num_words,
        "long_word_share": frequencies @ (lengths >= 20) / num_words,
        "distinct_word_share": len(word_counts) / num_words,
        "top_word_share": (frequencies.max(initial=1) - 1) / num_words,
        "stutter_share": _count_consecutive_repeats(word_ids) / num_words,
        "repeated_pair_share": _count_consecutive_repeats(np.sort(bigrams)) / num_words,
        "repeated_triple_share": _count_consecutive_repeats(np.sort(trigrams))
        / num_words,
        "log_words_per_line": log1p(len(words) / max(len(lines), 1)),
        "repeated_line_share": (len(lines) - len(set(lines))) / max(len(lines), 1),
        "stops_per_word": class_counts[CharClass.STOP] / num_words,
        "letter_share": num_letters / num_non_space,
        "upper_case_share": class_counts[CharClass.UPPER] / max(num_letters, 1),
        "digit_share": class_counts[CharClass.DIGIT] / num_non_space,
        "punctuation_share": class_counts[CharClass.PUNCTUATION] / num_non_space,
        "symbol_share": class_counts[CharClass.SYMBOL] / num_non_space,
    }


def _hash_sample(df: DataFrame, limit: int, *columns: str) -> DataFrame:
    """Sample the ``limit`` rows with the lowest hash of ``columns``, sorting about twice as many."""
    uniform_hash = F.xxhash64(*columns) / 2.0**64 + 0.5
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(uniform_hash <= fraction).orderBy(uniform_hash).limit(limit)


def _count_consecutive_repeats(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])


def _make_feature_extractor() -> Callable[[pa.Array], np.ndarray]:
    """Build an executor-side function that maps a batch of texts to a feature matrix."""
    char_classes = character_kinds()

    def extract_features(texts: pa.Array) -> np.ndarray:
        rows = (
            extract_text_features(text.decode(errors="replace"), char_classes)
            for text in texts.to_pylist()
        )
        return np.array(
            [[row[name] for name in FEATURE_NAMES] for row in rows]
        ).reshape(-1, len(FEATURE_NAMES))

    return extract_features


def _quality_score_column(model: AdditiveModel) -> Column:
    extract_features = _make_feature_extractor()
    return batch_udf(
        lambda texts: model.probabilities(extract_features(texts)), "double"
    )(text_bytes())
