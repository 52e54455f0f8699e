"""Queries that run each corpus operator on ``documents`` and return compact, comparable results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.llm.class_lm import fit_class_model, score_texts
from harvestlake.llm.documents import in_fold, read_documents, read_labels
from harvestlake.llm.exact_dedup import find_duplicate_groups
from harvestlake.llm.language_id import fit_language_filters, identify_languages
from harvestlake.llm.packing import split_into_pieces, pack_pieces
from harvestlake.llm.pii import detect_pii
from harvestlake.llm.quality_classifier import fit_quality_model, score_quality
from harvestlake.llm.secret_scan import find_secrets
from harvestlake.llm.sentence_pieces import encode_texts
from harvestlake.llm.simhash import find_near_duplicate_groups
from harvestlake.llm.token_ids import ID_BYTES, resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return their positions and checksums."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_texts(
        docs, resolve_tokenizer_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 10)
    model = fit_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets and linked credential parts found in each document."""
    return _summarize_spans(
        find_secrets(read_documents(spark, data_dir)), ["assign", "access", "hex"]
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return find_duplicate_groups(read_documents(spark, data_dir)).drop("text_hash")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's email and IP addresses and card, account and phone numbers."""
    detections = detect_pii(read_documents(spark, data_dir))
    return _summarize_spans(detections, ["email", "ip", "card", "phone"])


def _summarize_spans(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans of ``base_kinds``, and format all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
