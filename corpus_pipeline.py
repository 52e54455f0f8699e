"""From raw documents to packed training tokens: filter, deduplicate, redact, pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input columns, regardless of their names. All stages treat null
text as empty, process text of any length without truncation, accept null ids, and return an empty
result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from harvestlake.folders import materialize, staging_area
from harvestlake.llm.documents import in_fold, read_documents, read_labels
from harvestlake.llm.exact_dedup import drop_exact_duplicates
from harvestlake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from harvestlake.llm.pii import redact_pii
from harvestlake.llm.quality_classifier import drop_low_quality, fit_quality_model
from harvestlake.llm.queries import WORD_TOKENIZER
from harvestlake.llm.simhash import drop_near_duplicates
from harvestlake.llm.token_ids import resolve_tokenizer_path
from harvestlake.session import create_cluster_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.7, using the same model as the ``quality_scores`` query.

    The model is trained on the labelled documents in ``sf_dir``. If there are none, no rows are
    dropped. Duplicate rows are either all kept or all dropped.
    """
    train_labels = read_labels(spark, sf_dir).filter(~in_fold(2, 4))
    return drop_low_quality(
        docs, fit_quality_model(read_documents(spark, sf_dir), train_labels)
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts by SimHash (Hamming distance <= 3) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_pii(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, split it into pieces of token ``ids`` and assign them to sequences."""
    return pack_pieces(split_into_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with staging_area(spark) as staging_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), staging_dir)
        # Packing materializes its own pieces, so its result stays valid after staging cleanup.
        return packing_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, and write one row per training sequence."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(create_cluster_session(), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
