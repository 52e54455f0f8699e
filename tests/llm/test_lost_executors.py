"""Check that results that depend on shuffles are recomputed identically after shuffle file loss."""

import pytest

from harvestlake.llm.packing import split_into_pieces, pack_pieces
from harvestlake.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from harvestlake.llm.secret_scan import find_secrets
from harvestlake.llm.sentence_pieces import encode_texts
from harvestlake.llm.token_ids import resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text

OPERATORS = {
    "packing": lambda docs: pack_pieces(
        split_into_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    ),
    "secrets": find_secrets,
    "sentence pieces": lambda docs: encode_texts(
        docs, resolve_tokenizer_path(PIECE_MODEL)
    ),
}


def simulate_executor_loss(spark):
    """Unregister all shuffle map outputs of the local session's only executor."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_executor_loss(spark, name):
    # The credentials are synthetic test data.
    rows = [
        (n % 50, f"{generate_text(n % 70)} user=ann pwd=x{n % 70}") for n in range(400)
    ]
    result_df = OPERATORS[name](documents(spark, rows))
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected and len(expected) == len(rows)
