import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from harvestlake.llm.queries import WORD_TOKENIZER
from harvestlake.llm.token_ids import pack_ids, resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text, write_corpus


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus: clean texts, spam, exact and near duplicates, and an email address."""
    clean_rows = [(n, generate_text(n, words=100 + 25 * n)) for n in range(60)]
    spam_rows = [(100 + n, "BUY!! NOW!! " * (50 + 25 * n)) for n in range(30)]
    base_text = clean_rows[-1][1]
    duplicate_and_pii_rows = [
        (200, clean_rows[5][1]),
        (
            201,
            base_text.replace(
                base_text.split()[3], base_text.split()[3].capitalize(), 1
            )
            + " Ka.",
        ),
        (202, generate_text(202, 400) + " ann@mail.example"),
    ]
    labels = [(n, 1) for n, _ in clean_rows] + [(n, 0) for n, _ in spam_rows]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        clean_rows + spam_rows + duplicate_and_pii_rows,
        labels,
    )


def test_pipeline_applies_every_stage(spark, planted, tmp_path):
    corpus_pipeline.main([planted, f"{tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == [
        *range(60),
        202,
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    redacted = tokenizer.encode(
        generate_text(202, 400) + " <EMAIL>", add_special_tokens=False
    )
    assert any(pack_ids([*redacted.ids, 1]) in row.ids for row in sequences)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, rows, planted, name, stage):
    docs = documents(spark, rows)
    result_df = stage(spark, docs, planted)
    ids = {row.doc_id for row in result_df.collect()}
    assert ids <= {doc_id for doc_id, _ in rows} and bool(ids) == bool(rows)
    assert result_df.dtypes == docs.dtypes or name == "best_fit_packing"
