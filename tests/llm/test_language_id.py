import random

import pyarrow.parquet as pq
import pytest

from harvestlake.llm import queries
from harvestlake.llm.language_id import fit_language_filters, identify_languages
from tests.llm.corpus import documents, generate_text


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def identify(spark, filters, texts):
    predictions_df = identify_languages(
        documents(spark, list(enumerate(texts))), filters
    )
    return [(row.lang_pred, row.score) for row in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def filters(spark):
    train_rows = [
        (generate_text(n, 300, lang), lang)
        for n, lang in enumerate(["aa"] * 20 + ["bb", "cc"] * 4)
    ]
    edge_cases = [(None, "aa"), ("123", "digits"), (generate_text(0), None)]
    return fit_language_filters(create_labelled_df(spark, train_rows + edge_cases))


def test_predicts_language_of_held_out_documents(spark, given):
    ground_truth = pq.read_table(f"{given}/documents.parquet").to_pandas()
    predictions = (
        queries.predicted_languages(spark, given)
        .toPandas()
        .merge(ground_truth, on="doc_id")
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(ground_truth)
        and (held_out.lang_pred == held_out.lang).mean() > 0.98
    )


def test_only_texts_without_letters_are_undetermined(spark, rows, filters):
    rows += [(0, "12 + 3 🙂 ́"), (0, "a")] * bool(rows)
    predictions = identify_languages(documents(spark, rows), filters).collect()
    expected = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    actual = [(row.doc_id, row.lang_pred in filters.languages) for row in predictions]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_prediction_uses_full_text_and_mixed_languages_score_lower(spark, filters):
    mixed_text = generate_text(50, 200, "aa") + generate_text(51, 300, "cc")
    monolingual, mixed, unknown = identify(
        spark, filters, [generate_text(52, lang="cc").upper(), mixed_text, "中文"]
    )
    assert filters.languages[0] == "aa" and sorted(filters.languages) == [
        "aa",
        "bb",
        "cc",
    ]
    assert monolingual[0] == mixed[0] == "cc" and monolingual[1] > 0.9 > 0.6 > mixed[1]
    assert unknown == ("aa", 0.0)


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    rng = random.Random(1)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=2500))
    train_df = create_labelled_df(
        spark, [(noise, "crowded"), (generate_text(1, 12, "cc"), "cc")]
    )
    filters = fit_language_filters(train_df, cell_bits=12)
    assert (filters.cells[0] & 1).mean() > 0.95
    predictions = identify(spark, filters, [generate_text(2, 3000, "cc")])
    assert predictions[0][0] == "cc"


def test_supports_more_languages_than_bits_in_a_byte(spark):
    texts = {
        f"l{n}": "".join(chr(0x4E00 + 20 * n + i) for i in range(20)) for n in range(20)
    }
    filters = fit_language_filters(
        create_labelled_df(spark, [(text, lang) for lang, text in texts.items()])
    )
    assert [lang for lang, _ in identify(spark, filters, texts.values())] == list(texts)


def test_empty_training_set_predicts_undetermined(spark):
    assert identify(
        spark, fit_language_filters(create_labelled_df(spark, [])), ["word"]
    ) == [("und", 0.0)]
