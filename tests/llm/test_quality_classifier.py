import numpy as np
import pyarrow.parquet as pq
import pytest

from harvestlake.llm import quality_classifier, queries
from harvestlake.llm.additive_model import fit_additive_model
from harvestlake.llm.characters import character_kinds
from harvestlake.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    return " ".join(word + "$$$" for word in generate_text(seed).split())


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(n) if n % 3 else generate_corrupted_text(n))
        for n in range(100, 250)
    ]
    labels = [(n, int(n % 3 > 0)) for n, _ in rows] + [
        (1, None),
        (None, 0),
        (7, 1),
        (7, 1),
        (0, 0),
    ]
    return documents(spark, rows + edge_case_rows()), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_predicts_labels_of_held_out_documents(spark, given):
    labels = pq.read_table(f"{given}/labels.parquet").to_pandas()
    predictions = queries.quality_scores(spark, given).toPandas()
    held_out = predictions[predictions.held_out].merge(labels, on="doc_id")
    assert (
        len(predictions) == 1000
        and (held_out.predicted == held_out.quality).mean() > 0.96
    )


def test_pairwise_interactions_learn_xor():
    features = np.random.default_rng(1).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def accuracy(model):
        return ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean()

    main_effects_model = fit_additive_model(
        features[:2000], labels[:2000], interactions=0
    )
    interaction_model = fit_additive_model(
        features[:2000], labels[:2000], interactions=1
    )
    assert (1, 3) in interaction_model.tables and accuracy(
        main_effects_model
    ) < 0.6 < 0.9 < accuracy(interaction_model)


def test_text_features_match_hand_computed_values():
    features = extract_text_features("Go go GO!\nGo go GO!\n#1", character_kinds())
    expected = {
        "distinct_word_share": 3 / 7,
        "stutter_share": 2 / 7,
        "repeated_pair_share": 2 / 7,
        "repeated_triple_share": 1 / 7,
        "repeated_line_share": 1 / 3,
        "upper_case_share": 6 / 12,
        "symbol_share": 1 / 16,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_scores_every_row(spark, rows, model):
    predictions = score_quality(documents(spark, rows), model).collect()
    assert sorted(repr(row.doc_id) for row in predictions) == sorted(
        repr(row[0]) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )


def test_filter_keeps_clean_rows_with_all_columns(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(1)),
            (1, generate_text(1)),
            (2, generate_corrupted_text(2)),
            (None, generate_text(3)),
        ],
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in docs.exceptAll(filtered_df).collect()] == [2]


def test_training_sample_is_bounded_and_deterministic(training, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_additive_model", lambda features, labels: features
    )
    docs, labels = training
    first_sample = fit_quality_model(docs, labels, sample_rows=20)
    second_sample = fit_quality_model(docs.repartition(5), labels, sample_rows=20)
    assert len(first_sample) == 20 and (first_sample == second_sample).all()


def test_model_without_labels_returns_neutral_score_and_drops_no_rows(spark):
    docs = documents(spark, [(1, "text")])
    model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(docs, model).first().score == 0.5
    assert drop_low_quality(docs, model).count() == 1
