import random
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from harvestlake.llm import queries
from harvestlake.llm.class_lm import assign_suffix_buckets, fit_class_model, score_texts
from harvestlake.llm.word_classes import _find_misassigned_units, exchange_classes
from tests.llm.corpus import documents
from tests.support import assert_rows_equal

END_TOKEN = b""


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def test_scores_match_reference_model(spark, rows):
    train_rows = rows[::2]
    model = fit_class_model(
        documents(spark, train_rows), classes=6, endings=20, shared_counts=50
    )
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    words = [END_TOKEN, *{token for _, text in rows for token in tokenize_text(text)}]
    class_by_word = dict(
        zip(words, model.class_of_ending[assign_suffix_buckets(pa.array(words), 20)])
    )
    vocab_classes = {
        bytes(row.word): row["class"] for row in model.vocabulary.dropna().collect()
    }
    assert set(vocab_classes) == {word for word, count in counts.items() if count >= 10}
    class_by_word |= vocab_classes

    transition_counts = np.zeros((6, 6))
    class_totals = np.full(6, 0.1)
    for _, text in train_rows:
        for prev_word, next_word in pairwise([END_TOKEN, *tokenize_text(text)]):
            transition_counts[class_by_word[prev_word], class_by_word[next_word]] += 1
    for word, count in counts.items():
        class_totals[class_by_word[word]] += count + 0.1
    priors = (transition_counts.sum(axis=0) + 0.1) / (transition_counts.sum() + 0.6)
    n_successors = np.maximum((transition_counts > 0).sum(axis=1), 1)

    def build_expected_row(doc_id, text):
        tokens, score = tokenize_text(text), 0.0
        for prev_word, word in pairwise([END_TOKEN, *tokens]):
            a = class_by_word[prev_word]
            b = class_by_word[word]
            transition_prob = (
                transition_counts[a, b] + n_successors[a] * priors[b]
            ) / (transition_counts[a].sum() + n_successors[a])
            score += log10(transition_prob * (counts[word] + 0.1) / class_totals[b])
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        base_score = sum(
            log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    expected = [build_expected_row(*row) for row in rows]
    assert model.tokens == counts.total() and model.transitions.sum(
        axis=1
    ) == pytest.approx(1)
    for shared_counts in (30, 100_000):
        assert_rows_equal(
            score_texts(documents(spark, rows), model, shared_counts), expected
        )


def test_exchange_clustering_recovers_true_classes_across_blocks(spark):
    rng = random.Random(1)
    true_classes = [
        [unit for unit in range(60) if unit // 20 == class_id] for class_id in range(3)
    ]
    tokens = [rng.choice(true_classes[position % 3]) for position in range(9000)]
    bigram_counts = Counter(pairwise([tokens[-1], *tokens]))
    bigrams_df = spark.createDataFrame(
        [(*bigram, count) for bigram, count in bigram_counts.items()],
        "before int, after int, count long",
    )
    assignments, _ = exchange_classes(bigrams_df, 60, classes=3, block_units=25)
    assert (
        sorted(
            np.flatnonzero(assignments == class_id).tolist() for class_id in range(3)
        )
        == true_classes
    )


def test_finds_units_whose_reassignment_increases_likelihood():
    rng = np.random.default_rng(1)
    counts = rng.poisson(rng.random((40, 40)) ** 4 * 9)
    assignments = rng.integers(0, 5, 40)

    def compute_log_likelihood(unit, target):
        membership = np.eye(5)[np.where(np.arange(40) == unit, target, assignments)]
        transition_counts = membership.T @ counts @ membership
        bigram_term, unigram_term = (
            (n * np.log(np.maximum(n, 1))).sum()
            for n in (transition_counts, transition_counts.sum(axis=1))
        )
        return bigram_term - 2 * unigram_term

    best_classes = np.argmax(
        [
            [compute_log_likelihood(unit, target) for target in range(4)]
            for unit in range(40)
        ],
        1,
    )
    membership = np.eye(5)[assignments]
    off_diagonal = counts - np.diag(counts.diagonal())
    transition_counts = membership.T @ counts @ membership
    neighbour_counts = (off_diagonal.T @ membership, off_diagonal @ membership)
    misassigned = _find_misassigned_units(
        transition_counts,
        transition_counts.sum(axis=1),
        assignments,
        *neighbour_counts,
        counts.diagonal(),
    )
    assert misassigned.tolist() == np.flatnonzero(best_classes != assignments).tolist()


def test_context_separates_thousands_of_words_with_same_suffix(spark):
    texts = [f"the n{i}ing was v{i}ing" for i in range(2500)]
    model = fit_class_model(documents(spark, list(enumerate(texts * 10))), classes=5)
    swapped = [f"the v{i}ing was n{i}ing" for i in range(2500)]
    scored_df = score_texts(documents(spark, list(enumerate(texts + swapped))), model)
    scores = np.array([row.score for row in scored_df.orderBy("doc_id").collect()])
    assert (scores[:2500] > scores[2500:] + 1).all()


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(spark, given):
    scores = queries.language_model_scores(spark, given).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.25
    assert (held_out.score > held_out.base_score).mean() > 0.9
