import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.llm import class_lm
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, tokenize

WORD_CLASS_SIZES = {"article": 3, "noun": 150, "verb": 100}
WORD_CLASS_ORDER = ["article", "noun", "verb"]


def generate_sentences(
    seed: int, count: int, class_order: list[str] = WORD_CLASS_ORDER
) -> str:
    """Generate synthetic text that cycles through three word classes in the given order."""
    rng = random.Random(seed)
    return " ".join(
        f"{word_class}{int(WORD_CLASS_SIZES[word_class] * rng.random() ** 2)}"
        for word_class in class_order * count
    )


ROWS = [
    *((n, generate_sentences(n, 30), "train") for n in range(200)),
    (200, generate_sentences(200, 20_000), "train"),
    (300, generate_sentences(300, 200), "test"),
    (301, generate_sentences(300, 200, WORD_CLASS_ORDER[::-1]), "test"),
    (302, "never seen before", "test"),
    (303, "article0 noun140 verb95 " * 20, "test"),
    (304, "article0 verb95 noun140 " * 20, "test"),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.fixture(scope="module")
def scored(spark) -> list:
    config = class_lm.ClusteringConfig(classes=6, frequent_words=20, sweeps=2)
    docs_df = frame(spark, ROWS)
    is_held_out = F.col("source") == "test"
    scores_df = class_lm.score_with_class_model(
        docs_df, is_held_out, config, block_bytes=100_000
    )
    return scores_df.collect()


def test_counts_and_base_scores_match_unigram_reference(scored):
    tokenized_docs = [[*tokenize(text, lower=True), None] for _, text, _ in ROWS]
    counts = Counter(
        token
        for row, tokens in zip(ROWS, tokenized_docs)
        if row[2] != "test"
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            row[0] or -1,
            row[2] == "test",
            len(tokens),
            sum(token in counts for token in tokens),
        )
        + (
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for row, tokens in zip(ROWS, tokenized_docs)
    ]
    actual = sorted((row.doc_id or -1, *row[1:6]) for row in scored)
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-10)
    assert all(math.isfinite(row.score) and row.score < 0 for row in scored)


def test_word_classes_capture_grammar_of_held_out_text(scored):
    by_id = {row.doc_id: row for row in scored}
    gain = (by_id[300].score - by_id[300].base_score) / by_id[300].n_tokens
    assert gain == pytest.approx(math.log10(3), abs=0.03)
    assert by_id[301].perplexity > 10 * by_id[300].perplexity
    assert by_id[302].perplexity > by_id[300].perplexity


def test_rare_words_are_assigned_classes(scored):
    by_id = {row.doc_id: row for row in scored}
    assert by_id[304].perplexity > 10 * by_id[303].perplexity


def test_exchange_clustering_converges_to_local_optimum():
    def log_likelihood(assignments: np.ndarray) -> float:
        one_hot = np.eye(5)[assignments]
        class_bigrams = one_hot.T @ bigrams @ one_hot
        counts = class_bigrams[class_bigrams > 0]
        totals = class_bigrams.sum(0)[class_bigrams.sum(0) > 0]
        return (counts * np.log(counts)).sum() - 2 * (totals * np.log(totals)).sum()

    token_ids = np.random.default_rng(1).zipf(1.3, 3000) % 20
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    assignments = class_lm.run_exchange_clustering(bigrams, 5)
    moves = (
        np.where(np.arange(20) == w, c, assignments)
        for w in range(2, 20)
        for c in range(2, 5)
    )
    assert max(map(log_likelihood, moves)) <= log_likelihood(assignments) + 1e-5


def test_smoothed_transitions_are_probability_distributions():
    trigrams = np.random.default_rng(1).poisson(0.3, (6, 6, 6)).astype(float)
    transitions, _ = class_lm.compute_smoothed_transitions(trigrams)
    assert (transitions > 0).all() and np.allclose(transitions.sum(-1), 1)


def test_handles_empty_training_set(spark):
    assert class_lm.score_with_class_model(frame(spark, [])).collect() == []
    rows = class_lm.score_with_class_model(
        frame(spark, [(1, "a b")]), F.lit(True)
    ).collect()
    assert rows == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
