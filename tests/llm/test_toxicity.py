import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import toxicity
from cartilha.llm.recurrent import ForwardPass, init_weights
from cartilha.llm.toxicity_model import WINDOW_WORDS, ToxicityModel, TrainingConfig, fit
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, generate_words, count_rows_by

LABELS = "doc_id long, toxic int"
# Synthetic insults that stand in for toxic words.
INSULTS = ["grumblewort", "grumblesnout", "grumblefink", "zorkhead"]


def text(seed: int, is_toxic: bool, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    words = generate_words(seed, 20 + seed % 150, vocabulary=3000)
    for _ in range(3 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = [(n, text(n, n % 5 == 0), None) for n in range(400)] + EDGE_CASE_DOCUMENTS
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [(None, 1), (9001, 1), (9007, None), (5, 1)]
    return toxicity.train_toxicity(frame(spark, docs), frame(spark, labels, LABELS))


def test_scores_held_out_and_edge_case_documents(spark, model):
    rows = [
        (n, text(n, n % 2 == 0), None) for n in range(1000, 1300)
    ] + EDGE_CASE_DOCUMENTS
    scored = toxicity.score_toxicity(frame(spark, rows), model).collect()
    assert count_rows_by(scored, "doc_id") == Counter(row[:1] for row in rows)
    assert all(0 <= row.score <= 1 for row in scored)
    scores = {row.doc_id: row.score for row in scored}
    assert sum((scores[n] >= 0.5) == (n % 2 == 0) for n in range(1000, 1300)) >= 294
    assert scores[9001] == scores[9002] == scores[9003] == 0


@pytest.mark.parametrize("at", [0, 47, 63, 25_000, 50_000])
def test_detects_insult_at_any_position_in_long_text(model, at):
    clean_words = generate_words(7, 50_000, vocabulary=3000)
    texts = [
        " ".join(clean_words),
        " ".join([*clean_words[:at], "Zorkhead!", "GRUMBLEFINK,", *clean_words[at:]]),
    ]
    scores, window_starts = model.score(pa.array(texts))
    assert scores[0] < 0.5 < scores[1] and -2 < at - window_starts[1] < WINDOW_WORDS


def test_character_features_generalize_to_unseen_spellings(model):
    scores, _ = model.score(
        pa.array([text(n, True, ["grumbleworts"]) for n in range(2000, 2020)])
    )
    assert (scores > 0.5).all()


def test_training_sample_respects_limits_without_truncating_texts(spark, monkeypatch):
    def count_by_length_and_label(texts: list[str], labels: list[bool], _) -> Counter:
        return Counter(zip(map(len, texts), labels))

    monkeypatch.setattr(toxicity, "fit", count_by_length_and_label)
    docs = frame(
        spark, [(n, f"{n:0{100 if n % 2 else 10}d}", None) for n in range(200)]
    )
    labels = frame(spark, [(n, n % 2) for n in range(200)], LABELS)
    sample_counts = toxicity.train_toxicity(
        docs, labels, max_texts_per_label=20, max_bytes_per_label=550
    )
    assert sample_counts == {(100, True): 5, (10, False): 20}


def test_model_is_constant_when_a_class_is_missing(spark):
    untrained = toxicity.train_toxicity(frame(spark, []), frame(spark, [], LABELS))
    assert toxicity.score_toxicity(frame(spark, []), untrained).collect() == []
    assert untrained.score(pa.array(["word"]))[0] < 0.5
    assert (
        fit(["zorkhead"], [True], TrainingConfig()).score(pa.array(["word"]))[0] > 0.5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {name: weight.shape for name, weight in init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 2, 3))
    d_logits = np.array([1.0, -2.0])
    mask = np.arange(5)[:, None] < [5, 3]
    gradients, d_inputs = ForwardPass(weights, inputs, mask, learn=True).gradients(
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                ForwardPass(weights, inputs, mask).logits @ d_logits - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)
