import random
from collections import Counter

import pytest

from cartilha.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_words,
    count_rows_by,
    tokenize,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_signals(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_host_documents(host: str | None, clean: int, junk: int) -> list[tuple]:
    """Build document rows for one host. Low-quality documents have negative IDs."""
    return [
        *((n, " ".join(generate_words(n, 60)), host) for n in range(1, clean + 1)),
        *((-n, "$$$ ".join(generate_words(n, 60)), host) for n in range(1, junk + 1)),
    ]


def test_signals_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        *("".join(rng.choices("aA#é \n\r", k=length)) for length in range(0, 600, 6)),
        *(" ".join(generate_words(1, length)) for length in (49, 50)),
        *(
            " ".join(generate_words(1, 15) * 2 + generate_words(2, length))
            for length in (29, 30)
        ),
        *("a " * length for length in (3, 4, 100_000)),
        " ".join(generate_words(3, 150_000, vocabulary=90)),
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + EDGE_CASE_DOCUMENTS
    evaluated_df = quality.evaluate_quality_by_host(frame(spark, rows))
    actual = evaluated_df.collect()
    assert count_rows_by(actual, "doc_id", *SIGNALS) == Counter(
        (n, *expected_signals(text)) for n, text, _ in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_rule_failure_penalty_depends_on_host(spark, without_broadcasts):
    rows = [
        *make_host_documents("farm", clean=6, junk=54),
        *make_host_documents("library", clean=400, junk=1),
        *make_host_documents("tiny", clean=1, junk=2),
        *make_host_documents(None, clean=1, junk=30),
        *(
            row
            for n in range(8)
            for row in make_host_documents(f"usual{n}", clean=24, junk=6)
        ),
    ]
    docs = frame(spark, rows)
    accepted_df = quality.drop_rejected(docs)
    assert accepted_df.columns == docs.columns
    assert Counter((row.source, row.doc_id > 0) for row in accepted_df.collect()) == {
        ("library", True): 400,
        ("library", False): 1,
        ("tiny", True): 1,
        (None, True): 1,
        **{(f"usual{n}", True): 24 for n in range(8)},
    }


def test_fitted_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(2)
    sizes = [rng.choice([1, 3, 20, 100]) for _ in range(4000)]
    counts = [
        ("rule", size, rng.binomialvariate(size, rng.betavariate(2, 8)))
        for size in sizes
    ]
    prior = quality.fit_beta_priors(
        frame(spark, counts, "rule string, documents long, failures long")
    )
    assert prior.first()[1:] == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(10, rel=0.25),
    )


def test_handles_empty_input(spark):
    assert quality.drop_rejected(frame(spark, [])).collect() == []
