import random
from collections import Counter
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartilha.llm import passages, seed_search
from cartilha.llm.chaining import GAP_COST, Anchor, align_chain, build_chains
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_words,
    count_rows_by,
    tokenize,
)

no_deadline = settings(deadline=None, database=None)
PASSAGE = generate_words(1, 50)
FUZZY = generate_words(2, 120)
SHADOWED = generate_words(3, 50)
LONG = generate_words(4, 40_000)


def within(seed: int, passage: list[str]) -> str:
    return " ".join(
        generate_words(1000 + seed, 30) + passage + generate_words(2000 + seed, 30)
    )


def with_edits(words: list[str]) -> list[str]:
    """Replace every twelfth word, insert two and delete three, so no long exact match remains."""
    words = [
        f"other{n}" if n % 12 == 8 and n < 110 else word for n, word in enumerate(words)
    ]
    return words[:40] + ["two", "more"] + words[40:74] + words[77:]


TEXTS = {
    **{n: within(n, PASSAGE) for n in range(10, 70)},
    70: within(70, PASSAGE[:49]),
    71: "Ünïcödé 😀 first\n" + "\t ".join(PASSAGE).upper() + "\n\nlast",
    80: within(80, FUZZY),
    81: within(81, with_edits(FUZZY)),
    82: within(
        82, [word if n % 12 < 7 else f"noise{n}" for n, word in enumerate(FUZZY)]
    ),
    90: within(90, SHADOWED[:49]),
    91: within(91, SHADOWED[1:]),
    92: within(92, SHADOWED),
    93: within(93, SHADOWED),
    94: within(94, generate_words(5, 80) * 2),
    95: " ".join(LONG),
    96: " ".join(LONG),
    97: "echo " * 60,
    98: "echo " * 20_000,
}


@pytest.fixture(scope="module")
def found(spark) -> list:
    rows = [(n, text, "a") for n, text in TEXTS.items()] + EDGE_CASE_DOCUMENTS
    return passages.find_repeated_passages(
        frame(spark, rows), block_bytes=30_000
    ).collect()


@pytest.fixture(scope="module")
def by_id(found) -> dict:
    return {row.doc_id: row for row in found}


def test_keeps_passage_only_in_first_document(by_id):
    assert by_id[10].text == TEXTS[10]
    for n in range(11, 70):
        (passage,) = by_id[n].passages
        assert by_id[n].text == within(n, []) and passage[2:] == (50, 0, 10)


def test_ignores_case_and_whitespace_and_reports_character_offsets(by_id):
    (passage,) = by_id[71].passages
    assert TEXTS[71][passage.start : passage.end] == "\t ".join(PASSAGE).upper()
    assert by_id[71].text == "Ünïcödé 😀 first\nlast"


def test_removes_entire_near_duplicate_passage(by_id):
    assert by_id[81].text == within(81, [])
    assert [passage[2:] for passage in by_id[81].passages] == [(119, 9 + 2 + 3, 80)]


def test_detects_duplicate_despite_earlier_partial_matches(by_id):
    assert (
        by_id[93].text == within(93, []) and by_id[93].passages[0].source_doc_id == 92
    )


def test_removes_all_words_from_duplicate_documents_and_single_word_runs(by_id):
    assert [by_id[n].n_removed_words for n in (95, 96, 97, 98)] == [
        0,
        40_000,
        0,
        20_000,
    ]


def test_preserves_short_low_identity_and_intra_document_repeats_and_edge_cases(
    found, by_id
):
    assert all(
        by_id[n].text == TEXTS[n] and not by_id[n].passages
        for n in (70, 82, 91, 92, 94)
    )
    edge_case_rows = [row for row in found if row.doc_id not in TEXTS]
    assert count_rows_by(edge_case_rows, "doc_id", "text") == Counter(
        row[:2] for row in EDGE_CASE_DOCUMENTS
    )


def test_removes_passages_meeting_min_identity_regardless_of_edit_positions(spark):
    # The passages and the edits to their copies are synthetic.
    rng, cases = random.Random(5), []
    for length, percent in product((50, 60, 75, 100), (10, 15, 20)):
        n_edits = length * percent // 100
        cases += [
            (length, rng.sample(range(1, length - 1), n_edits), "changed")
            for _ in range(20)
        ]
    for step, edit_type in product((5, 6, 7, 8), ("changed", "added", "dropped")):
        cases.append((69, range(step - 1, 68, step), edit_type))
    rows, copy_lengths = [], {}
    for n, (length, edit_positions, edit_type) in enumerate(cases):
        words = generate_words(10_000 + n, length)
        copy = []
        for i, word in enumerate(words):
            replacement = {
                "changed": [f"x{n}"],
                "added": [f"x{n}", word],
                "dropped": [],
            }[edit_type]
            copy += replacement if i in edit_positions else [word]
        rows += [
            (2 * n, within(n, words)),
            (2 * n + 1, " ".join(["before", *copy, "after"])),
        ]
        copy_lengths[2 * n + 1] = len(copy)
    result = {
        row.doc_id: row
        for row in passages.find_repeated_passages(frame(spark, rows)).collect()
    }
    assert {n for n, row in result.items() if row.passages} == set(copy_lengths)
    assert all(
        result[n].text.startswith("before") and result[n].text.endswith("after")
        for n in copy_lengths
    )
    # A prefix or suffix with more edits than matches may be excluded from the passage.
    assert sum(row.n_removed_words for row in result.values()) >= 0.98 * sum(
        copy_lengths.values()
    )


@pytest.mark.parametrize("part_rows", [8, 2048])
def test_detects_near_duplicates_despite_earlier_partial_matches(
    spark, monkeypatch, part_rows
):
    # The passage is synthetic, and each copy differs from it at word 35.
    monkeypatch.setattr(seed_search, "PART_ROWS", part_rows)
    passage = generate_words(6, 70)
    texts = [passage[:40], passage[30:]] * 10 + [passage]
    texts += [[*passage[:34], f"name{n}", *passage[35:]] for n in range(10)]
    docs = frame(spark, [(n, within(n, words)) for n, words in enumerate(texts)])
    actual = {
        row.doc_id: row.text for row in passages.find_repeated_passages(docs).collect()
    }
    assert actual == {
        n: within(n, words if n <= 20 else []) for n, words in enumerate(texts)
    }


def test_exact_matching_equals_brute_force(spark):
    rng = random.Random(3)
    pool = generate_words(9, 1500, vocabulary=6)
    starts = [[rng.randrange(len(pool)) for _ in range(4)] for _ in range(80)]
    texts = [
        [word for i in doc_starts for word in pool[i : i + rng.randrange(30)]]
        for doc_starts in starts
    ]
    texts += [["a", "b", "c"][: 1 + n % 3] * (4 + n) for n in range(20)]
    seen, expected = set(), {}
    for n, words in enumerate(texts):
        windows = [tuple(words[i : i + 12]) for i in range(len(words) - 11)]
        removed = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(12)
        }
        expected[n] = [word for i, word in enumerate(words) if i not in removed]
        seen.update(windows)
    docs = frame(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    exact_config = passages.MatchConfig(min_words=12, min_identity=1.0, seed_words=4)
    result = passages.find_repeated_passages(
        docs, exact_config, block_bytes=4000
    ).collect()
    assert {row.doc_id: tokenize(row.text) for row in result} == expected


def test_drop_repeated_passages_preserves_schema_and_drops_emptied_documents(spark):
    rows = [(1, within(1, PASSAGE), "a")] * 2 + [
        (None, within(2, PASSAGE), "b"),
        (3, None, None),
    ]
    docs = frame(spark, rows).withColumn("n_chars", F.lit(-1))
    deduplicated_df = passages.drop_repeated_passages(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert count_rows_by(
        deduplicated_df.collect(), "doc_id", "text", "source", "n_chars"
    ) == {
        (1, within(1, PASSAGE), "a", -1): 1,
        (None, within(2, []), "b", len(within(2, []))): 1,
        (3, None, None, -1): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert passages.find_repeated_passages(frame(spark, rows)).count() == len(rows)


@no_deadline
@given(
    st.lists(
        st.builds(Anchor, *[st.integers(0, 200)] * 2, st.integers(1, 20)), min_size=1
    )
)
def test_best_chain_matches_quadratic_search(anchors):
    def step_score(a: Anchor, b: Anchor) -> float:
        gaps = b.target - a.target - a.length, b.source - a.source - a.length
        return b.length - GAP_COST * sum(gaps) if min(gaps) >= 0 else float("-inf")

    anchors, best_scores = sorted(anchors), []
    for anchor in anchors:
        best_scores.append(
            max(
                [
                    anchor.length,
                    *(s + step_score(a, anchor) for a, s in zip(anchors, best_scores)),
                ]
            )
        )
    chains = list(build_chains(anchors))
    assert chains[0][0].length + sum(
        step_score(*pair) for pair in pairwise(chains[0])
    ) == max(best_scores)
    assert sorted(anchor for chain in chains for anchor in chain) == anchors


@no_deadline
@given(*[st.lists(st.integers(0, 3), max_size=8)] * 2)
def test_gap_alignment_matches_edit_distance(target_gap, source_gap):
    @cache
    def edit_distance(m: int, n: int) -> int:
        if not m or not n:
            return m + n
        substitution_cost = edit_distance(m - 1, n - 1) + (
            target_gap[m - 1] != source_gap[n - 1]
        )
        return min(
            substitution_cost, edit_distance(m - 1, n) + 1, edit_distance(m, n - 1) + 1
        )

    prefix = list(range(100, 140))
    suffix = list(range(200, 240))
    chain = [Anchor(0, 0, 40), Anchor(40 + len(target_gap), 40 + len(source_gap), 40)]
    (alignment,) = align_chain(
        chain, prefix + target_gap + suffix, prefix + source_gap + suffix, 0.8
    )
    assert (alignment.start, alignment.end) == (0, 80 + len(target_gap))
    assert alignment.edits == edit_distance(len(target_gap), len(source_gap))
