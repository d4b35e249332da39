from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest

from cartilha.llm import jaccard
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    frame,
    generate_words,
    connected_component_ids,
    count_rows_by,
    tokenize,
)


def shingles(text: str | None, width: int) -> set:
    words = tokenize(text, lower=True)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def all_links(shingle_sets: list[set], threshold: str) -> dict[tuple[int, int], float]:
    min_similarity = Fraction(threshold)
    return {
        (m, n): overlap / union
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (union := len(a) + len(b) - overlap)
    }


def brute_force_clusters(rows: list[tuple], width: int, threshold: str) -> Counter:
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            connected_component_ids(ids, all_links(shingle_sets, threshold)),
        )
    )


def build_corpus() -> list[tuple]:
    """Build near-threshold clusters, with and without their original, and near-duplicate chains."""
    base = generate_words(1, 90)
    omitted_base = generate_words(2, 120)
    long_doc = generate_words(3, 30_000)
    texts = [base] * 20 + [
        replace_random_words(base, n, 1 + n % 3, choices=2) for n in range(150)
    ]
    texts += [
        replace_random_words(omitted_base, n, 1 + n % 2, choices=1) for n in range(120)
    ]
    texts += [generate_words(4, 400)[start : start + 100] for start in range(0, 300, 6)]
    texts += [generate_words(5, 23)[:length] for length in (23, 20)] + [
        generate_words(6, 23)[:n] for n in (23, 19)
    ]
    texts += [generate_words(7, 60) + generate_words(100 + n, n) for n in range(25)]
    texts += [generate_words(200 + n, 40, vocabulary=2) for n in range(40)]
    texts += [
        replace_random_words(generate_words(300 + n, 50 + 5 * n), n, n_edits)
        for n in range(15)
        for n_edits in (0, 2)
    ]
    texts += [long_doc, replace_random_words(long_doc, 1, 100)]
    return [
        (1000 - n, " ".join(words), "a") for n, words in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS


def test_components_match_brute_force(spark):
    rows = build_corpus()
    actual = jaccard.jaccard_components(
        frame(spark, rows), 4, 0.85, block_bytes=60_000
    ).collect()
    assert count_rows_by(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(rows, 4, "0.85")


def test_components_match_brute_force_with_small_cells_and_tiles(
    spark, monkeypatch, without_broadcasts
):
    for name, value in {
        "SETS_PER_CELL": 2,
        "CELLS_PER_TILE": 16,
        "FIRST_PROBES": 4,
    }.items():
        monkeypatch.setattr(jaccard, name, value)
    rows = build_corpus()
    actual = jaccard.jaccard_components(frame(spark, rows)).collect()
    assert count_rows_by(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(rows, 5, "0.8")


def test_pairs_and_membership_expand_to_each_edge_exactly_once(spark):
    texts = [row[1] for row in build_corpus()]
    pairs_df, membership_df = jaccard.find_similar_pairs(
        frame(spark, list(enumerate(texts)))
    )
    members = defaultdict(list)
    for doc_id, set_id in sorted(membership_df.collect()):
        members[set_id].append(doc_id)
    actual = [
        (pair, 1.0) for doc_ids in members.values() for pair in combinations(doc_ids, 2)
    ]
    for a, b, similarity in pairs_df.collect():
        actual += [
            (tuple(sorted(pair)), similarity)
            for pair in product(members[a], members[b])
        ]
    assert sorted(actual) == list(
        all_links([shingles(text, 5) for text in texts], "0.8").items()
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    base = generate_words(1, 200)
    near_duplicates = [
        (n, " ".join(replace_random_words(base, n or 0, 1)), "a")
        for n in (7, 3, None, 5)
    ]
    docs_df = frame(spark, near_duplicates + EDGE_CASE_DOCUMENTS)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    expected = {row for row in EDGE_CASE_DOCUMENTS if row[0] != 9005} | {
        near_duplicates[1]
    }
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows_by(
        deduplicated_df.collect(), "doc_id", "text", "source"
    ) == Counter(expected)


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard.jaccard_components(frame(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard.jaccard_components(frame(spark, []), threshold=0)
