from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cartilha.llm.embeddings import partition_by_tile, find_near_duplicate_vectors
from cartilha.llm.spherical_codes import (
    OCCUPANCY,
    list_decode,
    plan_codes,
    l2_normalize,
)
from tests.llm.corpus import frame, connected_component_ids, count_rows_by

SCHEMA = "vec_id long, embedding array<double>"


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def count_tile_pairs(
    spark, filters: list[list[int]], tile_vectors: int
) -> tuple[Counter, int]:
    """Tile the filters and return the comparison count per node pair and the total row count."""
    postings = [
        (node, filter_id) for filter_id, nodes in enumerate(filters) for node in nodes
    ]
    postings_df = spark.createDataFrame(postings, "node long, filter long")
    rows = partition_by_tile(
        postings_df.select("node").distinct(), postings_df, tile_vectors
    ).collect()
    tiles = defaultdict(list)
    for row in rows:
        tiles[row["filter"], row.low, row.high].append(row)
    pairs = Counter(
        frozenset([a.node, b.node])
        for members in tiles.values()
        for a, b in combinations(members, 2)
        if (a.low == a.high or a.part != b.part) and not set(a.earlier) & set(b.earlier)
    )
    return pairs, len(rows)


def expected_filter_pairs(filters: list[list[int]]) -> Counter:
    return Counter(
        {frozenset(pair) for nodes in filters for pair in combinations(nodes, 2)}
    )


def test_edges_match_brute_force_when_dense_cluster_spans_tiles(
    spark, without_broadcasts
):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(300, 24)))
    cluster = rotate_to_cosine(np.repeat(base[:1], 150, axis=0), 0.975, rng)
    vectors = np.vstack(
        [base, cluster, cluster[:20], 7 * rotate_to_cosine(base[:100], 0.96, rng)]
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    ids = rng.permutation(len(vectors)).tolist()
    components = connected_component_ids(ids, zip(*np.nonzero(adjacency)))

    vectors_df = frame(spark, list(zip(ids, vectors.tolist())), SCHEMA)
    actual = find_near_duplicate_vectors(
        vectors_df, recall=1 - 1e-7, tile_vectors=40
    ).collect()
    expected = Counter(zip(ids, adjacency.sum(1), components))
    assert count_rows_by(actual, "vec_id", "n_links", "component_id") == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    near = l2_normalize(rng.normal(size=(1000, 64)))
    far = l2_normalize(rng.normal(size=(300, 64)))
    vectors = np.vstack(
        [
            near,
            rotate_to_cosine(near, 0.950001, rng),
            far,
            rotate_to_cosine(far, 0.949999, rng),
        ]
    )
    vectors_df = frame(spark, list(enumerate(vectors.tolist())), SCHEMA)
    actual = find_near_duplicate_vectors(vectors_df).collect()
    degrees = np.array([row.n_links for row in sorted(actual)])
    assert degrees[:2000].mean() >= 0.98 and not degrees[2000:].any()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[
            (20, [1e300, 2e300]),
            (21, [1e-300, 2e-300]),
            (None, [1.0, 2.0]),
            (22, [1.0, 2.0, 0.0]),
        ],
        *[(30, [-3.0])] * 2,
        (None, [5.0]),
    ]
    actual = find_near_duplicate_vectors(frame(spark, rows, SCHEMA)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [
            *((n, 0, n, True) for n in range(12)),
            *[
                (20, 2, 20, True),
                (21, 2, 20, False),
                (None, 2, 20, False),
                (22, 0, 22, True),
            ],
            *[(30, 1, 30, True)] * 2,
            (None, 0, None, True),
        ]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(frame(spark, [], SCHEMA)).collect() == []


def test_pairs_sharing_a_filter_are_counted_exactly_once(spark):
    rng = np.random.default_rng(5)
    filters = [
        rng.choice(80, size, replace=False).tolist() for size in [*range(1, 30)] * 2
    ]
    filters += [[100, 101], [100, 101], filters[-1], filters[-1][:9]]
    assert count_tile_pairs(spark, filters, tile_vectors=4)[0] == expected_filter_pairs(
        filters
    )


def test_dense_cluster_is_self_joined_in_only_one_filter(spark):
    cluster = list(range(200))
    filters = [cluster, *(cluster[n:] for n in range(40)), [*cluster[5:], 999]]
    pairs, row_count = count_tile_pairs(spark, filters, tile_vectors=20)
    self_join_rows = 200 * 10
    outlier_join_rows = 195 + 11
    assert (
        pairs == expected_filter_pairs(filters)
        and row_count == self_join_rows + outlier_join_rows
    )


def test_list_decode_returns_exactly_the_codewords_above_threshold():
    scores = np.random.default_rng(3).normal(size=(3, 50, 6))
    sums = (
        scores[0][:, :, None, None]
        + scores[1][:, None, :, None]
        + scores[2][:, None, None, :]
    )
    assert set(zip(*list_decode(scores, 3.0))) == set(
        zip(*np.nonzero(sums.reshape(50, -1) >= 3.0))
    )


@pytest.mark.parametrize("table_size", [10**4, 10**7])
def test_recall_holds_as_spherical_caps_shrink_for_larger_tables(table_size):
    rng = np.random.default_rng(4)
    codes = plan_codes(table_size, 0.95, 0.995, seed=1)
    vectors = l2_normalize(rng.normal(size=(300, 64)))
    postings, rotated_postings = (
        set(zip(*codes.filters(v)))
        for v in (vectors, rotate_to_cosine(vectors, 0.95, rng))
    )
    assert (
        len({row for row, _ in postings & rotated_postings}) >= 294
        and len(postings) < 300 * 200
    )


@pytest.mark.parametrize("dimension", [24, 64, 768])
def test_recall_at_threshold_holds_across_dimensions(dimension):
    rng = np.random.default_rng(6)
    codes = plan_codes(50_000, 0.95, 0.995, seed=1)
    vectors = l2_normalize(rng.normal(size=(1000, dimension)))
    postings, rotated_postings = (
        set(zip(*codes.filters(v)))
        for v in (vectors, rotate_to_cosine(vectors, 0.95, rng))
    )
    assert len({row for row, _ in postings & rotated_postings}) >= 980


@pytest.mark.parametrize("dimension", [64, 256])
def test_unrelated_vectors_rarely_share_a_filter(dimension):
    vectors = np.random.default_rng(7).normal(size=(20_000, dimension))
    _, filters = plan_codes(len(vectors), 0.95, 0.995, seed=1).decode(vectors, code=0)
    _, sizes = np.unique(filters, return_counts=True)
    assert sizes[sizes > 1].sum() / len(filters) < 1.5 * OCCUPANCY
