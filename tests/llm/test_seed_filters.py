"""Tests comparing the seed filters with all-pairs alignment, using synthetic contexts and edits."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm.seed_filters import Tiles
from cartilha.llm.seed_search import _align_contexts


def make_single_tile(
    contexts: np.ndarray, fingerprint_dtype: type = np.uint32
) -> Tiles:
    indices = np.arange(len(contexts))
    fingerprints = np.maximum(contexts.astype(fingerprint_dtype), 2)
    columns = {
        name: 0 * indices for name in ("tile", "block", "word", "bundle", "other")
    }
    columns |= {
        "doc_id": indices,
        "row": indices,
        "variant": indices,
        "uncut": indices >= 0,
    }
    return Tiles(
        pa.table(columns | {"context": [row.tobytes() for row in fingerprints]}),
        fingerprint_dtype,
        50,
        0.8,
    )


def candidate_pairs(tiles: Tiles) -> set[tuple[int, int]]:
    return {
        (target, source) for target, sources in tiles.candidates() for source in sources
    }


@pytest.mark.parametrize("run", [1, 3, 12, 35])
def test_filters_have_no_false_negatives(run):
    rng = np.random.default_rng(run)

    def apply_random_edits(words: np.ndarray) -> np.ndarray:
        noise = rng.integers(2, 10**6, 150).repeat(run)[:150]
        keep_mask = (rng.random(150) > 0.06) & (np.arange(150) < rng.integers(10, 70))
        return np.where(keep_mask, words, noise)[rng.random(150) > 0.04][:100]

    contexts = []
    for _ in range(30):
        left, right = rng.integers(2, 10**6, (2, 150)).repeat(run, axis=1)[:, :150]
        contexts += [
            [
                *apply_random_edits(left)[::-1],
                5,
                6,
                7,
                8,
                *apply_random_edits(right)[:96],
            ]
            for _ in range(3)
        ]
    tiles = make_single_tile(np.array(contexts))
    pairs = np.array(list(combinations(range(90), 2)))[:, ::-1]
    aligned_pairs = pairs[
        _align_contexts(*tiles.contexts[pairs.T], tiles.max_edits, 50, 0.8).any(axis=1)
    ]
    assert 10 < len(aligned_pairs) < 90
    assert tiles.look_alike(aligned_pairs).all()
    assert set(map(tuple, aligned_pairs)) <= candidate_pairs(tiles)
    assert (
        make_single_tile(np.array(contexts), np.uint8).promising()[aligned_pairs].all()
    )


def test_one_byte_fingerprints_distinguish_duplicate_from_common_phrase():
    contexts = np.random.default_rng(1).integers(2, 10**6, (3000, 200))
    contexts[:, 100:113] = contexts[0, 100:113]
    contexts[2500, 80:130] = contexts[40, 80:130]
    assert np.flatnonzero(
        make_single_tile(contexts, np.uint8).promising()
    ).tolist() == [40, 2500]


def test_texts_sharing_only_a_single_word_run_are_not_candidates():
    words = np.random.default_rng(2).integers(2, 10**9, (300, 7))
    words[:, 3] = 7
    words[250, 4] = words[40, 4]
    assert candidate_pairs(make_single_tile(words.repeat(35, axis=1)[:, 5:205])) == {
        (250, 40)
    }
